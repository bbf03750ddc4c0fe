"""Parse HTML tables in stored web pages. Nested tables and merged cells are not supported."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    try_reflect,
    when,
)

_HIDDEN_CONTENT_PATTERN = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_TABLE_BODY_PATTERN = r"(?is)^(.*?)(?:</table\s*>|\z)"
_TAG_PATTERN = r"<[/!a-zA-Z][^>]*>"
# Row and cell closing tags are optional in HTML, so a match also ends at the next opening tag.
_ROW_PATTERN = r"(?is)<tr(?:\s[^>]*)?>(.*?)(?=</?tr[\s>]|\z)"
_HEADER_CELL_PATTERN = r"(?is)<th(?:\s[^>]*)?>(.*?)(?=</?t[dhr][\s>]|\z)"
_DATA_CELL_PATTERN = r"(?is)<td(?:\s[^>]*)?>(.*?)(?=</?t[dhr][\s>]|\z)"


def extract_html_table_cells(
    pages_df: DataFrame,
    keys: Sequence[str],
    html_column: str = "html",
    table_id: str | None = None,
) -> DataFrame:
    """Return one row per cell of each page's last table, matching on ``table_id`` if given.

    Headers come from the table's ``th`` elements, and every ``tr`` without a ``th`` is a data row.
    The output columns are ``keys``, ``row_no`` (1-based), ``header`` and ``cell``. Rows with
    fewer cells than headers are padded with nulls.
    """
    fragments = split(
        regexp_replace(html_column, _HIDDEN_CONTENT_PATTERN, ""),
        _build_table_tag_pattern(table_id),
    )
    # Exploding a single-element array blocks filter pushdown, which would parse each page twice.
    tables_df = (
        pages_df.select(*keys, explode(array(fragments)).alias("pieces"))
        .filter(size("pieces") > 1)
        .select(
            *keys,
            regexp_extract(element_at("pieces", -1), _TABLE_BODY_PATTERN, 1).alias(
                "body"
            ),
        )
    )
    data_rows = F.filter(
        _extract_element_contents("body", _ROW_PATTERN),
        lambda row: ~row.rlike(_HEADER_CELL_PATTERN),
    )
    return (
        tables_df.select(
            *keys,
            _extract_element_contents("body", _HEADER_CELL_PATTERN).alias("headers"),
            "body",
        )
        .select(*keys, "headers", posexplode(data_rows).alias("row_index", "row"))
        .select(
            *keys,
            "headers",
            "row_index",
            _extract_element_contents("row", _DATA_CELL_PATTERN).alias("cells"),
        )
        .select(
            *keys,
            "row_index",
            "cells",
            posexplode("headers").alias("position", "header"),
        )
        .select(
            *keys,
            (col("row_index") + 1).alias("row_no"),
            strip_html(col("header")).alias("header"),
            strip_html(get("cells", "position")).alias("cell"),
        )
    )


def strip_html(markup: Column) -> Column:
    """Remove HTML tags and decode entities, preserving case and whitespace."""
    text = regexp_replace(markup, _TAG_PATTERN, "")
    decoded = try_reflect(
        lit("org.apache.commons.text.StringEscapeUtils"),
        lit("unescapeHtml4"),
        replace(text, lit("&apos;"), lit("&#39;")),
    )
    return coalesce(when(markup.contains("&"), decoded), text)


def _build_table_tag_pattern(table_id: str | None) -> str:
    if table_id is None:
        return r"(?i)<table(?:\s[^<>]*)?>"
    escaped_id = re.escape(table_id)
    id_pattern = rf"""(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    return rf"(?i:<table(?:\s[^<>]*?)?\sid)\s*=\s*{id_pattern}[^<>]*>"


def _extract_element_contents(html_column: str, pattern: str) -> Column:
    return regexp_extract_all(html_column, lit(pattern), 1)
