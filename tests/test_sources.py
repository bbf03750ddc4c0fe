"""Tests for delimited files, table reads and writes, and HTML table extraction."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col
from tallyloom.plans.overview import page_table_cells
from tallyloom.sources.delimited import SEPARATORS, read_delimited, write_delimited
from tallyloom.sources.html import extract_html_table_cells
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import SINGLE_LINE_TABLES_KEY, read_table
from tests.support.compare import assert_rows_equal
from tests.support.rough_tables import EDGE_CASE_STRINGS

SPECIAL_CHARACTERS = "a ,\t\n\r\"\\'#N\ufeff\u2028\x00я😀"


@pytest.mark.parametrize("separator", SEPARATORS.values())
def test_delimited_round_trip_preserves_arbitrary_strings(
    spark, table, tmp_path, separator
):
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    rows = [
        *zip(strings, strings),
        *product(EDGE_CASE_STRINGS, repeat=2),
        ("long " * 30_000, None),
    ]
    path = f"{tmp_path}/rows"
    schema = "a string, b string"
    write_delimited(table(schema, rows), path, separator)
    assert_rows_equal(read_delimited(spark, path, schema, separator), rows)


@pytest.mark.parametrize(("name", "suffix"), [("listings", "tsv"), ("lineitem", "csv")])
def test_delimited_export_matches_parquet_source(
    spark, rough_dir, tmp_path, name, suffix
):
    original_df = read_table(spark, rough_dir, name)
    write_delimited(
        original_df,
        f"{tmp_path}/{name}.{suffix}",
        SEPARATORS[suffix],
        rows_per_file=100,
    )
    exported_df = read_table(spark, str(tmp_path), name)
    assert exported_df.schema == original_df.schema
    assert sorted(map(repr, exported_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_reads_single_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "ad_costs.csv").write_bytes(b"source_id,dt,costs\r\n1,2018-01-02,\r\n")
    assert_rows_equal(
        read_table(spark, str(tmp_path), "ad_costs"), [(1, date(2018, 1, 2), None)]
    )
    inferred_df = read_delimited(spark, f"{tmp_path}/ad_costs.csv")
    assert inferred_df.dtypes[:2] == [("source_id", "int"), ("dt", "date")]


# Synthetic malformed files: one has swapped columns, the other has text in a numeric column.
@pytest.mark.parametrize(
    "content",
    ["costs,dt,source_id\n1,2018-01-02,3\n", "source_id,dt,costs\n1,2018-01-02,much\n"],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "ad_costs.csv").write_text(content)
    with pytest.raises(Exception, match="ad_costs.csv"):
        read_table(spark, str(tmp_path), "ad_costs").collect()


def test_large_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "ad_costs.csv").write_text(
        "source_id,dt,costs\n" + "1,2018-01-02,3\n" * 2000
    )
    (tmp_path / "region.csv").write_text(
        "r_regionkey,r_name\n" + '1,"a, ""b"""\n' * 2000
    )

    def count_partitions(table_name, expected_row):
        df = read_table(session, str(tmp_path), table_name)
        assert_rows_equal(df, [expected_row] * 2000)
        return df.rdd.getNumPartitions()

    assert count_partitions("ad_costs", (1, date(2018, 1, 2), 3.0)) > 1
    assert count_partitions("region", (1, 'a, "b"')) == 1
    session.conf.set(SINGLE_LINE_TABLES_KEY, "visits, region")
    assert count_partitions("region", (1, 'a, "b"')) > 1


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="visits"):
        read_table(spark, str(tmp_path), "visits")


def test_write_output_tables_never_overwrites(spark, tmp_path):
    write_output_tables({"first": spark.range(3)}, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_output_tables(
            {"second": spark.range(1), "first": spark.range(1)}, str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["first.parquet"]


# Synthetic page with tables that must not match: in a comment, in a script and with a longer id.
SAMPLE_HTML = """
    <table id="fairs"><tr><th>Old</th></tr><tr><td>replaced</td></tr></table>
    <TABLE class=wide ID='fairs'>
      <thead><tr><th scope="col">Name<th><i>City</i></tr></thead>
      <tr><td><a href="/a">Rock &amp; Roll</a></td><td> K&ouml;ln&#33; </td></tr>
      <tr><td>&amp;lt; &apos;short&apos;
    </TABLE>
    <!-- <table id="fairs"><tr><th>Hidden</th></tr><tr><td>no</td></tr></table> -->
    <script>show('<table id="fairs">')</script>
    <table id="fairs-2" data-id="fairs"><tr><th>Last</th></tr><tr><td></td></tr></table>"""


def test_extracts_last_html_table_with_matching_id(spark, data_dir):
    input_dir = data_dir(
        pages=[(1, None, SAMPLE_HTML), (2, None, "<p>no table</p>"), (3, None, None)]
    )
    assert_rows_equal(
        page_table_cells(spark, input_dir, table_id="fairs"),
        [
            (1, 1, "Name", "Rock & Roll"),
            (1, 1, "City", " Köln! "),
            (1, 2, "Name", "&lt; 'short'\n    "),
            (1, 2, "City", None),
        ],
    )
    assert_rows_equal(page_table_cells(spark, input_dir), [(1, 1, "Last", "")])


def test_extracts_all_rows_of_large_html_table(table):
    rows_html = "".join(f"<tr><td>{row_no}</td></tr>" for row_no in range(1, 20_001))
    pages_df = table(
        "html string", [(f"<table id=t><tr><th>No</th></tr>{rows_html}</table>",)]
    )
    cells_df = extract_html_table_cells(pages_df, [], table_id="t")
    assert (
        cells_df.filter(col("row_no").cast("string") == col("cell")).count() == 20_000
    )
