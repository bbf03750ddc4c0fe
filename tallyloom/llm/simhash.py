"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar 2002).

Document text is read once. Fingerprints are deduplicated before the search, so any number of
exact copies is searched as a single code.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tallyloom.llm.components import connected_components, with_roots
from tallyloom.llm.corpus import (
    pack_records,
    skew_join_aggregates,
    deduplicate_by_id,
    settle,
    text_or_empty,
)
from tallyloom.llm.pigeonhole import hamming_links

HASH_SEED = 42


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text, lowercasing ASCII letters only.

    A bit is 1 if it is set in the XXH64 of more than half the word shingles, repeats included.
    Text shorter than a shingle is treated as one shingle, and text without words returns 0.
    """
    words = text.lower().split()
    shingles = zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))])
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints at most ``max_distance`` bits apart are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0, which
    is linked like any other. Rows with a null id are dropped, duplicate ids keep the row whose
    text sorts last, and other columns are ignored.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    code = fingerprint_udf(text_or_empty().cast("binary"))
    doc_codes = settle(deduplicate_by_id(docs).select("doc_id", code.alias("node")))
    distinct_codes = settle(
        doc_codes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )

    links = hamming_links(distinct_codes.select("node"), max_distance)
    codes_with_roots = with_roots(distinct_codes, connected_components(links))
    component_ids = codes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_docs = doc_codes.join(
        skew_join_aggregates(codes_with_roots, component_ids, "root"), "node"
    )
    return labelled_docs.select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the document with the smallest id in each of ``near_duplicate_groups``, unchanged."""
    docs = deduplicate_by_id(docs)
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    return (
        pack_records(docs).join(canonical_ids, "doc_id", "left_semi").select("record.*")
    )
