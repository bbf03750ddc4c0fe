"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tallyloom.llm import bpe, jobs

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_matches_tiktoken(table, texts, tokenizer, ranks):
    docs = table("doc_id bigint, text string", enumerate(texts))
    rows = sorted(bpe.encode(docs, tokenizer, round_trip=True).collect())
    assert [row.token_ids for row in rows] == list(
        map(make_tiktoken_encoder(ranks), texts)
    )
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    for row in rows:
        packed = struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        assert row.ids_sha256 == hashlib.sha256(packed).hexdigest()


def test_default_tokenizer_matches_tiktoken(scattered, prose):
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    rng = random.Random(0)
    characters = [
        chr(code) for code in (*range(0x250), *range(0x2000, 0x2070), 0x2581, 0x1F600)
    ]
    texts = [
        None,
        "",
        "It's 2024, and they'll   say:\r\n\t«Привет, 世界» <|endoftext|> <unk> ▁ ",
        "a" * 3000,
        " " * 500,
        prose(20_000),
        *["".join(rng.choices(characters + [" "] * 200, k=200)) for _ in range(60)],
    ]
    assert_matches_tiktoken(scattered, texts, jobs.default_tokenizer(), ranks)


def test_merges_follow_rank_order_and_unreachable_tokens_match_whole_pretokens(table):
    ranks = SINGLE_BYTE_RANKS | {
        b"bc": 300,
        b"ab": 301,
        b"aa": 302,
        b"abc": 400,
        b"xyz": 401,
    }
    tokenizer = bpe.Tokenizer(bpe.serialize_model(ranks))
    assert_matches_tiktoken(
        table, ["abcab", "aaaaa", "xyz", "xyzxyz"], tokenizer, ranks
    )


def test_pretokenization_matches_tiktoken_for_unicode_planes_0_to_3(table):
    # A leading letter or digit merges with the next byte only if both are in the same pre-token.
    pairs = [prefix + byte for prefix in (b"a", b"1") for byte in SINGLE_BYTE_RANKS]
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x40000))]
    texts = [
        "".join(f"a{char}\n1{char}\n" for char in characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    assert_matches_tiktoken(
        table, texts, bpe.Tokenizer(bpe.serialize_model(ranks)), ranks
    )


def test_encode_preserves_columns_and_duplicates_and_decode_skips_unknown_ids(table):
    tokenizer = bpe.Tokenizer(bpe.serialize_model(SINGLE_BYTE_RANKS))
    schema = "doc_id bigint, text string, token_ids string"
    encoded_df = bpe.encode(table(schema, [(None, "hi", "old")] * 2), tokenizer)
    assert encoded_df.collect() == [(None, "hi", [104, 105])] * 2
    assert bpe.encode(table(schema, []), tokenizer).collect() == []
    ids_df = table(
        "token_ids array<int>", [([104, None, -7, 256, 9999, 195],), (None,)]
    )
    assert [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()] == [
        b"h\xc3",
        b"",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.serialize_model({b"a": 0})
