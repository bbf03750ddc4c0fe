"""Byte-level BPE using a SentencePiece model built directly from a rank file.

Each byte maps to one character, and each token to a piece whose score is its negated rank.
SentencePiece merges the highest-scoring pair first, which is therefore the lowest-ranked pair.
No training or shuffle is required.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyloom.llm.batches import to_binary_array, sizes_to_offsets, flatten_to_bytes
from tallyloom.llm.corpus import with_computed_columns

# Pre-tokenization regex used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken treats as symbols when splitting.
_RECENT_UNICODE_CHARS = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)

# Byte b maps to U+0100 + b, a range with no special meaning to SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}

# A task clears its pre-token cache once the cached pre-tokens exceed this many characters.
_MAX_CACHED_CHARS = 4_000_000


@dataclass(frozen=True)
class Tokenizer:
    """A serialized SentencePiece model and its pre-tokenization regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN


def load_tokenizer(rank_file: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a local file with one base64 token and rank per line. Only the driver reads the file."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Tokenizer(serialize_model(ranks), pattern)


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a BPE model that merges by ``ranks``, with input normalization disabled."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if not all(0 <= rank < 2**24 for rank in ranks.values()):
        raise ValueError("ranks must lie between 0 and 2**24 to be exact as scores")
    model = ModelProto()
    for token in sorted(filter(None, ranks), key=ranks.get):
        model.pieces.add(piece=_bytes_to_chars(token), score=-ranks[token])
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)

    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    trainer.model_type = TrainerSpec.BPE
    trainer.vocab_size, trainer.unk_id = len(model.pieces), len(model.pieces) - 1
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = False
    normalizer.remove_extra_whitespaces = False
    normalizer.escape_whitespaces = False
    return model.SerializeToString()


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's ``text`` into a ``token_ids`` column, without special tokens.

    ``round_trip`` adds two validation columns in the same pass: the ``decoded`` bytes, and
    ``ids_sha256``, the checksum of the ids as little-endian 32-bit integers.

    Null or empty text produces an empty array. Rows are encoded independently and in full,
    regardless of their length or ids. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tokenizer.model)
    pattern = tokenizer.pattern

    def init_task() -> Callable[[pa.Array], list[pa.Array]]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        encoder = _Encoder(processor, pattern)
        decode_table = _bytes_by_rank(processor) if round_trip else None

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            packed = encoder.packed_ids(texts.to_pylist())
            offsets = sizes_to_offsets([len(ids) // 4 for ids in packed]).astype(
                np.int32
            )
            token_ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed), "<i4")
            )
            if not round_trip:
                return [token_ids]
            checksums = pa.array([hashlib.sha256(ids).hexdigest() for ids in packed])
            return [token_ids, _decode_token_ids(token_ids, decode_table), checksums]

        return encode_batch

    added_schema = (
        "token_ids array<int>" + ", decoded binary, ids_sha256 string" * round_trip
    )
    return with_computed_columns(docs, "text", init_task, added_schema)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a slice of ids may end mid-character; cast it to get a string.
    Null ids, out-of-vocabulary ids and null arrays all decode to empty bytes.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(tokenizer.model)

    def init_task() -> Callable[[pa.Array], list[pa.Array]]:
        decode_table = _bytes_by_rank(
            SentencePieceProcessor(model_proto=broadcast_model.value)
        )
        return lambda token_ids: [_decode_token_ids(token_ids, decode_table)]

    return with_computed_columns(encoded_df, "token_ids", init_task, "decoded binary")


class _Encoder:
    """Encodes texts as packed 32-bit token ids, caching the BPE result of each pre-token."""

    def __init__(self, processor: SentencePieceProcessor, pattern: str):
        self._processor = processor
        self._pattern = regex.compile(pattern)
        self._packed = [
            rank.to_bytes(4, "little") for rank in _get_ranks(processor).tolist()
        ]
        self._whole = dict(zip(_get_pieces(processor), self._packed))
        self._known: dict[str, bytes] = {}
        self._known_letters = 0

    def packed_ids(self, texts: Sequence[str | None]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        if self._known_letters > _MAX_CACHED_CHARS:
            self._known, self._known_letters = {}, 0
        split_texts = [self._pattern.findall(text or "") for text in texts]
        unique_pre_tokens = set(chain.from_iterable(split_texts))
        if _RECENT_UNICODE_CHARS.search("".join(unique_pre_tokens)):
            split_texts = [self._split_recent_as_symbols(text or "") for text in texts]
            unique_pre_tokens = set(chain.from_iterable(split_texts))
        self._learn(list(unique_pre_tokens.difference(self._known)))
        return [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]

    def _split_recent_as_symbols(self, text: str) -> list[str]:
        masked = _RECENT_UNICODE_CHARS.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _learn(self, pre_tokens: list[str]) -> None:
        byte_mapped = list(map(_bytes_to_chars, map(str.encode, pre_tokens)))
        merged = self._processor.encode(byte_mapped, num_threads=1)
        packed = [
            b"".join(map(self._packed.__getitem__, piece_ids)) for piece_ids in merged
        ]
        # An in-vocabulary pre-token encodes as one token, even if no merge sequence produces it.
        self._known.update(zip(pre_tokens, map(self._whole.get, byte_mapped, packed)))
        self._known_letters += sum(map(len, byte_mapped))


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]


def _get_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _get_ranks(processor: SentencePieceProcessor) -> np.ndarray:
    return -np.array(processor.get_score(list(range(processor.unk_id()))), np.int32)


def _bytes_by_rank(processor: SentencePieceProcessor) -> pa.Array:
    """Build a rank-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    ranks = _get_ranks(processor)
    decode_table = [b""] * (ranks.max() + 2)
    for rank, piece in zip(ranks, _get_pieces(processor)):
        decode_table[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
    return pa.array(decode_table, pa.large_binary())


def _decode_token_ids(token_ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    is_valid = (flat_ids >= 0) & (flat_ids < len(decode_table))
    data, offsets = flatten_to_bytes(
        decode_table.take(np.where(is_valid, flat_ids, len(decode_table) - 1))
    )
    return to_binary_array(
        data,
        offsets[sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())],
    )
