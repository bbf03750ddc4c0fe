"""Convert raw chat transcripts to canonical turns, inferring roles with a hidden Markov model.

Each line's hidden state is a role and the line's type within its turn. The observed features are
the speaker marker type, if any, and the line's length, end punctuation and indentation. Viterbi
decoding combines these with the usual turn order, so it infers roles despite personal names or
missing markers, and does not treat every word before a colon as a speaker.

Input rows have ``conv_id``, ``position`` and ``text``: either one row per transcript, or any number
of fragments of whole lines. Long conversations are decoded in parts with no loss of exactness:
each part computes its best score for every pair of states, and only these score matrices are
gathered in a single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    arrow_udf,
    call_function,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tallyloom.llm.corpus import hash_sample, text_or_empty
from tallyloom.operators.joins import lookup_join

# The names under which each role commonly appears in transcripts.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "instruction",
        "question",
        "q",
        "me",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "response",
        "answer",
        "a",
    ),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME = r"([^\W\d]\w{0,19}(?:\ \d{1,2})?)"
_SPEAKER_MARKER = re.compile(
    rf"""\ {{0,3}} (?: \[[\d:]{{4,8}}\]\ )?
    (?: <\|im_start\|>{_SPEAKER_NAME} | <\|{_SPEAKER_NAME}\|> | \[{_SPEAKER_NAME}\]:? | \*\*{_SPEAKER_NAME}(?::\*\*|\*\*:)
      | \#{{1,4}}\ ?{_SPEAKER_NAME}(?::|$) | {_SPEAKER_NAME}:(?=\s|$) ) [\ \t]?""",
    re.VERBOSE,
)
_CONTROL_TOKEN = re.compile(r"<\|(im_start|im_end)\|>")

# A marker is encoded as its role's index, or as one of these sentinel values.
_UNKNOWN_NAME = len(ROLES)
_NO_MARKER = len(ROLES) + 1
_ROLE_INDEX_BY_ALIAS = {
    alias: index for index, role in enumerate(ROLES) for alias in ROLE_ALIASES[role]
}
_END_PUNCTUATION_CODES = {".": 1, "!": 1, "?": 2, ":": 3}
_FEATURES, _VALUES = 4, 12

# Line types, in order: a standalone marker, a turn's first line, a continuation line, and a blank
# line before, within or after the turn's content.
_HEADS, _OPENS, _CONTINUES, _WAITS, _PAUSES, _ENDED = _FUNCTIONS = range(6)
_START_STATE = len(ROLES) * len(_FUNCTIONS)
_NUM_STATES = _START_STATE + 1
_ROLE, _FUNCTION = np.divmod(np.arange(_NUM_STATES), len(_FUNCTIONS))
_FUNCTION[_START_STATE] = _ENDED
_CONTENT_FOLLOWS = np.isin(_FUNCTION, (_WAITS, _PAUSES))
_NO_CONTENT_YET = np.isin(_FUNCTION, (_HEADS, _WAITS))

_CHAT_SCHEMA = (
    "struct<text: string, turns: array<struct<role: string, start: int, end: int>>>"
)


class TranscriptModel(NamedTuple):
    """HMM log probabilities: state transitions, and per-state emissions of each feature value."""

    transitions: np.ndarray
    emissions: np.ndarray


class _Line(NamedTuple):
    text: str
    body: str
    features: tuple[int, int, int, int]


def fit_model(
    turns: DataFrame, max_turns: int = 200_000, part_size: int = 4096
) -> TranscriptModel:
    """Fit the HMM on transcripts in which each fragment is one turn labelled with its ``role``.

    Whole conversation parts are sampled by hash, about ``max_turns`` turns in total. Turns with a
    null or unknown role are skipped. With no turns, the model falls back to its priors.
    """
    fragments = _select_fragments(turns, part_size, "role")
    sample = hash_sample(fragments, struct("conv_id", "part"), max_turns)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_NUM_STATES, _NUM_STATES + _FEATURES * _VALUES), np.int64)
        for batch in batches:
            for part in batch["fragments"]:
                _update_counts(part.as_py(), counts)
        yield pa.record_batch({"cell": np.arange(counts.size), "n": counts.ravel()})

    partial_counts = _group_into_parts(sample).mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    counts = np.zeros((_NUM_STATES, _NUM_STATES + _FEATURES * _VALUES))
    for cell, count in partial_counts.groupBy("cell").sum("n").collect():
        counts.flat[cell] = count
    return TranscriptModel(
        _log_probabilities(counts[:, :_NUM_STATES], _transition_prior()),
        _log_probabilities(
            counts[:, _NUM_STATES:].reshape(-1, _FEATURES, _VALUES), _emission_prior()
        ),
    )


def format_chats(
    transcripts: DataFrame, model: TranscriptModel, part_size: int = 4096
) -> DataFrame:
    """Format conversations as ChatML, returning ``conv_id``, ``part``, ``text`` and ``turns``.

    A part covers ``part_size`` positions, so most conversations fit in one row; for longer ones,
    concatenate the texts in part order. ``turns`` holds each turn's ``role`` and the ``start`` and
    ``end`` offsets of its content in code points, for loss masks. The part size only affects
    tie-breaking between equally scored decodings; reruns are deterministic.

    A null text is treated as a blank line and a null position as 0. Rows with a null ``conv_id``
    form one conversation. Fragments at the same position are sorted by text and deduplicated. A
    blank transcript yields an empty text. Pipes are stripped from control tokens in the content,
    so they cannot inject a turn. Other columns are ignored.
    """

    @arrow_udf("array<double>")
    def score_parts(parts: pa.Array) -> pa.Array:
        return pa.array(
            [_score_table(model, _parse_lines(part.as_py())).ravel() for part in parts]
        )

    @arrow_udf("array<int>")
    def decode_exit_states(conversations: pa.Array) -> pa.Array:
        scores = (
            conversation.values.flatten().to_numpy() for conversation in conversations
        )
        paths = (
            viterbi(tables.reshape(-1, _NUM_STATES, _NUM_STATES)) for tables in scores
        )
        return pa.array(paths, pa.list_(pa.int32()))

    @arrow_udf(_CHAT_SCHEMA)
    def format_parts(
        parts: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        state_pairs = zip(
            entry_states.fill_null(_START_STATE).to_pylist(), exit_states.to_pylist()
        )
        return pa.array(
            [
                _format_part(model, p.as_py(), *pair)
                for p, pair in zip(parts, state_pairs)
            ]
        )

    fragments = _select_fragments(transcripts, part_size)
    is_multipart = (F.min("part") < F.max("part")).alias("divided")
    multipart_convs = fragments.groupBy("conv_id").agg(is_multipart).filter("divided")
    # Each part's exit state is the next part's entry state. The last part's exit is not fixed.
    boundary_states = F.slice("states", 1, size("states") - 1)
    part_boundaries = (
        _group_into_parts(
            lookup_join(fragments, multipart_convs, ["conv_id"]).filter("divided")
        )
        .withColumn("table", score_parts("fragments.text"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct("part", "table"))).alias("steps"))
        .withColumns(
            {"part": col("steps.part"), "states": decode_exit_states("steps.table")}
        )
        .withColumns(
            {
                "entry": array_prepend(boundary_states, _START_STATE),
                "exit": boundary_states,
            }
        )
        .select("conv_id", inline(arrays_zip("part", "entry", "exit")))
    )
    parts = lookup_join(
        _group_into_parts(fragments), part_boundaries, ["conv_id", "part"]
    )
    formatted = parts.withColumn(
        "chat", format_parts("fragments.text", "entry", "exit")
    )
    return formatted.select("conv_id", "part", "chat.*")


def viterbi(
    steps: Iterable[np.ndarray], entry: int = _START_STATE, last: int | None = None
) -> list[int]:
    """Return the most likely state after each step, given each step's transition score matrix."""
    scores = np.where(np.arange(_NUM_STATES) == entry, 0.0, -np.inf)
    backpointers = []
    for step in steps:
        candidates = scores[:, None] + step
        backpointers.append(candidates.argmax(axis=0).astype(np.uint8).tobytes())
        scores = candidates.max(axis=0)
    if last is None:
        last = int(np.where(_CONTENT_FOLLOWS, -np.inf, scores).argmax())
    path = []
    for predecessors in reversed(backpointers):
        path.append(last)
        last = predecessors[last]
    return path[::-1]


def _select_fragments(df: DataFrame, part_size: int, *extra_cols: str) -> DataFrame:
    position = zeroifnull("position").cast("bigint")
    fragment = struct(
        position.alias("position"), text_or_empty().alias("text"), *extra_cols
    )
    part = call_function("div", position, lit(part_size))
    return df.select("conv_id", part.alias("part"), fragment.alias("fragment"))


def _group_into_parts(fragments: DataFrame) -> DataFrame:
    sorted_fragments = sort_array(collect_set("fragment")).alias("fragments")
    return fragments.groupBy("conv_id", "part").agg(sorted_fragments)


def _parse_lines(fragments: Iterable[str]) -> list[_Line]:
    return [
        _parse_line(text) for fragment in fragments for text in fragment.split("\n")
    ]


def _parse_line(text: str) -> _Line:
    text = text.removesuffix("\r").removesuffix(TURN_END)
    marker, body = _NO_MARKER, text
    if match := _SPEAKER_MARKER.match(text):
        marker = _ROLE_INDEX_BY_ALIAS.get(match[match.lastindex].lower(), _UNKNOWN_NAME)
        body = text[match.end() :]
    stripped = body.strip()
    length_bucket = min(len(stripped).bit_length(), _VALUES - 1)
    has_block_prefix = bool(stripped) and text.startswith(
        (" ", "\t", ">", "- ", "* ", "```")
    )
    return _Line(
        text,
        body,
        (
            marker,
            length_bucket,
            _END_PUNCTUATION_CODES.get(stripped[-1:], 0),
            int(has_block_prefix),
        ),
    )


def _update_counts(turns: Sequence[dict], counts: np.ndarray) -> None:
    prev_state = _START_STATE
    for turn in turns:
        lines = _parse_lines([turn["text"].lstrip()])
        content_indices = [
            index for index, line in enumerate(lines) if line.body.strip()
        ]
        if turn["role"] not in ROLES or not content_indices:
            continue
        for index, line in enumerate(lines):
            if line.body.strip():
                line_type = _CONTINUES if index else _OPENS
            elif index < content_indices[0]:
                line_type = _WAITS if index else _HEADS
            else:
                line_type = _PAUSES if index < content_indices[-1] else _ENDED
            state = ROLES.index(turn["role"]) * len(_FUNCTIONS) + line_type
            counts[prev_state, state] += 1
            for feature, value in enumerate(line.features):
                counts[state, _NUM_STATES + feature * _VALUES + value] += 1
            prev_state = state


def _transition_prior() -> np.ndarray:
    """Return transition pseudocounts. Zero forbids a transition, e.g. continuing an ended turn."""
    within_turn = np.zeros((len(_FUNCTIONS), len(_FUNCTIONS)), bool)
    within_turn[np.ix_((_HEADS, _WAITS), (_WAITS, _CONTINUES))] = True
    within_turn[np.ix_((_OPENS, _CONTINUES, _PAUSES), (_CONTINUES, _PAUSES))] = True
    within_turn[(_HEADS, _OPENS, _CONTINUES, _ENDED), _ENDED] = True
    continues_turn = within_turn[np.ix_(_FUNCTION, _FUNCTION)] & (
        _ROLE[:, None] == _ROLE
    )
    starts_turn = (_FUNCTION <= _OPENS) & ~_CONTENT_FOLLOWS[:, None]
    user = ROLES.index("user")
    assistant = ROLES.index("assistant")
    is_expected_role = _ROLE == np.where(_ROLE == user, assistant, user)[:, None]
    return np.where(
        starts_turn, np.where(is_expected_role, 1.0, 0.1), 2.0 * continues_turn
    )


def _emission_prior() -> np.ndarray:
    """Return emission pseudocounts that tie markers to roles and blank lines to their states."""
    prior = np.ones((_NUM_STATES, _FEATURES, _VALUES))
    markers, lengths = prior[:, 0], prior[:, 1]
    turn_starts = np.flatnonzero(_FUNCTION <= _OPENS)
    is_blank = _FUNCTION >= _WAITS
    markers[:] = 1e-4
    markers[turn_starts, _ROLE[turn_starts]], markers[turn_starts, _UNKNOWN_NAME] = (
        10,
        3,
    )
    markers[turn_starts, _NO_MARKER] = np.where(
        _FUNCTION[turn_starts] == _OPENS, 0.1, 0
    )
    markers[_FUNCTION == _CONTINUES, _UNKNOWN_NAME] = 0.1
    markers[is_blank] = 0
    markers[_FUNCTION >= _CONTINUES, _NO_MARKER] = 10
    lengths[is_blank | (_FUNCTION == _HEADS), 1:] = 0
    lengths[_FUNCTION == _OPENS, 0] = 0
    return prior


def _log_probabilities(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return log probabilities scaled by 1000 and rounded, so sums are exact for any part size."""
    weights = (counts + prior) * (prior > 0)
    with np.errstate(divide="ignore"):
        return np.round(1000 * np.log(weights / weights.sum(axis=-1, keepdims=True)))


def _step_scores(
    model: TranscriptModel, lines: Sequence[_Line]
) -> Iterator[np.ndarray]:
    features = np.array([line.features for line in lines])
    emission_scores = sum(
        model.emissions[:, index, values].T for index, values in enumerate(features.T)
    )
    # A line such as "Steps:" can be a continuation despite its empty body, but a blank line cannot.
    is_blank = (features[:, 0] == _NO_MARKER) & (features[:, 1] == 0)
    emission_scores[np.ix_(is_blank, _FUNCTION == _CONTINUES)] = -np.inf
    return (model.transitions + scores for scores in emission_scores)


def _score_table(model: TranscriptModel, lines: Sequence[_Line]) -> np.ndarray:
    """Return the best path score over the lines for each pair of entry and exit states."""
    table = np.where(np.eye(_NUM_STATES), 0.0, -np.inf)
    for step in _step_scores(model, lines):
        table = (table[:, :, None] + step).max(axis=1)
    return table


def _format_part(
    model: TranscriptModel, texts: list[str], entry: int, last: int | None
) -> dict:
    lines = _parse_lines(texts)
    chunks = []
    turns = []
    offset = 0
    prev_state = entry
    for line, state in zip(lines, viterbi(_step_scores(model, lines), entry, last)):
        line_type = _FUNCTION[state]
        header = ""
        content = ""
        if line_type <= _OPENS:
            end_tag = "" if prev_state == _START_STATE else f"{TURN_END}\n"
            header = f"{end_tag}{TURN_START}{ROLES[_ROLE[state]]}\n"
            content = line.body if line_type == _OPENS else ""
        elif line_type in (_CONTINUES, _PAUSES):
            content = line.text if _NO_CONTENT_YET[prev_state] else f"\n{line.text}"
        content = _CONTROL_TOKEN.sub(r"<\1>", content)
        if header or (content and not turns):
            turns.append({"role": ROLES[_ROLE[state]], "start": offset + len(header)})
        chunks += [header, content]
        offset = offset + len(header) + len(content)
        prev_state = state
        if turns:
            turns[-1]["end"] = offset
    if last is None and prev_state != _START_STATE:
        chunks.append(f"{TURN_END}\n")
    return {"text": "".join(chunks), "turns": turns}
