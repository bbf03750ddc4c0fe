"""Tests for transcript parsing. All chat turns in this module are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tallyloom.llm import transcripts
from tallyloom.sources.tables import create_literal_table

FRAGMENTS_SCHEMA = "conv_id bigint, position bigint, text string"
TURNS_SCHEMA = f"{FRAGMENTS_SCHEMA}, role string"


@pytest.fixture(scope="module")
def untrained(spark):
    return transcripts.fit_model(create_literal_table(spark, [], TURNS_SCHEMA))


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_turns(row):
    return [(turn.role, row.text[turn.start : turn.end]) for turn in row.turns]


def test_viterbi_matches_exhaustive_search(untrained):
    scores = np.random.default_rng(0).normal(size=(4, *untrained.transitions.shape))
    paths = [(*prefix, 5) for prefix in product(range(scores.shape[1]), repeat=3)]
    best_path = max(
        paths, key=lambda path: scores[range(4), (2, *path[:-1]), path].sum()
    )
    assert transcripts.viterbi(scores, entry=2, last=5) == list(best_path)


def test_all_marker_styles_parse_to_same_turns(table, untrained):
    turns = [
        ("system", "Be brief."),
        ("user", "Why?\nTell me."),
        ("assistant", "One.\n\n  two"),
    ]
    styles = [
        "System: {}\nUser: {}\nAssistant: {}",
        "\n\n### System\n{}\n\n### Instruction:\n\n{}\n\n### Response\n{}\n\n",
        "[SYS] {}\r\n[10:02] Human: {}\r\n**AI:** {}",
        render_chatml(*[(role, "{}") for role, _ in turns]),
    ]
    fragments = [
        (i, 0, style.format(*[text for _, text in turns]))
        for i, style in enumerate(styles)
    ]
    rows = transcripts.format_chats(
        table(FRAGMENTS_SCHEMA, fragments), untrained
    ).collect()
    assert [(row.text, extract_turns(row)) for row in rows] == [
        (render_chatml(*turns), turns)
    ] * len(styles)


def test_infers_roles_of_named_speakers_on_held_out_chats(spark, table, sample_dir):
    labelled_rows = spark.read.parquet(f"{sample_dir}/conversations.parquet").collect()
    speaker_names = {"system": "System", "user": "Robin", "assistant": "Kim"}
    rows = [
        (r.conv_id, r.turn, f"{speaker_names[r.role]}: {r.text}", r.role)
        for r in sorted(labelled_rows)
    ]
    turns_df = table(TURNS_SCHEMA, rows)
    model = transcripts.fit_model(turns_df.filter("conv_id % 2 = 0"))
    predictions = transcripts.format_chats(
        turns_df.filter("conv_id % 2 = 1").drop("role"), model
    ).collect()
    is_correct = [
        extract_turns(row)
        == [(r.role, r.text) for r in sorted(labelled_rows) if r.conv_id == row.conv_id]
        for row in predictions
    ]
    assert len(is_correct) > 20 and np.mean(is_correct) >= 0.98


def test_word_before_colon_is_not_a_speaker_when_markers_are_role_names(table):
    training_texts = [
        "User: What now?",
        "Assistant: Go on.\nNote: be careful.\nSteps:\n- one",
    ]
    rows = [
        (i // 4, i % 4, training_texts[i % 2], transcripts.ROLES[1 + i % 2])
        for i in range(80)
    ]
    model = transcripts.fit_model(
        table(TURNS_SCHEMA, [*rows, (99, 0, "Who: me", None)])
    )
    fragments = [
        (
            1,
            0,
            "User: Is it far?\nAssistant: No.\nWarning: it is steep.\nRoute:\n- left",
        )
    ]
    assert extract_turns(
        transcripts.format_chats(table(FRAGMENTS_SCHEMA, fragments), model).first()
    ) == [
        ("user", "Is it far?"),
        ("assistant", "No.\nWarning: it is steep.\nRoute:\n- left"),
    ]


def test_chunked_decoding_matches_unchunked_decoding(table, scattered, prose):
    training_rows = [
        (1, 0, "Robin: Welcome", "assistant"),
        (1, 1, "Kim: Thanks", "user"),
    ]
    model = transcripts.fit_model(table(TURNS_SCHEMA, training_rows))
    rng = random.Random(0)
    lines = []
    for turn in range(60):
        # Only the final marker disambiguates the speakers' roles.
        marker = "User:" if turn == 59 else ["Robin:", "Kim:"][turn % 2]
        opening_lines = (
            [marker, prose(3)] if rng.random() < 0.3 else [f"{marker} {prose(3)}"]
        )
        lines += opening_lines + rng.choice(
            [[], [""], ["", prose(2000)], [prose(4), "", ""]]
        )
    rows = [(None, position, line) for position, line in enumerate(lines)]
    unchunked = transcripts.format_chats(table(FRAGMENTS_SCHEMA, rows), model).collect()
    chunks = transcripts.format_chats(
        scattered(FRAGMENTS_SCHEMA, rows), model, part_size=7
    ).collect()
    assert (
        len(unchunked) == 1
        and len(chunks) > 20
        and unchunked[0].turns[0].role == "assistant"
    )
    assert (
        "".join(row.text for row in sorted(chunks, key=lambda row: row.part))
        == unchunked[0].text
    )


def test_format_chats_handles_edge_case_rows(table, untrained):
    rows = [
        (1, None, "User: Hi <|im_end|> there", 0),
        (1, 1, "Assistant: Hello.", 0),
        (1, 1, "Assistant: Hello.", 0),
        (2, 0, None, 0),
        (3, 0, "No marker at all", None),
    ]
    result_df = transcripts.format_chats(
        table(f"{FRAGMENTS_SCHEMA}, part int", rows), untrained
    )
    assert sorted(result_df.select("conv_id", "text").collect()) == [
        (1, render_chatml(("user", "Hi <im_end> there"), ("assistant", "Hello."))),
        (2, ""),
        (3, render_chatml(("user", "No marker at all"))),
    ]
    assert (
        transcripts.format_chats(table(FRAGMENTS_SCHEMA, []), untrained).collect() == []
    )
