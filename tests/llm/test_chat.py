"""Tests that only maximal conversations are rendered. The chat turns are synthetic."""

import random

from spokecast.llm import queries
from spokecast.llm.chat import ChatTemplate, render_maximal_conversations
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import read_table_rows, with_conflicting_columns

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";")


def make_chat_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def reference_rendering(rows):
    """Render maximal conversations using a brute-force pairwise prefix comparison."""
    conversations = {}
    for conv_id, _, role, text in sorted(set(rows)):
        conversations.setdefault(conv_id, []).append(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    rendered = []
    for conv_id, turns in conversations.items():
        prefix_matches = [
            other_id
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        ]
        if all(
            conversations[other_id] == turns for other_id in prefix_matches
        ) and conv_id == min(prefix_matches):
            rendered.append((conv_id, len(turns), len(prefix_matches), "".join(turns)))
    return rendered


def test_sample_matches_reference(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    result = queries.rendered_conversations(spark, sample_dir)
    assert collect_sorted(
        result, "conv_id", "n_turns", "n_copies", "text"
    ) == reference_rendering(rows)


def test_handles_prefixes_branches_and_long_conversations(strained_spark):
    rng = random.Random(6)
    rows = [
        (
            conv_id,
            turn * (conv_id + 1),
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(120)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (conv_id, n, "user", str(n))
        for conv_id in (-2, -299, -300)
        for n in range(-conv_id)
    ]
    parts_df = render_maximal_conversations(
        make_chat_df(strained_spark, rows), ChatTemplate(part_turns=3)
    )
    full_texts = {}
    for *key, _, text in collect_sorted(
        parts_df, "conv_id", "n_turns", "n_copies", "part", "text"
    ):
        assert text.count("<|im_end|>") <= 3
        full_texts[tuple(key)] = full_texts.get(tuple(key), "") + text
    assert [(*key, text) for key, text in full_texts.items()] == reference_rendering(
        rows
    )


def test_handles_nulls_duplicates_and_tied_turns(spark):
    long_text = "é" * 100_000
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, None, "assistant", long_text),
        (1, 5, None, None),
        (2, 0, "user", "hi"),
        (3, 0, "use", "rhi"),
        (None, 0, "assistant", ""),
        *((conv_id, 0, "user", text) for conv_id, text in zip((4, 4, 5, 5), "xyyx")),
    ]
    result = render_maximal_conversations(make_chat_df(spark, rows), MINIMAL_TEMPLATE)
    *untied_rows, tied_row = collect_sorted(
        result, "conv_id", "n_copies", "text", "trained_spans"
    )
    assert untied_rows == [
        (None, 1, "<assistant>;", [(11, 12)]),
        (1, 1, f"<user>hi;<unknown>;<assistant>{long_text};", [(30, 100_031)]),
        (3, 1, "<use>rhi;", []),
    ]
    assert tied_row in [
        (4, 2, text, []) for text in ("<user>x;<user>y;", "<user>y;<user>x;")
    ]


def test_empty_input_returns_no_conversations(spark):
    assert render_maximal_conversations(make_chat_df(spark, [])).collect() == []
