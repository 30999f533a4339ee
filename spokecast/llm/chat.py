"""Render chat logs for training, dropping snapshots that are prefixes of longer conversations.

A service that logs every request stores the conversation again after each reply, under a new id.
Training on every snapshot would repeat the early turns many times. A rolling hash identifies each
prefix of each conversation, and an anti-join keeps the conversations whose full hash does not match
any proper prefix.

Prefix matching uses only digests. Texts are shuffled once, for rendering, and conversations of any
length are numbered, hashed and rendered in chunks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnull,
    lead,
    length,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spokecast.operators.joins import lookup_join, split_by_group_size
from spokecast.operators.ranking import with_rank, with_running_totals
from spokecast.operators.staging import stage_as_table

_TURN_KEY = ["conversation", "place"]
_HASH_LANES = ["first", "second"]
_PREFIX_KEY = ["position", *(f"{lane}_so_far" for lane in _HASH_LANES)]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, the role to train on, and the maximum number of turns per output row."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    part_turns: int = 512


def _turn_sort_key(turn: Column, role: Column, text: Column) -> Column:
    """Build the key that orders and identifies a turn within its conversation."""
    digest = unhex(md5(concat_ws(":", length(role), role, text)))
    return struct(
        isnull(turn).alias("unnumbered"), turn.alias("turn"), digest.alias("digest")
    )


def _add_turn_keys(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add non-null conversation and turn keys, and fill null roles and texts."""
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    # Match the type the key has after staging, so the join needs no cast or second shuffle.
    key_type = f"struct<no_id: boolean, conv_id: {dict(turns_df.dtypes)['conv_id']}>"
    return turns_df.select(
        struct(isnull("conv_id"), "conv_id").cast(key_type).alias("conversation"),
        _turn_sort_key(col("turn"), role, text).alias("place"),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Return each distinct turn with its ``position`` and the 128-bit hash of the prefix it ends.

    The rolling hash is a running sum with one term per turn, derived from its digest and position.
    A conversation too long for one task can therefore be hashed in chunks and combined from their
    partial sums.
    """
    hash_terms = {
        lane: xxhash64(lit(lane), "position", "place.digest").cast("decimal(20, 0)")
        for lane in _HASH_LANES
    }
    keys_df = turns_df.select(*_TURN_KEY)
    regular_df, oversized_df = split_by_group_size(
        keys_df, keys_df.groupBy("conversation").count(), ["place"]
    )
    window = Window.partitionBy("conversation").orderBy("place")
    prefixes_df = (
        regular_df.repartition("conversation")
        .distinct()
        .withColumn("position", row_number().over(window).cast("long"))
        .withColumns(
            {
                f"{lane}_so_far": F.sum(hash_terms[lane]).over(window)
                for lane in _HASH_LANES
            }
        )
        .withColumn("is_whole", lead("position").over(window).isNull())
    )
    if oversized_df is not None:
        ranked_df = with_rank(
            oversized_df.distinct(), ["conversation"], ["place"], "position"
        )
        sum_exprs = hash_terms | {"turns": lit(1)}
        totals_df = with_running_totals(
            ranked_df, ["conversation"], ["position"], sum_exprs
        )
        flagged_df = totals_df.withColumn(
            "is_whole", col("position") == col("turns_in_all")
        )
        prefixes_df = prefixes_df.union(flagged_df.select(*prefixes_df.columns))
    return prefixes_df


def _filter_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a proper prefix of another.

    Both sides of the join are first reduced to one row per hash, so a common prefix does not
    become a hot key.
    """
    conversations_df = (
        prefixes_df.filter("is_whole")
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conversation").alias("conversation"), count("*").alias("n_copies"))
    )
    proper_prefixes_df = (
        prefixes_df.filter("NOT is_whole").select(*_PREFIX_KEY).distinct()
    )
    return conversations_df.join(
        proper_prefixes_df, _PREFIX_KEY, "left_anti"
    ).selectExpr("conversation", "position AS n_turns", "n_copies")


def _collect_sorted_turns() -> Column:
    """Collect a group's distinct turns into a sorted array.

    Digests do not compress, so they are recomputed instead of shuffled.
    """

    def with_sort_key(turn: Column) -> Column:
        role = turn["role"].alias("role")
        text = turn["text"].alias("text")
        return struct(
            _turn_sort_key(turn["turn"], turn["role"], turn["text"]).alias("place"),
            role,
            text,
        )

    return sort_array(
        transform(collect_set(struct("place.turn", "role", "text")), with_sort_key)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    """Return the rendered text of sorted turns and the character spans of the trained role."""

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(render_body(turn))
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    rendered_turns = transform(
        turns, lambda turn: concat(render_header(turn), render_body(turn))
    )
    return [
        array_join(rendered_turns, "").alias("text"),
        aggregate(turns, initial_acc, accumulate_spans)["spans"].alias("trained_spans"),
    ]


def render_maximal_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer conversation.

    The input has columns ``(conv_id, turn, role, text)``. Conversations are compared by their
    ordered roles and texts, regardless of turn numbers. Among duplicates, the lowest id is kept and
    ``n_copies`` holds their count.

    Returns ``conv_id``, ``part``, ``n_turns`` (for the whole conversation), ``n_copies``, ``text``
    and ``trained_spans``: half-open character ranges covering the trained role's texts and their
    end markers. Each conversation is one row, unless it has more than ``part_turns`` turns, in
    which case it is split into parts numbered from 0. Concatenate the parts in order before use: a
    later part is not a standalone training example and may start with a reply.

    Null texts become empty strings and null roles become ``missing_role``. Turns with a null number
    sort last. Duplicate rows count once, and different turns with the same number are ordered by
    digest. Rows with a null id form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    keyed_df = _add_turn_keys(turns_df, template)
    in_later_part = col("position") > template.part_turns
    later_turn_key = when(in_later_part, col("place"))
    prefixes_df = stage_as_table(
        _compute_prefix_hashes(keyed_df).withColumn("place", later_turn_key)
    )
    later_parts_df = prefixes_df.filter(in_later_part).selectExpr(
        *_TURN_KEY, f"(position - 1) DIV {template.part_turns} AS part"
    )
    parts_df = (
        lookup_join(keyed_df, later_parts_df, _TURN_KEY, "left")
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(_collect_sorted_turns().alias("turns"))
    )
    maximal_parts_df = _filter_maximal_conversations(prefixes_df).selectExpr(
        "*", f"explode(sequence(0, (n_turns - 1) DIV {template.part_turns})) AS part"
    )
    return parts_df.join(maximal_parts_df, ["conversation", "part"]).select(
        "conversation.conv_id",
        "part",
        "n_turns",
        "n_copies",
        *_render_turns(col("turns"), template),
    )
