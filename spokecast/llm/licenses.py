"""Exact and fuzzy matching of license names and notices using diagonal voting.

Each word n-gram in a text is hashed and joined to its positions in the templates. Each hit votes
for a diagonal: the word offset in the text at which the template would start. An exact copy puts
all its votes on one diagonal, while each inserted or deleted word shifts later votes to an adjacent
one. The diagonals around a peak are therefore merged, and the resulting span is verified by its
word-level edit distance to the template.

Each vote includes its context words, which is all that verification needs, so texts are read once
and never shuffled. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from spokecast.llm.license_texts import (
    COMMON_LICENSE_NAMES,
    LICENSE_NOTICES,
    OTHER_LICENSE_NAMES,
)
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage_as_table, stage_with_metrics

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Chunk size in words. Matches are compared only if they overlap the same chunk.
_CHUNK_WORDS = 128


@dataclass(frozen=True)
class LicenseMatchConfig:
    """N-gram and context sizes for license matching.

    ``gram_words`` is the n-gram size; a shorter template is treated as a single n-gram.
    Verification uses ``context_words`` words on each side of a vote. A word outside every vote's
    context is in a region that shares no n-gram with the template, and counts as an edit.
    """

    gram_words: int = 3
    context_words: int = 8

    def __post_init__(self) -> None:
        if self.gram_words < 1 or self.context_words < 0:
            raise ValueError(
                f"Runs need a word, and their context cannot be negative: {self}"
            )


def build_default_templates(
    spark: SparkSession, notice_similarity: float = 0.8
) -> DataFrame:
    """Return the built-in templates. Names must match exactly; notices allow fuzzy matches."""
    templates_by_kind = {
        "common name": (COMMON_LICENSE_NAMES, 1.0),
        "name": (OTHER_LICENSE_NAMES, 1.0),
        "notice": (LICENSE_NOTICES, notice_similarity),
    }
    rows = (
        struct(*map(lit, (label, kind, text, similarity)))
        for kind, (texts, similarity) in templates_by_kind.items()
        for label, text in texts.items()
    )
    templates = spark.range(0, 1, numPartitions=1).select(inline(array(*rows)))
    return templates.toDF("label", "kind", "text", "min_similarity")


def _words(text: str) -> Column:
    """Tokenize a text column, lowercasing only A-Z. ``lower`` is faster but only safe for ASCII."""
    non_null = coalesce(text, lit(""))
    lowercased = when(
        octet_length(non_null) == length(non_null), F.lower(non_null)
    ).otherwise(translate(non_null, string.ascii_uppercase, string.ascii_lowercase))
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _ngram_hash_sql(start: str, width: int) -> str:
    """Build SQL that hashes the n-gram of ``words`` at ``start``, or is null if out of bounds."""
    words = ", ".join(f"words[{start} + {offset}]" for offset in range(width))
    return f"IF({start} >= 0 AND {start} + {width} <= size(words), xxhash64({words}), NULL)"


def _word_to_char_sql(word: str) -> str:
    """Build SQL that encodes a word as one character. Words not in the template share one."""
    code_point = f"65536 + coalesce(array_position(words, {word}), 0)"
    return f"decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32')"


def _prepare_templates(
    templates: DataFrame, config: LicenseMatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return the tokenized templates with ids and thresholds, and their distinct n-gram widths.

    An edit changes at most ``width`` n-grams, so a match has at least ``least_votes`` votes
    (Ukkonen, 1992).
    """
    similarity = expr(
        "least(1D, greatest(0D, coalesce(min_similarity, 1D))) AS min_similarity"
    )
    prepared, metrics = stage_with_metrics(
        templates.filter("label IS NOT NULL")
        .select("label", "kind", similarity, _words("text").alias("words"))
        .filter("size(words) > 0")
        .distinct()
        .selectExpr(
            "monotonically_increasing_id() AS template",
            "label",
            "kind",
            "words",
            f"array_join(transform(words, word -> {_word_to_char_sql('word')}), '') AS spelling",
            f"least(size(words), {config.gram_words}) AS width",
            "int((1 - min_similarity) * size(words) + 1e-9) AS max_edits",
        )
        .withColumn("least_votes", expr("size(words) + 1 - width * (max_edits + 1)")),
        widths=collect_set("width"),
    )
    return prepared, sorted(metrics["widths"]) or [config.gram_words]


def _collect_votes(
    docs: DataFrame, templates: DataFrame, widths: list[int], config: LicenseMatchConfig
) -> DataFrame:
    """Return the votes for each ``row`` id, plus one metadata record with a null ``template``."""
    width_cases = " ".join(
        f"WHEN {width} THEN {_ngram_hash_sql('place', width)}" for width in widths
    )
    template_ngrams = templates.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS place"
    )
    template_ngrams = template_ngrams.selectExpr(
        "template", "place", f"CASE width {width_cases} END AS run"
    )

    context_start = f"greatest(at - {config.context_words}, 0)"
    context_end = f"at + {config.gram_words + config.context_words}"
    hashes = ", ".join(_ngram_hash_sql("at", width) for width in widths)
    doc_ngrams = (
        docs.select("doc_id", _words("text").alias("words"))
        .withColumn("row", monotonically_increasing_id())
        .selectExpr("*", "explode(sequence(-1, size(words) - 1)) AS at")
        .selectExpr("*", f"posexplode(array({hashes})) AS (choice, run)")
        .selectExpr(
            "row",
            "doc_id",
            "size(words) AS n_words",
            "at",
            "run",
            "at < 0 AND choice = 0 AS describes_row",
            f"({context_start} AS first, slice(words, {context_start} + 1, {context_end} - {context_start}) AS words) AS seen",
        )
    )
    joined = lookup_join(
        doc_ngrams, template_ngrams, "run", "left", salt_by=["doc_id", "n_words", "at"]
    )
    return joined.filter("describes_row OR template IS NOT NULL").selectExpr(
        "row",
        "doc_id",
        "n_words",
        "template",
        "place",
        "at - place AS diagonal",
        "IF(describes_row, NULL, seen) AS seen",
    )


def _find_candidate_spans(votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge each peak diagonal with the diagonals within the template's ``max_edits`` of it."""
    diagonals = votes.groupBy("row", "n_words", "template", "diagonal").agg(
        expr("count(1) AS votes"),
        expr("min(place) AS first_place"),
        expr("max(place) AS last_place"),
        expr("collect_list(seen) AS seen"),
    )
    thresholds = templates.select("template", "max_edits", "least_votes")
    # Window frame bounds must be constant, so scale diagonals by each template's edit limit.
    scaled_diagonal = expr("diagonal / (max_edits + 0.5D)")
    window = (
        Window.partitionBy("row", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    aggregations = {
        "peak": "min_by(diagonal, (-votes, diagonal))",
        "opening": "min((first_place, -votes, diagonal))",
        "closing": "max((last_place, votes, diagonal))",
        "all_votes": "sum(votes)",
        "all_seen": "collect_list(seen)",
    }
    return (
        lookup_join(diagonals, thresholds, "template", salt_by=["row"])
        .withColumns(
            {name: expr(sql).over(window) for name, sql in aggregations.items()}
        )
        .filter("diagonal = peak AND all_votes >= least_votes")
        .selectExpr(
            "row",
            "n_words",
            "template",
            "opening",
            "closing",
            "flatten(all_seen) AS seen",
        )
    )


def _best_boundary_sql(boundary: str, candidates: str, start: str, end: str) -> str:
    """Build SQL that picks the candidate ``at`` with the fewest ``edits``.

    Ties resolve to the candidate nearest to ``boundary``.
    """
    edits = f"levenshtein(substr(letters, {start} - starts[0] + 1, {end} - {start}), spelling)"
    return f"array_min(transform({candidates}, at -> ({edits} AS edits, abs(at - {boundary}), at AS at)))"


def _verify_spans(
    spans: DataFrame, templates: DataFrame, config: LicenseMatchConfig
) -> DataFrame:
    """Keep the spans within ``max_edits`` of their template, encoding each word as one character.

    An edit before the first vote or after the last one can shift that boundary of the span, so
    nearby positions are searched for the start and then for the end.
    """

    def boundary_candidates_sql(boundary: str, unmatched_words: str) -> str:
        radius = f"least({unmatched_words}, {config.context_words})"
        lower, upper = (
            f"greatest(0, least({boundary} {sign} {radius}, n_words))" for sign in "-+"
        )
        return f"sequence({lower}, {upper})"

    start = "opening.diagonal"
    end = "(closing.diagonal + size(words))"
    indexed_words = "transform(seen, s -> transform(s.words, (w, i) -> (s.first + i AS at, w AS word)))"
    gap = "(w.at - coalesce(get(known, i - 1).at, starts[0] - 1))"
    encoded_word = (
        f"IF({gap} = 0, '', repeat('?', {gap} - 1) || {_word_to_char_sql('w.word')})"
    )
    encoded_span = f"array_join(transform(known, (w, i) -> {encoded_word}), '')"
    column_exprs = {
        "starts": boundary_candidates_sql(start, "opening.first_place"),
        "ends": boundary_candidates_sql(
            end, "size(words) - width - closing.last_place"
        ),
        "known": f"sort_array(filter(flatten({indexed_words}), w -> w.at >= starts[0]))",
        "letters": f"rpad({encoded_span}, array_max(ends) - starts[0], '?')",
        "head": _best_boundary_sql(start, "starts", "at", end),
        "tail": _best_boundary_sql(end, "ends", "head.at", "at"),
    }
    spans = lookup_join(spans, templates, "template", salt_by=["row"])
    for name, sql in column_exprs.items():
        # A generator is evaluated once per row, however often its column is referenced later.
        spans = spans.withColumn(name, explode(array(expr(sql))))
    return spans.filter("tail.edits <= max_edits").selectExpr(
        "row",
        "bigint(head.at) AS first_word",
        "bigint(tail.at) AS end_word",
        "label",
        "kind",
        "1 - tail.edits / size(words) AS similarity",
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Collect each row's matches in text order, dropping those mostly covered by a better match.

    Any span covering more than half of a match covers its midpoint. Each match is therefore checked
    only in the chunk containing its midpoint, which keeps runtime linear in the number of matches.
    """
    match = struct("first_word", "end_word", "label", "kind", "similarity")
    chunk_ids = f"sequence(first_word DIV {_CHUNK_WORDS}, end_word DIV {_CHUNK_WORDS})"
    midpoint_in_chunk = (
        f"(m.first_word + m.end_word) DIV 2 DIV {_CHUNK_WORDS} = stretch"
    )
    overlap = "least(m.end_word, o.end_word) - greatest(m.first_word, o.first_word)"
    is_better = (
        f"o.similarity > m.similarity AND 2 * ({overlap}) > m.end_word - m.first_word"
    )
    should_keep = f"{midpoint_in_chunk} AND (m.similarity = 1 OR NOT exists(near, o -> {is_better}))"
    return (
        # Repartition by row so both aggregations share a single shuffle.
        verified.repartition("row")
        .withColumn("stretch", explode(expr(chunk_ids)))
        .groupBy("row", "stretch")
        .agg(collect_set(match).alias("near"))
        .groupBy("row")
        .agg(
            expr(
                f"sort_array(flatten(collect_list(filter(near, m -> {should_keep})))) AS matches"
            )
        )
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    config: LicenseMatchConfig = LicenseMatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` in the full text of each row.

    Matching ignores case for A-Z, and words are split on non-alphanumeric ASCII characters.
    ``templates`` has the columns ``label``, ``kind`` (free-form), ``text`` and ``min_similarity``,
    and defaults to ``build_default_templates``. Each match has the half-open range from
    ``first_word`` to ``end_word``, the template's label and kind, and a ``similarity``: 1 minus the
    word edit distance divided by the template's word count. Every occurrence of an exact-match
    template is reported, including overlapping ones. A fuzzy match is dropped if a match with
    higher similarity covers more than half of it; on a tie, both are kept.

    A null text has zero words, and each text is scanned in a single task regardless of length. Rows
    with null or duplicate ids are each scanned and returned. Other columns are ignored, and empty
    input gives empty output. Templates with a null label or no words are ignored, a null
    ``min_similarity`` requires an exact match, and templates are deduplicated.
    """
    if templates is None:
        templates = build_default_templates(docs.sparkSession)
    templates, widths = _prepare_templates(templates, config)
    votes = stage_as_table(_collect_votes(docs, templates, widths, config))
    spans = _find_candidate_spans(votes.filter("template IS NOT NULL"), templates)
    matches = _select_best_matches(_verify_spans(spans, templates, config))
    return lookup_join(
        votes.filter("template IS NULL"), matches, "row", "left"
    ).selectExpr(
        "doc_id", "bigint(n_words) AS n_words", "coalesce(matches, array()) AS matches"
    )
