"""Tests that the automaton's token counts match greedy WordPiece tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from spokecast.llm import queries
from spokecast.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from spokecast.llm.tokenization import get_vocabulary_path
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    fold_case,
    sort_rows,
    read_table_rows,
    split_words,
)


def greedy_count(word, pieces):
    """Count tokens by brute-force longest match. Return 0 if the word cannot be tokenized."""
    max_length, start, count = max(map(len, pieces), default=0), 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(start + 1, min(len(word), start + max_length) + 1)
        start = max(
            (end for end in ends if prefix + word[start:end] in pieces), default=None
        )
        if start is None:
            return 0
        count += 1
    return count


PIECE = st.tuples(
    st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(PIECE, max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=5),
)
def test_automaton_matches_brute_force(pieces, words):
    automaton = LongestMatchAutomaton(pieces)
    for word in words:
        assert automaton.count(word.encode()) == greedy_count(word, pieces)


@pytest.mark.parametrize(
    ("word", "count"), [("abcdz", 4), ("abcdx", 1), ("abcdy", 3), ("abcd", 0)]
)
def test_failed_long_match_emits_multiple_tokens(word, count):
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert automaton.count(word.encode()) == count


def test_sample_counts_match_wordpiece_tokenizer(spark, sample_dir):
    pieces = [
        "[UNK]",
        *read_word_pieces(get_vocabulary_path(queries.COUNTING_VOCABULARY)),
    ]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = [
            token.id for word in split_words(text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(token_ids), token_ids.count(0))
        )
    assert collect_sorted(queries.word_piece_counts(spark, sample_dir)) == sorted(
        expected
    )


def test_handles_edge_case_and_empty_input(odd_docs, no_docs, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "\n".join("one the z w ##z ##zzz ##1 ##2 ##21".split())
    )
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    expected = []
    for doc_id, text in EDGE_CASE_TEXTS:
        counts = [greedy_count(word, pieces) for word in split_words(fold_case(text))]
        expected.append(
            (doc_id, (len(counts), sum(counts) + counts.count(0), counts.count(0)))
        )
    counts_col = count_tokens("text", pieces, lower=True)
    assert collect_sorted(odd_docs.select("doc_id", counts_col)) == sort_rows(expected)
    assert no_docs.select(counts_col).collect() == []
