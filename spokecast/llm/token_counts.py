"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each list of
failure pops replaced by its length.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from spokecast.llm.texts import MEGABYTE, index_words, segment_sum, text_udf

CONTINUATION_PREFIX = "##"

_WORD_START_MARK = "▁"
_BLOCK_BYTES = 48 * MEGABYTE

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_START, _INSIDE, _NOWHERE = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece model.

    For a model, pieces with the word-start marker become word-initial pieces and the rest become
    continuation pieces. Single characters can do both. Control, unknown and byte pieces are skipped.
    """
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix(_WORD_START_MARK)
        if stripped and _WORD_START_MARK not in stripped:
            pieces.add(
                CONTINUATION_PREFIX + stripped if stripped == piece else stripped
            )
            if len(stripped) == 1:
                pieces.add(stripped)
    return sorted(pieces)


class LongestMatchAutomaton:
    """A byte-level vocabulary trie with failure links.

    When the next byte has no edge, longest-match tokenization emits ``_popped[node]`` tokens and
    resumes from ``_failure[node]``, the node for the suffix those tokens do not cover. Matching
    never backtracks over the input.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self._edges: dict[int, int] = {}
        depths, terminal_nodes = [0, 0], set()
        for piece in pieces:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INSIDE if is_continuation else _START
            for byte in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ).encode():
                child = self._edges.setdefault(node << 8 | byte, len(depths))
                if child == len(depths):
                    depths.append(depths[node] + 1)
                node = child
            terminal_nodes.add(node)

        self._failure = [_NOWHERE] * len(depths)
        self._popped = [0] * len(depths)
        for edge, node in sorted(self._edges.items(), key=lambda item: depths[item[1]]):
            if node in terminal_nodes:
                self._failure[node], self._popped[node] = _INSIDE, 1
            else:
                self._link(node, *divmod(edge, 256))

    def _link(self, node: int, parent: int, byte: int) -> None:
        """Set the failure link and pop count by following the parent's links to an edge for ``byte``."""
        fallback = self._failure[parent]
        popped = self._popped[parent]
        while fallback != _NOWHERE and (fallback << 8 | byte) not in self._edges:
            fallback, popped = self._failure[fallback], popped + self._popped[fallback]
        if fallback != _NOWHERE:
            self._failure[node], self._popped[node] = (
                self._edges[fallback << 8 | byte],
                popped,
            )

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        get_child = self._edges.get
        failure = self._failure
        popped = self._popped
        node, n_tokens = _START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_tokens = failure[node], n_tokens + popped[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node != _INSIDE:
            node, n_tokens = failure[node], n_tokens + popped[node]
            if node == _NOWHERE:
                return 0
        return n_tokens


def _count_block(
    automaton: LongestMatchAutomaton, lower: bool, texts: pa.Array
) -> pa.Array:
    words = index_words(texts, lower)
    tokens_per_word = np.fromiter(
        map(automaton.count, words.distinct.to_pylist()), np.int32
    )[words.ids]
    n_unknown = segment_sum(tokens_per_word == 0, words.bounds)
    counts = [
        np.diff(words.bounds),
        segment_sum(tokens_per_word, words.bounds) + n_unknown,
        n_unknown,
    ]
    return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens", "n_unknown"])


def count_tokens(
    text: Column | str, pieces: Iterable[str], lower: bool = False
) -> Column:
    """Return a struct column of ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text.

    Words are split on whitespace and have no length limit. A word that cannot be tokenized counts
    as a single unknown token. ``lower`` lowercases ASCII letters first. Null and empty texts yield
    zeros. The result depends only on the text, so duplicate rows get identical counts and other
    columns are unaffected, whatever their names. An empty DataFrame produces no counts.
    """
    count_fn = partial(_count_block, LongestMatchAutomaton(pieces), lower)
    return text_udf(
        count_fn, "n_words long, n_tokens long, n_unknown long", _BLOCK_BYTES
    )(text)
