"""Token counting with a unigram model (Kudo, 2018), using Viterbi segmentation memoized in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie and computes the forward score of each shared prefix only once.

Ordinary words form a wide, shallow trie, where scoring is vectorized per level. The few very long words form a
deep, narrow trie, which is scored node by node. Both implementations return the same results for any word.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from reliefledger.llm.batches import (
    TokenizedBatch,
    with_batch_columns,
    lengths_to_offsets,
)

# SentencePiece's start-of-word marker.
WORD_START = "▁"
# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# A task resets its deep trie at this many nodes, even mid-word. Resets cost time but do not affect token counts.
MAX_TRIE_NODES = 2**20
# Pre-tokens of up to this many characters go into the shallow trie.
SHALLOW_LEVELS = 64

_CODE_POINT_BITS = 21
# The smallest code points that take one, two, three and four bytes in UTF-8.
_UTF8_WIDTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
# Larger chunks of text share more prefixes. This size fits a whole batch.
_COUNT_CHUNK_BYTES = 5 * 2**20


def count_tokens(
    docs: DataFrame,
    scores: Mapping[str, float],
    *,
    max_trie_nodes: int = MAX_TRIE_NODES,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``log_prob`` for each text's most probable segmentation, without a shuffle.

    ``scores`` maps pieces to log-probabilities. A pre-token is ``WORD_START`` plus a word delimited by ASCII
    whitespace, with no normalization. Out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties
    between segmentations are broken by fewest tokens. Null or blank text gets 0 in all three columns.

    Long texts and words are not truncated. All rows are preserved, including duplicates, and existing columns
    with any of the three names are overwritten. Empty input returns an empty DataFrame.
    """
    shallow_trie = LevelTrie(scores)
    deep_trie = ForwardTrie(scores, max_trie_nodes)

    def compute_token_stats(texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedBatch.of(texts)
        pre_tokens = pc.utf8_replace_slice(words.distinct, 0, 0, WORD_START)
        is_short = pc.utf8_length(pre_tokens).to_numpy() <= SHALLOW_LEVELS
        log_probs = np.zeros(len(pre_tokens))
        counts = np.zeros(len(pre_tokens), np.int64)
        log_probs[is_short], counts[is_short] = shallow_trie.insert_all(
            pre_tokens.filter(is_short)
        )
        for index in np.flatnonzero(~is_short):
            log_probs[index], counts[index] = deep_trie.insert(
                pre_tokens[index].as_py()
            )
        return {
            "n_words": words.counts,
            "n_tokens": words.total(counts),
            "log_prob": words.total(log_probs, float),
        }

    return with_batch_columns(
        docs,
        text,
        compute_token_stats,
        "n_words long, n_tokens long, log_prob double",
        _COUNT_CHUNK_BYTES,
    )


def read_piece_scores(path: str, *, ranked: bool = False) -> dict[str, float]:
    """Load the normal (non-special) pieces of a SentencePiece model with their log-probabilities.

    A unigram model stores log-probabilities, but a BPE model stores only a frequency order. With ``ranked``,
    probabilities are derived from the ranks using Zipf's law, so token counts only approximate those of BPE.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    if not ranked:
        return {model.id_to_piece(index): model.get_score(index) for index in piece_ids}
    harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
    return {
        model.id_to_piece(index): -math.log(rank * harmonic_sum)
        for rank, index in enumerate(piece_ids, 1)
    }


class _TrieLevel(NamedTuple):
    """The nodes at one depth: their code points, parent indices, and their parents' scores and token counts."""

    codes: np.ndarray
    parents: np.ndarray
    scores_before: np.ndarray
    counts_before: np.ndarray


class LevelTrie:
    """A trie of pre-tokens built breadth-first, with each level scored in one vectorized step."""

    def __init__(self, scores: Mapping[str, float]):
        suffixes = _build_suffix_scores(scores)
        suffix_ids = {
            suffix: suffix_id for suffix_id, suffix in enumerate(["", *suffixes])
        }
        keys = np.array(
            [
                suffix_ids[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
                for suffix in suffixes
            ],
            np.int64,
        )
        order = np.argsort(keys)
        # Append a sentinel transition key to keep binary search results in bounds.
        self._steps = np.append(keys[order], np.iinfo(np.int64).max)
        self._targets = np.append(order + 1, 0)
        self._ending_scores = np.array([-math.inf, *suffixes.values()])
        self._unknown = _unknown_score(scores)

    def insert_all(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count at each pre-token's terminal node."""
        terminal_scores = np.zeros(len(pre_tokens))
        terminal_counts = np.zeros(len(pre_tokens), np.int64)
        for scores, counts, finished, terminals in self.levels(pre_tokens):
            terminal_scores[finished], terminal_counts[finished] = (
                scores[terminals],
                counts[terminals],
            )
        return terminal_scores, terminal_counts

    def levels(
        self, pre_tokens: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (node scores, token counts, finished pre-token indices, their terminal nodes) for each level."""
        offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        codes = np.frombuffer(
            "".join(pre_tokens.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        # Sort so that pre-tokens sharing a node are adjacent.
        active = pc.sort_indices(pre_tokens).to_numpy().astype(np.intp)
        active = active[np.diff(offsets)[active] > 0]
        positions, ends, nodes = (
            offsets[active],
            offsets[active + 1],
            np.zeros(len(active), np.int64),
        )
        scores = np.zeros(1)
        counts = np.zeros(1, np.int64)
        levels = []
        while len(active):
            is_new = (
                np.diff(nodes << _CODE_POINT_BITS | codes[positions], prepend=-1) != 0
            )
            parents = nodes[is_new]
            levels.append(
                _TrieLevel(
                    codes[positions[is_new]], parents, scores[parents], counts[parents]
                )
            )
            scores, counts = self._score_last(levels)
            nodes, positions = np.cumsum(is_new) - 1, positions + 1
            is_finished = positions == ends
            yield scores, counts, active[is_finished], nodes[is_finished]
            active, positions, ends, nodes = (
                values[~is_finished] for values in (active, positions, ends, nodes)
            )

    def _score_last(
        self, levels: Sequence[_TrieLevel]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the last level by traversing each node's ancestors while the path matches a suffix of some piece."""
        last = levels[-1]
        suffix_ids = self._lengthen(0, last.codes)
        is_piece = self._ending_scores[suffix_ids] > -math.inf
        best_scores = last.scores_before + np.where(
            is_piece, self._ending_scores[suffix_ids], self._unknown
        )
        best_counts = last.counts_before + np.where(
            is_piece,
            1,
            np.searchsorted(_UTF8_WIDTH_BOUNDARIES, last.codes, side="right"),
        )
        nodes = np.arange(len(suffix_ids))
        ancestors = last.parents
        for level in reversed(levels[:-1]):
            active = np.flatnonzero(suffix_ids)
            if not len(active):
                break
            nodes = nodes[active]
            ancestors = ancestors[active]
            suffix_ids = self._lengthen(suffix_ids[active], level.codes[ancestors])
            scores = level.scores_before[ancestors] + self._ending_scores[suffix_ids]
            counts = level.counts_before[ancestors] + 1
            improved = np.flatnonzero(
                (scores > best_scores[nodes])
                | ((scores == best_scores[nodes]) & (counts < best_counts[nodes]))
            )
            best_scores[nodes[improved]], best_counts[nodes[improved]] = (
                scores[improved],
                counts[improved],
            )
            ancestors = level.parents[ancestors]
        return best_scores, best_counts

    def _lengthen(self, suffix_ids: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        """Prepend a character to each suffix and return the new suffix IDs, or 0 where no piece has that suffix."""
        keys = np.int64(suffix_ids) << _CODE_POINT_BITS | codes
        indices = np.searchsorted(self._steps, keys)
        return np.where(self._steps[indices] == keys, self._targets[indices], 0)


class ForwardTrie:
    """A trie in which each node holds the score and the token count of its prefix's best segmentation."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES):
        self._endings = _build_suffix_scores(scores)
        self._unknown = _unknown_score(scores)
        self._longest = max(map(len, scores), default=1)
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])

    def __len__(self) -> int:
        """Return the number of cached prefixes."""
        return len(self._children)

    def insert(self, pre_token: str) -> tuple[float, int]:
        """Insert a pre-token and return its score and token count. Only uncached prefixes are computed."""
        children, node, path = self._children, 0, []
        for end, code in enumerate(map(ord, pre_token), 1):
            path.append(node)
            node = children.get(node << _CODE_POINT_BITS | code)
            if node is None:
                if len(children) >= self._max_nodes:
                    path = self._start_afresh(path[-self._longest :])
                node = children[path[-1] << _CODE_POINT_BITS | code] = self._add_node(
                    pre_token, end, path
                )
        return self._scores[node], self._counts[node]

    def _add_node(self, pre_token: str, end: int, path: list[int]) -> int:
        """Score ``pre_token[:end]`` and return its node ID. ``path`` ends with the nodes of the shorter prefixes."""
        suffix_scores = self._endings
        scores = self._scores
        counts = self._counts
        best_score, best_count = -math.inf, 0
        if suffix_scores.get(pre_token[end - 1], best_score) == best_score:
            best_score = scores[path[-1]] + self._unknown
            best_count = counts[path[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            prefix_node = path[start - end]
            score = scores[prefix_node] + piece_score
            if score > best_score or (
                score == best_score and counts[prefix_node] + 1 < best_count
            ):
                best_score = score
                best_count = counts[prefix_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1

    def _start_afresh(self, retained_nodes: list[int]) -> list[int]:
        """Reset the trie to the root and the nodes where a piece can still start. Return those nodes' new IDs."""
        self._children.clear()
        self._scores = array("d", (self._scores[node] for node in [0, *retained_nodes]))
        self._counts = array("q", (self._counts[node] for node in [0, *retained_nodes]))
        return list(range(1, len(retained_nodes) + 1))


def _build_suffix_scores(scores: Mapping[str, float]) -> dict[str, float]:
    """Map pieces to their scores and their other suffixes to -inf, so a backward search can stop at the first miss."""
    return {
        piece[start:]: -math.inf for piece in scores for start in range(1, len(piece))
    } | dict(scores)


def _unknown_score(scores: Mapping[str, float]) -> float:
    return min(scores.values(), default=0.0) - UNKNOWN_PENALTY
