"""A SentencePiece vocabulary and the lattice of all possible segmentations of words into its pieces."""

from bisect import bisect_right, insort
from functools import cache, cached_property
from itertools import count, pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from crosswave.llm.merges import MergeOrder
from crosswave.llm.texts import (
    from_byte_view,
    byte_view,
    to_list_array,
    offsets_to_text_indices,
)

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Log probability penalty, relative to the rarest piece, for a character that needs byte fallback.
FALLBACK_PENALTY = 10.0
# Penalty for each piece that deviates from a BPE model's merge order. It far outweighs any gain in probability.
DEVIATION_PENALTY = 1000.0
WINDOW_BYTES = 1 << 16
FEW_EDGES = 32
NO_EDGES = (
    np.empty(0, np.int32),
    np.empty(0, np.int32),
    np.empty(0, np.int32),
    np.empty(0),
)


class Vocabulary:
    """The pieces of a model file with their log probabilities, and a byte trie for matching them in text.

    A unigram model provides its own log probabilities. A BPE model has only ranks, which are converted to
    probabilities using Zipf's law and also define `merges`. The model must have byte fallback pieces.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.adds_space = model.normalize("a").startswith(WHITESPACE_MARKER)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte pieces, so it cannot spell every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        text_to_id = {
            model.id_to_piece(piece).replace(WHITESPACE_MARKER, " "): piece
            for piece in normal_ids
        }
        piece_bytes = {piece: text.encode() for text, piece in text_to_id.items()}
        self._is_inner_pair = np.tile(~_is_utf8_char_start(np.arange(256)), (256, 1))
        for pair in {
            pair for encoded in piece_bytes.values() for pair in pairwise(encoded)
        }:
            self._is_inner_pair[pair] = True
        self._build_trie(piece_bytes)
        self.longest = max(4, *map(len, piece_bytes.values()))
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(len(model))], pa.binary()
        )

        scores = np.array([model.get_score(piece) for piece in normal_ids])
        self.merges = None
        if (scores == np.round(scores)).all():
            ranks = np.unique(-scores, return_inverse=True)[1].tolist()
            self.merges = MergeOrder(
                text_to_id, dict(zip(text_to_id, ranks)), len(model)
            )
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.zeros(len(model))
        self.scores[normal_ids] = scores
        self.scores[self.byte_ids[_is_utf8_char_start(np.arange(256))]] = (
            scores.min() - FALLBACK_PENALTY
        )

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie. A node's key is `256 * parent + byte` and its ID is its index in `_nodes`. The root is -1."""
        nodes, terminals = {}, {}
        for piece, encoded in piece_bytes.items():
            node = -1
            for byte in encoded:
                node = nodes.setdefault(256 * node + byte, len(nodes))
            terminals[node] = piece
        self._nodes = pd.Index(list(nodes))
        self._piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(nodes))], np.int32
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into *words* between bytes that are adjacent in no piece. Also return per-text word offsets."""
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = byte_view(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner_pair.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_view(data, boundaries), np.searchsorted(boundaries, offsets)

    def find(self, data: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and ID of every piece that occurs within a word, shortest first."""
        matches = []
        is_char_start = _is_utf8_char_start(data)
        start = char_starts = np.flatnonzero(is_char_start)
        node, length = np.full(len(start), -1), 0
        while len(start):
            node = self._nodes.get_indexer(256 * node + data[start + length])
            start = start[node >= 0]
            node = node[node >= 0]
            length = length + 1
            piece = self._piece_at[node]
            matches.append(
                (start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0])
            )
            can_extend = start + length < word_end[start]
            start, node = start[can_extend], node[can_extend]

        char_index = np.cumsum(is_char_start) - 1
        has_piece = np.zeros(len(char_starts), bool)
        for start, end, _ in matches[:4]:
            has_piece[char_index[start[char_index[start] == char_index[end - 1]]]] = (
                True
            )
        fallback = np.flatnonzero(~has_piece[char_index])
        return tuple(
            map(
                np.concatenate,
                zip((fallback, fallback + 1, self.byte_ids[data[fallback]]), *matches),
            )
        )


class Lattice:
    """The concatenated lattices of a batch of words, after the forward Viterbi pass.

    Nodes are byte positions and edges are pieces. `forward` is the best score from a word's start to a node.
    An edge's `regret` is the score lost by reaching its end node through that edge instead of by the best path.

    The pass processes `WINDOW_BYTES` at a time and keeps the top `ways` edges into each node, since the top `ways`
    paths cannot use any others. This keeps the search exact for words of any length without storing all their edges.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, ways: int = 2):
        data, self.bounds = byte_view(words)
        self.forward = np.append(0.0, np.full(len(data), -np.inf))
        self._vocabulary, self._own_piece = vocabulary, np.full(
            len(self.forward), vocabulary.byte_ids[0]
        )
        windows = [
            _prune_to_top_k_edges(*self._advance(data, low), max(ways, 2))
            for low in range(0, len(data), WINDOW_BYTES)
        ]
        self.start, self.end, self.piece, self.regret = map(
            np.concatenate, zip(NO_EDGES, *windows)
        )

    def _advance(self, data: np.ndarray, low: int) -> tuple[np.ndarray, ...]:
        """Score the nodes in the window after `low` and return the start, end, piece and regret of their in-edges."""
        # Extend the slice back to the start of any piece that ends in the window, and forward to a character's end.
        first = max(low - self._vocabulary.longest, 0)
        last = min(low + WINDOW_BYTES + 3, len(data))
        word_index = offsets_to_text_indices(self.bounds.clip(first, last))
        start, end, piece = self._vocabulary.find(
            data[first:last], self.bounds[1:].clip(max=last)[word_index] - first
        )
        depth = end + first - self.bounds[word_index[start]]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        order = order[
            ((end > low - first) & (end <= low - first + WINDOW_BYTES))[order]
        ]
        start = start[order] + first
        end = end[order] + first
        piece = piece[order]
        depth = depth[order]

        # A word's first node is also the previous word's last node, so node 0 represents all word starts.
        source = np.where(end - start == depth, 0, start)
        score = self._vocabulary.scores[piece]
        depth_offsets = np.flatnonzero(np.diff(depth, prepend=0, append=0))
        tail = depth_offsets[1:][np.diff(depth_offsets) > FEW_EDGES].max(initial=0)
        for edges in starmap(slice, pairwise(depth_offsets[depth_offsets <= tail])):
            self._relax_together(source[edges], end[edges], piece[edges], score[edges])
        self._relax_in_turn(source[tail:], end[tail:], piece[tail:], score[tail:])
        return (
            start.astype(np.int32),
            end.astype(np.int32),
            piece,
            self.forward[end] - (self.forward[source] + score),
        )

    def _relax_together(
        self, source: np.ndarray, end: np.ndarray, piece: np.ndarray, score: np.ndarray
    ) -> None:
        """Relax edges of equal depth in one vectorized step, penalizing merge order deviations in `score` in place."""
        if merges := self._vocabulary.merges:
            is_canonical = merges.stay_apart(self._own_piece[source], piece)
            self._own_piece[end[is_canonical]] = piece[is_canonical]
            score -= DEVIATION_PENALTY * ~is_canonical
        np.maximum.at(self.forward, end, self.forward[source] + score)

    def _relax_in_turn(
        self, source: np.ndarray, end: np.ndarray, piece: np.ndarray, score: np.ndarray
    ) -> None:
        """Relax edges sequentially in the tails of the longest words, where too few share a depth to vectorize."""
        forward, canonical_piece, scores = map(
            memoryview, (self.forward, self._own_piece, score)
        )
        is_canonical = (
            cache(self._vocabulary.merges.pair_stays_apart)
            if self._vocabulary.merges
            else lambda *_: True
        )
        for edge, src_node, dst_node, piece_id in zip(
            count(), *map(memoryview, (source, end, piece))
        ):
            if is_canonical(canonical_piece[src_node], piece_id):
                canonical_piece[dst_node] = piece_id
            else:
                scores[edge] -= DEVIATION_PENALTY
            forward[dst_node] = max(forward[dst_node], forward[src_node] + scores[edge])

    def best_paths(self) -> pa.RecordBatch:
        """Return each word's best `pieces`, their `score`, and the `margin` over the second best (infinite if none)."""
        best_edge = np.full(len(self.forward), -1)
        np.maximum.at(
            best_edge, self.end[self.regret == 0], np.flatnonzero(self.regret == 0)
        )
        alt_edges = np.flatnonzero(best_edge[self.end] != np.arange(len(self.end)))
        min_alt_regret = np.full(len(self.forward), np.inf)
        np.minimum.at(min_alt_regret, self.end[alt_edges], self.regret[alt_edges])

        on_path = np.zeros(len(self.forward), bool)
        word_start = self.bounds[:-1]
        node = self.bounds[1:]
        while len(node):
            on_path[node] = True
            node = self.start[best_edge[node]]
            word_start, node = word_start[node > word_start], node[node > word_start]
        path_nodes = np.flatnonzero(on_path)
        offsets = np.searchsorted(path_nodes, self.bounds, side="right")
        return pa.record_batch(
            {
                "pieces": to_list_array(self.piece[best_edge[path_nodes]], offsets),
                "score": self.forward[self.bounds[1:]],
                "margin": np.minimum.reduceat(min_alt_regret[path_nodes], offsets[:-1]),
            }
        )

    def ranked_paths(
        self, first_word: int, end_word: int, wanted: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the top `wanted` paths through a range of words as (loss relative to the best, pieces per word).

        Runs A* backwards from the last node. A node's forward score is an exact heuristic for the rest of the path,
        so ordering by score plus heuristic is equivalent to ordering by total regret. No expansion is wasted, and the
        queue needs only as many hypotheses as there are paths left to find. Ties go to the one closest to the start.
        `wanted` must not exceed the lattice's `ways`.
        """
        starts, pieces, regrets, edge_offsets = self._edges_by_end
        word_offsets = self.bounds[first_word : end_word + 1].tolist()
        tiebreaker, results = count(), []
        queue = [(0.0, word_offsets[-1], next(tiebreaker), None)]
        while queue:
            loss, node, _, path = queue.pop(0)
            if node > word_offsets[0]:
                for edge in range(edge_offsets[node - 1], edge_offsets[node]):
                    insort(
                        queue,
                        (
                            loss + regrets[edge],
                            starts[edge],
                            next(tiebreaker),
                            (edge, path),
                        ),
                    )
                del queue[wanted - len(results) :]
                continue
            word_pieces = [[] for _ in range(first_word, end_word)]
            while path:
                edge, path = path
                word_pieces[bisect_right(word_offsets, starts[edge]) - 1].append(
                    pieces[edge]
                )
            results.append((loss, word_pieces))
        return results

    @cached_property
    def _edges_by_end(self) -> list[memoryview]:
        order = np.argsort(self.end, kind="stable")
        edge_offsets = np.cumsum(np.bincount(self.end, minlength=len(self.forward)))
        return list(
            map(
                memoryview,
                (
                    self.start[order],
                    self.piece[order],
                    self.regret[order],
                    edge_offsets,
                ),
            )
        )


def _prune_to_top_k_edges(
    start: np.ndarray, end: np.ndarray, piece: np.ndarray, regret: np.ndarray, ways: int
) -> list[np.ndarray]:
    """Keep the top `ways` edges into each node, preserving edge order. Ties go to the longer piece."""
    node = end - end.min(initial=np.iinfo(end.dtype).max)
    candidates = np.flatnonzero(np.bincount(node)[node] > ways)
    ranked = candidates[
        np.lexsort((start[candidates], regret[candidates], end[candidates]))
    ]
    to_drop = ranked[ways:][end[ranked[ways:]] == end[ranked[:-ways]]]
    return [np.delete(values, to_drop) for values in (start, end, piece, regret)]


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
