"""N-best segmentation of texts over a SentencePiece lattice.

A forward Viterbi pass computes the best score up to each position. A backward A* search extends
paths from the end, ranking each by its own score plus the forward score at its current position.
This heuristic is exact, so complete paths are produced in score order (Soong and Huang, 1991).

No piece spans two words, so the forward pass runs once over the distinct words of a batch. The n
best paths of a text differ from its best path only in the n - 1 words with the smallest score gap
to their second-best path, so the search visits only those words.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loadbay.llm.arrays import (
    unpack_binary_array,
    split_into_words,
    flag_run_starts,
    list_array,
    lengths_to_offsets,
    lengths_to_indices,
)
from loadbay.llm.encoders import SPACE_MARKER, pieces_respect_word_boundaries

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Large enough for efficient vectorisation, small enough to fit in the CPU cache.
WORDS_PER_BATCH = 4096

NO_PIECE = -1
CODE_POINT_BITS = 21


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model with its non-special pieces indexed in a trie.

    Attributes:
        processor: The SentencePiece model.
        steps: The key of each non-root trie node: parent index (high bits), last character (low bits).
        piece_at: The id of the piece that ends at each node, or ``NO_PIECE``.
        scores: The score of each id, with negative infinity at ``NO_PIECE``.
        longest: The maximum piece length in characters.
        byte_ids: The id of each byte; empty if the model has no byte fallback.
        has_words: Whether pieces respect word boundaries (a space following a word).
    """

    processor: SentencePieceProcessor
    steps: pd.Index
    piece_at: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    has_words: bool


def load_vocabulary(path: str) -> PieceVocabulary:
    """Load a SentencePiece model. Scores are used as is, even if they are a BPE model's ranks."""
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [
        id_
        for id_ in range(len(processor))
        if not any(check(id_) for check in special_checks)
    ]
    pieces = processor.id_to_piece(normal_ids)
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for character in piece:
            node = transitions.setdefault(
                node << CODE_POINT_BITS | ord(character), len(transitions) + 1
            )
        terminal_nodes.append(node)
    piece_at = np.full(
        len(transitions) + 1, NO_PIECE, np.min_scalar_type(-len(processor))
    )
    piece_at[terminal_nodes] = normal_ids
    scores = np.array([*map(processor.get_score, range(len(processor))), -np.inf])
    scores[processor.unk_id()] = scores[normal_ids].min() - UNKNOWN_PENALTY
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    return PieceVocabulary(
        processor,
        pd.Index(list(transitions)),
        piece_at,
        scores,
        max(map(len, pieces)),
        np.array(byte_ids if all(map(processor.is_byte, byte_ids)) else [], np.int32),
        pieces_respect_word_boundaries(processor, " "),
    )


def best_segmentations(
    texts: pa.Array, vocabulary: PieceVocabulary, n_best: int
) -> pa.ListArray:
    """Return the score and token ids of up to ``n_best`` segmentations per text, best first."""
    words, word_counts = _words(texts, vocabulary)
    codes = words.indices.to_numpy()
    lattice = _Lattice(*unpack_binary_array(words.dictionary, "<i4"), vocabulary)
    best_paths = lattice.best_paths().take(words.indices)
    symbols = best_paths.values.to_numpy()
    symbol_offsets = best_paths.offsets.to_numpy()
    word_scores = lattice.forward[lattice.last][codes]
    score_gaps = lattice.regret[lattice.last][codes]

    scores = []
    lengths = []
    path_counts = []
    segments = []
    word_offsets = lengths_to_offsets(word_counts).tolist()
    for text_start, text_end in zip(word_offsets, word_offsets[1:]):
        candidate_words = text_start + _smallest_k_indices(
            score_gaps[text_start:text_end], n_best - 1
        )
        fixed_starts = symbol_offsets[[text_start, *(candidate_words + 1)]].tolist()
        fixed_ends = symbol_offsets[[*candidate_words, text_end]].tolist()
        fixed_segments = [
            symbols[start:stop] for start, stop in zip(fixed_starts, fixed_ends)
        ]
        best_score = word_scores[text_start:text_end].sum()
        paths = list(islice(lattice.search_backward(codes[candidate_words]), n_best))
        for cost, word_paths in paths:
            path = [
                fixed_segments[0],
                *(
                    part
                    for pair in zip(word_paths, fixed_segments[1:])
                    for part in pair
                ),
            ]
            segments += path
            lengths.append(sum(map(len, path)))
            scores.append(best_score - cost)
        path_counts.append(len(paths))
    ids = _paths_to_ids(
        np.concatenate(segments, dtype=np.int32), np.array(lengths), vocabulary
    )
    return list_array(
        pa.StructArray.from_arrays([np.array(scores), ids], ["score", "ids"]),
        path_counts,
    )


class _Lattice:
    """Lattices and forward-pass scores for the words concatenated in ``characters``.

    A path is a list of symbols: piece ids, or bitwise complements of unknown characters.

    Attributes:
        first, last: The position of each word's first and last character.
        pieces: The id of the piece ending at each position, indexed by [length - 1, position].
        forward: The best score of the word up to and including each position.
        regret: The score gap between the best and second-best paths to each position.
    """

    def __init__(
        self, characters: np.ndarray, lengths: np.ndarray, vocabulary: PieceVocabulary
    ):
        self._characters = characters
        self._scores = vocabulary.scores
        self._unknown = vocabulary.processor.unk_id()
        self.first = lengths_to_offsets(lengths)[:-1]
        self.last = self.first + lengths - 1
        shape = vocabulary.longest, len(characters)
        self.pieces = np.full(shape, NO_PIECE, vocabulary.piece_at.dtype)
        self.forward = np.zeros(len(characters))
        self.regret = np.zeros(len(characters))
        self._best_length = np.zeros(len(characters), np.int16)
        has_next = np.ones(len(characters), bool)
        has_next[self.last] = False
        for start in range(0, len(lengths), WORDS_PER_BATCH):
            word_starts, word_lengths = (
                array[start : start + WORDS_PER_BATCH]
                for array in (self.first, lengths)
            )
            longest_first = np.argsort(-word_lengths, kind="stable")
            self._find_pieces(
                np.arange(word_starts[0], word_starts[-1] + word_lengths[-1]),
                has_next,
                vocabulary,
            )
            self._run_forward(word_starts[longest_first], word_lengths[longest_first])

    def best_paths(self) -> pa.ListArray:
        """Backtrack to recover the Viterbi path of each word."""
        on_path = np.zeros(len(self._characters), bool)
        position, word_starts = self.last, self.first
        while len(position):
            on_path[position] = True
            position = position - self._best_length[position]
            position, word_starts = (
                position[position >= word_starts],
                word_starts[position >= word_starts],
            )
        piece_ends = np.flatnonzero(on_path)
        ids = self.pieces[self._best_length[piece_ends] - 1, piece_ends]
        symbols = np.where(ids == self._unknown, ~self._characters[piece_ends], ids)
        return list_array(
            symbols, np.diff(piece_ends.searchsorted(self.last, "right"), prepend=0)
        )

    def search_backward(
        self, words: np.ndarray
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through ``words``, best first, as (gap to the best score, per-word paths).

        Ties are broken in favour of the longest partial path, so they do not widen the search.
        """
        word_starts = self.first[words].tolist()
        word_ends = [*self.last[words].tolist(), 0]
        tiebreaker = count()
        frontier = [
            (0.0, len(words) - 1, word_ends[len(words) - 1], next(tiebreaker), None)
        ]
        while frontier:
            cost, word, position, _, suffix = heapq.heappop(frontier)
            if word < 0:
                paths = [[] for _ in word_starts]
                while suffix:
                    word, symbol, suffix = suffix
                    paths[word].append(symbol)
                yield cost, paths
                continue
            best_score = self.forward.item(position)
            for length, id_ in enumerate(self.pieces[:, position].tolist(), 1):
                if id_ == NO_PIECE:
                    continue
                prev_position = position - length
                in_word = prev_position >= word_starts[word]
                estimate = (
                    self.forward.item(prev_position) if in_word else 0.0
                ) + self._scores.item(id_)
                symbol = (
                    ~self._characters.item(position) if id_ == self._unknown else id_
                )
                state = (
                    (word, prev_position)
                    if in_word
                    else (word - 1, word_ends[word - 1])
                )
                path = (word, symbol, suffix)
                heapq.heappush(
                    frontier,
                    (cost + (best_score - estimate), *state, next(tiebreaker), path),
                )

    def _find_pieces(
        self, position: np.ndarray, has_next: np.ndarray, vocabulary: PieceVocabulary
    ) -> None:
        """Traverse the trie from all given positions at once, stopping at the end of each word."""
        node = np.zeros_like(position)
        for length in range(vocabulary.longest):
            transition = node << CODE_POINT_BITS | self._characters.take(position)
            node = vocabulary.steps.get_indexer(transition) + 1
            self.pieces[length].put(position, vocabulary.piece_at.take(node))
            active = np.flatnonzero((node > 0) & has_next.take(position))
            position = position.take(active) + 1
            node = node.take(active)
        self.pieces[0, self.pieces[0] == NO_PIECE] = self._unknown

    def _run_forward(self, word_starts: np.ndarray, lengths: np.ndarray) -> None:
        """Run the Viterbi pass one character at a time. Words must be sorted longest first."""
        piece_lengths = np.arange(1, len(self.pieces) + 1, dtype=np.int16)[:, None]
        # Each word's best prefix score for every possible length of the final piece.
        prefix_scores = np.zeros((1, len(word_starts)))
        for depth, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            position = word_starts[:num_active] + depth
            prefix_scores = prefix_scores[:, :num_active]
            totals = prefix_scores + self._scores.take(
                self.pieces[: len(prefix_scores)].take(position, axis=1)
            )
            best_score = totals.max(axis=0)
            best_length = (
                (totals == best_score) * piece_lengths[: len(prefix_scores)]
            ).max(axis=0)
            totals[best_length - 1, np.arange(num_active)] = -np.inf
            prefix_gap = np.where(
                best_length > depth, np.inf, self.regret.take(position - best_length)
            )
            self.regret[position] = np.minimum(
                best_score - totals.max(axis=0), prefix_gap
            )
            self.forward[position], self._best_length[position] = (
                best_score,
                best_length,
            )
            prefix_scores = np.vstack(
                (best_score, prefix_scores[: len(piece_lengths) - 1])
            )


def _words(
    texts: pa.Array, vocabulary: PieceVocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalise the texts and return their words in UTF-32 and the word count per text."""
    normalised = [vocabulary.processor.normalize(text) for text in texts.to_pylist()]
    characters = np.frombuffer("".join(normalised).encode("utf-32-le"), "<i4")
    is_word_start = (
        flag_run_starts(characters == ord(SPACE_MARKER)) & vocabulary.has_words
    )
    return split_into_words(
        characters, np.array([len(text) for text in normalised]), is_word_start
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if k >= len(values):
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[values[candidates].argsort(kind="stable")[:k]])


def _paths_to_ids(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: PieceVocabulary
) -> pa.ListArray:
    """Convert paths to ids. Unknown characters use byte fallback if available, else the unknown id."""
    unknown_indices = np.flatnonzero(symbols < 0)
    if not len(vocabulary.byte_ids):
        symbols[unknown_indices] = vocabulary.processor.unk_id()
        return list_array(symbols, lengths)
    code_points = (~symbols[unknown_indices]).astype("<i4")
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    char_indices, byte_offsets = lengths_to_indices(
        np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
    )
    symbols[unknown_indices] = vocabulary.byte_ids[utf8[byte_offsets == 0]]
    insert_after = unknown_indices[char_indices[byte_offsets > 0]]
    if len(insert_after):
        symbols = np.insert(
            symbols, insert_after + 1, vocabulary.byte_ids[utf8[byte_offsets > 0]]
        )
    return list_array(
        symbols,
        lengths + np.diff(insert_after.searchsorted(lengths_to_offsets(lengths))),
    )
