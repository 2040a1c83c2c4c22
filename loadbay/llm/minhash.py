"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021).

Classic MinHash needs one permutation per signature coordinate. C-MinHash applies an initial
permutation to the shingles once, and coordinate k is their minimum under a second permutation
circularly shifted by k positions. All coordinates of a shingle are thus contiguous in one table.

Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle is represented by
a 64-bit hash of its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loadbay.functions import ColumnOrName
from loadbay.llm.arrays import (
    dictionary_encode_words,
    list_array,
    lengths_to_offsets,
    batched_text_udf,
)

# Entries per permutation table. Each task generates both tables (32 MiB in total) from the seed.
PERMUTATION_SIZE = 1 << 22

SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash with configurable shingling and LSH banding.

    With the default bands, the false negative rate at Jaccard similarity 0.8 is 1 in 20 million.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant one, padded with its start to wrap around."""
        rng = np.random.default_rng(self.seed)
        indices = np.arange(PERMUTATION_SIZE, dtype=np.uint32)
        initial_perm = rng.permutation(indices)
        circulant_perm = rng.permutation(indices)
        return initial_perm, np.concatenate(
            (circulant_perm, circulant_perm[: self.bands * self.band_rows - 1])
        )

    def signature(
        self, shingles: np.ndarray, initial_perm: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Compute a set's signature, given sliding windows over the circulant permutation as ``shifts``."""
        min_hashes = np.full(shifts.shape[1], PERMUTATION_SIZE, np.uint32)
        indices = initial_perm[shingles & (PERMUTATION_SIZE - 1)]
        for start in range(0, len(indices), SHINGLES_PER_BATCH):
            min_hashes = np.minimum(
                min_hashes,
                shifts[indices[start : start + SHINGLES_PER_BATCH]].min(axis=0),
            )
        return min_hashes

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted distinct shingles. A text with too few words forms one shingle."""
        words, rows, codes = dictionary_encode_words(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(words)
        )

        # Zero-pad between texts so that a short text still fills a shingle.
        padding = self.shingle_words - 1
        padded = np.zeros(len(rows) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(rows)) + padding * rows] = word_hashes[codes]
        shingles = _combine_hashes(
            padded[offset : len(padded) - padding + offset]
            for offset in range(padding + 1)
        )
        word_counts = np.bincount(rows, minlength=len(texts))
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - padding, 1), 0
        )
        for start, size in zip(
            lengths_to_offsets(word_counts + padding).tolist(), shingle_counts.tolist()
        ):
            ordered = np.sort(shingles[start : start + size])
            yield np.concatenate(
                (ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            )

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of a text's shingle count, shingle set digest and LSH bucket per band."""
        cached_permutations: list[np.ndarray] = []

        def sketch_texts(texts: pa.Array) -> pa.Array:
            if not cached_permutations:
                cached_permutations.extend(self.permutations())
            initial_perm, circulant_perm = cached_permutations
            shifts = sliding_window_view(circulant_perm, self.bands * self.band_rows)
            sets = list(self.shingle_sets(texts))
            signatures = np.array(
                [self.signature(shingles, initial_perm, shifts) for shingles in sets],
                np.uint64,
            )
            band_ids = np.tile(np.arange(self.bands, dtype=np.uint64), len(sets))
            buckets = _combine_hashes(
                [band_ids, *signatures.reshape(-1, self.band_rows).T]
            )
            fields = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "buckets": list_array(buckets, np.full(len(sets), self.bands)),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        schema = "n_shingles: bigint, digest: binary, buckets: array<bigint>"
        return batched_text_udf(sketch_texts, f"struct<{schema}>")(text)

    def full_set(self, text: ColumnOrName) -> Column:
        """Return all distinct shingles of a text."""

        def shingle_texts(texts: pa.Array) -> pa.Array:
            sets = list(self.shingle_sets(texts))
            return list_array(
                np.concatenate(sets), np.array([len(shingles) for shingles in sets])
            )

        return batched_text_udf(shingle_texts, "array<bigint>")(text)


def _combine_hashes(columns: Iterator[np.ndarray] | list[np.ndarray]) -> np.ndarray:
    """Hash several columns of 64-bit values into one, using the SplitMix64 mixing steps."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = hashes + column
        hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 31
    return hashes.view(np.int64)
