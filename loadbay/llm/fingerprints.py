"""Document fingerprinting with content-defined chunking (Xia et al., "FastCDC", 2016).

A rolling gear hash of the last few bytes determines chunk boundaries, so inserting or removing text
changes only nearby chunks. Chunking is normalised: a boundary is four times less likely than usual
before the target size and four times more likely after it, which narrows the size distribution.

A fingerprint is the sorted set of a text's chunks. Each is packed into a bigint (digest in the high
48 bits, length in the low 16) so that Spark's built-in array functions can compare fingerprints.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from loadbay.functions import ColumnOrName
from loadbay.llm.arrays import (
    unpack_binary_array,
    list_array,
    lengths_to_offsets,
    batched_text_udf,
)

# Window size in bytes: each byte shifts the 16-bit gear hash by one bit.
HASH_WINDOW = 16
NORMALIZATION_LEVEL = 4
LENGTH_MASK = 0xFFFF

_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in UTF-8 bytes."""

    smallest: int = 16
    target: int = 48
    largest: int = 256

    def __post_init__(self):
        if (
            not HASH_WINDOW
            <= self.smallest
            <= self.target
            <= self.largest
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must ascend within {HASH_WINDOW} to {LENGTH_MASK}: {self}"
            )

    def chunk(self, texts: pa.Array) -> pa.ListArray:
        """Return the packed chunks of each text, in order."""
        data, lengths = unpack_binary_array(texts, np.uint8)
        text_ends = lengths_to_offsets(lengths)
        boundaries = self._cuts(_gear_hashes(data), text_ends.tolist())
        raw_bytes = data.tobytes()
        digests = [
            xxh3_64_intdigest(raw_bytes[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        boundaries = np.array(boundaries)
        packed = np.array(digests, np.uint64).view(np.int64) & ~LENGTH_MASK | np.diff(
            boundaries
        )
        return list_array(packed, np.diff(boundaries.searchsorted(text_ends)))

    def _cuts(self, hashes: np.ndarray, text_ends: list[int]) -> list[int]:
        """Find the chunk boundaries in concatenated texts. Each text is chunked independently."""

        def find_candidates(probability: float) -> list[int]:
            ends = (
                np.flatnonzero(hashes < max(1, round(probability * 2**HASH_WINDOW))) + 1
            )
            return [*ends.tolist(), len(hashes) + self.largest]

        strict_candidates = find_candidates(1 / (self.target * NORMALIZATION_LEVEL))
        loose_candidates = find_candidates(NORMALIZATION_LEVEL / self.target)
        boundaries, start = [0], 0
        for text_end in text_ends:
            while start < text_end:
                end = strict_candidates[
                    bisect_left(strict_candidates, start + self.smallest)
                ]
                if end >= start + self.target:
                    end = loose_candidates[
                        bisect_left(loose_candidates, start + self.target)
                    ]
                start = min(end, start + self.largest, text_end)
                boundaries.append(start)
        return boundaries


def chunk_text(
    text: ColumnOrName, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's packed chunks in order. Their lengths sum to the text's size in bytes."""
    return batched_text_udf(chunking.chunk, "array<bigint>", batch_bytes=256 * 1024)(
        text
    )


def fingerprint(
    text: ColumnOrName, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's sorted distinct chunks: equal for equal texts, empty for null or empty text."""
    return sort_array(array_distinct(chunk_text(text, chunking)))


def with_fingerprint(
    docs: DataFrame, text: str = "text", chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(text, chunking))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the fraction of fingerprint ``query`` found in ``reference``, weighted by chunk length.

    An empty fingerprint scores 1 against another empty one, and 0 against all others.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Measure how much of each row's ``text`` appears in ``other_columns``, such as later revisions.

    Adds or replaces ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and
    ``in_<name>``, the :func:`containment` of the text in that column.
    """
    fingerprints = {
        f"{name}_fingerprint": fingerprint(name, chunking) for name in other_columns
    }
    scores = {
        f"in_{name}": containment("fingerprint", f"{name}_fingerprint")
        for name in other_columns
    }
    return (
        with_fingerprint(df, text, chunking)
        .withColumns(fingerprints)
        .withColumns(scores)
    )


def format_fingerprint(chunk_set: ColumnOrName) -> Column:
    """Format a fingerprint as its chunk count, a colon, and 16 hex digits per chunk."""
    hex_digits = array_join(
        transform(chunk_set, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )
    return concat(size(chunk_set).cast("string"), lit(":"), hex_digits)


def _sum_chunk_bytes(chunk_set: ColumnOrName) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunk_set, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte by repeatedly doubling the window."""
    hashes = _GEAR_TABLE.take(data)
    window_size = 1
    while window_size < HASH_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
