"""Batches of bounded size, and ragged arrays in NumPy and Arrow."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from loadbay.functions import ColumnOrName

BATCH_BYTES = 2 * 1024 * 1024


def batched_text_udf(
    compute: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """A column function that hands ``compute`` Arrow arrays with about ``batch_bytes`` of text.

    Spark batches by rows, whose texts differ in size by orders of magnitude. The first argument
    is the text, in which null becomes empty. All arguments arrive as strings, with U+FFFD for bytes
    that are not UTF-8: Spark stores those without complaint, but Arrow and Python refuse them.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *others = batch if isinstance(batch, tuple) else (batch,)
            texts = texts.cast(pa.string()).fill_null("")
            for rows in slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes):
                yield compute(texts[rows], *(column[rows] for column in others))
        # The worker lives on, and would hold its freed buffers during other stages.
        pa.default_memory_pool().release_unused()

    def call(*columns: ColumnOrName) -> Column:
        return arrow_udf(evaluate, return_type)(*map(make_valid_utf8, columns))

    evaluate.__name__ = compute.__name__
    return call


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into runs whose ``sizes`` sum to at most ``budget``; a larger item goes alone."""
    ends = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs laid end to end: the number of its run, and its place in it."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Cut ``values`` into byte strings of ``lengths`` elements each, without copying them."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_binary_array(
    strings: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`binary_array`: all elements end to end, and each string's number."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets).astype(np.int64) // values.itemsize


def dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, and for each non-empty word in turn its row and its place among them."""
    words = word_lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    rows = np.repeat(np.arange(len(word_lists)), word_lists.value_lengths().to_numpy())
    return coded.dictionary, rows[filled], coded.indices.to_numpy()[filled]


def flag_run_starts(flags: np.ndarray) -> np.ndarray:
    """Which of the flags are set while the one before is not."""
    return flags & np.append(True, ~flags[:-1])


def split_into_words(
    characters: np.ndarray, lengths: np.ndarray, starts_word: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts laid end to end before the flagged characters: the words, and each text's count."""
    text_starts = lengths_to_offsets(lengths)
    cuts = np.append(starts_word, True)
    cuts[text_starts] = True
    starts = np.flatnonzero(cuts)
    words = binary_array(characters, np.diff(starts)).dictionary_encode()
    return words, np.diff(starts.searchsorted(text_starts))
