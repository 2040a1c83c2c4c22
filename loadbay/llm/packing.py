"""Pack documents into training windows that all have the same source mixture.

Each source is a queue of document tokens, scheduled by deficit round-robin (Shreedhar and
Varghese, 1995). In each round, a source's deficit grows by its share of a window, it emits as many
token packets as the deficit covers, and the remainder carries over. Exhausted queues are skipped.

The deficit after n rounds has a closed form: n times the share, modulo the packet size. Each task
can therefore compute the deficits left by earlier windows and partitions independently, and the
result matches a sequential pass over the whole corpus. Only the last window needs padding.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnull,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.arrays import (
    slice_by_size,
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    batched_text_udf,
    lengths_to_indices,
)
from loadbay.llm.encoders import Encoder
from loadbay.operators.ordered import SlicedWindow, sum_preceding
from loadbay.scratch import materialize
from loadbay.tables import literal_table

# Deficits are fixed-point integers with this many units per token.
UNITS_PER_TOKEN = 1 << 16

TOKENS_PER_BATCH = 1 << 20

PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class _DeficitRoundRobin:
    """Scheduler for queues that hold ``totals`` tokens and accrue ``quanta`` units per round."""

    totals: np.ndarray
    quanta: np.ndarray
    packet: int

    def turn_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the 0-based round in which ``queue`` emits the token at ``token_idx``."""
        cost = (token_idx // self.packet + 1) * self.packet * UNITS_PER_TOKEN
        return (cost - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, num_rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens that ``queue`` has emitted after ``num_rounds`` rounds."""
        total = self.totals[queue]
        credit = (
            np.minimum(num_rounds, self.turn_of(queue, total - 1) + 1)
            * self.quanta[queue]
        )
        deficit = credit % (self.packet * UNITS_PER_TOKEN)
        return np.minimum((credit - deficit) // UNITS_PER_TOKEN, total)

    def runs(
        self, queue: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split token spans by round; return each run's span index, output position and length."""
        first_round = self.turn_of(queue, start)
        num_rounds = self.turn_of(queue, end - 1) - first_round + 1
        num_packets = (end - 1) // self.packet - start // self.packet + 1
        # A queue either emits in every round, or skips rounds and emits one packet at a time.
        span_idx, step = lengths_to_indices(np.minimum(num_rounds, num_packets))
        queue = queue[span_idx]
        start = start[span_idx]
        end = end[span_idx]
        packet_round = self.turn_of(queue, start + step * self.packet)
        round_idx = np.maximum(first_round[span_idx] + step, packet_round)
        sent_before = self.sent(queue, round_idx)
        run_start = np.maximum(start, sent_before)
        pos = run_start - sent_before
        for other_queue in range(len(self.totals)):
            pos += self.sent(other_queue, round_idx + (other_queue < queue))
        return (
            span_idx,
            pos,
            np.minimum(end, self.sent(queue, round_idx + 1)) - run_start,
        )


def pack_mixture(
    docs: DataFrame,
    encoder: Encoder,
    *,
    window: int,
    end_id: int,
    weights: Mapping[str | None, float] | None = None,
    packet: int = 1,
    own_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Pack every token of ``docs`` (doc_id, text, source) into windows exactly once.

    Texts are tokenized once and their token ids are shuffled once. Each queue is ordered by a
    seeded hash of the document ids, regardless of partitioning, and large queues span many tasks.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple windows. A null
    source is treated like any other. Rows with null or duplicate ids are all packed, other columns
    are ignored, and empty input produces no pieces.

    Args:
        window: The sequence length in tokens.
        end_id: The end-of-document token id.
        weights: Each source's relative share of a window. Defaults to its share of all tokens.
            When a source is exhausted, its share is redistributed proportionally. Sources without
            a positive weight share one queue with the minimum quantum, so they mostly come last.
        packet: The number of tokens a source emits at a time. Larger packets split documents less
            often, but each window then matches the mixture only to within one packet per source.
        own_queues: How many of the largest sources get a dedicated queue when ``weights`` is not
            set. Any number of remaining sources are interleaved by document in one shared queue,
            which gets their combined share of every window.

    Returns:
        One row per piece: doc_id, source, start (token offset in the document), length,
        doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian uint32).
    """
    if window < 1 or packet < 1:
        raise ValueError(
            f"The window and the packet must be positive, not {window} and {packet}"
        )
    id_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = encoder.encode(texts)
        return binary_array(
            np.insert(ids.astype(id_dtype), counts.cumsum(), end_id), counts + 1
        )

    encoded = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        batched_text_udf(encode, "binary", encoder.batch_bytes)("text").alias("ids"),
    )
    doc_tokens = expr(f"length(ids) DIV {id_dtype.itemsize}")
    sort_key = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("ids")))
    encoded = materialize(
        encoded.withColumns({"doc_tokens": doc_tokens, "draw": sort_key}), "zstd"
    )

    dedicated = _select_dedicated_queues(encoded, weights, own_queues)
    shared_tokens = (encoded.select(F.sum("doc_tokens")).first()[0] or 0) - sum(
        dedicated.values()
    )
    totals = np.array(
        (
            [*dedicated.values(), shared_tokens]
            if shared_tokens
            else [*dedicated.values()]
        ),
        np.int64,
    )
    shares = (
        totals
        if weights is None
        else np.array([*map(weights.get, dedicated), 0][: len(totals)])
    )
    scheduler = _DeficitRoundRobin(totals, _allocate_quanta(shares, window), packet)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["doc_tokens"].to_numpy(), TOKENS_PER_BATCH
            ):
                yield _split_into_pieces(batch[row_slice], id_dtype, scheduler, window)

    queued_docs = _with_queue(encoded, list(dedicated))
    queue_window = SlicedWindow(queued_docs, ["queue"], ["draw", "doc_tokens"])
    return queue_window.apply(
        queued_docs, queued=sum_preceding("doc_tokens")
    ).mapInArrow(split_batches, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into sequences: sequence_id, ids padded to ``window``, piece lengths."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
        )
    )


def _select_dedicated_queues(
    encoded: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> dict[str | None, int]:
    """Return the token count of each source that gets a dedicated queue, sorted by source.

    These are the positively weighted sources, or the ``max_queues`` largest if ``weights`` is None.
    """
    if weights is not None:
        weighted_sources = [source for source, weight in weights.items() if weight > 0]
        max_queues = len(weighted_sources)
        encoded = _with_queue(encoded, weighted_sources).filter(
            col("queue") < max_queues
        )
    sizes = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    return dict(
        sizes.orderBy(desc("tokens"), "source")
        .limit(max_queues)
        .sort("source")
        .collect()
    )


def _with_queue(df: DataFrame, sources: Sequence[str | None]) -> DataFrame:
    """Add a queue column: the source's index in ``sources``, or ``len(sources)`` if not listed."""
    lookup = literal_table(
        df.sparkSession, {"queue": "int", "own": "string"}, enumerate(sources)
    )
    joined = df.join(broadcast(lookup), expr("source <=> own"), "left")
    return joined.drop("own").fillna({"queue": len(sources)})


def _allocate_quanta(shares: np.ndarray, window: int) -> np.ndarray:
    """Allocate one window's units in proportion to ``shares``, with at least one per queue."""
    bounds = np.rint(np.cumsum(shares) / (shares.sum() or 1) * window * UNITS_PER_TOKEN)
    return np.maximum(np.diff(bounds, prepend=0), 1).astype(np.int64)


def _split_into_pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, scheduler: _DeficitRoundRobin, window: int
) -> pa.RecordBatch:
    ids, doc_tokens = unpack_binary_array(docs["ids"], id_dtype)
    queue = docs["queue"].to_numpy()
    queue_offset = docs["queued"].to_numpy()
    doc_idx, pos, length = scheduler.runs(
        queue, queue_offset, queue_offset + doc_tokens
    )

    # Merge contiguous runs of the same document, then split them at window boundaries.
    is_boundary = (doc_idx[1:] != doc_idx[:-1]) | (pos[1:] != (pos + length)[:-1])
    starts = np.flatnonzero(np.concatenate(([True], is_boundary)))
    doc_idx, pos, end = (
        doc_idx[starts],
        pos[starts],
        pos[starts] + np.add.reduceat(length, starts),
    )
    run_idx, step = lengths_to_indices((end - 1) // window - pos // window + 1)
    doc_idx = doc_idx[run_idx]
    sequence_id = pos[run_idx] // window + step
    offset = np.maximum(pos[run_idx] - sequence_id * window, 0)
    length = np.minimum(end[run_idx] - sequence_id * window, window) - offset
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": lengths_to_offsets(length)[:-1]
            - lengths_to_offsets(doc_tokens)[doc_idx],
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": binary_array(ids.astype("<u4"), length),
        }
    )
