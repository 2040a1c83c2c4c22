"""SentencePiece n-best segmentation of full texts, and decoding of token ids."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode, struct
from sentencepiece import SentencePieceProcessor

from loadbay.functions import ColumnOrName
from loadbay.llm.arrays import (
    BATCH_BYTES,
    slice_by_size,
    list_array,
    lengths_to_offsets,
    batched_text_udf,
)
from loadbay.llm.encoders import SPACE_MARKER
from loadbay.llm.lattice import PieceVocabulary, best_segmentations
from loadbay.operators.reshape import columns_except

IDS_PER_BATCH = 1 << 20

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def segment_text(
    text_col: ColumnOrName,
    vocabulary: PieceVocabulary,
    n_best: int,
    decode: bool = False,
) -> Column:
    """Return up to ``n_best`` segmentations of a text as (score, ids) structs, best first.

    The score is the sum of the model's piece scores. For a unigram model, the top result matches
    SentencePiece's own encoding. BPE scores are negated merge ranks, so the top result has the
    lowest total merge rank, which greedy merging does not always find.

    A null or empty text yields one segmentation with no ids and a score of 0. Tie-breaking depends
    only on the text. An out-of-vocabulary character is encoded as bytes, or as a single unknown id
    if the model has no byte fallback.

    If ``decode`` is set, each segmentation also includes its :func:`decoded` text. Decoding runs in
    the same UDF to avoid a second round trip through Python.
    """
    if n_best < 1:
        raise ValueError(f"At least one segmentation must be asked for, not {n_best}")

    fields = "score: double, ids: array<int>" + ", decoded: string" * decode
    decode_ids = _build_decoder(vocabulary.processor) if decode else None

    def segment_batch(texts: pa.Array) -> pa.Array:
        segmentations = best_segmentations(texts, vocabulary, n_best)
        if not decode:
            return segmentations
        scores, ids = segmentations.values.flatten()
        names = ["score", "ids", "decoded"]
        structs = pa.StructArray.from_arrays([scores, ids, decode_ids(ids)], names)
        return pa.ListArray.from_arrays(segmentations.offsets, structs)

    batch_bytes = min(2 * BATCH_BYTES, 6 * BATCH_BYTES // n_best)
    return batched_text_udf(segment_batch, f"array<struct<{fields}>>", batch_bytes)(
        text_col
    )


def segment_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_best: int,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Return one row per :func:`segment_text` result, adding its fields and a 1-based rank.

    No shuffle is required. Duplicate rows get identical results, and output columns overwrite
    existing columns of the same name.
    """
    other_cols = columns_except(docs, "rank", "score", "ids", *["decoded"] * decode)
    segmentations = posexplode(segment_text(text_col, vocabulary, n_best, decode))
    ranked = docs.select(struct(*other_cols).alias("row"), segmentations)
    return ranked.select("row.*", (col("pos") + 1).alias("rank"), "col.*")


def decoded(ids_col: ColumnOrName, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of SentencePiece ids to text, treating null as an empty array.

    Every segmentation decodes to its normalised input text. As in SentencePiece, a literal
    "▁" in the input decodes to a space.
    """
    return arrow_udf(_build_decoder(vocabulary.processor), "string")(ids_col)


def _build_decoder(processor: SentencePieceProcessor) -> Callable[[pa.Array], pa.Array]:
    """Build an Arrow-based decoder that falls back to SentencePiece for special or malformed ids."""
    inner_surfaces = [
        _piece_bytes(processor, piece_id) for piece_id in range(len(processor))
    ]
    leading_surfaces = [
        (
            processor.decode([piece_id]).encode()
            if surface and not processor.is_byte(piece_id)
            else surface
        )
        for piece_id, surface in enumerate(inner_surfaces)
    ]
    # A model that strips leading spaces may keep stripping after a whitespace-only first piece.
    strips_spaces = processor.normalize("  a") == processor.normalize("a")
    leading_surfaces = [
        None if strips_spaces and not surface else surface
        for surface in leading_surfaces
    ]
    surfaces = pa.array(inner_surfaces + leading_surfaces, pa.binary())

    def join_surfaces(id_lists: pa.ListArray) -> list[bytes | None]:
        flat_ids = id_lists.flatten().to_numpy().copy()
        lengths = id_lists.value_lengths().to_numpy()
        if flat_ids.max(initial=0) >= len(processor):
            raise ValueError(f"The model has no piece {flat_ids.max()}")
        flat_ids[lengths_to_offsets(lengths)[:-1][lengths > 0]] += len(processor)
        return pc.binary_join(
            list_array(surfaces.take(flat_ids), lengths), b""
        ).to_pylist()

    def decode(id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists.fill_null([]) if id_lists.null_count else id_lists
        texts = []
        for row_slice in slice_by_size(
            id_lists.value_lengths().to_numpy(), IDS_PER_BATCH
        ):
            for row_idx, text_bytes in enumerate(
                join_surfaces(id_lists[row_slice]), row_slice.start
            ):
                text = (
                    _REPLACEMENT_CHAR
                    if text_bytes is None
                    else text_bytes.decode(errors="replace")
                )
                texts.append(
                    processor.decode(id_lists[row_idx].as_py())
                    if _REPLACEMENT_CHAR in text
                    else text
                )
        return pa.array(texts, pa.string())

    return decode


def _piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes | None:
    """Return the bytes of a non-leading piece, or None if SentencePiece must decode it."""
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return None
    return piece.replace(SPACE_MARKER, " ").encode()
