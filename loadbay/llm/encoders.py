"""Public tokenizers, applied in size-bounded batches with the same ids as encoding whole texts.

Tokenizer time and memory grow superlinearly with input size, so long texts are encoded in chunks.
Texts are split only where whitespace follows a word, and only if no vocabulary token can span that
boundary. Each chunk after the first is prefixed with a placeholder word, whose ids are then dropped,
so that the tokenizer does not treat the chunk as the start of a text.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadbay.llm.arrays import (
    slice_by_size,
    unpack_binary_array,
    split_into_words,
    flag_run_starts,
    list_array,
)

# SentencePiece's representation of a space.
SPACE_MARKER = "▁"

# Byte-level pre-tokenizer pattern for a word with at most one leading space, or a run of spaces.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)

# Size limit for tokenizer files, since vocabularies are broadcast.
MAX_FILE_BYTES = 64 * 1024 * 1024

# Maximum text length for which tiktoken's regex backtracking is safe.
_MAX_TIKTOKEN_CHARS = 50_000

# Words are deduplicated per batch, so larger batches save more encoding work.
WORD_BATCH_BYTES = 8 * 1024 * 1024

# Sentinel character (absent from ordinary text) and token id that delimit the words of a batch.
_WORD_END, _WORD_END_ID = "\0", 2**32 - 1

_PLACEHOLDER_CHAR = "a"

EncodeFn = Callable[[list[str]], list[Sequence[int]]]


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that adds no special tokens and neither truncates nor pads.

    Attributes:
        encode_batch: Returns the token ids of each text in a batch.
        vocabulary_size: The maximum token id plus one.
        separators: Whitespace characters that always mark a word boundary.
        part_chars: Longer texts are split at the first safe boundary after this many characters.
        batch_bytes: Batch size in UTF-8 bytes for each ``encode_batch`` call.
    """

    encode_batch: EncodeFn
    vocabulary_size: int
    separators: str
    part_chars: int = 4096
    batch_bytes: int = 256 * 1024

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, discarding the ids after each batch."""
        counts = [0] * len(texts)
        for row, ids in self._encoded_parts(texts):
            counts[row] += len(ids)
        return pa.array(counts, pa.int64())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        counts, id_chunks = [0] * len(texts), []
        for row, ids in self._encoded_parts(texts):
            counts[row] += len(ids)
            id_chunks.append(np.asarray(ids, np.uint32))
        return np.concatenate(id_chunks), np.array(counts)

    def split(self, text: str) -> Iterator[str]:
        """Split a text into one or more chunks. A span with no safe boundary is left intact."""
        start = 0
        if self.separators and len(text) > self.part_chars:
            boundary = re.compile(f"(?<=[\\w.。])[{self.separators}]")
            while match := boundary.search(text, start + self.part_chars):
                yield text[start : match.start()]
                start = match.start()
        yield text[start:]

    def _encoded_parts(self, texts: pa.Array) -> Iterator[tuple[int, Sequence[int]]]:
        num_placeholder_tokens = len(self.encode_batch([_PLACEHOLDER_CHAR])[0])
        chunks = [
            (
                (row, _PLACEHOLDER_CHAR + chunk, num_placeholder_tokens)
                if chunk_index
                else (row, chunk, 0)
            )
            for row, text in enumerate(texts.to_pylist())
            for chunk_index, chunk in enumerate(self.split(text))
        ]
        sizes = np.array([len(chunk.encode()) for _, chunk, _ in chunks])
        for batch in slice_by_size(sizes, self.batch_bytes):
            encoded = self.encode_batch([chunk for _, chunk, _ in chunks[batch]])
            for (row, _, prefix_length), ids in zip(
                chunks[batch], encoded, strict=True
            ):
                yield row, ids[prefix_length:] if prefix_length else ids


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load and broadcast a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    if path.endswith(".model"):
        return _sentencepiece_encoder(spark, SentencePieceProcessor(model_file=path))
    if path.endswith(".json"):
        return _tokenizers_encoder(spark, Tokenizer.from_file(path))
    raise ValueError(f"{path} is neither a .model nor a .json file")


def pieces_respect_word_boundaries(
    processor: SentencePieceProcessor, separator: str
) -> bool:
    """Return True if no piece spans the boundary between a word and a following ``separator``."""
    spanning_pattern = re.compile(
        f"[^{SPACE_MARKER}]{separator.replace(' ', SPACE_MARKER)}"
    )
    return not any(
        map(spanning_pattern.search, processor.id_to_piece(list(range(len(processor)))))
    )


def _sentencepiece_encoder(
    spark: SparkSession, processor: SentencePieceProcessor
) -> Encoder:
    processor_bc = spark.sparkContext.broadcast(processor)
    separators = [
        separator
        for separator in " \n"
        if pieces_respect_word_boundaries(
            processor, processor.normalize(f"a{separator}b")[-2]
        )
        and processor.unk_id() not in processor.encode(separator)
    ]
    return Encoder(
        lambda texts: processor_bc.value.encode(texts, num_threads=1),
        len(processor),
        "".join(separators),
    )


def _tokenizers_encoder(spark: SparkSession, tokenizer: Tokenizer) -> Encoder:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    added_tokens = list(tokenizer.get_added_tokens_decoder().values())
    special_tokens = [token.content for token in added_tokens]
    tiktoken_encoding = _to_tiktoken(tokenizer, special_tokens)
    tiktoken_bc = tiktoken_encoding and spark.sparkContext.broadcast(tiktoken_encoding)

    def encode_batch(texts: list[str]) -> list[Sequence[int]]:
        tiktoken_mask = [
            bool(tiktoken_bc) and _is_tiktoken_safe(text, special_tokens)
            for text in texts
        ]
        tiktoken_ids = _encode_words(
            list(compress(texts, tiktoken_mask)), tiktoken_bc and tiktoken_bc.value
        )
        return [
            (
                next(tiktoken_ids)
                if use_tiktoken
                else tokenizer_bc.value.encode(text, add_special_tokens=False).ids
            )
            for text, use_tiktoken in zip(texts, tiktoken_mask)
        ]

    pre_tokenizer = tokenizer.pre_tokenizer
    consumes_whitespace = any(
        token.rstrip or re.search(r"\s", token.content) for token in added_tokens
    )
    separators = [
        separator
        for separator in " \n"
        if pre_tokenizer
        and not consumes_whitespace
        and all(
            pre_tokenizer.pre_tokenize_str(f"{end}{separator}b")[0][1] == (0, 1)
            for end in "a1_.。"
        )
    ]
    vocabulary_size = max(tokenizer.get_vocab().values()) + 1
    return Encoder(
        encode_batch, vocabulary_size, "".join(separators), batch_bytes=WORD_BATCH_BYTES
    )


def _encode_words(
    texts: list[str], encoding: tiktoken.Encoding
) -> Iterator[np.ndarray]:
    """Yield the token ids of each tiktoken-safe text, encoding each distinct word only once."""
    data, lengths = unpack_binary_array(pa.array(texts, pa.string()), np.uint8)
    is_space = data <= ord(" ")
    # The last space before a word belongs to that word; any earlier spaces form a separate run.
    is_leading_space = is_space & np.append(~is_space[1:], False)
    is_leading_space[lengths.cumsum()[lengths > 0] - 1] = False
    words, word_counts = split_into_words(
        data, lengths, flag_run_starts(is_space) | is_leading_space
    )
    word_bytes, word_lengths = unpack_binary_array(words.dictionary, np.uint8)
    delimited_words = (
        np.insert(word_bytes, word_lengths.cumsum(), ord(_WORD_END)).tobytes().decode()
    )
    ids = encoding.encode_to_numpy(_WORD_END + delimited_words, allowed_special="all")
    is_delimiter = ids == _WORD_END_ID
    ids_per_word = list_array(
        ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter)) - 1
    ).take(words.indices)
    text_ends = ids_per_word.offsets.to_numpy()[word_counts.cumsum()]
    yield from np.split(ids_per_word.values.to_numpy(), text_ends[:-1])


def _to_tiktoken(
    tokenizer: Tokenizer, special_tokens: list[str]
) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE to a tiktoken encoding, or return None if it is incompatible.

    tiktoken is several times faster, but merges any pair that forms a token, lowest id first. This
    matches the merge list if ids follow merge order and every token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return None
    token_to_id = {
        token: id_
        for token, id_ in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [token_to_id.get("".join(pair), -1) for pair in model["merges"]]
    if not (
        byte_level_config.items() <= pre_tokenizer.items()
        and merged_ids == sorted(set(merged_ids))
        and len(token_to_id) == 256 + len(merged_ids)
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in token_to_id)
    ):
        return None
    # Bytes that are not visible Latin-1 characters are stored as code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): id_
        for token, id_ in token_to_id.items()
    }
    word_end_token = {_WORD_END: _WORD_END_ID}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=word_end_token,
    )


def _is_tiktoken_safe(text: str, special_tokens: list[str]) -> bool:
    """Check that a text is short enough and has no special tokens or characters too new for a library."""
    return (
        len(text) <= _MAX_TIKTOKEN_CHARS
        and text.replace("\n", " ").replace("\r", " ").replace("\t", " ").isprintable()
        and not any(token in text for token in special_tokens)
    )
