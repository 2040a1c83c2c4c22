"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still read the file as one stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# The format's magic numbers, and the descriptor flag for a seek table with checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# A seek table entry is (compressed size, decompressed size, checksum). The seek table footer is
# (frame count, descriptor, magic number).
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class DamagedArchiveError(Exception):
    """Raised when an archive's contents do not match its seek table, index or a record header."""


class FrameWriter:
    """Appends compressed frames to a stream. Call ``finish`` after the last frame."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack("<II", SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, footer_offset).rjust(footer_size, b"\0")
        num_frames, descriptor, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        if (descriptor, magic) != (
            CHECKSUM_FLAG,
            SEEKABLE_MAGIC,
        ) or table_size > footer_offset:
            raise DamagedArchiveError(
                "The file does not end in a seek table with checksums"
            )
        seek_table = file.read_at(table_size, footer_offset - table_size)
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, seek_table))
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def read(self, frame_index: int) -> bytes:
        """Return a frame's decompressed content after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[frame_index]
        frame = self._file.read_at(compressed_size, self._starts[frame_index])
        try:
            content = self._decompressor.decompress(
                frame, max_output_size=decompressed_size
            )
        except zstandard.ZstdError as error:
            raise DamagedArchiveError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != checksum:
            raise DamagedArchiveError(
                f"Frame {frame_index} does not match its checksum"
            )
        return content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
