"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
as a single stream.
"""

from __future__ import annotations

import itertools
import struct
from typing import BinaryIO

import xxhash
import zstandard

# Constants and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Builds a seekable file in memory. `size` is the number of compressed bytes added so far."""

    def __init__(self, level: int):
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self.frames: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self.frames.append(frame)
        self._entries.append(ENTRY.pack(len(frame), len(content), _checksum(content)))
        self.size += len(frame)

    def seek_table(self) -> bytes:
        """Return the serialized seek table to write after `frames`."""
        footer = FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        return SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table


class SeekableReader:
    """Reads individual frames using the file's seek table. Raises ValueError on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, 2)
        footer = self._read(max(0, file_size - FOOTER.size), FOOTER.size).rjust(
            FOOTER.size
        )
        num_frames, descriptor, magic = FOOTER.unpack(footer)
        table_start = file_size - FOOTER.size - num_frames * ENTRY.size
        if (magic, descriptor) != (SEEKABLE_MAGIC, HAS_CHECKSUMS) or table_start < 0:
            raise ValueError("The file does not end in a seek table with checksums.")
        self._entries = list(
            ENTRY.iter_unpack(self._read(table_start, num_frames * ENTRY.size))
        )
        self._starts = list(
            itertools.accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), content_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged.") from error
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise ValueError(f"Frame {index} does not match the seek table.")
        return content

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
