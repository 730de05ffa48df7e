"""The Zstandard seekable format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table adds random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Appends frames to `file`. Call `finish` to write the seek table and complete the file."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a file written by `FrameWriter`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        size = file.seek(0, 2)
        footer = self._read(max(size - _FOOTER.size, 0), size).rjust(
            _FOOTER.size, b"\0"
        )
        n_frames, flags, magic = _FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file doesn't end in a seek table; it may be cut off.")
        entries = self._read(
            size - _FOOTER.size - n_frames * _ENTRY.size, size - _FOOTER.size
        )
        self._offsets = list(
            accumulate(
                (frame_size for frame_size, _ in _ENTRY.iter_unpack(entries)), initial=0
            )
        )

    def frame(self, index: int) -> bytes:
        return zstandard.decompress(
            self._read(self._offsets[index], self._offsets[index + 1])
        )

    def _read(self, start: int, stop: int) -> bytes:
        self._file.seek(start)
        return self._file.read(stop - start)
