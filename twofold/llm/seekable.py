"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a seek table in a skippable frame. Any Zstandard
decoder can read it sequentially; the seek table also allows random access to individual frames.
"""

from __future__ import annotations

from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import xxhash
import zstandard

from twofold.errors import InputError

# The format's magic numbers, and the flag indicating that seek table entries include checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_HEADER = "<II"
_ENTRY = "<III"
_PLAIN_ENTRY = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = calcsize(_FOOTER)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``; no record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level)
        self.pending = bytearray()
        self.entries: list[bytes] = []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        location = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return location

    def _end_frame(self) -> None:
        frame = self.compressor.compress(self.pending)
        self.sink.write(frame)
        self.entries.append(
            pack(_ENTRY, len(frame), len(self.pending), _checksum(self.pending))
        )
        self.written += len(frame)
        self.pending = bytearray()

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self.pending:
            self._end_frame()
        footer = pack(_FOOTER, len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        seek_table = b"".join([*self.entries, footer])
        self.sink.write(pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Reads individual frames from a seekable file using its seek table."""

    def __init__(self, source: BinaryIO) -> None:
        footer_offset = source.seek(0, 2) - _FOOTER_BYTES
        source.seek(max(footer_offset, 0))
        n_frames, flags, magic = unpack(
            _FOOTER, source.read(_FOOTER_BYTES).rjust(_FOOTER_BYTES)
        )
        entry_format = _ENTRY if flags & HAS_CHECKSUMS else _PLAIN_ENTRY
        table_bytes = n_frames * calcsize(entry_format)
        if magic != SEEKABLE_MAGIC or table_bytes > footer_offset:
            raise InputError("The file does not end in a seek table.")
        source.seek(footer_offset - table_bytes)
        self.entries = list(iter_unpack(entry_format, source.read(table_bytes)))
        self.offsets = [
            0,
            *accumulate(compressed_size for compressed_size, *_ in self.entries),
        ]
        self.source = source
        self.decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Decompress one frame and validate its size and optional checksum against the seek table."""
        compressed_size, decompressed_size, *checksum = self.entries[index]
        self.source.seek(self.offsets[index])
        content = self.decompressor.decompress(
            self.source.read(compressed_size), max_output_size=decompressed_size
        )
        if len(content) != decompressed_size or checksum not in (
            [],
            [_checksum(content)],
        ):
            raise InputError(f"Frame {index} does not match the seek table.")
        return content
