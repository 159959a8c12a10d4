"""Read and write files of independent Zstandard frames followed by a seek table.

This implements the published "Zstandard Seekable Format". The seek table is a skippable frame, so
any Zstandard tool can read the file as one stream, while readers that use it get random access.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and seek table layout: a header (magic, remaining size), one entry per frame
# (compressed size, uncompressed size), and a footer (frame count, flags, magic).
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []
        self.plain_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        self.plain_bytes += len(record)
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
        self._frame = bytearray()


class FrameReader:
    """Reads individual frames using the seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_start)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        table = file.read_at(
            n_frames * _ENTRY.size, footer_start - n_frames * _ENTRY.size
        )
        self._offsets = list(
            accumulate((size for size, _ in _ENTRY.iter_unpack(table)), initial=0)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed bytes. Raises a checksum error if the frame is corrupt."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
