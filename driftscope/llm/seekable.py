"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

import struct
from typing import BinaryIO

import xxhash
import zstandard

from driftscope.llm.batches import lengths_to_offsets

# The format's magic numbers, and the flag indicating that seek table entries include checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
# Header: magic, table size. Entry: compressed size, decompressed size, checksum. Footer: frame count, flags, magic.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class FrameWriter:
    """Writes whole records into frames of at most ``frame_bytes``. An oversized record gets its own frame."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._close_frame()
        self._pending += record
        return len(self._entries), len(self._pending) - len(record)

    def finish(self) -> bytes:
        """Flush the last frame, then write and return the seek table."""
        self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return seek_table

    def _close_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(
                struct.pack(
                    _ENTRY, len(frame), len(self._pending), _checksum(self._pending)
                )
            )
            self._pending = bytearray()


class FrameReader:
    """Reads single frames via the seek table. Raises ``ValueError`` if the table is missing or a frame is corrupt."""

    def __init__(self, file: BinaryIO) -> None:
        footer_bytes = struct.calcsize(_FOOTER)
        file.seek(-footer_bytes, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_bytes))
        if (magic, flags) != (SEEKABLE_MAGIC, HAS_CHECKSUMS):
            raise ValueError("the file does not end in a seek table with checksums")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        file.seek(-footer_bytes - table_bytes, 2)
        self._file = file
        self._entries = list(struct.iter_unpack(_ENTRY, file.read(table_bytes)))
        self._starts = lengths_to_offsets(
            [entry[0] for entry in self._entries]
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_bytes, content_bytes, checksum = self._entries[index]
        self._file.seek(self._starts[index])
        try:
            content = self._decompressor.decompress(
                self._file.read(compressed_bytes), max_output_size=content_bytes
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (content_bytes, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
