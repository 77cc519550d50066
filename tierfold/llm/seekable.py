"""The zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is a skippable frame, so any zstandard tool can decompress the file sequentially.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tierfold.llm.arrays import lengths_to_offsets

# Magic numbers, flags and struct layouts from the format specification.
METADATA_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or corrupted."""


class SeekableWriter:
    """Appends frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: pa.NativeFile, level: int = 3) -> None:
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def add(self, content: bytes) -> None:
        """Compress ``content`` and append it as an independent frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` as a skippable frame, followed by the seek table."""
        compressed = self._compressor.compress(metadata)
        self._write(
            SKIPPABLE_HEADER.pack(METADATA_MAGIC, len(compressed)) + compressed, b""
        )
        seek_table = self._entries + FOOTER.pack(
            len(self._entries) // ENTRY.size, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(
            SKIPPABLE_HEADER.pack(TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - FOOTER.size
        n_frames, flags, magic = (
            FOOTER.unpack(file.read_at(FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if (magic, flags) != (
            FOOTER_MAGIC,
            HAS_CHECKSUMS,
        ) or not 0 < n_frames * ENTRY.size < footer_offset:
            raise CorruptFileError("the file does not end in a seek table")
        table_offset = footer_offset - n_frames * ENTRY.size
        self._entries = np.frombuffer(
            file.read_at(n_frames * ENTRY.size, table_offset), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(self._entries[:, 0])
        if self._offsets[-1] + SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError("the seek table does not describe the file")

    def frame(self, frame_index: int) -> bytes:
        """Return a decompressed frame, validating its size and checksum against the seek table."""
        _, size, checksum = self._entries[frame_index].tolist()
        content = self._decompress(frame_index, 0)
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata passed to ``SeekableWriter.finish``."""
        return self._decompress(len(self._entries) - 1, SKIPPABLE_HEADER.size)

    def _decompress(self, frame_index: int, skip_bytes: int) -> bytes:
        start, stop = self._offsets[frame_index : frame_index + 2].tolist()
        try:
            return self._decompressor.decompress(
                self._file.read_at(stop - start - skip_bytes, start + skip_bytes)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
