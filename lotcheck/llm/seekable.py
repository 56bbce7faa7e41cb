"""Reader and writer for token files in the Zstandard seekable format.

File layout (all integers are little-endian):

1. Independent Zstandard frames, each containing the token ids of complete documents.
2. A skippable frame containing the compressed, checksummed index: one byte for the token id width
   in bytes, followed by one ``INDEX_ENTRY_DTYPE`` record per document.
3. The standard seek table: each frame's two sizes and the low 32 bits of its content's XXH64.

Any Zstandard tool can decompress the file to raw token ids. This reader fetches individual frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from lotcheck.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag of the seekable format; the index uses a free skippable frame id.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_INDEX_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80

_HEADER, _FOOTER = "<II", "<IBI"
_FRAME_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("content", "<u4"), ("checksum", "<u4")]
)
INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def write_documents(
    sink: pa.NativeFile,
    documents: Iterable[tuple[int | None, bytes]],
    id_bytes: int,
    frame_bytes: int,
) -> np.ndarray:
    """Write (doc id, packed token ids) in frames of about ``frame_bytes`` and return the index."""
    compressor = zstandard.ZstdCompressor(level=1)
    entries, frames, buffer = [], [], bytearray()

    def flush_frame() -> None:
        frames.append(
            (sink.write(compressor.compress(buffer)), len(buffer), _checksum(buffer))
        )
        buffer.clear()

    for doc_id, token_ids in documents:
        if buffer and len(buffer) + len(token_ids) > frame_bytes:
            flush_frame()
        buffer.extend(token_ids)
        entries.append((doc_id or 0, doc_id is not None, len(token_ids) // id_bytes))
    flush_frame()

    index = np.array(entries, INDEX_ENTRY_DTYPE)
    content = bytes([id_bytes]) + index.tobytes()
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(content)
    frames.append(
        (
            sink.write(_build_skippable_frame(_INDEX_MAGIC, compressed)),
            0,
            _checksum(b""),
        )
    )
    footer = struct.pack(_FOOTER, len(frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
    sink.write(
        _build_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(frames, _FRAME_ENTRY_DTYPE).tobytes() + footer
        )
    )
    return index


class TokenFileReader:
    """Random-access document reader. Opening a file reads only its seek table and ``index``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._seek_table()
        self._stored_at = lengths_to_offsets(self._frames["stored"])
        self._content_at = lengths_to_offsets(self._frames["content"])
        index_bytes = self._unpacked(
            len(self._frames) - 1, skip=struct.calcsize(_HEADER)
        )
        self._id_type = np.dtype(f"<u{index_bytes[0]}")
        self.index = np.frombuffer(index_bytes, INDEX_ENTRY_DTYPE, offset=1)
        self.starts = lengths_to_offsets(self.index["n_tokens"])

    def read(self, entry_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for the given index entries, reading only the frames needed."""
        byte_offsets = self.starts[entry_indices] * self._id_type.itemsize
        frames = np.searchsorted(self._content_at, byte_offsets, "right") - 1
        current_frame, content = None, b""
        for frame, offset, count in zip(
            frames, byte_offsets, self.index["n_tokens"][entry_indices]
        ):
            if frame != current_frame:
                current_frame = frame
                content = self._unpacked(frame)
                if _checksum(content) != self._frames["checksum"][frame]:
                    raise CorruptTokenFileError(
                        f"frame {frame} does not match its checksum"
                    )
            yield np.frombuffer(
                content, self._id_type, count, offset - self._content_at[frame]
            )

    def _seek_table(self) -> np.ndarray:
        footer_size = struct.calcsize(_FOOTER)
        table_end = self._source.size() - footer_size
        footer = (
            self._source.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = num_frames * _FRAME_ENTRY_DTYPE.itemsize
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        ) or not 0 < table_size <= table_end:
            raise CorruptTokenFileError("the file does not end with a seek table")
        return np.frombuffer(
            self._source.read_at(table_size, table_end - table_size), _FRAME_ENTRY_DTYPE
        )

    def _unpacked(self, frame: int, skip: int = 0) -> bytes:
        start = self._stored_at[frame] + skip
        end = self._stored_at[frame + 1]
        try:
            return self._decompressor.decompress(
                self._source.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame} cannot be unpacked: {error}"
            ) from error
