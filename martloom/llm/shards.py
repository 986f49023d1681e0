"""Reader and writer for token ID shards in the Zstandard seekable format.

    one frame per document    token IDs as little-endian unsigned integers of 2 or 4 bytes
    skippable frame           token ID width (1 byte), then document IDs (8 bytes each) in ascending order
    seek table                compressed size, decompressed size and checksum of each frame above

Any Zstandard tool can decompress a whole shard into raw token IDs. The seek table lets a reader fetch and decompress
only the requested documents.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from martloom.llm.texts import lengths_to_offsets

# Magic numbers and struct layouts of the seekable format. DOCUMENTS_MAGIC is an unreserved skippable-frame number.
DOCUMENTS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
SKIPPABLE_HEADER, FOOTER = "<II", "<IBI"
HEADER_BYTES = struct.calcsize(SKIPPABLE_HEADER)
FOOTER_BYTES = struct.calcsize(FOOTER)
CHECKSUM_FLAG = 0x80
SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)

READ_BYTES = 1 << 22


class CorruptShardError(ValueError):
    """Raised when a shard is truncated, or a frame fails decompression or checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


class ShardWriter:
    """Writes a shard to a stream. Documents must be added in ascending `doc_id` order."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as a separate compressed frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(token_ids))

    def finish(self) -> None:
        """Write the document index and the seek table."""
        self._write(
            _pack_skippable_frame(
                DOCUMENTS_MAGIC,
                bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes(),
            ),
            b"",
        )
        footer = struct.pack(FOOTER, len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                SEEK_TABLE_MAGIC,
                np.array(self._entries, SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class ShardReader:
    """Reads a shard from a seekable stream. Frame `i` holds document `doc_ids[i]`, at token offset `starts[i]`."""

    def __init__(self, stream: BinaryIO, name: str = "The token file"):
        self._stream, self._name = stream, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            FOOTER, self._bytes(footer_start, FOOTER_BYTES)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptShardError(
                f"{name} does not end in a seek table with checksums."
            )
        table_bytes = num_frames * SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._bytes(footer_start - table_bytes, table_bytes), SEEK_ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["compressed"]).tolist()
        doc_index = self._bytes(
            self._offsets[-2], self._offsets[-1] - self._offsets[-2]
        )[HEADER_BYTES:]
        self._id_bytes = doc_index[0]
        self.doc_ids = np.frombuffer(doc_index[1:], "<i8")
        self.starts = lengths_to_offsets(self._entries["size"][:-1] // self._id_bytes)

    def read(self, frames: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the token IDs of each requested frame, coalescing reads of adjacent frames."""
        pending_frames: list[int] = []
        for frame in frames:
            if pending_frames and (
                frame != pending_frames[-1] + 1
                or self._offsets[frame] - self._offsets[pending_frames[0]] > READ_BYTES
            ):
                yield from self._read_run(pending_frames)
                pending_frames = []
            pending_frames.append(frame)
        if pending_frames:
            yield from self._read_run(pending_frames)

    def _read_run(self, frames: list[int]) -> Iterator[np.ndarray]:
        base_offset = self._offsets[frames[0]]
        buffer = self._bytes(base_offset, self._offsets[frames[-1] + 1] - base_offset)
        for frame in frames:
            try:
                compressed = buffer[
                    self._offsets[frame]
                    - base_offset : self._offsets[frame + 1]
                    - base_offset
                ]
                content = self._decompressor.decompress(compressed)
            except zstandard.ZstdError as error:
                raise CorruptShardError(
                    f"{self._name} has a broken frame {frame}."
                ) from error
            if _checksum(content) != self._entries["checksum"][frame]:
                raise CorruptShardError(
                    f"{self._name} has a wrong checksum for frame {frame}."
                )
            yield np.frombuffer(content, f"<u{self._id_bytes}")

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptShardError(f"{self._name} is cut off.")
        self._stream.seek(offset)
        return self._stream.read(size)
