"""Read and write token files in the Zstandard seekable format, with one frame per document.

    document frames           token ids, little-endian, 2 bytes each if all fit, otherwise 4
    directory (skippable)     per document: doc_id (8 bytes), token count (4); then a checksum
    seek table (skippable)    per earlier frame: stored size, content size, checksum (4 each);
                              then the frame count (4), a descriptor (1), a magic number (4)

Checksums are the low 32 bits of the content's XXH64. Any Zstandard tool can decompress a whole file.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers for the two skippable frames and the footer, and the descriptor's checksum flag.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM = struct.Struct("<I")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails an integrity check."""


class SeekableWriter:
    """Appends documents to a stream. Call :meth:`finish` to make the file readable."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._directory = bytearray()
        self._seek_table = bytearray()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Write one document. ``ids`` must not be empty."""
        content = ids.astype("<u2" if ids.max() <= 0xFFFF else "<u4").tobytes()
        self._directory += struct.pack("<qI", doc_id, len(ids))
        self._write(self._compressor.compress(content), content)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        directory = bytes(self._directory) + _CHECKSUM.pack(_checksum(self._directory))
        self._write(
            _FRAME_HEADER.pack(DIRECTORY_MAGIC, len(directory)) + directory, b""
        )
        n_frames = len(self._seek_table) // _SEEK_ENTRY.itemsize
        table = bytes(self._seek_table) + _FOOTER.pack(
            n_frames, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(_FRAME_HEADER.pack(SEEK_TABLE_MAGIC, len(table)) + table)

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._seek_table += struct.pack(
            "<III", len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Random-access reader that loads only the file's trailing metadata when opened.

    ``doc_ids`` and ``n_tokens`` hold the id and token count of each document.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        stream.seek(0, 2)
        footer_pos = stream.tell() - _FOOTER.size
        n_frames, descriptor, magic = _FOOTER.unpack(
            self._read(footer_pos, _FOOTER.size)
        )
        _require(
            (descriptor, magic) == (HAS_CHECKSUMS, FOOTER_MAGIC), "it has no seek table"
        )
        table_pos = footer_pos - n_frames * _SEEK_ENTRY.itemsize
        self._frames = np.frombuffer(
            self._read(table_pos, footer_pos - table_pos), _SEEK_ENTRY
        )
        self._edges = [0, *np.cumsum(self._frames["stored"], dtype=np.int64).tolist()]
        _require(
            self._edges[-1] + _FRAME_HEADER.size == table_pos,
            "its seek table is damaged",
        )

        payload = self._read_frames(n_frames - 1, n_frames)[_FRAME_HEADER.size :]
        entries = payload[: -_CHECKSUM.size]
        checksum = payload[-_CHECKSUM.size :]
        _require(
            _CHECKSUM.pack(_checksum(entries)) == checksum, "its directory is damaged"
        )
        directory = np.frombuffer(entries, _DIRECTORY_ENTRY)
        self.doc_ids = directory["doc_id"].copy()
        self.n_tokens = directory["n_tokens"].astype(np.int64)
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield token ids for the documents at ascending ``indices``, coalescing adjacent reads."""
        for run in filter(
            len, np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
        ):
            compressed = self._read_frames(run[0], run[-1] + 1)
            base = self._edges[run[0]]
            for index in run.tolist():
                start = self._edges[index] - base
                end = self._edges[index + 1] - base
                yield self._unpack(index, compressed[start:end])

    def _unpack(self, index: int, frame: bytes) -> np.ndarray:
        _, size, checksum = self._frames[index].item()
        error_message = f"the frame of document {self.doc_ids[index]} is damaged"
        try:
            _require(zstandard.frame_content_size(frame) == size, error_message)
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(error_message) from error
        _require(_checksum(content) == checksum, error_message)
        return np.frombuffer(content, f"<u{size // self.n_tokens[index]}")

    def _read_frames(self, start: int, end: int) -> bytes:
        return self._read(self._edges[start], self._edges[end] - self._edges[start])

    def _read(self, start: int, size: int) -> bytes:
        _require(start >= 0, "it is cut short")
        self._stream.seek(start)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptTokenFile(message)
