"""A random-access file format that stores token ids as compressed bit or byte planes.

The ids are split into fixed-size chunks. Each chunk is transposed so that the same byte or bit of
every id is contiguous, and each resulting plane is one zstandard frame. All numbers are
little-endian::

    frames       the planes of chunk 0, least significant first, then those of chunk 1, and so on
    chunk index  uint32 frame size for each chunk and plane
    documents    int64 id for each document, then int64 token count for each document
    trailer      uint64 document count, uint64 token count, uint32 ids per chunk,
                 uint8 bytes per id, uint8 bits per plane, magic bytes
"""

import os
import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from barspark.llm.arrays import lengths_to_offsets

_MAGIC = b"PLANES1\n"
_TRAILER = "<QQIBB8s"


@dataclass(frozen=True)
class PlaneLayout:
    """Ids per chunk, bytes per id (2 or 4), and bits per plane (1 or 8)."""

    chunk_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self) -> None:
        if (
            self.chunk_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"not a usable layout: {self}")

    @property
    def n_planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=0, bitorder="little")
            planes = np.packbits(bits, axis=1, bitorder="little")
        return [plane.tobytes() for plane in planes]

    def from_planes(self, buffers: list[bytes], count: int) -> np.ndarray:
        planes = [np.frombuffer(plane, np.uint8) for plane in buffers]
        if self.plane_bits == 1:
            planes = [
                np.unpackbits(plane, count=count, bitorder="little") for plane in planes
            ]
        shifts = range(0, 8 * self.id_bytes, self.plane_bits)
        return sum(plane.astype("<u4") << shift for plane, shift in zip(planes, shifts))


class PlaneWriter:
    """Appends documents to an open file, buffering less than one chunk of ids."""

    def __init__(self, file: BinaryIO, layout: PlaneLayout):
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.zeros(0, np.uint32)
        self._frame_sizes: list[int] = []
        self._lengths: list[int] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def append(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        if int(ids.max(initial=0)) >> (8 * self._layout.id_bytes):
            raise ValueError(f"a token id does not fit {self._layout.id_bytes} bytes")
        self.doc_ids += doc_ids.tolist()
        self._lengths += lengths.tolist()
        self.n_tokens += len(ids)
        self._waiting = np.concatenate((self._waiting, ids))
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        layout = (
            self._layout.chunk_ids,
            self._layout.id_bytes,
            self._layout.plane_bits,
        )
        self._file.write(np.array(self._frame_sizes, "<u4").tobytes())
        self._file.write(np.array([self.doc_ids, self._lengths], "<i8").tobytes())
        self._file.write(
            struct.pack(_TRAILER, len(self.doc_ids), self.n_tokens, *layout, _MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            frame = self._compressor.compress(plane)
            self._file.write(frame)
            self._frame_sizes.append(len(frame))


class PlaneReader:
    """Reads any range of ids from a seekable file. Document ``i`` spans ``bounds[i:i + 2]``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        trailer_size = struct.calcsize(_TRAILER)
        trailer_offset = max(file.seek(0, os.SEEK_END) - trailer_size, 0)
        trailer = self._read(trailer_offset, trailer_size)
        if len(trailer) < trailer_size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token planes")
        n_docs, self.n_tokens, *layout, _ = struct.unpack(_TRAILER, trailer)
        self.layout = PlaneLayout(*layout)
        index_size = (
            4 * self.layout.n_planes * -(-self.n_tokens // self.layout.chunk_ids)
        )
        footer_size = index_size + 16 * n_docs
        footer = self._read(trailer_offset - footer_size, footer_size)
        self._frames = lengths_to_offsets(
            np.frombuffer(footer[:index_size], "<u4")
        ).tolist()
        self.doc_ids, lengths = np.frombuffer(footer[index_size:], "<i8").reshape(
            2, n_docs
        )
        self.bounds = lengths_to_offsets(lengths)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, reading only the chunks that contain them."""
        size = self.layout.chunk_ids
        chunks = map(
            self._chunk, range(start // size, -(-min(stop, self.n_tokens) // size))
        )
        return np.concatenate([np.zeros(0, "<u4"), *chunks])[start % size :][
            : stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        size = self.layout.chunk_ids
        n_planes = self.layout.n_planes
        offsets = self._frames[chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1]
        compressed = self._read(offsets[0], offsets[-1] - offsets[0])
        frames = (
            compressed[a - offsets[0] : b - offsets[0]]
            for a, b in zip(offsets, offsets[1:])
        )
        count = min(size, self.n_tokens - chunk_idx * size)
        return self.layout.from_planes(list(map(zstandard.decompress, frames)), count)

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)
