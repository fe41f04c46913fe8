"""Compressed file format for token IDs that supports random access.

The format uses directly addressable codes (Brisaboa, Ladra and Navarro, "DACs: Bringing Direct
Access to Variable-Length Codes", 2013). IDs are replaced by their frequency rank, and ranks are
split into chunks, least significant bits first. Level ``k`` stores chunk ``k`` of every rank that
has one, a continuation bitmap, and a directory with the cumulative popcount before each 512-bit
block. The number of set bits before a token is its index in the next level. All integers are
little-endian::

    magic                   8 bytes
    distinct ID count       uint64
    chunk count per level   uint64 x 5
    IDs by rank             uint32 x distinct ID count
    for each level:         chunks, then bitmap and uint32 directory if any rank continues
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"TOKDAC\x00\x01"
CHUNK_BITS = (8, 4, 4, 8, 8)
RANK_BITS = 512

HEADER_BYTES = len(MAGIC) + 8 * (1 + len(CHUNK_BITS))


def write_codes(file: pa.NativeFile, token_ids: np.ndarray) -> None:
    """Write non-negative integer token IDs to ``file`` as directly addressable codes."""
    frequencies = np.bincount(token_ids)
    rank_to_id = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    id_to_rank = np.zeros(
        len(frequencies), np.uint16 if len(rank_to_id) <= 1 << 16 else np.uint32
    )
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    remaining = id_to_rank.take(token_ids)
    chunk_counts = []
    sections = []
    for bits in CHUNK_BITS:
        chunk_counts.append(len(remaining))
        sections.append(_pack_chunks(remaining.astype(np.uint8), bits))
        has_next_chunk = remaining >= 1 << bits
        remaining = remaining.take(np.flatnonzero(has_next_chunk)) >> bits
        if len(remaining):
            padding = np.zeros(-len(has_next_chunk) % RANK_BITS, np.bool_)
            bitmap = np.packbits(
                np.concatenate([has_next_chunk, padding]), bitorder="little"
            )
            popcounts = np.bitwise_count(bitmap).reshape(-1, RANK_BITS // 8).sum(axis=1)
            sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]

    file.write(MAGIC)
    for section in (
        np.array([len(rank_to_id), *chunk_counts], "<u8"),
        rank_to_id.astype("<u4"),
        *sections,
    ):
        file.write(section.tobytes())


class _LevelLayout(NamedTuple):
    """A level's chunk width, chunk count and section offsets. The last level has no bitmap."""

    bits: int
    count: int
    chunks: int
    bitmap: int | None
    directory: int | None


class CodeFileReader:
    """Random-access reader for files written by :func:`write_codes`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header = file.read_at(HEADER_BYTES, 0)
        if len(header) < HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError("Not a file of directly addressable codes")
        self._distinct, *chunk_counts = np.frombuffer(
            header, "<u8", offset=len(MAGIC)
        ).tolist()

        self._levels, offset = [], HEADER_BYTES + 4 * self._distinct
        for bits, count, next_count in zip(
            CHUNK_BITS, chunk_counts, [*chunk_counts[1:], 0]
        ):
            if not next_count:
                self._levels.append(_LevelLayout(bits, count, offset, None, None))
                break
            bitmap_offset = offset + _bits_to_bytes(count * bits)
            num_blocks = -(-count // RANK_BITS)
            directory_offset = bitmap_offset + num_blocks * RANK_BITS // 8
            self._levels.append(
                _LevelLayout(bits, count, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + 4 * num_blocks

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        """Return the token ID at ``position``, reading at most 69 bytes per level visited."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        rank = shift = 0
        for level in self._levels:
            byte_offset, bit_offset = divmod(position * level.bits, 8)
            rank |= (self._number(level.chunks + byte_offset, 1) >> bit_offset) % (
                1 << level.bits
            ) << shift
            if level.bitmap is None:
                break
            block_index, bit_index = divmod(position, RANK_BITS)
            block = self._number(
                level.bitmap + block_index * RANK_BITS // 8, RANK_BITS // 8
            )
            if not block >> bit_index & 1:
                break
            prefix_count = self._number(level.directory + 4 * block_index, 4)
            position = prefix_count + (block % (1 << bit_index)).bit_count()
            shift = shift + level.bits
        return self._number(HEADER_BYTES + 4 * rank, 4)

    def all_ids(self) -> np.ndarray:
        """Return all token IDs in order, decoding from the last level to the first."""
        dtype = np.uint16 if self._distinct <= 1 << 16 else np.uint32
        ranks = None
        for level in reversed(self._levels):
            packed = self._bytes(level.chunks, _bits_to_bytes(level.count * level.bits))
            high_bits = ranks
            ranks = _unpack_chunks(packed, level.bits)[: level.count].astype(dtype)
            if level.bitmap is not None:
                bitmap = self._bytes(level.bitmap, _bits_to_bytes(level.count))
                has_next_chunk = np.unpackbits(bitmap, bitorder="little").view(np.bool_)
                ranks[np.flatnonzero(has_next_chunk)] |= high_bits << level.bits
        return self._bytes(HEADER_BYTES, 4 * self._distinct).view("<u4").take(ranks)

    def _bytes(self, offset: int, num_bytes: int) -> np.ndarray:
        data = self._file.read_at(num_bytes, offset)
        if len(data) < num_bytes:
            raise ValueError("The file of codes is cut short")
        return np.frombuffer(data, np.uint8)

    def _number(self, offset: int, num_bytes: int) -> int:
        return int.from_bytes(self._bytes(offset, num_bytes).tobytes(), "little")


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    if bits == 8:
        return chunks
    packed = chunks[0::2] & 15
    packed[: len(chunks) // 2] |= chunks[1::2] << 4
    return packed


def _unpack_chunks(packed: np.ndarray, bits: int) -> np.ndarray:
    return packed if bits == 8 else np.stack([packed & 15, packed >> 4], axis=1).ravel()
