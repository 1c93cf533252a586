"""Word tokenization and shingling for Arrow text batches, using flat arrays instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

_NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
_NOT_PUNCTUATION = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Odd multipliers for two independent hashes of the same word sequence.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4B)


class TokenizedTexts:
    """The words in a batch of texts, indexed across the whole batch. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes = _NOT_SPACE
    ):
        self.data, self.bounds = utf8_bytes(texts, terminator=" ")
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))

    @classmethod
    def folded(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words for case- and punctuation-insensitive matching."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
            ),
            _NOT_PUNCTUATION,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def place(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return places(self.counts).astype(np.int32)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed by mixing and summing its 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        hashes = np.empty(len(self), np.uint64)
        for chunk in chunk_by_size(self.ends - self.starts, CHUNK_BYTES // 8):
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            block_counts = (ends - starts + 7) >> 3
            block_starts = np.repeat(starts, block_counts) + 8 * places(block_counts)
            bytes_left = np.repeat(ends, block_counts) - block_starts
            mixed = mix64(
                blocks[block_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
                ^ mix64(bytes_left.view(np.uint64))
            )
            hashes[chunk] = np.diff(
                np.cumsum(mixed)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
            )
        return hashes

    def begins(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a full shingle of ``length`` words within their text."""
        return self.place <= np.repeat(self.counts - length, self.counts)

    def shingles(
        self,
        length: int,
        starts: np.ndarray | None = None,
        multiplier: int = HASH_MULTIPLIERS[0],
    ) -> np.ndarray:
        """Hash the ``length``-word shingle at each index in ``starts``, which defaults to all valid start positions."""
        starts = np.flatnonzero(self.begins(length)) if starts is None else starts
        shingle_hashes = self.hashes.take(starts)
        for offset in range(1, length):
            shingle_hashes *= np.uint64(multiplier)
            shingle_hashes += self.hashes[offset:].take(starts)
        return mix64(shingle_hashes)


def utf8_bytes(
    texts: pa.Array | pa.ChunkedArray, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by ``terminator``, and their boundary offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    suffix = pa.scalar(terminator, pa.large_string())
    separator = pa.scalar("", pa.large_string())
    _, bounds, data = pc.binary_join_element_wise(
        texts.cast(separator.type).fill_null(""), suffix, separator
    ).buffers()
    bounds = (
        np.frombuffer(bounds, np.int64, len(texts) + 1)
        if len(texts)
        else np.zeros(1, np.int64)
    )
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and boundary offsets."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def chunk_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices covering about ``target_bytes`` each. Individual texts are never split."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    chunk_starts = np.flatnonzero(
        np.diff(offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group: ``0, 1, ..., count - 1`` for each count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def deduplicate_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, returning the flattened values and the new per-text counts."""
    values = values.copy()
    for start, end in pairwise(offsets(counts).tolist()):
        values[start:end].sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_indices[1:] != text_indices[:-1])
    return values[is_first], np.bincount(text_indices[is_first], minlength=len(counts))
