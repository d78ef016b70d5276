"""NumPy representations of text batches, for byte-level and word-level operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace: space and the control characters from tab to CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2**20

_SPACE = 0x20
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_ranges(*texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(offset, length)`` row ranges of about ``CHUNK_BYTES`` each, to bound a task's memory usage."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    chunk_ids = sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return ((start, end - start) for start, end in pairwise(bounds))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, length in chunk_ranges(*(batch[name] for name in columns)):
            yield batch.slice(offset, length)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more 64-bit value into each sequence hash."""
    mixed = (hashes * _ODD_MULTIPLIER + values) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> 32)


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    Attributes:
        text: all words in order, each followed by a single space.
        starts: the byte offset of each word in ``text``, followed by the length of ``text``.
        origins: the byte offset of each word in the concatenated original texts.
        first: the index of each text's first word, followed by the total word count.
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        blank_mask = is_blank(data)
        follows_blank = np.concatenate([[True], blank_mask[:-1]])
        padded_origins = np.flatnonzero(~blank_mask & follows_blank)
        self.first = np.searchsorted(padded_origins, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.first)
        self.origins = padded_origins - self.text_numbers()

        data[np.flatnonzero(blank_mask & (data != _SPACE))] = _SPACE
        extra_blanks = np.flatnonzero(blank_mask & follows_blank)
        self.text = np.delete(data, extra_blanks).tobytes()
        self.starts = np.append(
            padded_origins - np.searchsorted(extra_blanks, padded_origins),
            len(self.text),
        )

    def __len__(self) -> int:
        return int(self.first[-1])

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``size`` words within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.first[:-1], n_windows
        )

    def phrases(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each ``[start, end)`` word range."""
        text = self.text
        return [
            text[a:b]
            for a, b in zip(
                self.starts[start].tolist(), (self.starts[end] - 1).tolist()
            )
        ]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each run of words selected by ``mask`` within a text."""
        continues_run = np.concatenate([[False], mask[:-1] & mask[1:], [False]])[
            : len(mask) + 1
        ]
        continues_run[self.first] = False
        start = np.flatnonzero(mask & ~continues_run[:-1])
        return (
            np.searchsorted(self.first, start, "right") - 1,
            start,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs. The IDs are only comparable within this batch."""
        return (
            unflatten_bytes(self.text, self.starts)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time. Very long words are hashed individually."""
        padded = self.text + bytes(8)
        uint64_view = np.ndarray(len(self.text) + 1, "<u8", padded, strides=1)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = extend_hashes(
            lengths.astype(np.uint64),
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = extend_hashes(hashes[pending], chunk)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.phrases(pending, pending + 1)), np.uint64
        )
        return hashes
