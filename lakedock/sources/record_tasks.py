"""Executor-side readers that inspect file headers, check file integrity and split delivered files into records.

Files are opened by exact path and their codec is detected from magic bytes, so file names are irrelevant. This
module is pickled by value and shipped to the executors, so its only import from the package is ``clients``.
"""

from __future__ import annotations

import io
import re
import sys
from collections import deque
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from lakedock.sources.clients import FileClient

# Magic bytes of each compression codec.
_CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
SIGNATURE_BYTES = 10

# Matches the error message that Spark's own readers use to report an unreadable file.
READ_FAILURE_MESSAGE = "Encountered error while reading file"

# A longer record (e.g. from an unclosed quote in a large file) fails its file before the executor runs out of memory.
MAX_RECORD_BYTES = 256 * 2**20

_CHUNK_BYTES = 2**18
_BLANK_BYTES = bytes(range(0x21))
_COMMA, _QUOTE, _CR, _LF = b',"\r\n'


def detect_codec(start: bytes) -> str | None:
    """Detect the compression codec, if any, from ``start``, the first ``SIGNATURE_BYTES`` bytes of a file."""
    return next(
        (
            name
            for name, signature in _CODEC_SIGNATURES.items()
            if re.match(signature, start)
        ),
        None,
    )


def _open_decompressed(
    files: FileClient, path: str
) -> tuple[io.BufferedReader, str | None]:
    """Open a file and return its decompressed stream and the detected codec."""
    client, location = files.locate(path)
    raw_file = client.open_input_file(location)
    codec = detect_codec(raw_file.read(SIGNATURE_BYTES))
    raw_file.seek(0)
    return (
        io.BufferedReader(
            pa.CompressedInputStream(raw_file, codec) if codec else raw_file
        ),
        codec,
    )


def _read_trailing_quotes(stream: io.BufferedReader) -> bytes:
    quotes = bytearray()
    while n_quotes := len(lookahead := stream.peek(1)) - len(lookahead.lstrip(b'"')):
        quotes += stream.read(n_quotes)
    return bytes(quotes)


def _iter_chunks(
    stream: io.BufferedReader, n_bytes: int = sys.maxsize
) -> Iterator[bytes]:
    """Yield the next ``n_bytes`` in chunks, extending a chunk where needed so a run of quotes is never split."""
    while n_bytes > 0 and (chunk := stream.read(min(_CHUNK_BYTES, n_bytes))):
        if chunk.endswith(b'"'):
            chunk += _read_trailing_quotes(stream)
        n_bytes -= len(chunk)
        yield chunk


def _read_block(
    stream: io.BufferedReader, start: int, end: int | None
) -> tuple[int, Iterator[bytes]]:
    """Return the byte preceding a block and the block's chunks. Without an ``end``, the block extends to EOF."""
    prev_byte = _LF
    if start:
        stream.seek(start - 1)
        (prev_byte,) = stream.read(1) or b"\n"
        if prev_byte == _QUOTE:
            start += len(_read_trailing_quotes(stream))
    return prev_byte, _iter_chunks(stream, (end or sys.maxsize) - start)


def _find_line_ends(chunk: bytes) -> np.ndarray:
    data = np.frombuffer(chunk, np.uint8)
    return np.flatnonzero((data == _LF) | (data == _CR))


class _CommaCounter:
    """Tracks the maximum number of commas per line across consecutive chunks."""

    def __init__(self) -> None:
        self.most = 0
        self.saw_line_end = False
        self._in_open_line = 0

    def counting(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            commas = np.flatnonzero(np.frombuffer(chunk, np.uint8) == _COMMA)
            line_ends = _find_line_ends(chunk)
            line_counts = np.diff(
                np.searchsorted(commas, line_ends),
                prepend=-self._in_open_line,
                append=len(commas),
            )
            self.most, self._in_open_line = (
                max(self.most, int(line_counts.max())),
                line_counts[-1],
            )
            self.saw_line_end |= len(line_ends) > 0
            yield chunk


class _QuoteTracker:
    """Tracks whether the position in a spreadsheet export is ``inside`` a quoted field, across consecutive chunks.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it if preceded by a comma or
    LF. Anywhere else it either closes a field or is literal text, as in ``5" disk``, so the state resets to outside.
    """

    def __init__(self, inside: bool, before: int) -> None:
        self.inside, self._before = inside, before

    def record_ends(self, chunk: bytes) -> np.ndarray:
        """Return the offsets of the unquoted LFs in ``chunk`` and advance the quote state."""
        data = np.frombuffer(chunk, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        line_ends = np.flatnonzero(data == _LF)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
        toggles = np.isin(
            np.where(odd_runs > 0, data[odd_runs - 1], self._before), (_COMMA, _LF)
        )
        n_toggles = np.cumsum(toggles) + self.inside
        inside = np.append(
            self.inside,
            (n_toggles - np.maximum.accumulate(np.where(toggles, 0, n_toggles))) % 2
            == 1,
        )
        self.inside, self._before = bool(inside[-1]), chunk[-1]
        return line_ends[~inside[np.searchsorted(odd_runs, line_ends)]]


def _read_first_line(chunks: Iterator[bytes]) -> tuple[str | None, bool]:
    """Return the first line (None for empty input) and whether any non-blank content follows it."""
    line = bytearray()
    for chunk in chunks:
        fragment = re.match(rb"[^\r\n]*", chunk).group()
        _extend_record(line, fragment)
        if rest := chunk[len(fragment) :]:
            return line.decode(errors="replace"), any(
                data.strip(_BLANK_BYTES) for data in chain([rest], chunks)
            )
    return line.decode(errors="replace") or None, False


def inspect_content(files: FileClient, path: str, is_single_block: bool) -> dict:
    """Return a file's ``codec``, ``header`` and ``has_rows``, or its ``read_error`` if it cannot be read.

    Files that a single task must read (small or compressed) are read in full and also report ``most_commas``.
    """
    try:
        stream, codec = _open_decompressed(files, path)
        with stream:
            comma_counter = _CommaCounter()
            chunks = comma_counter.counting(_iter_chunks(stream))
            header, has_rows = _read_first_line(chunks)
            metadata = {"codec": codec, "header": header, "has_rows": has_rows}
            if is_single_block or codec:
                deque(chunks, maxlen=0)
                metadata["most_commas"] = comma_counter.most
            return metadata
    except OSError as error:
        return {"read_error": str(error)}


def survey_block(files: FileClient, row: dict) -> Iterator[dict]:
    """Profile a block: its maximum commas per line and, for exports, its final quote state for each initial state."""
    try:
        with _open_decompressed(files, row["path"])[0] as stream:
            prev_byte, chunks = _read_block(stream, row["start"], row["end"])
            counter = _CommaCounter()
            trackers = [
                _QuoteTracker(inside, prev_byte)
                for inside in (False, True)
                if row["spreadsheet"]
            ]
            for chunk in counter.counting(chunks):
                for tracker in trackers:
                    tracker.record_ends(chunk)
    except OSError as error:
        yield {**row, "read_error": str(error)}
    else:
        ends_inside = [tracker.inside for tracker in trackers]
        yield {
            **row,
            "most_commas": counter.most,
            "has_line_end": counter.saw_line_end,
            "ends_inside": ends_inside,
        }


def _extend_record(record: bytearray, piece: bytes) -> bytearray:
    if len(record) + len(piece) > MAX_RECORD_BYTES:
        raise OSError(f"a record has more than {MAX_RECORD_BYTES} bytes")
    record += piece
    return record


def _records(stream: io.BufferedReader, row: dict) -> Iterator[list[bytes]]:
    prev_byte, chunks = _read_block(stream, row["start"], row["end"])
    find_ends = (
        _QuoteTracker(row["starts_inside"], prev_byte).record_ends
        if row["spreadsheet"]
        else _find_line_ends
    )
    partial_record = None
    for chunk in chunks:
        if ends := find_ends(chunk).tolist():
            completed = (
                []
                if partial_record is None
                else [_extend_record(partial_record, chunk[: ends[0]])]
            )
            yield completed + [chunk[start + 1 : end] for start, end in pairwise(ends)]
            partial_record = bytearray(chunk[ends[-1] + 1 :])
        elif partial_record is not None:
            _extend_record(partial_record, chunk)
    if partial_record is not None:
        for chunk in _iter_chunks(stream):
            ends = find_ends(chunk).tolist()
            _extend_record(partial_record, chunk[: ends[0]] if ends else chunk)
            if ends:
                break
        yield [partial_record]


def read_records(files: FileClient, row: dict) -> Iterator[dict]:
    """Yield batches of the ``records`` that follow a record delimiter within a block.

    Every record except the header therefore belongs to exactly one block.
    """
    try:
        with _open_decompressed(files, row["path"])[0] as stream:
            for records in _records(stream, row):
                yield {
                    **row,
                    "records": [record.decode(errors="replace") for record in records],
                }
    except OSError as error:
        raise OSError(
            f"{READ_FAILURE_MESSAGE} {quote(row['path'])}. {error}"
        ) from error


cloudpickle.register_pickle_by_value(sys.modules[__name__])
