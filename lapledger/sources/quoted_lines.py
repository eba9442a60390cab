"""Assembly of a file split's lines into records whose quoted fields may contain line breaks.

This module is pickled by value and shipped to executors, so it must not import the rest of the library.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A quote only opens a quoted field at the start of the field. The two patterns match lines that end inside a
# quoted field when they start outside or inside one, respectively.
_QUOTED = r'(?:[^"]|"")*'
_REST = r'(?:[^",\r][^,\r]*)?'
_OPENS_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED}")?{_REST}[,\r])*"{_QUOTED}'
_STAYS_IN_QUOTE_PATTERN = rf'{_QUOTED}(?:"{_REST}[,\r]{_OPENS_QUOTE_PATTERN})?'

# (file URL hash, start offset, end offset)
Split = tuple[int, int, int]

SPLIT_IN_QUOTES_MESSAGE = "a split ends inside a quoted field"


class SplitStartState(NamedTuple):
    """Parser state at the start of a split: the header bytes to skip and the id of the record it continues, if any.

    ``number`` is the split's id, and also the id of any new record that it ``leaves_open``.
    """

    number: int
    header_bytes: int
    record: int | None
    leaves_open: bool


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    def iter_slices() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["file"].to_numpy())
                    | np.diff(batch["start"].to_numpy())
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield tuple(
                    batch[name][start].as_py() for name in ("file", "start", "end")
                ), batch["line"][start:end]

    return (
        (split, (lines for _, lines in group))
        for split, group in groupby(iter_slices(), lambda item: item[0])
    )


def _find_multiline_spans(lines: pa.Array, inside: bool) -> Iterator[tuple[int, int]]:
    """Yield the first and last line index of each multiline record. An unclosed record ends at ``len(lines)``."""

    def match_lines(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
            zero_copy_only=False
        )

    open_indices = np.flatnonzero(match_lines(_OPENS_QUOTE_PATTERN)).tolist()
    if inside or open_indices:
        close_indices = np.append(
            np.flatnonzero(~match_lines(_STAYS_IN_QUOTE_PATTERN)), len(lines)
        )
        last = -2
        for first in [-1] * inside + open_indices:
            if first > last:
                last = int(
                    close_indices[np.searchsorted(close_indices, first, "right")]
                )
                yield max(first, 0), last


def has_unclosed_quote(lines: list[bytes]) -> bool:
    """Return whether any line ends inside a quoted field, assuming it starts outside one."""
    return any(_find_multiline_spans(pa.array(lines, pa.binary()), inside=False))


def endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each split ends inside a quoted field, for both start states: outside and inside one.

    ``closes`` indicates whether, in the second case, the continued record ends within the split.
    """
    for split, line_batches in _group_by_split(batches):
        states, closes = [False, True], False
        for lines in line_batches:
            span_ends = {
                state: [last for _, last in _find_multiline_spans(lines, state)]
                for state in set(states)
            }
            closes = closes or span_ends[True][0] < len(lines)
            states = [len(lines) in span_ends[state] for state in states]
        names = ["file", "start", "end", "ends_inside", "closes"]
        yield pa.record_batch([[value] for value in (*split, states, closes)], names)


def _skip_leading_bytes(
    line_batches: Iterator[pa.Array], n_bytes: int
) -> Iterator[pa.Array]:
    for lines in line_batches:
        while n_bytes > 0 and len(lines):
            first_line, lines = lines[0].as_py(), lines[1:]
            if n_bytes <= len(first_line):
                lines = pa.concat_arrays(
                    [pa.array([first_line[n_bytes:]], lines.type), lines]
                )
            n_bytes -= len(first_line) + 1
        yield lines


def records(
    batches: Iterable[pa.RecordBatch],
    entries: Mapping[Split, SplitStartState],
    must_close: Container[Split] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield the ``text`` of each record after the header. Fragments of a cross-split record share a ``record`` id.

    Fails if a split in ``must_close`` ends inside a quoted field, since the next split was assumed to start outside.
    """

    def build_batch(
        texts: pa.Array | list[bytes], record_id: int | None = None
    ) -> pa.RecordBatch:
        id_columns = (
            pa.repeat(pa.scalar(value, pa.int64()), len(texts))
            for value in (record_id, start_state.number)
        )
        return pa.record_batch(
            [*id_columns, pa.array(texts, pa.binary())], ["record", "split", "text"]
        )

    for split, line_batches in _group_by_split(batches):
        if split not in entries:
            raise RuntimeError(
                "a file changed, or is split differently than when its quotes were counted"
            )
        start_state, pending = entries[split], []
        record_id = start_state.record
        for lines in _skip_leading_bytes(line_batches, start_state.header_bytes):
            single_line_mask = np.ones(len(lines), np.bool_)
            multiline_records = []
            for first, last in _find_multiline_spans(
                lines, record_id is not None or bool(pending)
            ):
                single_line_mask[first : last + 1] = False
                pending += lines[first : last + 1].to_pylist()
                if last == len(lines):
                    break
                if record_id is None:
                    multiline_records.append(b"\n".join(pending))
                else:
                    yield build_batch([b"\n".join(pending)], record_id)
                record_id, pending = None, []
            yield from (
                build_batch(lines.filter(single_line_mask)),
                build_batch(multiline_records),
            )
        if pending and split in must_close:
            raise RuntimeError(SPLIT_IN_QUOTES_MESSAGE)
        if pending:
            yield build_batch(
                [b"\n".join(pending)],
                (
                    start_state.number
                    if record_id is None and start_state.leaves_open
                    else record_id
                ),
            )
