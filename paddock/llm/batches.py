"""Text columns as numpy arrays: bounded slices of Arrow batches, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# Bytes of words: all but blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def add_columns(df: DataFrame, text: str, fields: str, compute: Callable[[], Callable],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` (DDL) that are computed from slices of rows.

    ``compute()`` is called once per task and returns a function from a slice
    (a RecordBatch) to one array per new column.  ``keep`` names the columns to
    carry along; by default all.  A kept column with the name of a new one is
    replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names, types = [f.name for f in kept], [f.dataType for f in new]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        function = compute()
        arrow = [to_arrow_type(t) for t in types]
        for part in slices(batches, text):
            made = [a if isinstance(a, pa.Array) and a.type == t else pa.array(a, t)
                    for a, t in zip(function(part), arrow)]
            yield pa.RecordBatch.from_arrays(
                [part.column(n) for n in names] + made, names + new.fieldNames())

    columns = list(dict.fromkeys([*names, text]))
    return df.select(*[f"`{c}`" for c in columns]).mapInArrow(run, StructType([*kept, *new]))


def slices(batches: Iterable[pa.RecordBatch], text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        column = batch.column(text)
        size = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        ends = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 least_rows: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``keys``, and where each group begins (and the last ends)."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        values = [table.column(k).to_numpy() for k in keys]
        changes = np.any([v[1:] != v[:-1] for v in values], axis=0)
        return np.concatenate(([0], np.flatnonzero(changes) + 1, [len(table)]))

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least_rows:
            table = pa.Table.from_batches(held)
            cuts = cut(table)
            last = int(cuts[-2])
            if last:  # the last group may go on in the next batch
                yield table.slice(0, last), cuts[:-1]
                held = table.slice(last).to_batches()
    if sum(map(len, held)):
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each text begins (one more at the end)."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]],
            offsets.astype(np.int64) - int(offsets[0]))


def words(data: np.ndarray, offsets: np.ndarray,
          table: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more at the end).

    A word is a longest run of bytes that ``table`` allows, within one text.
    """
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(multiplier: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    known = _powers.get(multiplier)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), multiplier, np.uint64)
        steps[0] = 1
        known = _powers[multiplier] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span lies (prefix sums of a polynomial)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_MULTIPLIER, len(data)), out=sums[1:])
    back = powers(pow(_MULTIPLIER, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def windows(hashed: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the word each run begins with."""
    count = len(hashed) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[:count] == text[n - 1:])
    out = hashed[:count].copy()
    for k in range(1, n):
        out *= np.uint64(_MULTIPLIER)
        out += hashed[k:k + count]
    return mix(out[whole]), whole


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of ``counts`` elements for each start, in a row."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)
