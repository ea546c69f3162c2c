"""Passages that repeat an earlier document, found with FM-indexes.

A window is a run of ``n`` words of one text.  A word is removed if a window
covers it whose words also occur in a row in a document with a smaller id.

Every window belongs to the shard of its anchor, the five words in it with the
smallest hash, so equal windows meet in one shard and no document is compared
with the whole corpus.  Neighbouring windows with one anchor travel as one
segment.  Anchors of one document only are left out beforehand, by a bitmap of
fixed size that may let some pass but loses none.  Equal segments are merged to
the smallest id, first where they are cut and then in their shard.  A shard then has an FM-index over its segments, as a wavelet
matrix of their word numbers; backward search for all windows at once gives the
rows of the suffix array that match each in full, and so its earliest document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns, hashes, slices, utf8, whole_groups, windows, words

ANCHOR_WORDS = 5
BITMAP_BITS = 1 << 26
# Anchors with more occurrences have their windows sharded by the window itself.
HOT_ANCHOR = 2000
SHARD_SEGMENTS = 15_000
# Different segments that a task merges before it passes them on.
MERGED_SEGMENTS = 50_000


def _anchors(hashed: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of ``n`` words: first word, anchor, and a hash of the window."""
    whole, at = windows(hashed, first, n)
    width = min(ANCHOR_WORDS, n)
    grams, gram_at = windows(hashed, first, width)
    least = np.full(len(hashed) + n, np.iinfo(np.uint64).max)
    least[gram_at] = grams
    anchor = least[at]
    for k in range(1, n - width + 1):
        np.minimum(anchor, least[at + k], out=anchor)
    return at, anchor.view(np.int64), whole.view(np.int64)


def _bit(anchor: np.ndarray) -> np.ndarray:
    return anchor & (BITMAP_BITS - 1)


def _bitmap(rows: DataFrame) -> np.ndarray:
    """One bit for each anchor's slot; 2**20 numbers at most reach the driver."""
    slot = F.col("anchor").bitwiseAND(F.lit(BITMAP_BITS - 1))
    found = (rows.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, int((anchor & {BITMAP_BITS - 1}L) & 63L)))").alias("bits"))
             .toArrow().to_pandas())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def _has(bitmap: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    slot = _bit(anchor)
    return (bitmap[slot >> 6] >> (slot & 63)) & 1 == 1


def _repeated_anchors(texts: DataFrame, n: int) -> DataFrame:
    """Anchors of more than one document, with their number of occurrences."""
    def run(batches):
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            starts, ends, first = words(data, offsets)
            at, anchor, _ = _anchors(hashes(data, starts, ends), first, n)
            text = np.repeat(np.arange(len(part)), np.diff(first))[at]
            changes = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[:len(at)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[changes]), part.column("id").take(pa.array(text[changes]))], ["anchor", "id"])

    return (texts.select("id", "text").mapInArrow(run, "anchor bigint, id bigint").groupBy("anchor")
            .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("times"))
            .where("low < high").select("anchor", "times"))


def _segments(texts: DataFrame, n: int, repeated: np.ndarray, hot: np.ndarray) -> DataFrame:
    """Runs of neighbouring windows with one repeated anchor.

    One row per run has its shard, key, document and place, without words; one
    row per different run of a task has its words and the smallest document id.
    """
    spread = texts.sparkSession.sparkContext.broadcast((repeated, hot))

    def merged(least: dict) -> pa.RecordBatch:
        shard, key, spans = zip(*least) if least else ((), (), ())
        none = pa.nulls(len(least), pa.int64())
        return pa.RecordBatch.from_arrays([
            pa.array(shard, pa.int64()), pa.array(key, pa.int64()), pa.array(spans, pa.binary()).cast(pa.string()),
            pa.array(least.values(), pa.int64()), none, none.cast(pa.int32()), none.cast(pa.int32())], names)

    def run(batches):
        from xxhash import xxh64_intdigest

        least: dict[tuple[int, int, bytes], int] = {}
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            starts, ends, first = words(data, offsets)
            at, anchor, whole = _anchors(hashes(data, starts, ends), first, n)
            text = np.repeat(np.arange(len(part)), np.diff(first))[at]
            some = np.flatnonzero(_has(spread.value[0], anchor))
            at, anchor, whole, text = at[some], anchor[some], whole[some], text[some]
            shard = np.where(_has(spread.value[1], anchor), whole, anchor)
            opens = np.append(True, (shard[1:] != shard[:-1]) | (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1))[:len(at)]
            begin = np.flatnonzero(opens)
            last = np.append(begin[1:], len(at)) - 1 if len(begin) else begin
            flat = data.tobytes()
            spans = [b" ".join(flat[a:b].split()) for a, b in
                     zip(starts[at[begin]].tolist(), ends[at[last] + n - 1].tolist())]
            keys = np.fromiter(map(xxh64_intdigest, spans), np.uint64, len(spans)).view(np.int64)
            ids = part.column("id").take(pa.array(text[begin]))
            for entry, i in zip(zip(shard[begin].tolist(), keys.tolist(), spans), ids.to_pylist()):
                if i < least.get(entry, i + 1):
                    least[entry] = i
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[begin]), pa.array(keys), pa.nulls(len(begin), pa.string()), ids,
                part.column("row").take(pa.array(text[begin])), pa.array((at - first[text])[begin].astype(np.int32)),
                pa.array((last - begin + 1).astype(np.int32))], names)
            if len(least) > MERGED_SEGMENTS:
                yield merged(least)
                least.clear()
        yield merged(least)

    schema = "shard bigint, key bigint, words string, id bigint, row bigint, start int, windows int"
    names = [c.split()[0] for c in schema.split(", ")]
    return texts.mapInArrow(run, schema)


class FMIndex:
    """Counts and suffix-array rows of patterns of up to ``depth`` symbols in a sequence of numbers."""

    def __init__(self, sequence: np.ndarray, depth: int):
        order, width = sequence.astype(np.int64), 1
        while width < depth:  # prefix doubling, as far as patterns reach
            after = np.append(order[width:], np.zeros(min(width, len(order)), np.int64))[:len(order)]
            order = np.unique(order * (order.max() + 1) + after, return_inverse=True)[1]
            width *= 2
        self.suffixes = np.argsort(order, kind="stable")
        self.before = np.concatenate(([0], np.cumsum(np.bincount(sequence))))  # smaller symbols
        symbols = sequence[self.suffixes - 1]  # the Burrows-Wheeler transform
        self.levels = []
        for bit in reversed(range(int(sequence.max()).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32))), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row (a wavelet matrix)."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, patterns: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix-array rows (from, to) of many patterns; ``patterns[k]`` has the k-th symbol of each."""
        low, high = np.zeros(count, np.int64), np.full(count, len(self.suffixes), np.int64)
        for symbol in reversed(patterns):
            low, high = (self.before[symbol] + self.rank(symbol, row) for row in (low, high))
        return low, high


def earliest(segments: pa.Array, ids: np.ndarray, n: int) -> list[np.ndarray]:
    """For each window of each segment the smallest id of a segment that holds it."""
    data, offsets = utf8(segments)
    starts, ends, first = words(data, offsets)
    number = np.unique(hashes(data, starts, ends), return_inverse=True)[1] + 1
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    sequence = np.zeros(len(number) + len(size), np.int64)  # a zero ends each segment
    place = np.arange(len(number)) + owner
    sequence[place] = number
    index = FMIndex(sequence, n)
    at = windows(number.astype(np.uint64), first, n)[1]
    low, high = index.search([number[at + k] for k in range(n)], len(at))
    of = np.append(np.repeat(ids, size + 1)[index.suffixes], np.iinfo(np.int64).max)
    rows, which = np.unique(low, return_inverse=True)
    stop = np.zeros(len(rows), np.int64)
    stop[which] = high
    found = np.minimum.reduceat(of, np.column_stack([rows, stop]).ravel())[::2][which]
    return np.split(found, np.cumsum(size - n + 1)[:-1])


def _shards(n: int):
    def run(batches):
        for table, _ in whole_groups(batches, ["shard"], SHARD_SEGMENTS):
            shard, key = table.column("shard").to_numpy(), table.column("key").to_numpy()
            new = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (key[1:] != key[:-1])))
            ids = np.minimum.reduceat(table.column("id").to_numpy(), new)  # equal segments of different tasks
            shard, key = shard[new], key[new]
            size = np.diff(np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1], [True]))))
            several = np.flatnonzero(np.repeat(size > 1, size))  # alone in its shard, a segment is its own earliest
            found = [None] * len(ids)
            if len(several):
                segments = table.column("words").combine_chunks().take(pa.array(new[several]))
                for i, least in zip(several, earliest(segments, ids[several], n)):
                    found[i] = least
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(key), pa.array(ids),
                                              pa.array(found, pa.list_(pa.int64()))],
                                             ["shard", "key", "first", "earliest"])
    return run


def _marked(texts: DataFrame, bitmap: np.ndarray, marked: bool) -> DataFrame:
    """The rows whose ``mark`` has its bit set, or those without."""
    spread = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_has(spread.value, batch.column("mark").to_numpy()) == marked))

    return texts.mapInArrow(run, texts.schema)


def remove_repeats(df: DataFrame, folder: str, id_column: str = "doc_id", text: str = "text", n: int = 13) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_removed``, and ``kept``, the other words joined by blanks.

    ``folder`` is a new folder on shared storage for the segments.  Windows are
    judged on the input.  Rows that share an id are no earlier documents of each
    other; rows without an id lose nothing, nor do texts of fewer than ``n``
    words.
    """
    texts = df.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                      F.xxhash64(text).alias("row"))
    known = texts.where("id is not null")
    _repeated_anchors(known, n).write.parquet(f"{folder}/anchors")
    anchors = df.sparkSession.read.parquet(f"{folder}/anchors")
    _segments(known, n, _bitmap(anchors), _bitmap(anchors.where(F.col("times") > HOT_ANCHOR))).write.option(
        "compression", "zstd").parquet(f"{folder}/segments")
    segments = df.sparkSession.read.parquet(f"{folder}/segments")
    least = (segments.where("words is not null").select("shard", "key", "words", "id")
             .repartition("shard").sortWithinPartitions("shard", "key")
             .mapInArrow(_shards(n), "shard bigint, key bigint, first bigint, earliest array<bigint>"))
    found = segments.where("words is null").drop("words").join(least, ["shard", "key"])
    each = F.coalesce("earliest", F.array_repeat("first", F.col("windows")))
    starts = F.filter(F.transform(each, lambda low, i: F.when(low < F.col("id"), F.col("start") + i)), F.isnotnull)
    (found.select("id", "row", starts.alias("starts")).where(F.size("starts") > 0)
     .groupBy("id", "row").agg(F.flatten(F.collect_list("starts")).alias("starts")).write.parquet(f"{folder}/repeats"))
    repeats = df.sparkSession.read.parquet(f"{folder}/repeats")

    def compute():
        def run(part):
            out, starts = [], part.column("starts").to_pylist()
            for body, begins in zip(part.column("text").to_pylist(), starts):
                found = body.encode().split()
                edge = np.zeros(len(found) + 1, np.int64)
                if begins:
                    np.add.at(edge, begins, 1)
                    np.add.at(edge, np.array(begins) + n, -1)
                keep = np.cumsum(edge)[:-1] == 0
                out.append((len(found), int((~keep).sum()), b" ".join(w for w, k in zip(found, keep) if k).decode()))
            return [list(x) for x in zip(*out)] or [[], [], []]
        return run

    # Only texts that have something to remove are shuffled to meet it.
    mark = F.xxhash64("id", "row")
    texts = texts.withColumn("mark", mark)
    bitmap = _bitmap(repeats.select(mark.alias("anchor")))
    some = _marked(texts, bitmap, True).join(repeats, ["id", "row"], "left")
    rest = _marked(texts, bitmap, False).withColumn("starts", F.lit(None).cast("array<int>"))
    fields = "n_words bigint, n_removed bigint, kept string"
    return (add_columns(some, "text", fields, compute, keep=["id", "starts"])
            .union(add_columns(rest, "text", fields, compute, keep=["id", "starts"]))
            .select(F.col("id").alias(id_column), "n_words", "n_removed", "kept"))
