"""Phrase collocations: word sequences that occur together far more often than chance.

Everything is counted per language.  The one structure is the stripe: a prefix
of zero to four words with a counter of the words that follow it.  Stripes of
the same prefix are merged by adding their counters.  They hold how often each
phrase occurs (the counter of all its words but the last), how many words there
are (the counter of the empty prefix), and the longer phrases that may subsume a
shorter one.

Stripes grow by one word a pass.  A phrase can only be frequent if both phrases
that lack its first or last word are, so a pass skips what an earlier one has
found rare.  It knows that from a bit table of the frequent phrases.  The table
has a fixed greatest size; where it is crowded it lets rare phrases through, and
these are counted and then dropped.

Words are sent as text only once, with the empty prefix; after that, prefixes
and next words go by 64-bit hashes, from which frequent phrases get their text back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import WORD_BYTES, hashes, mix, slices, utf8, words

LONGEST = 5
# Bytes of text whose stripes are merged before they leave a task.
BUFFER_BYTES = 8 << 20
# Bits of the table for each frequent phrase, and the greatest size as a power of two (64 MB).
BITS_EACH, GREATEST = 32, 29
# Parts of a stripe, by its next words: the empty prefix is followed by every word of a language.
PARTS_OF_ALL, PARTS = 1024, 4

_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_NO_BLANK = np.ones(256, bool)
_NO_BLANK[0x20] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)

WORDS_OF_ALL = "lang string, part int, next array<string>, n array<int>"
STRIPE = "prefix bigint, part int, next array<bigint>, n array<int>"


def _value_hashes(values: pa.Array) -> np.ndarray:
    data, offsets = utf8(values)
    return hashes(data, offsets[:-1], offsets[1:])


def _run_hashes(start: np.ndarray, each: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, by the hashes of the language and of the words."""
    count = max(len(each) - size + 1, 0)
    out = start[:count].copy()
    for k in range(size):
        out = out * _STEP + each[k:k + count]
    return out


class FrequentPhrases:
    """A table of bits that holds all frequent phrases of one length, and few others."""

    def __init__(self, bits: np.ndarray, power: int):
        self.bits, self.power = bits, power

    def has(self, hashed: np.ndarray) -> np.ndarray:
        at = mix(hashed) >> np.uint64(64 - self.power)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @classmethod
    def of(cls, phrases: DataFrame) -> FrequentPhrases:
        """Gather the bits of ``phrases`` in blocks of 4 KB, by their ``key``."""
        power = min(max((phrases.count() * BITS_EACH - 1).bit_length(), 18), GREATEST)

        def positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = mix(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - power)
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64))], ["at"])

        blocks = phrases.select("key").mapInArrow(positions, "at bigint").groupBy(
            F.expr("at div 32768").alias("block")).agg(F.expr("bitmap_construct_agg(at % 32768)").alias("bits"))
        table = np.zeros(1 << (power - 3), np.uint8)
        for block, bits in blocks.collect():
            table[block * 4096:(block + 1) * 4096] = np.frombuffer(bits, np.uint8)
        return cls(table, power)


class _Text:
    """Some texts as one row of words: number of the different word, its hash, its piece and language."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = utf8(part.column("text"))
        data = _LOWER[data]
        allowed = WORD_BYTES & ~_STOPS
        starts, ends, first = words(data, offsets, allowed)
        texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
        # A piece is a stretch of text without stops; its number grows along the texts.
        self.piece = np.searchsorted(np.flatnonzero(_STOPS[data]), starts) + texts
        cuts = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        coded = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(cuts), pa.py_buffer(data[allowed[data]])]).dictionary_encode()
        self.words, self.code = coded.dictionary, coded.indices.to_numpy()
        self.each = _value_hashes(self.words)[self.code]
        lang = pc.fill_null(part.column("lang"), "und").dictionary_encode()
        self.langs, self.lang = lang.dictionary, lang.indices.to_numpy()[texts]
        self.begin = _value_hashes(self.langs)[self.lang]


def _grouped(key: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """An order that puts equal keys and parts together, where each group begins in it, and list offsets."""
    order = np.lexsort((parts, key))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(parts[order]) != 0)
    heads = np.flatnonzero(new)
    return order, order[heads], pa.array(np.append(heads, len(order)).astype(np.int32))


def _word_stripes(part: pa.RecordBatch) -> pa.RecordBatch:
    """The stripes of the empty prefix: all words, with their text."""
    text = _Text(part)
    _, one, n = np.unique(text.each * _STEP + text.begin, return_index=True, return_counts=True)
    parts = (text.each[one] % np.uint64(PARTS_OF_ALL)).astype(np.int32)
    order, heads, ends = _grouped(text.lang[one], parts)
    return pa.RecordBatch.from_arrays([
        text.langs.take(pa.array(text.lang[one[heads]])), pa.array(parts[heads]),
        pa.ListArray.from_arrays(ends, text.words.take(pa.array(text.code[one[order]]))),
        pa.ListArray.from_arrays(ends, pa.array(n[order].astype(np.int32)))], ["lang", "part", "next", "n"])


def _stripes(part: pa.RecordBatch, size: int, frequent: FrequentPhrases) -> pa.RecordBatch:
    """Stripes of the frequent prefixes of ``size`` words, with next words that end a frequent phrase of that size."""
    text = _Text(part)
    run = _run_hashes(text.begin, text.each, size)
    known = frequent.has(run)
    at = np.flatnonzero(known[:-1] & known[1:] & (text.piece[:len(run)][:-1] == text.piece[size:]))
    prefix, following = run[at], text.each[at + size]
    _, one, n = np.unique(prefix * _STEP + following, return_index=True, return_counts=True)
    prefix, following = prefix[one].view(np.int64), following[one]
    parts = (following % np.uint64(PARTS)).astype(np.int32)
    order, heads, ends = _grouped(prefix, parts)
    return pa.RecordBatch.from_arrays([
        pa.array(prefix[heads]), pa.array(parts[heads]),
        pa.ListArray.from_arrays(ends, pa.array(following[order].view(np.int64))),
        pa.ListArray.from_arrays(ends, pa.array(n[order].astype(np.int32)))], ["prefix", "part", "next", "n"])


def _merged(docs: DataFrame, stripes: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Stripes of all texts, merged: one row for each prefix and next word, with the count ``a``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", BUFFER_BYTES):
            yield stripes(part)

    found = docs.select("lang", "text").mapInArrow(run, schema)
    key = found.columns[:2]
    return (found.repartition(*key).select(*key, F.inline(F.arrays_zip("next", "n")))
            .groupBy(*key, "next").agg(F.sum("n").alias("a")))


def _with_keys(phrases: DataFrame, size: int) -> DataFrame:
    """Phrases (lang, phrase, a) with ``key``, the hash by which passes over the texts know them, and that of the last word."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("phrase"))
            starts, ends, _ = words(data, offsets, _NO_BLANK)
            each = hashes(data, starts, ends)
            keys = _value_hashes(batch.column("lang"))
            for k in range(size):
                keys = keys * _STEP + each[k::size]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys.view(np.int64)), pa.array(each[size - 1::size].view(np.int64))],
                [*batch.schema.names, "key", "last"])

    return phrases.select("lang", "phrase", "a").mapInArrow(run, "lang string, phrase string, a bigint, key bigint, last bigint")


def count_phrases(docs: DataFrame, folder: str, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Languages with their number of words (lang, n), and all phrases found ``least`` times (lang, phrase, a).

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty).  A-Z are
    lower-cased, nothing else.  Phrases have up to ``longest`` words and don't
    reach over the characters ``. , ; : ! ?`` and line ends.  Both tables are
    written to ``folder``, a new one that all executors reach.
    """
    spark, context = docs.sparkSession, docs.sparkSession.sparkContext
    _merged(docs, _word_stripes, WORDS_OF_ALL).groupBy("lang", "part").agg(
        F.sum("a").alias("n"), F.collect_list(F.when(F.col("a") >= least, F.struct(F.col("next").alias("phrase"), "a"))).alias("words")
    ).write.parquet(f"{folder}/words")
    every = spark.read.parquet(f"{folder}/words")
    found = every.select("lang", F.inline("words"))
    for size in range(1, longest + 1):
        path = f"{folder}/phrases/size={size}"
        _with_keys(found, size).write.parquet(path)
        phrases = spark.read.parquet(path)
        if size == 1:
            single = phrases.select("lang", F.col("phrase").alias("word"), F.col("last").alias("next"))
        if size == longest or phrases.isEmpty():
            break
        frequent = context.broadcast(FrequentPhrases.of(phrases))
        longer = _merged(docs, lambda part, size=size, sent=frequent: _stripes(part, size, sent.value), STRIPE)
        found = (longer.where(F.col("a") >= least)
                 .join(phrases.select("lang", "phrase", F.col("key").alias("prefix")), "prefix")
                 .join(single, ["lang", "next"])
                 .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a"))
    return every.groupBy("lang").agg(F.sum("n").alias("n")), spark.read.parquet(f"{folder}/phrases").select("lang", "phrase", "a")


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(languages: DataFrame, phrases: DataFrame, covered: int = 100, best: int | None = None) -> DataFrame:
    """Rank the phrases of two words or more that ``count_phrases`` has found.

    A phrase is cut where its parts are most easily explained by chance: with
    ``a`` occurrences of the phrase, ``l`` and ``r`` of its parts and ``n``
    words, the score is the least floor(1000 * a * n / (l * r)) over all cuts
    (ties: the earliest).  A phrase is dropped if a longer one that contains it
    occurs at least ``covered`` % as often.  ``best`` keeps so many per language.

    Counts of a language must stay below 10**15.  No phrases: no rows.
    """
    split = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    inner = (split.where("size > 2")
             .withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, size - length + 1)")))
             .groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("most")))
    kept = (split.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("most") * 100 < F.col("a") * covered, F.lit(True))))

    cut = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counted = (cut.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
               .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
               .join(languages, "lang"))
    score = F.expr("(cast(a as decimal(15)) * 1000 * cast(n as decimal(15)))"
                   " div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = (counted.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    ranked = ranked.where(F.col("rank") <= best) if best else ranked
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
