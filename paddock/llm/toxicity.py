"""Toxic texts by class-conditional Kneser-Ney models.

Two word models, of toxic and of ordinary texts, are counted over all labelled
rows.  A text's evidence is its log-likelihood under the toxic model less that
under the ordinary one, per word: over the whole text, and over its densest
passage, so that a few abusive lines in a long text count.  A logistic curve turns
both into a score.  It is fitted with models that leave out the rows it is fitted
on; the models that score are then made from every labelled row.

Rare expressions must not decide: each count is discounted, and what the discount
takes from a class goes to one shared back-off distribution, the Kneser-Ney
continuation counts (after how many different words a word occurs in ordinary
text).  The discount is a large share of a count, so most weight is shared.  Only
what a class has beyond that is evidence, and a word unknown to both models gives
none.  Models of word pairs are left out: their few counts per pair tell little.

Words are counted by their full hash in a written table that grows with the
corpus.  The commonest words go to every task; where there are more, the others
are joined to the texts that hold them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import WORD_BYTES, add_columns, hashes, mix, slices, utf8, words
from paddock.sources.storage import work_dir

# Taken from each count: this share of it, and at least DISCOUNT.
DISCOUNT = 1.0
DISCOUNT_SHARE = 0.98
PASSAGE_WORDS = 32
# Of labelled rows, one in so many is left out of the first models to fit the curve, at most CURVE_ROWS in all.
CURVE_SHARE = 5
CURVE_ROWS = 20_000
# Up to so many labels (some 30 bytes each) go to the texts; beyond that, labelled texts are shuffled to their labels.
SENT_LABELS = 4_000_000
# Up to so many words (12 bytes each) go to every task.
SENT_WORDS = 4_000_000

PLAIN_WORD_BYTES = WORD_BYTES.copy()
PLAIN_WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = False


def _hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the first word of each text."""
    data, offsets = utf8(pc.utf8_lower(column))
    starts, ends, first = words(data, offsets, PLAIN_WORD_BYTES)
    return hashes(data, starts, ends).view(np.int64), first


def _count_pairs(batches):
    for part in slices(batches, "text"):
        word, first = _hashed(part.column("text"))
        before = np.concatenate(([0], word[:-1])) if len(word) else word
        before[first[:-1][np.diff(first) > 0]] = 0
        toxic, curve = (np.repeat(part.column(c).to_numpy(zero_copy_only=False), np.diff(first)) for c in ("toxic", "curve"))
        _, at, pair = np.unique(mix(before.view(np.uint64)) ^ word.view(np.uint64), return_index=True, return_inverse=True)
        counts = np.bincount(pair * 4 + 2 * curve + toxic, minlength=4 * len(at)).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays([pa.array(word[at]), pa.array(before[at]), *map(pa.array, counts.T)],
                                         ["word", "before", *COUNTS])


# Of the rows the first models are made from, and of those that fit the curve.
COUNTS = ["ordinary", "toxic", "curve_ordinary", "curve_toxic"]


def count_words(labelled: DataFrame) -> DataFrame:
    """Counts of each word's hash in (text, toxic, curve) rows: in all, and (``first_``) without those for the curve.

    ``after``: the different words before it in ordinary texts.
    """
    sums = [F.sum(c).alias(c) for c in COUNTS]
    every = {c: F.col(c) + F.col(f"curve_{c}") for c in ("toxic", "ordinary")}
    return (labelled.mapInArrow(_count_pairs, "word bigint, before bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))
            .groupBy("word", "before").agg(*sums)
            .groupBy("word").agg(
                *[F.sum(x).alias(c) for c, x in every.items()], F.count_if(every["ordinary"] > 0).alias("after"),
                *[F.sum(c).alias(f"first_{c}") for c in every], F.count_if(F.col("ordinary") > 0).alias("first_after")))


@dataclass
class SentWords:
    """Sorted hashes of the words that every task holds, and their evidence."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The evidence of each word (0 if not held), and which are held."""
        if not len(self.keys):
            return np.zeros(len(word), np.float32), np.zeros(len(word), bool)
        at = np.minimum(np.searchsorted(self.keys, word), len(self.keys) - 1)
        held = self.keys[at] == word
        return np.where(held, self.values[at], np.float32(0)), held

    def evidence(self, column: pa.Array, joined: pa.Array | None = None) -> np.ndarray:
        """For each text the mean evidence a word, overall and in its densest passage (0 without words).

        ``joined`` lists for each text its other words that have evidence.
        """
        word, first = _hashed(column)
        out = np.zeros((len(column), 2))
        if not len(word):
            return out
        value, _ = self.find(word)
        sizes = np.diff(first)
        if joined is not None and len(pairs := joined.flatten()):
            salt = mix(np.arange(1, len(column) + 1, dtype=np.uint64)).view(np.int64)
            owner = pc.list_parent_indices(joined).to_numpy()
            keys = pairs.field("word").to_numpy() ^ salt[owner]
            order = np.argsort(keys)
            value = value + SentWords(keys[order], pairs.field("value").to_numpy()[order]).find(
                word ^ np.repeat(salt, sizes))[0]
        sums = np.concatenate(([0.0], np.cumsum(value, dtype=np.float64)))
        some = np.flatnonzero(sizes)
        begin, end = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
        last = np.minimum(np.arange(len(word)) + PASSAGE_WORDS, end)
        start = np.maximum(last - PASSAGE_WORDS, begin)
        out[some, 0] = (sums[first[1:]] - sums[first[:-1]])[some] / sizes[some]
        out[some, 1] = np.maximum.reduceat((sums[last] - sums[start]) / (last - start), first[:-1][some])
        return out


@dataclass
class ClassModels:
    """The evidence of all words, and the weights of the curve."""

    sent: SentWords
    others: DataFrame | None  # word, value: those that are joined to the texts
    curve: np.ndarray | None = None  # of the evidence overall, in the densest passage, and 1


def write_counts(labelled: DataFrame) -> DataFrame:
    """The counts of (text, toxic, curve) rows, as a written table."""
    spark = labelled.sparkSession
    path = f"{work_dir(spark)}/llm/words-{uuid.uuid4().hex}"
    count_words(labelled).write.parquet(path)
    return spark.read.parquet(path)


def estimate(counts: DataFrame) -> ClassModels:
    """The models of a table of words with their counts ``toxic``, ``ordinary`` and ``after``."""
    less = {c: F.greatest(F.col(c) - F.greatest(F.lit(DISCOUNT), DISCOUNT_SHARE * F.col(c)), F.lit(0.0))
            for c in ("toxic", "ordinary")}
    seen = F.col("toxic") + F.col("ordinary") > 0
    total = counts.agg(*[F.sum(c).alias(c) for c in less], *[F.sum(x).alias(f"{c}_left") for c, x in less.items()],
                       F.sum(F.when(seen, F.col("after") + 0.5)).alias("after")).first()
    shared = (F.col("after") + 0.5) / F.lit(total.after or 1.0)
    size = {c: max(total[c] or 0, 1) for c in less}
    toxic, ordinary = (x / size[c] + (1 - (total[f"{c}_left"] or 0) / size[c]) * shared for c, x in less.items())
    # Words that neither class has beyond the discount give no evidence.
    told = counts.where((F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT)).select(
        "word", F.log(toxic / ordinary).cast("float").alias("value"),
        F.floor(8 * F.log2(F.col("toxic") + F.col("ordinary"))).alias("level"))
    least, room = None, SENT_WORDS
    for row in told.groupBy("level").count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            least = row["level"]
            break
    sent = told if least is None else told.where(F.col("level") > least)
    table = sent.select("word", "value").toArrow()
    keys, values = table.column("word").to_numpy(), table.column("value").to_numpy()
    order = np.argsort(keys)
    return ClassModels(SentWords(keys[order], values[order]),
                       None if least is None else told.where(F.col("level") <= least).select("word", "value"))


def _add_from_evidence(df: DataFrame, models: ClassModels, text: str, fields: str, function,
                       keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` that ``function`` makes of each text's evidence."""
    spread = df.sparkSession.sparkContext.broadcast(models.sent)
    keep = df.columns if keep is None else keep
    if models.others is None:
        return add_columns(df, text, fields, lambda: lambda part: function(
            spread.value.evidence(part.column(text))), keep)

    def unknown(batches):
        for part in slices(batches, "text"):
            word, first = _hashed(part.column("text"))
            rest = np.flatnonzero(~spread.value.find(word)[1])
            owner = part.column("key").to_numpy()[np.searchsorted(first, rest, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(word[rest])], ["key", "word"])

    # Equal texts have equal evidence, so a text's hash is its key and each of its words is joined once.
    key = F.xxhash64(text)
    joined = (df.select(key.alias("key"), F.col(text).alias("text")).mapInArrow(unknown, "key bigint, word bigint")
              .distinct().join(models.others, "word")
              .groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("word", "value")).alias("__joined")))
    return add_columns(df.join(joined, key == F.col("__key"), "left"), text, fields, lambda: lambda part: function(
        spread.value.evidence(part.column(text), part.column("__joined"))), [*keep, "__joined"]).drop("__joined")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton steps with a small penalty."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-2, 1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ClassModels:
    """Fit the models on the documents that ``labels`` marks 0 or 1; other labels are left out.

    Without a row of either class every text scores the same.
    """
    marks = (labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.col(label).cast("bigint").alias("toxic")))
    if marks.limit(SENT_LABELS + 1).count() <= SENT_LABELS:
        marks = F.broadcast(marks)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    held = F.pmod(F.xxhash64("id"), F.lit(CURVE_SHARE)) == 0
    counts = write_counts(texts.join(marks, "id").select("text", "toxic", held.cast("bigint").alias("curve")))
    first = estimate(counts.select("word", *[F.col(f"first_{c}").alias(c) for c in ("toxic", "ordinary", "after")]))
    rows = (_add_from_evidence(texts.where(held).join(marks.where(held), "id"), first, "text",
                               "overall double, densest double", lambda evidence: list(evidence.T), ["id", "toxic"])
            .orderBy(F.xxhash64("id", F.lit(1))).limit(CURVE_ROWS).toArrow().to_pandas())
    models = estimate(counts)
    models.curve = fit_curve(rows[["overall", "densest"]].to_numpy(float), rows["toxic"].to_numpy(float))
    return models


def add_score(df: DataFrame, models: ClassModels, text: str = "text", keep: list[str] | None = None,
              out: str = "score") -> DataFrame:
    """Add ``score`` (or ``out``), 0 to 1, higher where a text is likelier toxic.

    Empty texts score as texts without evidence.
    """
    curve = models.curve

    def score(evidence: np.ndarray) -> list[np.ndarray]:
        return [1 / (1 + np.exp(-np.clip(evidence @ curve[:2] + curve[2], -30, 30)))]

    return _add_from_evidence(df, models, text, f"{out} double", score, keep)
