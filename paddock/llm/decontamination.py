"""Benchmark passages in documents, found by latent semantic retrieval.

A document holds an item if, within a stretch of ``SPREAD`` times the item's
length, most of the item's words stand in its order: 80%, or for paraphrases 60%
together with the item's answer.

Comparing every stretch word by word would take too long, so candidates are
selected in latent spaces: the right singular vectors of the items' matrix of word
counts.  The product of a stretch with an item there is the number of the item's
words that the stretch covers, whatever else it contains.  A space is shared by few
items and keeps every direction in which they differ, so the number is exact and
no stretch that could hold an item is passed over.  An item's commonest words are
left out, and what it needs of the others is lowered to match.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paddock.llm.batches import hashes, slices, utf8, words
from paddock.llm.toxicity import PLAIN_WORD_BYTES

STEP_WORDS = 32  # stretches begin at every step
SPREAD = 2
SAME = 0.8  # share of an item's words in order: a copy
PARAPHRASE = 0.6  # enough if the answer is there too
SPACE_ITEMS = 256  # items that share a latent space
# Items compared in one pass over the documents: their spaces are what a task holds in memory.
BLOCK_ITEMS = 4096


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words without punctuation, and the first word of each text."""
    data, offsets = utf8(pc.utf8_lower(column))
    starts, ends, first = words(data, offsets, PLAIN_WORD_BYTES)
    return hashes(data, starts, ends), first


class Sequence:
    """Words of which the longest common subsequence with other texts is asked for."""

    def __init__(self, found: list[int]):
        self.size, self.at = len(found), {}
        for i, w in enumerate(found):
            self.at[w] = self.at.get(w, 0) | 1 << i

    def common(self, text: list[int], least: float) -> int:
        """Length of the longest common subsequence, or 0 where it can't reach ``least`` words.

        All rows of the usual table are bits of one number.
        """
        hits = [m for w in text if (m := self.at.get(w))]
        if len(hits) < least:
            return 0
        full = (1 << self.size) - 1
        row = full
        for at in hits:
            hit = row & at
            row = (row + hit | row - hit) & full
        return self.size - row.bit_count()


@dataclass
class Space:
    """Some benchmark items and their latent space."""

    ids: list
    words: list[Sequence]
    answers: list[Sequence]
    steps: np.ndarray  # how many steps hold any stretch of an item's spread
    need: np.ndarray  # how many of an item's terms a stretch that holds it covers at least
    keys: np.ndarray  # sorted hashes of the terms
    terms: np.ndarray  # terms by dimensions
    items: np.ndarray  # dimensions by items


def _least(size: int) -> int:
    """The fewest words in order that count for an item of ``size`` words."""
    return ceil(PARAPHRASE * size - 1e-9)


def latent_space(ids: list, texts: list[str]) -> Space | None:
    """The space of some items; None if none of them has a word."""
    hashed, first = _words(pa.array(texts, pa.string()))
    sentences = [t.rstrip(" .!?\n").replace("!", ".").replace("?", ".").rpartition(".")[2] for t in texts]
    last, last_first = _words(pa.array(sentences, pa.string()))
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return None
    keys, column, frequency = np.unique(hashed, return_inverse=True, return_counts=True)
    counts = np.zeros((len(some), len(keys)))
    need = np.zeros(len(some), np.float32)
    for row, i in enumerate(some):
        size = int(first[i + 1] - first[i])
        term, times = np.unique(column[first[i]:first[i + 1]], return_counts=True)
        order = np.argsort(frequency[term], kind="stable")
        term, times = term[order], times[order]
        # Half of the least words must be among these, even if all that are left out are there.
        enough = size - _least(size) // 2
        kept = int(np.searchsorted(np.cumsum(times), enough)) + 1
        counts[row, term[:kept]] = times[:kept]
        need[row] = _least(size) - (size - times[:kept].sum())
    used = np.flatnonzero(counts.any(axis=0))
    left, scale, right = np.linalg.svd(counts[:, used], full_matrices=False)
    rank = int((scale > 1e-6 * scale[0]).sum())  # equal items share a direction
    sizes = np.diff(first)[some]
    return Space(
        [ids[i] for i in some],
        [Sequence(hashed[first[i]:first[i + 1]].tolist()) for i in some],
        [Sequence(last[last_first[i]:last_first[i + 1]].tolist()) for i in some],
        (SPREAD * sizes + 2 * STEP_WORDS - 2) // STEP_WORDS, need, keys[used],
        right[:rank].T.astype(np.float32), (left * scale)[:, :rank].T.astype(np.float32))


def _spaces(batches):
    """One pickled space for each ``SPACE_ITEMS`` rows."""
    ids, texts = [], []

    def made():
        space = latent_space(ids, texts)
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(space)] if space else [], pa.binary())], ["space"])

    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            ids.append(item)
            texts.append(text)
            if len(ids) == SPACE_ITEMS:
                yield made()
                ids, texts = [], []
    if ids:
        yield made()


def _share(found: list[int], item: Sequence, answer: Sequence) -> float:
    """The largest share of the item that a stretch of ``found`` holds in order, 0 if none counts."""
    least, best = _least(item.size), 0
    if item.common(found, least) < least:
        return 0.0
    for a, word in enumerate(found):
        if word in item.at:
            stretch = found[a:a + SPREAD * item.size]
            size = item.common(stretch, max(least, best + 1))
            if size >= max(least, best + 1) and (
                    size / item.size >= SAME or answer.common(stretch, answer.size) == answer.size):
                best = size
                if best == item.size:
                    break
    return best / item.size


def _matches(hashed: np.ndarray, first: np.ndarray, space: Space):
    """(text, item, share of the item's words found in order) for every copy or paraphrase."""
    at = np.minimum(np.searchsorted(space.keys, hashed), len(space.keys) - 1)
    told = np.flatnonzero(space.keys[at] == hashed)
    if not len(told):
        return
    sizes = np.diff(first)
    steps = -(-sizes // STEP_WORDS)
    ends = np.cumsum(steps)
    text = np.repeat(np.arange(len(sizes)), steps)
    owner = np.searchsorted(first, told, "right") - 1
    step = (ends - steps)[owner] + (told - first[owner]) // STEP_WORDS
    # A word counts once a step, as often as the item has it.
    step, term = np.divmod(np.unique(step * len(space.keys) + at[told]), len(space.keys))
    used, begins, counts = np.unique(step, return_index=True, return_counts=True)
    sums = space.terms[term[begins]]
    for k in range(1, int(counts.max())):
        more = np.flatnonzero(counts > k)
        sums[more] += space.terms[term[begins[more] + k]]
    covered = np.zeros((len(text) + 1, len(space.ids)), np.float32)
    covered[used + 1] = np.rint(sums @ space.items)
    np.cumsum(covered, axis=0, out=covered)
    best: dict[tuple[int, int], float] = {}
    for length in np.unique(space.steps).tolist():
        some = np.flatnonzero(space.steps == length)
        mine = covered[:, some]
        last = np.minimum(np.arange(len(text)) + length, ends[text])
        for s, k in zip(*(x.tolist() for x in np.nonzero(mine[last] - mine[:-1] >= space.need[some]))):
            t, i = int(text[s]), int(some[k])
            if best.get((t, i), 0) < 1:
                begin = int(first[t]) + STEP_WORDS * (s - int(ends[t] - steps[t]))
                found = hashed[begin:min(begin + STEP_WORDS * length, int(first[t + 1]))].tolist()
                share = _share(found, space.words[i], space.answers[i])
                if share:
                    best[t, i] = max(share, best.get((t, i), 0))
    for (t, i), share in best.items():
        yield t, space.ids[i], share


def leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
          item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item it holds: ids, and ``share`` of the item's words found in order.

    An item's answer is its last sentence.  Items are compared in blocks of
    bounded size, so the benchmark may be of any size.  Items without words
    match nothing; rows without a text hold nothing.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text).alias("text")).where("text is not null")
    n_items = items.count()
    blocks = max(1, -(-n_items // BLOCK_ITEMS))
    schema = f"{id_column} {texts.schema['id'].dataType.simpleString()}, " \
             f"{item_column} {items.schema['item'].dataType.simpleString()}, share double"
    item_type = to_arrow_type(items.schema["item"].dataType)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        made = rows.coalesce(max(1, n_items // blocks // SPACE_ITEMS)).mapInArrow(_spaces, "space binary").collect()
        spread = spark.sparkContext.broadcast([pickle.loads(r.space) for r in made])

        def run(batches, spread=spread):
            for part in slices(batches, "text"):
                hashed, first = _words(part.column("text"))
                hits = [hit for space in spread.value for hit in _matches(hashed, first, space)]
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array([t for t, _, _ in hits], pa.int64())),
                    pa.array([i for _, i, _ in hits], item_type),
                    pa.array([s for _, _, s in hits], pa.float64())], [id_column, item_column, "share"])

        part = texts.mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found
