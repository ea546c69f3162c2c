"""Token-id files: Parquet tables of encoded texts, laid out for selective reads.

One row per text, in ascending order of the id over all files.  Token ids are a
list column with a dictionary (about two bytes a token at 50,000 ids); ids and
positions are delta-encoded.  Row groups and pages are kept small, and pages are
indexed, so a reader that wants some texts or only the metadata columns skips the
rest.  ``shard`` numbers the files in order and ``shard_start`` counts the tokens
of a file before a text, so positions in the whole corpus need no second pass.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.batches import WORD_BYTES, add_columns, ragged, slices, utf8, words

SCHEMA = "id bigint, shard int, shard_start bigint, n_tokens bigint, tokens array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # delta encoding where no dictionary is kept
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
# Words remembered by one worker; the memory starts anew when it is full.
REMEMBERED = 1_000_000

# Words of ASCII signs and Latin letters: composed as they are, and lower-cased one by one.
LATIN = re.compile("[!-~\u00c0-\u00ff]+").fullmatch

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each different word is encoded once and remembered.  Where the tokenizer
    lower-cases words and cuts them by a pattern, words of Latin letters and ASCII
    signs are cut here, all in one pass, and the library only merges the pieces.
    """

    def __init__(self, path: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = self._merger()
        self.known: dict[bytes, bytes] = {}

    def _merger(self):
        """The tokenizer without its first steps, if these are the ones that ``_merge`` takes."""
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        made = json.loads(self.tokenizer.to_str())
        before, cuts = ((made[k] or {}).get(f, []) for k, f in (
            ("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        if ([x["type"] for x in before + cuts] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
                or before[1]["pattern"] != {"Regex": r"\s+"} or not cuts[0]["invert"] or cuts[0]["behavior"] != "Removed"
                or cuts[1]["add_prefix_space"] or cuts[1]["use_regex"]):
            return None
        self.pieces = regex.compile(f" |{cuts[0]['pattern']['Regex']}")
        self.letters = np.zeros((256, 2), "<u4")  # the characters that stand for each one's bytes
        self.letters[:128, 0] = np.arange(128)
        for k in range(0xC0, 0x100):
            self.letters[k] = [ord(c) for c in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(k))[0][0]]
        merger = Tokenizer(self.tokenizer.model)
        merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        return merger

    def _merge(self, found: list[str]) -> list[bytes]:
        """Ids of each word of ``LATIN`` characters."""
        pieces = self.pieces.findall(" ".join(found).lower())
        blank = np.fromiter((p == " " for p in pieces), bool, len(pieces))
        points = self.letters[np.frombuffer(" ".join(pieces).encode("latin-1"), np.uint8)]
        coded = self.merger.encode(points[points > 0].tobytes().decode("utf-32-le"), add_special_tokens=False)
        word = np.cumsum(blank)[~blank][np.array(coded.word_ids, np.int64)]
        cuts = np.searchsorted(word, np.arange(len(found) + 1)).tolist()
        flat = np.array(coded.ids, "<i4").tobytes()
        return [flat[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, found: list[bytes]) -> None:
        texts = [w.decode("utf-8") for w in found]
        plain, other = [], []
        for pair in zip(found, texts):
            (plain if self.merger and LATIN(pair[1]) else other).append(pair)
        if plain and any(t in "".join(w for _, w in plain) for t in self.added):
            plain, other = [], plain + other
        if plain:
            self.known.update(zip([w for w, _ in plain], self._merge([t for _, t in plain])))
        if other:
            coded = self.tokenizer.encode_batch_fast([t for _, t in other], add_special_tokens=False)
            self.known.update((w, np.array(c.ids, "<i4").tobytes()) for (w, _), c in zip(other, coded))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's begin."""
        data, offsets = utf8(column)
        starts, ends, first = words(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cuts = np.concatenate(([0], np.cumsum(ends - starts)))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data[WORD_BYTES[data]])]).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [w for w in different if w not in self.known]:
            self._learn(new)
        each = [self.known[w] for w in different]
        counts = np.fromiter(map(len, each), np.int64, len(each)) // 4
        which = pieces.indices.to_numpy()
        ids = np.frombuffer(b"".join(each), "<i4")[ragged((np.cumsum(counts) - counts)[which], counts[which])]
        return ids, np.concatenate(([0], np.cumsum(counts[which])))[first]


def write_tokens(df: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the files to ``path``.

    The tokenizer must drop white space and must be readable on every executor.
    A null or empty text is written with the end id alone; rows without an id
    come first; rows that share an id keep one row each.
    """
    def run(batches):
        from pyspark import TaskContext

        shard, start = TaskContext.get().partitionId(), 0
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        for part in slices(batches, "text"):
            ids, offsets = encoder.encode(part.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.full(len(part), shard, np.int32)), pa.array(start + offsets[:-1]),
                pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
            ], ["id", "shard", "shard_start", "n_tokens", "tokens"])
            start += int(offsets[-1])

    (df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, SCHEMA).write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``: the number of tokens of the corpus before each text."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row per file: as many as the writing job had partitions
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(shards), "shard").select(
        "id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def checksums(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of each row's ids as little-endian 32-bit integers."""
    def compute():
        def run(part):
            column = part.column(tokens)
            ends = column.offsets.to_numpy()
            flat = memoryview(column.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes())
            return [np.array([zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], np.int64)]
        return run

    return add_columns(rows, tokens, "ids_crc32 bigint", compute,
                       keep=[c for c in rows.columns if c != tokens])
