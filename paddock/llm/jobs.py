"""Jobs over a folder of tables: each takes (spark, source folder) and returns its full result.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text).
Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    byte_bpe, decontamination, html_text, line_dedup, phrases, repetition, simhash, substring_dedup, token_counts,
    token_files, toxicity, warc,
)
from paddock.sources.storage import work_dir

END_ID = 2


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own, which all executors reach."""
    work_dir(spark)  # sets the checkpoint folder where none is set
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files and describe what the files hold."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(read(spark, source_dir, "documents"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    rows = token_files.checksums(token_files.read_tokens(spark, path))
    return rows.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents, with models that never saw the held-out third of the labels."""
    documents = read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = toxicity.train(documents.where(~held_out), read(spark, source_dir, "labels").where(~held_out))
    scored = toxicity.add_score(documents, models, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint all documents and name the component of near-duplicates that each belongs to."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def archive_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and list its records."""
    path = new_folder(spark, "archive")
    warc.write_archive(read(spark, source_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.substring_index(warc.header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"), "refers_to")


def without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that more than a tenth of their site's pages carry."""
    return line_dedup.drop_site_lines(read(spark, source_dir, "documents"))


def repetition_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures of all documents, and whether each is kept."""
    return repetition.add_repetition(read(spark, source_dir, "documents"), keep=["doc_id"])


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and return digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode(read(spark, source_dir, "documents"), ranks, keep=["doc_id"])
    decoded = byte_bpe.decode(coded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or paraphrased, with the items."""
    return decontamination.leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has, and digest what is left."""
    found = substring_dedup.remove_repeats(read(spark, source_dir, "documents"), new_folder(spark, "passages"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.add_main_text(read(spark, source_dir, "pages"), html_text.train(), keep=["page_id", "url"])


def ranked_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    counted = phrases.count_phrases(read(spark, source_dir, "documents"), new_folder(spark, "phrases"), least=100)
    return phrases.collocations(*counted, best=2000)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact token counts of all documents, and which pass a context of 512 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read(spark, source_dir, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    counted = token_counts.add_token_counts(documents, tokenizer, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
