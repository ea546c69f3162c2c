"""Token counts of texts and of all their prefixes against the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", " ", "  ", "\n", "'", "re", "'re", "'ll", "'s", "don't", "1", "23", "é", "日本", "!", "...", "\t", " ",
         "<|endoftext|>", "<|endof", "hello", " world", "\x1c", "　", "aaaa", "======", "ß", "🙂"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix(spark, library):
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 12))) for _ in range(400)]
    texts += [None, "", "<|endoftext|>" * 2, "x" * 300 + " " * 200 + "y", "日本語" * 60]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("N_TOKENS", F.lit("old"))
    for r in token_counts.add_token_counts(df, FILE, prefixes=True).collect():
        text = r.text or ""
        assert r.n_tokens == library(text), text
        assert r.prefix_tokens == [library(text[:k + 1]) for k in range(len(text))], text


def test_budgets_are_lookups(spark, library):
    text = "The quick brown fox's 12 friends weren't   there... \n" * 5
    df = token_counts.add_token_counts(spark.createDataFrame([(text,), (None,)], "text string"), FILE, prefixes=True)
    for budget in (0, 1, 7, 40, 10_000):
        got = df.select(token_counts.characters_within(budget), token_counts.tokens_of_first(budget)).collect()
        assert got[0][0] == max(k for k in range(len(text) + 1) if library(text[:k]) <= budget)
        assert got[0][1] == library(text[:budget]) and tuple(got[1]) == (0, 0)


def test_a_very_long_text_and_no_rows(spark, library):
    text = "word " * 400_000 + "z" * 20_000
    df = spark.createDataFrame([(text,)], "text string")
    assert token_counts.add_token_counts(df, FILE).first().n_tokens == library(text)
    assert token_counts.add_token_counts(df.limit(0), FILE, prefixes=True).count() == 0
