"""Training-data operators against brute-force versions, on small made-up rows with odd ones among them."""

import collections
import os
import random
import re
import struct
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm import (
    byte_bpe, components, decontamination, html_text, line_dedup, repetition, simhash, substring_dedup,
    token_files, toxicity, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="llm-"), "out")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    out = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(20))
    out += [out[3], out[3], out[4] + " end", f"{out[5]}\n{passage}\n{out[6]}", f"{out[7]}\t{passage}  {out[8]}", passage]
    return out + [None, "", " \n\t", "don't 'll x 12² <|endoftext|>  \n 日本 😀!!", "a" * 3000, "x y " * 4000, passage]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, f"s{i % 2}", None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_byte_bpe_equals_the_library_and_decodes(documents, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode(documents, tokenizer("byte_bpe_50k.tiktoken"), token_ends=True)
    assert coded.columns == [*documents.columns, "n_tokens", "ids", "token_ends"]
    got = by_id(byte_bpe.decode(coded, tokenizer("byte_bpe_50k.tiktoken")), "n_tokens", "ids", "token_ends", "decoded")
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        n, packed, ends, decoded = got[i]
        assert n == len(ids) and bytes(packed) == struct.pack(f"<{n}I", *ids) and bytes(decoded).decode() == (text or "")
        assert not n or struct.unpack(f"<{n}I", ends)[-1] == len(decoded)


def test_token_files_hold_all_texts_in_order(spark, documents, texts):
    from tokenizers import Tokenizer

    path = folder()
    token_files.write_tokens(documents, path, tokenizer("word_bpe_49k.json"), 2)
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = token_files.checksums(token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "tokens"))
    got, start = by_id(rows, "start", "n_tokens", "ids_crc32"), 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def brute_repeats(texts, n=13):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        runs = [tuple(found[k:k + n]) for k in range(len(found) - n + 1)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(n)}
        seen |= set(runs)
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


@pytest.mark.parametrize("hot", [2000, 1])
def test_repeated_passages_equal_brute_force(documents, texts, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT_ANCHOR", hot)
    got = substring_dedup.remove_repeats(documents, folder())
    assert by_id(got, "n_words", "n_removed", "kept") == brute_repeats(texts)


def test_simhash_components_equal_all_pairs(documents, texts):
    import xxhash

    prints = []
    for text in texts:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashed = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed)))
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(simhash.near_duplicates(documents), "fingerprint", "component_id")
    assert got == {i: (p - (1 << 64) if p >> 63 else p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.connected_components(links).collect()
    assert {(r.node, r.component) for r in got} == {(k, 0) for k in range(1, 41)}


def test_repetition_counts_equal_brute_force(documents, texts):
    got = by_id(repetition.add_repetition(documents), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed", "kept")
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        runs = collections.Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        again = {k + j for k in range(len(found) - 2) if runs[tuple(found[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(found) < 50 or 100 * len(again) > 50 * len(found)
        assert got[i][:6] == (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
                              len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and got[i][6])


@pytest.mark.parametrize("percent, kept", [(0, True), (10, True), (15, True), (22, False), (26, False), (30, False)])
def test_repeated_passages_decide_the_verdict(percent, kept):
    """Made-up texts of 1,000 equally long words, of which so many percent lie in a passage that occurs twice."""
    passage = [f"p{k:04}" for k in range(percent * 5)]
    text = " ".join(passage + [f"w{k:04}" for k in range(1000 - 2 * len(passage))] + passage)
    *_, failed, verdict = repetition.measure(pa.array([text]))
    assert not failed[0] and verdict[0] == kept


def test_site_lines_are_dropped_only_where_common(spark):
    rows = [(i, f"menu\nbody {i}\n\nbody {i}", None, "big", None, "x") for i in range(40)]
    rows += [(100 + i, "menu\nother", None, "small", None, "x") for i in range(3)] + [(200, None, None, None, None, "x")]
    got = by_id(line_dedup.drop_site_lines(spark.createDataFrame(rows, DOCUMENTS)), "text")
    assert all(got[i] == (f"body {i}\n\nbody {i}",) for i in range(40))
    assert got[100] == ("menu\nother",) and got[200] == (None,)


@pytest.mark.parametrize("pages", [5, 9, 30])
def test_small_sites_lose_their_boilerplate(spark, pages):
    rows = [(i, f"{'menu' if i < 5 else 'other'}\nbody {i}", None, "s", None, "x") for i in range(pages)]
    got = by_id(line_dedup.drop_site_lines(spark.createDataFrame(rows, DOCUMENTS)), "text")
    assert all(got[i] == (f"body {i}",) for i in range(5))


def test_lists_of_site_lines_hold_only_what_is_dropped(spark):
    """The ratio is applied before lines are gathered: no list is filtered afterwards."""
    rows = [(i, f"menu\ngroup {i // 12}", None, None, None, "x") for i in range(240)]
    found = line_dedup.site_lines(spark.createDataFrame(rows, DOCUMENTS))
    assert [len(r.dropped) for r in found.collect()] == [1]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" in plan and "filter(" not in plan


def test_words_are_encoded_as_the_library_encodes_whole_texts():
    """Case, signs, contractions, other scripts, odd white space and the names of special tokens."""
    encoder = token_files.WordEncoder(tokenizer("word_bpe_49k.json"))
    odd = ["a<|startoftext|>b C", "İx ÀÉ it's 'S ''s x'LL 12a3 ß×÷ é ΑΣ a b \x1cq~ \x85 x", "", None,
           "<|endoftext|>", " \n", "中文 日本 a b", "ÉtÉ ÿ ÝÞ¿ don't,,$$$ x²"]
    ids, offsets = encoder.encode(pa.array(odd))
    for text, a, b in zip(odd, offsets, offsets[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("sent", [0, toxicity.SENT_LABELS])
def test_toxicity_ranks_held_out_texts(spark, monkeypatch, sent):
    """Made-up words stand for ordinary and abusive language; labels are sent to the texts or shuffled."""
    monkeypatch.setattr(toxicity, "SENT_LABELS", sent)
    rng = random.Random(2)
    plain, bad = [f"w{k}" for k in range(400)], [f"bad{k}" for k in range(8)]
    rows = []
    for i in range(900):
        found = [rng.choice(plain) for _ in range(rng.randint(20, 80))]
        if i % 5 == 0:
            for _ in range(3):
                found.insert(rng.randrange(len(found)), rng.choice(bad))
        rows.append((i, " ".join(found), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    known = df.where("doc_id < 700")
    models = toxicity.train(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(9000, None, 0), (9001, "", 0)], df.schema)
    scored = toxicity.add_score(df.where("doc_id >= 700").union(odd), models).collect()
    assert min(r.score for r in scored if r.toxic) > max(r.score for r in scored if not r.toxic)


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(3000)]
    items = [[rng.choice(vocabulary) for _ in range(30)] for _ in range(12)]
    texts = [[rng.choice(vocabulary) for _ in range(300)] for _ in range(80)]
    for i in range(12):
        texts[i][100:100] = items[i]
        del texts[i][110:110 + i % 3 * 2]  # some words are missing
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(99, None), (98, "")],
                                 "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, "")],
                                      "item_id bigint, text string")
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def in_order(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


@pytest.mark.parametrize("sent", [0, 60, toxicity.SENT_WORDS])
def test_every_word_has_its_own_evidence(spark, monkeypatch, sent):
    """Made-up words: a rare abusive one keeps its evidence among very many others, and unknown ones have none."""
    monkeypatch.setattr(toxicity, "SENT_WORDS", sent)
    texts = [(" ".join(f"n{i}x{k} n{i}x{k}" for k in range(10_000)) + " common", 0) for i in range(20)]
    texts += [("common slur slur", 1), ("common slur", 1)]
    models = toxicity.estimate(toxicity.write_counts(spark.createDataFrame(
        [(*row, 0) for row in texts], "text string, toxic bigint, curve bigint").repartition(8)))
    asked = spark.createDataFrame([(i, f"u{i}") for i in range(5000)] + [(-1, "slur"), (-2, "n3x7"), (-3, "slur"), (-4, None)],
                                  "doc_id bigint, text string")
    models.curve = np.array([1.0, 0.0, 0.0])
    got = {r.doc_id: r.score for r in toxicity.add_score(asked, models).collect()}
    assert len(got) == 5004 and all(got[i] == 0.5 for i in [*range(5000), -4])
    assert got[-1] == got[-3] > 0.9 and got[-2] < 0.5


def test_every_labelled_row_is_counted(spark):
    """Made-up texts with an abusive word of their own each: all of these words give evidence."""
    rows = [(i, f"common words here slur{i} slur{i}" if i % 2 else "common words here", i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    models = toxicity.train(df, df)
    word, _ = toxicity._hashed(pa.array([f"slur{i}" for i in range(1, 60, 2)]))
    assert (models.sent.find(word)[0] > 0).all()


def brute_leaks(texts, items):
    """All (text, item) with 80% of an item, or 60% and its answer, in order within twice its length."""
    out = set()
    for t, text in enumerate(texts):
        have = set(text)
        for i, (item, answer) in enumerate(items):
            n = len(item)
            if 10 * sum(w in have for w in item) < 6 * n:
                continue
            for a in range(len(text)):
                part = text[a:a + 2 * n]
                if text[a] in item and 10 * sum(w in item for w in part) >= 6 * n:
                    size = in_order(item, part)
                    if 10 * size >= 8 * n or 10 * size >= 6 * n and in_order(answer, part) == len(answer):
                        out.add((t, i))
                        break
    return out


def large_benchmark():
    """Made-up items that together hold every word of the texts, and texts with copies and paraphrases of some."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(4000)]
    items = []
    for _ in range(3000):
        item = [rng.choice(vocabulary) for _ in range(rng.randint(15, 59))]
        items.append((item, item[-4:]))
    texts = [[rng.choice(vocabulary) for _ in range(250)] for _ in range(150)]
    for i, text in enumerate(texts[:120]):
        item, answer = items[i]
        rest = item[:-4]
        if i % 2:  # a paraphrase: other words for a third of those before the answer
            rest = [f"other{k}" if k % 3 == 1 else w for k, w in enumerate(rest)]
        at = rng.randrange(len(text))
        text[at:at] = rest + answer
    return texts, items


def test_leaks_of_a_large_benchmark_equal_brute_force(spark):
    texts, items = large_benchmark()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, f"{' '.join(item[:-4])}. {' '.join(answer)}.")
                                       for i, (item, answer) in enumerate(items)], "item_id bigint, text string")
    want = brute_leaks(texts, items)
    assert {(i, i) for i in range(120)} <= want
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == want


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 30
    pages = [(3, "http://a", long), (1, "http://b\r\nX: y", long), (2, None, "short"), (5, "u", "short"), (4, "v", None)]
    path = folder()
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    rows = {r.page_id: r for r in warc.original_records(warc.read_archive(spark, path)).withColumn(
        "type", warc.header_field("WARC-Type")).collect()}
    for page, _, html in pages:
        assert bytes(rows[page].payload).decode() == (html or "")
        head, _, body = bytes(rows[page].record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4
    assert {p: (r.type, r.refers_to) for p, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}


def test_main_text_of_unseen_layouts(spark):
    model = html_text.train()
    right = total = 0
    for html, labels in html_text.labelled_pages(100, seed=77):
        got = model.decode([html_text.features(b) for b in html_text.leaf_blocks(html)])
        right, total = right + sum(a == b for a, b in zip(got, labels)), total + len(labels)
    assert right / total > 0.98
    page = ("<head><title>T</title><script>var a='</p>';</script></head><nav><a href=/>Home</a></nav><article><h1>One &amp;\n two"
            "</h1><p>First <b>part<br><p>Second.</article><footer>&copy; us</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id bigint, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.add_main_text(df, model).collect()}
    assert got == {1: ("One & two\nFirst part\nSecond.", 28), 2: ("", 0), 3: ("", 0)}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    assert byte_bpe.encode(none, ranks).count() == 0
    assert repetition.add_repetition(none).count() == 0
    assert line_dedup.drop_site_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none, folder()).count() == 0
    assert decontamination.leaks(none, documents.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    models = toxicity.train(none, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.add_score(documents, models).count() == documents.count()


def test_pipeline_on_small_tables(spark):
    import corpus_pipeline

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, source).schema.names == docs.columns
    coded = corpus_pipeline.run(spark, source)
    assert 0 < coded.count() <= docs.count() and coded.where("not exact").count() == 0


def test_encoding_and_checking_in_one_pass(documents):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    got = by_id(byte_bpe.encode_checked(documents, ranks, keep=["doc_id"]), "n_tokens", "ids", "exact")
    want = by_id(byte_bpe.encode(documents, ranks), "n_tokens", "ids")
    assert got == {i: (*coded, True) for i, coded in want.items()}


def test_many_lines_to_drop_are_joined_with_the_same_result(spark, monkeypatch):
    rows = [(i, f"Menu\nText {i}.\nMenu", None, None if i % 3 else "site", None, "kept") for i in range(40)]
    rows.append((99, None, None, "site", None, "kept"))
    df = spark.createDataFrame(rows, DOCUMENTS)
    sent = by_id(line_dedup.drop_site_lines(df), "text", "source", "score")
    monkeypatch.setattr(line_dedup, "SENT_LINES", -1)
    assert by_id(line_dedup.drop_site_lines(df), "text", "source", "score") == sent
    assert sent[5] == ("Text 5.", None, "kept") and sent[99] == (None, "site", "kept")
