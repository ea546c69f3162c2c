"""Phrase counts and ranks against a plain count of every word sequence."""

import random
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from paddock.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, least, best):
    """All phrases of two to five words, scored and ranked in plain Python."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        most = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    most[p[i:i + size]] = max(most[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if most[p] < a:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)}
    return out


def ranked(spark, rows, least, best=50):
    docs = spark.createDataFrame(rows, "lang string, text string")
    counted = phrases.count_phrases(docs, tempfile.mkdtemp(prefix="phrases-") + "/new", least)
    return {tuple(r) for r in phrases.collocations(*counted, best=best).collect()}


def test_equals_brute_force(spark):
    rnd = random.Random(5)
    words = ["New", "new", "York", "city", "of", "the", "é", " x", "a|b", "A", "日本"]
    rows = [(rnd.choice(["en", "en", "en", "fr", None]),
             "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rnd.randint(0, 60))))
            for _ in range(200)] + [("en", None), ("en", ""), ("de", "..."), (None, None)]
    rows += [("en", "one long repeated passage here. " * 5000)]
    assert ranked(spark, rows, 12) == brute_force(rows, 12, 50)


@pytest.mark.parametrize("rows", [[], [("en", None)], [("en", "too few words")]])
def test_no_phrases(spark, rows):
    assert ranked(spark, rows, 2) == set()


def test_a_crowded_table_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BITS_EACH", 1)
    rows = [("en", " ".join(f"w{(i * 7 + k) % 50}" for k in range(40))) for i in range(60)]
    assert ranked(spark, rows, 3) == brute_force(rows, 3, 50)
