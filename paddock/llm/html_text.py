"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks: text between the tags of block elements.  Each
block is described by its ancestors' tags and class names and by its text; the
field labels the blocks of a page together, as main text or not, and Viterbi
decoding picks the likeliest labels.  The field is trained on labelled pages of
many layouts, which ``labelled_pages`` renders.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame

from paddock.llm.batches import add_columns

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style noscript template svg math iframe object select textarea title".split())
# A new block of the first kind ends an open one of the same kind.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main nav ol pre section table ul".split())
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    path: list[tuple[str, tuple[str, ...]]]  # tag and class words of each ancestor, outermost first
    linked: int = 0  # characters inside links


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def finish_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(Block(text, list(self.open), self.linked))
        self.parts, self.linked = [], 0

    def pop(self, until: int) -> None:
        self.finish_block()
        self.unseen -= sum(tag in UNSEEN for tag, _ in self.open[until:])
        del self.open[until:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        if tag == "body" and self.unseen:
            self.pop(0)  # a head that was never closed
        self.finish_block()
        ended = CLOSES.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
        while self.open and self.open[-1][0] in ended:
            self.pop(len(self.open) - 1)
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.open.append((tag, tuple(w for w in re.split(r"[^a-z]+", names) if w)))
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.pop(k)
                return
        self.finish_block()

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def leaf_blocks(html: str) -> list[Block]:
    """The texts of a page in order; character references decoded, white space in a block made one blank."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish_block()
    return reader.blocks


def features(block: Block) -> list[str]:
    size, links = len(block.text), block.linked / len(block.text)
    out = [f"size {min(size.bit_length(), 9)}", f"links {round(4 * links)}", f"in {block.path[-1][0]}" if block.path else "in",
           "sentence" if block.text[-1] in ".!?:;\"'»”…" else "no sentence"]
    for tag, names in block.path:
        out.append(f"under {tag}")
        out.extend(f"named {n}" for n in names)
    return list(dict.fromkeys(out))


@dataclass
class Field:
    """Weights in favour of main text: of features, and of the label before (other, main)."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in block) for block in page]

    def decode(self, page: list[list[str]]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        best, back = (0.0, 0.0), []
        for k, score in enumerate(self.scores(page)):
            came = [[best[a] + (self.steps[a][b] if k else 0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(c[1] > c[0]) for c in came])
            best = max(came[0]), max(came[1]) + score
        labels, now = [], int(best[1] > best[0]) if back else 0
        for step in reversed(back):
            labels.append(bool(now))
            now = step[now]
        return labels[::-1]

    def marginals(self, page: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """Probability that each block is main text, and the expected number of each pair of labels."""
        def add(a, b):
            high, low = max(a, b), min(a, b)
            return high + log(1 + exp(low - high))

        scores, n = self.scores(page), len(page)
        ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)] * n
        for s in scores[1:]:
            a = ahead[-1]
            ahead.append((add(a[0] + self.steps[0][0], a[1] + self.steps[1][0]),
                          add(a[0] + self.steps[0][1], a[1] + self.steps[1][1]) + s))
        for k in range(n - 2, -1, -1):
            b, s = behind[k + 1], scores[k + 1]
            behind[k] = (add(self.steps[0][0] + b[0], self.steps[0][1] + s + b[1]),
                         add(self.steps[1][0] + b[0], self.steps[1][1] + s + b[1]))
        total = add(*ahead[-1])
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for k in range(1, n):
            for a in (0, 1):
                for b in (0, 1):
                    pairs[a][b] += exp(ahead[k - 1][a] + self.steps[a][b] + scores[k] * b + behind[k][b] - total)
        return [exp(ahead[k][1] + behind[k][1] - total) for k in range(n)], pairs


def fit(pages: list[tuple[list[list[str]], list[bool]]], rounds: int = 12, rate: float = 0.3,
        decay: float = 1e-3) -> Field:
    """Maximise the labels' likelihood by stochastic gradient steps, sized per weight."""
    model, sizes, order = Field(), {}, random.Random(3)
    pages = [p for p in pages if p[0]]

    def step(key, value: float, slope: float) -> float:
        slope -= decay * value
        sizes[key] = sizes.get(key, 1e-6) + slope * slope
        return value + rate * slope / sizes[key] ** 0.5

    for _ in range(rounds):
        order.shuffle(pages)
        for page, labels in pages:
            likely, pairs = model.marginals(page)
            slopes: dict[str, float] = {}
            for block, label, p in zip(page, labels, likely):
                for f in block:
                    slopes[f] = slopes.get(f, 0.0) + label - p
            for f, slope in slopes.items():
                model.weights[f] = step(f, model.weights.get(f, 0.0), slope)
            for a, b in zip(labels, labels[1:]):
                pairs[a][b] -= 1
            for a in (0, 1):
                for b in (0, 1):
                    model.steps[a][b] = step((a, b), model.steps[a][b], -pairs[a][b])
    return model


# Containers of main text and of everything else, by tag and class name.
MAIN = ("article|main|div content|div article|div post|div entry|div story|section text|div body|article post|"
        "main content|section article").split("|")
OTHER = ("nav|header|footer|aside|form|div ad|div ads|div advert|div banner|div sponsored|div promo|div sidebar|div menu|"
         "div navigation|div breadcrumb|div notice|div cookie|div consent|div alert|div popup|div newsletter|div subscribe|"
         "div comments|section comments|ol comment|div related|div share|div social|div footer|div header|div widget|"
         "div login|div search|aside sidebar|section related|div disclaimer|div warning|ul menu|div toolbar|"
         "div discussion|div replies|div recommended|div pagination").split("|")


def labelled_pages(count: int = 600, seed: int = 11) -> list[tuple[str, list[bool]]]:
    """Made-up pages of many layouts, each with one label per leaf block: is it main text?"""
    rng = random.Random(seed)

    def sentence(low: int, high: int) -> str:
        made = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 4)))
                for _ in range(rng.randint(low, high))]
        return " ".join(made).capitalize() + rng.choice(["", ".", ".", ".", "!"])

    def container(kind: str, inside: str) -> str:
        tag, _, name = kind.partition(" ")
        attribute = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def aside(labels: list[bool]) -> str:
        inside = []
        for _ in range(rng.choice([1, 1, 2, 4])):
            text = sentence(1, rng.choice([4, 12, 40]))
            labels.append(False)
            inside.append(rng.choice([f"<p>{text}</p>", f'<ul><li><a href="/">{text}</a></li></ul>', f"<div>{text}</div>",
                                      f"<h3>{text}</h3>"]))
        if len(inside) == 1 and rng.random() < 0.5:
            inside = [re.sub("<[^>]*>", "", inside[0])]
        return container(rng.choice(OTHER), "".join(inside))

    pages = []
    for _ in range(count):
        labels: list[bool] = []
        html = "".join(aside(labels) for _ in range(rng.randint(0, 4)))
        body = []
        if rng.random() < 0.9:
            title = f"<h1>{sentence(1, 9)}</h1>"
            body.append(f"<header>{title}</header>" if rng.random() < 0.1 else title)
            labels.append(True)
        for _ in range(rng.randint(1, 12)):
            if rng.random() < 0.12:
                body.append(aside(labels))
            text, form = sentence(1, rng.choice([3, 20, 80])), rng.random()
            labels.append(True)
            body.append(f"<h2>{text}</h2>" if form < 0.1 else f"<ul><li>{text}</li></ul>" if form < 0.2
                        else f"<blockquote>{text}</blockquote>" if form < 0.25 else f"<p><b>{text}<br>" if form < 0.3
                        else f"<table><tr><td>{text}</td></tr></table>" if form < 0.33 else f"<p>{text}</p>")
        html += container(rng.choice(MAIN), "".join(body)) + "".join(aside(labels) for _ in range(rng.randint(0, 4)))
        pages.append((f"<html><head><title>{sentence(2, 5)}</title></head><body>{html}</body></html>", labels))
    return pages


def train(pages: list[tuple[str, list[bool]]] | None = None) -> Field:
    """Fit the field on labelled pages, by default on ``labelled_pages()``."""
    return fit([([features(b) for b in leaf_blocks(html)], labels) for html, labels in pages or labelled_pages()])


def main_text(html: str, model: Field) -> str:
    blocks = leaf_blocks(html)
    labels = model.decode([features(b) for b in blocks])
    return "\n".join(b.text for b, main in zip(blocks, labels) if main)


def add_main_text(df: DataFrame, model: Field, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main blocks of each whole page joined by line feeds, and ``n_chars``.

    A null or empty page, or one without main text, has an empty text.
    """
    def compute():
        def run(part):
            texts = [main_text(page or "", model) for page in part.column(html).to_pylist()]
            return [texts, np.array([len(t) for t in texts], np.int64)]
        return run

    return add_columns(df, html, "text string, n_chars bigint", compute, keep)
