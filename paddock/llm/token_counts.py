"""Exact token counts of texts and of all their prefixes, without encoding any prefix.

A byte-level BPE encoding has this property: the encoding of a prefix is that of
a shorter prefix plus one token, and exactly one token fits.  It fits if no rule
of the merge list would join anything across the border between it and the last
token of the shorter prefix.  So a table from the shortest to the longest prefix
gives every count, each from an earlier one.  With it, questions such as "how
many tokens are the first 1,000 characters" or "what fits into 512 tokens" are
lookups.

The table is made once for each different piece of text (words, mostly) and
remembered.  Tokenizer files are those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns, ragged, utf8
from paddock.llm.byte_bpe import piece_starts

# Pieces remembered by one worker; the memory starts anew when it is full.
REMEMBERED = 1_000_000
# Pieces up to so many bytes are worked on side by side, longer ones alone.
WIDTHS = (8, 16, 32, 64)
NEVER = 1 << 30
END = 256  # stands for the byte after a piece


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizer files write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merges:
    """The merge rules of a tokenizer.  Token k < 256 is a byte; token 256 + r is what rule r makes."""

    def __init__(self, rules: list[tuple[bytes, bytes]]):
        known = {bytes([i]): i for i in range(256)}
        made = []
        for left, right in rules:
            made.append((known[left], known[right]))
            known[left + right] = 255 + len(made)
        if len(known) != 256 + len(made):
            raise ValueError("two merge rules make the same token")
        self.left, self.right = np.array([(i, i) for i in range(256)] + made, np.int32).reshape(-1, 2).T.copy()
        keys = (self.left[256:].astype(np.int64) << 32) | self.right[256:]
        order = np.argsort(keys)
        self.keys, self.rule = keys[order], (order + 256).astype(np.int64)
        self.maybe = np.zeros(1 << 22, bool)  # most pairs have no rule; this tells quickly
        self.maybe[self._slot(self.left[256:], self.right[256:])] = True

        # A token that its own bytes don't lead to never occurs in an encoding.
        alone = np.ones(len(self.left), bool)
        alone[256:] = self.fits(self.left[256:], self.right[256:], own=True)
        for token, (left, right) in enumerate(made, 256):
            alone[token] &= alone[left] and alone[right]
        self._grow({text: token for text, token in known.items() if alone[token]})

    def _grow(self, tokens: dict[bytes, int]) -> None:
        """A tree of the tokens' bytes: ``child[node * 257 + byte]``; node 0 leads nowhere, 1 is the root."""
        nodes: dict[bytes, int] = {b"": 1}
        edges = []
        for text in tokens:
            for k in range(1, len(text) + 1):
                if text[:k] not in nodes:
                    nodes[text[:k]] = len(nodes) + 1
                    edges.append((nodes[text[:k - 1]] * 257 + text[k - 1], nodes[text[:k]]))
        self.child = np.zeros((len(nodes) + 1) * 257, np.int32)
        at, to = np.array(edges).T
        self.child[at] = to
        self.token = np.full(len(nodes) + 1, -1, np.int32)
        for text, token in tokens.items():
            self.token[nodes[text]] = token

    @staticmethod
    def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) * 40503 + right * np.int64(2654435)) & ((1 << 22) - 1)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, NEVER without a rule."""
        out = np.full(len(left), NEVER, np.int64)
        at = np.flatnonzero(self.maybe[self._slot(left, right)])
        if len(at):
            keys = (left[at].astype(np.int64) << 32) | right[at]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            out[at] = np.where(self.keys[found] == keys, self.rule[found], NEVER)
        return out

    def fits(self, left: np.ndarray, right: np.ndarray, own: bool = False) -> np.ndarray:
        """Whether each pair of neighbouring tokens stays as it is when their bytes are encoded.

        Rules are applied in their order.  Going back in time from the two
        finished tokens, the later made of the two at the border is taken apart.
        A rule that joins the two at the border spoils the pair if it comes
        before both are used up otherwise; of equal rules the left one acts
        first.  ``own``: leave out the rule that joins the two tokens themselves.
        """
        good = np.ones(len(left), bool)
        which = np.arange(len(left))
        used_left = np.full(len(left), NEVER, np.int64)
        used_right = used_left.copy()
        while len(which):
            if not own:
                joined = self._joined(left, right)
                spoilt = (joined < used_left) & (joined <= used_right) & (joined < NEVER)
                good[which[spoilt]] = False
                on = ~spoilt & ((left > 255) | (right > 255))
                if not on.all():
                    left, right, which = left[on], right[on], which[on]
                    used_left, used_right = used_left[on], used_right[on]
            own = False
            back = left > right
            used_left, used_right = np.where(back, left, used_left), np.where(back, used_right, right)
            left, right = np.where(back, self.right[left], left), np.where(back, right, self.left[right])
        return good

    @lru_cache(1 << 18)
    def fits_one(self, left: int, right: int) -> bool:
        return bool(self.fits(np.array([left], np.int32), np.array([right], np.int32))[0])

    def short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Counts of all prefixes of pieces of at most ``width`` bytes (4 little-endian bytes each)."""
        pieces_at = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
        size = np.array([len(pieces[i]) for i in pieces_at])
        data = np.full((width, len(pieces)), END, np.int32)
        flat = np.frombuffer(b"".join(pieces[i] for i in pieces_at), np.uint8)
        data[ragged(np.zeros(len(size), np.int64), size), np.repeat(np.arange(len(size)), size)] = flat
        # spans[n - 1][s]: the token of the n bytes from s on, or -1
        spans, node = [], np.ones_like(data)
        for n in range(1, width + 1):
            node = self.child[node[:width - n + 1] * 257 + data[n - 1:]]
            if not node.any():
                break
            spans.append(self.token[node])
        last = np.zeros((width + 1, len(pieces)), np.int32)
        count = np.zeros((width + 1, len(pieces)), np.int32)
        for end in range(1, width + 1):
            open_ = np.arange(np.searchsorted(-size, -end, "right"))
            for n in range(min(end, len(spans)), 0, -1):
                token = spans[n - 1][end - n][open_]
                some = np.flatnonzero(token >= 0)
                if end > n and n > 1 and len(some):  # one byte is the last choice, and one choice always fits
                    some = some[self.fits(last[end - n][open_[some]], token[some])]
                at = open_[some]
                last[end][at] = token[some]
                count[end][at] = count[end - n][at] + 1
                open_ = np.delete(open_, some)
                if not len(open_):
                    break
        out = [b""] * len(pieces)
        rows = np.ascontiguousarray(count[1:].T.astype("<u4"))
        for i, row, n in zip(pieces_at, rows, size.tolist()):
            out[i] = row[:n].tobytes()
        return out

    def long(self, piece: bytes) -> bytes:
        """The same for one piece of any length."""
        ending: dict[int, list[tuple[int, int]]] = {}
        last, count = [0], [0]
        child, tokens = self.child, self.token
        for start in range(len(piece)):
            node = 1
            for at in range(start, len(piece)):
                node = int(child[node * 257 + piece[at]])
                if not node:
                    break
                token = int(tokens[node])
                if token >= 0:
                    ending.setdefault(at + 1, []).append((start, token))
            for begin, token in ending.pop(start + 1):  # longest first
                if not begin or self.fits_one(last[begin], token):
                    last.append(token)
                    count.append(count[begin] + 1)
                    break
        return np.array(count[1:], "<u4").tobytes()


class Counter:
    """Counts tokens for whole Arrow columns."""

    def __init__(self, merges: Merges, special: list[bytes]):
        self.merges, self.special = merges, special
        self.known: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        least = 0
        for width in WIDTHS:
            some = [p for p in pieces if least < len(p) <= width]
            block = max((8 << 20) // width ** 2, 1)
            for i in range(0, len(some), block):
                self.known.update(zip(some[i:i + block], self.merges.short(some[i:i + block], width)))
            least = width
        self.known.update((p, self.merges.long(p)) for p in pieces if len(p) > least)

    def _counts(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pieces that lie in a row: counts of the different ones' prefixes, where each
        piece's begin, and the count of each whole piece."""
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        different = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([p for p in different if p not in self.known])
        flat = np.frombuffer(b"".join([self.known[p] for p in different]), "<u4").astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, different), np.int64, len(different)))
        which = pieces.indices.to_numpy()
        sizes = np.diff(cuts)
        return flat, ends[which] - sizes, flat[ends[which] - 1]

    def _special_cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where special strings begin and end, the leftmost first, none across two texts."""
        text, found, at = data.tobytes(), [], 0
        while True:
            hits = [(i, -len(s)) for s in self.special if (i := text.find(s, at)) >= 0]
            if not hits:
                break
            start, size = min(hits)
            if np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, start - size, "left"):
                found.append((start, start - size))
                at = start - size
            else:
                at = start + 1
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)

    def count(self, column: pa.Array, prefixes: bool = False) -> tuple[np.ndarray, pa.Array | None]:
        """Tokens of each text; with ``prefixes`` also those of its first 1, 2, ... characters."""
        data, offsets = utf8(column)
        if not len(data):
            empty = pa.ListArray.from_arrays(pa.array(np.zeros(len(offsets), np.int32)), pa.array([], pa.int32()))
            return np.zeros(len(offsets) - 1, np.int64), empty if prefixes else None
        begin, stop = self._special_cuts(data, offsets)
        # A special string ends one stretch of ordinary text and begins the next.
        bounds = np.unique(np.concatenate((offsets, begin, stop)))
        starts = piece_starts(data, bounds)
        cuts = np.append(starts, len(data))
        flat, first, whole = self._counts(data, cuts)
        special = np.isin(starts, begin)
        if len(begin):  # one token, whatever pieces the string itself would have
            inside = np.searchsorted(begin, starts, "right") - 1
            whole = np.where((inside >= 0) & (starts < stop[inside]), special, whole)
        before = np.concatenate(([0], np.cumsum(whole)))
        text = np.searchsorted(starts, offsets)
        totals = np.diff(before[text])
        if not prefixes:
            return totals, None
        return totals, self._prefixes(data, offsets, bounds, (begin, stop), cuts, flat, first, before)

    def _prefixes(self, data, offsets, bounds, special, cuts, flat, first, before) -> pa.Array:
        sizes = np.diff(cuts)
        at = flat[ragged(first, sizes)] + np.repeat(before[:-1], sizes)  # by the last byte of the prefix

        # A text that ends in white space has all of it in one piece; before a word, the last character stands apart.
        points = np.flatnonzero((data & 0xC0) != 0x80)
        ends = np.append(points[1:], len(data)) - 1
        text = data.tobytes().decode("utf-8")
        white = np.frombuffer("".join(map(str, map(int, map(str.isspace, text)))).encode(), np.uint8) == 49
        white &= ~np.isin(np.frombuffer(text.encode("utf-32-le"), np.uint32), [0x1C, 0x1D, 0x1E, 0x1F])
        edge = np.isin(points, bounds)
        run = np.flatnonzero(white & (edge | ~np.concatenate(([False], white[:-1]))))
        last = np.flatnonzero(white & np.append(edge[1:] | ~white[1:], True))
        more = last > run
        if more.any():
            run, last = run[more], last[more]
            pieces = [bytes(data[points[a]:ends[b] + 1]) for a, b in zip(run, last)]
            self._learn([p for p in set(pieces) if p not in self.known])
            counts = np.array([int.from_bytes(self.known[p][-4:], "little") for p in pieces])
            at[ends[last]] = before[np.searchsorted(cuts, points[run])] + counts
        # 're, 've and 'll are one piece only when complete.
        starts = cuts[:-1]
        short = starts[(sizes == 3) & (data[starts] == ord("'"))]
        short = short[np.isin(data[short + 1], [ord(c) for c in "rvl"]) & (data[short + 2] < 0x80)]
        at[short + 1] = at[short] + 1

        # Inside a special string, the text since the last one is ordinary.
        begin, stop = special
        fresh = np.union1d(offsets, stop)
        for a, b in zip(begin, stop):
            stretch = fresh[np.searchsorted(fresh, a, "right") - 1]
            own = Counter(self.merges, [])
            own.known = self.known
            _, counts = own.count(pa.array([bytes(data[stretch:b - 1]).decode()]), prefixes=True)
            at[a:b - 1] = before[np.searchsorted(starts, stretch)] + counts.values.to_numpy()[a - b + 1:]
            at[b - 1] = before[np.searchsorted(starts, a)] + 1
        at -= np.repeat(before[np.searchsorted(starts, offsets[:-1])], np.diff(offsets))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(points, offsets).astype(np.int32)),
                                        pa.array(at[ends].astype(np.int32)))


@lru_cache(2)
def _counter(tokenizer: str) -> Counter:
    with open(tokenizer, encoding="utf-8") as file:
        described = json.load(file)
    model, before = described["model"], described["pre_tokenizer"]
    letters = _byte_letters()
    added = described["added_tokens"]
    if (model["type"], before["type"]) != ("BPE", "ByteLevel") or before["add_prefix_space"] or described["normalizer"] or any(
            t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{tokenizer}: not a plain byte-level BPE tokenizer")
    rules = [r.split(" ") if isinstance(r, str) else r for r in model["merges"]]
    return Counter(Merges([tuple(bytes(letters[c] for c in part) for part in r) for r in rules]),
                   [t["content"].encode() for t in added])


def add_token_counts(df: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None,
                     prefixes: bool = False) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text as the ``tokenizers`` library counts them.

    With ``prefixes`` also ``prefix_tokens``: element k is the count for the
    text's first k characters alone (white space at their end included).  The
    tokenizer file must be readable on every executor, and describe byte-level
    BPE with the usual split pattern.  Special strings in a text count as one
    token; none are added.  A null or empty text has none.
    """
    def compute():
        counter = _counter(tokenizer)

        def run(part):
            totals, table = counter.count(part.column(text), prefixes)
            return [totals, table] if prefixes else [totals]
        return run

    return add_columns(df, text, "n_tokens bigint" + ", prefix_tokens array<int>" * prefixes, compute, keep)


def tokens_of_first(characters: Column | int, table: str = "prefix_tokens") -> Column:
    """Tokens of a text's first characters (all, where it has fewer)."""
    at = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(table))
    return F.when(at > 0, F.get(table, at - 1)).otherwise(0)


def characters_within(budget: int, table: str = "prefix_tokens") -> Column:
    """The greatest number of characters that are at most ``budget`` tokens.

    Counts can fall from one prefix to the next, so the last that fits is taken.
    """
    last = F.array_position(F.transform(F.reverse(table), lambda n: n <= budget), True)  # 0: none
    return F.when(last > 0, F.size(table) - last + 1).otherwise(0).cast("int")
