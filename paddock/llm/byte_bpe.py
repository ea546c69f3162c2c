"""Byte-level BPE: text to token ids and back, by a published rank file.

Texts are first cut into pieces as this pattern cuts them::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs over the texts.  Every code point is mapped to a
class, every class is a transition function of a small automaton, and a scan
composes these functions for all positions at once: composition is associative,
so blocks are combined independently.  Pieces are slices of the UTF-8 bytes; the
different ones of a slice of rows are merged once, by rank, and remembered.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paddock.llm.batches import add_columns, ragged, utf8

# Pieces remembered by one worker; the memory starts anew when it is full.
REMEMBERED = 1_000_000
SCAN_BLOCK = 32
# Pieces up to so many bytes are merged together, longer ones alone.
SHORT_PIECE = 64
NO_RANK = 1 << 30

OTHER, LETTER, NUMBER, BLANK, WHITE, QUOTE, QUOTE_RV, QUOTE_L, SUFFIX, START = range(10)
(S_OTHER, S_LETTER, S_NUMBER, S_BLANK, S_WHITE, S_QUOTE, S_STMD, S_RV, S_L, S_E) = range(10)


def _step(state: int, symbol: int) -> int:
    """The automaton: what the text read so far ends in."""
    if symbol == S_QUOTE:  # begins a piece unless it goes on with a run of signs or a blank
        return OTHER if state in (BLANK, OTHER, QUOTE) else QUOTE
    if symbol == S_STMD and state == QUOTE:
        return SUFFIX
    if symbol == S_RV and state == QUOTE:
        return QUOTE_RV
    if symbol == S_L and state == QUOTE:
        return QUOTE_L
    if (symbol, state) in ((S_E, QUOTE_RV), (S_L, QUOTE_L)):
        return SUFFIX
    return LETTER if symbol >= S_STMD else symbol


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Products of all transition functions, and the state each leads to from the start.

    Function k < 10 reads symbol k; function 10 + k reads it as the first of a text.
    """
    functions = [tuple(_step(s, k) for s in range(10)) for k in range(10)]
    functions += [(_step(START, k),) * 10 for k in range(10)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    product: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        done = len(functions)
        for a in range(done):
            for b in range(done):
                if (a, b) not in product:
                    both = tuple(functions[b][s] for s in functions[a])
                    if both not in known:
                        known[both] = len(functions)
                        functions.append(both)
                    product[a, b] = known[both]
    table = np.zeros((256, 256), np.uint8)
    for (a, b), c in product.items():
        table[a, b] = c
    return table.ravel(), np.array(functions, np.uint8)


@lru_cache(1)
def _symbols() -> np.ndarray:
    """The symbol of every code point, by the Unicode tables that come with the tokenizer library."""
    import tiktoken

    table = np.full(0x110000, S_OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    for pattern, symbol in ((r"\p{L}+", S_LETTER), (r"\p{N}+", S_NUMBER), (r"\s+", S_WHITE)):
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        text = bytes(found.encode_ordinary(every)).decode("utf-8")
        table[np.frombuffer(text.encode("utf-32-le"), np.uint32)] = symbol
    for characters, symbol in ((" ", S_BLANK), ("'", S_QUOTE), ("stmd", S_STMD), ("rv", S_RV), ("l", S_L), ("e", S_E)):
        table[[ord(c) for c in characters]] = symbol
    return table


def _scan(functions: np.ndarray) -> np.ndarray:
    """For each position the product of all functions up to it."""
    table, _ = _automaton()
    n = len(functions)
    rows = -(-n // SCAN_BLOCK)
    padded = np.zeros(rows * SCAN_BLOCK, np.uint8)
    padded[:n] = functions
    blocks = np.ascontiguousarray(padded.reshape(rows, SCAN_BLOCK).T)
    for k in range(1, SCAN_BLOCK):
        blocks[k] = table[(blocks[k - 1].astype(np.uint16) << np.uint16(8)) | blocks[k]]
    if rows > 1:
        before = _scan(blocks[-1])[:-1].astype(np.uint16) << np.uint16(8)
        blocks[:, 1:] = table[before | blocks[:, 1:]]
    return blocks.T.ravel()[:n]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which pieces begin, for texts that lie in a row."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(at, offsets)] = True
    symbols = _symbols()[points]
    functions = symbols + np.uint8(10) * first[:-1]
    state = _automaton()[1][_scan(functions), START]
    before = np.concatenate(([START], state[:-1])).astype(np.uint8)
    after = np.concatenate((state[1:], [START])).astype(np.uint8)
    white = (state == BLANK) | (state == WHITE)
    white_before = (before == BLANK) | (before == WHITE)
    white_after = (after == BLANK) | (after == WHITE)
    goes_on = (
        (state == before) & ((state == LETTER) | (state == NUMBER) | (state == OTHER))
        | (before == BLANK) & ~white
        | (state == LETTER) & ((before == QUOTE_RV) | (before == QUOTE_L))
        | (state == OTHER) & (before == QUOTE)
        | (state == SUFFIX)
        | ((state == QUOTE_RV) | (state == QUOTE_L)) & (after == SUFFIX) & ~first[1:]
        # of white space before a word, the last character stands apart
        | white & white_before & (white_after | first[1:])
    )
    return at[first[:-1] | ~goes_on]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until no pair has a rank.

    A heap of pairs keeps the time nearly proportional to the length.
    """
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if middle in (0, n) or end[middle] != stop:
            continue  # one of the two was joined meanwhile
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, blank, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes the texts of whole Arrow columns."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        by_id = sorted((i, t) for t, i in ranks.items())
        tokens: list[bytes] = [b""] * (by_id[-1][0] + 1)
        for i, token in by_id:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], i) for t, i in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.joined = np.array(pairs, np.int64).T.copy()
        self.known: dict[bytes, bytes] = {}

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, NO_RANK where they don't join."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], NO_RANK)

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many short pieces at once: each round joins one pair in every piece."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[bytes] = [b""] * len(pieces)
        which = np.arange(len(pieces))
        ranks = np.append(self._join(ids[:-1], ids[1:]), NO_RANK)
        ranks[np.cumsum(size) - 1] = NO_RANK
        while len(which):
            first = np.cumsum(size) - size
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), first)
            at, rank = least & 0xFFFFFFFF, least >> 32
            done = rank == NO_RANK
            if done.any():
                ended = np.repeat(done, size)
                flat, stop = ids[ended].astype("<u4").tobytes(), np.cumsum(size[done]) * 4
                for w, a, b in zip(which[done].tolist(), (stop - size[done] * 4).tolist(), stop.tolist()):
                    out[w] = flat[a:b]
                at = at[~done] - (np.cumsum(ended) - ended)[at[~done]]
                ids, ranks, size, which, rank = ids[~ended], ranks[~ended], size[~done], which[~done], rank[~done]
                if not len(which):
                    break
            ids[at] = rank
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            last = np.cumsum(size) - 1 == at + 1  # the joined pair ends its piece
            ids, ranks, size = ids[stays], ranks[stays], size - 1
            at -= np.arange(len(at))
            first = np.cumsum(size) - size
            ranks[at] = NO_RANK
            on = at[~last]
            ranks[on] = self._join(ids[on], ids[on + 1])
            back = at[at > first]
            ranks[back - 1] = self._join(ids[back - 1], ids[back])
        return out

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of pieces that were not met before."""
        short = []
        for piece in pieces:
            if piece in self.ranks:
                self.known[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) <= SHORT_PIECE:
                short.append(piece)
            else:
                self.known[piece] = np.array(merge(piece, self.ranks), "<u4").tobytes()
        self.known.update(zip(short, self._merge_all(short) if short else ()))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (unsigned 32-bit), and the offsets at which each text's begin."""
        data, offsets = utf8(column)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, cuts, pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([p for p in different if p not in self.known])
        each = [self.known[p] for p in different]
        counts = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), "<u4")
        which = coded.indices.to_numpy()
        ids = flat[ragged((np.cumsum(counts) - counts)[which], counts[which])]
        ends = np.concatenate(([0], np.cumsum(counts[which])))
        return ids, ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes that the ids of each text stand for."""
        data = self.tokens.take(pa.array(ids)).buffers()[2] if len(ids) else pa.py_buffer(b"")
        ends = np.concatenate(([0], np.cumsum(self.sizes[ids])))[offsets]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), data])


_codecs: dict[str, Codec] = {}


def _codec(rank_file: str) -> Codec:
    if rank_file not in _codecs:
        _codecs[rank_file] = Codec(read_ranks(rank_file))
    return _codecs[rank_file]


def packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ids of each text as little-endian unsigned 32-bit integers in one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])


def encode(df: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None,
           token_ends: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``ids``: the ids of each whole text, 4 little-endian bytes each.

    With ``token_ends`` a further column of the same form has the byte of the
    text at which each token ends, so that spans of ids can be traced back.
    The rank file must be readable on every executor.  A null or empty text has
    no ids.
    """
    def compute():
        codec = _codec(rank_file)

        def run(part):
            ids, offsets = codec.encode(part.column(text))
            out = [np.diff(offsets), packed(ids, offsets)]
            if token_ends:
                ends = np.cumsum(codec.sizes[ids])
                begin = np.concatenate(([0], ends))[offsets[:-1]]
                out.append(packed(ends - np.repeat(begin, np.diff(offsets)), offsets))
            return out
        return run

    fields = "n_tokens bigint, ids binary" + ", token_ends binary" * token_ends
    return add_columns(df, text, fields, compute, keep)


def decode(df: DataFrame, rank_file: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes that packed ids stand for (null ids: no bytes)."""
    def compute():
        codec = _codec(rank_file)

        def run(part):
            data, offsets = utf8(pc.fill_null(part.column(ids), b""))
            return [codec.decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4).cast(pa.binary())]
        return run

    return add_columns(df, ids, "decoded binary", compute, keep)


def encode_checked(df: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """What ``encode`` adds, and ``exact``: whether the ids decode to the text.

    Both happen in one pass, so that a core needs one Python worker, not two.
    """
    def compute():
        codec = _codec(rank_file)

        def run(part):
            column = part.column(text)
            ids, offsets = codec.encode(column)
            same = pc.equal(codec.decode(ids, offsets), pc.fill_null(column, "").cast(pa.large_binary()))
            return [np.diff(offsets), packed(ids, offsets), same]
        return run

    return add_columns(df, text, "n_tokens bigint, ids binary, exact boolean", compute, keep)
