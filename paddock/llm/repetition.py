"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

Runs of several lengths are hashed for all texts of a slice at once, sorted, and
compared with their neighbours; nothing but the verdict leaves the task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from paddock.llm.batches import add_columns, hashes, mix, utf8, windows, words

# Share of a text's word characters inside word runs that occur more than once in it, by run length.
# The first occurrence counts too, so these are twice the usual 15, 12 and 10% of repeats.
RUN_LIMITS = {5: 0.30, 8: 0.24, 12: 0.20}
# Share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
LEAST_WORDS = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LINE_BYTES = np.ones(256, bool)
LINE_BYTES[0x0A] = False

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "line_coverage double, " + ", ".join(f"run{n}_coverage double" for n in RUN_LIMITS)
          + ", base_failed boolean, kept boolean")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, later


def measure(column) -> list[np.ndarray]:
    """The columns of ``FIELDS`` for an Arrow column of texts."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    size = np.diff(first)
    hashed = hashes(data, starts, ends)
    text = np.repeat(np.arange(len(size)), size)
    salt = mix(np.arange(1, len(size) + 1, dtype=np.uint64))

    def count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])

    points = (data & 0xC0) != 0x80
    chars = np.concatenate(([0], np.cumsum(points, dtype=np.int64)))
    word_chars = chars[ends] - chars[starts]
    n_chars = np.diff(np.concatenate(([0], np.cumsum(word_chars)))[first])

    def covered(n: int) -> np.ndarray:
        """Words inside runs of ``n`` words that their text holds more than once."""
        runs, at = windows(hashed, first, n)
        at = at[_repeated(runs ^ salt[text[at]])[0]]
        edge = np.bincount(at, minlength=len(hashed) + 1) - np.bincount(at + n, minlength=len(hashed) + 1)
        return np.cumsum(edge)[:-1] > 0

    line_start, line_end, lines = words(data, offsets, LINE_BYTES)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    owner = np.repeat(np.arange(len(size)), np.diff(lines))
    line_keys = np.where(has_word, hashes(data, line_start, line_end) ^ salt[owner], 0)
    again = _repeated(line_keys)[1] & has_word
    line_chars = chars[line_end] - chars[line_start]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    total = np.bincount(owner, line_chars, len(size))
    line_share = share(np.bincount(owner, line_chars * again, len(size)), total)
    run_shares = [share(np.bincount(text, word_chars * covered(n), len(size)), n_chars) for n in RUN_LIMITS]
    repeat_words = count(covered(3), first)
    failed = (size < LEAST_WORDS) | (100 * repeat_words > 50 * size)
    good = line_share <= LINE_LIMIT
    for found, limit in zip(run_shares, RUN_LIMITS.values()):
        good &= found <= limit
    return [size, n_chars, count(SYMBOLS[data], offsets), count(again, lines), repeat_words, line_share,
            *run_shares, failed, good & ~failed]


def add_repetition(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add word, symbol and repetition counts, coverage shares, and the verdict ``kept``.

    Words are runs without ASCII white space.  ``base_failed`` marks texts with
    fewer than 50 words or with over half of the words inside repeated
    three-word runs; such texts, and texts above a limit of repetition, are not
    kept.  A null or empty text has no words and fails.
    """
    return add_columns(df, text, FIELDS, lambda: lambda part: measure(part.column(text)), keep)
