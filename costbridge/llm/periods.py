"""Find stretches of words that repeat with a period, and take the repeats out.

A text is read once, word by word. A diagonal is a distance between equal
words; as long as each next word equals the one that far back, its match grows.
When it ends, a match at least as long as its distance is a run and is emitted.

Frequent words would open a diagonal for each earlier occurrence. But a distance
of d needs d matches, so an occurrence counts only if the words around it, about
half as many as d at least, occur there too. That leaves few diagonals a word,
however often its words or lines are repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _joined(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the contexts made of two equally long ones, ``step`` words apart."""
    pairs = names[:-step] * (int(names.max()) + 1) + names[step:]
    return np.unique(pairs, return_inverse=True)[1]


def _openings(words: np.ndarray, least: int) -> tuple[list[int], list[int]]:
    """(word, distance) of every diagonal that may become a run, by word.

    A run of period d has d matches, and ``least`` - d. Short distances are looked
    at one by one. For distances from ``size`` to twice that, contexts of ``size`` words
    are looked up. One that occurred half a size before or nearer repeats within
    itself: it belongs to a run of a shorter period or has an earlier neighbour on
    the diagonal that does not, so it opens none, which bounds their number.
    """
    n, names, size, first = len(words), words, 1, (least + 1) // 2
    if n < max(least, 2):
        return [], []
    while size < first:
        step = min(size, first - size)
        names, size = _joined(names, step), size + step
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while size == first or 2 * size <= n:
        place = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[place[1:]] == names[place[:-1]]) + 1
        if not len(again):
            break
        if size == first:
            for lag in range(1, min(2 * size, len(names))):
                same = np.concatenate([[False], names[lag:] == names[:-lag]])
                at = np.flatnonzero(same[1:] & ~same[:-1]) + lag
                found.append((at, np.full(len(at), lag)))
        else:
            at = place[again[2 * (place[again] - place[again - 1]) > size]]
            key = names[place] * n + place
            low = np.searchsorted(key, names[at] * n + np.maximum(at - 2 * size + 1, 0))
            many = np.maximum(np.searchsorted(key, names[at] * n + at - size, side="right") - low, 0)
            begin = np.cumsum(many) - many
            earlier = place[np.arange(many.sum()) - np.repeat(begin - low, many)]
            at = np.repeat(at, many)
            found.append((at, at - earlier))
        names, size = _joined(names, size), 2 * size
    if not found:
        return [], []
    at, lag = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    return at[order].tolist(), lag[order].tolist()


def periodic_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period.

    A run has its smallest period at least twice and ``least`` words, and no word
    next to it continues it.
    """
    numbers: dict = {}
    text = np.fromiter(map(numbers.setdefault, words, count()), dtype=np.int64, count=len(words))
    opened, lags = _openings(text, least)
    if not opened:
        return []
    text = text.tolist()
    found: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}  # the first matching word of each diagonal, by its distance
    at, k, n = opened[0], 0, len(text)
    while active or k < len(opened):
        if not active:
            at = max(at, opened[k])
        ended = [lag for lag in active if at == n or text[at] != text[at - lag]]
        starts = set()
        for lag in sorted(ended):
            match = active.pop(lag)
            # Multiples of a period end with it and start with it.
            if at - match >= max(lag, least - lag) and match - lag not in starts:
                starts.add(match - lag)
                found.append((match - lag, at - match + lag, lag))
        while k < len(opened) and opened[k] <= at:
            lag, match, k = lags[k], opened[k], k + 1
            if lag not in active and match == at:
                while match > lag and text[match - 1] == text[match - 1 - lag]:
                    match -= 1
                active[lag] = match
        at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, found: list[tuple[int, int, int]]) -> list:
    """``words`` with the first period of each run alone; words that any run repeats go."""
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in found:
        edge[start + period] += 1
        edge[start + length] -= 1
    return list(compress(words, np.cumsum(edge[:-1]) == 0)) if found else words


def collapsed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """(id, n_words, runs, collapsed) of every row.

    ``runs`` lists start, length and period in words; ``collapsed`` holds the words
    that no run repeats, joined by one space. Words are parted by ASCII white space.
    A null text is an empty one and has no run. Rows are judged each on its own, so
    ids may be null or occur again; other columns are not read, and an empty table
    gives no rows. Time grows about evenly with a text's length, whatever it repeats.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def judged(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, runs, kept = [], [], []
            for text in frame.pop("text"):
                words = text.split()
                found = periodic_runs(words, least)
                sizes.append(len(words))
                runs.append([{"start": a, "length": b, "period": p} for a, b, p in found])
                kept.append(b" ".join(without_repeats(words, found)).decode())
            yield frame.assign(n_words=sizes, runs=runs, collapsed=kept)

    return rows.mapInPandas(judged, f"id {rows.dtypes[0][1]}, n_words long, "
                                    "runs array<struct<start: long, length: long, period: long>>, collapsed string")
