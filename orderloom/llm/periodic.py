"""Finding stretches of text that repeat themselves, with string synchronising sets.

A run is a stretch of words that equals itself moved by its period, holds its period at least
twice and cannot be extended. Short periods are found by comparing the words with themselves at
every small distance. For longer ones, positions are picked at scales that double: a position is
picked if the smallest hash among the word groups that start near it is its own or that of the
group one scale further. The choice depends on the words around it only, so equal passages have
equal picks, and two picks with equal surroundings propose their distance as a period. Nothing is
picked inside regions with far shorter periods; where two such regions of the same period meet,
their alignments propose the periods that picks cannot show.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.words import SPACED_EXACT, blocks, draws, find_words, mix, window_min

MIN_WORDS = 12
# The first scale. Shorter periods than 3 * FIRST_SCALE - 1 are found directly.
FIRST_SCALE = 4

FOUND = ("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,"
         "collapsed:string>")
_NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)


def _agreeing(t: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are equal, going right (1) or left (-1)."""
    room = len(t) - max(a, b) if step > 0 else min(a, b) + 1
    done, size = 0, 16
    while done < room:
        size = min(2 * size, room - done)
        if step > 0:
            equal = t[a + done:a + done + size] == t[b + done:b + done + size]
        else:
            equal = (t[a - done - size + 1:a - done + 1] == t[b - done - size + 1:b - done + 1])[::-1]
        first = int(equal.argmin())
        if not equal[first]:
            return done + first
        done += size
    return room


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with the smallest of its periods."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]


def _short_periods(t: np.ndarray, shortest: int) -> list[np.ndarray]:
    found = []
    for period in range(1, min(3 * FIRST_SCALE - 1, len(t))):
        equal = np.zeros(len(t) - period + 2, dtype=np.int8)
        equal[1:-1] = t[:-period] == t[period:]
        edge = np.flatnonzero(np.diff(equal)).reshape(-1, 2)
        edge = edge[edge[:, 1] - edge[:, 0] >= max(period, shortest - period)]
        found.append(np.column_stack([edge[:, 0], edge[:, 1] + period, np.full(len(edge), period)]))
    return found


def _picks(group: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of one scale; ``group`` has the hash of ``scale`` words from each position."""
    inside = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(inside):
        depth = np.zeros(len(group) + 1, dtype=np.int64)
        np.add.at(depth, inside[:, 0], 1)
        np.add.at(depth, inside[:, 1] - scale + 1, -1)
        group = np.where(np.cumsum(depth[:-1]) > 0, _NOTHING, group)
    least = window_min(group, scale + 1)
    return np.flatnonzero((least != _NOTHING) & ((least == group[:-scale]) | (least == group[scale:])))


def _equal_surroundings(picks: np.ndarray, around: np.ndarray, scale: int) -> np.ndarray:
    """(position, distance) of picks with equal surroundings, at distances that belong to the scale."""
    order = np.argsort(around[picks], kind="stable")
    at, seen = picks[order], around[picks][order]
    first, found, step = np.arange(len(at)), [], 0
    while len(first):
        step += 1
        first = first[first + step < len(at)]
        gap = at[first + step] - at[first]
        near = (seen[first + step] == seen[first]) & (gap <= 6 * scale - 2)
        first, gap = first[near], gap[near]
        far = gap >= 3 * scale - 1
        found.append(np.column_stack([at[first[far]], gap[far]]))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))]
    # A pair inside the surroundings of the one before says the same.
    new = np.append(True, (np.diff(pairs[:, 1]) != 0) | (np.diff(pairs[:, 0]) > 2 * scale))[:len(pairs)]
    return pairs[new]


def _meeting_regions(t: np.ndarray, scale: int, runs: np.ndarray) -> list[tuple[int, int]]:
    """(position, distance) at which a region of short period aligns with the next one of that period."""
    long = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 3 * scale - 1)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    meet = np.flatnonzero((np.diff(long[:, 2]) == 0) & (long[1:, 0] <= long[:-1, 1]))
    found = []
    for (start, stop, period), (start2, stop2, _) in zip(long[meet].tolist(), long[meet + 1].tolist()):
        head = t[start2:start2 + period]
        turn = next((k for k in range(period) if np.array_equal(t[start + k:start + k + period], head)), None)
        if turn is None:
            continue
        least = 3 * scale - 1
        least += (start2 - start - turn - least) % period
        most = min(6 * scale - 2, stop - start, stop2 - start2)
        found += [(max(start, start2 - q), q) for q in range(least, most + 1, period)]
    return found


def find_runs(t: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, stop and smallest period of all runs of at least ``min_words`` in a sequence of
    hashes, for sequences without runs of more than ``longest``."""
    shortest = min(min_words, 3 * FIRST_SCALE - 1)
    found = _short_periods(t, shortest)
    runs = _smallest_periods(np.concatenate(found)) if found else np.zeros((0, 3), dtype=np.int64)
    one, other = draws(2, seed=11)
    group, scale = t, 1
    while 2 * (3 * scale - 1) <= longest:
        with np.errstate(over="ignore"):
            around = mix(group[:-scale] * one + group[scale:] * other)
        if scale >= FIRST_SCALE:
            pairs = _equal_surroundings(_picks(group, scale, runs), around, scale).tolist()
            new, end = [], (0, 0)
            for at, period in sorted(pairs + _meeting_regions(t, scale, runs), key=lambda p: (p[1], p[0])):
                if (period, at) < end:
                    continue
                start = at - _agreeing(t, at - 1, at - 1 + period, -1) if at else 0
                stop = at + _agreeing(t, at, at + period, 1)
                end = (period, stop)
                if stop - start >= period:
                    new.append((start, stop + period, period))
            if new:
                runs = _smallest_periods(np.concatenate([runs, np.array(new, dtype=np.int64)]))
        group, scale = around, 2 * scale
    length = runs[:, 1] - runs[:, 0]
    return runs[length >= min_words]


def search_texts(column: pa.Array, min_words: int = MIN_WORDS) -> pa.Array:
    """Words, runs and collapsed form of each text."""
    counts, runs, sizes, texts = [], [np.zeros((0, 3), dtype=np.int64)], [np.zeros(0, dtype=np.int64)], []
    for first, after in blocks(column):
        part = column.slice(first, after - first)
        words = find_words(part, SPACED_EXACT)
        n, rows = words.counts(), np.arange(after - first)
        # A word that occurs nowhere else ends each text, so that no run crosses into the next.
        t = np.insert(words.hash, words.bounds[1:], mix(rows.astype(np.uint64) + np.uint64(1 << 40)))
        opening = words.bounds[:-1] + rows
        found = find_runs(t, int(n.max(initial=0)), min_words)
        owner = np.searchsorted(opening, found[:, 0], side="right") - 1
        found[:, :2] -= opening[owner][:, None]
        dropped: dict[int, np.ndarray] = {}
        for text, (start, stop, period) in zip(owner.tolist(), found.tolist()):
            dropped.setdefault(text, np.zeros(n[text], dtype=bool))[start + period:stop] = True
        for text, value in enumerate(part.fill_null("").cast(pa.large_binary()).to_pylist()):
            kept = value.split()
            if text in dropped:
                kept = [word for word, gone in zip(kept, dropped[text].tolist()) if not gone]
            texts.append(b" ".join(kept).decode())
        counts.append(n)
        runs.append(found)
        sizes.append(np.bincount(owner, minlength=after - first))
    found = np.concatenate(runs)
    structs = pa.StructArray.from_arrays(
        [pa.array(found[:, 0]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([*counts, np.zeros(0, dtype=np.int64)])), pa.ListArray.from_arrays(offsets, structs), pa.array(texts, pa.string())],
        ["n_words", "runs", "collapsed"])


def repetition(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The repetition inside each text, as one struct column.

    ``n_words`` counts the words (anything between white space), ``runs`` lists the stretches of at
    least ``min_words`` words that repeat themselves two times or more, by start and then period,
    and ``collapsed`` is the text with one period left of each run, its words joined by single
    spaces. A null or empty text has no words, no runs and an empty ``collapsed``.
    """

    @F.arrow_udf(FOUND)
    def search(column: pa.Array) -> pa.Array:
        return search_texts(column, min_words)

    return search(text)


def mark_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` and ``collapsed`` (see :func:`repetition`).

    Each row is searched by itself, so repeated rows give repeated results and an empty table an
    empty one.
    """
    found = docs.select(F.col(id_col), repetition(F.col(text_col), min_words).alias("found"))
    return found.select(id_col, "found.n_words", "found.runs", "found.collapsed")
