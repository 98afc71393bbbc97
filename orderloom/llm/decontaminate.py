"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ``width`` consecutive benchmark words is a test string. A table tells, for the
two words at a probed position, how far away the nearest end of a test string can be, so most
positions are never looked at. Where an end is possible, the hash of the words before it
selects test strings, and a direct comparison of their words confirms the occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.saved import saved
from orderloom.llm.words import blocks, find_words, window_hash

WINDOW_WORDS = 10
# Benchmark text searched for in one pass; more text is searched for in further passes.
PASS_BYTES = 32 << 20
TABLE_BITS = 18

FOUND = "struct<n_words:bigint,items:array<string>,spans:array<struct<start:bigint,stop:bigint>>>"
_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


class _Search:
    """Test strings of one length, with their shift table and buckets."""

    def __init__(self, length: int, strings: dict[bytes, set[str]], hashes: dict[bytes, np.ndarray]):
        self.length = length
        self.block = min(2, length)
        self.step = length - self.block + 1
        self.strings = sorted(strings)
        self.items = [sorted(strings[s]) for s in self.strings]
        words = np.stack([hashes[s] for s in self.strings])
        self.shift = np.full(1 << TABLE_BITS, self.step, dtype=np.uint8)
        for last in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slot(words.ravel(), np.arange(len(words)) * length + last),
                          length - 1 - last)
        bucket = window_hash(words.ravel(), np.arange(1, len(words) + 1) * length - 1, length)
        self.order = np.argsort(bucket)
        self.bucket = bucket[self.order]

    def _slot(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (window_hash(hashes, last, self.block) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def occurrences(self, words) -> list[tuple[int, int]]:
        """(last word, test string) of every occurrence inside one text."""
        probes = np.arange(self.length - 1, len(words.hash) + self.step - 1, self.step)
        probes = np.minimum(probes, len(words.hash) - 1)
        if len(words.hash) < self.length:
            return []
        shift = self.shift[self._slot(words.hash, probes)].astype(np.int64)
        near = np.flatnonzero(shift < self.step)
        left = self.step - shift[near]
        ends = np.repeat(probes[near] + shift[near], left) + np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left)
        ends = np.unique(ends[ends < len(words.hash)])
        opening = words.bounds[np.searchsorted(words.bounds, ends, side="right") - 1]
        ends = ends[ends - self.length + 1 >= opening]
        ends = ends[self.shift[self._slot(words.hash, ends)] == 0]
        key = window_hash(words.hash, ends, self.length)
        low, high = np.searchsorted(self.bucket, key), np.searchsorted(self.bucket, key, side="right")
        found = []
        for at in np.flatnonzero(high > low):
            end = int(ends[at])
            text = words.text(end - self.length + 1, end)
            found += [(end, int(k)) for k in self.order[low[at]:high[at]] if self.strings[k] == text]
        return found


def build_searches(items: list[tuple[str | None, str | None]], width: int = WINDOW_WORDS) -> list[_Search]:
    """One search per test string length: ``width``, and the lengths of shorter items."""
    words = find_words(pa.array([text for _, text in items], pa.string()))
    strings: dict[int, dict[bytes, set[str]]] = {}
    hashes: dict[bytes, np.ndarray] = {}
    for (item, _), first, after in zip(items, words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        length = min(width, after - first)
        for start in range(first, after - length + 1) if length else ():
            text = words.text(start, start + length - 1)
            hashes[text] = words.hash[start:start + length]
            strings.setdefault(length, {}).setdefault(text, set()).add(item)
    return [_Search(length, found, hashes) for length, found in sorted(strings.items())]


def search_texts(column: pa.Array, searches: list[_Search]) -> pa.Array:
    """Words, occurring items and hit word ranges of each text."""
    counts, items, spans = [], [], []
    for first, after in blocks(column):
        words = find_words(column.slice(first, after - first))
        texts = after - first
        hit = np.zeros(len(words.hash) + 1, dtype=np.int64)
        of: list[set] = [set() for _ in range(texts)]
        for search in searches:
            found = search.occurrences(words)
            if found:
                ends = np.array([end for end, _ in found])
                np.add.at(hit, ends - search.length + 1, 1)
                np.add.at(hit, ends + 1, -1)
                owner = np.searchsorted(words.bounds, ends, side="right") - 1
                for text, (_, k) in zip(owner.tolist(), found):
                    of[text].update(search.items[k])
        covered = np.cumsum(hit) > 0
        bounds = words.bounds.tolist()
        for text in range(texts):
            counts.append(bounds[text + 1] - bounds[text])
            items.append(sorted(x for x in of[text] if x is not None))
            edge = np.flatnonzero(np.diff(covered[bounds[text]:bounds[text + 1]], prepend=False, append=False)) \
                if of[text] else np.zeros(0, int)
            spans.append([{"start": a, "stop": b} for a, b in edge.reshape(-1, 2).tolist()])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(_SPAN))],
        ["n_words", "items", "spans"])


def benchmark_passes(benchmark: DataFrame, item_col: str, text_col: str, pass_bytes: int = PASS_BYTES):
    """The benchmark as lists of (item, text), each of bounded size."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else items
        yield [tuple(row) for row in part.collect()]


def with_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str = "item_id", item_text_col: str = "text",
                 width: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc`` with its overlap with the benchmark as the struct ``found``.

    ``n_words`` counts the text's words, ``items`` lists the items with occurring windows (distinct,
    sorted as strings; an item without an id marks words but is not listed) and ``spans`` has the word
    ranges hit. Letter case of A-Z and anything but letters, digits and non-ASCII characters is ignored. An
    item with fewer than ``width`` words is one window; an item without words has none. A null or empty
    text has no words.

    The results of a pass over a part of the benchmark are written before the next part is read, so the driver and
    the tasks hold the search tables of one pass only.
    """
    rows, text = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")), F.col("doc").getField(text_col)
    for number, items in enumerate(benchmark_passes(benchmark, item_col, item_text_col, pass_bytes)):
        part = _search_column(text, build_searches(items, width))
        if not number:
            rows = rows.select("doc", part.alias("found"))
            continue
        both = saved(rows, "overlap").select("doc", "found", part.alias("part"))
        rows = both.select("doc", F.struct(
            F.col("found.n_words").alias("n_words"), F.array_sort(F.array_union("found.items", "part.items")).alias("items"),
            F.concat("found.spans", "part.spans").alias("spans")).alias("found"))
    return rows


def _search_column(text: Column, searches: list[_Search]) -> Column:
    @F.arrow_udf(FOUND)
    def search(column: pa.Array) -> pa.Array:
        return search_texts(column, searches)

    return search(text)


def hit_words(spans: Column) -> Column:
    """Number of distinct words in word ranges, which may overlap."""
    none = F.lit(0).cast("bigint")

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(span["stop"] - F.greatest(done["end"], span["start"]), none)
        return F.struct(F.greatest(done["end"], span["stop"]).alias("end"), (done["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), F.struct(none.alias("end"), none.alias("total")), add, lambda done: done["total"])


def mark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``items`` and ``spans`` (see :func:`with_overlap`).

    ``n_hit`` counts the words inside any occurrence. Repeated rows are reported as often as they occur; an
    empty table gives an empty result.
    """
    found = with_overlap(docs.select(id_col, text_col), benchmark, text_col, **options)
    return found.select(F.col("doc").getField(id_col).alias(id_col), "found.n_words", hit_words(F.col("found.spans")).alias("n_hit"),
                        "found.items", "found.spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      max_share: float = 0.0, **options) -> DataFrame:
    """Documents of which at most ``max_share`` of the words occur in the benchmark.

    All columns stay as they are; a document without words is kept.
    """
    found = with_overlap(docs, benchmark, text_col, **options)
    return found.filter(hit_words(F.col("found.spans")) <= F.col("found.n_words") * F.lit(max_share)).select("doc.*")
