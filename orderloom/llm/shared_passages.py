"""Removing passages that an earlier document has already, found with suffix automata.

The reference for a document is every document with a smaller id, so the reference is as large as
the corpus. It is cut into shards by content, and each document only meets the shards that can hold
one of its passages. The shard of a passage is its anchor: the smallest hash among the short word
groups inside it, which equal passages have in common. Anchors that occur in one document only are
left out, and with them most of the text.

Within a shard, the passages are taken by document. Each is streamed through the suffix automaton of
those before it, which gives, at every word, the length of the longest match that ends there; where
it reaches the threshold, the words were there before. Equal passages of many documents are one
passage of the first of them. An anchor found in very many documents would make a large automaton;
its text is dealt out window by window instead, each with a shard of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.saved import Scratch, saved
from orderloom.llm.words import SPACED_EXACT, blocks, find_words, window_hash, window_min

MIN_WORDS = 13
ANCHOR_WORDS = 5
# Documents with the same anchor that one automaton takes.
SHARD_DOCUMENTS = 1000
# Windows of one text that travel together.
PASSAGE_WINDOWS = 32

_PASSAGES = "array<struct<shard:bigint,start:int,windows:int,passage:string>>"
_RESULT = "struct<n_words:bigint,n_removed:bigint,kept:string>"


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, follow: dict, link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for going from ``state`` to ``target``, with a length that fits."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, passage: list) -> None:
        last = 0
        for word in passage:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, passage: list) -> list[int]:
        """At each word, the length of the longest known sequence that ends there."""
        state, length, out = 0, 0, []
        for word in passage:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append(length)
        return out


def _anchors(words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window that lies in one text."""
    if len(words.hash) < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    groups = window_hash(words.hash, np.arange(ANCHOR_WORDS - 1, len(words.hash)), ANCHOR_WORDS)
    anchor = window_min(groups, width - ANCHOR_WORDS + 1)
    owner = words.owner()
    first = np.flatnonzero(owner[width - 1:] == owner[:len(anchor)])
    return first, anchor[first]


def _lists(values: pa.Array, sizes: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.concatenate([*sizes, np.zeros(0, int)]))]).astype(np.int32), values)


def _anchors_column(text: Column, width: int) -> Column:
    """The distinct anchors of each text."""

    @F.arrow_udf("array<bigint>")
    def anchors(column: pa.Array) -> pa.Array:
        found, sizes = [np.zeros(0, dtype=np.uint64)], []
        for low, high in blocks(column):
            words = find_words(column.slice(low, high - low), SPACED_EXACT)
            first, anchor = _anchors(words, width)
            owner = np.searchsorted(words.bounds, first, side="right") - 1
            order = np.lexsort((anchor, owner))
            owner, anchor = owner[order], anchor[order]
            new = np.append(True, (np.diff(owner) != 0) | (anchor[1:] != anchor[:-1]))[:len(owner)]
            found.append(anchor[new])
            sizes.append(np.bincount(owner[new], minlength=high - low))
        return _lists(pa.array(np.concatenate(found).view(np.int64)), sizes)

    return anchors(text)


def _passages_column(text: Column, shared: Column, crowded: Column, width: int) -> Column:
    """The parts of each text whose anchor is ``shared``; those of ``crowded`` anchors as single windows."""

    @F.arrow_udf(_PASSAGES)
    def passages(column: pa.Array, shared: pa.Array, crowded: pa.Array) -> pa.Array:
        out = []
        for value, keys, many in zip(column.cast(pa.large_binary()), shared, crowded):
            words = find_words(pa.array([value.as_py()], pa.large_binary()), SPACED_EXACT)
            first, anchor = _anchors(words, width)
            keys, many = (np.array(x.as_py() or [], dtype=np.int64).view(np.uint64) for x in (keys, many))
            alone = np.isin(anchor, many)
            wanted = np.flatnonzero(alone | np.isin(anchor, keys))
            first, anchor, alone = first[wanted], anchor[wanted], alone[wanted]
            anchor[alone] = window_hash(words.hash, first[alone] + width - 1, width)
            new = np.append(True, alone[1:] | (np.diff(anchor) != 0) | (np.diff(first) != 1))[:len(first)]
            lead = np.flatnonzero(new)
            place = np.arange(len(first)) - np.repeat(lead, np.diff(np.append(lead, len(first))))
            lead = np.flatnonzero(place % PASSAGE_WINDOWS == 0)
            count = np.diff(np.append(lead, len(first)))
            said = value.as_py().split() if len(lead) else []
            out.append([{"shard": shard, "start": start, "windows": n, "passage": b" ".join(said[start:start + n + width - 1]).decode()}
                        for shard, start, n in zip(anchor[lead].view(np.int64).tolist(), first[lead].tolist(), count.tolist())])
        kind = pa.list_(pa.struct([("shard", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("passage", pa.string())]))
        return pa.array(out, kind)

    return passages(text, shared, crowded)


def _stream_shards(width: int):
    """Per distinct passage, the windows that occur in passages of earlier documents."""
    schema = pa.schema([("shard", pa.int64()), ("content", pa.int64()), ("first_id", pa.int64()), ("known", pa.list_(pa.int32()))])

    def stream(batches):
        shard, automaton, waiting = None, None, []
        for batch in batches:
            out = []
            for key, content, first_id, passage in zip(*(batch[c].to_pylist() for c in ("shard", "content", "first_id", "passage"))):
                if key != shard:
                    shard, automaton, waiting = key, None, []
                elif waiting[-1][0] != first_id:
                    automaton = automaton or SuffixAutomaton()
                    for _, words in waiting:
                        automaton.add(words)
                    waiting = []
                words = passage.split(" ")
                known = [at - width + 1 for at, length in enumerate(automaton.matches(words)) if length >= width] if automaton else []
                waiting.append((first_id, words))
                out.append((key, content, first_id, known))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema) if out \
                else pa.RecordBatch.from_pylist([], schema=schema)

    return stream


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                   shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Where documents repeat ``min_words`` words or more of a document with a smaller id.

    One row for each document that does: ``doc_id``, ``version``, a hash of its text that tells apart
    documents with the same id, and ``spans``, the ranges of words (``start``, ``stop``), which may overlap.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    with Scratch() as scratch:
        anchors = docs.select("doc_id", F.explode(_anchors_column(F.col("text"), min_words)).alias("anchor"))
        shared = anchors.groupBy("anchor").agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n"))
        shared = scratch.saved(shared.filter("low < high").select("anchor", (F.col("n") > shard_documents).alias("crowded")), "anchors")
        of_doc = scratch.saved(anchors.join(shared, "anchor").groupBy("doc_id").agg(
            F.collect_set(F.when(~F.col("crowded"), F.col("anchor"))).alias("shared"),
            F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")), "anchors_of_documents")
        found = docs.join(of_doc, "doc_id").select("doc_id", F.xxhash64("text").alias("version"), F.explode(_passages_column(
            F.col("text"), F.col("shared"), F.col("crowded"), min_words)).alias("found"))
        found = scratch.saved(found.select("doc_id", "version", "found.*", F.xxhash64("found.passage").alias("content")), "passages")
        distinct = found.groupBy("shard", "content", "passage").agg(F.min("doc_id").alias("first_id"))
        known = scratch.saved(distinct.repartition("shard").sortWithinPartitions("shard", "first_id").mapInArrow(
            _stream_shards(min_words), "shard bigint, content bigint, first_id bigint, known array<int>"), "known")
        # A later document repeats the whole passage; the first one only what others had before it.
        occurs = found.drop("passage").join(known, ["shard", "content"]).filter("doc_id > first_id OR size(known) > 0")
        whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("windows") + (min_words - 1)).alias("stop")))
        parts = F.transform("known", lambda at: F.struct((F.col("start") + at).alias("start"), (F.col("start") + at + min_words).alias("stop")))
        spans = occurs.select("doc_id", "version", F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(parts).alias("spans"))
        return saved(spans.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans")), "spans")


def without_words(text: Column, spans: Column) -> Column:
    """Each text without the words in its ``spans``, the rest joined by single spaces, and counts of both."""

    @F.arrow_udf(_RESULT)
    def keep(column: pa.Array, spans: pa.Array) -> pa.Array:
        sizes, removed, texts = [], [], []
        for value, ranges in zip(column.fill_null("").cast(pa.large_binary()), spans):
            words = value.as_py().split()
            sizes.append(len(words))
            if ranges.is_valid:
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, ranges.values.field("start").to_numpy(), 1)
                np.add.at(depth, ranges.values.field("stop").to_numpy(), -1)
                words = [word for word, gone in zip(words, np.cumsum(depth).tolist()) if not gone]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                          ["n_words", "n_removed", "kept"])

    return keep(text, spans)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Each document without the passages that documents with a smaller id have already.

    One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept``, the rest of its words
    joined by single spaces. Words are anything between white space and are compared as they are.
    A word goes if it lies in any ``min_words`` consecutive words that also occur in an earlier document,
    whatever is removed there. Documents with the same id aren't compared. A null text has no words,
    and nothing is removed from a document without an id. An empty table gives an empty result.
    """
    spans = repeated_spans(docs, id_col, text_col, **options)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.col(id_col).cast("bigint").alias("_id"), F.xxhash64(text_col).alias("_version"))
    marked = rows.join(spans, (F.col("_id") == spans["doc_id"]) & (F.col("_version") == spans["version"]), "left")
    return marked.select(rows[id_col], without_words(F.col("_text"), F.col("spans")).alias("found")).select(id_col, "found.*")
