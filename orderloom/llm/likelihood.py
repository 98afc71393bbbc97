"""Log-likelihood of texts under a hashed maximum-entropy model of the corpus.

The chance of a word is that of its class in context times that of the word in its class. The
most frequent words are classes of their own, the others share classes of similar frequency,
and words too rare for the shared vocabulary form the last one together with unseen words. The
class is chosen by binary decisions down a tree. Each is log-linear in hashed features of the
words before: the previous one (n-gram), the one before that (skip) and both together.

Contexts are dealt into parts by their previous word. A part has its own features, so its
weights are learned and used by one task and never meet elsewhere. The number of parts grows
with the corpus, and so do features and classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.saved import saved
from orderloom.llm.words import SPACED, blocks, find_words, mix

# Words that every task holds in memory; the counts of rarer ones are joined.
SHARED_WORDS = 500_000
# Tokens learned from for each part of the model.
PART_TOKENS = 1_000_000
# Rounds over the three kinds of features, and how strongly weights are held at zero.
ROUNDS, PRIOR = 2, 2.0
# Bits of a packed token that tell each of the two words before; the rest tells its class.
WORD_BITS = 22
# Distinct words a task gathers before it passes their counts on.
HELD_WORDS = 1_000_000
_END = mix(np.array([0xE0D], dtype=np.uint64))[0]


def tokens(column: pa.Array):
    """Blocks of (first row, hashes, bounds): the words of each text and then its end."""
    for first, after in blocks(column):
        words = find_words(column.slice(first, after - first), SPACED)
        yield first, np.insert(words.hash, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds))


def _merge(words: list[np.ndarray], counts: list[np.ndarray]):
    distinct, which = np.unique(np.concatenate(words), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts)).astype(np.int64)


def _count(batches):
    words, counts, held = [], [], 0
    for batch in batches:
        for _, hashes, _ in tokens(batch.column(0)):
            distinct, times = np.unique(hashes, return_counts=True)
            words.append(distinct)
            counts.append(times)
            held += len(distinct)
            if held > HELD_WORDS:
                distinct, times = _merge(words, counts)
                if len(distinct) > HELD_WORDS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(times)], ["word", "n"])
                    distinct, times = distinct[:0], times[:0]
                words, counts, held = [distinct], [times], len(distinct)
    if words:
        distinct, times = _merge(words, counts)
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(times)], ["word", "n"])


@dataclass
class Vocabulary:
    """Shared words in hash order with their counts and classes; ``size`` is, per class, the
    sum of counts plus one for each word, and for the last class one more for unseen words.
    There are two to the power of ``depth`` classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    size: np.ndarray
    depth: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word and whether it is shared."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return place, self.words[place] == hashes

    def class_of(self, place: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return np.where(shared, self.classes[place] if len(self.classes) else 0, len(self.size) - 1)

    def odds(self, level: int) -> np.ndarray:
        """Log-odds of the second branch at each node of a level, without regard to context."""
        first, second = np.maximum(self.size, 1e-3).reshape(1 << level, 2, -1).sum(axis=2).T
        return np.log(second / first).astype(np.float32)


def share_vocabulary(counts: DataFrame, words: int, total: int, limit: int = SHARED_WORDS) -> Vocabulary:
    """The most frequent words, at most ``limit``; words of equal count are shared or not together."""
    often = F.least("n", F.lit(10_000))
    steps = counts.groupBy(often.alias("n")).count().orderBy(F.col("n").desc()).collect()
    least, held = 10_001, 0
    for row in steps:
        held += row["count"]
        if held > limit:
            break
        least = row["n"]
    table = counts.filter(F.col("n") >= least).toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, times = hashes[order], table["n"].to_numpy()[order]
    rank = np.lexsort([hashes, -times])
    depth = min(max(3, int(total).bit_length() // 2), 64 - 2 * WORD_BITS)
    all_, single = 1 << depth, 3 << depth - 2
    classes = np.zeros(len(hashes), dtype=np.int64)
    classes[rank[:single]] = np.arange(min(single, len(rank)))
    rest = rank[single:]
    mass = np.cumsum(np.sqrt(times[rest]))
    if len(rest):
        classes[rest] = single + np.minimum((mass / mass[-1] * (all_ - 1 - single)).astype(np.int64), all_ - 2 - single)
    size = np.bincount(classes, times + 1.0, all_)
    size[-1] = total - times.sum() + words - len(hashes) + 1
    return Vocabulary(hashes, times, classes, size, depth)


def _before(values: np.ndarray, bounds: np.ndarray, start=0) -> np.ndarray:
    """The value one token earlier in the same text, or ``start``."""
    out = np.concatenate([values[:1], values[:-1]])
    out[bounds[:-1]] = start
    return out


def deal_tokens(column: pa.Array, vocabulary: Vocabulary, parts: int, total: int):
    """Blocks of texts with the tokens that belong to each part, packed with their class and the two
    words before: first row, parts, and for each part the texts, how many tokens each has, and the tokens.

    A previous word with more tokens than a part should have is spread by the word before it, and
    where that is as frequent, as at the start of all texts, by text. So no context fills a part,
    and each piece still has a part's worth of tokens to learn from.
    """
    mask = np.uint64((1 << WORD_BITS) - 1)
    for first, hashes, bounds in tokens(column):
        place, shared = vocabulary.look_up(hashes)
        own, often = vocabulary.class_of(place, shared), np.zeros(len(hashes), np.int64)
        often[shared] = vocabulary.counts[place[shared]]
        previous = _before(hashes, bounds)
        skip = _before(previous, bounds)
        texts = len(bounds) - 1
        ends = often[bounds[1:] - 1]
        once = _before(often, bounds, ends)
        pieces, split = ((1 + n * parts // max(total, 1)).astype(np.uint64) for n in (once, np.minimum(once, _before(once, bounds, ends))))
        text = np.repeat(np.arange(texts), np.diff(bounds))
        with np.errstate(over="ignore"):
            part = (mix(previous + mix(skip) % pieces + mix(mix(text + first + 1) % split + np.uint64(1 << 32))) % np.uint64(parts)).astype(np.int64)
        packed = own.astype(np.uint64) << np.uint64(2 * WORD_BITS) | (previous & mask) << np.uint64(WORD_BITS) | skip & mask
        key = part * texts + text
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        part = key[starts] // texts
        leads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        yield (first, texts, part[leads], _cut((key[starts] % texts).astype(np.int32), leads),
               _cut(np.diff(np.append(starts, len(key))).astype(np.int32), leads), _cut(packed[order], starts[leads]))


def _cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` as one binary for each stretch that begins at one of ``starts``."""
    ends = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The values of all binaries of a column."""
    parts = [np.zeros(0, kind)]
    for chunk in column.chunks:
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
        if ends[-1] > ends[0]:
            parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(kind))
    return np.concatenate(parts)


def _leads(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))


def class_chances(packed: np.ndarray, learned: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Natural log of the chance of each token's class, under weights fitted to the tokens that
    are ``learned`` from.

    Decisions on different levels share no weights, so levels are fitted one by one. Each kind
    of feature in turn moves by a Newton step that leaves the other kinds as they are. Tokens with
    the same words before face the same decision at a node, so they are counted and it is scored once.
    """
    depth, class_bits, word = vocabulary.depth, np.uint64(64 - 2 * WORD_BITS), np.uint64((1 << WORD_BITS) - 1)
    # Sorted by context and then class: what shares a decision on any level lies together.
    keys = packed << class_bits | packed >> np.uint64(2 * WORD_BITS)
    order = np.argsort(keys)
    keys = keys[order]
    first = _leads(keys)
    copies, times = np.diff(np.append(first, len(keys))), np.add.reduceat(learned[order], first, dtype=np.float32)
    keys = keys[first]
    own = keys & (np.uint64(1) << class_bits) - np.uint64(1)
    singles = []
    for shift in (class_bits + np.uint64(WORD_BITS), class_bits):
        single = (keys >> shift & word) << class_bits | own
        by = np.argsort(single)
        singles.append((by, single[by]))
    own = own.astype(np.int64)
    chance = np.zeros(len(keys))
    for level in range(depth):
        above = np.uint64(depth - level)
        lead = _leads(keys >> above)
        second = own >> depth - level - 1 & 1
        seen, ones = np.add.reduceat(times, lead), np.add.reduceat(times * second.astype(np.float32), lead)
        score = vocabulary.odds(level)[own[lead] >> depth - level]
        cells = []
        for by, single in singles:
            run, cell = single >> above, np.empty(len(keys), np.int64)
            cell[by] = np.cumsum(np.concatenate([[False], run[1:] != run[:-1]]))
            cells.append(cell[lead])
        # Both words together: each decision has a weight of its own.
        cells.append(None)
        weights = [np.float32(0)] * len(cells)
        for _ in range(ROUNDS):
            for kind, cell in enumerate(cells):
                guess = 1 / (1 + np.exp(-score))
                slope, curve = ones - seen * guess, seen * guess * (1 - guess)
                if cell is not None:
                    slope, curve = np.bincount(cell, slope), np.bincount(cell, curve)
                step = np.clip((slope - PRIOR * weights[kind]) / (curve + PRIOR), -2, 2).astype(np.float32)
                weights[kind] = weights[kind] + step
                score += step if cell is None else step[cell]
        sizes = np.diff(np.append(lead, len(keys)))
        missed = np.maximum(-score, 0) + np.log1p(np.exp(-np.abs(score)))
        chance -= np.repeat(missed, sizes) + np.where(second, 0, np.repeat(score, sizes))
    out = np.empty(len(packed))
    out[order] = np.repeat(chance, copies)
    return out


def _score(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Sums over the tokens of each text, and the words whose counts are not shared. ``score``
    holds the chances of words in their classes."""
    sums, rare, size = [np.zeros((4, 0))], [], np.log10(np.maximum(vocabulary.size, 1))
    for _, hashes, bounds in tokens(column):
        place, shared = vocabulary.look_up(hashes)
        count = np.zeros(len(hashes))
        count[shared] = np.log10(vocabulary.counts[place[shared]] + 1.0)
        parts = (np.ones(len(hashes)), shared.astype(float), count, count - size[vocabulary.class_of(place, shared)])
        sums.append(np.stack([np.add.reduceat(part, bounds[:-1]) for part in parts]))
        left = np.flatnonzero(~shared)
        cuts, missing = np.searchsorted(left, bounds).tolist(), hashes[left].view(np.int64)
        rare += [missing[a:b] for a, b in zip(cuts, cuts[1:])]
    n, known, base, score = np.concatenate(sums, axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score), pa.array(rare, pa.list_(pa.int64()))],
        ["n_tokens", "n_known", "base", "score", "rare"])


def text_likelihood(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    shared_words: int = SHARED_WORDS) -> DataFrame:
    """Scores of every document under models learned from those not ``held_out``.

    Words are what stands between white space, without regard to the case of A-Z; each text
    ends with an end token. ``base_score`` is the log10 chance under word counts with one added
    to each, ``score`` that under the class model; ``n_known`` tokens occur in the
    ``train_tokens`` learned from. Null texts are empty ones, which still have an end. Ids must
    be unique; ``held_out`` is a condition on the id column.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    learned = source.filter(~F.col("held_out")).select("text")
    counts = saved(learned.mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    vocabulary = share_vocabulary(counts, words, total, shared_words)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    parts = 1 + total // PART_TOKENS

    id_type = source.schema["id"].dataType.simpleString()

    def deal(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts, part, text, n, packed in deal_tokens(batch["text"], shared.value, parts, total):
                block += 1
                # The ids of a block travel once, with its first part.
                own = batch["id"].slice(first, texts)
                ids = pa.ListArray.from_arrays(pa.array([0] + [texts] * len(part), pa.int32()), own, mask=pa.array([False] + [True] * (len(part) - 1)))
                learned = ~batch["held_out"].slice(first, texts).to_numpy(zero_copy_only=False)
                use = _cut(learned[_joined(pa.chunked_array([text]), np.int32)].astype(np.int8), np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy() // 4)[:-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(part), block)), ids, text, n, use, packed],
                                                 ["part", "block", "ids", "texts", "n", "learned", "tokens"])

    def judge(table: pa.Table) -> pa.Table:
        n = _joined(table["n"], np.int32)
        chance = class_chances(_joined(table["tokens"], np.uint64), np.repeat(_joined(table["learned"], np.int8) > 0, n), shared.value)
        chance = np.add.reduceat(chance, np.cumsum(n) - n) / np.log(10)
        sizes = pc.binary_length(table["n"]).to_numpy() // 4
        return pa.table({"block": table["block"], "ids": table["ids"], "texts": table["texts"], "chances": _cut(chance, np.cumsum(sizes) - sizes)})

    def gather(table: pa.Table) -> pa.Table:
        ids = table["ids"].drop_null().combine_chunks().flatten()
        return pa.table({"judged": ids, "chance": np.bincount(_joined(table["texts"], np.int32), _joined(table["chances"], np.float64), len(ids))})

    dealt = source.mapInArrow(deal, f"part bigint, block bigint, ids array<{id_type}>, texts binary, n binary, learned binary, tokens binary")
    judged = saved(dealt.groupBy("part").applyInArrow(judge, f"block bigint, ids array<{id_type}>, texts binary, chances binary"), "chances")
    chances = judged.groupBy("block").applyInArrow(gather, f"judged {id_type}, chance double")

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base:double,score:double,rare:array<bigint>>")
    def score_texts(column: pa.Array) -> pa.Array:
        return _score(column, shared.value)

    partial = saved(source.select("id", "held_out", score_texts("text").alias("s")).select("id", "held_out", "s.*"), "scores")
    rare = partial.select("id", F.explode("rare").alias("word")).join(counts, "word") \
        .groupBy("id").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1.0)).alias("more"))
    smooth = float(np.log10(total + words + 1))
    more = F.coalesce("more", F.lit(0.0))
    return partial.join(rare, "id", "left").join(chances, F.col("id").eqNullSafe(F.col("judged"))).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * smooth).alias("base_score"),
        (F.col("score") + F.col("chance") + more).alias("score"))
