"""Scoring texts for toxicity by weak supervision.

Words and word beginnings that mark toxic texts, alone or by coming back in the same text, are
gathered from a bounded labelled sample and dealt to many voters. A generative label model, fitted on how often all votes occur
together in the corpus, estimates how accurate the voters are and how far they only repeat
each other. Its posterior labels train a linear classifier over the terms found in a text, whose odds are
then calibrated to the labels of the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.saved import saved
from orderloom.llm.words import Words, blocks, find_words, mix

# Labelled rows the terms are gathered from, and posterior labels the classifier learns from.
SAMPLE_ROWS = 20_000
# A term must be this unlikely to mark toxic texts by chance (log-likelihood ratio), and right
# this often.
MIN_EVIDENCE, MIN_PRECISION = 16.0, 0.9
# Lengths in bytes of the beginnings of longer words looked at; 0 is the whole word.
STEMS = (0, 3, 4, 5, 6, 7, 8)
# A term is a stem that occurs at least this often in a text; there is a kind of term for each
# number and stem length.
TIMES = (1, 2, 3)
# Each kind of term speaks through this many voters.
VOTERS_PER_KIND = 3
KINDS = len(TIMES) * len(STEMS)
TOXIC_SCORE = 0.7
TABLE_BITS = 20


def stem_hashes(words: Words):
    """For each stem length, the hash of every word's stem and which words have one."""
    folded = words.data.tobytes().lower() + bytes(8)
    eights = np.ndarray(len(words.data) + 1, dtype="<u8", buffer=folded, strides=(1,))
    first, size = eights[words.start], words.stop - words.start
    for length in STEMS:
        if length:
            yield mix((first & np.uint64((1 << 8 * length) - 1)) + np.uint64(length << 56)), size > length
        else:
            yield words.hash, size > 0


def _count_terms(batches):
    for batch in batches:
        for first, after in blocks(batch["text"]):
            toxic = batch["toxic"].slice(first, after - first).to_numpy(zero_copy_only=False).astype(np.int64)
            words = find_words(batch["text"].slice(first, after - first))
            owner = words.owner().astype(np.uint64)
            for length, (stem, has) in enumerate(stem_hashes(words)):
                stem, of = stem[has], owner[has]
                with np.errstate(over="ignore"):
                    _, once, times = np.unique(mix(stem ^ mix(of)), return_index=True, return_counts=True)
                for level, least in enumerate(TIMES):
                    texts = once[times >= least]
                    terms, which = np.unique(stem[texts], return_inverse=True)
                    marks = np.bincount(which, toxic[of[texts].astype(np.int64)], len(terms)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(terms), level * len(STEMS) + length)), pa.array(terms.view(np.int64)),
                         pa.array(np.bincount(which, minlength=len(terms))), pa.array(marks)], ["kind", "term", "n", "toxic"])


def toxic_terms(sample: DataFrame) -> tuple[list[tuple[int, int]], float]:
    """All terms (kind, hash) with enough evidence, and the share of toxic rows."""
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == rows:
        return [], (toxic + 0.5) / (rows + 1)
    share = toxic / rows
    counted = sample.mapInArrow(_count_terms, "kind bigint, term bigint, n bigint, toxic bigint") \
        .groupBy("kind", "term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    right = F.col("toxic") / F.col("n")
    wrong = F.col("n") - F.col("toxic")
    evidence = 2 * (F.col("toxic") * F.log(right / share)
                    + F.when(wrong > 0, wrong * F.log((1 - right) / (1 - share))).otherwise(0.0))
    # The sample is bounded, and so are the terms that enough of its texts share.
    best = counted.filter((right >= MIN_PRECISION) & (right > share) & (evidence >= MIN_EVIDENCE)) \
        .orderBy(evidence.desc(), "kind", "term").select("kind", "term").collect()
    return [tuple(row) for row in best], share


class TermFinder:
    """Finds terms in texts. The terms of a kind are dealt to several voters in turn."""

    def __init__(self, terms: list[tuple[int, int]]):
        kinds = np.array([kind for kind, _ in terms], dtype=np.int64)
        hashes = np.array([term for _, term in terms], dtype=np.int64).view(np.uint64)
        self.voter = np.zeros(len(terms), dtype=np.int64)
        for kind in range(KINDS):
            own = np.flatnonzero(kinds == kind)
            self.voter[own] = kind * VOTERS_PER_KIND + np.arange(len(own)) % VOTERS_PER_KIND
        # Per stem length: a quick table, all stems, and per number of times each stem's term or -1.
        self.maybe, self.known = [], []
        for length in range(len(STEMS)):
            stems = np.unique(hashes[kinds % len(STEMS) == length])
            table = np.zeros(1 << TABLE_BITS, dtype=bool)
            table[stems >> np.uint64(64 - TABLE_BITS)] = True
            term = np.full((len(TIMES), len(stems)), -1)
            for level in range(len(TIMES)):
                own = np.flatnonzero(kinds == level * len(STEMS) + length)
                term[level, np.searchsorted(stems, hashes[own])] = own
            self.maybe.append(table)
            self.known.append((stems, term))

    def find(self, column: pa.Array):
        """Blocks of (texts, text, term): each term found, once per text."""
        for first, after in blocks(column):
            words = find_words(column.slice(first, after - first))
            found = [np.zeros((0, 2), np.int64)]
            for (stem, has), maybe, (stems, term) in zip(stem_hashes(words), self.maybe, self.known):
                at = np.flatnonzero(maybe[stem >> np.uint64(64 - TABLE_BITS)] & has)
                if len(at):
                    place = np.minimum(np.searchsorted(stems, stem[at]), len(stems) - 1)
                    same = stems[place] == stem[at]
                    owner = np.searchsorted(words.bounds, at[same], side="right") - 1
                    pair, times = np.unique(owner * len(stems) + place[same], return_counts=True)
                    for least, of_stem in zip(TIMES, term):
                        text, which = np.divmod(pair[times >= least], len(stems))
                        found.append(np.stack([text, of_stem[which]], axis=1)[of_stem[which] >= 0])
            pairs = np.concatenate(found)
            pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
            yield after - first, pairs[:, 0], pairs[:, 1]


def label_model(votes: np.ndarray, times: np.ndarray, prior: float, steps: int = 50) -> np.ndarray:
    """Posterior probability of the toxic label for each row of distinct votes.

    ``votes`` is 0/1 per voter, ``times`` how often the row occurs. Each voter has a chance to
    speak up on toxic and on clean texts; a silent voter says nothing,
    and a text on which all are silent counts as clean. Voters whose errors go together share their weight,
    so a term seen by five voters is not five pieces of evidence.
    """
    silent = ~votes.any(axis=1)
    posterior = np.where(silent, 0.01, np.clip(votes.mean(axis=1), 0.5, 0.99))
    for _ in range(steps):
        logs, together = [], np.zeros((votes.shape[1],) * 2)
        for weight in (posterior * times, (1 - posterior) * times):
            speak = (weight @ votes + 0.5) / (weight.sum() + 1.0)
            logs.append(np.log(speak))
            off = (votes - speak) / np.sqrt(speak * (1 - speak))
            together += (off * weight[:, None]).T @ off / times.sum()
        share = 1 / np.clip(np.abs(together), 0, 1).sum(axis=1).clip(1)
        odds = np.log(prior / (1 - prior)) + votes @ ((logs[0] - logs[1]) * share)
        posterior = np.where(silent, 0.01, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return posterior


def linear_classifier(found: list[list[int]], labels: np.ndarray, terms: int,
                      steps: int = 400, rate: float = 0.3, shrink: float = 3e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on term presence against soft labels, by full gradient steps."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.array([t for f in found for t in f], dtype=np.int64)
    theta, speed = np.zeros(terms + 1), np.zeros(terms + 1)
    theta[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    for _ in range(steps):
        score = np.bincount(row, theta[column], len(found)) + theta[-1]
        slope = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / max(len(found), 1)
        gradient = np.append(np.bincount(column, slope[row], terms), slope.sum()) + shrink * theta
        speed = 0.9 * speed + 0.1 * gradient ** 2
        theta -= rate * gradient / (np.sqrt(speed) + 1e-6)
        rate *= 0.99
    return theta[:-1], float(theta[-1])


def calibrate(odds: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn classifier odds into the odds of the given labels.

    The labels are softened by their counts, so separable classes get a finite slope.
    """
    yes = toxic.sum()
    target = np.where(toxic > 0, (yes + 1) / (yes + 2), 1 / (len(toxic) - yes + 2))
    inputs, theta = np.stack([odds, np.ones(len(odds))], axis=1), np.array([1.0, 0.0])

    def loss(theta: np.ndarray) -> float:
        score = inputs @ theta
        return float((np.logaddexp(0, score) - target * score).sum() + 1e-3 * theta @ theta)

    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 2e-3 * np.eye(2)
        move = np.linalg.solve(curve, inputs.T @ (chance - target) + 2e-3 * theta)
        while loss(theta - move) > loss(theta) and np.abs(move).max() > 1e-9:
            move /= 2
        theta = theta - move
    return float(max(theta[0], 1e-3)), float(theta[1])


@dataclass
class ToxicityModel:
    """A fitted classifier. ``score`` gives a column from 0 to 1 that rises with the chance of
    a toxic label; null and empty texts score as texts without any toxic term."""

    finder: TermFinder
    weights: np.ndarray
    base: float

    def score(self, text: Column) -> Column:
        finder, weights, base = self.finder, self.weights, self.base

        @F.arrow_udf("double")
        def scored(column: pa.Array) -> pa.Array:
            sums = [np.bincount(owner, weights[term], texts) for texts, owner, term in finder.find(column)]
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([[], *sums]) + base, -30, 30))))

        return scored(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the label model on the votes over all of ``docs`` and a classifier on its labels.

    Only rows for which ``learn_from`` holds, a condition on the id column, give labels or
    teach the classifier: about ``sample_rows`` of them, drawn by a hash of the id. Rows with a
    null label or id teach nothing. Where no term tells toxic from clean texts, or an input is
    empty, all texts get the same low score.
    """
    usable = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("toxic")).filter(learn_from).dropna()
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(1_000_000 * sample_rows // max(usable.count(), 1))
    taught = F.broadcast(usable.filter(drawn).dropDuplicates([id_col]))
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(taught, id_col).select("text", "toxic")
    terms, prior = toxic_terms(sample)
    finder = TermFinder(terms)
    if not terms:
        return ToxicityModel(finder, np.zeros(0), float(np.log(min(prior, 0.5) / (2 - min(prior, 0.5)))))

    @F.arrow_udf("struct<votes:bigint,terms:array<bigint>>")
    def look(column: pa.Array) -> pa.Array:
        votes, found = [], []
        for texts, owner, term in finder.find(column):
            mask = np.zeros(texts, dtype=np.int64)
            np.bitwise_or.at(mask, owner, 1 << finder.voter[term])
            cuts = np.searchsorted(owner, np.arange(texts + 1)).tolist()
            votes.append(mask)
            found += [term[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *votes])), pa.array(found, pa.list_(pa.int64()))], ["votes", "terms"])

    seen = saved(docs.select(F.col(id_col), look(F.col(text_col)).alias("s")).select(id_col, "s.*"), "votes")
    together = seen.groupBy("votes").count().collect()
    masks = np.array([row["votes"] for row in together], dtype=np.int64)
    votes = (masks[:, None] >> np.arange(VOTERS_PER_KIND * KINDS) & 1).astype(float)
    posterior = dict(zip(masks.tolist(), label_model(votes, np.array([row["count"] for row in together], float), prior)))
    rows = seen.join(taught, id_col).select("votes", "terms", "toxic").collect()
    found = [row["terms"] for row in rows]
    weights, base = linear_classifier(found, np.array([posterior[row["votes"]] for row in rows]), len(terms))
    odds = np.array([weights[f].sum() for f in found]) + base
    slope, shift = calibrate(odds, np.array([row["toxic"] for row in rows]))
    return ToxicityModel(finder, slope * weights, slope * base + shift)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` whose score stays below ``limit``, with all columns as they are."""
    return docs.filter(model.score(F.col(text_col)) < limit)
