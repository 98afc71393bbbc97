"""Finding near-duplicate documents with ProbMinHash signatures.

Documents are sets of runs of five words. Each run sends arrivals of a Poisson process to
random registers of a signature; the first arrival at a register wins it. Runs of long words
tell more than runs of short ones, which unrelated texts share too, so they arrive at a higher
rate. A run has the same rate in every document and however often it occurs, so two documents
agree on a register with the share, by weight, of their distinct runs that they have in common.
Documents that agree on a whole band of registers are candidates, and the shared runs of words
decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.components import connected_components
from orderloom.llm.saved import saved
from orderloom.llm.words import blocks, find_words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two documents at the similarity limit share no band once in 14,000 pairs; once in 230 if all
# runs they share have the least weight and all others the most.
BANDS, BAND_ROWS = 24, 5
# A run weighs from 1 to 1.5, the most from this many bytes on.
HEAVY_BYTES = 60


def distinct_shingles(column: pa.Array, width: int = SHINGLE_WORDS):
    """Distinct word runs of each text: hash, owner and weight, ordered by owner."""
    hashes, owner, size = shingles(find_words(column), width)
    with np.errstate(over="ignore"):
        key = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(key, return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return hashes[first], owner[first], 1 + np.minimum(size[first], HEAVY_BYTES) / (2 * HEAVY_BYTES)


def prob_min_hash(hashes: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signature of each text: per register the element with the earliest arrival.

    An element arrives at a rate of its weight. Its arrivals only get later, so it is done once its next one comes after the
    latest first arrival among all registers of its text.
    """
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, dtype=np.uint64)
    latest = np.full(texts, np.inf)
    time, round_ = np.zeros(len(hashes)), 0
    while len(hashes):
        with np.errstate(over="ignore"):
            draw = mix(hashes + np.uint64(2 * round_ + 1) * np.uint64(0x9E3779B97F4A7C15))
            register = mix(draw) % np.uint64(registers)
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        early = time < latest[owner]
        hashes, owner, weight, time, register = (x[early] for x in (hashes, owner, weight, time, register))
        cell = owner * registers + register.astype(np.int64)
        np.minimum.at(earliest, cell, time)
        won = earliest[cell] == time
        winner[cell[won]] = hashes[won]
        latest = earliest.reshape(texts, registers).max(axis=1)
        round_ += 1
    return winner.reshape(texts, registers)


def _sketch(column: pa.Array, width: int, bands: int, rows: int) -> list[dict | None]:
    out: list[dict | None] = []
    for first, after in blocks(column):
        texts = after - first
        hashes, owner, weight = distinct_shingles(column.slice(first, after - first), width)
        winner = prob_min_hash(hashes, owner, weight, texts, bands * rows)
        with np.errstate(over="ignore"):
            band = np.zeros((texts, bands), dtype=np.uint64)
            for row in range(rows):
                band = mix(band + winner[:, row::rows] + np.arange(bands, dtype=np.uint64))
            same = np.zeros((2, texts), dtype=np.uint64)
            np.add.at(same[0], owner, mix(hashes))
            np.add.at(same[1], owner, mix(hashes ^ np.uint64(0x5555555555555555)))
        has = np.bincount(owner, minlength=texts) > 0
        out += [{"same": s.tobytes(), "bands": b} if ok else None
                for s, b, ok in zip(same.T, band.view(np.int64).tolist(), has)]
    return out


def _shared(a: bytes, b: bytes) -> float:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY, width: int = SHINGLE_WORDS,
                          bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``(id, group_id)`` of every document, where ``group_id`` is the smallest id reachable
    over pairs that share at least ``similarity`` of their distinct word runs.

    A text with fewer than ``width`` words is one run; null texts and texts without words
    resemble none and stay alone. Rows that repeat an id are one document. Rows without an id
    come back alone with a null group.
    """
    @F.arrow_udf("struct<same:binary,bands:array<bigint>>")
    def sketch(column: pa.Array) -> pa.Array:
        return pa.array(_sketch(column, width, bands, band_rows),
                        pa.struct([("same", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = saved(source.select("id", sketch("text").alias("s")).select("id", "s.same", "s.bands"), "sketches")

    # Documents with the same word runs form a class, led by the smallest id; only leaders go on.
    known = sketched.filter("id IS NOT NULL AND same IS NOT NULL")
    leaders = saved(known.groupBy("same").agg(F.min("id").alias("leader"), F.count("*").alias("n")), "leaders")
    copies = known.join(leaders.filter("n > 1"), "same").filter("id > leader").select("id", "leader")
    distinct = known.join(copies.select("id"), "id", "left_anti")
    members = distinct.select(F.explode("bands").alias("bucket"), "id").distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = saved(members.join(sizes, "bucket"), "members")

    roots = _link_members(members, source, similarity, width)
    root_of = saved(copies.withColumnRenamed("leader", "node"), "copies").join(roots, "node", "left").select(
        "id", F.coalesce("root", "node").alias("root"))
    grouped = root_of.unionByName(roots.withColumnRenamed("node", "id")).distinct()
    return sketched.select("id").join(grouped, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("root", "id").alias("group_id"))


def _link_members(members: DataFrame, source: DataFrame, similarity: float, width: int) -> DataFrame:
    """``(node, root)`` over all similar pairs that share a bucket.

    Comparing all pairs of a bucket would cost the square of its size. Instead one member of
    each unconnected part leads and is compared with the rest, as long as that connects more.
    Documents of buckets still in parts are then matched on their rare word runs, which finds
    every pair across parts that can be similar at all.
    """
    @F.arrow_udf("binary")
    def runs(column: pa.Array) -> pa.Array:
        out = []
        for first, after in blocks(column):
            hashes, owner, _ = distinct_shingles(column.slice(first, after - first), width)
            cuts = np.searchsorted(owner, np.arange(after - first + 1)).tolist()
            out += [np.sort(hashes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.array(out, pa.binary())

    @F.arrow_udf("double")
    def resemblance(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_shared(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("lead", "id").alias("a"), F.greatest("lead", "id").alias("b")).distinct()
        compared = saved(pairs, "pairs").join(sets.select(F.col("id").alias("a"), F.col("runs").alias("x")), "a") \
            .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("y")), "b")
        return compared.select("a", "b", resemblance("x", "y").alias("j")).filter(F.col("j") >= similarity).select("a", "b")

    sets = saved(source.join(members.select("id").distinct(), "id", "left_semi")
                 .select("id", runs("text").alias("runs")), "runs")
    leads = saved(members.groupBy("bucket").agg(F.min("id").alias("lead")), "leads")
    links = saved(similar(members.join(leads, "bucket").filter("id > lead")), "links")
    while True:
        roots = connected_components(links)
        parted = members.join(roots.withColumnRenamed("node", "id"), "id", "left") \
            .select("bucket", "id", F.coalesce("root", "id").alias("part"))
        parted = saved(parted, "parted")
        sizes = parted.groupBy("bucket", "part").agg(F.count("*").alias("n"), F.max("id").alias("last"))
        sizes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.count("*").alias("parts"),
                                            F.max_by("last", F.struct("n", "part")).alias("lead"))
        open_ = saved(sizes.filter("parts > 1"), "open")
        if open_.isEmpty():
            return roots
        # The newest member of the largest part meets everyone outside it.
        found = saved(similar(parted.join(open_, "bucket").filter("part != main")), "links")
        if found.isEmpty():
            break
        links = links.unionByName(found)
    parts = saved(parted.join(open_.select("bucket"), "bucket").select("id", "part").distinct(), "parts")
    found = saved(similar(_possible_pairs(parts, sets, similarity)), "links")
    return roots if found.isEmpty() else connected_components(links.unionByName(found))


def _possible_pairs(parts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of documents in different parts that may reach ``similarity``.

    With its n runs ordered from rare to frequent, a document shares one of its first
    n - similarity * n + 1 with every document that similar, so only those are matched. Where
    two documents first meet, their places in the order also bound what they can still share.
    """
    @F.arrow_udf("array<bigint>")
    def values(column: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x.as_py(), np.int64) for x in column], pa.list_(pa.int64()))

    size = (F.octet_length("runs") / 8).alias("size")
    each = saved(sets.join(parts, "id").select("id", "part", size, F.explode(values("runs")).alias("run")), "each")
    often = saved(each.groupBy("run").agg(F.count("*").alias("often")), "often")
    order = Window.partitionBy("id").orderBy("often", "run")
    limit = F.lit(similarity)
    rare = each.join(often, "run").withColumn("k", F.row_number().over(order))
    rare = rare.filter((F.col("often") > 1) & (F.col("k") <= F.floor(F.col("size") * (1 - limit) + 1e-6) + 1))
    rare = saved(rare.select("run", "id", "part", "size", (F.col("size") - F.col("k") + 1).alias("left")), "rare")
    other = rare.select("run", *[F.col(c).alias(f"lead_{c}") for c in ("id", "part", "size", "left")])
    return rare.join(other, "run").filter(
        (F.col("part") != F.col("lead_part")) & (F.col("id") < F.col("lead_id"))
        & (F.least("left", "lead_left") >= limit / (1 + limit) * (F.col("size") + F.col("lead_size")) - 1e-6)
    ).withColumnRenamed("lead_id", "lead")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without all but one document of each group of near duplicates.

    The document with the smallest id stays, with all its rows and columns as they are.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    dropped = saved(groups.filter(F.col(id_col) != F.col("group_id")).select(id_col).distinct(), "dropped")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
