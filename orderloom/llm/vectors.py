"""Linking near-duplicate embeddings with an epsilon grid order join.

Unit vectors of a label are sorted by the cells of a grid over their leading principal
dimensions, with cells as wide as the largest distance at which two vectors link. The sorted
sequence is cut into intervals. Two intervals are joined unless their bounds prove them too far
apart, and a join halves its intervals and skips distant halves in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import connected_components
from orderloom.llm.saved import saved

COSINE = 0.93
GRID_DIMENSIONS = 6
INTERVAL_ROWS, LEAF_ROWS = 1024, 128


def _moments(batches):
    for batch in batches:
        vectors = np.array(batch["unit"].to_pylist(), dtype=np.float64)
        if len(vectors):
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(vectors)]), pa.array([vectors.sum(axis=0).tolist()]), pa.array([(vectors.T @ vectors).ravel().tolist()])],
                ["n", "total", "products"])


def principal_dimensions(vectors: DataFrame, dimensions: int = GRID_DIMENSIONS) -> np.ndarray:
    """Leading principal directions of the ``unit`` column, from sums of fixed size per task."""
    sums = vectors.mapInArrow(_moments, "n bigint, total array<double>, products array<double>")
    wide = sums.select("n", F.posexplode(F.concat("total", "products")).alias("place", "value"))
    rows = wide.groupBy("place").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).orderBy("place").collect()
    width = int((np.sqrt(1 + 4 * len(rows)) - 1) / 2)
    values, n = np.array([row["value"] for row in rows]), rows[0]["n"]
    mean = values[:width] / n
    spread = values[width:].reshape(width, width) / n - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :dimensions]


def _apart(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the bounds of two sets of grid positions are further apart than ``reach``."""
    gap = np.maximum(np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)), 0)
    return float(gap @ gap) > reach * reach * (1 + 1e-9)


def join_intervals(a, b, grid_a, grid_b, cosine: float, links: np.ndarray, row: int = 0, column: int = 0) -> None:
    """Mark in ``links`` which vectors of ``a`` and ``b`` link, halving long intervals."""
    if _apart(grid_a, grid_b, np.sqrt(2 - 2 * cosine)):
        return
    if max(len(a), len(b)) <= LEAF_ROWS:
        links[row:row + len(a), column:column + len(b)] = a @ b.T >= cosine
        return
    half_a, half_b = (len(x) // 2 if len(x) > LEAF_ROWS else len(x) for x in (a, b))
    for i, j in ((0, half_a), (half_a, len(a))):
        for k, m in ((0, half_b), (half_b, len(b))):
            if i < j and k < m:
                join_intervals(a[i:j], b[k:m], grid_a[i:j], grid_b[k:m], cosine, links, row + i, column + k)


def _spanning(links: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect whatever ``links`` connects: each vector to the smallest id it reaches."""
    reached_a, reached_b = ids_a.copy(), ids_b.copy()
    far = np.iinfo(np.int64).max
    while True:
        b = np.minimum(reached_b, np.where(links, reached_a[:, None], far).min(axis=0))
        a = np.minimum(reached_a, np.where(links, b[None, :], far).min(axis=1))
        if (a == reached_a).all() and (b == reached_b).all():
            break
        reached_a, reached_b = a, b
    return [(i, r) for i, r in zip(np.concatenate([ids_a, ids_b]).tolist(), np.concatenate([a, b]).tolist()) if i != r]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """``id, n_links, component_id, kept`` of every vector.

    Vectors link if their labels are equal and their cosine is at least ``cosine``. A vector
    that is null, zero, or holds null or non-finite components links with nothing, like one
    without a label. ``component_id`` is the smallest id reachable by links. Equal vectors are
    compared once. Vectors of different lengths do not link. Ids must be unique.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    # Scaling by the largest component first keeps squares finite.
    largest = F.array_max(F.transform("v", F.abs))
    usable = source.filter(F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x)
                           | (F.abs(x) == float("inf"))) & (largest > 0))
    usable = usable.withColumn("scale", largest).withColumn("v", F.transform("v", lambda x: x / F.col("scale"))) \
        .withColumn("norm", norm).select("id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    usable = saved(usable, "units")
    distinct = saved(usable.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    widths = [row[0] for row in distinct.select(F.size("unit")).distinct().collect()]
    counts = links = None
    for width in widths:
        part_counts, part_links = _join(distinct.filter(F.size("unit") == width), cosine)
        counts = part_counts if counts is None else counts.unionByName(part_counts)
        links = part_links if links is None else links.unionByName(part_links)
    if counts is None:
        return source.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    roots = connected_components(links)
    leaders = distinct.join(counts.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(
        roots.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    found = usable.join(saved(leaders, "leaders"), ["label", "unit"]).select("id", "n_links", "root")
    return source.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"), (F.coalesce("root", "id") == F.col("id")).alias("kept"))


def _join(distinct: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Links of distinct unit vectors of one width: how many vectors each links with, and
    enough links to connect all that are connected."""
    axes, reach = principal_dimensions(distinct), float(np.sqrt(2 - 2 * cosine))

    @F.arrow_udf("array<double>")
    def grid(column: pa.Array) -> pa.Array:
        return pa.array((np.array(column.to_pylist(), dtype=np.float64) @ axes).tolist(), pa.list_(pa.float64()))

    placed = distinct.select("label", "id", "copies", "unit", grid("unit").alias("grid"))
    placed = placed.withColumn("cell", F.transform("grid", lambda x: F.floor(x / reach)))

    def intervals(batches):
        rows = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and (len(rows) == INTERVAL_ROWS or rows[-1]["label"] != row["label"]):
                    yield _interval(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield _interval(rows)

    sequence = placed.repartitionByRange("label", "cell", "id").sortWithinPartitions("label", "cell", "id")
    cut = saved(sequence.mapInArrow(intervals, "label string, interval bigint, low array<double>, high array<double>, "
                                               "ids binary, copies binary, units binary, grid binary"), "intervals")
    bounds = cut.select("label", "interval", "low", "high")
    other = bounds.select("label", *[F.col(c).alias(f"other_{c}") for c in ("interval", "low", "high")])
    gaps = F.transform(F.arrays_zip("low", "high", "other_low", "other_high"),
                       lambda g: F.greatest(g["low"] - g["other_high"], g["other_low"] - g["high"], F.lit(0.0)))
    near = bounds.join(other, "label").filter(F.col("interval") <= F.col("other_interval")).filter(
        F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g) <= reach * reach * (1 + 1e-9)).select("interval", "other_interval")
    data = ("ids", "copies", "units", "grid")
    pairs = saved(near, "near").join(cut.select("interval", *data), "interval").join(
        cut.select(F.col("interval").alias("other_interval"), *[F.col(c).alias(f"other_{c}") for c in data]), "other_interval")

    def joined(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _join_pair({name: batch[name][row].as_py() for name in batch.schema.names}, cosine)

    found = saved(pairs.mapInArrow(joined, "id bigint, n bigint, root bigint"), "found")
    return found.filter("n > 0").select("id", "n"), found.filter("root IS NOT NULL").select(F.col("id").alias("a"), F.col("root").alias("b"))


def _interval(rows: list[dict]) -> pa.RecordBatch:
    grid = np.array([row["grid"] for row in rows])
    ids = np.array([row["id"] for row in rows], dtype=np.int64)
    return pa.RecordBatch.from_pylist([{
        "label": rows[0]["label"], "interval": int(ids[0]), "low": grid.min(axis=0).tolist(), "high": grid.max(axis=0).tolist(),
        "ids": ids.tobytes(), "copies": np.array([row["copies"] for row in rows], dtype=np.int64).tobytes(),
        "units": np.array([row["unit"] for row in rows]).tobytes(), "grid": grid.tobytes()}])


def _join_pair(pair: dict, cosine: float):
    same = pair["interval"] == pair["other_interval"]
    ids, copies, units, grid = (
        [np.frombuffer(pair[side + name], kind) for side in ("", "other_")]
        for name, kind in (("ids", np.int64), ("copies", np.int64), ("units", np.float64), ("grid", np.float64)))
    a, b = (u.reshape(len(i), -1) for u, i in zip(units, ids))
    links = np.zeros((len(a), len(b)), dtype=bool)
    join_intervals(a, b, *(g.reshape(len(i), -1) for g, i in zip(grid, ids)), cosine, links)
    if same:
        np.fill_diagonal(links, False)
    if not links.any():
        return
    counts = [(ids[0], links @ copies[1])] + ([] if same else [(ids[1], copies[0] @ links)])
    spanning = np.array(_spanning(links, *ids), dtype=np.int64).reshape(-1, 2)
    for of, n in counts:
        yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(n), pa.nulls(len(of), pa.int64())], ["id", "n", "root"])
    yield pa.RecordBatch.from_arrays([pa.array(spanning[:, 0]), pa.array(np.zeros(len(spanning), np.int64)), pa.array(spanning[:, 1])], ["id", "n", "root"])
