"""Table loading: one Parquet file or folder per table, conformed to its declared schema."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schema as S
from orderloom.sources.fs import exists


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if exists(spark, candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def conform_table(df: DataFrame, table: str, declared=None) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``.

    A column the input lacks takes its declared default, or NULL when there is none; an
    explicit NULL in a present column stays NULL. Extra input columns are dropped. When
    the input already has the declared types every cast folds away.
    """
    declared = declared or S.SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    defaults = S.DEFAULTS.get(table, {})
    cols: list[Column] = []
    for field in declared.fields:
        source = present.get(field.name.lower())
        if source is not None:
            expr = F.col(source).cast(field.dataType)
        elif field.name in defaults:
            expr = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        cols.append(expr.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, conform: bool = True) -> DataFrame:
    """Read one table of the order database from ``folder``."""
    df = spark.read.parquet(table_path(spark, folder, name))
    if conform and name in S.SCHEMAS:
        df = conform_table(df, name)
    return df


@dataclass(frozen=True)
class Tables:
    """The order database as a bundle of DataFrames. Missing tables are ``None``."""

    customers: DataFrame | None = None
    products: DataFrame | None = None
    retail_orders: DataFrame | None = None
    order_items: DataFrame | None = None
    pricing_history: DataFrame | None = None
    data_quality_log: DataFrame | None = None
    customer_intake: DataFrame | None = None

    def with_(self, **changes) -> "Tables":
        return replace(self, **changes)

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if getattr(self, f.name) is not None]


def load_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> Tables:
    """Load the named tables (all seven by default) lazily from ``folder``."""
    wanted = names or list(S.SCHEMAS)
    return Tables(**{n: read_table(spark, folder, n) for n in wanted})
