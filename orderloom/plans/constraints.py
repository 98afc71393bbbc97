"""The declared constraints of the order database: finding the rows that break them, and loading
only the rows that keep them.

Rules on a row's own values are one projection per table. The key, unique and foreign-key rules
first find the broken keys, each once, and then mark the rows that hold one. Broken keys are few and
saved as a table, so a key that very many rows share is never gathered in one task: Spark
broadcasts the small side or splits the large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema as S
from orderloom.operators.spread import key_counts
from orderloom.sources import Tables, write_parquet
from orderloom.sources.scratch import Scratch, saved

UNIQUE_EMAIL = "unique:email"


def _own_rules(table: str) -> list[tuple[str, Column]]:
    """Rules that a row breaks by its own values."""
    key = S.key_column(table)
    rules = [(f"primary_key:{key}", F.col(key).isNull())]
    rules += [(f"not_null:{column}", F.col(column).isNull()) for column in S.NOT_NULL.get(table, [])]
    rules += [(f"length:{column}", F.char_length(F.col(column)) > limit)
              for column, limit in S.MAX_LENGTHS.get(table, {}).items()]
    return rules


def _keyed_rules(table: str) -> list[tuple[str, str]]:
    """Rules that depend on other rows, with the column whose value breaks them."""
    key = S.key_column(table)
    return [(f"primary_key:{key}", key)] + [
        (f"foreign_key:{column}", column) for child, column, _, _ in S.FOREIGN_KEYS if child == table]


def _broken_keys(df: DataFrame, table: str, parents: Tables) -> DataFrame:
    """``(rule, value)`` of repeated keys and of references without a parent row."""
    key = S.key_column(table)
    broken = key_counts(df, key).where("copies > 1").select(F.lit(f"primary_key:{key}").alias("rule"), "value")
    for child, column, parent, parent_key in S.FOREIGN_KEYS:
        if child == table and getattr(parents, parent) is not None:
            known = getattr(parents, parent).select(F.col(parent_key).alias("value"))
            missing = key_counts(df, column).join(known, "value", "left_anti")
            broken = broken.unionByName(missing.select(F.lit(f"foreign_key:{column}").alias("rule"), "value"))
    return broken


def _with_rules(df: DataFrame, table: str, broken: DataFrame) -> DataFrame:
    """``df`` with ``rules``, the names of the rules each row breaks."""
    checks = dict(_own_rules(table))
    for rule, column in _keyed_rules(table):
        hit = f"_broken_{column}"
        values = broken.where(F.col("rule") == rule).select(F.col("value").alias("_value"), F.lit(True).alias(hit))
        df = df.join(values, df[column] == values["_value"], "left").drop("_value")
        checks[rule] = checks[rule] | F.col(hit).isNotNull() if rule in checks else F.col(hit).isNotNull()
    names = [F.when(F.coalesce(broke, F.lit(False)), F.lit(rule)) for rule, broke in checks.items()]
    return df.withColumn("rules", F.array_compact(F.array(*names))).drop(*[f"_broken_{c}" for _, c in _keyed_rules(table)])


def _shared_emails(customers: DataFrame) -> DataFrame:
    """Emails, in lower case, that more than one row holds, with the smallest customer that does."""
    return (customers.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("_email"))
            .agg(F.count(F.lit(1)).alias("_holders"), F.min("customer_id").alias("_keeper"))
            .where("_holders > 1").drop("_holders"))


def _mark_emails(customers: DataFrame, shared: DataFrame, breaks: Column) -> DataFrame:
    """Add the email rule to the rows of ``customers`` with an email in ``shared`` for which ``breaks`` holds."""
    marked = customers.join(shared, F.lower(customers["email"]) == shared["_email"], "left")
    rules = F.when(F.col("_email").isNotNull() & breaks, F.array_append("rules", F.lit(UNIQUE_EMAIL))).otherwise(F.col("rules"))
    return marked.withColumn("rules", rules).drop("_email", "_keeper")


def violating_rows(tables: Tables) -> DataFrame:
    """One row per input row that breaks at least one rule: ``table_name``, ``row_id`` and ``rules``."""
    frames = []
    present = [table for table in S.DATABASE_TABLES if getattr(tables, table) is not None]
    broken = None
    for table in present:
        part = _broken_keys(getattr(tables, table), table, tables).select(F.lit(table).alias("table"), "rule", "value")
        broken = part if broken is None else broken.unionByName(part)
    broken = saved(broken, "broken_keys")
    for table in present:
        rows = _with_rules(getattr(tables, table), table, broken.where(F.col("table") == table))
        if table == "customers":
            rows = _mark_emails(rows, saved(_shared_emails(tables.customers), "shared_emails"), F.lit(True))
        frames.append(rows.where(F.size("rules") > 0).select(
            F.lit(table).alias("table_name"), F.col(S.key_column(table)).cast("bigint").alias("row_id"), "rules"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def violations_from_rows(rows: DataFrame) -> DataFrame:
    """The (table_name, row_id, rule) list, each triple once."""
    return rows.select("table_name", "row_id", F.explode("rules").alias("rule")).distinct()


def validate_constraints(tables: Tables) -> DataFrame:
    """Every broken key, not-null, unique, length or foreign-key rule as (table_name, row_id, rule)."""
    return violations_from_rows(violating_rows(tables))


def enforce_constraints(tables: Tables, path: str) -> tuple[Tables, DataFrame]:
    """Load the rows that keep every constraint and quarantine the others.

    Tables load in the order in which they refer to each other, and a reference must match a row
    that was loaded: a refused customer takes its orders along, and they their lines. Order lines
    that the feed repeats load once. Of the customers with the same email, ignoring letter case,
    that break no other rule, the smallest ``customer_id`` loads.

    Writes the loaded rows to ``path/<table>`` and the refused ones, with all columns and the
    ``rules`` they break, to ``path/quarantine/<table>``. Returns the loaded tables and the refusals as
    (table_name, row_id, rule).
    """
    loaded, refusals = Tables(), None
    for table in S.DATABASE_TABLES:
        rows = getattr(tables, table)
        with Scratch() as scratch:
            if table == "order_items":
                rows = scratch.saved(rows.distinct(), "lines")
            checked = _with_rules(rows, table, scratch.saved(_broken_keys(rows, table, loaded), "broken_keys"))
            if table == "customers":
                checked = scratch.saved(checked, "customers")
                shared = scratch.saved(_shared_emails(checked.where(F.size("rules") == 0)), "shared_emails")
                checked = _mark_emails(checked, shared, (F.size("rules") == 0) & (F.col("customer_id") > F.col("_keeper")))
            kept = write_parquet(checked.where(F.size("rules") == 0).drop("rules"), f"{path}/{table}")
            refused = write_parquet(checked.where(F.size("rules") > 0), f"{path}/quarantine/{table}")
        loaded = loaded.with_(**{table: kept})
        part = violations_from_rows(refused.select(
            F.lit(table).alias("table_name"), F.col(S.key_column(table)).alias("row_id"), "rules"))
        refusals = part if refusals is None else refusals.unionByName(part)
    return loaded, refusals


# Check SQL (DuckDB).

def _rule_conditions(table: str, rows: str | None = None, parents: str = "") -> list[tuple[str, str]]:
    """Rules with their conditions on relation ``rows``; parent tables are named with prefix ``parents``."""
    key, rows = S.key_column(table), rows or table
    rules = [(f"primary_key:{key}", f"{key} IS NULL OR {key} IN "
              f"(SELECT {key} FROM {rows} GROUP BY {key} HAVING count(*) > 1)")]
    for column in S.NOT_NULL.get(table, []):
        rules.append((f"not_null:{column}", f"{column} IS NULL"))
    for column, limit in S.MAX_LENGTHS.get(table, {}).items():
        rules.append((f"length:{column}", f"length({column}) > {limit}"))
    for child, column, parent, parent_key in S.FOREIGN_KEYS:
        if child == table:
            rules.append((f"foreign_key:{column}", f"{column} IS NOT NULL AND {column} NOT IN "
                          f"(SELECT {parent_key} FROM {parents}{parent} WHERE {parent_key} IS NOT NULL)"))
    return rules


def _all_conditions(table: str) -> list[tuple[str, str]]:
    email = (UNIQUE_EMAIL, "lower(email) IN (SELECT lower(email) FROM customers WHERE email IS NOT NULL "
                           "GROUP BY lower(email) HAVING count(*) > 1)")
    return _rule_conditions(table) + ([email] if table == "customers" else [])


def _violation_sql(table: str, rows: str, conditions: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{table}' AS table_name, {S.key_column(table)} AS row_id, '{rule}' AS rule "
                              f"FROM {rows} WHERE {cond}" for rule, cond in conditions)


def _any(conditions: list[tuple[str, str]]) -> str:
    return "(" + " OR ".join(f"coalesce({cond}, false)" for _, cond in conditions) + ")"


VALIDATE_CONSTRAINTS_SQL = ("SELECT DISTINCT table_name, CAST(row_id AS BIGINT) AS row_id, rule FROM ("
                            + " UNION ALL ".join(_violation_sql(t, t, _all_conditions(t)) for t in S.DATABASE_TABLES) + ")")

LOAD_RETAIL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {_any(_all_conditions(t))}) AS violation_rows "
    f"FROM {t}" for t in S.DATABASE_TABLES)


def _enforce_sql() -> str:
    steps, refusals = ["lines AS (SELECT DISTINCT * FROM order_items)"], []
    for table in S.DATABASE_TABLES:
        rows = "lines" if table == "order_items" else table
        rules = _rule_conditions(table, rows, "loaded_")
        if table == "customers":
            steps.append(f"sound AS (SELECT * FROM customers WHERE NOT {_any(rules)})")
            twice = "customer_id IN (SELECT customer_id FROM sound s WHERE customer_id > (SELECT min(customer_id) FROM sound t WHERE lower(t.email) = lower(s.email)))"
            rules.append((UNIQUE_EMAIL, twice))
        steps.append(f"loaded_{table} AS (SELECT * FROM {rows} WHERE NOT {_any(rules)})")
        refusals.append(_violation_sql(table, rows, rules))
    return (f"WITH {', '.join(steps)} SELECT DISTINCT table_name, CAST(row_id AS BIGINT) AS row_id, rule "
            f"FROM ({' UNION ALL '.join(refusals)})")


ENFORCE_CONSTRAINTS_SQL = _enforce_sql()
