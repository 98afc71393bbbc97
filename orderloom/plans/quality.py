"""Data-quality rules, the quality log and its reports.

Each rule counts the records it inspects and the records that fail. Rules that read the
same table are fused into one aggregate, so all row-level rules of a table cost a single
scan; the rules that need another table (orphans, unknown references, orders without
lines) add one key-only join each. A NULL test is never an issue.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions import SEVERITY_ORDER, ci, ci_in, div_half_up, is_delivered, label_rank, ts_ntz
from orderloom.functions.sqltext import cents as _cents, half_up as _half_up
from orderloom.operators import distinct_lines, lines_by_order, with_row
from orderloom.sources import Tables


@dataclass(frozen=True)
class Rule:
    name: str
    check_name: str
    category: str
    severity: str
    phrase: str
    table: str


# The nineteen rules in run order: name, check name, category, severity, detail phrase and
# the table whose records they count.
RULES = [
    Rule("dq_missing_email", "Missing Customer Emails", "Missing Data", "Medium",
         "customers have missing email addresses", "customers"),
    Rule("dq_missing_phone", "Missing Customer Phones", "Missing Data", "Low",
         "customers have missing phone numbers", "customers"),
    Rule("dq_missing_category", "Missing Product Categories", "Missing Data", "High",
         "products have missing categories", "products"),
    Rule("dq_invalid_ship_date", "Missing/Invalid Ship Dates", "Missing Data", "Critical",
         "delivered orders have invalid ship dates", "retail_orders"),
    Rule("dq_negative_price", "Negative Prices", "Data Consistency", "Critical",
         "products have negative prices or costs", "products"),
    Rule("dq_unprofitable_product", "Unprofitable Products", "Data Consistency", "High",
         "products have cost greater than selling price", "products"),
    Rule("dq_date_sequence", "Invalid Date Sequence", "Data Consistency", "Critical",
         "orders have ship date before order date", "retail_orders"),
    Rule("dq_negative_stock", "Negative Stock", "Data Consistency", "High",
         "products have negative stock quantities", "products"),
    Rule("dq_email_format", "Invalid Email Format", "Data Consistency", "Medium",
         "customers have invalid email formats", "customers"),
    Rule("dq_excessive_discount", "Excessive Discounts", "Business Rules", "High",
         "orders have discounts exceeding 30% threshold", "retail_orders"),
    Rule("dq_zero_value_order", "Zero Value Orders", "Business Rules", "Critical",
         "active orders have zero or negative amounts", "retail_orders"),
    Rule("dq_order_without_items", "Orders Missing Items", "Business Rules", "Critical",
         "orders have no associated items", "retail_orders"),
    Rule("dq_high_quantity", "Unusually High Quantities", "Business Rules", "Medium",
         "order items have quantities exceeding 100 units", "order_items"),
    Rule("dq_orphan_item", "Orphaned Order Items", "Referential Integrity", "Critical",
         "order items reference non-existent orders", "order_items"),
    Rule("dq_invalid_product_ref", "Invalid Product References", "Referential Integrity", "Critical",
         "order items reference non-existent products", "order_items"),
    Rule("dq_invalid_customer_ref", "Invalid Customer References", "Referential Integrity", "Critical",
         "orders reference non-existent customers", "retail_orders"),
    Rule("dq_order_outlier", "Anomalous Order Values", "Data Anomalies", "Medium",
         "orders have values 10x above average (potential outliers)", "retail_orders"),
    Rule("dq_duplicate_email", "Duplicate Customer Emails", "Data Anomalies", "High",
         "email addresses are used by multiple customers", "customers"),
    Rule("dq_zero_stock_active", "Zero Stock Active Products", "Data Anomalies", "Medium",
         "products with zero stock have recent orders", "products"),
]

RULES_BY_NAME = {r.name: r for r in RULES}
CATEGORIES = ["Missing Data", "Data Consistency", "Business Rules", "Referential Integrity",
              "Data Anomalies"]
RESULT_COLUMNS = ["check_name", "check_category", "records_checked", "issues_found", "severity",
                  "issue_details"]


def rules_of(category: str) -> list[str]:
    """Names of the rules of one category, in run order."""
    return [r.name for r in RULES if r.category == category]


def _is(cond: Column) -> Column:
    """A test that is NULL is not an issue."""
    return F.coalesce(cond, F.lit(False))


def _not_status(*words: str) -> Column:
    # A NULL status fails every status test.
    return ~ci_in("order_status", words)


def _key_presence(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Left join ``df`` to the distinct non-NULL keys of ``parent``, adding boolean ``flag``."""
    keys = (parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(key))
            .distinct().withColumn(flag, F.lit(True)))
    return (df.join(keys, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _reference_counts(df: DataFrame, key: str, parent: DataFrame, rule: str) -> DataFrame:
    """One row: how many rows there are, and how many whose ``key`` is NULL or not in ``parent``.

    Rows are counted per key before the join, so a key that many rows share is one row there.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = _key_presence(per_key, key, parent, key, "_known")
    return known.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias(f"{rule}_checked"),
                     F.coalesce(F.sum(F.when(~F.col("_known"), F.col("_rows"))), F.lit(0)).cast("bigint").alias(f"{rule}_issues"))


def _customer_counts(t: Tables, wanted: set[str]) -> DataFrame | None:
    exprs = []
    email = F.col("email")
    if "dq_missing_email" in wanted:
        exprs += [F.count(F.lit(1)).alias("dq_missing_email_checked"),
                  F.count_if(_is(email.isNull() | (email == ""))).alias("dq_missing_email_issues")]
    if "dq_missing_phone" in wanted:
        phone = F.col("phone")
        exprs += [F.count(F.lit(1)).alias("dq_missing_phone_checked"),
                  F.count_if(_is(phone.isNull() | (phone == ""))).alias("dq_missing_phone_issues")]
    if "dq_email_format" in wanted:
        exprs += [F.count(email).alias("dq_email_format_checked"),
                  F.count_if(_is((email != "") & ~email.like("%@%.%"))).alias("dq_email_format_issues")]
    return t.customers.agg(*exprs) if exprs else None


def _duplicate_email_counts(t: Tables) -> DataFrame:
    # Two-level aggregation: addresses first (partial aggregates absorb a hot address),
    # then one row over the addresses.
    per_address = (t.customers.where(F.col("email").isNotNull())
                   .groupBy(ci("email").alias("_address"))
                   .agg(F.count(F.lit(1)).alias("_holders")))
    return per_address.agg(
        F.count(F.lit(1)).alias("dq_duplicate_email_checked"),
        F.count_if((F.col("_holders") >= 2) & (F.col("_address") != "")).alias("dq_duplicate_email_issues"))


def _product_counts(t: Tables, wanted: set[str]) -> DataFrame | None:
    price, cost, stock = F.col("unit_price"), F.col("cost"), F.col("stock_quantity")
    rules = {
        "dq_missing_category": _is(F.col("category").isNull() | (F.col("category") == "")),
        "dq_negative_price": _is(price < 0) | _is(cost < 0),
        "dq_unprofitable_product": _is(cost > price),
        "dq_negative_stock": _is(stock < 0),
    }
    exprs = []
    for name, cond in rules.items():
        if name in wanted:
            exprs += [F.count(F.lit(1)).alias(f"{name}_checked"), F.count_if(cond).alias(f"{name}_issues")]
    return t.products.agg(*exprs) if exprs else None


def zero_stock_recent_products(t: Tables, as_of: dt.date, days: int = 7) -> DataFrame:
    """Ids of products with zero stock that have a line in an order dated after as_of - days."""
    recent = (t.retail_orders.where(F.col("order_date") > F.date_sub(F.lit(as_of), days))
              .select("order_id"))
    sold = (t.order_items.select("order_id", "product_id")
            .join(recent, "order_id", "left_semi").select("product_id").distinct())
    return (t.products.where(F.col("stock_quantity") == 0).select("product_id")
            .join(sold, "product_id", "left_semi").distinct())


def _zero_stock_counts(t: Tables, as_of: dt.date) -> DataFrame:
    issues = zero_stock_recent_products(t, as_of).agg(F.count(F.lit(1)).alias("dq_zero_stock_active_issues"))
    checked = t.products.agg(F.count(F.lit(1)).alias("dq_zero_stock_active_checked"))
    return with_row(checked, issues)


def order_mean_amount(orders: DataFrame) -> DataFrame:
    """One row: the mean order amount over all statuses, rounded half up to cents."""
    return orders.agg(div_half_up(F.sum("total_amount"), F.count("total_amount"), 2, 2, 0,
                                  T.DecimalType(14, 2)).alias("_mean_amount"))


def _order_counts(t: Tables, as_of: dt.date, wanted: set[str]) -> DataFrame | None:
    orders = t.retail_orders
    exprs = []
    if "dq_order_without_items" in wanted:
        orders = _key_presence(orders, "order_id", t.order_items, "order_id", "_has_items")
    if "dq_order_outlier" in wanted:
        orders = with_row(orders, order_mean_amount(t.retail_orders))
    total = F.count(F.lit(1))
    conds = {
        "dq_date_sequence": _is(F.col("ship_date") < F.col("order_date")),
        "dq_excessive_discount": _is(F.col("discount_percent") > 30),
        "dq_zero_value_order": _is((F.col("total_amount") <= 0) & _not_status("Cancelled", "Refunded")),
        "dq_order_without_items": _is(~F.col("_has_items") & _not_status("Cancelled", "Incomplete")),
        "dq_order_outlier": _is((F.col("total_amount") > F.col("_mean_amount") * 10)
                                & _not_status("Cancelled", "Refunded")),
    }
    if "dq_invalid_ship_date" in wanted:
        delivered = _is(is_delivered("order_status"))
        bad_ship = F.col("ship_date").isNull() | _is(F.col("ship_date") > F.lit(as_of))
        exprs += [F.count_if(delivered).alias("dq_invalid_ship_date_checked"),
                  F.count_if(delivered & bad_ship).alias("dq_invalid_ship_date_issues")]
    for name, cond in conds.items():
        if name in wanted:
            exprs += [total.alias(f"{name}_checked"), F.count_if(cond).alias(f"{name}_issues")]
    counts = orders.agg(*exprs) if exprs else None
    if "dq_invalid_customer_ref" in wanted:
        known = _reference_counts(t.retail_orders, "customer_id", t.customers, "dq_invalid_customer_ref")
        counts = known if counts is None else with_row(counts, known)
    return counts


def _item_counts(t: Tables, wanted: set[str]) -> DataFrame | None:
    if not wanted & {"dq_high_quantity", "dq_orphan_item", "dq_invalid_product_ref"}:
        return None
    # Lines with an order id are checked against the orders; lines without one are
    # deduplicated apart and are orphans by definition.
    keyed = lines_by_order(t.order_items, "quantity")
    unkeyed = distinct_lines(t.order_items.where(F.col("order_id").isNull())).select(*keyed.columns)
    if "dq_orphan_item" in wanted:
        keyed = _key_presence(keyed, "order_id", t.retail_orders, "order_id", "_known_order")
        unkeyed = unkeyed.withColumn("_known_order", F.lit(False))
    lines = keyed.unionByName(unkeyed)
    conds = {
        "dq_high_quantity": _is(F.col("quantity") > 100),
        "dq_orphan_item": ~F.col("_known_order"),
    }
    exprs = []
    for name, cond in conds.items():
        if name in wanted:
            exprs += [F.count(F.lit(1)).alias(f"{name}_checked"), F.count_if(cond).alias(f"{name}_issues")]
    counts = lines.agg(*exprs) if exprs else None
    if "dq_invalid_product_ref" in wanted:
        known = _reference_counts(distinct_lines(t.order_items), "product_id", t.products, "dq_invalid_product_ref")
        counts = known if counts is None else with_row(counts, known)
    return counts


def evaluate_rules(t: Tables, as_of: dt.date, names: list[str] | None = None) -> DataFrame:
    """Result rows of the named rules (all nineteen by default), with ``rule_no`` for order.

    Columns: rule_no, check_name, check_category, records_checked, issues_found, severity,
    issue_details.
    """
    names = names or [r.name for r in RULES]
    wanted = set(names)
    unknown = wanted - RULES_BY_NAME.keys()
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    parts = [_customer_counts(t, wanted), _product_counts(t, wanted), _order_counts(t, as_of, wanted),
             _item_counts(t, wanted)]
    if "dq_duplicate_email" in wanted:
        parts.append(_duplicate_email_counts(t))
    if "dq_zero_stock_active" in wanted:
        parts.append(_zero_stock_counts(t, as_of))
    results = []
    for part in parts:
        if part is None:
            continue
        present = [r for r in RULES if f"{r.name}_issues" in part.columns]
        rows = [F.struct(
            F.lit(RULES.index(r) + 1).alias("rule_no"),
            F.lit(r.check_name).alias("check_name"),
            F.lit(r.category).alias("check_category"),
            F.col(f"{r.name}_checked").cast("bigint").alias("records_checked"),
            F.col(f"{r.name}_issues").cast("bigint").alias("issues_found"),
            F.lit(r.severity).alias("severity"),
            F.concat(F.col(f"{r.name}_issues").cast("string"), F.lit(" " + r.phrase)).alias("issue_details"),
        ) for r in present]
        results.append(part.select(F.inline(F.array(*rows))))
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out


def run_rule(t: Tables, name: str, as_of: dt.date) -> DataFrame:
    """The single result row of one rule, returned even when nothing fails."""
    return evaluate_rules(t, as_of, [name]).select(*RESULT_COLUMNS)


def quality_check_group(t: Tables, category: str, as_of: dt.date) -> DataFrame:
    """One result row per rule of ``category``, passing rules included."""
    if category not in CATEGORIES:
        raise ValueError(f"unknown category {category!r}")
    return evaluate_rules(t, as_of, rules_of(category)).orderBy("rule_no").select(*RESULT_COLUMNS)


def error_rate(issues="issues_found", checked="records_checked") -> Column:
    """Issues per record checked, in percent, half up to 2 places; NULL when nothing was checked."""
    return div_half_up(F.col(issues) * 100, checked, 2, 0, 0, T.DecimalType(10, 2))


def quality_scorecard(t: Tables, as_of: dt.date) -> DataFrame:
    """All nineteen rule results with their error rate, without touching the log."""
    return (evaluate_rules(t, as_of).orderBy("rule_no")
            .select(*RESULT_COLUMNS, error_rate().alias("error_rate_pct")))


# The log --------------------------------------------------------------------------------

LOG_COLUMNS = ["log_id", "check_name", "check_category", "records_checked", "issues_found",
               "severity", "issue_details", "checked_at"]


def new_log_rows(log: DataFrame, results: DataFrame, now: dt.datetime) -> DataFrame:
    """Log rows for the failing rules of ``results``, with ids after the log's largest id.

    ``results`` holds at most one row per rule (nineteen), so numbering them in one
    window is bounded.
    """
    top = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).cast("bigint").alias("_max_id"))
    failing = results.where(F.col("issues_found") > 0)
    numbered = with_row(failing, top).withColumn(
        "log_id", F.col("_max_id") + F.row_number().over(Window.orderBy("rule_no")))
    return numbered.select(
        "log_id", "check_name", "check_category", "records_checked", "issues_found", "severity",
        "issue_details", ts_ntz(now).alias("checked_at"))


def append_quality_log(log: DataFrame, results: DataFrame, now: dt.datetime) -> DataFrame:
    """The whole log after appending one row per failing rule."""
    return log.select(*LOG_COLUMNS).unionByName(new_log_rows(log, results, now))


def prune_quality_log(log: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Log rows checked at or after ``now`` minus ``days`` days; NULL times stay."""
    cutoff = ts_ntz(now - dt.timedelta(days=days))
    return log.where(F.col("checked_at").isNull() | (F.col("checked_at") >= cutoff))


def _on_day(log: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime.combine(day, dt.time())
    return log.where((F.col("checked_at") >= ts_ntz(start))
                     & (F.col("checked_at") < ts_ntz(start + dt.timedelta(days=1))))


def quality_severity_summary(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Log rows of one day per severity, with the affected categories."""
    return (_on_day(log, as_of)
            .groupBy(ci("severity").alias("_key"))
            .agg(F.min("severity").alias("severity"),
                 F.count(F.lit(1)).alias("issue_count"),
                 F.array_join(F.array_sort(F.collect_set("check_category")), ",").alias("affected_areas"))
            .select("severity", "issue_count", "affected_areas")
            .orderBy(label_rank("severity", SEVERITY_ORDER), F.col("severity").asc_nulls_first()))


def latest_quality_report(log: DataFrame, as_of: dt.date) -> DataFrame:
    """One day's log rows with their error rate, most severe and largest first."""
    return (_on_day(log, as_of)
            .select("check_name", "check_category", "records_checked", "issues_found", "severity",
                    error_rate().alias("error_rate_pct"), "issue_details", "checked_at")
            .orderBy(label_rank("severity", SEVERITY_ORDER), F.col("issues_found").desc(),
                     "check_name", "checked_at"))


def quality_trends(log: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily totals per check category since midnight ``days`` days before ``as_of``."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return (log.where(F.col("checked_at") >= ts_ntz(start))
            .groupBy(F.to_date("checked_at").alias("check_date"), ci("check_category").alias("_key"))
            .agg(F.min("check_category").alias("check_category"),
                 F.count(F.lit(1)).alias("total_checks"),
                 F.sum("issues_found").alias("total_issues"))
            .select("check_date", "check_category", "total_checks",
                    F.col("total_issues").cast("bigint").alias("total_issues"),
                    div_half_up("total_issues", "total_checks", 4, 0, 0, T.DecimalType(14, 4))
                    .alias("avg_issues_per_check"))
            .orderBy(F.col("check_date").desc(), "check_category"))


def quality_rule_history(log: DataFrame) -> DataFrame:
    """Each logged rule result with the issue count of the same rule's previous logged run.

    The window is partitioned by rule, so a task holds the logged runs of one rule; the log
    keeps one row per failing rule per run, bounded by its retention.
    """
    by_rule = Window.partitionBy("check_name").orderBy("checked_at", "log_id")
    previous = F.lag("issues_found").over(by_rule)
    return (log.where(F.col("check_name").isNotNull())
            .select("check_name", "check_category", "checked_at", "issues_found",
                    previous.alias("previous_issues"),
                    (F.col("issues_found") - previous).alias("change"))
            .orderBy("check_name", "checked_at"))


def issues_on(log: DataFrame, day: dt.date) -> DataFrame:
    """One row: log rows checked on ``day``."""
    return _on_day(log, day).agg(F.count(F.lit(1)).alias("total_issues_found"))


# Check SQL (DuckDB), report date 2024-07-01 and run time 2024-07-01 12:00:00 ----------

_NOT_CANCELLED_REFUNDED = "lower(order_status) NOT IN ('cancelled', 'refunded')"

# rule name -> (records checked, issues found, FROM clause)
_RULE_SQL_PARTS = {
    "dq_missing_email": ("count(*)", "count(*) FILTER (WHERE email IS NULL OR email = '')", "customers"),
    "dq_missing_phone": ("count(*)", "count(*) FILTER (WHERE phone IS NULL OR phone = '')", "customers"),
    "dq_missing_category": ("count(*)", "count(*) FILTER (WHERE category IS NULL OR category = '')",
                            "products"),
    "dq_invalid_ship_date": (
        "count(*) FILTER (WHERE lower(order_status) = 'delivered')",
        "count(*) FILTER (WHERE lower(order_status) = 'delivered' AND "
        "(ship_date IS NULL OR ship_date > DATE '2024-07-01'))", "retail_orders"),
    "dq_negative_price": ("count(*)", "count(*) FILTER (WHERE unit_price < 0 OR cost < 0)", "products"),
    "dq_unprofitable_product": ("count(*)", "count(*) FILTER (WHERE cost > unit_price)", "products"),
    "dq_date_sequence": ("count(*)", "count(*) FILTER (WHERE ship_date < order_date)", "retail_orders"),
    "dq_negative_stock": ("count(*)", "count(*) FILTER (WHERE stock_quantity < 0)", "products"),
    "dq_email_format": ("count(email)",
                        "count(*) FILTER (WHERE email <> '' AND email NOT LIKE '%@%.%')", "customers"),
    "dq_excessive_discount": ("count(*)", "count(*) FILTER (WHERE discount_percent > 30)", "retail_orders"),
    "dq_zero_value_order": ("count(*)", f"count(*) FILTER (WHERE total_amount <= 0 AND {_NOT_CANCELLED_REFUNDED})",
                            "retail_orders"),
    "dq_order_without_items": (
        "count(*)",
        "count(*) FILTER (WHERE lower(order_status) NOT IN ('cancelled', 'incomplete') AND order_id NOT IN "
        "(SELECT order_id FROM order_items WHERE order_id IS NOT NULL))", "retail_orders"),
    "dq_high_quantity": ("count(*)", "count(*) FILTER (WHERE quantity > 100)",
                         "(SELECT DISTINCT * FROM order_items)"),
    "dq_orphan_item": ("count(*)", "count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN "
                       "(SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL))",
                       "(SELECT DISTINCT * FROM order_items)"),
    "dq_invalid_product_ref": ("count(*)", "count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN "
                               "(SELECT product_id FROM products WHERE product_id IS NOT NULL))",
                               "(SELECT DISTINCT * FROM order_items)"),
    "dq_invalid_customer_ref": ("count(*)", "count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN "
                                "(SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))",
                                "retail_orders"),
    "dq_order_outlier": (
        "count(*)",
        f"count(*) FILTER (WHERE total_amount > 10 * (SELECT "
        f"{_half_up('sum(' + _cents('total_amount') + ')', 'count(total_amount)', 2, 'DECIMAL(14,2)')}"
        f" FROM retail_orders) AND {_NOT_CANCELLED_REFUNDED})", "retail_orders"),
    "dq_duplicate_email": ("count(*)", "count(*) FILTER (WHERE n >= 2 AND k <> '')",
                           "(SELECT lower(email) AS k, count(*) AS n FROM customers "
                           "WHERE email IS NOT NULL GROUP BY lower(email))"),
    "dq_zero_stock_active": (
        "count(*)",
        "count(*) FILTER (WHERE stock_quantity = 0 AND product_id IN (SELECT i.product_id FROM order_items i "
        "JOIN retail_orders o ON i.order_id = o.order_id WHERE o.order_date > DATE '2024-07-01' - INTERVAL 7 DAY))",
        "products"),
}


def _rule_sql(rule: Rule) -> str:
    checked, issues, source = _RULE_SQL_PARTS[rule.name]
    return (f"SELECT {RULES.index(rule) + 1} AS rule_no, '{rule.check_name}' AS check_name, "
            f"'{rule.category}' AS check_category, CAST(checked AS BIGINT) AS records_checked, "
            f"CAST(issues AS BIGINT) AS issues_found, '{rule.severity}' AS severity, "
            f"CAST(issues AS VARCHAR) || ' {rule.phrase}' AS issue_details "
            f"FROM (SELECT {checked} AS checked, {issues} AS issues FROM {source})")


_RULE_SQL = {r.name: _rule_sql(r) for r in RULES}
_RESULT_LIST = ", ".join(RESULT_COLUMNS)

# One check query per rule: the single result row.
RULE_SQL = {name: f"SELECT {_RESULT_LIST} FROM ({sql})" for name, sql in _RULE_SQL.items()}

QUALITY_CHECK_GROUP_SQL = (f"SELECT {_RESULT_LIST} FROM ("
                           + " UNION ALL ".join(_RULE_SQL[n] for n in rules_of("Missing Data"))
                           + ") ORDER BY rule_no")

QUALITY_SCORECARD_SQL = (
    f"SELECT {_RESULT_LIST}, "
    f"{_half_up('issues_found * 10000', 'records_checked', 2, 'DECIMAL(10,2)')} AS error_rate_pct FROM ("
    + " UNION ALL ".join(_RULE_SQL.values()) + ") ORDER BY rule_no")

_TODAY = ("data_quality_log WHERE checked_at >= TIMESTAMP '2024-07-01 00:00:00' "
          "AND checked_at < TIMESTAMP '2024-07-02 00:00:00'")
_SEVERITY_RANK = ("CASE lower(severity) WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 "
                  "WHEN 'low' THEN 4 ELSE 0 END")

QUALITY_SEVERITY_SUMMARY_SQL = f"""
SELECT min(severity) AS severity, count(*) AS issue_count,
       array_to_string(list_sort(list_distinct(list(check_category))), ',') AS affected_areas
FROM {_TODAY} GROUP BY lower(severity) ORDER BY min({_SEVERITY_RANK})"""

LATEST_QUALITY_REPORT_SQL = f"""
SELECT check_name, check_category, records_checked, issues_found, severity,
       {_half_up('issues_found * 10000', 'records_checked', 2, 'DECIMAL(10,2)')} AS error_rate_pct,
       issue_details, checked_at
FROM {_TODAY} ORDER BY {_SEVERITY_RANK}, issues_found DESC"""

QUALITY_TRENDS_SQL = f"""
SELECT CAST(checked_at AS DATE) AS check_date, min(check_category) AS check_category,
       count(*) AS total_checks, CAST(sum(issues_found) AS BIGINT) AS total_issues,
       {_half_up('sum(issues_found) * 10000', 'count(*)', 4, 'DECIMAL(14,4)')} AS avg_issues_per_check
FROM data_quality_log WHERE checked_at >= TIMESTAMP '2024-06-01 00:00:00'
GROUP BY 1, lower(check_category) ORDER BY 1 DESC, 2"""

PRUNE_QUALITY_LOG_SQL = """
SELECT * FROM data_quality_log
WHERE checked_at IS NULL OR checked_at >= TIMESTAMP '2024-06-01 12:00:00'"""

APPEND_QUALITY_LOG_SQL = (
    "SELECT * FROM data_quality_log UNION ALL "
    "SELECT (SELECT coalesce(max(log_id), 0) FROM data_quality_log) "
    "+ row_number() OVER (ORDER BY rule_no) AS log_id, check_name, check_category, records_checked, "
    "issues_found, severity, issue_details, TIMESTAMP '2024-07-01 12:00:00' AS checked_at FROM ("
    + " UNION ALL ".join(_RULE_SQL.values()) + ") WHERE issues_found > 0")

RUN_QUALITY_CHECKS_SQL = (
    "SELECT 'Data Quality Check Complete' AS status, CAST((SELECT count(*) FROM " + _TODAY + ") + "
    "(SELECT count(*) FROM (" + " UNION ALL ".join(_RULE_SQL.values()) + ") WHERE issues_found > 0) AS BIGINT) "
    "AS total_issues_found, TIMESTAMP '2024-07-01 12:00:00' AS completed_at")

QUALITY_RULE_HISTORY_SQL = """
SELECT check_name, check_category, checked_at, issues_found,
       lag(issues_found) OVER (PARTITION BY check_name ORDER BY checked_at, log_id) AS previous_issues,
       issues_found - lag(issues_found) OVER (PARTITION BY check_name ORDER BY checked_at, log_id) AS change
FROM data_quality_log WHERE check_name IS NOT NULL ORDER BY check_name, checked_at"""
