"""Column expressions: case-insensitive matching, exact rounding, money text and labels.

Everything here is a plain Spark expression, so it stays inside whole-stage code
generation. Ratios are computed on integers (cents) and rounded half away from zero
once, which avoids both floating point and the double rounding of a decimal division
followed by ``round``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Loyalty tiers and rule severities, from the highest rank to the lowest.
TIER_ORDER = ["Platinum", "Gold", "Silver", "Bronze"]
SEVERITY_ORDER = ["Critical", "High", "Medium", "Low"]

_INT = T.DecimalType(38, 0)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ci(col) -> Column:
    """Grouping key that ignores letter case only (spaces and accents still count)."""
    return F.lower(_c(col))


def ci_equals(col, word: str) -> Column:
    """``col`` equals ``word`` ignoring letter case; NULL when ``col`` is NULL."""
    return F.lower(_c(col)) == F.lit(word.lower())


def ci_in(col, words) -> Column:
    """``col`` is one of ``words`` ignoring letter case; NULL when ``col`` is NULL."""
    return F.lower(_c(col)).isin([w.lower() for w in words])


def is_delivered(col="order_status") -> Column:
    return ci_equals(col, "Delivered")


def _unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` as decimal(38,0); exact when ``col`` has that scale."""
    if scale:
        col = col * F.lit(10 ** scale)
    return col.cast(_INT)


def div_half_up(num, den, scale: int, num_scale: int = 0, den_scale: int = 0,
                out_type: T.DataType | None = None) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places.

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs (2 for money,
    0 for counts). NULL when either side is NULL or the divisor is zero.
    """
    n = _unscaled(_c(num), num_scale)
    d = _unscaled(_c(den), den_scale)
    shift = den_scale - num_scale + scale
    if shift > 0:
        n = (n * F.lit(10 ** shift).cast(_INT)).cast(_INT)
    elif shift < 0:
        d = (d * F.lit(10 ** (-shift)).cast(_INT)).cast(_INT)
    abs_d = F.abs(d)
    # floor((2|n| + |d|) / 2|d|) is |n|/|d| rounded half up; ``div`` is SQL integral division.
    rounded = F.call_function("div", (F.abs(n) * 2 + abs_d).cast(_INT), (abs_d * 2).cast(_INT))
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    value = F.when(d != 0, signed.cast(_INT) / F.lit(10 ** scale).cast(_INT))
    return value.cast(out_type or T.DecimalType(20, scale))


def money_text(col) -> Column:
    """``$`` and the amount rounded half up to cents with thousands separators: ``$1,234.50``."""
    amount = F.round(_c(col).cast(T.DecimalType(38, 4)), 2)
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def month_of(col="order_date") -> Column:
    """Calendar month as ``YYYY-MM``; NULL for a NULL date."""
    return F.date_format(_c(col), "yyyy-MM")


def discount_band(col="discount_percent") -> Column:
    """Discount bands; negative values fall in 1-5% and NULL in 16%+."""
    c = _c(col)
    return (F.when(c == 0, "No Discount")
            .when(c <= 5, "1-5%")
            .when(c <= 10, "6-10%")
            .when(c <= 15, "11-15%")
            .otherwise("16%+"))


def frequency_bucket(col="total_orders") -> Column:
    c = _c(col)
    return (F.when(c >= 5, "High Frequency (5+)")
            .when(c >= 3, "Medium Frequency (3-4)")
            .when(c >= 1, "Low Frequency (1-2)")
            .otherwise("No Orders"))


def churn_label(days, active: str | None = "Active") -> Column:
    """Churn label from days since the last order."""
    d = _c(days)
    return (F.when(d > 90, "High Risk")
            .when(d > 60, "Medium Risk")
            .when(d > 30, "Low Risk")
            .otherwise(F.lit(active)))


def movement_status(times_ordered, slow_limit: int = 7) -> Column:
    t = _c(times_ordered)
    return (F.when(t == 0, "No Sales")
            .when(t <= 3, "Very Slow")
            .when(t <= slow_limit, "Slow")
            .otherwise("Normal"))


def price_action(days, stale_days: int = 180, critical_days: int = 365) -> Column:
    d = _c(days)
    return (F.when(d > critical_days, "Critical - Review immediately")
            .when(d > stale_days, "High - Review this month")
            .otherwise("Medium - Monitor"))


def label_rank(col, order: list[str]) -> Column:
    """Sort rank of a label in ``order`` ignoring case, 1-based; 0 for other labels and NULL."""
    key = F.lower(_c(col))
    expr = F.lit(0)
    for position, label in reversed(list(enumerate(order, start=1))):
        expr = F.when(key == label.lower(), position).otherwise(expr)
    return expr


def ts_ntz(value) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast(T.TimestampNTZType())
