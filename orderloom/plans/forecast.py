"""Product demand: how many units the next 30 days will take, and how well that worked last time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.lines import distinct_lines
from orderloom.sources.scratch import saved

# Past periods a forecast looks at, and later ones on which the rules compete.
LOOK_BACK, TRIALS = 12, 3


def _middle(units: Column, periods: int) -> Column:
    return F.sort_array(F.slice(units, 1, periods))[periods // 2].cast("double")


def _mean(units: Column, periods: int) -> Column:
    return F.aggregate(F.slice(units, 1, periods), F.lit(0.0), lambda total, x: total + x) / periods


def forecast_rules(units: Column) -> list[Column]:
    """Candidate forecasts from the units of past periods, the latest first."""
    return [units[0].cast("double"), *[_middle(units, n) for n in (3, 7, LOOK_BACK)],
            *[_mean(units, n) for n in (2, 3, 6, LOOK_BACK)], (units[0] + _middle(units, 7)) / 2]


def _volume(units: Column) -> Column:
    """Products that sell alike: the order of magnitude, in powers of two, of what they sold lately."""
    total = F.aggregate(F.slice(units, 1, LOOK_BACK), F.lit(0).cast("bigint"), lambda a, x: a + x)
    return F.floor(F.log2(F.greatest(total, F.lit(0)) + 1)).cast("int")


def _forecast(demand: DataFrame, first: int) -> DataFrame:
    """``product_id`` and ``forecast`` for the period before ``first``, from ``first`` and older periods only.

    For products of each volume, the rule is used whose forecasts of the last periods were closest overall.
    """
    def past(start: int) -> Column:
        return F.transform(F.slice("units", start + 1, LOOK_BACK), lambda x: F.greatest(x, F.lit(0).cast("bigint")))

    trials = None
    for trial in range(first, first + TRIALS):
        known = demand.select(past(trial + 1).alias("known"), F.col("units")[trial].alias("actual"))
        errors = F.transform(F.array(*forecast_rules(F.col("known"))), lambda forecast: F.abs(forecast - F.col("actual")))
        part = known.select(_volume(F.col("known")).alias("volume"), F.posexplode(errors).alias("rule", "error"))
        trials = part if trials is None else trials.unionByName(part)
    # One row per order of magnitude.
    best = trials.groupBy("volume", "rule").agg(F.sum("error").alias("error")).groupBy("volume").agg(
        F.min(F.struct("error", "rule"))["rule"].alias("rule"))
    rules = F.array(*forecast_rules(F.col("known")))
    return (demand.withColumn("known", past(first)).withColumn("volume", _volume(F.col("known"))).join(F.broadcast(best), "volume", "left")
            .select("product_id", F.greatest(F.get(rules, F.coalesce("rule", F.lit(2))), F.lit(0.0)).alias("forecast")))


def product_demand_forecast(products: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per product, the units ordered in the ``days`` before ``as_of``, a forecast of them from earlier orders
    only, and a forecast for the ``days`` from ``as_of`` on.

    Sales are totalled per product and period first; all else works on one row per product.
    """
    periods = LOOK_BACK + TRIALS + 1
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    dated = orders.where(age.between(1, days * (periods + 1))).select(
        "order_id", F.floor((age - 1) / days).cast("int").alias("period"))
    lines = distinct_lines(items).where("product_id IS NOT NULL AND quantity IS NOT NULL").select("order_id", "product_id", "quantity")
    sold = lines.join(dated, "order_id").groupBy("product_id", "period").agg(F.sum("quantity").alias("units"))
    sold = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("sold"))
    units = F.transform(F.sequence(F.lit(0), F.lit(periods)), lambda p: F.coalesce(F.try_element_at("sold", p), F.lit(0).cast("bigint")))
    demand = saved(products.select("product_id").join(sold, "product_id", "left").select("product_id", units.alias("units")), "demand")
    last, coming = (_forecast(demand, first).withColumnRenamed("forecast", name) for first, name in ((1, "backtest_units"), (0, "forecast_units")))
    return (demand.select("product_id", F.col("units")[0].alias("actual_units"))
            .join(last, "product_id").join(coming, "product_id"))
