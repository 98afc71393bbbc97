"""Stock cover: how long each product's stock lasts at its forecast demand, and what to order now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stock_cover(products: DataFrame, forecast: DataFrame, as_of: dt.date, days: int = 30, lead_days: int = 14) -> DataFrame:
    """Per product, the days its stock lasts from ``as_of`` on, the day it runs out and the units to order.

    ``forecast`` holds the expected units of the next ``days`` days, and what was expected and sold in the
    last ones. An order arrives after ``lead_days`` and should last ``days`` more. Where sales beat the
    last forecast, the difference is ordered on top. Stock below zero is owed to customers and ordered too.
    Products without a stock count get no dates or units; products without expected sales never run out.
    """
    daily = F.col("forecast_units") / days
    held = F.when(F.col("stock_quantity") < 0, 0).otherwise(F.col("stock_quantity"))
    lasts = F.when(daily > 0, F.floor(held / daily))
    # A date so far off that it can't be told is none.
    runs_out = F.when(F.col("days_of_cover") <= 36_500, F.date_add(F.lit(as_of), F.col("days_of_cover").cast("int")))
    spare = F.greatest(F.col("actual_units") - F.col("backtest_units"), F.lit(0.0))
    needed = F.when(daily > 0, daily * (days + lead_days) + spare).otherwise(0.0) - F.col("stock_quantity")
    action = (F.when(F.col("stock_quantity").isNull(), "Count stock")
              .when(F.col("stock_quantity") < 0, "Order now")
              .when(daily <= 0, "No demand")
              .when(F.col("days_of_cover") <= lead_days, "Order now")
              .when(F.col("days_of_cover") <= lead_days + days, "Order soon")
              .otherwise("Enough"))
    units = F.when(F.col("action").isin("Order now", "Order soon"), F.greatest(F.ceil(needed), F.lit(0))) \
        .when(F.col("action") != "Count stock", 0).cast("long")
    return (products.join(forecast, "product_id")
            .withColumn("days_of_cover", lasts).withColumn("action", action).withColumn("order_units", units)
            .select("product_id", "product_name", "category", "supplier", "stock_quantity", "forecast_units",
                    "days_of_cover", runs_out.alias("runs_out_on"), "action", "order_units",
                    (F.col("order_units") * F.col("cost")).alias("order_cost")))
