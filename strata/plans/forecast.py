"""Expected daily sales of each product, to see which stock will not last.

A product's level is the mean of its daily units since its first sale, in which recent
days weigh more. Products with little history are drawn towards the level of their
category, and each weekday gets its usual share of a week's sales. All parts are plain
sums over one row per product and day, so no product's history meets in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import casts
from strata.operators import latest as L
from strata.operators import quality
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.plans.silver import tagged_rows

DAYS = 14
#: Days after which a day's sales weigh half, and days of history that the category's level is worth.
HALF_LIFE = 28
PRIOR = 14.0


def expected_units(daily: DataFrame, products: DataFrame, last_day: dt.date, days: int = DAYS) -> DataFrame:
    """``product_id``, ``day`` and ``expected_units`` for the ``days`` after ``last_day``.

    ``daily`` holds ``product_id``, ``day`` and ``units``, without days of no sale; later
    days are not looked at. Products that were never sold have no forecast; those without
    a category, or unknown to ``products``, share one.
    """
    fade = 0.5 ** (1 / HALF_LIFE)
    age = F.date_diff(F.lit(last_day), "day")
    past = (daily.where(F.col("product_id").isNotNull() & (age >= 0))
            .select("product_id", "day", age.alias("age"), (F.col("units") * F.pow(F.lit(fade), age)).alias("sold")))
    known = products.select(F.col("product_id").cast("bigint").alias("product_id"), "category")
    own = (past.groupBy("product_id").agg(F.sum("sold").alias("sold"), F.max("age").alias("oldest"))
           .withColumn("weight", (1 - F.pow(F.lit(fade), F.col("oldest") + 1)) / (1 - fade))
           .join(known, "product_id", "left").withColumn("category", F.coalesce("category", F.lit(""))))
    usual = own.groupBy("category").agg((F.sum("sold") / F.sum("weight")).alias("usual"))
    level = own.join(usual, "category").select(
        "product_id", ((F.col("sold") + PRIOR * F.col("usual")) / (F.col("weight") + PRIOR)).alias("level"))
    week = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("sold").alias("sold"))  # seven rows at most
    week = week.select("weekday", F.try_divide(7 * F.col("sold"), F.sum("sold").over(Window.partitionBy())).alias("share"))
    ahead = level.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add(F.lit(last_day), n))).alias("day"))
    return (ahead.withColumn("weekday", F.weekday("day")).join(F.broadcast(week), "weekday", "left")
            .select("product_id", "day", (F.col("level") * F.coalesce("share", F.lit(0.0))).alias("expected_units")))


def daily_units(run: Run) -> DataFrame:
    """Units of live order items per product and day; items dated after they landed are left out."""
    items = tagged_rows(run, "order_items", ("landed_at",)).where(F.col(quality.VALID))
    live = L.live_from_silver(items, "order_item_id", ["product_id", "quantity", "created_at", "landed_at"])
    return (live.where(F.col("created_at") <= F.col("landed_at")).groupBy("product_id", casts.utc_day("created_at").alias("day"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def product_demand_forecast(spark, feed_dir: str) -> DataFrame:
    """Expected units per product for the next fourteen days, and the stock left after each."""
    run = Run.start(spark, feed_dir, "forecast")
    raise_first(build_tables(run, ["gold.dim_product", "gold.inventory_alert_summary"]))
    daily = run.lake.overwrite(daily_units(run), "gold.product_daily_units")
    last_day = daily.agg(F.max("day")).first()[0] or run.clock.date()
    stock = (run.table("gold.inventory_alert_summary").groupBy(F.col("product_id").cast("bigint").alias("product_id"))
             .agg(F.sum("stock_quantity").alias("stock")))
    so_far = F.sum("expected_units").over(Window.partitionBy("product_id").orderBy("day"))
    return (expected_units(daily, run.table("gold.dim_product"), last_day).join(stock, "product_id", "left")
            .select("product_id", "day", "expected_units", "stock", (F.col("stock") - so_far).alias("stock_left")))
