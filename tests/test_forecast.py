"""The sales forecast against days that it has not seen."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import forecast
from strata.plans.context import Run


def test_held_out_days_are_met_better_than_by_the_week_before(spark, data_root):
    run = Run.start(spark, os.path.join(data_root, "sf0.01"), "backtest")
    daily = run.lake.overwrite(forecast.daily_units(run), "gold.product_daily_units")
    last = daily.agg(F.max("day")).first()[0] - dt.timedelta(days=7)
    units = {(r.product_id, r.day): r.units for r in daily.collect()}
    guesses = forecast.expected_units(daily, run.table("gold.dim_product"), last, 7).collect()
    assert len(guesses) > 300
    ours = sum((r.expected_units - units.get((r.product_id, r.day), 0)) ** 2 for r in guesses)
    naive = sum((units.get((r.product_id, r.day - dt.timedelta(days=7)), 0) - units.get((r.product_id, r.day), 0)) ** 2 for r in guesses)
    assert ours < 0.8 * naive


def test_steady_sales_go_on_and_sparse_products_lean_on_their_category(spark):
    last = dt.date(2026, 3, 29)
    rows = [(1, last - dt.timedelta(days=n), 10) for n in range(70)] + [(2, last, 1), (3, last, 1), (None, last, 5), (1, last + dt.timedelta(days=1), 999)]
    daily = spark.createDataFrame(rows, "product_id long, day date, units long")
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "product_id int, category string")
    got = {}
    for r in forecast.expected_units(daily, products, last).collect():
        got.setdefault(r.product_id, []).append(r.expected_units)
    mean = {product: sum(units) / len(units) for product, units in got.items()}
    assert {len(units) for units in got.values()} == {14}
    assert mean[1] == pytest.approx(10, rel=0.05) and mean[2] > 8 and mean[3] == pytest.approx(1)
    assert forecast.expected_units(daily.limit(0), products, last).count() == 0
