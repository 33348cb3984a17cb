"""Failure scores against attempts they have not seen, and history without the future."""

import math
import os
import random

from pyspark.sql import functions as F

from strata.operators.history import DAY, totals_before
from strata.plans import payment_risk
from strata.plans.context import Run


def test_totals_hold_only_what_happened_earlier(spark):
    dice = random.Random(5)
    moment = lambda: dice.choice([None, *[day * DAY + second for day in range(4) for second in range(5)]])
    keys = [None, 1, 1, 1, 2, 3]
    rows = [(n, dice.choice(keys), moment()) for n in range(80)]
    events = [(dice.choice(keys), moment(), dice.randint(0, 3)) for _ in range(120)]
    got = totals_before(spark.createDataFrame(rows, "n int, k int, at long"), spark.createDataFrame(events, "k int, at long, v int"), "k", "at", ["v"])
    want = [(n, k, at, sum(v for key, when, v in events if None not in (k, at, when) and key == k and when < at)) for n, k, at in rows]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def test_later_attempts_are_scored_better_than_by_the_base_rate(spark, data_root):
    run = Run.start(spark, os.path.join(data_root, "sf0.1"), "payment-risk")
    attempts = run.lake.overwrite(payment_risk.payment_attempts(run), "gold.payment_attempts")
    assert attempts.count() == attempts.select("payment_id").distinct().count()
    cut = F.lit("2026-04-25").cast("timestamp")
    past = attempts.where((F.col("attempted_at") < cut) & (F.col("settled_at") < cut))
    later = payment_risk.score(past, attempts.where((F.col("attempted_at") >= cut) & F.col("failed").isNotNull())).collect()
    base = past.agg(F.avg("failed")).first()[0]

    def loss(chances):
        return -sum(math.log(p if r.failed else 1 - p) for p, r in zip(chances, later)) / len(later)

    ours = [r.failure_probability for r in later]
    assert len(later) > 2000 and loss(ours) < 0.97 * loss([base] * len(later))
    assert abs(sum(ours) / len(ours) - sum(r.failed for r in later) / len(later)) < 0.02


def test_attempts_that_all_ended_alike_or_none_at_all_still_give_scores(spark):
    columns = "failed int, method string, gateway string, hour string, size double, order_retry double, customer_failures double"
    new = spark.createDataFrame([(None, "CARD", None, None, None, 0.0, 0.1)], columns)
    assert payment_risk.score(new, new).first().failure_probability == 0.5
    fine = spark.createDataFrame([(0, "CARD", "a", "1", 1.0, 0.0, 0.1)] * 8, columns)
    assert payment_risk.score(fine, new).first().failure_probability == 0.1
    mixed = fine.union(spark.createDataFrame([(1, "UPI", "a", "1", 1.0, 0.0, 0.1)] * 8, columns))
    assert payment_risk.score(mixed, new).first().failure_probability < 0.5
