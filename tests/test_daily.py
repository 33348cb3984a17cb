import pytest

from strata.plans import daily
from strata.plans.context import Run


def test_one_active_run_per_lakehouse(spark, small_dir):
    run = Run.start(spark, small_dir, "lock-test")
    lock = daily._claim(run)
    with pytest.raises(daily.RunInProgress):
        daily._claim(run)
    daily._release(run, lock)
    daily._release(run, daily._claim(run))


def test_steps_are_retried_then_fail():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert daily._with_retries(flaky, retries=2, delay_s=0) == "done"
    calls.clear()

    def broken():
        calls.append(1)
        raise RuntimeError("still broken")

    with pytest.raises(RuntimeError):
        daily._with_retries(broken, retries=2, delay_s=0)
    assert len(calls) == 3


def test_daily_run_audits_every_job_and_releases_the_lock(spark, small_dir):
    run = Run.start(spark, small_dir, "daily-test")
    audit = daily.daily(run, retries=0, delay_s=0)
    rows = audit.collect()
    assert len(rows) == 21 and {r.status for r in rows} == {"SUCCESS"}
    assert run.lake.exists("governance.record_count_validation")
    assert run.lake.exists("governance.sla_monitoring")
    daily._release(run, daily._claim(run))
