import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata import retail
from strata.functions import logs
from strata.operators import shape
from strata.sources.feeds import with_lineage

CLOCK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def parse(spark, source, lines):
    df = spark.createDataFrame([(line, f"raw/{source}/f.log") for line in lines],
                               "value string, source_file_name string")
    out = shape.parse_log(with_lineage(df, source, CLOCK), retail.LOG_SPECS[source], CLOCK)
    return out.orderBy(F.monotonically_increasing_id()).collect()


# The log lines below are made up for the test, including deliberately
# broken ones (no time, an impossible date, keys inside other keys).


def test_header_and_fields(spark):
    rows = parse(spark, "app_events_logs", [
        "2026-05-10 03:59:50 WARN service=inventory event=LOW_STOCK product_id=1000007 stock_quantity=8 reorder_level=10",
        "no time here service=x",
        "2026-02-30 10:00:00 INFO service=y",
        "2026-05-10 04:00:00\tinfo  service=z status=OK payment_status=FAILED",
    ])
    assert rows[0].event_time == dt.datetime(2026, 5, 10, 3, 59, 50)
    assert rows[0].log_level == "WARN"
    assert rows[0].order_id is None and rows[0].carrier == "" and rows[0].stock_quantity == 8
    assert rows[1].event_time is None and rows[1].log_level == ""
    assert rows[2].event_time is None and rows[2].log_level == "INFO"
    assert rows[3].log_level == "info" and rows[3].status == "OK"


def test_key_inside_another_key_does_not_match(spark):
    rows = parse(spark, "payment_gateway_logs",
                 ["2026-05-10 04:00:00 INFO gateway=g event=PAYMENT_FAILED payment_status=FAILED"])
    assert rows[0].status == ""


def test_first_occurrence_wins_and_bad_numbers_are_null(spark):
    rows = parse(spark, "payment_gateway_logs", [
        "2026-05-10 04:00:00 INFO gateway=a gateway=b amount=1.2.3 order_id=12",
        "2026-05-10 04:00:00 INFO gateway=a amount=-5.00 order_id=guest",
        "2026-05-10 04:00:00 INFO gateway=a amount=10.005 payment_id=7",
    ])
    assert rows[0].gateway == "a" and rows[0].amount is None and rows[0].order_id == 12
    assert rows[1].amount is None and rows[1].order_id is None
    assert rows[2].amount == Decimal("10.01") and rows[2].payment_id == 7


def test_clickstream_guest_user(spark):
    rows = parse(spark, "clickstream_logs", [
        "2026-05-10 04:00:00 INFO user_id=guest session_id=S1 event=PAGE_VIEW product_id=5 page=/p device=web"])
    assert rows[0].user_id is None and rows[0].session_id == "S1" and rows[0].event_name == "PAGE_VIEW"


def test_each_field_is_read_with_one_pattern(spark):
    line = F.col("value")
    lines = spark.createDataFrame([("order_id=7 x",)], "value string")  # made up for the test
    for parse_field in (logs.id_field, logs.amount_field, logs.text_field):
        parsed = lines.select(parse_field(line, "order_id").cast("string").alias("field"))
        assert parsed.first()[0] in ("7", "7.00")
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract(") == 1 and "(?:^" not in plan
