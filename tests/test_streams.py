import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.plans.context import Run
from strata.sources import raw
from strata.streaming import bronze_load, jobs, topics

UTC = dt.timezone.utc


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_stream_keeps_ragged_lines_and_loads_each_file_once(spark, lake, tmp_path):
    folder = tmp_path / "raw" / "vendor_master"
    # Made-up vendor rows for the test; the second file has a ragged line.
    write(str(folder / "v1.csv"), " vendor_id,vendor_name,is_active\nV1,Acme,true\nV2,Bolt,false\n")
    schema = raw.header_schema(spark, str(folder))
    assert schema.fieldNames() == ["vendor_id", "vendor_name", "is_active", "_rescued_data"]
    bronze_load.append_stream(raw.csv_stream(spark, str(folder), schema), lake, "vendor_master")
    assert lake.table("bronze.vendor_master").count() == 2
    bronze_load.append_stream(raw.csv_stream(spark, str(folder), schema), lake, "vendor_master")
    assert lake.table("bronze.vendor_master").count() == 2
    write(str(folder / "v2.csv"), "vendor_id,vendor_name,is_active\nV3,Cask,true,EXTRA\nV4,Dune,true\n")
    bronze_load.append_stream(raw.csv_stream(spark, str(folder), schema), lake, "vendor_master")
    rows = {r.vendor_id: r for r in lake.table("bronze.vendor_master").collect()}
    assert sorted(rows) == ["V1", "V2", "V3", "V4"]
    assert rows["V3"]._rescued_data is not None and rows["V4"]._rescued_data is None
    assert rows["V1"].source_system == "vendor_master" and rows["V1"].source_file_name.endswith("v1.csv")


def test_csv_keeps_quoted_line_breaks_and_refuses_moved_columns(spark, lake, tmp_path):
    folder = tmp_path / "raw" / "vendor_master"
    # Made-up vendor rows for the test.
    write(str(folder / "v1.csv"), 'vendor_id,vendor_name\nV1,"Acme\n""and"" sons"\nV2,Bolt\n')
    schema = raw.header_schema(spark, str(folder))
    bronze_load.append_stream(raw.csv_stream(spark, str(folder), schema), lake, "vendor_master")
    rows = {r.vendor_id: r.vendor_name for r in lake.table("bronze.vendor_master").collect()}
    assert rows == {"V1": 'Acme\n"and" sons', "V2": "Bolt"}
    write(str(folder / "v2.csv"), "vendor_name, vendor_id\nCask,V3\n")
    with pytest.raises(Exception, match="another order"):
        bronze_load.append_stream(raw.csv_stream(spark, str(folder), schema), lake, "vendor_master")
    assert lake.table("bronze.vendor_master").count() == 2


def test_json_arrays_and_text_lines(spark, lake, tmp_path):
    jfolder = tmp_path / "raw" / "return_requests"
    write(str(jfolder / "r1.json"), json.dumps([{"return_id": "R1", "order_id": 1}, {"return_id": "R2", "order_id": 2}]))
    schema = raw.infer_json_schema(spark, str(jfolder))
    raw.store_schema(spark, schema, str(tmp_path / "schemas" / "return_requests"))
    assert raw.load_schema(spark, str(tmp_path / "schemas" / "return_requests")) == schema
    bronze_load.append_stream(raw.json_stream(spark, str(jfolder), schema), lake, "return_requests")
    assert sorted(r.return_id for r in lake.table("bronze.return_requests").collect()) == ["R1", "R2"]
    tfolder = tmp_path / "raw" / "clickstream_logs"
    write(str(tfolder / "a.log"), "2026-05-10 04:00:00 INFO user_id=1\n\njunk\n2026-05-10 04:00:00 INFO user_id=1\n")
    bronze_load.append_stream(raw.text_stream(spark, str(tfolder)), lake, "clickstream_logs")
    assert lake.table("bronze.clickstream_logs").count() == 4


def test_json_fields_that_appear_later_are_rescued(spark, lake, tmp_path):
    folder = tmp_path / "raw" / "return_requests"

    def load():
        bronze_load.append_stream(bronze_load.raw_stream(spark, lake, str(folder), "return_requests", "json"), lake, "return_requests")
        return {r.return_id: r for r in lake.table("bronze.return_requests").collect()}

    write(str(folder / "1.json"), json.dumps([{"return_id": "R1", "order_id": 1, "refund": 2.5, "by": {"name": "é"}}, {"return_id": "R2", "order_id": None}]))
    first = load()
    assert (first["R1"].order_id, first["R1"].refund, first["R1"].by.name, first["R1"]._rescued_data) == (1, 2.5, "é", None)
    write(str(folder / "2.json"), json.dumps({"return_id": "R3", "order_id": "ORD-7", "note": "left at\nthe door", "empty": None}))
    write(str(folder / "3.json"), json.dumps([{"order_id": 4, "return_id": "R4", "more": {"a": [1]}}, {"return_id": "R5"}]))
    rows = load()
    assert len(rows) == 5 and rows["R3"].order_id is None and rows["R4"].order_id == 4 and rows["R5"]._rescued_data is None
    assert json.loads(rows["R3"]._rescued_data) == {"order_id": "ORD-7", "note": "left at\nthe door"}
    assert json.loads(rows["R4"]._rescued_data) == {"more": {"a": [1]}}
    assert len(load()) == 5


@pytest.fixture
def order_feed(spark, tmp_path, small_dir):
    """The small order events split into several files by landing time, so a
    stream sees several micro-batches."""
    events = spark.read.parquet(f"{small_dir}/order_events.parquet")
    folder = tmp_path / "feeds"
    parts = events.withColumn("_part", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("landed_at")))
    for part in range(1, 5):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(str(folder / f"order_events_{part}"))
    return str(folder)


def test_orders_upsert_equals_batch_over_micro_batches(spark, small_dir):
    from strata.operators import latest as L
    from strata.plans import silver

    run = Run.start(spark, small_dir, "upsert-test")
    streamed = jobs.orders_upsert(run, max_files=1)
    batch = L.live_from_silver(run.table("silver.orders"), "order_id")
    key = ["order_id", "customer_id", "order_status", "total_amount", "order_date_raw"]
    want = sorted(tuple(r) for r in batch.select(*key, F.col("cdc_lsn").alias("last_lsn")).collect())
    assert sorted(tuple(r) for r in streamed.collect()) == want
    assert silver is not None


def test_window_counts_equal_batch_counts(spark, small_dir):
    run = Run.start(spark, small_dir, "windows-test")
    streamed = jobs.window_counts(run).select("window_start", "event_name", "events")
    clicks = run.table("silver.clickstream_logs").where(F.col("event_time").isNotNull())
    batch = clicks.groupBy(F.window("event_time", "5 minutes").start.alias("window_start"), "event_name").count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_sessions_match_a_gap_rule(spark, small_dir):
    run = Run.start(spark, small_dir, "sessions-test")
    streamed = sorted((r.user_id, r.session_start, r.events) for r in jobs.sessions(run).collect())
    clicks = (run.table("silver.clickstream_logs")
              .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
              .select("user_id", "event_time").collect())
    by_user = {}
    for r in clicks:
        by_user.setdefault(r.user_id, []).append(r.event_time)
    want = []
    for user, times in by_user.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last <= dt.timedelta(minutes=30):
                last, n = t, n + 1
            else:
                want.append((user, start, n))
                start, last, n = t, t, 1
        want.append((user, start, n))
    assert streamed == sorted(want)


def test_dedup_keeps_earliest_copy(spark, small_dir):
    run = Run.start(spark, small_dir, "dedup-test")
    out = jobs.dedup(run)
    rows = out.collect()
    keys = [(r.source, r.event_key, r.lsn) for r in rows]
    assert len(keys) == len(set(keys))
    from strata.plans import analytics
    firsts = (analytics.cdc_events(run).groupBy("source", "event_key", "lsn")
              .agg(F.min(F.struct("landed_at", "source_file_name")).alias("f")).collect())
    want = {(r.source, r.event_key, r.lsn): r.f.source_file_name for r in firsts}
    assert {(r.source, r.event_key, r.lsn): r.source_file_name for r in rows} == want


def test_topic_routing_drops_tombstones_and_keeps_bad_json(spark, tmp_path):
    messages = spark.createDataFrame(
        [("shopdb.public.orders", json.dumps({"op": "c", "source": {"lsn": 5}})),
         ("shopdb.public.orders", None),
         ("shopdb.public.audit_trail", json.dumps({"op": "c"})),
         ("shopdb.public.payments", "{not json")],
        "topic string, value string")
    log = str(tmp_path / "topic_log")
    messages.write.parquet(log)
    stream = spark.readStream.schema("topic string, value string").parquet(log)
    out = str(tmp_path / "raw")
    topics.run_routing(stream, ["orders", "payments"], out, str(tmp_path / "ck"))
    topics.run_routing(spark.readStream.schema("topic string, value string").parquet(log),
                       ["orders", "payments"], out, str(tmp_path / "ck"))
    rows = sorted((r.source, r.op, r.lsn, r.rescued) for r in spark.read.parquet(out).collect())
    assert rows == [("orders", "c", 5, None), ("payments", None, None, "{not json")]
    assert os.path.isdir(os.path.join(out, "source=orders"))


def test_raw_tree_discovery_inventory_and_registry_load(spark, lake, tmp_path):
    from strata.sources import discovery
    root = tmp_path / "raw"
    # Made-up landed files for the test, one per source kind.
    message = {"payload": {"before": None, "after": {"order_id": 1, "customer_id": 2, "order_status": "PLACED",
                                                     "order_date": 1778385590270792, "total_amount": 10.5},
                           "source": {"lsn": 7, "ts_ms": 1778385590000}, "op": "c", "ts_ms": 1778385590300}}
    write(str(root / "orders" / "orders_1.json"), json.dumps(message))
    write(str(root / "product_catalog" / "p.csv"), "product_id,product_name\n1,Lamp\n2,Desk,extra\n")
    write(str(root / "clickstream_logs" / "ingest-00" / "c.log"), "2026-05-10 04:00:00 INFO user_id=1\n")
    write(str(root / "config" / "rules.csv"), "table_name\nx\n")
    write(str(root / "_staging" / "x.csv"), "a\n1\n")
    write(str(root / "weird" / "file.xml"), "<a/>")
    os.makedirs(root / "empty", exist_ok=True)
    reg = {r.source_name: r for r in discovery.discover_folder(spark, str(root)).collect()}
    assert sorted(reg) == ["clickstream_logs", "orders", "product_catalog"]
    assert (reg["orders"].source_type, reg["orders"].file_format) == ("cdc", "json")
    assert reg["clickstream_logs"].file_format == "text"
    inv = {r.source_name: r.files for r in discovery.folder_inventory(spark, str(root)).collect()}
    assert inv["orders"] == 1 and "_staging" not in inv
    registry = discovery.discover_folder(spark, str(root))
    loaded = bronze_load.load_registry(spark, lake, registry, str(root))
    assert loaded == ["clickstream_logs", "orders", "product_catalog"]
    orders = lake.table("bronze.orders").collect()
    assert orders[0].payload.after.order_id == 1 and orders[0].payload.before is None
    assert lake.table("bronze.product_catalog").where("_rescued_data IS NOT NULL").count() == 1
    bronze_load.load_registry(spark, lake, registry, str(root))
    assert lake.table("bronze.orders").count() == 1


def test_folder_inventory_fails_without_files(spark, tmp_path):
    from strata.sources import discovery
    os.makedirs(tmp_path / "raw" / "orders", exist_ok=True)
    with pytest.raises(Exception):
        discovery.folder_inventory(spark, str(tmp_path / "raw"))


def brute_sessions(events, gap=dt.timedelta(minutes=30)):
    by_user = {}
    for user, at, name in events:
        by_user.setdefault(user, []).append((at, name))
    out = []
    for user, rows in by_user.items():
        rows.sort()
        start, last, n, ordered = rows[0][0], rows[0][0], 1, rows[0][1] == "ORDER_PLACED"
        for at, name in rows[1:]:
            if at - last <= gap:
                last, n, ordered = at, n + 1, ordered or name == "ORDER_PLACED"
            else:
                out.append((user, start, last + gap, n, ordered))
                start, last, n, ordered = at, at, 1, name == "ORDER_PLACED"
        out.append((user, start, last + gap, n, ordered))
    return sorted(out)


def test_sessions_merge_late_events_and_evict_state(spark, tmp_path):
    from strata.streaming import sessions as S
    t0 = dt.datetime(2026, 3, 1)
    def m(minutes):
        return t0 + dt.timedelta(minutes=minutes)
    batches = [
        [(1, m(0), "PAGE_VIEW"), (1, m(10), "ADD_TO_CART"), (2, m(0), "PAGE_VIEW")],
        [(1, m(50), "ORDER_PLACED"), (3, m(24 * 60), "PAGE_VIEW")],
        [(1, m(30), "PAGE_VIEW"), (2, m(30), "PAGE_VIEW")],     # late: bridges user 1's sessions
        [(1, m(10 * 24 * 60), "PAGE_VIEW")],                     # moves the watermark past all of the above
        [(1, m(10 * 24 * 60 + 20), "PAGE_VIEW"), (2, m(10 * 24 * 60 + 31), "PAGE_VIEW")],
    ]
    folder = tmp_path / "clicks"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "user_id bigint, event_time timestamp, event_name string") \
            .coalesce(1).write.parquet(str(folder / f"part{i}"))
    stream = (spark.readStream.schema("user_id bigint, event_time timestamp, event_name string")
              .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(folder)))
    updates = S.session_updates(stream, "user_id", "event_time", F.col("event_name") == "ORDER_PLACED", "3 days")
    log = str(tmp_path / "log")

    def sink(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    query = (updates.writeStream.outputMode("append").foreachBatch(sink)
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    emitted = spark.read.parquet(log)
    assert emitted.where("retracted").count() >= 1
    got = sorted(tuple(r) for r in S.resolve(emitted).collect())
    assert got == brute_sessions([r for b in batches for r in b])


def test_dedup_across_and_within_micro_batches(spark, tmp_path, small_dir):
    run = Run.start(spark, small_dir, "dedup-batches")
    t0 = dt.datetime(2026, 3, 1)

    def at(hours):
        return t0 + dt.timedelta(hours=hours)

    schema = "source string, event_key bigint, lsn bigint, op string, source_file_name string, landed_at timestamp"
    batches = [
        [("orders", 1, 10, "c", "f1", at(0)), ("orders", 1, 10, "c", "f0", at(0)), ("orders", 2, 11, "c", "f2", at(1))],
        [("orders", 1, 10, "c", "f3", at(30)), ("orders", 1, 12, "u", "f4", at(31))],
        [("orders", 2, 11, "c", "f5", at(70)), ("payments", 1, 10, "c", "f6", at(71))],
    ]
    folder = tmp_path / "messages"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"part{i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(str(folder)))
    out = jobs.dedup_stream(run, stream, "streams.dedup_test")
    got = sorted((r.source, r.event_key, r.lsn, r.source_file_name) for r in out.collect())
    assert got == [("orders", 1, 10, "f0"), ("orders", 1, 12, "f4"), ("orders", 2, 11, "f2"), ("payments", 1, 10, "f6")]


def test_window_counts_over_batches_with_late_lines(spark, tmp_path, small_dir):
    run = Run.start(spark, small_dir, "windows-batches")
    t0 = dt.datetime(2026, 3, 1)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    schema = "event_time timestamp, event_name string"
    batches = [
        [(at(0), "PAGE_VIEW"), (at(1), "PAGE_VIEW"), (at(6), "ADD_TO_CART")],
        [(at(2), "PAGE_VIEW"), (at(24 * 60), "PAGE_VIEW")],          # a late line for the first window
        [(at(4), ""), (at(2 * 24 * 60), "ORDER_PLACED")],          # late again, two days on
    ]
    folder = tmp_path / "clicks"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"part{i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(str(folder)))
    got = sorted((r.window_start, r.event_name, r.events)
                 for r in jobs.window_counts(run, stream, "streams.windows_test").collect())
    assert got == [(at(0), "", 1), (at(0), "PAGE_VIEW", 3), (at(5), "ADD_TO_CART", 1),
                   (at(24 * 60), "PAGE_VIEW", 1), (at(2 * 24 * 60), "ORDER_PLACED", 1)]


def test_orders_upsert_over_batches_with_deletes_and_stale_changes(spark, tmp_path, small_dir):
    run = Run.start(spark, small_dir, "upsert-batches")
    feed = spark.read.parquet(f"{small_dir}/order_events.parquet")

    def event(order_id, lsn, op, status, total):
        after = None if op == "d" else {"order_id": order_id, "customer_id": 7, "order_status": status,
                                        "order_date": 1772323200000000, "total_amount": total,
                                        "city": "c", "state": "s", "updated_at": 1772323200000000}
        before = {"order_id": order_id} if op == "d" else None
        return {"source_file_name": f"raw/orders/f{order_id}_{lsn}.json", "landed_at": dt.datetime(2026, 3, 1),
                "payload": {"before": before, "after": after, "source": {"lsn": lsn, "ts_ms": 1},
                            "transaction": None, "op": op, "ts_ms": 2, "ts_us": 2000}}

    batches = [
        [event(1, 10, "c", "PLACED", 5.0), event(2, 10, "c", "PLACED", 6.0), event(3, 10, "c", "PLACED", 7.0)],
        [event(1, 12, "u", "SHIPPED", 5.0), event(2, 11, "d", None, None), event(1, 12, "u", "SHIPPED", 5.0)],
        [event(1, 11, "u", "CONFIRMED", 5.0), event(2, 13, "c", "PLACED", 8.0), event(3, 11, "u", "PAID", -1.0)],
    ]
    schema = feed.select("source_file_name", "payload", "landed_at").schema
    folder = tmp_path / "orders"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"part{i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(str(folder)))
    got = sorted((r.order_id, r.order_status, float(r.total_amount), r.last_lsn)
                 for r in jobs.orders_upsert(run, events=stream, name="current.orders_test").collect())
    # Order 1: the stale CONFIRMED (lsn 11) never overwrites SHIPPED (lsn 12).
    # Order 2: deleted, then re-inserted with a higher lsn. Order 3: the
    # negative-total update fails the order rules, so the insert stays.
    assert got == [(1, "SHIPPED", 5.0, 12), (2, "PLACED", 8.0, 13), (3, "PLACED", 7.0, 10)]


def test_the_manifest_lists_every_landed_file_once(spark, small_dir):
    from strata import retail
    from strata.sources import discovery
    rows = discovery.ingest_manifest(spark, small_dir).collect()
    landed = sum(spark.read.parquet(f"{small_dir}/{t}.parquet").select("source_file_name").distinct().count()
                 for t in [*retail.FEED_OF_SOURCE.values(), retail.LOG_FEED])
    assert len(rows) == len({r.source_file_name for r in rows}) == landed
