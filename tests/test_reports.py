import datetime as dt

from strata.plans import analytics

UTC = dt.timezone.utc


def micros(day, hour=0):
    return int(dt.datetime(2026, 3, day, hour, tzinfo=UTC).timestamp() * 1_000_000)


def test_status_transitions_match_a_walk_over_each_order(spark):
    rows = [
        (1, 1, "PLACED", micros(1), False), (1, 2, "confirmed ", micros(2), False),
        (1, 2, "confirmed ", micros(2), False),           # replay
        (1, 3, "SHIPPED", micros(3), False), (1, 4, "SHIPPED", micros(3, 5), False),  # no-op update
        (1, 5, "PLACED", micros(4), False),               # reversal
        (2, 1, "PLACED", micros(1), False), (2, 2, "DELIVERED", micros(5), False),   # skipped steps
        (2, 3, None, micros(6), True),                    # delete ends the sequence
        (2, 4, "PLACED", micros(7), False),               # re-insert starts a new one
        (3, 1, None, micros(1), False), (3, 2, "PLACED", micros(2), False),
        (None, 1, "PLACED", micros(1), False),
    ]
    orders = spark.createDataFrame(rows, "order_id bigint, cdc_lsn bigint, order_status string, "
                                         "updated_at_raw bigint, is_deleted boolean")
    got = sorted(tuple(r) for r in analytics.status_transitions(orders).collect())
    def d(n):
        return dt.date(2026, 3, n)
    assert got == sorted([
        (d(2), "PLACED", "CONFIRMED", 1, True),
        (d(3), "CONFIRMED", "SHIPPED", 1, True),
        (d(4), "SHIPPED", "PLACED", 1, False),
        (d(5), "PLACED", "DELIVERED", 1, False),
    ])


def test_catalog_coverage_counts_known_and_unknown_vendors(spark):
    # Made-up catalog and vendor rows for the test.
    products = spark.createDataFrame(
        [(1, "V0001", True), (2, "v0001 ", False), (3, "V0009", True), (4, None, True)],
        "product_id int, vendor_id string, is_active boolean")
    vendors = spark.createDataFrame([("V0001", "Acme"), ("V0002", "Bolt")], "vendor_id string, vendor_name string")
    got = sorted((tuple(r) for r in analytics.catalog_coverage(products, vendors).collect()),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("V0001", "Acme", True, 2, 1, 0.5), ("V0009", None, False, 1, 1, 1.0),
                   (None, None, False, 1, 1, 1.0)]
