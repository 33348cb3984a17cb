"""Everything stored about one customer, to answer a data access request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import retail
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.plans.maintenance import rows_with

FACTS = {"fact_orders": "order_id", "fact_order_items": "order_item_id", "fact_payments": "payment_id"}


def _held(name: str) -> Column:
    """A number inside a quarantined record."""
    return F.get_json_object("record_data", f"$.{name}").try_cast("bigint")


def customer_records(run: Run, customer_id: int) -> DataFrame:
    """Every stored row about a customer: ``table_name``, ``record_key``,
    ``source_file_name`` and the whole row as JSON in ``record``.

    Rows belong to the customer by their customer id, or by an order that any version,
    valid or quarantined, gives to the customer. A row that does both ways is listed
    once. Of the facts only files are opened whose range holds the customer or one of
    the orders. An unknown customer has no rows.
    """
    me = run.spark.createDataFrame([(customer_id,)], "id bigint")
    quarantined = run.quarantine()
    mine = quarantined.where((F.col("table_name") == "orders") & (_held("customer_id") == customer_id))
    orders = run.lake.overwrite(rows_with(run, "fact_orders", "customer_id", me).select("order_id")
                                .union(mine.select(_held("order_id"))).where(F.col("order_id").isNotNull()).distinct(),
                                "governance.requested_orders")

    def found(rows: DataFrame, person: Column | None = None, order: Column | None = None) -> DataFrame:
        by_person = F.lit(False) if person is None else F.coalesce(person == customer_id, F.lit(False))
        if order is None:
            return rows.where(by_person)
        by_order = rows.where(~by_person).join(orders.toDF("_order"), order == F.col("_order"), "left_semi")
        return rows.where(by_person).unionByName(by_order)

    def listed(name: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("record_key"), "source_file_name",
                           F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("record"))

    person, order = F.col("customer_id"), F.col("order_id")
    return reduce(DataFrame.unionByName, [
        listed("silver.customers", found(run.table("silver.customers"), person), "customer_id"),
        *[listed(f"gold.{name}", rows_with(run, name, "order_id", orders), key) for name, key in FACTS.items()],
        listed("bronze.shipments_api", found(run.bronze("shipments_api"), order=order), "shipment_id"),
        listed("silver.payment_gateway_logs", found(run.table("silver.payment_gateway_logs"), order=order), "value"),
        listed("bronze.return_requests", found(run.bronze("return_requests"), person, order), "return_id"),
        listed("silver.app_events_logs", found(run.table("silver.app_events_logs"), person, order), "value"),
        listed("quarantine_records", found(quarantined, _held("customer_id"), _held("order_id")), "table_name"),
        listed("silver.clickstream_logs", found(run.table("silver.clickstream_logs"), F.col("user_id")), "value"),
    ])


def customer_data_export(spark, feed_dir: str, customer_id: int = 17) -> DataFrame:
    """All records about ``customer_id`` across the lake."""
    run = Run.start(spark, feed_dir, "export")
    raise_first(build_tables(run, [f"silver.{t}" for t in retail.SILVER_TABLES] + [f"gold.{t}" for t in FACTS]))
    return customer_records(run, customer_id)
