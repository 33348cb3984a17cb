"""Sales reports: questions that analysts ask of the gold tables in SQL, by table
name, and what each vendor is to be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import latest as L
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.plans.silver import valid_rows

#: Monthly sales per category and the city where the customer lived when ordering.
#: An order takes the highest customer version that was valid by then, else the first.
CITY_CATEGORY_SALES = """
WITH placed AS (
    SELECT order_id, max(struct(customer_id, order_date)) AS o
    FROM gold.fact_orders WHERE is_current AND NOT is_deleted AND order_id IS NOT NULL GROUP BY order_id
),
located AS (
    SELECT order_id, o.order_date,
           coalesce(max(struct(c.version, c.city)) FILTER (WHERE c.valid_from <= o.order_date),
                    min(struct(c.version, c.city))).city AS city
    FROM placed LEFT JOIN gold.dim_customer c ON c.customer_id = o.customer_id
    GROUP BY order_id, o.order_date
),
sold AS (
    SELECT order_item_id, max(struct(order_id, product_id, quantity, unit_price, discount_amount)) AS i
    FROM gold.fact_order_items WHERE is_current AND NOT is_deleted AND order_item_id IS NOT NULL GROUP BY order_item_id
)
SELECT CAST(trunc(order_date, 'MM') AS DATE) AS order_month, city, category,
       count(DISTINCT order_id) AS orders, coalesce(sum(i.quantity), 0) AS units,
       CAST(coalesce(sum(i.quantity * i.unit_price), 0) - coalesce(sum(i.discount_amount), 0) AS DECIMAL(30, 2)) AS net_value
FROM sold JOIN located ON located.order_id = i.order_id
LEFT JOIN gold.dim_product p ON p.product_id = i.product_id
GROUP BY ALL
"""
TABLES = ["gold.fact_orders", "gold.fact_order_items", "gold.dim_customer", "gold.dim_product"]


def city_category_sales(spark, feed_dir: str) -> DataFrame:
    run = Run.start(spark, feed_dir, "city-sales")
    raise_first(build_tables(run, TABLES))
    run.name_tables()
    return spark.sql(CITY_CATEGORY_SALES)


def vendor_statement(items: DataFrame, orders: DataFrame, returns: DataFrame, products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Units, sales, refunds and balance per vendor and month.

    ``items`` and ``orders`` are live rows. Items of cancelled orders, or of none, are no
    sale. A refund counts in the month of its return, once however often it was landed.
    Sums per product and month come first, so a product that sells most is no large join key.
    """
    def month(date: str):
        return F.trunc(F.col(date).try_cast("timestamp").cast("date"), "month").alias("month")

    money, none = "decimal(30,2)", F.lit(0).cast("decimal(30,2)")
    kept = orders.where(F.coalesce(F.upper(F.trim("order_status")) != "CANCELLED", F.lit(True))).select("order_id")
    sold = (items.join(kept, "order_id", "left_semi").groupBy("product_id", month("created_at"))
            .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).alias("gross"),
                 F.sum("discount_amount").alias("discount"))
            .select("product_id", "month", "units", (F.coalesce("gross", none) - F.coalesce("discount", none)).cast(money).alias("sales")))
    refunded = (returns.where((F.col("return_status") == "REFUNDED") & (F.col("refund_amount") > 0))
                .select("return_id", "product_id", "refund_amount", "return_date").distinct()
                .groupBy("product_id", month("return_date")).agg(F.sum(F.col("refund_amount").try_cast(money)).cast(money).alias("refunds")))
    owner = products.select(F.col("product_id").cast("bigint").alias("product_id"), F.upper(F.trim("vendor_id")).alias("vendor_id"))
    totals = (sold.unionByName(refunded, allowMissingColumns=True).join(owner, "product_id", "left").groupBy("vendor_id", "month")
              .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                   *[F.coalesce(F.sum(c).cast(money), none).alias(c) for c in ("sales", "refunds")]))
    return (totals.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left")
            .select("vendor_id", "month", "vendor_name", "units", "sales", "refunds",
                    (F.col("sales") - F.col("refunds")).cast(money).alias("balance")))


def vendor_monthly_statement(spark, feed_dir: str) -> DataFrame:
    """What each vendor's products sold and what was refunded, by month."""
    run = Run.start(spark, feed_dir, "vendor-statement")
    raise_first(build_tables(run, ["gold.dim_product", "gold.dim_vendor"]))
    items = L.live_from_silver(valid_rows(run, "order_items"), "order_item_id",
                               ["order_id", "product_id", "quantity", "unit_price", "discount_amount", "created_at"])
    orders = L.live_from_silver(valid_rows(run, "orders"), "order_id", ["order_status"])
    return vendor_statement(items, orders, run.bronze("return_requests"), run.table("gold.dim_product"), run.table("gold.dim_vendor"))
