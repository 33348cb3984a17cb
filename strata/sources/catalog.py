"""Tables of a lake as ``layer.table`` in SQL.

Each table is a view on the folder of its current version. A new version replaces
the view once it is committed, so the same statement then reads the new rows, while
a query that has already been planned keeps reading the old ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from strata.operators import quality
from strata.sources.lake import Lake, _children


def publish(lake: Lake, name: str) -> None:
    """Point the view ``layer.table`` to the current version of ``name``; of a
    table partitioned by verdict it shows the valid rows."""
    layer, table = name.split(".", 1)
    folders = lake.part_folders(name) or [lake.current_location(name)]
    columns = lake.table(name).columns
    shown = ", ".join(f"`{c}`" for c in columns if c != quality.VALID)
    valid = f" WHERE CAST({quality.VALID} AS STRING) = 'true'" if quality.VALID in columns else ""
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    rows = " UNION ALL ".join(f"SELECT {shown} FROM parquet.`{folder}`{valid}" for folder in folders)
    lake.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS {rows}")


def tables(lake: Lake) -> list[str]:
    """The name of every table that the lake holds."""
    names = [f"{layer}.{table}" for layer in _children(lake.spark, lake.root) if not layer.startswith("_")
             for table in _children(lake.spark, f"{lake.root}/{layer}")]
    return [name for name in names if lake.exists(name)]


def publish_all(lake: Lake) -> list[str]:
    """Give every table that the lake holds its name in SQL."""
    def publish_one(name: str) -> bool:
        shown = bool(lake.table(name).columns)
        if shown:
            publish(lake, name)
        return shown

    names = tables(lake)
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [name for name, shown in zip(names, pool.map(publish_one, names)) if shown]
