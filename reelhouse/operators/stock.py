"""Open rentals and the stock state of each copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rental rows whose copy has not come back."""
    return rental.where(F.col("return_date").isNull())


def open_copy_ids(rental: DataFrame) -> DataFrame:
    """Distinct inventory ids with at least one open rental."""
    return open_rentals(rental).select("inventory_id").distinct()


def with_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Inventory rows plus ``in_stock``: false when any rental of the copy is open."""
    out = open_copy_ids(rental).withColumn("_out", F.lit(True))
    return inventory.join(out, "inventory_id", "left").select(
        *[F.col(c) for c in inventory.columns], F.col("_out").isNull().alias("in_stock")
    )
