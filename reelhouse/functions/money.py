"""Charges of a rental: the rental rate and one dollar per whole overdue day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.dates import MICROS_PER_DAY, micros

# Late fee charged per whole overdue day.
LATE_FEE_PER_DAY = "1.00"


def overdue_micros(rental_date: Column, return_date: Column, duration_days: Column) -> Column:
    """max(0, return - rental - duration days) in microseconds; 0 while the copy is out."""
    over = micros(return_date) - micros(rental_date) - duration_days.cast("long") * F.lit(MICROS_PER_DAY)
    return F.when(return_date.isNull(), F.lit(0)).otherwise(F.greatest(over, F.lit(0))).cast("long")


def whole_days(us: Column) -> Column:
    """Whole days in a non-negative number of microseconds, rounded down."""
    return F.call_function("div", us.cast("decimal(38,0)"), F.lit(MICROS_PER_DAY).cast("decimal(38,0)"))


def late_fee(days: Column, precision: int = 20) -> Column:
    return (days.cast(f"decimal({precision},0)") * F.lit(LATE_FEE_PER_DAY).cast("decimal(3,2)")).cast(
        f"decimal({precision},2)"
    )


def money(c: Column, precision: int = 15) -> Column:
    """Exact amount with two decimals; NULL becomes 0.00."""
    return F.coalesce(c, F.lit(0)).cast(f"decimal({precision},2)")
