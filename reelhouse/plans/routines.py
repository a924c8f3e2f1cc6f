"""Stock, balance and rewards routines, answered for all keys in one job.

Each routine takes an optional key that only filters the output, so the same
plan serves a single lookup and a full report.  Charges and payments are
aggregated per customer separately and only then joined, so neither side
multiplies the other, and the aggregates carry a map-side partial step that
keeps a heavy customer from landing in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.functions.money import late_fee, money, overdue_micros, whole_days
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.operators.stock import open_copy_ids, open_rentals, with_in_stock
from reelhouse.sources.tables import RentalSource


def _only(df: DataFrame, **keys) -> DataFrame:
    for k, v in keys.items():
        if v is not None:
            df = df.where(F.col(k) == F.lit(v))
    return df


def inventory_in_stock(src: RentalSource, inventory_id: int | None = None) -> DataFrame:
    """Every copy with ``in_stock``: false when one of its rentals is open."""
    inv = _only(src.inventory.select("inventory_id"), inventory_id=inventory_id)
    return with_in_stock(inv, _only(src.rental, inventory_id=inventory_id)).select("inventory_id", "in_stock")


def film_in_stock(src: RentalSource, film_id: int | None = None, store_id: int | None = None) -> DataFrame:
    """Copies on the shelf, optionally of one film at one store."""
    inv = _only(src.inventory.select("film_id", "store_id", "inventory_id"), film_id=film_id, store_id=store_id)
    return inv.join(open_copy_ids(src.rental), "inventory_id", "left_anti").select("film_id", "store_id", "inventory_id")


def film_not_in_stock(src: RentalSource, film_id: int | None = None, store_id: int | None = None) -> DataFrame:
    """Copies out on rental, optionally of one film at one store; a copy out twice appears once."""
    inv = _only(src.inventory.select("film_id", "store_id", "inventory_id"), film_id=film_id, store_id=store_id)
    return inv.join(open_copy_ids(src.rental), "inventory_id", "left_semi").select("film_id", "store_id", "inventory_id")


def inventory_held_by_customer(src: RentalSource, inventory_id: int | None = None) -> DataFrame:
    """Every copy with the customer holding it; the latest open rental decides."""
    holders = (
        _only(open_rentals(src.rental), inventory_id=inventory_id)
        .groupBy("inventory_id")
        .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"))
    )
    inv = _only(src.inventory.select("inventory_id"), inventory_id=inventory_id)
    return inv.join(holders, "inventory_id", "left").select("inventory_id", "customer_id")


def priced_copies(src: RentalSource) -> DataFrame:
    """(inventory_id, film_id, rental_rate, rental_duration) of copies whose film exists."""
    film = src.film.select("film_id", "rental_rate", "rental_duration")
    return src.inventory.select("inventory_id", "film_id").join(film, "film_id", "inner")


def charged_rentals(src: RentalSource) -> DataFrame:
    """Rentals whose copy and film exist, with rate, duration and whole overdue days."""
    r = src.rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
    c = r.join(priced_copies(src), "inventory_id", "inner")
    over = overdue_micros(F.col("rental_date"), F.col("return_date"), F.col("rental_duration"))
    return c.withColumn("overdue_us", over)


def _balance(renter: DataFrame, charges: DataFrame, paid: DataFrame, keys: list[str]) -> DataFrame:
    rent = F.col("rent_fees")
    late = F.col("late_fees")
    pays = F.col("payments")
    return (
        renter.join(charges, keys, "left")
        .join(paid, keys, "left")
        .select(
            *keys,
            money(rent, 20).alias("rent_fees"),
            late_fee(F.coalesce(F.col("overdue_days"), F.lit(0)), 20).alias("late_fees"),
            money(pays, 20).alias("payments"),
        )
        .withColumn("balance", (rent + late - pays).cast("decimal(20,2)"))
    )


def customer_balance(src: RentalSource, as_of, customer_id: int | None = None) -> DataFrame:
    """Rental fees plus late fees minus payments per customer, as of a time.

    Late fees are one dollar per whole day of the customer's summed overdue
    time; returns recorded after ``as_of`` still count, open rentals add none.
    """
    t = dates.ts_literal(dates.to_utc_datetime(as_of))
    charges = (
        _only(charged_rentals(src), customer_id=customer_id)
        .where(F.col("rental_date") <= t)
        .groupBy("customer_id")
        .agg(F.sum("rental_rate").alias("rent_fees"), whole_days(F.sum(F.col("overdue_us").cast("decimal(20,0)"))).alias("overdue_days"))
    )
    paid = (
        distinct_payments(_only(src.payment, customer_id=customer_id).where(F.col("payment_date") <= t))
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("payments"))
    )
    renter = _only(src.renter.select("customer_id"), customer_id=customer_id)
    return _balance(renter, charges, paid, ["customer_id"])


def month_end_balances(src: RentalSource, first_month: dt.date = dt.date(2022, 1, 1), months: int = 7) -> DataFrame:
    """Each customer's balance at the last instant of every month in the span.

    Charges and payments are bucketed by the month end that first includes
    them (anything before the span falls into its first month), summed per
    customer and month, and turned into running totals over the months.
    Late fees round the running overdue time down, as the single balance does.
    """
    first = F.lit(first_month)
    last = F.lit(dates.add_months(first_month, months - 1))
    end = dates.ts_literal(dt.datetime.combine(dates.add_months(first_month, months), dt.time()))

    def bucket(ts: str) -> F.Column:
        return F.greatest(dates.month_start(ts), first)

    charges = (
        charged_rentals(src)
        .where(F.col("rental_date") < end)
        .groupBy("customer_id", bucket("rental_date").alias("month"))
        .agg(F.sum("rental_rate").alias("rent"), F.sum(F.col("overdue_us").cast("decimal(20,0)")).alias("over"))
    )
    paid = (
        distinct_payments(src.payment.where(F.col("payment_date") < end))
        .groupBy("customer_id", bucket("payment_date").alias("month"))
        .agg(F.sum("amount").alias("paid"))
    )
    grid = src.renter.select(
        "customer_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        grid.join(charges, ["customer_id", "month"], "left")
        .join(paid, ["customer_id", "month"], "left")
        .select(
            "customer_id",
            "month",
            F.sum(F.coalesce("rent", F.lit(Decimal("0.00")))).over(w).alias("rent_fees"),
            F.sum(F.coalesce("over", F.lit(0))).over(w).alias("over_us"),
            F.sum(F.coalesce("paid", F.lit(Decimal("0.00")))).over(w).alias("payments"),
        )
    )
    rent = money(F.col("rent_fees"), 20)
    late = late_fee(whole_days(F.col("over_us")), 20)
    pays = money(F.col("payments"), 20)
    return running.select(
        "customer_id", "month",
        rent.alias("rent_fees"), late.alias("late_fees"), pays.alias("payments"),
        (rent + late - pays).cast("decimal(20,2)").alias("balance"),
    )


def customer_monthly_activity(src: RentalSource) -> DataFrame:
    """Distinct payments and their sum per payer and UTC month."""
    return (
        distinct_payments(src.payment)
        .groupBy("customer_id", dates.month_start("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"))
    )


def rewards_report(src: RentalSource, min_purchases: int, min_amount, as_of) -> DataFrame:
    """Customers whose payment count and total both exceed the thresholds three months back.

    The month is the calendar month of ``as_of`` minus three months.  The
    filter is a half-open timestamp range, so it reaches the Parquet scan.
    """
    if min_purchases is None or min_purchases <= 0:
        raise ValueError("min_purchases must be positive")
    if min_amount is None or Decimal(str(min_amount)) <= 0:
        raise ValueError("min_amount must be positive")
    day = dates.to_utc_datetime(as_of).date()
    start = dates.add_months(day, -3)
    stop = dates.add_months(day, -2)
    lo = dates.ts_literal(dt.datetime.combine(start, dt.time()))
    hi = dates.ts_literal(dt.datetime.combine(stop, dt.time()))
    qualified = (
        distinct_payments(src.payment.where((F.col("payment_date") >= lo) & (F.col("payment_date") < hi)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .where((F.col("n") > F.lit(min_purchases)) & (F.col("total") > F.lit(Decimal(str(min_amount)))))
    )
    return src.renter.join(qualified.select("customer_id"), "customer_id", "left_semi")
