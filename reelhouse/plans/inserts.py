"""New rentals and payments inserted into stored tables, which are not checked again.

The tables are kept in folders by load.  An insert writes a folder of its own, so stored
rows are never rewritten, and an insert that is run again replaces only what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.operators.joins import bounded_broadcast
from reelhouse.operators.versioned import written
from reelhouse.plans.quality import flag_orphans, quarantine_rows, reasons_of
from reelhouse.schema import table
from reelhouse.session import work_dir
from reelhouse.sources.tables import RentalSource

# What may stand only once among rentals, besides their id.
RENTAL_KEY = ["rental_date", "inventory_id", "customer_id"]
# The load that holds the rows from before the first insert.
STORED = "stored"


def _write_load(rows: DataFrame, path: str, load: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/load={load}")


def checked_rentals(new: DataFrame, stored: DataFrame, src: RentalSource) -> DataFrame:
    """New rentals with `reasons`, the rules that each breaks.

    Of new rentals with one key, the first by id whose references hold is inserted.  The
    stored table is only searched for the keys of new rows, within the span of their dates.
    """
    refs = [("inventory_id", src.inventory, "missing_inventory"), ("customer_id", src.renter, "missing_customer"), ("staff_id", src.staff, "missing_staff")]
    flagged = flag_orphans(new, refs)
    orphan = F.col("missing_inventory") | F.col("missing_customer") | F.col("missing_staff")
    first = flagged.where(~orphan).groupBy(*RENTAL_KEY).agg(F.min("rental_id").alias("_first"))
    span = new.agg(F.min(dates.micros("rental_date")).alias("low"), F.max(dates.micros("rental_date")).alias("high")).first()
    near = stored.where(F.col("rental_date").between(F.timestamp_micros(F.lit(span.low)), F.timestamp_micros(F.lit(span.high)))).select(*RENTAL_KEY)
    held = near.join(bounded_broadcast(new.select(*RENTAL_KEY).distinct()), RENTAL_KEY, "left_semi").distinct()
    known = flagged.join(first, RENTAL_KEY, "left").join(held.withColumn("_held", F.lit(True)), RENTAL_KEY, "left")
    repeated = F.col("_held").isNotNull() | F.coalesce(F.col("rental_id") > F.col("_first"), F.lit(False))
    rules = [(name, F.col(name)) for _, _, name in refs] + [("repeated", repeated)]
    return known.select(*table("rental").column_names, reasons_of(rules).alias("reasons"))


def checked_payments(new: DataFrame, stored: DataFrame, inserted: DataFrame, src: RentalSource) -> DataFrame:
    """New payments with `reasons`; their rental must be stored or just inserted."""
    paid_for = new.select("rental_id").distinct()
    rentals = stored.select("rental_id").join(bounded_broadcast(paid_for), "rental_id", "left_semi").unionByName(inserted.select("rental_id"))
    refs = [("customer_id", src.renter, "missing_customer"), ("staff_id", src.staff, "missing_staff"), ("rental_id", rentals, "missing_rental")]
    rules = [(name, F.col(name)) for _, _, name in refs]
    return flag_orphans(new, refs).select(*table("payment").column_names, reasons_of(rules).alias("reasons"))


def insert_new_rows(src: RentalSource, target: str, cutoff: dt.datetime) -> DataFrame:
    """Insert what came in from `cutoff` on into the tables under `target`; the refused rows and why.

    Rentals count by `last_update` and payments by `payment_date`.  Where `target` holds no
    tables yet, the earlier rows are stored first, as they are.  Refused rows go to
    `target/refused` with all their columns.
    """
    spark, target, at = src.spark, target.rstrip("/"), dates.ts_literal(cutoff)
    load = cutoff.strftime("%Y%m%dT%H%M%S")
    arrived = {"rental": F.col("last_update"), "payment": F.col("payment_date")}
    for name, time in arrived.items():
        if not written(spark, f"{target}/{name}/load={STORED}"):
            _write_load(src[name].where(time < at), f"{target}/{name}", STORED)

    def before(name: str) -> DataFrame:
        """The table without what an earlier run of this insert wrote."""
        rows = spark.read.schema(table(name).struct.add("load", "string")).parquet(f"{target}/{name}")
        return rows.where(F.col("load") != load)

    def insert(name: str, checked: DataFrame) -> DataFrame:
        # Written once, as the inserted and the refused rows both come from it.
        folder = f"{work_dir(spark, 'insert_new_rows')}/{name}"
        checked.write.parquet(folder)
        checked = spark.read.parquet(folder)
        accepted = checked.where(F.size("reasons") == 0).drop("reasons")
        _write_load(accepted, f"{target}/{name}", load)
        _write_load(checked.where(F.size("reasons") > 0), f"{target}/refused/{name}", load)
        return checked

    rentals = insert("rental", checked_rentals(src.rental.where(arrived["rental"] >= at), before("rental"), src))
    inserted = rentals.where(F.size("reasons") == 0)
    new_payments = distinct_payments(src.payment.where(arrived["payment"] >= at))
    payments = insert("payment", checked_payments(new_payments, before("rental"), inserted, src))
    return quarantine_rows(rentals, "rental", "rental_id").unionByName(quarantine_rows(payments, "payment", "payment_id"))
