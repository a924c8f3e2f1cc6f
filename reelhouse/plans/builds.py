"""Jobs that write datasets: the star schema, extracts, typed loads, partitions, snapshots.

Each returns a small report DataFrame built from what was read back after
writing, or the written table itself.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import versioned
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.operators.latest import latest_per_key
from reelhouse.plans import reports
from reelhouse.plans.maintenance import upsert_rentals
from reelhouse.plans.warehouse import star_schema
from reelhouse.schema import BASE_TABLES, EXTRACT_TABLES, table
from reelhouse.sources import extracts, writers
from reelhouse.sources.folders import ExtractFolder, entries
from reelhouse.sources.tables import RentalSource


# Outputs written at the same time; each is its own Spark job sharing the cluster.
CONCURRENT_WRITES = 8
SALES_BY_CATEGORY = "category string, total_sales decimal(15,2)"


def in_parallel(jobs: dict[str, callable], workers: int = CONCURRENT_WRITES) -> dict[str, object]:
    """Run independent Spark jobs from a few driver threads and return their results by name."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(src: RentalSource, target: str, fmt: str = "parquet") -> DataFrame:
    """Write the seven star-schema outputs under ``target`` and report rows and paths.

    The outputs do not depend on each other, so they are written as concurrent
    jobs; rows are counted as they are written.
    """
    target = target.rstrip("/")
    outputs = star_schema(src)

    def write_and_count(name: str, df: DataFrame) -> int:
        seen = Observation()
        writers.write_output(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{target}/{name}", fmt)
        return seen.get["rows"]

    counts = in_parallel({n: (lambda n=n, d=d: write_and_count(n, d)) for n, d in outputs.items()})
    return writers.manifest(src.spark, [(n, counts[n], f"{target}/{n}") for n in outputs])


def warehouse_from_extracts(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Build the star schema from a folder of extracts alone, and report all that was read and written.

    Fails before writing anything if the folder lacks a table that the outputs need.
    """
    src = ExtractFolder(spark, folder)
    if missing := [n for n in BASE_TABLES if n not in src.tables]:
        raise ValueError(f"no extract of: {', '.join(missing)}")
    counts = in_parallel({n: src[n].count for n in src.tables})
    read = spark.createDataFrame([("source", n, counts[n]) for n in src.tables], "stage string, name string, rows bigint")
    written = build_warehouse(src, target).select(F.lit("output").alias("stage"), F.col("output").alias("name"), "rows")
    return read.unionByName(written)


def list_base_tables(src: RentalSource) -> list[str]:
    """The operational tables that a source folder holds, as datasets or as extract lines."""
    found = {name.removesuffix(".parquet") for name in entries(src.spark, src.root)}
    files = src.extract_line_counts if "extract_lines" in found else {}
    return [n for n in BASE_TABLES if n in found or table(n).extract_file in files]


def export_extracts(src: RentalSource, target: str) -> DataFrame:
    """Write every base table as a headerless tab-separated extract folder; payments once each.

    The tables are independent, so their writes run as concurrent jobs; lines are
    counted as they are written.
    """
    target = target.rstrip("/")
    names = list_base_tables(src)

    def export(name: str) -> int:
        df = src.lookup(name) if table(name).extract_file else src.stored(name)
        if name == "payment":
            df = distinct_payments(df)
        seen = Observation()
        writers.write_extract(df.observe(seen, F.count(F.lit(1)).alias("rows")), name, f"{target}/{name}")
        return seen.get["rows"]

    counts = in_parallel({n: (lambda n=n: export(n)) for n in names})
    return writers.manifest(
        src.spark, [(n, counts[n], f"{target}/{n}") for n in names], "table_name string, rows bigint, path string"
    )


def load_extracts(src: RentalSource, target: str) -> DataFrame:
    """Parse raw extract lines into typed tables by the registry; quarantine lines that fail.

    Writes ``target/<table>`` per source file and ``target/quarantine`` with the
    rejected lines, and reports lines, loaded and rejected per source file.
    """
    target = target.rstrip("/")
    lines = src.extract_lines

    def write_table(name: str) -> None:
        spec = table(name)
        parsed = extracts.parse_lines(extracts.lines_of(lines, spec.extract_file), spec)
        extracts.rows_where(parsed, "_ok", spec.column_names).write.mode("overwrite").parquet(f"{target}/{name}")

    verdicts, rejected = extracts.split_loaded_and_rejected(lines)
    jobs = {name: (lambda name=name: write_table(name)) for name in EXTRACT_TABLES}
    jobs["quarantine"] = lambda: rejected.write.mode("overwrite").parquet(f"{target}/quarantine")
    in_parallel(jobs)
    return verdicts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_ok").alias("loaded"),
        F.count_if(~F.col("_ok")).alias("rejected"),
    )


def partition_payments(src: RentalSource, target: str) -> DataFrame:
    """Write distinct payments into UTC month folders 2022_01..2022_07 and reject the rest."""
    target = target.rstrip("/")
    months, rejected = f"{target}/months", f"{target}/rejected"
    writers.write_monthly_partitions(distinct_payments(src.payment), "payment_date", months, rejected)
    return writers.partition_counts(src.spark, months, rejected)


def read_monthly_payments(spark: SparkSession, path: str) -> DataFrame:
    """All month folders read back as one payment table."""
    return spark.read.schema(table("payment").struct).parquet(path)


def dedupe_payments(src: RentalSource, target: str) -> DataFrame:
    """Write the payment table with each payment once and return it as written."""
    distinct_payments(src.payment).write.mode("overwrite").parquet(target)
    return src.spark.read.parquet(target)


def _refreshes(spark: SparkSession, snapshot: str) -> list[str]:
    """The folders of all refreshes that are stored completely, in order."""
    names = [n for n in entries(spark, snapshot) if n.startswith("refresh_")]
    return [n for n in names if versioned.written(spark, f"{snapshot}/{n}")]


def read_rental_by_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """What the stored sales-by-category snapshot holds now."""
    held = spark.read.schema(SALES_BY_CATEGORY).parquet(f"{snapshot}/{_refreshes(spark, snapshot)[-1]}")
    return held.orderBy(F.desc("total_sales"), F.asc("category"))


def refresh_rental_by_category(src: RentalSource, snapshot: str) -> DataFrame:
    """Replace the stored sales-by-category snapshot and return its new contents.

    Each refresh writes a folder of its own, and readers take the latest complete one.
    A refresh cut short therefore leaves the contents before it.
    """
    spark, snapshot = src.spark, snapshot.rstrip("/")
    overwrite = lambda rows: rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not versioned.written(spark, snapshot):
        # Marks the snapshot, so that its refreshes can be listed.
        overwrite(spark.createDataFrame([], SALES_BY_CATEGORY)).parquet(snapshot)
    done = _refreshes(spark, snapshot)
    number = int(done[-1].removeprefix("refresh_")) + 1 if done else 1
    overwrite(reports.sales_by_film_category(src)).parquet(f"{snapshot}/refresh_{number:08d}")
    return read_rental_by_category(spark, snapshot)


def write_upserted_rentals(src: RentalSource, target: str, now: dt.datetime) -> DataFrame:
    """Apply the change feed to the rental table as a new snapshot at ``target``."""
    upsert_rentals(src.rental, src.rental_updates, now).write.mode("overwrite").parquet(target)
    return src.spark.read.schema(table("rental").struct).parquet(target)


# -------------------------------------------------- incremental rental fact

FACT_RENTAL = [
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "film_id",
]


def versioned_facts(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rental facts with the time of their version, by which merges decide."""
    copies = inventory.select("inventory_id", "film_id")
    return rental.join(copies, "inventory_id", "left").select(*FACT_RENTAL, "last_update")


def fact_rental_incremental(src: RentalSource, target: str, bucket_width: int = versioned.BUCKET_WIDTH) -> DataFrame:
    """Keep the rental fact current by merging the change feed into the written fact.

    The fact is built only where ``target`` holds none yet.
    """
    path = f"{target.rstrip('/')}/fact_rental"
    if not versioned.written(src.spark, path):
        versioned.seed(versioned_facts(src.rental, src.inventory), path, "rental_id", bucket_width)
    newest = latest_per_key(src.rental_updates.select(*table("rental").column_names), "rental_id", "last_update")
    facts = versioned_facts(newest, src.inventory)
    versioned.merge(facts, path, f"{path}__staging", "rental_id", "last_update", bucket_width)
    return src.spark.read.parquet(path).select(*FACT_RENTAL)
