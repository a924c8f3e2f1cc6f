"""Integrity checks and row validation as batch jobs over whole tables.

The database applied these rules row by row on write; here each rule is one
aggregate or anti join over a table, and every check returns the violations
(no rows means none).  Keys are aggregated before the anti join, so a heavy
key value is reduced map-side and never shuffled row by row.
"""

from __future__ import annotations

from functools import reduce

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import dates
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.session import work_dir
from reelhouse.schema import BASE_TABLES, LANGUAGE_NAME_WIDTH, RATINGS, YEAR_RANGE, references, table
from reelhouse.sources.tables import RentalSource

# Payments are valid inside this half-open UTC span.
PAYMENT_SPAN = (dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2022, 8, 1, tzinfo=dt.timezone.utc))

VIOLATION = "table_name string, constraint_name string, key string, n bigint"


def checked_tables(src: RentalSource) -> dict[str, DataFrame]:
    """Every base table, the extract lookups with every line kept."""
    out = {}
    for name in BASE_TABLES:
        spec = table(name)
        out[name] = src.lenient(name) if spec.extract_file else src.stored(name)
    return out


def key_text(df: DataFrame, column: str) -> F.Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _union(frames: list[DataFrame], schema: str, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(src: RentalSource) -> DataFrame:
    """Key values held by two or more rows, over all primary keys and unique rules.

    Each table is scanned once: every row emits one (constraint, key text)
    pair per key of its table, and all pairs of all tables are counted in one
    aggregate, so the whole check is one shuffle; the partial aggregate
    collapses repeats before it.
    """
    keyed, rules = [], []
    for name, df in checked_tables(src).items():
        spec = table(name)
        entries = []
        for key in (spec.primary_key, *spec.unique):
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            # Most keys are one number, which is shuffled as it is.
            single = len(key) == 1 and isinstance(df.schema[key[0]].dataType, T.IntegralType)
            text = F.concat_ws(",", *[key_text(df, c) for c in key])
            entries.append(F.struct(
                F.lit(len(rules)).alias("rule"),
                (F.col(key[0]).cast("bigint") if single else F.lit(None).cast("bigint")).alias("id"),
                F.when(complete & F.lit(not single), text).alias("text"),
            ))
            rules.append((name, ",".join(key)))
        pairs = df.select(F.inline(F.array(*entries)))
        keyed.append(pairs.where(F.col("id").isNotNull() | F.col("text").isNotNull()))
    counted = reduce(DataFrame.unionByName, keyed).groupBy("rule", "id", "text").agg(F.count(F.lit(1)).alias("n"))
    named = lambda part: F.get(F.array(*[F.lit(r[part]) for r in rules]), F.col("rule"))
    return counted.where(F.col("n") > 1).select(
        named(0).alias("table_name"), named(1).alias("constraint_name"), F.coalesce(F.col("id").cast("string"), "text").alias("key"), "n"
    )


def check_foreign_keys(src: RentalSource) -> DataFrame:
    """Child key values with no parent row, over every declared reference; NULL passes.

    Each child table is scanned once, every row emitting one (reference, key)
    pair per reference of its table; the pairs are counted per value, and one
    anti join against all parent keys (tagged with their table) finds the
    orphans.
    """
    tables = checked_tables(src)
    by_child: dict[str, list] = {}
    for child, fk in references():
        by_child.setdefault(child, []).append(fk)
    targets = sorted({(fk.parent, fk.parent_column) for _, fk in references()})
    pair = lambda column, *numbers: F.struct(*numbers, F.col(column).cast("bigint").alias("id"))
    children, rules = [], []
    for child, fks in by_child.items():
        entries = []
        for fk in fks:
            target = F.lit(targets.index((fk.parent, fk.parent_column))).alias("target")
            entries.append(pair(fk.column, F.lit(len(rules)).alias("rule"), target))
            rules.append((child, f"{fk.column}->{fk.parent}"))
        children.append(tables[child].select(F.inline(F.array(*entries))).where(F.col("id").isNotNull()))
    counted = reduce(DataFrame.unionByName, children).groupBy("rule", "target", "id").agg(F.count(F.lit(1)).alias("n"))
    known = [
        tables[parent].select(F.lit(i).alias("target"), F.col(column).cast("bigint").alias("id"))
        for i, (parent, column) in enumerate(targets)
    ]
    known = reduce(DataFrame.unionByName, known).where(F.col("id").isNotNull())
    named = lambda part: F.get(F.array(*[F.lit(r[part]) for r in rules]), F.col("rule"))
    return counted.join(known, ["target", "id"], "left_anti").select(
        named(0).alias("table_name"), named(1).alias("constraint_name"), F.col("id").cast("string").alias("key"), F.col("n").cast("bigint").alias("n")
    )


def _domain_rules(name: str) -> list[tuple[str, str, F.Column]]:
    """(column, rule, violating-row condition) for one table."""
    spec = table(name)
    rules = [(c, "not_null", F.col(c).isNull()) for c in spec.required]
    if name == "film":
        rules.append(("rating", "enum", F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS)))
        lo, hi = YEAR_RANGE
        rules.append(
            ("release_year", "range", F.col("release_year").isNotNull() & ~F.col("release_year").between(lo, hi))
        )
    if name == "language":
        rules.append(("name", "length", F.length("name") > LANGUAGE_NAME_WIDTH))
    return rules


def check_domains(src: RentalSource) -> DataFrame:
    """Rows breaking value rules: required values, rating list, year range, name width.

    One pass per table counts every rule at once; the counts are then turned
    into rows and the zero ones dropped.
    """
    tables = checked_tables(src)
    found = []
    for name, df in tables.items():
        rules = _domain_rules(name)
        counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_r{i}").alias("n"))
                        for i, (col, rule, _) in enumerate(rules)
                    ]
                )
            ).alias("v")
        )
        found.append(
            stacked.select(
                F.lit(name).alias("table_name"), "v.column_name", "v.rule", F.col("v.n").cast("bigint").alias("n")
            ).where(F.col("n") > 0)
        )
    return _union(found, "table_name string, column_name string, rule string, n bigint", src.spark)


def flag_orphans(df: DataFrame, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add one boolean per reference ``(column, parent keys, flag)``: NULL or no parent row.

    The table is scanned once for its distinct (reference, key) pairs, and one anti
    join against all parent keys gives the orphan values.  They are written first, so
    that their true size decides how they are joined back; few orphans are broadcast
    and the table itself is not shuffled.
    """
    spark = df.sparkSession
    key = lambda col, flag: F.struct(F.lit(flag).alias("_ref"), F.col(col).cast("bigint").alias("_k"))
    pairs = df.select(F.explode(F.array(*[key(col, flag) for col, _, flag in refs])).alias("p")).select("p.*")
    parents = [keys.select(key(col, flag).alias("p")).select("p.*") for col, keys, flag in refs]
    parents = reduce(DataFrame.unionByName, parents).distinct()
    path = work_dir(spark, "orphans")
    orphans = pairs.where(F.col("_k").isNotNull()).distinct().join(parents, ["_ref", "_k"], "left_anti")
    orphans.write.mode("overwrite").parquet(path)
    out = df
    for col, _, flag in refs:
        marks = spark.read.parquet(path).where(F.col("_ref") == flag).select(F.col("_k").alias(col), F.lit(True).alias(f"_{flag}"))
        out = out.join(marks, col, "left")
        out = out.withColumn(flag, F.col(col).isNull() | F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")
    return out


def reasons_of(flags: list[tuple[str, F.Column]]) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in flags]), lambda x: x.isNotNull())


def validated_rentals(src: RentalSource) -> DataFrame:
    """Rental rows with ``reasons``: the rules each row breaks (empty when clean)."""
    r = flag_orphans(
        src.rental,
        [
            ("inventory_id", src.inventory, "missing_inventory"),
            ("customer_id", src.renter, "missing_customer"),
            ("staff_id", src.staff, "missing_staff"),
        ],
    )
    reasons = reasons_of(
        [
            ("missing_inventory", F.col("missing_inventory")),
            ("missing_customer", F.col("missing_customer")),
            ("missing_staff", F.col("missing_staff")),
            ("returned_before_rented", F.coalesce(F.col("return_date") < F.col("rental_date"), F.lit(False))),
        ]
    )
    return r.select(*table("rental").column_names, reasons.alias("reasons"))


def validated_payments(src: RentalSource) -> DataFrame:
    """Distinct payment rows with ``reasons``: the rules each row breaks (empty when clean)."""
    lo, hi = (dates.ts_literal(t) for t in PAYMENT_SPAN)
    p = flag_orphans(
        distinct_payments(src.payment),
        [
            ("rental_id", src.rental, "missing_rental"),
            ("customer_id", src.renter, "missing_customer"),
            ("staff_id", src.staff, "missing_staff"),
        ],
    )
    reasons = reasons_of(
        [
            ("missing_rental", F.col("missing_rental")),
            ("missing_customer", F.col("missing_customer")),
            ("missing_staff", F.col("missing_staff")),
            ("negative_amount", F.col("amount") < 0),
            ("out_of_range", (F.col("payment_date") < lo) | (F.col("payment_date") >= hi)),
        ]
    )
    return p.select(*table("payment").column_names, reasons.alias("reasons"))


def quarantine_rows(validated: DataFrame, table_name: str, id_column: str) -> DataFrame:
    return validated.select(
        F.lit(table_name).alias("table_name"), F.col(id_column).alias("row_id"), F.explode("reasons").alias("reason")
    )


def quarantine_invalid_rows(src: RentalSource, target: str) -> DataFrame:
    """Write clean rentals and payments and a quarantine of failing rows with reasons.

    Each validated table is checkpointed once, so the flags are computed once
    for both the clean output and the quarantine.  Returns the quarantine as
    written.
    """
    target = target.rstrip("/")
    parts = []
    for name, frame, id_col in (
        ("rental", validated_rentals(src), "rental_id"),
        ("payment", validated_payments(src), "payment_id"),
    ):
        checked = frame.checkpoint(eager=True)
        checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{target}/clean/{name}")
        parts.append(quarantine_rows(checked, name, id_col))
    parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(f"{target}/quarantine")
    return src.spark.read.parquet(f"{target}/quarantine")
