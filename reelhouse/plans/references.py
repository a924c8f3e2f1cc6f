"""Deletes and key changes that keep every reference between tables whole.

A delete goes through if no row that stays refers to the row.  Tables are taken children
first, and references are counted per key of the table they lead to, so that only ids are
moved between tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.operators.partitions import shuffles_for, tasks_for
from reelhouse.schema import TABLES, table
from reelhouse.session import work_dir
from reelhouse.sources.tables import RentalSource

# Columns that refuse a change of the key they refer to; all others follow it.
RESTRICTED = (("payment", "customer_id"), ("payment", "staff_id"), ("payment", "rental_id"), ("staff", "store_id"))
ROW = ["table_name", "row_id"]


def row_id(name: str) -> str | None:
    """The column that tells a table's rows apart, if a single one does."""
    key = table(name).primary_key
    return "payment_id" if name == "payment" else key[0] if len(key) == 1 else None


def _saver(spark: SparkSession, job: str):
    folder, written = work_dir(spark, job), iter(range(1000))

    def save(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(written)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return save


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _named(rows: DataFrame, column: str) -> set[str]:
    return {r[0] for r in rows.select(column).distinct().collect()}


def _referring(tables: dict[str, DataFrame], parent: str) -> dict[str, tuple[str, str]]:
    """The tables and columns that refer to a table, under the name that their count has in `_count_references`."""
    return {f"{n}_{k.column}": (n, k.column) for n in tables if n in TABLES for k in TABLES[n].foreign_keys if k.parent == parent}


def _children_first(tables: dict[str, DataFrame]) -> list[list[str]]:
    """The tables, each after all that refer to it; tables that refer to each other in a circle come together."""
    above = {n: {n} for n in tables if n in TABLES}
    for _ in above:
        for n, known in above.items():
            known.update(*[above[k.parent] for k in TABLES[n].foreign_keys if k.parent in above])
    groups: dict[frozenset[str], list[str]] = {}
    for n, known in above.items():
        groups.setdefault(frozenset(known), []).append(n)
    return [groups[known] for known in sorted(groups, key=len, reverse=True)]


def _can_go(counts: dict[str, tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counts], F.col("asked") > 0)


def _count_references(tables: dict[str, DataFrame], parents: set[str], asked: DataFrame, save) -> dict[str, DataFrame]:
    """For each of `parents`, its keys with the number of rows that hold them once all that can go is deleted.

    A key has its `id`, `own` (the rows that it had), `asked` (above 0 if it is to be deleted)
    and a count for each column of `_referring`.  Tables are taken children first, so the
    rows of a table that stay are known before those it refers to are counted.  Only tables
    in a circle are counted again, until no more of their rows turn out to stay.
    """
    to_delete = _named(asked, "table_name")
    if unknown := {n for n in parents if n not in tables or not row_id(n)}:
        raise ValueError(f"no rows to tell apart by one id in: {', '.join(sorted(unknown))}")
    counts = {p: _referring(tables, p) for p in parents}
    staying = {n: rows for n, rows in tables.items() if n not in to_delete}
    keys: dict[str, DataFrame] = {}

    def ones(parent: str, count: str, rows: DataFrame, column: str) -> DataFrame:
        found = [F.lit(int(c == count)).cast("bigint").alias(c) for c in ("own", "asked", *counts[parent])]
        return rows.where(F.col(column).isNotNull()).select(F.col(column).cast("bigint").alias("id"), *found)

    def total(parent: str, parts: list[DataFrame]) -> DataFrame:
        return save(_union(parts).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("own", "asked", *counts[parent])]))

    def references(parent: str, children: set[str]) -> list[DataFrame]:
        return [ones(parent, c, staying[n], column) for c, (n, column) in counts[parent].items() if n in children]

    def rows_that_stay(name: str) -> DataFrame:
        upwards = [k.column for k in TABLES[name].foreign_keys if k.parent in parents]
        gone = keys[name].where(_can_go(counts[name])).select(F.col("id").alias("_gone"))
        rows = tables[name].select(F.col(row_id(name)).cast("bigint").alias("_id"), *upwards)
        return save(rows.join(gone, F.col("_id") == F.col("_gone"), "left_anti").select(*upwards)) if upwards else rows

    for group in _children_first(tables):
        group = [p for p in group if p in parents]
        # Which rows of these tables stay is not known yet.
        open_ = to_delete.intersection(group)
        circle = any(n in open_ for p in group for n, _ in counts[p].values())
        for p in group:
            own = [ones(p, "own", tables[p], row_id(p))]
            if p in to_delete:
                own.append(ones(p, "asked", asked.where(F.col("table_name") == p), "row_id"))
            keys[p] = total(p, own + references(p, set(tables) - open_))
        if not circle:
            staying |= {p: rows_that_stay(p) for p in open_}
        outside, going = {p: keys[p] for p in group}, None
        while circle:
            before, going = going, sum(keys[p].where(_can_go(counts[p])).count() for p in open_)
            if going == before:
                break
            staying |= {p: rows_that_stay(p) for p in open_}
            keys |= {p: total(p, [outside[p], *references(p, open_)]) for p in group}
    return keys


def _deletions(tables: dict[str, DataFrame], keys: dict[str, DataFrame]) -> DataFrame:
    def of(name: str) -> DataFrame:
        counts = _referring(tables, name)
        by = [F.when(reduce(lambda a, b: a | b, [F.col(c) > 0 for c, (n, _) in counts.items() if n == child]), F.lit(child)) for child in sorted({n for n, _ in counts.values()})]
        blocked_by = F.array_compact(F.array(*by)) if by else F.array().cast("array<string>")
        return keys[name].where("asked > 0").select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), _can_go(counts).alias("deleted"), blocked_by.alias("blocked_by"))

    return _union([of(name) for name in sorted(keys)])


def plan_deletes(tables: dict[str, DataFrame], asked: DataFrame, save=None) -> DataFrame:
    """Which of the rows asked for can be deleted, and which tables hold back the others.

    `asked` has `table_name` and `row_id`.  A row goes only if no row that stays refers
    to it; rows that go together do not hold each other back, and all that can go do.
    Returns the rows asked for, each once, with `deleted` and `blocked_by`, the sorted
    names of the tables whose staying rows refer to it.
    """
    save = save or _saver(asked.sparkSession, "plan_deletes")
    asked = save(asked.where("row_id is not null").select("table_name", F.col("row_id").cast("bigint")))
    if not (names := _named(asked, "table_name")):
        return asked.select(*ROW, F.lit(True).alias("deleted"), F.array().cast("array<string>").alias("blocked_by"))
    return _deletions(tables, _count_references(tables, names, asked, save))


def without_deleted(tables: dict[str, DataFrame], plan: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows that `plan_deletes` lets go."""

    def kept(name: str) -> DataFrame:
        gone = plan.where((F.col("table_name") == name) & F.col("deleted")).select(F.col("row_id").alias("_gone"))
        return tables[name].join(gone, F.col(row_id(name)) == F.col("_gone"), "left_anti") if row_id(name) else tables[name]

    return {name: kept(name) for name in tables}


def _line(table_name: str, column: str, n: Column) -> Column:
    return F.struct(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), n.cast("bigint").alias("n"))


def _lines(keys: DataFrame, parent: str, action: Column, lines: Column, new_key: Column) -> DataFrame:
    """The report on keys, with those of their `lines` that count any rows."""
    return keys.select(F.lit(parent).alias("parent"), F.col("id").alias("key"), new_key.cast("bigint").alias("new_key"), action.alias("action"), F.inline(lines)).where("n > 0")


def _report_deletes(parent: str, keys: DataFrame, counts: dict[str, tuple[str, str]]) -> DataFrame:
    goes = _can_go(counts)
    lines = [_line(parent, row_id(parent), goes.cast("int")), *[_line(*where, F.col(c)) for c, where in counts.items()]]
    return _lines(keys.where("asked > 0"), parent, F.when(goes, "deleted").otherwise("delete_refused"), F.array(*lines), F.lit(None))


def _report_changes(parent: str, keys: DataFrame, counts: dict[str, tuple[str, str]], changes: DataFrame, save) -> DataFrame:
    """What becomes of the changes (`id`, `new`) of one table's keys."""
    here = keys.where("own > 0").where(~_can_go(counts)).drop("asked")
    # Dealt by key once, for the repeats, the join and the count of new keys alike.
    present = changes.where("id is not null").repartition("id").distinct().join(here, "id")
    present = present.withColumn("news", F.count("*").over(Window.partitionBy("id")))
    # Each new key meets the row that has it already and the other changes that ask for it.
    same_new = Window.partitionBy("new")
    met = present.unionByName(here.select(F.col("id").alias("new"), F.lit(1).alias("holder")), allowMissingColumns=True)
    met = save(met.select("*", F.count("holder").over(same_new).alias("holders"), F.count("id").over(same_new).alias("wanted")).where("id is not null"))

    known = F.col("new").isNotNull()
    taken, twice, renamed = known & (F.col("holders") > 0), known & (F.col("wanted") > 1), F.col("news") > 1
    strict = {c: where for c, where in counts.items() if where in RESTRICTED}
    refused = reduce(lambda a, b: a | b, [F.col(c) > 0 for c in strict], taken | twice | renamed)
    own = (parent, row_id(parent))
    # Two reasons with one count make one line.
    again = renamed & ~(twice & (F.col("news") == F.col("wanted")))
    reasons = [*[(*where, F.col(c)) for c, where in strict.items()], (*own, taken.cast("int")), (*own, F.when(twice, F.col("wanted"))), (*own, F.when(again, F.col("news")))]
    followers = [(*where, F.col(c)) for c, where in counts.items() if c not in strict]
    itself = F.array_repeat(_line(*own, F.lit(1)), F.col("own").cast("int"))
    lines = F.when(refused, F.array(*[_line(*r) for r in reasons])).otherwise(F.concat(itself, F.array(*[_line(*f) for f in followers])) if followers else itself)
    return _lines(met, parent, F.when(refused, "update_refused").otherwise("moved"), lines, F.col("new"))


def plan_changes(tables: dict[str, DataFrame], changes: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What deletes and key changes of any tables can be carried out, for `with_changes`, and a report.

    `deletes` has `table_name` and `row_id` and is carried out first, as far as
    `plan_deletes` allows.  `changes` has `table_name`, `old` and `new`.  A change is
    refused if a restricting column refers to the old key, or if the new key is taken or
    asked for twice; a key counts as taken even if it is to change itself.  Changes of
    rows that are not there do nothing.

    The report has a row per key and column concerned: `parent`, `key`, `new_key`,
    `action` (deleted, delete_refused, moved or update_refused), `table_name`,
    `column_name`, and `n`, the rows that went, moved or stand in the way.
    """
    spark = changes.sparkSession
    save = _saver(spark, "change_keys")
    with shuffles_for(spark, tasks_for(_union([rows.select(F.lit(1).alias("row")) for rows in tables.values()]))):
        changes = save(changes.select("table_name", F.col("old").cast("bigint").alias("id"), F.col("new").cast("bigint").alias("new")))
        asked = save(deletes.where("row_id is not null").select("table_name", F.col("row_id").cast("bigint")))
        parents = _named(changes, "table_name") | _named(asked, "table_name")
        keys = _count_references(tables, parents, asked, save)
        reports = []
        for p in sorted(parents):
            counts = _referring(tables, p)
            reports += [_report_deletes(p, keys[p], counts), _report_changes(p, keys[p], counts, changes.where(F.col("table_name") == p).select("id", "new"), save)]
        report = save(_union(reports))
    own = (F.col("action") == "moved") & (F.col("table_name") == F.col("parent"))
    applied = report.where(own).select("parent", F.col("key").alias("parent_id"), F.col("new_key").alias("new")).distinct()
    return _deletions(tables, keys), applied, report


def with_changes(tables: dict[str, DataFrame], plan: DataFrame, applied: DataFrame) -> dict[str, DataFrame]:
    """The tables without the deleted rows, and with all changed keys and the columns that follow them."""
    parents = {r.parent for r in applied.select("parent").distinct().collect()}

    def followed(name: str, rows: DataFrame) -> DataFrame:
        columns = {k.column: k.parent for k in TABLES[name].foreign_keys if (name, k.column) not in RESTRICTED} | {row_id(name): name}
        for column, parent in columns.items():
            if column and parent in parents:
                moves = applied.where(F.col("parent") == parent).select(F.col("parent_id").alias("_old"), F.col("new").alias("_new"))
                moved = F.coalesce("_new", column).alias(column)
                rows = rows.join(moves, F.col(column) == F.col("_old"), "left").select(*[moved if c == column else F.col(c) for c in rows.columns])
        return rows

    return {name: followed(name, rows) for name, rows in without_deleted(tables, plan).items()}


def purge_closed_activity(src: RentalSource, target: str, cutoff: dt.date) -> DataFrame:
    """Delete what closed before a day, as far as no remaining row refers to it; what went and what did not.

    Asked to go are payments made, rentals returned and customers created before the day,
    and these customers' addresses.  Writes the four tables without the deleted rows under
    `target`.
    """
    tables = {n: src[n] for n in ("payment", "rental", "renter", "address", "store", "staff")}
    at = dates.ts_literal(dt.datetime.combine(cutoff, dt.time()))
    old = tables["renter"].where(F.col("create_date") < F.lit(cutoff))
    asked = {
        "payment": tables["payment"].where(F.col("payment_date") < at).select("payment_id"),
        "rental": tables["rental"].where(F.col("return_date") < at).select("rental_id"),
        "renter": old.select("customer_id"),
        "address": old.select("address_id").join(tables["address"], "address_id", "left_semi"),
    }
    requests = _union([rows.toDF("row_id").select(F.lit(name).alias("table_name"), "row_id") for name, rows in asked.items()])
    save = _saver(src.spark, "purge_closed_activity")
    with shuffles_for(src.spark, tasks_for(*[tables[name] for name in asked])):
        plan = save(plan_deletes(tables, requests, save))
        kept = without_deleted(tables, plan)
        for name in asked:
            kept[name].write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
    return plan
