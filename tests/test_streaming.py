"""Streams survive stops and restarts and end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from reelhouse import catalog
from reelhouse.schema import table
from reelhouse.sources.tables import RentalSource
from tests.compare import canonical
from tests.conftest import data_dir


def bag(df):
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=repr)


def split_into_files(spark, df, folder: str, name: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` parquet files, each in its own staging folder, returning the files."""
    files = []
    staged = df.repartition(parts)
    stage = tempfile.mkdtemp(prefix="reelhouse-stage-")
    staged.write.mode("overwrite").parquet(stage)
    for i, f in enumerate(sorted(p for p in os.listdir(stage) if p.endswith(".parquet"))):
        files.append(os.path.join(stage, f))
    return files


def feed_folder(spark, source: str, name: str, parts: int, repeat: bool):
    """A source folder whose ``name`` dataset is a folder of files, later files repeating earlier rows."""
    src = RentalSource(spark, source)
    df = src.stored(name)
    if repeat:
        df = df.unionByName(df.sample(fraction=0.2, seed=7))
    files = split_into_files(spark, df, source, name, parts)
    folder = tempfile.mkdtemp(prefix="reelhouse-feed-")
    for other in os.listdir(source):
        if other.endswith(".parquet") and other != f"{name}.parquet":
            os.symlink(os.path.join(source, other), os.path.join(folder, other))
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    return folder, files


def release(files, folder, name, upto):
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(folder, f"{name}.parquet", f"part-{i:04d}.parquet")
        if not os.path.exists(dst):
            os.link(f, dst)


def test_payment_stream_restarts_without_loss_or_duplicates(spark):
    base = data_dir("sf0.001")
    folder, files = feed_folder(spark, base, "payment", 4, repeat=True)
    target = tempfile.mkdtemp(prefix="reelhouse-spm-")
    ckpt = os.path.join(target, "_ckpt")
    release(files, folder, "payment", 2)
    catalog.stream_payments_by_month(spark, folder, target=target, checkpoint=ckpt, files_per_batch=1)
    release(files, folder, "payment", 4)
    final = catalog.stream_payments_by_month(spark, folder, target=target, checkpoint=ckpt, files_per_batch=1)
    batch = catalog.partition_payments(spark, base, target=tempfile.mkdtemp(prefix="reelhouse-pp-"))
    assert bag(final) == bag(batch)
    months = spark.read.parquet(os.path.join(target, "months"))
    assert months.count() == months.select("payment_id").distinct().count()


def test_sales_stream_restarts_and_equals_batch(spark):
    base = data_dir("sf0.001")
    folder, files = feed_folder(spark, base, "payment", 3, repeat=True)
    target = tempfile.mkdtemp(prefix="reelhouse-sss-")
    ckpt = os.path.join(target, "_ckpt")
    release(files, folder, "payment", 1)
    catalog.stream_sales_by_store(spark, folder, target=target, checkpoint=ckpt, files_per_batch=1)
    release(files, folder, "payment", 3)
    final = catalog.stream_sales_by_store(spark, folder, target=target, checkpoint=ckpt, files_per_batch=1)
    src = RentalSource(spark, base)
    expected = (
        src.payment.dropDuplicates(["payment_id"])
        .join(src.rental.select("rental_id", "inventory_id"), "rental_id")
        .join(src.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id").agg({"amount": "sum", "*": "count"})
    )
    exp = {r["store_id"]: (r["count(1)"], r["sum(amount)"]) for r in expected.collect()}
    got = {r.store_id: (r.payments, r.amount) for r in final.collect()}
    assert got == exp


def test_rental_feed_stream_is_order_and_restart_safe(spark):
    base = data_dir("sf0.001")
    folder, files = feed_folder(spark, base, "rental_updates", 3, repeat=True)
    files = list(reversed(files))
    target = tempfile.mkdtemp(prefix="reelhouse-sru-")
    ckpt = os.path.join(target, "_ckpt")
    release(files, folder, "rental_updates", 1)
    catalog.stream_rental_updates(spark, folder, target=target, checkpoint=ckpt, files_per_batch=1)
    release(files, folder, "rental_updates", 3)
    final = catalog.stream_rental_updates(spark, folder, target=target, checkpoint=ckpt, files_per_batch=1)
    src = RentalSource(spark, base)
    both = src.rental.unionByName(src.rental_updates)
    from reelhouse.operators.latest import latest_per_key

    expected = latest_per_key(both, "rental_id", "last_update").select(*table("rental").column_names)
    assert bag(final) == bag(expected)


def test_payment_stream_runs_continuously_until_stopped(spark):
    from reelhouse.streaming import payments

    base = data_dir("sf0.001")
    folder, files = feed_folder(spark, base, "payment", 2, repeat=True)
    release(files, folder, "payment", 2)
    target = tempfile.mkdtemp(prefix="reelhouse-spc-")
    query = payments.ingest_payments_by_month(
        spark, f"{folder}/payment.parque[t]", target, os.path.join(target, "_ckpt"),
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch = catalog.partition_payments(spark, base, target=tempfile.mkdtemp(prefix="reelhouse-pp-"))
    assert bag(payments.monthly_partition_counts(spark, target)) == bag(batch)
