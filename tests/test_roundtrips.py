"""Writers read back exactly what they were given."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from reelhouse import catalog
from reelhouse.plans import builds
from reelhouse.schema import table
from reelhouse.sources import extracts, writers
from reelhouse.sources.tables import RentalSource
from tests.compare import canonical
from tests.conftest import data_dir

UTC = dt.timezone.utc


def bag(df):
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=repr)


def test_extract_codec_round_trips_awkward_values(spark):
    # Made-up staff rows holding every awkward value the extract format must carry.
    rows = [
        (1, "Tab\there", "Back\\slash", 1, None, 1, True, "u1", "", dt.datetime(2022, 1, 1, tzinfo=UTC), b"\x00\xff"),
        (2, "New\nline", "Car\rriage", 2, "", 2, False, "u2", "\\N", dt.datetime(2022, 1, 1, 0, 0, 0, 500, tzinfo=UTC), None),
        (3, "\\t literal", "Émile-Ñandú", 3, "a@b", 3, True, "\\\\", None, dt.datetime(1969, 12, 31, 23, 59, 59, 120000, tzinfo=UTC), b""),
    ]
    df = spark.createDataFrame(rows, table("staff").struct)
    path = tempfile.mkdtemp(prefix="reelhouse-x-") + "/staff"
    writers.write_extract(df, "staff", path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert any("\\\\x00ff" in line for line in lines)
    assert any("1969-12-31 23:59:59.12+00" in line for line in lines)
    assert bag(writers.read_extract(spark, "staff", path)) == bag(df)


def test_extract_codec_round_trips_arrays_and_decimals(spark):
    # Made-up film rows with array elements that need quoting.
    t = dt.datetime(2022, 5, 1, 12, 0, 0, 123456, tzinfo=UTC)
    rows = [
        (1, "A", None, None, 1, None, 3, Decimal("4.99"), None, Decimal("19.99"), "G", t,
         ["Trailers", "Deleted Scenes", 'say "hi"', "a,b", "", None, "NULL", "back\\slash", "{x}"], "'a':1"),
        (2, "B", "desc", 2006, 1, 2, 5, Decimal("0.00"), 90, Decimal("0.99"), None, t, [], "'b':1 'c':2"),
        (3, "C", "", 1901, 1, None, 7, Decimal("9.99"), 0, Decimal("5.00"), "NC-17", t, None, ""),
        (4, "D", "", 1901, 1, None, 7, Decimal("9.99"), 0, Decimal("5.00"), "NC-17", t,
         ["a\nb", "c", "t\tab\r", "\n", "x" * 100_000, '"\\' * 50_000, "\\", None], ""),
    ]
    df = spark.createDataFrame(rows, table("film").struct)
    path = tempfile.mkdtemp(prefix="reelhouse-x-") + "/film"
    writers.write_extract(df, "film", path)
    assert bag(writers.read_extract(spark, "film", path)) == bag(df)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_extracts_reads_back_every_table(spark, scale):
    folder = data_dir(scale)
    target = tempfile.mkdtemp(prefix="reelhouse-export-")
    report = {r.table_name: r for r in catalog.export_extracts(spark, folder, target=target).collect()}
    src = RentalSource(spark, folder)
    for name, r in report.items():
        source = src.lookup(name) if table(name).extract_file else src.stored(name)
        if name == "payment":
            source = source.dropDuplicates(["payment_id"])
        back = writers.read_extract(spark, name, r.path)
        assert r.rows == source.count(), name
        assert bag(back) == bag(source), name
    assert set(report) >= {"rental", "payment", "film", "staff", "country"}


def test_load_extracts_quarantines_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="reelhouse-load-")
    # Made-up extract lines: good ones, a short line, a bad id, a NULL required name, a bad timestamp.
    from tests.builders import write_extract_lines

    write_extract_lines(spark, folder, {
        "country.csv": ["1\tNorland\t2022-02-15 09:30:00+00", "2\tShort", "x\tBad id\t2022-02-15 09:30:00+00",
                        "4\t\\N\t2022-02-15 09:30:00+00", "5\tLate\tyesterday"],
        "category.csv": ["1\tHeist\t2022-02-15 09:30:00+00"],
        "mystery.csv": ["1\t2\t3"],
    })
    target = tempfile.mkdtemp(prefix="reelhouse-load-out-")
    report = {r.source_file: r for r in catalog.load_extracts(spark, folder, target=target).collect()}
    assert (report["country.csv"].lines, report["country.csv"].loaded, report["country.csv"].rejected) == (5, 1, 4)
    assert report["mystery.csv"].rejected == 1
    q = spark.read.parquet(f"{target}/quarantine")
    assert q.count() == 5
    assert spark.read.parquet(f"{target}/country").collect()[0].country == "Norland"


def test_unescape_is_one_pass(spark):
    df = spark.createDataFrame([(["a\\\\tb"],), (["a\\tb"],), (["\\\\\\\\"],), (["\\N"],)], "_raw array<string>")
    got = [r[0] for r in df.selectExpr(extracts._sql_text(0)).collect()]
    assert got == ["a\\tb", "a\tb", "\\\\", None]


def test_build_warehouse_writes_each_output_whole(spark):
    folder = data_dir("sf0.01")
    for fmt in ("parquet", "csv"):
        target = tempfile.mkdtemp(prefix=f"reelhouse-wh-{fmt}-")
        report = {r.output: r for r in catalog.build_warehouse(spark, folder, target=target, fmt=fmt).collect()}
        assert set(report) == {"dim_dates", "dim_inventory", "dim_staff", "dim_customer", "dim_films", "fact_rental", "fact_payment"}
        for name, r in report.items():
            assert r.rows == getattr(catalog, name)(spark, folder).count(), name
            assert r.rows == writers.read_output(spark, r.path, fmt).count(), name
        if fmt == "parquet":
            assert bag(spark.read.parquet(report["fact_payment"].path)) == bag(catalog.fact_payment(spark, folder))
        rerun = {r.output: r.rows for r in catalog.build_warehouse(spark, folder, target=target, fmt=fmt).collect()}
        assert rerun == {k: v.rows for k, v in report.items()}
    staff_csv = writers.read_output(spark, report["dim_staff"].path, "csv", catalog.dim_staff(spark, folder).schema)
    assert bag(staff_csv) == bag(catalog.dim_staff(spark, folder))


def test_partition_payments_routes_half_open_months(spark):
    folder = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="reelhouse-pp-")
    stale = os.path.join(target, "months", "partition=2099_01")
    os.makedirs(stale)
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(stale, "keep"))
    report = {r.partition: r for r in catalog.partition_payments(spark, folder, target=target).collect()}
    assert os.path.exists(os.path.join(stale, "keep"))
    months = spark.read.parquet(os.path.join(target, "months")).where("partition <> '2099_01'")
    src = RentalSource(spark, folder).payment.dropDuplicates(["payment_id"])
    accepted = src.where("payment_date >= timestamp'2022-01-01 00:00:00' and payment_date < timestamp'2022-08-01 00:00:00'")
    cols = table("payment").column_names
    assert bag(months.select(*cols)) == bag(accepted)
    assert report["rejected"].payments == src.count() - accepted.count()
    assert set(report) - {"rejected", "2099_01"} <= {f"2022_0{m}" for m in range(1, 8)}


def test_refresh_replaces_snapshot(spark):
    folder = data_dir("sf0.001")
    snap = tempfile.mkdtemp(prefix="reelhouse-snap-") + "/snapshot"
    first = bag(catalog.refresh_rental_by_category(spark, folder, snapshot=snap))
    second = bag(catalog.refresh_rental_by_category(spark, folder, snapshot=snap))
    assert first == second == bag(catalog.sales_by_film_category(spark, folder))


def test_interrupted_refresh_leaves_the_snapshot_before_it(spark, tmp_path):
    folder, snap = data_dir("sf0.001"), str(tmp_path / "snapshot")
    before = bag(catalog.refresh_rental_by_category(spark, folder, snapshot=snap))
    # A folder without its mark of success, as a job that was ended leaves it.
    cut_short = tmp_path / "snapshot" / "refresh_00000002"
    cut_short.mkdir()
    (cut_short / "part-0.parquet").write_bytes(b"PAR1")
    assert bag(builds.read_rental_by_category(spark, snap)) == before
    assert bag(catalog.refresh_rental_by_category(spark, folder, snapshot=snap)) == before


def test_scan_tsv_names_columns_by_position_and_keeps_a_subset(spark):
    folder = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="reelhouse-scan-")
    src = RentalSource(spark, folder)
    writers.write_extract(src.inventory, "inventory", f"{target}/inventory")
    got = writers.scan_tsv(spark, f"{target}/inventory", "inventory", ["inventory_id", "store_id"])
    assert got.columns == ["inventory_id", "store_id"]
    assert bag(got) == bag(src.inventory.select("inventory_id", "store_id"))


def test_month_end_is_the_last_calendar_day(spark):
    from reelhouse.functions.dates import month_end

    df = spark.createDataFrame(
        [(dt.datetime(2022, 2, 1, 0, 0, tzinfo=UTC),), (dt.datetime(2024, 2, 29, 23, 59, tzinfo=UTC),), (None,)],
        "ts timestamp",
    )
    assert [r[0] for r in df.select(month_end("ts")).collect()] == [dt.date(2022, 2, 28), dt.date(2024, 2, 29), None]
