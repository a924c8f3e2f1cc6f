"""Overdue alerts against a plain walk through each rental's versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from reelhouse import catalog
from reelhouse.schema import table
from reelhouse.sources.tables import RentalSource
from reelhouse.streaming import overdue
from tests.builders import small_chain, ts
from tests.conftest import data_dir


def walk(versions, periods, clock):
    """The first moment at which each rental was due and not returned."""
    by_rental, alerts = defaultdict(list), set()
    for v in versions:
        by_rental[v.rental_id].append(v)
    for rental_id, held in by_rental.items():
        held.sort(key=lambda v: v.last_update)
        for v, after in zip(held, held[1:] + [None]):
            if v.return_date is None and v.inventory_id in periods:
                due = v.rental_date + dt.timedelta(days=periods[v.inventory_id])
                raised = max(due, v.last_update)
                if raised < after.last_update if after else raised <= clock:
                    alerts.add((rental_id, v.inventory_id, v.customer_id, due, raised))
                    break
    return alerts


def feed(spark, rows, folder, name):
    spark.createDataFrame(rows, table("rental").struct).coalesce(1).write.parquet(f"{folder}/{name}")


def periods_of(src):
    days = {f.film_id: f.rental_duration for f in src.film.collect()}
    return {c.inventory_id: days[c.film_id] for c in src.inventory.collect() if c.film_id in days}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_equal_a_walk_after_every_restart(spark, scale, scratch_dir):
    folder = data_dir(scale)
    columns = table("rental").column_names
    history = catalog.rental_history(spark, folder).withColumnRenamed("valid_from", "last_update").select(*columns)
    versions = sorted(history.collect(), key=lambda v: v.last_update)
    periods = periods_of(RentalSource(spark, folder))
    third = len(versions) // 3
    for i, end in enumerate((third, 2 * third, len(versions))):
        feed(spark, versions[i * third:end], f"{scratch_dir}/feed", f"batch_{i}")
        rows = catalog.stream_overdue_alerts(spark, folder, f"{scratch_dir}/feed/*", f"{scratch_dir}/out").collect()
        assert sorted(map(tuple, rows)) == sorted(walk(versions[:end], periods, versions[end - 1].last_update))
    assert rows


def test_each_case_of_return_and_reopening(spark, tmp_path, scratch_dir):
    folder = small_chain(spark, str(tmp_path))
    day = lambda d: ts(f"2022-03-{d:02d} 00:00:00")
    out = lambda rental, at, copy=1, back=None, customer=1: (rental, day(1), copy, customer, back, 1, day(at))
    # Copies 1 and 2 are due on day 4; copy 99 is unknown.
    batches = [
        [out(1, 1), out(2, 1), out(3, 1), out(4, 1, copy=99), out(5, 1), out(6, 1)],
        [out(2, 3, back=day(3)), out(5, 3, copy=99)],
        [out(3, 4, back=day(4)), out(7, 4)],
        [out(1, 6, back=day(6)), out(2, 7, customer=2), out(6, 7, copy=2)],
        [out(1, 9), out(2, 9, back=day(9))],
    ]
    seen = []
    for i, rows in enumerate(batches):
        feed(spark, rows, f"{scratch_dir}/feed", f"batch_{i}")
        alerts = catalog.stream_overdue_alerts(spark, folder, f"{scratch_dir}/feed/*", f"{scratch_dir}/out")
        seen.append(sorted((r.rental_id, r.customer_id, r.raised_at.day) for r in alerts.collect()))
    first = [(1, 1, 4), (6, 1, 4), (7, 1, 4)]
    assert seen == [[], [], first, sorted(first + [(2, 2, 7)]), sorted(first + [(2, 2, 7)])]


def test_rentals_are_followed_in_bulk(spark):
    hour = 3_600_000_000
    held = spark.createDataFrame([(1, 1, 1, 5 * hour, hour), (2, 2, 2, 9 * hour, hour), (3, 3, 3, 5 * hour, hour)], overdue.HELD)
    versions = spark.createDataFrame([(3, 3, 3, None, 4 * hour), (4, 4, 4, 2 * hour, 6 * hour)], overdue.HELD)
    now = overdue.follow(held, versions, 6 * hour)
    assert {(r.rental_id, r.raised) for r in now.collect()} == {(1, 5 * hour), (2, None), (4, 6 * hour)}
    plan = now._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
