"""Maintenance jobs against brute-force answers on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.plans import maintenance
from reelhouse.schema import table

UTC = dt.timezone.utc


def t(day, hour=0):
    return dt.datetime(2022, 5, day, hour, tzinfo=UTC)


def test_surrogate_keys_are_dense_ordered_and_after_the_maximum(spark):
    cols = table("rental").column_names
    existing = spark.createDataFrame([(10, t(1), 1, 1, None, 1, t(1)), (41, t(2), 2, 2, t(3), 1, t(2))], table("rental").struct)
    # Made-up new rentals: ties on the first keys, NULL and set return dates.
    new_rows = [
        (t(5), 3, 1, None, 1, t(5)), (t(5), 3, 1, t(6), 1, t(5)), (t(4), 9, 2, None, 2, t(4)),
        (t(5), 2, 7, None, 1, t(5)), (t(1), 1, 1, None, 1, t(1)), (t(5), 3, 1, None, 2, t(5)),
    ] + [(t(6, h), h, h % 3, None, 1, t(6, h)) for h in range(24)]
    df = spark.createDataFrame(new_rows, "rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp, staff_id bigint, last_update timestamp")
    order = [F.asc("rental_date"), F.asc("inventory_id"), F.asc("customer_id"), F.asc("staff_id"),
             F.asc("last_update"), F.asc_nulls_first("return_date")]
    got = maintenance.assign_surrogate_keys(df, existing, "rental_id", order, partitions=4).select(*cols).collect()

    def key(r):
        return (r[0], r[1], r[2], r[4], r[5], r[3] is not None, r[3] or t(1))

    brute = sorted(new_rows, key=key)
    assert sorted(r.rental_id for r in got) == list(range(42, 42 + len(new_rows)))
    by_id = sorted(got, key=lambda r: r.rental_id)
    assert [(r.rental_date, r.inventory_id, r.customer_id, r.return_date, r.staff_id, r.last_update) for r in by_id] == [
        tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in brute
    ]


def test_defaults_fill_only_omitted_columns(spark):
    now = dt.datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC)
    # Made-up incoming film rows with an explicit NULL description.
    rows = spark.createDataFrame(
        [(1, "A", None, None, 1, None, None, None, "'a':1"), (2, "B", "d", 2001, 1, 2, 60, ["Trailers"], "'b':1")],
        "film_id bigint, title string, description string, release_year int, language_id bigint, "
        "original_language_id bigint, length smallint, special_features array<string>, fulltext string",
    )
    out = {r.film_id: r for r in maintenance.apply_defaults(rows, "film", now).collect()}
    assert out[1].rental_duration == 3 and out[1].rental_rate == Decimal("4.99")
    assert out[1].replacement_cost == Decimal("19.99") and out[1].rating == "G"
    assert out[1].last_update == now.replace(tzinfo=None)
    assert out[1].description is None and out[1].length is None
    assert out[2].description == "d" and out[2].special_features == ["Trailers"]
    assert list(maintenance.apply_defaults(rows, "film", now).columns) == table("film").column_names


def test_interval_union_matches_brute_force(spark):
    import random

    from reelhouse.operators.intervals import union_length_micros, union_length_sliced

    rng = random.Random(3)
    rows = []
    for key in range(6):
        for _ in range(rng.randint(0, 12)):
            s = rng.randint(0, 40) * 3_600_000_000
            rows.append((key, s, s + rng.randint(-2, 60) * 3_600_000_000))
    df = spark.createDataFrame(rows, "k bigint, s bigint, e bigint").select(
        "k", F.timestamp_micros("s").alias("s"), F.timestamp_micros("e").alias("e")
    )

    def brute(k):
        covered = set()
        for kk, s, e in rows:
            if kk == k:
                covered.update(range(s // 3_600_000_000, max(s, e) // 3_600_000_000))
        return len(covered) * 3_600_000_000

    plain = {r.k: r.micros for r in union_length_micros(df, "k", "s", "e").collect()}
    sliced = {r.k: r.micros for r in union_length_sliced(df, "k", "s", "e", 0, 7 * 3_600_000_000).collect()}
    for k in range(6):
        assert plain.get(k, 0) == brute(k) == sliced.get(k, 0)
