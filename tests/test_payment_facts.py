"""Payment facts from two streams against the batch fact and a walk through the batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reelhouse import catalog
from reelhouse.schema import table
from reelhouse.sources.tables import RentalSource
from reelhouse.streaming import payment_facts
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


def source_folder(spark, source, folder):
    """A folder with the copies of `source` and room for two streams."""
    os.symlink(f"{source}/inventory.parquet", f"{folder}/inventory.parquet")
    return RentalSource(spark, source)


def arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, table(name).struct).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("payments_first", [True, False])
def test_equals_the_batch_fact_whichever_comes_first(spark, scratch_dir, payments_first):
    folder, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(folder)
    source = data_dir("sf0.001")
    src = source_folder(spark, source, folder)
    payments, rentals = src.payment.collect(), src.rental.collect()
    # The second time, all payments arrive, half of them again.
    parts = {"payment": [payments[::2], payments], "rental": [rentals[::2], rentals[1::2]]}
    first, second = ("payment", "rental") if payments_first else ("rental", "payment")
    for name in (first, second):
        os.makedirs(f"{folder}/{name}.parquet")
    for name, i in ((first, 0), (second, 0), (second, 1), (first, 1)):
        arrive(spark, folder, name, parts[name][i])
        facts = catalog.stream_fact_payment(spark, folder, target, max_gap=4000 * DAY, delay=4000 * DAY)
    assert rows_of(facts) == rows_of(catalog.fact_payment(spark, source).select(*facts.columns))
    assert payment_facts.late_rows(spark, target, "payments").isEmpty()


def test_late_rows_are_kept_aside(spark, scratch_dir):
    folder, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(folder)
    src = source_folder(spark, data_dir("sf0.001"), folder)
    payments, rentals = sorted(set(src.payment.collect())), sorted(src.rental.collect())
    copies = {c.inventory_id: c.film_id for c in src.inventory.collect()}
    gap, delay = 3 * DAY, 20 * DAY
    newest, counted, known, late = {}, {}, {}, {"payments": set(), "rentals": set()}
    for number in range(3):
        # Ids mix old and new dates over all batches; a third of the payments come again.
        new = {"payment": payments[number::3] + payments[:number * 40], "rental": rentals[(number + 1) % 3::3]}
        if number < 2:
            middle = sorted(p.payment_date for p in payments)[len(payments) * (number + 1) // 3]
            new["payment"] = [p for p in new["payment"] if p.payment_date < middle]
        for name, rows in new.items():
            arrive(spark, folder, name, rows)
        facts = catalog.stream_fact_payment(spark, folder, target, max_gap=gap, delay=delay)
        for p in new["payment"]:
            if p.payment_id not in counted and p not in late["payments"]:
                in_time = "payment" not in newest or p.payment_date >= newest["payment"] - delay
                counted.update({p.payment_id: p}) if in_time else late["payments"].add(p)
        for r in new["rental"]:
            in_time = "rental" not in newest or r.rental_date >= newest["rental"] - delay
            known.update({r.rental_id: r}) if in_time else late["rentals"].add(r)
        for name, date in (("payment", "payment_date"), ("rental", "rental_date")):
            newest[name] = max([getattr(r, date) for r in new[name]] + ([newest[name]] if name in newest else []))

        def fact(p):
            r = known.get(p.rental_id)
            copy = r.inventory_id if r and abs(r.rental_date - p.payment_date) <= gap else None
            return (p.payment_id, p.customer_id, p.staff_id, p.rental_id, copy, copies.get(copy), p.amount, p.payment_date)

        assert sorted(map(repr, map(tuple, facts.collect()))) == sorted(repr(fact(p)) for p in counted.values())
        for name, rows in late.items():
            assert rows_of(payment_facts.late_rows(spark, target, name)) == sorted(map(repr, rows))
    assert late["payments"] and late["rentals"]
