"""The stored daily sales against sums over everything known at the end of each day."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from reelhouse import catalog
from reelhouse.plans.snapshots import complete_runs
from reelhouse.sources.tables import RentalSource
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_day_equals_a_sum_over_all_payments(spark, scale, scratch_dir):
    folder, store = data_dir(scale), f"{scratch_dir}/store"
    src = RentalSource(spark, folder)
    films = {r.film_id for r in src.film.collect()}
    names = {r.category_id: r.name for r in src.category.collect()}
    categories, film = defaultdict(list), {r.inventory_id: r.film_id for r in src.inventory.collect() if r.film_id in films}
    for r in src.film_category.collect():
        if r.category_id in names:
            categories[r.film_id].append(names[r.category_id])
    versions = defaultdict(list)
    for r in catalog.rental_history(spark, folder).collect():
        versions[r.rental_id].append((r.valid_from, r.inventory_id))
    payments = set(src.payment.collect())

    def sales(day):
        end, totals = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), defaultdict(Decimal)
        for p in payments:
            known = [v for v in versions[p.rental_id] if v[0] < end]
            if p.payment_date < end and known:
                for name in categories[film.get(max(known)[1])]:
                    totals[name] += p.amount
        return {(day, name, total) for name, total in totals.items()}

    first, middle, last = dt.date(2022, 7, 1), dt.date(2022, 7, 9), dt.date(2022, 7, 20)
    for until in (first, middle, last, last):
        rows = catalog.sales_snapshot_by_day(spark, folder, first, until, store).collect()
        days = [first + dt.timedelta(days=i) for i in range((until - first).days + 1)]
        assert {tuple(r) for r in rows} == set().union(*map(sales, days)) and len(rows) == len(set(rows))
    assert complete_runs(spark, store) == [first, middle, last]
    # A run cut short has no mark of success: the one before it is still the latest.
    os.remove(f"{store}/through_{last}/_SUCCESS")
    assert complete_runs(spark, store) == [first, middle]
