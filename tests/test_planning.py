"""Planning reports against brute force over generated rentals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelhouse import catalog
from reelhouse.sources.tables import RentalSource
from reelhouse.sources.writers import read_output
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", FOLDERS)
def test_stockouts_equal_a_minute_by_minute_count(spark, scale):
    src = RentalSource(spark, data_dir(scale))
    first, until = dt.datetime(2022, 1, 1), dt.datetime(2022, 8, 1)
    copies, spans = defaultdict(set), defaultdict(list)
    for r in src.inventory.collect():
        copies[r.film_id, r.store_id].add(r.inventory_id)
    for r in src.rental.collect():
        begin, end = max(r.rental_date, first), min(r.return_date or until, until)
        if begin < end:
            spans[r.inventory_id].append((begin, end))
    got = {(r.film_id, r.store_id): r for r in catalog.film_stockouts(spark, data_dir(scale)).collect()}
    assert set(got) == set(copies)
    for key, owned in list(copies.items())[:150]:
        times = sorted({t for c in owned for span in spans[c] for t in span})
        peak, periods, length, before = 0, 0, dt.timedelta(), False
        for now, after in zip(times, times[1:]):
            out = sum(any(b <= now < e for b, e in spans[c]) for c in owned)
            peak, full = max(peak, out), out == len(owned)
            periods += full and not before
            length += (after - now) * full
            before = full
        r = got[key]
        assert (r.copies, r.peak_out, r.stockouts) == (len(owned), peak, periods)
        assert r.days_without_stock == pytest.approx(length / dt.timedelta(days=1))


@pytest.mark.parametrize("scale", FOLDERS)
def test_history_replays_all_versions(spark, scale):
    src = RentalSource(spark, data_dir(scale))
    versions = defaultdict(dict)
    for table in (src.rental_updates, src.rental):
        for r in table.collect():
            versions[r.rental_id][r.last_update] = (r.rental_date, r.inventory_id, r.customer_id, r.return_date, r.staff_id)
    want = set()
    for rental, by_time in versions.items():
        states = []
        for at in sorted(by_time):
            if not states or states[-1][1] != by_time[at]:
                states.append((at, by_time[at]))
        for i, (at, state) in enumerate(states):
            until = states[i + 1][0] if i + 1 < len(states) else None
            want.add((rental, i + 1, *state, at, until, until is None))
    got = [tuple(r) for r in catalog.rental_history(spark, data_dir(scale)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_affinity_equals_plain_sums(spark):
    folder = data_dir("sf0.001")
    src = RentalSource(spark, folder)
    film = {r.inventory_id: r.film_id for r in src.inventory.collect()}
    names = {r.category_id: r.name for r in src.category.collect()}
    links = defaultdict(list)
    for r in src.film_category.collect():
        if r.category_id in names:
            links[r.film_id].append(r.category_id)
    draws = defaultdict(Counter)
    for r in src.rental.collect():
        draws[r.customer_id].update(links[film.get(r.inventory_id)])
    total = sum((c for c in draws.values()), Counter())
    share = {c: n / total.total() for c, n in total.items()}
    want = {}
    for a, b in combinations(sorted(share), 2):
        both = sum(c[a] > 0 and c[b] > 0 for c in draws.values())
        chance = sum(1 - (1 - share[a]) ** n - (1 - share[b]) ** n + (1 - share[a] - share[b]) ** n for n in (c.total() for c in draws.values()))
        if both > chance:
            want[a, b] = both, chance
    got = {(r.category_id_a, r.category_id_b): r for r in catalog.category_affinity(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (both, chance) in want.items():
        assert got[key].customers_both == both and got[key].expected == pytest.approx(chance)
        assert (got[key].category_a, got[key].category_b) == (names[key[0]], names[key[1]])


@pytest.mark.parametrize("scale", FOLDERS)
def test_payments_keep_the_state_they_were_made_in(spark, scale):
    src = RentalSource(spark, data_dir(scale))
    states, films = defaultdict(list), {r.inventory_id: r.film_id for r in src.inventory.collect()}
    for r in catalog.rental_history(spark, data_dir(scale)).collect():
        states[r.rental_id].append(r)
    want = set()
    for p in set(src.payment.collect()):
        then = [s for s in states[p.rental_id] if s.valid_from <= p.payment_date and (s.valid_to is None or p.payment_date < s.valid_to)]
        version, copy, back = (then[0].version, then[0].inventory_id, then[0].return_date) if then else (None, None, None)
        want.add((p.payment_id, p.customer_id, p.staff_id, p.rental_id, version, copy, back, films.get(copy), p.amount, p.payment_date))
    got = catalog.payment_facts_as_paid(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(w[4] is None for w in want) and any(w[4] for w in want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfers_serve_as_many_stores_as_they_can(spark, scale):
    src = RentalSource(spark, data_dir(scale))
    out = {r.inventory_id for r in src.rental.collect() if r.return_date is None}
    home = {r.inventory_id: (r.film_id, r.store_id) for r in src.inventory.collect()}
    owned, shelf = Counter(home.values()), Counter(k for i, k in home.items() if i not in out)
    short, spare = Counter(), Counter()
    for film, store in owned:
        short[film] += not shelf[film, store]
        spare[film] += max(shelf[film, store] - 1, 0)
    moves = catalog.copy_transfers(spark, data_dir(scale)).collect()
    assert len({m.inventory_id for m in moves}) == len({(m.film_id, m.to_store_id) for m in moves}) == len(moves) > 0
    assert Counter(m.film_id for m in moves) == +Counter({f: min(n, spare[f]) for f, n in short.items()})
    given = Counter((m.film_id, m.from_store_id) for m in moves)
    assert all(shelf[key] > n for key, n in given.items())
    for m in moves:
        assert home[m.inventory_id] == (m.film_id, m.from_store_id) and m.inventory_id not in out
        assert owned[m.film_id, m.to_store_id] and not shelf[m.film_id, m.to_store_id]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommended_films_are_rented_later(spark, scale):
    src, as_of = RentalSource(spark, data_dir(scale)), dt.datetime(2022, 7, 1)
    films = {r.film_id for r in src.film.select("film_id").collect()}
    film = {r.inventory_id: r.film_id for r in src.inventory.collect() if r.film_id in films}
    before, after, popular = defaultdict(set), set(), Counter()
    for r in src.rental.collect():
        if r.inventory_id in film:
            if r.rental_date < as_of:
                before[r.customer_id].add(film[r.inventory_id])
                popular[film[r.inventory_id]] += 1
            else:
                after.add((r.customer_id, film[r.inventory_id]))
    offers = defaultdict(list)
    for r in sorted(catalog.film_recommendations(spark, data_dir(scale)).collect(), key=lambda r: r["rank"]):
        offers[r.customer_id].append((r["rank"], r.film_id, r.score))
    order = sorted(popular, key=lambda f: (-popular[f], f))
    plain = [(c, f) for c, seen in before.items() for f in [f for f in order if f not in seen][:10]]
    for customer, seen in before.items():
        ranks, offered, scores = zip(*offers[customer]) if len(seen) < len(popular) else ((), (), ())
        assert ranks == tuple(range(1, min(10, len(popular) - len(seen)) + 1))
        assert len(set(offered)) == len(offered) and not seen & set(offered) and set(offered) <= popular.keys()
        assert list(scores) == sorted(scores, reverse=True)
    assert offers.keys() <= before.keys()
    hits = sum((c, f) in after for c, some in offers.items() for _, f, _ in some)
    assert 2 * hits >= sum(pair in after for pair in plain)


@pytest.mark.parametrize("scale", FOLDERS)
def test_forecast_beats_last_week_repeated(spark, scale):
    src, as_of = RentalSource(spark, data_dir(scale)), dt.date(2022, 7, 1)
    store = {c.inventory_id: c.store_id for c in src.inventory.collect()}
    took_place = Counter((store[r.inventory_id], r.rental_date.date()) for r in src.rental.collect() if r.inventory_id in store)
    rows = catalog.rental_forecast(spark, data_dir(scale)).collect()
    days = [as_of + dt.timedelta(days=i) for i in range(28)]
    assert sorted((r.store_id, r.day) for r in rows) == [(s, d) for s in sorted(set(store.values())) for d in days]
    assert all(r.expected_rentals >= 0 for r in rows)
    last_week = lambda r: took_place[r.store_id, r.day - dt.timedelta(days=7 * ((r.day - as_of).days // 7 + 1))]
    error = lambda guess: sum((guess(r) - took_place[r.store_id, r.day]) ** 2 for r in rows)
    assert error(lambda r: r.expected_rentals) <= 0.75 * error(last_week)


@pytest.mark.parametrize("scale", FOLDERS)
def test_profiles_count_every_column(spark, scale):
    folder = data_dir(scale)
    rows = {(r.table_name, r.column_name): r for r in catalog.profile_tables(spark, folder).collect()}
    assert {t for t, _ in rows} == {name.removesuffix(".parquet") for name in os.listdir(folder)}
    for name in ("film", "rental", "renter", "extract_lines"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        held = table.collect()
        for i, field in enumerate(table.schema):
            got, values = rows[name, field.name], [repr(r[i]) for r in held if r[i] is not None]
            assert (got.position, got.type, got.rows, got.nulls) == (i + 1, field.dataType.simpleString(), len(held), len(held) - len(values))
            assert abs(got.distinct_values - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_warehouse_from_extracts_equals_that_from_tables(spark):
    folder = data_dir("sf0.001")
    extracts, target = (tempfile.mkdtemp(prefix="reelhouse-fx-") for _ in range(2))
    catalog.export_extracts(spark, folder, target=extracts)
    report = {(r.stage, r.name): r.rows for r in catalog.warehouse_from_extracts(spark, extracts, target=target).collect()}
    for name in ("dim_inventory", "dim_staff", "dim_customer", "dim_films", "fact_rental", "fact_payment"):
        want, got = getattr(catalog, name)(spark, folder), read_output(spark, f"{target}/{name}")
        assert report["output", name] == want.count()
        assert got.dtypes == want.dtypes
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_warehouse_from_extracts_names_what_is_missing(spark, tmp_path):
    (tmp_path / "film").mkdir()
    with pytest.raises(ValueError, match="rental"):
        catalog.warehouse_from_extracts(spark, str(tmp_path), target=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
