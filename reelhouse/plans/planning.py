"""Reports for planning stock and shelves, and the history behind past reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.operators.stock import with_in_stock
from reelhouse.sources.tables import RentalSource

STATE = ["rental_date", "inventory_id", "customer_id", "return_date", "staff_id"]


def rental_history(src: RentalSource) -> DataFrame:
    """Every state of each rental with the time span in which it held."""
    return rental_states(src.rental, src.rental_updates)


def rental_states(rental: DataFrame, rental_updates: DataFrame) -> DataFrame:
    """The states that stored rentals and their changes went through.

    A version that repeats the state before it, but for ``last_update``, continues it.
    Where the stored row and a change have the same time, the stored row counts.
    """
    stored = rental.select("rental_id", "last_update", *STATE, F.lit(0).alias("_from"))
    fed = rental_updates.select("rental_id", "last_update", *STATE, F.lit(1).alias("_from"))
    versions = (
        stored.unionByName(fed)
        .groupBy("rental_id", "last_update")
        .agg(F.min_by(F.struct(*STATE), "_from").alias("state"))
    )
    in_time = Window.partitionBy("rental_id").orderBy("last_update")
    before, first = F.lag("state").over(in_time), F.row_number().over(in_time) == 1
    states = versions.withColumn("_new", first | ~F.col("state").eqNullSafe(before)).where("_new")
    until = F.lead("last_update").over(in_time)
    return states.select(
        "rental_id", F.row_number().over(in_time).alias("version"), *[F.col(f"state.{c}").alias(c) for c in STATE],
        F.col("last_update").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def film_stockouts(
    src: RentalSource, first: dt.date = dt.date(2022, 1, 1), until: dt.date = dt.date(2022, 8, 1)
) -> DataFrame:
    """Per film and store, how many copies were out at most, and when none was left.

    Rentals of one copy are joined to unbroken spans first, so a copy counts once.
    The spans' starts and ends then change the number of copies out; changes at one
    moment are summed, so a copy rented again as it comes back makes no break.
    """
    low, high = (dates.micros(dates.ts_literal(dt.datetime.combine(d, dt.time()))) for d in (first, until))
    out = src.rental.select(
        "inventory_id",
        F.greatest(dates.micros(F.col("rental_date")), low).alias("begin"),
        F.least(F.coalesce(dates.micros(F.col("return_date")), high), high).alias("end"),
    ).where("begin < end")
    by_copy = Window.partitionBy("inventory_id").orderBy("begin", "end")
    reached = F.max("end").over(by_copy.rowsBetween(Window.unboundedPreceding, -1))
    apart = out.withColumn("_new", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    spans = (
        apart.withColumn("_span", F.sum("_new").over(by_copy))
        .groupBy("inventory_id", "_span")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    )
    copies = src.inventory.select("inventory_id", "film_id", "store_id")
    keys = ["film_id", "store_id"]
    owned = copies.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    change = F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    ))
    changes = spans.join(copies, "inventory_id").select(*keys, change).groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy(*keys).orderBy("at")
    levels = (
        changes.withColumn("out", F.sum("change").over(in_time))
        .withColumn("next", F.lead("at").over(in_time))
        .join(owned, keys)
    )
    none_left = F.col("out") == F.col("copies")
    begins = none_left & (F.col("out") - F.col("change") != F.col("copies"))
    per_film = levels.groupBy(*keys).agg(
        F.max("out").alias("peak_out"), F.count_if(begins).alias("stockouts"), F.sum(F.when(none_left, F.col("next") - F.col("at"))).alias("us")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return owned.join(per_film, keys, "left").select(
        *keys, "copies", zero("peak_out"), zero("stockouts"),
        (F.coalesce("us", F.lit(0)) / F.lit(dates.MICROS_PER_DAY)).alias("days_without_stock"),
    )


def category_affinity(src: RentalSource) -> DataFrame:
    """Pairs of categories that share more customers than chance would give.

    Customers are reduced to their set of categories and their number of draws; pairs
    are formed once for each distinct set, not for each customer.
    """
    names = src.category.select("category_id", F.col("name").alias("category"))
    draws = (
        src.rental.select("customer_id", "inventory_id")
        .join(src.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(src.film_category.select("film_id", "category_id").join(names, "category_id"), "film_id")
    )
    counted = draws.groupBy("customer_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    customers = counted.groupBy("customer_id").agg(F.array_sort(F.collect_list("category_id")).alias("ids"), F.sum("n").alias("n"))
    sets = customers.groupBy("ids").agg(F.count(F.lit(1)).alias("customers"))
    pair = lambda a, b: F.struct(a.alias("category_id_a"), b.alias("category_id_b"))
    pairs_of = F.flatten(F.transform("ids", lambda a: F.transform(F.filter("ids", lambda b: b > a), lambda b: pair(a, b))))
    both = sets.select("customers", F.inline(pairs_of)).groupBy("category_id_a", "category_id_b").agg(F.sum("customers").alias("customers_both"))

    per_category = counted.groupBy("category_id").agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("draws"))
    sizes = customers.groupBy("n").agg(F.count(F.lit(1)).alias("of_size"))
    # One row for all customers: how many have made each number of draws.
    totals = sizes.agg(F.sum(F.col("n") * F.col("of_size")).alias("all_draws"), F.collect_list(F.struct("n", "of_size")).alias("sizes"))
    side = lambda s: per_category.join(names, "category_id").select(
        F.col("category_id").alias(f"category_id_{s}"), F.col("category").alias(f"category_{s}"),
        F.col("customers").alias(f"customers_{s}"), F.col("draws").alias(f"draws_{s}"), F.lit(1).alias(f"one_{s}"),
    )
    joined = both.join(side("a"), "category_id_a").join(side("b"), "category_id_b").join(totals.withColumn("one_a", F.lit(1)), "one_a")
    a, b = F.col("draws_a") / F.col("all_draws"), F.col("draws_b") / F.col("all_draws")
    meet = lambda n: 1 - F.pow(1 - a, n) - F.pow(1 - b, n) + F.pow(F.greatest(1 - a - b, F.lit(0.0)), n)
    expected = F.aggregate("sizes", F.lit(0.0), lambda total, s: total + s["of_size"] * meet(s["n"]))
    return (
        joined.withColumn("expected", expected)
        .where(F.col("customers_both") > F.col("expected"))
        .select(
            "category_id_a", "category_id_b", "category_a", "category_b", "customers_a", "customers_b",
            "customers_both", "expected", (F.col("customers_both") / F.col("expected")).alias("lift"),
        )
    )


def payment_facts_as_paid(src: RentalSource) -> DataFrame:
    """Each payment with the state in which its rental was when it was paid.

    States and payments of a rental are put in order of time, and each payment takes the
    last state before it, so a rental with many versions costs a sort and not a join of
    every payment with every state.  A payment made before the first state, or for an
    unknown rental, has none.
    """
    history = rental_history(src).select("rental_id", F.col("valid_from").alias("at"), F.struct("version", "inventory_id", "return_date").alias("state"))
    payments = distinct_payments(src.payment).select("rental_id", F.col("payment_date").alias("at"), F.struct("payment_id", "customer_id", "staff_id", "amount").alias("paid"))
    both = history.unionByName(payments, allowMissingColumns=True)
    # A state that begins as the payment is made counts already.
    in_time = Window.partitionBy("rental_id").orderBy("at", F.col("paid").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    facts = both.withColumn("then", F.last("state", ignorenulls=True).over(in_time)).where("paid is not null")
    facts = facts.select("rental_id", "paid.*", F.col("at").alias("payment_date"), "then.*")
    return facts.join(src.inventory.select("inventory_id", "film_id"), "inventory_id", "left").select(
        "payment_id", "customer_id", "staff_id", "rental_id", "version", "inventory_id", "return_date", "film_id", "amount", "payment_date"
    )


def copy_transfers(src: RentalSource) -> DataFrame:
    """Which copy moves from which store to which, so that stores with none left get one.

    A store gives away all copies on its shelf but one; each store whose copies are all out
    gets one.  Per film, spare copies and stores in need are numbered by running totals
    over the stores, and the same numbers meet.
    """
    stock = with_in_stock(src.inventory, src.rental).select("inventory_id", "film_id", "store_id", "in_stock")
    stores = stock.groupBy("film_id", "store_id").agg(F.count_if("in_stock").alias("here"))
    over_stores = Window.partitionBy("film_id").orderBy("store_id")
    spare = F.greatest(F.col("here") - 1, F.lit(0))
    giving = stores.withColumn("before", F.sum(spare).over(over_stores) - spare).where("here > 1").select("film_id", "store_id", "before")
    needing = stores.where("here = 0").select("film_id", F.col("store_id").alias("to_store_id"), F.row_number().over(over_stores).cast("long").alias("number"))
    on_shelf = Window.partitionBy("film_id", "store_id").orderBy("inventory_id")
    # The first copy on each shelf stays.
    copies = stock.where("in_stock").withColumn("place", F.row_number().over(on_shelf) - 1).where("place > 0")
    numbered = copies.join(giving, ["film_id", "store_id"]).withColumn("number", F.col("before") + F.col("place"))
    return numbered.join(needing, ["film_id", "number"]).select("inventory_id", "film_id", F.col("store_id").alias("from_store_id"), "to_store_id")


def rental_forecast(src: RentalSource, as_of: dt.date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected rentals of each store on `as_of` and the days after it.

    A store's own daily average over the last `weeks` weeks is spread over the week as the
    whole chain's rentals are, which steadies the weekdays of small stores.  Days without
    recorded rentals count as none; a store without any in these weeks expects none.
    """
    since, until = (dates.ts_literal(dt.datetime.combine(d, dt.time())) for d in (as_of - dt.timedelta(weeks=weeks), as_of))
    past = src.rental.where((F.col("rental_date") >= since) & (F.col("rental_date") < until))
    per_copy = past.groupBy("inventory_id", F.weekday("rental_date").alias("weekday")).agg(F.count("*").alias("n"))
    copies = src.inventory.select("inventory_id", "store_id")
    known = copies.join(per_copy, "inventory_id").groupBy("store_id", "weekday").agg(F.sum("n").alias("n"))
    stores = copies.select("store_id").distinct().join(known.groupBy("store_id").agg(F.sum("n").alias("own")), "store_id", "left")
    by_weekday = known.groupBy("weekday").agg(F.sum("n").alias("n"))
    # One row per weekday, so the window holds seven rows.
    shares = by_weekday.select("weekday", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    coming = F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days - 1)))).alias("day")
    expected = F.coalesce(F.col("own") * F.col("share") / F.lit(weeks), F.lit(0.0))
    return stores.select("store_id", "own", coming).withColumn("weekday", F.weekday("day")).join(shares, "weekday", "left").select(
        "store_id", "day", expected.alias("expected_rentals")
    )
