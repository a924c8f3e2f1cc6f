"""Operational analytics over rentals, payments and stock.

Patterns used throughout:

* payments are de-duplicated once, on a key that a following aggregate reuses;
* facts are aggregated down to the grain of the next join before joining
  (rental -> copy -> film -> category/store), so joins move small frames;
* per-customer work is an aggregate with a map-side partial step, never a
  window or collect over one customer's raw rows;
* top-k per group is a ranked window whose limit Spark applies before the
  shuffle (window group limit), so a heavy store does not flood one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.functions.money import LATE_FEE_PER_DAY, whole_days
from reelhouse.functions.text import STOP_WORDS, full_name, tokens
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.operators.intervals import union_length_sliced
from reelhouse.operators.partitions import tasks_for
from reelhouse.operators.stock import open_rentals, with_in_stock
from reelhouse.plans import reports, routines
from reelhouse.plans.warehouse import CALENDAR_END, CALENDAR_START, dates_between
from reelhouse.sources.tables import RentalSource

# The span of rental activity the utilisation report measures, half-open.
ACTIVITY_START = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
ACTIVITY_END = dt.datetime(2022, 8, 1, tzinfo=dt.timezone.utc)
# Slice width for interval unions: a week keeps most rentals in one or two pieces.
SLICE_DAYS = 7


def _dec(c: F.Column, p: int = 15) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(f"decimal({p},2)")


def actor_revenue(src: RentalSource) -> DataFrame:
    """Revenue of each actor's films: every payment counts in full for every cast member."""
    per_film = reports.paid_per_film(src, require_film=False)
    cast = src.film_actor.select("actor_id", "film_id")
    revenue = cast.join(per_film, "film_id", "inner").groupBy("actor_id").agg(F.sum("amount").alias("revenue"))
    films = cast.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    return (
        src.actor.select("actor_id", "first_name", "last_name")
        .join(films, "actor_id", "left")
        .join(revenue, "actor_id", "left")
        .select(
            "actor_id", "first_name", "last_name",
            F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
            _dec(F.col("revenue")).alias("revenue"),
        )
    )


def late_return_rate_by_store(src: RentalSource) -> DataFrame:
    """Share of returned rentals that came back after their due date, per store."""
    copies = routines.priced_copies(src).join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id", "inner"
    )
    r = src.rental.where(F.col("return_date").isNotNull()).select("inventory_id", "rental_date", "return_date")
    late = dates.elapsed_micros("rental_date", "return_date") > F.col("rental_duration").cast("long") * F.lit(
        dates.MICROS_PER_DAY
    )
    return (
        r.join(copies, "inventory_id", "inner")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("returned"), F.count_if(late).alias("late"))
        .withColumn("late_rate", F.col("late") / F.col("returned"))
    )


def staff_monthly_activity(src: RentalSource) -> DataFrame:
    """Rentals handled and payments taken per staff id and UTC month."""
    rentals = src.rental.groupBy("staff_id", dates.month_start("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals")
    )
    pays = (
        distinct_payments(src.payment)
        .groupBy("staff_id", dates.month_start("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    return rentals.join(pays, ["staff_id", "month"], "full").select(
        "staff_id", "month",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        _dec(F.col("amount")).alias("amount"),
    )


def copy_utilization(
    src: RentalSource, start: dt.datetime = ACTIVITY_START, end: dt.datetime = ACTIVITY_END
) -> DataFrame:
    """Per copy, the share of the span during which at least one rental had it out.

    Rental intervals are clipped to the span and cut into week slices; the
    union is measured per copy and week and summed, so one heavily rented
    copy is spread over many tasks.
    """
    lo, hi = dates.ts_literal(start), dates.ts_literal(end)
    span_days = (end - start).total_seconds() / 86400.0
    r = src.rental.select(
        "inventory_id",
        F.greatest(F.col("rental_date"), lo).alias("s"),
        F.least(F.coalesce(F.col("return_date"), hi), hi).alias("e"),
    )
    origin = int(start.timestamp() * 1_000_000)
    out = union_length_sliced(r, "inventory_id", "s", "e", origin, SLICE_DAYS * dates.MICROS_PER_DAY)
    counts = src.rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    days = F.coalesce(F.col("micros"), F.lit(0)) / F.lit(float(dates.MICROS_PER_DAY))
    return (
        src.inventory.select("inventory_id")
        .join(counts, "inventory_id", "left")
        .join(out, "inventory_id", "left")
        .select(
            "inventory_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            days.cast("double").alias("days_out"),
            (days / F.lit(span_days)).cast("double").alias("utilization"),
        )
    )


def never_rented_copies(src: RentalSource) -> DataFrame:
    """Copies that appear in no rental."""
    return src.inventory.select("inventory_id", "film_id", "store_id").join(
        src.rental.select("inventory_id"), "inventory_id", "left_anti"
    )


def films_missing_cast_or_category(src: RentalSource) -> DataFrame:
    """Films lacking a known actor or a known category, which the film list leaves out."""
    with_cast = (
        src.film_actor.select("actor_id", "film_id")
        .join(src.actor.select("actor_id"), "actor_id", "left_semi")
        .select("film_id").distinct().withColumn("has_cast", F.lit(True))
    )
    with_cat = (
        src.film_category.select("film_id", "category_id")
        .join(src.category.select("category_id"), "category_id", "left_semi")
        .select("film_id").distinct().withColumn("has_category", F.lit(True))
    )
    return (
        src.film.select("film_id", "title")
        .join(with_cast, "film_id", "left")
        .join(with_cat, "film_id", "left")
        .select(
            "film_id", "title",
            F.coalesce("has_cast", F.lit(False)).alias("has_cast"),
            F.coalesce("has_category", F.lit(False)).alias("has_category"),
        )
        .where(~F.col("has_cast") | ~F.col("has_category"))
    )


def search_terms(spark: SparkSession, terms: list[str]) -> list[str]:
    """Lower-cased search tokens of the given words, stop words removed, in first-seen order.

    The words pass the same expression as the films' texts.
    """
    found = spark.range(1).select(F.array_distinct(tokens(*map(F.lit, terms)))).first()[0] if terms else []
    return [t for t in found if t not in STOP_WORDS]


def fulltext_vector(src: RentalSource) -> DataFrame:
    """Search terms of title and description with their 1-based word positions, stop words dropped."""
    toks = src.film.select("film_id", F.posexplode(tokens(F.col("title"), F.col("description"))).alias("p", "term"))
    return (
        toks.where(~F.col("term").isin(*STOP_WORDS))
        .groupBy("film_id", "term")
        .agg(F.array_sort(F.collect_list((F.col("p") + 1).cast("int"))).alias("positions"))
    )


def title_search(src: RentalSource, terms: list[str]) -> DataFrame:
    """Films whose title and description hold every search term; ``matches`` counts the hits.

    Runs per film row with array functions, so it needs no shuffle.  The
    tokens are computed once per film: the test and the count run inside one
    generator over the token array, which the optimizer does not split back
    into separate tokenisations.
    """
    wanted = search_terms(src.spark, terms)
    f = src.film.select("film_id", "title", tokens(F.col("title"), F.col("description")).alias("_tok"))
    if not wanted:
        return f.where(F.lit(False)).select("film_id", "title", F.lit(0).cast("bigint").alias("matches"))
    want = F.array(*[F.lit(w) for w in wanted])
    hit = F.struct(
        F.col("film_id").alias("film_id"),
        F.col("title").alias("title"),
        F.size(F.filter(F.col("_tok"), lambda t: F.array_contains(want, t))).cast("bigint").alias("matches"),
        F.size(F.array_intersect(want, F.col("_tok"))).alias("_found"),
    )
    found = F.filter(F.array(hit), lambda h: h["_found"] == F.lit(len(wanted)))
    return f.select(F.inline(found)).select("film_id", "title", "matches")


def revenue_by_rating(src: RentalSource) -> DataFrame:
    """Rentals and revenue per stored film rating; NULL and unlisted ratings form their own groups."""
    paid = reports.paid_per_rental(src).select("rental_id", "amount")
    per_copy = (
        src.rental.select("rental_id", "inventory_id")
        .join(paid, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("amount").alias("revenue"))
    )
    film = src.film.select("film_id", "rating")
    return (
        per_copy.join(src.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
        .join(film, "film_id", "inner")
        .groupBy("rating")
        .agg(F.sum("rentals").cast("bigint").alias("rentals"), _dec(F.sum("revenue")).alias("revenue"))
    )


def rental_cohort_retention(src: RentalSource) -> DataFrame:
    """Share of each first-rental cohort renting again in each later month."""
    active = src.rental.select("customer_id", dates.month_start("rental_date").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohort, "customer_id", "inner")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("renters"))
        .join(sizes, "cohort", "inner")
        .select(
            "cohort", "month",
            dates.months_between_starts("cohort", "month").alias("months_since"),
            "renters", "cohort_size",
            (F.col("renters") / F.col("cohort_size")).alias("retention"),
        )
    )


def monthly_sales_by_store(src: RentalSource) -> DataFrame:
    """Payments and sales per owning store and UTC month; unattributed payments under NULL."""
    p = distinct_payments(src.payment, cluster_by="rental_id")
    per_rental_month = p.groupBy("rental_id", dates.month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    copy_store = src.rental.select("rental_id", "inventory_id").join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id", "inner"
    )
    return (
        per_rental_month.join(copy_store.select("rental_id", "store_id"), "rental_id", "left")
        .groupBy("store_id", "month")
        .agg(F.sum("n").cast("bigint").alias("payments"), _dec(F.sum("amt")).alias("amount"))
    )


def monthly_sales_by_category(src: RentalSource) -> DataFrame:
    """Sales per category name and UTC month; a film in two categories counts in both."""
    p = distinct_payments(src.payment, cluster_by="rental_id")
    per_rental_month = p.groupBy("rental_id", dates.month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    per_film_month = (
        per_rental_month.join(src.rental.select("rental_id", "inventory_id"), "rental_id", "inner")
        .repartition(tasks_for(src.payment), "inventory_id")
        .join(src.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
        .groupBy("film_id", "month")
        .agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    )
    category = src.category.select("category_id", F.col("name").alias("category"))
    links = src.film_category.select("film_id", "category_id").join(category, "category_id", "inner")
    return (
        per_film_month.join(links, "film_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("n").cast("bigint").alias("payments"), _dec(F.sum("amt")).alias("amount"))
    )


def daily_rental_activity(src: RentalSource) -> DataFrame:
    """Rentals started, copies returned and payments per calendar day of the date dimension."""
    days = dates_between(src.spark, CALENDAR_START, CALENDAR_END)
    started = src.rental.groupBy(F.to_date("rental_date").alias("fdate")).agg(F.count(F.lit(1)).alias("rentals"))
    returned = (
        src.rental.where(F.col("return_date").isNotNull())
        .groupBy(F.to_date("return_date").alias("fdate"))
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    paid = (
        distinct_payments(src.payment)
        .groupBy(F.to_date("payment_date").alias("fdate"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        days.join(started, "fdate", "left")
        .join(returned, "fdate", "left")
        .join(paid, "fdate", "left")
        .select(
            dates.date_key("fdate").alias("date_id"),
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            _dec(F.col("amount")).alias("amount"),
        )
    )


def overdue_rentals(src: RentalSource, as_of) -> DataFrame:
    """Open rentals past their due date at ``as_of``, with name, phone and title for follow-up."""
    t = dates.ts_literal(dates.to_utc_datetime(as_of))
    film = src.film.select("film_id", "title", "rental_duration")
    due = dates.plus_days("rental_date", "rental_duration")
    late = (
        open_rentals(src.rental)
        .select("rental_id", "customer_id", "inventory_id", "rental_date")
        .join(src.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
        .join(film, "film_id", "inner")
        .withColumn("due_date", due)
        .where(F.col("due_date") < t)
    )
    contact = src.renter.select(
        "customer_id", full_name("first_name", "last_name").alias("name"), "address_id"
    ).join(src.address.select("address_id", "phone"), "address_id", "left")
    return late.join(contact, "customer_id", "left").select(
        "rental_id", "customer_id", "name", "phone", "title", "due_date",
        whole_days(dates.elapsed_micros("due_date", t)).alias("days_overdue"),
    )


def unpaid_rentals(src: RentalSource) -> DataFrame:
    """Returned rentals with no payment row of any amount or date."""
    return (
        src.rental.where(F.col("return_date").isNotNull())
        .select("rental_id", "customer_id", "rental_date", "return_date")
        .join(src.payment.select("rental_id"), "rental_id", "left_anti")
    )


def payment_reconciliation(src: RentalSource) -> DataFrame:
    """Per rental, the charge (rate plus whole late days) against what was paid."""
    charged = routines.charged_rentals(src)
    charge = (
        F.col("rental_rate").cast("decimal(15,2)")
        + (whole_days(F.col("overdue_us")).cast("decimal(13,0)") * F.lit(LATE_FEE_PER_DAY).cast("decimal(3,2)"))
    ).cast("decimal(15,2)")
    paid = reports.paid_per_rental(src)
    out = charged.select("rental_id", "customer_id", charge.alias("charge")).join(paid, "rental_id", "left")
    p = _dec(F.col("amount"))
    return out.select(
        "rental_id", "customer_id", "charge", p.alias("paid"),
        (p - F.col("charge")).cast("decimal(15,2)").alias("difference"),
        F.when(F.col("payments").isNull(), "unpaid")
        .when(p == F.col("charge"), "paid")
        .when(p > F.col("charge"), "over")
        .otherwise("under")
        .alias("status"),
    )


def customer_lifetime_value(src: RentalSource) -> DataFrame:
    """Per customer: rentals, first and last rental, payments, total and average paid."""
    rentals = src.rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = (
        src.payment.dropDuplicates(["customer_id", "payment_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"))
    )
    total = _dec(F.col("total"))
    return (
        src.renter.select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            "first_rental", "last_rental",
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            total.alias("total_paid"),
            F.when(F.col("payments") > 0, total.cast("double") / F.col("payments")).alias("avg_payment"),
        )
    )


def film_popularity(src: RentalSource) -> DataFrame:
    """Per film: copies owned, times rented and revenue taken."""
    paid = reports.paid_per_rental(src).select("rental_id", "amount")
    per_copy = (
        src.rental.select("rental_id", "inventory_id")
        .join(paid, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("amount").alias("revenue"))
    )
    per_film = (
        src.inventory.select("inventory_id", "film_id")
        .join(per_copy, "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("rentals").alias("rentals"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return src.film.select("film_id", "title").join(per_film, "film_id", "left").select(
        "film_id", "title",
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        _dec(F.col("revenue")).alias("revenue"),
    )


def store_stock_summary(src: RentalSource) -> DataFrame:
    """Per store: copies, on the shelf, out, and distinct films."""
    inv = with_in_stock(src.inventory.select("inventory_id", "film_id", "store_id"), src.rental)
    return inv.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if("in_stock").alias("in_stock"),
        F.count_if(~F.col("in_stock")).alias("out"),
        F.countDistinct("film_id").alias("films"),
    )


def film_availability_by_store(src: RentalSource) -> DataFrame:
    """Per film and store: copies owned and copies on the shelf now."""
    inv = with_in_stock(src.inventory.select("inventory_id", "film_id", "store_id"), src.rental)
    return inv.groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("in_stock").alias("available")
    )


def top_films_by_store(src: RentalSource, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each store, ties broken by film id."""
    counts = (
        src.rental.select("inventory_id")
        .join(src.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id", "inner")
        .groupBy("store_id", "film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    w = Window.partitionBy("store_id").orderBy(F.desc("rentals"), F.asc("film_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(src.film.select("film_id", "title"), "film_id", "left").select(
        "store_id", "rank", "film_id", "title", "rentals"
    )


def rentals_by_weekday_hour(src: RentalSource) -> DataFrame:
    """Rental counts by UTC weekday (Monday 0) and hour."""
    return src.rental.groupBy(
        F.weekday("rental_date").alias("dow"), F.hour("rental_date").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rentals"))


def _returned_days_per_film(src: RentalSource) -> DataFrame:
    return (
        src.rental.where(F.col("return_date").isNotNull())
        .select("inventory_id", dates.elapsed_days("rental_date", "return_date").alias("days"))
        .join(src.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
    )


def _known_film_categories(src: RentalSource) -> DataFrame:
    category = src.category.select("category_id", F.col("name").alias("category"))
    return src.film_category.select("film_id", "category_id").join(category, "category_id", "inner")


def rental_duration_by_category(src: RentalSource) -> DataFrame:
    """Returned rentals, mean and longest days rented per category name."""
    per_film = _returned_days_per_film(src).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("days").alias("s"), F.max("days").alias("m")
    )
    return (
        per_film.join(_known_film_categories(src), "film_id", "inner")
        .groupBy("category")
        .agg(F.sum("n").alias("returned"), F.sum("s").alias("s"), F.max("m").alias("max_days"))
        .select("category", F.col("returned").cast("bigint"), (F.col("s") / F.col("returned")).alias("avg_days"), "max_days")
    )


def approx_rental_duration_quantiles(src: RentalSource, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days rented per category name."""
    return (
        _returned_days_per_film(src)
        .join(_known_film_categories(src), "film_id", "inner")
        .groupBy("category")
        .agg(F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"))
        .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_renters_by_month(src: RentalSource, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct customers renting per owning store and UTC month.

    Each group has one HyperLogLog sketch, merged map-side, so the shuffle carries
    sketches and not customers.  Sketches of small groups are all but exact; with
    14 bits those of large groups are off by about 1%.
    """
    rented = src.rental.select("inventory_id", "customer_id", dates.month_start("rental_date").alias("month")).join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id", "inner"
    )
    renters = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(sketch_bits)))
    return rented.groupBy("store_id", "month").agg(renters.cast("double").alias("renters"))


def copies_out_twice(src: RentalSource) -> DataFrame:
    """Copies claimed by two or more open rentals, with the customers involved."""
    return (
        open_rentals(src.rental)
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("open_rentals"), F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
        .where(F.col("open_rentals") >= 2)
    )


def store_daily_cash_up(src: RentalSource) -> DataFrame:
    """Per store and UTC day: money taken at the store's tills against money for its own copies.

    ``taken`` counts distinct payments by staff of the store (the staff
    member's store_id); ``earned`` counts payments whose rental's copy the
    store owns.  The two differ when customers pay at another store; the
    difference is what the stores owe each other that day.
    """
    pays = distinct_payments(src.payment).select(
        "payment_id", "staff_id", "rental_id", "amount", F.to_date("payment_date").alias("day")
    )
    staff_store = src.staff.select("staff_id", F.col("store_id").alias("till_store"))
    taken = (
        pays.join(staff_store, "staff_id", "inner")
        .groupBy(F.col("till_store").alias("store_id"), "day")
        .agg(F.count(F.lit(1)).alias("taken_payments"), F.sum("amount").alias("taken"))
    )
    owner = src.rental.select("rental_id", "inventory_id").join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id", "inner"
    )
    earned = (
        pays.groupBy("rental_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
        .join(owner.select("rental_id", "store_id"), "rental_id", "inner")
        .groupBy("store_id", "day")
        .agg(F.sum("n").alias("earned_payments"), F.sum("amt").alias("earned"))
    )
    return taken.join(earned, ["store_id", "day"], "full").select(
        "store_id", "day",
        F.coalesce("taken_payments", F.lit(0)).cast("bigint").alias("taken_payments"),
        _dec(F.col("taken")).alias("taken"),
        F.coalesce("earned_payments", F.lit(0)).cast("bigint").alias("earned_payments"),
        _dec(F.col("earned")).alias("earned"),
        (_dec(F.col("taken")) - _dec(F.col("earned"))).cast("decimal(15,2)").alias("difference"),
    )


def customer_churn_risk(
    src: RentalSource, first_month: dt.date = dt.date(2022, 1, 1), months: int = 7, ratio: float = 0.5
) -> DataFrame:
    """Customers whose rentals in a month fell below ``ratio`` times their trailing three-month mean.

    Every renter gets every month of the span (months without rentals count
    0); months with fewer than three earlier months in the span are not
    judged.  The trailing mean is a window over each customer's monthly
    counts, at most ``months`` rows per customer, so no customer's raw
    rentals are ever gathered in one place.
    """
    from reelhouse.functions.dates import add_months

    first = F.lit(first_month)
    last = F.lit(add_months(first_month, months - 1))
    end = dates.ts_literal(dt.datetime.combine(add_months(first_month, months), dt.time()))
    start = dates.ts_literal(dt.datetime.combine(first_month, dt.time()))
    counts = (
        src.rental.where((F.col("rental_date") >= start) & (F.col("rental_date") < end))
        .groupBy("customer_id", dates.month_start("rental_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    grid = src.renter.select(
        "customer_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    monthly = grid.join(counts, ["customer_id", "month"], "left").select(
        "customer_id", "month", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals")
    )
    trailing = monthly.select(
        "*",
        F.avg("rentals").over(w.rowsBetween(-3, -1)).alias("trailing_avg"),
        F.count(F.lit(1)).over(w.rowsBetween(-3, -1)).alias("_prior"),
    )
    return trailing.where(
        (F.col("_prior") == 3) & (F.col("trailing_avg") > 0) & (F.col("rentals") < F.lit(ratio) * F.col("trailing_avg"))
    ).select("customer_id", "month", "rentals", F.col("trailing_avg").cast("double").alias("trailing_avg"))


def inventory_rebalancing(src: RentalSource) -> DataFrame:
    """Films to move between stores: all copies out in some stores, two or more idle in others.

    Built on the per film and store availability, so each film's group holds
    at most one entry per store that owns the film.  ``spare_copies`` counts
    the copies beyond one on the shelf in the spare stores, the copies that
    can move without emptying a shelf.
    """
    avail = film_availability_by_store(src)
    short = F.when(F.col("available") == 0, F.col("store_id"))
    spare = F.when(F.col("available") >= 2, F.col("store_id"))
    per_film = avail.groupBy("film_id").agg(
        F.array_sort(F.collect_list(short)).alias("short_stores"),
        F.array_sort(F.collect_list(spare)).alias("spare_stores"),
        F.sum(F.when(F.col("available") >= 2, F.col("available") - 1).otherwise(0)).cast("bigint").alias("spare_copies"),
    )
    return per_film.where((F.size("short_stores") > 0) & (F.size("spare_stores") > 0))
