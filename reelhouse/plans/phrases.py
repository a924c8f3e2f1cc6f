"""Phrase search over a stored index of the films' words and their positions.

The index holds, for each word and film, the positions at which the word stands.  It is
cut into parts by word and sorted within them, so that a search reads only the parts of
its own words.  A phrase starts from the places of its rarest word; its other words are
looked up around those places alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import STOP_WORDS, tokens
from reelhouse.operators.versioned import written
from reelhouse.plans.analytics import fulltext_vector
from reelhouse.session import work_dir
from reelhouse.sources.tables import RentalSource

# Parts of the index; also the most part numbers that a search collects.
PARTS = 256


def _saved(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _part(term: Column | str) -> Column:
    return F.pmod(F.hash(term), F.lit(PARTS))


def build_index(src: RentalSource, index: str) -> None:
    """Write the index: `index/words` in parts, then `index/counts`, the films of each word.

    Ranges of word and film spread a very frequent word over several files.
    """
    words = fulltext_vector(src).withColumn("part", _part("term"))
    ordered = words.repartitionByRange("part", "term", "film_id").sortWithinPartitions("part", "term", "film_id")
    overwrite = lambda rows: rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    overwrite(ordered).partitionBy("part").parquet(f"{index}/words")
    counts = src.spark.read.parquet(f"{index}/words").groupBy("term").agg(F.count("*").alias("films"))
    overwrite(counts).parquet(f"{index}/counts")


def searched_words(phrases: DataFrame) -> DataFrame:
    """The words of each distinct phrase but for stop words, with their distance from the first one.

    `words` is an array of (`term`, `distance`); phrases without such words are left out.
    """
    placed = F.transform(tokens(F.col("phrase")), lambda term, i: F.struct(term.alias("term"), i.alias("place")))
    searched = F.filter(placed, lambda w: ~w["term"].isin(*STOP_WORDS))
    found = phrases.select("phrase").distinct().withColumn("_found", searched).where(F.size("_found") > 0)
    from_first = lambda w: F.struct(w["term"].alias("term"), (w["place"] - F.col("_found")[0]["place"]).alias("distance"))
    return found.select("phrase", F.transform("_found", from_first).alias("words"))


def search(index: DataFrame, counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Films that hold each phrase, with the positions of its first searched word.

    Phrases that begin with the same words, rarest first, are followed together.  A place
    in a film is thus looked at once for each way in which phrases space their words, and
    not once for each phrase.
    """
    wanted = searched_words(phrases)
    each = wanted.select("phrase", F.inline("words"))
    parts = [r.part for r in each.select(_part("term").alias("part")).distinct().collect()]
    index = index.where(F.col("part").isin(parts))
    places = index.select("film_id", "term", F.explode("positions").alias("place"))

    folder, save = work_dir(phrases.sparkSession, "phrase_search"), lambda rows, name: _saved(rows, f"{folder}/{name}")
    # A word that no film holds has no count, so it comes first and its phrase finds nothing.
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("films", F.lit(0)).alias("films"), "distance", "term")))
    ordered = each.join(counts, "term", "left").groupBy("phrase").agg(ranked.alias("words")).select(
        "phrase", F.transform("words", lambda w: F.struct(w["term"].alias("term"), w["distance"].alias("distance"))).alias("words")
    )
    ordered = save(ordered, "phrases")
    longest = ordered.agg(F.max(F.size("words"))).first()[0] or 0
    if not longest:
        return phrases.sparkSession.createDataFrame([], "phrase string, film_id bigint, positions array<int>")

    # Each distinct beginning of a phrase gets a number, and is its parent with one more word.
    begun = ordered.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.slice("words", 1, n))).alias("words"))
    begun = save(begun.distinct().withColumn("node", F.monotonically_increasing_id()), "beginnings")
    parents = begun.select(F.col("words").alias("before"), F.col("node").alias("parent"))
    last = F.element_at("words", -1)
    steps = begun.withColumn("before", F.slice("words", 1, F.size("words") - 1)).join(parents, "before", "left")
    steps = save(steps.select("node", "parent", F.size("words").alias("n"), last["term"].alias("term"), last["distance"].alias("distance")), "steps")

    # `start` is where the phrase's first searched word would stand.
    leads = steps.where("n = 1").join(places, "term")
    found = [leads.select("node", "film_id", (F.col("place") - F.col("distance")).alias("start"))]
    for n in range(2, longest + 1):
        found[-1] = save(found[-1], f"found_{n - 1}")
        step = steps.where(F.col("n") == n).select("node", "parent", "distance", "term")
        due = found[-1].withColumnRenamed("node", "parent").join(step.select("parent", "distance").distinct(), "parent")
        reached = due.withColumn("place", F.col("start") + F.col("distance")).drop("start").join(places, ["film_id", "place"])
        found.append(reached.join(step, ["parent", "distance", "term"]).select("node", "film_id", (F.col("place") - F.col("distance")).alias("start")))
    ends = ordered.join(begun, "words").select("phrase", "node")
    return reduce(DataFrame.unionByName, found).join(ends, "node").groupBy("phrase", "film_id").agg(
        F.array_sort(F.collect_list("start")).alias("positions")
    )


def phrase_search(src: RentalSource, index: str, phrases: list[str] | None = None) -> DataFrame:
    """Films whose title or description holds the given phrases; all film titles if none are given.

    Stop words are not searched, but any one word must stand in their place.  The index is
    built where `index` holds none yet, and later searches reuse it as it is.
    """
    spark, index = src.spark, index.rstrip("/")
    if not written(spark, f"{index}/counts"):
        build_index(src, index)
    asked = src.film.select(F.col("title").alias("phrase")) if phrases is None else spark.createDataFrame([(p,) for p in phrases], "phrase string")
    return search(spark.read.parquet(f"{index}/words"), spark.read.parquet(f"{index}/counts"), asked)
