"""Finding benchmark questions in documents, also with other numbers, names or units.

Windows of consecutive words are hashed and joined in two forms.  In lower case they
meet wherever the words are the same, whatever their case.  As templates, in which
numbers, capitalised words and units are replaced by typed placeholders, a question with
new parameters still meets its original.  Where only templates meet, the values behind
the placeholders are compared: in a re-parameterised question an old value that changes
turns into one new value, so windows with a value that breaks this rule do not count.
Chance hits on a common phrase fail that test or cover too little of the question.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import kept_whole, row_key
from reelhouse.session import work_dir

WORD = r"[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{M}]++"
NUMBER, NAME, UNIT = "#number", "#name", "#unit"
UNITS = (
    "mm", "cm", "km", "mg", "kg", "ml", "meter", "meters", "metre", "metres", "mile", "miles",
    "inch", "inches", "feet", "gram", "grams", "pound", "pounds", "litre", "litres", "liter", "liters",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees",
)
# Capitalised where they begin a question, but never names.
QUESTION_WORDS = (
    "what", "which", "who", "whom", "whose", "when", "where", "why", "how", "is", "are", "was", "were", "do", "does", "did",
    "wer", "wen", "wem", "wie", "wo", "wann", "warum", "welche", "welcher", "welches", "ist", "sind",
    "qué", "quién", "cuál", "cuándo", "cuánto", "cuántos", "cuántas", "cómo", "dónde",
    "que", "quoi", "qui", "quel", "quelle", "quels", "quelles", "quand", "où", "comment", "combien", "pourquoi",
)
# Placeholders alone say nothing: a template needs this share of a window in plain words.
LEAST_PLAIN = 0.5


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD), F.lit(0))


def _canonical(word: Column) -> Column:
    """Capitalised and mixed-case words count as names; words all in capitals do not."""
    low = F.lower(word)
    return (
        F.when(word.between("0", "9~"), NUMBER)
        .when((low != word) & (F.upper(word) != word) & ~low.isin(*QUESTION_WORDS), NAME)
        .when(low.isin(*UNITS), UNIT)
        .otherwise(low)
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column, sizes: Column) -> Column:
    """Each window of the given sizes: its place, its hash in lower case and its hash as a template."""

    def of(hashed: Column) -> Column:
        count = F.size(hashed["lower"])

        def of_size(size: Column) -> Column:
            one = lambda kind, i: F.xxhash64(F.slice(hashed[kind], i + 1, size)).alias(kind)
            return F.transform(
                F.sequence(F.lit(0), count - size), lambda i: F.struct(i.alias("at"), one("lower", i), one("template", i))
            )

        return F.flatten(F.transform(F.filter(sizes, lambda size: size <= count), of_size))

    lower = F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    template = F.transform(words, lambda w: F.xxhash64(_canonical(w)))
    return _once(F.struct(lower.alias("lower"), template.alias("template")), of)


def _forms(lower: Column, template: Column) -> Column:
    """The hashes under which a window is looked up: without placeholders both are one."""
    return F.when(lower == template, F.array(lower)).otherwise(F.array(lower, template))


def _strays(changed: Column) -> Column:
    """Changed values that do not become what their old value becomes in most places."""

    def is_stray(pair: Column) -> Column:
        same_old = F.filter(changed, lambda p: p["theirs"] == pair["theirs"])
        return 2 * F.size(F.filter(same_old, lambda p: p["ours"] == pair["ours"])) <= F.size(same_old)

    return F.filter(changed, is_stray)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    least_share: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    An item counts as found where at least `least_share` of its windows of `window`
    words are met, in any case or with consistently changed values.  Returns the two
    ids, `windows` (how many were met), `share`, and `reworded`, true if any of them
    was met with other values only.

    An item of fewer than `window` words is one window.  Windows with too few plain
    words are met only by the same values, and `share` leaves them out where that makes
    it higher, as in copies with other values.  Texts without words are skipped.  Repeated items or documents each get their rows only
    once; those that share only the id, or have none, are told apart by their texts.  The hits are written to the session's shared checkpoint folder before the
    texts are read a second time, for the documents with hits only.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    items = benchmark.select(row_key(item_column, item_text_column).alias("item"), _words(F.col(item_text_column)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).dropDuplicates(["item"])
    items = items.withColumn("size", F.least(F.size("item_words"), F.lit(window)))
    sizes = F.array(*(F.lit(r["size"]) for r in items.select("size").distinct().collect())).cast("array<int>")
    at, lower, template = (F.col(f"window.{c}") for c in ("at", "lower", "template"))
    plain = F.size(F.filter(F.slice("item_words", at + 1, F.col("size")), lambda w: ~_canonical(w).isin(NUMBER, NAME, UNIT)))
    item_windows = (
        items.select("item", "item_words", "size", F.explode(_windows(F.col("item_words"), F.array("size"))).alias("window"))
        .select("item", at.alias("item_at"), (plain >= LEAST_PLAIN * window).alias("telling"), lower, template)
        .select("item", "item_at", "telling", F.posexplode(_forms(F.col("lower"), F.col("template"))).alias("form", "hash"))
        .where("telling or form = 0")
    )
    doc_windows = texts.select("doc", F.explode(_windows(_words(F.col("text")), sizes)).alias("window"))
    doc_windows = doc_windows.select("doc", at.alias("doc_at"), F.explode(_forms(lower, template)).alias("hash"))
    met = (
        doc_windows.join(item_windows, "hash")
        .groupBy("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set(F.when(F.col("form") == 0, F.col("item_at"))).alias("same"),
            F.collect_set(F.when(F.col("form") == 1, F.col("item_at"))).alias("alike"),
        )
    )
    folder = work_dir(spark, "benchmark_leaks")
    met.write.mode("overwrite").parquet(folder)

    hits = spark.read.parquet(folder)
    counts = item_windows.where("form = 0").groupBy("item").agg(
        F.count("*").alias("item_windows"), F.collect_list(F.when(~F.col("telling"), F.col("item_at"))).alias("values_only")
    )
    met = F.array_union("same", "alike")
    first, last = F.array_min(met) + 1, F.array_max(met) + F.col("size")
    theirs = F.slice("item_words", first, last - first + 1)
    ours = F.slice("doc_words", first + F.col("shift"), last - first + 1)
    pairs = F.transform(
        F.arrays_zip(theirs.alias("theirs"), ours.alias("ours")),
        lambda p, i: F.struct(p["theirs"], p["ours"], (i + first - 1).alias("at")),
    )
    changed = F.filter(
        pairs,
        lambda p: (F.lower(p["theirs"]) != F.lower(p["ours"]))
        & _canonical(p["theirs"]).isin(NUMBER, NAME, UNIT)
        & (_canonical(p["theirs"]) == _canonical(p["ours"])),
    )
    fits = lambda at: ~F.exists("strays", lambda p: p["at"].between(at, at + F.col("size") - 1))
    aligned = (
        hits.join(texts, "doc")
        .join(items, "item")
        .select("doc", "item", "same", "alike", "size", "item_words", "shift", _words(F.col("text")).alias("doc_words"))
        .select("doc", "item", "same", "alike", "size", changed.alias("changed"))
        .select("doc", "item", "same", "alike", "size", _strays(F.col("changed")).alias("strays"))
        .select("doc", "item", "same", F.array_union("same", F.filter("alike", fits)).alias("met"))
    )
    places = lambda column: F.array_distinct(F.flatten(F.collect_list(column)))
    found = aligned.groupBy("doc", "item").agg(places("met").alias("met"), places("same").alias("same"))
    telling = F.size(F.array_except("met", "values_only"))
    share = F.greatest(
        F.size("met") / F.col("item_windows"), F.try_divide(telling, F.col("item_windows") - F.size("values_only"))
    )
    return (
        found.where(F.size("met") > 0)
        .join(counts, "item")
        .where(share >= least_share)
        .select(
            F.col("doc.id").alias(id_column), F.col("item.id").alias(item_column),
            F.size("met").alias("windows"), F.round(share, 4).alias("share"),
            (F.size("met") > F.size("same")).alias("reworded"),
        )
    )


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    Takes the options of `find_leaks`.  Rows with one id but different texts are judged
    one by one.
    """
    keyed = docs.select(row_key(id_column, text_column).alias("key"), kept_whole(docs).alias("row"))
    texts = keyed.select("key", F.col("row").getField(text_column).alias("text"))
    leaks = find_leaks(texts, benchmark, id_column="key", text_column="text", **options)
    # Written first, so that their true size decides how they are joined.
    path = work_dir(docs.sparkSession, "benchmark_leaks") + "/leaked"
    leaks.select("key").distinct().write.parquet(path)
    return keyed.join(docs.sparkSession.read.parquet(path), "key", "left_anti").select("row.*")
