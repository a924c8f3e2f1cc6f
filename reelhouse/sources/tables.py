"""Access to the rental chain's source tables in one folder.

Typed tables are Parquet datasets named after the table (``rental.parquet``,
``renter.parquet`` ...), read with the registry's schema so that nothing is
inferred.  The six small lookups (country, city, language, category, store,
staff) come as raw extract lines in ``extract_lines.parquet`` and are parsed
on read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import session as _session
from reelhouse.operators.joins import BROADCAST_MAX_ROWS
from reelhouse.schema import STORED_TABLES, table
from reelhouse.sources import extracts

EXTRACT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


class RentalSource:
    """Lazy DataFrames over the source tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = _session.prepare(spark)
        self.root = root.rstrip("/")
        self._parsed: dict[tuple[str, bool], DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        spec = table(name)
        return self.spark.read.schema(spec.struct).parquet(self.path(name))

    @cached_property
    def extract_lines(self) -> DataFrame:
        return self.spark.read.schema(EXTRACT_LINES).parquet(self.path("extract_lines"))

    @cached_property
    def extract_line_counts(self) -> dict[str, int]:
        """Lines per extract file, counted once; the size bound of each lookup."""
        rows = self.extract_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
        return {r.source_file: r.n for r in rows}

    def bounded(self, name: str) -> bool:
        """True when the lookup ``name`` has at most the broadcast row limit."""
        return self.extract_line_counts.get(table(name).extract_file, 0) <= BROADCAST_MAX_ROWS

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, derived from lookup ``name`` with no more rows than it, as a broadcast side when bounded."""
        return F.broadcast(df) if self.bounded(name) else df

    def _parse(self, name: str, strict: bool) -> DataFrame:
        key = (name, strict)
        if key not in self._parsed:
            read = extracts.load_table if strict else extracts.read_table_lenient
            self._parsed[key] = read(self.extract_lines, name)
        return self._parsed[key]

    def lookup(self, name: str) -> DataFrame:
        """Lines of an extract table that load cleanly (staff: every line, decoded)."""
        return self.small(name, self._parse(name, strict=name != "staff"))

    def lenient(self, name: str) -> DataFrame:
        """Every line of an extract table, with NULL where a value does not convert."""
        return self._parse(name, strict=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name in STORED_TABLES:
            return self.stored(name)
        return self.lookup(name)

    # Typed tables.
    film = property(lambda self: self.stored("film"))
    actor = property(lambda self: self.stored("actor"))
    film_actor = property(lambda self: self.stored("film_actor"))
    film_category = property(lambda self: self.stored("film_category"))
    inventory = property(lambda self: self.stored("inventory"))
    address = property(lambda self: self.stored("address"))
    renter = property(lambda self: self.stored("renter"))
    rental = property(lambda self: self.stored("rental"))
    payment = property(lambda self: self.stored("payment"))
    rental_updates = property(lambda self: self.stored("rental_updates"))

    # Lookups parsed from the extract lines; broadcast sides when their size is bounded.
    country = property(lambda self: self.lookup("country"))
    city = property(lambda self: self.lookup("city"))
    language = property(lambda self: self.lookup("language"))
    category = property(lambda self: self.lookup("category"))
    store = property(lambda self: self.lookup("store"))
    # Staff is read losslessly, one row per line, as the staff dimension needs.
    staff = property(lambda self: self.lookup("staff"))
