"""Declarative registry of the rental chain's operational schema.

One place holds, for every source table, its columns in table order with Spark
types and nullability, its column defaults, its primary key, its unique rules
and the foreign keys it declares.  Readers, writers, the extract codec and the
integrity checks all take their schema from here; nothing is inferred from
data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    default: object = None  # literal value, or "now" / "today" for the clock


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    extract_file: str | None = None  # name of the raw extract when shipped as text lines

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]


LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
TEXT = T.StringType()
TS = T.TimestampType()
DATE = T.DateType()
BOOL = T.BooleanType()
BYTES = T.BinaryType()
RATE = T.DecimalType(4, 2)
MONEY = T.DecimalType(5, 2)


def _c(name, dtype, nullable=False, default=None) -> Column:
    return Column(name, dtype, nullable, default)


def _fk(column, parent, parent_column=None) -> ForeignKey:
    return ForeignKey(column, parent, parent_column or column)


# Film ratings allowed by the rating enumeration, in their declared order.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
# Release years allowed by the year domain, inclusive.
YEAR_RANGE = (1901, 2155)
# Declared width of a language name.
LANGUAGE_NAME_WIDTH = 20


TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "country",
            (_c("country_id", LONG), _c("country", TEXT), _c("last_update", TS, default="now")),
            ("country_id",),
            extract_file="country.csv",
        ),
        Table(
            "city",
            (
                _c("city_id", LONG),
                _c("city", TEXT),
                _c("country_id", LONG),
                _c("last_update", TS, default="now"),
            ),
            ("city_id",),
            foreign_keys=(_fk("country_id", "country"),),
            extract_file="city.csv",
        ),
        Table(
            "language",
            (_c("language_id", LONG), _c("name", TEXT), _c("last_update", TS, default="now")),
            ("language_id",),
            extract_file="language.csv",
        ),
        Table(
            "category",
            (_c("category_id", LONG), _c("name", TEXT), _c("last_update", TS, default="now")),
            ("category_id",),
            extract_file="category.csv",
        ),
        Table(
            "store",
            (
                _c("store_id", LONG),
                _c("manager_staff_id", LONG),
                _c("address_id", LONG),
                _c("last_update", TS, default="now"),
            ),
            ("store_id",),
            unique=(("manager_staff_id",),),
            foreign_keys=(
                _fk("address_id", "address"),
                _fk("manager_staff_id", "staff", "staff_id"),
            ),
            extract_file="store.csv",
        ),
        Table(
            "staff",
            (
                _c("staff_id", LONG),
                _c("first_name", TEXT),
                _c("last_name", TEXT),
                _c("address_id", LONG),
                _c("email", TEXT, True),
                _c("store_id", LONG),
                _c("active", BOOL, default=True),
                _c("username", TEXT),
                _c("password", TEXT, True),
                _c("last_update", TS, default="now"),
                _c("picture", BYTES, True),
            ),
            ("staff_id",),
            foreign_keys=(_fk("address_id", "address"), _fk("store_id", "store")),
            extract_file="staff.csv",
        ),
        Table(
            "address",
            (
                _c("address_id", LONG),
                _c("address", TEXT),
                _c("address2", TEXT, True),
                _c("district", TEXT),
                _c("city_id", LONG),
                _c("postal_code", TEXT, True),
                _c("phone", TEXT),
                _c("last_update", TS, default="now"),
            ),
            ("address_id",),
            foreign_keys=(_fk("city_id", "city"),),
        ),
        Table(
            "renter",
            (
                _c("customer_id", LONG),
                _c("store_id", LONG),
                _c("first_name", TEXT),
                _c("last_name", TEXT),
                _c("email", TEXT, True),
                _c("address_id", LONG),
                _c("activebool", BOOL, default=True),
                _c("create_date", DATE, default="today"),
                _c("last_update", TS, True, default="now"),
                _c("active", INT, True),
            ),
            ("customer_id",),
            foreign_keys=(_fk("address_id", "address"), _fk("store_id", "store")),
        ),
        Table(
            "actor",
            (
                _c("actor_id", LONG),
                _c("first_name", TEXT),
                _c("last_name", TEXT),
                _c("last_update", TS, default="now"),
            ),
            ("actor_id",),
        ),
        Table(
            "film",
            (
                _c("film_id", LONG),
                _c("title", TEXT),
                _c("description", TEXT, True),
                _c("release_year", INT, True),
                _c("language_id", LONG),
                _c("original_language_id", LONG, True),
                _c("rental_duration", SHORT, default=3),
                _c("rental_rate", RATE, default="4.99"),
                _c("length", SHORT, True),
                _c("replacement_cost", MONEY, default="19.99"),
                _c("rating", TEXT, True, default="G"),
                _c("last_update", TS, default="now"),
                _c("special_features", T.ArrayType(TEXT), True),
                _c("fulltext", TEXT),
            ),
            ("film_id",),
            foreign_keys=(
                _fk("language_id", "language"),
                _fk("original_language_id", "language", "language_id"),
            ),
        ),
        Table(
            "film_actor",
            (_c("actor_id", LONG), _c("film_id", LONG), _c("last_update", TS, default="now")),
            ("actor_id", "film_id"),
            foreign_keys=(_fk("actor_id", "actor"), _fk("film_id", "film")),
        ),
        Table(
            "film_category",
            (_c("film_id", LONG), _c("category_id", LONG), _c("last_update", TS, default="now")),
            ("film_id", "category_id"),
            foreign_keys=(_fk("film_id", "film"), _fk("category_id", "category")),
        ),
        Table(
            "inventory",
            (
                _c("inventory_id", LONG),
                _c("film_id", LONG),
                _c("store_id", LONG),
                _c("last_update", TS, default="now"),
            ),
            ("inventory_id",),
            foreign_keys=(_fk("film_id", "film"), _fk("store_id", "store")),
        ),
        Table(
            "rental",
            (
                _c("rental_id", LONG),
                _c("rental_date", TS),
                _c("inventory_id", LONG),
                _c("customer_id", LONG),
                _c("return_date", TS, True),
                _c("staff_id", LONG),
                _c("last_update", TS, default="now"),
            ),
            ("rental_id",),
            unique=(("rental_date", "inventory_id", "customer_id"),),
            foreign_keys=(
                _fk("inventory_id", "inventory"),
                _fk("customer_id", "renter"),
                _fk("staff_id", "staff"),
            ),
        ),
        Table(
            "payment",
            (
                _c("payment_id", LONG),
                _c("customer_id", LONG),
                _c("staff_id", LONG),
                _c("rental_id", LONG),
                _c("amount", MONEY),
                _c("payment_date", TS),
            ),
            ("payment_date", "payment_id"),
            foreign_keys=(
                _fk("customer_id", "renter"),
                _fk("staff_id", "staff"),
                _fk("rental_id", "rental"),
            ),
        ),
        Table(
            "rental_updates",
            (
                _c("rental_id", LONG),
                _c("rental_date", TS),
                _c("inventory_id", LONG),
                _c("customer_id", LONG),
                _c("return_date", TS, True),
                _c("staff_id", LONG),
                _c("last_update", TS),
            ),
            ("rental_id", "last_update"),
        ),
    )
}

# Tables shipped as raw extract lines, in dependency order.
EXTRACT_TABLES = tuple(t.name for t in TABLES.values() if t.extract_file)
# Tables stored as typed datasets.
STORED_TABLES = tuple(t.name for t in TABLES.values() if not t.extract_file)
# The operational tables a full export writes; the change feed is not one of them.
BASE_TABLES = tuple(n for n in TABLES if n != "rental_updates")


def table(name: str) -> Table:
    return TABLES[name]


def extract_table_for(source_file: str) -> Table:
    for t in TABLES.values():
        if t.extract_file == source_file:
            return t
    raise KeyError(source_file)


def references() -> list[tuple[str, ForeignKey]]:
    """Every declared reference as (child table, foreign key), in registry order."""
    return [(t.name, fk) for t in TABLES.values() for fk in t.foreign_keys]
