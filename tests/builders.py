"""Small hand-built rental data sets written as a source folder.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from reelhouse.schema import table

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def write_table(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, table(name).struct).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


def write_extract_lines(spark, folder: str, files: dict[str, list[str]]) -> None:
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, line_no int, line string").write.mode("overwrite").parquet(
        os.path.join(folder, "extract_lines.parquet")
    )


STAMP = "2022-02-15 09:30:00+00"

# A tiny chain: two countries, three cities (two share a name), three stores.
LOOKUP_LINES = {
    "country.csv": [f"1\tNorland\t{STAMP}", f"2\tSouth, Isles\t{STAMP}"],
    "city.csv": [f"1\tPort\t1\t{STAMP}", f"2\tPort\t2\t{STAMP}", f"3\tHill\t9\t{STAMP}"],
    "language.csv": [f"1\tVelorian            \t{STAMP}", f"2\tOstmark             \t{STAMP}"],
    "category.csv": [f"1\tHeist\t{STAMP}", f"2\tNoir\t{STAMP}", f"3\tWestern\t{STAMP}"],
    "store.csv": [f"1\t1\t3\t{STAMP}", f"2\t2\t1\t{STAMP}", f"3\t3\t2\t{STAMP}"],
    "staff.csv": [
        "1\tAnna\tOak\t4\tanna@example.test\t1\tt\tanna\tsecret\t2022-03-08 18:49:30.185826+00\t\\\\x00ff",
        "2\tBo\tElm\t5\t\\N\t2\tf\tbo\t\\N\t2022-03-08 18:49:30+00\t\\N",
        "3\tCy\tAsh\t6\tcy\\tmail@example.test\t3\tt\tcy\t\\N\t2022-03-08 18:49:30.5+00\t\\N",
    ],
}


def small_chain(spark, folder: str) -> str:
    """A folder with every source table, holding the edge cases the jobs must handle."""
    os.makedirs(folder, exist_ok=True)
    write_extract_lines(spark, folder, LOOKUP_LINES)
    t0 = ts("2022-03-01 10:00:00")
    write_table(spark, folder, "address", [
        (1, "1 Main St", None, "", 1, "00123", "5550001", t0),
        (2, "2 Side St", None, "East", 2, None, "", t0),
        (3, "3 Hill Rd", None, "West", 3, "12a", "5550003", t0),
        (4, "4 Oak Ln", None, "North", 1, "9", "5550004", t0),
        (5, "5 Elm Ln", None, "North", 1, "9", "5550005", t0),
        (6, "6 Ash Ln", None, "North", 2, "9", "5550006", t0),
        (7, "7 Far Rd", None, "", 99, "", "", t0),
    ])
    write_table(spark, folder, "renter", [
        (1, 1, "ANNA", "DAY-LEWIS", None, 1, True, dt.date(2022, 1, 1), t0, 1),
        (2, 2, "bo", "o'kel", "bo@example.test", 2, False, dt.date(2022, 1, 1), t0, None),
        (3, 3, "Cy", "Lane", None, 7, True, dt.date(2022, 1, 1), None, 0),
        (4, 1, "Di", "Quiet", None, 3, True, dt.date(2022, 1, 1), t0, 1),
    ])
    write_table(spark, folder, "actor", [
        (1, "PENELOPE", "GUINESS", t0),
        (2, "DUN", "DAY-LEWIS", t0),
        (3, "DUN", "DAY-LEWIS", t0),
        (4, "NO", "FILMS", t0),
    ])
    write_table(spark, folder, "film", [
        (1, "AMBER DUSK", "A heist in the city", 2006, 1, None, 3, Decimal("2.99"), 90, Decimal("19.99"), "PG", t0, ["Trailers", "Deleted Scenes"], "'amber':1"),
        (2, "RAVEN", None, 1900, 2, None, 5, Decimal("0.99"), None, Decimal("9.99"), "X", t0, None, "'raven':1"),
        (3, "KETTLE", "Noir of the kettle", None, 1, 2, 4, Decimal("4.99"), 100, Decimal("24.99"), None, t0, [], "'kettle':1"),
    ])
    write_table(spark, folder, "film_actor", [(1, 1, t0), (2, 1, t0), (3, 1, t0), (1, 3, t0), (9, 3, t0)])
    write_table(spark, folder, "film_category", [(1, 1, t0), (1, 2, t0), (3, 2, t0), (3, 7, t0)])
    write_table(spark, folder, "inventory", [
        (1, 1, 1, t0), (2, 1, 2, t0), (3, 2, 1, t0), (4, 3, 3, t0), (5, 3, 3, t0),
    ])
    write_table(spark, folder, "rental", [
        # customer 1: 36 and 12 hours late on a 3-day film, so 2 whole days of late fees
        (1, ts("2022-03-01 00:00:00"), 1, 1, ts("2022-03-05 12:00:00"), 1, t0),
        (2, ts("2022-03-10 00:00:00"), 1, 1, ts("2022-03-13 12:00:00"), 1, t0),
        # copy 3 out twice, latest holder customer 2
        (3, ts("2022-04-01 00:00:00"), 3, 4, None, 2, t0),
        (4, ts("2022-04-02 00:00:00"), 3, 2, None, 2, t0),
        # copy 4 out once, paid in two parts
        (5, ts("2022-04-03 00:00:00"), 4, 2, None, 3, t0),
        # unknown copy
        (6, ts("2022-04-04 00:00:00"), 99, 9, ts("2022-04-03 00:00:00"), 7, t0),
    ])
    write_table(spark, folder, "payment", [
        (1, 1, 1, 1, Decimal("2.99"), ts("2022-03-05 12:00:00")),
        (1, 1, 1, 1, Decimal("2.99"), ts("2022-03-05 12:00:00")),
        (2, 1, 1, 2, Decimal("0.00"), ts("2022-04-01 00:00:00")),
        (3, 2, 3, 5, Decimal("2.00"), ts("2022-04-03 00:00:00")),
        (4, 2, 3, 5, Decimal("2.99"), ts("2022-04-05 00:00:00")),
        (5, 9, 7, 77, Decimal("-1.00"), ts("2022-08-01 00:00:00")),
    ])
    write_table(spark, folder, "rental_updates", [
        (4, ts("2022-04-02 00:00:00"), 3, 2, ts("2022-04-06 00:00:00"), 2, ts("2022-04-06 00:00:00")),
        (4, ts("2022-04-02 00:00:00"), 3, 2, ts("2022-04-06 00:00:00"), 2, ts("2022-04-06 00:00:00")),
        (4, ts("2022-04-02 00:00:00"), 3, 2, ts("2022-04-05 00:00:00"), 2, ts("2022-04-05 00:00:00")),
        (7, ts("2022-04-07 00:00:00"), 2, 3, None, 2, ts("2022-04-07 00:00:00")),
        (2, ts("2022-03-10 00:00:00"), 1, 1, ts("2022-03-13 12:00:00"), 1, ts("2022-01-01 00:00:00")),
    ])
    return folder
