"""Finding and masking personal data with built-in Spark expressions only.

Each kind has a pattern that proposes spans and a test that confirms them: value
ranges, digit counts, the Luhn checksum of card numbers, the mod-97 checksum of bank
accounts.  A span's score starts from how telling its form is and moves with the
words just before it.  Kinds whose form proves little are kept only where the score
reaches KEEP_SCORE.

The patterns take possessive groups and start at the first character of a run, so
that a run of any length is read once, without backtracking or recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import kept_whole

KEEP_SCORE = 0.5
CONTEXT_CHARS = 40
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# How many characters a bank account number has in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|CZ|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


def _is_bank_account(value: Column) -> Column:
    """Mod-97: the first four characters moved to the end, letters as 10 to 35, remainder 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, letter: Column) -> Column:
        number = F.instr(F.lit(ALPHABET), letter) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), step) == 1)


def _is_address(value: Column) -> Column:
    """Four parts of at most 255, leading zeros aside."""
    small = r"^(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(small))


def _bank_account() -> str:
    """An account number of its country's length, so that a word after it stays outside, or else of any."""

    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    whole = "(?:" + "|".join(of_length(*entry) for entry in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])"
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20{whole})\x20?[A-Z0-9]{{4}}){{2,7}}+(?:(?!\x20{whole})\x20?[A-Z0-9]{{1,3}})?+(?![A-Za-z0-9])"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{whole}|{other})"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    nearby: str  # words that speak for this kind
    marker: str = ""  # text without this string has no match; saves the search
    by_form: bool = True  # the form alone is enough to keep a span


# The order is that of the spans in every result.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.9, "mail|contact|write|kontakt|correo", "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_address, 0.7, "ip|host|server|address|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12}+(?:[\x20-]?[0-9])*+",
        _is_card, 0.8, "card|visa|credit|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|tel|call|mobile|fax", "+",
    ),
    Kind(
        "iban",
        _bank_account(),
        _is_bank_account, 0.9, "iban|account|bank|konto|compte|cuenta",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda v: F.lit(True), 0.3, "ssn|social|security", by_form=False,
    ),
)
# Words that speak against personal data: the number counts or names something else.
OTHERWISE = "version|release|build|order|invoice|isbn|example"


def _spans(kind: Kind, text: Column, found: Column) -> Column:
    """Confirmed spans of one kind, from the matches and the texts between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(F.coalesce(part["value"], F.lit("")))
        before = F.lower(F.substr(text, F.greatest(begin - CONTEXT_CHARS, F.lit(0)) + 1, F.least(begin, F.lit(CONTEXT_CHARS))))
        score = (
            F.lit(kind.score)
            + F.when(before.rlike(rf"\b(?:{kind.nearby})"), 0.3).otherwise(0.0)
            - F.when(before.rlike(rf"\b(?:{OTHERWISE})"), 0.2).otherwise(0.0)
        )
        span = F.struct(
            F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"),
            F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2).alias("score"),
        )
        keep = part["value"].isNotNull() & kind.confirm(part["value"])
        if not kind.by_form:
            keep &= score >= KEEP_SCORE
        added = F.when(keep, F.array(span)).otherwise(F.array()).cast(f"array<{SPAN}>")
        return F.struct(end.alias("at"), F.concat(state["spans"], added).alias("spans"))

    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), found.alias("value"))
    return F.when(F.size(found) > 0, F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(start["spans"])


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with `personal_data`, an array of kind, start, end and score.

    Offsets count code points from 0, the end is exclusive.  Spans are ordered by
    kind, then start; spans of different kinds may overlap.  A null or empty text
    has none.  Repeated rows stay, as do all columns but one of the name `personal_data`.
    """
    text = F.col("text")
    rows = docs.select(kept_whole(docs).alias("row"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def matches(kind: Kind) -> Column:
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        none = F.array().cast("array<string>")
        return F.when(F.contains(text, F.lit(kind.marker)), found).otherwise(none) if kind.marker else found

    held = rows.select("row", "text", *(matches(k).alias(k.name) for k in KINDS))
    spans = F.concat(*(_spans(k, text, F.col(k.name)) for k in KINDS))
    return held.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c != "personal_data"), spans.alias("personal_data"))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind, as in [EMAIL].

    Overlapping spans are masked as one, under the kind that starts first.  Columns
    and rows stay as they are; a null text stays null.
    """
    kinds = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    joined_type = "array<struct<start:int,end:int,kind:string>>"

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"], F.greatest(last["end"], span["end"]).alias("end"), last["kind"])
        return F.when((F.size(done) > 0) & (span["start"] < F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    found = find_personal_data(docs.select(kept_whole(docs).alias("row"), F.col(text_column).alias("text")), "text")
    merged = found.withColumn("personal_data", F.aggregate(kinds, F.array().cast(joined_type), join))
    text, spans = F.col("text"), F.col("personal_data")

    def cut(span: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        return F.concat(F.substr(text, begin + 1, span["start"] - begin), F.lit("["), F.upper(span["kind"]), F.lit("]"))

    rest = F.substr(text, F.element_at(spans, -1)["end"] + 1)
    masked = F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, cut), ""), rest)).otherwise(text)
    return merged.select(*((masked if c == text_column else F.col("row").getField(c)).alias(c) for c in docs.columns))


def personal_data_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document, how many spans of the four base kinds it has and where all spans lie.

    Returns the id, `n_email`, `n_ip`, `n_card`, `n_phone`, `base_sha256` (a
    fingerprint of the base spans) and `spans`, each span written kind:start:end and
    joined by commas.
    """
    base = [k.name for k in KINDS[:4]]
    spans = F.col("personal_data")
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda some: F.array_join(F.transform(some, written), ",")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    found = find_personal_data(docs.select(F.col(id_column), F.col(text_column).alias("text")), "text")
    return found.select(
        F.col(id_column),
        *(of(k).alias(f"n_{k}") for k in base),
        F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )
