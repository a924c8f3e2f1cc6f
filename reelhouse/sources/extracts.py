"""Reading headerless tab-separated extracts into typed tables.

The extract format is the database dump's text format: fields separated by a
tab, no quoting, ``\\N`` for NULL, backslash escapes for backslash, tab,
newline and carriage return, ``t``/``f`` booleans, timestamps ending in a
``+00`` offset, bytes as ``\\x`` plus hex and arrays as ``{a,"b c"}``.

Lines are parsed with built-in expressions only: ``split`` into fields, a
one-pass unescape, and a typed conversion per registry column.  A line either
loads into its table or is quarantined with the raw text kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schema import Table, table

NULL_MARK = "\\N"
# A character that cannot occur in database text; it stands in for an escaped
# backslash while the other escapes are decoded, which makes the decode one pass.
_HOLD = "\u0000"
# Escape sequences of the extract format and the characters they stand for.
ESCAPES = (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"))



def _lit(s: str) -> Column:
    return F.lit(s)


def escape(c: Column) -> Column:
    """The text as the extract writes it: one character for each that would break a line or field."""
    out = F.replace(c, _lit("\\"), _lit("\\\\"))
    for seq, ch in ESCAPES:
        out = F.replace(out, _lit(ch), _lit(seq))
    return out


def parse_array_literal(text: Column) -> Column:
    """``{a,"b c",NULL}`` to an array of strings; NULL text stays NULL."""
    inner = F.substr(text, F.lit(2), F.length(text) - 2)
    # Possessive groups read an element of any length without recursion.
    tokens = F.regexp_extract_all(inner, F.lit(r'(?s)"(?:[^"\\]++|\\.)*+"|[^,]++'), F.lit(0))

    def element(t: Column) -> Column:
        quoted = F.substring(t, 2, F.length(t) - 2)
        unq = F.replace(F.replace(quoted, _lit("\\\\"), _lit(_HOLD)), _lit('\\"'), _lit('"'))
        unq = F.replace(unq, _lit(_HOLD), _lit("\\"))
        return (
            F.when(t.startswith('"'), unq)
            .when(F.upper(t) == "NULL", F.lit(None).cast("string"))
            .otherwise(t)
        )

    return F.when(text.startswith("{") & text.endswith("}") & (F.length(text) > 1), F.transform(tokens, element))


# SQL text of the pieces of the parse.  Characters are written with chr() so
# that no string-literal escaping setting can change their meaning.
_SQL_BACKSLASH = "chr(92)"
_SQL_NULL_MARK = "concat(chr(92), 'N')"
# $ alone also matches before a last line break; (?s) and (?!.) rule that out.
_SQL_PATTERNS = {
    "integer": "'(?s)^[+-]?[0-9]+$(?!.)'",
    "timestamp": "'(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?([+-][0-9]{2}(:?[0-9]{2})?)?$(?!.)'",
    "date": "'(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}$(?!.)'",
    "decimal": "'(?s)^[+-]?[0-9]+([.][0-9]+)?$(?!.)'",
    "hex": "'(?s)^([0-9a-fA-F]{2})*$(?!.)'",
}


def _sql_text(i: int) -> str:
    """Decoded text of field ``i`` of ``_raw``: NULL for the NULL mark or a missing field."""
    raw = f"get(_raw, {i})"
    dec = raw
    dec = f"replace({dec}, concat(chr(92), chr(92)), chr(0))"
    for letter, code in (("t", 9), ("n", 10), ("r", 13)):
        dec = f"replace({dec}, concat(chr(92), '{letter}'), chr({code}))"
    dec = f"replace({dec}, chr(0), chr(92))"
    return f"CASE WHEN {raw} = {_SQL_NULL_MARK} THEN NULL ELSE {dec} END"


def _sql_typed(text: str, dtype: T.DataType) -> str | None:
    """SQL converting decoded text to ``dtype``; None for types converted with Column functions."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return f"CASE WHEN {text} RLIKE {_SQL_PATTERNS['integer']} THEN try_cast({text} AS {dtype.simpleString()}) END"
    if isinstance(dtype, T.TimestampType):
        return f"CASE WHEN {text} RLIKE {_SQL_PATTERNS['timestamp']} THEN try_cast({text} AS TIMESTAMP) END"
    if isinstance(dtype, T.DateType):
        return f"CASE WHEN {text} RLIKE {_SQL_PATTERNS['date']} THEN try_cast({text} AS DATE) END"
    if isinstance(dtype, T.DecimalType):
        return f"CASE WHEN {text} RLIKE {_SQL_PATTERNS['decimal']} THEN try_cast({text} AS {dtype.simpleString()}) END"
    if isinstance(dtype, T.BooleanType):
        return f"CASE {text} WHEN 't' THEN true WHEN 'f' THEN false END"
    if isinstance(dtype, T.BinaryType):
        return (
            f"CASE WHEN startswith({text}, concat(chr(92), 'x')) AND substr({text}, 3) RLIKE {_SQL_PATTERNS['hex']} "
            f"THEN unhex(substr({text}, 3)) END"
        )
    if isinstance(dtype, T.StringType):
        return text
    return None


def parse_lines(lines: DataFrame, spec: Table, line_col: str = "line") -> DataFrame:
    """Typed columns of ``spec`` plus ``_fields`` (field count) and ``_ok`` (line loads).

    ``_ok`` is false when the field count is wrong, a value fails its type, or a
    required column is NULL.  Other columns of ``lines`` are kept.  The parse
    is written as SQL expressions, so building it costs a few calls however
    many columns the table has.
    """
    n = len(spec.columns)
    keep = [c for c in lines.columns if c not in spec.column_names]
    split = lines.select(*keep, F.split(F.col(line_col), "\t", -1).alias("_raw"))
    texts = split.selectExpr(*[f"`{c}`" for c in keep], "_raw", *[f"{_sql_text(i)} AS _t{i}" for i in range(n)])
    typed = []
    checks = [f"size(_raw) = {n}"]
    for i, c in enumerate(spec.columns):
        text = f"_t{i}"
        sql = _sql_typed(text, c.dtype)
        value = F.expr(sql) if sql is not None else parse_array_literal(F.col(text))
        typed.append(value.alias(c.name))
        checks.append(f"({text} IS NULL OR `{c.name}` IS NOT NULL)")
        if not c.nullable:
            checks.append(f"{text} IS NOT NULL")
    with_values = texts.select("*", *typed)
    return with_values.select(
        *[f"`{c}`" for c in keep],
        *[f"`{c}`" for c in spec.column_names],
        F.size("_raw").alias("_fields"),
        F.expr(f"coalesce({' AND '.join(checks)}, false)").alias("_ok"),
    )


def rows_where(parsed: DataFrame, flag: str, columns: list[str], keep: bool = True) -> DataFrame:
    """Rows of ``parsed`` whose boolean ``flag`` equals ``keep``, with ``columns``.

    The test runs inside a one-row generator over the parsed columns.  A plain
    filter would be pushed below the parse with every conversion inlined, so
    each line would be decoded again for the test.
    """
    row = F.struct(*[F.col(f"`{c}`").alias(c) for c in columns], F.col(flag).alias("_keep"))
    wanted = F.filter(F.array(row), lambda r: r["_keep"] == F.lit(keep))
    return parsed.select(F.inline(wanted)).select(*[F.col(f"`{c}`") for c in columns])


def lines_of(extract_lines: DataFrame, source_file: str) -> DataFrame:
    return extract_lines.where(F.col("source_file") == source_file)


def load_table(extract_lines: DataFrame, name: str) -> DataFrame:
    """Rows of an extract table that load cleanly, in registry column order."""
    spec = table(name)
    parsed = parse_lines(lines_of(extract_lines, spec.extract_file), spec)
    return rows_where(parsed, "_ok", spec.column_names)


def read_table_lenient(extract_lines: DataFrame, name: str) -> DataFrame:
    """One typed row per extract line; values that do not convert are NULL."""
    spec = table(name)
    parsed = parse_lines(lines_of(extract_lines, spec.extract_file), spec)
    return parsed.select(*spec.column_names)


def parse_staff_extract(extract_lines: DataFrame) -> DataFrame:
    """Lossless typed read of the staff extract, one row per line."""
    return read_table_lenient(extract_lines, "staff")


def split_loaded_and_rejected(extract_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every extract line against its table: (parsed rows with ``_ok``, rejected lines).

    Lines of files the registry does not know are rejected as a whole.
    """
    parsed_parts = []
    for name in ("country", "city", "language", "category", "store", "staff"):
        spec = table(name)
        p = parse_lines(lines_of(extract_lines, spec.extract_file), spec)
        parsed_parts.append(
            p.select("source_file", "line_no", "line", "_ok", F.lit(name).alias("table_name"))
        )
    verdicts = parsed_parts[0]
    for p in parsed_parts[1:]:
        verdicts = verdicts.unionByName(p)
    known = [table(n).extract_file for n in ("country", "city", "language", "category", "store", "staff")]
    unknown = extract_lines.where(~F.col("source_file").isin(known)).select(
        "source_file", "line_no", "line", F.lit(False).alias("_ok"), F.lit(None).cast("string").alias("table_name")
    )
    verdicts = verdicts.unionByName(unknown)
    rejected = rows_where(verdicts, "_ok", ["source_file", "line_no", "line"], keep=False)
    return verdicts, rejected

