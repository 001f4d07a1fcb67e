"""Column expressions used across the library.

All helpers return `pyspark.sql.Column` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its leading comma: a double-quoted field (with "" as an
# escaped quote) followed by a comma or the end of the line, or else any run
# of non-commas. The line gets a comma in front, so every match is non-empty.
# Possessive repeats keep long quoted fields from exhausting the stack.
_CSV_FIELD = r',(\s*"[^"]*+(?:""[^"]*+)*+"\s*(?=,|$)|[^,]*)'


# The white-space characters of the regular-expression class \s.
_WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    The characters are those of the regular-expression class ``\\s``:
    space, tab, line feed, vertical tab, form feed and carriage return.
    """
    return F.btrim(col, F.lit(_WHITE_SPACE))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into trimmed fields, honouring double quotes.

    Quotes around a field are removed and a doubled quote inside it stands
    for one quote. A trailing comma yields a final empty field.
    """
    return F.transform(raw_csv_fields(line), unquote_field)


def raw_csv_fields(line: Column) -> Column:
    """The untrimmed, still quoted fields of a CSV line, as an array.

    Lines without a double quote are split at commas; only quoted lines run
    the quote-aware pattern. Both are plain expressions, so the caller can
    pick the fields it needs and stay in generated code.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote_field(field: Column) -> Column:
    """Undo a raw CSV field's quoting ("" inside stands for ") and trim it, inside the quotes too."""
    t = strip_ws(field)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.replace(F.substring(t, 2, F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, strip_ws(inner)).otherwise(t)


def pair_bucket(salt: str, user: Column | str, item: Column | str, seed: int = 1) -> Column:
    """Reproducible bucket in [0, 10000) of a user-item pair.

    The bucket is the first 8 hex digits of md5(salt:seed:user:item) read as an
    unsigned integer, modulo 10000. Rows with the same pair share a bucket, so
    samples and splits built on it do not depend on partitioning or row order.
    """
    key = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), user, item)
    digits = F.substring(F.md5(key), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % 10000).cast("int")


def round9(col: Column) -> Column:
    """Round to 9 decimal places; adding 0.0 turns -0.0 into 0.0."""
    return F.round(col, 9) + F.lit(0.0)


def city_key(city: Column) -> Column:
    """Canonical city key: trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(city), r"\s+", " "))


def unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(unix_day(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))
