"""Column expressions shared by the jobs.

Every helper returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space the roster and header rules trim: space, tab, CR, LF.
EDGE_CHARS = " \t\r\n"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: str | Column) -> Column:
    """Trim space, tab, CR and LF from both ends (``trim`` with its default set leaves tabs)."""
    return F.trim(col_(c), F.lit(EDGE_CHARS))


def trim_unicode(c: str | Column) -> Column:
    """Trim any Unicode white space from both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+\z", "")


def strip_non_ascii(c: str | Column) -> Column:
    """Delete every code point of 128 and above; null stays null."""
    return F.regexp_replace(col_(c), r"[^\x00-\x7F]", "")


def pad_identifier(c: str | Column, width: int = 9) -> Column:
    """Left-pad with zeros to ``width``; null, '' and values at least that long stay."""
    c = col_(c)
    return F.when((c == "") | (F.length(c) >= width), c).otherwise(F.lpad(c, width, "0"))


def format_icd9(c: str | Column) -> Column:
    """Insert the implied decimal point before the last two characters.

    Two characters or fewer give null; one final '0' is dropped afterwards,
    so '25000' -> '250.0', '40190' -> '401.9', '4019' -> '40.19'.
    """
    c = col_(c)
    n = F.length(c)
    dotted = F.concat(c.substr(F.lit(1), n - 2), F.lit("."), c.substr(n - 1, F.lit(2)))
    return F.when(n <= 2, F.lit(None).cast("string")).otherwise(F.regexp_replace(dotted, r"0\z", ""))


def is_eight_digits(c: str | Column) -> Column:
    return col_(c).rlike(r"^[0-9]{8}\z")


def is_calendar_date(c: str | Column) -> Column:
    """True when the value is exactly eight ASCII digits forming a real date, year 0001-9999."""
    c = col_(c)
    parsed = F.try_to_timestamp(c, F.lit("yyyyMMdd"))
    ok = is_eight_digits(c) & parsed.isNotNull() & (F.substring(c, 1, 4) != "0000")
    return F.coalesce(ok, F.lit(False))


def impute_partial_date(c: str | Column) -> Column:
    """Repair registry partial dates.

    '99999999' and '0' become null; an eight-digit value ending in '9999'
    gets '0630' for month and day; else one ending in '99' gets day '15'.
    Other values pass unchanged.
    """
    c = col_(c)
    eight = is_eight_digits(c)
    return (
        F.when(c.isin("99999999", "0"), F.lit(None).cast("string"))
        .when(eight & c.endswith("9999"), F.concat(F.substring(c, 1, 4), F.lit("0630")))
        .when(eight & c.endswith("99"), F.concat(F.substring(c, 1, 6), F.lit("15")))
        .otherwise(c)
    )


def non_empty_lines(text: str | Column) -> Column:
    """Array of the LF-separated entries of ``text`` that are not ''."""
    return F.filter(F.split(col_(text), "\n", -1), lambda x: x != "")


def hl7_escape(c: str | Column) -> Column:
    """Escape HL7 delimiters with the standard escape sequences."""
    c = col_(c)
    for raw, escaped in (("\\", "\\E\\"), ("|", "\\F\\"), ("^", "\\S\\"), ("&", "\\T\\"), ("~", "\\R\\")):
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def stem(c: str | Column) -> Column:
    """File name up to its first '.'."""
    return F.substring_index(col_(c), ".", 1)


def last_url_segment(c: str | Column) -> Column:
    return F.substring_index(col_(c), "/", -1)


def html_escape(c: str | Column) -> Column:
    c = col_(c)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return c


def is_ascii(c: str | Column) -> Column:
    return col_(c).rlike(r"^[\x00-\x7F]*\z")


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text reads as a decimal number."""
    return F.coalesce(col_(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), F.lit(False))


def computed_once(df, **cols: Column):
    """Add columns that Spark evaluates once per row.

    The optimizer inlines a column's expression into every place that uses
    it, including inside lambdas of higher-order functions, so a costly
    value (a parsed map, a regex result) referenced many times would be
    recomputed each time. Emitting the values through a one-element
    ``inline`` (a generator) makes them real row values that later
    expressions read instead of recompute.
    """
    fields = [c.alias(name) for name, c in cols.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
