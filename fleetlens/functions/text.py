"""Small string helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space and newlines, the set a trim of user text removes.
_UNICODE_EDGE_SPACE = r"(?U)\A\s+|\s+\z"
# ASCII white space: space, tab, newline, carriage return, vertical tab, form feed.
_ASCII_EDGE_SPACE = "\\A[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+\\z"


def utrim(col: Column) -> Column:
    """Trim Unicode white space and newlines at both ends (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(col, _UNICODE_EDGE_SPACE, "")


def atrim(col: Column) -> Column:
    """Trim ASCII white space at both ends."""
    return F.regexp_replace(col, _ASCII_EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return col.isNull() | col.rlike(r"(?U)\A\s*\z")


def grapheme_prefix(col: Column, n: int) -> Column:
    """The first ``n`` user-perceived characters (extended grapheme clusters)."""
    return F.regexp_extract(col, r"(?s)\A\X{0,%d}+" % n, 0)


def grapheme_longer_than(col: Column, n: int) -> Column:
    """True when the text has more than ``n`` grapheme clusters."""
    return col.rlike(r"(?s)\A\X{%d}" % (n + 1))


def file_name(path: Column) -> Column:
    """The last ``/``-separated component of a path."""
    return F.substring_index(path, "/", -1)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


def floor_period(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(seconds) * 1_000_000)))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst does not share subexpressions between the branches of a
    conditional, so an expensive value (a regex pass over a long text) used
    in several places is bound here instead of being recomputed.
    """
    return F.get(F.transform(F.array(value), body), 0)
