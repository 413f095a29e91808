"""Token rules of the service's text formats, as Column expressions.

Point lines are ``id,x1,...,xd``; seed lines are ``cid;x1, x2, ...``; run-log
lines are ``rows, columns, k, passes, seconds``.  Tokens may carry spaces, tabs
and carriage returns around them.  Numbers are plain ASCII: an optional sign,
digits with an optional fraction, and an optional exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding allowed around a token: space, tab, carriage return.
PAD = "[ \\t\\r]"
# ASCII white space removed by the outer trim of a whole line:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

INTEGER = "^[+-]?[0-9]+\\z"
UNSIGNED = "^[0-9]+\\z"
DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
NON_FINITE = "^[+-]?((?i)nan|infinity)\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_pad(c) -> Column:
    """Removes spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(_col(c), f"^{PAD}+|{PAD}+\\z", "")


def strip_ascii_ws(c) -> Column:
    """Removes all ASCII white space at both ends; inner white space stays."""
    return F.regexp_replace(_col(c), f"^{ASCII_WS}+|{ASCII_WS}+\\z", "")


def is_blank(c) -> Column:
    """A line holding only spaces, tabs and carriage returns (or nothing)."""
    return _col(c).rlike(f"^{PAD}*\\z")


def tokens(c, sep: str = ",") -> Column:
    """Splits at ``sep`` (keeping empty tokens) and strips padding from each token."""
    return F.transform(F.split(_col(c), sep, -1), strip_pad)


def is_integer(c) -> Column:
    return _col(c).rlike(INTEGER)


def is_decimal(c) -> Column:
    return _col(c).rlike(DECIMAL)


def all_decimal(arr) -> Column:
    return F.forall(_col(arr), lambda t: t.rlike(DECIMAL))


def as_doubles(arr) -> Column:
    """Casts validated decimal tokens to doubles."""
    return F.transform(_col(arr), lambda t: t.try_cast("double"))


def all_finite(arr) -> Column:
    return F.forall(_col(arr), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
