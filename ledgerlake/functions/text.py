"""Trimming, blank tests and tolerant parsing of text sent by the source systems.

Raw values arrive as text exactly as sent. A value that does not have the
expected shape parses to NULL instead of failing the job, so the row rules can
report it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.specs import DECIMAL_TYPE

_SPACE = " \t\n\x0b\f\r"
# Shapes allow for white space around a value, which casts skip: trimming a text first costs
# more than matching and casting it.
_AROUND = r"[ \t\n\x0b\f\r]*"
_DATE_SHAPE = rf"^{_AROUND}\d{{4}}-\d{{1,2}}-\d{{1,2}}{_AROUND}$"
_INT_SHAPE = rf"^{_AROUND}[+-]?\d+{_AROUND}$"
_DECIMAL_SHAPE = rf"^{_AROUND}[+-]?\d+(\.\d+)?{_AROUND}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.trim(_col(c), F.lit(_SPACE))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty once trimmed. Never NULL itself."""
    col = _col(c)
    # White space sorts before "!", so most texts show by their first character that they aren't blank.
    return col.isNull() | ((col < F.lit("!")) & (trim_ws(col) == F.lit("")))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def parse_date(c: Column | str) -> Column:
    """A trimmed ``yyyy-M-d`` text naming a real calendar day, else NULL."""
    col = _col(c)
    return F.when(col.rlike(_DATE_SHAPE), col.try_cast("date"))


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits once trimmed, as a 64-bit integer, else NULL."""
    col = _col(c)
    return F.when(col.rlike(_INT_SHAPE), col.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Optional sign, digits and optional fraction once trimmed, else NULL."""
    col = _col(c)
    return F.when(col.rlike(_DECIMAL_SHAPE), col.try_cast(DECIMAL_TYPE))


def upper_trim(c: Column | str) -> Column:
    return F.upper(trim_ws(c))


def in_domain(c: Column | str, values: Sequence[str]) -> Column:
    """Whether the text, trimmed and upper-cased, is one of ``values``; NULL for NULL.

    ``values`` are trimmed and upper-case themselves, as most texts are: those match as they are.
    """
    return _col(c).isin(*values) | upper_trim(c).isin(*values)
