"""Number parsing and safe arithmetic as column expressions.

Raw sheets hold numbers as text ('1,234', '1 234', '+3.5%', 'k.A.').  Parsing
never raises: text that is not a number becomes NULL, and NaN becomes NULL so
that NULL is the only missing value downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ortsblick.functions.keys import col_of, strip_ws

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_decimal(c) -> Column:
    """Parse trimmed text as a plain decimal number, else NULL.

    '1.234' is 1.234 (a dot is always the decimal point), '–' and '' are NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_number(c) -> Column:
    """Trimmed text as a finite number with an optional sign and exponent, else NULL."""
    s = strip_ws(c)
    number = F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_whole(c) -> Column:
    """Like :func:`parse_number` for whole numbers: '12.0' is 12, '12.5' is NULL."""
    number = parse_number(c)
    digits = F.when(strip_ws(c).rlike("^[+-]?[0-9]+$"), strip_ws(c).try_cast("long"))
    return F.coalesce(digits, F.when(number == F.rint(number), number.try_cast("long")))


def parse_sheet_value(c) -> Column:
    """Parse a district sheet value.

    Trims, deletes commas and white space, a leading '+' and a trailing '%',
    then parses a decimal number; anything else is NULL.
    """
    s = F.regexp_replace(strip_ws(c), r"(?U)[,\s]", "")
    s = F.regexp_replace(s, r"^\+", "")
    s = F.regexp_replace(s, r"%$", "")
    return F.when(s.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.cast("double"))


def strip_to_numeric(c) -> Column:
    """Keep only 0-9, '.' and '-' of the text."""
    return F.regexp_replace(col_of(c), r"[^0-9.\-]", "")


def is_decimal_text(c) -> Column:
    """True when the text is exactly a (signed) decimal number."""
    return col_of(c).rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def safe_div(a, b) -> Column:
    """a / b, NULL when b is NULL or 0 (never raises under ANSI mode)."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def nz(c) -> Column:
    """NULL as 0."""
    return F.coalesce(col_of(c), F.lit(0))


def row_sum(cols, skip_nulls: bool = True) -> Column:
    """Row-wise sum; with ``skip_nulls`` NULLs count as 0, else they propagate."""
    cs = [col_of(c) for c in cols]
    if not cs:
        return F.lit(0.0)
    acc = nz(cs[0]) if skip_nulls else cs[0]
    for c in cs[1:]:
        acc = acc + (nz(c) if skip_nulls else c)
    return acc


def sum_non_null_or_null(cols) -> Column:
    """Sum of the non-null values; NULL only when every value is NULL."""
    cs = [col_of(c) for c in cols]
    present = cs[0].isNotNull()
    for c in cs[1:]:
        present = present | c.isNotNull()
    return F.when(present, row_sum(cs, True))
