"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a raw field: space, tab, CR, LF, FF, VT.
WHITESPACE = " \t\r\n\f\v"

# An integer written in decimal digits, with an optional sign; leading zeros allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# A plain decimal number such as 12, 12.5, .5 or -3.25 (no exponent).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (not only spaces); NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def to_long(c: Column | str) -> Column:
    """Integer text (leading zeros allowed) to bigint; NULL when not an integer."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_decimal_number(c: Column | str) -> Column:
    """Decimal text to double; NULL for NULL or for text that is not a plain number."""
    c = col_of(c)
    return F.when(strip(c).rlike(DECIMAL_TEXT), strip(c).try_cast("decimal(38,10)").cast("double"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a plain decimal number, False for other text, NULL for NULL."""
    c = col_of(c)
    return F.when(c.isNotNull(), strip(c).rlike(DECIMAL_TEXT))


def parse_us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text to a date; NULL when it does not parse."""
    return F.try_to_date(col_of(c), "M/d/yyyy")


def local_date(c: Column | str) -> Column:
    """Calendar date written before the ``T`` of an ISO-8601 time with offset.

    The offset and the session time zone are ignored on purpose: a version
    published at 21:00-04:00 belongs to its own local day.
    """
    return F.try_to_date(F.substring_index(col_of(c), "T", 1), "yyyy-MM-dd")


def year_month(c: Column | str) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative bigints ``a`` by positive bigints ``b``.

    Starts from the double quotient and corrects it by one step either way, so
    the result is exact for every bigint pair, not only those below 2**53.
    """
    q = F.floor(a.cast("double") / b.cast("double")).cast("bigint")
    q = F.when(q * b > a, q - 1).otherwise(q)
    return F.when((q + 1) * b <= a, q + 1).otherwise(q)


def round_ratio(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as a scaled bigint.

    The result k means k / 10**digits. Integer arithmetic keeps it exact where
    a double would round 0.285 the wrong way. A zero or NULL denominator gives NULL.
    """
    num, den = col_of(num).cast("bigint"), col_of(den).cast("bigint")
    scale = 10**digits
    sign = F.signum(num) * F.signum(den)
    a = F.abs(num) * F.lit(2 * scale) + F.abs(den)
    b = F.abs(den) * F.lit(2)
    return F.when(den != 0, (sign * floor_div(a, b)).cast("bigint"))


def scaled_to_double(k: Column | str, digits: int = 2) -> Column:
    """A scaled bigint such as cents back to a double value."""
    return col_of(k) / F.lit(float(10**digits))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, rounded half up to 2 places on the exact value; NULL for a zero whole."""
    return scaled_to_double(round_ratio(col_of(part).cast("bigint") * F.lit(100), whole, 2))


def plain_field(c: Column | str) -> Column:
    """A value as plain text for a comma-joined line; NULL prints as ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def comma_line(*cols: Column | str) -> Column:
    """Join fields with commas, unquoted, keeping a field for every NULL."""
    return F.concat_ws(",", *[plain_field(c) for c in cols])
