"""Column expressions that parse the loosely formatted text export.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM. Spark 4 runs with ANSI mode on, where a bad
cast throws. The rules below cast only strings already known to be valid
numbers (checked by pattern and length), so junk becomes 0 without failing
the job and without ``try_cast``, which is far slower on invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the lenient decimal rule accepts it once everything except
# digits, '.' and '-' is deleted: an optional '-', digits with at most one
# '.', and at least one digit. The quantifiers are possessive, so a long
# run of digits that does not match fails in linear time.
_DECIMAL_PATTERN = r"^-?([0-9]++\.?[0-9]*+|\.[0-9]++)$"
# The largest long, as digits: longer or larger digit strings overflow.
_MAX_LONG_DIGITS = "9223372036854775807"
# Characters at or below U+0020: spaces, tabs and other controls.
_CONTROL_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Trim characters at or below U+0020 (spaces, tabs, controls) at both ends.

    Spark's one-argument ``trim`` removes only spaces, so tabs around export
    fields would survive it; the two-argument form removes a set of
    characters without a regular expression.
    """
    return F.trim(_col(c), F.lit(_CONTROL_CHARS))


def _decimal_text(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9.\-]", "")


def reads_as_double(c: Column | str) -> Column:
    """Whether :func:`clean_double` finds a number in the text, rather than falling back to 0."""
    return _decimal_text(c).rlike(_DECIMAL_PATTERN)


def clean_double(c: Column | str) -> Column:
    """Lenient decimal parse: keep digits, '.' and '-', then read the number.

    Anything else is deleted, not interpreted, so ``73.1k`` is 73.1,
    ``Rs. 500`` is 0.5 and ``1e3`` is 13.0. What remains must be an optional
    '-' and digits with at most one '.'; otherwise (``1.2.3``, ``3-4``, an
    empty field, ``NaN``) the value is 0.0. Never NULL.
    """
    kept = _decimal_text(c)
    return F.when(kept.rlike(_DECIMAL_PATTERN), kept.cast("double")).otherwise(F.lit(0.0))


def _significant_digits(c: Column | str) -> Column:
    return F.regexp_replace(F.regexp_replace(_col(c), r"[^0-9]", ""), r"^0+", "")


def _fits_long(digits: Column) -> Column:
    width = F.length(digits)
    return (width < len(_MAX_LONG_DIGITS)) | (
        (width == len(_MAX_LONG_DIGITS)) & (digits <= F.lit(_MAX_LONG_DIGITS))
    )


def reads_as_long(c: Column | str) -> Column:
    """Whether :func:`clean_long` finds a number in the text, rather than falling back to 0."""
    return _col(c).rlike("[0-9]") & _fits_long(_significant_digits(c))


def clean_long(c: Column | str) -> Column:
    """Lenient integer parse: keep only ASCII digits, then read the number.

    Sign and decimal point are deleted too (``-5`` is 5, ``4.5`` is 45).
    An empty result, or one above 9223372036854775807, gives 0. Never NULL.
    """
    digits = _significant_digits(c)
    return F.when((digits != "") & _fits_long(digits), digits.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def split_fields(c: Column | str) -> Column:
    """Split a line at every comma; quotes mean nothing.

    Empty fields at the end are removed, while leading and inner empty fields
    stay, so ``a,b,,`` has two fields and a blank line has none. Spark's
    ``split`` keeps trailing empty strings, so trailing commas are stripped
    first.
    """
    stripped = F.rtrim(_col(c), F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",")
    )
