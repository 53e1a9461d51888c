"""Column expressions that turn typed-in text into typed values.

Every function returns a Spark ``Column`` built from JVM built-ins
(``regexp_replace``, ``translate``, ``rlike``, ``try_cast``), so request
validation stays inside whole-stage code generation and never calls Python
per row.  Invalid text gives NULL; callers turn NULLs into reason codes.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F



@lru_cache(maxsize=1)
def _white_space() -> str:
    """Characters with the Unicode White_Space property: the space
    separators (Zs), the line and paragraph separators (Zl, Zp), and the
    control characters tab, line feed, vertical tab, form feed, carriage
    return and next line."""
    separators = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp")]
    return "\t\n\x0b\x0c\r\x85" + "".join(separators)


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database by rule, so it covers every script that
    the running Python knows.
    """
    source = []
    target = []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.btrim(_col(c), F.lit(_white_space()))


def ascii_digits(c: Column | str) -> Column:
    """Replace decimal digits of any script by their ASCII digit."""
    source, target = _decimal_digit_map()
    return F.translate(_col(c), source, target)


def parse_unsigned(c: Column | str, type_name: str = "bigint") -> Column:
    """Whole number written as one or more decimal digits of any script.

    White space around the digits is ignored; a sign, a point, an inner space
    or an empty text makes the value NULL, as does a value that does not fit
    ``type_name``.  Leading zeros are fine: ``007`` is 7.
    """
    text = ascii_digits(trim_white_space(c))
    return F.when(text.rlike("^[0-9]+$"), _try_cast(_strip_leading_zeros(text), type_name))


def parse_signed(c: Column | str, type_name: str = "int") -> Column:
    """Whole number with at most one leading minus, then digits of any script."""
    text = ascii_digits(trim_white_space(c))
    negative = text.startswith("-")
    digits = F.when(negative, F.substring(text, 2, 1 << 30)).otherwise(text)
    magnitude = _strip_leading_zeros(digits)
    signed = F.when(negative, F.concat(F.lit("-"), magnitude)).otherwise(magnitude)
    return F.when(text.rlike("^-?[0-9]+$"), _try_cast(signed, type_name))


def parse_ymd_date(c: Column | str) -> Column:
    """Real calendar date written year-month-day: four year digits, then one or two
    month and day digits (``2026-1-5`` passes, ``2026-02-30`` does not)."""
    text = trim_white_space(c)
    return F.when(
        text.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        F.try_to_date(text, "yyyy-M-d"),
    )


# A plain number: optional sign, digits with single underscores between them,
# an optional point with more digits, and an optional exponent.
_NUMBER = r"^[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$"


def parse_amount(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decimal amount from text such as ``-4``, ``1e3`` or ``1_000``.

    The number is read exactly (never through a float) and rounded half away
    from zero to ``scale`` places; NULL when it is not a number (``nan``,
    ``inf``, commas, currency signs) or does not fit ``decimal(precision, scale)``.
    """
    text = ascii_digits(trim_white_space(c))
    plain = F.regexp_replace(text, "_", "")
    return F.when(text.rlike(_NUMBER), _try_cast(plain, f"decimal({precision},{scale})"))


def _strip_leading_zeros(text: Column) -> Column:
    return F.regexp_replace(text, "^0+(?=[0-9])", "")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)
