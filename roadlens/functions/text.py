"""Lenient reading of numbers and codes stored as text.

Counts in the extract are text such as ``'1'``, ``' 1'``, ``'01'``, ``'1.0'``,
``'NA'`` or NULL.  The helpers below give NULL instead of raising, whatever the
session's ANSI setting, so a stray value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounded by optional white space.
_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
# Optional sign, digits with an optional fraction (or a bare fraction).
_DECIMAL = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"
# Seventeen characters from digits and capitals other than I, O and Q.
_VIN = r"^[0-9A-HJ-NPR-Z]{17}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """The integer in a text value, or NULL.

    A value is an integer when, after trimming white space, it is an optional
    sign followed by digits: ``'1'``, ``' 1'`` and ``'01'`` are 1; ``'NA'``,
    ``'1.0'`` and NULL give NULL.  Values too large for a BIGINT give NULL.
    """
    digits = F.regexp_extract(_col(c), _INTEGER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def decimal_text(c: Column | str) -> Column:
    """The decimal number in a text value as a DOUBLE, or NULL.

    ``'1.0'``, ``' 1'``, ``'01'`` and ``'-1'`` are numbers; ``'NA'``, ``'NaN'``,
    ``'Infinity'`` and NULL are not.
    """
    number = F.regexp_extract(_col(c), _DECIMAL, 1)
    return F.when(number != "", number.try_cast("double"))


def is_digits(c: Column | str) -> Column:
    """True when the trimmed value is one or more ASCII digits, with no sign."""
    return _col(c).rlike(r"^\s*[0-9]+\s*$")


def valid_vin(c: Column | str) -> Column:
    """True for a well-formed 17-character vehicle identification number."""
    return F.coalesce(_col(c).rlike(_VIN), F.lit(False))


def contains_any(c: Column | str, needles: tuple[str, ...] | list[str]) -> Column:
    """Case-sensitive substring test against several needles; NULL stays NULL."""
    col = _col(c)
    test = None
    for needle in needles:
        hit = col.contains(needle)
        test = hit if test is None else (test | hit)
    return test


def normalise_spaces(c: Column | str) -> Column:
    """Trim white space (tabs included) and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\s+", " "), r"^ | $", "")


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values as text.  Rows that are equal, NULLs included, have the same one."""
    # Names go with the values, and NULLs are left out, so different rows never give the same text.
    texts = F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    return F.unhex(F.sha2(F.to_json(texts), 256))
