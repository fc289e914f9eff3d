"""Column expressions for reading the extract's text-typed values.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from roadlens.functions.text import (
    contains_any,
    decimal_text,
    int_text,
    is_digits,
    normalise_spaces,
    row_digest,
    valid_vin,
)

__all__ = [
    "contains_any",
    "decimal_text",
    "int_text",
    "is_digits",
    "normalise_spaces",
    "row_digest",
    "valid_vin",
]
