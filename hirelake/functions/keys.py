"""Column expressions for the department and job keys of hire records.

Keys arrive as text in source extracts and as doubles in the warehouse fact.
Every rule here is a plain Catalyst expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key in a landed CSV file is numeric when, after surrounding blanks, it is an
# optional sign, digits with an optional fraction (or a fraction alone), and an
# optional exponent. An empty field is also loadable (it becomes 0).
NUMERIC_TEXT_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


def key_number(c: Column) -> Column:
    """The number that key text denotes; NULL for any other text, such as ``NaN`` or ``1d``."""
    return F.when(c.rlike(NUMERIC_TEXT_PATTERN), c.try_cast("double"))


def number_from_key_text(c: Column, what: str = "key") -> Column:
    """Load-time key cleaning for text keys.

    ``''`` becomes 0, NULL stays NULL, and other text becomes the number it
    denotes (``'7.0'`` is 7, ``'2.7'`` is 2.7). Text that denotes no number
    makes the query fail with an error naming the value.
    """
    parsed = key_number(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c == F.lit(""), F.lit(0.0))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a number: '"), c, F.lit("'")))
        )
        .cast("double")
    )


def bad_key_text(c: Column) -> Column:
    """True for key text that is neither NULL, empty, nor a number."""
    return c.isNotNull() & (c != F.lit("")) & key_number(c).isNull()


def is_numeric_key_text(c: Column) -> Column:
    """True when a CSV key field is empty or numeric text (see NUMERIC_TEXT_PATTERN)."""
    return c.isNull() | (c == F.lit("")) | c.rlike(NUMERIC_TEXT_PATTERN)


def number_from_csv_key(c: Column) -> Column:
    """A loadable CSV key as a double: empty (or missing) is 0, else its number."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0.0)).otherwise(
        F.trim(c, F.lit(" \t")).try_cast("double")
    )


def missing_key_to_zero(c: Column) -> Column:
    """Report-time key cleaning: NULL and NaN become 0, other values stay."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c.cast("double"))


def department_key(c: Column) -> Column:
    """The department join key: missing as 0, truncated toward zero to a bigint.

    A key beyond the range of a bigint is NULL and so matches no department.
    """
    return missing_key_to_zero(c).try_cast("long")


def job_key(c: Column) -> Column:
    """The job join key: missing as 0, otherwise unchanged (a fraction matches no job)."""
    return missing_key_to_zero(c)
