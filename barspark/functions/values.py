"""Scalar cleaning, parsing and comparison. Invalid input returns null, never an ANSI error."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed prices within this relative tolerance differ only by floating-point error.
RELATIVE_TOLERANCE = 1e-9

# Spark's casts are more lenient than these patterns: they also accept "1d", "0x1p3" and "2024-1".
_DECIMAL_CHARS_PATTERN = r"\A[0-9.eE+\- ]+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def normalize_symbol(symbol: Column | str) -> Column:
    """Trim the symbol and convert it to upper case."""
    return F.upper(F.trim(symbol))


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null, using the fact that infinity times zero is NaN.

    A conditional would make Spark evaluate an expensive ``number`` in both predicate and result.
    """
    return F.nanvl(number + number * 0, F.lit(None))


def parse_number(text: Column, in_lambda: bool = False) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces.

    Set ``in_lambda`` inside higher-order functions such as ``transform``. Spark does not eliminate
    common subexpressions there and would otherwise parse the text twice.
    """
    number = F.when(text.rlike(_DECIMAL_CHARS_PATTERN), text).try_cast("double")
    return let(number, finite) if in_lambda else finite(number)


def is_number(text: Column) -> Column:
    """Check whether ``parse_number`` can parse the text."""
    magnitude = F.coalesce(F.abs(text.try_cast("double")), F.lit(math.inf))
    return text.rlike(_DECIMAL_CHARS_PATTERN) & (magnitude < math.inf)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def exceeds(
    left: Column, right: Column, tolerance: float = RELATIVE_TOLERANCE
) -> Column:
    """Check whether ``left`` is greater than ``right`` by more than a relative tolerance."""
    return left - right > tolerance * F.greatest(F.abs(left), F.abs(right))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
