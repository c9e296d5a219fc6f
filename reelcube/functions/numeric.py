"""Numeric column expressions: decades, rating precision and statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcube.functions.text import UNKNOWN_YEAR, col

# Precision of the rating stored in the title dimension.
RATING_TYPE = "decimal(3,1)"


def decade_of(year: str | Column) -> Column:
    """Year divided by ten with the remainder dropped, times ten (1987 -> 1980)."""
    y = col(year)
    return (y - (y % F.lit(10))).cast("int")


def valid_year(year: str | Column) -> Column:
    """A start year counts when it is present and not negative."""
    y = col(year)
    return y.isNotNull() & (y >= F.lit(0))


def year_or_unknown(year: str | Column) -> Column:
    y = col(year)
    return F.when(valid_year(y), y).otherwise(F.lit(UNKNOWN_YEAR)).cast("int")


def decade_or_unknown(year: str | Column) -> Column:
    """Decade of a valid year, else the unknown decade -1."""
    y = col(year)
    return F.when(valid_year(y), decade_of(y)).otherwise(F.lit(UNKNOWN_YEAR)).cast("int")


def narrow_rating(rating: str | Column) -> Column:
    """Round a rating to one decimal, halves away from zero (7.25 -> 7.3)."""
    return col(rating).cast(RATING_TYPE)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate over rows where both values are present.

    NULL when fewer than two such rows remain or when either variable is
    constant (a zero standard deviation).
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    # Merged partial sums give a constant a tiny deviation, so its extremes are compared.
    denom = F.when(varies(x) & varies(y), F.stddev_pop(x) * F.stddev_pop(y))
    r = F.try_divide(F.covar_pop(x, y), F.when(denom > 0, denom))
    # least and greatest pass over nulls.
    return F.when((F.count(x) >= 2) & r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def varies(x: str | Column) -> Column:
    """Whether a value takes more than one number, as an aggregate."""
    return F.min(col(x)) < F.max(col(x))
