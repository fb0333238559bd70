"""Strict parsers for the string fields of a report. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def null_if_empty(name: str) -> Column:
    """Replace empty strings in the column with null."""
    return F.when(F.col(name) != "", F.col(name))


def parse_day(name: str, date_format: str | None = None) -> Column:
    """Parse a date with the given Spark datetime pattern, defaulting to day/month/year with optional zero padding.

    The default uses a cast because Spark's pattern parser is several times slower and
    depends on the session's legacy parser policy.
    """
    text = F.col(name)
    if date_format is not None:
        return F.try_to_date(text, date_format)
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return F.when(
        text.rlike(_DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_digits(name: str, max_digits: int) -> Column:
    """Parse an integer consisting only of 1 to ``max_digits`` ASCII digits."""
    text = F.col(name)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def parse_count(name: str) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``Infinity`` or ``12d``."""
    text = F.col(name)
    number = text.try_cast("double")
    return F.coalesce(
        parse_digits(name, 15).cast("double"),
        F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number),
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression.

    Catalyst inlines a projected expression into every filter that it pushes past the projection.
    It does not push filters past a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
