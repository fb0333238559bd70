"""Recovery of raw rows with an invalid date or missing country, using their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.parsing import null_if_empty, parse_count, parse_day
from trendboard.operators.joins import lookup_join
from trendboard.operators.reports import is_invalid_row, parse_valid_rows
from trendboard.schema import HEADER_MARKER, RAW_COLUMNS, REPORT_KEYS
from trendboard.storage.scratch import materialize

# Code columns used to look up a missing country name, most specific first.
_CODES = ("geo_id", "country_code")


def repair_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid raw rows, adding ``repaired_day`` and ``repaired_country`` where they can be inferred.

    An invalid date is rebuilt from the day, month and year columns. A missing country is looked up by code, provided
    all valid rows with that code agree on the name. Valid dates and names are kept, and headers are never repaired.
    """
    code_mappings = (
        parse_valid_rows(raw)
        .unpivot("country", list(_CODES), "kind", "code")
        .filter(F.col("code") != "")
    )
    names = code_mappings.groupBy("kind", "code").agg(
        F.min("country").alias("name"), F.max("country").alias("last_name")
    )
    unambiguous = materialize(names.filter(F.col("name") == F.col("last_name")))

    invalid_rows = raw.filter(is_invalid_row())
    for code in _CODES:
        name_lookup = (
            unambiguous.filter(F.col("kind") == code)
            .select("code", "name")
            .toDF(code, f"name_by_{code}")
        )
        invalid_rows = lookup_join(
            invalid_rows, name_lookup, [code], RAW_COLUMNS, "left"
        )
    with_fallback_date = invalid_rows.withColumn(
        "from_numbers",
        F.concat("rep_day", F.lit("/"), "rep_month", F.lit("/"), "rep_year"),
    )
    day = F.coalesce(parse_day("date_rep"), parse_day("from_numbers"))
    return with_fallback_date.select(
        *RAW_COLUMNS,
        F.when(~F.col("date_rep").eqNullSafe(HEADER_MARKER), day).alias("repaired_day"),
        F.coalesce(
            null_if_empty("country"), *(f"name_by_{code}" for code in _CODES)
        ).alias("repaired_country"),
    )


def is_recovered() -> Column:
    """Return a predicate for rows from ``repair_rows`` that now have both a valid date and a country."""
    return F.col("repaired_day").isNotNull() & F.col("repaired_country").isNotNull()


def merge_recovered_rows(valid_rows: DataFrame, repaired: DataFrame) -> DataFrame:
    """Aggregate valid and recovered rows into reports, with ``n_recovered`` and the pre-recovery ``old_cases``."""
    recovered = repaired.filter(is_recovered()).select(
        "repaired_country",
        "repaired_day",
        parse_count("cases"),
        parse_count("deaths"),
        F.lit(True),
    )
    return (
        valid_rows.select(
            *REPORT_KEYS, "cases", "deaths", F.lit(False).alias("is_recovered")
        )
        .union(recovered)
        .groupBy(*REPORT_KEYS)
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            F.count("*").alias("n_rows"),
            F.count_if("is_recovered").alias("n_recovered"),
            F.sum(F.when(~F.col("is_recovered"), F.col("cases"))).alias("old_cases"),
        )
    )
