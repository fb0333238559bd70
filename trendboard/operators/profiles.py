"""Country attributes extracted from the denormalized raw rows: code, continent and population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.parsing import null_if_empty, parse_digits

UNKNOWN_CONTINENT = "Unknown"


def country_profiles(df: DataFrame) -> DataFrame:
    """Return the latest valid value of each attribute and the number of senders for each country.

    The rows are first reduced to distinct attribute combinations, of which each sender has only a few.
    """
    attributes_df = df.groupBy(
        "country", "geo_id", "country_code", "continent", "pop_data_2019"
    ).agg(F.max("date_rep").alias("last_stated"))
    return attributes_df.groupBy("country").agg(
        _latest_non_null(null_if_empty("country_code")).alias("country_code"),
        _latest_non_null(null_if_empty("continent")).alias("continent"),
        _latest_non_null(_population()).alias("population"),
        F.count_distinct(null_if_empty("geo_id")).alias("n_geo_ids"),
    )


def with_profile(series_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``continent`` ('Unknown' if missing) and ``population``. Expects at most one row per country and day."""
    continent = F.coalesce("continent", F.lit(UNKNOWN_CONTINENT)).alias("continent")
    return series_df.join(
        profiles_df.select("country", continent, "population"), "country"
    )


def attribute_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each country's continent and population, tracked per attribute."""
    daily_df = df.groupBy("country", "date_rep").agg(
        F.max(null_if_empty("continent")).alias("continent"),
        F.max(_population()).cast("string").alias("population"),
    )
    attribute_window = date_ordered_window(("country", "attribute"))
    return (
        daily_df.repartition("country")
        .select(
            "country",
            "date_rep",
            F.explode(_columns_to_map("continent", "population")).alias(
                "attribute", "value"
            ),
        )
        .filter(F.col("value").isNotNull())
        .withColumn("previous", F.lag("value").over(attribute_window))
        .filter(~F.col("value").eqNullSafe(F.col("previous")))
        .select(
            "country",
            "attribute",
            F.col("date_rep").alias("valid_from"),
            F.lead("date_rep").over(attribute_window).alias("valid_to"),
            "value",
        )
    )


def _population() -> Column:
    return F.nullif(parse_digits("pop_data_2019", 18), F.lit(0))


def _latest_non_null(value: Column) -> Column:
    """Return the latest non-null value, breaking ties on the same date by the greatest value."""
    return F.max(
        F.when(value.isNotNull(), F.struct("last_stated", value.alias("value")))
    )["value"]


def _columns_to_map(*columns: str) -> Column:
    return F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
