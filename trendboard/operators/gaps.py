"""Gap detection and filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import (
    days_between,
    explode_date_range,
    date_ordered_window,
)
from trendboard.schema import COUNTRY_KEYS
from trendboard.task_sizes import repartition_by_series


def with_days_covered(
    reports_df: DataFrame, keys: Sequence[str] = COUNTRY_KEYS
) -> DataFrame:
    """Add ``days_covered``: the days since the previous report, or 1 for the first."""
    previous_date = F.lag("date_rep").over(date_ordered_window(keys))
    return repartition_by_series(reports_df, keys).withColumn(
        "days_covered", F.coalesce(F.datediff("date_rep", previous_date), F.lit(1))
    )


def find_gaps(reports_df: DataFrame, keys: Sequence[str] = COUNTRY_KEYS) -> DataFrame:
    """Return one row per pair of consecutive reports more than a day apart, with the missing dates."""
    pairs_df = repartition_by_series(reports_df, keys).select(
        *keys,
        F.col("date_rep").alias("gap_after"),
        F.lead("date_rep").over(date_ordered_window(keys)).alias("next_report"),
    )
    return (
        pairs_df.withColumn("diff", days_between("gap_after", "next_report"))
        .filter(F.col("diff") > 1)
        .withColumn(
            "missing_days",
            F.sequence(F.date_add("gap_after", 1), F.date_sub("next_report", 1)),
        )
    )


def explode_gaps(
    reports_df: DataFrame,
    keys: Sequence[str] = COUNTRY_KEYS,
    since: Column | None = None,
) -> DataFrame:
    """Backward-fill missing dates with a copy of the next report, flagging the copies with ``is_filled``.

    The copies are generated without a further shuffle, so the result stays partitioned by series.
    """
    first_covered_date = F.date_sub("report_day", F.col("days_covered") - 1)
    start_date = (
        first_covered_date if since is None else F.greatest(first_covered_date, since)
    )
    return (
        with_days_covered(reports_df, keys)
        .withColumnRenamed("date_rep", "report_day")
        .withColumn("date_rep", explode_date_range(start_date, F.col("report_day")))
        .withColumn("is_filled", F.col("date_rep") != F.col("report_day"))
        .drop("report_day")
    )


def gap_fill_value(value: Column, days_covered: Column) -> Column:
    """Impute a missing day's value from the next report, which is ``days_covered`` days after the previous one."""
    return value / (days_covered + 1)


def fill_gaps(
    reports_df: DataFrame,
    measures: Sequence[str] = ("cases",),
    keys: Sequence[str] = COUNTRY_KEYS,
    conserve_total: bool = False,
    since: Column | None = None,
) -> DataFrame:
    """Fill each series so that it has a row for every day from its first to its last report.

    Between reports d days apart, each missing day gets 1/(d+1) of the later report, which is left
    unchanged, so filling adds to the series total. With ``conserve_total`` the later report is instead
    distributed evenly over its d days. Dates before ``since`` are not generated.
    """
    days_covered = F.col("days_covered")

    def impute(value: Column) -> Column:
        if conserve_total:
            return value / days_covered
        return F.when(
            F.col("is_filled"), gap_fill_value(value, days_covered)
        ).otherwise(value)

    return explode_gaps(reports_df, keys, since).select(
        *keys,
        "date_rep",
        *(impute(F.col(name)).alias(name) for name in measures),
        "is_filled",
    )
