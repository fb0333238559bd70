"""Data quality checks for raw rows and for reporting patterns that distort rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import (
    date_range_window,
    days_between,
    date_ordered_window,
    week_start,
)
from trendboard.functions.numbers import (
    clamp_non_negative,
    round_for_comparison,
    snap_to_zero,
    median_of_sorted,
    zero_if_null,
    safe_divide,
)
from trendboard.functions.parsing import (
    with_pushdown_barrier,
    null_if_empty,
    parse_count,
    parse_day,
    parse_digits,
)
from trendboard.operators.figures import with_sender
from trendboard.operators.gaps import fill_gaps, gap_fill_value, with_days_covered
from trendboard.operators.joins import salted_join
from trendboard.operators.reports import sum_per_day, parse_valid_rows, drop_headers
from trendboard.operators.totals import running_total
from trendboard.schema import SENDER_REPORT_KEYS, RAW_COLUMNS, REPORT_KEYS, SENDER_KEYS
from trendboard.storage.scratch import materialize
from trendboard.task_sizes import repartition_by_series


def count_parse_errors(raw: DataFrame) -> DataFrame:
    """Count raw rows with each type of error per country. Rows without a country are grouped under ''."""
    parsed = drop_headers(raw).withColumns(
        {"day": parse_day("date_rep"), "count": parse_count("cases")}
    )
    date_parts_match = (
        parse_digits("rep_day", 4).eqNullSafe(F.day("day"))
        & parse_digits("rep_month", 4).eqNullSafe(F.month("day"))
        & parse_digits("rep_year", 4).eqNullSafe(F.year("day"))
    )
    has_raw_cases = null_if_empty("cases").isNotNull()
    return parsed.groupBy(F.coalesce("country", F.lit("")).alias("country")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("day").isNull()).alias("n_bad_date"),
        F.count_if(F.col("day").isNotNull() & ~date_parts_match).alias(
            "n_date_mismatch"
        ),
        F.count_if(~has_raw_cases).alias("n_missing_cases"),
        F.count_if(has_raw_cases & F.col("count").isNull()).alias("n_unreadable_cases"),
        F.count_if(F.col("count") < 0).alias("n_negative_cases"),
    )


def find_duplicate_reports(raw: DataFrame) -> DataFrame:
    """Find exact duplicates and conflicting rows per sender and day, with the surplus cases from duplicates."""
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("n_copies"))
    return (
        with_sender(parse_valid_rows(distinct_rows))
        .groupBy(*SENDER_REPORT_KEYS)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.when(F.count("*") == 1, "repeat").otherwise("conflict").alias("kind"),
            F.sum(zero_if_null("cases") * (F.col("n_copies") - 1)).alias(
                "surplus_cases"
            ),
        )
        .filter(F.col("n_rows") > 1)
    )


def fill_inflation(reports: DataFrame) -> DataFrame:
    """Compute how many days and cases gap filling adds per country, without generating the filled rows."""
    n_filled = (F.col("days_covered") - 1).cast("long")
    added_cases = n_filled * gap_fill_value(F.col("cases"), F.col("days_covered"))
    return (
        with_days_covered(reports)
        .groupBy("country")
        .agg(
            F.sum(n_filled).alias("n_filled"),
            F.max(n_filled).alias("longest_gap"),
            snap_to_zero(zero_if_null(F.sum("cases"))).alias("reported_cases"),
            snap_to_zero(zero_if_null(F.sum(added_cases))).alias("added_cases"),
        )
        .withColumn(
            "inflation_pct",
            safe_divide(100 * F.col("added_cases"), F.col("reported_cases")),
        )
    )


def absorb_recounts(reports: DataFrame) -> DataFrame:
    """Deduct negative counts from earlier reports, latest first, so the running total never decreases."""
    latest_first_window = Window.partitionBy("country").orderBy(F.desc("date_rep"))
    suffix_min = F.min("total").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    increment = F.col("adjusted_total") - F.lag("adjusted_total", 1, 0.0).over(
        date_ordered_window()
    )
    return (
        repartition_by_series(reports)
        .withColumn("total", running_total("cases"))
        .withColumn("adjusted_total", clamp_non_negative(suffix_min))
        .withColumn("step", increment)
        .select(
            "country",
            "date_rep",
            "cases",
            snap_to_zero(F.col("step")).alias("adjusted_cases"),
            "adjusted_total",
        )
    )


def redistribute_cases(reports: DataFrame) -> DataFrame:
    """Return non-negative daily cases that preserve the reported total.

    Negative counts are deducted from earlier reports, and cases are spread evenly across gaps. A report with a
    null count is treated as a gap unless it is the country's first or last. This preserves the full date range;
    days not covered by any count are null.
    """
    day = F.col("date_rep")
    country_window = Window.partitionBy("country")
    has_cases = F.col("cases").isNotNull()
    is_boundary = (day == F.min(day).over(country_window)) | (
        day == F.max(day).over(country_window)
    )
    flagged = repartition_by_series(reports).withColumn("is_end", is_boundary)
    adjusted = absorb_recounts(flagged.filter(has_cases | F.col("is_end")))
    return fill_gaps(
        adjusted.withColumn("cases", F.when(has_cases, F.col("adjusted_cases"))),
        conserve_total=True,
    )


def find_partial_reports(rows: DataFrame) -> DataFrame:
    """Find reports that undercount because only some of a country's active senders contributed.

    A sender is active from its first to its last report. ``missing_cases`` estimates the missing
    senders' cases for that day by spreading their next reports evenly across the gap.
    """
    is_missing = F.col("is_filled")
    return (
        fill_gaps(
            sum_per_day(with_sender(rows), SENDER_KEYS),
            keys=SENDER_KEYS,
            conserve_total=True,
        )
        .groupBy(*REPORT_KEYS)
        .agg(
            F.count_if(~is_missing).alias("n_reporting"),
            F.count_if(is_missing).alias("n_silent"),
            F.sum(F.when(is_missing, F.col("cases"))).alias("missing_cases"),
        )
        .filter((F.col("n_reporting") > 0) & (F.col("n_silent") > 0))
    )


def find_copied_weeks(
    reports: DataFrame, min_distinct_values: int = 5, min_total: float = 100
) -> DataFrame:
    """Find weeks in which several countries reported identical daily cases, which suggests misattributed data.

    Weeks with fewer than ``min_distinct_values`` distinct counts or ``min_total`` cases may match by chance
    and are skipped. Each country is listed once with its group's ``first_country``, rather than once per pair.
    """
    join_keys = ["week_start", "daily_cases"]
    cases_by_weekday = (
        F.max(F.when(F.weekday("date_rep") == weekday, F.col("cases")))
        for weekday in range(7)
    )
    n_distinct_values = F.size(F.array_distinct(F.array_compact("daily_cases")))
    weeks = materialize(
        reports.groupBy("country", week_start("date_rep").alias("week_start"))
        .agg(
            F.array(*cases_by_weekday).alias("daily_cases"),
            F.sum("cases").alias("cases"),
        )
        .filter(
            (F.col("cases") >= min_total) & (n_distinct_values >= min_distinct_values)
        )
    )
    pattern_counts = weeks.groupBy(*join_keys).agg(
        F.count("*").alias("n_countries"), F.min("country").alias("first_country")
    )
    return salted_join(
        weeks, pattern_counts.filter(F.col("n_countries") > 1), join_keys, ["country"]
    ).select("country", "week_start", "cases", "n_countries", "first_country")


def weekday_pattern(reports: DataFrame) -> DataFrame:
    """Return seven rows per country: each weekday's report count and mean cases relative to the country mean."""

    def aggregate_weekday(weekday: int) -> Column:
        matches_weekday = F.weekday("date_rep") + 1 == weekday
        return F.struct(
            F.lit(weekday).cast("long").alias("weekday"),
            F.count_if(matches_weekday).alias("n_reports"),
            F.avg(F.when(matches_weekday, F.col("cases"))).alias("mean_cases"),
        )

    country_stats = reports.groupBy("country").agg(
        F.min("date_rep").alias("first_day"),
        F.max("date_rep").alias("last_day"),
        F.avg("cases").alias("overall_mean"),
        F.array(*(aggregate_weekday(weekday) for weekday in range(1, 8))).alias(
            "weekdays"
        ),
    )
    weekday_offset = F.pmod(F.col("weekday") - 1 - F.weekday("first_day"), F.lit(7))
    n_days = F.floor((days_between("first_day", "last_day") - weekday_offset) / 7) + 1
    factor = safe_divide(F.col("mean_cases"), F.col("overall_mean"))
    return country_stats.select("*", F.inline("weekdays")).select(
        "country",
        "weekday",
        n_days.alias("n_days"),
        "n_reports",
        "mean_cases",
        factor.alias("factor"),
    )


def find_spikes(
    reports: DataFrame,
    baseline_days: int = 28,
    min_baseline_reports: int = 7,
    threshold: float = 10,
) -> DataFrame:
    """Find reports more than ``threshold`` median absolute deviations (MAD, floored at 1) from the trailing median."""
    baseline_cases = F.collect_list("cases").over(date_range_window(-baseline_days, -1))
    residual = F.col("cases") - F.col("baseline_median")
    deviations = F.transform(
        "baseline", lambda value: F.abs(value - F.col("baseline_median"))
    )
    return (
        reports.filter(F.col("cases").isNotNull())
        .withColumn("baseline", baseline_cases)
        .filter(F.size("baseline") >= min_baseline_reports)
        .withColumn("baseline", F.sort_array("baseline"))
        .withColumn(
            "baseline_median",
            with_pushdown_barrier(median_of_sorted(F.col("baseline"))),
        )
        .filter(F.abs(residual) > threshold)
        .withColumn("deviations", F.sort_array(deviations))
        .withColumn(
            "baseline_spread",
            with_pushdown_barrier(median_of_sorted(F.col("deviations"))),
        )
        .withColumn("score", residual / F.greatest("baseline_spread", F.lit(1)))
        .filter(F.abs(round_for_comparison("score")) > threshold)
        .select(
            "country",
            "date_rep",
            "cases",
            "baseline_median",
            "baseline_spread",
            "score",
        )
    )
