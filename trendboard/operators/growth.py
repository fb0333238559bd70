"""Outbreak metrics derived from the trend: growth rates, waves and the case-to-death lag."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import days_between, date_ordered_window, week_start
from trendboard.functions.numbers import EPSILON, round_for_comparison, snap_to_zero
from trendboard.operators.ordering import exact_quantiles
from trendboard.operators.series import pack_series
from trendboard.operators.totals import running_total
from trendboard.session import get_shuffle_partitions

DAYS_PER_BLOCK = 4096


def weekly_growth_rates(trend: DataFrame, min_points: int = 10) -> DataFrame:
    """Estimate the moving average's exponential growth rate over the two weeks ending each Sunday."""
    average = F.col("mov_average")
    log_average = F.when(average > 0, F.log(average))
    week_end_dates = F.array(
        *(F.date_add(week_start("date_rep"), days) for days in (6, 13))
    )
    return (
        trend.select("country", "date_rep", log_average.alias("log_average"))
        .withColumn("week_end", F.explode(week_end_dates))
        .groupBy("country", "week_end")
        .agg(
            F.max("date_rep").alias("last_day"),
            F.count("log_average").alias("n_points"),
            snap_to_zero(
                F.regr_slope("log_average", F.datediff("date_rep", "week_end"))
            ).alias("growth_rate"),
        )
        .filter(
            (F.col("last_day") == F.col("week_end")) & (F.col("n_points") >= min_points)
        )
        .withColumn("doubling_days", F.try_divide(F.lit(math.log(2)), "growth_rate"))
        .drop("last_day")
    )


def rising_runs(trend: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a country's moving average increased."""
    date_window = date_ordered_window()
    return (
        trend.withColumn("previous_average", F.lag("mov_average").over(date_window))
        .filter(F.col("perc_increase") > 0)
        .withColumn("run", F.date_sub("date_rep", F.row_number().over(date_window)))
        .groupBy("country", "run")
        .agg(
            F.min("date_rep").alias("start_day"),
            F.max("date_rep").alias("end_day"),
            F.count("*").alias("n_days"),
            F.min_by("previous_average", "date_rep").alias("average_before"),
            F.max_by("mov_average", "date_rep").alias("average_at_end"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def find_peaks(trend: DataFrame, radius_days: int = 28) -> DataFrame:
    """Find the moving average's local maxima within ``radius_days`` on either side; ties go to the first day."""
    date_window = date_ordered_window()
    height = F.col("height")
    # One rolling maximum covers both sides, using a lag of 1 and a lead of radius_days. These are null
    # beyond the series boundaries, which excludes the day.
    rolling_max = F.greatest(
        F.max(height).over(date_window.rowsBetween(1 - radius_days, 0)), F.lit(0)
    )
    is_peak = (
        (F.row_number().over(date_window) > radius_days)
        & (height > F.lag("highest").over(date_window))
        & (height >= F.lead("highest", radius_days).over(date_window))
    )
    return (
        trend.withColumn("height", round_for_comparison("mov_average"))
        .withColumn("highest", rolling_max)
        .withColumn("is_peak", is_peak)
        .filter("is_peak")
        .select(
            "country",
            F.row_number().over(date_window).cast("long").alias("wave_no"),
            F.col("date_rep").alias("peak_day"),
            F.col("mov_average").alias("peak_average"),
            days_between(F.lag("date_rep").over(date_window), "date_rep").alias(
                "days_since_previous"
            ),
        )
    )


def best_death_lags(
    averages_df: DataFrame, max_lag: int = 28, min_pairs: int = 60
) -> DataFrame:
    """Find, per country, the lag at which ``deaths_avg_7`` correlates best with ``cases_avg_7``.

    Series are shuffled as arrays of bounded length, so a very long one is distributed across the cluster.
    The lagged pairs are generated and aggregated within each partition and are never shuffled.
    """
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("cases_avg_7"), F.lit(DAYS_PER_BLOCK))
    )
    block_sizes = {
        "cases_avg_7": DAYS_PER_BLOCK,
        "deaths_avg_7": DAYS_PER_BLOCK + max_lag,
    }
    deaths_at_lag = F.get("deaths_avg_7", F.col("day_no") + F.col("lag_days"))
    pairs_df = (
        pack_series(averages_df, "cases_avg_7", "deaths_avg_7")
        .withColumn("start", block_starts)
        .select(
            "country",
            "start",
            *(
                F.slice(name, F.col("start"), size).alias(name)
                for name, size in block_sizes.items()
            )
        )
        .repartition(
            get_shuffle_partitions(averages_df.sparkSession), "country", "start"
        )
        .withColumn("lag_days", F.explode(F.lit(list(range(max_lag + 1)))))
        .select(
            "country",
            "lag_days",
            "deaths_avg_7",
            F.posexplode("cases_avg_7").alias("day_no", "cases"),
        )
        .select("country", "lag_days", "cases", deaths_at_lag.alias("deaths"))
        .dropna()
    )

    def has_variance(name: str) -> Column:
        return round_for_comparison(F.min(name)) < round_for_comparison(F.max(name))

    correlation = F.try_divide(
        F.covar_pop("cases", "deaths"), F.stddev_pop("cases") * F.stddev_pop("deaths")
    )
    lag_stats_df = pairs_df.groupBy("country", "lag_days").agg(
        F.count("*").alias("n_pairs"),
        correlation.alias("correlation"),
        F.when(F.sum("cases") > EPSILON, F.sum("deaths") / F.sum("cases")).alias(
            "fatality_ratio"
        ),
        (has_variance("cases") & has_variance("deaths")).alias("both_vary"),
    )
    rank_window = Window.partitionBy("country").orderBy(
        round_for_comparison("correlation").desc(), "lag_days"
    )
    return (
        lag_stats_df.filter(F.col("both_vary") & (F.col("n_pairs") >= min_pairs))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "country",
            F.col("lag_days").cast("long"),
            "n_pairs",
            "correlation",
            "fatality_ratio",
        )
    )


def aligned_quartiles(trend: DataFrame, threshold: float = 100) -> DataFrame:
    """Compute moving average quartiles across countries by days since each reached ``threshold`` reported cases."""
    threshold_date = F.when(F.col("reported_total") >= threshold, F.col("date_rep"))
    aligned_df = (
        trend.withColumn(
            "reported_total", running_total(F.when(~F.col("is_filled"), F.col("cases")))
        )
        .withColumn(
            "days_since",
            days_between(F.min(threshold_date).over(date_ordered_window()), "date_rep"),
        )
        .filter(F.col("days_since").isNotNull())
    )
    quartiles_df = exact_quantiles(
        aligned_df,
        ["days_since"],
        "mov_average",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
    )
    return quartiles_df.withColumnRenamed("group_size", "n_countries")


def cusum_alarms(
    filled_df: DataFrame,
    baseline_days: int = 28,
    min_baseline: int = 14,
    slack: float = 0.5,
    limit: float = 5,
) -> DataFrame:
    """Return the days on which a country's CUSUM of cases against a rolling baseline exceeds ``limit``.

    The statistic accumulates z-scores minus ``slack`` and resets after each alarm.
    The reset requires a fold over each series instead of a running sum.
    """
    baseline_window = date_ordered_window().rowsBetween(-baseline_days, -1)
    baseline_stddev = F.greatest(F.stddev_samp("cases").over(baseline_window), F.lit(1))
    z_score = (F.col("cases") - F.avg("cases").over(baseline_window)) / baseline_stddev
    scored_df = filled_df.withColumn(
        "z", F.when(F.count("cases").over(baseline_window) >= min_baseline, z_score)
    )

    def update_state(state: Column, row: Column) -> Column:
        cusum = F.greatest(state["excess"] + row["z"] - slack, F.lit(0))
        alarm = F.struct(
            row["date_rep"].alias("alarm_day"),
            row["cases"].alias("cases"),
            cusum.alias("excess"),
        )
        reset_state = F.struct(
            F.lit(0.0).alias("excess"),
            F.array_append(state["alarms"], alarm).alias("alarms"),
        )
        accumulated_state = F.struct(
            cusum.alias("excess"), state["alarms"].alias("alarms")
        )
        return F.when(
            (cusum > limit) & (round_for_comparison(cusum) > limit), reset_state
        ).otherwise(accumulated_state)

    empty_alarms = F.array().cast(
        "array<struct<alarm_day: date, cases: double, excess: double>>"
    )
    initial_state = F.struct(F.lit(0.0).alias("excess"), empty_alarms.alias("alarms"))
    final_state = F.aggregate(
        F.arrays_zip("date_rep", "cases", "z"), initial_state, update_state
    )
    return pack_series(scored_df.filter(F.col("z").isNotNull()), "cases", "z").select(
        "country", F.inline(final_state["alarms"])
    )
