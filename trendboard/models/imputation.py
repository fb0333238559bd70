"""Impute missing or unparseable case counts in reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import clamp_non_negative, zero_if_null
from trendboard.models.linear import fit_linear
from trendboard.operators.gaps import with_days_covered
from trendboard.storage.scratch import materialize


def impute_cases(reports: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Impute cases for reports with a null count, and for those ``held_out`` for evaluation.

    The baseline is the mean log count of the three reports on either side. A single regression across all
    countries adjusts it for the broader trend, the country's day-of-week effect and the number of days that
    the report covers. Held-out values are masked first and returned only as ``actual_cases``.
    """
    cases = F.col("cases")
    is_masked = F.lit(False) if held_out is None else held_out & (cases >= 0)
    masked_df = with_days_covered(reports).select(
        "country",
        "date_rep",
        (cases.isNull() | is_masked).alias("is_wanted"),
        F.when(is_masked, cases).alias("actual_cases"),
        F.when(~is_masked & (cases >= 0), F.log1p(cases)).alias("value"),
        F.log("days_covered").alias("cover"),
    )

    def average_neighbors(column_name: str, n_reports: int) -> Column:
        return _leave_one_out_mean(
            column_name, date_ordered_window().rowsBetween(-n_reports, n_reports)
        )

    log_level = F.col("level")
    baseline_df = (
        masked_df.withColumns(
            {
                "adjacent": average_neighbors("value", 1),
                "near": average_neighbors("value", 3),
                "wide": average_neighbors("value", 7),
                "extra_cover": F.col("cover")
                - zero_if_null(average_neighbors("cover", 3)),
            }
        )
        .withColumn("level", zero_if_null(F.coalesce("near", "wide")))
        .withColumn("residual", F.col("value") - log_level)
        .withColumn("weekday", F.weekday("date_rep"))
    )
    weekday_window = Window.partitionBy("country", "weekday")
    base_features = {
        "adjacent": zero_if_null(F.col("adjacent") - log_level),
        "wide": zero_if_null(F.col("wide") - log_level),
        "weekday_residual": _leave_one_out_mean(
            "residual", weekday_window, shrinkage=1
        ),
        "weekday_cover": _leave_one_out_mean(
            "extra_cover", weekday_window, shrinkage=1
        ),
        "smallness": F.exp(-log_level),
    }
    interaction_features = {
        "small_residual": F.col("smallness") * F.col("weekday_residual"),
        "small_cover": F.col("smallness")
        * (F.col("extra_cover") - F.col("weekday_cover")),
    }
    features = ["extra_cover", *base_features, *interaction_features]
    features_df = materialize(
        baseline_df.withColumns(base_features)
        .withColumns(interaction_features)
        .select(
            "country",
            "date_rep",
            "is_wanted",
            "actual_cases",
            "level",
            "residual",
            *features
        )
    )
    correction = fit_linear(
        features_df.filter(F.col("residual").isNotNull()), features, F.col("residual")
    )
    estimate = clamp_non_negative(F.expm1(log_level + correction))
    return features_df.filter("is_wanted").select(
        "country", "date_rep", "actual_cases", estimate.alias("estimated_cases")
    )


def _leave_one_out_mean(
    column_name: str, window: WindowSpec, shrinkage: int = 0
) -> Column:
    """Return the window mean excluding the current row, shrunk towards 0 by a pseudo-count of ``shrinkage``."""
    others_sum = zero_if_null(F.sum(column_name).over(window)) - zero_if_null(
        column_name
    )
    n_others = F.count(column_name).over(window) - F.col(column_name).isNotNull().cast(
        "int"
    )
    return F.try_divide(others_sum, n_others + shrinkage)
