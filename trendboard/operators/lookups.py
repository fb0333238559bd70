"""Point lookups by country and date.

Requests repeat and are skewed towards a few countries. Each distinct lookup key (at most one per
country and day) is resolved once, and a salted join attaches the results to the requests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import days_between
from trendboard.functions.parsing import null_if_empty
from trendboard.operators.joins import salted_join, with_salt
from trendboard.operators.series import pack_filled, value_on

_LOOKUP_KEYS = ("country", "asked_day")


def lookup_scores(requests_df: DataFrame, trend_df: DataFrame) -> DataFrame:
    """Look up the moving average and score for each request, with a ``status`` that explains any miss.

    The lookup keys are shuffled to the trend's existing country partitions, so the trend is not shuffled.
    """
    value_cols = ("mov_average", "perc_increase")
    in_range = F.col("asked_day").between(F.col("first_day"), F.col("last_day"))
    results_df = (
        pack_filled(trend_df, *value_cols)
        .join(_distinct_lookup_keys(requests_df), "country")
        .select(
            *_LOOKUP_KEYS,
            "salts",
            F.when(in_range, "found").otherwise("out_of_range").alias("status"),
            *(value_on("asked_day", name).alias(name) for name in value_cols),
        )
    )
    is_invalid = null_if_empty("country").isNull() | F.col("asked_day").isNull()
    status = F.when(is_invalid, "invalid").otherwise(
        F.coalesce("status", F.lit("unknown_country"))
    )
    return _join_to_requests(requests_df, results_df).select(
        "request_id", *_LOOKUP_KEYS, status.alias("status"), *value_cols
    )


def lookup_latest_reports(requests_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Look up the country's latest report with non-null cases on or before each requested date, and its age.

    This is an as-of join: lookup keys and reports are sorted together, and the reports are forward-filled.
    """
    report_date = F.col("date_rep")
    valid_reports_df = reports_df.filter(F.col("cases").isNotNull()).select(
        "country",
        report_date.alias("asked_day"),
        F.lit(False).alias("is_question"),
        report_date.alias("report_day"),
        "cases",
    )
    date_window = Window.partitionBy("country").orderBy("asked_day", "is_question")
    fill_window = date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    results_df = (
        valid_reports_df.unionByName(
            _distinct_lookup_keys(requests_df).withColumn("is_question", F.lit(True)),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in ("report_day", "cases")
            }
        )
        .filter("is_question")
    )
    return _join_to_requests(requests_df, results_df).select(
        "request_id",
        "report_day",
        "cases",
        days_between("report_day", "asked_day").alias("age_days"),
    )


def suggest_names(input_names_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return the input names that match no country, each with its usage count and a suggested correction.

    ``suggestion`` is the country with the most ``n_rows`` whose name differs only in case, spaces,
    hyphens and underscores, or null. Joining on the normalized name avoids pairwise comparisons.
    """
    normalized_name = F.lower(F.translate("country", " -_", "")).alias("folded")
    most_frequent_name = F.min(
        F.struct((-F.col("n_rows")).alias("fewness"), "country")
    )["country"]
    suggestions_df = countries_df.groupBy(normalized_name).agg(
        most_frequent_name.alias("suggestion")
    )
    unmatched_df = (
        input_names_df.filter(F.col("country") != "")
        .groupBy("country")
        .agg(F.count("*").alias("n_uses"))
        .join(countries_df, "country", "left_anti")
        .select(F.col("country").alias("typed_name"), "n_uses", normalized_name)
    )
    return salted_join(
        unmatched_df, suggestions_df, ["folded"], ["typed_name"], "left"
    ).drop("folded")


def _distinct_lookup_keys(requests_df: DataFrame) -> DataFrame:
    """Return the distinct non-null lookup keys, each with the salts of its requests."""
    salted_df = with_salt(requests_df, ["request_id"]).dropna(subset=_LOOKUP_KEYS)
    return salted_df.groupBy(*_LOOKUP_KEYS).agg(F.collect_set("salt").alias("salts"))


def _join_to_requests(requests_df: DataFrame, results_df: DataFrame) -> DataFrame:
    replicated_df = results_df.withColumn("salt", F.explode("salts")).drop("salts")
    return with_salt(requests_df, ["request_id"]).join(
        replicated_df, [*_LOOKUP_KEYS, "salt"], "left"
    )
