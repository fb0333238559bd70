"""Nowcasting of recent global case totals to correct for reporting delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import explode_date_range, in_period
from trendboard.functions.numbers import zero_if_null, safe_divide
from trendboard.operators.figures import daily_versions, usable_messages


def nowcast(
    updates: DataFrame, max_delay_days: int = 14, training_days: int = 28
) -> DataFrame:
    """Return known and expected cases for each of the ``max_delay_days`` days before the feed's latest date.

    Uses the chain-ladder method: the development factor from each age to the next is estimated from the
    latest ``training_days`` days past that age. The feed is first aggregated by day and validity period,
    so the size of all downstream data, including broadcasts, is bounded by the two parameters.
    """
    as_of_date = updates.agg(F.to_date(F.max("sent_at")).alias("today"))
    messages = usable_messages(updates).withColumn(
        "age_now", F.datediff(as_of_date.scalar(), "date_rep")
    )
    recent = messages.filter(
        F.col("age_now").between(1, max_delay_days + training_days - 1)
        & (F.datediff(F.to_date("sent_at"), "date_rep") <= max_delay_days)
    )
    period_totals = (
        daily_versions(recent, F.greatest(F.to_date("sent_at"), "date_rep"))
        .groupBy("date_rep", "known_from", "known_until")
        .agg(F.sum("cases").alias("cases"))
        .withColumn("age_now", F.datediff(as_of_date.scalar(), "date_rep"))
    )
    age = F.col("age")
    ages = F.explode(F.lit(list(range(max_delay_days))))
    factors = (
        period_totals.withColumn("age", ages)
        .filter((F.col("age_now") - age).between(1, training_days))
        .groupBy("age")
        .agg(
            safe_divide(_cases_known_at_age(age + 1), _cases_known_at_age(age)).alias(
                "factor"
            )
        )
    )
    known_totals = period_totals.groupBy(F.col("date_rep").alias("day")).agg(
        _cases_known_at_age(F.col("age_now")).alias("known")
    )
    cumulative_factors = (
        as_of_date.withColumn(
            "day",
            explode_date_range(
                F.date_sub("today", max_delay_days), F.date_sub("today", 1)
            ),
        )
        .withColumn("age", ages)
        .join(F.broadcast(factors), "age", "left")
        .groupBy("day")
        .agg(
            F.product(F.when(age >= F.datediff("today", "day"), F.col("factor"))).alias(
                "growth"
            )
        )
    )
    expected = zero_if_null("known") * F.coalesce("growth", F.lit(1))
    return cumulative_factors.join(F.broadcast(known_totals), "day", "left").select(
        "day",
        zero_if_null("known").alias("known_cases"),
        expected.alias("expected_cases"),
    )


def _cases_known_at_age(age: Column) -> Column:
    """Return an aggregate that sums cases over the versions in effect ``age`` days after their report date."""
    is_effective = in_period(F.date_add("date_rep", age), "known_from", "known_until")
    return zero_if_null(F.sum(F.when(is_effective, F.col("cases"))))
