"""Feed history: record versions, reporting delays and point-in-time trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import days_between, in_period
from trendboard.functions.numbers import zero_if_null
from trendboard.operators.figures import daily_versions, standing
from trendboard.operators.gaps import fill_gaps
from trendboard.operators.ordering import range_partition_and_sort
from trendboard.operators.trend import AVERAGE_DAYS, with_trend
from trendboard.schema import SENDER_REPORT_KEYS, REPORT_KEYS


def version_history(messages_df: DataFrame) -> DataFrame:
    """Return every version of each sender's report with its version number and validity interval.

    A key can have any number of messages, so they are range-partitioned and numbered per partition. The few
    keys that span partitions then get a version offset from earlier ones and the first message of the next.
    """
    sorted_df = range_partition_and_sort(
        messages_df.drop("deaths").distinct(),
        [*SENDER_REPORT_KEYS, "sent_at", "update_id"],
    )
    partition_keys = [*SENDER_REPORT_KEYS, "slice_no"]
    message = F.struct("sent_at", "withdrawn")
    n_versions = F.count_if(~F.col("withdrawn"))

    cross_partition_window = Window.partitionBy(*SENDER_REPORT_KEYS).orderBy("slice_no")
    boundaries_df = (
        sorted_df.groupBy(*partition_keys)
        .agg(
            n_versions.alias("n"),
            F.min("sent_at").alias("sent_at"),
            F.min_by("withdrawn", "slice_row").alias("withdrawn"),
        )
        .select(
            *partition_keys,
            (F.sum("n").over(cross_partition_window) - F.col("n")).alias("n_earlier"),
            F.lead(message).over(cross_partition_window).alias("in_next_slice"),
        )
        .filter((F.col("n_earlier") > 0) | F.col("in_next_slice").isNotNull())
    )

    # At most two keys per partition cross its boundaries, which bounds the broadcast size.
    partition_window = Window.partitionBy(*partition_keys).orderBy("slice_row")
    versioned_df = sorted_df.join(
        F.broadcast(boundaries_df), partition_keys, "left"
    ).withColumns(
        {
            "version": zero_if_null("n_earlier") + n_versions.over(partition_window),
            "next": F.coalesce(F.lead(message).over(partition_window), "in_next_slice"),
        }
    )
    return standing(versioned_df).select(
        "update_id",
        *SENDER_REPORT_KEYS,
        "version",
        "cases",
        F.col("sent_at").alias("valid_from"),
        F.col("next.sent_at").alias("valid_to"),
        F.coalesce("next.withdrawn", F.lit(False)).alias("withdrawn"),
    )


def delay_statistics(messages_df: DataFrame) -> DataFrame:
    """Summarize, per country, the delay in days until a report is first sent and the number of revised reports.

    Exact quantiles come from a histogram of delays, so the date range bounds the rows per country.
    """
    delays_df = (
        standing(messages_df)
        .groupBy(*SENDER_REPORT_KEYS)
        .agg(
            days_between("date_rep", F.to_date(F.min("sent_at"))).alias("delay"),
            (F.min("update_id") != F.max("update_id")).alias("is_revised"),
        )
    )
    country_window = Window.partitionBy("country")
    histogram_df = (
        delays_df.groupBy("country", "delay")
        .agg(F.count("*").alias("n"), F.count_if("is_revised").alias("n_revised"))
        .withColumns(
            {
                "n_up_to": F.sum("n").over(country_window.orderBy("delay")),
                "n_all": F.sum("n").over(country_window),
            }
        )
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("n_up_to") >= percent * F.col("n_all"), F.col("delay"))
        )

    return histogram_df.groupBy("country").agg(
        F.sum("n").alias("n_figures"),
        F.sum("n_revised").alias("n_revised"),
        (F.sum(F.col("n") * F.col("delay")) / F.sum("n")).alias("mean_delay"),
        delay_percentile(50).alias("median_delay"),
        delay_percentile(90).alias("p90_delay"),
        F.max("delay").alias("max_delay"),
    )


def trend_as_first_known(messages_df: DataFrame) -> DataFrame:
    """Compute each report date's trend row using only the messages sent by the end of the next day.

    A day's score depends on the preceding week's reports and the last report before that week.
    Instead of replaying the feed once per day, each report version is replicated only to the snapshot
    dates (``edition``) that may need it, and each (country, edition) is scored as an eight-day series.
    """
    first_snapshot_date = F.greatest(F.date_sub(F.to_date("sent_at"), 1), "date_rep")
    versions_df = (
        daily_versions(messages_df, first_snapshot_date)
        .groupBy(*REPORT_KEYS, "known_from", "known_until")
        .agg(F.sum("cases").alias("cases"))
    )
    series_keys = ("country", "edition")
    reports_df = (
        _explode_by_edition(versions_df)
        .groupBy(*series_keys, "date_rep")
        .agg(F.sum("cases").alias("cases"))
    )
    trend_df = with_trend(
        fill_gaps(
            reports_df, keys=series_keys, since=F.date_sub("edition", AVERAGE_DAYS)
        ),
        series_keys,
    )
    return trend_df.filter(F.col("date_rep") == F.col("edition")).drop("edition")


def _explode_by_edition(versions_df: DataFrame) -> DataFrame:
    """Replicate each version to every ``edition`` in which it is valid and its country reported on time.

    A version is no longer needed once a later report that is never revised is a week old.
    """
    report_date = F.col("date_rep")
    known_from = F.col("known_from")
    date_desc_window = Window.partitionBy("country").orderBy(
        F.unix_date(report_date).desc()
    )
    later_dates_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    all_dates_window = date_desc_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_date = F.when(
        F.col("known_until").isNull(),
        F.greatest(known_from, F.date_add(report_date, AVERAGE_DAYS)),
    )
    bounded_df = versions_df.withColumns(
        {
            "needed_until": F.least(
                "known_until", F.min(cutoff_date).over(later_dates_window)
            ),
            "editions": F.collect_set(
                F.when(known_from == report_date, report_date)
            ).over(all_dates_window),
        }
    )
    matching_editions = F.filter(
        "editions", lambda edition: in_period(edition, "known_from", "needed_until")
    )
    return bounded_df.withColumn("edition", F.explode(matching_editions))
