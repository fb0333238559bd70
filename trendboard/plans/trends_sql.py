"""DuckDB SQL equivalents of the plans in ``trends``."""

from trendboard.plans.coverage_sql import date_series_sql
from trendboard.plans.reports_sql import (
    DISTINCT_COUNTRIES,
    NORMALIZED_REPORTS,
    denoise_sql,
)


def fill_gaps_sql(
    reports_query: str, keys: str = "country", measures: tuple[str, ...] = ("cases",)
) -> str:
    """Build SQL that returns the reports plus an imputed row for each missing date."""
    fill_exprs = ", ".join(
        f"{measure} / (date_rep - previous + 1)" for measure in measures
    )
    return f"""
WITH spaced AS (SELECT *, lag(date_rep) OVER (PARTITION BY {keys} ORDER BY date_rep) AS previous FROM ({reports_query}))
SELECT {keys}, date_rep, {", ".join(measures)}, false AS is_filled FROM spaced
UNION ALL
SELECT {keys}, {date_series_sql("previous + 1", "date_rep - 1")}, {fill_exprs}, true FROM spaced
"""


def fill_gaps_evenly_sql(reports_query: str) -> str:
    """Build SQL that distributes each report's cases evenly over the days since the previous report."""
    return f"""
WITH spaced AS (
    SELECT *, coalesce(lag(date_rep) OVER (PARTITION BY country ORDER BY date_rep), date_rep - 1) AS previous
    FROM ({reports_query})
),
spread AS (SELECT *, {date_series_sql("previous + 1", "date_rep")} AS day FROM spaced)
SELECT country, day AS date_rep, cases / (spread.date_rep - previous) AS cases, day < spread.date_rep AS is_filled
FROM spread
"""


def trend_sql(reports_query: str, keys: str = "country") -> str:
    """Build SQL for the gap-filled report series with its moving average and score.

    The 7-day window is averaged as a list so that values are summed in date order, matching Spark.
    """
    window_spec = f"PARTITION BY {keys} ORDER BY date_rep"
    return f"""
WITH averaged AS (
    SELECT *, list_avg(list(cases) OVER ({window_spec} ROWS 6 PRECEDING)) AS mean FROM ({fill_gaps_sql(reports_query, keys)})
),
scored AS (SELECT *, coalesce((mean - lag(mean) OVER ({window_spec})) / 100, 0) AS score FROM averaged)
SELECT {keys}, date_rep, cases, is_filled, {denoise_sql("mean")} AS mov_average, {denoise_sql("score")} AS perc_increase
FROM scored
"""


def _trailing_mean_sql(measure: str, days: int) -> str:
    mean_expr = f"avg({measure}) OVER (PARTITION BY country ORDER BY date_rep ROWS {days - 1} PRECEDING)"
    return f"{denoise_sql(mean_expr)} AS {measure}_avg_{days}"


FILL_MISSING_DATES = fill_gaps_sql(NORMALIZED_REPORTS, measures=("cases", "deaths"))

FILL_CONSERVING_TOTALS = fill_gaps_evenly_sql(NORMALIZED_REPORTS)

MOVING_AVERAGES = f"""
SELECT country, date_rep, {_trailing_mean_sql("cases", 7)}, {_trailing_mean_sql("cases", 14)},
    {_trailing_mean_sql("cases", 28)}, {_trailing_mean_sql("deaths", 7)}
FROM ({FILL_MISSING_DATES})
"""

FILLED_TREND = trend_sql(NORMALIZED_REPORTS)

COUNTRY_TREND = f"SELECT * EXCLUDE (is_filled) FROM ({FILLED_TREND})"

TREND_WITH_GROWTH = f"""
SELECT *, CASE WHEN previous > 0 THEN {denoise_sql("100 * (mov_average - previous) / previous")} END AS growth_pct
FROM (SELECT *, lag(mov_average) OVER (PARTITION BY country ORDER BY date_rep) AS previous FROM ({COUNTRY_TREND}))
"""

PERCENTAGE_INCREASE = (
    f"SELECT country, date_rep, perc_increase, growth_pct FROM ({TREND_WITH_GROWTH})"
)

SCORE_LOOKUP = f"""
WITH trend AS ({COUNTRY_TREND})
SELECT request_id, asked.country, asked_day,
    CASE WHEN coalesce(asked.country, '') = '' OR asked_day IS NULL THEN 'invalid'
        WHEN asked.country NOT IN (SELECT country FROM trend) THEN 'unknown_country'
        WHEN trend.date_rep IS NULL THEN 'out_of_range'
        ELSE 'found' END AS status,
    mov_average, perc_increase
FROM score_requests asked LEFT JOIN trend ON trend.country = asked.country AND trend.date_rep = asked_day
"""

LATEST_REPORT_LOOKUP = f"""
WITH counted AS (SELECT * FROM ({NORMALIZED_REPORTS}) WHERE cases IS NOT NULL)
SELECT request_id, max(date_rep) AS report_day, arg_max(cases, date_rep) AS cases,
    asked_day - max(date_rep) AS age_days
FROM score_requests asked LEFT JOIN counted ON counted.country = asked.country AND date_rep <= asked_day
GROUP BY request_id, asked_day
"""

UNMATCHED_NAME_SUGGESTIONS = f"""
WITH known AS ({DISTINCT_COUNTRIES}),
unmatched AS (
    SELECT country AS typed_name, count(*) AS n_uses
    FROM (SELECT country FROM score_requests UNION ALL SELECT country FROM watchlists)
    WHERE country <> '' AND country NOT IN (SELECT country FROM known)
    GROUP BY country
)
SELECT typed_name, n_uses, first(country ORDER BY n_rows DESC, country) AS suggestion
FROM unmatched LEFT JOIN known
ON lower(regexp_replace(typed_name, '[ _-]', '', 'g')) = lower(regexp_replace(country, '[ _-]', '', 'g'))
GROUP BY typed_name, n_uses
"""
