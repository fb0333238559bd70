"""DuckDB SQL equivalents of the queries in ``coverage``."""

from trendboard.plans.reports_sql import NORMALIZED_REPORTS


def date_series_sql(first: str, last: str) -> str:
    """Build SQL that yields one row per day from ``first`` to ``last`` inclusive."""
    return f"{first} + unnest(generate_series(0, ({last}) - ({first})))::INTEGER"


def common_window_sql(reports: str) -> str:
    """Build SQL for the date range common to all countries in ``reports``."""
    return f"""
SELECT max(first_day) AS start_day, min(last_day) AS end_day_exclusive,
    coalesce(greatest(min(last_day) - max(first_day), 0), 0) AS n_days
FROM (SELECT min(date_rep) AS first_day, max(date_rep) AS last_day FROM ({reports}) GROUP BY country)
"""


REPORT_GAPS = f"""
WITH pairs AS (
    SELECT country, date_rep AS gap_after, lead(date_rep) OVER (PARTITION BY country ORDER BY date_rep) AS next_report
    FROM ({NORMALIZED_REPORTS})
)
SELECT *, next_report - gap_after AS diff,
    [gap_after + step::INTEGER FOR step IN range(1, next_report - gap_after)] AS missing_days
FROM pairs
WHERE next_report - gap_after > 1
"""

DATE_SPINE = f"SELECT country, unnest(missing_days) AS missing_day FROM ({REPORT_GAPS})"

REPORT_DATE_RANGE = f"""
SELECT country, min(date_rep) AS first_day, max(date_rep) AS last_day, count(*) AS n_reports,
    max(date_rep) - min(date_rep) + 1 - count(*) AS n_missing
FROM ({NORMALIZED_REPORTS})
GROUP BY country
"""

COMMON_REPORTING_WINDOW = common_window_sql(NORMALIZED_REPORTS)

DAY_AXIS = f"SELECT {date_series_sql('start_day', 'end_day_exclusive - 1')} AS day FROM ({COMMON_REPORTING_WINDOW})"

REPORTING_COUNTRIES = f"""
WITH reports AS ({NORMALIZED_REPORTS}),
ranges AS ({REPORT_DATE_RANGE}),
calendar AS (SELECT {date_series_sql("min(first_day)", "max(last_day)")} AS day FROM ranges)
SELECT day,
    (SELECT count(*) FROM ranges WHERE day BETWEEN first_day AND last_day) AS n_countries,
    (SELECT count(*) FROM reports WHERE date_rep = day) AS n_reported,
    day IN ({DAY_AXIS}) AS is_common
FROM calendar
"""

QUORUM_REPORTING_WINDOW = f"""
WITH ranges AS ({REPORT_DATE_RANGE}),
ordered AS (
    SELECT unnest([100, 99, 95, 90, 75])::BIGINT AS quorum_pct, count(*) AS n,
        list(first_day ORDER BY first_day) AS first_days, list(last_day ORDER BY last_day DESC) AS last_days
    FROM ranges
),
spans AS (
    SELECT quorum_pct, first_days[(quorum_pct * n + 99) // 100] AS start_day,
        last_days[(quorum_pct * n + 99) // 100] AS end_day_exclusive
    FROM ordered WHERE n > 0
)
SELECT *, greatest(end_day_exclusive - start_day, 0) AS n_days,
    (SELECT count(*) FROM ranges WHERE first_day <= start_day AND last_day >= end_day_exclusive) AS n_covering
FROM spans
"""
