"""DuckDB SQL equivalents of the plans in ``quality``."""

from trendboard.plans.coverage_sql import date_series_sql
from trendboard.plans.reports_sql import (
    NORMALIZED_REPORTS,
    VALID_ROWS,
    round_for_comparison_sql,
    parse_count_sql,
    parse_date_sql,
    denoise_sql,
    valid_rows_sql,
)
from trendboard.plans.totals_sql import RUNNING_TOTALS
from trendboard.plans.trends_sql import FILL_MISSING_DATES


def _date_part_matches_sql(expr: str, expected: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[0-9]{{1,4}}') AND try_cast({expr} AS INTEGER) = {expected}, false)"


REPORT_QUALITY_PROFILE = f"""
WITH parsed AS (
    SELECT *, {parse_date_sql("date_rep")} AS read_day, {parse_count_sql("cases")} AS read_count
    FROM daily_reports WHERE date_rep IS DISTINCT FROM 'dateRep'
)
SELECT coalesce(country, '') AS country, count(*) AS n_rows,
    count(*) FILTER (read_day IS NULL) AS n_bad_date,
    count(read_day) FILTER (NOT (
        {_date_part_matches_sql("rep_day", "day(read_day)")} AND {_date_part_matches_sql("rep_month", "month(read_day)")}
        AND {_date_part_matches_sql("rep_year", "year(read_day)")}
    )) AS n_date_mismatch,
    count(*) FILTER (coalesce(cases, '') = '') AS n_missing_cases,
    count(*) FILTER (cases <> '' AND read_count IS NULL) AS n_unreadable_cases,
    count(*) FILTER (read_count < 0) AS n_negative_cases
FROM parsed
GROUP BY 1
"""

DUPLICATE_REPORT_AUDIT = f"""
WITH copies AS (SELECT *, count(*) AS n_copies FROM daily_reports GROUP BY ALL)
SELECT country, coalesce(geo_id, '') AS geo_id, date_rep, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_distinct,
    CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
    sum((n_copies - 1) * coalesce(cases, 0)) AS surplus_cases
FROM ({valid_rows_sql("copies")})
GROUP BY 1, 2, 3
HAVING sum(n_copies) > 1
"""

FILL_INFLATION_AUDIT = f"""
WITH days AS (
    SELECT *, date_rep - max(date_rep) FILTER (NOT is_filled) OVER (PARTITION BY country ORDER BY date_rep) AS waited
    FROM ({FILL_MISSING_DATES})
),
sums AS (
    SELECT country, count(*) FILTER (is_filled) AS n_filled, max(waited) AS longest_gap,
        {denoise_sql("coalesce(sum(cases) FILTER (NOT is_filled), 0)")} AS reported_cases,
        {denoise_sql("coalesce(sum(cases) FILTER (is_filled), 0)")} AS added_cases
    FROM days GROUP BY country
)
SELECT *, CASE WHEN reported_cases > 0 THEN 100 * added_cases / reported_cases END AS inflation_pct FROM sums
"""

ABSORB_NEGATIVE_CORRECTIONS = f"""
WITH floors AS (
    SELECT *, greatest(min(total_cases) OVER (PARTITION BY country ORDER BY date_rep DESC), 0) AS adjusted_total
    FROM ({RUNNING_TOTALS})
)
SELECT country, date_rep, cases,
    {denoise_sql("adjusted_total - lag(adjusted_total, 1, 0) OVER by_day")} AS adjusted_cases, adjusted_total
FROM floors
WINDOW by_day AS (PARTITION BY country ORDER BY date_rep)
"""

WEEKDAY_REPORTING_PATTERN = f"""
WITH days AS (SELECT *, isodow(date_rep) AS weekday FROM ({FILL_MISSING_DATES})),
slots AS (
    SELECT country, unnest(generate_series(1, 7)) AS weekday, avg(cases) FILTER (NOT is_filled) AS overall
    FROM days GROUP BY country
)
SELECT country, weekday, count(date_rep) AS n_days, count(*) FILTER (NOT is_filled) AS n_reports,
    avg(cases) FILTER (NOT is_filled) AS mean_cases, CASE WHEN overall > 0 THEN mean_cases / overall END AS factor
FROM slots LEFT JOIN days USING (country, weekday)
GROUP BY country, weekday, overall
"""

REPORT_SPIKES = f"""
WITH baselines AS (
    SELECT country, date_rep, cases, list(cases) OVER (
        PARTITION BY country ORDER BY date_rep RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS baseline
    FROM ({NORMALIZED_REPORTS}) WHERE cases IS NOT NULL
),
centred AS (SELECT *, list_median(baseline) AS baseline_median FROM baselines WHERE len(baseline) >= 7),
spread AS (SELECT *, list_median([abs(value - baseline_median) FOR value IN baseline]) AS baseline_spread FROM centred)
SELECT * EXCLUDE (baseline), (cases - baseline_median) / greatest(baseline_spread, 1) AS score
FROM spread
WHERE abs({round_for_comparison_sql("score")}) > 10
"""

PARTIAL_REPORT_AUDIT = f"""
WITH figures AS (
    SELECT country, coalesce(geo_id, '') AS sender, date_rep, sum(cases) AS cases FROM ({VALID_ROWS}) GROUP BY ALL
),
spaced AS (SELECT *, lag(date_rep) OVER (PARTITION BY country, sender ORDER BY date_rep) AS previous FROM figures),
missed AS (
    SELECT country, {date_series_sql("previous + 1", "date_rep - 1")} AS day, cases / (date_rep - previous) AS share
    FROM spaced
)
SELECT country, date_rep, n_reporting, n_silent, missing_cases
FROM (SELECT country, date_rep, count(*) AS n_reporting FROM figures GROUP BY ALL)
JOIN (SELECT country, day AS date_rep, count(*) AS n_silent, sum(share) AS missing_cases FROM missed GROUP BY ALL)
USING (country, date_rep)
"""

COPIED_FIGURES_AUDIT = f"""
WITH weeks AS (
    SELECT country, date_trunc('week', date_rep)::DATE AS week_start, sum(cases) AS total,
        list((date_rep, cases) ORDER BY date_rep) AS days
    FROM ({NORMALIZED_REPORTS}) WHERE cases IS NOT NULL
    GROUP BY ALL
    HAVING total >= 100 AND count(DISTINCT cases) >= 5
)
SELECT country, week_start, total AS cases, count(*) OVER alike AS n_countries, min(country) OVER alike AS first_country
FROM weeks
WINDOW alike AS (PARTITION BY days)
QUALIFY n_countries > 1
"""
