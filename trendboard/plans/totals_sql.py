"""DuckDB SQL equivalents of the plans in ``totals``."""

from trendboard.plans.coverage_sql import REPORT_DATE_RANGE, date_series_sql
from trendboard.plans.reports_sql import (
    COUNTRY_PROFILE,
    NORMALIZED_REPORTS,
    round_for_comparison_sql,
    denoise_sql,
)
from trendboard.plans.trends_sql import FILL_MISSING_DATES

CONTINENT_TREND = f"""
WITH members AS (SELECT * FROM ({FILL_MISSING_DATES}) JOIN ({COUNTRY_PROFILE}) USING (country)),
areas AS (
    SELECT 'continent' AS scope, coalesce(continent, 'Unknown') AS area, date_rep AS day,
        count(*) AS n_countries, sum(cases) AS total
    FROM members GROUP BY ALL
    UNION ALL
    SELECT 'world', 'World', date_rep, count(*), sum(cases) FROM members GROUP BY ALL
),
averaged AS (
    SELECT *, avg(total) OVER (PARTITION BY scope, area ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS mean
    FROM areas
)
SELECT today.scope, today.area, today.day, today.n_countries, {denoise_sql("today.total")} AS cases,
    {denoise_sql("today.mean")} AS mov_average,
    {denoise_sql("coalesce((today.mean - yesterday.mean) / 100, 0)")} AS perc_increase
FROM averaged today LEFT JOIN averaged yesterday
    ON yesterday.scope = today.scope AND yesterday.area = today.area AND yesterday.day = today.day - 1
"""

INCIDENCE_14_DAY = f"""
WITH calendar AS (SELECT country, {date_series_sql("first_day + 13", "last_day")} AS day FROM ({REPORT_DATE_RANGE})),
fortnights AS (SELECT *, {date_series_sql("day - 13", "day")} AS date_rep FROM calendar),
sums AS (
    SELECT country, day, coalesce(sum(cases), 0) AS cases_14d, coalesce(sum(deaths), 0) AS deaths_14d
    FROM fortnights LEFT JOIN ({NORMALIZED_REPORTS}) USING (country, date_rep)
    GROUP BY country, day
)
SELECT sums.*, cases_14d * 100000 / population AS cases_per_100k, deaths_14d * 100000 / population AS deaths_per_100k
FROM sums JOIN ({COUNTRY_PROFILE}) USING (country)
"""

WEEKLY_COUNTRY_TOTALS = f"""
WITH weeks AS (
    SELECT country, date_trunc('week', date_rep)::DATE AS week_start, strftime(date_rep, '%G-W%V') AS iso_week,
        count(*) AS n_reports, sum(cases) AS cases, sum(deaths) AS deaths
    FROM ({NORMALIZED_REPORTS})
    GROUP BY ALL
)
SELECT weeks.*, CASE WHEN earlier.cases > 0 THEN 100 * (weeks.cases - earlier.cases) / earlier.cases END AS growth_pct
FROM weeks LEFT JOIN weeks earlier ON earlier.country = weeks.country AND earlier.week_start = weeks.week_start - 7
"""

MONTHLY_ROLLUP = f"""
WITH placed AS (
    SELECT country, coalesce(continent, 'Unknown') AS area, strftime(date_rep, '%Y-%m') AS period, cases, deaths
    FROM ({NORMALIZED_REPORTS}) JOIN ({COUNTRY_PROFILE}) USING (country)
)
SELECT ['continent_month', 'continent', 'month', 'total'][grouping(area, period) + 1] AS level,
    coalesce(area, 'ALL') AS continent, coalesce(period, 'ALL') AS month,
    count(DISTINCT country) AS n_countries, count(*) AS n_reports, sum(cases) AS cases, sum(deaths) AS deaths,
    CASE WHEN sum(cases) > 0 THEN sum(deaths) / sum(cases) END AS fatality_ratio
FROM placed
GROUP BY CUBE (area, period)
HAVING count(*) > 0
"""

RUNNING_TOTALS = f"""
SELECT country, date_rep, cases, sum(coalesce(cases, 0)) OVER so_far AS total_cases,
    sum(coalesce(deaths, 0)) OVER so_far AS total_deaths
FROM ({NORMALIZED_REPORTS})
WINDOW so_far AS (PARTITION BY country ORDER BY date_rep)
"""

CUMULATIVE_DOUBLING = f"""
WITH totals AS (
    SELECT *, {round_for_comparison_sql("total_cases")} AS whole, {round_for_comparison_sql("total_cases / 2")} AS half FROM ({RUNNING_TOTALS})
)
SELECT today.country, today.date_rep, today.total_cases, today.total_deaths,
    CASE WHEN today.total_cases > 0 THEN today.date_rep - max(earlier.date_rep) END AS doubling_days
FROM totals today LEFT JOIN totals earlier
    ON earlier.country = today.country AND earlier.date_rep < today.date_rep AND earlier.whole <= today.half
GROUP BY today.country, today.date_rep, today.total_cases, today.total_deaths
"""
