"""DuckDB SQL equivalents of the plans in ``outbreaks``."""

from trendboard.plans.reports_sql import round_for_comparison_sql, denoise_sql
from trendboard.plans.totals_sql import RUNNING_TOTALS
from trendboard.plans.trends_sql import (
    COUNTRY_TREND,
    FILL_MISSING_DATES,
    MOVING_AVERAGES,
)

GROWTH_RATE_FIT = f"""
WITH trend AS ({COUNTRY_TREND}),
fits AS (
    SELECT sunday.country, sunday.date_rep AS week_end, count(*) AS n_points,
        {denoise_sql("regr_slope(ln(point.mov_average), point.date_rep - sunday.date_rep)")} AS growth_rate
    FROM trend sunday JOIN (SELECT * FROM trend WHERE mov_average > 0) point
        ON point.country = sunday.country AND point.date_rep BETWEEN sunday.date_rep - 13 AND sunday.date_rep
    WHERE isodow(sunday.date_rep) = 7
    GROUP BY sunday.country, sunday.date_rep
)
SELECT *, ln(2) / nullif(growth_rate, 0) AS doubling_days FROM fits WHERE n_points >= 10
"""

GROWTH_RUNS = f"""
WITH days AS (
    SELECT *, lag(mov_average) OVER by_day AS previous, count(*) FILTER (perc_increase <= 0) OVER by_day AS run
    FROM ({COUNTRY_TREND})
    WINDOW by_day AS (PARTITION BY country ORDER BY date_rep)
)
SELECT country, min(date_rep) AS start_day, max(date_rep) AS end_day, count(*) AS n_days,
    arg_min(previous, date_rep) AS average_before, arg_max(mov_average, date_rep) AS average_at_end
FROM days
WHERE perc_increase > 0
GROUP BY country, run
HAVING count(*) >= 7
"""

WAVE_PEAKS = f"""
WITH heights AS (SELECT *, {round_for_comparison_sql("mov_average")} AS height FROM ({COUNTRY_TREND})),
peaks AS (
    SELECT * FROM heights
    WINDOW earlier AS (PARTITION BY country ORDER BY date_rep ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY country ORDER BY date_rep ROWS BETWEEN 1 FOLLOWING AND 28 FOLLOWING)
    QUALIFY height > 0 AND count(*) OVER earlier = 28 AND count(*) OVER later = 28
        AND height > coalesce(max(height) OVER earlier, 0) AND height >= coalesce(max(height) OVER later, 0)
)
SELECT country, row_number() OVER by_day AS wave_no, date_rep AS peak_day, mov_average AS peak_average,
    date_rep - lag(date_rep) OVER by_day AS days_since_previous
FROM peaks
WINDOW by_day AS (PARTITION BY country ORDER BY date_rep)
"""

CASE_DEATH_LAG = f"""
WITH averages AS ({MOVING_AVERAGES}),
pairs AS (
    SELECT early.country, lag_days, early.cases_avg_7 AS cases, late.deaths_avg_7 AS deaths
    FROM (SELECT *, unnest(generate_series(0, 28)) AS lag_days FROM averages) early
    JOIN averages late ON late.country = early.country AND late.date_rep = early.date_rep + lag_days::INTEGER
    WHERE early.cases_avg_7 IS NOT NULL AND late.deaths_avg_7 IS NOT NULL
),
lags AS (
    SELECT country, lag_days, count(*) AS n_pairs, corr(cases, deaths) AS correlation,
        CASE WHEN sum(cases) > 1e-9 THEN sum(deaths) / sum(cases) END AS fatality_ratio
    FROM pairs
    GROUP BY country, lag_days
    HAVING count(*) >= 60 AND {round_for_comparison_sql("min(cases)")} < {round_for_comparison_sql("max(cases)")}
        AND {round_for_comparison_sql("min(deaths)")} < {round_for_comparison_sql("max(deaths)")}
)
SELECT * FROM lags
QUALIFY row_number() OVER (PARTITION BY country ORDER BY {round_for_comparison_sql("correlation")} DESC, lag_days) = 1
"""

ALIGNED_OUTBREAK_CURVES = f"""
WITH origins AS (
    SELECT country, min(date_rep) AS day_zero FROM ({RUNNING_TOTALS}) WHERE total_cases >= 100 GROUP BY country
)
SELECT date_rep - day_zero AS days_since, count(*) AS n_countries, quantile_cont(mov_average, 0.25) AS q1,
    quantile_cont(mov_average, 0.5) AS median, quantile_cont(mov_average, 0.75) AS q3
FROM ({COUNTRY_TREND}) JOIN origins USING (country)
WHERE date_rep >= day_zero AND mov_average IS NOT NULL
GROUP BY days_since
"""

CUSUM_OUTBREAK_ALARMS = f"""
WITH RECURSIVE scored AS (
    SELECT country, date_rep, cases,
        (cases - avg(cases) OVER baseline) / greatest(stddev_samp(cases) OVER baseline, 1) AS z
    FROM ({FILL_MISSING_DATES})
    WINDOW baseline AS (PARTITION BY country ORDER BY date_rep ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY cases IS NOT NULL AND count(cases) OVER baseline >= 14
),
judged AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY country ORDER BY date_rep) AS step FROM scored),
walk(country, step, date_rep, cases, excess) AS (
    SELECT country, step, date_rep, cases, greatest(0, z - 0.5) FROM judged WHERE step = 1
    UNION ALL
    SELECT judged.country, judged.step, judged.date_rep, judged.cases,
        greatest(0, CASE WHEN {round_for_comparison_sql("excess")} > 5 THEN 0 ELSE excess END + z - 0.5)
    FROM walk JOIN judged ON judged.country = walk.country AND judged.step = walk.step + 1
)
SELECT country, date_rep AS alarm_day, cases, excess FROM walk WHERE {round_for_comparison_sql("excess")} > 5
"""

SMOOTHED_LEVEL_AND_SLOPE = f"""
WITH RECURSIVE days AS MATERIALIZED ({FILL_MISSING_DATES}),
walk(country, date_rep, level, slope) AS (
    SELECT country, min(date_rep), arg_min(cases, date_rep), 0::DOUBLE
    FROM days WHERE cases IS NOT NULL GROUP BY country
    UNION ALL
    SELECT days.country, days.date_rep, coalesce(0.3 * cases + 0.7 * (level + slope), level + slope) AS moved,
        0.1 * (moved - level) + 0.9 * slope
    FROM walk JOIN days ON days.country = walk.country AND days.date_rep = walk.date_rep + 1
)
SELECT country, date_rep, {denoise_sql("level")} AS level, {denoise_sql("slope")} AS slope
FROM days LEFT JOIN walk USING (country, date_rep)
"""
