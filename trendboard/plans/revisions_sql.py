"""DuckDB SQL equivalents of the plans in ``revisions``."""

from trendboard.plans.rankings_sql import DAILY_TOP_TEN, top_ten_sql, place
from trendboard.plans.reports_sql import VALID_ROWS, daily_reports_sql, valid_rows_sql
from trendboard.plans.trends_sql import trend_sql


def is_latest_sql(partition_keys: str) -> str:
    """Build a SQL predicate that matches the latest message in each window partition."""
    return f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY sent_at DESC, update_id DESC) = 1"


MESSAGES = f"""
SELECT DISTINCT update_id, sent_at, change_kind = 'withdrawal' AS withdraws, country,
    coalesce(geo_id, '') AS geo_id, date_rep, cases, deaths
FROM ({valid_rows_sql("report_updates")})
"""

LATEST_MESSAGES = (
    f"SELECT * FROM ({MESSAGES}) QUALIFY {is_latest_sql('country, geo_id, date_rep')}"
)

REPORT_UPSERT = f"""
WITH published AS (
    SELECT country, coalesce(geo_id, '') AS geo_id, date_rep, sum(cases) AS cases, sum(deaths) AS deaths
    FROM ({VALID_ROWS}) GROUP BY 1, 2, 3
)
SELECT country, geo_id, date_rep,
    CASE WHEN update_id IS NULL THEN published.cases ELSE winner.cases END AS cases,
    CASE WHEN update_id IS NULL THEN published.deaths ELSE winner.deaths END AS deaths,
    update_id
FROM published FULL JOIN ({LATEST_MESSAGES}) winner USING (country, geo_id, date_rep)
WHERE withdraws IS NOT TRUE
"""

INCREMENTAL_TREND_REFRESH = (
    f"SELECT * EXCLUDE (is_filled) FROM ({trend_sql(daily_reports_sql(REPORT_UPSERT))})"
)

REVISED_TOP_TEN = top_ten_sql(daily_reports_sql(REPORT_UPSERT))

TOP_TEN_RESTATEMENTS = f"""
WITH editions AS (
    SELECT day, was.top_ten AS old_top_ten, now.top_ten AS new_top_ten,
        coalesce(was.top_ten, []) AS old_names, coalesce(now.top_ten, []) AS new_names
    FROM ({DAILY_TOP_TEN}) was FULL JOIN ({REVISED_TOP_TEN}) now USING (day)
)
SELECT day, old_top_ten, new_top_ten,
    [name FOR name IN new_names IF NOT list_contains(old_names, name)] AS entered,
    [name FOR name IN old_names IF NOT list_contains(new_names, name)] AS dropped
FROM editions
WHERE old_top_ten IS DISTINCT FROM new_top_ten
"""

REPORT_VERSION_HISTORY = f"""
SELECT update_id, country, geo_id, date_rep, count(*) FILTER (NOT withdraws) OVER figure AS version, cases,
    sent_at AS valid_from, lead(sent_at) OVER figure AS valid_to, lead(withdraws, 1, false) OVER figure AS withdrawn
FROM ({MESSAGES})
WINDOW figure AS (PARTITION BY country, geo_id, date_rep ORDER BY sent_at, update_id)
QUALIFY NOT withdraws
"""

REPORTS_AS_FIRST_KNOWN = f"""
WITH messages AS ({MESSAGES}),
known AS (
    SELECT edition, messages.*
    FROM messages JOIN (SELECT DISTINCT country, date_rep AS edition FROM messages) USING (country)
    WHERE sent_at < edition + 2
    QUALIFY {is_latest_sql("edition, country, geo_id, date_rep")}
)
SELECT country, edition, date_rep, sum(cases) AS cases FROM known WHERE NOT withdraws GROUP BY ALL
"""

TOP_TEN_AS_FIRST_KNOWN = f"""
SELECT edition AS day, {place("edition")} AS rank, country, perc_increase
FROM ({trend_sql(REPORTS_AS_FIRST_KNOWN, "country, edition")})
WHERE date_rep = edition AND NOT is_filled
QUALIFY rank <= 10
"""

REPORTING_DELAYS = f"""
WITH figures AS (
    SELECT country, min(sent_at)::DATE - date_rep AS delay, count(*) AS n_messages
    FROM ({MESSAGES}) WHERE NOT withdraws
    GROUP BY country, geo_id, date_rep
)
SELECT country, count(*) AS n_figures, count(*) FILTER (n_messages > 1) AS n_revised, avg(delay) AS mean_delay,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay, max(delay) AS max_delay
FROM figures
GROUP BY country
"""

LATE_REPORT_NOWCAST = f"""
WITH clock AS (SELECT max(sent_at)::DATE AS today FROM report_updates HAVING count(*) > 0),
winners AS (
    SELECT * FROM (SELECT *, unnest(generate_series(0, 14)) AS age FROM ({MESSAGES}))
    WHERE sent_at::DATE - date_rep <= age
    QUALIFY {is_latest_sql("age, country, geo_id, date_rep")}
),
known AS (
    SELECT (SELECT today FROM clock) - date_rep AS age_now, age, sum(cases) AS cases
    FROM winners WHERE NOT withdraws GROUP BY date_rep, age
),
steps AS (
    SELECT step, coalesce(sum(cases) FILTER (age = step + 1), 0) AS later, sum(cases) FILTER (age = step) AS earlier
    FROM range(14) ages(step) JOIN known ON age_now BETWEEN step + 1 AND step + 28
    GROUP BY step
),
days AS (SELECT today, unnest(generate_series(1, 14)) AS days_ago FROM clock)
SELECT today - days_ago::INTEGER AS day, coalesce(cases, 0) AS known_cases,
    coalesce(cases, 0) * coalesce(
        (SELECT product(later / earlier) FROM steps WHERE step >= days_ago AND earlier > 0), 1
    ) AS expected_cases
FROM days LEFT JOIN known ON age_now = days_ago AND age = days_ago
"""
