"""DuckDB SQL equivalents of the ``streams`` output tables after all input has been processed."""

from trendboard.plans.deliveries_sql import VALID_LINES
from trendboard.plans.reports_sql import parse_date_sql
from trendboard.plans.revisions_sql import REVISED_TOP_TEN, LATEST_MESSAGES
from trendboard.plans.trends_sql import FILLED_TREND

STREAM_LINE_INGEST = f"""
SELECT file_id, line_no, file_name, country, geo_id, date_rep, cases, deaths
FROM ({VALID_LINES}) LEFT JOIN report_files USING (file_id)
"""

STREAM_COUNTRY_TREND = FILLED_TREND

STREAM_CURRENT_REPORTS = f"""
SELECT country, date_rep, sum(cases) AS cases, sum(deaths) AS deaths, count(*) AS n_figures,
    max(sent_at) AS last_sent_at
FROM ({LATEST_MESSAGES})
WHERE NOT withdraws
GROUP BY country, date_rep
"""

STREAM_DAILY_TOP_TEN = REVISED_TOP_TEN

STREAM_SILENCE_ALERTS = """
SELECT country, sent_at AS silent_since, lead(sent_at) OVER (PARTITION BY country ORDER BY sent_at) AS resumed_at
FROM (SELECT DISTINCT country, sent_at FROM report_updates WHERE country <> '')
QUALIFY coalesce(resumed_at, (SELECT max(sent_at) FROM report_updates)) > silent_since + INTERVAL 72 HOURS
"""

STREAM_FEED_VOLUME = f"""
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, change_kind,
        CASE WHEN country <> '' THEN sent_at::DATE - {parse_date_sql("date_rep")} END AS delay
    FROM (SELECT DISTINCT * FROM report_updates)
)
SELECT window_start, change_kind, count(*) AS n_messages, count(*) FILTER (delay IS NULL) AS n_unusable,
    count(*) FILTER (delay > 7) AS n_backdated
FROM windowed
GROUP BY window_start, change_kind
"""
