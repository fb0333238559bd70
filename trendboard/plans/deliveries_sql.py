"""DuckDB SQL equivalents of the plans in ``deliveries``."""

from trendboard.plans.rankings_sql import top_ten_sql
from trendboard.plans.reports_sql import (
    NORMALIZED_REPORTS,
    round_for_comparison_sql,
    parse_count_sql,
    parse_date_sql,
    daily_reports_sql,
    valid_rows_sql,
)
from trendboard.plans.trends_sql import trend_sql
from trendboard.schema import RAW_COLUMNS

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_IS_HEADER = "(starts_with(line_text, 'dateRep,') OR starts_with(line_text, chr(65279) || 'dateRep,'))"
_NAMED_FIELDS = ", ".join(
    f"nullif(texts[{index}], '') AS {name}" for index, name in enumerate(RAW_COLUMNS, 1)
)


def csv_scan_sql(lines_table: str) -> str:
    """Build SQL that parses well-formed, non-header lines into twelve fields."""
    return f"""
WITH split AS (
    SELECT file_id, line_no, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)
    ] AS texts
    FROM {lines_table}
    WHERE NOT {_IS_HEADER} AND regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),){{12}}')
)
SELECT file_id, line_no, {_NAMED_FIELDS} FROM split
"""


REPORT_CSV_SCAN = csv_scan_sql("report_lines")

REPORT_CSV_QUARANTINE = f"""
WITH judged AS (
    SELECT file_id, line_no, line_text,
        CASE WHEN scanned.line_no IS NULL THEN 'malformed'
            WHEN country IS NULL THEN 'no_country'
            WHEN {parse_date_sql("date_rep")} IS NULL THEN 'bad_date'
            WHEN cases IS NOT NULL AND {parse_count_sql("cases")} IS NULL THEN 'bad_count'
            WHEN deaths IS NOT NULL AND {parse_count_sql("deaths")} IS NULL THEN 'bad_count' END AS reason
    FROM report_lines LEFT JOIN ({REPORT_CSV_SCAN}) scanned USING (file_id, line_no)
    WHERE line_text <> '' AND NOT {_IS_HEADER}
)
SELECT file_id, line_no, reason, reason <> 'bad_count' AS rejected, line_text FROM judged WHERE reason IS NOT NULL
"""

CURRENT_FILES = """
SELECT file_id FROM report_files
WHERE file_id IN (SELECT file_id FROM report_lines)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
"""

DELIVERY_AUDIT = f"""
WITH received AS (
    SELECT file_id, count(*) AS lines, first({_IS_HEADER} ORDER BY line_no) AS has_header
    FROM report_lines GROUP BY file_id
),
parsed AS (SELECT file_id, count(*) AS parsed_lines FROM ({REPORT_CSV_SCAN}) GROUP BY file_id)
SELECT file_id, file_name, declared_lines, coalesce(lines, 0) AS n_lines, coalesce(parsed_lines, 0) AS n_parsed,
    CASE WHEN file_name IS NULL THEN 'unlisted'
        WHEN lines IS NULL THEN 'missing'
        WHEN file_id NOT IN ({CURRENT_FILES}) THEN 'superseded'
        WHEN declared_lines <> lines THEN 'count_mismatch'
        WHEN NOT has_header THEN 'no_header'
        ELSE 'ok' END AS status
FROM report_files FULL JOIN received USING (file_id) LEFT JOIN parsed USING (file_id)
"""

VALID_LINES = valid_rows_sql(f"({REPORT_CSV_SCAN})")

DELIVERY_LOAD = daily_reports_sql(
    f"SELECT * FROM ({VALID_LINES}) WHERE file_id IN ({CURRENT_FILES})"
)

REPORTS_WITH_SPAN_FLAG = f"""
SELECT published.*, coalesce(date_rep BETWEEN first_day AND last_day, false) AS in_span
FROM ({NORMALIZED_REPORTS}) published LEFT JOIN (
    SELECT country, min(date_rep) AS first_day, max(date_rep) AS last_day FROM ({DELIVERY_LOAD}) GROUP BY country
) USING (country)
"""

DELIVERY_DIFF = f"""
SELECT country, date_rep,
    CASE WHEN was.n_rows IS NULL THEN 'added'
        WHEN now.n_rows IS NULL THEN 'removed'
        WHEN {round_for_comparison_sql("was.cases")} IS DISTINCT FROM {round_for_comparison_sql("now.cases")} THEN 'revised'
        WHEN {round_for_comparison_sql("was.deaths")} IS DISTINCT FROM {round_for_comparison_sql("now.deaths")} THEN 'revised' END AS change,
    was.cases AS old_cases, now.cases AS new_cases, was.deaths AS old_deaths, now.deaths AS new_deaths
FROM (SELECT * FROM ({REPORTS_WITH_SPAN_FLAG}) WHERE in_span) was
FULL JOIN ({DELIVERY_LOAD}) now USING (country, date_rep)
WHERE change IS NOT NULL
"""

REPORTS_AFTER_DELIVERY = f"""
SELECT country, date_rep, cases FROM ({REPORTS_WITH_SPAN_FLAG}) WHERE NOT in_span
UNION ALL
SELECT country, date_rep, cases FROM ({DELIVERY_LOAD})
"""

REPUBLISH_AFTER_DELIVERY = top_ten_sql(REPORTS_AFTER_DELIVERY)

LINES_AS_WRITTEN = rf"""(
SELECT file_id, line_no, unnest(regexp_split_to_array(line_text, '[\r\n]')) AS line_text
FROM report_lines WHERE file_id IN ({CURRENT_FILES})
)"""

REPORTS_OF_WRITTEN_FILES = daily_reports_sql(
    valid_rows_sql(f"({csv_scan_sql(LINES_AS_WRITTEN)})")
)

CSV_FOLDER_PUBLICATION = f"""
SELECT country, date_rep, cases, mov_average, perc_increase,
    nullif(list_position(list_reverse(top_ten), country), 0)::BIGINT AS list_position
FROM ({trend_sql(REPORTS_OF_WRITTEN_FILES)}) LEFT JOIN ({top_ten_sql(REPORTS_OF_WRITTEN_FILES)}) ON day = date_rep
"""
