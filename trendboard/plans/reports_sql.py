"""DuckDB SQL equivalents of the plans in ``reports``, and parsing helpers shared by all queries."""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a day/month/year string as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {expr} NOT LIKE '%/0000' THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"""


def parse_count_sql(expr: str) -> str:
    """Build SQL that parses a string as a finite number, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def denoise_sql(expr: str) -> str:
    """Build SQL that replaces values of magnitude below 1e-9 with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def round_for_comparison_sql(expr: str) -> str:
    """Build SQL that rounds a value half up to six decimal places."""
    return f"round({expr}, 6)"


def valid_rows_sql(table: str) -> str:
    """Build SQL that parses a table's dates and counts, keeping rows with a country and a valid date."""
    return f"""
SELECT * REPLACE (
    {parse_date_sql("raw.date_rep")} AS date_rep, {parse_count_sql("raw.cases")} AS cases, {parse_count_sql("raw.deaths")} AS deaths
)
FROM {table} AS raw
WHERE raw.country <> '' AND {parse_date_sql("raw.date_rep")} IS NOT NULL
"""


def daily_reports_sql(rows_query: str) -> str:
    """Build SQL that aggregates typed rows by country and day."""
    return f"""
SELECT country, date_rep, sum(cases) AS cases, sum(deaths) AS deaths, count(*) AS n_rows
FROM ({rows_query})
GROUP BY country, date_rep
"""


VALID_ROWS = valid_rows_sql("daily_reports")

NORMALIZED_REPORTS = daily_reports_sql(VALID_ROWS)

ROWS_WITH_COUNTRY = "SELECT * FROM daily_reports WHERE country <> '' AND date_rep IS DISTINCT FROM 'dateRep'"

RUN_METRICS = f"SELECT count(*) AS dataset_size, count(DISTINCT country) AS n_countries FROM ({ROWS_WITH_COUNTRY})"

DISTINCT_COUNTRIES = (
    f"SELECT country, count(*) AS n_rows FROM ({ROWS_WITH_COUNTRY}) GROUP BY country"
)

FIRST_TEN_COUNTRIES = (
    f"SELECT DISTINCT country FROM ({ROWS_WITH_COUNTRY}) ORDER BY country LIMIT 10"
)

COUNTRY_SUBSET = f"SELECT date_rep, cases, country FROM ({ROWS_WITH_COUNTRY}) WHERE country IN ({FIRST_TEN_COUNTRIES})"

COUNTRY_SLICE = f"""
SELECT date_rep, cases, row_number() OVER (ORDER BY date_rep) AS position
FROM ({NORMALIZED_REPORTS})
WHERE country = 'Velmora'
"""

REPORTED_ATTRIBUTES = f"""
SELECT country, date_rep, nullif(geo_id, '') AS geo_id, nullif(country_code, '') AS country_code,
    nullif(continent, '') AS continent,
    CASE WHEN regexp_full_match(pop_data_2019, '[0-9]{{1,18}}')
        THEN nullif(try_cast(pop_data_2019 AS BIGINT), 0) END AS population
FROM ({VALID_ROWS})
"""

COUNTRY_PROFILE = f"""
SELECT country,
    first(country_code ORDER BY date_rep DESC, country_code DESC) FILTER (country_code IS NOT NULL) AS country_code,
    first(continent ORDER BY date_rep DESC, continent DESC) FILTER (continent IS NOT NULL) AS continent,
    first(population ORDER BY date_rep DESC, population DESC) FILTER (population IS NOT NULL) AS population,
    count(DISTINCT geo_id) AS n_geo_ids
FROM ({REPORTED_ATTRIBUTES})
GROUP BY country
"""

COUNTRY_ATTRIBUTE_HISTORY = f"""
WITH stated AS ({REPORTED_ATTRIBUTES}),
daily AS (
    SELECT country, 'continent' AS attribute, date_rep, max(continent) AS value FROM stated GROUP BY ALL
    UNION ALL
    SELECT country, 'population', date_rep, max(population)::VARCHAR FROM stated GROUP BY ALL
),
changes AS (
    SELECT * FROM daily WHERE value IS NOT NULL
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY country, attribute ORDER BY date_rep)
)
SELECT country, attribute, date_rep AS valid_from,
    lead(date_rep) OVER (PARTITION BY country, attribute ORDER BY date_rep) AS valid_to, value
FROM changes
"""

COUNTRY_IDENTITY_GROUPS = f"""
WITH RECURSIVE usable AS ({VALID_ROWS}),
names AS (SELECT country, count(*) AS n_rows FROM usable GROUP BY country),
codes AS (
    SELECT country, 'geo' AS kind, geo_id AS code FROM usable WHERE geo_id <> ''
    UNION
    SELECT country, 'country', country_code FROM usable WHERE country_code <> ''
),
links AS (SELECT DISTINCT a.country AS one, b.country AS other FROM codes a JOIN codes b USING (kind, code)),
reached(country, member) AS (
    SELECT country, country FROM names
    UNION
    SELECT reached.country, links.other FROM reached JOIN links ON links.one = reached.member
)
SELECT reached.country, first(member ORDER BY n_rows DESC, member) AS main_name, count(*) AS group_size
FROM reached JOIN names ON names.country = reached.member
GROUP BY reached.country
"""

REJECTED_ROW_RECOVERY = f"""
WITH usable AS ({VALID_ROWS}),
by_sender AS (
    SELECT geo_id, min(country) AS sender_name FROM usable WHERE geo_id <> ''
    GROUP BY geo_id HAVING count(DISTINCT country) = 1
),
by_code AS (
    SELECT country_code, min(country) AS code_name FROM usable WHERE country_code <> ''
    GROUP BY country_code HAVING count(DISTINCT country) = 1
),
repaired AS (
    SELECT coalesce(nullif(raw.country, ''), sender_name, code_name) AS country, raw.cases, raw.deaths,
        CASE WHEN {parse_date_sql("raw.date_rep")} IS NULL THEN rep_day || '/' || rep_month || '/' || rep_year
            ELSE raw.date_rep END AS date_rep
    FROM daily_reports AS raw LEFT JOIN by_sender USING (geo_id) LEFT JOIN by_code USING (country_code)
    WHERE raw.date_rep IS DISTINCT FROM 'dateRep'
        AND (coalesce(raw.country, '') = '' OR {parse_date_sql("raw.date_rep")} IS NULL)
),
together AS (
    SELECT country, date_rep, cases, deaths, false AS is_recovered FROM usable
    UNION ALL
    SELECT country, date_rep, cases, deaths, true FROM ({valid_rows_sql("repaired")})
)
SELECT country, date_rep, count(*) FILTER (is_recovered) AS n_recovered, bool_and(is_recovered) AS is_new,
    sum(cases) FILTER (NOT is_recovered) AS old_cases, sum(cases) AS cases, sum(deaths) AS deaths
FROM together GROUP BY country, date_rep HAVING bool_or(is_recovered)
"""
