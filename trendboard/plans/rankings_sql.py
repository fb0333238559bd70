"""DuckDB SQL equivalents of the plans in ``rankings``."""

from trendboard.plans.coverage_sql import DAY_AXIS, REPORT_DATE_RANGE, common_window_sql
from trendboard.plans.reports_sql import (
    COUNTRY_IDENTITY_GROUPS,
    COUNTRY_PROFILE,
    FIRST_TEN_COUNTRIES,
    NORMALIZED_REPORTS,
    VALID_ROWS,
    round_for_comparison_sql,
    daily_reports_sql,
)
from trendboard.plans.trends_sql import (
    COUNTRY_TREND,
    FILLED_TREND,
    TREND_WITH_GROWTH,
    fill_gaps_evenly_sql,
    trend_sql,
)


def place(
    partition_by: str, score: str = "perc_increase", entity: str = "country"
) -> str:
    """Build SQL that ranks rows in each partition by descending score, breaking ties by ascending entity."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {round_for_comparison_sql(score)} DESC, {entity})"


def top_ten_sql(reports_query: str) -> str:
    """Build SQL that computes the daily top ten from ``reports_query``."""
    return f"""
WITH given AS ({reports_query}),
span AS ({common_window_sql("FROM given")}),
ranked AS (
    SELECT date_rep, country, {place("date_rep")} AS rank
    FROM ({trend_sql("FROM given")})
    WHERE date_rep >= (SELECT start_day FROM span) AND date_rep < (SELECT end_day_exclusive FROM span)
)
SELECT date_rep AS day, list(country ORDER BY rank) AS top_ten FROM ranked WHERE rank <= 10 GROUP BY date_rep
"""


DAILY_TOP_TEN = top_ten_sql(NORMALIZED_REPORTS)

DAILY_TOP_TEN_SUBSET = top_ten_sql(
    f"SELECT * FROM ({NORMALIZED_REPORTS}) WHERE country IN ({FIRST_TEN_COUNTRIES})"
)

FULL_RANKING = f"""
SELECT date_rep AS day, {place("date_rep")} AS rank, country, perc_increase
FROM ({COUNTRY_TREND})
WHERE date_rep IN ({DAY_AXIS})
"""

TOP_K_PER_DAY = f"SELECT * FROM ({FULL_RANKING}) WHERE rank <= 10"

EXPORTED_TOP_TEN = DAILY_TOP_TEN

TOP_TEN_CAUSES = f"""
WITH trend AS ({FILLED_TREND})
SELECT day, rank, ranked.country,
    CASE WHEN today.is_filled THEN 'filled_day' WHEN week_before.cases < 0 THEN 'recount_left'
        WHEN yesterday.is_filled THEN 'catch_up' ELSE 'reported' END AS cause,
    today.cases, week_before.cases AS cases_week_before, ranked.perc_increase
FROM ({TOP_K_PER_DAY}) ranked
JOIN trend today ON today.country = ranked.country AND today.date_rep = day
LEFT JOIN trend yesterday ON yesterday.country = ranked.country AND yesterday.date_rep = day - 1
LEFT JOIN trend week_before ON week_before.country = ranked.country AND week_before.date_rep = day - 7
"""

REPORTS_WITHOUT_RECOUNTS = f"""
WITH totals AS (
    SELECT *, sum(coalesce(cases, 0)) OVER (PARTITION BY country ORDER BY date_rep) AS total
    FROM ({NORMALIZED_REPORTS}) JOIN ({REPORT_DATE_RANGE}) USING (country)
    WHERE cases IS NOT NULL OR date_rep IN (first_day, last_day)
),
kept AS (SELECT *, greatest(min(total) OVER (PARTITION BY country ORDER BY date_rep DESC), 0) AS lasting FROM totals)
SELECT country, date_rep,
    if(cases IS NULL, NULL, lasting - lag(lasting, 1, 0) OVER (PARTITION BY country ORDER BY date_rep)) AS cases
FROM kept
"""

EVENED_TOP_TEN = top_ten_sql(fill_gaps_evenly_sql(REPORTS_WITHOUT_RECOUNTS))

ROWS_BY_CANONICAL_NAME = f"""
SELECT main_name AS country, date_rep, cases, deaths
FROM ({VALID_ROWS}) JOIN ({COUNTRY_IDENTITY_GROUPS}) USING (country)
"""

REUNITED_TOP_TEN = top_ten_sql(daily_reports_sql(ROWS_BY_CANONICAL_NAME))

TOP_TEN_ALL_DAYS = f"""
SELECT date_rep AS day, count(*) AS n_countries, list(country ORDER BY rank) FILTER (rank <= 10) AS top_ten
FROM (SELECT *, {place("date_rep")} AS rank FROM ({COUNTRY_TREND}))
GROUP BY date_rep
"""

RELATIVE_INCREASE_TOP_TEN = f"""
SELECT date_rep AS day, {place("date_rep", "growth_pct")} AS rank, country, mov_average, growth_pct
FROM ({TREND_WITH_GROWTH})
WHERE growth_pct IS NOT NULL AND date_rep IN ({DAY_AXIS})
QUALIFY rank <= 10
"""

CONTINENT_PER_CAPITA_TOP_TEN = f"""
WITH scored AS (
    SELECT coalesce(continent, 'Unknown') AS continent, date_rep AS day, country,
        perc_increase * 100 * 100000 / population AS rise_per_100k
    FROM ({COUNTRY_TREND}) JOIN ({COUNTRY_PROFILE}) USING (country)
    WHERE population IS NOT NULL AND date_rep IN ({DAY_AXIS})
)
SELECT continent, day, {place("continent, day", "rise_per_100k")} AS rank, country, rise_per_100k
FROM scored
QUALIFY rank <= 10
"""

WATCHLIST_TOP_TEN = f"""
WITH members AS (
    SELECT watchlist_id, country, max(first_day) OVER (PARTITION BY watchlist_id) AS start_day,
        min(last_day) OVER (PARTITION BY watchlist_id) AS end_day
    FROM (SELECT DISTINCT * FROM watchlists) JOIN ({REPORT_DATE_RANGE}) USING (country)
),
ranked AS (
    SELECT watchlist_id, date_rep, country, {place("watchlist_id, date_rep")} AS rank
    FROM members JOIN ({COUNTRY_TREND}) USING (country)
    WHERE date_rep >= start_day AND date_rep < end_day
)
SELECT watchlist_id, date_rep AS day, list(country ORDER BY rank) AS top_ten
FROM ranked WHERE rank <= 10
GROUP BY watchlist_id, date_rep
"""

DISTRICT_REPORTS = f"""
WITH district_rows AS (SELECT * FROM ({VALID_ROWS}) WHERE geo_id <> '')
SELECT country, geo_id, date_rep, sum(cases) AS cases
FROM district_rows
WHERE country IN (SELECT country FROM district_rows GROUP BY country HAVING count(DISTINCT geo_id) > 1)
GROUP BY country, geo_id, date_rep
"""

DISTRICT_TOP_TEN = f"""
SELECT country, date_rep AS day, {place("country, date_rep", entity="geo_id")} AS rank, geo_id, perc_increase
FROM ({trend_sql(DISTRICT_REPORTS, "country, geo_id")})
QUALIFY rank <= 10
"""

NATION_ORDERS = """
SELECT n_name AS country, o_orderdate::DATE AS date_rep, count(*)::DOUBLE AS cases
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
"""

NATION_ORDERS_TOP_TEN = top_ten_sql(NATION_ORDERS)

USER_EVENTS = """
SELECT user_id, ts::DATE AS date_rep, count(*)::DOUBLE AS cases
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

USER_ACTIVITY_TOP_TEN = f"""
SELECT date_rep AS day, {place("date_rep", entity="user_id")} AS rank, user_id, perc_increase
FROM ({trend_sql(USER_EVENTS, "user_id")})
QUALIFY rank <= 10
"""

DAILY_RANK_MOVEMENT = f"""
SELECT day, country, rank, lag(rank) OVER (PARTITION BY country ORDER BY day) - rank AS places_gained
FROM ({FULL_RANKING})
"""

TOP_TEN_STREAKS = f"""
WITH numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY country ORDER BY day))::INTEGER AS run,
        max(day) OVER () AS last_day
    FROM ({TOP_K_PER_DAY})
)
SELECT country, min(day) AS start_day, max(day) AS end_day, count(*) AS n_days, min(rank) AS best_rank,
    max(day) = last_day AS ongoing
FROM numbered
GROUP BY country, run, last_day
"""

TOP_TEN_TURNOVER = f"""
SELECT day,
    [name FOR name IN top_ten IF NOT list_contains(previous, name)] AS entered,
    [name FOR name IN previous IF NOT list_contains(top_ten, name)] AS dropped,
    len(list_intersect(top_ten, previous)) AS n_stayed
FROM (SELECT *, lag(top_ten) OVER (ORDER BY day) AS previous FROM ({DAILY_TOP_TEN}))
WHERE previous IS NOT NULL
"""
