"""Independent DuckDB SQL reference implementations of the viewing queries."""

from tallyhouse.plans.sql_parts import (
    NULL_MARKERS,
    round_to_cents,
    fold_case_and_accents,
    mean,
    ratio,
    union_all,
)


def _trim_columns(table: str) -> str:
    return f"(SELECT nullif(trim(COLUMNS(*), ' '), '') FROM {table})"


def _if_matches(column: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {value} END"


def _fill_unknown_columns(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 'Unknown') AS {column}" for column in columns)


def _parse_decimal(column: str, precision_scale: str, sign_pattern: str = "") -> str:
    parsed = f"try_cast({column} AS DECIMAL({precision_scale}))"
    return f"{_if_matches(column, sign_pattern + '[0-9]+([.][0-9]+)?', parsed)} AS {column}"


def _parse_integer(column: str, pattern: str = "[0-9]+([.]0+)?") -> str:
    return (
        f"{_if_matches(column, pattern, f'try_cast({column} AS INTEGER)')} AS {column}"
    )


def _parse_boolean(column: str) -> str:
    return f"""CASE WHEN lower({column}) IN ('true', '1') THEN true
                    WHEN lower({column}) IN ('false', '0') THEN false END AS {column}"""


def _normalize_country(text: str) -> str:
    return f"""CASE WHEN upper({text}) IN ('US', 'USA', 'UNITED STATES') THEN 'USA'
                    WHEN upper({text}) = 'CANADA' THEN 'Canada' ELSE {text} END"""


_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_SLASH_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_TIME_PATTERN = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def _parse_date(column: str) -> str:
    date_part = f"regexp_extract({column}, '^[^ T]*')"
    parsed = f"try_strptime({date_part}, ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y'])::DATE"
    return f"{_if_matches(date_part, f'{_ISO_DATE_PATTERN}|{_SLASH_DATE_PATTERN}', parsed)} AS {column}"


def _parse_timestamp(column: str) -> str:
    pattern = f"{_ISO_DATE_PATTERN}[ T]{_TIME_PATTERN}([.][0-9]{{1,6}})?|{_SLASH_DATE_PATTERN} {_TIME_PATTERN}"
    parsed = f"""try_strptime(replace({column}, 'T', ' '),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%m/%d/%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S'])"""
    return f"{_if_matches(column, pattern, parsed)} AS {column}"


STRICT_USERS = f"""
SELECT * REPLACE (
    {_parse_decimal("age", "5,1", "-?")},
    {_fill_unknown_columns("gender", "primary_device")},
    {_normalize_country("country")} AS country,
    CASE WHEN {fold_case_and_accents("subscription_plan")} IN ('basic', 'standard', 'premium', 'premium+')
         THEN subscription_plan ELSE 'Unknown' END AS subscription_plan,
    {_parse_date("subscription_start_date")},
    {_parse_boolean("is_active")},
    {_parse_decimal("monthly_spend", "10,2")},
    {_parse_integer("household_size")},
    {_parse_timestamp("created_at")})
FROM {_trim_columns("viewing_users")}
"""

STRICT_MOVIES = f"""
SELECT * REPLACE (
    {_fill_unknown_columns("content_type", "genre_primary", "genre_secondary")},
    {_fill_unknown_columns("rating", "language", "country_of_origin")},
    {_parse_integer("release_year", "[0-9]+")},
    {_parse_decimal("duration_minutes", "8,1")},
    {_parse_decimal("imdb_rating", "3,1")},
    {_parse_decimal("production_budget", "15,2")},
    {_parse_decimal("box_office_revenue", "15,2")},
    {_parse_integer("number_of_seasons")},
    {_parse_integer("number_of_episodes")},
    {_parse_boolean("is_platform_original")},
    {_parse_date("added_to_platform")},
    {_parse_boolean("content_warning")})
FROM {_trim_columns("viewing_movies")}
"""

STRICT_WATCH_HISTORY = f"""
SELECT * REPLACE (
    {_parse_date("watch_date")},
    {_fill_unknown_columns("device_type", "action", "quality")},
    {_parse_decimal("watch_duration_minutes", "8,1")},
    {_parse_decimal("progress_percentage", "5,1")},
    {_normalize_country("location_country")} AS location_country,
    {_parse_boolean("is_download")},
    {_parse_decimal("user_rating", "3,1")})
FROM {_trim_columns("watch_history")}
"""

STRICT_REVIEWS = f"""
SELECT * REPLACE (
    {_parse_decimal("rating", "3,1")},
    {_parse_date("review_date")},
    {_fill_unknown_columns("device_type", "sentiment")},
    {_parse_boolean("is_verified_watch")},
    {_parse_decimal("helpful_votes", "10,1")},
    {_parse_decimal("total_votes", "10,1")},
    {_parse_decimal("sentiment_score", "5,3", "-?")})
FROM {_trim_columns("viewing_reviews")}
"""

_TYPED_COLUMNS = {
    (
        "viewing_users",
        STRICT_USERS,
    ): """
        age, subscription_start_date, is_active, monthly_spend, household_size, created_at""",
    ("viewing_movies", STRICT_MOVIES): """
        release_year, duration_minutes, imdb_rating, production_budget, box_office_revenue,
        number_of_seasons, number_of_episodes, is_platform_original, added_to_platform,
        content_warning""",
    (
        "watch_history",
        STRICT_WATCH_HISTORY,
    ): """
        watch_date, watch_duration_minutes, progress_percentage, is_download, user_rating""",
    (
        "viewing_reviews",
        STRICT_REVIEWS,
    ): """
        rating, review_date, is_verified_watch, helpful_votes, total_votes, sentiment_score""",
}

CONVERSION_LOSSES = union_all(f"""
    SELECT '{table}' AS table_name, column_name,
           (SELECT count(*) FROM {table}) - supplied AS blank_count,
           converted AS converted_count, supplied - converted AS lost_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {_trim_columns(table)})
          ON {columns} INTO NAME column_name VALUE supplied)
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({cleaning_query}))
          ON {columns} INTO NAME column_name VALUE converted) USING (column_name)
    """ for (table, cleaning_query), columns in _TYPED_COLUMNS.items())

_SESSIONS_JOIN_USERS = f"({STRICT_WATCH_HISTORY}) JOIN ({STRICT_USERS}) USING (user_id)"
_SESSIONS_JOIN_MOVIES = (
    f"({STRICT_WATCH_HISTORY}) JOIN ({STRICT_MOVIES}) USING (movie_id)"
)

WATCH_TIME_BY_PLAN = f"""
SELECT subscription_plan, {round_to_cents("sum(watch_duration_minutes)")} AS total_watch_time_minutes
FROM {_SESSIONS_JOIN_USERS} WHERE watch_duration_minutes IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC
"""

AVG_WATCH_TIME_BY_GENRE = f"""
SELECT genre_primary, {mean("watch_duration_minutes")} AS average_watch_time_minutes
FROM {_SESSIONS_JOIN_MOVIES} WHERE watch_duration_minutes IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC
"""

TOP_GENRES = f"""
SELECT genre_primary, {round_to_cents("sum(watch_duration_minutes)")} AS total_watch_time_minutes
FROM {_SESSIONS_JOIN_MOVIES} WHERE watch_duration_minutes IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

USERS_BY_COUNTRY = f"""
SELECT country, count(*) AS user_count FROM ({STRICT_USERS}) GROUP BY 1 ORDER BY 2 DESC
"""

AVG_RATING_BY_DEVICE = f"""
SELECT device_type, {mean("rating")} AS average_rating
FROM ({STRICT_REVIEWS}) WHERE rating IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC
"""

ENGAGEMENT_BY_AGE = f"""
SELECT CASE WHEN age BETWEEN 10 AND 17 THEN '10-17' WHEN age BETWEEN 18 AND 24 THEN '18-24'
            WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44'
            WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age >= 55 THEN '55+'
            ELSE 'Unknown' END AS age_group,
       count(DISTINCT session_id) AS total_sessions,
       {mean("watch_duration_minutes")} AS average_watch_time_minutes,
       {mean("progress_percentage")} AS average_progress_percentage
FROM {_SESSIONS_JOIN_USERS} WHERE age IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC
"""

ENGAGEMENT_BY_PERIOD = f"""
SELECT date_trunc('month', watch_date)::DATE AS watch_month, subscription_plan, device_type,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS viewers,
       {round_to_cents("sum(watch_duration_minutes)")} AS total_watch_time_minutes,
       {mean("progress_percentage")} AS average_progress_percentage
FROM {_SESSIONS_JOIN_USERS} WHERE watch_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2, 3
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT user_id, date_trunc('month', min(subscription_start_date))::DATE AS cohort_month
    FROM ({STRICT_USERS}) WHERE user_id IS NOT NULL AND subscription_start_date IS NOT NULL
    GROUP BY 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, watch_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_users,
       {ratio("100 * count(DISTINCT user_id)", "cohort_size")} AS retention_pct
FROM sized JOIN ({STRICT_WATCH_HISTORY}) USING (user_id) WHERE watch_date >= cohort_month
GROUP BY 1, 2, 3
"""


def _quintile(metric: str) -> str:
    bounds = (
        f"quantile_cont(({metric})::DOUBLE, 0.{decile}) OVER ()"
        for decile in (2, 4, 6, 8)
    )
    return " + ".join(
        ["1", *(f"({metric} > {bound} + 1e-9)::INTEGER" for bound in bounds)]
    )


RFM_SCORES = f"""
SELECT *, {_quintile("-recency_days")} AS recency_score, {_quintile("sessions")} AS frequency_score,
       {_quintile("monthly_spend")} AS monetary_score
FROM (
    SELECT user_id, monthly_spend, (DATE '2025-12-31' - max(watch_date))::INTEGER AS recency_days,
           count(w.user_id) AS sessions
    FROM (SELECT user_id, max(monthly_spend) AS monthly_spend FROM ({STRICT_USERS})
          WHERE user_id IS NOT NULL GROUP BY 1)
    LEFT JOIN (FROM ({STRICT_WATCH_HISTORY})
               WHERE (watch_date > DATE '2025-12-31') IS NOT TRUE) w USING (user_id)
    GROUP BY 1, 2
)
"""

# The exact counts that ``approx_title_reach`` estimates.
EXACT_TITLE_REACH = f"""
SELECT movie_id, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
FROM {_trim_columns("watch_history")} WHERE movie_id IS NOT NULL GROUP BY 1
"""


def _deduplicate(table: str) -> str:
    normalized_columns = (
        f"CASE WHEN COLUMNS(*) NOT IN {NULL_MARKERS} THEN COLUMNS(*) END"
    )
    return f"(SELECT DISTINCT {normalized_columns} FROM {table})"


def _parse_doubles(*columns: str) -> str:
    pattern = (
        "[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
    )
    finite_cast = (
        "CASE WHEN isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    )
    return ", ".join(
        f"{_if_matches(c, pattern, finite_cast.format(c))} AS {c}" for c in columns
    )


def _impute_medians(*columns: str) -> str:
    return ", ".join(f"coalesce({c}, median({c}) OVER ()) AS {c}" for c in columns)


def _strip_whitespace(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[[:space:]\x85\pZ]+|[[:space:]\x85\pZ]+$', '', 'g')"
    )


def _known(column: str) -> str:
    return _strip_whitespace(f"coalesce({column}, 'Unknown')")


IMPUTED_USERS = f"""
SELECT * REPLACE (
    {_known("gender")} AS gender,
    {_known("primary_device")} AS primary_device,
    {_normalize_country(f"upper({_strip_whitespace('country')})")} AS country,
    {_strip_whitespace("subscription_plan")} AS subscription_plan),
    CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
         WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' ELSE '55+' END AS age_group
FROM (SELECT * REPLACE ({_impute_medians("age", "monthly_spend", "household_size")})
      FROM (SELECT * REPLACE ({_parse_doubles("age", "monthly_spend", "household_size")})
            FROM {_deduplicate("viewing_users")}))
WHERE age BETWEEN 10 AND 100
"""

IMPUTED_MOVIES = f"""
SELECT * REPLACE (
    {_strip_whitespace("title")} AS title,
    {_known("content_type")} AS content_type,
    {_known("genre_primary")} AS genre_primary)
FROM {_deduplicate("viewing_movies")}
"""

IMPUTED_WATCH_HISTORY = f"""
SELECT * REPLACE (
    {_known("device_type")} AS device_type,
    {_normalize_country(f"upper({_known('location_country')})")} AS location_country)
FROM (SELECT * REPLACE ({_impute_medians("watch_duration_minutes", "progress_percentage")})
      FROM (SELECT * REPLACE (
                {_parse_doubles("watch_duration_minutes", "progress_percentage", "user_rating")})
            FROM {_deduplicate("watch_history")}))
WHERE watch_duration_minutes BETWEEN 0 AND 720 AND progress_percentage BETWEEN 0 AND 100
"""

IMPUTED_REVIEWS = f"""
SELECT * REPLACE ({_known("device_type")} AS device_type)
FROM (SELECT * REPLACE ({_parse_doubles("rating")}) FROM {_deduplicate("viewing_reviews")})
WHERE rating BETWEEN 1 AND 5
"""

ENRICH_SESSIONS = f"""
SELECT w.*, subscription_plan, country, age_group, title, genre_primary
FROM ({IMPUTED_WATCH_HISTORY}) w
JOIN ({IMPUTED_USERS}) USING (user_id)
JOIN ({IMPUTED_MOVIES}) USING (movie_id)
"""

GENRE_PREFERENCES = f"""
WITH enriched AS (
    SELECT user_id, genre_primary, watch_duration_minutes AS minutes, age_group, gender, country
    FROM ({IMPUTED_WATCH_HISTORY})
    JOIN ({IMPUTED_USERS}) USING (user_id) JOIN ({IMPUTED_MOVIES}) USING (movie_id)
), overall AS (
    SELECT genre_primary, nullif(sum(minutes), 0) / (SELECT sum(minutes) FROM enriched) AS share
    FROM enriched GROUP BY 1
), audiences AS (
    SELECT dimension, audience, genre_primary, count(*) AS sessions,
           count(DISTINCT user_id) AS viewers, sum(minutes) AS watch_minutes
    FROM enriched UNPIVOT INCLUDE NULLS (audience FOR dimension IN (age_group, gender, country))
    GROUP BY ALL
)
SELECT audiences.*,
       watch_minutes / nullif(sum(watch_minutes) OVER (PARTITION BY dimension, audience), 0)
           AS watch_share,
       watch_share / share AS lift
FROM audiences JOIN overall USING (genre_primary)
"""

STAGE_SHAPES = union_all(
    f"""
    SELECT '{stage}' AS stage, '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {query}))::INTEGER AS column_count
    FROM ({query})
    """
    for stage, table, query in [
        *(("raw", table, f"FROM {table}") for table, _ in _TYPED_COLUMNS),
        ("cleaned", "viewing_users", IMPUTED_USERS),
        ("cleaned", "viewing_movies", IMPUTED_MOVIES),
        ("cleaned", "watch_history", IMPUTED_WATCH_HISTORY),
        ("cleaned", "viewing_reviews", IMPUTED_REVIEWS),
        ("joined", "enriched_sessions", ENRICH_SESSIONS),
    ]
)

# The pre-imputation values whose quartiles ``approx_quartiles`` estimates.
MEASURES_BEFORE_IMPUTING = union_all(
    f"UNPIVOT (SELECT {_parse_doubles(*columns)} FROM {_deduplicate(table)}) ON COLUMNS(*)"
    for table, columns in {
        "watch_history": ("watch_duration_minutes", "progress_percentage"),
        "viewing_users": ("age", "monthly_spend", "household_size"),
    }.items()
)

DEDUP_KEEP_FIRST = """
SELECT DISTINCT ON (email) * FROM viewing_users ORDER BY ALL NULLS LAST
"""

IQR_FILTER = f"""
WITH quartiles AS (
    SELECT *, quantile_cont(monthly_spend, 0.25) OVER () AS q1,
              quantile_cont(monthly_spend, 0.75) OVER () AS q3
    FROM (SELECT user_id, email, {_parse_doubles("monthly_spend")} FROM viewing_users)
)
SELECT user_id, email, monthly_spend,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM quartiles WHERE monthly_spend BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
"""

HISTOGRAM = f"""
WITH points AS (
    SELECT 'watch_minutes' AS series, watch_duration_minutes AS value FROM ({ENRICH_SESSIONS})
    UNION ALL
    SELECT 'age', age::DOUBLE FROM ({STRICT_USERS}) WHERE age IS NOT NULL
), spans AS (
    SELECT series, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM points GROUP BY 1
), bins AS (
    SELECT series, bin::INTEGER AS bin, low + (bin - 1) * ((high - low) / 30) AS lower_edge,
           if(bin = 30, high, low + bin * ((high - low) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS bin FROM spans)
)
SELECT bins.*, count(value) FILTER (
           value >= lower_edge - 1e-9 AND (value < upper_edge - 1e-9 OR bin = 30)) AS row_count
FROM bins JOIN points USING (series) GROUP BY ALL
"""

COMPARE_CLEANING_METHODS = f"""
WITH strict_side AS (
    SELECT subscription_plan, count(*) AS n, sum(watch_duration_minutes)::DOUBLE AS minutes
    FROM {_SESSIONS_JOIN_USERS} WHERE watch_duration_minutes IS NOT NULL GROUP BY 1
), imputed_side AS (
    SELECT subscription_plan, count(*) AS n, sum(watch_duration_minutes) AS minutes
    FROM ({ENRICH_SESSIONS}) WHERE subscription_plan IS NOT NULL GROUP BY 1
)
SELECT subscription_plan,
       coalesce(s.n, 0) AS strict_rows, coalesce(s.minutes, 0) AS strict_minutes,
       coalesce(i.n, 0) AS imputed_rows, coalesce(i.minutes, 0) AS imputed_minutes,
       imputed_minutes / nullif(strict_minutes, 0) AS minutes_ratio
FROM strict_side s FULL JOIN imputed_side i USING (subscription_plan)
"""

IMPUTED_WATCH_TIME_BY_PLAN = f"""
SELECT subscription_plan, sum(watch_duration_minutes) AS total_watch_time_minutes
FROM ({ENRICH_SESSIONS}) WHERE subscription_plan IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""

IMPUTED_AVG_WATCH_TIME_BY_GENRE = f"""
SELECT genre_primary, avg(watch_duration_minutes) AS average_watch_time_minutes
FROM ({ENRICH_SESSIONS}) GROUP BY 1 ORDER BY 2 DESC
"""

IMPUTED_AVG_RATING_BY_DEVICE = f"""
SELECT device_type, avg(rating) AS average_rating FROM ({IMPUTED_REVIEWS})
GROUP BY 1 ORDER BY 2 DESC
"""

IMPUTED_TOP_COUNTRIES = f"""
SELECT country, count(user_id) AS user_count FROM ({IMPUTED_USERS}) WHERE country IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

VIEWING_STRICT_JOB = union_all(
    f"""
    SELECT '{name}' AS report, label, measure, value
    FROM (SELECT label, COLUMNS(* EXCLUDE label)::DECIMAL(18,2) FROM ({query}) r(label))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE label)))
    """
    for name, query in {
        "watch_time_by_plan": WATCH_TIME_BY_PLAN,
        "avg_watch_time_by_genre": AVG_WATCH_TIME_BY_GENRE,
        "users_by_country": USERS_BY_COUNTRY,
        "avg_rating_by_device": AVG_RATING_BY_DEVICE,
        "engagement_by_age": ENGAGEMENT_BY_AGE,
        "top_genres": TOP_GENRES,
    }.items()
)

VIEWING_IMPUTED_JOB = union_all(
    f"""
    SELECT '{name}' AS report, label::VARCHAR AS label, value::DOUBLE AS value
    FROM ({query}) c(label, value)
    """
    for name, query in {
        "watch_time_by_plan": IMPUTED_WATCH_TIME_BY_PLAN,
        "avg_watch_time_by_genre": IMPUTED_AVG_WATCH_TIME_BY_GENRE,
        "avg_rating_by_device": IMPUTED_AVG_RATING_BY_DEVICE,
        "top_countries": IMPUTED_TOP_COUNTRIES,
        "watch_time_distribution": f"""
            SELECT bin, row_count FROM ({HISTOGRAM}) WHERE series = 'watch_minutes'""",
    }.items()
)
