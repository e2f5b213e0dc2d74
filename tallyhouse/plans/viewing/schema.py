"""Schemas for the four raw exports. All columns are strings, and no key constraints are enforced."""

from tallyhouse.sources.spec import TableSpec

USERS = TableSpec.of_text(
    "viewing_users",
    """
    user_id email first_name last_name age gender country state_province city subscription_plan
    subscription_start_date is_active monthly_spend primary_device household_size created_at
    """,
)

MOVIES = TableSpec.of_text(
    "viewing_movies",
    """
    movie_id title content_type genre_primary genre_secondary release_year duration_minutes rating
    language country_of_origin imdb_rating production_budget box_office_revenue number_of_seasons
    number_of_episodes is_platform_original added_to_platform content_warning
    """,
)

WATCH_HISTORY = TableSpec.of_text(
    "watch_history",
    """
    session_id user_id movie_id watch_date device_type watch_duration_minutes progress_percentage
    action quality location_country is_download user_rating
    """,
)

REVIEWS = TableSpec.of_text(
    "viewing_reviews",
    """
    review_id user_id movie_id rating review_date device_type is_verified_watch helpful_votes
    total_votes review_text sentiment sentiment_score
    """,
)

TABLES = (USERS, MOVIES, WATCH_HISTORY, REVIEWS)

# Available subscription plans.
PLANS = ("Basic", "Standard", "Premium", "Premium+")

# Maps the canonical country name of each main market to its aliases in the raw exports.
COUNTRY_ALIASES = {"USA": ("US", "USA", "United States"), "Canada": ("Canada",)}
