"""Each rating-star query equals its plain SQL statement, on regular and on odd tables."""

import pytest

from strata.plans import ratings as R
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = {
    "avg_rating_by_age": (R.run_avg_rating_by_age, R.MEAN_RATING_BY_AGE_SQL),
    "top_rated_by_segment": (R.run_top_rated_by_segment, R.TOP_RATED_BY_MEN_SQL),
    "top_rated_overall": (R.run_top_rated_overall, R.TOP_RATED_OVERALL_SQL),
    "most_active_rater": (R.run_most_active_rater, R.MOST_ACTIVE_WOMAN_SQL),
    "user_top_ratings": (R.run_user_top_ratings, R.USER_TOP_RATINGS_SQL),
    "user_favourites_avg": (R.run_user_favourites_avg, R.USER_FAVOURITES_MEAN_SQL),
    "segment_favourites_avg": (R.run_segment_favourites_avg, R.WOMEN_FAVOURITES_MEAN_SQL),
    "join_inner": (R.run_join_inner, R.RATINGS_WITH_VIEWERS_SQL),
    "join_inner_on_filter": (R.run_join_inner_on_filter, R.RATINGS_OF_MEN_IN_ON_SQL),
    "join_left": (R.run_join_left, R.VIEWERS_WITH_RATINGS_SQL),
    "join_left_on_filter": (R.run_join_left_on_filter, R.RATINGS_LEFT_ON_MEN_SQL),
    "join_left_where": (R.run_join_left_where, R.RATINGS_LEFT_WHERE_MEN_SQL),
    "join_star": (R.run_join_star, R.STAR_JOIN_SQL),
    "join_semi_top_k": (R.run_join_semi_top_k, R.MOST_RATED_MOVIE_ROWS_SQL),
    "join_broadcast": (R.run_join_broadcast, R.ENRICHED_RATINGS_SQL),
    "agg_count_by_key": (R.run_agg_count_by_key, R.RATINGS_PER_MOVIE_SQL),
    "agg_avg_by_key": (R.run_agg_avg_by_key, R.MEAN_RATING_PER_MOVIE_SQL),
    "conform_varchar": (R.run_conform_varchar, R.CUT_MOVIES_SQL),
    "filter_coerced": (R.run_filter_coerced, R.RATINGS_OF_MOST_RATED_BY_NUMBER_SQL),
    "filter_conjunction": (R.run_filter_conjunction, R.WOMEN_AGED_25_SQL),
    "filter_having": (R.run_filter_having, R.MOVIES_RATED_OVER_50_SQL),
    "project_alias": (R.run_project_alias, R.ALIASED_COLUMNS_SQL),
    "except_distinct": (R.run_except_distinct, R.UNKNOWN_RATERS_SQL),
    "agg_multi_key": (R.run_agg_multi_key, R.MEAN_BY_MOVIE_AND_SEX_SQL),
    "agg_global_count": (R.run_agg_global_count, R.RATINGS_OF_MOST_RATED_COUNT_SQL),
    "agg_distinct": (R.run_agg_distinct, R.DISTINCT_VIEWERS_SQL),
    "top_k_with_ties": (R.run_top_k_with_ties, R.USER_TOP_WITH_TIES_SQL),
    "sort_desc": (R.run_sort_desc, R.MOVIES_BY_POPULARITY_SQL),
    "top_k": (R.run_top_k, R.MOST_RATED_WITH_TITLES_SQL),
    "top_k_hidden_key": (R.run_top_k_hidden_key, R.MOST_FIVE_STAR_IDS_SQL),
    "top_one_group": (R.run_top_one_group, R.TOP_RATER_SQL),
    "genre_ratings_by_age": (R.run_genre_ratings_by_age, R.GENRE_RATINGS_BY_AGE_SQL),
    "rating_monthly_trend": (R.run_monthly_ratings, R.MONTHLY_RATINGS_SQL),
}
ORDERED = {"sort_desc", "top_k", "top_rated_by_segment", "top_rated_overall"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    root = data_dir(folder)
    got = spark_rows(run(spark, root))
    want = duckdb_rows(root, sql)
    assert_same_rows(got, want, ordered=name in ORDERED)
