"""Serve batches of requests: ``request_id``, ``kind``, ``user_id``, ``movie_id``, ``top_n``.

Each id is searched once per kind with its largest ``top_n``, and the results are truncated per
request. A request with a null or unknown id, or with ``top_n`` below 1, has no matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import salted_join
from reelmill.functions.text import UNKNOWN_TITLE
from reelmill.model import FactorModel
from reelmill.operators.catalog import with_titles
from reelmill.operators.matching import top_matches

MOVIES_FOR_USER = "movies_for_user"
USERS_FOR_MOVIE = "users_for_movie"
SIMILAR_USERS = "similar_users"

# Default row limit for each request kind, used when ``top_n`` is null.
DEFAULT_TOP_N = {MOVIES_FOR_USER: 10, USERS_FOR_MOVIE: 10, SIMILAR_USERS: 5}
# Matches are joined to requests by page. The first page is large enough for most requests.
FIRST_PAGE_ROWS = 32


def movies_for_users(
    requests: DataFrame, model: FactorModel, catalog: DataFrame
) -> DataFrame:
    """Return each requested user's top movies, with titles and scores rounded to two decimals."""
    queries = _build_query_vectors(requests, [MOVIES_FOR_USER], "user_id", model.users)
    matches = _match_requests(
        requests, MOVIES_FOR_USER, "user_id", queries, model.movies
    )
    enriched = with_titles(
        matches.withColumnRenamed("match_id", "movie_id"), catalog, UNKNOWN_TITLE
    )
    rating = F.bround("score", 2).alias("predicted_rating")
    return enriched.select("request_id", "rank", "user_id", "movie_id", "title", rating)


def users_for_movies(
    requests: DataFrame, model: FactorModel, catalog: DataFrame
) -> DataFrame:
    """Return each requested movie's top users, with titles and scores rounded to two decimals."""
    queries = _build_query_vectors(
        requests, [USERS_FOR_MOVIE], "movie_id", model.movies
    )
    matches = _match_requests(
        requests, USERS_FOR_MOVIE, "movie_id", queries, model.users
    )
    enriched = with_titles(matches.withColumnRenamed("match_id", "user_id"), catalog)
    rating = F.bround("score", 2).alias("predicted_rating")
    return enriched.select("request_id", "rank", "movie_id", "title", "user_id", rating)


def answer_similar_user_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return each requested user's nearest neighbors by cosine similarity."""
    queries = _build_query_vectors(requests, [SIMILAR_USERS], "user_id", model.users)
    matches = _match_requests(requests, SIMILAR_USERS, "user_id", queries, model.users)
    return matches.withColumnsRenamed(
        {"match_id": "similar_user_id", "score": "similarity"}
    )


def answer_all_requests(
    requests: DataFrame, model: FactorModel, catalog: DataFrame
) -> DataFrame:
    """Union the results of all three kinds. Columns that do not apply to a ``kind`` are null."""
    results_by_kind = {
        MOVIES_FOR_USER: movies_for_users(requests, model, catalog),
        USERS_FOR_MOVIE: users_for_movies(requests, model, catalog),
        SIMILAR_USERS: answer_similar_user_requests(requests, model),
    }
    return union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in results_by_kind.items()
    )


def build_replies(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Reply to every request, of any ``kind``, with unrounded values; see ``explode_replies``."""
    # Checkpoint so that both user request kinds share a single join against all user vectors.
    user_queries = checkpoint(
        _build_query_vectors(
            requests, [MOVIES_FOR_USER, SIMILAR_USERS], "user_id", model.users
        )
    )
    movie_queries = _build_query_vectors(
        requests, [USERS_FOR_MOVIE], "movie_id", model.movies
    )
    search_args_by_kind = {
        MOVIES_FOR_USER: ("user_id", user_queries, model.movies),
        USERS_FOR_MOVIE: ("movie_id", movie_queries, model.users),
        SIMILAR_USERS: ("user_id", user_queries, model.users),
    }
    results = [
        _match_requests(requests, kind, *search_args, how="left").withColumn(
            "kind", F.lit(kind)
        )
        for kind, search_args in search_args_by_kind.items()
    ]
    request_keys = requests.select("kind", "request_id")
    unsupported = request_keys.filter(
        F.col("kind").isNull() | ~F.col("kind").isin(*search_args_by_kind)
    )
    column_mapping = {"match_id": "answer_id", "score": "value"}
    replies = _select_reply_columns(
        union_all([*results, unsupported]).withColumnsRenamed(column_mapping)
    )
    if _has_unique_request_ids(requests):
        return replies
    # Replies join on kind and request id: duplicate keys share entries, and null ids get none.
    return explode_replies(
        request_keys, replies.filter(F.col("rank") > 0), ["kind", "request_id"]
    )


def explode_replies(
    requests: DataFrame, entries: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return ``rank``, ``answer_id`` and ``value`` rows per request, or one rank-0 row if empty."""
    return _select_reply_columns(requests.join(entries, join_keys, "left"))


def _select_reply_columns(df: DataFrame) -> DataFrame:
    rank = F.coalesce("rank", F.lit(0)).alias("rank")
    return df.select("kind", "request_id", rank, "answer_id", "value")


def _has_unique_request_ids(requests: DataFrame) -> bool:
    return requests.agg(F.count_distinct("request_id") == F.count("*")).first()[0]


def _prepare_requests(
    requests: DataFrame, kinds: list[str], id_column: str
) -> DataFrame:
    """Filter requests by kind, fill in ``top_n`` and add the query ``id`` (null if ``top_n < 1``)."""
    defaults = (F.when(F.col("kind") == kind, DEFAULT_TOP_N[kind]) for kind in kinds)
    top_n = F.coalesce("top_n", *defaults)
    query_id = F.when(top_n >= 1, F.col(id_column).cast("bigint"))
    return requests.filter(F.col("kind").isin(kinds)).select(
        "kind", "request_id", query_id.alias("id"), top_n.alias("top_n")
    )


def _build_query_vectors(
    requests: DataFrame, kinds: list[str], id_column: str, vectors: DataFrame
) -> DataFrame:
    """Return the requested vectors, with one column per kind holding its maximum ``top_n``."""
    max_top_n = (
        F.max(F.when(F.col("kind") == kind, F.col("top_n"))).alias(kind)
        for kind in kinds
    )
    return (
        _prepare_requests(requests, kinds, id_column)
        .groupBy("id")
        .agg(*max_top_n)
        .join(vectors, "id")
    )


def _match_requests(
    requests: DataFrame,
    kind: str,
    id_column: str,
    queries: DataFrame,
    candidates: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Find matches for requests of one kind. A ``left`` join keeps one row per unmatched request."""
    prepared = _prepare_requests(requests, [kind], id_column).drop("kind")
    queries_with_limit = queries.withColumnRenamed(kind, "wanted")
    matches = top_matches(
        queries_with_limit, candidates, neighbors=kind == SIMILAR_USERS
    )
    # Join only the pages each request needs, so another request's large top_n adds no fan-out.
    request_pages = prepared.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _rank_to_page("top_n")))
    )
    joined = salted_join(
        request_pages,
        matches.withColumn("page", _rank_to_page("rank")),
        ["id", "page"],
        how,
    )
    is_unmatched = F.col("rank").isNull() & (F.col("page") == 0)
    return joined.filter((F.col("rank") <= F.col("top_n")) | is_unmatched).select(
        "request_id", "rank", F.col("id").alias(id_column), "match_id", "score"
    )


def _rank_to_page(rank_column: str) -> Column:
    """Map a rank to its zero-based page. Each page is as large as all previous pages combined."""
    return F.ceil(F.log2(F.greatest(F.col(rank_column) / FIRST_PAGE_ROWS, F.lit(1.0))))
