"""Vector search over the non-deleted chunks of the document store, with optional reranking."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode_outer,
    length,
    lit,
    log1p,
    lower,
    replace,
    when,
)

from martloom.functions.text import words
from martloom.functions.vectors import VECTOR_WIDTH, is_valid_vector
from martloom.operators.combining import filter_by_keys
from martloom.operators.matching import SCORE_DECIMALS, SearchSpec, top_matches
from martloom.operators.ranking import top_per_group
from martloom.operators.scoring import (
    between,
    cosine,
    equals,
    overlaps,
    filtered_scorer,
)
from martloom.plans.documents import IS_LIVE
from martloom.storage.scratch import materialize

RESULT_COLUMNS = ("doc_id", "chunk_id", "title", "author", "created_at")
RERANK_OVERFETCH_FACTOR = 2

# Standard BM25 parameters (Robertson and Zaragoza, 2009), and the weight of BM25 in the default reranker.
BM25_K1 = 1.2
BM25_B = 0.75
LEXICAL_WEIGHT = 0.5

# A reranker adds `rerank_score` to candidates that have `request_id`, `insert_seq`, `query_text`,
# `title`, `content` and `similarity_score`. Higher is better.
Reranker = Callable[[DataFrame], DataFrame]
# A cross-encoder takes lists of queries and texts, and returns one relevance score per pair.
CrossEncoderModel = Callable[[list[str], list[str]], Sequence[float]]

_CANDIDATE_KEYS = ["request_id", "insert_seq"]


def search_by_similarity(
    requests: DataFrame, chunks: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return each valid request's `top_k` chunks by cosine similarity, among those that pass its filters."""
    has_date_range = "filters.date_from IS NOT NULL AND filters.date_to IS NOT NULL"
    queries = requests.filter(is_valid_vector("query_vector", width)).selectExpr(
        "request_id",
        "top_k AS depth",
        "query_vector AS vector",
        "nullif(filters.source_type, '') AS source_type",
        "nullif(filters.author, '') AS author",
        "IF(size(filters.tags) > 0, filters.tags, NULL) AS tags",
        f"IF({has_date_range}, filters.date_from, NULL) AS date_from",
        f"IF({has_date_range}, filters.date_to, NULL) AS date_to",
    )
    items = (
        chunks.filter(IS_LIVE)
        .filter(is_valid_vector("embedding", width))
        .selectExpr(
            "insert_seq", "embedding AS vector", "source_type", "tags", *RESULT_COLUMNS
        )
    )
    filters = [
        equals("source_type"),
        equals("author"),
        overlaps("tags"),
        between("created_at", "date_from", "date_to"),
    ]
    matches = top_matches(
        queries,
        items,
        SearchSpec(
            filtered_scorer(cosine, *filters), *_CANDIDATE_KEYS, carry=RESULT_COLUMNS
        ),
    )
    return matches.selectExpr(
        "request_id", "rank", "insert_seq", *RESULT_COLUMNS, "score AS similarity_score"
    )


def search_and_rerank(
    requests: DataFrame,
    chunks: DataFrame,
    reranker: Reranker,
    always: bool = False,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Over-fetch candidates with `search_by_similarity`, rerank them and return each request's `top_k`.

    Only the retrieved chunks' content is passed to the reranker. Unless `always` is set, a request without
    `rerank` keeps its original ranking and uses its similarity score as `rerank_score`.
    """
    should_rerank = col("rerank") | always
    fetch_k = col("top_k") * when(should_rerank, RERANK_OVERFETCH_FACTOR).otherwise(1)
    retrieved = search_by_similarity(
        requests.withColumn("top_k", fetch_k), chunks, width
    )
    request_params = requests.select(
        "request_id", "query_text", "top_k", should_rerank.alias("rerank")
    )
    candidates = materialize(retrieved.join(request_params, "request_id"), "candidates")

    rerank_input = candidates.filter("rerank").join(
        chunks.select("insert_seq", "content"), "insert_seq"
    )
    scores = reranker(rerank_input).select(*_CANDIDATE_KEYS, "rerank_score")
    scored = candidates.join(scores, _CANDIDATE_KEYS, "left").withColumn(
        "rerank_score",
        F.round(coalesce("rerank_score", "similarity_score"), SCORE_DECIMALS),
    )
    top_results = top_per_group(
        scored.withColumnRenamed("rank", "vector_rank"),
        ["request_id"],
        [desc("rerank_score"), "vector_rank"],
        col("top_k"),
    )
    return top_results.select(*retrieved.columns, "vector_rank", "rerank_score")


def wording_reranker(candidates: DataFrame) -> DataFrame:
    """Score candidates by a weighted sum of vector similarity and BM25 over title and content.

    IDF and average document length are computed within each request's candidates, so a term is weighted by
    how well it distinguishes them. Terms match as substrings, to support languages written without spaces.
    """
    text = lower(concat_ws(" ", "title", "content"))
    term = col("word")
    term_freq = (length("text") - length(replace("text", term, lit("")))) / length(term)
    term_counts = (
        candidates.withColumn("text", text)
        .withColumn("word", explode_outer(array_distinct(words(lower("query_text")))))
        .select(
            *_CANDIDATE_KEYS,
            "similarity_score",
            "word",
            length("text").alias("length"),
            term_freq.alias("hits"),
        )
    )
    term_window = Window.partitionBy("request_id", "word")
    doc_freq = count_if(col("hits") > 0).over(term_window)
    idf = log1p((count("*").over(term_window) - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / avg("length").over(term_window)
    )
    term_weights = term_counts.withColumns(
        {"rarity": idf, "saturation": col("hits") / (col("hits") + length_norm)}
    )

    lexical_score = coalesce(
        F.sum(col("rarity") * col("saturation")) / F.sum("rarity"), lit(0.0)
    )
    hybrid_score = LEXICAL_WEIGHT * lexical_score + (1 - LEXICAL_WEIGHT) * col(
        "similarity_score"
    )
    return term_weights.groupBy(*_CANDIDATE_KEYS, "similarity_score").agg(
        hybrid_score.alias("rerank_score")
    )


def model_reranker(load_model: Callable[[], CrossEncoderModel]) -> Reranker:
    """Build a reranker that scores query-content pairs with a cross-encoder. `load_model` runs once per task."""

    def rerank(candidates: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def score_relevance(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            model = load_model()
            for queries, texts in batches:
                yield pa.array(
                    model(queries.to_pylist(), texts.to_pylist()), pa.float64()
                )

        return candidates.withColumn(
            "rerank_score", score_relevance("query_text", "content")
        )

    return rerank


def evaluate_ranking(results: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return one row: the number of graded `requests` with results, their `mean_dcg` and `mean_top_grade` at rank 1.

    A chunk's gain is its mean relevance grade, discounted by rank and counted only at its best rank. Ungraded chunks
    have zero gain.
    """
    join_keys = ["request_id", "chunk_id"]
    grades = (
        judgements.filter("grade >= 0")
        .groupBy(*join_keys)
        .agg(avg("grade").alias("grade"))
    )
    best_ranks = (
        filter_by_keys(results, grades, "request_id")
        .groupBy(*join_keys)
        .agg(F.min("rank").alias("rank"))
    )
    return best_ranks.join(grades, join_keys, "left").selectExpr(
        "count_if(rank = 1) AS requests",
        "try_divide(sum(coalesce(grade, 0) / log2(rank + 1)), count_if(rank = 1)) AS mean_dcg",
        "avg(coalesce(grade, 0)) FILTER (WHERE rank = 1) AS mean_top_grade",
    )
