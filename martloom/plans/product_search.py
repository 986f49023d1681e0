"""Batch product search using vector, keyword and hybrid retrieval.

All functions take validated requests (see `requests.PRODUCT_SEARCH`) and the product vector table, and
search only the latest row per product. Filters are applied before the top-k limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    nullif,
    size,
    struct,
    try_divide,
    when,
)

from martloom.functions.text import words
from martloom.functions.vectors import VECTOR_WIDTH, is_valid_vector
from martloom.operators.cell_index import CellIndex
from martloom.operators.combining import union_with_label
from martloom.operators.matching import SCORE_DECIMALS, SearchSpec, top_matches
from martloom.operators.ranking import top_per_group
from martloom.operators.scoring import (
    Scorer,
    between,
    boosted_scorer,
    cosine,
    dot_product,
    equals,
    overlaps,
    filtered_scorer,
    term_count_scorer,
)
from martloom.operators.terms import find_matching_terms
from martloom.plans.product_vectors import current_items, searchable_items
from martloom.storage.scratch import materialize

TEXT_FILTERS = ("category_1", "category_2", "brand")
FILTER_COLUMNS = (*TEXT_FILTERS, "price")
SEARCH_TEXT_COLUMNS = ("product_name", "description")

# Terms are bounded by the 500-character query limit, so the broadcast is at most 32 MB.
MAX_BROADCAST_TERMS = 16_384

# Reciprocal rank fusion (Cormack et al., 2009): each result list adds weight / (k + rank) to a product's score.
FUSION_WEIGHTS = {"vector": 0.7, "keyword": 0.3}
RRF_RANK_CONSTANT = 60
FUSION_OVERFETCH_FACTOR = 2

# Fused and boosted scores are rounded only to keep floating-point noise from breaking ties.
HIGH_PRECISION_DECIMALS = 12

WORDS_FOR_FULL_SCORE = 10
PREFERRED_CATEGORY_BOOST = 1.5

# Probe counts evaluated in the recall report; 0 means all cells.
REPORTED_PROBES = (1, 2, 4, 8, 16, 32, 0)


def _build_filtered_search(
    scorer: Scorer, carry: tuple[str, ...] = (), decimals: int = SCORE_DECIMALS
) -> SearchSpec:
    conditions = [
        *map(equals, TEXT_FILTERS),
        between("price", "min_price", "max_price"),
    ]
    return SearchSpec(
        filtered_scorer(scorer, *conditions),
        "request_id",
        "product_id",
        carry,
        decimals,
    )


def _build_queries(requests: DataFrame, *columns: Column) -> DataFrame:
    filters = [nullif(f"filters.{name}", lit("")).alias(name) for name in TEXT_FILTERS]
    return requests.select(
        "request_id",
        col("top_k").alias("depth"),
        *filters,
        "filters.min_price",
        "filters.max_price",
        *columns,
    )


def _build_vector_queries(
    requests: DataFrame, width: int, *columns: Column
) -> DataFrame:
    valid_requests = requests.filter(is_valid_vector("query_vector", width))
    return _build_queries(valid_requests, col("query_vector").alias("vector"), *columns)


def _build_unfiltered_queries(requests: DataFrame, top_k: int, width: int) -> DataFrame:
    valid_requests = requests.filter(is_valid_vector("query_vector", width))
    return valid_requests.select(
        "request_id", lit(top_k).alias("depth"), col("query_vector").alias("vector")
    )


def _format_results(
    matches: DataFrame, *columns: Column | str, score: Column | None = None
) -> DataFrame:
    score = col("score") if score is None else score
    return matches.select(
        "request_id", "rank", "product_id", *columns, score.alias("similarity_score")
    )


def _word_score(word_count: Column) -> Column:
    return least(word_count / WORDS_FOR_FULL_SCORE, lit(1.0))


def _prepare_text_items(
    requests: DataFrame, vectors: DataFrame, terms: Column, *columns: str
) -> DataFrame:
    """Return the current items with their filter columns, `columns`, and the inputs for `term_count_scorer`.

    The requests' `terms` are matched during the scan to avoid shuffling descriptions. The items keep their text
    columns only if there are too many terms to broadcast.
    """
    query_terms = (
        requests.select(explode(terms).alias("term"))
        .distinct()
        .limit(MAX_BROADCAST_TERMS + 1)
        .toArrow()
    )
    match_columns = SEARCH_TEXT_COLUMNS
    if len(query_terms) <= MAX_BROADCAST_TERMS:
        matched_terms = find_matching_terms(
            vectors.sparkSession,
            query_terms["term"].combine_chunks(),
            *SEARCH_TEXT_COLUMNS,
        )
        vectors = vectors.withColumn("terms", matched_terms)
        match_columns = ("terms",)
    output_columns = dict.fromkeys((*match_columns, *FILTER_COLUMNS, *columns))
    return current_items(vectors, *output_columns).select("product_id", *output_columns)


def _match_terms(
    requests: DataFrame, items: DataFrame, terms: Column, carry: tuple[str, ...] = ()
) -> DataFrame:
    return top_matches(
        _build_queries(requests, terms.alias("terms")),
        items,
        _build_filtered_search(term_count_scorer(*SEARCH_TEXT_COLUMNS), carry),
    )


def _run_keyword_search(
    requests: DataFrame, items: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    matches = _match_terms(requests, items, array("query_text"), carry)
    word_counts = requests.select(
        "request_id", size(words("query_text")).alias("word_count")
    )
    return _format_results(
        matches.join(word_counts, "request_id"),
        *carry,
        score=_word_score(col("word_count")),
    )


def _run_vector_search(
    requests: DataFrame, items: DataFrame, width: int, carry: tuple[str, ...] = ()
) -> DataFrame:
    return _format_results(
        top_matches(
            _build_vector_queries(requests, width),
            items,
            _build_filtered_search(cosine, carry),
        ),
        *carry,
    )


def search_by_vector(
    requests: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return the top-k products for each request by cosine similarity."""
    return _run_vector_search(
        requests, searchable_items(vectors, *FILTER_COLUMNS, width=width), width
    )


def search_by_index(
    requests: DataFrame, index: CellIndex, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Search like `search_by_vector`, but probe only the candidate cells of an index."""
    return _format_results(
        index.search_filtered(
            _build_vector_queries(requests, width), _build_filtered_search(cosine)
        )
    )


def evaluate_index_recall(
    requests: DataFrame, index: CellIndex, top_k: int = 10, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Compute recall against exact search and the fraction of items scanned for each probe count."""
    queries = _build_unfiltered_queries(requests, top_k, width)
    query_count = queries.count()
    item_count = int(index.sizes.sum())
    totals = {
        "found": query_count * min(top_k, item_count),
        "scanned": query_count * item_count,
    }

    def cumulative_ratio(metric: str, probes: int) -> Column:
        cumulative_count = (
            F.sum(when(col("probe") <= probes, col(metric)))
            if probes
            else lit(totals[metric])
        )
        return try_divide(cumulative_count, lit(totals[metric]))

    rows = [
        struct(
            lit(probes).alias("probes"),
            lit(query_count).cast("bigint").alias("query_count"),
            cumulative_ratio("found", probes).alias("recall"),
            cumulative_ratio("scanned", probes).alias("scanned_share"),
        )
        for probes in REPORTED_PROBES
    ]
    probe_stats = index.probe_yield(
        queries, "request_id", "product_id", max(REPORTED_PROBES)
    )
    return probe_stats.agg(array(*rows).alias("rows")).select(inline("rows"))


def search_by_dot_product(
    requests: DataFrame, vectors: DataFrame, top_k: int = 10, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return the top-k products by dot product, without applying filters or normalising the vectors."""
    display_columns = ("product_name", "brand", "category_1", "price")
    search_spec = SearchSpec(dot_product, "request_id", "product_id", display_columns)
    items = searchable_items(vectors, *display_columns, width=width)
    matches = top_matches(
        _build_unfiltered_queries(requests, top_k, width), items, search_spec
    )
    return _format_results(matches, *display_columns).withColumnRenamed(
        "similarity_score", "similarity"
    )


def search_by_keyword(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return products whose name or description contains the full query, ranked by id. Longer queries score higher."""
    return _run_keyword_search(
        requests, _prepare_text_items(requests, vectors, array("query_text"))
    )


def search_by_terms(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rank products by the number of query terms that occur in their name or description."""
    terms = words("query_text")
    matches = _match_terms(
        requests, _prepare_text_items(requests, vectors, terms), terms
    )
    return _format_results(
        matches,
        col("score").cast("int").alias("matched_words"),
        score=_word_score(col("score")),
    )


def search_by_mode(
    requests: DataFrame,
    vectors: DataFrame,
    carry: tuple[str, ...] = (),
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Run each request in its `search_mode`, sharing one vector scan and one keyword scan across the batch.

    Hybrid requests over-fetch from both scans and merge the results with reciprocal rank fusion. `carry` lists
    the product columns to include in the results.
    """
    mode = col("search_mode")
    is_hybrid = mode == "hybrid"
    fetch_requests = requests.withColumn(
        "top_k", col("top_k") * when(is_hybrid, FUSION_OVERFETCH_FACTOR).otherwise(1)
    )
    keyword_requests = fetch_requests.filter(mode != "vector")
    vector_requests = fetch_requests.filter(mode != "keyword")
    # Both scans select the same columns, so Spark computes the latest row per product only once.
    items = _prepare_text_items(
        keyword_requests, vectors, array("query_text"), "embedding", *carry
    )
    items = items.withColumnRenamed("embedding", "vector")
    results_by_mode = {
        "vector": _run_vector_search(
            vector_requests,
            items.filter(is_valid_vector("vector", width)),
            width,
            carry,
        ),
        "keyword": _run_keyword_search(keyword_requests, items, carry),
    }
    ranks = [
        F.min(when(col("list") == name, col("rank"))).alias(f"{name}_rank")
        for name in results_by_mode
    ]
    candidates = (
        union_with_label(results_by_mode, "list")
        .groupBy("request_id", "product_id", *carry)
        .agg(*ranks, F.max("similarity_score").alias("score"))
        .join(requests.select("request_id", "search_mode", "top_k"), "request_id")
    )
    rrf_score = sum(
        coalesce(weight / (RRF_RANK_CONSTANT + col(f"{name}_rank")), lit(0.0))
        for name, weight in FUSION_WEIGHTS.items()
    )
    scored = candidates.withColumn(
        "score",
        when(is_hybrid, F.round(rrf_score, HIGH_PRECISION_DECIMALS)).otherwise(
            col("score")
        ),
    )
    top_results = top_per_group(
        scored, ["request_id"], [desc("score"), "product_id"], col("top_k")
    )
    return _format_results(
        top_results, *carry, "search_mode", "vector_rank", "keyword_rank"
    )


def hybrid(
    requests: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Fuse the vector and keyword search results, including each product's rank in both."""
    return search_by_mode(
        requests.withColumn("search_mode", lit("hybrid")), vectors, width=width
    ).drop("search_mode")


def search_in_stock(
    requests: DataFrame,
    vectors: DataFrame,
    products: DataFrame,
    threshold: float = 0.5,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Search like `search_by_vector`, but return only in-stock products whose similarity exceeds `threshold`."""
    in_stock = products.filter("stock > 0").select("product_id", "stock")
    items = searchable_items(vectors, *FILTER_COLUMNS, width=width).join(
        in_stock, "product_id"
    )
    matches = top_matches(
        _build_vector_queries(requests, width),
        items,
        _build_filtered_search(cosine, ("price", "stock")),
    )
    return _format_results(matches.filter(col("score") > threshold), "price", "stock")


def search_personalised(
    requests: DataFrame,
    vectors: DataFrame,
    portraits: DataFrame,
    boost: float = PREFERRED_CATEGORY_BOOST,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Search like `search_by_vector`, multiplying scores by `boost` for the user's preferred categories."""
    # Inner join first so that only the requesting users' portraits are shuffled.
    preferences = requests.join(portraits, "user_id").select(
        "request_id", "prefer_category"
    )
    preferred_categories = coalesce(
        "prefer_category", array().cast("array<string>")
    ).alias("categories")
    queries = materialize(
        _build_vector_queries(
            requests.join(preferences, "request_id", "left"),
            width,
            preferred_categories,
        ),
        "queries",
    )
    items = searchable_items(vectors, *FILTER_COLUMNS, width=width).withColumn(
        "categories", array("category_1")
    )

    scorer = boosted_scorer(cosine, SCORE_DECIMALS, overlaps("categories"), boost)
    matches = top_matches(
        queries,
        items,
        _build_filtered_search(
            scorer, ("category_1",), decimals=HIGH_PRECISION_DECIMALS
        ),
    )
    weight = when(array_contains("categories", col("category_1")), boost).otherwise(1.0)
    return matches.join(
        queries.select("request_id", "categories"), "request_id"
    ).select(
        "request_id",
        "rank",
        "product_id",
        F.round(col("score") / weight, SCORE_DECIMALS).alias("base_score"),
        weight.alias("weight"),
        col("score").alias("final_score"),
    )
