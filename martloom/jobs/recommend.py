"""Jobs that write recommendations, record user feedback on them and remove expired ones."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martloom.functions.clock import timestamp_literal
from martloom.functions.vectors import VECTOR_WIDTH
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.operators.neighbours import DEFAULT_ANN_CONFIG
from martloom.plans import preference_recommendations, vector_recommendations
from martloom.plans.portraits import with_preferences
from martloom.plans.preference_recommendations import RECOMMENDATION_TTL
from martloom.storage import catalog
from martloom.storage.table import Table
from martloom.storage.warehouse import Warehouse


def _add_tracking_columns(recommendations: DataFrame, now: datetime) -> DataFrame:
    if "profile_text" not in recommendations.columns:
        recommendations = recommendations.withColumn("profile_text", lit(None))
    flags = {"is_clicked": lit(0), "is_purchased": lit(0)}
    return recommendations.withColumns(
        {"recommend_time": timestamp_literal(now), **flags}
    )


def _get_recommendation_tables(warehouse: Warehouse) -> list[Table]:
    return [
        warehouse[spec]
        for spec in catalog.RECOMMENDATIONS_BY_METHOD
        if warehouse[spec].exists()
    ]


def recommend_by_preference(
    portraits: DataFrame, products: DataFrame, warehouse: Warehouse, now: datetime
) -> None:
    """Overwrite the recommendations based on category, brand and price preferences."""
    recommendations = preference_recommendations.recommend(portraits, products)
    warehouse[catalog.PREFERENCE_RECOMMENDATIONS].overwrite(
        _add_tracking_columns(recommendations, now)
    )


def recommend_by_purchases(
    order_lines: DataFrame,
    vectors: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    vector_dim: int = VECTOR_WIDTH,
) -> None:
    """Overwrite the recommendations based on the nearest neighbors of each buyer's purchase centroid."""
    recommendations = vector_recommendations.recommend_for_all_buyers(
        order_lines, vectors, width=vector_dim
    )
    warehouse[catalog.CENTROID_RECOMMENDATIONS].overwrite(
        _add_tracking_columns(recommendations, now)
    )


def recommend_by_profile(
    users: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    embedder: Embedder = DEFAULT_EMBEDDER,
    user_id: int | None = None,
) -> None:
    """Replace the recommendations based on profile text embeddings, for all users or, with exact search, for one."""
    table = warehouse[catalog.PROFILE_RECOMMENDATIONS]
    target_users = users if user_id is None else users.filter(col("user_id") == user_id)
    sources = (
        target_users,
        order_lines,
        products,
        warehouse[catalog.PRODUCT_VECTORS].current(),
    )
    ann_config = DEFAULT_ANN_CONFIG if user_id is None else None
    recommendations = _add_tracking_columns(
        vector_recommendations.recommend_from_profiles(
            *sources, embedder, accuracy=ann_config
        ),
        now,
    )
    if user_id is None:
        table.overwrite(recommendations)
    else:
        table.merge(
            recommendations,
            replacing=target_users.select("user_id"),
            within=table.partitions_of(target_users),
        )


def record_feedback(
    events: DataFrame, order_lines: DataFrame, warehouse: Warehouse, issued_at: datetime
) -> None:
    """Flag the stored recommendations issued at `issued_at` that were clicked or purchased within their TTL."""
    for table in _get_recommendation_tables(warehouse):
        table.rewrite(
            preference_recommendations.with_feedback(
                table.current(), events, order_lines, issued_at
            )
        )


def backtest(
    users: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    today: date,
) -> None:
    """Generate preference recommendations as of one TTL before the start of `today`, and record their feedback.

    Preferences use only orders placed before then. Use a warehouse whose recommendations can be overwritten.
    """
    issued_at = datetime.combine(today, time()) - RECOMMENDATION_TTL
    prior_order_lines = order_lines.filter(
        col("order_time") < timestamp_literal(issued_at)
    )
    recommend_by_preference(
        with_preferences(users, prior_order_lines, products),
        products,
        warehouse,
        issued_at,
    )
    record_feedback(events, order_lines, warehouse, issued_at)


def expire_recommendations(warehouse: Warehouse, now: datetime) -> None:
    """Delete the recommendations whose TTL has expired."""
    is_expired = col("recommend_time") <= timestamp_literal(now - RECOMMENDATION_TTL)
    for table in _get_recommendation_tables(warehouse):
        recommendations = table.current()
        if partitions := table.partitions_of(recommendations.filter(is_expired)):
            table.rewrite(table.read(partitions).filter(~is_expired), partitions)
