"""Order text, basket features and purchase intent classification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from martloom.functions.measures import safe_divide
from martloom.operators.embedding import Embedder
from martloom.operators.scoring import as_matrix
from martloom.plans.product_vectors import product_text
from martloom.storage.scratch import materialize_all


@dataclass(frozen=True)
class IntentRules:
    """Thresholds for rule-based intent labels: the minimum share of gift lines and the minimum discount.

    `gift_cues` is a regex matching gift keywords in a product's name or description.
    """

    gift_cues: str = "(?i)礼品|礼物|礼盒|送礼|送长辈|送朋友|节日|生日|gift"
    gift_share: float = 0.5
    promotion_discount: float = 0.10


DEFAULT_RULES = IntentRules()

# The SQL predicate that an order must satisfy to be eligible for each intent.
INTENT_CONDITIONS = {
    "daily": "true",
    "gift": "gift_share > 0",
    "promotion": "discount > 0",
}

# Intents differ by small angles, so separating them takes more dimensions than the stored embeddings have.
INTENT_EMBEDDER = Embedder(width=256)


def build_order_texts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Concatenate the sorted product names of each order that has a known product."""
    # `collect_set` deduplicates before the shuffle, so the aggregation buffer is bounded by the output text.
    product_names = sort_array(collect_set(struct("product_name", "product_id")))[
        "product_name"
    ]
    return (
        order_lines.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("order_id", "user_id", "order_date")
        .agg(array_join(product_names, " ").alias("order_text"))
    )


def label_order_intents(
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    embedder: Embedder = INTENT_EMBEDDER,
    rules: IntentRules = DEFAULT_RULES,
) -> DataFrame:
    """Label every source order 'daily', 'gift' or 'promotion', recording the method in `label_basis`.

    No labelled data is needed: unambiguous orders serve as seed examples ('rule'). These have mostly gift
    products, a clear discount on list prices, or neither signal. An order with only weak signals gets the
    eligible intent whose seed centroid is nearest to its own vector ('vector'). An order without a valid
    line for a known product falls back to 'daily' ('default').

    An order's vector is the sum of its product embeddings. Its similarity to a centroid is then a sum over
    its lines, so the model runs once per product rather than once per order.
    """
    basket_features, embeddings = materialize_all(
        mixes=compute_basket_features(order_lines, products, rules),
        vectors=products.select(
            "product_id", embedder.embed(product_text()).alias("vector")
        ),
    )
    lines = order_lines.select("order_id", "product_id").join(
        basket_features, "order_id"
    )
    similarities = _compute_intent_similarities(
        lines.filter("plain_label IS NOT NULL"), embeddings, embedder.width
    )

    intent_scores = [
        when(
            expr(condition),
            struct(F.sum(intent).alias("leaning"), lit(intent).alias("label")),
        )
        for intent, condition in INTENT_CONDITIONS.items()
    ]
    nearest_intents = (
        lines.filter("plain_label IS NULL")
        .join(similarities, "product_id")
        .groupBy("order_id", "gift_share", "discount")
        .agg(array_max(array(*intent_scores))["label"].alias("closest_label"))
        .select("order_id", "closest_label")
    )
    label_basis = (
        when(isnotnull("plain_label"), "rule")
        .when(isnotnull("closest_label"), "vector")
        .otherwise("default")
    )
    return (
        orders.join(basket_features, "order_id", "left")
        .join(nearest_intents, "order_id", "left")
        .select(
            "order_id",
            "user_id",
            col("order_time").cast("date").alias("order_date"),
            coalesce("plain_label", "closest_label", lit("daily")).alias(
                "intent_label"
            ),
            label_basis.alias("label_basis"),
            "gift_share",
            "discount",
        )
    )


def compute_basket_features(
    order_lines: DataFrame, products: DataFrame, rules: IntentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `gift_share`, list-price `discount` and any rule-based `plain_label` per order with a known product."""
    is_gift = (
        concat_ws(" ", "product_name", "description").rlike(rules.gift_cues).cast("int")
    )
    catalogue = products.select(
        "product_id", col("price").alias("list_price"), is_gift.alias("is_gift")
    )
    list_amount = col("quantity") * greatest("list_price", "price")
    gift_share = avg("is_gift")
    discount = safe_divide(F.sum(list_amount - col("amount")), F.sum(list_amount))
    rule_label = (
        when(gift_share >= rules.gift_share, "gift")
        .when(discount >= rules.promotion_discount, "promotion")
        .when((gift_share == 0) & (discount == 0), "daily")
    )
    return (
        order_lines.join(catalogue, "product_id")
        .groupBy("order_id")
        .agg(
            gift_share.alias("gift_share"),
            discount.alias("discount"),
            rule_label.alias("plain_label"),
        )
    )


def _compute_intent_similarities(
    seed_lines: DataFrame, embeddings: DataFrame, width: int
) -> DataFrame:
    """Compute each product's cosine similarity to each intent's seed centroid, as an integer scaled by 1e6."""
    line_counts = seed_lines.groupBy("product_id").agg(
        *(
            count_if(col("plain_label") == intent).alias(intent)
            for intent in INTENT_CONDITIONS
        )
    )
    elements = embeddings.join(line_counts, "product_id").select(
        *INTENT_CONDITIONS, posexplode("vector").alias("position", "value")
    )
    weighted_sums = elements.groupBy("position").agg(
        *(F.sum(col(intent) * col("value")) for intent in INTENT_CONDITIONS)
    )
    centroids = np.zeros((width, len(INTENT_CONDITIONS)))
    for position, *totals in weighted_sums.collect():
        centroids[position] = totals
    centroids /= np.maximum(np.linalg.norm(centroids, axis=0), np.finfo(float).tiny)

    @arrow_udf("array<bigint>")
    def compute_similarities(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(np.rint(as_matrix(batch) @ centroids * 1e6).astype(np.int64))
        )

    similarities = compute_similarities("vector")
    return embeddings.select(
        "product_id",
        *(similarities[i].alias(intent) for i, intent in enumerate(INTENT_CONDITIONS))
    )
