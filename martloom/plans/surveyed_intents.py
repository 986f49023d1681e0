"""Order intent classification, trained and evaluated on buyer survey responses."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    log2,
    lower,
)

from martloom.functions.measures import safe_divide
from martloom.operators.ranking import latest_by_key
from martloom.plans.order_semantics import DEFAULT_RULES, INTENT_CONDITIONS
from martloom.storage.scratch import materialize

INTENTS = list(INTENT_CONDITIONS)

# Responses for 20% of orders are held out from training to evaluate the predicted labels.
IS_HELD_OUT = "crc32(string(order_id)) % 5 = 0"

NUM_FEATURES = 1 << 13
REG_PARAM = 0.001
MAX_ITERATIONS = 30


def get_latest_responses(survey: DataFrame) -> DataFrame:
    """Return each order's latest survey response with a valid intent, matched case-insensitively."""
    valid_responses = survey.withColumn("intent", lower("intent")).filter(
        col("intent").isin(INTENTS)
    )
    return latest_by_key(
        valid_responses, ["order_id"], ["answered_at", "answer_id"]
    ).select("order_id", "intent")


def _with_feature_tokens(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order's `traits`: feature tokens for its basket contents, cost and order time."""
    is_gift = (
        concat_ws(" ", "product_name", "description")
        .rlike(DEFAULT_RULES.gift_cues)
        .alias("is_gift")
    )
    catalogue = products.select(
        "product_id", "category_1", col("price").alias("list_price"), is_gift
    )
    list_amount = F.sum(col("quantity") * greatest("list_price", "price"))
    enriched_lines = order_lines.join(catalogue, "product_id")
    baskets = enriched_lines.groupBy("order_id").agg(
        collect_set("category_1").alias("categories"),
        ceil(avg(col("is_gift").cast("int")) * 3).alias("gift_thirds"),
        ceil(safe_divide(list_amount - F.sum("amount"), list_amount) * 20).alias(
            "discount_twentieths"
        ),
        floor(log2(F.sum("amount") + 1)).alias("amount_magnitude"),
        floor(log2(F.sum("quantity") + 1)).alias("pieces_magnitude"),
    )
    feature_exprs = [
        *baskets.columns[2:],
        "date_format(order_time, 'MM-dd')",
        "weekofyear(order_time)",
        "weekday(order_time)",
    ]
    key_value_tokens = array(
        *(concat_ws("=", lit(expr), F.expr(expr)) for expr in feature_exprs)
    )
    tokens = concat(key_value_tokens, coalesce("categories", array()))
    return orders.join(baskets, "order_id", "left").select(
        "order_id", tokens.alias("traits")
    )


def predict_intents(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, survey: DataFrame
) -> DataFrame:
    """Predict each order's `intent_label` and `probability` with logistic regression trained on survey responses.

    If there are no training examples, all orders default to 'daily' with a null probability.
    """
    order_features = materialize(
        _with_feature_tokens(orders, order_lines, products), "order-traits"
    )
    order_features = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(order_features)
    label = array_position(lit(INTENTS), col("intent")) - 1
    training_data = order_features.join(
        get_latest_responses(survey).filter(f"NOT {IS_HELD_OUT}"), "order_id"
    )
    training_data = materialize(
        training_data.select("features", label.alias("label")), "intent-examples"
    )
    if training_data.isEmpty():
        return orders.selectExpr(
            "order_id", f"'{INTENTS[0]}' AS intent_label", "double(NULL) AS probability"
        )

    model_params = {
        "regParam": REG_PARAM,
        "maxIter": MAX_ITERATIONS,
        "standardization": False,
    }
    predictions = (
        LogisticRegression(family="multinomial", **model_params)
        .fit(training_data)
        .transform(order_features)
    )
    return predictions.select(
        "order_id",
        lit(INTENTS)[col("prediction").cast("int")].alias("intent_label"),
        array_max(vector_to_array("probability")).alias("probability"),
    )


def evaluate_holdout_accuracy(labels: DataFrame, survey: DataFrame) -> DataFrame:
    """Return the holdout size (`orders`) and accuracy (`agree`) for each `method` in `labels`."""
    holdout_by_method = labels.join(
        get_latest_responses(survey).filter(IS_HELD_OUT), "order_id"
    ).groupBy("method")
    return holdout_by_method.agg(
        count("*").alias("orders"), F.expr("avg(int(intent_label = intent)) AS agree")
    )
