"""Jobs that build the vector layer: product, order and text vectors, product neighbours and the search index."""

import json
import logging
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, size

from martloom.functions.vectors import VECTOR_WIDTH
from martloom.operators.cell_index import CellIndex, cluster_items, default_cell_count
from martloom.operators.combining import filter_by_keys
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.operators.scoring import as_matrix
from martloom.plans import (
    documents,
    order_semantics,
    product_vectors,
    surveyed_intents,
    vector_recommendations,
)
from martloom.plans.product_search import FILTER_COLUMNS
from martloom.plans.product_vectors import (
    SHORT_TEXT_COLUMNS,
    build_vector_rows,
    product_text,
)
from martloom.storage import catalog
from martloom.storage.scratch import materialize
from martloom.storage.table import Table
from martloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def vectorize_all(
    products: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> None:
    """Embed all products and overwrite the vector table. An existing table is kept on empty input or model failure."""
    table = warehouse[catalog.PRODUCT_VECTORS]
    embedder.check(warehouse.spark)
    product_count = products.count()
    if table.exists() and not product_count:
        log.warning("There are no products; the vector table is kept.")
        return
    table.overwrite(build_vector_rows(products, product_text(), embedder, now))

    row_count, valid_count = (
        table.read()
        .agg(count("*"), count_if(size("embedding") == embedder.width))
        .first()
    )
    if not row_count == valid_count == product_count:
        raise RuntimeError(
            f"{product_count} products gave {row_count} vectors, {valid_count} of width {embedder.width}."
        )


def _warn_of_mixed_models(table: Table, embedder: Embedder) -> None:
    models = [model for (model,) in table.read().select("model").distinct().collect()]
    if len(models) > 1:
        embedder.warn_of_others(table.spec.name, models)


def vectorize_requested(
    requests: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Embed the name and description of the requested products and upsert them into the vector table.

    Reports total, successful and failed request counts. A request fails if its product id is null or unknown.
    """
    table = warehouse[catalog.PRODUCT_VECTORS]
    requested = materialize(
        filter_by_keys(products, requests, "product_id"), "requested-products"
    )
    rows = build_vector_rows(
        requested,
        product_text(SHORT_TEXT_COLUMNS),
        embedder,
        now,
        table.greatest("insert_seq"),
    )
    table.merge(rows, replacing=requested.select("product_id"))
    _warn_of_mixed_models(table, embedder)
    counts = requests.join(
        requested.select("product_id", lit(1).alias("found")), "product_id", "left"
    ).selectExpr(
        "count(*) AS total",
        "count(found) AS success",
        "count(*) - count(found) AS failed",
    )
    return warehouse.report("vectorize_requests", counts)


def vectorize_changed(
    products: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Incrementally refresh the vector table to one up-to-date row per product, and return the actions taken."""
    table = warehouse[catalog.PRODUCT_VECTORS]
    existing = table.current()
    plan = materialize(
        product_vectors.plan_vector_refresh(products, existing, embedder.width),
        "vector-actions",
    )

    unchanged = existing.select(
        "insert_seq",
        "product_id",
        "embedding",
        "created_at",
        *catalog.EMBEDDING_LINEAGE_COLUMNS,
    ).join(plan.filter("action = 'keep'"), ["product_id", "insert_seq"], "left_semi")
    products_to_embed = filter_by_keys(
        products, plan.filter("action <> 'keep'"), "product_id"
    )
    new_vectors = build_vector_rows(
        products_to_embed, product_text(), embedder, now, table.greatest("insert_seq")
    )
    table.rewrite(unchanged.join(products, "product_id").unionByName(new_vectors))
    _warn_of_mixed_models(table, embedder)
    return plan.drop("insert_seq")


def vectorize_orders(
    order_lines: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = DEFAULT_EMBEDDER,
    survey: DataFrame | None = None,
) -> None:
    """Overwrite the order vector table with each order's `intent_label` and an embedding of its product names.

    Intents are predicted from buyers' responses if `survey` is provided, and are rule-based otherwise.
    """
    orders = order_lines.select("order_id", "user_id", "order_time").distinct()
    if survey is None:
        labels = order_semantics.label_order_intents(orders, order_lines, products)
    else:
        labels = surveyed_intents.predict_intents(orders, order_lines, products, survey)
    order_texts = order_semantics.build_order_texts(order_lines, products)
    labelled_orders = order_texts.join(
        labels.select("order_id", "intent_label"), "order_id"
    )
    warehouse[catalog.ORDER_VECTORS].overwrite(
        labelled_orders.withColumn("embedding", embedder.embed("order_text"))
    )


def vectorize_texts(
    chunks: DataFrame,
    logs: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> None:
    """Overwrite the text vector table with embeddings of all distinct document and query texts."""
    warehouse[catalog.TEXT_VECTORS].overwrite(
        documents.embed_distinct_texts(chunks, logs, embedder)
    )


def store_neighbours(
    vectors: DataFrame, warehouse: Warehouse, width: int = VECTOR_WIDTH
) -> None:
    """Overwrite the table of each product's nearest neighbours."""
    warehouse[catalog.PRODUCT_NEIGHBOURS].overwrite(
        vector_recommendations.find_similar_for_all_products(vectors, width=width)
    )


def build_index(
    vectors: DataFrame, warehouse: Warehouse, width: int = VECTOR_WIDTH
) -> CellIndex:
    """Build an IVF index: cluster the current product vectors into ceil(sqrt(n)) cells and store the items by cell."""
    cells_table = warehouse[catalog.INDEX_CELLS]
    items_table = warehouse[catalog.INDEX_ITEMS]
    items = materialize(
        product_vectors.searchable_items(vectors, *FILTER_COLUMNS, width=width),
        "index-input",
    )
    item_count = items.count()
    centroids, clustered_items = cluster_items(
        items, item_count, default_cell_count(item_count, width)
    )
    # Truncate first so that stale cells are never paired with the new items before the new cells are written.
    cells_table.truncate()
    items_table.overwrite(clustered_items)

    index = CellIndex.of(centroids, items_table.read())
    cells = {
        "cell_id": np.arange(len(centroids)),
        "centroid": pa.array(list(centroids), pa.list_(pa.float64())),
        "size": index.sizes,
        "spread": index.spreads,
    }
    index_params = json.dumps(
        {"type": "ivf", "metric": "cosine", "cells": len(centroids), "width": width}
    )
    metadata = {"index_params": lit(index_params), "item_count": lit(item_count)}
    cells_table.overwrite(
        warehouse.spark.createDataFrame(pa.table(cells)).withColumns(metadata)
    )
    return index


def load_index(warehouse: Warehouse) -> CellIndex:
    """Load the index written by `build_index`."""
    items = warehouse[catalog.INDEX_ITEMS].read()
    cells = (
        warehouse[catalog.INDEX_CELLS]
        .read()
        .drop("index_params")
        .toArrow()
        .sort_by("cell_id")
    )
    if not len(cells) and not items.isEmpty():
        raise RuntimeError(
            "The last build of the product index did not finish; build it again."
        )
    centroids = as_matrix(cells["centroid"]) if len(cells) else np.empty((0, 0))
    return CellIndex(
        items, centroids, cells["size"].to_numpy(), cells["spread"].to_numpy()
    )
