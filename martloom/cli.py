"""Command-line interface with one subcommand per job. Each handler's docstring is used as its help text."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.clock import WINDOW_DAYS
from martloom.jobs import (
    build,
    changes,
    documents,
    lookups,
    maintenance,
    monitoring,
    recommend,
    refresh,
    search,
    sync,
    vectors,
)
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.plans.preference_recommendations import RECOMMENDATION_TTL
from martloom.plans.requests import DELETE_DOCUMENT, VECTORIZE_PRODUCT
from martloom.session import start_session
from martloom.sources.database import extract_database
from martloom.sources.document_files import read_files, stream_files
from martloom.sources.extract import Extract, read_source
from martloom.sources.schemas import OPERATIONAL_TABLES
from martloom.storage import catalog
from martloom.storage.scratch import save
from martloom.storage.table import TableSpec
from martloom.storage.warehouse import Warehouse
from martloom.streaming import changes as change_streams
from martloom.streaming import imports, views

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_CHARS = 100

VIEW_STREAMS = {
    "conversion": ("ods_user_behavior", views.start_conversion),
    "traffic": ("ods_user_behavior", views.start_traffic),
    "sessions": ("ods_user_behavior", views.start_sessions),
    "query-stats": ("query_logs", views.start_query_stats),
    "document-growth": ("doc_chunks", views.start_document_growth),
}
DIMENSIONS = {"users": changes.USER_DIMENSION, "products": changes.PRODUCT_DIMENSION}

Option = Callable[[argparse.ArgumentParser], object]


def option(*flags: str, **kwargs: object) -> Option:
    """Define an argument that can be reused across commands."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


SOURCE = option(
    "--source",
    dest="source_dir",
    required=True,
    help="extract folder with one <table>.parquet per table",
)
WAREHOUSE = option(
    "--warehouse", dest="warehouse_dir", required=True, help="warehouse folder"
)
NOW = option(
    "--now",
    "--today",
    type=datetime.fromisoformat,
    help="ISO date or time to run as (default: the clock)",
)
DAYS = option(
    "--days",
    type=int,
    default=WINDOW_DAYS,
    help="length of the window (default: %(default)s)",
)
REQUESTS = option(
    "--requests", dest="requests_path", required=True, help="Parquet table of requests"
)
OUTPUT = option("--output", required=True, help="folder for the results")
OPTIONAL_OUTPUT = option(
    "--output",
    help=f"folder to store the whole result in (default: only print {MAX_DISPLAY_ROWS} rows)",
)
WIDTH = option(
    "--width",
    type=int,
    default=DEFAULT_EMBEDDER.width,
    help="values per vector (default: %(default)s)",
)
MODEL_OPTIONS = (
    option(
        "--model",
        default=DEFAULT_EMBEDDER.model,
        help="text model loader, as package.module:function",
    ),
    option(
        "--batch-size",
        type=int,
        default=DEFAULT_EMBEDDER.batch_size,
        help="texts per call of the model",
    ),
    WIDTH,
)
EMBED = option(
    "--embed",
    action="store_true",
    help="make the query vectors from the query texts with the model",
)
SEARCH_OPTIONS = (REQUESTS, OUTPUT, WAREHOUSE, NOW, EMBED, *MODEL_OPTIONS)
TRIGGER_INTERVAL = option(
    "--every",
    help="keep running at this interval, such as '30 seconds' (default: stop once caught up)",
)
FILES_PER_BATCH = option(
    "--files-per-batch",
    type=int,
    help="source files per micro-batch (default: all new ones)",
)
STREAM_OPTIONS = (SOURCE, WAREHOUSE, TRIGGER_INTERVAL, FILES_PER_BATCH)


class CommandContext(argparse.Namespace):
    """Parsed command arguments and the resources built from them."""

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, started lazily so that arguments are validated first."""
        return start_session()

    @cached_property
    def source(self) -> Extract:
        """The extract specified by --source."""
        return Extract(self.spark, self.source_dir)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by --warehouse."""
        return Warehouse(self.spark, self.warehouse_dir)

    @property
    def requests(self) -> DataFrame:
        """The table specified by --requests."""
        return read_source(self.spark, self.requests_path, "api_requests")

    @property
    def searches(self) -> DataFrame:
        """The requests, with query embeddings generated by the model if --embed is set."""
        if self.embed:
            return search.embed_requests(
                self.requests, self.warehouse, self.now, self.embedder
            )
        return self.requests

    @property
    def embedder(self) -> Embedder:
        """The embedding model specified by --model."""
        return Embedder(self.model, self.width, self.batch_size)

    def stored(self, *specs: TableSpec) -> list[DataFrame]:
        """Read the given warehouse tables."""
        return [self.warehouse[spec].read() for spec in specs]

    def kept(self, df: DataFrame) -> DataFrame:
        """Return `df`, first saving it to <output>/result if --output is set."""
        return save(df, f"{self.output}/result") if self.output else df


Handler = Callable[[CommandContext], DataFrame | Sequence[DataFrame] | None]
COMMANDS: dict[str, tuple[Handler, tuple[Option, ...]]] = {}


def command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    """Register a subcommand. The first rows of any DataFrames it returns are printed."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


@command(
    "extract",
    SOURCE,
    option(
        "--jdbc-options",
        type=Path,
        required=True,
        help="JSON file with options for Spark's JDBC source",
    ),
    option(
        "--tables",
        nargs="+",
        default=list(OPERATIONAL_TABLES),
        choices=[*OPERATIONAL_TABLES, "wiki_documents"],
    ),
)
def _extract(run: CommandContext) -> None:
    """Copy the operational tables from a database into a new extract folder."""
    extract_database(
        run.spark, run.tables, json.loads(run.jdbc_options.read_text()), run.source_dir
    )


@command("init", SOURCE, WAREHOUSE, NOW)
def _init(run: CommandContext) -> DataFrame:
    """Build or rebuild all warehouse layers, run data quality checks and report row counts."""
    return build.build_warehouse(run.source, run.warehouse, run.now)


@command("adopt", SOURCE, WAREHOUSE)
def _import_service_tables(run: CommandContext) -> None:
    """Run a one-time import of the product vectors, document store and query log from an extract."""
    for spec in maintenance.SERVICE_TABLES:
        run.warehouse.once(
            f"adopt_{spec.name}",
            partial(maintenance.adopt, run.source[spec.name], run.warehouse[spec]),
        )


@command("sync", SOURCE, WAREHOUSE, NOW)
def _sync(run: CommandContext) -> DataFrame:
    """Load the dimension and fact tables, and reconcile row counts against the source."""
    sync.load_all(run.source, run.warehouse, run.now)
    sync.load_calendar(run.source, run.warehouse)
    return sync.reconcile_row_counts(run.source, run.warehouse, run.now)


@command("sync-behavior", SOURCE, WAREHOUSE, NOW)
def _sync_behavior(run: CommandContext) -> None:
    """Incrementally append new user events to the behaviour fact table; meant to run every few minutes."""
    sync.sync_new_events(run.source["ods_user_behavior"], run.warehouse, run.now)


@command(
    "refresh",
    option("mode", nargs="?", default="full", choices=refresh.REFRESH_MODES),
    WAREHOUSE,
    NOW,
)
def _refresh(run: CommandContext) -> DataFrame | None:
    """Run the nightly refresh of the rollups (dws), the dashboard and user portraits (ads), or both (full)."""
    return refresh.nightly_refresh(run.warehouse, run.now, run.mode)


@command("refresh-rollups", WAREHOUSE, NOW, DAYS)
def _refresh_rollups(run: CommandContext) -> DataFrame:
    """Recompute both sales rollups over the lookback window, leaving earlier dates unchanged."""
    refresh.refresh_rollups(run.warehouse, run.now, run.days)
    return refresh.rollup_totals(run.warehouse).orderBy(
        "dt", "table_name", ascending=False
    )


@command("refresh-traffic", WAREHOUSE, NOW, DAYS)
def _refresh_traffic(run: CommandContext) -> None:
    """Recompute hourly traffic and the product funnel over the lookback window."""
    refresh.refresh_behavior_rollups(run.warehouse, run.now, run.days)


@command("refresh-marts", WAREHOUSE, NOW, DAYS)
def _refresh_marts(run: CommandContext) -> DataFrame:
    """Overwrite the dashboard, user portraits and recommendations, and write the best-seller report."""
    return refresh.refresh_marts(run.warehouse, run.now, run.days)


@command("publish-dashboard", WAREHOUSE, NOW, DAYS)
def _publish_dashboard(run: CommandContext) -> DataFrame:
    """Overwrite the revenue dashboard, including daily top performers, and write its JSON feed."""
    return refresh.publish_dashboard(run.warehouse, run.now, run.days).orderBy("dt")


@command("check-quality", WAREHOUSE, NOW)
def _check_quality(run: CommandContext) -> Sequence[DataFrame]:
    """Run the daily data quality checks on the warehouse tables, and list alerts from the past week."""
    return monitoring.check_warehouse(run.warehouse, run.now), monitoring.recent_alarms(
        run.warehouse, run.now.date()
    )


@command("check-sources", SOURCE, WAREHOUSE, NOW)
def _check_sources(run: CommandContext) -> Sequence[DataFrame]:
    """Validate enum values and daily null ratios in the source tables, and list alerts from the past week."""
    monitoring.backfill_null_checks(run.source, run.warehouse)
    return monitoring.validate_enums(
        run.source, run.warehouse
    ), monitoring.recent_alarms(run.warehouse, run.now.date())


@command("diagnose", WAREHOUSE, NOW)
def _diagnose(run: CommandContext) -> Sequence[DataFrame]:
    """Diagnose empty or sparse rollups using the dates and statuses in the order fact table."""
    (order_lines,) = run.stored(catalog.FACT_ORDER_DETAIL)
    coverage, daily_stats, status_stats = monitoring.diagnose(
        order_lines, run.warehouse, run.now.date()
    )
    return coverage, daily_stats.orderBy("dt", ascending=False), status_stats


@command("vectorize", WAREHOUSE, NOW, *MODEL_OPTIONS)
def _vectorize(run: CommandContext) -> None:
    """Embed every product and overwrite the product vector table."""
    vectors.vectorize_all(
        *run.stored(catalog.DIM_PRODUCT), run.warehouse, run.now, run.embedder
    )


@command("vectorize-changed", WAREHOUSE, NOW, *MODEL_OPTIONS)
def _vectorize_changed(run: CommandContext) -> DataFrame:
    """Embed only new products and those with changed text or an invalid stored vector."""
    actions = vectors.vectorize_changed(
        *run.stored(catalog.DIM_PRODUCT), run.warehouse, run.now, run.embedder
    )
    return actions.groupBy("action").count()


@command("vectorize-requested", REQUESTS, WAREHOUSE, NOW, *MODEL_OPTIONS)
def _vectorize_requested(run: CommandContext) -> DataFrame:
    """Embed only the requested products."""
    requests = VECTORIZE_PRODUCT.calls(run.requests)
    return vectors.vectorize_requested(
        requests, *run.stored(catalog.DIM_PRODUCT), run.warehouse, run.now, run.embedder
    )


@command(
    "vectorize-orders",
    option("--survey", help="table of replies to learn intents from"),
    WAREHOUSE,
    *MODEL_OPTIONS,
)
def _vectorize_orders(run: CommandContext) -> None:
    """Embed the product mix of every order, and label its intent."""
    survey = (
        read_source(run.spark, run.survey, "order_intent_survey")
        if run.survey
        else None
    )
    tables = run.stored(catalog.FACT_ORDER_DETAIL, catalog.DIM_PRODUCT)
    vectors.vectorize_orders(*tables, run.warehouse, run.embedder, survey)


@command("vectorize-texts", WAREHOUSE, *MODEL_OPTIONS)
def _vectorize_texts(run: CommandContext) -> None:
    """Embed every distinct document text and logged query text."""
    vectors.vectorize_texts(
        *run.stored(catalog.DOCUMENT_STORE, catalog.QUERY_LOG),
        run.warehouse,
        run.embedder,
    )


@command("build-index", WAREHOUSE, WIDTH)
def _build_index(run: CommandContext) -> None:
    """Cluster the product vectors into an index for approximate nearest neighbour search."""
    vectors.build_index(*run.stored(catalog.PRODUCT_VECTORS), run.warehouse, run.width)


@command("build-neighbours", WAREHOUSE, WIDTH)
def _build_neighbours(run: CommandContext) -> None:
    """Precompute the nearest neighbours of every product."""
    vectors.store_neighbours(
        *run.stored(catalog.PRODUCT_VECTORS), run.warehouse, run.width
    )


@command(
    "recommend-by-profile",
    option("--user-id", type=int, help="only this user"),
    WAREHOUSE,
    NOW,
    *MODEL_OPTIONS,
)
def _recommend_by_profile(run: CommandContext) -> None:
    """Recommend products from text profile embeddings, for one user or all users."""
    tables = run.stored(
        catalog.DIM_USER, catalog.FACT_ORDER_DETAIL, catalog.DIM_PRODUCT
    )
    recommend.recommend_by_profile(
        *tables, run.warehouse, run.now, run.embedder, run.user_id
    )


@command("recommend-by-purchases", WAREHOUSE, NOW, WIDTH)
def _recommend_by_purchases(run: CommandContext) -> None:
    """Recommend products close to the mean vector of each buyer's purchases."""
    tables = run.stored(catalog.FACT_ORDER_DETAIL, catalog.PRODUCT_VECTORS)
    recommend.recommend_by_purchases(*tables, run.warehouse, run.now, run.width)


@command(
    "record-feedback",
    option("--issued-at", type=datetime.fromisoformat, required=True),
    WAREHOUSE,
)
def _record_feedback(run: CommandContext) -> None:
    """Record click and purchase feedback for the recommendations issued at a given time."""
    date_range = run.issued_at.date(), (run.issued_at + RECOMMENDATION_TTL).date()
    facts = (
        run.warehouse[spec].read_days(*date_range)
        for spec in (catalog.FACT_USER_BEHAVIOR, catalog.FACT_ORDER_DETAIL)
    )
    recommend.record_feedback(*facts, run.warehouse, run.issued_at)


@command("search-products", *SEARCH_OPTIONS)
def _search_products(run: CommandContext) -> DataFrame:
    """Run a batch of vector, keyword or hybrid product searches."""
    return search.search_products(
        run.searches, *run.stored(catalog.PRODUCT_VECTORS), run.output, run.width
    )


@command("search-index", *SEARCH_OPTIONS)
def _search_index(run: CommandContext) -> DataFrame:
    """Run a batch of approximate product searches against the stored index."""
    return search.search_index(
        run.searches, vectors.load_index(run.warehouse), run.output, run.width
    )


@command("similar-products", REQUESTS, OUTPUT, WAREHOUSE, WIDTH)
def _similar_products(run: CommandContext) -> DataFrame:
    """Find similar products for each product in a batch of requests."""
    return search.find_similar_products(
        run.requests, *run.stored(catalog.PRODUCT_VECTORS), run.output, run.width
    )


@command(
    "search-documents",
    *SEARCH_OPTIONS,
    option(
        "--reranker",
        type=pkgutil.resolve_name,
        help="reranker, as package.module:function",
    ),
)
def _search_documents(run: CommandContext) -> DataFrame:
    """Run and log a batch of document searches."""
    (chunks,) = run.stored(catalog.DOCUMENT_STORE)
    return search.search_documents(
        run.searches, chunks, run.warehouse, run.output, run.reranker, run.width
    )


@command("search-document-texts", REQUESTS, OUTPUT, WAREHOUSE, *MODEL_OPTIONS)
def _search_document_texts(run: CommandContext) -> DataFrame:
    """Run and log document searches, embedding both the stored chunks and the query texts with the model."""
    (chunks,) = run.stored(catalog.DOCUMENT_STORE)
    results = search.search_documents_by_text(
        run.requests, chunks, run.warehouse, run.output, run.embedder
    )
    return results.drop("query_embedding")


@command("look-up", REQUESTS, OUTPUT, WAREHOUSE)
def _lookup(run: CommandContext) -> DataFrame:
    """Run user portrait, recommendation and document lookups against the warehouse, and write vector statistics."""
    return (
        lookups.answer_lookups(run.requests, run.warehouse, run.output)
        .groupBy("endpoint", "status")
        .count()
    )


@command(
    "import",
    option("path", help="a JSON, text or CSV file, or a folder of them"),
    WAREHOUSE,
    *MODEL_OPTIONS,
)
def _import(run: CommandContext) -> DataFrame:
    """Import document files into the document store, and write reports/document_import with a row per file."""
    return documents.import_files(
        read_files(run.spark, run.path), run.warehouse, run.embedder
    )


@command("sync-wiki", SOURCE, WAREHOUSE, NOW, *MODEL_OPTIONS)
def _sync_wiki(run: CommandContext) -> DataFrame:
    """Merge the wiki's new, edited and unpublished pages into the document store."""
    actions = documents.sync_wiki(
        run.source["wiki_documents"], run.warehouse, run.now, run.embedder
    )
    return actions.groupBy("action").count()


@command("delete-documents", REQUESTS, WAREHOUSE)
def _delete_documents(run: CommandContext) -> DataFrame:
    """Soft-delete the documents specified in delete requests."""
    return (
        documents.soft_delete(DELETE_DOCUMENT.calls(run.requests), run.warehouse)
        .groupBy("doc_id")
        .count()
    )


@command(
    "merge-changes",
    option("target", choices=[*DIMENSIONS, "orders", "revenue"]),
    SOURCE,
    WAREHOUSE,
    NOW,
)
def _merge_changes(run: CommandContext) -> DataFrame | None:
    """Apply the change log in one batch to a dimension, the order fact table or the daily revenue."""
    change_log = run.source["ods_change_log"]
    if run.target == "revenue":
        return changes.restate_revenue(
            run.source, change_log, run.warehouse, run.now
        ).filter("gmv_change <> 0")
    if run.target == "orders":
        changes.init_order_fact(run.source, run.warehouse, run.now)
        changes.apply_order_changes(change_log, run.warehouse, run.now)
    else:
        DIMENSIONS[run.target].start_from(run.source, run.warehouse, run.now)
        DIMENSIONS[run.target].apply(change_log, run.warehouse)
    return None


@command(
    "stream-changes",
    option("target", choices=[*DIMENSIONS, "orders"]),
    NOW,
    *STREAM_OPTIONS,
)
def _stream_changes(run: CommandContext) -> None:
    """Stream the change log into a dimension or the order fact table."""
    args = (
        run.source.stream("ods_change_log", run.files_per_batch),
        run.source,
        run.warehouse,
        run.now,
        run.every,
    )
    if run.target == "orders":
        change_streams.start_order_fact(*args).awaitTermination()
    else:
        change_streams.start_dimension(DIMENSIONS[run.target], *args).awaitTermination()


@command(
    "stream-view", option("view", choices=["revenue", *VIEW_STREAMS]), *STREAM_OPTIONS
)
def _stream_view(run: CommandContext) -> None:
    """Update a materialized view as files are added to its source table."""
    if run.view == "revenue":
        read_orders = partial(
            read_source,
            run.spark,
            f"{run.source.folder}/ods_order_info.parquet",
            "ods_order_info",
        )
        table = "ods_order_detail"
        start = partial(views.start_revenue, read_orders=read_orders)
    else:
        table, start = VIEW_STREAMS[run.view]
    start(
        run.source.stream(table, run.files_per_batch),
        warehouse=run.warehouse,
        every=run.every,
    ).awaitTermination()


@command(
    "stream-imports",
    option("path", help="folder that document files arrive in"),
    WAREHOUSE,
    TRIGGER_INTERVAL,
    *MODEL_OPTIONS,
)
def _stream_imports(run: CommandContext) -> None:
    """Import document files as they arrive in a folder."""
    files = stream_files(run.spark, run.path)
    imports.start_import(
        files, run.warehouse, run.embedder, run.every
    ).awaitTermination()


@command("expire", WAREHOUSE, NOW)
def _expire(run: CommandContext) -> DataFrame:
    """Delete rows older than their table's retention period."""
    recommend.expire_recommendations(run.warehouse, run.now)
    return maintenance.apply_retention(run.warehouse, run.now).filter(
        "expired_rows > 0"
    )


@command(
    "compact", option("table", choices=["product-vectors", "sale-partials"]), WAREHOUSE
)
def _compact(run: CommandContext) -> None:
    """Compact a table's appended rows to one row per key."""
    if run.table == "product-vectors":
        maintenance.compact_product_vectors(run.warehouse)
    else:
        maintenance.compact_sums(run.warehouse[catalog.PRODUCT_SALE_PARTIALS])


@command("export-portraits", OUTPUT, WAREHOUSE)
def _export_portraits(run: CommandContext) -> None:
    """Write the stored portraits as JSON lines into <output>/user_portrait."""
    maintenance.export_json(
        *run.stored(catalog.USER_PORTRAIT), f"{run.output}/{catalog.USER_PORTRAIT.name}"
    )


@command("sql", option("statement"), WAREHOUSE, OPTIONAL_OUTPUT)
def _sql(run: CommandContext) -> DataFrame:
    """Run Spark SQL over the warehouse tables, with cosine_similarity and euclidean_distance available."""
    run.warehouse.register_sql()
    return run.kept(run.spark.sql(run.statement))


@command(
    "query",
    option(
        "name", help="module and function in martloom.queries, as in sales.top_users"
    ),
    SOURCE,
    OPTIONAL_OUTPUT,
)
def _query(run: CommandContext) -> DataFrame:
    """Run a predefined query directly against an extract."""
    return run.kept(
        pkgutil.resolve_name(f"martloom.queries.{run.name}")(run.spark, run.source_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and print its results."""
    parser = argparse.ArgumentParser(
        prog="martloom", description="Jobs of the retail warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
        subparser.set_defaults(
            handler=handler, now=datetime.now().replace(microsecond=0)
        )
    run = parser.parse_args(argv, CommandContext())

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martloom").setLevel(logging.INFO)
    reports = run.handler(run)
    for report in [reports] if isinstance(reports, DataFrame) else reports or ():
        report.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)
