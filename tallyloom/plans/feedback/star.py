"""Load posts into a star schema with five dimension tables, a text table and a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.functions.names import ColumnNames
from tallyloom.operators.dimensions import (
    build_dimensions,
    lookup_dimension_ids,
    split_text_table,
)
from tallyloom.operators.numbering import number_rows
from tallyloom.operators.skew import can_broadcast, lookup_join
from tallyloom.plans.feedback.posts import (
    FIELDS,
    HEADER_KEYWORDS,
    SENTIMENT_NAMES,
    map_headers_to_fields,
    sentiment_id,
)
from tallyloom.plans.feedback.schema import (
    FACT,
    DIMENSIONS,
    TABLES,
    TEXTS,
    build_view_definitions,
)
from tallyloom.runtime import checkpoint_all, map_concurrently, run_concurrently, staged
from tallyloom.sources.catalog_tables import publish
from tallyloom.sources.files import ORIGIN_COLUMNS, with_origin_columns
from tallyloom.sources.tables import table_from_values
from tallyloom.sources.warehouse import Warehouse
from tallyloom.sources.workbooks import scan_workbooks

FIRST_FEEDBACK_ID = 1
FIRST_POST_ID = 3000

LABEL_COLUMNS = {
    role: f"{role}_label" for role in ("period", "region", "source", "type")
}
STAR_TABLES = tuple(TABLES)
INGESTED = "workbook_posts"
REJECTED_FILES = "rejected_workbooks"


def build_sentiment_dimension(spark: SparkSession) -> DataFrame:
    """Build the static sentiment dimension, the only one not derived from the input data."""
    return table_from_values(
        spark,
        list(SENTIMENT_NAMES.items()),
        "sentiment_id bigint, sentiment_name string",
    )


def assign_surrogate_keys(
    raw_posts: DataFrame, order: ColumnNames = "row_no"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the posts with their surrogate keys, title and URL, along with the five dimension tables.

    Feedback and post IDs are assigned sequentially by the `order` columns.
    """
    posts = map_headers_to_fields(raw_posts, order)
    dimensions, numbered_posts = run_concurrently(
        raw_posts.sparkSession,
        lambda: checkpoint_all(build_dimensions(posts, LABEL_COLUMNS)),
        lambda: number_rows(posts, order, "feedback_id", start=FIRST_FEEDBACK_ID),
    )
    numbered_posts = numbered_posts.withColumns(
        {
            "post_id": col("feedback_id") + (FIRST_POST_ID - FIRST_FEEDBACK_ID),
            "sentiment_id": sentiment_id(),
        }
    )
    keyed_posts = lookup_dimension_ids(
        numbered_posts,
        {LABEL_COLUMNS[role]: dimension for role, dimension in dimensions.items()},
    )
    text_columns = [col("post_title").alias("title"), col("post_url").alias("url")]
    dimensions["sentiment"] = build_sentiment_dimension(raw_posts.sparkSession)
    return keyed_posts.select(*TABLES[FACT].schema.names, *text_columns), {
        f"d_{role}": dimensions[role] for role in DIMENSIONS
    }


def load_star(
    raw_posts: DataFrame, warehouse: Warehouse, order: ColumnNames = "row_no"
) -> None:
    """Rebuild the star schema from `raw_posts`, overwriting all seven tables together, and refresh its views.

    The posts are staged so that IDs are assigned only once. Facts are sorted by period within each file, so queries
    that filter on one period can skip the data pages of all other periods.
    """
    posts, dimensions = assign_surrogate_keys(raw_posts, order)
    with staged(posts) as staged_posts:
        facts, texts = split_text_table(staged_posts, "post_id", ["title", "url"])
        warehouse.replace_all(
            dimensions
            | {
                TEXTS: texts,
                FACT: facts.sortWithinPartitions("period_id", "feedback_id"),
            }
        )
    register_star(warehouse)


def register_star(warehouse: Warehouse, database: str | None = None) -> str:
    """Register the star schema's tables, keys and views in the catalog, and return the database name.

    Once specified, `database` is reused by subsequent loads.
    """
    return publish(warehouse, TABLES, build_view_definitions(), database=database)


def ingest_workbooks(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the workbooks in `input_dir` and return the stored posts, each with its source file and sheet row.

    Files that are unreadable or missing a field are recorded in `rejected_workbooks` with the rejection reason.
    Each file is parsed once, and a rerun overwrites both tables.
    """
    raw_rows = with_origin_columns(
        scan_workbooks(warehouse.spark, input_dir, HEADER_KEYWORDS), input_dir
    )
    rows = raw_rows.withColumnRenamed("problem", "reason").replace(
        "", None, list(FIELDS)
    )
    target_table = when(col("reason").isNull(), INGESTED).otherwise(REJECTED_FILES)
    columns_by_table = {
        INGESTED: [*ORIGIN_COLUMNS, "sheet_row", *FIELDS],
        REJECTED_FILES: [*ORIGIN_COLUMNS, "reason"],
    }
    return warehouse.replace_routed(rows, target_table, columns_by_table)[INGESTED]


def load_star_from_workbooks(input_dir: str, warehouse: Warehouse) -> None:
    """Ingest the workbooks in `input_dir` and load the star schema, ordering posts by file and then sheet row."""
    load_star(
        ingest_workbooks(input_dir, warehouse),
        warehouse,
        order=["file_id", "file_path", "sheet_row"],
    )


def join_dimension_names(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join the dimension tables to `facts`, placing each name column next to its ID column.

    Dimension sizes are checked concurrently, and only small dimensions are broadcast.
    """
    dimensions = {
        f"{role}_id": warehouse.read(f"d_{role}")
        for role in DIMENSIONS
        if f"{role}_id" in facts.columns
    }
    broadcastable = map_concurrently(
        warehouse.spark, lambda column: can_broadcast(dimensions[column]), dimensions
    )
    joined, output_columns = facts, []
    for column in facts.columns:
        if column in dimensions:
            joined = lookup_join(
                joined, dimensions[column], column, small=broadcastable[column]
            )
        output_columns += (
            dimensions[column].columns if column in dimensions else [column]
        )
    return joined.select(*output_columns)


def join_post_text(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each post's title and URL from the text table."""
    return facts.join(warehouse.read(TEXTS), "post_id").select(
        *facts.columns, "title", "url"
    )
