"""Review documents: one JSON payload per fetch, holding a page of reviews. All parsing runs in the JVM."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline_outer,
    map_contains_key,
    posexplode_outer,
    raise_error,
    size,
    when,
)

from tallyloom.functions.predicates import is_true
from tallyloom.functions.text import concat
from tallyloom.operators.aggregates import keep_last
from tallyloom.operators.skew import can_broadcast, lookup_join
from tallyloom.runtime import checkpoint
from tallyloom.sources.folders import HadoopFileSystem
from tallyloom.sources.tables import InputTable

PAYLOADS = InputTable(
    "review_payloads",
    "fetch_id bigint, appid bigint, fetched_at timestamp_ntz, payload string",
)

# Maps each output column to the schema of its source field in the review JSON. The author is
# parsed as a map because, unlike a struct, a map distinguishes a missing key from a null value.
REVIEW_JSON_FIELDS = {
    "review_id": "review_id: bigint",
    "review_text": "review: string",
    "voted_up": "voted_up: boolean",
    "playtime": "author: map<string, string>",
    "author_id": "author: map<string, string>",
    "timestamp_created": "timestamp_created: bigint",
}
REVIEW_FIELDS = ("review_text", "voted_up", "playtime", "timestamp_created")
REVIEW_KEY = ("appid", "review_id")
VERSION_ORDER_COLUMNS = ("fetched_at", "fetch_id", "review_no")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_LANDING_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_landing_payloads(payloads: DataFrame, folder: str) -> None:
    """Overwrite a landing folder with one JSON line per fetch. Payloads stay strings because they may be malformed."""
    with HadoopFileSystem(payloads.sparkSession, folder).publishing(
        folder
    ) as staging_path:
        payloads.write.options(**_LANDING_JSON_OPTIONS).json(staging_path)


def read_landing_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fetches from a landing folder."""
    return (
        spark.read.schema(PAYLOADS.schema)
        .options(mode="FAILFAST", **_LANDING_JSON_OPTIONS)
        .json(folder)
    )


def deduplicate_fetches(
    payloads: DataFrame, position: Column | None = None
) -> DataFrame:
    """Deduplicate payloads by `fetch_id`. Ids are counted first, so only duplicated payloads need a shuffle.

    If `position` gives the rows' `scan_position`, duplicates are filtered in place, avoiding that shuffle and a scan.
    """
    if position is not None:
        return _deduplicate_by_position(payloads, position)
    duplicate_ids = checkpoint(
        payloads.groupBy("fetch_id").count().filter("count > 1").select("fetch_id")
    )
    use_broadcast = can_broadcast(duplicate_ids)
    deduplicated = lookup_join(
        payloads, duplicate_ids, "fetch_id", "left_semi", small=use_broadcast
    ).dropDuplicates(["fetch_id"])
    return lookup_join(
        payloads, duplicate_ids, "fetch_id", "left_anti", small=use_broadcast
    ).union(deduplicated)


def _deduplicate_by_position(payloads: DataFrame, position: Column) -> DataFrame:
    with_position = payloads.withColumn("__at", position)
    row_pos = col("__at")
    first_pos = col("__first")
    last_pos = col("__last")
    position_ranges = with_position.groupBy("fetch_id").agg(
        F.min(row_pos).alias("__first"), F.max(row_pos).alias("__last")
    )
    duplicate_ranges = checkpoint(position_ranges.filter(first_pos < last_pos))
    position_error = raise_error(
        "the fetches changed their positions between two reads"
    )
    is_first = (
        when(first_pos.isNull(), True)
        .when(row_pos.between(first_pos, last_pos), row_pos == first_pos)
        .otherwise(position_error)
    )
    return (
        lookup_join(with_position, duplicate_ranges, "fetch_id")
        .filter(is_first)
        .drop("__at", "__first", "__last")
    )


def parse_documents(
    payloads: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Parse payloads, adding `valid` (true for exactly one complete JSON object) and `reviews`, pruned to `fields`.

    `from_json` stops after the first value and ignores trailing content. To detect that, the payload is wrapped
    in an array, followed by a sentinel element, and is valid only if the sentinel is parsed. The array and sentinel
    use a random key so that no payload can spoof them. Parsing runs inside a generator, which stops Spark from
    re-evaluating it in every downstream filter.
    """
    review_schema = ", ".join(
        dict.fromkeys(REVIEW_JSON_FIELDS[field] for field in fields)
    )
    wrapper_key = f"frame_{secrets.token_hex(16)}"
    schema = f"{wrapper_key} array<struct<reviews: array<struct<{review_schema}>>, {wrapper_key}: boolean>>, broken string"
    wrapped_json = concat(
        f'{{"{wrapper_key}":[', col("payload"), f',{{"{wrapper_key}":true}}]}}'
    )
    document = get(wrapper_key, 0)
    sentinel = get(wrapper_key, 1)
    is_valid = is_true(
        col("broken").isNull()
        & document.isNotNull()
        & sentinel[wrapper_key]
        & (size(wrapper_key) == 2)
    )
    return (
        payloads.select(
            "*",
            inline_outer(array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))),
        )
        .withColumns(
            {"valid": is_valid, "reviews": when(is_valid, document["reviews"])}
        )
        .drop(wrapper_key, "broken")
    )


def explode_reviews(
    documents: DataFrame,
    fields: Sequence[str] = REVIEW_FIELDS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode documents to one row per review, with the fetch columns, a zero-based `review_no` and `fields`.

    With `keep_empty`, a document without reviews produces one row with a null `review_no`.
    """
    fetch_columns = [
        name for name in documents.columns if name not in ("payload", "reviews")
    ]
    rows = documents.select(
        *fetch_columns, posexplode_outer("reviews").alias("review_no", "review")
    )
    rows = (
        rows if keep_empty else rows.filter(col("review_no").isNotNull()).drop("valid")
    )
    return rows.select(
        "*",
        *[_extract_review_field(col("review"), name).alias(name) for name in fields],
    ).drop("review")


def _extract_review_field(review: Column, name: str) -> Column:
    if name == "review_text":
        return review["review"]
    if name == "author_id":
        return review["author"]["author_id"].try_cast("bigint")
    if name == "playtime":
        # A missing key means zero playtime, whereas an explicit null means unknown.
        has_playtime = map_contains_key(review["author"], "playtime_forever")
        return when(
            has_playtime, review["author"]["playtime_forever"].try_cast("bigint")
        ).otherwise(0)
    return review[name]


def flatten_reviews(
    payloads: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Flatten valid payloads to one row per review, without a shuffle."""
    return explode_reviews(parse_documents(payloads, fields), fields)


def parse_for_storage(payloads: DataFrame) -> DataFrame:
    """Apply `parse_documents`, keeping the raw text only for invalid payloads."""
    return parse_documents(payloads).withColumn(
        "payload", when(~col("valid"), col("payload"))
    )


def last_copies(reviews: DataFrame) -> DataFrame:
    """Return the full latest row for each review with a non-null id. Duplicate fetches do not affect the result."""
    # Spark sorts fastest on a high-cardinality leading column, so lead with review_id rather than the skewed appid.
    return keep_last(
        reviews.filter(col("review_id").isNotNull()),
        ["review_id", "appid"],
        VERSION_ORDER_COLUMNS,
    )


def get_latest_reviews(
    payloads: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return the requested fields from the latest version of each review."""
    return last_copies(flatten_reviews(payloads, ["review_id", *fields]))
