"""Schema, label constants and cleaning for the flat sheet of community posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, regexp_replace, when

from tallyloom.functions.names import ColumnNames
from tallyloom.functions.text import normalize_nfc, empty_to_null, strip
from tallyloom.operators.aggregates import keep_first
from tallyloom.operators.columns import floating_columns, select_by_keyword
from tallyloom.operators.edits import recode
from tallyloom.operators.missing import nan_to_null
from tallyloom.sources.tables import InputTable

# Maps each post field to the keywords that identify it in a sheet header.
HEADER_KEYWORDS = {
    "period_label": ("기간", "동향"),
    "region_label": ("지역",),
    "source_label": ("출처",),
    "type_label": ("유형", "카테고리", "분류"),
    "negative_flag": ("부정",),
    "post_title": ("제목", "title"),
    "post_url": ("링크", "url"),
}
FIELDS = tuple(HEADER_KEYWORDS)

# Sentiment IDs, their display names, and the manually entered flag values that map to them.
POSITIVE, NEGATIVE = 0, 1
SENTIMENT_NAMES = {POSITIVE: "긍정", NEGATIVE: "부정"}
SENTIMENT_CODES = {
    "0": POSITIVE,
    "false": POSITIVE,
    "긍정": POSITIVE,
    "1": NEGATIVE,
    "true": NEGATIVE,
    "부정": NEGATIVE,
}

# Label values that reports filter on: the two markets, the official forum, and the update period being analysed.
DOMESTIC, OVERSEAS = "국내", "해외"
OFFICIAL_FORUM = "공식포럼"
FOCUS_PERIOD = "9월18일~10월2일"

POSTS = InputTable(
    "feedback_posts",
    "row_no bigint, " + ", ".join(f"{field} string" for field in FIELDS),
)
UPLOADED_WORKBOOKS = InputTable(
    "feedback_workbooks", "file_id bigint, file_name string, file_bytes binary"
)


def sentiment_id() -> Column:
    """Map `negative_flag` to POSITIVE or NEGATIVE by exact match; null for an unlabelled post."""
    return recode("negative_flag", SENTIMENT_CODES).cast("bigint")


def map_headers_to_fields(sheet_df: DataFrame, order_cols: ColumnNames) -> DataFrame:
    """Select `order_cols` plus the seven post fields as strings, matching headers by keyword or field name."""
    keywords = {field: (field, *aliases) for field, aliases in HEADER_KEYWORDS.items()}
    posts_df = nan_to_null(select_by_keyword(sheet_df, keywords, key=order_cols))
    string_exprs = {field: col(field).cast("string") for field in FIELDS}
    # Integer columns with missing values are often read as doubles, so strip the trailing ".0".
    integer_exprs = {
        field: regexp_replace(string_exprs[field], r"\.0$", "")
        for field in FIELDS
        if field in floating_columns(posts_df)
    }
    return posts_df.withColumns(string_exprs | integer_exprs)


def clean_posts(posts_df: DataFrame) -> DataFrame:
    """Normalize every field and deduplicate by URL, keeping the first post and counting occurrences in `copies`.

    Text is NFC-normalized and trimmed, and empty strings become null. Each post without a URL gets its own
    grouping key, so the many null URLs don't cause skew by landing in one task.
    """
    normalized_df = (
        posts_df.withColumns({field: strip(normalize_nfc(field)) for field in FIELDS})
        .withColumns({field: empty_to_null(field) for field in FIELDS})
        .withColumn("unlinked_row", when(col("post_url").isNull(), col("row_no")))
    )
    copy_count = count("*").alias("copies")
    return keep_first(
        normalized_df,
        ["post_url", "unlinked_row"],
        "row_no",
        copy_count,
        prunable=False,
    ).drop("unlinked_row")
