"""Definitions of the seven tables and six stored views in the feedback star schema."""

from __future__ import annotations

from tallyloom.operators.constraints import TableConstraints
from tallyloom.plans.feedback.posts import FOCUS_PERIOD, NEGATIVE, OFFICIAL_FORUM
from tallyloom.sources.catalog_tables import TableDefinition, quote_literal

DIMENSIONS = ("period", "region", "source", "sentiment", "type")
FACT, TEXTS = "fact_user_feedback", "raw_post"

_DIMENSION_TABLES = {
    f"d_{role}": TableDefinition(
        f"{role}_id bigint, {role}_name string",
        TableConstraints(f"{role}_id", unique=(f"{role}_name",)),
    )
    for role in DIMENSIONS
} | {
    TEXTS: TableDefinition(
        "post_id bigint, title string, url string", TableConstraints("post_id")
    )
}
TABLES = _DIMENSION_TABLES | {
    FACT: TableDefinition(
        ", ".join(f"{role}_id bigint" for role in ("feedback", "post", *DIMENSIONS)),
        TableConstraints(
            "feedback_id",
            foreign={
                parent.keys.primary: name for name, parent in _DIMENSION_TABLES.items()
            },
        ),
    )
}


def build_view_definitions(
    source: str = OFFICIAL_FORUM, period: str = FOCUS_PERIOD
) -> dict[str, str]:
    """Return SQL for the summaries in `views`. Each counts fact rows by surrogate key, then joins the dimensions."""
    return {
        "vw_period_summary": f"SELECT period_label, posts FROM ({_build_counts_sql(['period'])})",
        "vw_region_summary": _build_shares_sql(["period", "region"]),
        "vw_sentiment_summary": _build_shares_sql(["period", "sentiment"]),
        "vw_source_summary": _build_shares_sql(["period", "source"]),
        "vw_market_sentiment": _build_shares_sql(
            ["period", "region", "sentiment"], _build_name_filter("source", source)
        ),
        "vw_negative_type": _build_shares_sql(
            ["period", "type"],
            f"sentiment_id = {NEGATIVE} AND {_build_name_filter('period', period)}",
        ),
    }


def _get_label_column(role: str) -> str:
    return "sentiment_name" if role == "sentiment" else f"{role}_label"


def _build_name_filter(role: str, name: str) -> str:
    return f"{role}_id = (SELECT {role}_id FROM d_{role} WHERE {role}_name = {quote_literal(name)})"


def _build_counts_sql(roles: list[str], condition: str = "true") -> str:
    id_cols = ", ".join(f"{role}_id" for role in roles)
    return (
        f"SELECT {', '.join(f'{role}_name AS {_get_label_column(role)}' for role in roles)}, posts "
        f"FROM (SELECT {id_cols}, count(*) AS posts FROM {FACT} WHERE {condition} GROUP BY {id_cols}) "
        + " ".join(f"JOIN d_{role} USING ({role}_id)" for role in roles)
    )


def _build_shares_sql(roles: list[str], condition: str = "true") -> str:
    share_expr = f"100D * posts / sum(posts) OVER (PARTITION BY {', '.join(map(_get_label_column, roles[:-1]))})"
    return f"SELECT *, {share_expr} AS share_pct FROM ({_build_counts_sql(roles, condition)})"
