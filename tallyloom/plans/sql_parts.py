"""DuckDB SQL fragments shared by the `sql` modules."""


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def format_integer(expr: str) -> str:
    """Return SQL that formats a double as a plain integer string, rounding half to even."""
    return f"printf('%.0f', {expr})::HUGEINT::VARCHAR"


def _extract_period_number(pattern: str, group: int) -> str:
    return f"coalesce(try_cast(regexp_extract(period_label, '{pattern}', {group}) AS BIGINT), 0)"


MONTH = _extract_period_number("([0-9]+)월", 1)
START_MONTH = _extract_period_number("([0-9]+)월([0-9]+)일", 1)
START_DAY = _extract_period_number("([0-9]+)월([0-9]+)일", 2)
POSITIVE_RATE = (
    "positive / CASE WHEN positive + negative = 0 THEN 1 ELSE positive + negative END"
)


def describe_sql(table: str, columns: list[str]) -> str:
    """Return a query that computes summary statistics for each of the given columns."""
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, count(v) AS value_count, coalesce(sum(v), 0) AS total, avg(v) AS mean,
            stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
            quantile_cont(v, 0.75) AS q75, max(v) AS max_value
        FROM (SELECT {nan_to_null(f"{name}::DOUBLE")} AS v FROM {table})"""
        for name in columns
    )


def profile_sql(table: str, schema: str) -> str:
    """Return a query that profiles each column of a table with the given DDL schema."""
    columns = [column.split() for column in schema.split(",")]
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, {index} AS column_no, '{data_type}' AS data_type, count(v) AS value_count,
            count(DISTINCT v) AS distinct_count, count(*) AS table_rows, {len(columns)} AS table_columns
        FROM (SELECT {nan_to_null(name) if data_type == "double" else name} AS v FROM {table})"""
        for index, (name, data_type) in enumerate(columns)
    )
