"""DuckDB SQL reference implementation of CSV line parsing, used for comparison in tests."""

from tallyhouse.plans.sql import IS_VALID

_FIELD = '("([^"]|"")*"|[^",]*)'

# Each line with its unquoted `fields` (null if the quoting is malformed) and its file's `header`.
SPLIT_LINES = f"""(
    SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_first
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
        ] END AS fields
        FROM csv_lines
    )
    WINDOW in_file AS (PARTITION BY run_id, file_name ORDER BY line_id)
)"""

_TYPE_PATTERNS = {
    "VARCHAR": "(?s).*",
    "BIGINT": r"[+-]?\d+(\.0)?",
    "INT": r"[+-]?\d+(\.0)?",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?",
    "DECIMAL": r"[+-]?(\d+\.?\d*|\.\d+)",
}


def parsed_lines(
    feed: str, columns: dict[str, str], index_fields: int = 0, has_header: bool = True
) -> str:
    """Build SQL that parses a feed's data lines into typed `columns`, dropping lines with any unparseable value."""
    raw_exprs = {
        name: f"nullif(fields[list_position(header[{index_fields + 1}:], '{name}') + {index_fields}], '')"
        for name in columns
    }
    if "status" in columns:
        raw_exprs["status"] = (
            f"CASE WHEN 'status' IN header[2:] THEN {raw_exprs['status']} ELSE 'shipped' END"
        )
    cast_exprs = {
        name: f"CASE WHEN regexp_full_match({raw_exprs[name]}, '{_TYPE_PATTERNS[dtype.partition('(')[0]]}') "
        f"THEN TRY_CAST({raw_exprs[name]} AS {dtype}) END"
        for name, dtype in columns.items()
    }
    lines_sql = (
        f"SELECT * FROM {SPLIT_LINES} WHERE file_name IN ('{feed}.csv', '{feed}_inc.csv') AND NOT is_first"
        if has_header
        else f"SELECT * REPLACE ({list(columns)} AS header) FROM {SPLIT_LINES} WHERE file_name = '{feed}.csv'"
    )
    return f"""(
        SELECT line_id, run_id, file_name, batch_date, {", ".join(f"{cast_exprs[name]} AS {name}" for name in columns)}
        FROM ({lines_sql})
        WHERE len(fields) = len(header)
            AND {" AND ".join(f"({raw_exprs[name]} IS NULL OR {cast_exprs[name]} IS NOT NULL)" for name in columns)}
    )"""


_ORDER_TYPES = {
    "uniq_id": "VARCHAR",
    "date_time": "TIMESTAMP",
    "city_id": "BIGINT",
    "city_name": "VARCHAR",
    "customer_id": "BIGINT",
    "first_name": "VARCHAR",
    "last_name": "VARCHAR",
    "item_id": "BIGINT",
    "item_name": "VARCHAR",
    "quantity": "BIGINT",
    "payment_amount": "DECIMAL(10,2)",
    "status": "VARCHAR",
}
_ACTIVITY_TYPES = {
    "uniq_id": "VARCHAR",
    "action_id": "BIGINT",
    "customer_id": "BIGINT",
    "date_time": "TIMESTAMP",
    "quantity": "BIGINT",
}
_RESEARCH_TYPES = {
    "date_id": "TIMESTAMP",
    "category_id": "BIGINT",
    "geo_id": "BIGINT",
    "sales_qty": "INT",
    "sales_amt": "DECIMAL(14,2)",
}
_IS_FIRST_OCCURRENCE = (
    "row_number() OVER (PARTITION BY run_id, file_name, uniq_id ORDER BY line_id) = 1"
)

ORDER_LINES = f"""(
    SELECT * FROM {parsed_lines("user_order_log", _ORDER_TYPES, index_fields=1)}
    QUALIFY {_IS_FIRST_OCCURRENCE} AND {IS_VALID}
)"""

ACTIVITY_LINES = f"""(
    SELECT * FROM {parsed_lines("user_activity_log", _ACTIVITY_TYPES, index_fields=1)}
    QUALIFY {_IS_FIRST_OCCURRENCE} AND coalesce(length(uniq_id), 0) <= 100
)"""

RESEARCH_LINES = parsed_lines("customer_research", _RESEARCH_TYPES)

PRICE_LINES = f"""(
    SELECT * FROM {parsed_lines("price_log", {"name": "VARCHAR", "price": "INT"}, has_header=False)}
    WHERE coalesce(length(name), 0) <= 100
)"""
