"""DuckDB SQL that applies the fixed-position defects to the bronze table."""

from tillroll.functions.duckdb_sql import FIELDS


def _inject_defect_sql(every: int, column: str, value: str) -> str:
    return f"""
    SELECT * EXCLUDE (previous_id)
        REPLACE (CASE WHEN row_index % {every} = 0 THEN {value} ELSE {column} END AS {column})
    FROM (
        SELECT seq, batch_id, row_number() OVER batch - 1 AS row_index, {FIELDS},
            lag(transaction_id) OVER batch AS previous_id
        FROM bronze_transactions WINDOW batch AS (PARTITION BY batch_id ORDER BY seq))"""


ROWS_WITH_DUPLICATE_IDS = _inject_defect_sql(
    50, "transaction_id", "coalesce(previous_id, transaction_id)"
)
ROWS_WITH_NEGATIVE_AMOUNTS = _inject_defect_sql(75, "amount", "-amount")
ROWS_WITH_NULL_CUSTOMERS = _inject_defect_sql(30, "customer_id", "NULL")
ROWS_WITH_OUTLIERS = _inject_defect_sql(90, "amount", "amount * 1000")
ROWS_WITH_DAY_FIRST_DATES = _inject_defect_sql(
    60,
    "transaction_date",
    r"""CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN concat(transaction_date[9:10], '/', transaction_date[6:7], '/', transaction_date[1:4],
            ' ', transaction_date[12:16])
        ELSE transaction_date END""",
)
