"""DuckDB reference queries for the expected results of source and sink round trips."""

from tillroll.functions.duckdb_sql import FIELDS, RECORDS, deduplicate_by_id

LANDING_RECORDS = f"SELECT file_id, record_no, {FIELDS} FROM {RECORDS}"

EXPORTED_RECORDS = """
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS record_no,
    nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id, amount,
    nullif(transaction_date, '') AS transaction_date, nullif(merchant, '') AS merchant
FROM bronze_transactions"""

ALL_RAW_ROWS = "SELECT * FROM bronze_transactions"

FIRST_ROW_PER_ID = f"SELECT * FROM {deduplicate_by_id('bronze_transactions')}"
