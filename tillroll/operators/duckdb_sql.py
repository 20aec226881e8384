"""DuckDB SQL equivalents of the cleaning steps."""

from tillroll.functions.duckdb_sql import (
    CLEAN,
    PARSED_DATE,
    DAY_FIRST_DATE,
    FIELDS,
    ISO_DATE,
    sum_amounts,
)

FIRST_ROW_PER_ID = f"""
SELECT seq, {FIELDS}, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM bronze_transactions QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)"""

CLEAN_ROWS = f"SELECT seq, {FIELDS} FROM {CLEAN}"

ROWS_WITH_POSITIVE_AMOUNT = f"""
SELECT seq, {FIELDS} FROM bronze_transactions WHERE isfinite(amount) AND amount > 0"""

ROWS_WITH_CUSTOMER = (
    f"SELECT seq, {FIELDS} FROM bronze_transactions WHERE customer_id IS NOT NULL"
)

ISO_DAYS = (
    f"SELECT seq, transaction_date, {ISO_DATE} AS iso_day FROM bronze_transactions"
)

DAY_FIRST_DAYS = f"""
SELECT seq, transaction_date, {DAY_FIRST_DATE} AS day_first_day FROM bronze_transactions"""

PARSED_DAYS = f"SELECT seq, transaction_date, {PARSED_DATE} AS parsed_day FROM bronze_transactions"

DAYS_IN_BOTH_FORMATS = f"""
SELECT seq, transaction_date, {ISO_DATE} AS iso_day, {DAY_FIRST_DATE} AS day_first_day,
    {PARSED_DATE} AS parsed_day
FROM bronze_transactions"""

ROWS_WITH_PARSED_DAY = (
    f"SELECT seq, {FIELDS}, {PARSED_DATE} AS parsed_day FROM bronze_transactions"
)

ROWS_WITH_RENAMED_DAY = f"""
SELECT seq, transaction_id, customer_id, amount, transaction_date AS timestamp, merchant,
    {PARSED_DATE} AS transaction_date
FROM bronze_transactions"""

BATCH_CONTROL_TOTALS = f"""
SELECT batch_id, {sum_amounts("amount")} AS control_total
FROM bronze_transactions WHERE isfinite(amount) GROUP BY batch_id"""

UNCLEANED_DAILY_TOTALS = f"""
SELECT customer_id, {PARSED_DATE} AS transaction_date, {sum_amounts("amount")} AS daily_total
FROM bronze_transactions WHERE isfinite(amount) GROUP BY 1, 2"""
