"""DuckDB SQL reference queries for the expected output of the batch jobs."""

from tillroll.functions.duckdb_sql import (
    PARSED_DATE,
    FIELDS,
    LATEST_FIRST,
    LATEST_SILVER,
    RECORDS,
    clean,
    daily_totals,
    deduplicate_by_id,
    sum_amounts,
)


def _upserted_totals_sql(changes_sql: str) -> str:
    return f"""
    WITH changes AS (
        SELECT customer_id, transaction_date, daily_total FROM {changes_sql}
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
    SELECT * FROM changes
    UNION ALL
    SELECT * FROM served_totals ANTI JOIN changes USING (customer_id, transaction_date)"""


SERVING_TABLE_COLUMNS = """
SELECT *, CASE table_name
    WHEN 'customer_transactions' THEN (SELECT count(*) FROM served_transactions)
    ELSE (SELECT count(*) FROM served_totals) END AS row_count
FROM (VALUES
    ('customer_transactions', 'transaction_id', 1, 'string', 'partition'),
    ('customer_transactions', 'customer_id', 2, 'string', 'none'),
    ('customer_transactions', 'amount', 3, 'double', 'none'),
    ('customer_transactions', 'transaction_date', 4, 'string', 'none'),
    ('customer_transactions', 'merchant', 5, 'string', 'none'),
    ('daily_customer_totals', 'customer_id', 1, 'string', 'partition'),
    ('daily_customer_totals', 'transaction_date', 2, 'date', 'clustering_desc'),
    ('daily_customer_totals', 'daily_total', 3, 'double', 'none')
) AS described(table_name, column_name, column_position, data_type, key_role)"""

DAILY_TOTALS = f"SELECT * FROM {daily_totals('bronze_transactions')}"

SILVER_WITH_NEXT_RUN = f"""
SELECT customer_id, transaction_date, daily_total, run_id FROM silver_totals
UNION ALL
SELECT *, (SELECT coalesce(max(run_id), 0) + 1 FROM silver_totals) FROM ({DAILY_TOTALS})"""

UPSERTED_TRANSACTIONS = f"""
SELECT {FIELDS} FROM {deduplicate_by_id("bronze_transactions", "seq DESC")}
WHERE transaction_id IS NOT NULL
UNION ALL
SELECT {FIELDS} FROM served_transactions ANTI JOIN bronze_transactions USING (transaction_id)"""

TRANSACTIONS_WITH_KNOWN_FIELDS = """
SELECT transaction_id, coalesce(new.customer_id, old.customer_id) AS customer_id,
    coalesce(new.amount, old.amount) AS amount,
    coalesce(new.transaction_date, old.transaction_date) AS transaction_date,
    coalesce(new.merchant, old.merchant) AS merchant
FROM served_transactions AS old FULL JOIN (
    SELECT transaction_id, arg_max(customer_id, seq) AS customer_id, arg_max(amount, seq) AS amount,
        arg_max(transaction_date, seq) AS transaction_date, arg_max(merchant, seq) AS merchant
    FROM bronze_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id
) AS new USING (transaction_id)"""

UPSERTED_TOTALS = _upserted_totals_sql(LATEST_SILVER)

TOTALS_SERVED_AFTER_RUN = _upserted_totals_sql(daily_totals(RECORDS))

STAGE_ROW_COUNTS = f"""
WITH records AS {RECORDS}, totals AS {daily_totals("records")}
SELECT 'bronze' AS stage, count(*) AS rows_read, count(*) AS rows_sent,
    0::BIGINT AS rows_set_aside, count(*) AS rows_stored
FROM records
UNION ALL
SELECT 'serve_transactions', count(*), count(transaction_id), count(*) - count(transaction_id),
    (SELECT count(transaction_id) FROM (
        SELECT transaction_id FROM records UNION SELECT transaction_id FROM served_transactions))
FROM records
UNION ALL
SELECT 'silver', (SELECT count(*) FROM records), count(*), 0, count(*) FROM totals
UNION ALL
SELECT 'serve_totals', count(*), count(transaction_date), count(*) - count(transaction_date),
    (SELECT count(transaction_date) FROM (
        SELECT customer_id, transaction_date FROM totals
        UNION SELECT customer_id, transaction_date FROM served_totals))
FROM totals"""

SILVER_AFTER_TWO_RUNS = f"""
WITH records AS {RECORDS},
early AS (SELECT * FROM records WHERE run_id < (SELECT max(run_id) FROM landing_lines))
SELECT *, CASE WHEN transaction_date IS NOT NULL THEN first(daily_total)
    OVER (PARTITION BY customer_id, transaction_date ORDER BY run_no DESC) END AS served_total
FROM (
    SELECT 1 AS run_no, * FROM {daily_totals("early")}
    UNION ALL SELECT 2, * FROM {daily_totals("records")})"""

SILVER_AFTER_RESTART = f"""
SELECT customer_id, transaction_date, 1::BIGINT AS silver_rows, daily_total,
    CASE WHEN transaction_date IS NOT NULL THEN daily_total END AS served_total
FROM {daily_totals(RECORDS)}"""

NEW_TRANSACTIONS = f"""
SELECT {FIELDS}, file_id
FROM {deduplicate_by_id(RECORDS)} ANTI JOIN bronze_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL"""

REFRESHED_TOTALS = f"""
WITH everything AS (
    SELECT false AS is_new, seq, {FIELDS} FROM bronze_transactions
    UNION ALL SELECT true, seq, {FIELDS} FROM {RECORDS})
SELECT customer_id, day AS transaction_date, count(*) FILTER (is_new) AS added_rows,
    {sum_amounts("amount", "FILTER (NOT is_new)")} AS old_total, {sum_amounts("amount")} AS new_total
FROM {clean("everything", "is_new, seq")} GROUP BY customer_id, day HAVING bool_or(is_new)"""

LOOKED_UP_TRANSACTIONS = """
SELECT request_id, asked.transaction_id, served.transaction_id IS NOT NULL AS found,
    customer_id, amount, transaction_date, merchant
FROM (SELECT DISTINCT * FROM lookup_requests) AS asked
LEFT JOIN served_transactions AS served ON asked.transaction_id = served.transaction_id"""

_IN_REQUESTED_RANGE = """transaction_date IS NOT NULL
    AND (from_date IS NULL OR transaction_date >= from_date)
    AND (until_date IS NULL OR transaction_date <= until_date)"""

REQUESTED_HISTORY = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY transaction_date DESC)::INT AS row_no,
    customer_id, transaction_date, daily_total
FROM (SELECT DISTINCT * FROM history_requests) JOIN served_totals USING (customer_id)
WHERE {_IN_REQUESTED_RANGE} QUALIFY max_rows IS NULL OR row_no <= max_rows"""

AS_OF_AND_CURRENT_SPEND = f"""
WITH requests AS (SELECT DISTINCT * FROM history_requests),
winners AS (
    SELECT request_id, is_now, daily_total
    FROM (SELECT *, unnest([false, true]) AS is_now FROM requests)
    JOIN silver_totals USING (customer_id)
    WHERE {_IN_REQUESTED_RANGE} AND (is_now OR run_at <= requested_at)
    QUALIFY row_number() OVER (PARTITION BY request_id, is_now, transaction_date {LATEST_FIRST}) = 1
        AND isfinite(daily_total))
SELECT request_id, count(*) FILTER (NOT is_now) AS days_then,
    coalesce({sum_amounts("daily_total", "FILTER (NOT is_now)")}, 0) AS spend_then,
    count(*) FILTER (is_now) AS days_now,
    coalesce({sum_amounts("daily_total", "FILTER (is_now)")}, 0) AS spend_now
FROM requests LEFT JOIN winners USING (request_id) GROUP BY request_id"""

COMPACTED_SILVER = f"""
SELECT customer_id, transaction_date, daily_total, run_id, merged_rows FROM {LATEST_SILVER}"""

TOTAL_VERSIONS = """
WITH per_run AS (
    SELECT customer_id, transaction_date, run_id, max(daily_total) AS daily_total
    FROM silver_totals GROUP BY ALL),
starts AS (
    SELECT * FROM per_run
    WINDOW runs AS (PARTITION BY customer_id, transaction_date ORDER BY run_id)
    QUALIFY row_number() OVER runs = 1 OR daily_total IS DISTINCT FROM lag(daily_total) OVER runs)
SELECT customer_id, transaction_date, row_number() OVER versions::INT AS version_no, daily_total,
    run_id AS from_run_id, lead(run_id) OVER versions AS until_run_id
FROM starts WINDOW versions AS (PARTITION BY customer_id, transaction_date ORDER BY run_id)"""

BACKFILLED_TOTALS = f"""
SELECT * FROM served_totals WHERE transaction_date NOT BETWEEN '2024-03-01' AND '2024-03-07'
UNION ALL
{DAILY_TOTALS} WHERE transaction_date BETWEEN '2024-03-01' AND '2024-03-07'"""

SERVED_AND_ARCHIVED_TOTALS = f"""
SELECT 'served' AS tier, customer_id, transaction_date AS period_start, 1::BIGINT AS day_count,
    daily_total AS total
FROM served_totals WHERE transaction_date >= '2024-02-01'
UNION ALL
SELECT 'archive', customer_id, date_trunc('month', transaction_date)::DATE, count(*),
    {sum_amounts("CASE WHEN isfinite(daily_total) THEN daily_total END")}
FROM served_totals WHERE transaction_date < '2024-02-01' GROUP BY ALL"""

TRACED_PURCHASES = f"""
WITH totals AS (FROM {daily_totals("bronze_transactions")} WHERE transaction_date IS NOT NULL),
answers AS (
    SELECT DISTINCT request_id, seq IS NOT NULL AS found, customer_id, amount, {PARSED_DATE} AS purchase_day
    FROM lookup_requests
    LEFT JOIN {deduplicate_by_id("bronze_transactions", "seq DESC")} AS served USING (transaction_id))
SELECT answers.*,
    max(daily_total) FILTER (transaction_date = purchase_day) AS daily_total,
    max(transaction_date) FILTER (transaction_date < purchase_day) AS previous_day,
    max_by(daily_total, transaction_date) FILTER (transaction_date < purchase_day) AS previous_total
FROM answers LEFT JOIN totals ON answers.customer_id = totals.customer_id
GROUP BY 1, 2, 3, 4, 5"""

_NOT_RETRACTED = """(FROM bronze_transactions
    WHERE make_timestamp(epoch_us(landed_at))::DATE <> DATE '2024-03-01')"""
TOTALS_CHANGED_BY_RETRACTION = f"""
WITH counting AS (
    SELECT seq, customer_id, day, amount, bool_or(is_old) AS was, bool_or(NOT is_old) AS stays
    FROM (SELECT *, true AS is_old FROM {clean("bronze_transactions")}
        UNION ALL SELECT *, false FROM {clean(_NOT_RETRACTED)})
    WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT customer_id, day AS transaction_date,
    count(*) FILTER (NOT stays) AS removed_rows, count(*) FILTER (NOT was) AS promoted_rows,
    {sum_amounts("amount", "FILTER (was)")} AS old_total, {sum_amounts("amount", "FILTER (stays)")} AS new_total
FROM counting GROUP BY 1, 2 HAVING removed_rows + promoted_rows > 0"""

_NORMALIZED_CUSTOMER_ID = r"""translate(regexp_replace(customer_id, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""
ROWS_BEFORE_AND_AFTER_ERASURE = f"""
WITH stored AS (
    SELECT 'bronze_transactions' AS table_name, customer_id, {PARSED_DATE} AS day FROM bronze_transactions
    UNION ALL SELECT 'served_transactions', customer_id, {PARSED_DATE} FROM served_transactions
    UNION ALL SELECT 'silver_totals', customer_id, transaction_date FROM silver_totals
    UNION ALL SELECT 'served_totals', customer_id, transaction_date FROM served_totals),
judged AS (
    SELECT *, customer_id IS NOT NULL
        AND coalesce(max(day) OVER (PARTITION BY {_NORMALIZED_CUSTOMER_ID}) < DATE '2024-03-18', false) AS erased
    FROM stored)
SELECT table_name, customer_id,
    count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after
FROM (
    SELECT table_name, customer_id, true AS was, NOT erased AS stays FROM judged
    UNION ALL
    SELECT table_name, NULL, false, true FROM judged
    WHERE erased AND table_name LIKE '%transactions')
GROUP BY ALL"""
