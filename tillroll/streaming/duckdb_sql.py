"""DuckDB SQL for the expected output of the streaming jobs once all rows have been processed."""

from tillroll.functions.duckdb_sql import (
    CLEAN,
    PARSED_DATE,
    FIELDS,
    HAS_BAD_AMOUNT,
    IS_PURCHASE,
    TIMESTAMPED_PURCHASES,
    daily_totals,
    exact,
    deduplicate_by_id,
    sum_amounts,
)

TRANSACTIONS_WITH_SOURCE_SEQ = f"""
SELECT {FIELDS}, seq AS source_seq FROM {deduplicate_by_id("bronze_transactions", "seq DESC")}
WHERE transaction_id IS NOT NULL
UNION ALL
SELECT {FIELDS}, NULL FROM served_transactions ANTI JOIN bronze_transactions USING (transaction_id)
"""

DATED_DAILY_TOTALS = f"""
SELECT * FROM {daily_totals("bronze_transactions")} WHERE transaction_date IS NOT NULL"""

HOURLY_MERCHANT_SPEND = f"""
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(micros)))) AS hour_start,
    known.merchant, count(*) AS transactions, {sum_amounts("amount")} AS total_amount
FROM {TIMESTAMPED_PURCHASES} AS purchases LEFT JOIN known_merchants AS known ON purchases.merchant = known.merchant
WHERE micros - epoch_us(landed_at) BETWEEN -48 * 3600000000 AND 3600000000
GROUP BY 1, 2"""

DEFECT_WINDOWS = f"""
SELECT make_timestamptz(epoch_us(make_timestamp(epoch_us(landed_at))::DATE - days_back))
        AS window_start,
    count(*) AS row_count, count(*) FILTER (customer_id IS NULL) AS null_customers,
    count(*) FILTER ({HAS_BAD_AMOUNT}) AS bad_amounts,
    count(*) FILTER (day IS NULL) AS undated_rows,
    count(*) FILTER (merchant = '???INVALID###') AS marked_merchants,
    count(*) FILTER (NOT {IS_PURCHASE} OR day IS NULL OR merchant = '???INVALID###') / count(*)
        AS defect_share
FROM (SELECT *, {PARSED_DATE} AS day, unnest([0, 1, 2]) AS days_back FROM bronze_transactions)
GROUP BY 1"""

LIMIT_ALERTS = f"""
SELECT * FROM (
    SELECT customer_id, day AS transaction_date, seq AS trigger_seq,
        count(*) OVER so_far AS transactions, {sum_amounts("amount", "OVER so_far")} AS running_total
    FROM {CLEAN} WHERE day IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id, day ORDER BY seq)
    QUALIFY sum({exact("amount")}) OVER so_far > 1000)
QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_date ORDER BY trigger_seq) = 1"""

CUSTOMER_SESSIONS = f"""
WITH gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY customer_id ORDER BY micros) AS gap
    FROM {TIMESTAMPED_PURCHASES}),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY customer_id ORDER BY micros)
        AS session
    FROM gaps)
SELECT customer_id, make_timestamptz(min(micros)) AS session_start,
    make_timestamptz(max(micros)) AS session_end, count(*) AS transactions,
    {sum_amounts("amount")} AS total_amount
FROM numbered GROUP BY customer_id, session"""

LOOKUP_OUTCOMES = """
SELECT request_id,
    CASE WHEN seq IS NULL THEN 'expired' WHEN landed_at <= requested_at THEN 'ready'
        ELSE 'waited' END AS status,
    seq,
    CASE WHEN seq IS NOT NULL
        THEN greatest(epoch_us(landed_at) - epoch_us(requested_at), 0) / 1000000 END AS wait_seconds
FROM lookup_requests AS asked LEFT JOIN bronze_transactions AS raw
    ON asked.transaction_id = raw.transaction_id
    AND abs(epoch_us(landed_at) - epoch_us(requested_at)) <= 86400000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at, seq) = 1"""
