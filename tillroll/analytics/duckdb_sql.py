"""DuckDB reference queries defining the expected output of the analytics reports."""

from tillroll.functions.duckdb_sql import (
    CLEAN,
    TIMESTAMPED_PURCHASES,
    as_double,
    exact,
    sum_amounts,
)

_FINITE_TOTALS = "(SELECT * FROM served_totals WHERE isfinite(daily_total))"
_POSITIVE_TOTALS = (
    "(SELECT * FROM served_totals WHERE isfinite(daily_total) AND daily_total > 0)"
)
_BY_DAY = "PARTITION BY customer_id ORDER BY transaction_date"

ROLLING_SPEND = f"""
SELECT customer_id, transaction_date, {sum_amounts("daily_total", "OVER week")} AS spend_7d,
    {sum_amounts("daily_total", "OVER month")} AS spend_30d,
    {sum_amounts("daily_total", "OVER ever")} AS spend_to_date, count(*) OVER month AS active_days_30d
FROM {_FINITE_TOTALS}
WINDOW ever AS ({_BY_DAY}), week AS ({_BY_DAY} RANGE INTERVAL 6 DAYS PRECEDING),
    month AS ({_BY_DAY} RANGE INTERVAL 29 DAYS PRECEDING)"""

DENSE_DAILY_TOTALS = f"""
WITH calendar AS (
    SELECT customer_id,
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
            AS day
    FROM {_FINITE_TOTALS} GROUP BY customer_id)
SELECT calendar.customer_id, day AS transaction_date,
    CASE WHEN day = latest.transaction_date THEN daily_total ELSE 0 END AS daily_total,
    day > latest.transaction_date AS is_filled,
    (day - latest.transaction_date)::INT AS days_since_purchase
FROM calendar ASOF JOIN {_FINITE_TOTALS} AS latest
    ON calendar.customer_id = latest.customer_id AND day >= latest.transaction_date"""

MONTHLY_STATEMENTS = f"""
WITH months AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
        count(*) AS active_days, {sum_amounts("daily_total")} AS monthly_total,
        first(transaction_date ORDER BY daily_total DESC, transaction_date) AS peak_day,
        max(daily_total) AS peak_total
    FROM {_FINITE_TOTALS} GROUP BY 1, 2)
SELECT months.*,
    {as_double(exact("months.monthly_total") + " - " + exact("previous.monthly_total"))}
        AS change_from_previous
FROM months LEFT JOIN months AS previous ON months.customer_id = previous.customer_id
    AND months.month_start = previous.month_start + INTERVAL 1 MONTH"""

TOTAL_SPIKES = f"""
SELECT * FROM (
    SELECT *, count(*) OVER baseline AS baseline_days,
        list_sort(list(daily_total) OVER baseline)[(count(*) OVER baseline + 1) // 2]
            AS baseline_median
    FROM {_POSITIVE_TOTALS} WINDOW baseline AS (
        {_BY_DAY} RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE baseline_days >= 5 AND {exact("daily_total")} > 20 * {exact("baseline_median")}"""

STREAKS = f"""
WITH days AS (
    SELECT *, transaction_date - lag(transaction_date) OVER ({_BY_DAY}) - 1 AS idle FROM {_POSITIVE_TOTALS})
SELECT customer_id, min(transaction_date) AS first_day, max(transaction_date) AS last_day,
    count(*)::INT AS streak_days, {sum_amounts("daily_total")} AS streak_total,
    nullif(max(idle), 0)::INT AS idle_days_before
FROM (SELECT *, count(*) FILTER (idle > 0) OVER ({_BY_DAY}) AS breaks FROM days)
GROUP BY customer_id, breaks"""

SPEND_TRENDS = f"""
WITH points AS (
    SELECT customer_id, min(transaction_date) OVER (PARTITION BY customer_id) AS first_day,
        transaction_date - first_day AS x, ln(daily_total) AS y
    FROM {_POSITIVE_TOTALS}),
lines AS (
    SELECT customer_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points GROUP BY customer_id HAVING count(*) >= 5)
SELECT customer_id, count(*) AS active_days, first_day, intercept, slope,
    sqrt(avg(pow(y - intercept - slope * x, 2))) AS residual_rms
FROM points JOIN lines USING (customer_id) GROUP BY customer_id, first_day, intercept, slope"""

TOP_SPENDERS = f"""
SELECT transaction_date,
    row_number() OVER (PARTITION BY transaction_date ORDER BY daily_total DESC, customer_id)::INT
        AS spend_rank,
    customer_id, daily_total,
    daily_total / sum(daily_total) OVER (PARTITION BY transaction_date) AS day_share
FROM {_POSITIVE_TOTALS} QUALIFY spend_rank <= 10"""

ACTIVE_CUSTOMERS = f"""
WITH days AS (
    SELECT customer_id, transaction_date AS day,
        min(transaction_date) OVER (PARTITION BY customer_id) AS first_day
    FROM {_POSITIVE_TOTALS})
SELECT transaction_date, count(*) FILTER (first_day = transaction_date) AS new_customers,
    count(*) FILTER (day = transaction_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day >= transaction_date - 6) AS active_7d,
    count(DISTINCT customer_id) AS active_28d
FROM (SELECT DISTINCT day AS transaction_date FROM days)
JOIN days ON day BETWEEN transaction_date - 27 AND transaction_date
GROUP BY transaction_date"""

COHORT_RETENTION = f"""
WITH days AS (
    SELECT *, date_trunc('week', min(transaction_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_week
    FROM {_POSITIVE_TOTALS}),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM days GROUP BY 1)
SELECT cohort_week, ((transaction_date - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    {sum_amounts("daily_total")} AS spend
FROM days JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3"""

SPEND_CONCENTRATION = f"""
SELECT *, row_number() OVER ranking AS spend_rank,
    sum(spend) OVER ranking / nullif(sum(spend) OVER (), 0) AS cumulative_share
FROM (SELECT customer_id, {sum_amounts("daily_total")} AS spend FROM {_POSITIVE_TOTALS} GROUP BY customer_id)
WINDOW ranking AS (ORDER BY spend DESC, customer_id)"""


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


RFM_SCORES = f"""
SELECT *, {_quintile_score("recency_days DESC")} AS recency_score,
    {_quintile_score("active_days")} AS frequency_score, {_quintile_score("spend")} AS monetary_score
FROM (
    SELECT customer_id, (DATE '2024-03-31' - max(transaction_date))::INT AS recency_days,
        count(*) AS active_days, {sum_amounts("daily_total")} AS spend
    FROM {_POSITIVE_TOTALS} WHERE transaction_date <= '2024-03-31' GROUP BY customer_id)"""

MERCHANT_ROLLUP = f"""
SELECT CASE grouping(category, known.merchant, day)
        WHEN 0 THEN 'merchant_day' WHEN 1 THEN 'merchant' WHEN 2 THEN 'category_day'
        WHEN 3 THEN 'category' WHEN 6 THEN 'day' ELSE 'all' END AS grain,
    category, known.merchant, day AS transaction_date, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, {sum_amounts("amount")} AS total_amount
FROM {CLEAN} AS purchases LEFT JOIN known_merchants AS known ON purchases.merchant = known.merchant
GROUP BY GROUPING SETS (
    (category, known.merchant, day), (category, known.merchant), (category, day), category, day, ())
HAVING count(*) > 0"""

MERCHANT_AFFINITY = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY merchant) AS customers
    FROM (SELECT DISTINCT customer_id, merchant FROM {CLEAN} JOIN known_merchants USING (merchant)))
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, a.customers AS customers_a,
    b.customers AS customers_b, count(*) AS shared_customers,
    count(*) * (SELECT count(DISTINCT customer_id) FROM visits) / (a.customers * b.customers)
        AS lift
FROM visits AS a JOIN visits AS b ON a.customer_id = b.customer_id AND a.merchant < b.merchant
GROUP BY 1, 2, 3, 4"""

DOUBLE_CHARGES = f"""
SELECT seq, lag(seq) OVER charges AS previous_seq, customer_id, merchant, amount,
    (micros - lag(micros) OVER charges) / 1000000 AS gap_seconds
FROM {TIMESTAMPED_PURCHASES} WHERE merchant <> '???INVALID###'
WINDOW charges AS (PARTITION BY customer_id, merchant, amount ORDER BY micros, seq)
QUALIFY gap_seconds <= 120"""

PURCHASE_BURSTS = f"""
SELECT seq, customer_id, make_timestamptz(micros) AS event_time,
    count(*) OVER recent AS window_count, {sum_amounts("amount", "OVER recent")} AS window_amount
FROM {TIMESTAMPED_PURCHASES} WINDOW recent AS (PARTITION BY customer_id ORDER BY micros RANGE 600000000 PRECEDING)
QUALIFY window_count >= 5"""
