"""DuckDB SQL equivalents of the data quality checks."""

from tillroll.functions.duckdb_sql import (
    CLEAN,
    PARSED_DATE,
    DAY_FIRST_DATE,
    FIELDS,
    HAS_BAD_AMOUNT,
    TIMESTAMP_MICROS,
    IS_PURCHASE,
    IS_RECORD,
    LINE_FIELDS,
    MONTH_FIRST_DATE,
    LATEST_SILVER,
    RECORDS,
    as_double,
    daily_totals,
    exact,
    deduplicate_by_id,
    parse_amount,
    sum_amounts,
)
from tillroll.schemas import PURCHASE_COLUMNS

QUARANTINED_RECORDS = f"""
SELECT * FROM (
    SELECT file_id, line_no, line, len(fields)::INT AS field_count, CASE
        WHEN transaction_id = 'transaction_id' THEN 'repeated_header'
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN fields[3] IS NOT NULL AND NOT coalesce(isfinite(amount), false) THEN 'bad_amount'
        WHEN {PARSED_DATE} IS NULL THEN 'bad_date' END AS reason
    FROM {RECORDS})
WHERE reason IS NOT NULL"""

FILE_AUDIT = f"""
SELECT file_id, file_name, declared_rows, coalesce(records, 0) AS record_count, header_line, CASE
    WHEN records IS NULL THEN 'missing'
    WHEN file_name IS NULL THEN 'unlisted'
    WHEN header_line IS DISTINCT FROM 'transaction_id,customer_id,amount,timestamp,merchant'
        THEN 'bad_header'
    WHEN declared_rows <> records THEN 'count_mismatch'
    ELSE 'ok' END AS status
FROM landing_files FULL JOIN (
    SELECT file_id, count(*) FILTER ({IS_RECORD}) AS records,
        max(line) FILTER (line_no = 1) AS header_line
    FROM landing_lines GROUP BY file_id) USING (file_id)"""

RESENT_FILES = f"""
WITH records AS (
    SELECT *, min(file_id) OVER (PARTITION BY line) AS first_file
    FROM landing_lines WHERE {IS_RECORD}),
files AS (
    SELECT file_id, count(*) AS record_count, count(*) FILTER (first_file < file_id) AS seen_before,
        list(line ORDER BY line) AS contents
    FROM records GROUP BY file_id)
SELECT file_id, record_count, seen_before,
    nullif(min(file_id) OVER (PARTITION BY contents), file_id) AS copy_of
FROM files"""


def _column_profile_sql(name: str, min_max_sql: str) -> str:
    return f"""
    SELECT batch_id, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, {min_max_sql}
    FROM bronze_transactions GROUP BY ROLLUP (batch_id)"""


COLUMN_PROFILE = " UNION ALL BY NAME ".join(
    [
        *(
            _column_profile_sql(
                name, f"min({name}) AS min_text, max({name}) AS max_text"
            )
            for name in (
                "transaction_id",
                "customer_id",
                "transaction_date",
                "merchant",
            )
        ),
        _column_profile_sql(
            "amount",
            "min(amount) FILTER (NOT isnan(amount)) AS min_number,"
            " max(amount) FILTER (NOT isnan(amount)) AS max_number",
        ),
    ]
)

_VALIDATED_ROWS = f"""(
    SELECT *, first(seq) OVER copies AS first_seq, first(is_sound) OVER copies AS first_is_sound
    FROM (SELECT *, {PARSED_DATE} AS day, {IS_PURCHASE} AND day IS NOT NULL AS is_sound
        FROM bronze_transactions)
    WINDOW copies AS (PARTITION BY transaction_id ORDER BY seq))"""

REJECTED_ROWS = f"""
SELECT seq, {FIELDS}, CASE
        WHEN seq > first_seq THEN 'duplicate_id'
        WHEN customer_id IS NULL THEN 'null_customer'
        WHEN {HAS_BAD_AMOUNT} THEN 'bad_amount'
        ELSE 'no_day' END AS reason,
    first_seq, is_sound AND NOT first_is_sound AS lost_valid
FROM {_VALIDATED_ROWS} WHERE seq > first_seq OR NOT is_sound"""

BATCH_VERDICTS = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (seq > first_seq) AS repeated_ids,
    count(*) FILTER (customer_id IS NULL) AS null_customers,
    count(*) FILTER ({HAS_BAD_AMOUNT}) AS bad_amounts,
    count(*) FILTER (isfinite(amount) AND abs(amount) >= 5000) AS huge_amounts,
    count(*) FILTER (merchant = '???INVALID###') AS marked_merchants,
    count({DAY_FIRST_DATE}) AS day_first_dates, count(*) FILTER (day IS NULL) AS undated_rows,
    count(*) FILTER (is_sound AND seq = first_seq) AS usable_rows,
    usable_rows * 5 >= row_count * 4 AS passed
FROM {_VALIDATED_ROWS} GROUP BY batch_id"""


def _matching_column_names_sql(condition: str) -> str:
    labels = (
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in PURCHASE_COLUMNS
    )
    return f"concat_ws(',', {', '.join(labels)})"


ID_CONFLICTS = f"""
SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (customer_id, amount, transaction_date, merchant)) AS versions,
    count(DISTINCT batch_id) AS batches, min(seq) AS first_seq, max(seq) AS last_seq,
    {_matching_column_names_sql("count(DISTINCT [{0}]) > 1")} AS differing_columns
FROM bronze_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

DEDUP_STRATEGY_IMPACT = f"""
SELECT customer_id, transaction_date, max(daily_total) FILTER (sign = -1) AS first_total,
    max(daily_total) FILTER (sign = 1) AS last_total, {sum_amounts("daily_total * sign")} AS difference
FROM (
    SELECT -1 AS sign, * FROM {daily_totals("bronze_transactions")}
    UNION ALL SELECT 1, * FROM {daily_totals("bronze_transactions", "seq DESC")})
GROUP BY customer_id, transaction_date HAVING first_total IS DISTINCT FROM last_total"""

LATE_ARRIVALS = f"""
SELECT run_id, (make_timestamp(epoch_us(landed_at))::DATE - day)::INT AS lag_days,
    count(*) AS transactions, {sum_amounts("amount")} AS total_amount,
    count(DISTINCT (customer_id, day)) AS customer_days,
    count(DISTINCT (customer_id, day)) FILTER (first_run < run_id) AS restated_days
FROM (SELECT *, min(run_id) OVER (PARTITION BY customer_id, day) AS first_run FROM {CLEAN})
GROUP BY 1, 2"""

EVENT_TIMES = rf"""
SELECT seq, make_timestamptz(coalesce(written, issued)) AS event_time,
    CASE WHEN written IS NOT NULL THEN 'text' WHEN issued IS NOT NULL THEN 'id' ELSE 'none' END
        AS time_source,
    make_timestamp(coalesce(written, issued))::DATE AS utc_day
FROM (
    SELECT seq, {TIMESTAMP_MICROS} AS written,
        CASE WHEN regexp_full_match(transaction_id, '\d{{23}}') AND transaction_id[1:4] <> '0000'
        THEN epoch_us(try_strptime(transaction_id[1:20], '%Y%m%d%H%M%S%f')) END AS issued
    FROM bronze_transactions)"""

AMOUNT_DRIFT = """
WITH finite AS (SELECT run_id, amount FROM bronze_transactions WHERE isfinite(amount)),
runs AS (
    SELECT run_id, count(*) AS row_count,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
        lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
        lag(count(*)) OVER (ORDER BY run_id) AS previous_count
    FROM finite GROUP BY run_id),
gaps AS (
    SELECT runs.run_id, abs(
        count(*) FILTER (finite.run_id = runs.run_id) OVER up_to / row_count
        - count(*) FILTER (finite.run_id <> runs.run_id) OVER up_to / previous_count) AS gap
    FROM runs JOIN finite ON finite.run_id IN (runs.run_id, previous_run_id)
    WINDOW up_to AS (PARTITION BY runs.run_id ORDER BY amount))
SELECT run_id, row_count, median_amount, previous_run_id, max(gap) AS max_share_gap
FROM runs JOIN gaps USING (run_id) GROUP BY ALL"""

AMOUNT_OUTLIERS = f"""
WITH purchases AS (SELECT *, {exact("amount")} AS value FROM {CLEAN}),
centres AS (
    SELECT customer_id, list(value ORDER BY value)[(count(*) + 1) // 2] AS centre
    FROM purchases GROUP BY customer_id HAVING count(*) >= 5),
spreads AS (
    SELECT customer_id, centre,
        list_sort(list(abs(value - centre)))[(count(*) + 1) // 2] AS spread
    FROM purchases JOIN centres USING (customer_id) GROUP BY customer_id, centre)
SELECT seq, customer_id, amount, {as_double("centre")} AS median_amount,
    {as_double("spread")} AS median_deviation
FROM purchases JOIN spreads USING (customer_id) WHERE spread > 0 AND value - centre > 20 * spread"""

TRANSACTION_DIFFERENCES = f"""
SELECT * REPLACE (CASE WHEN status = 'different' THEN differing_columns END AS differing_columns)
FROM (
    SELECT transaction_id, CASE
            WHEN served.transaction_id IS NULL THEN 'missing'
            WHEN seq IS NULL THEN 'extra' ELSE 'different' END AS status,
        seq AS bronze_seq,
        {_matching_column_names_sql("raw.{0} IS DISTINCT FROM served.{0}")} AS differing_columns
    FROM {deduplicate_by_id("bronze_transactions", "seq DESC")} AS raw
    FULL JOIN served_transactions AS served USING (transaction_id))
WHERE transaction_id IS NOT NULL AND (status <> 'different' OR differing_columns <> '')"""

TOTAL_DIFFERENCES = f"""
SELECT * FROM (
    SELECT customer_id, transaction_date, CASE
            WHEN served.customer_id IS NULL THEN 'missing'
            WHEN run_id IS NULL THEN 'extra'
            WHEN newest.daily_total IS NOT DISTINCT FROM served.daily_total THEN NULL
            WHEN EXISTS (
                SELECT * FROM silver_totals AS older
                WHERE older.customer_id = served.customer_id
                    AND older.transaction_date = served.transaction_date
                    AND older.daily_total IS NOT DISTINCT FROM served.daily_total) THEN 'stale'
            ELSE 'different' END AS status,
        newest.daily_total AS silver_total, served.daily_total AS served_total
    FROM {LATEST_SILVER} AS newest
    FULL JOIN served_totals AS served USING (customer_id, transaction_date))
WHERE status IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL"""

CONTROL_TOTALS = f"""
SELECT run_id, coalesce(reason, 'counted') AS outcome, count(*) AS row_count,
    coalesce({sum_amounts("CASE WHEN isfinite(amount) THEN amount END")}, 0) AS total_amount
FROM bronze_transactions LEFT JOIN (SELECT seq, reason FROM ({REJECTED_ROWS})) USING (seq)
GROUP BY 1, 2"""

RECOVERED_RECORDS = rf"""
WITH lines AS (SELECT *, ({LINE_FIELDS})[1:5] AS fields FROM landing_lines),
headers AS (
    SELECT file_id, [
        list_position([replace(lower(trim(head, ' ')), 'transaction_date', 'timestamp')
            FOR head IN fields], name)
        FOR name IN ['transaction_id', 'customer_id', 'amount', 'timestamp', 'merchant']] AS places
    FROM lines WHERE line_no = 1),
bound AS (
    SELECT *, coalesce([fields[place] FOR place IN places], fields) AS meant,
        regexp_replace(regexp_replace(meant[3], '^ *\$', ''), '^( *-?\d+),(\d\d? *)$', '\1.\2')
            AS plain
    FROM lines LEFT JOIN (
        FROM headers WHERE list_count(places) = 5 AND places <> [1, 2, 3, 4, 5]) USING (file_id))
SELECT * FROM (
    SELECT file_id, line_no, meant[1] AS transaction_id, meant[2] AS customer_id,
        {parse_amount("plain")} AS amount, meant[4] AS transaction_date, meant[5] AS merchant,
        concat_ws(',', CASE WHEN places IS NOT NULL THEN 'column_order' END,
            CASE WHEN line_no = 1 THEN 'missing_header' END,
            CASE WHEN plain <> meant[3] AND amount IS NOT NULL THEN 'amount_format' END) AS repairs
    FROM bound)
WHERE repairs <> '' AND (line_no > 1 OR {PARSED_DATE} IS NOT NULL) AND (file_id, line_no) IN (
    SELECT file_id, line_no FROM landing_lines WHERE line_no = 1 OR {IS_RECORD})"""

MISDATED_PURCHASES = f"""
SELECT seq, transaction_id, customer_id, amount, transaction_date, day AS booked_day, landed_on,
    CASE WHEN likely_day = month_first THEN 'month_first'
        WHEN likely_day IS NOT NULL THEN 'wrong_year'
        WHEN day IS NULL THEN 'unreadable' ELSE 'unexplained' END AS cause,
    likely_day
FROM (
    SELECT *, [reading FOR reading IN [
        month_first, (day + to_years(years_off))::DATE, (day + to_years(years_off - 1))::DATE]
        IF landed_on - reading BETWEEN -1 AND 45][1] AS likely_day
    FROM (
        SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_on,
            (year(landed_on + 1) - year(day))::INT AS years_off, {MONTH_FIRST_DATE} AS month_first
        FROM {CLEAN}))
WHERE day IS NULL OR landed_on - day NOT BETWEEN -1 AND 45"""

MISSPELT_CUSTOMERS = f"""
WITH customers AS (
    SELECT customer_id, count(*) AS transactions, {sum_amounts("amount")} AS spend,
        nullif(translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS proper_id
    FROM {CLEAN} GROUP BY customer_id)
SELECT misspelt.*, proper.transactions AS proper_transactions, proper.spend AS proper_spend
FROM customers AS misspelt LEFT JOIN customers AS proper ON misspelt.proper_id = proper.customer_id
WHERE misspelt.customer_id <> coalesce(misspelt.proper_id, '')"""
