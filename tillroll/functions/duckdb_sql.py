"""DuckDB SQL reference implementations of the shared rules.

Each package has a ``duckdb_sql`` module with reference queries written for clarity rather than
scale. The tests compare the output of the Spark jobs against those queries.
"""

FIELDS = "transaction_id, customer_id, amount, transaction_date, merchant"
IS_PURCHASE = (
    "coalesce(customer_id IS NOT NULL AND isfinite(amount) AND amount > 0, false)"
)
HAS_BAD_AMOUNT = "NOT coalesce(isfinite(amount) AND amount > 0, false)"
IS_RECORD = r"(line_no > 1 AND NOT regexp_full_match(line, '[ \t\n\v\f\r]*'))"


def _parse_leading_date(pattern: str, year: int, month: int, day: int) -> str:
    anchored_pattern = rf"'^[ \t\n\v\f\r]*{pattern}(?:\D|$)'"
    y, m, d = (
        f"try_cast(regexp_extract(transaction_date, {anchored_pattern}, {group}) AS INT)"
        for group in (year, month, day)
    )
    return f"try(make_date(nullif({y}, 0), {m}, {d}))"


ISO_DATE = _parse_leading_date(r"(\d{4})-(\d{1,2})-(\d{1,2})", year=1, month=2, day=3)
DAY_FIRST_DATE = _parse_leading_date(
    r"(\d{1,2})/(\d{1,2})/(\d{4})", year=3, month=2, day=1
)
MONTH_FIRST_DATE = _parse_leading_date(
    r"(\d{1,2})/(\d{1,2})/(\d{4})", year=3, month=1, day=2
)
PARSED_DATE = f"coalesce({ISO_DATE}, {DAY_FIRST_DATE})"

_TIME_TEXT = "trim(transaction_date, ' ')"
_TIME_OF_DAY_MICROS = rf"""epoch_us(try_cast(
    regexp_extract({_TIME_TEXT}, '[T ]((?:[01]?\d|2[0-3]):[0-5]\d[:.\d]*)', 1) AS TIME))"""
_OFFSET_MINUTES = rf"""coalesce(
    try_cast(regexp_extract({_TIME_TEXT}, '([+-])\d\d:\d\d$', 1) || '1' AS BIGINT)
    * (try_cast(regexp_extract({_TIME_TEXT}, '[+-](\d\d):\d\d$', 1) AS INT) * 60
        + try_cast(right({_TIME_TEXT}, 2) AS INT)), 0)"""
TIMESTAMP_MICROS = rf"""CASE
    WHEN abs({_OFFSET_MINUTES}) <= 18 * 60 AND regexp_full_match({_TIME_TEXT},
        '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d|'
        || '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:[0-5]\d)?')
    THEN epoch_us({PARSED_DATE}) + {_TIME_OF_DAY_MICROS} - {_OFFSET_MINUTES} * 60000000 END"""


def exact(amount: str) -> str:
    """Build SQL that rounds a double to a scale-6 decimal via its shortest string representation."""
    return f"CAST(CAST({amount} AS VARCHAR) AS DECIMAL(38, 6))"


def as_double(decimal: str) -> str:
    """Build SQL that casts a decimal to the nearest double."""
    return f"CAST(CAST({decimal} AS VARCHAR) AS DOUBLE)"


def sum_amounts(amount: str, clause: str = "") -> str:
    """Build SQL for an exact sum rounded to cents, with an optional FILTER or OVER ``clause``."""
    return as_double(f"round(sum({exact(amount)}) {clause}, 2)")


def parse_amount(text: str) -> str:
    """Build SQL that parses a string field as a double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match(trim({text}, ' '),
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity|-Infinity')
        THEN try_cast({text} AS DOUBLE) END"""


def deduplicate_by_id(source: str, order: str = "seq") -> str:
    """Build SQL that keeps the first row per transaction id, sorted by ``order``."""
    return f"""(SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) = 1)"""


def clean(source: str, order: str = "seq") -> str:
    """Build SQL that deduplicates a source, keeps valid purchases and adds a ``day`` column."""
    return f"(SELECT *, {PARSED_DATE} AS day FROM {deduplicate_by_id(source, order)} WHERE {IS_PURCHASE})"


def daily_totals(source: str, order: str = "seq") -> str:
    """Build SQL that aggregates a source's cleaned rows into daily totals per customer."""
    return f"""(SELECT customer_id, day AS transaction_date, {sum_amounts("amount")} AS daily_total
        FROM {clean(source, order)} GROUP BY customer_id, day)"""


CLEAN = clean("bronze_transactions")
TIMESTAMPED_PURCHASES = f"""(SELECT * FROM (SELECT *, {TIMESTAMP_MICROS} AS micros FROM {CLEAN})
    WHERE micros IS NOT NULL)"""

LINE_FIELDS = r"""[nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
    FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)]"""
RECORDS = f"""(
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no,
        fields[1] AS transaction_id, fields[2] AS customer_id,
        {parse_amount("fields[3]")} AS amount, fields[4] AS transaction_date, fields[5] AS merchant
    FROM (SELECT *, {LINE_FIELDS} AS fields FROM landing_lines WHERE {IS_RECORD}))"""

LATEST_FIRST = "ORDER BY run_id DESC, daily_total DESC NULLS LAST"
LATEST_SILVER = f"""(
    SELECT *, count(*) OVER (PARTITION BY customer_id, transaction_date) AS merged_rows
    FROM silver_totals
    QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_date {LATEST_FIRST}) = 1)"""
