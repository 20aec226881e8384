"""Schemas and constants for the transaction data."""

from pyspark.sql.types import StructType

TRANSACTION_SCHEMA = (
    StructType()
    .add("transaction_id", "string")
    .add("customer_id", "string")
    .add("amount", "double")
    .add("transaction_date", "string")
    .add("merchant", "string")
)
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()
TRANSACTION_KEY = ["transaction_id"]
PURCHASE_COLUMNS = [name for name in TRANSACTION_COLUMNS if name not in TRANSACTION_KEY]

TOTALS_SCHEMA = (
    StructType()
    .add("customer_id", "string")
    .add("transaction_date", "date")
    .add("daily_total", "double")
)
TOTALS_COLUMNS = TOTALS_SCHEMA.fieldNames()
TOTALS_KEY = ["customer_id", "transaction_date"]

# Bronze rows hold lineage columns (load order, source file, run) and the five transaction fields.
_LINEAGE_SCHEMA = (
    StructType()
    .add("seq", "long")
    .add("batch_id", "long")
    .add("run_id", "long")
    .add("landed_at", "timestamp")
    .add("record_no", "long")
)
BRONZE_SCHEMA = StructType([*_LINEAGE_SCHEMA, *TRANSACTION_SCHEMA])
SILVER_SCHEMA = (
    StructType(list(TOTALS_SCHEMA)).add("run_id", "long").add("run_at", "timestamp")
)

# CSV header of a landing file. Upstream systems name the transaction_date field "timestamp".
LANDING_HEADER = ["transaction_id", "customer_id", "amount", "timestamp", "merchant"]

# Sentinel value for a merchant name that was corrupted upstream.
CORRUPT_MERCHANT = "???INVALID###"
