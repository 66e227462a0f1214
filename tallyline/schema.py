"""Column names, codes and table schemas shared by all jobs."""

# Feed numbers. When a receipt appears in multiple feeds, the higher number takes priority.
BASE = 1
OVERRIDE = 2
FEEDS = (BASE, OVERRIDE)

# The two client types whose amounts count toward the report totals.
DEBIT = "C"
CREDIT = "V"

# A receipt consists of its key, the receipt number (`stt`), and four value columns.
RECEIPT_VALUES = ("date", "client_code", "client_type", "amount")
RECEIPT_FIELDS = ("stt", *RECEIPT_VALUES)

# Alternative headers that senders use for receipt fields.
FIELD_ALIASES = {"number": "stt"}

SUMMARY_KEYS = ("date", "client_code")
SUMMARY_METRICS = ("stt_count", "debit", "credit")

# Display labels for the metrics in the published report.
REPORT_LABELS = {"stt_count": "STT Count", "debit": "Debit", "credit": "Credit"}

AMOUNT_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

RAW_SCHEMA = (
    "stt string, date string, client_code string, client_type string, amount string"
)
VALUES_SCHEMA = (
    f"date date, client_code string, client_type string, amount {AMOUNT_TYPE}"
)
RECEIPT_SCHEMA = f"stt string, {VALUES_SCHEMA}"
STAGED_SCHEMA = f"{RECEIPT_SCHEMA}, seq bigint, staged_at timestamp_ntz"
SUMMARY_SCHEMA = (
    "date date, client_code string, stt_count bigint, debit bigint, credit bigint"
)

# Arrival order within a feed. Every column is available at read time, so staging needs neither a
# shuffle nor a lookup of earlier rows. A book's initial history has only `seq`; since nulls sort
# first, it precedes everything staged later.
ARRIVAL_ORDER_COLUMNS = ("load_no", "path", "block", "seq")

# Schemas of the tables in a `Book`.
STAGING_SCHEMA = f"{STAGED_SCHEMA}, load_no bigint, path string, block bigint"
MERGED_SCHEMA = f"{RECEIPT_SCHEMA}, feed int, load_no bigint, path string"
