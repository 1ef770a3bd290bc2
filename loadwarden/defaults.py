"""Default settings for the built-in jobs."""

from datetime import date, datetime

from pyspark.sql.types import StringType

from loadwarden.warehouse import ColumnSpec, TableName, TableSpec, declared_columns

# A fixed reference time keeps job results reproducible. The underlying functions default to the current time.
REFERENCE_TIME = datetime(2024, 1, 31, 12)
FIRST_LOGGED_DAY = date(2023, 12, 4)
ARCHIVE_CUTOFF = datetime(2024, 1, 1)
TRAINING_CUTOFF = datetime(2024, 1, 17)

LEDGER = TableName("gl", "ledger_lines")
LEDGER_KEY = ("journal_id", "line_no")

EXTRACTS = "account_extracts"
ACCOUNTS = TableName("dbo", "accounts")
ACCOUNT_KEY = ("account_code",)
ACCOUNT_DEFINITIONS = (
    "account_code varchar(12) NOT NULL, holder_name nvarchar(40) NOT NULL, region_code char(4), branch_no int, "
    "balance decimal(12,2), opened_on date"
)
TYPED_ACCOUNTS = TableSpec(declared_columns(ACCOUNT_DEFINITIONS), key=ACCOUNT_KEY)
TEXT_ACCOUNTS = TableSpec(
    [
        ColumnSpec(spec.name, StringType(), spec.required)
        for spec in TYPED_ACCOUNTS.columns
    ],
    key=ACCOUNT_KEY,
)
