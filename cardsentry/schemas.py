"""Schema definitions for the input feeds and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
COUNT = "bigint"
AMOUNT = "decimal(8,3)"
TOTAL = "decimal(18,3)"

# Exclusive upper bound on the absolute value that the AMOUNT type can hold.
AMOUNT_LIMIT = 100_000


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    A table with a ``day_column`` is partitioned by date, so each day can be read or overwritten
    independently. With ``snapshots``, each partition is a full snapshot and the latest is current.
    """

    name: str
    columns: Mapping[str, str]
    day_column: str | None = None
    snapshots: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **extra_columns: str) -> Table:
        """Return the same table with extra columns, which read as null in files that lack them."""
        return Table(self.name, {**self.columns, **extra_columns}, self.day_column)


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """An input table, with the warehouse's maximum width in characters for each text column."""

    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def staging(self) -> Table:
        """The staging table for the feed's valid rows."""
        return Table(f"stg_{self.name}", self.columns, self.day_column)

    @property
    def traced_staging(self) -> Table:
        """The staging table with each row's source file path, if any."""
        return self.staging.with_columns(path=TEXT)

    @property
    def rejects(self) -> Table:
        """The quarantine table for malformed rows, with invalid columns and source path, if any."""
        columns = {**self.columns, "bad_columns": TEXT, "path": TEXT}
        return Table(f"rej_{self.name}", columns, self.day_column)


def text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, TEXT)


# Declared widths of the text columns, in characters.
TRANSACTION_WIDTHS = {
    "trans_id": 50,
    "trans_date": 25,
    "amt": 10,
    "card_num": 20,
    "oper_type": 25,
    "oper_result": 50,
    "terminal": 25,
}
TERMINAL_WIDTHS = {
    "terminal_id": 25,
    "terminal_type": 15,
    "terminal_city": 25,
    "terminal_address": 50,
}
BLACKLIST_WIDTHS = {"passport_num": 11}
CLIENT_WIDTHS = {
    "client_id": 50,
    "last_name": 50,
    "first_name": 50,
    "patronymic": 50,
    "passport_num": 11,
    "phone": 20,
}
ACCOUNT_WIDTHS = {"account": 50, "client": 25}
CARD_WIDTHS = {"card_num": 20, "account": 30}
FULL_NAME_WIDTH = 75

# Values of oper_result.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

AUDIT_COLUMNS = {"create_dt": TIMESTAMP, "update_dt": TIMESTAMP}
TRANSACTION_COLUMNS = {
    **text_columns(*TRANSACTION_WIDTHS),
    "trans_date": TIMESTAMP,
    "amt": AMOUNT,
}
TERMINAL_COLUMNS = text_columns(*TERMINAL_WIDTHS)
CLIENT_COLUMNS = {
    **text_columns("client_id", "last_name", "first_name", "patronymic"),
    "date_of_birth": DATE,
    "passport_num": TEXT,
    "passport_valid_to": DATE,
    "phone": TEXT,
    **AUDIT_COLUMNS,
}

DROP_TRANSACTIONS = Feed(
    "drop_transactions",
    {**text_columns(*TRANSACTION_COLUMNS), "file_dt": DATE},
    day_column="file_dt",
    widths=TRANSACTION_WIDTHS,
)
DROP_TERMINALS = Feed(
    "drop_terminals",
    {**TERMINAL_COLUMNS, "file_dt": DATE},
    day_column="file_dt",
    widths=TERMINAL_WIDTHS,
)
DROP_BLACKLIST = Feed(
    "drop_blacklist",
    {"entry_dt": DATE, "passport_num": TEXT, "file_dt": DATE},
    day_column="file_dt",
    widths=BLACKLIST_WIDTHS,
)
DROP_FEEDS = (DROP_TRANSACTIONS, DROP_TERMINALS, DROP_BLACKLIST)

BANK_CLIENTS = Feed("bank_clients", CLIENT_COLUMNS, widths=CLIENT_WIDTHS)
BANK_ACCOUNTS = Feed(
    "bank_accounts",
    {"account": TEXT, "valid_to": DATE, "client": TEXT, **AUDIT_COLUMNS},
    widths=ACCOUNT_WIDTHS,
)
BANK_CARDS = Feed(
    "bank_cards",
    {"card_num": TEXT, "account": TEXT, "create_dt": TIMESTAMP},
    widths=CARD_WIDTHS,
)
BANK_FEEDS = (BANK_CLIENTS, BANK_ACCOUNTS, BANK_CARDS)
FEEDS = (*DROP_FEEDS, *BANK_FEEDS)

# A drop folder captured as a table, one row per file.
INBOX_FILES = Table(
    "inbox_files", {"path": TEXT, "modified_at": TIMESTAMP, "content": "binary"}
)

DIM_TERMINALS = Table(
    "dim_terminals",
    {**TERMINAL_COLUMNS, **AUDIT_COLUMNS},
    day_column="as_of",
    snapshots=True,
)
DIM_CARDS = Table("dim_cards", {"card_num": TEXT, "account_num": TEXT, **AUDIT_COLUMNS})
DIM_ACCOUNTS = Table(
    "dim_accounts",
    {"account_num": TEXT, "valid_to": DATE, "client": TEXT, **AUDIT_COLUMNS},
)
DIM_CLIENTS = Table("dim_clients", CLIENT_COLUMNS)

# load_dt is the row's delivery date; it is null for history migrated from another system.
FACT_TRANSACTIONS = Table(
    "fact_transactions", {**TRANSACTION_COLUMNS, "load_dt": DATE}, day_column="load_dt"
)
FACT_BLACKLIST = Table(
    "fact_blacklist", {"passport_num": TEXT, "entry_dt": DATE}, day_column="entry_dt"
)
REP_FRAUD = Table(
    "rep_fraud",
    {
        "event_dt": TIMESTAMP,
        **text_columns("passport", "fio", "phone", "event_type"),
        "report_dt": DATE,
    },
    day_column="report_dt",
)

# Tables that can be migrated from a legacy system, and the full set the nightly job maintains.
HISTORY_TABLES = (
    DIM_CARDS,
    DIM_ACCOUNTS,
    DIM_CLIENTS,
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
)
WAREHOUSE_TABLES = (DIM_TERMINALS, *HISTORY_TABLES, REP_FRAUD)

# Columns that uniquely identify one delivery of a file.
FILE_IDENTITY = {"path": TEXT, "size_bytes": COUNT, "modified_ns": "bigint"}

# Load audit tables.
LOADED_FILES = Table(
    "loaded_files",
    {**FILE_IDENTITY, "file_dt": DATE, "delivery": "int"},
    day_column="file_dt",
)
LATE_FILES = Table(
    "late_files", {**FILE_IDENTITY, "file_dt": DATE}, day_column="file_dt"
)
UNREADABLE_INPUT = Table(
    "rej_unreadable_input",
    {"path": TEXT, "problem": TEXT, "line": TEXT, "file_dt": DATE},
    day_column="file_dt",
)
REFUSED_NIGHTS = Table(
    "refused_nights",
    {"feed": TEXT, "reason": TEXT, "row_count": COUNT, "file_dt": DATE},
    day_column="file_dt",
)
HELD_NIGHTS = Table(
    "held_nights",
    {**text_columns("folder", "feed", "problem"), "file_dt": DATE},
    day_column="file_dt",
)
