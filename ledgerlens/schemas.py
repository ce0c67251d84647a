"""Schema definitions for the three ledger tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

from ledgerlens.errors import SchemaError


class ColumnKind(Enum):
    """A column's logical type, which determines how it is parsed from text."""

    ID = auto()
    MONEY = auto()
    TEXT = auto()
    DATE = auto()
    DAY_FIRST_DATE = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its ordered columns, and the allowed values of its categorical columns."""

    name: str
    columns: Mapping[str, ColumnKind]
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": ColumnKind.ID,
        "name": ColumnKind.TEXT,
        "email": ColumnKind.TEXT,
        "join_date": ColumnKind.DATE,
    },
)

ACCOUNTS = TableSpec(
    "accounts",
    {
        "account_id": ColumnKind.ID,
        "customer_id": ColumnKind.ID,
        "account_type": ColumnKind.TEXT,
        "balance": ColumnKind.MONEY,
        "created_date": ColumnKind.DAY_FIRST_DATE,
    },
    choices={"account_type": ("checking", "savings")},
)

TRANSACTIONS = TableSpec(
    "transactions",
    {
        "transaction_id": ColumnKind.ID,
        "account_id": ColumnKind.ID,
        "date": ColumnKind.DATE,
        "amount": ColumnKind.MONEY,
        "transaction_type": ColumnKind.TEXT,
    },
    choices={"transaction_type": ("debit", "credit")},
)

LEDGER_TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

# Optional lineage columns: a row's source Parquet file and its row index in that file.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"


def get_table_spec(name: str) -> TableSpec:
    """Look up a ledger table's spec by name."""
    specs = {spec.name: spec for spec in LEDGER_TABLES}
    if name not in specs:
        raise SchemaError(
            f"No columns are declared for {name}, only for {', '.join(specs)}"
        )
    return specs[name]
