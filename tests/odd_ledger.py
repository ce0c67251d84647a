"""Generate a small ledger dataset with a high rate of edge cases.

All names, addresses and corrupted lines are synthetic. Keys are skewed: one account, one customer
and one transaction id each appear in about a third of the rows that reference that key.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa

from ledgerlens.schemas import LEDGER_TABLES, ColumnKind, TableSpec

_ROW_COUNTS = {"customers": 70, "accounts": 110, "transactions": 700}
_ARROW_TYPES = {ColumnKind.ID: pa.int64(), ColumnKind.MONEY: pa.decimal128(18, 2)}

_PADDING = [
    "",
    "",
    " ",
    "   ",
    "\t",
    "\xa0 ",
    " \N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2021-02-29",
    "2020-02-29",
    "2020-13-01",
    "0000-01-01",
    "21-03-04",
    "2021-03",
    "2021-03-04 10:00",
    "2021-03-04T",
    "+2021-03-04",
    "2021/03/04",
    "31/04/2021",
    "2021-003-04",
    "2015-6-7",
    "2022-11-26",
    "2022-11-27",
    "2023-12-31",
    "2025-3-1",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.01",
    "10000",
    "10000.01",
    "9999.99",
    "9999999999999999.99",
]
_EDGE_CASE_NUMBERS = [
    "1,204.50",
    "A-2041",
    "12345678901234567890",
    "+007",
    "-0",
    "1.",
    ".5",
    "1e3",
    "1.500",
    "1.505",
    "10000000000000000.00",
    "9223372036854775807",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1 2",
]
_TEXTS = {
    "name": ["Ada", "ada", 'Bo "B", Jr.', chr(0x10330), chr(0xFF5E), "x" * 9000],
    "account_type": ["checking", "checking", "savings", "savings", "Savings"],
    "transaction_type": [
        "debit",
        "debit",
        "credit",
        "credit",
        "DEBIT",
        "fee",
        "de bit",
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate the staged, incoming and landing versions of all three tables."""
    rng = Random(seed)
    tables = {}
    for spec in LEDGER_TABLES:
        count = _ROW_COUNTS[spec.name]
        tables[f"ledger_{spec.name}"] = _table(spec, _rows(rng, spec, count))
        incoming = _table(spec, _rows(rng, spec, count // 2))
        tables[f"incoming_{spec.name}"] = _add_arrival_columns(rng, incoming)
        tables[f"landing_{spec.name}"] = _generate_landing_table(rng, spec, count // 3)
    return tables


def _rows(rng: Random, spec: TableSpec, count: int) -> list[dict]:
    primary_key = next(iter(spec.columns))
    rows = [
        {
            name: _random_value(rng, name, kind, name == primary_key)
            for name, kind in spec.columns.items()
        }
        for _ in range(count)
    ]
    rows += rng.sample(rows, count // 10) + rows[:1] * (count // 25)
    rng.shuffle(rows)
    return rows


def _random_value(rng: Random, column: str, kind: ColumnKind, is_primary_key: bool):
    is_edge_case = rng.random() < 0.15
    if column == "transaction_id":
        return 2**40 + (500 if rng.random() < 0.3 else rng.randrange(900))
    if kind is ColumnKind.ID:
        if not is_primary_key and rng.random() < 0.35:
            return None if is_edge_case else 7
        return rng.randrange(-5, 90)
    if kind is ColumnKind.MONEY:
        amount = (
            rng.choice(_EDGE_CASE_AMOUNTS)
            if is_edge_case
            else _random_typical_amount(rng)
        )
        return amount and Decimal(amount)
    text = _text(rng, column, kind, is_edge_case)
    return text if text is None else rng.choice(_PADDING) + text + rng.choice(_PADDING)


def _random_typical_amount(rng: Random) -> str:
    return f"{rng.choice([1, 1, 1, -1]) * rng.lognormvariate(7.5, 1.6):.2f}"


def _text(rng: Random, column: str, kind: ColumnKind, is_edge_case: bool) -> str | None:
    if kind is not ColumnKind.TEXT:
        day = date(2019, 1, 1) + timedelta(rng.randrange(1840))
        formatted = (
            f"{day.day}/{day:%m/%Y}" if kind is ColumnKind.DAY_FIRST_DATE else str(day)
        )
        return rng.choice(_EDGE_CASE_DATES) if is_edge_case else formatted
    if is_edge_case:
        return rng.choice([None, ""])
    if column == "email":
        return f"{rng.choice('eEéÉ')}{rng.randrange(25)}@mail.example"
    return rng.choice(_TEXTS[column])


def _table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES.get(kind, pa.string()))
        for name, kind in spec.columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _add_arrival_columns(rng: Random, table: pa.Table) -> pa.Table:
    """Add an increasing ``arrival_id`` and a ``received_at`` that is sometimes out of order."""
    indices = range(len(table))
    day_offsets = [
        6 * index // len(table) + rng.choice([0, 0, 0, 0, -2, 3]) for index in indices
    ]
    timestamps = [
        datetime(2024, 1, 4, 23, 59, 59, 999999) + timedelta(day) for day in day_offsets
    ]
    table = table.add_column(0, "received_at", pa.array(timestamps, pa.timestamp("us")))
    return table.add_column(
        0, "arrival_id", pa.array([3 * index - 10 for index in indices])
    )


def _generate_landing_table(rng: Random, spec: TableSpec, count: int) -> pa.Table:
    columns = list(spec.columns)
    headers = {
        "a.csv": columns,
        "B.csv": [f" {column}\xa0" for column in reversed(columns)],
        "_c [1] 50%+.csv": [
            *columns[:-1],
            "a.b`c",
            columns[0].upper(),
            "file_name",
            "",
        ],
        "d.csv": [*columns, f"{columns[0]} "],
        "e/\N{GOTHIC LETTER AHSA}.csv": columns[1:],
    }
    files = {}
    for file_name, header in headers.items():
        files[file_name] = [_format_csv_record(rng, header)]
        files[file_name] += [
            _generate_csv_line(rng, header, row) for row in _rows(rng, spec, count)
        ]
    files["a.csv"].append(files["a.csv"][0])
    files["header_only.csv"] = ["unused,names"]
    files["no_good_line.csv"] = ["other,names", "1,2,3"]
    files["broken_header.csv"] = ['"open,quote', "1,2"]
    files["empty_header.csv"] = ["", "lone", "1,2"]
    lines = [
        {"file_name": file_name, "line_no": 3 + 2 * index, "line": line}
        for file_name, content in files.items()
        for index, line in enumerate(content)
    ]
    rng.shuffle(lines)
    return pa.Table.from_pylist(lines)


def _generate_csv_line(rng: Random, header: list[str], row: dict) -> str:
    values = []
    for column in header:
        value = row.get(column.strip(), rng.randrange(-128, 128))
        if value is None:
            value = rng.choice(["", "NA", " N/A", "NULL ", "null", "NaN", "None", "na"])
        elif column in row and rng.random() < 0.08:
            value = rng.choice(_EDGE_CASE_NUMBERS)
        values.append(f"{rng.choice(_PADDING)}{value}")
    line = _format_csv_record(rng, values)
    corrupted = [
        "",
        " ",
        line[: len(line) // 2],
        line + ",",
        f" {line}",
        line + '"',
        f'x"{line}',
    ]
    return rng.choice(corrupted) if rng.random() < 0.1 else line


def _format_csv_record(rng: Random, values: list[str]) -> str:
    def format_field(value: str) -> str:
        if rng.random() < 0.3 and not set(value) & set('",'):
            return value
        return '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, values))
