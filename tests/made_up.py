"""Synthetic source data for tests. Values are drawn from small pools to force duplicates and key collisions."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

from tierhouse import schemas
from tierhouse.schemas import FEEDS
from tierhouse.sources.layers import CSV_LINES

_CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "kn1",
    " KN2",
    *(f"KN{number}" for number in range(1, 25)),
]
_PRODUCT_NUMBERS = ["AA-1", "AA-2", "BB-1", "BB-2", "CC-1", "Ü-1", "😀", "～"]
_DAYS = [
    None,
    date(2020, 2, 29),
    date(2023, 1, 1),
    date(2023, 1, 2),
    date(2025, 6, 30),
    date(2026, 1, 1),
]
_VALID_DATES = [
    20201231,
    20221231,
    20230101,
    20230102,
    20240105,
    20240229,
    20250630,
    20250701,
    20251231,
    20260101,
]
_RAW_DATES = [
    *_VALID_DATES * 3,
    None,
    0,
    -2024010,
    5489,
    202401011,
    20230229,
    20231301,
    99999999,
    18990101,
    20991231,
]
_AMOUNTS = [None, 0, -7, 1, 10, 10, 10, 20, 20, 25, 60]
_EXTRACT_DAYS = [date(2026, 1, day) for day in (1, 2, 14, 15, 28)]

_VALUE_POOLS = {
    schemas.CUSTOMERS: [
        [None, -5, 2**40, *[1] * 14, *range(2, 28)],
        _CUSTOMER_NUMBERS,
        [None, "", "  ", "Ada", " Ada ", "Ada\t", "Zoë"],
        [None, "Quill", "Quill ", "QUILL", '"Q"'],
        [None, "M", " s ", "x"],
        [None, "M", "f", " F", ""],
        _DAYS,
    ],
    schemas.PRODUCTS: [
        [None, *range(1, 40)],
        [
            None,
            "SH",
            " SH-TP-AA-1",
            "BK-RD-AA-2",
            *["SH-TP-AA-1"] * 6,
            "ZZ-ZZ-CC-1",
            "BK-RD-BB-1",
            "BK-RD-BB-2 ",
        ]
        + [f"SH-TP-{number}" for number in _PRODUCT_NUMBERS[1:]],
        [None, "Tent", " Tent", "Road Bike "],
        [None, 0, -3, 4, 15],
        [None, "M ", "r", "S", "T", "?"],
        _DAYS,
        _DAYS,
    ],
    schemas.SALES: [
        [None, "so2", *["SO1"] * 25, *(f"SO{number}" for number in range(2, 50))],
        [None, "", "aa-1 ", "NEW-1", *["AA-1"] * 4, *_PRODUCT_NUMBERS],
        [None, 99, 2**40, *[1] * 15, *range(2, 32)],
        _RAW_DATES,
        _RAW_DATES,
        _RAW_DATES,
        [*_AMOUNTS, -(2**31)],
        [None, 0, -1, 1, 1, 1, 2, 2, 2, 70_000],
        [*_AMOUNTS, 2**31 - 1],
    ],
    schemas.ERP_CUSTOMERS: [
        [*_CUSTOMER_NUMBERS, "NASKN1", "NASKN3", "NASNASKN4", "nasKN5", "NAS"],
        [
            None,
            date(1923, 12, 31),
            date(1924, 1, 1),
            date(1980, 2, 29),
            date(2026, 1, 1),
            date(2026, 1, 2),
        ],
        [None, "", " ", "m", " F ", "Male", " Male ", "Female"],
    ],
    schemas.ERP_LOCATIONS: [
        [*_CUSTOMER_NUMBERS, "KN-1", "K-N-6", "-"],
        [None, "", "  ", "us", " USA", "DE", "Germany ", "U.S.", " chile", "Chile"],
    ],
    schemas.CATEGORIES: [
        [None, "SH_TP", "SH_TP", "BK_RD", "bk_rd"],
        [None, "Shelter", "Bikes "],
        [None, " Tarps", "Road"],
        [None, "Yes", "no "],
    ],
}
_ROW_COUNTS = {
    schemas.CUSTOMERS: 120,
    schemas.PRODUCTS: 60,
    schemas.SALES: 400,
    schemas.ERP_CUSTOMERS: 40,
    schemas.ERP_LOCATIONS: 40,
    schemas.CATEGORIES: 5,
}
# Keys that appear only in the daily extracts, indexed by column position.
_NEW_KEYS = {
    schemas.CUSTOMERS: {0: [28, 29, 30]},
    schemas.PRODUCTS: {0: range(40, 50), 1: ["SH-TP-NEW-1"]},
    schemas.SALES: {0: [f"SO{number}" for number in range(50, 70)]},
}
_MALFORMED_FIELDS = [
    "x",
    "1.5",
    " 1",
    "2147483648",
    "9" * 20,
    "2023-02-30",
    "2023-1-1",
    "w" * 51,
    "a,b",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table in an extract."""
    rng, tables = Random(seed), {}
    for name, feed in FEEDS.items():
        tables[name] = _generate_rows(rng, _VALUE_POOLS[name], _ROW_COUNTS[name])
        if feed.updates:
            pools = [
                [*pool, *_NEW_KEYS[name].get(i, ())]
                for i, pool in enumerate(_VALUE_POOLS[name])
            ]
            tables[feed.updates] = _generate_rows(
                rng, [*pools, _EXTRACT_DAYS], _ROW_COUNTS[name] // 3
            )
    tables[CSV_LINES] = [
        line for name in FEEDS for line in _generate_csv_lines(rng, name, tables[name])
    ]
    tables[CSV_LINES].append(("other_feed", "other.csv", 2, "ignored"))
    return tables


def csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def write_csv_files(source_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a well-formed CSV file for each feed at the path the loader expects."""
    for name, feed in FEEDS.items():
        path = source_dir / feed.files.replace("*", "")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join(map(csv_line, [feed.columns, *tables.get(name, ())])),
            encoding="utf-8",
        )
    return str(source_dir)


def _generate_rows(rng: Random, pools: list, count: int) -> list[tuple]:
    rows = [tuple(map(rng.choice, pools)) for _ in range(count)]
    return rows + rng.choices(rows, k=count // 8)


def _generate_csv_lines(rng: Random, table: str, rows: list[tuple]) -> list[tuple]:
    """Generate lines for two CSV files, one with CRLF line endings, corrupting about 5% of the rows."""
    lines = []
    for part, line_end in enumerate(["", "\r"]):
        texts = [csv_line(FEEDS[table].columns), ""]
        for row in rows[part::2]:
            fields = list(row)
            if rng.random() < 0.05:
                fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
            texts.append(csv_line(fields))
        file_name = FEEDS[table].files.replace("*", f"_{part}")
        lines += [
            (table, file_name, line_no, text + line_end)
            for line_no, text in enumerate(texts, start=1)
        ]
    return lines
