"""A small dataset of edge cases. Every row is synthetic, including the corrupted text.

Each table is skewed so that one hot key accounts for a third of its rows. Nulls, empty strings
and exact duplicates appear throughout.
"""

import csv
import io
from collections.abc import Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet

from shelfwash import schemas
from tests.support import create_arrow_table, at

SCHEMAS = {
    **{f"raw_{source}": schema for source, schema in schemas.RAW_SCHEMAS.items()},
    **{f"{source}_csv": schemas.CSV_RECORDS for source in schemas.RAW_SCHEMAS},
    "country_spellings": schemas.COUNTRY_SPELLINGS,
    "author_credits": schemas.AUTHOR_CREDITS,
    "book_feed": schemas.BOOK_FEED,
    "user_feed": schemas.USER_FEED,
    "rating_feed": schemas.RATING_FEED,
}

ISBNS = [
    "0306406152",
    "0-306-40615-2",
    "306406152",
    "9780306406157",
    "9780306406158",
    "080442957X",
    "080442957x",
    " 080442957X",
    "0306406153",
    "9791090636071",
    "NOCODE",
    "",
    " ",
    "📘",
    "ｆ",
    None,
    *(f"{number:010}" for number in range(1, 25)),
]
UNLISTED_ISBNS = [
    "0 306 40615 2",
    "978-0-8044-2957-3",
    *(f"new-{number}" for number in range(12)),
]
TITLES = [
    "Tides",
    "TIDES",
    "CafÃ© NiÃ±o",
    "PÃ?Â¨re dÃ?Â©jÃ?Â",
    "CrÃ¨me SÃO perí²",
    'Tides\\";Kim Ito"',
    'a";b";c',
    '";',
    '"',
    "\\",
    "A &amp;amp; B &lt;",
    "Up/Down / Out",
    "  two\nlines\t here\x0b",
    "a\r\nb\r",
    "no\xa0break",
    "Ãé mixed",
    "Ã© ж",
    "#1, 📘",
    " ",
    "",
    None,
]
AUTHORS = [
    "Kim Ito",
    "KIM  ITO",
    "Ito, Kim",
    "K. Ito",
    'Kim Ito"',
    "RenÃ©e Roy",
    "RenÃ?Â©e Roy",
    "1999",
    "2005",
    "1999 ",
    "1999\n",
    "١٩٩٩",
    ".",
    "\t",
    "",
    None,
]
YEARS = [
    "1985",
    "1994",
    "1995",
    "2000",
    "2001",
    "0",
    "-5",
    "+1990",
    " 2010\t",
    "01999",
    "1999.0",
    "1799",
    "1800",
    "2029",
    "2030",
    "2147483647",
    "-2147483648",
    "2147483648",
    "n.d.",
    "",
    None,
]
PUBLISHERS = ["Acme", "acme", "Bolt, Ltd.", " Cask ", "", None]
URLS = ["s", "m", " l", "", None]
USER_IDS = [*range(1, 40), -5, 0, 2**63 - 1, -(2**63), None]
LOCATIONS = [
    "oldtown, north, aland",
    "oldtown, north, B.L.",
    "oldtown, north,",
    "oldtown, alnd",
    "nyc,ny,bl",
    "12 high st, newport, south, aland",
    "5 rue neuve, newport, éire",
    "101 newport, aland",
    "aland",
    "n/a, none, eire",
    ' winston-salem , nc, \\"aland\\"',
    "la  paz,\t\n, bl\t",
    "o'x, y, zzzzzzzzz",
    "montrÃ©al, north, aland",
    "ÉVORA, ÉIRE",
    ",",
    " ",
    "",
    None,
]
AGES = [
    "25",
    "34.0",
    "44.9",
    "45",
    "4.9",
    "5",
    "100.0",
    "101",
    "-0.5",
    "-3",
    " 30.0 ",
    "2.7e1",
    "3e19",
    "29.99999999",
    "NaN",
    "Infinity",
    "old",
    "",
    None,
]
RATINGS = [0, 0, 0, *range(1, 11), 8, 9, 11, -1, None]
COUNTRY_ALIASES = [
    ("Aland", "Aland"),
    ("ALAND", "Aaland"),
    ("b.l.", "BL"),
    ("bl", "BL"),
    ("Éire", "Éire"),
]
CSV_FIELD_VALUES = [
    "7",
    "+7",
    "-0",
    "007",
    " 7",
    "7.5",
    "7.",
    "1e5",
    "2147483648",
    "9223372036854775808",
    "u12",
    "NaN",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\",
    "#",
    "",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    choice = rng.choice

    def skewed_choice(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def make_book(isbns: list) -> tuple:
        details = (
            choice(TITLES),
            skewed_choice(AUTHORS),
            choice(YEARS),
            skewed_choice(PUBLISHERS),
        )
        return (
            skewed_choice(isbns),
            *details,
            choice(URLS),
            choice(URLS),
            choice(URLS),
        )

    def make_user(ids: list) -> tuple:
        return (skewed_choice(ids), skewed_choice(LOCATIONS), choice(AGES))

    def make_rating() -> tuple:
        return (
            skewed_choice([*USER_IDS, 77, 78]),
            skewed_choice(ISBNS + UNLISTED_ISBNS),
            choice(RATINGS),
        )

    def add_duplicates_and_null_row(rows: list[tuple]) -> list[tuple]:
        return [*rows, *[rows[0]] * 20, (None,) * len(rows[0])]

    def make_feed(rows: list[tuple]) -> list[tuple]:
        """Build feed events at half-hour intervals around a daylight saving change to force timestamp ties."""
        hours = [choice([0, 23, 72, 73, 140, 147]) + choice(range(6)) / 2 for _ in rows]
        events = list(zip(rows, hours))
        events += rng.sample(events, len(events) // 10)
        rng.shuffle(events)
        return [
            (
                feed_id,
                *row,
                at(hours=hour) if feed_id % 13 else None,
                at(hours=int(hour) + delay),
            )
            for feed_id, (row, hour) in enumerate(events)
            for delay in [choice([-1, 0, 1, 1, 1, 24, 25, 72, 160])]
        ]

    def make_csv_records(num_columns: int) -> list[tuple]:
        field_counts = [num_columns] * 4 + [1, num_columns - 1, num_columns + 2]
        records = [
            _format_csv_record(
                [skewed_choice(CSV_FIELD_VALUES) for _ in range(choice(field_counts))]
            )
            for _ in range(60)
        ]
        return list(
            enumerate(
                [*records, records[0], "," * (num_columns - 1), "", '"7","7","7"']
            )
        )

    return {
        "raw_books": add_duplicates_and_null_row(
            [make_book(ISBNS) for _ in range(120)]
        ),
        "raw_users": add_duplicates_and_null_row(
            [make_user(USER_IDS) for _ in range(120)]
        ),
        "raw_ratings": add_duplicates_and_null_row([make_rating() for _ in range(900)]),
        "country_spellings": COUNTRY_ALIASES,
        "book_feed": make_feed(
            [make_book(ISBNS[:20] + UNLISTED_ISBNS) for _ in range(70)]
        ),
        "user_feed": make_feed([make_user([*USER_IDS, 77]) for _ in range(120)]),
        "rating_feed": make_feed([make_rating() for _ in range(400)]),
        **{
            f"{source}_csv": make_csv_records(len(schema))
            for source, schema in schemas.RAW_SCHEMAS.items()
        },
        "author_credits": [
            (n, skewed_choice(AUTHORS), choice(TITLES), choice(PUBLISHERS))
            for n in range(90)
        ],
    }


def write(tables: Mapping[str, list[tuple]], folder: Path) -> str:
    """Write the dataset as Parquet files. Tables missing from `tables` are written with no rows."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(tables.get(name, []), schema)
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _format_csv_record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    return buffer.getvalue().removesuffix("\n")
