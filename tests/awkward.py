"""Small tables in which nearly every value is an edge case. All data is synthetic."""

import random
from datetime import date
from decimal import Decimal
from hashlib import md5
from pathlib import Path

from tests.tables import csv_text, delivered, write_tables
from tillhouse.feed import (
    FIELD_TYPES,
    FIELDS,
    SALE_FIELDS,
    STORE_FIELDS,
    SUPPLIER_FIELDS,
)
from tillhouse.model import LOOKUPS, PRODUCT_LOOKUPS

MISSING = [None, "", "  "]
TEXTS = [
    "Ash",
    " Ash ",
    "ash",
    "Ash\t",
    "Ash\N{NO-BREAK SPACE}",
    "Unknown",
    "unknown",
    "NULL",
    "7",
    "Ясень",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{DOG}",
    "\N{FULLWIDTH TILDE}",
    'say "hi", twice',
    "two\r\nlines\n",
    "back\\",
]
PARSABLE_VALUES = {
    "bigint": [
        "7",
        "007",
        "+7",
        " 7 ",
        "8",
        "10",
        "0",
        "-0",
        "-3",
        "9223372036854775807",
        "0" * 30 + "9",
    ],
    "int": ["1", "+2", "0", "-4", "2147483647", "-2147483648"],
    "decimal": [
        "1",
        "2.5",
        "0.005",
        "-0.005",
        "+03.14159",
        "99.994",
        "99.995",
        "999999999999.994",
    ],
    "date": [
        "5/7/2024",
        "05/07/2024",
        " 2/29/2024 ",
        "12/31/2022",
        "10/1/2022",
        "1/2/1999",
    ],
}
UNPARSABLE_VALUES = {
    "bigint": [
        "7.0",
        "#7",
        "7\t",
        "7\n",
        "1e2",
        "+",
        "9223372036854775808",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
    ],
    "int": ["2147483648", "1,000", "two", "- 1", "2 pcs", "2.5"],
    "decimal": [
        "1.",
        ".5",
        "$3",
        "1,299.50",
        "1,299",
        "1e3",
        "NaN",
        "999999999999.995",
    ],
    "date": [
        "2/30/2024",
        "2/29/2023",
        "13/1/2024",
        "0/1/2024",
        "2024-05-07",
        "5/7/24",
        "005/7/2024",
        "5/7/2024\n",
    ],
}
DAYS = [
    date(2021, 10, 5),
    date(2022, 9, 30),
    date(2022, 10, 1),
    date(2022, 12, 31),
    date(2023, 3, 31),
]


def _random_record(rng: random.Random) -> dict:
    record = {}
    for field in FIELDS:
        if field in FIELD_TYPES:
            base_type = FIELD_TYPES[field].partition("(")[0]
            is_parsable = rng.random() < (0.9 if field in SALE_FIELDS else 0.5)
            choices = (
                PARSABLE_VALUES[base_type]
                if is_parsable
                else UNPARSABLE_VALUES[base_type] + MISSING
            )
        elif field in (*STORE_FIELDS[:2], "supplier_name"):
            choices = [*MISSING, "Ash", " Ash", "ash", "Asch", "Ясень"]
        elif field in (*STORE_FIELDS, *SUPPLIER_FIELDS):
            choices = ["Ash"] * 12 + [*MISSING, "ash", "Elm"]
        else:
            choices = TEXTS + MISSING
        record[field] = rng.choice(choices)
    return record


def _build_feed_files(records: list[dict]) -> list[tuple]:
    header, body = csv_text([]), csv_text(records[:3])
    contents = [
        body,
        body,
        csv_text(records[3:9], "\r\n"),
        csv_text(records[9:12]).removesuffix("\n"),
        "\N{BYTE ORDER MARK}" + body.replace("id", '"id"', 1),
        body.replace(header, "any,other,header\n"),
        "",
        "\n",
        header,
        header.removesuffix("\n"),
        body + "\n",
        body + "," * 48,
        body + "," * 49,
        body + "," * 50,
        body + '"cut off',
        body + "," * 49 + 'in"si"de',
        body + "," * 49 + '"closed" early',
        'i"d' + body,
    ]
    return [
        (100 - 7 * index, f"till ({index}).csv", content)
        for index, content in enumerate(contents)
    ]


def _random_warehouse(rng: random.Random) -> dict:
    def pick_or_null(*values):
        return rng.choice([*values, *values, None])

    labels = [
        (name, label)
        for name in LOOKUPS
        for label in ("Ash", "Ash", " Ash ", "Elm", None)
    ]
    lookups = [
        (2 * index + 1, *member)
        for index, member in enumerate([*labels, ("brand", "Unknown")])
    ]

    def pick_lookup_id(name: str) -> int | None:
        """Pick a nullable id: usually from this lookup, else from any lookup or the next id a naive merge assigns."""
        member_ids = [member_id for member_id, lookup, _ in lookups if lookup == name]
        return pick_or_null(*member_ids, rng.choice(lookups)[0], lookups[-1][0] + 1)

    def pick_amount() -> Decimal | None:
        return pick_or_null(
            *map(Decimal, ("5.00", "5.00", "2.50", "-5.00", "0.00", "999999999999.99"))
        )

    ids, texts = range(1, 9), ("Ash", "Elm", "")
    common_key = md5("\x1e".join(["Ash"] * 7).encode()).hexdigest()
    date_ids = [int(f"{day:%Y%m%d}") for day in DAYS]
    sales = [
        (
            sale_id,
            pick_or_null(*date_ids, 5, 6, 20240507),
            pick_or_null(1, 1, 1, 2, 9),
            pick_or_null(*ids),
            pick_or_null(*ids[:6], 9),
            pick_or_null(1, 1, 1, 2, 9),
            pick_or_null(*ids[:6], 9),
            pick_or_null(1, 1, 2, 0, -1),
            pick_amount(),
            pick_amount(),
            pick_or_null(*range(300)),
        )
        for sale_id in range(1, 400)
    ]
    return {
        "wh_lookups": lookups,
        "wh_cities": [
            (n, pick_or_null(*texts), pick_or_null(*texts), pick_lookup_id("country"))
            for n in range(1, 30)
        ],
        "wh_dates": [
            *(
                (n, day, pick_or_null(day.year), pick_or_null(4), day.month, day.day)
                for n, day in zip(date_ids, DAYS)
            ),
            (5, DAYS[2], 1990, 1, 1, 1),
            (20240507, None),
        ],
        "wh_customers": [
            (
                n,
                pick_or_null(7, 0),
                "A",
                "B",
                30,
                None,
                "",
                "C",
                pick_or_null(*texts),
                pick_lookup_id("pet_type"),
                pick_lookup_id("pet_breed"),
            )
            for n in ids
        ],
        "wh_sellers": [
            (n, pick_or_null(7, 8), "A", "B", None, "", pick_or_null(*texts))
            for n in ids
        ],
        "wh_products": [
            (
                n,
                pick_or_null(7, 10),
                pick_or_null("Ball", "Unknown product"),
                pick_or_null("A ball"),
                None,
                pick_or_null(Decimal("4.50")),
                1,
                pick_or_null(*DAYS),
                pick_or_null(*DAYS),
                *map(pick_lookup_id, PRODUCT_LOOKUPS),
            )
            for n in ids
        ],
        "wh_stores": [
            (
                n,
                pick_or_null(common_key, ""),
                pick_or_null("Ash", "(unknown store)"),
                None,
                "",
                "",
                pick_or_null(*ids, 30),
            )
            for n in ids
        ],
        "wh_suppliers": [
            (
                n,
                pick_or_null(common_key, ""),
                pick_or_null("Ash", "(unnamed supplier)"),
                "",
                "",
                "",
                "",
                "",
                pick_or_null(*texts),
            )
            for n in ids
        ],
        "wh_sales": sales + sales[:20] + sales[:3],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    records = [_random_record(rng) for _ in range(300)]
    records += [
        *records[:5],
        records[0],
        dict.fromkeys(FIELDS),
        dict.fromkeys(FIELDS),
        dict.fromkeys(FIELDS, ""),
    ]
    row_ids = rng.sample(range(-50, 2**33), len(records))
    batches = [
        delivered(row_id, rng.choice([1, 2, 5]), **_random_record(rng))
        for row_id in range(200, 400)
    ]
    return write_tables(
        output_dir,
        feed_rows=[
            {"row_id": row_id} | record for row_id, record in zip(row_ids, records)
        ],
        feed_batches=batches + batches[::7],
        feed_files=_build_feed_files(records),
        **_random_warehouse(rng),
    )
