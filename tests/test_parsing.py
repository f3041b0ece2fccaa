"""Test string cleaning, type parsing and key generation against plain Python. The malformed values are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from hashlib import md5

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.awkward import MISSING, PARSABLE_VALUES, TEXTS, UNPARSABLE_VALUES
from tests.sessions import new_session_with_conf
from tests.tables import make_df, staged
from tillhouse.functions.keys import (
    date_key,
    date_from_key,
    fingerprint,
    store_key,
    supplier_key,
)
from tillhouse.functions.parsing import cleaned, parse_as

TYPES = ("int", "bigint", "decimal(14,2)", "decimal(10,3)", "decimal(4,2)", "date")
EDGE_CASES = [
    *MISSING,
    *TEXTS,
    *sum(PARSABLE_VALUES.values(), []),
    *sum(UNPARSABLE_VALUES.values(), []),
    "1/1/0000",
    "1/1/0001",
]
NEARLY_PARSABLE_TEXTS = st.from_regex(
    r" ?[+-]?[0-9]{0,21}(\.[0-9]{0,45})? ?|[0-9]{1,2}/[0-9]{1,3}/[0-9]{4}",
    fullmatch=True,
)


def parse_in_python(text: str | None, sql_type: str):
    text = (text or "").strip(" ")
    if sql_type == "date":
        parts = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        try:
            return parts and date(int(parts[3]), int(parts[1]), int(parts[2]))
        except ValueError:
            return None
    if sql_type.endswith("int"):
        limit = 2**63 if sql_type == "bigint" else 2**31
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    precision, scale = map(int, re.findall(r"\d+", sql_type))
    number = Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=100)
    )
    return number if abs(number) < 10 ** (precision - scale) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NEARLY_PARSABLE_TEXTS, min_size=40, max_size=80))
@example(texts=EDGE_CASES)
def test_parse_as_matches_python_reference(spark, ansi, texts):
    df = make_df(
        new_session_with_conf(spark, {"spark.sql.ansi.enabled": ansi}),
        "text string",
        [(text,) for text in texts],
    )
    for text, *values in df.select(
        "text", *(parse_as("text", sql_type) for sql_type in TYPES)
    ).collect():
        assert values == [parse_in_python(text, sql_type) for sql_type in TYPES], repr(
            text
        )


def test_cleaning_trims_only_leading_and_trailing_spaces(spark):
    texts = [None, "", "   ", " a b ", "\ta", "a\N{NO-BREAK SPACE}"]
    cleaned_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        cleaned("text"), cleaned("text", "?")
    )
    assert list(zip(*cleaned_df.collect())) == [
        (None, None, None, "a b", *texts[4:]),
        ("?", "?", "?", "a b", *texts[4:]),
    ]


def compute_keys(spark, key_fn, *rows: dict) -> list[str]:
    return [
        key
        for (key,) in make_df(spark, "feed_rows", [staged(1, **row) for row in rows])
        .select(key_fn())
        .collect()
    ]


def test_store_key_is_md5_of_trimmed_fields(spark):
    (key,) = compute_keys(
        spark,
        store_key,
        {"store_name": " Ёж ", "store_location": "", "store_phone": "1"},
    )
    assert (
        key
        == md5(
            "\x1e".join(["Ёж", "", "Ashby", "", "Northland", "1", ""]).encode()
        ).hexdigest()
    )


def test_store_key_distinguishes_null_from_empty_name(spark):
    null_key, empty_key, spaces_key = compute_keys(
        spark, store_key, {"store_name": None}, {"store_name": ""}, {"store_name": " "}
    )
    assert null_key != empty_key == spaces_key


def test_store_key_collides_for_name_only_and_location_only_rows(spark):
    name_key, location_key = compute_keys(
        spark,
        store_key,
        {"store_name": "A"},
        {"store_name": None, "store_location": "A"},
    )
    assert name_key == location_key


def test_supplier_key_treats_all_missing_values_as_equal(spark):
    assert (
        len(
            set(
                compute_keys(
                    spark, supplier_key, *({"supplier_name": text} for text in MISSING)
                )
            )
        )
        == 1
    )


def test_date_key_round_trips(spark):
    days = [date(1999, 1, 2), date(2024, 2, 29), date(9999, 12, 31)]
    keys_df = make_df(spark, "day date", [(day,) for day in days]).select(
        date_key("day").alias("id")
    )
    assert keys_df.select("id", date_from_key("id")).collect() == list(
        zip([19990102, 20240229, 99991231], days)
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
        ("a", '","'),
    ]
    assert make_df(spark, "x string, y string", rows).select(
        fingerprint("x", "y")
    ).distinct().count() == len(rows)
