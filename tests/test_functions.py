"""Tests for cell-level functions against handwritten cases and plain Python. Malformed values are synthetic."""

import math
import random
import sys
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.functions.cells import is_missing, to_count, to_id, to_number
from reelhouse.functions.dates import (
    day_first_date,
    has_date_shape,
    iso_date,
    month_first_date,
    release_decade,
)
from reelhouse.functions.money import format_dollars, whole_dollars
from reelhouse.functions.record_lists import RECORDS_TYPE, format_records
from reelhouse.functions.spelling import (
    respell_amount,
    respell_date,
    respell_id,
    respell_rating,
    respell_votes,
)
from reelhouse.operators.nesting import with_parsed_records
from tests.helpers import evaluate, collect_sorted_rows


def identity_mapping(*values: str | None) -> dict:
    return dict(zip(values, values))


CASES = {
    is_missing: {
        None: True,
        "": True,
        "NA": True,
        "#N/A N/A": True,
        "-1.#QNAN": True,
        "na": False,
        " ": False,
    },
    to_id: {
        "007": 7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [str(2**63), "+7", "-7", " 7", "7\n", "7.0", "７", "[]", "", None]
        ),
    },
    to_number: {
        "12": 12.0,
        " 12. ": 12.0,
        "-.5": -0.5,
        "+1.5E+07": 1.5e7,
        "1e-999": 0.0,
        **dict.fromkeys(
            [
                "7,5",
                "$5",
                "inf",
                "NaN",
                "1e999",
                "1d",
                "0x10",
                "1_000",
                ".",
                "1e",
                "\t1",
                "1\n",
                None,
            ]
        ),
    },
    to_count: {
        "600.9": 600,
        "-0.9": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
    },
    has_date_shape: {
        "99/99/9999": True,
        "on 01/02/20034": True,
        "٠١/٠٢/٢٠٠٣": True,
        "1/2/2003": False,
        "x": False,
    },
    day_first_date: {
        "29/02/2000": date(2000, 2, 29),
        "01/01/1600": date(1600, 1, 1),
        **dict.fromkeys(
            [
                "29/02/1900",
                "31/04/2001",
                "31/12/1599",
                "12/31/1999",
                "01/02/2003 ",
                "01/02/2003\n",
            ]
        ),
    },
    month_first_date: {"12/31/1999": date(1999, 12, 31), "31/12/1999": None},
    iso_date: {"1999-05-06": date(1999, 5, 6), "1999-5-6": None, "1999": None},
    release_decade: {"31/12/1999": 1990, "01/01/2000": 2000, "99/99/9999": None},
    whole_dollars: {
        "$-12.99": -12,
        "$-0.50": 0,
        "$1,234,567.89": 1234567,
        " $ +7 apples": 7,
        "n/a": 0,
        "$" + "9" * 30: 2**63 - 1,
        "$-" + "9" * 30: -(2**63),
    },
    respell_id: {
        " 12 ": "12",
        "12.00": "12",
        **identity_mapping("12.5", "-12", "1 2", "12\n", None),
    },
    respell_amount: {
        "$5": "5",
        "1,250,000.50": "1250000.50",
        **identity_mapping("7,5", "1,25,000", "$", "5$", None),
    },
    respell_rating: {
        "7,5": "7.5",
        "10,00": "10.00",
        **identity_mapping("1,250", "7.5", ",5", None),
    },
    respell_votes: {
        "1 vote": "1",
        "12 votes": "12",
        **identity_mapping("votes", "1.2k votes", None),
    },
    respell_date: {
        "1999-05-06": "06/05/1999",
        "13/02/2003 10:00:00": "13/02/2003",
        **identity_mapping(
            "1999-02-30", "1999", "02/13/2003 10:00:00", "13/02/2003 (TV)", None
        ),
    },
}

RECORD_LISTS = {
    "[{'id': 1, 'name': \"Kid's\"}, {'id': 1, 'name': ''}]": [(1, "Kid's"), (1, "")],
    "[{'id': 1, 'name': \"'name': 'x'\"}]": [(1, "'name': 'x'")],
    "[{'id': 1, 'name': \"a'}, {'id': 2, 'name': 'b\"}]": [
        (1, "a'}, {'id': 2, 'name': 'b")
    ],
    "[{'name': 'A\\xe9', 'more': {'id': [2, None]}, \"id\": '061'},]": [(61, "Aé")],
    " ({'id': -1, 'name': None},) ": [(-1, None)],
    "[{'id': 1, 'name': '\\ud83c\\udfac \\d'}]": [(1, "🎬 \\d")],
    f"[{{'id': {2**63 - 1}, 'name': 'A'}}]": [(2**63 - 1, "A")],
    "[]": [],
    "[ ]": [],
    **dict.fromkeys(
        [
            None,
            "junk",
            "[1]",
            "('')",
            "[{'id': 1}]",
            "[{'id': 1, 'name': null}]",
            "[{'id': True, 'name': 'A'}]",
            "[{'id': 1.0, 'name': 'A'}]",
            "[{'id': 1, 'name': 2}]",
            f"[{{'id': {2**63}, 'name': 'A'}}]",
            "{'id': 1, 'name': 'A'}",
            "[{'id': 1, 'name': 'A'}] tail",
            "[{'id': 1, 'name': 'A'}, {'id':",
            "[" * 5000 + "]" * 5000,
        ]
    ),
}

records = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1), st.none() | st.text("ab '\"\\\n\r{}:,é🎬")
    ),
    max_size=4,
)


def parse(spark, texts: list) -> list:
    cells_df = spark.createDataFrame(list(enumerate(texts)), "place int, cell string")
    return [
        parsed
        for _, parsed in collect_sorted_rows(
            with_parsed_records(cells_df, "cell"), "place", "records"
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases(spark, configure, function, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_format_dollars_matches_python_across_magnitudes_and_rounding_ties(spark):
    rng = random.Random(1)
    integer_parts = (0, 2, 999, 10**9, 10**12, 10**14)
    ties = [
        integer_part + thousandths / 1000
        for integer_part in integer_parts
        for thousandths in range(5, 1000, 10)
    ]
    samples = [
        rng.uniform(1, 10) * 10.0**exponent
        for exponent in range(-5, 36)
        for _ in range(40)
    ]
    samples += [
        rng.uniform(1, 10) * 10.0**exponent for exponent in range(36, 308, 7)
    ] + [sys.float_info.max]
    thresholds = (0.005, 1e13, 1e18, 2.0**60, 2.0**63, 1e23, 1e37, 2.0**200, 2.0**1023)
    boundary_values = [
        math.nextafter(threshold, toward)
        for threshold in thresholds
        for toward in (0, threshold, math.inf)
    ]
    amounts = [
        sign * amount for amount in ties + samples + boundary_values for sign in (1, -1)
    ]
    assert evaluate(spark, format_dollars, amounts, "double") == [
        f"${amount:,.2f}" for amount in amounts
    ]


def test_format_dollars_returns_null_for_non_finite_or_null_amounts(spark):
    assert (
        evaluate(spark, format_dollars, [math.inf, -math.inf, math.nan, None], "double")
        == [None] * 4
    )


def test_parses_record_lists(spark):
    assert dict(zip(RECORD_LISTS, parse(spark, list(RECORD_LISTS)))) == RECORD_LISTS


def test_parses_long_record_list_without_truncation(spark):
    expected = [(key, f"Name {key}") for key in range(20_000)]
    assert parse(
        spark, [repr([{"id": key, "name": name} for key, name in expected])]
    ) == [expected]


@given(lists=st.lists(records, min_size=20, max_size=40))
def test_record_lists_serialized_by_python_or_spark_round_trip(spark, lists):
    python_serialized = [
        repr([{"id": key, "name": name} for key, name in entries]) for entries in lists
    ]
    spark_serialized = evaluate(spark, format_records, lists, RECORDS_TYPE)
    assert parse(spark, python_serialized + spark_serialized) == lists + lists
