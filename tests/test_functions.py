"""Tests for key, number, date and rule functions against hand-computed values."""

from __future__ import annotations

import math
import re
import sys
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import keys, rules
from starmart.functions.dates import calendar_parts, epoch_seconds, utc_date
from starmart.functions.numbers import parse_double, parse_long
from starmart.functions.text import (
    ACCENTED_LETTERS,
    LIGATURES,
    ascii_key,
    blank_to_null,
    first_tag,
    tag_key,
)
from tests.support import assert_same_rows, columns, tuples

INPUT_COLUMN = "given"


def assert_function_outputs(spark, function, cases: dict) -> None:
    expected_df = columns(spark, given=cases.keys(), result=cases.values())
    assert_same_rows(
        expected_df.select(INPUT_COLUMN, function(F.col(INPUT_COLUMN))), expected_df
    )


def test_blank_to_null_trims_only_ascii_spaces(spark):
    assert_function_outputs(
        spark,
        blank_to_null,
        {" a b ": "a b", "  ": None, "": None, None: None, "\ta\xa0": "\ta\xa0"},
    )


def test_first_tag_may_be_empty(spark):
    assert_function_outputs(
        spark, first_tag, {"en:a,en:b": "en:a", "en:a": "en:a", ",en:b": "", None: None}
    )


def test_ascii_keys(spark):
    cases = {
        "Œuf & Co": "oeuf co",
        "  STRAßE\t\n9 ": "strasse 9",
        "two  spaces": "two spaces",
        "İçecek": "icecek",
        "Café\xa0Bar": "cafebar",
        "Škoda": "koda",
        "a,b": "ab",
        "en:A_b-c\n": "en:a_b-c",
        "Пиво": "",
        None: None,
    }
    assert_function_outputs(spark, ascii_key, cases)
    assert_function_outputs(spark, lambda text: ascii_key(ascii_key(text)), cases)


def test_keys_match_python_reference_for_each_character(spark):
    translation_table = str.maketrans(
        {c: base for base, variants in ACCENTED_LETTERS.items() for c in variants}
        | LIGATURES
    )
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 8)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [f"a{character}b" for character in characters]
    actual = tuples(
        columns(spark, given=texts).select(
            INPUT_COLUMN, ascii_key(INPUT_COLUMN), tag_key(INPUT_COLUMN)
        )
    )
    for text, key, tag in actual:
        tokens = re.sub(
            r"[^a-z0-9:_\s-]",
            "",
            text.lower().translate(translation_table),
            flags=re.ASCII,
        ).split()
        assert (key, tag) == (" ".join(tokens), "".join(tokens)), text


def test_brand_keys_have_two_to_255_characters(spark):
    assert_function_outputs(
        spark,
        keys.brand_key,
        {"Ab": "ab", "X!": None, "Пиво": None, "ß": "ss", "ß" * 200: "s" * 255},
    )


def test_category_codes_have_four_to_255_characters(spark):
    cases = {
        "en:Soft cheese": "en:softcheese",
        "en:x": "en:x",
        "en: ": None,
        "": None,
        "c" * 300: "c" * 255,
    }
    assert_function_outputs(spark, keys.category_code, cases)


def test_country_codes_require_language_prefix_and_name(spark):
    valid = {
        "EN: North Vale": "en:northvale",
        "fr:côte-7": "fr:cote-7",
        "en:" + "k" * 61 + "_": "en:" + "k" * 61,
    }
    assert_function_outputs(
        spark,
        keys.country_code,
        valid | dict.fromkeys(["Vale", "fr:", "world:x", "en:a_b", "", None]),
    )


def test_parse_long(spark):
    valid = {"12": 12, " -1\t": -1, "+007": 7, str(2**63 - 1): 2**63 - 1}
    assert_function_outputs(
        spark,
        parse_long,
        valid | dict.fromkeys(["1.7", "1e9", "", "soon", str(2**63), "\x011", "١٢"]),
    )


def test_parse_double(spark):
    valid = {
        "1.5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        " 1.2e+01\n": 12.0,
        "nAn": math.nan,
        "-INF": -math.inf,
    }
    invalid = [
        "12,5",
        "3 g",
        "<0.5",
        "traces",
        "",
        ".",
        "1.2.3",
        "3d",
        "0x1p3",
        "-NaN",
        "5\xa0",
    ]
    assert_function_outputs(spark, parse_double, valid | dict.fromkeys(invalid))


def test_utc_date_ignores_session_time_zone(cluster):
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        1_609_459_200: date(2021, 1, 1),
        1_609_459_200_000: None,
    }
    assert_function_outputs(
        cluster,
        utc_date,
        cases | {253_402_300_799: date(9999, 12, 31), 253_402_300_800: None},
    )


def test_epoch_seconds_round_down_and_ignore_daylight_saving(cluster):
    def to_epoch_seconds(text: Column) -> Column:
        return epoch_seconds(text.cast("timestamp_ntz"))

    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    expected = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds())
    assert_function_outputs(
        cluster,
        to_epoch_seconds,
        {"1969-12-31 23:59:59.5": -1, str(dst_gap_time): expected},
    )


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    new_year_df = columns(spark, given=[date(2021, 1, 1)]).withColumns(
        calendar_parts(INPUT_COLUMN)
    )
    assert tuples(new_year_df.drop(INPUT_COLUMN)) == [(2021, 1, 1, 53)]


def test_anomaly_rules_accept_boundary_values_and_nulls_but_flag_nan(spark):
    cases = [
        (100.0, 25.0, 10.0, False),
        (0.0, 2.0, 1.0, False),
        (0.0, 3.0, 1.0, False),
        (None, None, None, False),
        (1.0, 5.0, 0.0, False),
        (1.0, 5.0, -1.0, False),
        (100.1, None, None, True),
        (-0.1, None, None, True),
        (math.nan, None, None, True),
        (None, 25.1, None, True),
        (None, 3.1, 1.0, True),
        (None, 1.9, 1.0, True),
        (None, 1.0, math.nan, True),
    ]
    products_df = columns(
        spark,
        **dict(zip(["sugars_100g", "salt_100g", "sodium_100g", "wanted"], zip(*cases))),
    )
    flags = set(tuples(products_df.select("wanted", rules.issues_json())))
    assert flags == {(False, '{"anomaly":false}'), (True, '{"anomaly":true}')}
