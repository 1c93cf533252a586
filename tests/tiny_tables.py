"""A synthetic dataset small enough to calculate each job's expected output by hand."""

from __future__ import annotations

from datetime import date

from tests.support import make_edit

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))
_FRIDAY, _MONDAY = "1609459200", "1609718400"


def _make_rows(column_names: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names. Omitted trailing columns are written as null."""
    return [dict(zip(column_names.split(), row)) for row in rows]


_JAM = {
    "product_name": "Jam",
    "brands": "Sunny",
    "categories_tags": "en:food,en:jam",
    "countries_tags": "en:vale",
}
_JAM_NEAR_DUPLICATE = {
    "code": "01",
    "product_name": "JAM",
    "brands": "SUNNY",
    "last_modified_t": _FRIDAY,
    "salt_100g": "3 g",
}
_SOUP = {
    "product_name_fr": "Soupe",
    "brands": "Sonny",
    "categories_tags": "en:soup",
    "countries_tags": "Hill,en:hill",
}
_SALTY = {"salt_100g": "1", "sodium_100g": "1", "nova_group": "x" * 17}

TINY_TABLES = {
    "product_export": [
        {
            "row_id": 1,
            "code": "1",
            **_JAM,
            "countries": "Vale",
            "last_modified_t": _FRIDAY,
            "fat_100g": "2",
        },
        {
            "row_id": 2,
            "code": " 1",
            **_JAM,
            "countries": "VALE,Hill",
            "last_modified_t": _MONDAY,
            "sugars_100g": "120",
        },
        {"row_id": 3, **_JAM_NEAR_DUPLICATE, "nutriscore_grade": "a"},
        {"row_id": 4, **_JAM_NEAR_DUPLICATE, "nutriscore_grade": "b"},
        {"row_id": 5, "code": "2", **_SOUP, **_SALTY, "last_modified_t": _FRIDAY},
        {"row_id": 6, "code": "2", "last_modified_t": _MONDAY},
        {"row_id": 7, "code": " ", "brands": "Œuf & Co"},
    ],
    "export_lines": [
        {"file_name": "a.tsv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(
            [" ", "code\tcountries", "1\tVale", "2", '3\t"torn\tline', "4\t\t"]
        )
    ],
    "product_edits": [
        *[make_edit(1, product_name="Jelly", last_modified_t=_MONDAY)] * 2,
        make_edit(2, last_modified_t=_FRIDAY, salt_100g="30"),
        make_edit(3, code=""),
    ],
    "mart_brand": _make_rows(
        "brand_id brand_name brand_key",
        (1, "Sunny", "sunny"),
        (2, "Moon", "moon"),
        (3, "Moon", "moon 2"),
    ),
    "mart_country": _make_rows(
        "country_id country_code", (1, "en:vale"), (2, "en:hill")
    ),
    "mart_category": _make_rows("category_id category_code", (1, "en:food")),
    "mart_time": _make_rows(
        "time_id date_value", (1, JANUARY), (2, FEBRUARY), (3, MARCH)
    ),
    "mart_product": _make_rows(
        "product_id product_code product_name brand_id country_id category_id time_id "
        "nutriscore_grade sugars_100g salt_100g sodium_100g",
        (1, "1", "Jam", 1, 1, 1, 1, "d", 40.0, 1.0),
        (2, "7", "Tea", 2, 1, 1, None, "e", 10.0, 1.0, 400.0),
        (3, "8", None, 3, 1, None, 2, "e", 150.0),
        (4, "9", "Nut", 9, 2, None, None, "g" * 11, 10.0),
    ),
    "product_versions": _make_rows(
        "product_sk code is_current product_name brand_sk primary_category_sk country_sk effective_from effective_to",
        (1, "1", False, "Jam", 1, 1, 1, JANUARY, date(2021, 1, 20)),
        (2, "1", True, "Jam", 2, 1, 1, date(2021, 2, 15)),
        (3, "1", True),
    ),
    "nutrition_snapshots": _make_rows(
        "fact_id product_sk time_sk sugars_100g",
        (1, 1, 1, 40.0),
        (2, 1, 1, 40.0),
        (3, 1, 3, 30.0),
    ),
}
