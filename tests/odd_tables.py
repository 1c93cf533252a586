"""A small, fully synthetic dataset covering the edge cases that the schemas allow.

Keys are skewed: one code, brand, category and version each account for about a third of the rows. The data includes
unusual scripts, string lengths and number formats, plus orphaned foreign keys just above the maximum stored ID.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.fields import HEADER_ALIASES, NUTRIENTS, PRODUCT_FIELDS

_TEXT = pa.string()
_ID = pa.int64()
_DAY = pa.date32()
_RAW_COLUMNS = dict.fromkeys(PRODUCT_FIELDS, _TEXT)
_NUTRIENT_COLUMNS = dict.fromkeys(NUTRIENTS, pa.float64())
_GRADE_COLUMNS = dict.fromkeys(
    ["nutriscore_grade", "ecoscore_grade", "nova_group"], _TEXT
)

SCHEMAS = {
    "product_export": {
        "row_id": _ID,
        **_RAW_COLUMNS,
        "countries": _TEXT,
        "quantity": _TEXT,
        "ingredients_text": _TEXT,
    },
    "export_lines": {"file_name": _TEXT, "line_no": _ID, "line_text": _TEXT},
    "product_edits": {
        "edit_id": _ID,
        "published_at": pa.timestamp("us"),
        **_RAW_COLUMNS,
    },
    "mart_brand": {"brand_id": _ID, "brand_name": _TEXT, "brand_key": _TEXT},
    "mart_country": {"country_id": _ID, "country_code": _TEXT},
    "mart_category": {"category_id": _ID, "category_code": _TEXT},
    "mart_time": {"time_id": _ID, "date_value": _DAY},
    "mart_product": {
        **{"product_id": _ID, "product_code": _TEXT, "product_name": _TEXT},
        **dict.fromkeys(["brand_id", "country_id", "category_id", "time_id"], _ID),
        **_GRADE_COLUMNS,
        **_NUTRIENT_COLUMNS,
    },
    "product_versions": {
        **{"product_sk": _ID, "code": _TEXT, "product_name": _TEXT},
        **dict.fromkeys(["brand_sk", "primary_category_sk", "country_sk"], _ID),
        **{"effective_from": _DAY, "effective_to": _DAY, "is_current": pa.bool_()},
    },
    "nutrition_snapshots": {
        "fact_id": _ID,
        "product_sk": _ID,
        "time_sk": _ID,
        **_NUTRIENT_COLUMNS,
        **_GRADE_COLUMNS,
    },
}

HOT_CODE = "0000000000000"
_BLANKS = [None, None, "", "  "]
_CODES = [
    *(f"{'0' * (number % 3)}{number // 2}" for number in range(2, 400)),
    *[
        "0",
        "00",
        "7\t",
        "7 ",
        "a",
        "A",
        "～",
        "🥝",
        "9" * 64,
        "9" * 65,
        "🥝" * 64,
        "code",
    ],
]
_NAMES = [
    *(
        f"{flavour} {kind}"
        for flavour in ("Mint", "Pêche", "peche", "Plain")
        for kind in ("soup", "SOUP", "jam")
    ),
    *[
        'Say "cheese"',
        "tab\there",
        " padded ",
        "Пиво",
        "🥝 mix",
        "back\\slash",
        "!!!",
        "n" * 500,
        "n" * 501,
        "\t",
    ],
]
_BRANDS = [
    *[
        "Acme",
        "ACME",
        " acme ",
        "Acmé",
        "Acmé",
        "Œuf & Co",
        "oeuf  co",
        "Straße",
        "İçecek",
        "Kelvin",
        "a,b",
    ],
    *[
        "X",
        "Пиво",
        "a b",
        "tab\tbrand\v2",
        "ß" * 200,
        "!" * 250 + "long tail brand",
        "b" * 300,
        "🥝" * 300 + "zz",
    ],
    *["ß" * 127, "ß" * 127 + " tail", "zz" + "🥝" * 300],
    *[
        "moon",
        "mooon",
        "moooon",
        "moooona",
        "roooona",
        "rooo-na",
        "rooo-n",
        "rooon-",
        "sunny",
        "sonny",
        "sonya",
    ],
]
_CATEGORY_LISTS = [
    *[
        "en:dairy",
        "en:dairy,en:cheese",
        "en:dairy,en:cheese,en:soft-cheese",
        "en:cheese,en:dairy",
        "EN:Soft cheese",
    ],
    *[
        ",en:dairy",
        "en:,en:x",
        "a",
        "en:dairy,,en:DAIRY,en:milk,",
        "en:" + "c" * 300,
        "snack_bar,fr:goûter",
    ],
    *[
        "en:loop-a,en:loop-b,en:loop-c,en:tail",
        "en:loop-b,en:loop-c,en:loop-a",
        "en:loop-c,en:loop-a,en:loop-b",
    ]
    * 2,
    ",".join(f"en:level-{depth}" for depth in range(11)),
]
_COUNTRY_LISTS = [
    *[
        "en:vale",
        "EN: North Vale,en:x",
        "en:côte-d'or",
        "fr:vale,en:vale,en:vale",
        "en:" + "k" * 70 + "_",
        "de:7",
    ],
    *["Vale", "fr:", "world:x", "en:a_b", ",en:vale"],
]
_GRADES = [*"abcde", *"abcde", "A", " b ", "unknown", "g" * 16, "g" * 17]
_TIMES = [
    *[
        "0",
        "-1",
        "+86400",
        " 1609459200\t",
        "1609459200",
        "1609459200",
        "1704067199",
        "1735603200",
        "1735603200000",
    ],
    *[
        "-30610224000",
        "-30610224001",
        "253402300799",
        "253402300800",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    *["9223372036854775808", "1.7", "1e9", "soon", "١٢٣"],
]
_EDGE_CASE_NUMBERS = [
    *[
        "0",
        "-0",
        "100",
        "100.1",
        "25",
        "25.1",
        "-0.1",
        ".5",
        "5.",
        "+3",
        "1.2e+01",
        "1E3",
        " 7\t",
        "1e400",
    ],
    *[
        "NaN",
        "nan",
        "-NaN",
        "inf",
        "-Infinity",
        "12,5",
        "3 g",
        "<0.5",
        "traces",
        "3d",
        "2f",
        "0x1p3",
        "1_0",
        ".",
    ],
]
_EDGE_CASE_AMOUNTS = [
    None,
    None,
    None,
    0.0,
    -0.0,
    25.0,
    100.0,
    100.5,
    -1.0,
    4001.0,
    math.nan,
    math.inf,
    -math.inf,
]
_FIRST_DAY = date(2020, 12, 1)
_NUM_DAYS = 480
_NUM_VERSIONS = 1200


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generates random tables from a seed so that failures are reproducible."""

    def __init__(self, seed: int = 1):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def build(self) -> dict[str, list[dict]]:
        return {
            "product_export": self._export(),
            "export_lines": self._lines(),
            "product_edits": self.edits(),
            **self._dimensions(),
            "mart_product": self._products(),
            "product_versions": self._versions(),
            "nutrition_snapshots": self._facts(),
        }

    def edits(self, count: int = 500) -> list[dict]:
        """Generate an out-of-order edit feed with duplicates and many edits exactly or almost 30 minutes apart."""
        edits = []
        for edit_id in self._random.sample(range(1, 5 * count), count):
            offset = timedelta(
                minutes=30 * self._random.randrange(150),
                microseconds=self._pick([0, 0, 0, 1, -1]),
            )
            start = self._pick(
                [datetime(2025, 1, 30)] * 8
                + [datetime(2025, 3, 8), datetime(1969, 12, 30)]
            )
            edit = {
                "edit_id": edit_id,
                "published_at": start + offset,
                **self._record(_CODES[::6]),
            }
            if self._chance(0.3):
                epoch_seconds = (
                    edit["published_at"] - datetime(1970, 1, 1)
                ) // timedelta(seconds=1)
                edit["last_modified_t"] = str(
                    epoch_seconds - self._pick([5, 86_400, 86_401])
                )
            edits.append(edit)
        edits += self._random.choices(edits, k=count // 8) + [edits[0]] * 20
        self._random.shuffle(edits)
        return edits

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _skewed(self, hot_value, other_values):
        return hot_value if self._chance(1 / 3) else self._pick(other_values)

    def _usually(self, value, edge_cases):
        return self._pick(edge_cases) if self._chance(0.15) else value

    def _sometimes(self, value, missing_rate: float = 0.25):
        return self._pick(_BLANKS) if self._chance(missing_rate) else value

    def _day(self) -> date:
        day = _FIRST_DAY + timedelta(
            days=self._random.randrange(-20, _NUM_DAYS + 20, 5)
        )
        return day.replace(day=1) if self._chance(0.3) else day

    def _usual_amounts(self) -> dict[str, float]:
        amounts = {
            name: round(self._random.uniform(0, 3) ** self._pick([1, 1, 1, 4]), 1)
            for name in NUTRIENTS
        }
        factor = self._pick([1, 1, 1, 1, 0.8, 1.2, 3, 1000, 0.001, 0.16])
        return amounts | {"sodium_100g": amounts["salt_100g"] / 2.5 / factor}

    def _amounts(self) -> dict[str, float | None]:
        return {
            name: self._usually(value, _EDGE_CASE_AMOUNTS)
            for name, value in self._usual_amounts().items()
        }

    def _grades(self) -> dict[str, str | None]:
        return {name: self._sometimes(self._pick(_GRADES)) for name in _GRADE_COLUMNS}

    def _record(self, codes: list[str]) -> dict[str, str | None]:
        missing_rate = self._pick([0.2] * 6 + [0.8, 1.0])
        day_boundary_ts = str(
            (self._day() - date(1970, 1, 1)).days * 86_400 + self._pick([0, 86_399])
        )
        attributes = {
            "product_name": self._skewed("Plain jam", _NAMES),
            "product_name_fr": self._pick(_NAMES) if self._chance(0.2) else None,
            "brands": self._skewed("Acme", _BRANDS),
            "categories_tags": self._skewed("en:dairy", _CATEGORY_LISTS),
            "countries_tags": self._skewed("en:vale", _COUNTRY_LISTS),
            **{
                name: self._usually(str(value), _EDGE_CASE_NUMBERS)
                for name, value in self._usual_amounts().items()
            },
        }
        return {
            "code": self._sometimes(
                self._pick(["", "", "", " "]) + self._skewed(HOT_CODE, codes), 0.04
            ),
            "last_modified_t": self._sometimes(
                self._pick(_TIMES) if self._chance(0.5) else day_boundary_ts, 0.1
            ),
            **self._grades(),
            **{
                name: self._sometimes(value, missing_rate)
                for name, value in attributes.items()
            },
        }

    def _export(self) -> list[dict]:
        records = [self._record(_CODES) for _ in range(900)]
        records += self._random.choices(records, k=40)
        for record in self._random.choices(records, k=60):
            records += [
                record | {"fat_100g": fat}
                for fat in self._random.sample(["0", "-0", "NaN", "nan", None], 2)
            ]
        country_names = ["Vale", " VALE, Other", "Valé", "Côte d'Or", "Пиво", ",Vale"]
        row_ids = self._random.sample(range(-50, 5000), len(records))
        return [
            {"row_id": row_id, **record}
            | {
                "countries": self._sometimes(self._pick(country_names)),
                "quantity": self._pick(_BLANKS),
            }
            for row_id, record in zip(row_ids, records)
        ]

    def _lines(self) -> list[dict]:
        full_header = [aliases[0] for aliases in HEADER_ALIASES.values()]
        misspelt_header = [
            name.replace("brands", "Brands").replace("-", "_")
            for name in full_header[:-3]
        ]
        headers = {
            "full.tsv": [*full_header, "countries"],
            "001": ["extra", *reversed(full_header)],
            "a b+c%20é/=.gz": [
                name.replace("countries_tags", "countries") for name in full_header
            ],
            "_other case": [*misspelt_header, " salt_100g", ""],
            "": ["code", "brands"],
        }
        files = {"blank.tsv": ["", " \t "], "header only.tsv": ["code\tbrands"]}
        for name, header in headers.items():
            header_line = "\t".join(map(self._field, header))
            body = [self._line(header) for _ in range(70)]
            body += ["", "\t\t", '""', '"', "\f", "x\ty\r", "x\ry\tz", header_line]
            self._random.shuffle(body)
            files[name] = ["  "] * self._random.randrange(3) + [header_line, *body]
        lines = [
            {"file_name": name, "line_no": 3 * i - 4, "line_text": text}
            for name, texts in files.items()
            for i, text in enumerate(texts)
        ]
        self._random.shuffle(lines)
        return lines

    def _field(self, value: str | None) -> str:
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if "\t" in text or self._chance(0.2)
            else text
        )

    def _line(self, header: list[str]) -> str:
        record = self._record(_CODES[::4])
        record["countries"] = record["countries_tags"] or "Vale"
        fields = [
            self._field(record.get(name.lower().replace("-", "_"))) for name in header
        ]
        truncate_at = self._random.randrange(1, len(fields))
        malformed = [
            fields[:truncate_at],
            [*fields, "x", ""],
            [*fields[:truncate_at], '"torn ""up""\there""'],
        ]
        return "\t".join(self._pick([fields] * 9 + malformed))

    def _dimensions(self) -> dict[str, list[dict]]:
        brands = [
            ("Acme", "acme"),
            ("Acme", "acme two"),
            (None, "sunny"),
            (None, "oeuf co"),
        ]
        brands += [("🥝", "kiwi"), ("～", "wave")]
        brands += [(f"Brand {i}", f"brand {i}") for i in range(9)]
        countries = ["en:vale", "en:northvale", "en:gone", "EN:VALE"]
        categories = ["en:dairy", "en:cheese", "en:gone", "en:loop-a"]
        days = [
            _FIRST_DAY + timedelta(days=day)
            for day in self._random.sample(range(_NUM_DAYS), _NUM_DAYS - 40)
        ]
        return {
            "mart_brand": [
                {"brand_id": 2 * i + 1, "brand_name": name, "brand_key": key}
                for i, (name, key) in enumerate(brands)
            ],
            "mart_country": [
                {"country_id": i + 1, "country_code": code}
                for i, code in enumerate(countries)
            ],
            "mart_category": [
                {"category_id": i + 1, "category_code": code}
                for i, code in enumerate(categories)
            ],
            "mart_time": [
                {"time_id": i + 1, "date_value": day} for i, day in enumerate(days)
            ],
        }

    def _links(self, *fk_columns: str) -> dict[str, int | None]:
        """Generate brand, country and category foreign keys, some of them null or orphaned."""
        id_ranges = (range(1, 36, 2), range(1, 7), range(1, 7))
        return {
            name: self._skewed(1, [None, None, *ids])
            for name, ids in zip(fk_columns, id_ranges)
        }

    def _products(self) -> list[dict]:
        codes = [
            HOT_CODE,
            *self._random.sample(_CODES, 300),
            *(f"withdrawn{i}" for i in range(200)),
            " 7",
        ]
        return [
            {
                **{"product_id": 3 * i + 1, "product_code": code},
                "product_name": self._sometimes(self._pick(_NAMES)),
                **self._links("brand_id", "country_id", "category_id"),
                "time_id": self._pick(
                    [None, *[self._random.randrange(1, _NUM_DAYS)] * 5]
                ),
                **self._grades(),
                **self._amounts(),
            }
            for i, code in enumerate(dict.fromkeys(codes))
        ]

    def _versions(self) -> list[dict]:
        versions = []
        for product_sk in range(1, _NUM_VERSIONS + 1):
            start = self._day()
            end = self._pick(
                [
                    None,
                    self._day(),
                    *(start + timedelta(days=days) for days in (0, 1, 3, 5, 5, 20, 45)),
                ]
            )
            base_attrs = {
                "product_name": "Plain jam",
                "brand_sk": 1,
                "country_sk": 1,
                "primary_category_sk": 1,
            }
            random_attrs = {
                "product_name": self._sometimes(self._pick(_NAMES)),
                **self._links(*list(base_attrs)[1:]),
            }
            versions.append(
                {
                    **{
                        "product_sk": product_sk,
                        "code": self._skewed(HOT_CODE, [*_CODES, " 7", "withdrawn"]),
                    },
                    **self._pick(
                        [
                            base_attrs,
                            base_attrs | {"brand_sk": None},
                            random_attrs,
                            random_attrs,
                        ]
                    ),
                    **{
                        "effective_from": None if self._chance(0.05) else start,
                        "effective_to": end,
                    },
                    "is_current": self._chance(0.9 if end is None else 0.4),
                }
            )
        return versions

    def _facts(self) -> list[dict]:
        return [
            {
                **{
                    "fact_id": 2 * i,
                    "product_sk": self._skewed(5, range(1, _NUM_VERSIONS + 100)),
                },
                "time_sk": self._random.randrange(1, _NUM_DAYS),
                **self._amounts(),
                **self._grades(),
            }
            for i in range(4000)
        ]
