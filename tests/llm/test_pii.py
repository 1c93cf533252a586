"""Test that strict PII formats match reference regexes and the tree classifier adds context-dependent spans.

All addresses, numbers and credentials in this file are synthetic test data.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.pii import detect_pii, train_span_classifier
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_sample_rows
from tests.support import get_explain_output, tuples


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        generate_synthetic_examples(
            create_documents_df(
                spark, [row["text"] for row in read_sample_rows("documents")]
            )
        )
    )


def found_in(spark, classifier, texts: list) -> list:
    return (
        detect_pii(create_documents_df(spark, texts), classifier)
        .orderBy("doc_id")
        .collect()
    )


def test_strict_spans_match_reference_and_all_spans_are_redacted(
    spark, classifier, draw
):
    fragments = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 ",
        "(",
        "1",
        "25",
        "256",
        "007",
        "🥝",
        "﻿",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "10.0.0.1",
        "x@y.z",
        "5550 1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:7],
        "a@b.c_d@e.f",
        *("".join(draw.choices(fragments, k=25)) for _ in range(300)),
    ]
    for row, text in zip(found_in(spark, classifier, texts), texts, strict=True):
        assert sorted(span[:3] for span in row.spans if span.certain) == sorted(
            find_strict_spans(text)
        )
        redacted_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        assert re.sub(r"\[[A-Z_]+]", "", row.redacted) == "".join(
            char for pos, char in enumerate(text or "") if pos not in redacted_positions
        )


def test_context_disambiguates_similar_values(spark, classifier):
    digest = "3f9a0c7be1d2486f5a0b9c8d7e6f1a2b3c4d5e6f"
    cases = {
        f'set token = "{digest}" first': 'set token = "[SECRET]" first',
        f"fixed in commit {digest} today": None,
        f"use AKIA{'MADEUP42' * 2} here": "use [SECRET] here",
        "my phone 2025550143 is new": "my phone [PHONE] is new",
        "see invoice 2025550143 for that": None,
        "the child was born 1984-03-12 in town": "the child was born [BIRTHDATE] in town",
        "first published 1984-03-12 in town": None,
        "ask kim [at] example [dot] com now": "ask [EMAIL] now",
        "or rené.12@mail.example.com instead": "or [EMAIL] instead",
        "from 2001:db8:85a3:4c1f:77aa:8a2e:370:7334 at 12:30:45": "from [IP] at 12:30:45",
        "both 4111111111111111 5500000000000004 work": "both [CARD] [CARD] work",
        "Licensed under the Apache License, Version 2.0.": None,
    }
    assert [row.redacted for row in found_in(spark, classifier, list(cases))] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_precision_and_recall_on_held_out_examples(spark, classifier):
    held_out_df = generate_synthetic_examples(
        create_documents_df(
            spark, ["Quite other prose, in which nothing personal is said at all. " * 3]
        ),
        count=9500,
    )
    held_out_df = materialize(
        held_out_df.withColumn("doc_id", F.monotonically_increasing_id())
    ).filter("doc_id >= 8000")
    predictions_df = detect_pii(held_out_df, classifier).select(
        "doc_id", F.size("spans") > 0
    )
    outcomes = list(
        zip(
            dict(tuples(held_out_df.select("doc_id", F.size("spans") > 0))).values(),
            dict(tuples(predictions_df)).values(),
        )
    )
    true_positives = outcomes.count((True, True))
    assert (
        true_positives > 500
        and outcomes.count((True, False)) < 0.05 * true_positives
        and outcomes.count((False, True)) < 0.1 * true_positives
    )


def test_long_tokens_and_many_spans_do_not_overflow_or_hang(spark, classifier):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "1.2.3.4; " * 10_000,
    ]
    rows = found_in(spark, classifier, texts)
    assert [len(row.spans) for row in rows] == [0, 0, 1, 10_000] and rows[
        -1
    ].redacted == "[IP]; " * 10_000


def test_untrained_classifier_detects_only_strict_formats_and_preserves_rows(spark):
    untrained = train_span_classifier(
        generate_synthetic_examples(create_documents_df(spark, [])).limit(0)
    )
    docs = create_documents_df(spark, ["SSN 078-05-1120 x@y.zz"] * 3, ids=[1, 1, None])
    result_df = detect_pii(docs, untrained)
    assert tuples(result_df.select("doc_id", "redacted")) == [
        (doc_id, "SSN 078-05-1120 [EMAIL]") for doc_id in (None, 1, 1)
    ]
    assert detect_pii(create_documents_df(spark, []), untrained).isEmpty()


def test_detection_plan_has_no_python_udf_or_shuffle(spark, classifier):
    plan = get_explain_output(
        detect_pii(create_documents_df(spark, ["text"]), classifier)
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
