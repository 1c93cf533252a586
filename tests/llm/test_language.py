"""Test language identification by training on labelled texts and predicting held-out ones. Languages are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import pyarrow as pa
import pytest

from starmart.llm.language import (
    codewords,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import tuples

SYLLABLES = {
    "aa": "ka ki ku ta to na mi".split(),
    "bb": "sch ung ber ei ach en".split(),
    "cc": "eau oi ré que en ta".split(),
    "dd": "ция ов ни ст ра".split(),
    "ee": "ión os ar que ña mi".split(),
    "ff": "山 水 人 大 中".split(),
}


def generate_language_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [*SYLLABLES] * 60 + ["aa"] * 400
    texts = [generate_language_text(rng, label, 60) for label in labels]
    docs = create_documents_df(
        spark,
        [*texts, None, "123", "unlabelled"],
        lang=[*labels, "no text", "no letter", None],
    )
    return train_language_model(docs, sample_documents=600)


def test_identifies_language_of_held_out_texts_of_any_length(spark, model, draw):
    labels = [*SYLLABLES] * 30
    texts = [
        generate_language_text(draw, label, draw.choice([4, 10, 50, 300]))
        for label in labels[:-1]
    ] + [generate_language_text(draw, "ff", 60_000)]
    rows = (
        identify_languages(
            create_documents_df(spark, texts, lang=["aa"] * len(texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == tuple(SYLLABLES)
    assert sum(
        row.lang_pred == label for row, label in zip(rows, labels, strict=True)
    ) >= 0.98 * len(labels)
    assert (
        all(0 < row.score <= 1 for row in rows)
        and sum(row.ambiguous for row in rows) <= 3
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model, draw):
    text = f"{generate_language_text(draw, 'aa', 2000)} {generate_language_text(draw, 'dd', 40_000)}"
    single = model.predict(pa.array([text]), 0.1)
    batched = model.predict(pa.array(["eau", text, "sch"]), 0.1)
    assert single[0]["lang_pred"].as_py() == "dd"
    assert single[0]["score"].as_py() == pytest.approx(batched[1]["score"].as_py())


def test_prediction_tolerates_one_inverted_classifier(model, draw):
    texts = pa.array(
        [generate_language_text(draw, language, 100) for language in SYLLABLES]
    )
    for bit in range(model.codewords.shape[1]):
        weights = model.weights.copy()
        weights[:, bit] *= -1
        assert replace(model, weights=weights).predict(texts, 0.1).field(
            "lang_pred"
        ).to_pylist() == list(SYLLABLES)


def test_mixed_language_text_is_ambiguous_near_decision_boundary(model, draw):
    first = generate_language_text(draw, "aa", 400)
    second = generate_language_text(draw, "bb", 400)
    mixed_texts = pa.array(
        [
            f"{first[:split_pos]} {second[split_pos:1000]}"
            for split_pos in range(0, 1001, 2)
        ]
    )
    flags = model.predict(mixed_texts, 0.1).field("ambiguous").to_pylist()
    assert any(flags) and not any(flags[:100] + flags[-100:])


def test_texts_without_letters_are_undetermined_and_dropped(spark, model, draw):
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS[:3],
            "12 🥝 ?",
            *[generate_language_text(draw, "cc", 20)] * 2,
            generate_language_text(draw, "dd", 20),
        ],
        [0, 1, 2, 3, 4, 4, None],
    )
    undetermined_df = identify_languages(docs, model).filter("lang_pred = 'und'")
    assert tuples(undetermined_df) == [
        (doc_id, "und", 0.0, False) for doc_id in range(4)
    ]
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and tuples(
        filtered_df.select("doc_id")
    ) == [(None,), (4,), (4,)]
    assert filter_by_language(docs, model, languages=["dd"]).count() == 1
    assert (
        identify_languages(create_documents_df(spark, EDGE_CASE_TEXTS), model)
        .filter("lang_pred != 'und'")
        .count()
        == 6
    )


@pytest.mark.parametrize(
    ("labels", "wanted"), [([], ("und", 0.0)), (["aa"], ("aa", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, labels, wanted):
    model = train_language_model(create_documents_df(spark, labels, lang=labels))
    assert tuples(identify_languages(create_documents_df(spark, ["word"]), model)) == [
        (0, *wanted, False)
    ]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("count", [2, 3, 4, 5, 8, 33])
def test_codewords_differ_in_over_half_their_bits(count):
    codebook = codewords(count)
    assert all(
        2 * (a != b).sum() > codebook.shape[1] for a, b in combinations(codebook, 2)
    )
    assert (codebook.min(axis=0) != codebook.max(axis=0)).all()
