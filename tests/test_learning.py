"""Test model accuracy on holdout data and handling of edge-case and empty inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.fields import PROFILE_NUTRIENTS
from starmart.learning.imputation import (
    learn_missing_category,
    propose_energy,
    propose_grades,
)
from starmart.learning.segments import segment_products
from starmart.learning.surprise import learn_anomaly_score
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_table_df, run_sql, tuples

on_all_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])
on_sample_dataset = pytest.mark.parametrize("data", ["sample"])

# Job name -> (SQL filter for eligible products, SQL expression for the label).
COVERAGE = {
    "learn_missing_grade": (
        "COLUMNS('^(sugars|salt|saturated_fat)_100g') BETWEEN 0 AND 100",
        "nullif(regexp_extract(lower(nutriscore_grade), '^[a-e]$'), '')",
    ),
    "learn_missing_category": ("product_name IS NOT NULL", "category_code"),
    "learn_missing_energy": (
        "COLUMNS('^(fat|sugars|proteins)_100g') BETWEEN 0 AND 100",
        "CASE WHEN energy_100g BETWEEN 0 AND 4000 THEN energy_100g END",
    ),
}


def make_product(product_id: int, **values) -> dict:
    nutrients = dict.fromkeys(
        [*PROFILE_NUTRIENTS, "saturated_fat_100g"], float(product_id % 50)
    )
    return {
        "product_id": product_id,
        "product_code": str(product_id),
        **nutrients,
        **values,
    }


@on_all_datasets
@pytest.mark.parametrize("job", COVERAGE)
def test_eligible_products_get_split_and_valid_prediction(job, result, data_dir):
    filter_sql, label_sql = COVERAGE[job]
    expected = run_sql(
        data_dir,
        f"""SELECT product_code, CASE WHEN known IS NULL THEN 'unlabelled'
                                      WHEN product_code[-1] IN ('0', '5') THEN 'holdout' ELSE 'train' END, known
            FROM (SELECT *, {label_sql} AS known FROM mart_product LEFT JOIN mart_category USING (category_id))
            WHERE {filter_sql}""",
    )
    assert_same_rows(result.select([0, 1, 2]), expected)
    train_labels = {label for _, role, label in tuples(expected) if role == "train"}
    for *_, predicted in tuples(result):
        assert (
            0 <= predicted <= 4000
            if job == "learn_missing_energy"
            else predicted in train_labels
        )


@on_sample_dataset
@pytest.mark.parametrize("job", ["learn_missing_grade"])
def test_grade_holdout_accuracy_meets_thresholds(result):
    errors = np.array(
        [
            abs(ord(actual) - ord(predicted))
            for _, role, actual, predicted in tuples(result)
            if role == "holdout"
        ]
    )
    assert (errors == 0).mean() >= 0.7
    assert (errors <= 1).mean() >= 0.97


@on_sample_dataset
@pytest.mark.parametrize("job", ["learn_missing_category"])
def test_category_holdout_accuracy_meets_threshold(result):
    assert (
        np.mean(
            [
                actual == predicted
                for _, role, actual, predicted in tuples(result)
                if role == "holdout"
            ]
        )
        >= 0.7
    )


@on_sample_dataset
@pytest.mark.parametrize("job", ["learn_missing_energy"])
def test_energy_holdout_mae_beats_mean_baseline(result):
    result_pdf = result.to_pandas()
    holdout_pdf = result_pdf[result_pdf.row_role == "holdout"]
    train_mean = result_pdf[result_pdf.row_role == "train"].known_energy.mean()
    mae = (holdout_pdf.known_energy - holdout_pdf.predicted_energy).abs().mean()
    assert mae <= 0.35 * (holdout_pdf.known_energy - train_mean).abs().mean()


@pytest.mark.parametrize(
    ("propose", "label", "values"),
    [
        (propose_grades, "nutriscore_grade", ["a", "e"]),
        (propose_energy, "energy_100g", [0.0, 4000.0]),
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, propose, label, values):
    rows = [
        make_product(
            n, nutriscore_grade="abcde"[n // 10], energy_100g=50.0 * n, category_id=1
        )
        for n in range(50)
    ]
    predictions = []
    for value in values:
        relabelled = [
            row if row["product_id"] % 5 else row | {label: value} for row in rows
        ]
        predictions.append(
            propose(create_table_df(spark, "mart_product", relabelled)).drop(
                "known_grade", "known_energy"
            )
        )
    assert_same_rows(*predictions)


@pytest.mark.parametrize(
    ("code", "grade", "energy"), [("10", None, None), ("11", "c", 700.0)]
)
def test_single_product_gets_prediction_only_if_in_training_set(
    spark, code, grade, energy
):
    products_df = create_table_df(
        spark,
        "mart_product",
        [make_product(1, product_code=code, nutriscore_grade="C", energy_100g=700.0)],
    )
    assert propose_grades(products_df).first()["predicted_grade"] == grade
    assert propose_energy(products_df).first()["predicted_energy"] == energy


def test_category_model_ignores_case_and_falls_back_to_majority_class(spark, tmp_path):
    samples = (
        [("mint soup", 1)] * 7
        + [("plum jam", 2)] * 5
        + [(" PLUM Jam ", None), ("", None), ("unheard of", None)]
    )
    rows = [
        make_product(10 * n + 1, product_name=name, category_id=category_id)
        for n, (name, category_id) in enumerate(samples)
    ]
    categories = [
        {"category_id": 1, "category_code": "en:soups"},
        {"category_id": 2, "category_code": "en:jams"},
    ]
    result = learn_missing_category(
        spark,
        write_tables(tmp_path, {"mart_product": rows, "mart_category": categories}),
    )
    assert [row[3] for row in tuples(result) if row[1] == "unlabelled"] == [
        "en:jams",
        "en:soups",
        "en:soups",
    ]


@on_all_datasets
@pytest.mark.parametrize("job", ["learn_nutrient_clusters"])
def test_clusters_are_compact_and_report_distance_to_centroid(result, data, data_dir):
    filter_sql = " AND ".join(f"{name} BETWEEN 0 AND 100" for name in PROFILE_NUTRIENTS)
    valid_products = run_sql(data_dir, f"SELECT * FROM mart_product WHERE {filter_sql}")
    assert sorted(result["product_code"].to_pylist()) == sorted(
        valid_products["product_code"].to_pylist()
    )
    clustered_pdf = result.to_pandas().merge(valid_products.to_pandas())
    points = clustered_pdf[list(PROFILE_NUTRIENTS)]
    assigned_centroids = points.groupby(clustered_pdf.cluster_id).transform("mean")
    assert np.allclose(
        clustered_pdf.distance, np.linalg.norm(points - assigned_centroids, axis=1)
    )
    if data == "sample":
        centroids = points.groupby(clustered_pdf.cluster_id).mean().to_numpy()
        centroid_distances = np.linalg.norm(
            points.to_numpy()[:, None] - centroids, axis=2
        )
        assert set(clustered_pdf.cluster_id) == set(range(8))
        assert (
            centroid_distances.argmin(axis=1) == clustered_pdf.cluster_id
        ).mean() >= 0.98
        assert (clustered_pdf.distance**2).sum() <= 0.17 * (
            (points - points.mean()) ** 2
        ).to_numpy().sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    products_df = create_table_df(
        spark,
        "mart_product",
        [make_product(product_id) for product_id in (1, 51, 101, 30)],
    )
    assert tuples(segment_products(products_df)) == [
        ("1", 0, 0.0),
        ("101", 0, 0.0),
        ("30", 1, 0.0),
        ("51", 0, 0.0),
    ]


@on_all_datasets
@pytest.mark.parametrize("job", ["learn_anomaly_score"])
def test_every_product_gets_finite_anomaly_score_and_unique_rank(result, data_dir):
    assert_same_rows(
        result.select(["product_code"]),
        run_sql(data_dir, "SELECT product_code FROM mart_product"),
    )
    ranked_pdf = result.sort_by("anomaly_rank").to_pandas()
    assert list(ranked_pdf.anomaly_rank) == list(range(1, len(ranked_pdf) + 1))
    assert (
        np.isfinite(ranked_pdf.anomaly_score).all()
        and ranked_pdf.anomaly_score.is_monotonic_decreasing
    )


def test_injected_anomalies_rank_highest_despite_passing_fixed_rules(spark, tmp_path):
    rng = random.Random(3)
    profiles = {"chocolate": (1, 35, 45, 7), "soup": (2, 3, 2, 2), "ham": (3, 9, 1, 24)}
    rows = []
    for product_id in range(900):
        product_type = list(profiles)[product_id % 3]
        category_id, *base_amounts = profiles[product_type]
        fat, sugars, proteins = (
            amount * rng.uniform(0.8, 1.2) for amount in base_amounts
        )
        attributes = {
            "product_name": f"{rng.choice(['Classic', 'Farm', 'Mini'])} {product_type}",
            "category_id": category_id,
        }
        nutrients = {
            "fat_100g": fat,
            "saturated_fat_100g": fat / 2,
            "sugars_100g": sugars,
            "proteins_100g": proteins,
        }
        energy = 37 * fat + 17 * (sugars + proteins)
        rows.append(
            make_product(
                product_id, **attributes, **nutrients, salt_100g=0.5, energy_100g=energy
            )
        )
    # Inject synthetic errors: kcal instead of kJ, a misplaced decimal point and a ham categorised as chocolate.
    rows[0]["energy_100g"] /= 4.184
    rows[1]["salt_100g"] *= 10
    rows[2]["category_id"] = 1
    categories = [
        {"category_id": n, "category_code": f"en:group-{n}"} for n in (1, 2, 3)
    ]

    ranked_df = learn_anomaly_score(
        spark,
        write_tables(tmp_path, {"mart_product": rows, "mart_category": categories}),
    )
    top_anomalies = {
        row["product_code"]: row
        for row in ranked_df.where("anomaly_rank <= 3").collect()
    }
    assert top_anomalies.keys() == {"0", "1", "2"} and not any(
        row["breaks_fixed_rule"] for row in top_anomalies.values()
    )
    assert (
        top_anomalies["0"]["oddest_nutrient"],
        top_anomalies["1"]["oddest_nutrient"],
    ) == ("energy_100g", "salt_100g")
    assert "category" in top_anomalies["2"]["main_reason"]


def test_profiles_within_one_gram_still_form_eight_clusters(spark):
    profiles = [
        (fat / 40, sugars / 40, 0.5, 0.5) for fat in range(40) for sugars in range(40)
    ]
    products = [
        {"product_code": str(profile), **dict(zip(PROFILE_NUTRIENTS, profile))}
        for profile in profiles
    ]
    assert (
        segment_products(create_table_df(spark, "mart_product", products))
        .select("cluster_id")
        .distinct()
        .count()
        == 8
    )
