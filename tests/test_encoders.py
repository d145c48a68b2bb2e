from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from loadloom.encoders.one_hot import OneHotEncoder
from loadloom.plans import encoding
from loadloom.sources.tables import HORIZON_COLUMNS, read_table
from loadloom.stages import load_fitted
from tests.helpers import make_df, hour, collect_sorted_rows


def vectors(spark, matrix, labels=None):
    labels = np.zeros(len(matrix)) if labels is None else labels
    rows = list(zip(range(len(matrix)), np.asarray(matrix).tolist(), labels))
    return make_df(spark, "id int, features array<double>, label double", rows)


def read_complete_profiles(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/horizon_forecasts.parquet").sort_values(
        "issue_id"
    )
    matrix = pdf[list(HORIZON_COLUMNS.values())].to_numpy()
    return matrix[np.isfinite(matrix).all(axis=1)]


def compute_squared_distances(matrix):
    squared_norms = (matrix * matrix).sum(axis=1)
    return np.maximum(squared_norms[:, None] + squared_norms - 2 * matrix @ matrix.T, 0)


def reference_tf_idf(texts):
    padded_words = [
        [f" {word} " for word in (text or "").lower().split()] for text in texts
    ]
    ngram_counts = [
        Counter(
            word[i : i + n]
            for word in words
            for n in (3, 4)
            for i in range(len(word) - n + 1)
        )
        for words in padded_words
    ]
    counts = pd.DataFrame(ngram_counts).fillna(0).to_numpy()
    weights = counts * (1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))))
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def test_one_hot_indices_match_with_and_without_broadcast(spark):
    model = OneHotEncoder(("kind",)).fit(
        make_df(spark, "kind string", [("b",), (None,), ("B",)])
    )
    input_df = make_df(
        spark, "id int, kind string", list(enumerate(["B", "b", None, "unseen"]))
    )
    expected = [(0, 0), (1, 1), (2, 2), (3, None)]
    assert collect_sorted_rows(model.transform(input_df)) == expected
    model.n_bytes = 1 << 40
    assert collect_sorted_rows(model.transform(input_df)) == expected


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_kernel_features_approximate_rbf_kernel(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = read_complete_profiles(data_dir)
    kernel = np.exp(
        -compute_squared_distances(
            (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
        )
        / 24
    )
    _, is_landmark, features = map(
        np.array, zip(*collect_sorted_rows(encoding.kernel_features(spark, data_dir)))
    )
    errors = np.abs(features @ features.T - kernel)
    assert is_landmark.sum() == features.shape[1] == min(150, len(profiles))
    assert errors[is_landmark].max() < 0.001
    assert errors.mean() < 0.02
    assert (features * features).sum(axis=1).max() < 1.001


def test_job_title_encodings_preserve_distances_and_variance(
    spark, small_dir, tmp_path
):
    _, titles, encodings = zip(
        *collect_sorted_rows(
            encoding.encode_job_titles(spark, small_dir, str(tmp_path))
        )
    )
    actual = np.array(encodings)
    tf_idf = reference_tf_idf(titles)
    optimal_variance = np.square(
        np.linalg.svd(tf_idf - tf_idf.mean(axis=0), compute_uv=False)[:30]
    ).sum()
    assert actual.shape == (len(titles), 30)
    assert actual.var(axis=0).sum() * len(titles) > 0.9 * optimal_variance
    assert (
        np.sqrt(compute_squared_distances(actual))
        - np.sqrt(compute_squared_distances(tf_idf))
    ).max() < 0.05

    unnormalized_df = make_df(
        spark, "job_title string", [(f"\t{titles[0].upper()}  ",)]
    )
    encoded_df = load_fitted(spark, str(tmp_path)).transform(unnormalized_df)
    assert collect_sorted_rows(encoded_df, "encoding") == [(encodings[0],)]


def test_employee_columns_are_routed_to_encoders_by_type(spark, small_dir, tmp_path):
    vectorized_df = encoding.vectorize_table(spark, small_dir, str(tmp_path))
    n_rows = read_table(spark, small_dir, "employees").count()
    routes = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            vectorized_df.groupBy("column_name", "route", "width").count()
        )
    }
    assert routes["grade"] == routes["form_version"] == ("number", 1, n_rows)
    assert routes["hired_on"] == routes["badge_issued_on"] == ("date", 4, n_rows)
    assert routes["employer"] == ("one_hot", 1, n_rows)
    assert routes["job_title"] == routes["division"] == ("string", 30, n_rows)
    assert not {"employee_id", "salary", "remarks", "bonus_rate"} & routes.keys()
    assert load_fitted(spark, str(tmp_path)).routes.keys() == routes.keys()
