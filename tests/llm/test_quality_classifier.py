import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
    compute_text_statistics,
)
from feedlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_paragraphs,
    with_clashing_columns,
)

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:5]} " * 80,
]
ROWS = [(n, generate_paragraphs(n, 2 + n % 9)) for n in range(200)]
ROWS += [
    (n, TEXT_CORRUPTIONS[n % 3](generate_paragraphs(n, 2 + n % 9)))
    for n in range(200, 300)
]
LABELS = [(n, int(n < 200)) for n in range(0, 300, 2)]


def labels(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id BIGINT, quality INT")
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(
        pa.array(points.tolist())
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_curve_matches_min_max_formula():
    rng = random.Random(1)
    bins = [
        (n, row_count := rng.randint(1, 9), rng.uniform(0, row_count * n / 30))
        for n in range(30)
    ]

    def compute_pooled_mean(first, last):
        _, total_rows, label_sum = np.sum(bins[first : last + 1], axis=0)
        return label_sum / total_rows

    levels = {
        max(min(compute_pooled_mean(a, b) for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    }
    scores, probabilities = fit_isotonic_curve(bins)
    assert probabilities == pytest.approx(sorted(levels))
    assert (np.diff(scores) > 0).all()


def test_distributed_fit_matches_local_ridge_regression(spark, at_scale):
    model = fit_quality_model(
        compute_document_statistics(documents(spark, ROWS)), labels(spark, LABELS)
    )
    design_matrix = model.features.of(
        pa.array([compute_text_statistics(text.encode()) for _, text in ROWS[::2]])
    )
    ridge_penalty = np.sqrt(0.01) * np.eye(design_matrix.shape[1])[:-1]
    targets = [*(label for _, label in LABELS), *[0] * len(ridge_penalty)]
    weights, *_ = np.linalg.lstsq(np.vstack([design_matrix, ridge_penalty]), targets)
    assert model.weights == pytest.approx(weights, abs=1e-5)


def test_classifies_unlabelled_documents_despite_edge_case_rows(spark):
    rows = [*ROWS, (5000, ROWS[1][1], "another source"), *EDGE_CASE_DOCUMENTS]
    label_rows = [*LABELS, LABELS[0], (None, 0), (1, None), (3, 7), (77_777, 0)]
    actual = score_quality(documents(spark, rows), labels(spark, label_rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in actual)
    scores = dict(actual)
    assert [n for n in range(1, 300, 2) if (scores[n] >= 0.7) != (n < 200)] == []
    assert (scores[5000], scores[9001]) == (scores[1], scores[9002])


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, score):
    actual = score_quality(documents(spark, ROWS[:5]), labels(spark, marks)).collect()
    assert [row.score for row in actual] == [score] * 5


def test_empty_input(spark):
    assert score_quality(documents(spark, []), labels(spark, LABELS)).collect() == []
