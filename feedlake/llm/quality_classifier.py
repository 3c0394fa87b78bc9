"""Classify document quality with calibrated kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). Each partition computes partial sums of the normal equations,
so every labelled row is used and only a fixed-size matrix is collected to the driver. The sums are
tracked per fold, giving every row an out-of-fold score. An isotonic calibration curve is fitted to
those scores.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import log1p, pi, sqrt
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.documents import text_or_empty
from feedlake.operators.tasks import map_partitions, slices, iter_rows
from feedlake.storage.scratch import stage

# Byte classes measured as a fraction of the text: lowercase letters and non-ASCII bytes, uppercase
# letters, digits, commas and full stops, exclamation and question marks, markup symbols, newlines.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b",.",
    b"!?",
    b"#*$%&|<>{}[]=_~^\\",
    b"\n",
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)

STATISTIC_COUNT = len(_BYTE_CLASSES) + 7

_NUM_FOLDS = 4

# Bin width and clipping range for raw scores during calibration.
_SCORE_STEP, _SCORE_RANGE = 0.001, (-1.0, 2.0)


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute byte, word and line ratios, plus log-scaled word count and bytes per word.

    Ratios are square-root transformed to spread out small values.
    """
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    word_counts = Counter(words)
    n_words = len(words) or 1
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    unterminated_line_bytes = sum(len(line) for line in lines if line[-1] not in b'.?"')
    ratios = [
        *_BYTE_CLASS_MASKS @ byte_counts / (len(text) or 1),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / (len(lines) or 1),
        unterminated_line_bytes / (len(text) or 1),
    ]
    return np.append(np.sqrt(ratios), [log1p(len(words)), log1p(len(text) / n_words)])


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return a staged table of `doc_id`, `fold` and `statistics`. Identical texts share a fold."""

    def compute_partition_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple]:
        return (
            (doc_id, fold, compute_text_statistics(text))
            for doc_id, fold, text in iter_rows(batches)
        )

    text = text_or_empty().cast("binary")
    texts = documents.select(
        "doc_id", F.pmod(F.xxhash64(text), F.lit(_NUM_FOLDS)), text
    )
    schema = "doc_id BIGINT, fold INT, statistics ARRAY<DOUBLE>"
    return stage(
        map_partitions(texts, compute_partition_statistics, schema), "statistics"
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for a Gaussian kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), feature_count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * pi, feature_count))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Map each statistics vector to a feature row, appending an intercept column of ones."""
        inputs = (
            statistics.flatten()
            .to_numpy()
            .reshape(len(statistics), len(self.frequencies))
        )
        features = np.cos(inputs @ self.frequencies + self.phases) * sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, its ridge regression weights and the knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` in [0, 1] for each row of `compute_document_statistics`."""

        def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slices(batches):
                predictions = self.features.of(batch["statistics"]) @ self.weights
                scores = np.interp(
                    predictions, self.raw_scores, self.probabilities
                ).round(6)
                yield from zip(batch["doc_id"].to_pylist(), scores, strict=True)

        return map_partitions(
            statistics, score_partition, "doc_id BIGINT, score DOUBLE"
        )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold."""
    shape = (_NUM_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros(shape)
        for batch in slices(batches):
            rows = np.column_stack(
                [features.of(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        return (row for row in enumerate(sums.reshape(-1, shape[-1])) if row[1].any())

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterable[tuple]:
        sums = defaultdict(float)
        for batch in batches:
            rows = batch["sums"].flatten().to_numpy().reshape(-1, shape[-1])
            for equation_idx, row in zip(
                batch["equation"].to_pylist(), rows, strict=True
            ):
                sums[equation_idx] += row
        return sums.items()

    schema = "equation INT, sums ARRAY<DOUBLE>"
    partial_sums = map_partitions(examples, sum_partition, schema).repartition(
        "equation"
    )
    equations = np.zeros(shape)
    for equation_idx, sums in map_partitions(
        partial_sums, merge_sums, schema
    ).collect():
        equations[divmod(equation_idx, shape[1])] = sums
    return equations


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the weights. The intercept (last) gets only a tiny penalty to avoid singularity."""
    penalties = np.append(np.full(len(equations) - 1, penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _compute_score_bins(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> list[tuple]:
    """Return sorted (score, row count, label sum) bins, scoring fold f with `weights[f]`."""

    def bin_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches):
            predictions = (
                features.of(batch["statistics"]) * weights[batch["fold"].to_numpy()]
            ).sum(axis=1)
            bin_ids = (
                (predictions.clip(*_SCORE_RANGE) / _SCORE_STEP).round().astype(int)
            )
            yield from zip(bin_ids.tolist(), batch["label"].to_pylist(), strict=True)

    scored = map_partitions(examples, bin_scores, "step INT, label DOUBLE")
    bins = sorted(scored.groupBy("step").agg(F.count("*"), F.sum("label")).collect())
    return [
        (bin_id * _SCORE_STEP, count, label_sum) for bin_id, count, label_sum in bins
    ]


def fit_isotonic_curve(
    bins: Sequence[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for score, count, label_sum in bins or [(0.0, 2, 1.0)]:
        pool = np.array([score * count, label_sum, count])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sum, label_sum, count = np.transpose(pools)
    return score_sum / count, label_sum / count


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to all labelled rows of `compute_document_statistics`.

    `labels` has columns `doc_id` and `quality`. The kernel bandwidth for each statistic is its
    standard deviation over all documents times the square root of the number of statistics.
    """
    stddevs = [F.stddev_pop(F.col("statistics")[i]) for i in range(STATISTIC_COUNT)]
    bandwidths = np.array(
        [max(round(x or 0, 6), 0.01) for x in statistics.agg(*stddevs).first()]
    )
    features = FourierFeatures.draw(
        bandwidths * sqrt(STATISTIC_COUNT), feature_count, seed
    )

    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = stage(statistics.join(mean_labels, "doc_id").drop("doc_id"), "examples")
    fold_equations = _build_normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - held_out, penalty)
            for held_out in fold_equations
        ]
    )
    curve = fit_isotonic_curve(
        _compute_score_bins(examples, features, out_of_fold_weights)
    )
    return QualityModel(features, _solve_ridge(total_equations, penalty), *curve)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `score`, the probability that quality is 1, for each input row.

    Scoring uses only the row's full text; null text is treated as empty. Labels other than 0 and 1,
    or with a null or unknown doc_id, are ignored, and multiple labels for one ID are averaged.
    Without labels every score is 0.5. Duplicate rows get the same score, a null doc_id is
    preserved, other columns are ignored, and empty input returns no rows.
    """
    statistics = compute_document_statistics(documents)
    return fit_quality_model(statistics, labels).score(statistics)
