"""Classify document quality using text features and site-level priors.

A logistic regression model trained on labelled documents scores each text as a log-likelihood
ratio. ``shrinkage`` aggregates the predictions over the whole corpus into a prior for each host and
path. The posterior odds are the likelihood ratio times the prior odds, so the site only changes
the outcome in borderline cases.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
    xxhash64,
)

from fuelstats.errors import UnsuitableDataError
from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    select_texts,
)
from fuelstats.llm.quality_features import extract_surface_features, hash_distinct_words
from fuelstats.llm.shrinkage import with_site_rates
from fuelstats.workspace import checkpoint

DEFAULT_MAX_LABELS = 20_000
MAX_MARKER_WORDS = 500

# At least this fraction of the documents containing a marker word must fail the criterion.
_MARKER_PRECISION = 0.9

_RIDGE_PENALTY = 1.0
_MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class Classifier:
    """A logistic model for one criterion, using surface features and low-quality marker words."""

    markers: np.ndarray
    weights: np.ndarray
    bias: float
    base_log_odds: float


def train_classifiers(
    docs: DataFrame, labels: DataFrame, max_labels: int = DEFAULT_MAX_LABELS
) -> dict[str, Classifier]:
    """Train one classifier per boolean column of ``labels`` other than ``doc_id``; true means good.

    At most ``max_labels`` labelled documents are used, sampled by a hash of their id. Null labels
    and labels with no matching document are ignored, and conflicting labels resolve to false.
    A criterion with no labels accepts every text that has words. If different texts share an id,
    the label applies to the one that sorts first.
    """
    criteria = [name for name in labels.columns if name != "doc_id"]
    if not criteria:
        raise UnsuitableDataError("The labels need a boolean column beside doc_id")
    texts = select_texts(docs)
    resolved_labels = array(*(F.min(labels[name].cast("boolean")) for name in criteria))
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(resolved_labels.alias("good"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id", "good")
    sample = checkpoint(labelled.agg(F.min("text").alias("text")))
    return {
        name: _train_classifier(
            sample.withColumn("good", col("good")[index]).dropna(subset="good")
        )
        for index, name in enumerate(criteria)
    }


def classify_documents(
    docs: DataFrame, classifiers: Mapping[str, Classifier], host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id``, a ``kept`` flag, ``score`` and one struct per criterion for each row.

    Each struct holds the text's ``evidence``, the leave-one-out ``host_rate`` and ``path_rate``,
    and the ``posterior`` probability that the document is good. ``score`` is the minimum
    posterior, and a document is kept if it is at least 0.5. A text without words scores 0 and
    contributes the labels' base rate to its site, as it carries no signal. A null host or path is
    treated as a regular site, and duplicate rows are counted separately.
    """
    predictions = _predict_quality(docs, list(classifiers.values()), host, path)
    return predictions.drop("variant").toDF("doc_id", "kept", "score", *classifiers)


def filter_by_quality(
    docs: DataFrame, classifiers: Mapping[str, Classifier], host: Column, path: Column
) -> DataFrame:
    """Return the rows kept by ``classify_documents``, with all their columns.

    Rows are joined on the full text key, so different texts sharing an id are filtered separately.
    """
    kept = _predict_quality(docs, list(classifiers.values()), host, path).filter("kept")
    return select_keyed_rows(docs).join(kept, TEXT_KEY, "left_semi").select("row.*")


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and first path directory; null if it is malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _predict_quality(
    docs: DataFrame, models: list[Classifier], host: Column, path: Column
) -> DataFrame:
    """Return the text key, ``kept``, ``score`` and each model's prediction for every row."""
    site_cols = (
        xxhash64(host).alias("host"),
        xxhash64(host, lit(0), path).alias("path"),
    )

    def predict_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            features = _extract_features(
                batch["text"], [model.markers for model in models]
            )
            logits = np.column_stack(
                [x @ m.weights + m.bias for x, m in zip(features, models)]
            )
            logits[features[0][:, 0] == 0] = -np.inf
            keys = batch.select([*TEXT_KEY, "host", "path"])
            yield keys.append_column("log_odds", arrays.matrix_to_list_array(logits))

    schema = f"{TEXT_KEY_SCHEMA}, host bigint, path bigint, log_odds array<double>"
    rows = select_keyed_texts(docs, *site_cols).mapInArrow(predict_batches, schema)
    prediction_cols = [f"verdict_{index}" for index in range(len(models))]
    for index, model in enumerate(models):
        log_odds = col("log_odds")[index]
        probability = _sigmoid(
            when(log_odds > -math.inf, log_odds).otherwise(model.base_log_odds)
        )
        rows = with_site_rates(
            checkpoint(rows.withColumn("chance", probability)), "chance"
        )
        evidence = log_odds - model.base_log_odds
        prior = least(
            greatest("path_rate", lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY)
        )
        posterior = _sigmoid(evidence + log(prior / (1 - prior))).alias("posterior")
        prediction = struct(
            evidence.alias("evidence"), "host_rate", "path_rate", posterior
        )
        rows = rows.withColumn(prediction_cols[index], prediction).drop(
            "host_rate", "path_rate"
        )
    score = array_min(array(*prediction_cols)["posterior"])
    return rows.select(
        *TEXT_KEY, (score >= 0.5).alias("kept"), score.alias("score"), *prediction_cols
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features(
    texts: pa.Array, marker_lists: list[np.ndarray]
) -> list[np.ndarray]:
    """Build a matrix of surface features and marker word counts for each marker list."""
    surface_features = extract_surface_features(texts)
    words, bounds = hash_distinct_words(texts)
    marker_counts = (
        arrays.sum_lists(np.isin(words, markers), bounds) for markers in marker_lists
    )
    return [
        np.column_stack([surface_features, count > 0, np.log1p(count)])
        for count in marker_counts
    ]


def _train_classifier(sample: DataFrame) -> Classifier:
    num_good, num_bad = sample.agg(count_if("good"), count_if(~col("good"))).first()
    markers = (
        _select_marker_words(sample, num_good, num_bad)
        if num_good and num_bad
        else np.zeros(0, np.int64)
    )

    def extract_batch_features(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            (features,) = _extract_features(batch["text"], [markers])
            yield pa.record_batch(
                {
                    "good": batch["good"],
                    "features": arrays.matrix_to_list_array(features),
                }
            )

    table = sample.mapInArrow(
        extract_batch_features, "good boolean, features array<double>"
    ).toArrow()
    num_features = _extract_features(pa.array([""]), [markers])[0].shape[1]
    features = arrays.flatten_lists(table["features"].combine_chunks())[0].reshape(
        -1, num_features
    )
    base_log_odds = math.log((num_good + 1) / (num_bad + 0.5))
    if not (num_good and num_bad):
        return Classifier(markers, np.zeros(num_features), base_log_odds, base_log_odds)
    return Classifier(
        markers,
        *_fit_logistic_regression(features, table["good"].to_numpy()),
        base_log_odds,
    )


def _select_marker_words(sample: DataFrame, num_good: int, num_bad: int) -> np.ndarray:
    """Select words significantly associated with bad documents, correcting for multiple testing."""

    def count_words_by_label(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            words, bounds = hash_distinct_words(batch["text"])
            is_good = np.repeat(
                batch["good"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            unique_words, word_indices = np.unique(words, return_inverse=True)
            counts = {
                "good": np.bincount(word_indices, is_good),
                "bad": np.bincount(word_indices, ~is_good),
            }
            if len(unique_words):
                yield pa.record_batch({"word": unique_words, **counts})

    counts = sample.mapInArrow(
        count_words_by_label, "word bigint, good double, bad double"
    ).groupBy("word")
    counts = checkpoint(
        counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    doc_freq = col("good") + col("bad")
    log_likelihood_ratio = sum(
        coalesce(
            col(label) * log(col(label) / doc_freq * (num_good + num_bad) / total),
            lit(0.0),
        )
        for label, total in (("good", num_good), ("bad", num_bad))
    )
    markers = (
        counts.filter(col("bad") >= _MARKER_PRECISION * doc_freq)
        .filter(log_likelihood_ratio > math.log(counts.count() + 1))
        .orderBy(log_likelihood_ratio.desc(), "word")
        .take(MAX_MARKER_WORDS)
    )
    return np.array([marker["word"] for marker in markers], np.int64)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression using Newton's method with a step-halving line search."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, np.where(labels, -logits, logits)).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            return weights[:-1] / scale, float(
                weights[-1] - weights[:-1] @ (mean / scale)
            )
