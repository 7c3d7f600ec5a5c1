"""Test classifier accuracy on held-out data and site priors on synthetic corpora."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from fuelstats.llm import quality, queries
from fuelstats.llm.shrinkage import with_site_rates
from fuelstats.sources.literal import literal_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    split_words,
)

OUTCOMES_SCHEMA = "host string, path string, good double"


def rates_by_path(spark, rows):
    rates_df = with_site_rates(literal_table(spark, rows, OUTCOMES_SCHEMA), "good")
    return dict(collect_rows(rates_df.groupBy("path").agg(avg("path_rate"))))


def test_sparse_site_rates_shrink_toward_parent_rate(spark):
    rng = random.Random(19)
    true_rates = {"good": (0.98, 0.8), "bad": (0.3, 0.05), "mixed": (0.7, 0.4)}
    rows = [
        (host, f"{host}/{path_index}", float(rng.random() < rate))
        for host, path_rates in true_rates.items()
        for path_index, rate in enumerate(path_rates)
        for _ in range(400)
    ]
    rows += [
        (host, f"{host}/new", 1.0)
        for host in ("good", "bad", "lone", "few", "few", "few")
    ]
    estimated_rates = rates_by_path(spark, rows)
    global_rate = np.mean([row[2] for row in rows])
    assert estimated_rates["bad/1"] == pytest.approx(0.05, abs=0.04)
    assert estimated_rates["good/new"] == pytest.approx(0.89, abs=0.04)
    assert estimated_rates["bad/new"] == pytest.approx(0.175, abs=0.04)
    assert estimated_rates["lone/new"] == pytest.approx(global_rate, abs=0.001)
    assert global_rate < estimated_rates["few/new"] < 0.9


def test_sites_within_sampling_noise_share_same_prior(spark):
    rows = [(f"h{n % 7}", f"h{n % 7}/{n % 3}", float(n % 5 > 0)) for n in range(1_000)]
    assert list(rates_by_path(spark, rows).values()) == pytest.approx(
        [0.8] * 21, abs=0.001
    )


def test_site_prior_changes_outcome_only_for_ambiguous_text(spark):
    texts = {
        "fine": "plain words here.",
        "junk": "$$$ ### !!!",
        "doubtful": "plain $$$ here !!!",
    }
    cases = [("good", "fine")] * 40 + [("bad", "junk")] * 40
    cases += [(host, category) for host in ("good", "bad") for category in texts]
    rows = [
        (n, f"https://{host}.example/a/", texts[category])
        for n, (host, category) in enumerate(cases)
    ]
    docs_df = literal_table(spark, rows, "doc_id bigint, url string, text string")
    labels = [
        (n, category == "fine" or n == 82) for n, (_, category) in enumerate(cases)
    ]
    classifiers = quality.train_classifiers(
        docs_df, literal_table(spark, labels, "doc_id bigint, fine boolean")
    )
    filtered_df = quality.filter_by_quality(
        docs_df, classifiers, *quality.parse_host_and_path(col("url"))
    )
    assert {cases[row.doc_id] for row in filtered_df.collect()} == {
        ("good", "fine"),
        ("good", "doubtful"),
        ("bad", "fine"),
    }


@pytest.mark.parametrize(
    "labels", [[], [(1, True), (2, None), (99, False), (None, False)]]
)
def test_drops_only_blank_texts_without_negative_examples(spark, labels):
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, "long " * 100_000]) + [
        (1, "twice"),
        (1, "twice"),
        (2, "b"),
    ]
    rows += [(2, " "), *((doc_id, None) for doc_id in range(100, 140))]
    docs_df = make_documents_df(spark, rows)
    classifiers = quality.train_classifiers(
        docs_df, literal_table(spark, labels, "doc_id bigint, fine boolean")
    )
    filtered_df = quality.filter_by_quality(docs_df, classifiers, lit(None), lit(None))
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[:2] for row in collect_rows(filtered_df)) == sorted(
        r for r in rows if split_words(r[1])
    )
    assert (
        quality.classify_documents(
            make_documents_df(spark, []), classifiers, lit("a"), lit("b")
        ).count()
        == 0
    )
