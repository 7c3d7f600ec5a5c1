"""Tests for the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from fuelstats.llm import backoff, katz, queries
from fuelstats.llm.katz import KatzSettings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    assign_doc_ids,
    random_words,
)

END = " end"


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.words = self.followers[()]
        self.kinds = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        tokens = [END] * (self.order - 1) + split_lowercase_words(text) + [END]
        ngrams = zip(*(tokens[offset:] for offset in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def discount(self, context_length, count):
        n_1, n_6, n_r, n_r_plus_1 = (
            self.kinds[context_length, r] for r in (1, 6, count, count + 1)
        )
        if count > 5 or n_1 in (0, 6 * n_6):
            return 1
        factor = ((count + 1) * n_r_plus_1 / (count * n_r) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return factor if 0 < factor < 1 else 1

    def seen(self, context):
        counts = self.followers[context]
        discounted = {
            word: count * self.discount(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, context):
        lower_order_mass = math.fsum(
            self.chance(context[1:], word) for word in self.seen(context)
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def chance(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return 1 - math.fsum(self.seen(()).values())
        return self.weight(context) * self.chance(context[1:], word)

    def result(self, text):
        events = self.events(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(events),
            sum(word in self.words for _, word in events),
            math.fsum(
                math.log10((self.words[word] + 1) / smoothed_total)
                for _, word in events
            ),
            math.fsum(math.log10(self.chance(*event)) for event in events),
        )


def make_corpus(seed, num_docs):
    rng = random.Random(seed)
    texts = [
        " ".join(random_words(rng, rng.randrange(60), 300)) for _ in range(num_docs)
    ]
    return [*EDGE_CASE_TEXTS, *(text.replace("w2 ", "hot pair ") for text in texts)]


@pytest.mark.parametrize(
    "settings",
    [
        KatzSettings(),
        KatzSettings(2, 150, 0),
        KatzSettings(3, 120, 20),
        KatzSettings(4, 200, 5),
    ],
    ids=str,
)
def test_scores_are_independent_of_shard_and_broadcast_settings(
    spark, tmp_path, settings
):
    train_rows = assign_doc_ids(make_corpus(7, 80))
    train_rows += train_rows[-2:]
    eval_rows = assign_doc_ids(
        [
            *make_corpus(7, 10),
            *make_corpus(8, 30),
            "never seen before",
            "w1 w3 " * 10_000,
        ]
    )
    katz.fit(make_documents_df(spark, train_rows), str(tmp_path / "a model"), settings)
    scores = katz.score_documents(
        make_documents_df(spark, eval_rows), katz.load(spark, str(tmp_path / "a model"))
    )
    reference = ReferenceKatz([text for _, text in train_rows], settings.order)
    assert_same_rows(
        collect_rows(scores),
        [(doc_id, *reference.result(text)) for doc_id, text in eval_rows],
    )


def test_probabilities_sum_to_one_for_each_context():
    ranks = np.random.default_rng(9).zipf(1.5, 4_000)
    vocab, tokens, counts = np.unique(ranks, return_inverse=True, return_counts=True)
    tokens = np.argsort(np.argsort(-counts))[tokens]
    unigrams = backoff.Unigrams(
        np.arange(len(vocab) + 1), np.append(np.sort(counts)[::-1], 0)
    )
    ngrams = np.column_stack([tokens[2:], tokens[1:-1], tokens[:-2]])
    radix = len(vocab) + 1
    levels = backoff.build_levels(ngrams, np.ones(len(ngrams)), radix)
    factors = np.array(
        [
            backoff.compute_good_turing_factors(
                backoff.compute_count_of_counts(level.counts)
            )
            for level in levels
        ]
    )
    weights = backoff.compute_backoff_weights(
        levels, backoff.sum_masses(levels, unigrams, factors), radix
    )
    assert (factors[:, 1] < 1).all()
    for context in [*ngrams[:300, 1:], (0, radix - 1), (radix - 1, 0)]:
        query_ngrams = np.column_stack([np.arange(radix), np.tile(context, (radix, 1))])
        probabilities, *_ = backoff.compute_probabilities(
            query_ngrams, levels, weights, unigrams, factors
        )
        assert probabilities.min() > 0
        assert probabilities.sum() == pytest.approx(1, abs=1e-12)


def test_handles_empty_input_and_duplicate_rows(spark, tmp_path):
    model = katz.fit(make_documents_df(spark, []), str(tmp_path / "model"))
    scores = katz.score_documents(
        make_documents_df(spark, [(1, "two words"), (1, "two words"), (2, None)]), model
    )
    assert sorted(collect_rows(scores)) == [(1, 6, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert katz.score_documents(make_documents_df(spark, []), model).count() == 0
