"""The arithmetic of Katz backoff (Katz 1987) on one shard of n-grams, inside a task.

An n-gram is a row of word ids from the newest to the oldest: the word predicted, then its context.
A shard is a trie with one ``Level`` for each length of context. With ``radix`` above every id, a
context is stored as ``parent * radix + oldest word``, where ``parent`` is the index of the context
that is one word shorter, and an n-gram as ``context index * radix + word``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Counts above this are taken to be reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def compute_good_turing_factors(kinds_seen: np.ndarray) -> np.ndarray:
    """The factor by which each count is discounted; the last is for all larger counts.

    ``kinds_seen[r]`` is the number of n-grams that occur ``r`` times. A count for which these
    numbers are too irregular to give a factor between 0 and 1 is not discounted.
    """
    limit = MAX_DISCOUNTED_COUNT
    tokens = np.arange(limit + 2) * kinds_seen[: limit + 2].astype(float)
    with np.errstate(all="ignore"):
        reliable = tokens[limit + 1] / tokens[1]
        factors = (tokens[2:] / tokens[1:-1] - reliable) / (1 - reliable)
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
    )


def apply_discounts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts times their factors from ``good_turing``."""
    return counts * factors[np.minimum(counts, len(factors) - 1)]


@dataclass(frozen=True)
class Unigrams:
    """The count of every word, as steps over ids that are ordered by falling count.

    N tokens have fewer than ``sqrt(2N)`` different counts, so this is small for any corpus. The
    last step is the unknown word, with count 0, which gets all that discounting frees.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def size(self) -> int:
        """The number of known words, which is also the id of the unknown word."""
        return int(self.first_ids[-1])

    @property
    def total(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        """How often each word occurs in the training texts."""
        return self.counts[self._step(ids)]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """The discounted chance of each word."""
        words = np.diff(self.first_ids)
        counts = self.counts[:-1]
        kept = apply_discounts(
            counts, compute_good_turing_factors(compute_count_of_counts(counts, words))
        )
        total, freed = _reserve_unseen_mass(
            np.float64(self.total), (counts - kept) @ words
        )
        return (np.append(kept, freed) / total)[self._step(ids)]

    def _step(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1


class NgramLevel(NamedTuple):
    """The sorted contexts of one length, and the sorted n-grams that follow them, with counts."""

    contexts: np.ndarray
    ngrams: np.ndarray
    counts: np.ndarray


class ContextMasses(NamedTuple):
    """Sums over the words seen after each context. Shards that share a context add theirs up.

    They are of the words' counts, of what discounting takes from those, and of the same words'
    discounted counts after the shorter context.
    """

    total: np.ndarray
    freed: np.ndarray
    lower: np.ndarray


class BackoffWeights(NamedTuple):
    """For each context, what its counts are divided by, and the weight with which it backs off."""

    totals: np.ndarray
    backoffs: np.ndarray


def compute_count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """How many of the counts are 0, 1, 2 and so on, as far as ``good_turing`` needs to know."""
    beyond = MAX_DISCOUNTED_COUNT + 2
    return np.bincount(np.minimum(counts, beyond), weights, beyond)[:beyond].astype(
        np.int64
    )


def build_levels(
    ngrams: np.ndarray, counts: np.ndarray, radix: int
) -> list[NgramLevel]:
    """Add up counted n-grams of the highest order, and derive the lower orders from them."""
    levels = []
    context = np.zeros(len(counts), np.int64)
    for length in range(1, ngrams.shape[1]):
        contexts, context = np.unique(
            context * radix + ngrams[:, length], return_inverse=True
        )
        seen, which = np.unique(context * radix + ngrams[:, 0], return_inverse=True)
        levels.append(
            NgramLevel(contexts, seen, np.bincount(which, counts).astype(np.int64))
        )
    return levels


def decode_contexts(levels: list[NgramLevel], radix: int) -> list[np.ndarray]:
    """For each level, its contexts as rows of word ids, newest first."""
    rows = [np.zeros((1, 0), np.int64)]
    for level in levels:
        parents, oldest = np.divmod(level.contexts, radix)
        rows.append(np.column_stack([rows[-1][parents], oldest]))
    return rows[1:]


def sum_masses(
    levels: list[NgramLevel], unigrams: Unigrams, factors: np.ndarray
) -> list[ContextMasses]:
    """The masses of each level's contexts. ``factors`` has a row of discounts for each level."""
    radix, masses = unigrams.size + 1, []
    kept = [
        apply_discounts(level.counts, row)
        for level, row in zip(levels, factors, strict=True)
    ]
    for depth, level in enumerate(levels):
        context, word = np.divmod(level.ngrams, radix)
        if depth:
            shorter = level.contexts[context] // radix * radix + word
            lower = kept[depth - 1][
                _search_sorted_keys(levels[depth - 1].ngrams, shorter)[0]
            ]
        else:
            lower = unigrams.probability(word)
        terms = (level.counts, level.counts - kept[depth], lower)
        masses.append(ContextMasses(*(np.bincount(context, term) for term in terms)))
    return masses


def compute_backoff_weights(
    levels: list[NgramLevel], masses: list[ContextMasses], radix: int
) -> list[BackoffWeights]:
    """Weights that give a context's unseen words exactly the mass that its seen words freed."""
    weights, shorter_totals = [], np.ones(1)
    for level, mass in zip(levels, masses, strict=True):
        totals, freed = _reserve_unseen_mass(mass.total, mass.freed)
        unseen = 1 - mass.lower / shorter_totals[level.contexts // radix]
        weights.append(BackoffWeights(totals, freed / totals / unseen))
        shorter_totals = totals
    return weights


def compute_probabilities(
    ngrams: np.ndarray,
    levels: list[NgramLevel],
    weights: list[BackoffWeights],
    unigrams: Unigrams,
    factors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chance of each n-gram's word, given as much of its context as there are ``levels``.

    A seen n-gram has its discounted share of the context. An unseen one has its chance under the
    shorter context, times the context's backoff weight. Also returned are the length of the
    longest part of each context that the shard knows, and that part's index in its level.
    """
    length, radix = len(levels), unigrams.size + 1
    if not length:
        return unigrams.probability(ngrams[:, 0]), *np.zeros((2, len(ngrams)), np.int64)
    chance, known, context = compute_probabilities(
        ngrams, levels[:-1], weights[:-1], unigrams, factors
    )
    level, (totals, backoffs) = levels[-1], weights[-1]

    tokens = np.flatnonzero(known == length - 1)
    places, found = _search_sorted_keys(
        level.contexts, context[tokens] * radix + ngrams[tokens, length]
    )
    tokens, places = tokens[found], places[found]
    known[tokens], context[tokens] = length, places
    entries, seen = _search_sorted_keys(
        level.ngrams, places * radix + ngrams[tokens, 0]
    )
    own = apply_discounts(level.counts[entries], factors[length - 1]) / totals[places]
    chance[tokens] = np.where(seen, own, backoffs[places] * chance[tokens])
    return chance, known, context


def _reserve_unseen_mass(
    total: np.ndarray, freed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where discounting frees nothing, one more token is counted, so that no word is impossible."""
    return total + (freed == 0), freed + (freed == 0)


def _search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places of the wanted among sorted keys. Searching in order spares the CPU's cache."""
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    return places, keys[places] == wanted
