"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al. 2003).

Each history seen in training is a state, and each observed n-gram is an arc from its history.
If a state has no arc for the next token, its failure arc drops the oldest token from the history
and applies the backoff weight. The root state (the empty history) has an arc for every token.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pricewatch.llm.words import chain_hash

_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with a Dirichlet prior (MacKay and Peto 1995).

    P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m). The prior mass m is ``strength`` times
    c(h) to the power ``growth``, which models how the number of distinct continuations grows.
    Only counts are needed, which avoids collecting the continuations of frequent histories.
    Unigrams use add-one smoothing, with one extra count shared by all out-of-vocabulary tokens.
    """

    strength: float = 8.0
    growth: float = 0.8

    def prior_mass(self, counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order distribution for the given history counts."""
        return self.strength * np.maximum(counts, 1) ** self.growth


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the index of each input hash in that array.

    Sorting values is several times faster than argsort, so the original indices are packed into
    the low bits. The rare hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order.view(np.int64))
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes.sort(kind="stable")
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[: len(hashes)]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order.view(np.int64)] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


class NGrams:
    """N-grams of a token stream in which each text ends with an end-of-sequence (EOS) token.

    The EOS token also marks the start of the next text, and no n-gram extends back past it.
    N-grams are keyed by hash, with odd keys reserved for unigrams.
    """

    def __init__(
        self, tokens: np.ndarray, token_hashes: np.ndarray, order: int
    ) -> None:
        self.tokens = tokens
        unigram_hashes = token_hashes[tokens]
        follows_eos = np.roll(tokens == tokens[-1], 1)
        hashes = unigram_hashes
        is_valid = np.ones(len(tokens), bool)
        self._keys = [token_hashes | np.uint64(1)]
        self._places = []
        for length in range(2, order + 1):
            hashes = chain_hash(np.roll(hashes, 1), unigram_hashes)
            is_valid = is_valid if length == 2 else np.roll(is_valid, 1) & ~follows_eos
            self._keys.append(hashes[is_valid] & ~np.uint64(1))
            self._places.append(is_valid)

    def count(
        self, include: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram keys in ``[low, high]`` and their counts.

        Only occurrences that end on a token selected by the ``include`` mask are counted.
        """
        unigrams = np.bincount(
            self.tokens[include], minlength=len(self._keys[0])
        ).astype(np.int32)
        occurrences = np.concatenate(
            [unigrams, *(include[mask] for mask in self._places)]
        )
        keys = np.concatenate(self._keys)
        in_range = np.flatnonzero((keys >= low) & (keys <= high))
        keys, ngram_ids = factorize_hashes(keys[in_range])
        return keys, np.bincount(ngram_ids, occurrences[in_range]).astype(np.int64)

    def numbered(self) -> np.ndarray:
        """Return a matrix of n-gram IDs, where an ID is the rank of the n-gram's key.

        Entry ``[n - 1, i]`` is the ID of the n-gram ending at token i, or -1 if there is none.
        """
        _, ids = factorize_hashes(np.concatenate(self._keys))
        unigram_ids, *higher_order_ids = np.split(
            ids, np.cumsum(list(map(len, self._keys)))[:-1]
        )
        id_matrix = np.full((len(self._keys), len(self.tokens)), -1, np.int32)
        id_matrix[0] = unigram_ids[self.tokens]
        for row, mask, ngram_ids in zip(
            id_matrix[1:], self._places, higher_order_ids, strict=True
        ):
            row[mask] = ngram_ids
        return id_matrix


class BackoffAutomaton:
    """The subset of the corpus automaton reachable from one token stream.

    An n-gram's ID identifies its arc and, if it can be a history, its state. Weights are log10
    probabilities.
    """

    def __init__(
        self, ngrams: NGrams, counts: np.ndarray, normalizer: int, smoothing: Smoothing
    ):
        """Build the automaton from corpus-wide ``counts`` and the unigram ``normalizer``."""
        self.ending = ngrams.numbered()
        self.root = len(counts)
        self.is_arc = counts > 0
        self.depth = np.append(np.ones(len(counts), np.int8), np.int8(0))
        self.failure = np.full(len(counts), self.root, np.int32)
        mass = smoothing.prior_mass(counts)
        probability = (counts + 1) / normalizer
        for length, (lower_order_ids, ngram_ids) in enumerate(
            pairwise(self.ending), start=2
        ):
            seen = np.flatnonzero((ngram_ids >= 0) & self.is_arc.take(ngram_ids))
            arcs = ngram_ids[seen]
            history = lower_order_ids[seen - 1]
            suffix = lower_order_ids[seen]
            prior = mass.take(history)
            pseudocounts = prior * probability.take(suffix)
            probability[arcs] = (counts.take(arcs) + pseudocounts) / (
                counts.take(history) + prior
            )
            self.failure[arcs], self.depth[arcs] = suffix, length
        is_state = self.is_arc & (self.depth[:-1] < len(self.ending))
        self.target = np.where(
            is_state, np.arange(len(counts), dtype=np.int32), self.failure
        )
        eos_ngram_ids = self.ending[:, ngrams.tokens == ngrams.tokens[-1]]
        self.target[eos_ngram_ids[eos_ngram_ids >= 0]] = self.target[self.ending[0, -1]]
        self.is_arc[self.ending[0]] = True
        self.weight = np.log10(probability, out=probability)
        self.backoff_weight = np.log10(mass / (counts + mass), out=mass)

    def traverse(self) -> np.ndarray:
        """Traverse the stream from left to right and return each token's log10 probability.

        A state depends on at most ``order - 1`` tokens, so traversal is vectorized across chunks
        (lanes). Each lane derives its initial state from the tokens just before it.
        """
        order, n_tokens = self.ending.shape
        starts = np.arange(0, n_tokens, _LANE_TOKENS)
        states = np.full(len(starts), self.root)
        weights = []
        for step in range(1 - order, min(_LANE_TOKENS, n_tokens)):
            states, step_weights = self._advance(states, (starts + step) % n_tokens)
            weights.append(step_weights)
        return np.stack(weights[order - 1 :], axis=1).ravel()[:n_tokens]

    def _advance(
        self, states: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume the tokens at ``positions``, first following failure arcs as needed."""
        weights = np.zeros(len(states))
        arcs = self._arcs(states, positions)
        while len(unmatched := np.flatnonzero(~self.is_arc.take(arcs))):
            weights[unmatched] += self.backoff_weight.take(states[unmatched])
            states[unmatched] = self.failure.take(states[unmatched])
            arcs[unmatched] = self._arcs(states[unmatched], positions[unmatched])
        return self.target.take(arcs), weights + self.weight.take(arcs)

    def _arcs(self, states: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the ID of the n-gram formed by each state's history and its next token."""
        return self.ending[self.depth.take(states), positions]
