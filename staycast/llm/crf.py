"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

The score of a tag sequence is the sum of its inside tokens' feature weights, plus `coupling` for each pair of adjacent
inside tokens. With two tags, any transition matrix reduces to that single weight and the bias.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.blocks import flatten_code_points, offsets_to_row_indices
from staycast.llm.words import GOLDEN_GAMMA, mix64

PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4,)
WEIGHT_BITS = 21
MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens of a block. `starts` and `ends` are character offsets within each token's text.

    `features` holds one row of hashes per feature type: the lowercased word, then its prefixes and suffixes.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @property
    def follows(self) -> np.ndarray:
        """Whether each token has a preceding token in the same text."""
        has_previous = np.ones(len(self.starts) + 1, bool)
        has_previous[self.offsets] = False
        return has_previous[:-1]

    @property
    def slots(self) -> np.ndarray:
        """The index of each hashed feature in the weight table."""
        return (self.features >> (64 - WEIGHT_BITS)).view(np.int64)


@dataclass(frozen=True)
class SpanTagger:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability that each token is inside a span, given its whole text."""
        emissions = self.bias + self.weights[tokens.slots].sum(axis=0, dtype=np.float64)
        return forward_backward(emissions, self.coupling * tokens.follows)[0]


def tokenize(texts: pa.Array) -> Tokens:
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    characters, text_starts = flatten_code_points(padded)
    boundaries = np.flatnonzero(
        np.diff(np.strings.isalnum(characters.view("<U1")), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()

    # Prefix sums of a polynomial hash give the hash of any substring in constant time.
    powers = np.cumprod(np.full(len(characters), GOLDEN_GAMMA))
    prefix_hashes = np.insert(np.cumsum(characters * powers), 0, 0)
    feature_spans = [(starts, ends)]
    feature_spans += [
        (starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS
    ]
    feature_spans += [
        (np.maximum(ends - length, starts), ends) for length in SUFFIX_LENGTHS
    ]
    inverse_powers = np.cumprod(
        np.full(len(characters), pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    features = [
        mix64(
            (prefix_hashes[end] - prefix_hashes[start]) * inverse_powers[start]
            + (feature_type << 32)
        )
        for feature_type, (start, end) in enumerate(feature_spans)
    ]
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = text_starts[offsets_to_row_indices(offsets)]
    return Tokens(
        offsets, starts - base_offsets, ends - base_offsets, np.array(features)
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact marginal probabilities that each token is inside, and that both it and its predecessor are.

    `transitions[t]` couples tokens t - 1 and t. It is 0 at the start of a text, so many texts can share one chain.
    """
    odds = np.exp(np.clip(emissions, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    transition_factors = np.exp(transitions)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * transition_factors, odds, ones)
    backward = _solve_recurrence(
        (odds * np.roll(transition_factors, -1))[::-1], odds[::-1], ones
    )[::-1]
    marginal_odds = forward * backward / odds
    marginals = marginal_odds / (1 + marginal_odds)
    prev_odds = transition_factors * np.insert(forward, 0, 0)[:-1]
    return marginals, marginals * prev_odds / (1 + prev_odds)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all values of the recurrence x <- (a[t] * x + b[t]) / (c[t] * x + 1), starting from x = 0.

    Two steps compose into one of the same form, so the chain is halved recursively instead of evaluated sequentially.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def fit_tagger(
    tokens: Tokens,
    labels: np.ndarray,
    n_steps: int = 50,
    lr: float = 0.5,
    l2: float = 0.5,
) -> SpanTagger:
    """Maximise the L2-regularised conditional likelihood of `labels` (true inside a span) with AdaGrad."""
    active_slots, feature_ids = np.unique(tokens.slots, return_inverse=True)
    has_previous = tokens.follows
    n_pairs = (labels & np.roll(labels, 1) & has_previous).sum()
    prior = np.log((labels.sum() + 1) / (len(labels) + 100))
    initial = np.concatenate([np.zeros(len(active_slots)), [prior, 0]])
    params = initial.copy()
    sq_grad_sums = np.ones(len(initial))
    for _ in range(n_steps):
        bias, coupling = params[-2:]
        token_probs, pair_probs = forward_backward(
            bias + params[feature_ids].sum(axis=0), coupling * has_previous
        )
        errors = labels - token_probs
        weight_grad = sum(
            np.bincount(ids, errors, len(active_slots)) for ids in feature_ids
        )
        grad = np.append(
            weight_grad, [errors.sum(), n_pairs - pair_probs[has_previous].sum()]
        ) - l2 * (params - initial)
        sq_grad_sums += grad**2
        params += lr * grad / np.sqrt(sq_grad_sums)
    weights = np.zeros(2**WEIGHT_BITS, np.float32)
    weights[active_slots] = params[:-2]
    return SpanTagger(weights, *params[-2:].tolist())
