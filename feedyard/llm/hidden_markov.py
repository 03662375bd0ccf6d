"""Scaled forward and backward recursions of a hidden Markov model.

Texts are sequences of symbol numbers.  A batch is laid out by time: first
the first symbols of all its texts, longest text first, then the second ones.
One step of a recursion is then a single small matrix product for all texts
that are still going on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BATCH = 400_000  # symbols laid out at once; a longer text is a batch of its own


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each symbol (rows) in a state."""

    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray


def batches(texts: list[np.ndarray]):
    """Indices of texts, longest first, in groups of at most BATCH symbols."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    group = np.cumsum(sizes[order]) // BATCH
    return np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []


def by_time(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of ``texts`` (longest first) ordered by time, and where each time begins."""
    sizes = np.array([len(t) for t in texts])
    going = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than t
    begin = np.concatenate([[0], np.cumsum(going)])
    rank = np.repeat(np.arange(len(texts)), sizes)
    time = np.arange(len(rank)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    laid = np.empty(len(rank), texts[0].dtype)
    laid[begin[time] + rank] = np.concatenate(texts)
    return laid, begin


def likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each text's probability; 0 for a text without symbols."""
    found = np.zeros(len(texts))
    for group in batches(texts):
        symbols, begin = by_time([texts[i] for i in group])
        state = np.broadcast_to(model.first, (len(group), len(model.first)))
        total = np.zeros(len(group))
        for t in range(len(begin) - 1):
            here = symbols[begin[t]:begin[t + 1]]
            state = (state[:len(here)] @ model.moves if t else state) * model.symbols[here]
            scale = state.sum(1)
            state = state / scale[:, None]
            total[:len(here)] += np.log(scale)
        found[group] = total
    return found


def expected_counts(model: Model, texts: list[np.ndarray]) -> Model:
    """How often each first state, move and (symbol, state) is expected to occur in ``texts``."""
    states = len(model.first)
    first, moves, seen = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.symbols)
    for group in batches(texts):
        symbols, begin = by_time([texts[i] for i in group])
        emitted = model.symbols[symbols]
        forward = np.empty_like(emitted)
        for t in range(len(begin) - 1):
            a, b = begin[t], begin[t + 1]
            before = forward[begin[t - 1]:begin[t - 1] + b - a] @ model.moves if t else model.first
            here = before * emitted[a:b]
            scale = here.sum(1, keepdims=True)
            forward[a:b] = here / scale
            emitted[a:b] /= scale  # what the backward recursion needs
        after = np.ones((0, states))  # of the texts that go on
        for t in range(len(begin) - 2, -1, -1):
            a, b = begin[t], begin[t + 1]
            ending = np.ones((b - a, states))
            if len(after):
                moves += forward[a:a + len(after)].T @ after
                ending[:len(after)] = after @ model.moves.T
            after = emitted[a:b] * ending
            forward[a:b] *= ending  # now the probability of each state
        first += forward[:begin[1]].sum(0)
        for s in range(states):
            seen[:, s] += np.bincount(symbols, forward[:, s], len(seen))
    return Model(first, moves * model.moves, seen)
