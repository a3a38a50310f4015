"""Linear-chain conditional random fields over batches of sequences."""

from __future__ import annotations

import numpy as np


def marginals(scores: np.ndarray, active: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities at each position, and expected label pairs, by forward-backward.

    Sequences are ordered from the longest to the shortest; ``active[t]`` of them have a
    position t.  ``scores`` holds the label scores of all first positions, then of all
    second ones, and so on.  Each position is normalised, which keeps long sequences in
    range and needs no logarithms.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    start = np.concatenate([[0], np.cumsum(active)])
    forward = np.empty_like(local)
    last = local[:active[0]] if len(active) else local
    for t in range(len(active)):
        here = slice(start[t], start[t + 1])
        if t:
            last = (last[:active[t]] @ step) * local[here]
        last = last / last.sum(axis=1, keepdims=True)
        forward[here] = last
    pairs = np.zeros_like(transitions)
    backward = np.ones_like(local)
    for t in range(len(active) - 1, 0, -1):
        n, here = active[t], slice(start[t], start[t + 1])
        ahead = local[here] * backward[here]
        behind = ahead @ step.T
        before = forward[start[t - 1]:start[t - 1] + n]
        pairs += (before / (before * behind).sum(axis=1, keepdims=True)).T @ ahead * step
        backward[start[t - 1]:start[t - 1] + n] = behind / behind.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), pairs


def best_path(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The most likely labels (steps, sequences) for scores (steps, sequences, labels), by Viterbi's algorithm."""
    steps, n, _ = scores.shape
    came = np.zeros(scores.shape, dtype=np.int8)
    best = scores[0]
    for t in range(1, steps):
        top = best[:, :1] + transitions[0]
        for label in range(1, len(transitions)):
            reach = best[:, label:label + 1] + transitions[label]
            np.copyto(came[t], label, where=reach > top)
            np.maximum(top, reach, out=top)
        best = top + scores[t]
    path = np.empty((steps, n), dtype=np.int8)
    path[-1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        path[t - 1] = came[t][np.arange(n), path[t]]
    return path


class Adam:
    """Adam steps for a list of arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.t = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9 ** self.t)) / (np.sqrt(s / (1 - 0.999 ** self.t)) + 1e-8)
