"""A skip-chain conditional random field over the tokens of documents.

Tokens are nodes.  Neighbouring tokens share one kind of edge, and tokens that
repeat or resemble an earlier one in the same document share another, however
far apart they are.  Each edge has a potential for every pair of labels, so
evidence at one place also counts at the others.  Labels are read off after
loopy message passing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHAIN, SKIP = 0, 1


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (np.log(np.exp(values - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


@dataclass
class SkipChain:
    """Weights of the features (feature, label) and of both kinds of edges (label before, label behind)."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, features: np.ndarray, links: np.ndarray, steps: int = 30) -> np.ndarray:
        """Probability of every label for each node.

        ``features`` has a row for each node; ``links`` has rows (earlier node,
        later node, kind of edge) and never crosses documents, so many documents
        can be given together.
        """
        own = features @ self.weights
        tail = np.concatenate([links[:, 0], links[:, 1]])
        head = np.concatenate([links[:, 1], links[:, 0]])
        pairs = np.concatenate([self.edges[links[:, 2]], self.edges[links[:, 2]].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(tail)), len(links))  # the message in the other direction
        messages = np.zeros((len(tail), own.shape[1]))
        for _ in range(steps if len(links) else 0):
            belief = own.copy()
            np.add.at(belief, head, messages)
            new = _log_sum(pairs + (belief[tail] - messages[back])[:, :, None], axis=1)
            new -= _log_sum(new, axis=1)[:, None]
            change = np.abs(new - messages).max()
            messages = (messages + new) / 2  # halfway, so that loops settle
            if change < 1e-3:
                break
        np.add.at(own, head, messages)
        return np.exp(own - _log_sum(own, axis=1)[:, None])

    @classmethod
    def fit(cls, features: np.ndarray, links: np.ndarray, labels: np.ndarray, kinds: int, steps: int = 400) -> SkipChain:
        """Weights under which each node's label is likely given its features and its neighbours' labels."""
        known = np.eye(kinds)[labels]
        model = cls(np.zeros((features.shape[1], kinds)), np.zeros((2, kinds, kinds)))
        moving = [np.zeros_like(model.weights), np.zeros_like(model.edges)]
        rate = 2.0 / max(len(labels), 1)
        for _ in range(steps):
            scores = features @ model.weights
            for kind in (CHAIN, SKIP):
                a, b = links[links[:, 2] == kind, :2].T
                np.add.at(scores, b, model.edges[kind][labels[a]])
                np.add.at(scores, a, model.edges[kind][:, labels[b]].T)
            gap = known - np.exp(scores - _log_sum(scores, axis=1)[:, None])
            slopes = [features.T @ gap, np.zeros_like(model.edges)]
            for kind in (CHAIN, SKIP):
                a, b = links[links[:, 2] == kind, :2].T
                slopes[1][kind] = known[a].T @ gap[b] + gap[a].T @ known[b]
            for value, slope, speed in zip((model.weights, model.edges), slopes, moving):
                speed *= 0.9
                speed += rate * slope - 1e-4 * value
                value += speed
        return model
