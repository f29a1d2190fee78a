"""Prediction by partial matching: the code length of texts under byte contexts.

The model is a trie of byte contexts, kept as a sorted table for each depth. A byte is
predicted from the longest context seen in training. If it never followed that context,
the model escapes to the next shorter one, at a cost that grows with the number of
different bytes seen there (method D), and leaves out the bytes that the longer context
would have predicted. Below the shortest context all other bytes are equally likely.
"""

from __future__ import annotations

import numpy as np

from panelforge.llm.byte_grams import find, summed


class PartialMatching:
    """Log probabilities (base 10) of grams, from the counts of the highest order.

    ``shorter`` is a model of a lower order. With it, ``codes`` may be a part of all grams: those
    whose contexts end in some sequences of one byte more than its order.
    """

    def __init__(self, order: int, codes: np.ndarray, counts: np.ndarray, shorter: PartialMatching | None = None):
        self.order, first = order, shorter.order + 1 if shorter else 0
        own = [None] * (order + 1 - first)
        self.grams, self.counts = (shorter.grams + own, shorter.counts + own) if shorter else (own, own[:])
        for k in range(order, first - 1, -1):
            self.grams[k], self.counts[k] = codes, counts
            codes, counts = summed(codes & np.uint64((1 << 8 * k) - 1), counts)
        held = (shorter.contexts, shorter.total, shorter.kinds, shorter.taken) if shorter else ([], [], [], [])
        self.contexts, self.total, self.kinds, self.taken = map(list, held)
        for k in range(first, order + 1):
            contexts, starts = np.unique(self.grams[k] >> np.uint64(8), return_index=True)
            self.contexts.append(contexts)
            self.total.append(np.add.reduceat(self.counts[k], starts) if len(starts) else self.counts[k])
            self.kinds.append(np.diff(np.append(starts, len(self.grams[k]))))
            # What the bytes of this context count for in the next shorter one.
            taken = np.zeros(0, np.int64)
            if k and len(starts):
                at, _ = find(self.grams[k - 1], self.grams[k] & np.uint64((1 << 8 * k) - 1))
                taken = np.add.reduceat(self.counts[k - 1][at], starts)
            self.taken.append(taken)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The log probability of each gram's last byte after the others."""
        out = np.zeros(len(codes))
        rows = np.arange(len(codes))  # of those not predicted yet
        left_out, kinds_out = np.zeros(len(codes)), np.zeros(len(codes))
        for k in range(self.order, -1, -1):
            own = codes[rows] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, seen = find(self.contexts[k], own >> np.uint64(8))
            gram, there = find(self.grams[k], own)
            if not len(self.grams[k]):
                continue
            kinds = self.kinds[k][context] - kinds_out[rows]
            whole = self.total[k][context] - left_out[rows]
            with np.errstate(divide="ignore", invalid="ignore"):
                step = np.where(there, self.counts[k][gram] - 0.5, 0.5 * kinds) / whole
            out[rows] += np.where(seen & (whole > 0) & (step > 0), np.log10(np.where(step > 0, step, 1)), 0.0)
            kinds_out[rows] = np.where(seen, self.kinds[k][context], 0)
            left_out[rows] = np.where(seen, self.taken[k][context], 0) if k else 0
            rows = rows[~there]
        out[rows] -= np.log10(np.maximum(256 - len(self.grams[0]), 1))
        return out
