"""A modified Kneser-Ney model over bytes, from counts made by Spark."""

from __future__ import annotations

import numpy as np

from panelforge.llm.byte_grams import find, summed


class KneserNey:
    """Interpolated probabilities of grams, in arrays sorted by hash.

    The highest order uses counts, the lower ones the number of different bytes before a
    gram. Grams seen once, twice or more often are discounted by three amounts, which
    follow from how many grams were seen one to four times.

    ``shorter`` is a model of a lower order. With it, ``codes`` may be a part of all grams: those
    whose contexts end in some sequences of one byte more than its order. ``seen`` then tells
    how many of all grams were seen one to four times.
    """

    def __init__(self, order: int, codes: np.ndarray, counts: np.ndarray, shorter: KneserNey | None = None, seen: list[int] | None = None):
        self.order, first = order, shorter.order + 1 if shorter else 0
        tables = {order: (codes, counts)}
        for k in range(order - 1, first - 1, -1):
            higher = tables[k + 1][0] & np.uint64((1 << 8 * (k + 1)) - 1)
            tables[k] = summed(higher, np.ones(len(higher), np.int64))
        self.levels: list[tuple] = list(shorter.levels) if shorter else []
        for k in range(first, order + 1):
            grams, n = tables[k]
            own = seen if seen and k == order else [int((n == i).sum()) for i in (1, 2, 3, 4)]
            discount = _discounts(own)[np.minimum(n, 3)]
            contexts, starts = np.unique(grams >> np.uint64(8), return_index=True)
            spread = np.diff(np.append(starts, len(grams)))
            total = np.add.reduceat(n, starts) if len(starts) else n
            kept = np.add.reduceat(discount, starts) / total if len(starts) else discount
            lower = self._chance(grams, k - 1)
            chance = (n - discount) / np.repeat(total, spread) + np.repeat(kept, spread) * lower
            self.levels.append((grams, chance, contexts, kept))

    def _chance(self, codes: np.ndarray, k: int) -> np.ndarray:
        out, factor, rows = np.zeros(len(codes)), np.ones(len(codes)), np.arange(len(codes))
        for level in range(k, -1, -1):
            grams, chance, contexts, kept = self.levels[level]
            own = codes[rows] & np.uint64((1 << 8 * (level + 1)) - 1)
            at, there = find(grams, own)
            if len(grams):
                out[rows[there]] = factor[rows[there]] * chance[at[there]]
                context, seen = find(contexts, own >> np.uint64(8))
                factor[rows] *= np.where(seen, kept[context], 1.0)
            rows = rows[~there]
        out[rows] = factor[rows] / 256
        return out

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The log probability of each gram's last byte after the others."""
        return np.log10(self._chance(codes, self.order))


def _discounts(seen: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more, if ``seen`` grams were seen one to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in seen)
    part = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * part * n2 / n1, 2 - 3 * part * n3 / n2, 3 - 4 * part * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), i - 0.1) for i, d in enumerate(found) if i)])
