"""Exact solutions of many small linear programmes at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NEAR_ZERO = 1e-9


def minimise(objectives: Sequence[np.ndarray], rows: np.ndarray, limits: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Values x >= 0 of every programme that solve ``rows @ x == limits`` at the least first objective,
    then the least second one among those, and so on.

    Arrays have one entry per programme: objectives (b, n), rows (b, m, n), limits (b, m), none negative.
    ``basis`` names m columns that form a unit matrix, such as slacks. All programmes take their simplex
    steps together; the first improving column enters and ties leave by the lowest column, so no step
    sequence can repeat. An objective without a least value is an error.
    """
    count, height, width = rows.shape
    table = np.zeros((count, height + len(objectives), width + 1))
    table[:, :height, :width], table[:, :height, width] = rows, limits
    for k, costs in enumerate(objectives):
        table[:, height + k, :width] = costs
        table[:, height + k] -= np.einsum("bm,bmn->bn", costs[:, basis], table[:, :height])
    chosen = np.tile(basis, (count, 1))
    for k in range(len(objectives)):
        active = np.arange(count)
        while True:
            gains = table[active, height + k, :width] < -NEAR_ZERO
            # A column that would worsen an earlier objective stays out.
            gains &= (table[active, height:height + k, :width] <= NEAR_ZERO).all(axis=1)
            active, entering = active[gains.any(axis=1)], gains.argmax(axis=1)[gains.any(axis=1)]
            if not len(active):
                break
            now = table[active]
            each = np.arange(len(active))
            column = now[each, :, entering]
            up = column[:, :height] > NEAR_ZERO
            if not up.any(axis=1).all():
                raise ValueError("a linear programme has no least value")
            ratio = np.where(up, now[:, :height, width] / np.where(up, column[:, :height], 1.0), np.inf)
            tied = ratio <= ratio.min(axis=1, keepdims=True) + NEAR_ZERO * 1e-3
            leaving = np.where(tied, chosen[active], width).argmin(axis=1)
            pivot = now[each, leaving] / column[each, leaving][:, None]
            now -= column[:, :, None] * pivot[:, None, :]
            now[each, leaving] = pivot
            table[active] = now
            chosen[active, leaving] = entering
    values = np.zeros((count, width))
    np.put_along_axis(values, chosen, table[:, :height, width], axis=1)
    return np.maximum(values, 0.0)
