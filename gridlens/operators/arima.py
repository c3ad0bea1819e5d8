"""ARIMA(2,1,1) with a constant by exact maximum likelihood, for series with missing days.

A Kalman filter follows the level of a series and its daily change; a missing day
is a step without an observation, so the next one is judged over the whole gap.
Arrays have a row per day and a column per series, and all columns are fitted
together. Runs inside tasks.
"""

from __future__ import annotations

import numpy as np

Z_95 = 1.959963984540054
# Parameters are searched on an unbounded scale; its ends stand for 0.9999, short of a unit root.
FARTHEST = 4.95
STEP = 1e-3
ITERATIONS = 40
STARTS = 3


def coefficients(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean change, both autoregressive terms and the moving-average term for points ``x`` (4, ...) of the search.

    Partial autocorrelations below 1 keep the changes stationary.
    """
    first, second, theta = np.tanh(np.clip(x[1:], -FARTHEST, FARTHEST))
    return x[0], first * (1 - second), second, theta


def follow(values: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run the filter at points ``x`` (4, points, series) over ``values`` (days, series; the first day observed).

    Returns the mean squared innovation in units of its expected variance, the
    sum of the logs of these variances, and for every day the level expected
    from the days before and its variance, of the first point.
    """
    mean, phi1, phi2, theta = coefficients(x)
    days, series = values.shape
    # Stationary variances of the change and of what it carries over to the next day.
    gain = (1 + phi2) / (1 - phi2)
    change = (1 + theta * theta + phi1 * theta * (1 + gain)) / ((1 - phi2 * phi2) - phi1 * phi1 * gain)
    lag = (phi1 * change + theta) / (1 - phi2)
    uu, uv, vv = change, phi2 * lag + theta, phi2 * phi2 * change + theta * theta
    ll = lu = lv = np.zeros(x.shape[1:])
    level, u, v = np.broadcast_to(values[0], x.shape[1:]), np.zeros(x.shape[1:]), np.zeros(x.shape[1:])
    squares, logs = np.zeros(x.shape[1:]), np.zeros(x.shape[1:])
    expected, variance = np.empty((2, days, series))
    expected[0], variance[0] = values[0], 0.0
    seen = ~np.isnan(values)
    for t in range(1, days):
        carried, with_level, with_u = phi1 * phi1 * uu + 2 * phi1 * uv + vv, phi1 * lu + lv, phi1 * uu + uv
        ll, lu, lv, uu, uv, vv = (ll + 2 * with_level + carried + 1, with_level + carried + 1, phi2 * (lu + with_u) + theta, carried + 1,
                                  phi2 * with_u + theta, phi2 * phi2 * uu + theta * theta)
        u, v = phi1 * u + v, phi2 * u
        level = level + mean + u
        expected[t], variance[t] = level[0], ll[0]
        if not seen[t].any():
            continue
        now = seen[t]
        error = np.where(now, values[t] - level, 0.0)
        squares = squares + error * error / ll
        logs = logs + np.where(now, np.log(ll), 0.0)
        by_u, by_v = np.where(now, lu / ll, 0.0), np.where(now, lv / ll, 0.0)
        level, u, v = level + error, u + by_u * error, v + by_v * error
        uu, uv, vv = uu - by_u * lu, uv - by_u * lv, vv - by_v * lv
        ll, lu, lv = np.where(now, 0.0, ll), np.where(now, 0.0, lu), np.where(now, 0.0, lv)
    return squares / np.maximum(seen.sum(axis=0) - 1, 1), logs, expected, variance


def misfit(values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """-2 log likelihood at points ``x``, up to a constant, at the best variance for each."""
    squares, logs, _, _ = follow(values, x)
    return (np.isfinite(values).sum(axis=0) - 1) * np.log(np.maximum(squares, 1e-300)) + logs


def fit(values: np.ndarray) -> np.ndarray:
    """The most likely point (4, series) for every series, scaled so that its changes are of size 1.

    The best points of a coarse grid are improved by Newton steps with numeric
    derivatives, several step lengths at once, until none helps.
    """
    series = values.shape[1]
    span = np.array([np.flatnonzero(~np.isnan(column))[-1] for column in values.T])
    drift = (values[span, np.arange(series)] - values[0]) / np.maximum(span, 1)
    grid = np.array(np.meshgrid([-0.6, 0.0, 0.6], [-0.5, 0.0, 0.5], [-2.0, -1.0, 0.0, 1.0])).reshape(3, -1)
    points = np.concatenate([np.broadcast_to(drift, (1, grid.shape[1], series)), np.repeat(grid[:, :, None], series, 2)])
    order = np.argsort(misfit(values, points), axis=0)[:STARTS]
    x = np.take_along_axis(points, order[None], 1)
    best = misfit(values, x)
    unit = np.eye(4) * STEP
    pairs = [(i, j) for i in range(4) for j in range(i)]
    moves = np.concatenate([unit, -unit, [unit[i] + unit[j] for i, j in pairs]])
    damping = np.array([0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0])
    for _ in range(ITERATIONS):
        around = misfit(values, (x[:, None] + moves.T[:, :, None, None]).reshape(4, -1, series)).reshape(len(moves), *best.shape)
        up, down = around[:4], around[4:8]
        slope = np.moveaxis((up - down) / (2 * STEP), 0, -1)
        bend = np.zeros((*best.shape, 4, 4))
        for i in range(4):
            bend[..., i, i] = (up[i] + down[i] - 2 * best) / STEP ** 2
        for k, (i, j) in enumerate(pairs):
            bend[..., i, j] = bend[..., j, i] = (around[8 + k] - up[i] - up[j] + best) / STEP ** 2
        # Eigenvalues turned positive make every step lead downhill.
        size, axes = np.linalg.eigh(bend)
        along = np.einsum("...ji,...j->...i", axes, slope)
        size = np.maximum(np.abs(size), 1e-6)
        steps = -along / (size + damping[:, None, None, None] * size.mean(axis=-1, keepdims=True))
        trial = x[:, None] + np.moveaxis(np.einsum("...ij,...j->...i", axes, steps), -1, 0)
        trial[1:] = np.clip(trial[1:], -FARTHEST, FARTHEST)
        found = misfit(values, trial.reshape(4, -1, series)).reshape(len(damping), *best.shape)
        found = np.where(np.isnan(found), np.inf, found)
        choice = found.argmin(axis=0)
        least = np.take_along_axis(found, choice[None], 0)[0]
        better = least < best
        x = np.where(better, np.take_along_axis(trial, choice[None, None], 1)[:, 0], x)
        gained, best = np.where(better, best - least, 0.0), np.where(better, least, best)
        if gained.max() < 1e-4:
            break
    return np.take_along_axis(x, best.argmin(axis=0)[None, None], 1)[:, 0]


def expected_levels(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every day and series the level expected from the days observed before it, and half its 95% interval.

    The first day must be observed. Days after the last observed one are forecasts.
    """
    first = values[0]
    changes = np.array([np.diff(column[~np.isnan(column)]).std() for column in values.T])
    scale = np.where(changes > 0, changes, 1.0)
    scaled = (values - first) / scale
    x = fit(scaled)[:, None]
    squares, _, expected, variance = follow(scaled, x)
    return first + scale * expected, Z_95 * scale * np.sqrt(squares[0] * variance)
