"""A smooth volatility smile per underlying and expiry."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_STRIKES = 5
LEAST_SIGMA, MOST_SIGMA = 0.01, 2.0
REFINED = 6
MOST_CELLS = 1_000_000
PARAMETERS = ["a", "b", "rho", "m", "sigma", "rmse"]


def smile_variance(k, a, b, rho, m, sigma):
    """Variance at log-moneyness k: straight wings that a hyperbola of width sigma joins at m."""
    return a + b * (rho * (k - m) + np.sqrt((k - m) ** 2 + sigma ** 2))


def _best_wings(k: np.ndarray, v: np.ndarray, m: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Rows (squared error, a, b, rho) of the best allowed smile for every m and sigma."""
    size = max(1, MOST_CELLS // len(k))
    return np.concatenate([_wings(k, v, m[at:at + size], sigma[at:at + size]) for at in range(0, len(m), size)])


def _wings(k: np.ndarray, v: np.ndarray, m: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """``_best_wings`` for as many pairs as fit into memory at once.

    With m and sigma fixed a smile is a sum of three curves: level, k - m and the root r. In
    an orthonormal basis of these, each curve and the points' nearest smile have three
    coordinates, so every further comparison costs the same for any number of points.

    The error is convex in a, b and rho. So the best smile is either the free least-squares
    fit, or it lies on the edge of what is allowed: a flat wing (rho is 1 or -1), or a
    variance that touches zero.
    """
    root, spread, level = np.sqrt(len(k)), k - k.mean(), v.mean()
    width = np.sqrt(spread @ spread)
    line = spread / width
    tilt = v @ line
    bent = v - level - tilt * line
    r = np.sqrt((k - m[:, None]) ** 2 + sigma[:, None] ** 2)
    mean_x, mean_r = k.mean() - m, r.mean(axis=1)
    r -= mean_r[:, None]
    slant = r @ line
    r -= slant[:, None] * line
    curve = np.sqrt((r ** 2).sum(axis=1))
    r /= np.where(curve > 1e-13 * root * mean_r, curve, np.inf)[:, None]
    bend = r @ bent
    rest = ((bent - bend[:, None] * r) ** 2).sum(axis=1)
    points = np.stack([np.full(len(m), root * level), np.full(len(m), tilt), bend])
    one, x, wings = (np.stack(np.broadcast_arrays(*parts, m)[:3]) for parts in (
        (root, 0.0, 0.0), (root * mean_x, width, 0.0), (root * mean_r, slant, curve)))

    b = np.divide(bend, curve, out=np.zeros(len(m)), where=curve > 0)
    slope = (tilt - slant * b) / width
    a = level - slope * mean_x - b * mean_r
    allowed = (b > 0) & (np.abs(slope) <= b) & (a + sigma * np.sqrt(np.maximum(b ** 2 - slope ** 2, 0)) >= 0)
    best = np.stack([np.where(allowed, rest, np.inf), a, b, np.divide(slope, b, out=np.zeros(len(m)), where=allowed)], axis=1)
    edge = np.flatnonzero(~allowed)
    if len(edge):
        best[edge] = _on_the_edge(points[:, edge], one[:, edge], x[:, edge], wings[:, edge], sigma[edge])
        best[edge, 0] += rest[edge]
    return best


def _on_the_edge(points: np.ndarray, one: np.ndarray, x: np.ndarray, wings: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """The best smiles with a flat wing or a variance that touches zero, from coordinates of all curves."""
    def share(curve):
        return np.maximum((curve * points[:, None]).sum(axis=0), 0) / np.maximum((curve ** 2).sum(axis=0), 1e-300)

    def error(a, b, curve):
        return ((a * one[:, None] + b * curve - points[:, None]) ** 2).sum(axis=0)

    sides = np.array([[-1.0], [1.0]])
    flat = wings[:, None] + sides * x[:, None]
    b = np.maximum((flat[1:] * points[1:, None]).sum(axis=0), 0) / np.maximum((flat[1:] ** 2).sum(axis=0), 1e-300)
    a = (points[0] - b * flat[0]) / one[0]
    a, b = np.where(a < 0, 0.0, a), np.where(a < 0, share(flat), b)
    found = [np.stack([error(a, b, flat), a, b, np.broadcast_to(sides, a.shape)])]
    # rho is the cosine of an angle, in which the error is smooth up to the flat wings.
    angle, step = np.full(len(sigma), np.pi / 2), np.pi / 2
    for _ in range(10):
        angles = np.clip(angle + step * np.linspace(-1, 1, 9)[:, None], 0, np.pi)
        rho, lift = np.cos(angles), sigma * np.sin(angles)
        touching = rho * x[:, None] + wings[:, None] - lift * one[:, None]
        b = share(touching)
        errors = error(0.0, b, touching)
        angle, step = angles[errors.argmin(axis=0), np.arange(len(sigma))], step / 3
    found = np.concatenate([*found, np.stack([errors, -b * lift, b, rho])], axis=1)
    return found[:, found[0].argmin(axis=0), np.arange(len(sigma))].T


def fit_smile(k: np.ndarray, v: np.ndarray, starts: int = 12, rounds: int = 12) -> dict[str, float]:
    """Parameters of the smile with the least squared error at the points (k, v).

    A grid over m and sigma, with points and middles between points as m, finds the m to
    start from; around each, ever finer grids follow the best one. Places much closer than
    the least sigma give nearly the same smiles, so one of them stands for all.
    """
    own = np.unique(k)
    places = np.unique(np.concatenate([own, (own[1:] + own[:-1]) / 2, np.linspace(own[0], own[-1], 25)]))
    if own[-1] - own[0] > LEAST_SIGMA:
        places = places[np.unique(np.floor(places / (LEAST_SIGMA / 4)), return_index=True)[1]]
    widths = np.log(np.geomspace(LEAST_SIGMA, MOST_SIGMA, 20))
    m, width = (grid.ravel() for grid in np.meshgrid(places, widths))
    errors = _best_wings(k, v, m, np.exp(width))[:, 0].reshape(len(widths), -1)
    first = np.argsort(errors.min(axis=0))[:starts]
    m, width = places[first], widths[errors.argmin(axis=0)[first]]
    step_m, step_width = (own[-1] - own[0]) / 24, widths[1] - widths[0]
    around = np.stack(np.meshgrid(np.linspace(-1, 1, 5), np.linspace(-1, 1, 5)), axis=-1).reshape(-1, 2)
    for _ in range(rounds):
        grid_m = np.clip(m[:, None] + step_m * around[:, 0], own[0], own[-1])
        grid_width = np.clip(width[:, None] + step_width * around[:, 1], widths[0], widths[-1])
        errors = _best_wings(k, v, grid_m.ravel(), np.exp(grid_width.ravel()))[:, 0].reshape(grid_m.shape)
        best = np.arange(len(m)), errors.argmin(axis=1)
        m, width, step_m, step_width = grid_m[best], grid_width[best], step_m * 0.7, step_width * 0.7
    order = np.argsort(errors[best])[:REFINED]
    m, width, (_, a, b, rho) = _descend(k, v, np.stack([m, width], axis=1)[order])
    sigma = np.clip(np.exp(width), LEAST_SIGMA, MOST_SIGMA)
    rmse = np.sqrt(((smile_variance(k, a, b, rho, m, sigma) - v) ** 2).mean())
    return {name: float(value) for name, value in zip(PARAMETERS, (a, b, rho, m, sigma, rmse))}


def _descend(k: np.ndarray, v: np.ndarray, at: np.ndarray, rounds: int = 40) -> tuple[float, float, np.ndarray]:
    """Follow the error downhill from each row (m, log sigma) of ``at``, with damped Gauss-Newton steps; the best end.

    The best pairs often lie along a narrow, slanted valley, which a grid hardly follows.
    """
    low, high, small = np.array([k.min(), np.log(LEAST_SIGMA)]), np.array([k.max(), np.log(MOST_SIGMA)]), 1e-6
    factors = 10.0 ** np.arange(-2, 5)

    def fit(places: np.ndarray) -> np.ndarray:
        return _best_wings(k, v, places[..., 0].ravel(), np.exp(places[..., 1].ravel())).reshape(*places.shape[:-1], 4)

    at, damping = at.copy(), np.full(len(at), 1e-3)
    best, going = fit(at), np.arange(len(at))
    for _ in range(rounds):
        here = at[going]
        steps = np.where(here + small > high, -small, small)
        beside = here[:, None] + np.array([[0, 0], [1, 0], [0, 1]]) * steps[:, None]
        a, b, rho = np.moveaxis(fit(beside)[..., 1:, None], 2, 0)
        apart = smile_variance(k, a, b, rho, beside[..., :1], np.exp(beside[..., 1:])) - v
        slopes = (apart[:, 1:] - apart[:, :1]) / steps[:, :, None]
        curve, pull = slopes @ slopes.transpose(0, 2, 1), slopes @ apart[:, 0, :, None]
        own = (np.diagonal(curve, axis1=1, axis2=2) + 1e-12)[:, None, :, None] * np.eye(2)
        tries = np.linalg.solve(curve[:, None] + (damping[going, None] * factors)[..., None, None] * own, -pull[:, None])[..., 0]
        tries = np.clip(here[:, None] + tries, low, high)
        fits = fit(tries)
        chosen = np.arange(len(going)), fits[..., 0].argmin(axis=1)
        better = fits[chosen][:, 0] < best[going, 0] * (1 - 1e-9)
        damping[going] = np.maximum(damping[going] * factors[chosen[1]], 1e-10)
        going = going[better]
        if not len(going):
            break
        at[going], best[going] = tries[chosen][better], fits[chosen][better]
    end = best[:, 0].argmin()
    return at[end, 0], at[end, 1], best[end]


def fitted_volatility_smile(surface: DataFrame) -> DataFrame:
    """One smile per underlying and expiry, fitted to the variances that its options imply.

    Points are ``implied_volatility_surface`` rows with a volatility; k is the logarithm of
    strike over underlying price. With fewer than five distinct strikes the parameters are
    NULL. An expiry has at most a few thousand strikes, so a task fits it as a whole. Points are
    small but costly to fit: a fixed number of partitions keeps them from being merged into few tasks.
    """
    market = ["underlying_market", "expiration_timestamp"]

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        out = {**rows.iloc[0][market], "points": len(rows), **dict.fromkeys(PARAMETERS)}
        if rows.strike.nunique() >= LEAST_STRIKES:
            out |= fit_smile(np.log(rows.strike / rows.underlying_price).to_numpy(), rows.implied_volatility.to_numpy() ** 2)
        return pd.DataFrame([out])

    points = surface.where(F.col("implied_volatility").isNotNull()).select(*market, "strike", "underlying_price", "implied_volatility")
    tasks = int(surface.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(tasks, *market).groupBy(*market).applyInPandas(
        fitted, "underlying_market string, expiration_timestamp timestamp, points long, " + ", ".join(f"{name} double" for name in PARAMETERS))
