"""Fitted smiles against the smile that made the points, and against many other parameters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from optlake.operators.smile import fit_smile, fitted_volatility_smile, smile_variance
from tests.conftest import ts


def error(k, v, *parameters):
    return float(np.sqrt(((smile_variance(k, *parameters) - v) ** 2).mean()))


@pytest.mark.parametrize("made", [(0.1, 0.4, -0.3, 0.05, 0.2), (0.0, 0.5, 0.9, -0.3, 0.01), (-0.04, 0.2, 0.0, 0.1, 0.2), (0.3, 0.0, 0.0, 0.0, 1.0)])
def test_points_on_a_smile_are_met(made):
    k = np.linspace(-0.6, 0.5, 9)
    v = smile_variance(k, *made)
    found = fit_smile(k, v)
    assert found["rmse"] <= 1e-4 and found["rmse"] == pytest.approx(error(k, v, *(found[name] for name in ("a", "b", "rho", "m", "sigma"))), abs=1e-9)


@pytest.mark.parametrize("seed", range(6))
def test_no_other_allowed_smile_fits_much_better(seed):
    rng = np.random.default_rng(seed)
    k = np.sort(rng.uniform(-1, 1, size=rng.integers(5, 20)))
    v = rng.uniform(0, 1, size=len(k)) ** 2 + (k ** 2 if seed % 2 else 0)
    found = fit_smile(k, v)
    assert found["b"] >= 0 and abs(found["rho"]) <= 1 and k[0] <= found["m"] <= k[-1] and 0.01 <= found["sigma"] <= 2
    assert found["a"] + found["b"] * found["sigma"] * np.sqrt(1 - found["rho"] ** 2) >= -1e-12
    # Random parameters, then ever smaller steps from the best of them.
    best, least, size = None, np.inf, 1.0
    for turn in range(20_000):
        if turn % 1000 == 0 and turn > 5000:
            size *= 0.6
        start = best if turn > 5000 else (0.3, 0.5, 0.0, 0.0, 0.5)
        a, b, rho, m, sigma = np.array(start) + size * rng.normal(size=5) * [0.3, 0.5, 0.5, 0.5, 0.5]
        b, rho, m, sigma = max(b, 0), np.clip(rho, -1, 1), np.clip(m, k[0], k[-1]), np.clip(sigma, 0.01, 2)
        a = max(a, -b * sigma * np.sqrt(1 - rho ** 2))
        own = error(k, v, a, b, rho, m, sigma)
        if own < least:
            best, least = (a, b, rho, m, sigma), own
    assert found["rmse"] <= max(1.01 * least, least + 1e-4)


def test_few_strikes_give_no_parameters(spark):
    rows = [("btc_usd", ts("2024-06-28"), strike, 100.0, 0.5) for strike in (80.0, 90.0, 100.0, 110.0, 120.0, 120.0)]
    rows += [("eth_usd", ts("2024-06-28"), strike, 100.0, 0.5) for strike in (80.0, 80.0, 90.0, 100.0, 110.0)] + [("sol_usd", ts("2024-06-28"), 80.0, 100.0, None)]
    surface = spark.createDataFrame(rows, "underlying_market string, expiration_timestamp timestamp, strike double, underlying_price double, implied_volatility double")
    found = {row.underlying_market: (row.points, row.sigma is None, row.rmse) for row in fitted_volatility_smile(surface).collect()}
    assert found == {"btc_usd": (6, False, pytest.approx(0, abs=1e-4)), "eth_usd": (5, True, None)}


def test_an_expiry_may_have_thousands_of_strikes():
    k, rng = np.linspace(-1, 1, 20_000), np.random.default_rng(3)
    noise = 0.01 * rng.normal(size=len(k))
    found = fit_smile(k, smile_variance(k, 0.1, 0.4, -0.3, 0.05, 0.2) + noise)
    assert found["rmse"] <= np.sqrt((noise ** 2).mean())


def test_expiries_are_fitted_in_several_tasks(spark):
    rows = [(f"coin{coin}_usd", ts("2024-06-28"), 80.0 + 10 * strike, 100.0, 0.5) for coin in range(40) for strike in range(5)]
    surface = spark.createDataFrame(rows, "underlying_market string, expiration_timestamp timestamp, strike double, underlying_price double, implied_volatility double")
    found = fitted_volatility_smile(surface).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 40 and len({row.task for row in found}) > 1
