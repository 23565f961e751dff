"""Reports across index series against plain loops over small, made-up series."""

import math
import random
from datetime import timedelta

import pytest

from optlake.operators.comovement import index_lead_lag
from optlake.operators.quality import common_outages
from optlake.operators.volatility import decayed_volatility
from optlake.sources.schemas import INDEX_CANDLE_DDL
from tests.conftest import ts

START = ts("2023-12-31 22:00:00")


def bars(spark, series):
    """Index bars from {name: {minute after START: close}}."""
    rows = [("x", name, "binance", START + timedelta(minutes=minute), 1.0, 1e9, 1.0, float(close)) for name, closes in series.items()
            for minute, close in closes.items()]
    return spark.createDataFrame(rows, INDEX_CANDLE_DDL)


def test_outages_equal_a_count_of_every_minute(spark):
    made = random.Random(4)
    covered = {name: sorted({minute for minute in range(made.randint(0, 50), 300) if (minute // made.randint(5, 30)) % 3}) for name in "ABCD"}
    covered["E"] = [0, 2999]
    missing = {name: set(range(own[0], own[-1])) - set(own) for name, own in covered.items()}
    for least in (1, 2, 3):
        expected, run = [], None
        for minute in range(3001):
            names = [name for name in missing if minute in missing[name]]
            if len(names) >= least:
                run = run or [minute, minute, 0, set()]
                run = [run[0], minute, max(run[2], len(names)), run[3] | set(names)]
            elif run:
                expected.append((START + timedelta(minutes=run[0]), START + timedelta(minutes=run[1]), run[1] - run[0] + 1, run[2], sorted(run[3])))
                run = None
        found = common_outages(bars(spark, {name: dict.fromkeys(own, 1) for name, own in covered.items()}), least)
        assert sorted((row.outage_start, row.outage_end, row.minutes, row.most_series, row.index_names) for row in found.collect()) == expected


@pytest.mark.parametrize("half_life", [60.0, 0.5, 0.01])
def test_decayed_volatility_equals_a_loop(spark, half_life):
    made = random.Random(5)
    closes = {minute: 100 * math.exp(made.gauss(0, 0.01)) for minute in range(900) if minute % 97 and not 300 < minute < 420}
    found = {row.timestamp: row.volatility for row in decayed_volatility(bars(spark, {"A": closes}), half_life).collect()}
    squares, weights, last, expected = 0.0, 0.0, None, {}
    for minute, close in closes.items():
        if minute - 1 in closes:
            fade = 0.5 ** ((minute - last) / half_life) if last is not None else 0.0
            squares, weights, last = squares * fade + math.log(close / closes[minute - 1]) ** 2, weights * fade + 1, minute
            expected[START + timedelta(minutes=minute)] = math.sqrt(525600 * squares / weights)
    assert found == {at: pytest.approx(value, rel=1e-9) for at, value in expected.items()}


def test_lead_lag_finds_a_shifted_copy(spark):
    made = random.Random(6)
    leader = {minute: 100 + made.random() for minute in range(1500) if minute % 50}
    series = {"A": leader, "B": {minute + 7: 3 * close for minute, close in leader.items()}, "C": dict.fromkeys(range(1500), 5), "D": {0: 1, 1: 2}}
    found = index_lead_lag(bars(spark, series), max_lag=10).collect()
    assert [(row.index_name_a, row.index_name_b, row.lag) for row in found] == [("A", "B", 7)]
    assert found[0].correlation == pytest.approx(1) and found[0].returns == sum(minute - 1 in leader for minute in leader)
    early = {minute - 7: close for minute, close in leader.items()}
    assert [row.lag for row in index_lead_lag(bars(spark, {"A": leader, "B": early}), max_lag=10).collect()] == [-7]
