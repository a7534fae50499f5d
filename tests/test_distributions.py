"""Test the Kolmogorov-Smirnov operators against empirical CDFs evaluated at every value."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsift import schemas
from claimsift.operators.distributions import kolmogorov_survival, ks_test
from claimsift.operators.slices import ROWS_PER_TASK_SETTING
from claimsift.operators.sliding_ks import sliding_ks_tests
from claimsift.schemas import INTEGER, NUMBER, TEXT
from tests.support import assert_same_rows, table

RNG = random.Random(4)
SAMPLES = {
    "equal": ([1.0, 2.0, 2.0], [2.0, 1.0, 2.0]),
    "apart": ([1.0, 2.0], [3.0]),
    "all tied": ([5.0] * 30, [5.0] * 7),
    "shifted": tuple(
        [round(RNG.gauss(mean, 1), 2) for _ in range(400)] for mean in (0, 0.3)
    ),
    "one side empty": ([1.0], []),
}


@pytest.fixture(params=[40, 100_000], ids=["many slices", "one slice"])
def slicing(request, configure):
    configure({ROWS_PER_TASK_SETTING: request.param})


def reference_ks_statistic(baseline, recent) -> dict:
    cdf_diffs = (
        np.mean(np.less_equal(baseline, value)) - np.mean(np.less_equal(recent, value))
        for value in baseline + recent
    )
    sizes = {"baseline_count": len(baseline), "recent_count": len(recent)}
    return {**sizes, "ks_statistic": float(max(map(abs, cdf_diffs)))}


def test_ks_statistic_is_max_cdf_difference(spark, slicing):
    counts = [
        {
            "name": name,
            "value": value,
            "baseline": baseline.count(value),
            "recent": recent.count(value),
        }
        for name, (baseline, recent) in SAMPLES.items()
        for value in {*baseline, *recent}
    ]
    schema = schemas.columns(name=TEXT, value=NUMBER, baseline=INTEGER, recent=INTEGER)
    expected = [
        {"name": n, **reference_ks_statistic(*pair)}
        for n, pair in SAMPLES.items()
        if all(pair)
    ]
    assert_same_rows(
        ks_test(table(spark, counts, schema), ["name"]).drop("p_value"), expected
    )


def test_sliding_ks_matches_per_window_reference(spark, slicing):
    rng = random.Random(5)
    history = [
        (feature, round(rng.gauss(time_step * trend, 1), 1) + 0.0, time_step)
        for feature, trend in (("steady", 0), ("rising", 0.2), ("falling", -0.2))
        for time_step in rng.choices([*range(8), *range(12, 20)], k=300)
    ]

    def get_window(feature, now, max_lag, min_lag):
        return [
            v for f, v, t in history if f == feature and min_lag <= now - t <= max_lag
        ]

    expected = [
        {"feature": feature, "moment": now, **reference_ks_statistic(baseline, recent)}
        for feature in ("steady", "rising", "falling")
        for now in range(24)
        if (baseline := get_window(feature, now, 9, 5))
        and (recent := get_window(feature, now, 1, 0))
    ]
    schema = schemas.columns(feature=TEXT, value=NUMBER, moment=INTEGER, count=INTEGER)
    counts = [
        dict(zip(schema.names, (*key, count)))
        for key, count in Counter(history).items()
    ]
    results = sliding_ks_tests(table(spark, counts, schema), range(24), (9, 5), (1, 0))
    assert_same_rows(results.drop("p_value"), expected)


@pytest.mark.parametrize(
    ("scaled_gap", "chance"),
    [(0.0, 1), (0.5, 0.963945), (1.0, 0.27), (1.358099, 0.05), (9.0, 0)],
)
def test_kolmogorov_survival_matches_tabulated_values(spark, scaled_gap, chance):
    (p_value,) = spark.range(1).select(kolmogorov_survival(lit(scaled_gap))).first()
    assert p_value == pytest.approx(chance, abs=1e-6)
