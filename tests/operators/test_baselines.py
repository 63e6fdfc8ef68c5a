import random
import statistics

import pytest

from cellmeter.operators import baselines
from tests.builders import at, make_metric, make_metrics_df
from tests.compare import values


def reference_clipped_baseline(loads: list[int]) -> tuple:
    retained, iterations = loads, 0
    while len(retained) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [load for load in retained if abs(load - mean) <= 3 * stddev + 1e-6]
        if len(inliers) == len(retained):
            return (
                len(loads),
                len(retained),
                pytest.approx(mean),
                pytest.approx(stddev),
                iterations,
            )
        retained, iterations = inliers, iterations + 1
    return len(loads), 1, retained[0], None, iterations


def test_baselines_match_reference_sigma_clipping():
    rng = random.Random(0)
    loads_by_region = {
        None: [4],
        "constant": [3] * 20,
        "heavy tail": [int(rng.paretovariate(1)) for _ in range(500)],
        "many passes": [1] * 12 + [5**power for power in range(2, 22)],
    }
    rows = [
        make_metric(at("00:00", minutes=minute), partial_count, region=region)
        for region in loads_by_region
        for minute, load in enumerate(loads_by_region[region])
        for partial_count in (1, load - 1)
    ]
    expected = [
        ("sms", region, *reference_clipped_baseline(loads_by_region[region]))
        for region in loads_by_region
    ]
    assert (
        values(baselines.compute_clipped_baselines(make_metrics_df(*rows))) == expected
    )
    assert expected[-1][-1] == 20
