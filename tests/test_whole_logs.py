"""Merged event logs and run comparisons on small cases, made up for the test."""

import random
import statistics

from tallyframe.operators import applications


def test_runs_against_earlier_ones(spark):
    draw = random.Random(3)
    runs = []
    for i in range(300):
        start = draw.randint(0, 60)
        runs.append((f"app{i}", draw.choice(["daily", "daily", "weekly"]), start, start + draw.randint(0, 30)))
    odd = [("no-name", None, 1, 2), ("no-end", "daily", 1, None), ("backwards", "daily", 5, 4)]
    found = applications.run_regressions(spark.createDataFrame(runs + odd, "app string, app_name string, start_ms long, end_ms long")).collect()
    expected = {}
    for app, name, start, end in runs:
        earlier = [e - s for _, n, s, e in runs if n == name and s < start]
        usual = statistics.median(earlier) if earlier else None
        expected[app] = (name, start, end - start, len(earlier), usual, (end - start) / usual if usual else None)
    assert {r.app: tuple(r)[1:] for r in found} == expected
