"""Exact medians of groups with many equal values, on numbers made up here."""

import random
import statistics

from weekcast.operators.procurement import exact_median


def test_medians_of_tied_groups(spark):
    rand = random.Random(5)
    groups = {
        "tied": [3.0] * 900 + [rand.uniform(-9, 9) for _ in range(1101)],
        "two values": [1.0] * 500 + [2.0] * 500,
        "spread": [rand.gauss(0, 1) for _ in range(2000)],
        "one": [7.5],
        "pair": [-1.0, 4.0],
    }
    long = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double")
    found = {r["g"]: r["median"] for r in exact_median(long, ["g"], accuracy=100).collect()}
    assert found == {g: statistics.median(xs) for g, xs in groups.items()}
