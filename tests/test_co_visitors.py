"""Visitors who come together, against plain Python. All visits are made up for the test."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyframe.operators.visits import co_visitors


def expected_pairs(rows):
    guests = {}
    for appointment, visitor in rows:
        guests.setdefault(appointment, set()).add(visitor)
    shared = Counter(pair for group in guests.values() for pair in combinations(sorted(group), 2))
    return {(*pair, n) for pair, n in shared.items() if n > 1}


@pytest.mark.parametrize("block", [1000, 3])
def test_pairs_equal_brute_force(spark, block):
    draw = random.Random(6)
    rows = [(f"U{draw.randint(1, 40)}", f"V{draw.randint(1, 25)}") for _ in range(260)]
    rows += [("ball", f"V{i}") for i in range(1, 26)] + [("gala", f"V{i}") for i in range(1, 26)]
    found = co_visitors(spark.createDataFrame(rows * 2, "appointment string, visitor string"), block)
    assert {tuple(r) for r in found.collect()} == expected_pairs(rows)


def test_a_reception_of_thousands_makes_few_pairs(spark):
    # Everyone has another appointment, so nobody is left out beforehand.
    rows = [("reception", f"V{i}") for i in range(10_000)] + [(f"U{i // 2}", f"V{i}") for i in range(10_000)]
    found = co_visitors(spark.createDataFrame(rows, "appointment string, visitor string"))
    assert found.count() == 5_000


def test_a_frequent_guest_is_not_compared_at_every_appointment(spark):
    # The host meets 20,000 guests, each at two of 40,000 appointments; all pairs by all appointments would be 800 million rows.
    guests = spark.range(20_000).selectExpr("concat('V', id) AS visitor", "explode(array(concat('U', id), concat('W', id))) AS appointment")
    attendance = guests.select("appointment", "visitor").union(guests.selectExpr("appointment", "'HOST'"))
    found = co_visitors(attendance)
    assert {tuple(r) for r in found.groupBy("visitor_a", "appointments").count().collect()} == {("HOST", 2, 20_000)}
