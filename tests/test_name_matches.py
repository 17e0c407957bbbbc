"""Matching names against a comparison of all pairs. All names are made up for the test."""

import random
from collections import Counter
from itertools import combinations

from tallyframe.operators.name_matches import visitor_name_matches


def one_slip(a, b):
    if len(a) == len(b):
        differing = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        swapped = len(differing) == 2 and differing[1] == differing[0] + 1 and a[differing[0]] + a[differing[1]] == b[differing[1]] + b[differing[0]]
        return len(differing) <= 1 or swapped
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))) if len(longer) == len(shorter) + 1 else False


def test_matches_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    parts = [("".join(draw.choices("abÉ", k=draw.randint(0, 3))), "".join(draw.choices("aBé", k=draw.randint(0, 2))), draw.choice(["", "x", "X", "y"])) for _ in range(250)]
    rows = [(", ".join(p), ", ".join(p[:2]), p[2]) for p in parts]
    found = visitor_name_matches(spark.createDataFrame(rows, "visitor string, name string, middle string"))
    visits = Counter(visitor for visitor, _, _ in rows)
    expected = set()
    for (a, name_a, middle_a), (b, name_b, middle_b) in combinations(sorted(set(rows)), 2):
        if a != b and one_slip(name_a.upper(), name_b.upper()) and (middle_a.upper() == middle_b.upper() or "" in (middle_a, middle_b)):
            expected.add((a, b, visits[a], visits[b]))
    assert {tuple(r) for r in found.collect()} == expected and expected
