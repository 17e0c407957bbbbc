"""Circulant MinHash groups against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import pytest

from test_near_duplicates import WORDS, brute_components

from tallyframe.llm import circulant


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def made_up_texts():
    """One large family of copies edited here and there, small families, texts around a shared passage, odd rows."""
    draw = random.Random(8)
    base = draw.choices(WORDS, k=150)
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = draw.choice(WORDS)
        texts.append(" ".join(copy))
    for variant in range(3):  # copies of a copy that is unlike the first text
        copy = list(base)
        for place in range(variant, 150, 30):
            copy[place] = f"variant{variant}"
        for cut in range(0, 12, 2):
            texts.append(" ".join(copy[cut:]))
    for _ in range(15):
        words = draw.choices(WORDS, k=60)
        texts += [" ".join(words[: 60 - cut]) for cut in range(0, 12, 3)]
    texts += [" ".join(base[:90] + draw.choices(WORDS, k=60)) for _ in range(40)]
    return [*texts, *texts[:30], None, "", " \t\n", "One", "one", "a b", "a b", "A\x0bB", "É é", "é é"]


@pytest.mark.parametrize("crowded", [circulant.CROWDED, 0])
def test_groups_equal_brute_force(spark, crowded):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, band string")
    rows = circulant.near_duplicate_groups(docs, crowded=crowded).collect()
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = brute_components(sets, linked)
    assert {r.doc_id: r.component_id for r in rows} == expected and len(rows) == len(texts)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert len(set(expected.values())) > 40


def test_only_members_that_share_enough_differences_are_compared(spark):
    hub, shared = list(range(100)), list(range(1000, 1005))
    rows = []
    for member in range(1, 41):  # 90 of 110 shingles in common with each other
        own = [member * 10_000 + i for i in range(10)]
        if member in (7, 8):  # these two have 93 of 107
            own[:3] = [2000, 2001, 2002]
        rows.append((0, member, False, hub, hub[:85] + shared + own))
    family = spark.createDataFrame(rows, "hub long, member long, grouped boolean, left array<long>, right array<long>")
    assert [tuple(r) for r in circulant._sharing_differences(family, 85).collect()] == [(8, 7)]


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "a b"), (4, "c d"), (4, "c d"), (None, "c d"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, circulant.near_duplicate_groups(docs).collect()), key=str)
    expected = [(None, 1, None, True)] * 2 + [(4, 1, 4, True)] * 2 + [(None, 1, 4, False), (4, 0, 4, True), (5, 0, 5, True)]
    assert found == sorted(expected, key=str)


def test_no_documents(spark):
    assert circulant.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("similarity", [0.6, 0.85, 0.95])
def test_bands_miss_almost_no_pair(similarity):
    rows = circulant.band_rows(similarity)
    assert (1 - similarity**rows) ** (circulant.COORDINATES // rows) <= 1e-6
