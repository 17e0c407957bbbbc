"""SimHash groups, components and MinHash pairs against brute force on small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import minhash, simhash
from tallyframe.llm.components import connected_components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()


def made_up_texts():
    """Families of texts that differ in a word or two, with exact copies and odd rows."""
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        words = draw.choices(WORDS, k=120)
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    return [*texts, texts[0], None, "", "  \t\n", "One", "one", "a b", "É é"]


def brute_components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_chains_and_random_links(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(draw.randint(100, 400), draw.randint(100, 400)) for _ in range(150)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    links = [link for link in links if link[0] != link[1]]
    assert found == brute_components({n for link in links for n in link}, links)


def test_every_close_pair_shares_a_table():
    draw = random.Random(1)
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for _ in range(3000):
        difference = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("pairwise_limit", [200, 2])
def test_groups_equal_brute_force(spark, pairwise_limit):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    rows = simhash.near_duplicate_groups(docs, pairwise_limit=pairwise_limit).collect()
    bits = {i: simhash.fingerprint((t or "").encode(), 3) & (2**64 - 1) for i, t in enumerate(texts)}
    linked = [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in rows} == brute_components(bits, linked)
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{b:016x}" for i, b in bits.items()}
    assert bits[len(texts) - 7] == 0 and bits[len(texts) - 4] == bits[len(texts) - 3]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
    members, pairs = minhash.near_duplicate_pairs(docs)
    assert members.collect() == [] and pairs.collect() == []


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_signature_places_agree_as_often_as_shingles():
    texts = made_up_texts()
    signed = minhash.signatures(pa.array(texts))
    for a, b in combinations(range(0, len(texts), 3), 2):
        left, right = shingles(texts[a]), shingles(texts[b])
        exact = len(left & right) / len(left | right) if left | right else 1
        assert abs(float(np.mean(signed[a] == signed[b])) - exact) < 0.2


def test_alike_pairs_equal_brute_force(spark):
    texts = made_up_texts()
    members, pairs = minhash.near_duplicate_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    first = {t or "": i for i, t in reversed(list(enumerate(texts)))}
    assert {r.doc_id: r.text_id for r in members.collect()} == {i: first[t or ""] for i, t in enumerate(texts)}
    expected = set()
    for a, b in combinations(sorted(set(first.values())), 2):
        left, right = shingles(texts[a]), shingles(texts[b])
        if left and right and len(left & right) / len(left | right) >= 0.8:
            expected.add((a, b))
    assert {(r.a, r.b) for r in pairs.collect()} == expected and expected


@pytest.mark.parametrize("words", range(7))
def test_shingles_of_few_words(words):
    text = " ".join(WORDS[:words])
    hashes, counts = minhash.shingle_hashes(pa.array([text]))
    assert len(hashes) == counts[0] == len(shingles(text))
    both, _ = minhash.shingle_hashes(pa.array([text, None, "one two"]))
    assert set(hashes) <= set(both) and minhash.signatures(pa.array([text])).shape == (1, minhash.PERMUTATIONS)
