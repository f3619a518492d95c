"""Near-duplicate groups against all pairs compared.  All texts are made up."""

import random
import re
from itertools import combinations

import pytest

from pricebook.llm import near_duplicates as near_duplicates_module
from pricebook.llm.components import connected_components
from pricebook.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, component string, band string"


def shingle_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute_force(rows):
    sets = {i: shingle_set(text) for i, text, *_ in rows}
    linked = [
        (i, j) for i, j in combinations(sets, 2)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    return {i: (len(sets[i]), c, c == i) for i, c in components(sets, linked).items()}


def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n ", "one two", "One TWO", "one\ttwo", "two one", "É b c d", "é b c d", "a b c d e", "x " * 40_000]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 200))] + passage * (rng.random() < 0.3)
        for _ in range(rng.randint(1, 14)):
            copy = words.copy()
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
            if rng.random() < 0.3:
                words = copy
    ids = rng.sample(range(-50, 10_000), len(texts))
    return [(i, text, "x", "y") for i, text in zip(ids, texts)]


def test_same_groups_as_all_pairs(spark):
    rows = corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_text_alike_to_one_member_of_a_group_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_MEMBERS", 7)
    rng, rows = random.Random(5), []
    for family in range(8):
        words = [f"w{family}x{i}" for i in range(400)]
        places = rng.sample(range(5, 395, 10), 36)
        copies = [[*words[:at], f"own{at}", *words[at + 1 :]] for at in places[:25]]
        partner = copies[-1].copy()
        for at in places[25:]:
            partner[at] = f"partner{at}"
        rows += [(len(rows) + i, " ".join(text), "x", "y") for i, text in enumerate([*copies, partner])]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert sum(kept for *_, kept in got.values()) == 8


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 90)], [(5, 3), (3, 9), (7, 8), (8, 7), (2, 9)],
])
def test_components(spark, links):
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == components(nodes, [(a, b) for a, b in links if a != b])
