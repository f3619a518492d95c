"""Source mixing against a plain account of targets.  All texts are made up."""

import math
import random

import pytest

from pricebook.llm.source_mix import mix_documents, repeat_documents, source_targets, with_multipliers

SCHEMA = "doc_id bigint, text string, source string, target string"


def shared_out(sizes, most=3):
    """Share by weight, stop sources at their limit, share the excess, again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    total, targets, stopped = sum(sizes.values()), {}, {}
    while True:
        open_ = [n for n in names if n not in stopped]
        left = total - sum(stopped.values())
        targets = {n: left * weights[n] / sum(weights[m] for m in open_) for n in open_}
        above = {n: most * sizes[n] for n in open_ if targets[n] > most * sizes[n]}
        if not above:
            return targets | stopped
        stopped |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5, "c": 10_000, None: 40}, {"z": 7}, {"a": 0, "b": 3, "é": 900, "Z": 2},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes))


def rows():
    rng = random.Random(1)
    for i in range(4000):
        source = rng.choice(["hot"] * 6 + ["b", "c", None])
        yield i, " ".join(["w"] * min(3000, int(rng.paretovariate(1.1) * 5))), source, "x"
    yield 9001, None, "b", "x"
    yield 9002, "", "only empty", "x"
    yield 9003, "one two", "pair", "x"
    yield 9003, "one two", "pair", "x"


def test_taken_words_come_near_targets(spark):
    docs = spark.createDataFrame(list(rows()), SCHEMA)
    mixed = mix_documents(docs).collect()
    assert sorted(mixed, key=str) == sorted(mix_documents(docs.repartition(7)).collect(), key=str)
    assert len(mixed) == 4003
    taken, targets = {}, {}
    for row in mixed:
        assert 0 <= row.copies <= 3
        taken[row.source] = taken.get(row.source, 0) + row.copies * row["size"]
        targets[row.source] = row.target
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=4), source


def plain_multiplier(sizes, target, most=3):
    """By halving, over all documents one by one."""
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        words = sum(size * min(most, math.exp(min(700, middle * math.log1p(size)))) for size in sizes)
        low, high = (low, middle) if words > target else (middle, high)
    return low


def test_rates_are_tilted_by_length_and_meet_targets(spark):
    rng = random.Random(4)
    sizes = {
        source: [int(rng.paretovariate(0.9) * 4) for _ in range(n)] + [0]
        for source, n in {"shrinks": 900, "grows": 40, "grows a little": 150, None: 3}.items()
    }
    goals = {"shrinks": 0.02, "grows": 2.9, "grows a little": 1.2, None: 3.0}
    rows = spark.createDataFrame([(s, n) for s, all_ in sizes.items() for n in all_], "source string, size bigint")
    targets = spark.createDataFrame(
        [(s, sum(all_), goals[s] * sum(all_)) for s, all_ in sizes.items()], "source string, source_size bigint, target double"
    )
    got = {r.source: r.multiplier for r in with_multipliers(rows, targets).collect()}
    assert got.pop(None) > 100  # every document is taken as often as allowed
    for source, multiplier in got.items():
        assert multiplier == pytest.approx(plain_multiplier(sizes[source], goals[source] * sum(sizes[source])), rel=1e-4), source


def test_rows_are_repeated_as_decided(spark):
    docs = spark.createDataFrame(list(rows()), SCHEMA)
    mixed = mix_documents(docs)
    copies = {(r.doc_id, r.source): r.copies for r in mixed.collect()}
    assert repeat_documents(docs, mixed).columns == docs.columns
    want = sum(copies[i, source] for i, _, source, _ in rows())
    assert repeat_documents(docs, mixed).count() == want


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
