"""Dataset manifests against a plain hash tree.  All rows are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from pricebook.llm.dataset_manifest import as_hex, dataset_manifest, proof_digest, row_digest, verify_rows

SCHEMA = "doc_id bigint, source string, text string, `group` string, position string, n string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(leaves):
    """The top, and for each leaf the siblings before and after its path."""
    paths, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parents, covered = [], []
        for i in range(0, len(leaves), 3):
            run = leaves[i : i + 3]
            for k, own in enumerate(below[i : i + 3]):
                for leaf in own:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest(*run))
            covered.append(sum(below[i : i + 3], []))
        leaves, below = parents, covered
    return leaves[0], paths


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf_of(row) for row in sorted(sources[name])]) for name in names]
    root, above = tree([top for top, _ in trees])
    for name, (top, paths), upper in zip(names, trees, above):
        for row, path in zip(sorted(sources[name]), paths):
            proof = "".join(before + after for before, after in path + upper)
            yield row[0], leaf_of(row), top, root, digest(proof)


def manifest_of(spark, rows):
    docs = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)
    return docs, dataset_manifest(docs.withColumn("leaf", row_digest(*map(F.col, ("doc_id", "source", "text")))))


def test_same_as_a_plain_tree(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None]), rng.choice([None, "", "é\n", "text " * 3000])) for i in range(-3, 60)]
    rows += [(100, "alone", "x"), (101, "", "y")]
    _, manifest = manifest_of(spark, rows)
    got = manifest.select("doc_id", *(as_hex(F.col(c)) for c in ("leaf", "subroot", "root")), proof_digest(F.col("proof")))
    assert sorted(map(tuple, got.collect())) == sorted(plain_manifest(rows))


def test_changed_rows_are_found(spark):
    docs, manifest = manifest_of(spark, [(i, "a" if i % 3 else None, f"line {i}\n") for i in range(20)])
    text = F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text"))
    received = docs.where("doc_id <> 8").select("doc_id", row_digest(F.col("doc_id"), F.col("source"), text).alias("leaf"))
    checked = {row.doc_id: row for row in verify_rows(received, manifest).collect()}
    assert {i for i, row in checked.items() if not row.verified} == {7, 8}
    assert checked[7].folded_root != checked[7].root and checked[8].folded_root is None


def test_one_row_and_repeated_rows(spark):
    _, manifest = manifest_of(spark, [(1, None, None)])
    row = manifest.first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    rows = [(1, "a", "same")] * 4 + [(None, "a", "x")]
    docs, manifest = manifest_of(spark, rows)
    assert manifest.count() == 5 and manifest.select("root").distinct().count() == 1


def test_empty_table(spark):
    assert manifest_of(spark, [])[1].count() == 0
