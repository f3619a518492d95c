"""A hash tree over the rows of a dataset, to prove later that a row is unchanged.

Every row is a leaf: the digest of its fields.  Rows of one source, in order of
``doc_id``, form a tree: each ``fanout`` consecutive nodes are hashed to their parent
until one node, the source's ``subroot``, is left.  The subroots form such a tree in
turn, whose top is the ``root``.  Whoever knows the root can check any single row with
its ``proof``, the digests beside its path to the root.

A level is one aggregation: the children of a parent are spread into ``fanout`` columns,
so all of them together hash to the parent, and all but one are the siblings of that
one.  Proofs are then handed down level by level, so most of the work is done on a few
rows.  Nodes are dealt by source *and* place, so a source may hold any share of the rows.

Defined results: a null source is a source of its own, before all others; rows that
agree in source and ``doc_id`` are leaves of their own, in order of their digests; an
empty dataset has an empty manifest.  Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import stored
from pricebook.operators.joins import materialise_small
from pricebook.operators.ordering import with_position

FANOUT = 3
PROOF = "array<struct<before:binary,after:binary>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields: ``-`` for a null, else length in bytes, ``:`` and the text."""
    texts = [field.cast("string") for field in fields]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    )), 256))


def as_hex(digests: Column) -> Column:
    """One or more digests as lower-case hexadecimal text; none for a null."""
    return F.coalesce(F.lower(F.hex(digests)), F.lit(""))


def _joint_digest(*digests: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*map(as_hex, digests)), 256))


def dataset_manifest(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` for rows of ``doc_id, source, leaf``.

    ``proof`` lists, from the leaf to the root, the digests before and after the path.
    """
    placed = with_position(leaves.select("source", "doc_id", "leaf"), ["source", "doc_id", "leaf"])
    sources = placed.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    sources = materialise_small(with_position(sources, ["source"], "group"))
    same_source = placed["source"].eqNullSafe(sources["source"])
    nodes = placed.join(sources, same_source).select(
        "group", "n", (F.col("position") - F.col("first")).alias("place"), F.col("leaf").alias("digest"), "doc_id"
    )
    nodes = stored(nodes)
    levels, tops = _grow(nodes.drop("doc_id"), fanout)

    # The sources' tops are the leaves of the upper tree, whose own top is the root.
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.union(top)
    subroots = stored(subroots.select("group", "height", F.col("digest").alias("subroot")))
    upper = subroots.select(
        F.lit(0).cast("bigint").alias("group"), F.lit(subroots.count()).alias("n"),
        (F.col("group") - 1).alias("place"), F.col("subroot").alias("digest"),
    )
    upper_levels, upper_tops = _grow(upper, fanout)
    root = upper_tops[-1].select("group", F.lit(0).cast("bigint").alias("place"), F.array().cast(PROOF).alias("proof"),
                                 F.struct(F.col("digest").alias("root")).alias("known"))
    above = _hand_down(upper_levels, {len(upper_levels): root}, fanout)
    above = stored(subroots.join(above.select((F.col("place") + 1).alias("group"), "proof", "known"), "group"))

    starts = {height: above.where(F.col("height") == height).select(
        "group", F.lit(0).cast("bigint").alias("place"), "proof",
        F.struct("subroot", "known.root").alias("known"),
    ) for height in range(len(levels) + 1)}
    paths = _hand_down(levels, starts, fanout)
    return nodes.join(paths, ["group", "place"]).select(
        "doc_id", F.col("digest").alias("leaf"), "known.subroot", "known.root", "proof"
    )


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of the trees over ``group, n, place, digest`` (``n`` nodes of a group),
    lowest first, and the tops ``group, digest, height`` of the trees of each height."""
    levels, tops = [], []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        tops.append(nodes.where("n = 1").select("group", "digest", F.lit(len(levels)).alias("height")))
        if most <= 1:
            return levels, tops
        slot = F.col("place") % fanout
        level = stored(nodes.where("n > 1").groupBy(
            "group", F.ceil(F.col("n") / fanout).alias("n"), F.floor(F.col("place") / fanout).alias("place")
        ).agg(*(F.max(F.when(slot == k, F.col("digest"))).alias(f"child_{k}") for k in range(fanout))))
        levels.append(level)
        children = [F.col(f"child_{k}") for k in range(fanout)]
        nodes, most = level.select("group", "n", "place", _joint_digest(*children).alias("digest")), -(-most // fanout)


def _hand_down(levels: list[DataFrame], starts: dict[int, DataFrame], fanout: int) -> DataFrame:
    """``group, place, proof, known`` of the lowest nodes.  ``starts`` holds the same for
    the tops of trees by height; ``known`` is handed down as it is."""
    none = F.lit(b"")
    children = [F.coalesce(F.col(f"child_{k}"), none) for k in range(fanout)]
    each = F.array(*(F.struct(
        F.col(f"child_{k}").isNotNull().alias("filled"), (F.col("place") * fanout + k).alias("place"),
        F.concat(none, *children[:k]).alias("before"), F.concat(none, *children[k + 1:]).alias("after"),
    ) for k in range(fanout)))
    paths = starts[len(levels)]
    for height in reversed(range(len(levels))):
        below = levels[height].join(paths, ["group", "place"]).select(
            "group", F.explode(F.filter(each, lambda child: child["filled"])).alias("child"), "proof", "known"
        )
        step = F.array(F.struct("child.before", "child.after"))
        paths = below.select("group", "child.place", F.concat(step, "proof").alias("proof"), "known")
        if height in starts:
            paths = paths.union(starts[height])
    return paths


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof in order, as hexadecimal text."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: as_hex(F.concat(step["before"], step["after"]))), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to; it equals the dataset's if the row is unchanged."""
    return F.when(leaf.isNotNull(), F.aggregate(
        proof, leaf, lambda digest, step: _joint_digest(step["before"], digest, step["after"])
    ))


def verify_rows(received: DataFrame, manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``folded_root`` and ``verified`` for ``doc_id, leaf`` as received.

    ``doc_id`` must identify a row.  Rows that were not received are not verified.
    """
    leaves = received.select("doc_id", F.col("leaf").alias("received_leaf"))
    return manifest.join(leaves, "doc_id", "left").withColumn(
        "folded_root", folded_root(F.col("received_leaf"), F.col("proof"))
    ).withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root"))).drop("received_leaf")
