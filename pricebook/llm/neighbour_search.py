"""Find the vectors nearest to given ones, by largest inner product, without comparing all.

:func:`neighbour_graph` ties every vector to its nearest ones by NN-descent.  Vectors first
meet in random blocks.  Then, in each round, a vector visits the neighbours that it lists,
and all visitors of one neighbour are compared with each other: a neighbour of a neighbour
is likely to be a neighbour.  Rounds end when few lists still change.

:func:`nearest` searches that graph greedily.  Each query starts at its own place in the
graph and keeps the best vectors that it has met; their neighbours are looked at next, until
the best ones stay the same for nearly all queries.

Blocks and groups of tasks have a bounded number of members, and each of them receives a
vector once, however often it needs it.  Equal vectors are one point of the graph, so
thousands of copies cost no more than one.  For the graph, vectors get one more entry that
makes them equally long, so the nearest point is the one of largest inner product and no
point is listed by very many others.

Defined results: vectors that are null, all zero, or hold a null, a NaN or an infinity take
no part, nor do vectors of another length than most have.  Ties go to the smaller
``vec_id``.  The result is approximate; on random vectors of 64 entries, the hardest case,
over nine tenths of the true neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.storage import stored

NEIGHBOURS = 40
# Points of a random block, points that one task refines, queries that one task answers.
BLOCK, BUNDLE, QUERIES = 8192, 16384, 4096
# Visitors of a point that are compared with each other at once.
VISITORS = 128
# So many pairs are held before all but the best are let go.
MOST_PAIRS = 1 << 21
# Rounds end when less than this share of the lists' entries is new.
LEAST_CHANGE = 0.1
# A query keeps so many points for each that is wanted.  The search ends when less than
# this share of them is new.
BEAM, LEAST_FRESH = 5, 0.05
NEAR = "node bigint, near array<bigint>, scores array<float>"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows of ``vec_id, embedding`` that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    filled = F.exists("embedding", lambda x: x != 0)
    usable = rows.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & filled
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    length = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return usable.where(F.size("vector") == (length or 0))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more entry, so that all have the length ``longest``."""
    vectors = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack((vectors, rest)).astype(np.float32)


def _best_pairs(left: np.ndarray, right: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Of pairs of positions, the ``most`` best of each ``left``, each once and best first."""
    pairs, first = np.unique(left << 32 | right, return_index=True)
    left, right, scores = pairs >> 32, pairs & 0xFFFFFFFF, scores[first]
    order = np.lexsort((-scores, left))
    left, right, scores = left[order], right[order], scores[order]
    kept = np.arange(len(left)) - np.searchsorted(left, left) < most
    return left[kept], right[kept], scores[kept]


def _as_lists(ids: np.ndarray, left: np.ndarray, right: np.ndarray, scores: np.ndarray) -> pa.Table:
    """``NEAR`` for pairs of positions in ``ids``, sorted by ``left``."""
    each, starts = np.unique(left, return_index=True)
    ends = pa.array(np.append(starts, len(left)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (ids[right], scores.astype(np.float32))]
    return pa.table([pa.array(ids[each]), *lists], names=["node", "near", "scores"])


def _dealt(key: Column | str, members: int, most: int, salt: int = 0) -> Column:
    """One of as many groups as ``members`` need at ``most`` each."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(-(-members // most) or 1))


def _random_neighbours(points: DataFrame, n: int, longest: float, salt: int) -> DataFrame:
    """The nearest points of a random block, for every point."""
    def compare(block: pa.Table) -> pa.Table:
        ids, vectors = block["node"].to_numpy(), _equally_long(_matrix(block["vector"]), longest)
        most, found = min(NEIGHBOURS, len(ids) - 1), []
        for start in range(0, len(ids), 1024):
            scores = vectors[start : start + 1024] @ vectors.T
            rows = np.arange(len(scores))
            scores[rows, rows + start] = -np.inf
            best = np.argpartition(-scores, max(most - 1, 0), axis=1)[:, :most]
            found.append((np.repeat(start + rows, most), best.ravel(), np.take_along_axis(scores, best, 1).ravel()))
        return _as_lists(ids, *_best_pairs(*map(np.concatenate, zip(*found)), most))

    return points.select("node", "vector", _dealt("node", n, BLOCK, salt).alias("block")).groupBy("block").applyInArrow(compare, NEAR)


def _met_at_neighbours(graph: DataFrame, n: int, longest: float, salt: int) -> DataFrame:
    """Better neighbours of ``node, vector, near, scores``: points that list the same one."""
    bundle = lambda node: _dealt(node, n, BUNDLE)
    visits = graph.withColumn("visited", F.array_append("near", F.col("node"))).withColumn(
        "bundle", F.explode(F.array_distinct(F.transform("visited", bundle)))
    ).select(
        "bundle", "node", "vector", F.filter("visited", lambda node: bundle(node) == F.col("bundle")).alias("visited"),
        F.when(F.size("near") >= NEIGHBOURS, F.array_min("scores")).alias("least"),
    )

    def compare(rows: pa.Table) -> pa.Table:
        ids, vectors = rows["node"].to_numpy(), _equally_long(_matrix(rows["vector"]), longest)
        least = rows["least"].fill_null(-np.inf).to_numpy().copy()
        visited = rows["visited"].combine_chunks()
        visitor = np.repeat(np.arange(len(ids)), np.diff(visited.offsets.to_numpy()))
        place = visited.flatten().to_numpy()
        order = np.lexsort((np.random.default_rng(salt).random(len(place)), place))
        visitor, starts = visitor[order], np.unique(place[order], return_index=True)[1]
        met, n_met = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))], 0
        for start, end in zip(starts, np.append(starts[1:], len(visitor))):
            for at in range(start, end, VISITORS):
                group = visitor[at : min(at + VISITORS, end)]
                scores = vectors[group] @ vectors[group].T
                np.fill_diagonal(scores, -np.inf)
                i, j = np.nonzero(scores > least[group, None])
                met.append((group[i], group[j], scores[i, j]))
                n_met += len(i)
            if n_met > MOST_PAIRS:
                # From here on, only what is better than these can count.
                left, right, scores = _best_pairs(*map(np.concatenate, zip(*met)), NEIGHBOURS)
                met, n_met = [(left, right, scores)], 0
                full = np.flatnonzero(np.bincount(left, minlength=len(ids)) == NEIGHBOURS)
                least[full] = np.maximum(least[full], scores[np.searchsorted(left, full, side="right") - 1])
        return _as_lists(ids, *_best_pairs(*map(np.concatenate, zip(*met)), NEIGHBOURS))

    return visits.groupBy("bundle").applyInArrow(compare, NEAR)


def _merged(lists: DataFrame) -> DataFrame:
    """One list for each node: the best of all that it has, each neighbour once."""
    entries = F.flatten(F.collect_list(F.arrays_zip("near", "scores")))
    by_node = lists.groupBy("node").agg(F.array_sort(entries).alias("all"))
    once = F.filter("all", lambda entry, i: (i == 0) | (entry["near"] != F.get("all", i - 1)["near"]))
    best = F.slice(F.sort_array(F.transform(once, lambda entry: F.struct(
        entry["scores"].alias("score"), entry["near"].alias("near"))), asc=False), 1, NEIGHBOURS)
    return by_node.select("node", best.alias("best")).select(
        "node", F.col("best.near").alias("near"), F.col("best.score").alias("scores")
    )


def neighbour_graph(points: DataFrame) -> DataFrame:
    """``node, near, scores`` for points ``node, vector`` that all differ."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    n, longest = points.agg(F.count(F.lit(1)), F.max(length)).first()
    longest = longest or 0.0
    lists = _random_neighbours(points, n, longest, 1).union(_random_neighbours(points, n, longest, 2))
    graph, changed, salt = stored(_merged(lists)), 1.0, 0
    while changed > LEAST_CHANGE:
        salt += 1
        found = _met_at_neighbours(points.join(graph, "node"), n, longest, salt)
        refined = stored(_merged(graph.union(found)))
        entries = lambda frame, name: frame.select("node", F.col("near").alias(name))
        new = F.size(F.array_except("after", "before"))
        changed = entries(refined, "after").join(entries(graph, "before"), "node").agg(F.sum(new) / F.sum(F.size("after"))).first()[0] or 0.0
        graph = refined
    return graph


def _look_further(beams: DataFrame, graph: DataFrame, points: DataFrame, n: int, width: int) -> DataFrame:
    """``node, near, fresh``: each query's best points among those in its beam ``near`` and
    the neighbours of the ``fresh`` ones, and which of them are new."""
    bundle = _dealt("node", n, QUERIES).alias("bundle")
    neighbours = beams.select("node", F.explode("fresh").alias("at")).join(
        graph.select(F.col("node").alias("at"), F.col("near").alias("met")), "at"
    ).select(bundle, "node", "met", F.lit(False).alias("known"))
    seen = neighbours.union(beams.select(bundle, "node", "near", F.lit(True)))
    needed = seen.select("bundle", F.explode("met").alias("node")).distinct()
    vectors = needed.join(points.select("node", "vector"), "node").select(F.col("bundle").alias("needed_by"), "node", "vector")

    def compare(seen: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, values = vectors["node"].to_numpy(), _matrix(vectors["vector"]).astype(np.float64)
        order = np.argsort(ids)
        ids, values = ids[order], values[order]
        seen = seen.sort_by([("node", "ascending"), ("known", "descending")]).combine_chunks()
        asking, starts = np.unique(seen["node"].to_numpy(), return_index=True)
        lists = seen["met"].combine_chunks()
        met, ends = np.searchsorted(ids, lists.flatten().to_numpy()), lists.offsets.to_numpy()
        near, fresh = [], []
        for node, start, end in zip(np.searchsorted(ids, asking), starts, np.append(starts[1:], len(lists))):
            known, others = met[ends[start] : ends[start + 1]], np.unique(met[ends[start] : ends[end]])
            best = others[np.argsort(-(values[others] @ values[node]), kind="stable")[:width]]
            near.append(ids[best])
            fresh.append(ids[best[~np.isin(best, known)]])
        return pa.table([pa.array(asking), pa.array(near), pa.array(fresh)], names=["node", "near", "fresh"])

    beam = "node bigint, near array<bigint>, fresh array<bigint>"
    return seen.groupBy("bundle").cogroup(vectors.groupBy("needed_by")).applyInArrow(compare, beam)


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of ``vec_id, embedding`` nearest to
    each that ``is_query`` (a condition on ``vec_id``) chooses, itself left out."""
    usable = usable_vectors(embeddings)
    # Of equal vectors, no query needs more than the first k and perhaps itself.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    firsts = usable.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    points = stored(firsts.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = stored(usable.where(is_query).join(points, "vector").select(F.col("vec_id").alias("query_id"), "node"))
    graph = neighbour_graph(points.select("node", "vector"))

    start = F.array("node")
    beams = queries.select("node").distinct().select("node", start.alias("near"), start.alias("fresh"))
    n, fresh = beams.count(), 1.0
    while fresh > LEAST_FRESH:
        beams = stored(_look_further(beams, graph, points, n, BEAM * k))
        fresh = beams.agg(F.sum(F.size("fresh")) / F.sum(F.size("near"))).first()[0] or 0.0
    beams = beams.select("node", F.slice("near", 1, 2 * k).alias("near"))
    return _ranked(queries, beams, points, k)


def _ranked(queries: DataFrame, beams: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query's points, equal vectors in order of id."""
    found = beams.select("node", F.explode("near").alias("at")).join(
        points.select(F.col("node").alias("at"), "ids", F.col("vector").alias("other")), "at"
    ).join(points.select("node", "vector"), "node")
    score = F.aggregate(F.zip_with("vector", "other", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    entries = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("below"), i.alias("vec_id")))
    answers = found.select("node", "ids", score.alias("score")).groupBy("node").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(entries))), 1, k + 1).alias("answers")
    )
    others = F.slice(F.filter("answers", lambda answer: answer["vec_id"] != F.col("query_id")), 1, k)
    return queries.join(answers, "node").select("query_id", F.posexplode(others).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.below")).alias("score")
    )
