"""Find near-duplicate documents and the group that each belongs to.

Documents are linked if their sets of five-word shingles are at least 75 %
alike: ``100 * intersection >= 75 * union``.  A group is everything that links
connect; its smallest ``doc_id`` is kept.

1. Every text gets minima of ``BANDS * ROWS`` universal hash functions over its
   shingles.  ``ROWS`` minima make a band.  Two texts that are 75 % alike share at
   least one of the 96 bands with a probability of 0.99996; two that are 36 % alike, as
   texts with a common passage may be, with one of 0.03.
2. Documents with equal sets form a class, and one of them stands for it from
   then on, so thousands of copies cost one comparison.
3. Texts that share a band are compared with the smallest document that has it,
   on their full sets.  Groups so found are compared with each other wherever a
   band still joins two of them, by a member each.
4. Where a band holds members of groups that are separate even then, all of them are
   compared, since a text may be alike to a single member of a large group.  One bit
   of each minimum tells which pairs cannot be alike; the others are compared on
   their full sets.  This happens in blocks of bounded size, which each text enters
   once for all of its partners there, and only links leave a block.
5. Components come from alternating large-star and small-star steps.

Defined results: words are cut at ASCII white space and lower-cased for A to Z;
a text of fewer than five words is one shingle; a null text, or one without
words, is empty and linked with nothing.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from pricebook.llm.components import connected_components
from pricebook.llm.storage import stored
from pricebook.llm.text_arrays import byte_groups, mix, shingles, words

SHINGLE_WORDS = 5
BANDS, ROWS = 96, 8
SIGNED = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits binary"
# Of two texts that are 75 % alike, an eighth of the bits differ: 96, with a standard
# deviation of 9.  Pairs with more than six of these above are not alike.
MOST_BITS_APART = 151
# Members of a band are compared in blocks of about this many by as many.  A text counts
# once more for every so many shingles.
BLOCK_MEMBERS, SHINGLES_EACH = 1000, 2000
BLOCK = ["band", "row", "column"]


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of the universal hash functions ``factor * x + offset``."""
    drawn = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
    factors, offsets = np.split((drawn >> np.uint64(32)).astype(np.uint32), 2)
    return factors | np.uint32(1), offsets


def sign_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, band keys and a bit of each minimum of the texts in a batch
    of ``doc_id, text``."""
    factors, offsets = _hash_functions()
    row = 0
    for group in byte_groups(batch.column(1)):
        hashes, starts = shingles(words(group), SHINGLE_WORDS)
        filled = np.flatnonzero(np.diff(starts))
        sizes, digests = np.zeros(len(group), np.int64), np.zeros((2, len(group)), np.uint64)
        for i in filled:
            members = np.unique(hashes[starts[i] : starts[i + 1]])
            sizes[i] = len(members)
            digests[0, i] = members.sum(dtype=np.uint64)
            digests[1, i] = mix(members ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)
        keys = np.zeros((len(filled), BANDS), np.uint64)
        bits = np.zeros((len(group), BANDS * ROWS), np.uint8)
        if len(filled):
            short, at = (hashes >> np.uint64(32)).astype(np.uint32), starts[filled]
            for k in range(BANDS * ROWS):
                smallest = np.minimum.reduceat(short * factors[k] + offsets[k], at)
                keys[:, k // ROWS] = mix(keys[:, k // ROWS] + smallest + np.uint64(k + 1))
                bits[filled, k] = (smallest * np.uint32(0x9E3779B1)) >> np.uint32(31)
        ends = np.zeros(len(group) + 1, np.int32)
        ends[filled + 1] = BANDS
        yield pa.record_batch([
            batch.column(0).slice(row, len(group)), pa.array(sizes),
            pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
            pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), keys.ravel().view(np.int64)),
            pa.array([row_bits.tobytes() for row_bits in np.packbits(bits, axis=1)], pa.binary()),
        ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])
        row += len(group)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from sign_batch(batch)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The full shingle set of each text, sorted."""
    for group in byte_groups(texts):
        hashes, starts = shingles(words(group), SHINGLE_WORDS)
        for start, end in zip(starts[:-1], starts[1:]):
            yield np.unique(hashes[start:end])


def _alike_to(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of ``others`` are at least 75 % alike to the set ``one``."""
    sizes = np.array([len(other) for other in others])
    if not len(one) or not sizes.sum():
        return np.zeros(len(others), bool)
    values = np.concatenate(others)
    shared = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    common = np.bincount(np.repeat(np.arange(len(others)), sizes), shared, len(others)).astype(np.int64)
    return (sizes > 0) & (100 * common >= 75 * (len(one) + sizes - common))


@F.arrow_udf(BooleanType())
def alike(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets are at least 75 % alike."""
    return pa.array([bool(_alike_to(a, [b])[0]) for a, b in zip(_sets(left), _sets(right))], pa.bool_())


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are alike."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike("text_a", "text_b")).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_sign, SIGNED))
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands")
    )
    in_band = classes.select("class_id", "n_shingles", F.explode("bands").alias("band"))
    leaders = in_band.groupBy("band").agg(F.min("class_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(in_band.join(leaders.drop("n"), "band"))
    compared = stored(texts.join(shared.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    with_leader = shared.where("class_id <> leader").select(F.col("class_id").alias("a"), F.col("leader").alias("b"))
    first = _links(with_leader.distinct(), compared).checkpoint()
    groups = connected_components(first)
    second = _links(_between_groups(shared, groups), compared)
    groups = connected_components(first.union(second))
    third = _links_in_blocks(_members_between_groups(shared, groups, signed), compared)
    groups = connected_components(third.union(groups)).withColumnRenamed("node", "class_id")

    members = signed.join(classes.drop("bands"), same_set, "left").join(groups, "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _with_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    return shared.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different groups that share a band: for each band, one
    member of each group, drawn anew for every band."""
    drawn = _with_groups(shared, groups).groupBy("band", "component").agg(
        F.min_by(F.struct("class_id", "n_shingles"), F.xxhash64("class_id", "band")).alias("member")
    )

    def side(name: str) -> DataFrame:
        return drawn.select("band", F.col("component").alias(f"group_{name}"), F.col("member.class_id").alias(name),
                            F.col("member.n_shingles").alias(f"size_{name}"))

    # Sets of which one has under 75 % of the other's members cannot be alike.
    close = (4 * F.col("size_a") >= 3 * F.col("size_b")) & (4 * F.col("size_b") >= 3 * F.col("size_a"))
    return side("a").join(side("b"), "band").where((F.col("group_a") > F.col("group_b")) & close).select("a", "b").distinct()


def _members_between_groups(shared: DataFrame, groups: DataFrame, signed: DataFrame) -> DataFrame:
    """Members of bands, dealt into blocks, that may be alike by their bits to a member of
    another group in the same block.

    Of two members of different groups, one at least is outside the band's largest
    group.  So those outside are compared with all, in blocks of bounded size.
    """
    grouped = _with_groups(shared, groups).select("band", "class_id", "component", "n_shingles")
    weight = 1 + F.floor(F.col("n_shingles") / SHINGLES_EACH)
    bands = grouped.groupBy("band", "component").agg(F.sum(weight).alias("n")).groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most")
    ).where("n > most")
    slices = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
    all_slices, outside_slices = slices(F.col("n")), slices(F.col("n") - F.col("most"))
    drawn, in_largest = F.xxhash64("class_id"), F.col("component") == F.col("largest")
    block = lambda row, column, outside: F.struct(
        row.cast("int").alias("row"), column.cast("int").alias("column"), F.lit(outside).alias("outside")
    )
    as_any = F.transform(F.sequence(F.lit(0), outside_slices - 1), lambda i: block(F.pmod(drawn, all_slices), i, False))
    as_outside = F.when(~in_largest, F.transform(
        F.sequence(F.lit(0), all_slices - 1), lambda i: block(i, F.pmod(drawn, outside_slices), True)
    )).otherwise(F.array().cast("array<struct<row:int,column:int,outside:boolean>>"))
    bits = signed.select(F.col("doc_id").alias("class_id"), "bits")
    placed = grouped.join(bands, "band").join(bits, "class_id").select(
        "band", F.explode(F.concat(as_any, as_outside)).alias("block"), "class_id", "component", "n_shingles", "bits",
        in_largest.alias("in_largest"),
    ).select("band", "block.*", "class_id", "component", "n_shingles", "bits", "in_largest")
    return _by_block(placed, _members_with_partners, placed.schema)


def _links_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of blocks whose texts are alike."""
    with_text = members.join(texts.withColumnRenamed("doc_id", "class_id"), "class_id")
    return _by_block(with_text, _links_of_block, "a bigint, b bigint").distinct()


def _by_block(rows: DataFrame, function: Callable[[pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    return rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(_in_blocks(function), schema)


def _in_blocks(function: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``function`` to the rows of one block after another; rows come sorted by block."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in BLOCK], axis=1)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                key = tuple(keys[start])
                if held and key != current:
                    yield from function(pa.Table.from_batches(held)).to_batches()
                    held = []
                held.append(batch.slice(start, end - start))
                current = key
        if held:
            yield from function(pa.Table.from_batches(held)).to_batches()

    return apply


def _partners(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Which rows of a block may be alike, each pair once: a member outside the largest
    group with those inside it or of a smaller id."""
    ids, groups, sizes = (rows[name].to_numpy() for name in ("class_id", "component", "n_shingles"))
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(ids), BANDS * ROWS // 64)
    outside, in_largest = rows["outside"].to_numpy(), rows["in_largest"].to_numpy()
    others = np.flatnonzero(~outside)
    for i in np.flatnonzero(outside):
        near = others[(groups[others] != groups[i]) & (in_largest[others] | (ids[others] < ids[i]))]
        near = near[(4 * sizes[near] >= 3 * sizes[i]) & (4 * sizes[i] >= 3 * sizes[near])]
        near = near[np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64) <= MOST_BITS_APART]
        if len(near):
            yield i, near


def _members_with_partners(rows: pa.Table) -> pa.Table:
    wanted = np.zeros(len(rows), bool)
    for i, near in _partners(rows):
        wanted[i] = wanted[near] = True
    return rows.filter(pa.array(wanted))


def _links_of_block(rows: pa.Table) -> pa.Table:
    """The pairs of a block whose full sets are alike."""
    ids, links = rows["class_id"].to_numpy(), [np.empty((0, 2), np.int64)]
    sets = [members for chunk in rows["text"].chunks for members in _sets(chunk)]
    for i, near in _partners(rows):
        linked = near[_alike_to(sets[i], [sets[j] for j in near])]
        links.append(np.stack((np.full(len(linked), ids[i]), ids[linked]), axis=1))
    a, b = np.concatenate(links).T
    return pa.table({"a": a, "b": b})
