"""Mix the sources of a corpus in given proportions.

Sources get a target number of words each (:func:`source_targets`).  How often
a document is taken follows from entropy balancing (:func:`with_multipliers`): of
all rates whose words add up to the targets, those that stay closest to taking
every document once.  Their convex dual has one multiplier per source, and a
document's rate is the exponential of that multiplier times the logarithm of the
document's length, at most ``most_copies``.  So where a source has to shrink, long
documents give way sooner than short ones; where it has to grow, they are repeated
more.  Newton's method sums gradient and slope over all documents in every step.

Rates become whole copies (:func:`mix_documents`).  Each source is dealt by hash
into groups of about ``GROUP_DOCUMENTS``, so the largest source is spread like
any other.  A group is gone through from its longest document to its shortest;
what one document got too much or too little of is carried to the next, and none
gets more or less than the shorter ones can make up for, so a group misses its
share by about its shortest documents only.

Defined results: null texts have size 0 and are not taken; null is a source of
its own; rows that agree in ``doc_id`` and ``source`` are one document, taken
together; the result depends on the rows alone, not on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.columns import word_count
from pricebook.llm.storage import stored

GROUP_DOCUMENTS = 1000
# A source's words may miss its target by this share before rates become copies.
TOLERANCE = 1e-7
# Far more steps than Newton's method takes; halving alone gets there in as many.
MOST_STEPS = 60


def source_targets(sizes: DataFrame, most_copies: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, source_documents, target`` for rows of ``source, size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of all of them.  No target exceeds ``most_copies`` times the
    source; what is cut off goes to the others by weight, until none exceeds it.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_documents")
    )
    # These windows see one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("bigint")).withColumn(
        "most", F.col("source_size") * most_copies
    )
    # Sources reach their limit in the order of limit per weight.  If those before one
    # are at theirs, the others share the rest at some level per weight; the highest
    # such level is the one at which nothing is left over.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / sharing)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", "source_documents",
        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"),
    )


def document_rate(size: Column, multiplier: Column, most_copies: int) -> Column:
    """How often a document of ``size`` words is taken."""
    return F.least(F.lit(float(most_copies)), F.exp(multiplier * F.log1p(size.cast("double"))))


def with_multipliers(sizes: DataFrame, targets: DataFrame, most_copies: int = 3) -> DataFrame:
    """``targets`` with the ``multiplier`` at which each source's rates meet its target.

    Documents of equal length are counted together first.  Each step then sums the
    words taken and their slope for every source and moves its multiplier, staying
    between the values known to be too low and too high.
    """
    lengths = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    size, rate = F.col("size"), document_rate(F.col("size"), F.col("multiplier"), most_copies)
    words = size * F.col("n") * rate
    # A source at its limit is taken most_copies times as a whole.
    full = F.col("target") >= F.col("source_size") * most_copies * (1 - TOLERANCE)
    state = stored(targets.withColumns({
        "multiplier": F.when(full, F.lit(1e9)).otherwise(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")),
    }))
    for _ in range(MOST_STEPS):
        sums = lengths.withColumnRenamed("source", "from").join(state, F.col("from").eqNullSafe(F.col("source"))).groupBy(
            *state.columns
        ).agg(F.sum(words).alias("words"), F.sum(F.when(rate < most_copies, words * F.log1p(size.cast("double")))).alias("slope"))
        far = F.abs(F.col("words") - F.col("target")) > F.col("target") * TOLERANCE
        sums = stored(sums.withColumn("far", far))
        if sums.where("far").isEmpty():
            break
        at, above = F.col("multiplier"), F.col("words") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(at), F.when(above, at).otherwise(F.col("high"))
        newton = at - F.log(F.col("words") / F.col("target")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        middle = F.when(high == float("inf"), 2 * low + 1).when(low == float("-inf"), 2 * high - 1).otherwise((low + high) / 2)
        moved = F.when((newton > low) & (newton < high), newton).otherwise(middle)
        state = stored(sums.select(*targets.columns, *(
            F.when(F.col("far"), value).otherwise(F.col(name)).alias(name)
            for name, value in {"multiplier": moved, "low": low, "high": high}.items()
        )))
    # Sums of doubles differ in their last digits from run to run; rates must not.
    found = state.select(F.col("source").alias("from"), F.round("multiplier", 10).alias("multiplier"))
    return targets.join(found, F.col("from").eqNullSafe(F.col("source")), "left").select(
        *targets.columns, F.coalesce("multiplier", F.lit(0.0)).alias("multiplier")
    )


def mix_documents(documents: DataFrame, most_copies: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every document."""
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = stored(source_targets(sizes, most_copies, weights))
    balanced = with_multipliers(sizes, targets, most_copies).select(
        F.col("source").alias("_source"), "source_size", "target", "multiplier",
        F.ceil(F.col("source_documents") / GROUP_DOCUMENTS).alias("_groups"),
    )
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    grouped = (
        sizes.join(balanced, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("rate", document_rate(F.col("size"), F.col("multiplier"), most_copies))
        .groupBy("source", "source_size", "target",
                 F.pmod(F.xxhash64("doc_id", F.lit("group")), F.col("_groups")).alias("_group"))
        .agg(
            F.sum("size").alias("_words"),
            F.sort_array(F.collect_list(F.struct("size", chance.alias("chance"), "doc_id", "rate")), asc=False).alias("members"),
        )
    )

    def take(state: Column, member: Column) -> Column:
        """``due``: words still to be taken; ``left``: those of members not seen yet, and
        ``share``: how many of these their rates take."""
        size, due = F.nullif(member["size"], F.lit(0)), state["due"]
        left, share = state["left"] - member["size"], state["share"] - member["rate"] * member["size"]
        # 1e-9 makes up for rounding where a number should be whole.
        wanted = F.floor((due - share) / size + member["chance"] + 1e-9)
        most, least = F.floor(due / size + 1e-9), F.ceil((due - most_copies * left) / size - 1e-9)
        too_much, too_little = (most + 1) * size - due, due - most * size - most_copies * left
        copies = F.when(least > most, most + (too_much < too_little).cast("int")).otherwise(
            F.greatest(least, F.least(most, wanted))
        )
        copies = F.greatest(F.lit(0), F.least(F.lit(most_copies), F.coalesce(copies, F.lit(0)))).cast("int")
        return F.struct(
            (due - copies * member["size"]).alias("due"), left.alias("left"), share.alias("share"),
            F.array_append(state["copies"], copies).alias("copies"),
        )

    wanted_words = F.aggregate("members", F.lit(0.0), lambda words, one: words + one["rate"] * one["size"])
    start = F.struct(
        F.col("_due").alias("due"), F.col("_words").alias("left"), F.col("_due").alias("share"),
        F.array().cast("array<int>").alias("copies"),
    )
    dealt = grouped.withColumn("_due", wanted_words).withColumn("copies", F.aggregate("members", start, take, lambda state: state["copies"]))
    return dealt.select(
        "source", "source_size", "target", F.explode(F.arrays_zip("members", "copies")).alias("_one")
    ).select("_one.members.doc_id", "source", "_one.members.size", "source_size", "target", "_one.copies")


def repeat_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """``documents`` with every row as often as ``mixed`` takes it."""
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("from"))
    taken = mixed.where("copies > 0").select("doc_id", "source", "copies")
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("from").eqNullSafe(F.col("source"))
    return rows.join(taken, same).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
