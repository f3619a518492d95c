"""Keep the last known price of every store and product.

All consolidation is one hash-partitioned aggregation on the key
``(store_id, product_id)``: the winner of a key is the maximum of a struct
whose fields are compared in order (date first, then the tie-breakers).  The
aggregation runs partially on the map side, so a key repeated many times, or
a store holding a large share of the rows, is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["store_id", "product_id"]
PRICE_COLUMNS = ["store_id", "product_id", "price", "snapshot_date"]

STORED = 0
INCOMING = 1


def _keyed(df: DataFrame) -> Column:
    return F.col("store_id").isNotNull() & F.col("product_id").isNotNull()


def usable() -> Column:
    """True for rows usable for a current price: key, price and date present."""
    return (
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("price").isNotNull() & F.col("snapshot_date").isNotNull()
    )


def priced(df: DataFrame) -> DataFrame:
    """Rows usable for a current price."""
    return df.where(usable())


def _best_usable(*fields: str) -> Column:
    """Aggregate: maximum of ``struct(fields)`` over usable rows.

    Testing usability inside the aggregate, instead of filtering first, keeps
    the cleaning expressions from being copied into a filter below them; keys
    without a usable row come out null and are dropped afterwards.
    """
    return F.max(F.when(usable(), F.struct(*fields)))


def latest_price(observations: DataFrame) -> DataFrame:
    """One row per key that was ever priced: the price of its newest priced
    snapshot date, the highest price when that date holds several.

    A later null price neither erases nor re-dates a price; keys missing from
    later snapshots keep their older price.
    """
    best = observations.groupBy(*KEY).agg(_best_usable("snapshot_date", "price").alias("best"))
    return best.where(F.col("best").isNotNull()).select(*KEY, F.col("best.price").alias("price"), F.col("best.snapshot_date").alias("snapshot_date"))


def _price_and_last_seen(observations: DataFrame) -> DataFrame:
    seen = F.max(F.when(_keyed(observations), F.col("snapshot_date")))
    agg = observations.groupBy(*KEY).agg(_best_usable("snapshot_date", "price").alias("best"), seen.alias("last_seen"))
    return agg.where(F.col("last_seen").isNotNull())


def latest_price_last_seen(observations: DataFrame) -> DataFrame:
    """Like :func:`latest_price`, but dated by the newest snapshot that listed
    the key at all, priced or not."""
    agg = _price_and_last_seen(observations).where(F.col("best").isNotNull())
    return agg.select(*KEY, F.col("best.price").alias("price"), F.col("last_seen").alias("snapshot_date"))


def overlay_non_null(observations: DataFrame) -> DataFrame:
    """Every key of the spine with its newest non-null price (null if never
    priced) and the newest date at which it appeared; the two move
    independently."""
    agg = _price_and_last_seen(observations)
    return agg.select(*KEY, F.col("best.price").alias("price"), F.col("last_seen").alias("snapshot_date"))


def date_mode_differences(observations: DataFrame) -> DataFrame:
    """Keys whose price date and last-seen date differ."""
    agg = _price_and_last_seen(observations).where(
        F.col("best").isNotNull() & (F.col("best.snapshot_date") != F.col("last_seen"))
    )
    return agg.select(
        *KEY,
        F.col("best.price").alias("price"),
        F.col("best.snapshot_date").alias("priced_date"),
        F.col("last_seen").alias("last_seen_date"),
    )


def latest_price_as_of(observations: DataFrame, day) -> DataFrame:
    """Current prices as they stood on ``day`` (inclusive)."""
    return latest_price(observations.where(F.col("snapshot_date") <= F.lit(day).cast("date")))


def distinct_keys(observations: DataFrame) -> DataFrame:
    """The key spine: every (store_id, product_id) seen, priced or not."""
    return observations.where(_keyed(observations)).select(*KEY).distinct()


def align_to_keys(spine: DataFrame, observations: DataFrame, day) -> DataFrame:
    """Left join of the spine to one snapshot date's observations.

    A key repeated in that snapshot fans out; a key absent from it appears
    once with null price and date.  Planned as the snapshot rows whose key is
    in the spine (a semi join, which adaptive execution can split when one
    key holds many rows) plus the spine keys missing from the snapshot (an
    anti join against the snapshot's distinct keys), so raw rows of a hot
    key never meet in one task.
    """
    snapshot = observations.where(F.col("snapshot_date") == F.lit(day).cast("date")).select(
        *KEY, "price", "snapshot_date"
    )
    matched = snapshot.join(spine.select(*KEY), KEY, "left_semi")
    absent = spine.select(*KEY).join(snapshot.select(*KEY).distinct(), KEY, "left_anti").select(
        *KEY, F.lit(None).cast("double").alias("price"), F.lit(None).cast("date").alias("snapshot_date")
    )
    return matched.unionByName(absent).select(*PRICE_COLUMNS)


def _candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Both sides stacked with their side marker; unusable rows are left in
    and ignored by the aggregates."""
    return stored.select(*PRICE_COLUMNS, F.lit(STORED).alias("side")).unionByName(
        incoming.select(*PRICE_COLUMNS, F.lit(INCOMING).alias("side"))
    )


def incremental_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming observations into stored current prices.

    Per key the newest snapshot date wins; on equal dates an incoming row
    beats a stored one, even when cheaper; remaining ties go to the highest
    price.  Stored-only keys are carried, incoming-only keys inserted, nothing
    is deleted, and null or stale incoming prices never replace a newer one.
    Applying the same batch twice gives the same table.
    """
    best = _candidates(stored, incoming).groupBy(*KEY).agg(
        _best_usable("snapshot_date", "side", "price").alias("best")
    )
    return best.where(F.col("best").isNotNull()).select(*KEY, F.col("best.price").alias("price"), F.col("best.snapshot_date").alias("snapshot_date"))


def upsert_change_log(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """What an incremental merge did to each key, with old and new values.

    The old pair is the stored side's own winner (newest date, then highest
    price).  'inserted' when there was none, 'updated' when the winning
    candidate came from the incoming side, else 'unchanged'.
    """
    old_struct = F.when(usable() & (F.col("side") == STORED), F.struct("snapshot_date", "price"))
    agg = _candidates(stored, incoming).groupBy(*KEY).agg(
        _best_usable("snapshot_date", "side", "price").alias("best"),
        F.max(old_struct).alias("old"),
    ).where(F.col("best").isNotNull())
    action = (
        F.when(F.col("old").isNull(), F.lit("inserted"))
        .when(F.col("best.side") == INCOMING, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return agg.select(
        *KEY,
        action.alias("action"),
        F.col("old.price").alias("old_price"),
        F.col("old.snapshot_date").alias("old_date"),
        F.col("best.price").alias("new_price"),
        F.col("best.snapshot_date").alias("new_date"),
    )


UPSERT_OUTCOMES = ("incoming_only", "stored_only", "stored_newer", "incoming_newer", "same_date")


def upsert_outcome_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Number of keys per merge outcome; all five outcomes are listed."""
    per_key = _candidates(stored, incoming).groupBy(*KEY).agg(
        F.max(F.when(usable() & (F.col("side") == STORED), F.col("snapshot_date"))).alias("stored_date"),
        F.max(F.when(usable() & (F.col("side") == INCOMING), F.col("snapshot_date"))).alias("incoming_date"),
    ).where(F.col("stored_date").isNotNull() | F.col("incoming_date").isNotNull())
    outcome = (
        F.when(F.col("stored_date").isNull(), F.lit("incoming_only"))
        .when(F.col("incoming_date").isNull(), F.lit("stored_only"))
        .when(F.col("stored_date") > F.col("incoming_date"), F.lit("stored_newer"))
        .when(F.col("stored_date") < F.col("incoming_date"), F.lit("incoming_newer"))
        .otherwise(F.lit("same_date"))
    )
    counts = per_key.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_keys"))
    spark = per_key.sparkSession
    labels = spark.createDataFrame([(o,) for o in UPSERT_OUTCOMES], "outcome string")
    return labels.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys")
    )


def pair_stored_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming rows of the same key side by side (a full outer join).

    Repeats on either side multiply; a row without a partner appears once with
    the other side null.  Null prices on the incoming side are kept.  Planned
    as an inner join plus two anti joins against the other side's distinct
    keys: unlike a full outer join, these let adaptive execution split a key
    that holds many rows, and the unmatched rows are found from pre-aggregated
    keys.
    """
    left = stored.where(_keyed(stored)).select(
        *KEY, F.col("price").alias("stored_price"), F.col("snapshot_date").alias("stored_date")
    )
    right = incoming.where(_keyed(incoming)).select(
        *KEY, F.col("price").alias("incoming_price"), F.col("snapshot_date").alias("incoming_date")
    )
    columns = [*KEY, "stored_price", "stored_date", "incoming_price", "incoming_date"]
    both = left.join(right, KEY, "inner")
    stored_only = left.join(right.select(*KEY).distinct(), KEY, "left_anti").select(
        *KEY, "stored_price", "stored_date",
        F.lit(None).cast("double").alias("incoming_price"), F.lit(None).cast("date").alias("incoming_date"),
    )
    incoming_only = right.join(left.select(*KEY).distinct(), KEY, "left_anti").select(
        *KEY, F.lit(None).cast("double").alias("stored_price"), F.lit(None).cast("date").alias("stored_date"),
        "incoming_price", "incoming_date",
    )
    return both.select(*columns).unionByName(stored_only.select(*columns)).unionByName(incoming_only.select(*columns))


def resolve_newer(pairs: DataFrame) -> DataFrame:
    """Choose the stored or the incoming (price, date) of each paired row.

    A null incoming price keeps the stored pair; a null stored price takes the
    incoming pair; with both present the newer date wins and an equal date
    goes to the incoming side.  Both prices present with a date missing, or
    both prices missing, give no choice.
    """
    xp, xd = F.col("stored_price"), F.col("stored_date")
    yp, yd = F.col("incoming_price"), F.col("incoming_date")
    choice = (
        F.when(yp.isNull(), F.when(xp.isNotNull(), F.lit("stored")))
        .when(xp.isNull(), F.lit("incoming"))
        .when(xd.isNull() | yd.isNull(), F.lit(None).cast("string"))
        .when(xd > yd, F.lit("stored"))
        .otherwise(F.lit("incoming"))
    )
    chosen = pairs.withColumn("choice", choice)

    def pick(stored_col: Column, incoming_col: Column) -> Column:
        return F.when(F.col("choice") == "stored", stored_col).when(F.col("choice") == "incoming", incoming_col)

    return chosen.select(
        *KEY, "choice", pick(xp, yp).alias("price"), pick(xd, yd).alias("snapshot_date")
    )


def union_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Key columns of every incoming observation and stored row, repeats kept,
    each tagged with its origin; distinct keys of the result form the spine."""
    return (
        incoming.where(_keyed(incoming)).select(*KEY, F.lit("incoming").alias("origin"))
        .unionByName(stored.where(_keyed(stored)).select(*KEY, F.lit("stored").alias("origin")))
    )
