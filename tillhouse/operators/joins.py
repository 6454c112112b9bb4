"""Join strategies that Spark's ``join`` does not provide directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.storage.workspace import materialize

# At eight bytes each, this many key hashes make a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
# This many keys per 64-bit word gives a Bloom filter false positive rate of about 1%.
_KEYS_PER_WORD = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an equi-join where ``df`` may be heavily skewed on the join key.

    Adaptive query execution splits a hot key across tasks, unless the join shares its shuffle with
    an adjacent aggregation on the same key. A null-safe join always gets its own shuffles, so it
    is used here, with null keys filtered out to preserve regular join semantics.
    """
    return join_null_safe(df, lookup_df.filter(F.col(key).isNotNull()), [key], how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, num_salts: int
) -> DataFrame:
    """Perform a salted inner join, replicating each ``lookup_df`` row ``num_salts`` times."""
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    exploded_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replicas and would broadcast them.
    return salted_df.join(exploded_df.hint("merge"), [key, "_salt"]).drop("_salt")


def attach_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a grand total, to every row.

    ``scalars_df`` runs once as a scalar subquery, so ``df`` is neither joined nor shuffled. Spark
    fails if the subquery has more than one row, and returns nulls if it is empty.
    """
    subquery = scalars_df.select(F.struct("*")).scalar()
    return (
        df.withColumn("_scalars", subquery).select("*", "_scalars.*").drop("_scalars")
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    key_count: int,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prefilter a large table before an exact join with ``keys_df``, without shuffling it.

    Every row whose key is in ``keys_df`` is kept. If ``key_count``, the row count of ``keys_df``,
    is at most ``max_keys``, the key hashes are broadcast and nearly all other rows are dropped
    during the scan. Otherwise the table is returned unfiltered, and the exact join shuffles it.
    """
    if key_count > max_keys:
        return df
    key_hash = F.xxhash64(*keys)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("_key_hash")))
    return df.join(hashes_df, key_hash == F.col("_key_hash"), "left_semi")


def split_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    key_count: int,
    max_words: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows that may match ``keys_df`` and the rest, without shuffling it.

    Broadcasts a Bloom filter of at most ``max_words`` 64-bit words, regardless of ``key_count``,
    the row count of ``keys_df``. A saturated filter only passes more rows on to the exact join.
    """
    num_words = min(key_count // _KEYS_PER_WORD + 1, max_words)
    key_sql = ", ".join(
        f"CAST({quoted(name)} AS {dtype})" for name, dtype in df.select(*keys).dtypes
    )
    word_index = F.expr(f"pmod(xxhash64({key_sql}), {num_words})")
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key_sql}), {n}) & 63)" for n in (0, 6, 12)
    )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    is_hit = F.expr(f"(({mask}) & ~nvl(_bits, 0L)) = 0")
    return joined.filter(is_hit).drop(*bloom.columns), joined.filter(~is_hit).drop(
        *bloom.columns
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
) -> DataFrame:
    """Join each probe row to its key's latest event at or before its timestamp, or to nulls.

    Keys and timestamps must not be null, and the other column names must not overlap between the
    two sides. Timestamp ties go to the greatest event by the remaining columns, in column order.

    Each probe row matches at most one event. Each key's timeline is aggregated to one row per
    timestamp and partitioned by day, which spreads a hot key across tasks. A probe row with no
    preceding event on the same day falls back to the last event from earlier days.
    """
    payload = [
        event_time,
        *(name for name in events.columns if name not in (*keys, event_time)),
    ]
    event_df = events.select(
        *keys, F.col(event_time).alias("_at"), F.struct(*payload).alias("_e")
    )
    probe_df = probes.select(
        *keys, F.col(probe_time).alias("_at"), F.lit(True).alias("_asked")
    )
    timestamps_df = (
        event_df.unionByName(probe_df, allowMissingColumns=True)
        .groupBy(*keys, "_at")
        .agg(F.max("_e").alias("_e"), F.max("_asked").alias("_asked"))
        .withColumn("_day", F.to_date("_at"))
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("_at")
    timeline_df = materialize(
        timestamps_df.withColumns(
            {
                "_e": F.last("_e", ignorenulls=True).over(day_window),
                "_closes_day": F.lead("_at").over(day_window).isNull(),
            }
        ).filter("_asked OR _closes_day")
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_fill_df = timeline_df.filter("_closes_day").select(
        *keys,
        "_day",
        F.last("_e", ignorenulls=True).over(prior_days_window).alias("_carried"),
    )
    matches_df = (
        timeline_df.filter("_asked")
        .join(forward_fill_df, [*keys, "_day"])
        .select(
            *keys,
            F.col("_at").alias(probe_time),
            F.coalesce("_e", "_carried").alias("_e"),
        )
    )
    return probes.join(matches_df, [*keys, probe_time]).select(*probes.columns, "_e.*")
