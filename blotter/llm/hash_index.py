"""A Parquet-backed extendible hash index (Fagin et al., "Extendible Hashing", 1979), using only the DataFrame API.

``directory`` has one slot for each ``depth``-bit hash prefix and maps that slot to a bucket.
``entries`` has one row per distinct key, stored by bucket and hash. Hash collisions are resolved by chaining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from blotter import limits
from blotter.operators.joins import LookupTable, lookup_join
from blotter.workspace import materialize, materialize_with_totals

BUCKET_HASHES = 4096
HASH_BITS = 63

_BUCKETS_PER_PARTITION = 32
_MAX_HOT_HASHES = 1_000_000
_HOT_KEY_THRESHOLD = 64
_NUM_SALTS = 64


@dataclass(frozen=True)
class HashIndex:
    """An index from each distinct ``key`` to its record count (``copies``) and minimum value (``least``)."""

    directory: DataFrame
    entries: DataFrame
    depth: int
    hash_bits: int

    @classmethod
    def build(
        cls,
        records_df: DataFrame,
        path: str,
        bucket_hashes: int = BUCKET_HASHES,
        hash_bits: int = HASH_BITS,
    ) -> HashIndex:
        """Index ``records_df`` (a non-null string ``key`` and an orderable ``value``) in the new directory ``path``.

        A bucket holds at most ``bucket_hashes`` hashes. Reducing ``hash_bits`` lengthens the collision chains but
        does not affect correctness.
        """
        if bucket_hashes < 1 or not 1 <= hash_bits <= HASH_BITS:
            raise ValueError(
                f"bucket_hashes must be positive and hash_bits from 1 to {HASH_BITS}"
            )
        hashed_df = records_df.select(
            _hash_key(hash_bits),
            "key",
            lit(1).alias("copies"),
            col("value").alias("least"),
        )
        hash_counts_df = hashed_df.groupBy("hash").count()
        hash_counts_df, totals = materialize_with_totals(
            hash_counts_df, hashes=count("*"), rows=F.sum("count")
        )
        directory_df, depth = _grow_directory(
            hash_counts_df, totals["hashes"], bucket_hashes, hash_bits
        )
        directory_df.withColumn("hash_bits", lit(hash_bits)).write.parquet(
            f"{path}/directory"
        )
        bucketed_df = _assign_buckets(
            _preaggregate_hot_keys(hashed_df, hash_counts_df, totals["rows"] or 0),
            directory_df,
            depth,
            hash_bits,
        )
        _build_hash_chains(bucketed_df, depth).write.parquet(
            f"{path}/entries", compression="zstd"
        )
        return cls.open(records_df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> HashIndex:
        """Load an existing index from ``path``."""
        directory_df = spark.read.parquet(f"{path}/directory")
        depth, hash_bits = directory_df.agg(
            F.max("local_depth"), F.max("hash_bits")
        ).first()
        return cls(
            directory_df, spark.read.parquet(f"{path}/entries"), depth, hash_bits
        )

    def find(self, df: DataFrame) -> DataFrame:
        """Look up each row's ``key`` by exact byte match and add ``copies`` and ``least``, or nulls if not indexed."""
        df = df.select("*", _hash_key(self.hash_bits))
        probe_hashes_df = _assign_buckets(
            df.select("hash").distinct(), self.directory, self.depth, self.hash_bits
        )
        return _probe_hash_chains(
            df,
            lookup_join(self.entries, probe_hashes_df, ["bucket", "hash"], "left_semi"),
            col("key"),
        )

    def find_repeated(self, indexed_df: DataFrame) -> DataFrame:
        """Look up already indexed rows like :meth:`find`, but return nulls for keys that have no duplicates.

        Keys were compared when the index was built, so they only need to be compared again on a hash collision.
        """
        hashed_df = indexed_df.select("*", _hash_key(self.hash_bits))
        return _probe_hash_chains(
            hashed_df,
            self.entries.where("copies > 1"),
            when(col("chain_length") > 1, col("key")),
        )


def _hash_key(hash_bits: int) -> Column:
    return shiftrightunsigned(xxhash64("key"), 64 - hash_bits).alias("hash")


def _directory_slot(depth: int, hash_bits: int) -> Column:
    return shiftright("hash", hash_bits - depth).alias("slot")


def _grow_directory(
    hash_counts_df: DataFrame, num_hashes: int, capacity: int, hash_bits: int
) -> tuple[DataFrame, int]:
    """Double the directory and split overflowing buckets until none remain. A bucket's id is its first slot.

    Starts at the greatest depth at which the average bucket overflows, so two doublings suffice at any scale. An
    unsplit bucket has no overflowing slot, so counting by slot is enough to find the overflowing buckets.
    """
    depth = max((num_hashes // capacity).bit_length() - 1, 0)
    directory_df = hash_counts_df.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth"
    )
    while True:
        overflowing_slots = LookupTable.of(
            hash_counts_df.groupBy(_directory_slot(depth, hash_bits))
            .count()
            .where(col("count") > capacity)
        )
        if overflowing_slots.is_empty:
            break
        split_slots_sql = "explode(array(2 * slot, 2 * slot + 1)) AS slot"
        local_depth_sql = "local_depth + int(count IS NOT NULL) AS local_depth"
        directory_df = materialize(
            overflowing_slots.join(directory_df, ["slot"], "left").selectExpr(
                split_slots_sql, local_depth_sql
            )
        )
        depth += 1
    return (
        directory_df.selectExpr(
            "*", f"slot - slot % shiftleft(1L, {depth} - local_depth) AS bucket"
        ),
        depth,
    )


def _preaggregate_hot_keys(
    records_df: DataFrame, hash_counts_df: DataFrame, num_rows: int
) -> DataFrame:
    """Salt and pre-aggregate hot keys to avoid skew, so the target partition receives only a few rows per key."""
    hot_hashes = LookupTable.of(
        hash_counts_df.where(
            col("count") > max(_HOT_KEY_THRESHOLD, num_rows // _MAX_HOT_HASHES)
        ).select("hash")
    )
    if hot_hashes.is_empty:
        return records_df
    salted_df = hot_hashes.join(records_df, ["hash"], "left_semi").withColumn(
        "salt", spark_partition_id() % _NUM_SALTS
    )
    return hot_hashes.join(records_df, ["hash"], "left_anti").unionByName(
        _aggregate_by_key(salted_df, "hash", "salt").drop("salt")
    )


def _assign_buckets(
    df: DataFrame, directory_df: DataFrame, depth: int, hash_bits: int
) -> DataFrame:
    """Add each row's ``bucket`` by looking up its ``hash`` in the directory."""
    with_slot_df = df.select("*", _directory_slot(depth, hash_bits))
    return lookup_join(
        with_slot_df, directory_df.select("slot", "bucket"), ["slot"]
    ).drop("slot")


def _build_hash_chains(bucketed_df: DataFrame, depth: int) -> DataFrame:
    """Partition by bucket range, then aggregate duplicate keys and chain colliding keys using a single sort."""
    num_slots = 1 << depth
    num_partitions = max(
        min(num_slots, limits.get_shuffle_partitions(bucketed_df.sparkSession)),
        num_slots // _BUCKETS_PER_PARTITION,
    )
    partitioned_df = bucketed_df.selectExpr(
        "*", f"int(bucket * {num_partitions} div {num_slots}) AS owner"
    ).repartitionById(num_partitions, "owner")
    group_columns = ("hash", "bucket", "owner")
    chain_window = Window.partitionBy(*group_columns).orderBy("key")
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_columns = {
        "link": row_number().over(chain_window),
        "chain_length": count("*").over(full_chain_window),
    }
    return (
        _aggregate_by_key(partitioned_df, *group_columns)
        .withColumns(chain_columns)
        .drop("owner")
    )


def _aggregate_by_key(records_df: DataFrame, *group_columns: str) -> DataFrame:
    return records_df.groupBy(*group_columns, "key").agg(
        F.sum("copies").alias("copies"), F.min("least").alias("least")
    )


def _probe_hash_chains(
    df: DataFrame, entries_df: DataFrame, comparison_key: Column
) -> DataFrame:
    """Left join each row to the entry with the same hash whose ``comparison_key`` is null or equals the row's key."""
    chains_df = entries_df.select(
        "hash", comparison_key.alias("compared"), "copies", "least"
    )
    join_condition = expr("compared IS NULL OR compared = key")
    return lookup_join(df, chains_df, ["hash"], "left", join_condition).drop(
        "hash", "compared"
    )
