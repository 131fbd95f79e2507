"""Re-sent and corrected observations: exact copies, versions and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Distinct rows, all columns compared (NULL equals NULL, NaN equals NaN).

    A hash aggregate over all columns with map-side partial aggregation, so
    a large group of identical copies collapses before the shuffle.
    """
    return df.distinct()


def latest_versions(df: DataFrame, key: str = "obs_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: its row with the greatest version.

    Rows tied on (key, version) are identical, so any of them is the answer.
    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so every task sends at most one row per key, however many
    versions or copies a key has.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


# Most incoming keys broadcast to split the current table; more are joined without a hint.
PROBE_MAX_KEYS = 2_000_000


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "obs_id",
                 version: str = "loaded_at") -> DataFrame:
    """Merge incoming versions into a table holding one row per key.

    An unseen key is inserted; an incoming row replaces the current one only
    when its version is greater; an equal version changes nothing. The result
    holds one row per key, and merging the same rows again is a no-op.

    Only keys that occur in ``incoming`` need resolving: the current table is
    split by a join with the incoming keys (broadcast when their counted
    number is at most ``PROBE_MAX_KEYS``), so rows of untouched keys pass
    through without being shuffled, and only the touched keys go through the
    version window.
    """
    keys = incoming.select(key).distinct()
    probe = F.broadcast(keys) if keys.count() <= PROBE_MAX_KEYS else keys
    untouched = current.join(probe, key, "left_anti")
    touched = current.join(probe, key, "left_semi")
    ranked = (touched.withColumn("__src", F.lit(0))
              .unionByName(incoming.withColumn("__src", F.lit(1))))
    w = Window.partitionBy(key).orderBy(F.col(version).desc(), F.col("__src").asc())
    resolved = (ranked.withColumn("__rn", F.row_number().over(w))
                .where(F.col("__rn") == 1).drop("__rn", "__src"))
    return untouched.unionByName(resolved)


def late_rows(df: DataFrame, event: str = "recorded_at", arrival: str = "loaded_at",
              days: float = 7.0, keep: Sequence[str] = ("obs_id",)) -> DataFrame:
    """Rows whose arrival is more than ``days`` after the event, with the lag in hours.

    A narrow filter and projection: no shuffle. Rows with a NULL event time
    are left out.
    """
    lag_seconds = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))
    lag_hours = (lag_seconds.cast("double") / F.lit(3_600_000_000.0)).alias("lag_hours")
    limit_micros = int(days * 86_400_000_000)
    return (df.where(F.col(event).isNotNull() & (lag_seconds > F.lit(limit_micros)))
            .select(*keep, event, arrival, lag_hours))


def duplicate_report(df: DataFrame, key: str = "obs_id", version: str = "loaded_at") -> DataFrame:
    """One row: n_rows, n_ids, exact_copies, ids_with_versions, superseded_rows.

    Relies on the table's promise that rows equal in (key, version) are
    identical, so distinct rows are distinct (key, version) pairs and the
    report needs only two narrow aggregation levels over two columns: counts
    per (key, version), then per key, rolled up to one row.
    """
    per_version = df.groupBy(key, version).agg(F.count(F.lit(1)).alias("rows"))
    per_key = per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").alias("rows"),
        F.max_by("rows", version).alias("latest_rows"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
        F.coalesce(F.sum("versions"), F.lit(0)).alias("n_distinct"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("ids_with_versions"),
        F.coalesce(F.sum(F.col("rows") - F.col("latest_rows")), F.lit(0)).cast("bigint").alias("superseded_rows"),
    )
    return totals.select("n_rows", "n_ids", (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("exact_copies"),
                         "ids_with_versions", "superseded_rows")
