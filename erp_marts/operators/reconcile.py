"""Source-to-target reconciliation of two keyed tables.

One full outer join on the key classifies every key as ``missing`` (only in
the source), ``extra`` (only in the target) or ``changed`` (in both, with a
compared value different under NULL-safe equality).  Matching keys are not
output.

A stored copy mostly agrees with its source.  So both sides are first reduced to
fingerprints of blocks of keys, which Spark adds up before anything is shuffled,
and only the rows of blocks that differ are joined.  Keys must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Blocks of keys; so many fingerprints of each side are compared.
BLOCKS = 4096


def differing_blocks(source: DataFrame, target: DataFrame, keys: Sequence[str], compared: Sequence[str],
                     blocks: int = BLOCKS) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides in blocks of keys that are not alike."""
    # Hashes skip missing values, so each value goes with a mark of whether it is there.
    values = [x for c in [*keys, *compared] for x in (F.col(c), F.col(c).isNull())]
    sides = [df.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks))) for df in (source, target)]
    prints = [df.groupBy("_block").agg(F.count("*").alias("n"), *[
        F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"h{seed}") for seed in (1, 2)]) for df in sides]
    alike = prints[0].join(prints[1], ["_block", "n", "h1", "h2"]).select("_block")
    return tuple(df.join(F.broadcast(alike), "_block", "left_anti").drop("_block") for df in sides)  # BLOCKS rows


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str], compared: Sequence[str],
              shown: Sequence[str]) -> DataFrame:
    """Missing, extra and changed keys with ``source_<c>`` / ``target_<c>`` for ``shown``."""
    keys = list(keys)
    source, target = differing_blocks(source, target, keys, compared)
    cols = sorted(set(compared) | set(shown))
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    joined = s.join(t, keys, "full")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    status = (F.when(F.col("_in_t").isNull(), "missing")
              .when(F.col("_in_s").isNull(), "extra")
              .when(differs, "changed"))
    out = joined.withColumn("status", status).filter(F.col("status").isNotNull())
    sides = [F.col(f"{p[0]}_{c}").alias(f"{p}_{c}") for c in shown for p in ("source", "target")]
    return out.select(*keys, "status", *sides)
