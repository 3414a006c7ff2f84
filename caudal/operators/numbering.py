"""Row numbers and running sums within groups that stay balanced when one group holds a large
share of the rows.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task, so a key holding a third of a table becomes one task
sorting a third of the table.  ``number_rows`` gives the same numbers with
bounded tasks:

1. Rows per key are counted with a partial aggregation (a hot key sends one
   row per map task into the shuffle).
2. Keys above ``max_group_rows`` are hot.  There are at most
   ``rows / max_group_rows`` of them, so that list is broadcast with a
   proven bound.  All other keys take the plain window: each of their
   groups fits one task.
3. Rows of hot keys are range-partitioned on (key, order) into
   ``ceil(hot rows / max_group_rows) + 1`` partitions, so a hot key spans many
   partitions of bounded size.  That table is checkpointed, which pins each
   row's partition id, so a lost executor cannot renumber rows differently.
4. Inside each (partition, key) the window numbers (or sums) rows locally;
   the count (or sum) of the key's rows in earlier partitions, a prefix sum
   over at most #partitions rows per hot key, is added.

``sum_before`` uses the same steps for the sum of a column over the earlier
rows of a group (offsets of text pieces, turns taken by earlier exchanges).

The order must be total within a key (end it with a unique column) for the
numbers to be deterministic; rows that tie completely are interchangeable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.session import checkpoint_root

# Largest group numbered in a single task.
MAX_GROUP_ROWS = 2_000_000


def _cols(names_or_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names_or_cols]


def _renamed(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, Column]:
    """``df`` with its key columns renamed, and the null-safe condition matching them to ``keys``.

    Renaming keeps a join between two tables of the same lineage unambiguous.
    """
    renamed = df.select(*[F.col(c).alias(prefix + c) if c in keys else F.col(c) for c in df.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(prefix + k))
    return renamed, cond


def _ordered_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str,
                    local: Callable[[Window], Column], per_part: Column, carried: Column,
                    max_group_rows: int | None) -> DataFrame:
    """``df`` plus ``name`` = ``local`` over each key's rows in order, with large keys split.

    ``local(window)`` gives the value within an ordered window; for rows of a
    split key it is computed within one range partition and ``carried``
    (applied to ``_before``, the sum of ``per_part`` over the key's earlier
    partitions) turns it into the value over the whole key.
    """
    max_group_rows = MAX_GROUP_ROWS if max_group_rows is None else max_group_rows
    keys = list(keys)
    order = _cols(order)
    plain = Window.partitionBy(*keys).orderBy(*order)

    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot_stats = sizes.filter(F.col("_n") > max_group_rows).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("rows")).first()
    if not hot_stats["keys"]:
        return df.withColumn(name, local(plain))

    # At most rows / max_group_rows keys, so broadcasting the list is safe.
    hot, is_hot = _renamed(sizes.filter(F.col("_n") > max_group_rows).select(*keys), keys, "_hot_")
    hot = F.broadcast(hot)
    cold = df.join(hot, is_hot, "left_anti").withColumn(name, local(plain))

    n_parts = math.ceil(hot_stats["rows"] / max_group_rows) + 1
    checkpoint_root(df.sparkSession)
    spread = (df.join(hot, is_hot, "left_semi")
              .repartitionByRange(n_parts, *[F.col(k) for k in keys], *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    in_part = spread.withColumn("_local", local(Window.partitionBy("_part", *keys).orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (spread.groupBy("_part", *keys).agg(per_part.alias("_c"))
             .select(F.col("_part").alias("_carry_part"), *keys,
                     F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before")))
    carry, same_key = _renamed(carry, keys, "_carry_")
    # Ranges are contiguous, so a key spans consecutive partitions and the (partition, key)
    # pairs number at most #partitions + #hot keys: small enough to broadcast.
    split = (in_part.join(F.broadcast(carry), (F.col("_part") == F.col("_carry_part")) & same_key)
             .select(*df.columns, carried.alias(name)))
    return cold.unionByName(split)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "rn",
                max_group_rows: int | None = None) -> DataFrame:
    """``df`` plus ``name`` (bigint): the row number from 1 within each ``keys`` group in ``order``.

    ``max_group_rows`` defaults to the module's ``MAX_GROUP_ROWS`` at call time.
    """
    return _ordered_within(df, keys, order, name,
                           lambda w: F.row_number().over(w).cast("bigint"),
                           F.count(F.lit(1)), F.col("_local") + F.col("_before"), max_group_rows)


def sum_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str,
               max_group_rows: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over the earlier rows of its ``keys`` group (0 for
    the first row), in ``order``, with large groups split as in ``number_rows``."""
    def local(w: Window) -> Column:
        return F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return _ordered_within(df, keys, order, name, local, F.sum(value),
                           F.col("_local") + F.col("_before"), max_group_rows)
