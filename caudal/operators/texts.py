"""The start of a long text assembled from ordered pieces, without assembling all of it.

Snippets and previews need only the first characters of a page or a
document.  Each piece's start offset in the joined text is the running sum
of the lengths (plus separator) of the pieces before it, computed with
``sum_before`` so that a very long page or document is split over tasks;
only the pieces that reach into the prefix are then collected and joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.numbering import sum_before


def joined_prefix(parts: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, sep: str,
                  chars: int, name: str = "text") -> DataFrame:
    """(keys, ``name``): the first ``chars`` characters of each group's ``text`` pieces joined
    with ``sep`` in ``order`` (a total order within the group)."""
    keys, order = list(keys), list(order)
    columns = list(dict.fromkeys([*keys, *order, text]))
    sized = parts.select(*columns).withColumn("_len", F.length(text) + len(sep))
    starts = sum_before(sized, keys, order, "_len", "_start")
    # A piece starting at s follows the separator at s - len(sep); it matters while that is inside.
    needed = starts.filter(F.col("_start") < chars + len(sep))
    joined = (needed.groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct(*order, F.col(text).alias("_text")))).alias("_p"))
              .select(*keys, F.array_join(F.col("_p._text"), sep).alias("_t")))
    return joined.select(*keys, F.substring("_t", 1, chars).alias(name))
