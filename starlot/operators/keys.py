"""Generate surrogate keys for new dimension members.

Both schemes are deterministic for a given set of ids. ``monotonically_increasing_id`` also depends on partitioning and
row order, so a task retried after an executor failure could generate different, colliding keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.running import running_totals
from starlot.schemas import Dimension

# Takes members with distinct ids, their dimension and the highest key in use; adds the surrogate key column.
KeyScheme = Callable[[DataFrame, Dimension, int], DataFrame]

KEY_LANES = 4096


def interleaved_keys(members: DataFrame, dimension: Dimension, above: int) -> DataFrame:
    """Assign unique keys in a single shuffle, allowing small gaps.

    Ids are hashed into buckets and numbered within each bucket. Each bucket uses every ``KEY_LANES``-th key, so its
    keys do not depend on the row counts of other buckets.
    """
    bucket = f"pmod(xxhash64({dimension.id}), {KEY_LANES})"
    row_index = (
        f"(row_number() OVER (PARTITION BY {bucket} ORDER BY {dimension.id}) - 1L)"
    )
    return members.withColumn(
        dimension.key, F.expr(f"{above + 1}L + {row_index} * {KEY_LANES} + {bucket}")
    )


def gap_free_keys(members: DataFrame, dimension: Dimension, above: int) -> DataFrame:
    """Assign consecutive keys in id order, nulls first.

    Compared with ``interleaved_keys``, this costs an extra distributed sort and count.
    """
    numbered, _ = running_totals(members, [dimension.id], **{dimension.key: F.lit(1)})
    return numbered.withColumn(dimension.key, F.col(dimension.key) + above)


def get_max_key(members: DataFrame, dimension: Dimension) -> int:
    """Return the dimension's maximum surrogate key, or 0 if it is empty."""
    max_row = members.select(dimension.key).orderBy(F.desc(dimension.key)).first()
    return max_row[dimension.key] if max_row else 0
