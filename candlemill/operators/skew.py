"""Salted join for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

_SLOTS_PER_PARTITION = 16
# A key with fewer rows than this is not worth salting, however small the other keys are.
_MIN_ROWS_PER_SALT = 200


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` to ``right``, salting hot keys to spread their rows across tasks.

    Join keys are hashed into a fixed number of slots, and one pass counts the ``left`` rows in
    each. Rows in a skewed slot are salted by hashing column ``by``, and that slot's ``right`` rows
    are replicated for every salt. ``left`` is read twice, so it should be cheap to compute. ``how``
    may be any join type that drops unmatched rows of ``right``.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = pmod(xxhash64(*join_keys), lit(num_partitions * _SLOTS_PER_PARTITION))
    slot_sizes = dict(left.groupBy(slot).count().collect())
    target_size = max(sum(slot_sizes.values()) / num_partitions, _MIN_ROWS_PER_SALT)
    salt_counts = {
        slot_id: math.ceil(size / target_size)
        for slot_id, size in slot_sizes.items()
        if size > target_size
    }
    if not salt_counts:
        return left.join(right, list(join_keys), how)
    num_salts = coalesce(try_element_at(_literal_map(salt_counts), slot), lit(1))
    salted = left.withColumn("_salt", pmod(F.hash(by), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _literal_map(entries: dict[int, int]) -> Column:
    keys = lit(list(entries))
    values = lit(list(entries.values()))
    return map_from_arrays(keys.cast("array<long>"), values)
