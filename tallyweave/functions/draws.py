"""Deterministic sampling and train/test splitting based on a hash of the seed and row key.

Unlike `sample` and `randomSplit`, the results are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from tallyweave.functions import ColumnOrName, as_column

DEFAULT_SEED = 1337


def is_sampled(
    key: ColumnOrName, fraction: float = 0.05, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for each key with probability `fraction`, independently of `split_label`."""
    _check_fraction(fraction)
    hash_value = shiftrightunsigned(xxhash64(lit(f"sample:{seed}"), key), 11)
    return hash_value < math.ceil(fraction * 2**53)


def split_label(
    key: ColumnOrName, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each key to `train` with probability `train_fraction`, otherwise to `test`.

    The assignment uses the MD5 hash of `seed:key`, so other tools can reproduce the split.
    """
    _check_fraction(train_fraction)
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return when(hash_value < math.ceil(train_fraction * 2**32), "train").otherwise(
        "test"
    )


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, not {fraction}")
