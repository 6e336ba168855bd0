"""Deterministic random sampling based on hashing row keys.

Spark's built-in generators are seeded per partition, so their output changes with the partitioning,
e.g. after executor loss or on a different cluster size. These depend only on the seed and the row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_POISSON_MEAN = 4.0
UNIFORM_STEP = 2.0**-53


def uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) that is identical for rows with equal ``key_cols``."""
    hash_sql = f"xxhash64({seed}, {', '.join(key_cols)})"
    return expr(f"shiftrightunsigned({hash_sql}, 11) * {UNIFORM_STEP!r}D")


def poisson_from_uniform(uniform_col: str, mean: float) -> Column:
    """Convert ``uniform_col`` to a Poisson count using inverse transform sampling.

    Poisson counts are additive, so for a mean above ``MAX_POISSON_MEAN``, sum several samples
    with smaller means.
    """
    if not 0 <= mean <= MAX_POISSON_MEAN:
        raise ValueError(
            f"The mean must lie between 0 and {MAX_POISSON_MEAN}, unlike {mean}."
        )
    branches = []
    count = 0
    pmf = math.exp(-mean)
    cdf = 0.0
    while pmf > UNIFORM_STEP:
        cdf += pmf
        branches.append(f"WHEN {uniform_col} < {cdf!r}D THEN {count}")
        count += 1
        pmf *= mean / count
    return expr(f"CASE {' '.join(branches)} ELSE {count} END")


def md5_bucket(key_cols: Sequence[str], num_buckets: int = 100) -> Column:
    """Assign a bucket from the MD5 digest of the ':'-joined keys, reproducible outside Spark."""
    digest = f"md5(concat_ws(':', {', '.join(f'string({key})' for key in key_cols)}))"
    return expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {num_buckets})")
