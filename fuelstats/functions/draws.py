"""Deterministic random sampling, seeded by a key.

``rand(seed)`` depends on partitioning and on row order within each partition. A sample derived
from a hash of the row's key is reproducible across runs and task retries.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    cos,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_FRACTION_BITS = 52

# Gamma rejection sampling has an acceptance rate above 95%, so the probability that every
# attempt is rejected is below 1e-20.
_GAMMA_ATTEMPTS = 16


def derive_subkey(key: Column, label: Column | str) -> Column:
    """Derive a key whose samples are independent of those of ``key`` and its other subkeys."""
    return xxhash64(key, lit(label))


def uniform(key: Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(key), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def normal(key: Column) -> Column:
    """Sample from the standard normal distribution (Box and Muller, 1958)."""
    radius = sqrt(-2 * log(uniform(derive_subkey(key, "radius"))))
    return radius * cos(2 * math.pi * uniform(derive_subkey(key, "angle")))


def gamma(key: Column, shape: Column) -> Column:
    """Sample from a gamma distribution with scale 1 and shape >= 1 (Marsaglia and Tsang, 2000)."""

    def try_sample(attempt: Column) -> Column:
        attempt_key = derive_subkey(key, attempt)
        z = normal(attempt_key)
        return _gamma_if_accepted(attempt_key, shape, z, _gamma_proposal(shape, z))

    return aggregate(
        sequence(lit(1), lit(_GAMMA_ATTEMPTS)),
        lit(None).cast("double"),
        lambda acc, attempt: coalesce(acc, try_sample(attempt)),
    )


def beta(key: Column, a: Column, b: Column) -> Column:
    """Sample from a beta distribution with both shape parameters >= 1."""
    return 1 / (
        1 + gamma(derive_subkey(key, "b"), b) / gamma(derive_subkey(key, "a"), a)
    )


def with_beta(
    df: DataFrame, output_col: str, key: Column, a: Column, b: Column
) -> DataFrame:
    """Add a column with the same sample as :func:`beta`, at a lower cost per row.

    Spark evaluates the rejection loop in interpreted mode. The first attempt nearly always
    succeeds, so it uses separate columns, which benefit from codegen and are each computed once.
    """
    samples_df = df
    z = col("_z")
    v = col("_v")
    gammas = {}
    for label, shape in {"a": a, "b": b}.items():
        attempt_key = derive_subkey(derive_subkey(key, label), lit(1))
        samples_df = (
            samples_df.withColumn("_z", normal(attempt_key))
            .withColumn("_v", _gamma_proposal(shape, z))
            .withColumn(f"_first_{label}", _gamma_if_accepted(attempt_key, shape, z, v))
        )
        gammas[label] = coalesce(
            f"_first_{label}", gamma(derive_subkey(key, label), shape)
        )
    return samples_df.select(
        *df.columns, (1 / (1 + gammas["b"] / gammas["a"])).alias(output_col)
    )


def _gamma_proposal(shape: Column, z: Column) -> Column:
    return F.pow(1 + z / sqrt(9 * (shape - 1 / 3)), 3)


def _gamma_if_accepted(key: Column, shape: Column, z: Column, v: Column) -> Column:
    d = shape - 1 / 3
    # log(v) is null for negative v, which rejects the proposal.
    return when(log(uniform(key)) < z * z / 2 + d * (1 - v + log(v)), d * v)
