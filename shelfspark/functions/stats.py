"""Statistical functions for count data."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, sqrt, when


def wilson_interval(
    successes: Column, failures: Column, z: float
) -> tuple[Column, Column]:
    """Compute the Wilson score interval of a success rate, with null bounds for zero trials.

    Bounds that are mathematically 0 or 1 are returned exactly, without floating-point error.
    """
    trials = nullif(successes + failures, lit(0)).cast("double")
    centre = successes + z * z / 2
    margin = z * sqrt(successes / trials * failures + z * z / 4)
    denominator = trials + z * z
    lower = when(successes > 0, (centre - margin) / denominator).when(failures > 0, 0.0)
    upper = when(failures > 0, (centre + margin) / denominator).when(successes > 0, 1.0)
    return lower, upper
