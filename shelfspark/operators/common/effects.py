"""High-dimensional two-way fixed effects: least squares for ``value = unit + control`` effects.

Given the unit effects, the optimal effect of a control is the mean of its residuals. Substituting
this gives a sparse, symmetric system in the unit effects alone. It is solved by conjugate gradients
with a diagonal preconditioner, arranged to need one reduction per iteration (Chronopoulos and Gear,
1989). The solver is matrix-free, since the matrix would need every pair of units that share a
control, and its vectors are DataFrame columns. Controls with the same units contribute identically
to the matrix, so they are merged into one *pattern*, whose cells are read once per iteration.

Each iteration passes values between units that share a control. The minimum unit ID is propagated
in the same step, which finds the connected components without an extra pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    xxhash64,
)

from shelfspark.errors import ShelfsparkError
from shelfspark.scratch import (
    prepare_lookup,
    broadcast_if_small,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    estimate_size_bytes,
)

# Two halves of a 128-bit hash of a control's set of units.
_PATTERN_KEY = ("pattern_high", "pattern_low")


def fit_effects(
    cells: DataFrame, unit: str, control: str, value: str, tolerance: float = 1e-10
) -> DataFrame:
    """Estimate each unit's ``effect``, along with its ``group_id`` and number of ``cells``.

    A group is a connected component of units linked by shared controls, identified by its minimum
    unit. Effects are only comparable within a group, where they are centred to a mean of 0.

    Args:
        cells: stored or materialized rows, at most one per unit and control.
        tolerance: convergence threshold for the largest absolute correction to any effect.

    Raises:
        ShelfsparkError: if rounding errors prevent the solver from converging.
    """
    system = _System(
        cells.select(unit, control, value).toDF("unit", "control", "value")
    )
    try:
        solution = _solve(system, tolerance)
    finally:
        system.release()
    group_means = prepare_lookup(
        solution.groupBy("group_id").agg(avg("effect").alias("centre"))
    )
    centred_effect = (col("effect") - col("centre")).alias("effect")
    joined = solution.join(group_means, "group_id")
    return joined.select(col("unit").alias(unit), "group_id", "cells", centred_effect)


def _solve(system: "_System", tolerance: float) -> DataFrame:
    state = system.start
    # A unit with no shared controls has no equation, so its diagonal entry is 0.
    correction = coalesce(try_divide("residual", "diagonal"), lit(0.0))
    step = previous_error = None
    # In exact arithmetic, convergence takes at most one iteration per unit; about ten is typical.
    for _ in range(2 * system.unit_count + 50):
        state, metrics = materialize_with_metrics(
            system.with_image(state.withColumn("correction", correction)),
            materialize_as_table,
            error=F.sum(col("correction") * col("residual")),
            curvature=F.sum(col("correction") * col("image")),
            largest=F.max(F.abs("correction")),
            regrouped=count_if("regrouped"),
        )
        if (metrics["largest"] or 0) <= tolerance:
            if metrics["regrouped"]:
                continue
            return state

        error = metrics["error"]
        momentum = error / previous_error if step else 0.0
        step = error / (
            metrics["curvature"] - (momentum * error / step if step else 0.0)
        )
        previous_error = error
        direction = col("correction") + momentum * col("direction")
        direction_matvec = col("image") + momentum * col("response")
        state = state.withColumns(
            {
                "direction": direction,
                "response": direction_matvec,
                "effect": col("effect") + step * direction,
                "residual": col("residual") - step * direction_matvec,
            }
        )
    raise ShelfsparkError(f"the effects did not converge to within {tolerance}")


class _System:
    """The linear system for the unit effects, represented as weighted pattern cells.

    ``start`` is the initial solver state: one row per unit, with all effects set to 0.
    """

    def __init__(self, cells: DataFrame) -> None:
        pattern_cells = materialize(_pattern_cells(cells))
        # Persist the cells partitioned by pattern to avoid shuffling them in every iteration.
        self._cells = (
            pattern_cells.select(*_PATTERN_KEY, "unit", "weight")
            .repartition(*_PATTERN_KEY)
            .persist()
        )
        units = pattern_cells.groupBy("unit").agg(
            col("unit").alias("group_id"),
            F.sum("weight").alias("cells"),
            *(F.sum(name).alias(name) for name in ("diagonal", "residual")),
            *(
                lit(0.0).alias(name)
                for name in ("effect", "correction", "direction", "response")
            ),
        )
        self.start, metrics = materialize_with_metrics(
            units, size=estimate_size_bytes(units), count=count("*")
        )
        self.unit_count = metrics["count"]
        self._unit_bytes = metrics["size"]

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the ``correction`` vector.

        Each unit also takes its neighbourhood's minimum ``group_id``; ``regrouped`` flags a change.
        """
        # A pattern has at most one cell per unit, so no window partition is larger than the state.
        pattern_window = Window.partitionBy(*_PATTERN_KEY)
        deviation = col("correction") - avg("correction").over(pattern_window)
        passthrough_cols = [
            name for name in self.start.columns if name not in ("unit", "group_id")
        ]
        return (
            self._cells.join(broadcast_if_small(state, self._unit_bytes), "unit")
            .withColumns(
                {
                    "deviation": deviation,
                    "least": F.min("group_id").over(pattern_window),
                }
            )
            .groupBy("unit")
            .agg(
                F.sum(col("weight") * col("deviation")).alias("image"),
                F.min("least").alias("group_id"),
                bool_or(col("least") != col("group_id")).alias("regrouped"),
                *(F.max(name).alias(name) for name in passthrough_cols),
            )
        )

    def release(self) -> None:
        self._cells.unpersist()


def _pattern_cells(cells: DataFrame) -> DataFrame:
    """Aggregate the cell count (``weight``), diagonal and residual terms per pattern and unit."""
    hashes = {half: xxhash64(lit(half), "unit") for half in _PATTERN_KEY}
    shared_controls = (
        cells.groupBy("control")
        .agg(
            avg("value").alias("mean"),
            count("*").alias("units"),
            *(bit_xor(unit_hash).alias(half) for half, unit_hash in hashes.items()),
        )
        .where(col("units") > 1)
    )
    singleton_defaults = {"mean": col("value"), "units": lit(1), **hashes}
    return (
        cells.join(prepare_lookup(shared_controls), "control", "left")
        .withColumns(
            {name: coalesce(name, expr) for name, expr in singleton_defaults.items()}
        )
        .groupBy(*_PATTERN_KEY, "unit")
        .agg(
            count("*").alias("weight"),
            F.sum(1 - 1 / col("units")).alias("diagonal"),
            F.sum(col("value") - col("mean")).alias("residual"),
        )
    )
