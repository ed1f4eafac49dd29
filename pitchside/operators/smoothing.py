"""Exponential smoothing, `after = (value + before) / 2`, implemented with window sums.

In closed form, the i-th result is 2^-i * (initial + sum of 2^(j-1) * value_j). Scaling by a power of two is
exact, so this running sum has the same rounding as the iterative recurrence. To avoid overflow, the sum
restarts every SEGMENT_ROWS rows from the final value of the previous segment. Anything before that segment
has a weight of 2^-SEGMENT_ROWS, far below double precision.
"""

from pyspark.sql import DataFrame

from pitchside.operators.scan import OrderedGroups, RunningSum, previous

SEGMENT_ROWS = 512


def smooth_exponentially(groups: OrderedGroups, value: str, initial: str) -> DataFrame:
    """Add a 1-based `step` and the smoothed `before` and `after` values. `initial` is read from a group's first row."""
    scaled_expr = f"_scale * IF(step = 1, {value} + {initial}, {value})"
    return (
        groups.scan(step=RunningSum("1"))
        .derive(
            _stretch=f"(step - 1) DIV {SEGMENT_ROWS}",
            _scale=f"pow(2, (step - 1) % {SEGMENT_ROWS})",
        )
        .scan("_stretch", _earlier=RunningSum(scaled_expr, inclusive=False))
        .derive(_own=f"(_earlier + {scaled_expr}) / _scale / 2")
        .scan(_opening=previous(f"IF(step % {SEGMENT_ROWS} = 0, _own, NULL)"))
        .derive(
            before=f"IF(step = 1, {initial}, (_earlier + coalesce(_opening, 0)) / _scale)",
            after="_own + coalesce(_opening, 0) / _scale / 2",
        )
        .rows()
        .drop("_stretch", "_scale", "_earlier", "_own", "_opening")
    )
