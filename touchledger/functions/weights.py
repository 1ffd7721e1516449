"""Touch positions and linear, first-touch and last-touch weights over a user's full history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName, as_column

_WEIGHT_TYPE = "decimal(7,6)"
_MILLION = 1_000_000


def touch_position(seq: ColumnOrName, total_touches: ColumnOrName) -> Column:
    """Label a touch as ``first``, ``last`` or ``middle``.

    A user's only touch is ``first``. A touch with a null sequence number is ``middle``.
    """
    seq = as_column(seq)
    return (
        F.when(seq == 1, "first")
        .when(seq == as_column(total_touches), "last")
        .otherwise("middle")
    )


def linear_weight(total_touches: ColumnOrName) -> Column:
    """Return ``1 / total_touches``, rounded half up to six decimal places."""
    total_touches = as_column(total_touches)
    # Use integer arithmetic because decimal division is several times slower per row.
    millionths = F.call_function("div", total_touches + 2 * _MILLION, total_touches * 2)
    return (millionths.cast("decimal(7,0)") * F.expr("0.000001")).cast(_WEIGHT_TYPE)


def first_touch_weight(position: ColumnOrName) -> Column:
    """Return 1 for a user's first touch, otherwise 0."""
    return (as_column(position) == "first").cast(_WEIGHT_TYPE)


def last_touch_weight(position: ColumnOrName) -> Column:
    """Return 1 for the last touch of a user with at least two touches, otherwise 0."""
    return (as_column(position) == "last").cast(_WEIGHT_TYPE)


def model_weights() -> dict[str, Column]:
    """Build the three attribution weight columns from ``total_touches`` and ``touch_position``."""
    return {
        "linear_weight": linear_weight("total_touches"),
        "first_touch_weight": first_touch_weight("touch_position"),
        "last_touch_weight": last_touch_weight("touch_position"),
    }
