"""As-of joins: match each row to the nearest preceding or following event.

A range join would pair every row of a hot key with every event of that key. Instead, rows and events are
unioned into one timeline, and the nearest event is forward- or back-filled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct

from nextshelf.operators.windows import with_running_aggregate


def asof_join(
    df: DataFrame,
    events: DataFrame,
    output_col: str,
    *,
    keys: Sequence[str],
    time: str,
    event: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add `output_col` to `df`: the latest event with the same `keys` at or before `time`, or null.

    If `forward` is true, match the earliest event at or after `time`. `event` lists the fields of the result
    struct, which also define the sort order: the event time, then tie-breakers, then any payload columns.
    Keys and times must be non-null on both sides.
    """
    event_structs = events.select(
        *keys, col(event[0]).alias(time), struct(*event).alias(output_col)
    )
    timeline = df.unionByName(event_structs, allowMissingColumns=True).withColumn(
        "_is_row", col(output_col).isNull()
    )
    agg_func, direction = (F.min, desc) if forward else (F.max, asc)
    filled = with_running_aggregate(
        timeline,
        output_col,
        col(output_col),
        agg_func,
        keys=keys,
        order=[direction(time), "_is_row"],
    )
    return filled.filter("_is_row").drop("_is_row")
