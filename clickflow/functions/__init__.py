"""Column expressions used across the jobs.

Everything here returns a :class:`pyspark.sql.Column` made of Spark's
built-in functions, so it runs inside whole-stage code generation.  The one
exception is Unicode NFC normalisation in :mod:`clickflow.functions.text`,
which Spark lacks and which runs as an Arrow-batched pandas UDF.
"""

from clickflow.functions.buckets import (
    STEP_BUCKETS,
    VISIT_BUCKETS,
    step_bucket,
    visit_bucket,
)
from clickflow.functions.lists import id_list_is_valid, parse_id_list
from clickflow.functions.numeric import round_half_up_ratio
from clickflow.functions.times import ACTION_TIME_PATTERN, parse_action_time, time_keys

__all__ = [
    "ACTION_TIME_PATTERN",
    "STEP_BUCKETS",
    "VISIT_BUCKETS",
    "id_list_is_valid",
    "parse_action_time",
    "parse_id_list",
    "round_half_up_ratio",
    "step_bucket",
    "time_keys",
    "visit_bucket",
]
