"""Parameter sets of stored analysis tasks: lenient JSON to typed, validated columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from clickflow.operators.cohort import Cohort

# Keys of a task's parameter object.
PARAM_KEYS = [
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
]

PROBLEM_UNPARSEABLE = "unparseable"
PROBLEM_MISSING_DATE = "missing_date"
PROBLEM_DATE_ORDER = "date_order"

_PARAM_SCHEMA = StructType([StructField(k, StringType()) for k in PARAM_KEYS] + [StructField("_corrupt", StringType())])
_JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


def _text(field: Column) -> Column:
    """A parameter value as text, with empty text meaning unset."""
    return F.nullif(F.trim(field), F.lit(""))


def _text_list(field: Column) -> Column:
    tokens = F.transform(F.split(F.coalesce(field, F.lit("")), ","), lambda t: F.trim(t))
    return F.filter(tokens, lambda t: t != "")


def _int_list(field: Column) -> Column:
    return F.filter(F.transform(_text_list(field), lambda t: t.try_cast("bigint")), lambda x: x.isNotNull())


def _int_value(field: Column) -> Column:
    text = _text(field)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def parse_task_params(tasks: DataFrame) -> DataFrame:
    """One typed row per task with ``valid`` and the first ``problem`` found.

    Keys may be unquoted; an absent key or `""` is unset.  The age band is
    kept only when both bounds are integers.  Fields that could be read are
    returned even for invalid tasks.
    """
    parsed = F.from_json(F.col("task_param"), _PARAM_SCHEMA, _JSON_OPTIONS)
    # The parser ignores what follows an object. Within brackets or braces, such text is an error in at least one of the two.
    in_list = F.from_json(F.concat(F.lit("["), F.col("task_param"), F.lit("]")), ArrayType(_PARAM_SCHEMA), _JSON_OPTIONS)
    in_object = F.from_json(F.concat(F.lit('{"a":'), F.col("task_param"), F.lit("}")), _PARAM_SCHEMA, _JSON_OPTIONS)
    alone = in_list.isNotNull() & in_object["_corrupt"].isNull()
    p = tasks.select("task_id", "task_type", parsed.alias("p"), alone.alias("alone"))
    readable = F.col("p").isNotNull() & F.col("p._corrupt").isNull() & F.col("alone")
    start = F.try_to_date(_text(F.col("p.startDate")), "yyyy-MM-dd")
    end = F.try_to_date(_text(F.col("p.endDate")), "yyyy-MM-dd")
    lo, hi = _int_value(F.col("p.startAge")), _int_value(F.col("p.endAge"))
    both_ages = lo.isNotNull() & hi.isNotNull()
    problem = (
        F.when(~readable, F.lit(PROBLEM_UNPARSEABLE))
        .when(start.isNull() | end.isNull(), F.lit(PROBLEM_MISSING_DATE))
        .when(end <= start, F.lit(PROBLEM_DATE_ORDER))
    )
    out = p.select(
        "task_id",
        "task_type",
        problem.alias("problem"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.when(both_ages, lo).alias("min_age"),
        F.when(both_ages, hi).alias("max_age"),
        _text_list(F.col("p.professionals")).alias("professionals"),
        _text_list(F.col("p.cities")).alias("cities"),
        F.nullif(F.col("p.sex"), F.lit("")).alias("sex"),
        _text_list(F.col("p.keywords")).alias("keywords"),
        _int_list(F.col("p.categoryIds")).alias("category_ids"),
        _int_list(F.col("p.targetPageFlow")).alias("flow"),
    )
    return out.select(
        "task_id",
        "task_type",
        F.col("problem").isNull().alias("valid"),
        "problem",
        "start_date",
        "end_date",
        "min_age",
        "max_age",
        "professionals",
        "cities",
        "sex",
        "keywords",
        "category_ids",
        "flow",
    )


def cohort_from_params(row) -> Cohort:
    """The cohort of one parsed task row (a :class:`pyspark.sql.Row`)."""
    return Cohort(
        start=str(row["start_date"]) if row["start_date"] else None,
        end=str(row["end_date"]) if row["end_date"] else None,
        min_age=row["min_age"],
        max_age=row["max_age"],
        professionals=tuple(row["professionals"] or ()),
        cities=tuple(row["cities"] or ()),
        sex=row["sex"],
        keywords=tuple(row["keywords"] or ()),
        category_ids=tuple(int(c) for c in (row["category_ids"] or ())),
    )
