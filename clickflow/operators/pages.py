"""Page paths: transitions between consecutive pages and conversion along a flow.

A session's counted actions are ordered by time, then page id; each pair of
neighbours is one transition, reloads included.  Ordering is done per time
chunk of a session, so no session, however long, is sorted in one task.  Conversion along a target
flow divides each step's transitions by the previous step's count, starting
from the views of the flow's first page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.packed import pack_pair, packed_pairs
from clickflow.operators.ingest import counted_actions
from clickflow.session import materialise

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)

_PATH_ORDER = ["action_time", "page_id"]


CHUNK_SECONDS = 600


def _ordered_in_chunks(actions: DataFrame, chunk_seconds: int) -> DataFrame:
    """Each action's page with its place and next page within its stretch of its session."""
    rows = actions.select(
        "session_id",
        "action_time",
        "page_id",
        F.floor(F.unix_seconds(F.col("action_time")) / F.lit(int(chunk_seconds))).alias("_chunk"),
    )
    within = Window.partitionBy("session_id", "_chunk").orderBy(*_PATH_ORDER)
    return rows.select(
        "session_id",
        "_chunk",
        "action_time",
        F.row_number().over(within).alias("_pos"),
        F.col("page_id").alias("from_page"),
        F.lead("page_id").over(within).alias("_next"),
    )


def with_next_page(actions: DataFrame, with_day: bool = False, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Counted actions with ``seq`` (1-based position in the session) and the next page.

    A window over whole sessions would sort a very long session in one
    task.  Instead rows are ordered within (session, time chunk) windows, so
    a long session spreads over many tasks; a summary with one row per
    chunk (its row count, first and last page) supplies each chunk's
    position offset and the page that follows its last row, which is the
    first page of the session's next chunk.  The result equals one window
    per session ordered by time, then page id.  ``with_day`` adds ``day``,
    the calendar day of the session's first action.
    """
    ordered = _ordered_in_chunks(actions, chunk_seconds)
    # The log is scanned and ordered a second time for this summary; where counts are enough, see step_counts.
    chunks = ordered.groupBy("session_id", "_chunk").agg(
        F.max("_pos").alias("_n"),
        F.max(F.when(F.col("_pos") == 1, F.col("from_page"))).alias("_first_page"),
        F.min("action_time").alias("_first_time"),
    )
    across = Window.partitionBy("session_id").orderBy("_chunk")
    summary_cols = [
        "session_id",
        "_chunk",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_page").over(across).alias("_next_first"),
    ]
    if with_day:
        summary_cols.append(F.to_date(F.min("_first_time").over(Window.partitionBy("session_id"))).alias("day"))
    summary = chunks.select(*summary_cols)
    joined = ordered.join(summary, ["session_id", "_chunk"])
    out = [
        "session_id",
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("seq"),
        "from_page",
        F.coalesce(F.col("_next"), F.col("_next_first")).alias("to_page"),
    ]
    return joined.select(*out, *(["day"] if with_day else []))


def step_counts(actions: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """How often each page is followed by each other page, or by nothing (null ``to_page``), in one pass over the log.

    Steps within a stretch of a session are counted per pair of pages.  Of a
    stretch itself only its first and last page are kept, and stretches that
    follow each other in a session give one more step.  Both kinds of rows go
    through the same aggregation, so nothing is read or joined twice.
    """
    ordered = _ordered_in_chunks(actions, chunk_seconds)
    types = {c: ordered.schema[c].dataType for c in ("session_id", "_chunk", "from_page")}

    def group(session: Column, chunk: Column, page: Column, following: Column) -> Column:
        kinds = zip(("session_id", "_chunk", "from_page", "to_page"), (session, chunk, page, following), (*types.values(), types["from_page"]))
        return F.struct(*[c.cast(kind).alias(name) for name, c, kind in kinds])

    none = F.lit(None)
    inner = F.when(F.col("_next").isNotNull(), group(none, none, F.col("from_page"), F.col("_next")))
    border = F.when((F.col("_pos") == 1) | F.col("_next").isNull(), group(F.col("session_id"), F.col("_chunk"), none, none))
    groups = ordered.select(F.explode(F.array_compact(F.array(inner, border))).alias("group"), "_pos", "_next", F.col("from_page").alias("page"))
    groups = groups.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("_pos") == 1, F.col("page"))).alias("first"),
        F.max(F.when(F.col("_next").isNull(), F.col("page"))).alias("last"),
    ).select("group.*", "n", "first", "last")
    # A pair of pages is a window of its own, so only the stretches of one session are ordered together.
    following = F.lead("first").over(Window.partitionBy("session_id", "from_page", "to_page").orderBy("_chunk"))
    is_border = F.col("session_id").isNotNull()
    steps = groups.select(
        F.when(is_border, F.col("last")).otherwise(F.col("from_page")).alias("from_page"),
        F.when(is_border, following).otherwise(F.col("to_page")).alias("to_page"),
        F.when(is_border, F.lit(1)).otherwise(F.col("n")).alias("n"),
    )
    return steps.groupBy("from_page", "to_page").agg(F.sum("n").alias("n"))


def page_transitions(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each session's consecutive page pairs: ``session_id, seq, from_page, to_page``."""
    steps = with_next_page(counted_actions(raw, start, end))
    return steps.where(F.col("to_page").isNotNull())


def page_transition_counts(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Occurrences of each (from_page, to_page) pair over all sessions."""
    counts = step_counts(counted_actions(raw, start, end)).where(F.col("to_page").isNotNull())
    return counts.select("from_page", "to_page", F.col("n").alias("transitions"))


def page_view_counts(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Views and distinct sessions per page."""
    return (
        counted_actions(raw, start, end)
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("session_id").alias("sessions"))
    )


def _flow_steps(flow) -> list[tuple[int, int, int]]:
    flow = [int(p) for p in flow]
    return [(i + 1, flow[i], flow[i + 1]) for i in range(len(flow) - 1)]


def _step_array(flow) -> Column:
    """Literal array of the flow's steps, step 0 standing for the entry-page views."""
    flow = [int(p) for p in flow]
    rows = [(0, flow[0], None)] + _flow_steps(flow)
    return F.array(
        *[
            F.struct(
                F.lit(s).cast("int").alias("step"),
                F.lit(a).cast("bigint").alias("from_page"),
                F.lit(b).cast("bigint").alias("to_page"),
            )
            for s, a, b in rows
        ]
    )


def _conversion(pair_counts: DataFrame, groups: DataFrame, flow, group_cols: list[str]) -> DataFrame:
    """Per group, the flow's steps with transitions, denominator and rate.

    ``pair_counts`` has ``group_cols, from_page, to_page, n`` where a null
    ``to_page`` counts a session's last action, so entry-page views and pair
    counts come from the same aggregate.  ``groups`` lists the groups that
    get rows.  Each group row is expanded by the literal step list (no join
    with a generated table), then the counts are joined on the pair.
    """
    flow = [int(p) for p in flow]
    steps = groups.select(*group_cols, F.inline(_step_array(flow)))
    pairs = pair_counts.where(F.col("to_page").isNotNull()).select(*group_cols, "from_page", "to_page", F.col("n").alias("_pairs"))
    views = pair_counts.where(F.col("from_page") == flow[0]).groupBy(*group_cols).agg(F.sum("n").alias("_views"))
    joined = steps.join(pairs, [*group_cols, "from_page", "to_page"], "left").join(views, group_cols, "left")
    value = F.when(F.col("step") == 0, F.coalesce(F.col("_views"), F.lit(0))).otherwise(F.coalesce(F.col("_pairs"), F.lit(0))).cast("bigint")
    w = Window.partitionBy(*group_cols).orderBy("step")
    out = joined.select(*group_cols, "step", "from_page", "to_page", value.alias("transitions")).withColumn(
        "denominator", F.lag("transitions").over(w)
    )
    out = out.where(F.col("step") >= 1).withColumn(
        "rate", F.try_divide(F.col("transitions").cast("double"), F.col("denominator").cast("double"))
    )
    return out.select(*group_cols, "step", "from_page", "to_page", "transitions", "denominator", "rate")


def _pair_counts(paths: DataFrame, flow, group_cols: list[str]) -> DataFrame:
    """Counts of pairs leaving a flow page, per group, checkpointed.

    The table has at most one row per group, flow page and next page, and
    it feeds both the pair counts and the entry-page views; checkpointing it
    runs the path computation over the log once.
    """
    pages = sorted({int(p) for p in flow})
    return materialise(
        paths.where(F.col("from_page").isin(pages))
        .groupBy(*group_cols, "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def convert_rate_of(actions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """Conversion along ``flow`` over already counted, typed actions."""
    if len(flow) < 2:
        return _empty_conversion(actions, [])
    # A constant group key lets the whole-log report share the per-group plan.
    counts = materialise(step_counts(actions).where(F.col("from_page").isin([int(p) for p in flow])).withColumn("_all", F.lit(0)))
    anchor = actions.sparkSession.range(1).select(F.lit(0).alias("_all"))
    return _conversion(counts, anchor, flow, ["_all"]).drop("_all")


def page_convert_rate(raw: DataFrame, flow=DEFAULT_FLOW, start: str | None = "2019-08-01", end: str | None = "2019-09-30") -> DataFrame:
    """One-step conversion along ``flow``; the rate is not rounded and may exceed 1."""
    return convert_rate_of(counted_actions(raw, start, end), flow)


def page_convert_rate_for_sessions(raw: DataFrame, sessions: DataFrame, flow=DEFAULT_FLOW, start=None, end=None) -> DataFrame:
    """Conversion counted only over the actions of the given sessions (for example a cohort)."""
    actions = counted_actions(raw, start, end)
    chosen = actions.join(sessions.select("session_id"), "session_id", "left_semi")
    return convert_rate_of(chosen, flow)


def page_convert_rate_by_day(raw: DataFrame, flow=DEFAULT_FLOW, start: str | None = "2019-08-01", end: str | None = "2019-09-30") -> DataFrame:
    """Conversion computed per day, a session belonging to the day of its first action."""
    actions = counted_actions(raw, start, end)
    paths = with_next_page(actions, with_day=True)
    if len(flow) < 2:
        return _empty_conversion(actions, ["day"])
    counts = _pair_counts(paths, flow, ["day"])
    days = paths.select("day").distinct()
    return _conversion(counts, days, flow, ["day"])


def _empty_conversion(actions: DataFrame, group_cols: list[str]) -> DataFrame:
    spark = actions.sparkSession
    cols = ", ".join([f"{c} date" for c in group_cols] + [
        "step int", "from_page bigint", "to_page bigint", "transitions bigint", "denominator bigint", "rate double"
    ])
    return spark.createDataFrame([], cols)


def pack_conversion(steps: DataFrame, task_id: str) -> DataFrame:
    """One row ``task_id, convert``: the steps as `from_to=rate` joined by `|` in step order."""
    items = F.sort_array(F.collect_list(F.struct("step", pack_pair(F.col("from_page"), F.col("to_page"), F.col("rate")).alias("text"))))
    packed = steps.agg(F.array_join(F.transform(items, lambda s: s["text"]), "|").alias("convert"))
    return packed.select(F.lit(task_id).alias("task_id"), F.coalesce(F.col("convert"), F.lit("")).alias("convert"))


def unpack_convert_records(runs: DataFrame) -> DataFrame:
    """Typed rows of stored packed records; the first well-formed pair of a key wins."""
    pairs = runs.select("task_id", F.inline(packed_pairs("convert")))
    return pairs.groupBy("task_id", "from_page", "to_page").agg(F.min_by("rate", "pos").alias("rate"))
