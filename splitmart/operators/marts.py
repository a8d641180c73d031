"""Build the two per-user marts: first exposure to the experiment, and post-exposure outcomes.

All event outcomes are conditional aggregates over a single join of events to exposures. That join
does not need the variant, so assignments can be joined after aggregating to one row per user.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import drop_null_keys, require_columns, add_missing_columns
from splitmart.functions.money import exact_sum
from splitmart.functions.times import add_days, is_in_day_range
from splitmart.operators.cleaning import ARM_COLUMNS, eligible_events, has_event_name
from splitmart.scaling.ordering import agg_first_by, get_first_row_per_key
from splitmart.scaling.skew import lookup
from splitmart.schemas import AMOUNT_TYPE, ID_TYPE, TIMESTAMP_TYPE
from splitmart.settings import Events, Experiment

EVENT_COLUMNS = ("user_id", "session_id", "event_ts", "event_name")
EXPOSURE_ORDER = ("exposure_ts", "exposure_event_id", "exposure_session_id")


def select_exposure_candidates(
    events: DataFrame, exposure_event: str, *extra_columns: str
) -> DataFrame:
    """Select candidate exposure events, using the exposure mart's column names."""
    require_columns(events, EVENT_COLUMNS, "clean events")
    return (
        add_missing_columns(events, {"event_id": ID_TYPE})
        .filter(has_event_name(exposure_event))
        .selectExpr(
            "user_id",
            *_get_assignment_columns(events),
            "event_ts AS exposure_ts",
            "event_id AS exposure_event_id",
            "session_id AS exposure_session_id",
            *extra_columns,
        )
    )


def build_user_exposure(events: DataFrame, exposure_event: str) -> DataFrame:
    """Return each user's earliest exposure, breaking ties by lowest event ID, then session ID."""
    candidates = select_exposure_candidates(events, exposure_event)
    return get_first_row_per_key(candidates, ["user_id"], EXPOSURE_ORDER).drop(
        "exposure_event_id"
    )


def exposure_times(events: DataFrame, exposure_event: str) -> DataFrame:
    """Return only each user's first exposure timestamp, which needs no tie-breaking or sort."""
    candidates = select_exposure_candidates(events, exposure_event)
    return candidates.groupBy("user_id").agg(F.min("exposure_ts").alias("exposure_ts"))


def eligible_exposures(events: DataFrame, experiment: Experiment) -> DataFrame:
    """Return each user's first exposure within the experiment's dates, and their eligible event count."""
    event_name = experiment.exposure_event
    eligible = eligible_events(
        events, event_name, experiment.start_date, experiment.end_date
    )
    first_exposure = agg_first_by(
        F.struct("exposure_ts", "exposure_session_id"), EXPOSURE_ORDER
    )
    return (
        select_exposure_candidates(eligible, event_name)
        .groupBy("user_id")
        .agg(first_exposure.alias("first"), F.count("*").alias("eligible_events"))
        .select("user_id", "first.*", "eligible_events")
    )


def join_assignments(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Left join variant and experiment. Assumes few rows per user, so skew is not handled."""
    return df.join(assignments.select("user_id", *ARM_COLUMNS), "user_id", "left")


def attach_experiment(
    exposure: DataFrame, events: DataFrame, default: str
) -> DataFrame:
    """Add a missing ``experiment_id``: the user's earliest, or ``default`` if events lack the column."""
    if "experiment_id" in exposure.columns:
        return exposure
    if "experiment_id" not in events.columns:
        return exposure.withColumn("experiment_id", F.lit(default))
    first_experiment = agg_first_by(
        "experiment_id", ["event_ts", "experiment_id"]
    ).alias("experiment_id")
    user_experiments = (
        drop_null_keys(events, ["experiment_id"])
        .groupBy("user_id")
        .agg(first_experiment)
    )
    return exposure.join(user_experiments, "user_id", "left")


def join_exposure(df: DataFrame, exposure: DataFrame) -> DataFrame:
    """Inner join each row to its user's exposure."""
    duplicate_columns = set(df.columns) - {"user_id"}
    return lookup(df, exposure.drop(*duplicate_columns), ["user_id"], "inner")


def time_since_exposure(time_column: str = "event_ts") -> Column:
    """Return the signed interval from the exposure to ``time_column``."""
    return F.col(time_column) - F.col("exposure_ts")


def is_in_outcome_window(days: int | Column, time_column: str = "event_ts") -> Column:
    """Check whether a timestamp is between exposure (inclusive) and ``days`` later (exclusive)."""
    ts = F.col(time_column)
    window_start = F.col("exposure_ts")
    return (ts >= window_start) & (ts < add_days(window_start, days))


def is_in_exposure_session() -> Column:
    """Check whether an event belongs to the exposure session, regardless of its timestamp."""
    return F.expr("session_id = exposure_session_id")


def events_in_window(
    events: DataFrame, exposure: DataFrame, days: int | Column
) -> DataFrame:
    """Return the events in each user's outcome window."""
    return join_exposure(events, exposure).filter(is_in_outcome_window(days))


def exposure_session_events(events: DataFrame, exposure: DataFrame) -> DataFrame:
    """Return the events in each user's exposure session."""
    return join_exposure(events, exposure).filter(is_in_exposure_session())


def filter_sessions_in_window(
    sessions: DataFrame, exposure: DataFrame, days: int
) -> DataFrame:
    """Return the sessions that start in each user's outcome window."""
    return join_exposure(sessions, exposure).filter(
        is_in_outcome_window(days, "session_start_ts")
    )


def agg_any_flag(condition: Column) -> Column:
    """Aggregate to 1 if the condition holds for any row, else 0."""
    return F.max(condition.cast("int"))


def agg_funnel_flags(in_window: Column, event_settings: Events) -> list[Column]:
    """Flag whether each funnel step after the first occurs, in any order."""
    steps = {
        "add_to_cart": event_settings.add_to_cart,
        "begin_checkout": event_settings.begin_checkout,
        "purchased": event_settings.purchase,
    }
    return [
        agg_any_flag(in_window & has_event_name(name)).alias(flag)
        for flag, name in steps.items()
    ]


def agg_window_revenue(in_window: Column) -> Column:
    """Compute the exact sum of non-null revenue in the window."""
    return exact_sum(F.when(in_window, F.col("net_revenue"))).alias("revenue")


def agg_event_count(in_window: Column) -> Column:
    """Count the events in the window, including the exposure event."""
    return F.count_if(in_window).alias("events_in_window")


def agg_exposure_session_depth() -> Column:
    """Count the events in the exposure session, including those before the exposure."""
    return F.count_if(is_in_exposure_session()).alias("events_in_exposure_session")


def agg_retention_flag(elapsed: Column, day: int) -> Column:
    """Flag whether the user is active in the 24 hours starting ``day`` days after exposure."""
    return agg_any_flag(is_in_day_range(elapsed, day, day + 1)).alias("retained_7d")


def bounce(session_depth: Column) -> Column:
    """Return 1 if the exposure was the only event in its session."""
    return (session_depth <= 1).cast("int")


def compute_partial_outcomes(
    events: DataFrame,
    exposure: DataFrame,
    event_settings: Events,
    experiment: Experiment,
) -> DataFrame:
    """Aggregate flags, counts and exact revenue per exposure with events, mergeable across batches."""
    require_columns(events, EVENT_COLUMNS, "clean events")
    events = add_missing_columns(events, {"net_revenue": AMOUNT_TYPE})
    elapsed = F.col("elapsed")
    in_window = is_in_day_range(elapsed, 0, experiment.outcome_window_days)
    return (
        join_exposure(events.select(*EVENT_COLUMNS, "net_revenue"), exposure)
        .withColumn("elapsed", time_since_exposure())
        .groupBy(*exposure.columns)
        .agg(
            *agg_funnel_flags(in_window, event_settings),
            agg_window_revenue(in_window),
            agg_event_count(in_window),
            agg_exposure_session_depth(),
            agg_retention_flag(elapsed, experiment.retention_day),
        )
    )


def merge_partial_outcomes(partial_outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``compute_partial_outcomes`` results from different batches for the same exposure."""
    flags = ("add_to_cart", "begin_checkout", "purchased", "retained_7d")
    return partial_outcomes.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in flags),
        *(
            F.sum(name).alias(name)
            for name in ("events_in_window", "events_in_exposure_session")
        ),
        F.sum("revenue")
        .cast(partial_outcomes.schema["revenue"].dataType)
        .alias("revenue"),
    )


def finalize_event_outcomes(partial_outcomes: DataFrame) -> DataFrame:
    """Convert ``compute_partial_outcomes`` results to the outcome mart's columns."""
    return partial_outcomes.withColumns(
        {
            "revenue": F.col("revenue").cast("double"),
            "bounce": bounce(F.col("events_in_exposure_session")),
        }
    )


def compute_funnel_outcomes(
    events: DataFrame, exposure: DataFrame, event_settings: Events, days: int
) -> DataFrame:
    """Compute only ``agg_funnel_flags`` per exposure, which requires joining few events."""
    funnel_events = events.filter(has_event_name(*event_settings.funnel[1:])).select(
        "user_id", "event_ts", "event_name"
    )
    flag_aggs = agg_funnel_flags(is_in_outcome_window(days), event_settings)
    flags = join_exposure(funnel_events, exposure).groupBy("user_id").agg(*flag_aggs)
    return exposure.join(flags, "user_id", "left").fillna(0, flags.columns[1:])


def compute_avg_session_duration(
    sessions: DataFrame, exposure: DataFrame, days: int
) -> DataFrame:
    """Compute the mean duration of the staged sessions that start in each user's window."""
    column_types = {
        "session_start_ts": TIMESTAMP_TYPE,
        "session_duration_seconds": "double",
    }
    require_columns(sessions, ["user_id"], "staged sessions")
    sessions = add_missing_columns(sessions, column_types).select(
        "user_id", *column_types
    )
    return (
        filter_sessions_in_window(
            sessions, exposure.select("user_id", "exposure_ts"), days
        )
        .groupBy("user_id")
        .agg(F.avg("session_duration_seconds").alias("avg_session_duration_seconds"))
    )


def build_user_outcomes(
    events: DataFrame,
    sessions: DataFrame,
    exposure: DataFrame,
    event_settings: Events,
    experiment: Experiment,
) -> DataFrame:
    """Build event outcomes and mean session duration for each exposed user in ``events``."""
    durations = compute_avg_session_duration(
        sessions, exposure, experiment.outcome_window_days
    )
    outcomes = finalize_event_outcomes(
        compute_partial_outcomes(events, exposure, event_settings, experiment)
    )
    return outcomes.join(durations, "user_id", "left")


def conform_mart(mart: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast a mart to its warehouse types, fill null flags and measures with 0, and drop null users."""
    require_columns(mart, column_types, "mart rows")
    typed = mart.selectExpr(
        *(f"try_cast({name} AS {dtype}) {name}" for name, dtype in column_types.items())
    )
    measures = [
        name for name, dtype in column_types.items() if dtype in ("int", "double")
    ]
    return drop_null_keys(typed, ["user_id"]).fillna(0, measures)


def _get_assignment_columns(df: DataFrame) -> list[str]:
    return [name for name in ARM_COLUMNS if name in df.columns]
