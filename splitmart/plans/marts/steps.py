"""Pipeline steps that build, refresh and publish the exposure and outcome marts."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.errors import LoadError, NoExposureError
from splitmart.frames import require_columns
from splitmart.operators import marts
from splitmart.operators.assignments import first_assignments
from splitmart.operators.merging import filter_by_users
from splitmart.plans.shop import ShopContext
from splitmart.scaling.concurrency import run_concurrently
from splitmart.scaling.sizing import materialize_with_stats, stored
from splitmart.schemas import EXPOSURE_MART_SCHEMA, OUTCOME_MART_SCHEMA, SESSIONS
from splitmart.sources.files import read_parquet

log = logging.getLogger(__name__)

EXPOSURE_TABLE = "mart_user_exposure"
OUTCOME_TABLE = "mart_user_outcomes"


def write_exposure_mart(shop: ShopContext, events: DataFrame) -> DataFrame:
    """Overwrite the exposure mart from clean events with variants. Raise if no user is exposed."""
    experiment = shop.settings.experiment
    require_columns(events, [*marts.EVENT_COLUMNS, "variant"], "clean events")
    _require_exposed_users(shop, events)
    exposure = marts.build_user_exposure(events, experiment.exposure_event)
    exposure = marts.attach_experiment(exposure, events, experiment.name)
    shop.lake.load_mark("marts").forget()
    return shop.lake.user_exposure.replace(exposure.select(*EXPOSURE_MART_SCHEMA))


def build_marts(shop: ShopContext) -> DataFrame:
    """Rebuild both marts from the stored clean events and staged sessions."""
    events = shop.lake.clean_events.read()
    sessions = read_parquet(shop.spark, shop.lake.staged(SESSIONS.feed))
    exposure = write_exposure_mart(shop, events)
    return shop.lake.user_outcomes.replace(
        _build_outcome_mart(shop, events, sessions, exposure)
    )


def build_marts_directly(shop: ShopContext, events: DataFrame) -> None:
    """Rebuild both marts from a subset of ``shop.events`` without writing the events first."""
    shop.lake.load_mark("marts").forget()
    exposure = shop.lake.user_exposure.replace(
        _build_exposure_mart(shop, events, shop.arms)
    )
    shop.lake.user_outcomes.replace(
        _build_outcome_mart(shop, events, shop.sessions, exposure)
    )


def refresh_marts(shop: ShopContext) -> None:
    """Recompute users with new events since the last load and upsert them into both marts."""
    watermark = shop.lake.load_mark("marts")
    max_received_ts = F.max("received_ts").alias("received_ts")
    affected_users = stored(
        shop.events_since(watermark).groupBy("user_id").agg(max_received_ts)
    )
    recompute_users(shop, affected_users.select("user_id"), shop.events, shop.sessions)
    watermark.advance(affected_users.agg(max_received_ts).first()[0])


def recompute_users(
    shop: ShopContext,
    users: DataFrame,
    events: DataFrame,
    sessions: DataFrame,
    assignments: DataFrame | None = None,
) -> DataFrame:
    """Upsert the given users into both marts and return the exposure rows of those exposed.

    Each table is scanned once and filtered to these users before further processing.
    """
    projected_events = events.select("event_id", *marts.EVENT_COLUMNS, "net_revenue")
    user_events = materialize_with_stats(filter_by_users(projected_events, users))
    if assignments is None:
        assignments = first_assignments(
            filter_by_users(shop.assignment_log.drop("assignment_ts"), users)
        )
    else:
        assignments = filter_by_users(assignments, users)
    exposure = shop.lake.user_exposure.upsert(
        _build_exposure_mart(shop, user_events, assignments)
    )
    shop.lake.user_outcomes.upsert(
        _build_outcome_mart(shop, user_events, sessions, exposure)
    )
    return exposure


def publish_marts(shop: ShopContext) -> None:
    """Overwrite both warehouse tables with the stored marts and verify the loaded row counts.

    Both marts are validated before either table is modified.
    """
    tables = {
        EXPOSURE_TABLE: marts.conform_mart(
            shop.lake.user_exposure.read(), EXPOSURE_MART_SCHEMA
        ),
        OUTCOME_TABLE: marts.conform_mart(
            shop.lake.user_outcomes.read(), OUTCOME_MART_SCHEMA
        ),
    }

    def validate_and_count(name: str) -> int:
        row_count, user_count = (
            tables[name].agg(F.count("*"), F.count_distinct("user_id")).first()
        )
        if row_count > user_count:
            raise LoadError(
                f"{name} is refused: {row_count - user_count} of its rows repeat a user_id"
            )
        return row_count

    def load_table(name: str, expected_count: int) -> None:
        shop.warehouse.replace(name, tables[name])
        if (actual_count := shop.warehouse.count(name)) != expected_count:
            raise LoadError(
                f"{name} holds {actual_count} rows after loading {expected_count}"
            )
        log.info("published %s with %d rows", name, actual_count)

    row_counts = run_concurrently(
        shop.spark, *(partial(validate_and_count, name) for name in tables)
    )
    if not all(row_counts):
        raise NoExposureError(
            "no user is exposed, so the published marts stay as they are"
        )
    run_concurrently(
        shop.spark,
        *(partial(load_table, name, count) for name, count in zip(tables, row_counts)),
    )


def build_and_publish_marts(shop: ShopContext) -> None:
    """Build both marts from the source tables and publish them. Raise if no user is exposed."""
    _require_exposed_users(shop, shop.events)
    build_marts_directly(shop, shop.events)
    publish_marts(shop)


def read_published_users(shop: ShopContext) -> DataFrame:
    """Read each user's outcomes and exposure session ID from the warehouse."""
    exposure_sessions = shop.warehouse.read(EXPOSURE_TABLE).select(
        "user_id", "exposure_session_id"
    )
    outcomes = shop.warehouse.read(OUTCOME_TABLE)
    return outcomes.join(exposure_sessions, "user_id").select(
        *outcomes.columns, "exposure_session_id"
    )


def publish_and_read_outcomes(shop: ShopContext) -> DataFrame:
    """Publish the marts and read the outcomes back.

    If no user is exposed, leave the published tables unchanged and return an empty DataFrame.
    """
    try:
        build_and_publish_marts(shop)
    except NoExposureError as error:
        log.warning("nothing is published: %s", error)
        return marts.conform_mart(shop.outcome_mart, OUTCOME_MART_SCHEMA).limit(0)
    return shop.warehouse.read(OUTCOME_TABLE)


def _build_exposure_mart(
    shop: ShopContext, events: DataFrame, assignments: DataFrame
) -> DataFrame:
    exposure = marts.build_user_exposure(
        events, shop.settings.experiment.exposure_event
    )
    return marts.join_assignments(exposure, assignments).select(*EXPOSURE_MART_SCHEMA)


def _build_outcome_mart(
    shop: ShopContext, events: DataFrame, sessions: DataFrame, exposure: DataFrame
) -> DataFrame:
    event_settings = shop.settings.events
    experiment = shop.settings.experiment
    outcomes = marts.build_user_outcomes(
        events, sessions, exposure, event_settings, experiment
    )
    return outcomes.select(*OUTCOME_MART_SCHEMA)


def _require_exposed_users(shop: ShopContext, events: DataFrame) -> None:
    exposure_event = shop.settings.experiment.exposure_event
    if marts.select_exposure_candidates(events, exposure_event).isEmpty():
        raise NoExposureError(
            f"no user is exposed: the clean events hold no {exposure_event} event"
        )
