"""Registry of the jobs, individual steps and streaming tables that can be run by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

from splitmart.plans.events import steps as events
from splitmart.plans.ingest import steps as ingest
from splitmart.plans.marts import steps as marts
from splitmart.plans.readouts import steps as readouts
from splitmart.plans.upkeep import corrections
from splitmart.plans.upkeep import steps as upkeep
from splitmart.streaming.runtime import StreamingTable

PLAN_PACKAGES = (
    "plans.ingest",
    "plans.events",
    "plans.quality",
    "plans.marts",
    "plans.upkeep",
    "plans.design",
    "plans.metrics",
    "plans.readouts",
    "plans.models",
    "plans.behaviour",
    "streaming",
)


def discover_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"splitmart.{package}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job
    for package in PLAN_PACKAGES
    for name, job in discover_jobs(package).items()
}

REPORTING_STEPS = {
    "summarise_conversion": readouts.summarise_conversion,
    "analyse_conversion": readouts.analyse_conversion,
    "analyse_regression": readouts.analyse_regression,
    "summarise_regression": readouts.summarise_regression,
    "decide": readouts.decide,
}

STEPS = {
    "stage_feeds": ingest.stage_feeds,
    "clean_landed_events": ingest.clean_landed_events,
    "ingest_feeds": ingest.ingest_feeds,
    "store_clean_events": events.store_clean_events,
    "store_sessions": events.store_sessions,
    "backfill": events.backfill,
    "compact_events": events.compact_events,
    "merge_events": events.merge_events,
    "build_marts": marts.build_marts,
    "refresh_marts": marts.refresh_marts,
    "publish_marts": marts.publish_marts,
    "load_users": upkeep.load_users,
    "merge_users": upkeep.merge_users,
    "load_assignments": upkeep.load_assignments,
    "merge_assignments": upkeep.merge_assignments,
    "load_current_tables": corrections.load_current_tables,
    "apply_landed_files": corrections.apply_landed_files,
    **REPORTING_STEPS,
}

STREAMS = {table.name: table for table in StreamingTable.__subclasses__()}
