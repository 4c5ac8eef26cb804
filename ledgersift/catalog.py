"""Registry of built-in jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgersift import plans
from ledgersift.streaming.aggregates import FraudAlarms, MonthlySummary, Watchlist
from ledgersift.streaming.alerts import LiveAlerts
from ledgersift.streaming.bursts import ActivityBursts
from ledgersift.streaming.ingest import Deduplicator
from ledgersift.streaming.quality_monitor import QualityMonitor
from ledgersift.streaming.settlement import PendingSettlement

Job = Callable[..., DataFrame]

STREAMS = {
    "activity_bursts": ActivityBursts,
    "customer_watchlist": Watchlist,
    "deduplicate": Deduplicator,
    "fraud_alerts": LiveAlerts,
    "fraud_count_alarms": FraudAlarms,
    "monthly_summary": MonthlySummary,
    "pending_settlement": PendingSettlement,
    "quality_monitor": QualityMonitor,
}


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in ``ledgersift.plans`` that take ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and has_parameter(member, "data_dir")
            ):
                jobs[name] = member
    return jobs


def has_parameter(job: Job, parameter: str) -> bool:
    """Return whether the job's signature includes the given parameter."""
    return parameter in inspect.signature(job).parameters


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
