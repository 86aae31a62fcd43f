"""Job registry: public functions whose first parameters are ``spark`` and ``data_dir``, by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from sheetmill.learning import boxes, columns, drafts, routing, spellings
from sheetmill.plans.filling import bulk, courses, packets, refreshing, resuming, values
from sheetmill.plans.layouts import audits, settings
from sheetmill.plans.rosters import cleaning, people, quality
from sheetmill.plans.sheets import pagination, preflight
from sheetmill.plans.templates import catalog, matching, tracing
from sheetmill.plans.uploads import consolidated, drop_folder, loading, printing
from sheetmill.streaming import render_log, rosters, uploads


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    courses,
    values,
    bulk,
    packets,
    refreshing,
    resuming,
    loading,
    consolidated,
    printing,
    drop_folder,
    cleaning,
    pagination,
    preflight,
    settings,
    audits,
    quality,
    people,
    catalog,
    matching,
    tracing,
    boxes,
    drafts,
    routing,
    columns,
    spellings,
    rosters,
    uploads,
    render_log,
)
