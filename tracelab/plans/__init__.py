"""Query jobs: functions of (spark, folder) returning the result of one analysis."""

from __future__ import annotations

import importlib

MODULES = ("latency_jobs", "journey_jobs", "tap_jobs", "text_jobs", "storage_jobs", "stream_jobs")


def job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for m in MODULES:
        mod = importlib.import_module(f"tracelab.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
            return fn
    raise KeyError(name)
