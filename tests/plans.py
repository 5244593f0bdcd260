"""Capture the physical plan of every action a query runs, including intermediate actions."""

import contextlib
import functools
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql.classic.dataframe import DataFrame

_ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")
_current = threading.local()


@contextlib.contextmanager
def watching_actions() -> Iterator[None]:
    """Patch DataFrame actions and writes to append their plans to the current thread's `recorded_plans`."""

    def with_plan_recording(action):
        @functools.wraps(action)
        def wrapper(df, *args, **kwargs):
            if hasattr(_current, "plans"):
                _current.plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in _ACTIONS:
            patch.setattr(
                DataFrame, name, with_plan_recording(getattr(DataFrame, name))
            )
        patch.setattr(
            DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
        )
        yield


@contextlib.contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Yield a list that collects the plans of patched actions run by this thread inside the context."""
    _current.plans = []
    try:
        yield _current.plans
    finally:
        del _current.plans
