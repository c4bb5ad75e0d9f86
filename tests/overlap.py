"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def overlapping(
    request: pytest.FixtureRequest, parameter: str, run: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``run`` to a thread pool once per ``parameter`` value and yield the futures by value.

    Values come only from selected tests in the requesting module that use this fixture instance.
    """
    fixture_param = getattr(request, "param", None)
    values = [
        item.callspec.params[parameter]
        for item in request.session.items
        if item.module is request.module
        and request.fixturename in item.fixturenames
        and item.callspec.params.get(request.fixturename) == fixture_param
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {value: pool.submit(run, value) for value in dict.fromkeys(values)}
    finally:
        pool.shutdown(cancel_futures=True)
