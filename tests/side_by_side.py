"""Run the cases of a parametrised test concurrently.

On small tables Spark spends most of its time on query planning and file commits, so running one
case at a time leaves nearly all cores idle.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def run_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` with the `name` of each selected test that uses the requesting fixture.

    Return futures keyed by name, so each result or exception surfaces in its own test.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {name: pool.submit(run_case, name) for name in names}
