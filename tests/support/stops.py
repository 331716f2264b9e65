"""Failure injection for interrupting a job mid-run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing mid-run."""

    def __str__(self) -> str:
        return "stopped by the test"


@contextmanager
def stopped_at(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that the block raises it.

    A call fails if its arguments satisfy ``when``. If ``after`` is true, the original call completes first.
    """
    original = getattr(owner, name)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedFailure, StreamingQueryException), match=str(SimulatedFailure())
    ):
        patch.setattr(owner, name, inject_failure)
        yield
