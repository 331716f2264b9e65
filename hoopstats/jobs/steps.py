"""Run steps in dependency order, so that a failure blocks only its downstream steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import Generic

from pyspark.sql import SparkSession

from hoopstats.runtime import Result, run_in_parallel

log = logging.getLogger(__name__)


class StepsFailed(Exception):
    """Raised when one or more steps in a run have failed."""


@dataclass
class StepReport(Generic[Result]):
    """Results of completed steps, errors of failed steps, and the steps skipped due to upstream failures."""

    done: dict[str, Result] = field(default_factory=dict)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def require_success(self) -> dict[str, Result]:
        """Return the step results, or raise :class:`StepsFailed` if any step failed."""
        if not self.failed:
            return self.done
        name, error = next(iter(self.failed.items()))
        summary = f"failed: {', '.join(sorted(self.failed))}; skipped: {', '.join(sorted(self.skipped)) or 'none'}"
        raise StepsFailed(f"{summary}; {name}: {error}") from error


def run_steps(
    spark: SparkSession,
    dependencies: Mapping[str, Collection[str]],
    run_step: Callable[[str], Result],
) -> StepReport[Result]:
    """Call ``run_step`` for each step once its ``dependencies`` have succeeded. Independent steps run in parallel."""
    report: StepReport[Result] = StepReport()

    def try_run_step(name: str) -> None:
        if not all(dep in report.done for dep in dependencies[name]):
            report.skipped.append(name)
            return
        try:
            report.done[name] = run_step(name)
        except Exception as error:
            log.exception("%s failed", name)
            report.failed[name] = error

    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        run_in_parallel(spark, try_run_step, ready)
        sorter.done(*ready)
    return report
