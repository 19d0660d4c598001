"""Run pipeline stages in order, tracking progress so that an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfspark.errors import InputError
from shelfspark.storage import AtomicMarker, fingerprint

_log = logging.getLogger(__name__)
_RUNNING = "running"


@dataclass(frozen=True)
class Stage:
    """A pipeline step that overwrites its output. It reads ``inputs`` and the output of the stages in ``needs``."""

    name: str
    run: Callable[[], object]
    needs: tuple[str, ...] = ()
    inputs: Sequence[str] = ()
    settings: object = None


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], work_dir: str, only: str | None = None
) -> list[str]:
    """Run all out-of-date stages, or just the one named by ``only``, and return the names of those executed.

    A stage is up to date if it completed and its inputs, settings and upstream outputs are unchanged.
    Each stage is marked as running before it writes anything, so partial output is never reused.
    """
    markers = {
        stage.name: AtomicMarker(spark, f"{work_dir}/_stages/{stage.name}")
        for stage in stages
    }
    if only is not None and only not in markers:
        raise InputError(f"There is no stage {only}; choose from {', '.join(markers)}.")
    executed = []
    for stage in stages:
        if only not in (None, stage.name):
            continue
        upstream = {name: markers[name].read() for name in stage.needs}
        for name, state in upstream.items():
            if state in (None, _RUNNING):
                raise InputError(
                    f"The stage {stage.name} needs the stage {name}, which hasn't finished in {work_dir}."
                )
        stage_fingerprint = fingerprint(
            spark, list(stage.inputs), upstream, stage.settings
        )
        marker = markers[stage.name]
        if only is None and (marker.read() or "").startswith(stage_fingerprint):
            _log.info("Stage %s is up to date.", stage.name)
            continue
        _log.info("Running stage %s.", stage.name)
        marker.write(_RUNNING)
        stage.run()
        marker.write(f"{stage_fingerprint}-{uuid.uuid4().hex}")
        executed.append(stage.name)
    return executed
