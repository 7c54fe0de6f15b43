"""Record the state of each workflow step so that a restart can skip completed steps."""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.lineage import INPUT, OUTPUT
from tonemill.operators.runs import COMPLETED
from tonemill.sources import files
from tonemill.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StepRecorder:
    """Record the steps of one execution as JSON files that follow the ``job_runs`` schema."""

    spark: SparkSession
    folder: str

    def run(
        self,
        name: str,
        kind: str,
        action: Callable[[], Any],
        inputs: Mapping[str, str],
        outputs: Mapping[str, str],
        parameters: Mapping[str, Any] | None = None,
        after: Sequence[dict] = (),
    ) -> dict:
        """Run a step and return its record, with the action's return value in ``result``.

        A completed step is reused unless its paths, parameters or input files have changed, or
        an upstream step listed in ``after`` was rerun.
        """
        step_spec = {
            "parameters": [
                {"name": k, "value": str(v)} for k, v in (parameters or {}).items()
            ],
            "artifacts": [
                {"direction": direction, "name": artifact, "uri": uri}
                for direction, paths in ((INPUT, inputs), (OUTPUT, outputs))
                for artifact, uri in paths.items()
            ],
            "input_stamps": {
                name: files.fingerprint_path(self.spark, uri)
                for name, uri in inputs.items()
            },
            "after": [step["job_id"] for step in after],
        }
        previous_run = self._read(name)
        if (
            previous_run.get("status") == COMPLETED
            and previous_run | step_spec == previous_run
        ):
            return previous_run

        record = step_spec | {
            "job_id": uuid.uuid4().int >> 65,
            "job_ref": f"{self.folder}/{name}",
            "kind": kind,
            "execution_id": int(
                hashlib.sha256(self.folder.encode()).hexdigest()[:15], 16
            ),
            "step_name": name,
            "started_at": _now(),
        }
        self._write(record | {"status": "InProgress"})
        try:
            result = action()
        except Exception:
            self._write(record | {"status": "Failed", "ended_at": _now()})
            raise
        return self._write(
            record | {"status": COMPLETED, "ended_at": _now(), "result": result}
        )

    def as_runs(self) -> DataFrame:
        """Read the step records as a ``job_runs`` DataFrame for the lineage and run operators."""
        return self.spark.read.schema(SCHEMAS["job_runs"]).json(self.folder)

    def _read(self, name: str) -> dict:
        try:
            return files.read_json(self.spark, f"{self.folder}/{name}.json")
        except (FileNotFoundError, json.JSONDecodeError):
            return {}

    def _write(self, record: dict) -> dict:
        path = f"{self.folder}/{record['step_name']}.json"
        files.write_bytes(self.spark, path, json.dumps(record).encode())
        return record


def _now() -> str:
    return datetime.now(UTC).isoformat()
