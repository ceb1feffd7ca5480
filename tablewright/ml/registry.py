"""A file-based registry of model versions, with a log of the runs that produced them.

The model file is written first, under a unique name. The version is committed only when its
one-line run record is atomically published, so an interrupted run registers nothing.
"""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.linear import LinearModel
from tablewright.sources.folders import Location
from tablewright.sources.text_files import read_json


class ModelRegistry:
    """The versions of one named model, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        record_paths = self._root.matching("runs/[0-9]*.json")
        return max(
            (
                int(path.rpartition("/")[2].removesuffix(".json"))
                for path in record_paths
            ),
            default=0,
        )

    def register(self, model: LinearModel, run: Mapping[str, object]) -> int:
        """Store a model as the next version, with its run's parameters and metrics; return the version number."""
        model_file = f"models/{uuid.uuid4().hex}.json"
        (self._root / model_file).publish_text(model.to_json())
        record = {
            **run,
            "model_file": model_file,
            "registered_at": datetime.now(UTC).isoformat(),
        }
        while True:
            version = self.latest_version() + 1
            try:
                self._record(version).publish_text(
                    json.dumps({"model_version": version, **record}) + "\n"
                )
            except FileExistsError:
                continue
            return version

    def load(self, version: int | None = None) -> LinearModel:
        """Load a version, by default the latest, using only its stored files."""
        record_file = self._record(version or self.latest_version())
        if not record_file.exists():
            raise FileNotFoundError(
                f"No model version {version or 'at all'} in {self._root.path}."
            )
        return LinearModel.from_json(
            (self._root / json.loads(record_file.read_text())["model_file"]).read_text()
        )

    def runs(self, schema: str) -> DataFrame:
        """Read the run log as one row per version, with the run's fields declared in ``schema``."""
        full_schema = f"model_version int, {schema}, registered_at timestamp"
        return read_json(self.spark, (self._root / "runs").path, full_schema)

    def _record(self, version: int) -> Location:
        return self._root / f"runs/{version:06d}.json"
