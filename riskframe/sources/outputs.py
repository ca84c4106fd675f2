"""Versioned job outputs with atomic commits.

Every write goes to a new numbered directory and becomes visible only once its commit marker exists. Readers use
the latest committed version, so a rerun replaces a table, a crash leaves the previous version readable, and
nothing is deleted. Each output supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.session import map_concurrently
from riskframe.sources.storage import FileSystemClient, new_scratch_path

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v(?P<number>\d{8})(?:-(?P<label>[\w.-]+))?")


class Version(NamedTuple):
    """A single version of an output. The label identifies its batch and may be empty."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A directory of versions named `v<number>[-<label>]`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.files = FileSystemClient(spark, path)

    def started(self) -> list[Version]:
        """Return all versions, including uncommitted ones, newest first."""
        matches = map(
            _VERSION_PATTERN.fullmatch, reversed(self.files.children(self.path))
        )
        return [
            Version(int(m["number"]), m["label"] or "", f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def is_committed(self, version: Version) -> bool:
        return self.files.exists(f"{version.path}/{COMMIT_MARKER}")

    def committed(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(self.is_committed, self.started())

    def has_label(self, *labels: str) -> bool:
        """Return whether a committed version has any of the given labels."""
        return any(
            self.is_committed(version)
            for version in self.started()
            if version.label in labels
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.committed():
            return version.path
        raise FileNotFoundError(f"{self.path} has no committed version")

    def attempts(self, label: str) -> list[Version]:
        """Return the write attempts for `label` without listing the directory. Assumes per-label numbering from 1."""
        versions = (self._version(number, label) for number in count(1))
        return list(
            takewhile(lambda version: self.files.exists(version.path), versions)
        )

    @contextmanager
    def new_version(self, label: str = "", number: int | None = None) -> Iterator[str]:
        """Yield a new version path and commit it on success. `number` defaults to the next version number."""
        number = number or 1 + max(
            (version.number for version in self.started()), default=0
        )
        path = self._version(number, label).path
        yield path
        self.files.create(f"{path}/{COMMIT_MARKER}")

    def _version(self, number: int, label: str) -> Version:
        name = f"v{number:08d}-{label}" if label else f"v{number:08d}"
        if not _VERSION_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        return Version(number, label, f"{self.path}/{name}")


class Outputs:
    """Stores a job's tables, models and reports. `out_dir` defaults to a new scratch path in the shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "job")
        )

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a committed version of this output exists."""
        return any(self.folder(name).committed())

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a new table version and return a DataFrame backed by the written files."""
        with self.folder(name).new_version() as path:
            df.write.parquet(path)
        log.info("Wrote table %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(lambda name: self.write(name, tables[name]), tables),
            )
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(name).latest())

    def save_model(self, name: str, model: PipelineModel) -> None:
        with self.folder(name).new_version() as path:
            model.save(path)
        log.info("Saved model %s", path)

    def load_model(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.folder(name).latest())

    def report(self, name: str, content: object) -> None:
        """Log a small result and save it as JSON."""
        report_json = json.dumps(content, default=str)
        folder = self.folder(name)
        with folder.new_version() as path:
            folder.files.create(f"{path}/report.json", report_json)
        log.info("%s: %s", name, report_json)

    def read_report(self, name: str) -> object:
        folder = self.folder(name)
        return json.loads(folder.files.read_text(f"{folder.latest()}/report.json"))
