"""Versioned outputs with atomic commits, so readers never see missing or partial data.

Each write goes to a new directory and becomes visible only when a numbered file in ``commits``
references it. A failed job leaves an uncommitted directory that is never read. Nothing is
overwritten, so in-flight reads of an older version can finish. Each output supports one writer at
a time.

Long-running writers can set ``spark.marginbook.keepVersions`` to N. The writer then deletes the
directories it created once the latest N versions no longer reference them.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from marginbook.files import UniqueDirectory, SharedPath

KEEP_VERSIONS_SETTING = "spark.marginbook.keepVersions"


@dataclass(frozen=True)
class Version:
    """A single write: either a full snapshot or a patch on top of earlier versions."""

    root: str
    name: str
    is_patch: bool
    details: dict[str, Any]

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def data(self) -> str:
        """The path to this version's data files."""
        return f"{self.folder}/data"

    @property
    def needs(self) -> set[str]:
        """The names of this version and of the versions whose partitions it references."""
        return {self.name, *self.details.get("holders", {}).values()}


class Versions:
    """The commit log of a versioned output stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._commits = SharedPath(spark, f"{self._root}/commits")
        self._written: dict[str, UniqueDirectory] = {}

    def begin(self, is_patch: bool = False, **details: Any) -> Version:
        """Allocate a new version for the caller to write and then commit."""
        version_dir = UniqueDirectory(self._spark, self._root, "v")
        if self._spark.conf.get(KEEP_VERSIONS_SETTING, None):
            self._written[version_dir.name] = version_dir
        return Version(self._root, version_dir.name, is_patch, details)

    def commit(self, version: Version, **details: Any) -> None:
        """Commit a fully written version as the latest, merging ``details`` into its metadata."""
        record = {
            "name": version.name,
            "is_patch": version.is_patch,
            "details": version.details | details,
        }
        self._commit_file(self._count()).create(json.dumps(record))
        if keep_versions := self._spark.conf.get(KEEP_VERSIONS_SETTING, None):
            for name in self._written.keys() - self._needed(int(keep_versions)):
                self._written.pop(name).remove()

    def current(self) -> list[Version]:
        """Return the latest snapshot and its patches, oldest first. Empty before any commit."""
        versions: list[Version] = []
        for commit_id in reversed(range(self._count())):
            versions.insert(0, self._read(commit_id))
            if not versions[0].is_patch:
                break
        return versions

    def newest(self) -> Version:
        num_commits = self._count()
        if not num_commits:
            raise FileNotFoundError(f"nothing has been published at {self._root}")
        return self._read(num_commits - 1)

    def superseded(self) -> list[str]:
        """Return directories that new readers no longer use, for a retention policy to delete."""
        referenced = self._needed(1)
        committed = map(self._read, range(self._count()))
        return [
            version.folder for version in committed if version.name not in referenced
        ]

    def _needed(self, num_versions: int) -> set[str]:
        """Return the directory names required to read the latest ``num_versions`` versions."""
        names: set[str] = set()
        for rank, version in enumerate(
            map(self._read, reversed(range(self._count()))), 1
        ):
            names |= version.needs
            if rank >= num_versions and not version.is_patch:
                break
        return names

    def _count(self) -> int:
        """Count commits using exponential search.

        Commit IDs are contiguous from 0, so there is no need to list a stream's many commit files.
        """

        def is_unused(commit_id: int) -> bool:
            return not self._commits.holds(f"{commit_id}.json")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_unused)

    def _commit_file(self, commit_id: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._commits.path}/{commit_id}.json")

    def _read(self, commit_id: int) -> Version:
        return Version(
            self._root, **json.loads(self._commit_file(commit_id).read_text())
        )
