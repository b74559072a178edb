"""JSON manifests that list the data directories of each table version."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from tickwarden.sources.folders import Folder

CREATE = "CREATE"
WRITE = "WRITE"
APPEND = "APPEND"
MERGE = "MERGE"

MANIFESTS_DIR = "manifests"


@dataclass(frozen=True)
class TableVersion:
    """A single commit. For a merge, ``touched`` holds the hashes of the affected partitions.

    ``notes`` holds writer-defined metadata, such as progress markers, and is committed together with the data.
    """

    number: int
    operation: str
    folder: str | None
    schema: dict
    notes: dict = field(default_factory=dict)
    touched: list[int] = field(default_factory=list)


def get_merged_partitions(commits: Sequence[TableVersion]) -> list[int]:
    """Return the hashes of the partitions affected by any merge in ``commits``."""
    return sorted({partition for commit in commits for partition in commit.touched})


@dataclass(frozen=True)
class Manifest:
    """A table's commits and its oldest readable version. The manifest with the highest ``revision`` is current."""

    revision: int = 0
    writes: tuple[TableVersion, ...] = ()
    oldest: int = 0

    @classmethod
    def load(cls, table_dir: Folder) -> Manifest:
        file_name = table_dir.last_name(f"{MANIFESTS_DIR}/*.json")
        if file_name is None:
            return cls()
        data = json.loads(table_dir.read_text(f"{MANIFESTS_DIR}/{file_name}"))
        return cls(
            data["revision"],
            tuple(TableVersion(**commit) for commit in data["writes"]),
            data["oldest"],
        )

    def save(self, table_dir: Folder) -> str:
        """Commit this revision and return its relative path. Fails if another writer already committed the revision."""
        path = f"{MANIFESTS_DIR}/{self.revision:010d}.json"
        commits = self.parts_of(self.latest)
        view_metadata = {
            "current_folders": [c.folder for c in commits if c.folder],
            "touched": get_merged_partitions(commits),
        }
        table_dir.publish_text(path, json.dumps(asdict(self) | view_metadata))
        return path

    @property
    def latest(self) -> int:
        return self.writes[-1].number if self.writes else -1

    def parts_of(self, version: int) -> list[TableVersion]:
        """Return the commits that make up ``version``, starting from its most recent full write."""
        commits = [commit for commit in self.writes if commit.number <= version]
        base_index = max(
            (
                index
                for index, commit in enumerate(commits)
                if commit.operation == WRITE
            ),
            default=0,
        )
        return commits[base_index:]

    def plus(self, *new_commits: TableVersion) -> Manifest:
        """Return the next revision with ``new_commits`` appended."""
        return Manifest(self.revision + 1, (*self.writes, *new_commits), self.oldest)

    def starting_from(self, commits: Sequence[TableVersion]) -> Manifest:
        """Return the next revision, in which ``commits`` make up the oldest readable version."""
        oldest = commits[-1].number
        return Manifest(
            self.revision + 1,
            (*commits, *[c for c in self.writes if c.number > oldest]),
            oldest,
        )
