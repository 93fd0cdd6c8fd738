"""Publish data to a fixed path, so that any tool can read it without seeing partially written files.

New data is written to a staging folder and then swapped in by renaming:

    out/swaps/...                                       published data, visible to readers
    out/_history/swaps/20210502T031500-1f0c.../new/     staged data from an in-progress or failed write
    out/_history/swaps/20210502T031500-1f0c.../old/     archived data that the write replaced

All renames are recorded in a manifest first. If a job fails partway through, the next job to open the path
completes them. Nothing is deleted; an external retention policy may clear `_history` while no swap is pending.
"""

import json
from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from peershelf.sources.files import Folder

# Data file readers ignore names that start with an underscore.
_METADATA_FILE = "_notes.json"
ALL_PARTITIONS = ("",)


class PublishedPath:
    """A fixed output path and the metadata (`notes`) published with its data. Not safe for concurrent jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = Folder(spark, path).qualified()
        parent, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent)
        self._pending = f"_history/{self._name}/pending.json"
        self._write: str | None = None
        self._finish_swap()
        self.notes = self._read_notes()

    def exists(self) -> bool:
        return self._parent.exists(self._name)

    def stage(self) -> str:
        """Return a new staging path for the next `swap`, without creating the folder."""
        self._write = f"_history/{self._name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        return f"{self._parent.path}/{self._write}/new"

    @property
    def superseded(self) -> str:
        """The archive path of the data replaced by the last `swap`."""
        return f"{self._parent.path}/{self._write}/old"

    def swap(
        self,
        old_entries: Collection[str] = ALL_PARTITIONS,
        new_entries: Collection[str] = ALL_PARTITIONS,
        metadata: Mapping | None = None,
    ) -> None:
        """Archive `old_entries` from the published path, then move in `new_entries` from the staging folder."""
        if self._parent.exists(self._pending) or self._read_notes() != self.notes:
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )
        if metadata is not None:
            self._parent.write_text(
                f"{self._write}/new/{_METADATA_FILE}",
                json.dumps({**metadata, "write": self._write}),
            )
            if "" not in new_entries:
                old_entries, new_entries = [*old_entries, _METADATA_FILE], [
                    *new_entries,
                    _METADATA_FILE,
                ]
        existing_entries = [
            entry
            for entry in old_entries
            if self._parent.exists(f"{self._name}/{entry}")
        ]
        moves = [
            (f"{self._name}/{entry}", f"{self._write}/old/{entry}")
            for entry in existing_entries
        ]
        moves += [
            (f"{self._write}/new/{entry}", f"{self._name}/{entry}")
            for entry in new_entries
        ]
        manifest_path = f"{self._write}/moves.json"
        self._parent.write_text(
            manifest_path, json.dumps([*moves, (self._pending, manifest_path)])
        )
        self._parent.move(manifest_path, self._pending)
        self._finish_swap()
        self.notes = self._read_notes()

    def _finish_swap(self) -> None:
        if self._parent.exists(self._pending):
            for source, target in json.loads(self._parent.read_text(self._pending)):
                if not self._parent.exists(target):
                    self._parent.move(source, target)

    def _read_notes(self) -> dict:
        metadata_path = f"{self._name}/{_METADATA_FILE}"
        return (
            json.loads(self._parent.read_text(metadata_path))
            if self._parent.exists(metadata_path)
            else {}
        )
