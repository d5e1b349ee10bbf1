"""Atomic publication of a set of Parquet tables.

Spark commits one table at a time, but a report is only correct if its nine tables are consistent.
A job therefore writes a *draft* to new folders, and then commits it by creating a small manifest
that lists the folders of every table::

    <root>/releases/00000002.json
    <root>/_versions/clean_data/00000002-<unique>/part-*.parquet

A run that fails or is interrupted before the commit is invisible to readers. After the commit, each
table's folder moves to a fixed path such as ``<root>/clean_data``, where a dashboard finds exactly
one copy, and the previous folder moves back to ``_versions``. Published files are never modified or
deleted. A publication supports one writer at a time; if two jobs conflict, the later commit fails.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from copy import deepcopy
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillwright.errors import InputError
from tillwright.functions.columns import quoted
from tillwright.session import map_concurrently
from tillwright.storage.files import Location, OwnFolder
from tillwright.storage.scratch import write_and_read

_RELEASES_DIR = "releases"
_VERSIONS_DIR = "_versions"
_PART_COLUMN = "table_part"
_RELEASE_FILE_PATTERN = re.compile(r"\d{8}\.json")


class Release:
    """A snapshot of a publication's tables as of one commit.

    A table consists of labelled parts, one folder each. ``notes`` holds job metadata committed
    with the data, such as the last batch applied. Release 0 is the empty release.
    """

    def __init__(
        self,
        root: Location,
        number: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> dict[str, str]:
        """Return the folder of each part of a table, keyed by label, oldest first."""
        if name not in self:
            raise InputError(f"no table {name} is published in {self.root.path}")
        parts = self.tables[name]["parts"]
        part_paths = self.tables[name].get("places", {})

        def resolve_path(folder: str) -> str:
            has_moved = folder in part_paths and not (self.root / folder).exists()
            return (self.root / (part_paths[folder] if has_moved else folder)).path

        return {label: resolve_path(folder) for label, folder in parts.items()}

    def layout(self, name: str) -> dict[str, Any]:
        """Return the writer's metadata about a table's parts. A draft may modify it in place."""
        return self.tables[name].setdefault("layout", {}) if name in self else {}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the parts with the given labels."""
        folders = self.folders(name)
        selected_labels = set(folders if parts is None else parts)
        paths = [path for label, path in folders.items() if label in selected_labels]
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.root.spark.read.schema(schema).parquet(*paths)


class Draft(Release):
    """The next, uncommitted release. Unmodified tables carry over."""

    def __init__(
        self, root: Location, number: int, tables: dict, notes: dict, fixed_paths: bool
    ):
        super().__init__(root, number, tables, notes)
        self._fixed_paths = fixed_paths
        self._own_folders: list[OwnFolder] = []

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a table and return it, read back from storage."""
        self.drop(name)
        return self.append(name, table)

    def drop(self, name: str) -> None:
        """Drop a table from this release. Its files are kept for readers of earlier releases."""
        self.tables.pop(name, None)

    def copy(self, source: str, name: str) -> None:
        """Create a shallow clone that shares the current files of ``source``."""
        self.tables[name] = deepcopy(self.tables[source])

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append a part, or overwrite the one with ``label``, and return the written rows."""
        folder = self._new_folder(name)
        stored_df = write_and_read(df, folder)
        parts = self._parts(name, df.schema)
        parts[label or str(len(parts))] = self._relative(folder)
        return stored_df

    def merge_small_parts(self, fan_in: int = 16) -> None:
        """Compact each table's last ``fan_in`` unlabelled parts while they share a merge level.

        Part count and write amplification both grow logarithmically with the number of appends.
        """
        for name, table in self.tables.items():
            merge_levels = self.layout(name).setdefault("merges", {})
            while (
                len(tail := list(filter(str.isdigit, table["parts"]))[-fan_in:])
                == fan_in
            ):
                if len({merge_levels.get(label, 0) for label in tail}) > 1:
                    break
                tail_df = self.read(name, tail)
                level = merge_levels.get(tail[0], 0)
                for label in tail:
                    del table["parts"][label]
                    merge_levels.pop(label, None)
                self.append(name, tail_df, tail[0])
                merge_levels[tail[0]] = level + 1

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.root.spark, lambda name: self.write(name, tables[name]), tables
        )

    def append_routed(
        self,
        df: DataFrame,
        route: Column,
        tables: Mapping[str, Sequence[str]],
        unstored: Sequence[str] = (),
    ) -> None:
        """Append each row to the table named by ``route``, evaluating ``df`` only once.

        ``tables`` maps each table name to the columns excluded from that table. ``unstored``
        columns are used only for routing and are not written.
        """
        routed_df = df.withColumn(_PART_COLUMN, route).drop(*unstored)
        for name, excluded_columns in tables.items():
            is_other_table = col(_PART_COLUMN) != name
            nulled = {c: when(is_other_table, col(quoted(c))) for c in excluded_columns}
            routed_df = routed_df.withColumns(nulled)
        written_parts = self._write_by_part("+".join(tables), routed_df)
        if unknown_tables := written_parts.keys() - tables.keys():
            raise ValueError(
                f"rows were routed to unknown tables: {sorted(unknown_tables)}"
            )
        for name, excluded_columns in tables.items():
            parts = self._parts(name, df.drop(*unstored, *excluded_columns).schema)
            if name in written_parts:
                parts[str(len(parts))] = written_parts[name]

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        part_label: Column,
        replacing: Iterable[str] = (),
        *,
        gathered: bool = False,
    ) -> list[str]:
        """Write one part per ``part_label`` value and return the labels. Other parts are kept.

        Parts listed in ``replacing`` are removed even if no new row has their label.
        Set ``gathered`` to skip the shuffle when the rows are already partitioned by label.
        """
        labelled_df = df.withColumn(_PART_COLUMN, part_label)
        # Rebalancing produces few files per part while still splitting skewed parts.
        labelled_df = (
            labelled_df if gathered else labelled_df.hint("rebalance", _PART_COLUMN)
        )
        written_parts = self._write_by_part(name, labelled_df)
        parts = self._parts(name, df.schema)
        for label in replacing:
            parts.pop(label, None)
        parts.update(written_parts)
        return list(written_parts)

    def folder_for_files(self, name: str) -> Location:
        """Return a new folder for non-Parquet files, published under ``name`` like a table."""
        folder = self._new_folder(name)
        self.tables[name] = {"schema": None, "parts": {"0": self._relative(folder)}}
        return folder

    def save(self, key: str) -> None:
        """Checkpoint the tables written so far, so :meth:`Publication.resume` can restore them."""
        name = f"{_saved_prefix(self.number, key)}{len(self.tables):04d}.json"
        (self.root / _RELEASES_DIR / name).create_text(self._as_json())

    def commit(self, **notes: Any) -> Release:
        """Commit the draft as the current release, together with the given notes."""
        if _release_file(self.root, self.number).exists():
            raise FileExistsError(f"another job has committed release {self.number}")
        self.notes.update(notes)
        if self._fixed_paths:
            # The previous run may have been interrupted between its commit and its last move.
            _move_to_fixed_paths(self.root, self.number - 1)
            for name, table in self.tables.items():
                table["places"] = _fixed_part_paths(name, table["parts"])
        _release_file(self.root, self.number).create_text(self._as_json())
        self._own_folders.clear()
        if self._fixed_paths:
            _move_to_fixed_paths(self.root, self.number)
        return Release(self.root, self.number, self.tables, self.notes)

    def discard(self) -> None:
        """Delete the folders this run wrote for the draft."""
        while self._own_folders:
            self._own_folders.pop().remove()

    def _new_folder(self, name: str) -> OwnFolder:
        folder = (self.root / _VERSIONS_DIR / name).new_folder(f"{self.number:08d}")
        self._own_folders.append(folder)
        return folder

    def _write_by_part(self, name: str, labelled_df: DataFrame) -> dict[str, str]:
        """Write one partition folder per label and return the folders keyed by label."""
        folder = self._new_folder(name)
        prefix = f"{_PART_COLUMN}="
        labelled_df.write.partitionBy(_PART_COLUMN).parquet(folder.path)
        return {
            unquote(child.removeprefix(prefix)): self._relative(folder / child)
            for child in folder.names()
            if child.startswith(prefix)
        }

    def _parts(self, name: str, schema: StructType) -> dict[str, str]:
        """Merge any new columns into the table's schema and return its parts."""
        table = self.tables.setdefault(
            name, {"schema": StructType().jsonValue(), "parts": {}}
        )
        fields = table["schema"]["fields"]
        existing_columns = {field["name"] for field in fields}
        fields += [
            field.jsonValue() for field in schema if field.name not in existing_columns
        ]
        return table["parts"]

    def _relative(self, folder: Location) -> str:
        return folder.path.removeprefix((self.root / "").path)

    def _as_json(self) -> str:
        return json.dumps(
            {"number": self.number, "tables": self.tables, "notes": self.notes}
        )


class Publication:
    """The releases under one output folder.

    With ``fixed_paths`` disabled, folders never move, which suits tables read during updates.
    """

    def __init__(self, spark: SparkSession, path: str, fixed_paths: bool = True):
        self._fixed_paths = fixed_paths
        self.root = Location(spark, path)
        self._latest = 0

    def current(self) -> Release:
        """Return the latest release as a snapshot that later commits do not affect."""
        # List the releases only once, because a stream calls this for every micro-batch.
        if not self._latest:
            names = filter(
                _RELEASE_FILE_PATTERN.fullmatch, (self.root / _RELEASES_DIR).names()
            )
            self._latest = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while _release_file(self.root, self._latest + 1).exists():
            self._latest += 1
        return _load_release(self.root, self._latest)

    def draft(self) -> Draft:
        """Start a release that builds on the current one."""
        base = self.current()
        return Draft(
            self.root, base.number + 1, base.tables, base.notes, self._fixed_paths
        )

    def blank_draft(self) -> Draft:
        """Start a release that replaces everything published so far."""
        return Draft(self.root, self.current().number + 1, {}, {}, self._fixed_paths)

    def resume(self, key: str) -> Draft:
        """Return the draft an interrupted run saved under ``key``, or a blank draft if none."""
        blank_draft = self.blank_draft()
        saved_files = [
            name
            for name in (self.root / _RELEASES_DIR).names()
            if name.startswith(_saved_prefix(blank_draft.number, key))
            and name.endswith(".json")
        ]
        if not saved_files:
            return blank_draft
        manifest = json.loads((self.root / _RELEASES_DIR / saved_files[-1]).read_text())
        return Draft(self.root, **manifest, fixed_paths=self._fixed_paths)

    def publish(self, tables: Mapping[str, DataFrame]) -> Release:
        """Replace everything published so far with the given tables."""
        draft = self.blank_draft()
        draft.write_all(tables)
        return draft.commit()

    def unused_folders(self) -> list[str]:
        """List unreferenced folders of earlier releases and abandoned drafts for a retention job.

        The library does not delete them, because a reader may still be using an earlier release.
        """
        current = self.current()
        versions = self.root / _VERSIONS_DIR
        referenced_folders = {
            tuple(folder.split("/")[1:3])
            for table in current.tables.values()
            for folder in table["parts"].values()
        }
        return [
            (versions / table / folder).path
            for table in versions.names()
            for folder in (versions / table).names()
            if re.fullmatch(r"\d{8}-[0-9a-f]{32}", folder)
            and int(folder[:8]) <= current.number
            and (table, folder) not in referenced_folders
        ]


def _load_release(root: Location, number: int) -> Release:
    if number < 1:
        return Release(root, 0, {}, {})
    return Release(root, **json.loads(_release_file(root, number).read_text()))


def _fixed_part_paths(name: str, parts: Mapping[str, str]) -> dict[str, str]:
    """Map part folders to partition paths, or a single unlabelled part to the table root."""
    if list(parts) == ["0"]:
        return {parts["0"]: name}
    return {
        folder: f"{name}/{_PART_COLUMN}={quote(label, safe='')}"
        for label, folder in parts.items()
    }


def _move_to_fixed_paths(root: Location, number: int) -> None:
    """Swap the previous release's folders for this release's. Safe to retry if interrupted."""
    marker_file = root / _RELEASES_DIR / f"{number:08d}.moved"
    if number < 1 or marker_file.exists():
        return
    previous_moves, current_moves = (
        {move for table in tables.values() for move in table.get("places", {}).items()}
        for tables in (
            _load_release(root, number - 1).tables,
            _load_release(root, number).tables,
        )
    )
    for folder, fixed_path in sorted(previous_moves - current_moves):
        if not (root / folder).exists() and (root / fixed_path).exists():
            (root / fixed_path).move_to(root / folder)
    for folder, fixed_path in sorted(current_moves - previous_moves):
        if (root / folder).exists():
            (root / folder).move_to(root / fixed_path)
    marker_file.create_text("")


def _release_file(root: Location, number: int) -> Location:
    return root / _RELEASES_DIR / f"{number:08d}.json"


def _saved_prefix(number: int, key: str) -> str:
    return f"draft-{number:08d}-{key}-"
