"""A published merge-on-read table that supports upserts by key.

Keys are partitioned into *ranges* of bounded size. A batch appends its changed rows to their
ranges, and readers take the latest row per key. Key lookups read only the matching ranges, and
each range is compacted independently once it exceeds the part count or size limit.
"""

import json
from collections import defaultdict
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    desc,
    from_json,
    get,
    lit,
    when,
)

from tillwright.scaling.lookup import with_key_in, without_key_in
from tillwright.scaling.ranking import first_per_group
from tillwright.storage.files import Location
from tillwright.storage.publication import Draft, Release

_VERSION_COLUMN = "_release"
_SAMPLED_KEYS_PER_RANGE = 50


@dataclass(frozen=True)
class UpsertTable:
    """The table ``name`` of a publication, with one row per ``key``. Null is a valid key.

    Parts are labelled ``<range id>-<release number>``, using the release that wrote them.
    """

    name: str
    key: str
    max_parts: int = 16
    max_range_bytes: int = 4 * 2**30

    def upsert(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows."""
        labels = self._write(draft, df)
        stored_df = draft.read(self.name, labels)
        parts = self._parts_by_range(draft)
        folders = draft.folders(self.name)
        split_counts = {}
        for range_id in map(_parse_range_number, labels):
            size = sum(
                Location(df.sparkSession, folders[part]).size()
                for part in parts[range_id]
            )
            if size > self.max_range_bytes:
                split_counts[range_id] = ceil(2 * size / self.max_range_bytes)
            elif len(parts[range_id]) > self.max_parts:
                split_counts[range_id] = 1
        if split_counts:
            self._rewrite(
                draft, [parts[i] for i in split_counts], sum(split_counts.values())
            )
        return stored_df.drop(_VERSION_COLUMN)

    def read(self, release: Release) -> DataFrame:
        """Read the latest row per key. Only delta parts are ranked, never the large base parts."""
        return self._read(release, list(self._parts_by_range(release).values()))

    def read_keys(self, release: Release, keys_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``keys_df``, scanning only the matching ranges."""
        parts = self._parts_by_range(release)
        if len(parts) > 1:
            matched_ranges = (
                keys_df.select(self._range_of(release, keys_df)).distinct().collect()
            )
            parts = {range_id: parts[range_id] for (range_id,) in matched_ranges}
        df = release.read(
            self.name, [label for labels in parts.values() for label in labels]
        )
        return self._newest(with_key_in(df, keys_df, self.key)).drop(_VERSION_COLUMN)

    def _read(self, release: Release, ranges: list[list[str]]) -> DataFrame:
        df = release.read(self.name, [labels[0] for labels in ranges])
        if delta_labels := [label for labels in ranges for label in labels[1:]]:
            changes_df = release.read(self.name, delta_labels)
            df = without_key_in(df, changes_df, self.key).unionByName(
                self._newest(changes_df)
            )
        return df.drop(_VERSION_COLUMN)

    def _write(
        self, draft: Draft, df: DataFrame, replacing: tuple[str, ...] = ()
    ) -> list[str]:
        versioned_df = df.withColumn(_VERSION_COLUMN, lit(draft.number))
        if not replacing and not draft.layout(self.name).get("starts"):
            draft.append(self.name, versioned_df, f"0-{draft.number}")
            return [f"0-{draft.number}"]
        label = concat_ws("-", self._range_of(draft, df), lit(draft.number))
        return draft.write_parts(self.name, versioned_df, label, replacing)

    def _rewrite(self, draft: Draft, ranges: list[list[str]], num_splits: int) -> None:
        """Compact the given ranges, splitting them into about ``num_splits`` ranges in total."""
        merged_df = self._read(draft, ranges)
        labels = tuple(label for range_labels in ranges for label in range_labels)
        if num_splits > len(ranges):
            keys_df = draft.read(self.name, labels).select(self.key).dropna()
            fraction = min(
                _SAMPLED_KEYS_PER_RANGE * num_splits / max(keys_df.count(), 1), 1.0
            )
            sample = sorted(
                key for (key,) in keys_df.sample(fraction, seed=0).collect()
            )
            starts = draft.layout(self.name).setdefault("starts", [])
            step = ceil(len(sample) / num_splits) or 1
            starts += sorted(set(sample[step::step]) - set(starts))
        self._write(draft, merged_df, labels)

    def _range_of(self, release: Release, df: DataFrame) -> Column:
        """Binary-search each key's range id. Range 0 is lowest; n begins at ``starts[n - 1]``."""
        starts = release.layout(self.name).get("starts", [])
        if not starts:
            return lit(0)
        order = sorted(range(len(starts)), key=starts.__getitem__)
        bounds = _array_literal([starts[i] for i in order], dict(df.dtypes)[self.key])

        def advance(position: Column, step: Column) -> Column:
            can_advance = get(bounds, position + step - 1) <= col(self.key)
            return when(can_advance, position + step).otherwise(position)

        steps = lit([2**power for power in reversed(range(len(starts).bit_length()))])
        return _array_literal([0, *(i + 1 for i in order)], "int")[
            aggregate(steps, lit(0), advance)
        ]

    def _parts_by_range(self, release: Release) -> dict[int, list[str]]:
        parts = defaultdict(list)
        for label in release.folders(self.name):
            parts[_parse_range_number(label)].append(label)
        return parts

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return first_per_group(versioned_df, [self.key], [desc(_VERSION_COLUMN)])


def _parse_range_number(label: str) -> int:
    return int(label.partition("-")[0])


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
