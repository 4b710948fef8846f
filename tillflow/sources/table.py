"""Merge-on-read upserts into Parquet tables, for clusters with no table format for `MERGE INTO`.

A write adds one layer, `<table>/layer=<id>/<day column>=<day>/`, and then commits it to a small
manifest. A read scans the layers in the latest manifest for the requested day partitions, and
deduplicates by key in version order. As a result:

- an upsert writes only the incoming rows, regardless of table size;
- writes are atomic, so a failed write leaves the table unchanged;
- writes are idempotent, so replaying a micro-batch is safe.

A table supports one writer at a time. Only this module depends on the storage layout.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillflow.operators.joins import join_lookup, semi_join
from tillflow.operators.series import union_by_name
from tillflow.operators.versions import earliest, latest
from tillflow.session import warehouse_dir
from tillflow.sources import files
from tillflow.sources.scratch import Staged

REMOVED = "removed"

Days = Iterable[date | str]

_UNDATED = ""
_LAYERS_PER_MERGE = 8
_READER_GRACE_SECONDS = 900
_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class TableSpec:
    """The schema, partitioning and deduplication rules of a table.

    Attributes:
        name: The table's directory in the warehouse.
        columns: User-facing columns, as DDL.
        tracking: Internal metadata columns used only by jobs, as DDL.
        day: The date partition column, if any. It is never null.
        key: Primary key columns. Without them the table can only be overwritten.
        version: The columns that order a key's versions.
        first_wins: Keep the earliest version instead of the latest.
        movable: Whether an update can move a key to a different day partition.
    """

    name: str
    columns: str
    tracking: str = ""
    day: str | None = None
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    first_wins: bool = False
    movable: bool = False


class _Layer(NamedTuple):
    """A layer in a day partition, and the number of upserts it contains (0 for a full load)."""

    name: str
    upserts: int


_Manifest = dict[str, list[_Layer]]


class DraftLayer(NamedTuple):
    """A written but uncommitted layer, invisible to readers until it is published."""

    name: str
    days: list[str]


def _filter_manifest(
    manifest: _Manifest, predicate: Callable[[tuple[str, str]], bool]
) -> _Manifest:
    """Return the manifest entries whose (layer name, day) pair satisfies `predicate`."""
    filtered = {
        day: [layer for layer in manifest[day] if predicate((layer.name, day))]
        for day in manifest
    }
    return {day: layers for day, layers in filtered.items() if layers}


class Table:
    """A Parquet table in a warehouse directory. It reads as empty until its first write."""

    def __init__(self, spark: SparkSession, warehouse: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{warehouse.rstrip('/')}/{spec.name}"
        ddl_parts = (spec.columns, spec.tracking, f"{REMOVED} boolean")
        self._schema = StructType.fromDDL(", ".join(part for part in ddl_parts if part))
        self._day = [spec.day] if spec.day else []
        self._order = list(dict.fromkeys([*self._day, *spec.key]))
        self._own = files.CreatedPathTracker(spark)
        self._superseded: deque[tuple[float, str]] = deque()
        self._id_ranges: dict[tuple[str, str], tuple[str, str]] = {}

    def days(self) -> list[date]:
        """Return the committed partition dates in ascending order."""
        return [date.fromisoformat(day) for day in sorted(self._manifest()[1]) if day]

    def read(self, days: Days | None = None) -> DataFrame:
        """Return the current rows, pruning partitions to `days` if given."""
        manifest = self._listed(days)
        uncompacted = {
            day: layers for day, layers in manifest.items() if len(layers) > 1
        }
        rows = self._scan(
            {day: layers for day, layers in manifest.items() if day not in uncompacted}
        )
        if uncompacted:
            rows = rows.unionByName(self._winners(self._scan(uncompacted), *self._day))
        return rows.filter(~F.col(REMOVED)).drop(REMOVED)

    def published(self, days: Days | None = None) -> DataFrame:
        """Return the current rows without tracking columns and with decimals cast to double."""
        public_schema = StructType.fromDDL(self.spec.columns)
        decimal_cols = [
            field.name
            for field in public_schema
            if isinstance(field.dataType, DecimalType)
        ]
        rows = self.read(days).select(*public_schema.names)
        return rows.withColumns(
            {name: F.col(name).cast("double") for name in decimal_cols}
        )

    def versions(
        self, days: Days | None = None, ids: tuple[str, str] | None = None
    ) -> DataFrame:
        """Return current and superseded rows, within the `ids` range if given, without a shuffle."""
        rows = (
            self._scan_ids(self._listed(days), *ids)
            if ids
            else self._scan(self._listed(days))
        )
        return rows.filter(~F.col(REMOVED)).drop(REMOVED)

    def removals(self) -> DataFrame:
        """Return the tombstones, each with the version that removed its key from the partition."""
        return self._scan(self._listed(None)).filter(F.col(REMOVED)).drop(REMOVED)

    def replace(
        self,
        rows: DataFrame,
        days: Container[date] | None = None,
        check: Callable[[DataFrame], object] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table, or only the `days` partitions if given, with `rows`, one per key.

        `check` validates the written rows before the commit, and can raise to abort the overwrite.
        """
        draft = self.draft(rows, arranged)
        if check:
            check(self.read_draft(draft))
        self.publish([draft], days)

    def draft(self, rows: DataFrame, arranged: bool = False) -> DraftLayer:
        """Write `rows`, one per key and day, as an uncommitted layer.

        Set `arranged` to skip the shuffle if `rows` are already balanced and clustered by day.
        """
        rows = self._conform(rows)
        # Rebalancing writes few files for small days, and AQE splits skewed days across tasks.
        # Range partitioning would do so too, but its sampling pass computes all rows a second time.
        if self.spec.day and not arranged:
            rows = rows.hint("rebalance", self.spec.day)
        return self._write(rows)

    def read_draft(self, draft: DraftLayer) -> DataFrame:
        """Return the rows of a draft layer, including the `removed` column."""
        return self._scan({day: [_Layer(draft.name, 0)] for day in draft.days})

    def publish(
        self, drafts: Iterable[DraftLayer], days: Container[date] | None = None
    ) -> None:
        """Atomically overwrite the table with `drafts`.

        If `days` is given, only those partitions and the ones in `drafts` are overwritten. Keys that
        appear in several drafts for the same day are resolved by version order.
        """
        added: _Manifest = {}
        for draft in drafts:
            for day in draft.days:
                added.setdefault(day, []).append(_Layer(draft.name, 0))
        manifest_version, before = self._manifest()
        retained = {
            day: layers
            for day, layers in before.items()
            if days is not None and date.fromisoformat(day) not in days
        }
        self._commit(manifest_version, before, retained | added)

    def upsert(self, rows: DataFrame) -> list[date]:
        """Deduplicate and upsert `rows`, and return the partition dates that may have changed.

        A row with `removed` set to true is a tombstone: it deletes its key and masks older versions.
        """
        manifest_version, before = self._manifest()
        deduplicated_df = self._winners(self._conform(rows))
        if self.spec.movable and before:
            name, days = self._write_with_moves(deduplicated_df, before)
        else:
            name, days = self._write(deduplicated_df)
        after = before | {day: [*before.get(day, []), _Layer(name, 1)] for day in days}
        if days:
            self._commit(manifest_version, before, after)
            self._merge_small_layers(manifest_version + 1, after)
        return [date.fromisoformat(day) for day in days if day]

    def compact(self, days: Days | None = None) -> None:
        """Compact each partition in `days` into one layer, which can be read without a shuffle."""
        uncompacted = {
            day: layers for day, layers in self._listed(days).items() if len(layers) > 1
        }
        if uncompacted:
            self._merge(*self._manifest(), uncompacted)

    def unlisted(self) -> list[str]:
        """Return the table's orphaned directories, for the cluster's retention tooling.

        A run only deletes files that it created. Call this while nothing is writing to the table.
        """
        active_paths = self._folders(self._manifest()[1])
        paths = self._subfolders(self.path, "layer")
        if self.spec.day:
            paths = [
                day_path
                for layer_path in paths
                for day_path in self._subfolders(layer_path, self.spec.day)
            ]
        return [path for path in paths if path not in active_paths]

    def _winners(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        deduplicate = earliest if self.spec.first_wins else latest
        key = list(dict.fromkeys([*partition_cols, *self.spec.key]))
        return deduplicate(rows, key, self.spec.version or self.spec.key)

    def _write_with_moves(self, rows: DataFrame, manifest: _Manifest) -> DraftLayer:
        """Write `rows` unchanged, then add tombstones for keys that change partition."""
        key = self.spec.key
        day = self.spec.day
        observation = Observation()
        bounds = F.min(key[0]).alias("least"), F.max(key[0]).alias("greatest")
        layer = self._write(rows.observe(observation, *bounds))
        if not layer.days:
            return layer
        id_range = observation.get["least"], observation.get["greatest"]
        existing_df = self._scan_ids(manifest, *id_range)
        incoming_keys_df = self.read_draft(layer).select(
            *key, F.col(day).alias("_new_day")
        )
        matched_df = join_lookup(
            existing_df.select(*self._order), incoming_keys_df, key, "inner"
        )
        with Staged(
            matched_df.filter(F.col(day) != F.col("_new_day")).select(*key)
        ) as moved:
            if moved.stats["count"]:
                layer = self._add_removals(layer, existing_df, moved.rows)
        self._id_ranges.update(
            {(layer.name, written_day): id_range for written_day in layer.days}
        )
        return layer

    def _add_removals(
        self, layer: DraftLayer, existing_df: DataFrame, moved: DataFrame
    ) -> DraftLayer:
        key, rows = self.spec.key, self.read_draft(layer)
        pending_df = self._removals_due(
            semi_join(rows, moved, key), semi_join(existing_df, moved, key)
        )
        with Staged(pending_df, outdated=F.count("_new")) as staged:
            tombstones_df = self._winners(self._conform(staged.rows), self.spec.day)
            if not staged.stats["outdated"]:
                return self._add_files(tombstones_df, layer.name)
            # A layer has one row per key and day, so tombstones must replace stale incoming rows.
            valid_df = join_lookup(rows, tombstones_df, self._order, "left_anti")
            rewritten_layer = self._write(union_by_name([valid_df, tombstones_df]))
        self._own.release(self._folder(layer.name))
        return rewritten_layer

    def _removals_due(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Build tombstones for partitions that contain a key but not its latest version.

        This lets each partition be read independently. `_new` flags the tombstones that replace
        an incoming row from `rows`.
        """
        key = self.spec.key
        day = self.spec.day
        version = self.spec.version
        sort_key = F.struct(*version, ~F.col(REMOVED), day)
        latest_version = F.col("_newest")
        existing_keys_df = existing_df.select(*key, day, *version, REMOVED)
        return (
            union_by_name([rows.withColumn("_new", F.lit(True)), existing_keys_df])
            .withColumn("_newest", F.max(sort_key).over(Window.partitionBy(*key)))
            .filter(F.col(day) != latest_version[day])
            .withColumns(
                {
                    **{name: latest_version[name] for name in version},
                    REMOVED: F.lit(True),
                }
            )
            .drop("_newest")
        )

    def _scan_ids(self, manifest: _Manifest, least: str, greatest: str) -> DataFrame:
        """Scan all row versions in an ID range, skipping directories by their min/max IDs.

        IDs are assigned in order, so few directories match. Each one's bounds are computed once
        per run.
        """
        id_column = F.col(self.spec.key[0])
        ranges = self._id_ranges
        if uncached := _filter_manifest(manifest, lambda entry: entry not in ranges):
            grouped = self._scan(uncached, "layer").groupBy("layer", self.spec.day)
            day_as_string = {self.spec.day: F.col(self.spec.day).cast("string")}
            bounds_df = grouped.agg(F.min(id_column), F.max(id_column))
            bounds = bounds_df.withColumns(day_as_string).collect()
            ranges.update({row[:2]: row[2:] for row in bounds})
        entries = ((layer.name, day) for day in manifest for layer in manifest[day])
        self._id_ranges = {entry: ranges[entry] for entry in entries}
        overlapping = _filter_manifest(
            manifest,
            lambda entry: ranges[entry][0] <= greatest and least <= ranges[entry][1],
        )
        return self._scan(overlapping).filter(id_column.between(least, greatest))

    def _merge_small_layers(self, manifest_version: int, manifest: _Manifest) -> None:
        """Run tiered compaction by upsert count, so that n upserts leave O(log n) layers."""
        tails = {day: layers[-_LAYERS_PER_MERGE:] for day, layers in manifest.items()}
        to_compact = {
            day: tail
            for day, tail in tails.items()
            if len(tail) == _LAYERS_PER_MERGE
            and len({layer.upserts for layer in tail}) == 1
        }
        if to_compact:
            self._merge_small_layers(
                manifest_version + 1,
                self._merge(manifest_version, manifest, to_compact),
            )

    def _merge(
        self, manifest_version: int, before: _Manifest, tails: _Manifest
    ) -> _Manifest:
        name, _ = self._write(self._winners(self._scan(tails), *self._day))
        after = before | {
            day: [
                *before[day][: -len(tail)],
                _Layer(name, sum(layer.upserts for layer in tail)),
            ]
            for day, tail in tails.items()
        }
        self._commit(manifest_version, before, after)
        return after

    def _conform(self, rows: DataFrame) -> DataFrame:
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, F.lit(False))
        rows = rows.select(*self._schema.names)
        # `DataFrame.to` rebuilds arrays element by element, even when their type already matches.
        schema_matches = rows.schema.simpleString() == self._schema.simpleString()
        return rows if schema_matches else rows.to(self._schema)

    def _write(self, rows: DataFrame) -> DraftLayer:
        """Write a new layer, sorted by key for fast lookups, and return its name and partitions."""
        name = uuid.uuid4().hex
        self._own.claim(self._folder(name))
        return self._add_files(rows, name)

    def _add_files(self, rows: DataFrame, name: str) -> DraftLayer:
        """Append `rows` to an uncommitted layer owned by this run."""
        layer_path = self._folder(name)
        if self.spec.key:
            rows = rows.sortWithinPartitions(*self._order)
        writer = rows.write.mode("append").option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.partitionBy(*self._day).parquet(layer_path)
        if not self.spec.day:
            return DraftLayer(name, [_UNDATED])
        days = [
            path.rpartition("=")[2]
            for path in self._subfolders(layer_path, self.spec.day)
        ]
        if not days:
            self._own.release(layer_path)
        return DraftLayer(name, days)

    def _scan(self, manifest: _Manifest, *extra_cols: str) -> DataFrame:
        if not manifest:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        schema = StructType(list(self._schema)).add("layer", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self._folders(manifest)).select(
            *self._schema.names, *extra_cols
        )

    def _folder(self, layer: str, day: str = _UNDATED) -> str:
        return f"{self.path}/layer={layer}" + (f"/{self.spec.day}={day}" if day else "")

    def _folders(self, manifest: _Manifest) -> list[str]:
        return [
            self._folder(layer.name, day) for day in manifest for layer in manifest[day]
        ]

    def _subfolders(self, directory: str, partition_col: str) -> list[str]:
        names = files.list_names(self.spark, directory)
        return [
            f"{directory}/{name}"
            for name in names
            if name.startswith(f"{partition_col}=")
        ]

    def _listed(self, days: Days | None) -> _Manifest:
        manifest = self._manifest()[1]
        if days is None:
            return manifest
        return {day: manifest[day] for day in map(str, days) if day in manifest}

    def _manifest_path(self, manifest_version: int) -> str:
        return f"{self.path}/_manifests/{manifest_version:012d}"

    def _newest_number(self) -> int:
        names = files.list_names(self.spark, f"{self.path}/_manifests")
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _manifest(self) -> tuple[int, _Manifest]:
        manifest_version = self._newest_number()
        if not manifest_version:
            return 0, {}
        raw_manifest = json.loads(
            files.read_text(self.spark, self._manifest_path(manifest_version))
        )
        return manifest_version, {
            day: [_Layer(*layer) for layer in raw_manifest[day]] for day in raw_manifest
        }

    def _commit(
        self, manifest_version: int, before: _Manifest, after: _Manifest
    ) -> None:
        """Commit the next manifest, and delete this run's superseded files past the grace period."""
        if self._newest_number() != manifest_version:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; nothing was changed."
            )
        self._own.create_text(
            self._manifest_path(manifest_version + 1), json.dumps(after)
        )

        old_layers, new_layers = (
            {layer.name for day in m for layer in m[day]} for m in (before, after)
        )
        now = time.monotonic()
        for path in (
            self._manifest_path(manifest_version),
            *map(self._folder, old_layers - new_layers),
        ):
            self._superseded.append((now, path))
        while (
            self._superseded and self._superseded[0][0] <= now - _READER_GRACE_SECONDS
        ):
            self._own.release(self._superseded.popleft()[1])


def store(rows: DataFrame, spec: TableSpec, warehouse: str | None = None) -> Table:
    """Overwrite a table with `rows`. `warehouse` defaults to a new directory on shared storage."""
    spark = rows.sparkSession
    table = Table(spark, warehouse_dir(spark, warehouse), spec)
    table.replace(rows)
    return table
