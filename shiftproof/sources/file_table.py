"""File-based target table with atomic writes."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from posixpath import dirname
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from shiftproof.functions.times import MICROSECOND_OPTIONS
from shiftproof.operators.merge import (
    INSERTED,
    KEPT,
    ROW_ACTION,
    find_added_fields,
    repartition_by_key_range,
    find_matched_rows,
    merged_rows,
)
from shiftproof.operators.shapes import collect_as_literal, create_empty_df
from shiftproof.sources.interfaces import CommitMetadata, RowCounts
from shiftproof.sources.storage import Journal, Location

# Maps paths to sizes in bytes. A path with a trailing slash covers all files in that directory, so
# a write of any size is a single entry until a merge replaces some of its files.
Files = Mapping[str, int]

# Finding the files that contain a key costs about as much as rewriting this many bytes.
_BYTES_PER_KEY_THRESHOLD = 256


@dataclass(frozen=True)
class _Snapshot:
    """A table version: its schema, the files it inherited and the files it wrote."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    inherited: Files = field(default_factory=dict)
    written: Files = field(default_factory=dict)
    note: CommitMetadata = None
    inherited_rows: int | None = None

    @property
    def files(self) -> Files:
        return {**self.inherited, **self.written}

    def schema_with(self, incoming_schema: StructType) -> StructType:
        """Return the schema merged with `incoming_schema`, keeping existing files readable."""
        incoming = {col.name.lower(): col for col in incoming_schema}
        merged = [
            _merge_schemas(col, incoming.get(col.name.lower(), col))
            for col in self.schema
        ]
        return StructType(
            [*merged, *find_added_fields(self.schema, incoming_schema)]
        ).toNullable()


class FileTable:
    """A `Target` backed by a directory of files.

    Spark cannot merge into plain files, and overwrite mode clears a directory before writing. Each
    write therefore adds new files alongside the old ones, then commits a snapshot listing the
    table's files. An interrupted write commits nothing and needs no cleanup.
    """

    # Up to this size, a full rewrite is faster than finding the files affected by a merge.
    small_table_bytes = 32 * 2**20

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self._data = Location(spark, f"{path}/data")
        self._versions = Journal(Location(spark, f"{path}/versions"))
        self._counts = Location(spark, f"{path}/counts")
        self._format = file_format

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._current().number > 0

    @property
    def schema(self) -> StructType:
        """The table schema, empty if the table does not exist."""
        return self._current().schema

    @property
    def note(self) -> CommitMetadata:
        """The most recently recorded commit metadata."""
        return self._current().note

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        snapshot = self._existing()
        return self._scan(snapshot.schema, snapshot.files)

    def read_with_actions(self, action_col: str = "row_action") -> DataFrame:
        """Read the table, tagging each row as inserted, updated or kept by the last write."""
        return self._scan_with_actions(self._existing()).withColumnRenamed(
            ROW_ACTION, action_col
        )

    def row_counts(self) -> RowCounts:
        """Count rows from the data files, so task retries cannot double-count them.

        Counts are cached per snapshot, so after the next write only the changed files are scanned.
        """
        snapshot = self._existing()
        if counts := self._counted(snapshot):
            return counts
        uncounted = (
            snapshot
            if snapshot.inherited_rows is None
            else replace(snapshot, inherited={})
        )
        total = F.count("*") + (snapshot.inherited_rows or 0)
        inserted = F.count_if(F.col(ROW_ACTION) == INSERTED)
        counts = RowCounts(
            *self._scan_with_actions(uncounted).agg(total, inserted).first()
        )
        self._counts.create_json(f"{snapshot.number}.json", [counts._asdict()])
        return counts

    def create(self, schema: StructType) -> None:
        """Create the table or add any missing columns, leaving existing rows unchanged."""
        snapshot = self._current()
        merged_schema = snapshot.schema_with(schema)
        if len(merged_schema) > len(snapshot.schema):
            self._publish(
                replace(self._keeping(snapshot, snapshot.files), schema=merged_schema)
            )

    def clone(self, path: str) -> None:
        """Replace this table with a shallow clone of the plain-file table at `path`.

        Writes never modify existing files, so the source is unaffected, but it must stay in place.
        Partitioned tables are deep-copied because their files lack the partition columns.
        """
        source_df = self.spark.read.load(path, self._format)
        files = Location(self.spark, path).files()
        if len(files) == len(source_df.inputFiles()):
            self._publish(
                _Snapshot(
                    self._current().number, source_df.schema, files, note=self.note
                )
            )
        else:
            self.replace(source_df)

    def replace(self, rows: DataFrame, note: CommitMetadata = None) -> None:
        """Overwrite the table's contents with `rows`."""
        base = self._keeping(self._current(), {})
        self._write(base, rows.withColumn(ROW_ACTION, F.lit(INSERTED)), note)

    def append(self, rows: DataFrame, note: CommitMetadata = None) -> None:
        """Append `rows` without reading or rewriting existing data."""
        snapshot = self._current()
        base = self._keeping(snapshot, snapshot.files)
        self._write(base, rows.withColumn(ROW_ACTION, F.lit(INSERTED)), note)

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        note: CommitMetadata = None,
        batch_rows: int | None = None,
        *,
        newer_by: Sequence[str] = (),
        retain: Column | bool = True,
    ) -> None:
        """Upsert a batch that has one row per key, rewriting only the affected files.

        With `newer_by`, a row is only updated if the incoming row is greater in those columns.
        Merged rows that fail the `retain` predicate are deleted or never inserted. Large tables are
        range-partitioned by key, so a later batch of nearby keys touches few files.
        """
        snapshot = self._current()
        touched, untouched = snapshot.files, {}
        if self._is_large(touched):
            batch_rows = batch.count() if batch_rows is None else batch_rows
            if batch_rows * _BYTES_PER_KEY_THRESHOLD <= sum(touched.values()):
                touched, untouched = self._split(
                    touched, self._holding(snapshot, batch, keys, batch_rows)
                )
        if touched:
            target_df = self._scan(snapshot.schema_with(batch.schema), touched)
            row_count_hint = batch_rows if self._is_large(touched) else None
            merged_df = merged_rows(target_df, batch, keys, newer_by, row_count_hint)
        else:
            merged_df = batch.withColumn(ROW_ACTION, F.lit(INSERTED))
        merged_df = merged_df.filter(F.lit(retain))
        if self._is_large(
            snapshot.files, more_bytes=(batch_rows or 0) * _BYTES_PER_KEY_THRESHOLD
        ):
            merged_df = repartition_by_key_range(merged_df, keys)
        self._write(self._keeping(snapshot, untouched, touched), merged_df, note)

    def superseded_files(self) -> list[str]:
        """Return the data files that the current snapshot does not reference.

        They are safe to delete when no write is in progress and no reader uses an older snapshot.
        """
        in_use = self._current().files
        paths = (
            path
            for write_dir in self._data.names()
            for path in (self._data / write_dir).files()
        )
        return [
            path
            for path in paths
            if path not in in_use and f"{dirname(path)}/" not in in_use
        ]

    def _is_large(self, files: Files, more_bytes: int = 0) -> bool:
        return sum(files.values()) + more_bytes > self.small_table_bytes

    def _counted(self, snapshot: _Snapshot) -> RowCounts | None:
        counts_file = self._counts / f"{snapshot.number}.json"
        return RowCounts(**counts_file.read_json()) if counts_file.exists() else None

    def _keeping(
        self, snapshot: _Snapshot, retained: Files, removed: Collection[str] = ()
    ) -> _Snapshot:
        """Build the base for the next snapshot: retained files and their row count, if known."""
        row_count = None if retained else 0
        if retained and (counts := self._counted(snapshot)):
            row_count = counts.total - (
                self._scan(snapshot.schema, removed).count() if removed else 0
            )
        return replace(
            snapshot, inherited=retained, written={}, inherited_rows=row_count
        )

    def _holding(
        self,
        snapshot: _Snapshot,
        batch: DataFrame,
        keys: Sequence[str],
        batch_rows: int,
    ) -> set[str]:
        """Return the files containing any of the batch's keys, as <directory name>/<file name>.

        Files outside the batch's key range are skipped using their statistics.
        """
        min_key, max_key = (
            collect_as_literal(batch.agg(agg_fn(keys[0]))) for agg_fn in (F.min, F.max)
        )
        file_col = F.substring_index("_metadata.file_path", "/", -2).alias("_file")
        target_keys_df = self._scan(snapshot.schema, snapshot.files).select(
            *keys, file_col
        )
        in_range_df = target_keys_df.filter(
            F.col(keys[0]).between(F.lit(min_key), F.lit(max_key))
        )
        files_df = (
            find_matched_rows(in_range_df, batch, keys, batch_rows)
            .select("_file")
            .distinct()
        )
        return {unquote(name) for (name,) in files_df.collect()}

    def _split(self, files: Files, names: set[str]) -> tuple[Files, Files]:
        """Split `files` into those in `names` and the rest, listing only affected directories."""
        dirs, expanded = {f"{dirname(name)}/" for name in names}, {}
        for path, size in files.items():
            expanded |= (
                Location(self.spark, path).files()
                if _relative_file_path(path) in dirs
                else {path: size}
            )
        matched = {
            path: size
            for path, size in expanded.items()
            if _relative_file_path(path) in names
        }
        if missing := names.difference(map(_relative_file_path, matched)):
            raise FileNotFoundError(
                f"Rows came from files that the table does not list: {missing}"
            )
        return matched, {
            path: size for path, size in expanded.items() if path not in matched
        }

    def _write(self, base: _Snapshot, rows: DataFrame, note: CommitMetadata) -> None:
        schema = base.schema_with(rows.drop(ROW_ACTION).schema)
        write_dir = self._data / uuid4().hex
        rows.write.options(**MICROSECOND_OPTIONS).save(write_dir.path, self._format)
        written = write_dir.as_folder()
        self._publish(
            replace(base, schema=schema, written=written, note=note or base.note)
        )

    def _publish(self, snapshot: _Snapshot) -> None:
        """Commit `snapshot` as the next version. Its `number` must still be that of its parent."""
        entry = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        self._versions.append(entry, after=entry.pop("number"))

    def _scan_with_actions(self, snapshot: _Snapshot) -> DataFrame:
        schema = StructType([*snapshot.schema, StructField(ROW_ACTION, StringType())])
        inherited_df = self._scan(snapshot.schema, snapshot.inherited).withColumn(
            ROW_ACTION, F.lit(KEPT)
        )
        return inherited_df.union(self._scan(schema, snapshot.written))

    def _scan(self, schema: StructType, files: Collection[str]) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            sorted(files), self._format, schema, **MICROSECOND_OPTIONS
        )

    def _current(self) -> _Snapshot:
        version, entry = self._versions.latest()
        if entry is None:
            return _Snapshot()
        return _Snapshot(
            version, **{**entry, "schema": StructType.fromJson(entry["schema"])}
        )

    def _existing(self) -> _Snapshot:
        snapshot = self._current()
        if not snapshot.number:
            raise FileNotFoundError(f"No table has been written to {self._data.path}")
        return snapshot


def _merge_schemas(existing: StructField, incoming: StructField) -> StructField:
    """Merge two definitions of a column, allowing only decimal precision to widen.

    Existing files are not rewritten, so any other type change is rejected.
    """
    old, new = existing.dataType, incoming.dataType
    if (
        isinstance(old, DecimalType)
        and isinstance(new, DecimalType)
        and old.scale == new.scale
    ):
        return StructField(
            existing.name, max(old, new, key=lambda dtype: dtype.precision)
        )
    if (old_type_name := old.simpleString()) != (new_type_name := new.simpleString()):
        raise ValueError(
            f"Column {incoming.name} is {old_type_name} in the target, not {new_type_name}"
        )
    return existing


def _relative_file_path(path: str) -> str:
    return "/".join(path.split("/")[-2:])
