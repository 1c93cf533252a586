"""Parquet tables with atomic commits.

Spark writes each change to a new folder. A small JSON commit then lists the folders that make
up the table. Nothing is overwritten or deleted, so a job that fails midway leaves the last
committed snapshot readable, and a job may replace a table with rows computed from that same table.
The folders are hidden from plain Parquet readers, which would mix snapshots. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import fits_broadcast
from starmart.sources.filesystem import Location
from starmart.sources.scratch import create_scratch_folder

# A table or partition with more folders than this is worth compacting.
FOLDER_LIMIT = 24

# High-compression codec for wide text tables that are rewritten often, since all old snapshots stay on disk.
DENSE_CODEC = "zstd"

# Number of hash buckets in a new keyed table. Defaults to one per cluster core.
BUCKETS_SETTING = "spark.starmart.buckets"

_STATES_DIR = "_states"
_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot.

    ``schema`` is None while the table does not exist. ``folders`` maps each folder to the version that
    added it, or to 0 if it was written by compaction or a full overwrite. ``cursor`` lets a writer
    record which input the table reflects. ``highest_id`` is the high-water mark: the largest id that
    the table has ever held.
    """

    version: int = 0
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    cursor: int = 0
    highest_id: int = 0


class Table:
    """A versioned Parquet table stored at ``path``.

    ``partition_by`` is an integer SQL expression, fixed at table creation; writes create one folder per
    value. ``id_column`` is the column tracked by ``highest_id``. ``codec`` is the compression codec for
    new files and defaults to the session's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        id_column: str | None = None,
        codec: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._id_column = id_column
        self._codec = codec
        self._commits = Location(spark, f"{path}/_commits")
        self._last_seen: Commit | None = None

    def head(self) -> Commit:
        """Return the latest commit. The commit log is listed once; later calls only probe for newer versions."""
        head = self._last_seen or self._listed_head()
        while (next_commit_file := self._commit_file(head.version + 1)).exists():
            head = _read_commit(next_commit_file)
        self._last_seen = head
        return head

    def exists(self) -> bool:
        return self.head().schema is not None

    def reflects(self, cursor: int | None) -> bool:
        """Return whether the table exists and its committed cursor equals ``cursor``."""
        return self.exists() and self.head().cursor == cursor

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        head = self.head()
        return self._read(head, head.folders)

    def partitions_of(self, rows: DataFrame) -> list[int | None]:
        """Collect the distinct partition values of ``rows``. The result is no larger than a commit's folder list."""
        return [
            value
            for (value,) in rows.selectExpr(self._partitioning(self.head()))
            .distinct()
            .collect()
        ]

    def read_partitions(self, partition_values: Iterable[int | None]) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        head = self.head()
        selected_partitions = set(partition_values)
        return self._read(
            head,
            [
                folder
                for folder in head.folders
                if _parse_partition_value(folder) in selected_partitions
            ],
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition value to write fewer files. Large partitions are split across tasks."""
        if partition_by := self._partitioning(self.head()):
            return (
                rows.withColumn(_PARTITION_COLUMN, F.expr(partition_by))
                .hint("rebalance", _PARTITION_COLUMN)
                .drop(_PARTITION_COLUMN)
            )
        return rows

    def arranged(
        self, rows: DataFrame, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Prepare ``rows`` for a bulk load, applying ``clustered`` unless the input is large and spans few partitions.

        In that case each task can write its own file to every partition, which avoids a full shuffle.
        If ``rows`` is expensive to compute, pass the stored data that its keys come from as ``source_df``.
        """
        source_df = rows if source_df is None else source_df
        if not self._partitioning(self.head()) or fits_broadcast(source_df):
            return self.clustered(rows)
        return (
            rows
            if len(self.partitions_of(source_df)) <= FOLDER_LIMIT
            else self.clustered(rows)
        )

    def added_since(self, version: int) -> tuple[DataFrame, int]:
        """Return the rows in folders added after ``version``, along with the current version."""
        head = self.head()
        return (
            self._read(
                head,
                [
                    folder
                    for folder, added_version in head.folders.items()
                    if added_version > version
                ],
            ),
            head.version,
        )

    def create_if_absent(self, schema: StructType | str) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        head = self.head()
        if head.schema is None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(
                head, schema=parsed_schema.jsonValue(), partition_by=self._partition_by
            )
        return head.schema is None

    def replace(
        self, rows: DataFrame, cursor: int | None = None, highest_id: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot. Pass ``highest_id`` if already known."""
        self._write(self.head(), rows, kept={}, cursor=cursor, highest_id=highest_id)
        return self.read()

    def append(self, rows: DataFrame, highest_id: int | None = None) -> None:
        """Append ``rows``, which must contain the table's columns."""
        head = self.head()
        self._write(
            head,
            _conform_to_schema(rows, head),
            kept=head.folders,
            highest_id=highest_id,
            is_addition=True,
        )

    def replace_partitions(
        self,
        partition_values: Iterable[int | None],
        rows: DataFrame,
        cursor: int | None = None,
    ) -> None:
        """Truncate the given partitions and append ``rows`` in one commit. All other partitions keep their files."""
        head = self.head()
        replaced_partitions = set(partition_values)
        retained_folders = {
            folder: added_version
            for folder, added_version in head.folders.items()
            if _parse_partition_value(folder) not in replaced_partitions
        }
        self._write(
            head,
            _conform_to_schema(rows, head),
            kept=retained_folders,
            cursor=cursor,
            is_addition=True,
        )

    def compact(self, folder_limit: int = FOLDER_LIMIT) -> None:
        """Compact the folders left by many small appends to the table or one of its partitions.

        Compacted folders count toward ``folder_limit`` separately from appended ones, so most rewrites are small.
        """
        head = self.head()
        group_by_folder = {
            folder: (_parse_partition_value(folder), added_version > 0)
            for folder, added_version in head.folders.items()
        }
        folder_counts = Counter(group_by_folder.values())
        folders_to_compact = [
            folder
            for folder, group in group_by_folder.items()
            if folder_counts[group] > folder_limit
        ]
        if folders_to_compact:
            retained_folders = {
                folder: head.folders[folder]
                for folder in head.folders.keys() - folders_to_compact
            }
            df = self._read(head, folders_to_compact)
            compacted_df = (
                self.clustered(df) if head.partition_by else df.hint("rebalance")
            )
            self._write(
                head, compacted_df, kept=retained_folders, highest_id=head.highest_id
            )

    def drop(self) -> None:
        """Mark the table as dropped if it exists. This resets its id high-water mark."""
        head = self.head()
        if head.schema is not None:
            self._commit(Commit(head.version))

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, for a retention job to delete once no reader or writer uses them."""
        states_dir = Location(self.spark, self.path) / _STATES_DIR
        used = self.head().folders
        unused = []
        partly_used = {folder.partition("/")[0] for folder in used} - used.keys()
        for write_folder in states_dir.names():
            candidates = (
                self._partition_folders(write_folder)
                if write_folder in partly_used
                else [write_folder]
            )
            unused += [
                f"{states_dir}/{folder}" for folder in candidates if folder not in used
            ]
        return unused

    def _listed_head(self) -> Commit:
        name = self._commits.last_name()
        if name and not name.startswith("."):
            return _read_commit(self._commits / name)
        if any(
            not entry.startswith(("_", "."))
            for entry in Location(self.spark, self.path).names()
        ):
            raise FileExistsError(
                f"{self.path} holds files that are no table of this library"
            )
        return Commit()

    def _partitioning(self, head: Commit) -> str | None:
        return self._partition_by if head.schema is None else head.partition_by

    def _partition_folders(self, write_folder: str) -> list[str]:
        names = Location(
            self.spark, f"{self.path}/{_STATES_DIR}/{write_folder}"
        ).names()
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _read(self, head: Commit, folders: Iterable[str]) -> DataFrame:
        if head.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(head.schema)
        if paths := [f"{self.path}/{_STATES_DIR}/{folder}" for folder in folders]:
            return self.spark.read.schema(schema).parquet(*paths)
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _write(
        self,
        head: Commit,
        rows: DataFrame,
        kept: dict[str, int],
        cursor: int | None = None,
        highest_id: int | None = None,
        is_addition: bool = False,
    ) -> None:
        write_folder = f"{head.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        partition_by = self._partitioning(head)
        output_path = f"{self.path}/{_STATES_DIR}/{write_folder}"
        if partition_by:
            output_df = rows.withColumn(_PARTITION_COLUMN, F.expr(partition_by))
            output_df.write.parquet(
                output_path, partitionBy=_PARTITION_COLUMN, compression=self._codec
            )
        else:
            rows.write.parquet(output_path, compression=self._codec)
        new_folders = (
            self._partition_folders(write_folder) if partition_by else [write_folder]
        )
        if self._id_column and highest_id is None:
            highest_id = (
                self.spark.read.schema(rows.schema)
                .parquet(output_path)
                .agg(F.max(self._id_column))
                .first()[0]
            )
        self._commit(
            head,
            schema=rows.schema.jsonValue(),
            folders=kept
            | dict.fromkeys(new_folders, head.version + 1 if is_addition else 0),
            partition_by=partition_by,
            cursor=head.cursor if cursor is None else cursor,
            highest_id=max(head.highest_id, highest_id or 0),
        )

    def _commit(self, head: Commit, **changes) -> None:
        commit = replace(head, version=head.version + 1, **changes)
        temp_file = self._commits / f".{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(commit)))
        temp_file.move_to(self._commit_file(commit.version))
        self._last_seen = commit

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"


def output_table(
    spark: SparkSession,
    location: str | None,
    name: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> Table:
    """Return the table ``name`` in ``location``, or in a new scratch folder when no location is given."""
    return Table(
        spark,
        f"{location or create_scratch_folder(spark, 'output')}/{name}",
        partition_by,
        codec=codec,
    )


def bucket_count(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BUCKETS_SETTING, None) or spark.sparkContext.defaultParallelism
    )


def hash_bucket_expr(spark: SparkSession, column: str) -> str:
    """Return a ``partition_by`` expression that hash-partitions rows by ``column``."""
    return f"pmod(xxhash64({column}), {bucket_count(spark)})"


def _read_commit(file: Location) -> Commit:
    return Commit(**json.loads(file.read_text()))


def _parse_partition_value(folder: str) -> int | None:
    value = folder.partition(f"/{_PARTITION_COLUMN}=")[2]
    return None if value in ("", _NULL_PARTITION) else int(value)


def _conform_to_schema(rows: DataFrame, head: Commit) -> DataFrame:
    if head.schema is None:
        return rows
    schema = StructType.fromJson(head.schema)
    rows = rows.select(schema.names)
    if rows.schema.simpleString() != schema.simpleString():
        raise TypeError(
            f"cannot add {rows.schema.simpleString()} to a table of {schema.simpleString()}"
        )
    return rows
