"""Versioned output tables, each stored as a directory of numbered, immutable commits.

    <table>/commit_no=1/write=full-3fa2c9d1/       full snapshot; supersedes all earlier commits
    <table>/commit_no=2/write=since2-9b01e7aa/     incremental commit of appended or upserted rows
    <table>/commit_no=16/write=since2-52c0d4e8/    commits 2 to 16 compacted into one

A commit becomes visible once Spark writes its ``_SUCCESS`` marker. Readers therefore never see a
partial write, interrupted writes are ignored, and a job may read the table that it is about to
modify. No data file is renamed or deleted, so these guarantees also hold on object stores.
Concurrent writers are not supported.

For external readers, a ``_manifest-*.json`` is written to the table directory after every commit.
The manifest whose name sorts last lists the ``format``, ``key`` and current ``folders``.
"""

import json
import logging
import math
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.runtime import estimate_task_count, build_range_filter, is_small
from tillcast.sources import files

log = logging.getLogger(__name__)

# Compaction fan-in: the number of commits merged at each compaction level.
FOLD_SIZE = 16
# Broadcast threshold for replaced keys. The in-memory hash table is several times larger.
MAX_REPLACED_BYTES = 8 << 20

_TOMBSTONE_COLUMN = "is_removed"
_LOCALITY_COLUMN = "near_keys"
# Partition and tombstone columns stored in addition to the table's own schema.
METADATA_COLUMNS = ("commit_no", "write", "part", _TOMBSTONE_COLUMN)
_SUCCESS_MARKER_PATTERN = re.compile(
    r"(commit_no=(\d+)/write=(?:full|since(\d+))-\w+)/_SUCCESS$"
)


class Commit(NamedTuple):
    """A completed write covering commits ``since`` to ``number``. ``since`` is 0 for a full snapshot."""

    number: int
    since: int
    folder: str


class StoredTable:
    """A table on shared storage with atomic commits.

    If ``key`` is set, a commit's rows replace all earlier rows with the same key.

    ``part`` is an integer SQL expression derived from the key, such as a row's day. It is written as a
    regular partition column, so Spark can prune partitions on read.
    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        csv: bool = False,
        partition_by: Sequence[str] = (),
        part: str | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = [f"`{name.replace('`', '``')}`" for name in self.schema.names]
        self.key = list(key)
        self.csv = csv
        self.partition_by = [*partition_by, "part"] if part else list(partition_by)
        self.part = part
        self.compression = compression

    def commits(self) -> list[Commit]:
        """Return the active commits that make up the current snapshot, oldest first."""
        return sorted(self._live_from_newest())

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for cleanup by a retention policy."""
        # List completed commits before active ones, so a concurrent commit is never reported as superseded.
        completed = set(self._finished())
        return sorted(commit.folder for commit in completed - set(self.commits()))

    def last_commit(self) -> int:
        """Return the latest completed commit number, or 0 if there is none."""
        return next((commit.number for commit in self._live_from_newest()), 0)

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``rows``. This is a no-op if ``number`` is already committed."""
        last_number = self.last_commit()
        if (number := number or last_number + 1) > last_number:
            self._write(rows.selectExpr(*self._columns), number, "full")

    def append(
        self,
        rows: DataFrame,
        number: int | None = None,
        removed: DataFrame | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Append or upsert rows, and write tombstones for the keys in ``removed``. See ``replace`` for ``number``.

        Set ``is_clustered`` to skip the rebalance when the rows are already clustered by ``part``.
        """
        last_number = self.last_commit()
        rows = rows.selectExpr(*self._columns)
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*self.key, F.lit(True).alias(_TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        if (number := number or last_number + 1) > last_number:
            self._write(rows, number, f"since{number}", is_clustered)

    def fold(self) -> None:
        """Compact the latest commits into one when due, to limit how many commits readers must scan.

        Each row is rewritten once per compaction level. The base commit, usually the largest, is never rewritten.
        ``written`` cannot distinguish compacted commits, so compact only after its callers have caught up.
        """
        deltas = self.commits()[1:]
        span = 1
        while deltas and deltas[-1].number % (span * FOLD_SIZE) == 0:
            span *= FOLD_SIZE
        selected = [
            commit for commit in deltas if commit.number > deltas[-1].number - span
        ]
        if len(selected) > 1:
            self._write(
                self._newest_rows(self._scan(selected)),
                selected[-1].number,
                f"since{selected[0].since}",
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally pruned to the partitions in which ``near`` has rows.

        Commits made after this call are not visible in the result.
        """
        commits, partition_filter = self.commits(), F.lit(True)
        if self.part and near is not None:
            # Safe to collect: there is at most one partition per calendar day.
            partition_filter = F.col("part").isin(
                [part for (part,) in near.selectExpr(self.part).distinct().collect()]
            )
        base, deltas = commits[:1], commits[1:]
        if not (self.key and deltas):
            return self._shown(self._scan(commits).filter(partition_filter))
        # Anti-join the base commit against the changed keys to keep it out of the deduplication sort.
        base_df, changes_df = (
            self._scan(group).filter(partition_filter) for group in (base, deltas)
        )
        latest_df = self._newest_rows(changes_df) if len(deltas) > 1 else changes_df
        return self._shown(latest_df).union(
            self._shown(self._without(base_df, changes_df.select(*self.key)))
        )

    def read_with_previous(self, value: Column, locality_key: Column) -> DataFrame:
        """Return the current rows with ``commit_no`` and ``previous`` (the prior version's ``value``, or null).

        Requires one row per key, and shuffles each version once. ``locality_key`` must be derived from
        the table key; rows that share it are colocated in the shuffle, which improves compression.
        """
        versions_df = self._scan(self.commits()).withColumn(
            _LOCALITY_COLUMN, locality_key
        )
        version_window = Window.partitionBy(_LOCALITY_COLUMN, *self.key).orderBy(
            "commit_no"
        )
        lagged_df = versions_df.repartition(
            estimate_task_count(versions_df), _LOCALITY_COLUMN
        ).withColumns(
            {
                "previous": F.lag(F.when(F.isnull(_TOMBSTONE_COLUMN), value)).over(
                    version_window
                ),
                "next_commit": F.lead("commit_no").over(version_window),
            }
        )
        current_df = lagged_df.filter(
            F.isnull("next_commit") & F.isnull(_TOMBSTONE_COLUMN)
        )
        return current_df.selectExpr(*self._columns, "commit_no", "previous")

    def written(self, after: int = 0) -> DataFrame:
        """Return the rows from commits later than ``after``, including any that have since been replaced."""
        return self._shown(
            self._scan([commit for commit in self.commits() if commit.number > after])
        )

    def _without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        # Spark estimates from file size, so it would broadcast millions of hourly keys that compress to a few MB.
        can_broadcast = is_small(keys, MAX_REPLACED_BYTES)
        hinted_keys = keys.hint("broadcast" if can_broadcast else "merge")
        if can_broadcast or "times" not in self.key:
            return rows.join(hinted_keys, self.key, "left_anti")
        # Avoid shuffling rows outside the keys' time range, such as all rows before newly appended hours.
        in_range = F.coalesce(build_range_filter(keys, "times"), F.lit(False))
        return rows.filter(~in_range).unionByName(
            rows.filter(in_range).join(hinted_keys, self.key, "left_anti")
        )

    def _shown(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(F.isnull(_TOMBSTONE_COLUMN)) if self.key else rows
        ).selectExpr(*self._columns)

    def _live_from_newest(self) -> Iterator[Commit]:
        """Yield the active commits, newest first, without listing the directories of superseded ones."""
        folders = files.find(self.spark, f"{files.escape_glob(self.path)}/commit_no=*")
        numbers = filter(
            str.isdecimal, (folder.rpartition("=")[2] for folder in folders)
        )
        covered_from = math.inf
        for number in sorted(map(int, numbers), reverse=True):
            if number < covered_from and (completed := self._finished(number)):
                widest_commit = min(completed, key=lambda commit: commit.since)
                covered_from = widest_commit.since
                yield widest_commit

    def _finished(self, commit_no: int | str = "*") -> list[Commit]:
        pattern = (
            f"{files.escape_glob(self.path)}/commit_no={commit_no}/write=*/_SUCCESS"
        )
        commits = []
        for marker in files.find(self.spark, pattern):
            folder, number, since = _SUCCESS_MARKER_PATTERN.search(marker).groups()
            commits.append(
                Commit(int(number), int(since or 0), f"{self.path}/{folder}")
            )
        return commits

    def _write(
        self, rows: DataFrame, number: int, kind: str, is_clustered: bool = False
    ) -> None:
        folder = f"{self.path}/commit_no={number}/write={kind}-{uuid.uuid4().hex[:8]}"
        if self.part:
            rows = rows.withColumn("part", F.expr(self.part))
            rows = rows if is_clustered else rows.hint("rebalance", "part")
        writer = rows.write.partitionBy(*self.partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.csv:
            writer.options(**files.CSV_WRITE_OPTIONS).csv(folder)
        else:
            writer.parquet(folder, compression=self.compression)
        log.info("Committed %s", folder)
        self._write_manifest(number)

    def _write_manifest(self, number: int) -> None:
        folders = [
            commit.folder.removeprefix(f"{self.path}/") for commit in self.commits()
        ]
        manifest = {
            "format": "csv" if self.csv else "parquet",
            "key": self.key,
            "folders": folders,
        }
        # A compaction reuses the number of the last commit it covers, so the timestamp distinguishes the manifests.
        name = f"_manifest-{number:010d}-{time.time_ns()}.json"
        files.write_text_atomically(
            self.spark, f"{self.path}/{name}", json.dumps(manifest)
        )

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        if self.key:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("commit_no"))
            rows = rows.withColumn("age", F.rank().over(newest_first)).filter("age = 1")
        return rows.selectExpr(
            *self._columns, *([_TOMBSTONE_COLUMN] if self.key else [])
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit_no", "long")
        if self.key:
            schema.add(_TOMBSTONE_COLUMN, "boolean")
        if self.part:
            schema.add("part", "long")
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        folders = [files.escape_glob(commit.folder) for commit in commits]
        if self.csv:
            return reader.options(**files.csv_read_options(self.schema)).csv(folders)
        return reader.parquet(*folders)


def overwrite_table(
    rows: DataFrame, path: str, csv: bool = False, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Overwrite the table at ``path`` with ``rows``."""
    table = StoredTable(
        rows.sparkSession, path, rows.schema, csv=csv, partition_by=partition_by
    )
    table.replace(rows)
    return table
