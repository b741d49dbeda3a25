"""Tables with atomic commits, so that an interrupted job cannot corrupt them.

Every write is a regular Spark write to a new subdirectory, a *commit*, which becomes visible only once Spark has
written its ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted. Writes are therefore atomic,
even on object stores, and a job can replace the same table it is reading.
Concurrent writers to a table are not supported.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.schemas import TEXT, build_schema
from stayledger.session import create_local_df, under_settings
from stayledger.sources.folders import (
    glob_paths,
    literal_path,
    parse_partition_value,
    read_note,
    write_small_file,
)

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_PATCH_MANIFEST = "_patch.json"
_TAG = ".tag="

# Maps a commit name to its active partition directories; an empty list means all of them.
Partitions = dict[str, list[str]]


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the options needed for a lossless round trip.

    ``write_settings`` are session settings that apply only when writing this format.
    """

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_settings: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# For tables with a few large partitions. By default, each task buffers all its rows to sort them by partition. With
# concurrent writers it keeps one file open per partition and buffers at most one compressed row group for each. A task
# that reaches the open writer limit falls back to sorting its remaining rows.
STREAMED_PARQUET = FileFormat(
    "parquet",
    write_options={"parquet.block.size": str(32 << 20)},
    write_settings={"spark.sql.maxConcurrentOutputFileWriters": "64"},
)

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    # Null is written as an empty field and the empty string as "". The reader only distinguishes them if nullValue
    # is some other string, so use a sentinel that no file contains.
    read_options=_CSV_DIALECT | {"multiLine": "true", "nullValue": uuid.uuid4().hex},
)


@dataclass(frozen=True, order=True)
class Commit:
    """A single write to a table. ``label`` is an idempotency key that lets a restarted job detect completed work."""

    number: int
    kind: str
    nonce: str
    label: str

    @classmethod
    def parse(cls, name: str) -> Self:
        """Parse a commit from its ``name``."""
        number, kind, nonce, label = name.split("-", 3)
        return cls(int(number), kind, nonce, label)

    @property
    def name(self) -> str:
        """The partition value of this commit's ``commit=`` directory."""
        return f"{self.number:08d}-{self.kind}-{self.nonce}-{self.label}"


@dataclass(frozen=True)
class Table:
    """A table at ``path``, made up of the latest replace commit and all subsequent appends and patches.

    A patch (partition overwrite) lists all retained partition directories in a manifest, so a read needs only the
    latest manifest. If this table ``follows`` another, a commit becomes visible only once the other table has a
    commit with the same label, which lets a job update both atomically.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    follows: "Table | None" = None

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first, including superseded ones."""
        completed = sorted(
            Commit.parse(_commit_name(marker)) for marker in self._glob("_SUCCESS")
        )
        if not (completed and self.follows):
            return completed
        confirmed_labels = {commit.label for commit in self.follows.history()}
        return [commit for commit in completed if commit.label in confirmed_labels]

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        history = self.history()
        start = max(
            (index for index, commit in enumerate(history) if commit.kind != _APPEND),
            default=0,
        )
        retained = self._kept_by(history[start]) if history else {}
        return [
            commit for commit in history[:start] if commit.name in retained
        ] + history[start:]

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, if any."""
        return next(
            (commit for commit in self.history() if commit.label == label), None
        )

    def written_tags(self, commits: Sequence[Commit] | None = None) -> set[str]:
        """Return the tags of the given commits, or of all completed commits, including superseded ones."""
        names = {
            commit.name for commit in (self.history() if commits is None else commits)
        }
        return {
            parse_partition_value(marker)
            for marker in self._glob(f"{_TAG}*")
            if _commit_name(marker) in names
        }

    def obsolete_paths(self) -> Iterator[str]:
        """Yield the data paths of superseded or incomplete commits and of overwritten partitions.

        Commit markers and manifests are excluded because the history depends on them.
        """
        active = self._partitions(self.commits())
        for path in self._glob("{[^_.]*,_temporary}"):
            if not _is_in_partitions(path, active):
                yield path

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given commits. Later writes do not affect the result."""
        active = self._partitions(self.commits() if commits is None else commits)
        if not active:
            return create_local_df(self.spark, [], self.schema)
        paths = [
            f"{self.path}/commit={name}/{folder}"
            for name in active
            for folder in active[name] or [""]
        ]
        reader = self.spark.read.format(self.file_format.name).schema(
            build_schema(*self.schema, commit=TEXT)
        )
        df = reader.load(
            list(map(literal_path, paths)),
            basePath=self.path,
            **self.file_format.read_options,
        )
        return df.select(self.schema.names)

    def partition_folders(self) -> DataFrame:
        """Return the ``path`` and partition value of each active partition directory, without scanning data."""
        (column,), active = self.partition_by, self._partitions(self.commits())
        paths = [
            path
            for path in self._glob(f"{column}=*")
            if _is_in_partitions(path, active)
        ]
        records = (
            {"path": path, column: parse_partition_value(path) or None}
            for path in paths
        )
        partitions_df = create_local_df(
            self.spark, records, build_schema(path=TEXT, **{column: TEXT})
        )
        return partitions_df.withColumn(
            column, partitions_df[column].cast(self.schema[column].dataType)
        )

    def current_rows_sql(self) -> str:
        """Build a SQL predicate on the partition columns that selects the current snapshot from all commits."""
        active = self._partitions(self.commits())
        full_commits = [name for name, folders in active.items() if not folders]
        keys = [
            f"{name}/{parse_partition_value(folder)}".rstrip("/")
            for name in active
            for folder in active[name]
        ]
        columns = ", ".join(
            f"string({column})" for column in ["commit", *self.partition_by]
        )
        return f"commit IN ({_to_sql_list(full_commits)}) OR concat_ws('/', {columns}) IN ({_to_sql_list(keys)})"

    def replaced_by(self, commit: Commit) -> str:
        """Return a SQL predicate on the partition column that matches the rows ``commit`` overwrote."""
        if commit.kind == _PATCH:
            return self._note(commit)["where"]
        return "TRUE" if commit.kind == _REPLACE else "FALSE"

    def create_if_missing(self) -> None:
        """Create an empty table if none exists."""
        if not self.history():
            self.append(self.read(), "created")

    def append(
        self, rows: DataFrame, label: str = "rows", *, tags: Collection[str] = ()
    ) -> Commit:
        """Append ``rows`` without modifying existing data. ``tags`` identify the units of work this completes."""
        return self._write(rows, self._next(_APPEND, label), tags)

    def replace(
        self,
        rows: DataFrame,
        label: str = "rows",
        *,
        where: str | None = None,
        tags: Collection[str] = (),
    ) -> Commit:
        """Overwrite the whole table, or the partitions matching the SQL predicate ``where``, with ``rows``.

        Readers see the previous snapshot until the write completes.
        """
        commit = self._next(_REPLACE if where is None else _PATCH, label)
        if where is not None:
            manifest = {"where": where, "kept": self._partitions_outside(where)}
            write_small_file(
                self.spark,
                f"{self.folder(commit)}/{_PATCH_MANIFEST}",
                json.dumps(manifest),
            )
        return self._write(rows, commit, tags)

    def folder(self, commit: Commit) -> str:
        """Return the directory that contains the files of ``commit``."""
        return f"{self.path}/commit={commit.name}"

    def _note(self, patch: Commit) -> dict:
        return json.loads(
            read_note(self.spark, f"{self.folder(patch)}/{_PATCH_MANIFEST}")
        )

    def _kept_by(self, commit: Commit) -> Partitions:
        return self._note(commit)["kept"] if commit.kind == _PATCH else {}

    def _partitions(self, commits: Sequence[Commit]) -> Partitions:
        """Return the partitions of ``commits`` that remain active after the latest patch among them."""
        patches = [commit for commit in commits if commit.kind == _PATCH]
        retained = self._kept_by(patches[-1]) if patches else {}
        active = (
            commit
            for commit in commits
            if not patches or commit >= patches[-1] or commit.name in retained
        )
        return {commit.name: retained.get(commit.name, []) for commit in active}

    def _partitions_outside(self, where: str) -> Partitions:
        retained: Partitions = {}
        for path, _ in (
            self.partition_folders().filter(f"({where}) IS NOT TRUE").collect()
        ):
            retained.setdefault(_commit_name(path), []).append(path.rpartition("/")[2])
        return retained

    def _glob(self, pattern: str) -> list[str]:
        return glob_paths(self.spark, self.path, f"commit=*/{pattern}")

    def _next(self, kind: str, label: str) -> Commit:
        number = max((commit.number for commit in self.history()), default=0) + 1
        return Commit(number, kind, uuid.uuid4().hex[:8], label)

    def _write(self, rows: DataFrame, commit: Commit, tags: Collection[str]) -> Commit:
        for tag in tags:
            write_small_file(
                self.spark, f"{self.folder(commit)}/{_TAG}{quote(tag, safe='')}", ""
            )
        with under_settings(
            rows.select(self.schema.names), self.file_format.write_settings
        ) as output_df:
            (
                output_df.write.format(self.file_format.name)
                .mode("append")
                .options(**self.file_format.write_options)
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
                .partitionBy(*self.partition_by)
                .save(self.folder(commit))
            )
        return commit


def _commit_name(entry: str) -> str:
    """Extract the commit name from the parent directory of ``entry``."""
    return parse_partition_value(entry.split("/")[-2])


def _is_in_partitions(entry: str, partitions: Partitions) -> bool:
    folders = partitions.get(_commit_name(entry))
    return folders is not None and (not folders or entry.rpartition("/")[2] in folders)


def _to_sql_list(texts: Sequence[str]) -> str:
    return ", ".join(map(repr, texts)) or "NULL"
