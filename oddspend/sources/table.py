"""A file-based table with atomic, idempotent writes.

Spark's ``overwrite`` mode deletes the old files first, and its ``append`` mode duplicates a retried batch.
Here every write goes to a new numbered directory (a part) and is committed only once its manifest exists, so
a failed job never corrupts existing data. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from oddspend.operators.relational import top_n_per_group, literal_table
from oddspend.session import run_concurrently
from oddspend.sources import files
from oddspend.sources.scratch import eager_shuffle_cleanup

_PART_COLUMN = "table_part"
_MANIFEST_NAME_PATTERN = re.compile(
    r"(?P<part>(?P<number>\d+)-(?P<kind>whole|added|since\d+)-(?P<batch>[\w.]*)-\w+)\.json"
)
_UPSERTS_BETWEEN_COMPACTIONS = 32

_folders_of_this_run: set[str] = set()


@dataclass(frozen=True)
class _Part:
    name: str
    number: int
    kind: str
    batch: str

    @property
    def replaces_from(self) -> int:
        """The part number from which this part supersedes all earlier parts, inclusive."""
        return (
            self.number
            if self.kind == "added"
            else 0 if self.kind == "whole" else int(self.kind[len("since") :])
        )


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``.

    With ``keys``, :meth:`add` is a merge-on-read upsert: it writes only the changed rows, and each replaces
    the stored row with the same key. A write may specify a ``batch`` name; an already committed batch is
    skipped. With ``schema``, a table that has never been written reads as an empty DataFrame.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    schema: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return bool(self._parts())

    def has(self, batch: str) -> bool:
        return any(part.batch == batch for part in self._parts())

    def replace(self, df: DataFrame, batch: str = "") -> Table:
        """Overwrite the table with ``df``."""
        return self if batch and self.has(batch) else self._write(df, "whole", batch)

    def add(self, df: DataFrame, batch: str = "") -> Table:
        """Append ``df``, or upsert it if the table has keys. Keys must be unique in ``df`` and not null."""
        if batch and self.has(batch):
            return self
        if self.keys and len(self._live()) > _UPSERTS_BETWEEN_COMPACTIONS:
            self.compact()
        return self._write(df, "added", batch)

    def compact(self) -> Table:
        """Rewrite the current snapshot as a single part."""
        return self.replace(self.read())

    def tidy(self) -> None:
        """Vacuum and compact an incrementally written table to keep its part count logarithmic in its row count.

        In a table without keys, parts are merged starting from the oldest one that is no larger than all newer
        parts combined. Parts written by this run and superseded before this call are deleted along with their
        manifests. This drops their commit records, so call it only when no committed batch can be retried.
        """
        for part in set(self._parts()) - set(active_parts := self._live()):
            if (folder := self._folder(part.name)) in _folders_of_this_run:
                _folders_of_this_run.remove(folder)
                for stale_path in (self._manifest_path(part.name), folder):
                    fs, hadoop_path = files.get_fs_and_path(self.spark, stale_path)
                    fs.delete(hadoop_path, True)
        row_offsets = [
            0,
            *(self._manifest(part)["stored_rows"] for part in active_parts),
        ]
        merge_starts = [
            i
            for i in range(len(active_parts) - 1)
            if 2 * row_offsets[i + 1] <= row_offsets[i] + row_offsets[-1]
        ]
        if merge_starts and not self.keys:
            to_merge = active_parts[merge_starts[0] :]
            self._write(
                self._scan(to_merge).drop(_PART_COLUMN).hint("rebalance"),
                f"since{to_merge[0].replaces_from}",
                "",
            )

    def read(self, without: str | None = None) -> DataFrame:
        """Read the current snapshot. A retried batch passes its name as ``without`` to exclude its own writes."""
        active_parts = self._live(without)
        if not active_parts:
            if self.schema is None:
                raise FileNotFoundError(f"No table is stored in {self.path}")
            return literal_table(self.spark, [], self.schema)
        if not self.keys or len(active_parts) == 1:
            return self._scan(active_parts).drop(_PART_COLUMN)
        base = self._scan(active_parts[:1])
        changes = self._scan(active_parts[1:])
        unchanged = base.join(changes.select(*self.keys), list(self.keys), "left_anti")
        return (
            top_n_per_group(changes, self.keys, [desc(_PART_COLUMN)])
            .unionByName(unchanged)
            .drop(_PART_COLUMN)
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self._scan([part for part in self._parts() if part.batch == batch]).drop(
            _PART_COLUMN
        )

    def count(self) -> int:
        active_parts = self._live()
        return (
            self.read().count()
            if self.keys and len(active_parts) > 1
            else self._stored_rows(active_parts)
        )

    def count_batch(self, batch: str) -> int:
        return sum(
            self._manifest(part)["rows"]
            for part in self._parts()
            if part.batch == batch
        )

    def folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return [self._folder(part.name) for part in self._live()]

    def superseded(self) -> list[str]:
        """Return the directories of superseded parts, which a retention policy may delete once no job reads them."""
        active_parts = set(self._live())
        return [
            self._folder(part.name)
            for part in self._parts()
            if part not in active_parts
        ]

    def _folder(self, name: str) -> str:
        return f"{self.path}/{_PART_COLUMN}={name}"

    def _parts(self) -> list[_Part]:
        matches = map(
            _MANIFEST_NAME_PATTERN.fullmatch,
            files.list_names(self.spark, f"{self.path}/_manifests"),
        )
        return [
            _Part(match["part"], int(match["number"]), match["kind"], match["batch"])
            for match in matches
            if match
        ]

    def _live(self, without: str | None = None) -> list[_Part]:
        active_parts: list[_Part] = []
        for part in self._parts():
            if not without or part.batch != without:
                while active_parts and active_parts[-1].number >= part.replaces_from:
                    active_parts.pop()
                active_parts.append(part)
        return active_parts

    def _manifest(self, part: _Part) -> dict:
        return files.read_json(self.spark, self._manifest_path(part.name))

    def _manifest_path(self, name: str) -> str:
        return f"{self.path}/_manifests/{name}.json"

    def _stored_rows(self, parts: Sequence[_Part]) -> int:
        return self._manifest(parts[-1])["stored_rows"] if parts else 0

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType.fromJson(self._manifest(parts[-1])["schema"]).add(
            _PART_COLUMN, "string"
        )
        reader = (
            self.spark.read.format(self.format)
            .schema(schema)
            .options(basePath=self.path, **self.options)
        )
        return reader.load(
            [files.literal(self._folder(part.name)) for part in parts]
        ).select(*schema.names)

    def _write(self, df: DataFrame, kind: str, batch: str) -> Table:
        if not re.fullmatch(r"[\w.]*", batch, re.ASCII):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_' and '.': {batch!r}"
            )
        parts = self._parts()
        name = f"{parts[-1].number + 1 if parts else 0:010d}-{kind}-{batch}-{uuid.uuid4().hex[:8]}"
        if self.partition_by:
            # Rebalance to write few files per partition value while still splitting skewed partitions.
            df = df.hint("rebalance", *self.partition_by)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.format(
            self.format
        )
        with eager_shuffle_cleanup(df.sparkSession):
            writer.options(**self.options).partitionBy(*self.partition_by).save(
                self._folder(name)
            )

        written_rows = observation.get.get("rows", 0)
        previous_rows = 0 if kind == "whole" else self._stored_rows(parts)
        stored_rows = (
            previous_rows if kind.startswith("since") else previous_rows + written_rows
        )
        manifest = {
            "rows": written_rows,
            "stored_rows": stored_rows,
            "schema": df.schema.jsonValue(),
        }
        files.write_json(self.spark, self._manifest_path(name), manifest)
        _folders_of_this_run.add(self._folder(name))
        return self


def add_to_tables(*writes: tuple[Table, DataFrame], batch: str = "") -> None:
    """Append or upsert to several tables concurrently."""
    run_concurrently(
        writes[0][0].spark, *(partial(table.add, df, batch) for table, df in writes)
    )
