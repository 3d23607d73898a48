"""Versioned output folders with atomic commits.

A job's outputs (tables, models, settings) are written to new paths under ``data/`` and committed
together by writing a small manifest to ``versions/<n>.json``. A failed job therefore leaves the
previous version readable, a rerun replaces all outputs atomically, and readers always see a
consistent snapshot. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termweave.session import run_concurrently
from termweave.sources import files
from termweave.sources.scratch import write_measured

Output = DataFrame | dict | MLWritable

# Compaction threshold that bounds the number of parts per table, since streams append indefinitely.
MAX_PARTS = 32


@dataclass(frozen=True)
class Store:
    """A snapshot of an output folder; version 0 is the state before the first commit.

    :meth:`replace` and :meth:`append` write their files eagerly and return a draft, which can be read
    and validated like a committed version. It is not visible to other readers until :meth:`commit`.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    outputs: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def paths(self, name: str) -> list[str]:
        """Return an output's paths. A table that has been appended to can have several."""
        return [f"{self.folder}/{part}" for part in self._entry(name)["parts"]]

    def is_table(self, name: str) -> bool:
        return "schema" in self._entry(name)

    def table(self, name: str) -> DataFrame:
        return self._read(name, self._entry(name)["parts"])

    def row_count(self, name: str) -> int:
        """Return a table's row count, as recorded at write time."""
        return sum(self._entry(name)["parts"].values())

    def document(self, name: str) -> dict:
        return files.read_json(self.spark, self.paths(name)[0])

    def replace(self, **outputs: Output) -> Store:
        """Return a draft with the given tables, JSON documents or MLlib models added or replaced by name."""
        return dataclasses.replace(
            self, outputs=self.outputs | self._write_all(outputs)
        )

    def append(self, **tables: DataFrame) -> Store:
        """Return a draft with rows appended to the named tables, creating any that do not exist."""
        entries = self._write_all(tables)
        for name in entries.keys() & self.outputs.keys():
            new_parts = {
                part: n_rows
                for part, n_rows in entries[name]["parts"].items()
                if n_rows
            }
            entries[name] = {
                **self.outputs[name],
                "parts": self._bounded_parts(name) | new_parts,
            }
        return dataclasses.replace(self, outputs=self.outputs | entries)

    def without(self, name: str) -> Store:
        """Return a draft with the named output removed from the manifest."""
        return dataclasses.replace(
            self,
            outputs={key: entry for key, entry in self.outputs.items() if key != name},
        )

    def note(self, **notes: object) -> Store:
        """Return a draft with small JSON metadata values stored inline in the manifest."""
        return dataclasses.replace(self, notes=self.notes | notes)

    def commit(self) -> Store:
        """Commit this draft as the folder's current version."""
        manifest = {"outputs": self.outputs, "notes": self.notes}
        files.create_json(
            self.spark, _manifest_path(self.folder, self.version + 1), manifest
        )
        return dataclasses.replace(self, version=self.version + 1)

    def _entry(self, name: str) -> dict:
        if name not in self.outputs:
            raise FileNotFoundError(f"{self.folder} holds no output named {name!r}")
        return self.outputs[name]

    def _bounded_parts(self, name: str) -> dict[str, int]:
        """Return a table's parts, compacting the smaller half into one when the count reaches ``MAX_PARTS``."""
        parts = self._entry(name)["parts"]
        if len(parts) < MAX_PARTS:
            return parts
        smallest_parts = sorted(parts, key=parts.get)[: len(parts) // 2 + 1]
        compacted = self._write(name, self._read(name, smallest_parts))["parts"]
        return {
            part: n_rows for part, n_rows in parts.items() if part not in smallest_parts
        } | compacted

    def _read(self, name: str, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(name)["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _write_all(self, outputs: dict[str, Output]) -> dict[str, dict]:
        return dict(
            zip(
                outputs,
                run_concurrently(
                    self.spark, lambda item: self._write(*item), outputs.items()
                ),
            )
        )

    def _write(self, name: str, content: Output) -> dict:
        part = f"data/{name}-{self.version + 1}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{part}"
        if isinstance(content, DataFrame):
            n_rows = write_measured(content, path)[1]["n_rows"]
            return {"parts": {part: n_rows}, "schema": content.schema.jsonValue()}
        if isinstance(content, dict):
            files.create_json(self.spark, path, content)
        else:
            content.save(path)
        return {"parts": {part: 0}}


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:010d}.json"


def _latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search, which relies on version numbers being contiguous."""
    latest, step = 0, 1
    while step:
        if files.exists(spark, _manifest_path(folder, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest


def open_store(spark: SparkSession, folder: str, version: int | None = None) -> Store:
    """Open an output folder at the given version, defaulting to the latest."""
    version = _latest_version(spark, folder) if version is None else version
    if version == 0:
        return Store(spark, folder)
    return Store(
        spark,
        folder,
        version,
        **files.read_json(spark, _manifest_path(folder, version)),
    )


def create_empty_draft(spark: SparkSession, folder: str) -> Store:
    """Create an empty draft that replaces all of the folder's existing outputs when committed."""
    return Store(spark, folder, _latest_version(spark, folder))


def publish(spark: SparkSession, folder: str, **outputs: Output) -> Store:
    """Commit a new version of ``folder`` containing only ``outputs``."""
    return create_empty_draft(spark, folder).replace(**outputs).commit()
