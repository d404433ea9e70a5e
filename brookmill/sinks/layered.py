"""A merge-on-read table for results where each batch updates rows throughout. Batches are stored as separate layers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.names import Schema, to_data_type, quote
from brookmill.sinks.files import DEFAULT_FILE_BYTES, write_files, write_sorted
from brookmill.storage import Location, WorkFolder

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "_layers.json"

# Layers written by this application, keyed by path. It never deletes any others.
_own_folders: dict[str, WorkFolder] = {}


class _Layer(NamedTuple):
    name: str
    size: int


@dataclass(frozen=True, kw_only=True)
class LayeredTable:
    """Parquet layers under ``path``, with a manifest of the active ones. Supports one writer at a time.

    ``combine`` merges rows, e.g. by summing them or keeping the latest, and must be associative and commutative.
    The cost of adding a batch depends on its size. Above ``max_layers``, the newest layers are compacted along with
    any older layer they have outgrown, so a large layer is rewritten roughly once each time the table doubles in size.

    Files are sorted by ``sort_by`` to enable data skipping on those columns. Always read through :meth:`read`,
    because layers written by an earlier application remain after compaction; :meth:`spent_folders` lists them.
    """

    path: str
    schema: Schema
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    sort_by: Sequence[str] = ()
    max_layers: int = 12
    target_bytes: int = DEFAULT_FILE_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and merge the active layers. The result is empty before the first batch."""
        layers, _ = self._contents(spark)
        df = self._read(spark, layers)
        return self._combined(df) if len(layers) > 1 else df

    def add(self, batch_df: DataFrame, batch_name: str | None = None) -> None:
        """Add a batch atomically, skipping it if ``batch_name`` matches the last committed batch."""
        spark = batch_df.sparkSession
        layers, last_batch_name = self._contents(spark)
        if batch_name and batch_name == last_batch_name:
            return
        layers = self._commit(spark, [*layers, self._write(batch_df)], batch_name)
        if len(layers) > self.max_layers:
            start = _first_to_merge([layer.size for layer in layers])
            logger.info(
                "merging the newest %d layers of %s", len(layers) - start, self.path
            )
            self._commit(
                spark,
                [*layers[:start], self._write(self._read(spark, layers[start:]))],
                batch_name,
            )
            for path in self._paths(layers[start:]):
                if path in _own_folders:
                    _own_folders.pop(path).remove()

    def spent_folders(self, spark: SparkSession) -> list[str]:
        """List layer directories that are not in the manifest. They are safe to delete while no writer is running."""
        active_paths = self._paths(self._contents(spark)[0])
        children = Location(spark, self.path).children()
        return [
            child.path
            for child in children
            if child.name.startswith("layer.") and child.path not in active_paths
        ]

    def _write(self, df: DataFrame) -> _Layer:
        layer_dir = WorkFolder(df.sparkSession, self.path, "layer")
        if self.sort_by:
            write_sorted(self._combined(df), layer_dir.path, self.sort_by)
        else:
            write_files(
                self._combined(df), layer_dir.path, target_bytes=self.target_bytes
            )
        _own_folders[layer_dir.path] = layer_dir
        return _Layer(layer_dir.name, layer_dir.size())

    def _paths(self, layers: Sequence[_Layer]) -> list[str]:
        return [f"{self.path.rstrip('/')}/{layer.name}" for layer in layers]

    def _combined(self, df: DataFrame) -> DataFrame:
        schema = to_data_type(self.schema).toNullable()
        return self.combine(df).selectExpr(*map(quote, schema.names)).to(schema)

    def _read(self, spark: SparkSession, layers: Sequence[_Layer]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*self._paths(layers))

    def _contents(self, spark: SparkSession) -> tuple[list[_Layer], str | None]:
        manifest = Location(spark, f"{self.path}/{_MANIFEST_FILE}").read_json() or {
            "layers": [],
            "last_batch": None,
        }
        return [_Layer(*layer) for layer in manifest["layers"]], manifest["last_batch"]

    def _commit(
        self, spark: SparkSession, layers: list[_Layer], batch_name: str | None
    ) -> list[_Layer]:
        Location(spark, f"{self.path}/{_MANIFEST_FILE}").write_json(
            {"layers": layers, "last_batch": batch_name}
        )
        return layers


def _first_to_merge(sizes: Sequence[int]) -> int:
    """Return the index of the oldest layer no larger than all newer layers combined, or else the second to last."""
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
