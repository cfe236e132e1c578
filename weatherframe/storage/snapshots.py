"""Output tables with atomic commits, so an interrupted job never exposes partial results.

Spark's overwrite mode deletes before writing and cannot read the table it replaces. Here, each
write goes to a new directory, and a small versioned manifest then lists the current directories::

    <table>/_manifests/0000000002.json
    <table>/data/write=<id>/<partition column>=<value>/part-*.parquet

A table supports one writer at a time. Superseded directories are left in place for in-flight
readers; :meth:`SnapshotTable.superseded_folders` lists them for use by a retention policy.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from weatherframe.operators.keyed import last_per_key
from weatherframe.storage.folders import Folder
from weatherframe.storage.scratch import new_scratch_dir

MAX_LAYERS = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED_KEY = ""

_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct values of a date or bucket expression, formatted as in partition paths."""
    formatted_value = coalesce(col("value").cast("string"), lit(_NULL_PARTITION))
    distinct_values = df.select(partition_expr.alias("value")).distinct()
    return [row[0] for row in distinct_values.select(formatted_value).collect()]


class SnapshotTable:
    """A versioned table of plain Spark files, optionally partitioned by one date or integer column.

    Upserts require a ``key`` of non-null columns that determines the partition. A write can record
    progress metadata as a ``note``, which is committed atomically with its rows. Readers need
    only the root path: ``SnapshotTable(spark, root).read()``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        key: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.partition_by = partition_by
        self.file_format = file_format
        self.key = list(key)
        self.compression = compression
        self._data = f"{root}/data"
        self._manifests = Folder(spark, f"{root}/_manifests")
        self._version = 0

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        stride = 1
        while stride:
            if self._manifests.has(_manifest_name(self._version + stride)):
                self._version, stride = self._version + stride, 2 * stride
            else:
                stride //= 2
        return self._version

    @property
    def note(self) -> dict:
        """The progress metadata recorded by the latest commit."""
        return self._manifest()["note"] if self.version else {}

    def folders(self) -> list[str]:
        """List the current data directories. For external readers, :meth:`compact` upserts first."""
        layers = self._manifest()["folders"].values()
        return [f"{self._data}/{folder}" for folder in chain.from_iterable(layers)]

    def superseded_folders(self) -> list[str]:
        """List superseded or uncommitted data directories. Call only while no job is writing."""
        data_dirs = [
            f"{self._data}/{name}" for name in Folder(self.spark, self._data).names()
        ]
        if self._manifest()["partition_by"]:
            data_dirs = [
                f"{write_dir}/{name}"
                for write_dir in data_dirs
                for name in Folder(self.spark, write_dir).names()
            ]
        return sorted(set(data_dirs) - set(self.folders()))

    def read(
        self,
        partitions: Iterable[str] | None = None,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or selected partitions. Later writes do not affect the result.

        ``prune`` filters out entire keys or drops non-key columns in each layer before any shuffle.
        """
        manifest = self._manifest()
        folders = manifest["folders"]
        selected = folders if partitions is None else folders.keys() & set(partitions)
        return self._read(
            manifest, [folders[partition] for partition in sorted(selected)], prune
        )

    def written_by(
        self, version: int, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read only the rows written by the given version, optionally filtered by partition."""
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        folders = manifest["folders"]
        write_prefix = f"write=v{version:010d}-"
        selected = folders if partitions is None else folders.keys() & set(partitions)
        latest_layers = (folders[partition][-1] for partition in sorted(selected))
        return self._read(
            manifest,
            [[layer] for layer in latest_layers if layer.startswith(write_prefix)],
        )

    def replace(self, df: DataFrame, **note: int) -> "SnapshotTable":
        """Overwrite the entire table with ``df``."""
        return self._write(df, self.version + 1, {}, note)

    def put_partition(self, df: DataFrame, partition_value: int) -> "SnapshotTable":
        """Create or overwrite one integer partition, leaving other partitions' files untouched."""
        version, folders = self._current()
        partition_df = df.withColumn(
            self.partition_by, lit(partition_value).cast("long")
        )
        folders.pop(str(partition_value), None)
        return self._write(partition_df, version + 1, folders, {})

    def upsert(
        self,
        build_updates: Callable[[], DataFrame],
        laid_out: bool = False,
        **note: int,
    ) -> "SnapshotTable":
        """Insert or replace rows by key. The incoming rows must have unique keys.

        Only the updates are written, as a new layer in each affected partition. ``build_updates``
        may read the table; the write fails if another writer commits in the meantime. Set
        ``laid_out`` to skip the shuffle if tasks are already balanced and cover few partitions each.
        """
        version, folders = self._current()
        return self._write(
            build_updates(), version + 1, folders, note, laid_out
        ).compact(MAX_LAYERS)

    def compact(self, max_layers: int = 1) -> "SnapshotTable":
        """Merge the newer layers of each partition that has more than ``max_layers``.

        Old layers larger than all later ones combined are retained to limit write amplification.
        """
        manifest = self._manifest()
        retained_layers = dict(manifest["folders"])
        layers_to_merge = []
        for partition, layers in manifest["folders"].items():
            if len(layers) > max_layers:
                sizes = [
                    Folder(self.spark, f"{self._data}/{name}").n_bytes()
                    for name in layers
                ]
                n_retained = 0
                while n_retained < max_layers // 2 and sizes[n_retained] > sum(
                    sizes[n_retained + 1 :]
                ):
                    n_retained += 1
                retained_layers[partition] = layers[:n_retained]
                layers_to_merge.append(layers[n_retained:])
        if layers_to_merge:
            table_config = (
                manifest[name] for name in ("partition_by", "format", "key")
            )
            df = self._read(manifest, layers_to_merge)
            version = manifest["version"] + 1
            SnapshotTable(self.spark, self.root, *table_config)._write(
                df, version, retained_layers, self.note
            )
        return self

    def _manifest(self) -> dict:
        version = self.version
        if not version:
            raise FileNotFoundError(f"No table has been written to {self.root}.")
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        manifest = self._manifest() if self.version else {"version": 0, "folders": {}}
        return manifest["version"], manifest["folders"]

    def _read(
        self,
        manifest: dict,
        partition_layers: list[list[str]],
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Merge each partition's layers on read, keeping the latest row for each key."""
        schema = StructType.fromJson(manifest["schema"])
        key = manifest["key"]

        def load_layers(folders: Iterable[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).options(
                **_FORMAT_OPTIONS[manifest["format"]]
            )
            paths = [f"{self._data}/{folder}" for folder in folders]
            df = reader.load(paths, manifest["format"], basePath=self._data)
            return prune(df) if prune else df

        df = load_layers(layers[0] for layers in partition_layers)
        if delta_layers := [
            folder for layers in partition_layers for folder in layers[1:]
        ]:
            updates = load_layers(delta_layers)
            group_columns = list(
                dict.fromkeys(filter(None, [*key, manifest["partition_by"]]))
            )
            # Keys are unique within a layer, so sorting before the shuffle would only cause spills.
            latest = last_per_key(
                updates.repartition(*group_columns), group_columns, ["write"]
            )
            df = df.join(updates, key, "anti").unionByName(latest)
        return df.select(*(name for name in schema.names if name in df.columns))

    def _write(
        self,
        df: DataFrame,
        version: int,
        retained_layers: dict[str, list[str]],
        note: dict,
        laid_out: bool = False,
    ) -> "SnapshotTable":
        """Write and commit a version, failing if another writer has already committed it."""
        write_dir = f"write=v{version:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self._data}/{write_dir}"
        options = _FORMAT_OPTIONS[self.file_format]
        if self.compression:
            options = options | {"compression": self.compression}
        if self.partition_by:
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            balanced = df if laid_out else df.hint("rebalance", self.partition_by)
            balanced.write.save(
                path, self.file_format, partitionBy=self.partition_by, **options
            )
            partition_dirs = Folder(self.spark, path).names()
            new_layers = {
                name.partition("=")[2]: f"{write_dir}/{name}" for name in partition_dirs
            }
        else:
            df.write.save(path, self.file_format, **options)
            new_layers = {_UNPARTITIONED_KEY: write_dir}
        manifest = {
            "version": version,
            "format": self.file_format,
            "partition_by": self.partition_by,
            "key": self.key,
            "folders": retained_layers
            | {
                name: [*retained_layers.get(name, []), layer]
                for name, layer in new_layers.items()
            },
            "schema": df.schema.jsonValue(),
            "note": note,
        }
        self._manifests.create_text(_manifest_name(version), json.dumps(manifest))
        return self


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


class Output:
    """The root directory for a job's output tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        key: Sequence[str] = (),
    ) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path(name), partition_by, file_format, key
        )

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a batch to a plain Parquet directory and return the stored batch."""
        log_dir = Folder(self.spark, self.path(name))
        batch_dir = f"batch={batch_id}"
        if not log_dir.has(batch_dir):
            log_dir.create_parquet(batch_dir, df)
        return self.spark.read.schema(df.schema).parquet(f"{log_dir.path}/{batch_dir}")

    def describe(self) -> dict[str, str]:
        """Map each table to its current data directory if it has exactly one, else to its root."""
        locations = {}
        for name in Folder(self.spark, self.root).names():
            table = self.table(name)
            folders = table.folders() if table.version else []
            locations[name] = folders[0] if len(folders) == 1 else table.root
        return locations
