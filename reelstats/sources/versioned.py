"""Versioned Parquet tables with atomic commits.

Each change is written to a new ``version=<n>`` folder and committed by marking that folder
complete. An interrupted write leaves the previous state intact, and writes are idempotent per
version. A table supports only one writer at a time. A writer deletes its own folders once none of
the last ``retained_versions`` versions needs them. Folders from earlier runs are not deleted;
``obsolete_folders`` lists those that a retention policy may expire.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from reelstats.sources import folders
from reelstats.sources.tables import create_empty_df

_VERSION_PREFIX = "version="


class _VersionedTable:
    # A reader must finish within this many commits, after which its files may be deleted.
    retained_versions = 100

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_versions: set[int] = set()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        versions_desc = sorted(self._started_versions(), reverse=True)
        return next(
            (version for version in versions_desc if self._is_complete(version)), -1
        )

    def obsolete_folders(self) -> list[str]:
        """List folders not needed to read the current state or replay the latest version."""
        latest = self.latest_version()
        required_versions = {
            *self._versions_holding(latest),
            *self._versions_holding(latest - 1),
        }
        older_versions = sorted(
            version for version in self._started_versions() if version < latest
        )
        return [
            self._folder(version)
            for version in older_versions
            if version not in required_versions
        ]

    def _versions_holding(self, version: int) -> list[int]:
        """Return the versions required to reconstruct the table as of ``version``."""
        return [version] if version >= 0 else []

    def _started_versions(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in folders.list_child_names(self.spark, self.path)
            if name.startswith(_VERSION_PREFIX)
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _is_complete(self, version: int) -> bool:
        return folders.is_complete(self.spark, self._folder(version))

    def _scan(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions)).select(*schema.names)

    def _write(
        self, df: DataFrame, version: int, partition_by: str | None = None
    ) -> None:
        if self._is_complete(version):
            # A replayed micro-batch must still be evaluated for Spark to commit its state.
            df.write.format("noop").mode("overwrite").save()
            return
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._folder(version), mode="overwrite", partitionBy=partition_by
        )
        folders.mark_complete(self.spark, self._folder(version))
        self._own_versions.add(version)
        self._expire_before(version - self.retained_versions)

    def _expire_before(self, min_version: int) -> None:
        expired_versions = {
            version for version in self._own_versions if version < min_version
        }
        for version in expired_versions.difference(self._versions_holding(min_version)):
            file_system, hadoop_path = folders.resolve_hadoop_path(
                self.spark, self._folder(version)
            )
            file_system.delete(hadoop_path, True)
            self._own_versions.remove(version)


class SnapshotTable(_VersionedTable):
    """A table in which every version is a full snapshot."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version`` (default: latest). The result is empty before the first version."""
        version = self.latest_version() if version is None else version
        return self._scan(self._versions_holding(version), self.schema)

    def publish(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the snapshot for ``version``."""
        self._write(df.select(*self.schema.names), version)


class AppendTable(_VersionedTable):
    """An append-only table in which versions 0, 1, 2, ... each add rows."""

    def read(self) -> DataFrame:
        """Read all committed versions as a single table partitioned by version."""
        latest = self.latest_version()
        if latest < 0:
            return create_empty_df(self.spark, self.schema)
        partitioned_schema = StructType(list(self.schema)).add("version", "long")
        stored_df = self.spark.read.schema(partitioned_schema).parquet(self.path)
        return stored_df.where(col("version") <= latest).drop("version")

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to the table as ``version``."""
        self._write(df.select(*self.schema.names), version)

    def _versions_holding(self, version: int) -> list[int]:
        return list(range(version + 1))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, for data too large to rewrite on every change.

    Versions are numbered 0, 1, 2, ... without gaps and contain changed rows. Compaction follows a
    binary counter: every second version merges in the previous one, every fourth the previous
    three, and so on. After n versions, a row has been rewritten about log2(n) times and a read
    opens about log2(n) folders.

    ``shelf`` names a low-cardinality key column to partition each version by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        shelf: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys, self.shelf = list(keys), shelf
        self._stored_schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Filters on keys are pushed down."""
        versions = self._versions_holding(
            self.latest_version() if version is None else version
        )
        df = self._scan(versions, self._stored_schema)
        if len(versions) > 1:
            df = self._newest_per_key(df)
        return df.where(~col("_deleted")).select(*self.schema.names)

    def upsert(
        self, df: DataFrame, version: int, is_deletion: Column | bool = False
    ) -> None:
        """Upsert ``df`` (one row per key), deleting the keys for which ``is_deletion`` is true."""
        changes_df = df.select(*self.schema.names, lit(is_deletion).alias("_deleted"))
        changes_df = changes_df.withColumn("_version", lit(version).cast("long"))
        versions_to_compact = set(self._versions_holding(version - 1)) - set(
            self._versions_holding(version)
        )
        if versions_to_compact:
            previous_df = self._scan(sorted(versions_to_compact), self._stored_schema)
            changes_df = self._newest_per_key(changes_df.unionByName(previous_df))
        if self._versions_holding(version) == [version]:
            changes_df = changes_df.where(~col("_deleted"))
        if self.shelf:
            # Range partitioning gives each task few folders to write and spreads skew across tasks.
            changes_df = changes_df.repartitionByRange(self.shelf, *self.keys)
        self._write(changes_df, version, self.shelf)

    def _versions_holding(self, version: int) -> list[int]:
        versions, count = [], version + 1
        while count > 0:
            versions.append(count - 1)
            count &= count - 1
        return versions

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        latest_row = max_by(struct(*value_columns), "_version")
        return (
            df.groupBy(*self.keys)
            .agg(latest_row.alias("row"))
            .select(*self.keys, "row.*")
        )
