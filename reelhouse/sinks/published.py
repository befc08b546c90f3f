"""Versioned tables on shared storage, with atomic commits and snapshot isolation for readers.

Spark's overwrite mode deletes before it writes, so a failed job loses the table. Here every write
goes to a new folder, and a small numbered manifest then lists the current folders.
Nothing is overwritten or deleted, so a running report can keep reading its snapshot.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import literal
from reelhouse.sinks.buckets import read_bucketed, write_bucketed
from reelhouse.storage import Folder, resolve_output_folder

REJECTED_COLUMN = "rejected"

CombineFolders = Callable[[Sequence[str]], DataFrame]

_MAX_FOLDERS = 9
_SIZE_TIER_FACTOR = 4
# The number of fixed-width ranges grows with the table. Large keys wrap around to cap the partition count.
_RANGE_BITS = 16
_MAX_RANGES = 4096


@dataclass(frozen=True)
class Version:
    """A manifest of a table's data and quarantine folders, relative to the table root.

    ``label`` identifies the run or batch that produced the version, so that retries are idempotent.
    If ``bucket_key`` is set, the data is one folder of ``n_buckets`` buckets. ``origin`` identifies
    the last full overwrite, and ``exported_at`` is the as-of time of that data, if known.
    The catalog table ``sql_name`` is updated to point at this version and each later one.
    """

    rows: list[str] = field(default_factory=list)
    quarantine: list[str] = field(default_factory=list)
    quarantine_type: str = "struct<reason: string>"
    schema: str = ""
    bucket_key: str | None = None
    n_buckets: int = 0
    label: str | None = None
    number: int = 0
    origin: str | None = None
    exported_at: str | None = None
    sql_name: str | None = None

    def extended_by(self, staged: "Version") -> "Version":
        """Return a version with the staged folders appended to this version's folders."""
        extended = replace(
            staged,
            rows=self.rows + staged.rows,
            quarantine=self.quarantine + staged.quarantine,
        )
        return extended.descended_from(self) if self.origin else extended

    def descended_from(self, parent: "Version") -> "Version":
        """Return a copy that inherits its lineage (``origin`` and ``exported_at``) from ``parent``."""
        return replace(self, origin=parent.origin, exported_at=parent.exported_at)


class PublishedTable:
    """A table with a declared schema, updated by staging rows and then publishing them.

    Staged rows may have a struct column named ``rejected``. Rows where it is not null are
    quarantined in the same pass, and become visible atomically with the accepted rows.
    Concurrent writers are not supported. If ``range_key`` names an integer column, every folder is
    range-partitioned on it, so that key lookups benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        range_key: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema
        self._format = file_format
        self._options = dict(options or {})
        self._range_key = range_key
        self._last_seen: Version | None = None

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if the table does not exist."""
        # Streaming adds a version per micro-batch, so list the folder only on the first call.
        version = self._last_seen or self._read_version(
            self.folder.last_match("_version-*.json")
        )
        while self.folder.has(_version_file_name(version.number + 1)):
            version = self._read_version(_version_file_name(version.number + 1))
        self._last_seen = version
        return version

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.current().number > 0

    def create_if_absent(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.exists():
            return False
        self.publish(Version())
        return True

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.current()
        if version.bucket_key:
            (name,) = version.rows
            return read_bucketed(
                self.spark,
                self.folder / name,
                self.schema,
                version.bucket_key,
                version.n_buckets,
            )
        return self.read_folders(version.rows)

    def read_quarantine(
        self, version: Version | None = None, fields: str | None = None
    ) -> DataFrame:
        """Read the quarantined rows of the given or current version, optionally only the typed ``fields``."""
        version = version or self.current()
        entry_type = f"struct<{fields}>" if fields else version.quarantine_type
        return self.read_folders(
            version.quarantine, f"{REJECTED_COLUMN} {entry_type}"
        ).select(f"{REJECTED_COLUMN}.*")

    def read_folders(
        self, names: Sequence[str], schema: str | None = None
    ) -> DataFrame:
        """Read the named folders with ``schema``, defaulting to the table's declared schema."""
        schema = schema or self.schema
        if not names:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>))"
            )
        reader = (
            self.spark.read.format(self._format).options(**self._options).schema(schema)
        )
        return reader.load(
            [self.folder / name for name in names],
            recursiveFileLookup=bool(self._range_key),
        )

    def read_numbered(
        self, names: Sequence[str], index_column: str, start: int = 0
    ) -> DataFrame:
        """Read the named folders in one scan, adding each row's folder index (from ``start``) as ``index_column``."""
        prefixes = (literal(f"{self.folder.uri_of(name)}/") for name in names)
        cases = (
            f"WHEN startswith(_metadata.file_path, {prefix}) THEN {i}"
            for i, prefix in enumerate(prefixes, start)
        )
        return self.read_folders(names).selectExpr(
            "*", f"CASE {' '.join(cases)} END AS {index_column}"
        )

    def ranges_of(self, keys_df: DataFrame) -> list[int]:
        """Return the sorted IDs of the range partitions that cover the given keys (at most ``_MAX_RANGES``)."""
        return sorted(
            range_id
            for (range_id,) in keys_df.selectExpr(self._key_range())
            .distinct()
            .collect()
        )

    def read_ranges(self, name: str, ranges: Sequence[int]) -> DataFrame:
        """Read the given range partitions from one folder."""
        reader = (
            self.spark.read.format(self._format)
            .options(**self._options)
            .schema(f"{self.schema}, key_range int")
        )
        df = reader.load(self.folder / name)
        return df.filter(df.key_range.isin(ranges)).drop("key_range")

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Write the rows to a new folder that is invisible to readers until published."""
        if REJECTED_COLUMN not in rows.columns:
            name = self._write(rows, partition_by)
            return Version([name], origin=name)
        name = self._write(
            rows.selectExpr("*", f"{REJECTED_COLUMN} IS NULL AS accepted"),
            ["accepted", *partition_by],
        )
        accepted_folder = f"{name}/accepted=true"
        quarantine_folder = f"{name}/accepted=false"
        self.folder.make(accepted_folder)
        quarantine = [quarantine_folder] if self.folder.has(quarantine_folder) else []
        return Version(
            [accepted_folder],
            quarantine,
            rows.schema[REJECTED_COLUMN].dataType.simpleString(),
            origin=name,
        )

    def publish(
        self, version: Version, label: str | None = None, after: Version | None = None
    ) -> Version:
        """Commit a staged version as the current one.

        If it was derived from an earlier version, pass that as ``after`` for optimistic concurrency
        control: the commit then fails if another writer has published in the meantime.
        """
        previous = after or self.current()
        sql_name = version.sql_name or previous.sql_name
        published = replace(
            version,
            schema=self.schema,
            label=label,
            number=previous.number + 1,
            sql_name=sql_name,
        )
        self.folder.create_text(
            _version_file_name(published.number), json.dumps(asdict(published))
        )
        if sql_name and published.rows:
            (name,) = published.rows
            register_external_table(
                self.spark, sql_name, self.folder / name, self.schema
            )
        return published

    def expose_as(self, sql_name: str) -> None:
        """Register a catalog table that tracks the current version. Only for tables always overwritten in full."""
        previous = self.current()
        self.publish(
            replace(previous, sql_name=sql_name), previous.label, after=previous
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return the published rows, read back from storage."""
        return self.read(self.publish(self.stage(rows, partition_by)))

    def replace_bucketed(
        self, rows: DataFrame, bucket_key: str, n_buckets: int
    ) -> DataFrame:
        """Like ``replace``, but write bucketed Parquet. Readers use the bucketing until the next change.

        This is intended for changing the physical layout, so the quarantine and label are preserved.
        """
        previous = self.current()
        name = _new_data_folder()
        write_bucketed(rows, self.folder / name, bucket_key, n_buckets)
        bucketed = replace(
            previous, rows=[name], bucket_key=bucket_key, n_buckets=n_buckets
        )
        return self.read(self.publish(bucketed, previous.label, after=previous))

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        combine: CombineFolders | None = None,
    ) -> None:
        """Append rows, and ``compact`` if there are too many folders. Repeating the latest label is a no-op."""
        previous = self.current()
        if label is not None and label == previous.label:
            return
        published = self.publish(
            previous.extended_by(self.stage(rows)), label, after=previous
        )
        if max(len(published.rows), len(published.quarantine)) > _MAX_FOLDERS:
            self.compact(combine)

    def compact(self, combine: CombineFolders | None = None) -> None:
        """Compact the newest folders into one, merging them with ``combine``. By default all rows are kept.

        Compaction is size-tiered: much larger folders are skipped, so each row is rewritten only a few times.
        """
        previous = self.current()
        data_folders = self._fold(previous.rows, combine or self.read_folders)
        read_rejected = partial(
            self.read_folders, schema=f"{REJECTED_COLUMN} {previous.quarantine_type}"
        )
        quarantine = self._fold(previous.quarantine, read_rejected)
        self.publish(
            replace(previous, rows=data_folders, quarantine=quarantine),
            previous.label,
            after=previous,
        )

    def is_mostly_in_first(self, names: Sequence[str]) -> bool:
        """Return whether the first folder exceeds ``_SIZE_TIER_FACTOR`` times the combined size of the others."""
        first_size, *other_sizes = map(self.folder.bytes_in, names)
        return first_size > _SIZE_TIER_FACTOR * sum(other_sizes)

    def replace_partitions(
        self, rows: DataFrame, column: str, values: Iterable[str] | None = None
    ) -> DataFrame:
        """Overwrite the table, partitioned by ``column``, and return it read back from storage.

        If ``values`` is given, only those partitions are overwritten and the rest are retained.
        """
        previous, retained = self.current(), []
        if values is not None:
            values = list(values)
            rows = rows.filter(rows[column].isin(values))
            retained = [
                name for name in previous.rows if name.rpartition("=")[2] not in values
            ]
        (staged,) = self.stage(rows, [column]).rows
        written = [
            f"{staged}/{name}"
            for name in self.folder.names_in(staged)
            if name.startswith(f"{column}=")
        ]
        return self.read(self.publish(Version(retained + written), after=previous))

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders from earlier versions and aborted runs, for a retention policy to expire.

        This includes the folder of any in-progress write, and folders that older reports may still be reading.
        """
        version = self.current()
        referenced = {name.split("/")[0] for name in version.rows + version.quarantine}
        data_folders = (
            name for name in self.folder.names_in("") if name.startswith("data-")
        )
        return [self.folder / name for name in data_folders if name not in referenced]

    def _read_version(self, file_name: str | None) -> Version:
        return (
            Version(**json.loads(self.folder.read_text(file_name)))
            if file_name
            else Version()
        )

    def _fold(self, names: list[str], combine: CombineFolders) -> list[str]:
        if len(names) < 2:
            return names
        n_retained = len(names) - 2
        while n_retained and not self.is_mostly_in_first(names[n_retained - 1 :]):
            n_retained -= 1
        return [*names[:n_retained], self._write(combine(names[n_retained:]))]

    def _key_range(self) -> str:
        return f"int(pmod(shiftright({self._range_key}, {_RANGE_BITS}), {_MAX_RANGES})) AS key_range"

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        if self._range_key in rows.columns:
            partition_by = [*partition_by, "key_range"]
            rows = rows.selectExpr("*", self._key_range()).hint(
                "rebalance", "key_range"
            )
        name = _new_data_folder()
        rows.write.format(self._format).options(**self._options).partitionBy(
            *partition_by
        ).save(self.folder / name)
        return name


def publish_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` and return the published rows, read back from storage."""
    return PublishedTable(rows.sparkSession, folder, rows.schema.toDDL()).replace(
        rows, partition_by
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the Parquet table in ``folder``, using the schema it was published with."""
    table = PublishedTable(spark, folder, schema="")
    version = table.current()
    if not version.number:
        raise FileNotFoundError(f"no table is published in {folder}")
    return table.read_folders(version.rows, version.schema)


def register_external_table(
    spark: SparkSession, qualified_name: str, location: str, schema: str
) -> None:
    """Point an external catalog table at Parquet data, creating the table and its database if needed."""
    # Dropping a managed table deletes its files, so never point one at data it does not own.
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{qualified_name} exists and is not an external table")
    if database := qualified_name.rpartition(".")[0]:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(resolve_output_folder(spark, None, database))}"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema}) USING parquet LOCATION {literal(location)}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {literal(location)}")


def _version_file_name(number: int) -> str:
    return f"_version-{number:010d}.json"


def _new_data_folder() -> str:
    return f"data-{uuid.uuid4().hex}"
