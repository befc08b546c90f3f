"""Merge-on-read tables that support upserts and deletes without a full rewrite per batch."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.columns import union_all
from reelhouse.sinks.published import PublishedTable, Version


class MergeOnReadTable:
    """A base snapshot plus later change sets, merged at read time and compacted periodically.

    For each ``key``, the rows ranked first by ``precedence`` are current, regardless of their batch,
    so changes may be late, duplicated or out of order. Ties go to the later batch.
    A key may have several rows, which are replaced together. A row with ``is_deleted`` is a tombstone:
    it hides its key, and is retained so that a lower-precedence change cannot restore the key. The first
    key column must be an integer, and is used to range-partition the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self.stored = PublishedTable(
            spark, folder, f"{schema}, is_deleted boolean", range_key=key[0]
        )
        self._key = list(key)
        self._precedence = list(precedence)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists. Missing columns are read as null."""
        if not self.stored.exists():
            self.stored.append(df.selectExpr("*", "false AS is_deleted"))

    def rebase(
        self, df: DataFrame, source_version: Version, retain_condition: str
    ) -> None:
        """Replace the base with ``df`` from another table's version, keeping changes that meet ``retain_condition``."""
        previous = self.stored.current()
        folders = self.stored.stage(df.selectExpr("*", "false AS is_deleted")).rows
        if previous.rows:
            folders = (
                folders
                + self.stored.stage(
                    self._resolve(previous.rows).filter(retain_condition)
                ).rows
            )
        self.stored.publish(
            replace(previous, rows=folders).descended_from(source_version),
            previous.label,
            after=previous,
        )

    def merge(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Publish a change set with one change per key. The cost is proportional to the size of the change set."""
        self.stored.append(changes_df, label, self._resolve)

    def read(
        self, version: Version | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the given version, defaulting to the current one.

        ``only`` filters on leading key columns: other ranges are pruned, and only matching rows are merged.
        """
        merged_df = self._resolve((version or self.stored.current()).rows, only)
        return merged_df.filter("NOT is_deleted").drop("is_deleted")

    def share_written_since(self, version: Version) -> float:
        """Return the fraction of the table's bytes written since ``version``."""
        sizes = {
            name: self.stored.folder.bytes_in(name)
            for name in self.stored.current().rows
        }
        return sum(
            size for name, size in sizes.items() if name not in version.rows
        ) / max(sum(sizes.values()), 1)

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined changes, deduplicated."""
        return self.stored.read_quarantine().distinct()

    def compact(self) -> None:
        """Compact the latest change sets into one, including the base once they are large enough relative to it."""
        self.stored.compact(self._resolve)

    def _resolve(
        self, folders: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return self.stored.read_folders([])
        ranges = None if only is None else self.stored.ranges_of(only)

        def read_folder(name: str) -> DataFrame:
            return (
                self.stored.read_folders([name])
                if only is None
                else self.stored.read_ranges(name, ranges)
            )

        def read_with_batch_index(names: Sequence[str], start: int = 0) -> DataFrame:
            if only is None and len(names) > 1:
                return self.stored.read_numbered(names, "_batch", start)
            # Spark's partition discovery handles only one root folder per scan.
            dfs = (
                read_folder(name).selectExpr("*", f"{index} AS _batch")
                for index, name in enumerate(names, start)
            )
            return union_all(dfs)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.join(only, only.columns, "left_semi").selectExpr(*df.columns)
            )

        if len(folders) == 1:
            return filter_by_keys(read_folder(folders[0]))
        if only is not None or not self.stored.is_mostly_in_first(folders):
            return self._winners(filter_by_keys(read_with_batch_index(folders)))
        # Most base rows are unchanged, so rank only the keys that have changes.
        base_df = read_with_batch_index(folders[:1])
        changes_df = read_with_batch_index(folders[1:], start=1)
        changed_keys_df = changes_df.selectExpr(*self._key)
        candidates_df = changes_df.unionByName(
            base_df.join(changed_keys_df, self._key, "left_semi")
        )
        return self._winners(candidates_df).unionByName(
            base_df.join(changed_keys_df, self._key, "left_anti").drop("_batch")
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        window = f"PARTITION BY {', '.join(self._key)} ORDER BY {', '.join([*self._precedence, '_batch DESC'])}"
        return (
            df.selectExpr("*", f"rank() OVER ({window}) AS _rank")
            .filter("_rank = 1")
            .drop("_rank", "_batch")
        )
