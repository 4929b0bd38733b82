"""A merge-on-read table that upserts changes according to a ``MergeRule``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from pairlink.operators.merging import MergeRule
from pairlink.sources.versioned import VersionedTable

MERGES_PER_SNAPSHOT = 16


class MergedTable:
    """A snapshot plus a change log holding the latest change per key from each later merge.

    The cost of a merge scales with the size of the changes, not of the table. Pending changes
    are applied on read and periodically compacted into a new snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str, rule: MergeRule) -> None:
        self._rule = rule
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots")
        self._changes = VersionedTable(spark, f"{folder}/changes")

    @classmethod
    def open_or_create(
        cls, initial_df: DataFrame, folder: str, rule: MergeRule
    ) -> "MergedTable":
        """Open the table in ``folder``, creating it from ``initial_df`` if it does not exist."""
        table = cls(initial_df.sparkSession, folder, rule)
        if not table._snapshots.versions():
            null = lit(None)
            ordering_columns = {
                rule.time: null.cast("timestamp_ntz"),
                rule.sequence: null.cast("bigint"),
            }
            table._snapshots.write(0, initial_df.withColumns(ordering_columns))
        return table

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes, which must have the table's columns plus the rule's time and sequence."""
        version = self.version() + 1
        self._changes.write(version, self._rule.winners(changes))
        if version - max(self._snapshots.versions()) >= MERGES_PER_SNAPSHOT:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot if there are pending changes."""
        self._snapshots.write(self.version(), self.read())

    def read(self) -> DataFrame:
        """Return the latest snapshot with pending changes applied."""
        version = max(self._snapshots.versions())
        snapshot = self._snapshots.read(version)
        pending = self._changes.appended(after=version)
        return snapshot if pending is None else self._rule.apply(snapshot, pending)

    def effective(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, if it is newer than any already merged for that key."""
        rule = self._rule
        ordering_key = struct(self._rule.time, self._rule.sequence)
        merged_df = self.read().filter(col(rule.sequence).isNotNull())
        existing_df = merged_df.select(*rule.key, ordering_key.alias("_held"))
        joined_df = rule.winners(changes).join(existing_df, list(rule.key), "left")
        return joined_df.filter(isnull("_held") | (ordering_key > col("_held"))).drop(
            "_held"
        )

    def changed_keys(self, after: int) -> DataFrame:
        """Return the distinct keys merged since version ``after``. A later merge must exist."""
        return self._changes.appended(after).select(*self._rule.key).distinct()

    def version(self) -> int:
        """Return the current version, which equals the number of merges so far."""
        return max([*self._snapshots.versions(), *self._changes.versions()])
