"""Last-write-wins upserts of change records into a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from pairlink.operators.skew import lookup
from pairlink.schemas import PAIR_KEY


@dataclass(frozen=True)
class MergeRule:
    """Merge rule that keeps the change with the latest ``time`` per ``key``, treating null as oldest.

    Ties are broken by the highest ``sequence``, which is never null for a change. The result depends
    only on the set of changes, so merges are idempotent and tolerate late or out-of-order data.
    """

    key: tuple[str, ...]
    time: str
    sequence: str

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each non-null key, using map-side partial aggregation."""
        value_cols = [name for name in changes.columns if name not in self.key]
        latest_change = max_by(struct(*value_cols), struct(self.time, self.sequence))
        return (
            changes.dropna(subset=list(self.key))
            .groupBy(*self.key)
            .agg(latest_change.alias("winner"))
            .select(*self.key, "winner.*")
        )

    def apply(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert changes: replace all rows of each changed key with its latest change, and insert new keys.

        Previously merged rows keep their time and sequence and are compared with the new changes.
        """
        was_merged = col(self.sequence).isNotNull()
        changed_keys = changes.select(*self.key).distinct()
        base_rows = table.filter(~was_merged)
        unchanged = lookup(
            base_rows, changed_keys, self.key, "left_anti", copies=self.key
        )
        return unchanged.unionByName(
            self.winners(table.filter(was_merged).unionByName(changes))
        )


PAPER_RULE = MergeRule(("paper_id",), time="changed_at", sequence="update_id")
LABEL_RULE = MergeRule(PAIR_KEY, time="sent_at", sequence="line_id")


def with_outcome(merged: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each paper's ``outcome`` relative to the previous catalogue: kept, updated or inserted."""
    is_upserted = col("update_id").isNotNull()
    existing = previous.select("paper_id", lit("updated").alias("outcome"))
    upserted = merged.filter(is_upserted).join(existing, "paper_id", "left")
    unchanged = merged.filter(~is_upserted).withColumn("outcome", lit("kept"))
    return unchanged.unionByName(upserted.fillna({"outcome": "inserted"}))
