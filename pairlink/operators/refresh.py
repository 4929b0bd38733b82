"""Persisted examples that are refreshed incrementally when their papers change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from pairlink.operators import features
from pairlink.operators.merging import PAPER_RULE
from pairlink.operators.pairs import filter_dated_papers, join_papers
from pairlink.operators.vocabulary import Vocabularies, fit_vocabularies
from pairlink.schemas import TEXT_FIELDS
from pairlink.sources import merged
from pairlink.sources.versioned import VersionedTable
from pairlink.workspace import materialize


class ExampleStore:
    """Stores examples for a set of pairs, using vocabularies fitted when the store was created.

    Paper vectors are kept in a ``MergedTable``, so updates may arrive in any order and in any
    number of batches. A refresh writes only the changed paper ids and their pairs' recomputed
    examples. An example is current until one of its papers has a later ``revision`` than its own.
    """

    def __init__(self, pairs: DataFrame, papers: DataFrame, path: str) -> None:
        """Open the store at ``path``, initialising it from ``papers`` if it does not exist."""
        spark, self._pairs = pairs.sparkSession, pairs
        vocabulary_table = VersionedTable(spark, f"{path}/vocabularies")
        self._vocabularies = Vocabularies.from_table(
            vocabulary_table.latest_or_create(lambda: fit_vocabularies(papers))
        )
        self._vectors = merged.MergedTable.open_or_create(
            features.paper_vectors(papers, self._vocabularies),
            f"{path}/vectors",
            PAPER_RULE,
        )
        self._snapshots = VersionedTable(spark, f"{path}/examples")
        self._renewals = VersionedTable(spark, f"{path}/renewals")
        self._snapshots.latest_or_create(lambda: self._examples_of(pairs, revision=0))

    def refresh(self, updates: DataFrame) -> None:
        """Apply paper updates. Stale or already applied updates do not trigger a write."""
        columns = [
            "paper_id",
            "pub_year",
            *TEXT_FIELDS,
            PAPER_RULE.time,
            PAPER_RULE.sequence,
        ]
        effective_updates = materialize(
            self._vectors.effective(updates.select(columns))
        )
        if not effective_updates.isEmpty():
            self._vectors.merge(
                features.vectorize(effective_updates, self._vocabularies)
            )

        # This also completes an earlier refresh that was interrupted after its merge.
        applied_revision = self._revision()
        revision = self._vectors.version()
        if revision > applied_revision:
            changed_ids = self._vectors.changed_keys(after=applied_revision).withColumn(
                "revision", lit(revision)
            )
            recomputed = self._examples_of(
                materialize(filter_pairs_by_papers(self._pairs, changed_ids)), revision
            )
            self._renewals.write(
                revision, recomputed.unionByName(changed_ids, allowMissingColumns=True)
            )
        if revision - max(self._snapshots.versions()) >= merged.MERGES_PER_SNAPSHOT:
            self._snapshots.write(revision, self.read())

    def read(self) -> DataFrame:
        """Return the current examples, each with the ``revision`` that last updated it, or 0."""
        version = max(self._snapshots.versions())
        snapshot = self._snapshots.read(version)
        pending = self._renewals.appended(after=version)
        if pending is None:
            return snapshot
        is_paper = col("paper_id").isNotNull()
        revisions = (
            pending.filter(is_paper)
            .groupBy("paper_id")
            .agg(F.max("revision").alias("last"))
        )
        examples = snapshot.unionByName(pending.filter(~is_paper).drop("paper_id"))
        is_current = col("revision") >= greatest("source_last", "target_last", lit(0))
        return (
            join_papers(examples, revisions, "left")
            .filter(is_current)
            .select(snapshot.columns)
        )

    def _examples_of(self, pairs: DataFrame, revision: int) -> DataFrame:
        features_df = features.pair_distances(
            pairs, filter_dated_papers(self._vectors.read())
        )
        return features.as_examples(features_df).withColumn("revision", lit(revision))

    def _revision(self) -> int:
        return max([*self._snapshots.versions(), *self._renewals.versions()])


def filter_pairs_by_papers(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the pairs whose source or target is in ``papers``."""
    flags = papers.select("paper_id", lit(True).alias("is_named")).distinct()
    has_match = col("source_is_named") | col("target_is_named")
    return join_papers(pairs, flags, "left").filter(has_match).select(pairs.columns)
