"""Streaming jobs that each read a ``FileFeed`` and write results under one ``output`` directory.

Each batch's results are written to a ``VersionedTable`` with the batch id as the version. A retried
batch skips versions that are already committed, so nothing is lost or counted twice.

Static tables are ``KeyedTable``s, so a batch shuffles only the papers and edges it references.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pairlink import schemas
from pairlink.functions.scores import total
from pairlink.operators import features, metrics, vocabulary
from pairlink.operators.model import (
    CostModel,
    FitSettings,
    LinkModel,
    mean_loss,
    predict,
)
from pairlink.operators.pairs import has_binary_label, label_pairs, distinct_paper_ids
from pairlink.operators.refitting import refit
from pairlink.operators.validation import is_ok
from pairlink.schemas import PAIR_KEY
from pairlink.sources.keyed import KeyedTable
from pairlink.sources.lines import parse_pair_lines
from pairlink.sources.merged import MergedTable
from pairlink.sources.versioned import VersionedTable
from pairlink.streaming.feed import FileFeed
from pairlink.workspace import cached

# No regularization: outlier distances inflate a feature's stddev, so any penalty suppresses it.
STREAMING_FIT_SETTINGS = FitSettings(
    penalty=0.0, l1_share=0.0, max_iterations=200, tolerance=1e-9
)


def score_candidates(
    feed: FileFeed, output: str, paper_vectors: KeyedTable, model: LinkModel | CostModel
) -> None:
    """Append each incoming candidate with its score and prediction to ``output/scored``."""
    scored_table = VersionedTable(feed.spark, f"{output}/scored")

    def score_batch(candidates: DataFrame, batch_id: int) -> None:
        predictions = predict(_with_features(candidates, paper_vectors), model)
        scored_table.write(
            batch_id, predictions.select(*PAIR_KEY, "score", "prediction")
        )

    feed.run(feed.read(schemas.PAIRS), score_batch, output)


def track_accuracy(
    feed: FileFeed,
    output: str,
    paper_vectors: KeyedTable,
    citations: KeyedTable,
    model: LinkModel | CostModel,
) -> None:
    """Write the cumulative confusion matrix of all scored candidates to ``output/totals``."""
    totals_table = VersionedTable(feed.spark, f"{output}/totals")

    def update_totals(candidates: DataFrame, batch_id: int) -> None:
        true_edges = citations.fetch(candidates)
        with cached(
            predict(_with_features(candidates, paper_vectors), model)
        ) as predictions:
            matrix = metrics.confusion_matrix(label_pairs(predictions, true_edges))
            totals_table.write(
                batch_id,
                metrics.sum_confusion_matrices(
                    _union_with_previous_state(matrix, totals_table, batch_id)
                ),
            )

    feed.run(feed.read(schemas.PAIRS), update_totals, output)


def track_vocabularies(
    feed: FileFeed,
    output: str,
    size: int = vocabulary.VOCABULARY_SIZE,
    min_df: int = vocabulary.MIN_DOC_FREQ,
) -> None:
    """Publish in ``output/vocabularies`` the vocabularies of all papers so far.

    Spark's state store holds every term's counts and emits those that a batch changed. Counts
    only grow, so the new vocabulary lies among those terms and the previous vocabulary.
    """
    vocabulary_table = VersionedTable(feed.spark, f"{output}/vocabularies")

    def update_vocabularies(updated_counts: DataFrame, batch_id: int) -> None:
        if vocabulary_table.has(batch_id):
            # The state store only commits a batch that has been fully consumed.
            updated_counts.count()
            return
        candidate_terms = (
            _union_with_previous_state(updated_counts, vocabulary_table, batch_id)
            .groupBy("field", "term")
            .agg(
                F.max("term_count").alias("term_count"),
                F.max("doc_freq").alias("doc_freq"),
            )
        )
        vocabulary_table.write(
            batch_id,
            vocabulary.select_top_terms(candidate_terms, size=size, min_df=min_df),
        )

    feed.run(
        vocabulary.count_terms(feed.read(schemas.PAPERS)), update_vocabularies, output
    )


def merge_paper_updates(feed: FileFeed, output: str, catalogue: MergedTable) -> None:
    """Upsert updates into the catalogue. There is no watermark, so late data is never dropped."""
    feed.run(
        feed.read(schemas.PAPER_UPDATES),
        lambda updates, _: catalogue.merge(updates),
        output,
    )


def take_in_labelled_lines(feed: FileFeed, output: str) -> None:
    """Append labelled lines to ``output/accepted`` or ``quarantine``, and update ``daily`` counts.

    There is no watermark: each line is counted under its sent date, however late it arrives.
    """
    accepted_table = VersionedTable(feed.spark, f"{output}/accepted")
    quarantine_table = VersionedTable(feed.spark, f"{output}/quarantine")
    daily_table = VersionedTable(feed.spark, f"{output}/daily")
    label = col("label")
    count_conditions = {
        "n_links": label == 1,
        "n_non_links": label == 0,
        "n_rejected": ~is_ok(),
    }

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        valid_df = lines.filter(is_ok()).select(
            "line_id", "sent_at", *PAIR_KEY, "label"
        )
        invalid_df = lines.filter(~is_ok()).select("line_id", "raw_line", "status")
        indicators = lines.select(
            col("sent_at").cast("date").alias("sent_day"),
            *(
                when(condition, 1).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        by_day = _union_with_previous_state(indicators, daily_table, batch_id).groupBy(
            "sent_day"
        )
        with cached(lines):
            accepted_table.write(batch_id, valid_df)
            quarantine_table.write(batch_id, invalid_df)
            daily_table.write(
                batch_id,
                by_day.agg(*(F.sum(name).alias(name) for name in count_conditions)),
            )

    labelled_lines = feed.read(schemas.PAIR_LINES).filter(
        col("file_kind") == "labelled"
    )
    feed.run(parse_pair_lines(labelled_lines, labelled=True), ingest_batch, output)


def update_link_model(
    feed: FileFeed,
    output: str,
    paper_vectors: KeyedTable,
    settings: FitSettings = STREAMING_FIT_SETTINGS,
) -> None:
    """Write the link model fitted on all labelled pairs so far, with its loss, to ``output/model``.

    The state in ``output/tally`` holds example counts by feature values and label. Each batch
    updates these counts and refits the model, warm-starting from the saved coefficients, so no pair
    is reprocessed and arrival order does not affect the result.
    """
    counts_table = VersionedTable(feed.spark, f"{output}/tally")
    model_table = VersionedTable(feed.spark, f"{output}/model")

    def train_on_batch(pairs: DataFrame, batch_id: int) -> None:
        examples = _with_features(pairs, paper_vectors).withColumn("n_pairs", lit(1))
        grouped_examples = _union_with_previous_state(
            examples, counts_table, batch_id
        ).groupBy(*features.FEATURES, "label")
        counts_table.write(
            batch_id, grouped_examples.agg(F.sum("n_pairs").alias("n_pairs"))
        )
        example_counts = counts_table.read(batch_id)
        previous_model = (
            LinkModel.from_report(model_table.read(batch_id - 1).first())
            if batch_id
            else None
        )
        model = refit(example_counts, previous_model, settings)
        report = example_counts.agg(
            total("n_pairs").alias("n_pairs"),
            *(lit(value).alias(name) for name, value in model.report().items()),
            mean_loss(model.margin()).alias("log_loss"),
        )
        model_table.write(batch_id, report)

    feed.run(
        feed.read(schemas.LABELLED_PAIRS).filter(has_binary_label()),
        train_on_batch,
        output,
    )


def _with_features(pairs: DataFrame, paper_vectors: KeyedTable) -> DataFrame:
    return features.pair_distances(
        pairs, paper_vectors.fetch(distinct_paper_ids(pairs))
    )


def _union_with_previous_state(
    df: DataFrame, table: VersionedTable, batch_id: int
) -> DataFrame:
    """Union ``df`` with the table version written by the previous batch, if any."""
    if batch_id == 0:
        return df
    return df.unionByName(table.read(batch_id - 1), allowMissingColumns=True)
