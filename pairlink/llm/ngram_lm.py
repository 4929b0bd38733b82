"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of
each order. The weights are bucketed by the longest context seen in training and the log2 of its
count. They are fitted on leave-one-out counts: each training document in turn is removed from the
counts and predicted from the rest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pairlink.llm.corpus import BATCH_BYTES, staged
from pairlink.llm.ngram_counts import Shard, count_ngrams, read_shards

MAX_ORDER = 4

_FREQUENCY_CLASSES = 24
_RATIO_STEPS = 16
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5

_SCORE_SCHEMA = """doc_id BIGINT, is_training BOOLEAN, n_tokens BIGINT, n_known BIGINT,
    base_score DOUBLE, score DOUBLE, deleted_score DOUBLE"""


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    shard_bytes: int = BATCH_BYTES,
    bucket_keys: int = 2**20,
    pool_shards: int = 2**16,
) -> DataFrame:
    """Train an unpruned model on the rows matching ``is_training``, then score every document.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. In addition
    to ``doc_id``, ``is_training`` and ``train_tokens``, the result contains:

    - ``n_tokens``, the token count, and ``n_known``, the number of those seen in training;
    - ``score``, the log10 probability of the text under the model;
    - ``deleted_score``, the leave-one-out score, which excludes the document's own counts so that
      training documents are comparable with other documents;
    - ``base_score``, the score under a unigram model with add-0.5 smoothing.

    The last three arguments limit per-task memory (see ``ngram_counts``) and do not affect results.

    Returns one row per input row. Duplicate rows are counted each time, and ids may be null. Null
    or empty text contains only the end token, and long text is not truncated. A null condition is
    treated as false. With no training data, all scores are 0. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}: {order}")
    train_filter = is_training.eqNullSafe(True)
    ngram_counts = count_ngrams(
        docs, train_filter, order, shard_bytes, bucket_keys, pool_shards
    )
    model = _Estimator(order, ngram_counts.n_training, ngram_counts.n_distinct)
    cell_counts = ngram_counts.shards.mapInArrow(
        model.held_out_counts, "cell BIGINT, n BIGINT"
    )
    held_out = staged(
        cell_counts.groupBy("cell").agg(F.sum("n").alias("n")), "held-out"
    )
    weights = model.fit_weights(held_out.toArrow().sort_by("cell"))
    scores = ngram_counts.shards.mapInArrow(
        partial(model.scores, weights=weights), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "train_tokens", lit(ngram_counts.n_training).cast("bigint")
    )


def fit_mixture_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    counts: np.ndarray,
    is_allowed: np.ndarray,
) -> np.ndarray:
    """Fit the weight of each component (row) in each bucket (column) by expectation-maximisation.

    Each observation has a bucket, a column of ``estimates`` and a count. Every allowed weight gets
    a pseudocount of one, so none drops to zero and empty buckets get uniform weights.
    """
    weights = is_allowed / is_allowed.sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        posteriors = weights[:, buckets] * estimates
        posteriors *= counts / posteriors.sum(axis=0)
        expected = is_allowed + np.array(
            [np.bincount(buckets, p, weights.shape[1]) for p in posteriors]
        )
        previous, weights = weights, expected / expected.sum(axis=0)
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class _Estimator:
    order: int
    n_training: int
    n_distinct: int

    @property
    def _grid(self) -> tuple[int, ...]:
        """Histogram shape: a bucket axis, plus a quantised log2(max / estimate) axis per order."""
        return (
            (self.order + 1) * _FREQUENCY_CLASSES,
            *[_RATIO_STEPS] * (self.order + 1),
        )

    def held_out_counts(
        self, shards: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate training tokens into a histogram whose size is independent of the corpus."""
        for _, shard in read_shards(shards):
            _, deleted_counts = self._counts(shard)
            buckets, estimates = self._estimates(shard, deleted_counts)
            ratios = np.maximum(
                estimates / estimates.max(axis=0), 0.5 ** (_RATIO_STEPS - 1)
            )
            ratio_bins = np.rint(-np.log2(ratios, dtype=np.float32)).astype(np.int8)
            cells = np.ravel_multi_index((buckets, *ratio_bins), self._grid)
            unique_cells, n = np.unique_counts(
                cells[np.repeat(shard.is_training, shard.lengths)]
            )
            yield pa.record_batch({"cell": unique_cells, "n": n})

    def fit_weights(self, held_out: pa.Table) -> np.ndarray:
        buckets, *ratio_bins = np.unravel_index(held_out["cell"].to_numpy(), self._grid)
        highest_order = np.arange(self._grid[0]) // _FREQUENCY_CLASSES
        is_allowed = np.arange(self.order + 1)[:, None] <= highest_order
        estimates = 0.5 ** np.array(ratio_bins)
        return fit_mixture_weights(
            buckets, estimates, held_out["n"].to_numpy(), is_allowed
        )

    def scores(
        self, shards: Iterable[pa.RecordBatch], weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for _, shard in read_shards(shards):
            sum_by_document = partial(np.add.reduceat, indices=shard.starts)
            full_counts, deleted_counts = self._counts(shard)
            unigram_probs = (full_counts[1] + 0.5) / (
                self.n_training + 0.5 * (self.n_distinct + 1)
            )
            columns = {
                "doc_id": shard.doc_ids,
                "is_training": shard.is_training,
                "n_tokens": shard.lengths,
                "n_known": sum_by_document(full_counts[1] > 0, dtype=np.int64),
                "base_score": sum_by_document(np.log10(unigram_probs)),
            }
            for name, counts in ("score", full_counts), (
                "deleted_score",
                deleted_counts,
            ):
                buckets, estimates = self._estimates(shard, counts)
                probs = sum(
                    w[buckets] * estimate for w, estimate in zip(weights, estimates)
                )
                columns[name] = sum_by_document(np.log10(probs))
            yield pa.record_batch(columns)

    def _counts(self, shard: Shard) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each token's full and leave-one-document-out counts, from order 0 up."""
        doc_counts = np.repeat(shard.lengths * shard.is_training, shard.lengths)
        full = [np.full(len(doc_counts), self.n_training)]
        deleted = [self.n_training - doc_counts]
        for order in range(1, self.order + 1):
            counts, doc_counts = shard.counts(order)
            full.append(counts)
            deleted.append(counts - doc_counts)
        return full, deleted

    def _estimates(
        self, shard: Shard, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and one row of probability estimates per order."""
        estimates = np.full((self.order + 1, len(counts[0])), 1 / (self.n_distinct + 1))
        buckets = np.zeros(len(counts[0]), np.intp)
        for order in range(1, self.order + 1):
            context_counts = counts[0]
            if order > 1:
                # The context is the preceding (n-1)-gram. At a document start, use the end token's
                # count, since there are as many starts as ends.
                context_counts = np.roll(counts[order - 1], 1)
                context_counts[shard.starts] = counts[1][
                    shard.starts + shard.lengths - 1
                ]
            estimates[order] = counts[order] / np.maximum(context_counts, 1)
            freq_class = np.minimum(np.frexp(context_counts)[1], _FREQUENCY_CLASSES) - 1
            buckets = np.where(
                context_counts > 0, order * _FREQUENCY_CLASSES + freq_class, buckets
            )
        return buckets, estimates
