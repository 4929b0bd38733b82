import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairlink.llm import jobs, ngram_counts
from pairlink.llm.ngram_lm import score_documents
from tests.llm import support
from tests.llm.support import make_df, make_documents
from tests.support import assert_same_rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def trigrams(text):
    padded = ["start", "start", *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def count_ngrams(texts):
    """Count n-grams and their contexts. Context counts are keyed by ``(*context, None)``."""
    ngrams = [
        gram[skip:] for text in texts for gram in trigrams(text) for skip in range(3)
    ]
    return Counter(ngrams) + Counter((*gram[:-1], None) for gram in ngrams)


def token_estimates(text, get_count, vocab_size):
    for gram in trigrams(text):
        estimates, bucket = [1 / (vocab_size + 1)], None
        for order in (1, 2, 3):
            if context_count := get_count((*gram[-order:-1], None)):
                estimates.append(get_count(gram[-order:]) / context_count)
                bucket = order, context_count.bit_length()
        yield bucket, estimates


def reference_scores(training_texts, texts):
    """Score texts using deleted interpolation, fitting the weights on all training tokens."""
    counts = count_ngrams(training_texts)
    held_out = defaultdict(list)
    weights = {}
    vocab_size = len({token for text in training_texts for token in tokenize(text)})
    for text in training_texts:
        doc_counts = count_ngrams([text])
        for bucket, estimates in token_estimates(
            text, lambda gram: counts[gram] - doc_counts[gram], vocab_size
        ):
            held_out[bucket].append(estimates)
    for bucket, estimates in held_out.items():
        weights[bucket], estimates = np.ones(len(estimates[0])), np.array(estimates)
        for _ in range(200):
            weighted = weights[bucket] * estimates
            expected_counts = 1 + (weighted / weighted.sum(axis=1, keepdims=True)).sum(
                axis=0
            )
            weights[bucket] = expected_counts / expected_counts.sum()
    return [
        sum(
            math.log10(np.average(estimates, weights=weights.get(bucket)))
            for bucket, estimates in token_estimates(
                text, counts.__getitem__, vocab_size
            )
        )
        for text in texts
    ]


def generate_markov_text(seed):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(rng.randint(0, 80)):
        words.append(
            (words[-1] + 3 * words[-2]) % 23
            if rng.random() < 0.7
            else rng.randrange(40)
        )
    return " ".join(map(str, words[2:]))


def test_counts_and_base_scores_match_brute_force(spark, small_dir, tmp_path):
    rows = [*support.read_table_rows(small_dir), *support.edge_case_documents()]
    held_out = [
        row[0] is not None and zlib.crc32(b"%d" % row[0]) % 5 == 1 for row in rows
    ]
    train_counts = Counter(
        t
        for row, is_held_out in zip(rows, held_out)
        if not is_held_out
        for t in tokenize(row[1])
    )
    n_train_tokens = train_counts.total()
    expected = []
    for row, is_held_out in zip(rows, held_out):
        counts = [train_counts[token] for token in tokenize(row[1])]
        base_score = sum(
            math.log10((c + 0.5) / (n_train_tokens + 0.5 * (len(train_counts) + 1)))
            for c in counts
        )
        expected.append(
            (
                row[0],
                is_held_out,
                len(counts),
                sum(map(bool, counts)),
                n_train_tokens,
                base_score,
            )
        )
    report = jobs.language_model_scores(
        spark, support.write_corpus(tmp_path, rows)
    ).collect()
    assert_same_rows([row[:6] for row in report], expected)
    assert all(-math.inf < row.score < 0 for row in report)


@pytest.mark.usefixtures("as_if_large")
def test_scores_match_brute_force_across_many_shards_and_buckets(spark):
    texts = [generate_markov_text(seed) for seed in range(250)]
    docs = support.with_conflicting_columns(
        make_df(spark, make_documents(texts)), "score", "is_training", "shard_id"
    )
    scored = score_documents(
        docs, col("doc_id") < 200, shard_bytes=2000, bucket_keys=300
    )
    scored = scored.orderBy("doc_id").collect()
    assert [row.score for row in scored] == pytest.approx(
        reference_scores(texts[:200], texts), rel=0.02
    )
    assert all(row.deleted_score == row.score for row in scored[200:])
    assert sum(row.score - row.deleted_score for row in scored[:200]) > 0
    assert sum(row.score - 0.8 * row.base_score for row in scored[200:]) > 0


def test_pre_aggregation_reduces_bucket_skew_without_changing_scores(
    spark, monkeypatch
):
    original_aggregate = ngram_counts._added_up
    max_bucket_rows = []

    def aggregate_spy(requests):
        max_bucket_rows.append(
            requests.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_aggregate(requests)

    monkeypatch.setattr(ngram_counts, "_added_up", aggregate_spy)
    docs = make_df(
        spark,
        make_documents(f"common {generate_markov_text(seed)}" for seed in range(300)),
    ).coalesce(1)
    options = {"order": 2, "shard_bytes": 1, "bucket_keys": 400}
    direct, pre_aggregated = (
        score_documents(docs, col("doc_id") < 280, pool_shards=n, **options).collect()
        for n in (300, 30)
    )
    assert_same_rows(pre_aggregated, direct)
    assert max_bucket_rows == [300, 300, 10, 10]


def test_handles_empty_training_set_or_documents(spark):
    untrained = score_documents(
        make_df(spark, make_documents(["a b"])), lit(None)
    ).first()
    assert (untrained.n_tokens, untrained.score, untrained.base_score) == (3, 0.0, 0.0)
    assert score_documents(make_df(spark, []), lit(True)).collect() == []
