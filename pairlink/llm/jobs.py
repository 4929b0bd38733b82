"""Jobs that each run one operator over a data directory and return one report row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from pairlink.llm import pii, secret_scan, spans
from pairlink.llm.corpus import read_documents, read_table, sanitized_text
from pairlink.llm.decontamination import decontaminate
from pairlink.llm.language_id import fit_language_model, identify_languages
from pairlink.llm.mixing import sample_mixture
from pairlink.llm.ngram_lm import score_documents
from pairlink.llm.quality import evaluate_quality
from pairlink.llm.simhash import near_duplicate_groups
from pairlink.llm.substring_dedup import remove_repeats
from pairlink.llm.token_counts import count_tokens
from pairlink.llm.topics import with_topics

DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern matches."""
    pattern_matches = F.filter("pii", lambda span: span.by_pattern)
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id", *_span_report(col("pii"), pattern_matches, pii.PATTERN_KINDS)
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    secret_spans = col("secrets")
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *_span_report(secret_spans, spans.filter_by_kind(secret_spans, *kinds), kinds),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate substrings (100+ bytes) per document, with a digest of the retained text."""
    n_bytes = octet_length(sanitized_text()).cast("bigint")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "document.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    targets = dict.fromkeys(["source", "lang", "topic"])
    mixture_df = sample_mixture(with_topics(read_documents(spark, data_dir)), targets)
    return mixture_df.select("doc_id", *targets, "n_tokens", "probability", "selected")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    formatted_spans = transform(
        "lang_spans", lambda s: concat_ws(":", s.lang, s.start, s.end)
    )
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(formatted_spans, ",").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, using a tokenizer model from ``$TOKENIZER_DIR`` by default."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return count_tokens(read_documents(spark, data_dir), model_file).select(
        "doc_id", "n_tokens"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the documents."""
    return score_documents(
        read_documents(spark, data_dir), ~_in_fold(1, n_folds=5)
    ).select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "deleted_score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against the baseline for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outlier_in", ",").alias("outlier_in"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _span_report(
    all_spans: Column, base_spans: Column, kinds: list[str]
) -> list[Column]:
    return [
        *(
            _array_size(spans.filter_by_kind(base_spans, kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    ]


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")
