"""Quality rules whose cut-offs adapt to each language and source, in built-in functions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from pairlink.llm import quantile_sketch
from pairlink.llm.corpus import staged, sanitized_text
from pairlink.operators.skew import lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_QUARTILES = {"lower": 0.25, "upper": 0.75}


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, which is suspect where it is far above, or below, the usual.

    ``min_spread`` stands in for the interquartile range where nearly all texts have one value.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null where nothing was counted."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", min_spread=0.01),
    Signal("capitals", "n_capitals", "word_chars", min_spread=0.05),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    reach: float = 3.0,
    min_group: int = 50,
) -> DataFrame:
    """Each document's ``text_counts``, the signals in which it is an outlier, and ``kept``.

    A document is kept if it passes the base rule and is within all the ``fit_thresholds`` of its
    language and source; a value equal to a threshold is within it.

    Every input row gives one row, and counts in the thresholds as often as it is repeated. Null is
    a language and a source like any other. A null or empty text has no words and fails the base
    rule, and a long one is counted whole. Other columns are ignored, and no rows give no rows.
    """
    counts = staged(text_counts(docs), "text-counts")
    thresholds = staged(fit_thresholds(counts, signals, reach, min_group), "thresholds")
    outliers = [
        when(~s.value.between(col(f"{s.name}_min"), col(f"{s.name}_max")), s.name)
        for s in signals
    ]
    return (
        lookup(counts.withColumn("group", _group_key()), thresholds, "group", "left")
        .select(*counts.columns, array_compact(array(*outliers)).alias("outlier_in"))
        .withColumn("kept", ~col("base_failed") & (size("outlier_in") == 0))
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, what the rules count in the text, and ``base_failed``.

    Words are split at ASCII whitespace, and only lines with a word count. ``n_dup_lines`` equal an
    earlier line. ``n_repeat_words`` lie in three consecutive words that the text holds twice.
    """
    about = ["doc_id", col("lang").cast("string"), col("source").cast("string")]
    words = col("words")
    lines = col("lines")
    windows = col("windows")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(windows),
    }
    repeats_too_much = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        docs.select(*about, sanitized_text().alias("text"))
        .withColumn("words", regexp_extract_all("text", lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
        )
        .withColumn("windows", _sorted_windows(words))
        .select(
            *about,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | repeats_too_much)
    )


def fit_thresholds(
    counts: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    reach: float = 3.0,
    min_group: int = 50,
) -> DataFrame:
    """``<signal>_min`` and ``<signal>_max`` for each ``group`` of a language and a source.

    They lie ``reach`` interquartile ranges beyond the group's quartiles. Unlike a fixed percentile,
    that removes nothing from a group that is all clean. A group of fewer than ``min_group`` texts
    takes the quartiles of its whole language, from the merged sketches of all sources.
    """
    named = create_map(*(part for s in signals for part in (lit(s.name), s.value)))
    values = counts.select(
        _group_key().alias("group"), explode(named).alias("signal", "value")
    )
    sketches = staged(
        quantile_sketch.build_sketch(values, ["group", "signal"], "value"), "sketches"
    )
    sketches = sketches.withColumn("language", struct("group.lang"))
    wide = ["language", "signal"]
    own = quantile_sketch.estimate_quantiles(sketches, [*wide, "group"], _QUARTILES)
    pooled = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches, wide), wide, _QUARTILES
    )
    both = own.join(pooled.select(*wide, struct(*_QUARTILES).alias("pooled")), wide)

    lower, upper = (
        when(col("n") >= min_group, col(name)).otherwise(col("pooled")[name])
        for name in _QUARTILES
    )
    limits = []
    for signal in signals:
        margin = reach * greatest(upper - lower, lit(signal.min_spread))
        ends = {
            "min": lower - margin if signal.two_sided else lit(0.0),
            "max": upper + margin,
        }
        for end, limit in ends.items():
            chosen = F.max(when(col("signal") == signal.name, limit))
            limits.append(chosen.alias(f"{signal.name}_{end}"))
    return both.groupBy("group").agg(*limits)


def _group_key() -> Column:
    """Language and source as one join key, which matches even if they are null."""
    return struct("lang", "source")


def _sorted_windows(words: Column) -> Column:
    """Each window's ``phrase`` and ``first`` word, with equal phrases next to each other."""

    def window(_: Column, first: Column) -> Column:
        phrase = concat_ws(" ", *(words[first + i] for i in range(_REPEAT_WINDOW)))
        return struct(phrase.alias("phrase"), first.alias("first"))

    return sort_array(transform(F.slice(words, _REPEAT_WINDOW, size(words)), window))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        before = get(windows, i - 1)
        after = get(windows, i + 1)
        return (window.phrase == before.phrase) | (window.phrase == after.phrase)

    def covered(window: Column) -> Column:
        return sequence(window["first"], window["first"] + _REPEAT_WINDOW - 1)

    return size(
        array_distinct(flatten(transform(F.filter(windows, is_repeated), covered)))
    )
