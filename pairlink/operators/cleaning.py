"""Stop word removal and text cleaning for raw abstracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from pairlink.functions import text
from pairlink.operators.skew import lookup, repartition_small_input

# Stop word lists up to this size are inlined in the query plan; larger ones use an anti join.
MAX_INLINE_STOP_WORDS = 5000


def remove_stop_words(df: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Add ``kept``: the ``words`` array without stop words, preserving order and duplicates."""
    stop_words = stop_words.select("word").dropna()
    stop_list = [row.word for row in stop_words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(stop_list) <= MAX_INLINE_STOP_WORDS:
        return df.withColumn(
            "kept", F.filter("words", lambda word: ~word.isin(stop_list))
        )
    exploded = df.select(key, posexplode("words").alias("place", "word"))
    filtered = (
        lookup(exploded, stop_words, "word", "left_anti")
        .groupBy(key)
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("kept"))
    )
    return df.join(filtered, key, "left").withColumn("kept", coalesce("kept", array()))


def abstract_words(papers: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Split each raw abstract into ``words``, and add ``kept`` with stop words removed."""
    tokenized = repartition_small_input(papers).withColumn(
        "words", text.words(col("abstract"))
    )
    return remove_stop_words(tokenized, key, stop_words)


def clean_abstracts(papers: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Normalise each raw abstract to the catalogue format, and count the words kept and removed."""
    return abstract_words(papers, key, stop_words).select(
        key,
        when(col("abstract").isNotNull(), array_join("kept", " ")).alias(
            "clean_abstract"
        ),
        size("kept").alias("n_kept"),
        (size("words") - size("kept")).alias("n_removed"),
    )
