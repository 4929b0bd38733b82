"""Paper count vectors and pairwise features.

Text is tokenized and counted once per paper. Only sparse vectors are joined to the pairs.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    map_from_arrays,
    size,
    unwrap_udt,
    when,
)

from pairlink.functions import text, vectors
from pairlink.functions.barriers import pushdown_barrier, prevent_column_pruning
from pairlink.functions.literals import literal
from pairlink.operators.pairs import filter_dated_papers, join_papers, year_gap
from pairlink.operators.skew import may_be_broadcastable, repartition_small_input
from pairlink.operators.vocabulary import SIDE_KEY, Vocabularies, Vocabulary
from pairlink.schemas import PAIR_KEY, SIDES, SPLITS, TEXT_FIELDS
from pairlink.workspace import materialize

# Feature column names, in feature vector order.
FEATURES = ("abstract_dist", "title_dist", "year_diff")


def count_vectorize(rows: DataFrame, column: str, terms: Sequence[str]) -> DataFrame:
    """Replace a token column with a sparse count vector over ``terms``."""
    # MLlib rejects an empty vocabulary, so fall back to a space, which never matches a token.
    vectorizer = _build_count_vectorizer(rows.sparkSession, terms or [" "])
    vectorizer.setInputCol(column).setOutputCol("_counts")
    counts = col("_counts")
    entries = map_from_arrays(counts["indices"], counts["values"].cast("array<int>"))
    return (
        vectorizer.transform(rows)
        .withColumn("_counts", unwrap_udt(counts))
        .withColumn("_counts", entries)
        .withColumn(column, vectors.sparse_vector(counts))
        .drop("_counts")
    )


def vectorize(
    papers: DataFrame, vocabularies: Vocabularies, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Replace each text field with its count vector, which is empty if no vocabulary term occurs."""
    papers = repartition_small_input(papers).withColumns(
        {field: text.tokenize(col(field)) for field in fields}
    )
    for field in fields:
        papers = count_vectorize(papers, field, vocabularies[field].terms)
    return papers


def paper_vectors(papers: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Return the year and both count vectors of each dated paper, as input to ``pair_distances``."""
    return vectorize(
        filter_dated_papers(papers).select("paper_id", "pub_year", *TEXT_FIELDS),
        vocabularies,
    )


def abstract_vectors(papers: DataFrame) -> DataFrame:
    """Fit a vocabulary on the abstracts and return each paper's abstract as a count vector."""
    abstracts = papers.select("paper_id", "abstract")
    return vectorize(abstracts, Vocabularies.fit(abstracts, ["abstract"]), ["abstract"])


def pack_paper_vectors(papers: DataFrame) -> DataFrame:
    """Pack both count vectors of each paper to reduce shuffle size."""
    return papers.withColumns(
        {field: vectors.pack(col(field)) for field in TEXT_FIELDS}
    )


def unpacked(rows: DataFrame, side: str) -> DataFrame:
    """Unpack one side's count vectors, reversing ``pack_paper_vectors``."""
    vector_cols = [f"{side}_{field}" for field in TEXT_FIELDS]
    return rows.withColumns({name: vectors.unpack(col(name)) for name in vector_cols})


def compare_pairs(
    pairs: DataFrame,
    papers: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    sides: Sequence[str] = SIDES,
    unpack: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Join expensive paper columns, such as vectors, to both sides of each pair and apply ``compare``.

    ``papers`` is computed once: small inputs are materialized so that their size is known, and
    large inputs reuse one exchange for both sides. Packed papers require an ``unpack`` function,
    which is applied to each side only after its last shuffle.
    """
    if may_be_broadcastable(papers):
        pairs = repartition_small_input(pairs)
        papers = materialize(papers)
    if unpack is None:
        return join_papers(pairs, papers, then=compare, sides=sides)
    return join_papers(
        pairs,
        papers,
        then=lambda joined: compare(unpack(joined, sides[0])),
        derive=lambda table, side: _unpack_shuffled_side(
            table, side, None if side == sides[0] else unpack
        ),
        sides=sides,
    )


def pair_distances(pairs: DataFrame, papers: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the three ``FEATURES`` to pairs whose papers are both in the ``paper_vectors`` output.

    ``extra_cols`` lists additional paper columns to keep, such as ``source_pub_year``.
    """
    if may_be_broadcastable(papers):
        featurized = compare_pairs(pairs, papers, with_distances)
    else:
        featurized = compare_pairs(
            pairs, pack_paper_vectors(papers), with_distances, unpack=unpacked
        )
    return featurized.select(*pairs.columns, *extra_cols, *FEATURES)


def pair_distances_per_side(
    pairs: DataFrame,
    papers: DataFrame,
    side_vocabularies: DataFrame,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Add the ``FEATURES`` using a separate vocabulary for each split and side.

    Counts are compared by term rank, although equal ranks may be different words. Each text is
    vectorized once over its field's combined vocabulary. The vectors are shuffled once for both
    sides and only then reindexed to each vocabulary's ranks. Each pair carries only the vectors
    for its own split, in packed form.
    """
    fitted_vocabs = Vocabularies.from_table(side_vocabularies, SIDE_KEY)
    combined_vocabs = Vocabularies()
    for field in TEXT_FIELDS:
        terms = (
            term
            for key in fitted_vocabs
            if key[-1] == field
            for term in fitted_vocabs[key].terms
        )
        combined_vocabs[field] = Vocabulary(tuple(dict.fromkeys(terms)))
    vectorized = materialize(paper_vectors(papers, combined_vocabs))
    input_pairs = (
        repartition_small_input(pairs) if may_be_broadcastable(vectorized) else pairs
    )

    def reindex_vectors(table: DataFrame, side: str) -> DataFrame:
        reindexed_cols = {
            f"{side}_{field}_{split}": _reindex_to_vocabulary(
                col(f"{side}_{field}"),
                combined_vocabs[field],
                fitted_vocabs[split, side, field],
            )
            for field, split in product(TEXT_FIELDS, splits)
        }
        table = table.withColumns(reindexed_cols)
        table = table.withColumns(
            {name: vectors.sparse_vector(col(name)) for name in reindexed_cols}
        )
        if side == SIDES[0]:
            table = table.withColumns(
                {name: vectors.pack(col(name)) for name in reindexed_cols}
            )
        return table

    def select_split_vectors(joined: DataFrame, side: str) -> DataFrame:
        split_vectors = {
            name: coalesce(
                *(when(col("split") == s, col(f"{name}_{s}")) for s in splits)
            )
            for name in (f"{side}_{field}" for field in TEXT_FIELDS)
        }
        return joined.withColumns(split_vectors)

    def compare(joined: DataFrame) -> DataFrame:
        return with_distances(unpacked(joined, SIDES[0]))

    featurized = join_papers(
        input_pairs,
        vectorized,
        then=compare,
        derive=reindex_vectors,
        choose=select_split_vectors,
    )
    return featurized.select(*pairs.columns, *FEATURES)


def compare_vectors(
    joined: DataFrame, metric: Callable[..., Column], suffix: str, fields: Sequence[str]
) -> DataFrame:
    """Add ``<field>_<suffix>`` by applying a ``functions.vectors`` metric to each field's two vectors."""
    vector_pairs = {
        f"{field}_{suffix}": [col(f"{side}_{field}") for side in SIDES]
        for field in fields
    }
    shared_indices = {
        name: vectors.shared_indices(*pair) for name, pair in vector_pairs.items()
    }
    metric_cols = {
        name: metric(*pair, col(name)) for name, pair in vector_pairs.items()
    }
    return joined.withColumns(shared_indices).withColumns(metric_cols)


def with_distances(joined: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to pairs joined with their papers' vectors."""
    distances = compare_vectors(joined, vectors.squared_distance, "dist", TEXT_FIELDS)
    return distances.withColumn("year_diff", year_gap())


def feature_columns() -> list[Column]:
    """Return the ``FEATURES`` output columns: distances cast to double, the year gap unchanged."""
    return [*(col(name).cast("double") for name in FEATURES[:2]), col(FEATURES[2])]


def assemble_features(*features: Column | str) -> Column:
    """Assemble the features into a dense MLlib vector, in the order given."""
    return array_to_vector(array(*features).cast("array<double>"))


def as_examples(featurized: DataFrame) -> DataFrame:
    """Project to the stored example schema: keys, label, ``FEATURES`` and a ``features`` vector."""
    other_cols = featurized.drop(*FEATURES).columns
    return featurized.select(
        *other_cols, *feature_columns(), assemble_features(*FEATURES).alias("features")
    )


def filter_nonempty_papers(papers: DataFrame, field: str = "abstract") -> DataFrame:
    """Keep papers with a nonzero count vector for ``field``."""
    return papers.withColumn(field, pushdown_barrier(col(field))).filter(
        size(f"{field}.entries") > 0
    )


def drop_empty_vectors(
    pairs: DataFrame, papers: DataFrame, field: str = "abstract"
) -> DataFrame:
    """Keep pairs whose vectors are both non-empty, adding their entry counts as ``<side>_terms``."""
    sizes = filter_nonempty_papers(papers, field).select(
        "paper_id", size(f"{field}.entries").alias("terms")
    )
    nonempty_pairs = compare_pairs(pairs, sizes, lambda joined: joined)
    return nonempty_pairs.select(*pairs.columns, "source_terms", "target_terms")


def _unpack_shuffled_side(
    table: DataFrame, side: str, unpack: Callable[..., DataFrame] | None
) -> DataFrame:
    """Prevent column pruning so both sides reuse one shuffle, then optionally unpack this side."""
    side_cols = [
        name for name in table.drop(*PAIR_KEY).columns if name.startswith(side)
    ]
    table = prevent_column_pruning(table, side_cols)
    return unpack(table, side) if unpack else table


def _build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a model like ``CountVectorizerModel.from_vocabulary``, without a JVM call per term."""
    newline_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile("\n")
    model_class = getattr(
        spark._jvm, "org.apache.spark.ml.feature.CountVectorizerModel"
    )
    return CountVectorizerModel(
        model_class(newline_pattern.split("\n".join(terms), -1))
    )


def _reindex_to_vocabulary(
    vector: Column, combined_vocab: Vocabulary, side_vocab: Vocabulary
) -> Column:
    """Reindex a vector's counts from ``combined_vocab`` indices to ``side_vocab`` ranks."""
    rank_by_term = {term: rank for rank, term in enumerate(side_vocab.terms)}
    ranks = literal(
        [rank_by_term.get(term) for term in combined_vocab.terms], "array<int>"
    )
    return vectors.reindex(vector["entries"], ranks)
