"""Labelled and featurized pair inputs shared across jobs."""

from pyspark.sql import DataFrame

from pairlink.operators.linking import featurize
from pairlink.operators.pairs import has_binary_label, union_splits
from pairlink.sources.tables import Tables


def labelled_pairs(tables: Tables) -> DataFrame:
    """Return the training and test pairs labelled 0 or 1, with a ``split`` column."""
    return union_splits(train=tables.train_pairs, test=tables.test_pairs).filter(
        has_binary_label()
    )


def labelled_examples(tables: Tables) -> DataFrame:
    """Featurize the labelled pairs of both splits using the shared vocabularies."""
    return featurize(labelled_pairs(tables), tables.papers)


def training_examples(tables: Tables) -> DataFrame:
    """Featurize the training pairs labelled 0 or 1 using the shared vocabularies."""
    return featurize(tables.train_pairs.filter(has_binary_label()), tables.papers)
