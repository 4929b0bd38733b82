"""Readers for the Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairlink import schemas


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet`` (a file or directory) with its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def papers(self) -> DataFrame:
        """The catalogue, one row per paper."""
        return self._read("papers", schemas.PAPERS)

    @property
    def train_pairs(self) -> DataFrame:
        """Labelled training pairs."""
        return self._read("train_pairs", schemas.LABELLED_PAIRS)

    @property
    def test_pairs(self) -> DataFrame:
        """Held-out labelled pairs."""
        return self._read("test_pairs", schemas.LABELLED_PAIRS)

    @property
    def candidate_pairs(self) -> DataFrame:
        """Unlabelled pairs to classify."""
        return self._read("candidate_pairs", schemas.PAIRS)

    @property
    def citations(self) -> DataFrame:
        """The ground-truth citation network, for evaluation only."""
        return self._read("citations", schemas.PAIRS)

    @property
    def paper_updates(self) -> DataFrame:
        """New and revised papers."""
        return self._read("paper_updates", schemas.PAPER_UPDATES)

    @property
    def submissions(self) -> DataFrame:
        """New papers whose abstracts have not been cleaned."""
        return self._read("submissions", schemas.SUBMISSIONS)

    @property
    def submission_citations(self) -> DataFrame:
        """Ground-truth citations made by the submissions, for evaluation only."""
        return self._read("submission_citations", schemas.SUBMISSION_CITATIONS)

    @property
    def paper_lines(self) -> DataFrame:
        """Unparsed lines of a paper file."""
        return self._read("paper_lines", schemas.PAPER_LINES)

    @property
    def pair_lines(self) -> DataFrame:
        """Unparsed lines of labelled, candidate and network files."""
        return self._read("pair_lines", schemas.PAIR_LINES)

    @property
    def stop_words(self) -> DataFrame:
        """Stop words to remove when cleaning abstracts."""
        return self._read("stop_words", schemas.STOP_WORDS)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
