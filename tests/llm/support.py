"""Helpers for building small document tables in the corpus tests. All text is synthetic."""

import hashlib
import random
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def random_text(seed, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **labels
) -> list[tuple]:
    return [
        make_document(doc_id, text, **labels)
        for doc_id, text in enumerate(texts, first_id)
    ]


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long text, and duplicate rows and IDs."""
    duplicate_row = make_document(-5, random_text("repeated", 80))
    return [
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\n "),
        make_document(-4, random_text("unlabelled", 70), lang=None, source=None),
        duplicate_row,
        duplicate_row,
        make_document(-6, random_text("one", 60)),
        make_document(-6, random_text("other", 60)),
        make_document(None, random_text("nameless", 60)),
        make_document(None, None, None, None),
        make_document(-7, "\x00 naïve 😀 ΑΒΓ Straße\r\n\x0b\x0cİ"),
        make_document(2**62, random_text("long", 200_000)),
    ]


def to_arrow_table(
    rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema)).repartition(3)


def write_corpus(
    data_dir, rows: Iterable[tuple], benchmark_rows: Iterable[tuple] = ()
) -> str:
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table(benchmark_rows, BENCHMARK_SCHEMA), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    return list(zip(*pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return docs.withColumns({name: lit("extra") for name in names})


def sha256_hex(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def format_spans(spans: Iterable[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
