import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from pairlink.llm import jobs
from pairlink.llm.token_counts import PieceCounts, count_tokens
from tests.llm import support
from tests.llm.support import make_df, make_documents
from tests.support import assert_same_rows

# Appending these bytes to a serialised SentencePiece model sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_TOKENIZER)


def test_counts_match_full_unigram_encoding(spark, small_dir, tmp_path, model_file):
    processor = SentencePieceProcessor(model_file)
    pieces = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(len(processor))
    ]
    encoder = Unigram(pieces, unk_id=0, byte_fallback=True)
    rows = [
        *support.read_table_rows(small_dir),
        *support.edge_case_documents(),
        *make_documents(["ab" * 9000]),
    ]
    expected = [
        (row[0], len(encoder.tokenize(processor.normalize(row[1] or ""))))
        for row in rows
    ]
    report = jobs.token_counts(spark, support.write_corpus(tmp_path, rows))
    assert_same_rows(report.collect(), expected)


def test_counts_match_sentencepiece_in_unigram_mode(spark, model_file):
    encoder = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + UNIGRAM_TRAINER_SPEC
    )
    docs = make_df(
        spark,
        make_documents(support.random_text(seed, 30) + "\n😀" for seed in range(50)),
    )
    result = count_tokens(
        support.with_conflicting_columns(docs, "n_tokens"), model_file
    ).collect()
    assert [row.n_tokens for row in result] == [
        len(encoder.encode(row.text)) for row in result
    ]
    assert count_tokens(make_df(spark, []), model_file).collect() == []


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("ab▁é", max_size=14),
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(scores, text):
    scores = {piece: float(score) for piece, score in scores.items()}
    encoder = Unigram([("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False)
    assert PieceCounts(scores, byte_fallback=False).in_text(text) == len(
        encoder.tokenize(text)
    )
