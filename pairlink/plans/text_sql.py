"""DuckDB reference queries for the text jobs."""

from pairlink.plans.inputs_sql import (
    FIELDS_CTE,
    SIDE_VOCABULARIES_CTE,
    TERM_COUNTS_CTE,
    VOCABULARY_CTE,
    tokens_cte,
    vectors_cte,
)

_SUBMISSION_WORDS_CTE = r"""
submission_words AS (
    SELECT *, word NOT IN (SELECT word FROM stop_words) AS kept
    FROM (SELECT submission_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
          FROM (SELECT submission_id,
                       regexp_extract_all(lower(abstract), '[\pL\pN]+(?:-[\pL\pN]+)*') AS words
                FROM submissions)))"""

PAPER_TOKENS = f"""
WITH {tokens_cte()}
SELECT paper_id, field, token_pos::INT AS token_pos, term AS token FROM tokens
"""

CLEAN_ABSTRACTS = f"""
WITH {_SUBMISSION_WORDS_CTE}
SELECT submission_id,
       if(has_abstract, coalesce(string_agg(word, ' ' ORDER BY place) FILTER (kept), ''), NULL)
           AS clean_abstract,
       (count(*) FILTER (kept))::INT AS n_kept, (count(*) FILTER (NOT kept))::INT AS n_removed
FROM (SELECT submission_id, abstract IS NOT NULL AS has_abstract FROM submissions)
LEFT JOIN submission_words USING (submission_id)
GROUP BY submission_id, has_abstract
"""

TERM_STATS = (
    f"WITH {TERM_COUNTS_CTE} SELECT *, doc_freq >= 10 AS is_frequent FROM term_counts"
)

SHARED_VOCABULARIES = f"WITH {VOCABULARY_CTE} SELECT * FROM vocabulary"

PER_SIDE_VOCABULARIES = f"WITH {SIDE_VOCABULARIES_CTE} SELECT * FROM side_vocabularies"

VOCABULARY_DRIFT = f"""
WITH {SIDE_VOCABULARIES_CTE}, {FIELDS_CTE},
every_vocabulary AS (
    SELECT unnest(['train', 'test']) AS split, *
    FROM (SELECT unnest(['source', 'target']) AS side, field FROM fields))
SELECT e.*, count(v.term)::INT AS n_terms, count(b.term)::INT AS n_common,
       (count(*) FILTER (v.term_index = b.term_index))::INT AS n_same_rank
FROM every_vocabulary e
LEFT JOIN side_vocabularies v USING (split, side, field)
LEFT JOIN (SELECT * FROM side_vocabularies WHERE split = 'train' AND side = 'source') b
    ON b.field = v.field AND b.term = v.term
GROUP BY ALL
"""

COUNT_VECTORS = f"WITH {VOCABULARY_CTE}, {vectors_cte()} SELECT * FROM vectors"

SUBMISSION_VECTORS = f"""
WITH {VOCABULARY_CTE}, {_SUBMISSION_WORDS_CTE}
SELECT submission_id, term_index, term, count(*) AS term_count
FROM submission_words JOIN vocabulary ON term = word
WHERE kept AND field = 'abstract' GROUP BY ALL
"""

VOCABULARY_COVERAGE = f"""
WITH {TERM_COUNTS_CTE}, {FIELDS_CTE},
settings AS (
    SELECT *, unnest([10, 100]) AS min_df
    FROM (SELECT field, unnest([100, 1000, 10000]) AS vocab_size FROM fields)),
chosen AS (
    SELECT * FROM settings JOIN term_counts USING (field) WHERE doc_freq >= min_df
    QUALIFY row_number() OVER (
        PARTITION BY field, vocab_size, min_df ORDER BY term_count DESC, term) <= vocab_size)
SELECT s.*, count(DISTINCT term)::INT AS n_terms, count(term) AS covered_tokens,
       count(term) / any_value(n_tokens) AS coverage,
       (SELECT count(*) FROM papers) - count(DISTINCT paper_id) AS n_empty_papers
FROM settings s
LEFT JOIN (SELECT field, count(*) AS n_tokens FROM tokens GROUP BY ALL) USING (field)
LEFT JOIN (SELECT * FROM chosen JOIN tokens USING (field, term)) USING (field, vocab_size, min_df)
GROUP BY s.field, s.vocab_size, s.min_df
"""
