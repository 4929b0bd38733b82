"""Shared DuckDB CTEs for tokens, vocabularies and pair features.

The SQL implements each definition as simply as possible and shares no constants with the Spark
code. DuckDB lowercases per character, so it differs from Unicode on final sigma and dotted I.
"""

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"

FIELDS_CTE = "fields AS (SELECT unnest(['title', 'abstract']) AS field)"

LABELLED_CTE = """
labelled AS (
    SELECT 'train' AS split, * FROM train_pairs WHERE label IN (0, 1)
    UNION ALL
    SELECT 'test', * FROM test_pairs WHERE label IN (0, 1))"""

LATEST_UPDATES_CTE = """
latest_updates AS (
    SELECT * FROM paper_updates WHERE paper_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY paper_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1),
updated_papers AS (
    SELECT paper_id, pub_year, title, authors, journal, abstract, update_id FROM latest_updates
    UNION ALL
    SELECT *, NULL FROM papers ANTI JOIN latest_updates USING (paper_id))"""


def tokens_cte(papers_table: str = "papers", cte_name: str = "tokens") -> str:
    """Build a CTE that tokenizes ``papers_table`` into ``paper_id, field, token_pos, term``."""
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT paper_id, field, generate_subscripts(pieces, 1) - 1 AS token_pos, unnest(pieces) AS term
    FROM (
        SELECT paper_id, field,
               string_split(rtrim(regexp_replace(lower(text), '{WHITESPACE_PATTERN}', ' ', 'g'), ' '), ' ')
                   AS pieces
        FROM (SELECT paper_id, 'title' AS field, title AS text FROM {papers_table}
              UNION ALL
              SELECT paper_id, 'abstract', abstract FROM {papers_table})
        WHERE NOT regexp_full_match(text, '{WHITESPACE_PATTERN}+')))"""


TERM_COUNTS_CTE = f"""{tokens_cte()},
term_counts AS (
    SELECT field, term, count(*) AS term_count, count(DISTINCT paper_id) AS doc_freq
    FROM tokens GROUP BY ALL)"""

VOCABULARY_CTE = f"""{TERM_COUNTS_CTE},
vocabulary AS MATERIALIZED (
    SELECT field,
           (row_number() OVER (PARTITION BY field ORDER BY term_count DESC, term) - 1)::INT
               AS term_index,
           term, term_count, doc_freq
    FROM term_counts WHERE doc_freq >= 10 QUALIFY term_index < 1000)"""


def vectors_cte(tokens_table: str = "tokens") -> str:
    """Build the ``vectors`` CTE: vocabulary term counts per paper and text field."""
    return f"""
vectors AS MATERIALIZED (
    SELECT paper_id, field, term_index, count(*) AS term_count
    FROM {tokens_table} JOIN vocabulary USING (field, term) GROUP BY ALL)"""


def usable_pairs_cte(pairs_query: str, papers_table: str = "papers") -> str:
    """Build the ``usable`` CTE: pairs where both papers have a year, each with a ``pair_no``."""
    return f"""
usable AS MATERIALIZED (
    SELECT p.*, row_number() OVER () AS pair_no, s.pub_year AS source_year,
           t.pub_year AS target_year, abs(s.pub_year - t.pub_year) AS year_diff
    FROM ({pairs_query}) p
    JOIN {papers_table} s ON s.paper_id = p.source_id AND s.pub_year IS NOT NULL
    JOIN {papers_table} t ON t.paper_id = p.target_id AND t.pub_year IS NOT NULL)"""


_SIGNED_COUNTS_CTE = """
signed_counts AS (
    SELECT pair_no, field, term_index, term_count FROM usable JOIN vectors ON paper_id = source_id
    UNION ALL
    SELECT pair_no, field, term_index, -term_count FROM usable JOIN vectors ON paper_id = target_id
)"""

EXAMPLES_FROM_COUNTS_CTE = """
distances AS (
    SELECT pair_no,
           sum(gap * gap) FILTER (field = 'abstract') AS abstract_dist,
           sum(gap * gap) FILTER (field = 'title') AS title_dist
    FROM (SELECT pair_no, field, sum(term_count) AS gap
          FROM signed_counts GROUP BY pair_no, field, term_index)
    GROUP BY ALL),
examples AS MATERIALIZED (
    SELECT *, (abstract_dist + 10 * title_dist + 250.0 * year_diff)::BIGINT AS cost,
           CASE WHEN cost > 700000 THEN 0 ELSE 1 / (1 + exp((cost - 1250.5) / 1000)) END AS score,
           (cost <= 1250)::DOUBLE AS prediction
    FROM (SELECT usable.*, coalesce(abstract_dist, 0)::DOUBLE AS abstract_dist,
                 coalesce(title_dist, 0)::DOUBLE AS title_dist
          FROM usable LEFT JOIN distances USING (pair_no)))"""


def examples_cte(pairs_query: str, papers_table: str = "papers") -> str:
    """Build the ``examples`` CTE: usable pairs with features, cost, score and prediction.

    The vocabularies are always fitted on the ``papers`` table, regardless of ``papers_table``.
    """
    vector_ctes = [tokens_cte(papers_table, "pair_tokens"), vectors_cte("pair_tokens")]
    return ",".join(
        [
            LABELLED_CTE,
            VOCABULARY_CTE,
            *vector_ctes,
            usable_pairs_cte(pairs_query, papers_table),
            _SIGNED_COUNTS_CTE,
            EXAMPLES_FROM_COUNTS_CTE,
        ]
    )


TRAINING_PAIRS = "SELECT * FROM train_pairs WHERE label IN (0, 1)"

LABELLED_EXAMPLES_CTE = examples_cte("SELECT * FROM labelled")
TRAINING_EXAMPLES_CTE = examples_cte(TRAINING_PAIRS)
CANDIDATE_EXAMPLES_CTE = examples_cte("SELECT * FROM candidate_pairs")

SIDE_VOCABULARIES_CTE = f"""{LABELLED_CTE}, {tokens_cte()}, {usable_pairs_cte("SELECT * FROM labelled")},
side_counts AS MATERIALIZED (
    SELECT pair_no, split, side, field, term, n
    FROM (SELECT pair_no, split, 'source' AS side, source_id AS paper_id FROM usable
          UNION ALL
          SELECT pair_no, split, 'target', target_id FROM usable)
    JOIN (SELECT paper_id, field, term, count(*) AS n FROM tokens GROUP BY ALL) USING (paper_id)),
side_vocabularies AS MATERIALIZED (
    SELECT split, side, field,
           (row_number() OVER (PARTITION BY split, side, field ORDER BY sum(n) DESC, term) - 1)::INT
               AS term_index,
           term, sum(n)::BIGINT AS term_count, count(*) AS doc_freq
    FROM side_counts GROUP BY split, side, field, term
    HAVING doc_freq >= 10 QUALIFY term_index < 1000)"""
