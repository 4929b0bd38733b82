"""DuckDB reference queries for the feature jobs."""

from pairlink.plans.inputs_sql import (
    EXAMPLES_FROM_COUNTS_CTE,
    LABELLED_EXAMPLES_CTE,
    LATEST_UPDATES_CTE,
    SIDE_VOCABULARIES_CTE,
    TRAINING_PAIRS,
    VOCABULARY_CTE,
    examples_cte,
    vectors_cte,
)

_EXAMPLE_COLUMNS = "source_id, target_id, label, abstract_dist, title_dist, year_diff"

_AFFECTED_PAIRS = f"""{TRAINING_PAIRS}
    AND (source_id IN (SELECT paper_id FROM latest_updates)
         OR target_id IN (SELECT paper_id FROM latest_updates))"""

SHARED_EXAMPLES = (
    f"WITH {LABELLED_EXAMPLES_CTE} SELECT split, {_EXAMPLE_COLUMNS} FROM examples"
)

PER_SIDE_EXAMPLES = f"""
WITH {SIDE_VOCABULARIES_CTE},
signed_counts AS (
    SELECT pair_no, field, term_index, if(side = 'source', n, -n) AS term_count
    FROM side_counts JOIN side_vocabularies USING (split, side, field, term)),
{EXAMPLES_FROM_COUNTS_CTE}
SELECT split, {_EXAMPLE_COLUMNS} FROM examples
"""

REFRESHED_EXAMPLES = f"""
WITH {LATEST_UPDATES_CTE}, {examples_cte(_AFFECTED_PAIRS, "updated_papers")}
SELECT {_EXAMPLE_COLUMNS} FROM examples
"""

PAIRS_WITH_TERMS = f"""
WITH {VOCABULARY_CTE}, {vectors_cte()},
sizes AS (SELECT paper_id, count(*)::INT AS n FROM vectors WHERE field = 'abstract' GROUP BY ALL)
SELECT p.*, s.n AS source_terms, t.n AS target_terms
FROM train_pairs p JOIN sizes s ON s.paper_id = source_id JOIN sizes t ON t.paper_id = target_id
"""

ABSTRACT_COSINES = f"""
WITH {VOCABULARY_CTE}, {vectors_cte()},
weights AS (
    SELECT paper_id, term_index,
           vectors.term_count * ln(((SELECT count(*) FROM papers) + 1) / (doc_freq + 1)) AS weight
    FROM vectors JOIN vocabulary USING (field, term_index) WHERE field = 'abstract'),
unit AS MATERIALIZED (
    SELECT paper_id, term_index,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY paper_id)) AS part
    FROM weights WHERE weight > 0),
source_parts AS MATERIALIZED (
    SELECT source_id, target_id, term_index, part
    FROM (SELECT DISTINCT source_id, target_id FROM train_pairs) JOIN unit ON paper_id = source_id),
cosines AS (
    SELECT source_id, target_id, sum(s.part * t.part) AS cosine
    FROM source_parts s JOIN unit t ON t.paper_id = target_id AND t.term_index = s.term_index
    GROUP BY ALL)
SELECT p.*, coalesce(cosine, 0) AS abstract_cosine
FROM train_pairs p LEFT JOIN cosines USING (source_id, target_id)
WHERE source_id IN (SELECT paper_id FROM papers) AND target_id IN (SELECT paper_id FROM papers)
"""

AUTHOR_JOURNAL_FEATURES = """
WITH bylines AS (
    SELECT paper_id, nullif(lower(trim(journal, ' ')), '') AS journal,
           list_distinct([nullif(lower(trim(x, ' ')), '')
                          FOR x IN string_split(coalesce(authors, ''), ',')]) AS names
    FROM papers)
SELECT p.*, len(list_intersect(s.names, t.names))::INT AS shared_authors,
       shared_authors / greatest(len(list_distinct(s.names || t.names)), 1) AS author_jaccard,
       s.journal = t.journal AS same_journal
FROM train_pairs p
JOIN bylines s ON s.paper_id = source_id JOIN bylines t ON t.paper_id = target_id
"""
