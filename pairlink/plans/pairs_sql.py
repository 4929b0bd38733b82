"""DuckDB reference queries for the pair jobs."""

from pairlink.plans.inputs_sql import LABELLED_CTE, TRAINING_PAIRS, usable_pairs_cte

_PAPER_DETAIL_COLUMNS = """
    s.pub_year AS year1, s.title AS title1, s.abstract AS abstract1,
    t.pub_year AS year2, t.title AS title2, t.abstract AS abstract2"""

PAIRS_WITH_SOURCE_PAPER = """
SELECT paper_id AS source_id, pub_year AS year1, title AS title1, abstract AS abstract1,
       target_id, label
FROM papers FULL JOIN train_pairs p ON paper_id = p.source_id
"""

PAIRS_WITH_TARGET_PAPER = """
SELECT paper_id AS target_id, pub_year AS year2, title AS title2, abstract AS abstract2,
       source_id, label
FROM papers FULL JOIN train_pairs p ON paper_id = p.target_id
"""

ENRICHED_WITH_KNOWN_TARGET = f"""
SELECT p.*, {_PAPER_DETAIL_COLUMNS}
FROM train_pairs p
LEFT JOIN papers s ON s.paper_id = source_id JOIN papers t ON t.paper_id = target_id
"""

ENRICHED_WITH_KNOWN_SOURCE = f"""
SELECT p.*, {_PAPER_DETAIL_COLUMNS}
FROM test_pairs p
JOIN papers s ON s.paper_id = source_id LEFT JOIN papers t ON t.paper_id = target_id
"""

ENRICHED_PAIRS_PREVIEW = """
SELECT row_number() OVER (ORDER BY source_id, target_id, label)::INT AS row_no, p.*,
       s.pub_year AS year1, s.title AS title1, t.pub_year AS year2, t.title AS title2
FROM train_pairs p JOIN papers s ON s.paper_id = source_id JOIN papers t ON t.paper_id = target_id
WHERE label IN (0, 1) QUALIFY row_no <= 20
"""

LABELLED_CANDIDATES = """
SELECT *, EXISTS (SELECT 1 FROM citations c
                  WHERE c.source_id = p.source_id AND c.target_id = p.target_id)::DOUBLE AS label
FROM candidate_pairs p
"""

LABEL_CONFLICTS = f"""
WITH {LABELLED_CTE},
checked AS (
    SELECT *,
           EXISTS (SELECT 1 FROM citations c
                   WHERE c.source_id = p.source_id AND c.target_id = p.target_id) AS in_network,
           EXISTS (SELECT 1 FROM citations c
                   WHERE c.source_id = p.target_id AND c.target_id = p.source_id)
               AS reverse_in_network
    FROM (SELECT split, source_id, target_id,
                 count(*) FILTER (label = 1) AS n_ones, count(*) FILTER (label = 0) AS n_zeros
          FROM labelled WHERE source_id IS NOT NULL AND target_id IS NOT NULL GROUP BY ALL) p)
SELECT * FROM checked WHERE (in_network AND n_zeros > 0) OR (NOT in_network AND n_ones > 0)
"""

SPLIT_OVERLAP = f"""
WITH learned AS ({TRAINING_PAIRS}),
checked AS (
    SELECT split,
           EXISTS (SELECT 1 FROM learned l
                   WHERE l.source_id = p.source_id AND l.target_id = p.target_id) AS same,
           EXISTS (SELECT 1 FROM learned l
                   WHERE l.source_id = p.target_id AND l.target_id = p.source_id) AS reversed
    FROM (SELECT 'test' AS split, source_id, target_id FROM test_pairs
          UNION SELECT 'candidate', * FROM candidate_pairs) p
    WHERE source_id IS NOT NULL AND target_id IS NOT NULL)
SELECT split, count(*) AS n_pairs, count(*) FILTER (same) AS n_in_training,
       count(*) FILTER (reversed AND NOT same) AS n_only_reversed,
       (n_in_training + n_only_reversed) / n_pairs AS overlap
FROM checked GROUP BY split
"""

PAPER_USAGE = f"""
WITH {usable_pairs_cte(TRAINING_PAIRS)}
SELECT paper_id,
       (SELECT count(*) FROM usable WHERE source_id = paper_id) AS n_as_source,
       (SELECT count(*) FROM usable WHERE target_id = paper_id) AS n_as_target,
       (SELECT count(DISTINCT target_id) FROM usable WHERE source_id = paper_id AND label = 1)
           AS n_cites,
       (SELECT count(DISTINCT source_id) FROM usable WHERE target_id = paper_id AND label = 1)
           AS n_cited_by
FROM papers
"""

LINK_RATES = f"""
WITH {usable_pairs_cte(TRAINING_PAIRS)}
SELECT year_diff, count(*) AS n_pairs, count(*) FILTER (label = 1) AS n_links,
       n_links / n_pairs AS link_rate,
       count(*) FILTER (label = 1 AND source_year < target_year) AS n_forward_links
FROM usable GROUP BY year_diff
"""
