"""DuckDB reference queries for the evaluation jobs, using the default cost model."""

from pairlink.plans.inputs_sql import LABELLED_EXAMPLES_CTE, examples_cte
from pairlink.plans.pairs_sql import LABELLED_CANDIDATES

_F1_CURVE_CTE = """
curve AS (
    SELECT *, tp / (tp + fp) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
           2 * tp / (2 * tp + fp + fn) AS f1
    FROM (
        SELECT *, (sum(n_pos) OVER so_far)::BIGINT AS tp, (sum(n_neg) OVER so_far)::BIGINT AS fp,
               (sum(n_pos) OVER whole)::BIGINT - tp AS fn,
               (sum(n_neg) OVER whole)::BIGINT - fp AS tn
        FROM (SELECT split, cost, score AS threshold,
                     count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg
              FROM examples GROUP BY ALL)
        WINDOW whole AS (PARTITION BY split), so_far AS (PARTITION BY split ORDER BY cost)))"""

_RANKED_CANDIDATES_CTE = f"""
{examples_cte(f"SELECT DISTINCT * FROM ({LABELLED_CANDIDATES}) WHERE source_id <> target_id")},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY cost, target_id) AS rank_no
    FROM examples)"""


def _confusion_counts_sql(prediction_expr: str) -> str:
    return f"""
    count(*) FILTER ({prediction_expr} AND label = 1) AS tp,
    count(*) FILTER ({prediction_expr} AND label = 0) AS fp,
    count(*) FILTER (NOT {prediction_expr} AND label = 1) AS fn,
    count(*) FILTER (NOT {prediction_expr} AND label = 0) AS tn"""


F1_BY_COST = f"WITH {LABELLED_EXAMPLES_CTE}, {_F1_CURVE_CTE} SELECT * FROM curve"

F1_BY_PERCENTILE = f"""
WITH {LABELLED_EXAMPLES_CTE}, {_F1_CURVE_CTE}
SELECT pct::INT AS pct, min(cost) AS max_cost, arg_min(f1, cost) AS f1
FROM (SELECT *, unnest(range(1, 101)) AS pct FROM curve WHERE split = 'train')
WHERE 100 * (tp + fp) >= pct * (tp + fp + fn + tn) GROUP BY pct
"""

BEST_CUTOFF = f"""
WITH {LABELLED_EXAMPLES_CTE}, {_F1_CURVE_CTE},
cutoffs AS (
    SELECT unnest(['train', 'test']) AS split, cost AS max_cost
    FROM (SELECT cost FROM curve WHERE split = 'train' ORDER BY f1 DESC, cost LIMIT 1))
SELECT split, max_cost, {_confusion_counts_sql("cost <= max_cost")},
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM cutoffs LEFT JOIN examples USING (split) GROUP BY split, max_cost
"""

RANKING_AREAS = f"""
WITH {LABELLED_EXAMPLES_CTE},
ranked AS (
    SELECT split, label, (rank() OVER so_far + count(*) OVER so_far) / 2 AS mid_rank,
           avg(label) OVER so_far AS share
    FROM examples WINDOW so_far AS (PARTITION BY split ORDER BY cost))
SELECT split, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       (sum(mid_rank) FILTER (label = 0) - n_neg * (n_neg + 1) / 2) / nullif(n_pos * n_neg, 0)
           AS roc_area,
       avg(share) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY split
"""

CALIBRATION_BANDS = f"""
WITH {examples_cte("SELECT * FROM test_pairs WHERE label IN (0, 1)")}
SELECT floor(10 * score)::INT AS band, count(*) AS n_pairs, avg(score) AS mean_score,
       avg(label) AS link_rate, avg((score - label) ** 2) AS squared_error
FROM examples GROUP BY ALL
"""

ACCURACY_BY_YEAR = f"""
WITH {examples_cte(LABELLED_CANDIDATES)}
SELECT source_year, {_confusion_counts_sql("cost <= 1250")},
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM examples GROUP BY ROLLUP (source_year)
"""

OVERALL_ACCURACY = f"""
SELECT tp, fp, fn, tn, accuracy FROM ({ACCURACY_BY_YEAR}) WHERE source_year IS NULL
"""

TOP_CANDIDATES = f"""
WITH {_RANKED_CANDIDATES_CTE}
SELECT source_id, rank_no::INT AS rank_no, target_id, cost, score FROM ranked WHERE rank_no <= 10
"""

RANKING_QUALITY = f"""
WITH {_RANKED_CANDIDATES_CTE}
SELECT source_id, count(*) AS n_candidates, count(*) FILTER (label = 1) AS n_hits,
       count(*) FILTER (label = 1 AND rank_no <= 10) AS hits_at_10,
       min(rank_no) FILTER (label = 1) AS first_hit_rank
FROM ranked GROUP BY ALL
"""
