"""DuckDB reference queries for scoring with the default cost model."""

from pairlink.plans.inputs_sql import CANDIDATE_EXAMPLES_CTE, examples_cte

SCORED_CANDIDATES = f"""
WITH {CANDIDATE_EXAMPLES_CTE}
SELECT source_id, target_id, cost, score, prediction FROM examples
"""

PREDICTION_LINES = f"""
WITH {examples_cte("SELECT * FROM test_pairs")}
SELECT row_number() OVER (ORDER BY source_id, target_id) AS line_no,
       if(cost <= 1250, '1.0', '0.0') AS line_text
FROM examples
"""
