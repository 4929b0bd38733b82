"""DuckDB reference queries for the training jobs that do not need a solver."""

from pairlink.plans.inputs_sql import TRAINING_EXAMPLES_CTE

FEATURE_SIGNAL = f"""
WITH {TRAINING_EXAMPLES_CTE},
features AS (SELECT unnest(['abstract_dist', 'title_dist', 'year_diff']) AS feature),
feature_values AS (
    SELECT label, unnest(['abstract_dist', 'title_dist', 'year_diff']) AS feature,
           unnest([abstract_dist, title_dist, year_diff]) AS x
    FROM examples)
SELECT feature, count(x) AS n_pairs, avg(x) AS mean_value, stddev_samp(x) AS sample_sd,
       if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS label_corr,
       coalesce(abs(label_corr) * stddev_samp(label) > 0.24, false) AS strong_enough
FROM features LEFT JOIN feature_values USING (feature) GROUP BY feature
"""
