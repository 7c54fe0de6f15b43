"""DuckDB SQL equivalents of the exact queries over ``eval_outputs``."""

VALID_OUTPUTS_CTE = """
usable AS (
    SELECT DISTINCT job_id, review_id, label, logits[2] - logits[1] AS margin,
           (logits[2] > logits[1])::BIGINT AS prediction,
           list_max(logits) - logits[label + 1]
               + ln(exp(logits[1] - list_max(logits)) + exp(logits[2] - list_max(logits))) AS loss
    FROM eval_outputs
    WHERE label IN (0, 1) AND len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
)"""

CONFUSION_COUNTS = """
    count(*) AS n,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp"""

METRIC_COLUMNS = """
    (tn + tp) / n AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_ROC_AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc"

_THRESHOLDS_CTE = f"""
{VALID_OUTPUTS_CTE},
steps AS (
    SELECT job_id, margin, count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros
    FROM usable GROUP BY ALL
),
thresholds AS (
    SELECT *, row_number() OVER falling AS place,
           sum(ones) OVER falling AS tp, sum(zeros) OVER falling AS fp,
           sum(ones) OVER job AS all_ones, sum(zeros) OVER job AS all_zeros,
           lead(ones) OVER falling AS next_ones, lead(zeros) OVER falling AS next_zeros,
           min(if(ones > 0, margin, NULL)) OVER job AS lowest_one
    FROM steps
    WINDOW job AS (PARTITION BY job_id), falling AS (PARTITION BY job_id ORDER BY margin DESC)
)"""

SOFTMAX_AND_ARGMAX = """
WITH weighted AS (
    SELECT DISTINCT job_id, review_id, logits, [exp(x - list_max(logits)) FOR x IN logits] AS e
    FROM eval_outputs
    WHERE len(logits) > 0 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)
)
SELECT job_id, review_id, [x / list_sum(e) FOR x IN e] AS probabilities,
       e[2] / list_sum(e) AS score,
       (list_position(logits, list_max(logits)) - 1)::BIGINT AS prediction
FROM weighted
"""

CONFUSION_MATRIX = f"""
WITH {VALID_OUTPUTS_CTE}, counts AS (SELECT job_id, {CONFUSION_COUNTS} FROM usable GROUP BY job_id)
SELECT job_id, unnest([0, 0, 1, 1])::BIGINT AS actual, unnest([0, 1, 0, 1])::BIGINT AS predicted,
       unnest([tn, fp, fn, tp]) AS n
FROM counts
"""

BINARY_METRICS = f"""
WITH {VALID_OUTPUTS_CTE}, counts AS (SELECT job_id, {CONFUSION_COUNTS} FROM usable GROUP BY job_id)
SELECT job_id, n, {METRIC_COLUMNS}, {_ROC_AUC} FROM counts
"""

CROSS_ENTROPY = f"""
WITH {VALID_OUTPUTS_CTE} SELECT job_id, count(*) AS n, avg(loss) AS loss FROM usable GROUP BY job_id
"""

CLASSIFICATION_REPORT = f"""
WITH {VALID_OUTPUTS_CTE},
classes AS (SELECT job_id, label AS class FROM usable UNION SELECT job_id, prediction FROM usable),
against_rest AS (
    SELECT job_id, class, (label = class)::INT AS label, (prediction = class)::INT AS prediction
    FROM usable JOIN classes USING (job_id)
),
counts AS (SELECT job_id, class, {CONFUSION_COUNTS} FROM against_rest GROUP BY job_id, class),
figures AS (SELECT job_id, class, {METRIC_COLUMNS}, tp + fn AS support FROM counts)
SELECT job_id, class::VARCHAR AS entry, "precision", recall, f1, support FROM figures
UNION ALL
SELECT job_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM figures GROUP BY job_id
UNION ALL
SELECT job_id, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM figures GROUP BY job_id
"""

CUSTOM_METRICS_BY_FILM = f"""
WITH {VALID_OUTPUTS_CTE},
films AS (SELECT review_id, film_id FROM reviews WHERE film_id IS NOT NULL),
counts AS (SELECT film_id, {CONFUSION_COUNTS} FROM usable JOIN films USING (review_id) GROUP BY film_id)
SELECT film_id, n, {METRIC_COLUMNS}, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity FROM counts
"""

ROC_CURVE = f"""
WITH {_THRESHOLDS_CTE}
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY place) AS point, margin AS threshold,
       fp / nullif(all_zeros, 0) AS fpr, tp / nullif(all_ones, 0) AS tpr
FROM thresholds
WHERE place = 1 OR next_ones IS NULL OR next_ones <> ones OR next_zeros <> zeros
UNION ALL
SELECT job_id, 0, NULL, 0 / nullif(all_zeros, 0), 0 / nullif(all_ones, 0)
FROM thresholds WHERE place = 1
"""

PR_CURVE = f"""
WITH {_THRESHOLDS_CTE}, reached AS (SELECT * FROM thresholds WHERE margin >= lowest_one)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY margin) - 1 AS point,
       margin AS threshold, tp / (tp + fp) AS "precision", tp / all_ones AS recall
FROM reached
UNION ALL
SELECT job_id, count(*), NULL, 1, 0 FROM reached GROUP BY job_id
"""

SCORE_AUC = f"""
WITH {VALID_OUTPUTS_CTE},
ranked AS (
    SELECT job_id, label,
           rank() OVER (PARTITION BY job_id ORDER BY margin)
               + (count(*) OVER (PARTITION BY job_id, margin) - 1) / 2 AS mid_rank
    FROM usable
)
SELECT job_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY job_id
"""

_DOWNSAMPLED_CURVE = """
    SELECT * FROM (SELECT *, max(point) OVER (PARTITION BY job_id) AS final FROM ({curve}))
    WHERE final < 200 OR list_contains([i * final // 199 FOR i IN range(200)], point)"""

BINARY_REPORTS = f"""
WITH {VALID_OUTPUTS_CTE},
counts AS (SELECT job_id, {CONFUSION_COUNTS} FROM usable GROUP BY job_id),
roc AS (
    SELECT job_id, list(fpr ORDER BY point) AS false_positive_rates,
           list(tpr ORDER BY point) AS true_positive_rates
    FROM ({_DOWNSAMPLED_CURVE.format(curve=ROC_CURVE)}) GROUP BY job_id
),
pr AS (
    SELECT job_id, list("precision" ORDER BY point) AS precisions,
           list(recall ORDER BY point) AS recalls
    FROM ({_DOWNSAMPLED_CURVE.format(curve=PR_CURVE)}) GROUP BY job_id
)
SELECT job_id, tn, fp, fn, tp, {METRIC_COLUMNS}, {_ROC_AUC},
       false_positive_rates, true_positive_rates, precisions, recalls
FROM counts JOIN roc USING (job_id) JOIN pr USING (job_id)
WHERE tp + fn > 0 AND tn + fp > 0
"""
