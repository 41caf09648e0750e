"""DuckDB SQL for the classification metrics of logged label pairs."""

from wardlens.plans.shared_sql import CONFUSION_COUNTS, SCORES, safe_divide_sql

VALID_PAIRS = """(
    FROM label_pairs WHERE aid_eligible IN ('Yes', 'No') AND predicted_aid IN ('Yes', 'No'))"""

_BATCH_CONFUSION_COUNTS = f"(SELECT batch_id, count(*) AS logged, {CONFUSION_COUNTS} FROM label_pairs GROUP BY batch_id)"

AID_CONFUSION_MATRIX = f"""
SELECT batch_id, 'No' AS true_label, tn AS predicted_no, fp AS predicted_yes FROM {_BATCH_CONFUSION_COUNTS}
UNION ALL
SELECT batch_id, 'Yes', fn, tp FROM {_BATCH_CONFUSION_COUNTS}
"""

AID_BINARY_METRICS = f"""
SELECT batch_id, tp + fp + fn + tn AS pairs, logged - pairs AS ignored_rows, {SCORES}
FROM {_BATCH_CONFUSION_COUNTS}
"""

AID_CLASSIFICATION_REPORT = f"""
WITH counted AS (
    SELECT batch_id, class, count(*) FILTER (aid_eligible = class) AS support,
           count(*) FILTER (predicted_aid = class) AS guessed,
           count(*) FILTER (aid_eligible = class AND predicted_aid = class) AS hits
    FROM (SELECT *, unnest(['No', 'Yes']) AS class FROM {VALID_PAIRS}) GROUP BY batch_id, class
), classes AS (
    SELECT *, {safe_divide_sql("hits", "guessed")} AS p, {safe_divide_sql("hits", "support")} AS r,
           {safe_divide_sql("2 * hits", "guessed + support")} AS f
    FROM counted)
SELECT batch_id, class AS report_row, p AS precision_score, r AS recall_score, f AS f1_score,
       support
FROM classes
UNION ALL
SELECT batch_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY batch_id
UNION ALL
SELECT batch_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY batch_id
UNION ALL
SELECT batch_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY batch_id
"""

AID_METRICS_BY_SEGMENT = f"""
WITH segments AS (
    SELECT region, area_type, count(*) AS pairs, {CONFUSION_COUNTS}, sum(weight)::BIGINT AS patients,
           sum(weight) FILTER (aid_eligible = predicted_aid) AS right_patients
    FROM (SELECT *, if(total_patients > 0, total_patients, 0) AS weight FROM {VALID_PAIRS})
    GROUP BY region, area_type)
SELECT region, area_type, pairs, {SCORES}, patients,
       {safe_divide_sql("right_patients", "patients")} AS patient_accuracy
FROM segments
"""
