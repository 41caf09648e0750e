"""DuckDB batch query that computes the expected final state of the streaming aid scores."""

from wardlens.plans.aid_quality_sql import VALID_PAIRS
from wardlens.plans.shared_sql import CONFUSION_COUNTS, SCORES

DAILY_AID_SCORES = f"""
SELECT *, {SCORES}
FROM (SELECT logged_at::DATE AS log_date, {CONFUSION_COUNTS} FROM {VALID_PAIRS} GROUP BY log_date)
"""
