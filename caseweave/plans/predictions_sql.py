"""DuckDB reference queries for the model-independent columns of the prediction jobs."""

from caseweave.plans.inputs_sql import (
    PATHWAY_LOG_CTES,
    STAY_LOG_CTES,
    elapsed_seconds_sql,
)

_SPLIT_COLUMN = "IF(arrival < '2024-03-01', 'train', 'test') AS split"

ADMISSION_LABELS = f"""
WITH {STAY_LOG_CTES}
SELECT stay_id, {_SPLIT_COLUMN}, disposition_case = 'ADMITTED' AS admitted FROM stays WHERE arrival IS NOT NULL"""

PROLONGED_STAY_LABELS = f"""
WITH {STAY_LOG_CTES}
SELECT stay_id, {_SPLIT_COLUMN}, los_min > 500 AS prolonged, (
    SELECT count(*) FROM stays o WHERE o.arrival < s.arrival AND o.arrival >= s.arrival - INTERVAL 4 HOUR
) AS recent_arrivals
FROM stays s WHERE arrival IS NOT NULL"""

REMAINING_TIMES = f"""
WITH {STAY_LOG_CTES}
SELECT event_id, stay_id, {_SPLIT_COLUMN}, {elapsed_seconds_sql("ts", "departure")} / 60 AS remaining_min
FROM log JOIN stays USING (stay_id) WHERE ts >= arrival AND ts < departure"""

NEXT_ACTIVITIES = f"""
WITH {PATHWAY_LOG_CTES}
SELECT step_id, {_SPLIT_COLUMN}, coalesce(next_activity, '') AS next_activity
FROM (SELECT *, min(ts) OVER (PARTITION BY pathway, case_id) AS arrival FROM trace)"""

TREATMENT_COUNTS = """
SELECT stay_id, count(*) FILTER (activity = 'Vital sign check') AS n_vitals,
       count(*) FILTER (activity = 'Medicine reconciliation') AS n_reconciliations,
       count(*) FILTER (activity = 'Medicine dispensations') AS n_dispensations
FROM eventlog GROUP BY 1"""
