"""DuckDB SQL equivalents of the log-building jobs."""

from caseweave.plans.inputs_sql import parse_timestamp_sql, elapsed_seconds_sql
from caseweave.sources.schemas import LOG_COLUMNS, SOURCE_COLUMNS

_STAY_COLUMNS = ", ".join(SOURCE_COLUMNS["edstays"])


def build_log_ctes(stays_table: str = "edstays") -> str:
    """Return the CTEs that build the `raw` and `clean` logs from the registrations in `stays_table`."""
    return f"""
visits AS (SELECT *, {parse_timestamp_sql("intime")} AS arrival, {parse_timestamp_sql("outtime")} AS departure FROM {stays_table}),
charts AS (
    SELECT * EXCLUDE (subject_id, charttime), {parse_timestamp_sql("charttime")} AS timestamps FROM (
        SELECT *, 'Vital sign check' AS activity FROM vitalsign
        UNION ALL BY NAME SELECT *, 'Medicine reconciliation' AS activity FROM medrecon
        UNION ALL BY NAME SELECT *, 'Medicine dispensations' AS activity FROM pyxis
    )
),
charted AS (
    SELECT c.*, v.subject_id,
           EXISTS (FROM visits o WHERE o.stay_id = c.stay_id AND c.timestamps >= o.departure) AS is_cut
    FROM charts c JOIN visits v USING (stay_id)
),
candidates AS (
    SELECT stay_id, subject_id, arrival AS timestamps, 'Enter the ED' AS activity, gender, race, arrival_transport
    FROM visits
    UNION ALL BY NAME
    SELECT v.stay_id, v.subject_id, departure AS timestamps, 'Discharge from the ED' AS activity, disposition,
           seq_num, icd_code, icd_version, icd_title
    FROM visits v LEFT JOIN diagnosis USING (stay_id) WHERE coalesce(seq_num, 1) = 1
    UNION ALL BY NAME
    SELECT t.* EXCLUDE (subject_id), v.subject_id, arrival + INTERVAL 1 SECOND AS timestamps,
           'Triage in the ED' AS activity
    FROM triage t JOIN visits v USING (stay_id)
    UNION ALL BY NAME FROM charted
),
raw AS (
    SELECT {", ".join(LOG_COLUMNS)}
    FROM candidates JOIN (SELECT DISTINCT stay_id, subject_id AS patient, hadm_id FROM visits) USING (stay_id)
    WHERE is_cut IS NOT TRUE
),
valid AS (SELECT DISTINCT stay_id FROM visits WHERE arrival < departure),
clean AS (FROM raw SEMI JOIN valid USING (stay_id))"""


CASE_IDS = "SELECT subject_id, hadm_id, stay_id FROM edstays GROUP BY ALL"

ACTIVITY_TABLE_SIZES = f"""
WITH {build_log_ctes()},
labels(activity) AS (
    VALUES ('Enter the ED'), ('Triage in the ED'), ('Vital sign check'), ('Medicine reconciliation'),
           ('Medicine dispensations'), ('Discharge from the ED')
)
SELECT activity, count(*) FILTER (is_kept) AS n_events, count(DISTINCT stay_id) FILTER (is_kept) AS n_cases,
       count(*) FILTER (is_kept AND timestamps IS NULL) AS n_untimed, count(*) FILTER (is_cut) AS n_cut
FROM labels LEFT JOIN (SELECT *, is_cut IS NOT TRUE AS is_kept FROM candidates) USING (activity) GROUP BY ALL"""

RAW_LOG = f"WITH {build_log_ctes()} SELECT * FROM raw"

CLEAN_LOG = f"WITH {build_log_ctes()} SELECT * FROM clean"


def _profile_sql(stage: str, patients_table: str) -> str:
    return f"""
SELECT '{stage}' AS stage, (SELECT count(DISTINCT subject_id) FROM {patients_table}) AS n_patients,
       count(*) AS n_cases, (SELECT count(*) FROM {stage}) AS n_events,
       (SELECT count(DISTINCT activity) FROM {stage}) AS n_activities,
       (SELECT count(*) FROM {stage} WHERE activity = 'Enter the ED') AS n_arrivals,
       (SELECT count(*) FROM {stage} WHERE activity = 'Discharge from the ED') AS n_discharges,
       min(n) AS min_events, max(n) AS max_events,
       ((200 * sum(n) + count(*)) // (2 * count(*))) / 100 AS mean_events, quantile_cont(n, 0.5) AS median_events,
       min(s) AS min_duration_s, max(s) AS max_duration_s, avg(s) AS mean_duration_s,
       quantile_cont(s, 0.5) AS median_duration_s
FROM (SELECT count(*) AS n, {elapsed_seconds_sql("min(timestamps)", "max(timestamps)")} AS s FROM {stage} GROUP BY stay_id)"""


CLEANING_PROFILE = f"WITH {build_log_ctes()} {_profile_sql('raw', 'edstays')} UNION ALL {_profile_sql('clean', 'clean')}"

ALL_DISCHARGES = f"""
SELECT e.stay_id, e.subject_id, hadm_id, {parse_timestamp_sql("outtime")} AS timestamps, disposition,
       seq_num, icd_code, icd_version, icd_title,
       d.stay_id IS NULL AND EXISTS (FROM diagnosis o WHERE o.stay_id = e.stay_id) AS rescued
FROM edstays e LEFT JOIN diagnosis d ON e.stay_id = d.stay_id AND coalesce(seq_num, 1) = 1"""


def _audit_sql(table: str) -> str:
    is_untimed = is_early = is_late = "false"
    if table == "edstays":
        is_untimed = f"{parse_timestamp_sql('intime')} IS NULL OR {parse_timestamp_sql('outtime')} IS NULL"
        is_late = f"{parse_timestamp_sql('intime')} >= {parse_timestamp_sql('outtime')}"
    elif "charttime" in SOURCE_COLUMNS[table]:
        chart_time = parse_timestamp_sql("charttime")
        is_untimed = f"{chart_time} IS NULL"
        is_early = f"{chart_time} < first_in"
        is_late = f"{chart_time} >= first_out"
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats,
       count(*) FILTER (t.stay_id IS NULL) AS n_no_stay,
       count(*) FILTER (t.stay_id IS NOT NULL AND known.stay_id IS NULL) AS n_orphans,
       count(*) FILTER (NOT list_contains(patients, subject_id)) AS n_wrong_subject,
       count(*) FILTER ({is_untimed}) AS n_untimed, count(*) FILTER ({is_early}) AS n_early,
       count(*) FILTER ({is_late}) AS n_late
FROM {table} t LEFT JOIN known ON t.stay_id = known.stay_id"""


SOURCE_AUDIT = f"""
WITH known AS (
    SELECT stay_id, list(subject_id) AS patients, min({parse_timestamp_sql("intime")}) AS first_in,
           min({parse_timestamp_sql("outtime")}) AS first_out
    FROM edstays GROUP BY ALL
) {" UNION ALL ".join(map(_audit_sql, SOURCE_COLUMNS))}"""

_REVISED_CTES = f"""
winners AS (
    FROM stay_revisions QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT {_STAY_COLUMNS}, revision_id FROM winners WHERE NOT is_deleted
    UNION ALL SELECT {_STAY_COLUMNS}, NULL FROM edstays ANTI JOIN winners USING (stay_id)
)"""

REVISED_STAYS = f"WITH {_REVISED_CTES} SELECT * FROM revised"

REFRESHED_LOG = f"WITH {_REVISED_CTES}, {build_log_ctes('revised')} SELECT * FROM clean"

ZONE_COUNTS = f"""
WITH {build_log_ctes()},
stays AS (
    SELECT stay_id, (SELECT min(acuity) FROM triage t WHERE t.stay_id = raw.stay_id) AS acuity_case,
           min(timestamps) FILTER (activity = 'Enter the ED') AS arrival,
           max(timestamps) FILTER (activity = 'Discharge from the ED') AS departure
    FROM raw SEMI JOIN valid USING (stay_id) GROUP BY stay_id
)
SELECT IF({elapsed_seconds_sql("arrival", "departure")} <= 500 * 60,
          IF(acuity_case <= 2, 'Q1', 'Q2'), IF(acuity_case <= 2, 'Q4', 'Q3')) AS zone,
       count(*) AS n_cases, count(*) / sum(count(*)) OVER () AS share
FROM stays WHERE acuity_case BETWEEN 1 AND 5 GROUP BY 1"""
