"""Activity labels for an emergency department stay."""

# The six activity labels of the event log, in the order of a typical visit.
ENTER = "Enter the ED"
TRIAGE = "Triage in the ED"
VITAL_SIGN_CHECK = "Vital sign check"
RECONCILIATION = "Medicine reconciliation"
DISPENSATION = "Medicine dispensations"
DISCHARGE = "Discharge from the ED"

ACTIVITIES = (ENTER, TRIAGE, VITAL_SIGN_CHECK, RECONCILIATION, DISPENSATION, DISCHARGE)

# All stay-level attributes are derived from these events.
MILESTONES = (ENTER, TRIAGE, DISCHARGE)

# Maps each source table of chart records to the activity its rows represent.
CHART_ACTIVITIES = {
    "vitalsign": VITAL_SIGN_CHECK,
    "medrecon": RECONCILIATION,
    "pyxis": DISPENSATION,
}
