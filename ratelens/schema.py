"""Fixed schemas of the appointment tables and the domain vocabulary.

Reads never infer a schema: every source is read with the types declared here,
so a renamed or retyped column fails at the scan rather than deep in a report.
"""

from pyspark.sql import types as T

APPOINTMENTS = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("center_id", T.LongType()),
    T.StructField("service_center", T.StringType()),
    T.StructField("appointment_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("scheduled_date", T.DateType()),
    T.StructField("technician_utilization_pct", T.DoubleType()),
    T.StructField("outcome_status", T.StringType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("booked_at", T.TimestampType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

STATUS_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("reason", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SERVICE_CENTERS = T.StructType([
    T.StructField("center_id", T.LongType()),
    T.StructField("center_code", T.StringType()),
    T.StructField("center_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("service_bays", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

APPOINTMENT_TYPES = T.StructType([
    T.StructField("type_code", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("standard_minutes", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "appointments": APPOINTMENTS,
    "status_changes": STATUS_CHANGES,
    "export_lines": EXPORT_LINES,
    "service_centers": SERVICE_CENTERS,
    "appointment_types": APPOINTMENT_TYPES,
}

# The seven columns of the CSV export layout, in file order.
EXPORT_COLUMNS = [
    "appointment_id", "service_center", "appointment_type", "channel",
    "scheduled_date", "technician_utilization_pct", "outcome_status",
]
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)

EXPORT_SCHEMA = T.StructType([f for f in APPOINTMENTS.fields if f.name in EXPORT_COLUMNS])

# Status value that counts as the event whose rate is reported.
CANCELLED = "Cancelled"

# Canonical booking channels.
CHANNELS = ["Shop Visit", "Mobile Van", "Body Shop"]

# Canonical outcome statuses; 'Canceled' is an accepted spelling of 'Cancelled'.
STATUSES = ["Completed", "Cancelled", "Rescheduled", "No Show", "Pending"]
STATUS_ALIASES = {"Canceled": "Cancelled"}

# Utilization bucket edges and labels: right-closed (lo, hi] bins for the
# reports, and the left-closed '<' ladder of the SQL bucketing.
BUCKET_EDGES = [0, 40, 60, 80, 100]
BUCKET_LABELS = ["0-40", "40-60", "60-80", "80-100"]

# 10-point utilization bands over [0, 100]; band 1 also holds 0.
BAND_LOW, BAND_HIGH, BAND_WIDTH = 0, 100, 10

# Support thresholds: cells need 30 rows, workload buckets 100.
MIN_CELL_N = 30
MIN_BUCKET_N = 100

# Severity of an unrounded cancellation rate in percent: below 20 is low,
# 20 to 25 inclusive is watch, above 25 is high.
SEVERITY_LOW, SEVERITY_HIGH = 20.0, 25.0
SEVERITY_LABELS = ("Low risk", "Watch", "High risk")

# Fixed workload model with x = utilization / 100:
# p_cancel = 0.03 + 0.32 x, p_reschedule = 0.05 + 0.15 x, completion the rest.
CANCEL_BASE, CANCEL_SLOPE = 0.03, 0.32
RESCHEDULE_BASE, RESCHEDULE_SLOPE = 0.05, 0.15

# Default channel weights for a repeatable weighted split.
CHANNEL_WEIGHTS = {"Shop Visit": 0.58, "Mobile Van": 0.37, "Body Shop": 0.05}
