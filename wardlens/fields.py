"""Column names, schemas and constants for admission and monitoring data."""

# The 21 fields of an admission record in file order, mapping column name to standard header.
ADMISSION_HEADER = {
    "patient_name": "Name",
    "age": "Age",
    "gender": "Gender",
    "blood_type": "Blood Type",
    "medical_condition": "Medical Condition",
    "date_of_admission": "Date of Admission",
    "doctor": "Doctor",
    "hospital": "Hospital",
    "insurance_provider": "Insurance Provider",
    "billing_amount": "Billing Amount",
    "room_number": "Room Number",
    "admission_type": "Admission Type",
    "discharge_date": "Discharge Date",
    "medication": "Medication",
    "test_results": "Test Results",
    "region": "Region",
    "area_type": "Area_Type",
    "emergency_risk": "Emergency_Risk",
    "insurance_type": "Insurance_Type",
    "eligible_for_financial_aid": "Eligible_For_Financial_Aid",
    "income_bracket": "Income_Bracket",
}
ADMISSION_FIELDS = tuple(ADMISSION_HEADER)
NUMERIC_FIELDS = {"age": "int", "billing_amount": "double"}
ADMISSION_FIELDS_SCHEMA = ", ".join(
    f"{name} {NUMERIC_FIELDS.get(name, 'string')}" for name in ADMISSION_FIELDS
)
CALENDAR_SCHEMA = "admission_date date, admission_year int, admission_month int"

# The patient grouping columns, and their names after being parsed from a composite key.
GROUP_FIELDS = ("region", "area_type", "emergency_risk", "eligible_for_financial_aid")
KEY_PARTS = ("region", "area_type", "emergency_risk", "aid_eligible")

# Financial-aid decision statuses.
YES, NO, PENDING = "Yes", "No", "Pending"

# Metric series sampled by the resource monitor, mapped to their chart names. Charts show byte
# values in megabytes.
CHART_SERIES = {
    "cpu_percent": "cpu_percent",
    "system_memory_percent": "system_memory_percent",
    "process_memory_bytes": "process_memory_mb",
    "disk_read_bytes": "disk_read_mb",
    "disk_write_bytes": "disk_write_mb",
    "network_sent_bytes": "network_sent_mb",
    "network_recv_bytes": "network_recv_mb",
}
BYTES_PER_MB = 1024**2
# The series shown in the box plots and in the intensity heatmap, respectively.
LOAD_SERIES = ("cpu_percent", "system_memory_percent")
RESOURCE_SERIES = (*LOAD_SERIES, "process_memory_bytes")
