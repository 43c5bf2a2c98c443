"""Definitions of the thirteen tables: schemas, keys, non-null columns and default values."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carelens.functions.dates import timestamp_literal


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key, which is not enforced upstream."""

    name: str
    ddl: str
    not_null: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.ddl.split(",")]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> tuple[str, ...]:
        return (self.key, *self.not_null)


PATIENTS = Table(
    "patients",
    "patient_id string, dob date, gender string, current_zip string, insurance_status string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
)
ENCOUNTERS = Table(
    "encounters",
    "encounter_id string, patient_id string, admit_date timestamp_ntz, "
    "discharge_date timestamp_ntz, facility_name string, service_line string, provider_id string, "
    "discharge_disposition string, created_at timestamp_ntz",
    not_null=("patient_id",),
    dated_by="admit_date",
)
DIAGNOSES = Table(
    "diagnoses",
    "diagnosis_id string, encounter_id string, patient_id string, icd10_code string, "
    "diagnosis_description string, diagnosis_date date, is_primary boolean, "
    "created_at timestamp_ntz",
    not_null=("encounter_id", "patient_id"),
    dated_by="diagnosis_date",
)
MEDICATIONS = Table(
    "medications",
    "medication_id string, patient_id string, medication_name string, prescription_date date, "
    "refill_date date, adherence_flag boolean, status string, created_at timestamp_ntz",
    not_null=("patient_id",),
    dated_by="prescription_date",
)
LABS = Table(
    "labs_vitals",
    "lab_id string, patient_id string, encounter_id string, lab_type string, lab_value double, "
    "lab_unit string, lab_date date, is_abnormal boolean, created_at timestamp_ntz",
    not_null=("patient_id",),
    dated_by="lab_date",
)
SOCIAL_FLAGS = Table(
    "social_flags",
    "flag_id string, patient_id string, flag_type string, flag_date date, severity_score double, "
    "source string, is_active boolean, created_at timestamp_ntz",
    not_null=("patient_id",),
    dated_by="flag_date",
)
NOTES = Table(
    "clinical_notes",
    "note_id string, patient_id string, encounter_id string, note_date timestamp_ntz, "
    "note_type string, author_role string, note_text string, created_at timestamp_ntz",
    not_null=("patient_id",),
    dated_by="note_date",
)
ZIP_RULES = Table(
    "config_risk_zipcodes",
    "zipcode string, risk_weight double, description string, effective_date date, "
    "created_at timestamp_ntz",
)
FACILITY_RULES = Table(
    "config_homeless_facilities",
    "facility_name string, is_shelter boolean, facility_type string, effective_date date, "
    "created_at timestamp_ntz",
)
SERVICE_LINE_RULES = Table(
    "config_highrisk_service_lines",
    "service_line string, risk_flag boolean, description string, effective_date date, "
    "created_at timestamp_ntz",
)
DOCUMENT_RULES = Table(
    "config_highrisk_doc_types",
    "doc_type string, risk_weight double, description string, effective_date date, "
    "created_at timestamp_ntz",
)
SCORES = Table(
    "patient_risk_scores",
    "patient_id string, risk_score double, risk_category string, prediction_date timestamp_ntz, "
    "model_version string, top_factors array<string>, created_at timestamp_ntz",
)
SUMMARIES = Table(
    "rag_summaries",
    "summary_id string, patient_id string, summary_text string, source_note_ids array<string>, "
    "generated_at timestamp_ntz, model_version string",
    not_null=("patient_id",),
)

FACT_TABLES = (ENCOUNTERS, DIAGNOSES, MEDICATIONS, LABS, SOCIAL_FLAGS, NOTES)
RULE_TABLES = (ZIP_RULES, FACILITY_RULES, SERVICE_LINE_RULES, DOCUMENT_RULES)
INPUT_TABLES = (PATIENTS, *FACT_TABLES, *RULE_TABLES, SCORES)
TABLES = {table.name: table for table in (*INPUT_TABLES, SUMMARIES)}

# Maps each parent table to the input tables that reference it by foreign key.
CHILD_TABLES = {PATIENTS: (*FACT_TABLES, SCORES), ENCOUNTERS: (DIAGNOSES, LABS, NOTES)}

# Defaults for columns missing from an input. All other columns default to null.
LOAD_TIME_COLUMNS = ("created_at", "updated_at", "prediction_date", "generated_at")
BOOLEAN_DEFAULTS = {
    "is_primary": False,
    "is_abnormal": False,
    "is_active": True,
    "is_shelter": False,
    "risk_flag": True,
}


def default_value(field: StructField, load_time: datetime) -> Column:
    """Return the default for a missing column. Defaults do not apply to explicit nulls."""
    if field.name in LOAD_TIME_COLUMNS:
        return timestamp_literal(load_time)
    return F.lit(BOOLEAN_DEFAULTS.get(field.name)).cast(field.dataType)
