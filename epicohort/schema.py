"""Column layouts of the raw extracts and of the typed tables built from them."""

from __future__ import annotations

# Clinical columns every patient extract must carry, under their source header names.
PATIENT_SOURCE_COLUMNS = (
    "patient_birth_date",
    "patient_gender",
    "disease_name",
    "subgroup_id",
    "region",
    "income_level",
    "smoking_status",
    "bmi",
    "comorbidity",
    "country",
)

# Source header -> typed column name; headers not listed keep their name.
PATIENT_RENAMES = {
    "patient_birth_date": "birth_date",
    "patient_gender": "gender",
    "disease_name": "disease",
}

# Landing metadata added by the ingestion service; optional in plain clinic CSV extracts.
LANDING_COLUMNS = ("record_id", "recorded_at", "received_at", "source_file")

# Typed patient table, in order, with Spark SQL types.
PATIENT_COLUMNS = (
    ("record_id", "bigint"),
    ("birth_date", "string"),
    ("gender", "string"),
    ("disease", "string"),
    ("subgroup_id", "string"),
    ("region", "string"),
    ("income_level", "string"),
    ("smoking_status", "string"),
    ("bmi", "double"),
    ("comorbidity", "int"),
    ("country", "string"),
    ("recorded_at", "timestamp"),
    ("received_at", "timestamp"),
    ("source_file", "string"),
)
PATIENT_COLUMN_NAMES = tuple(name for name, _ in PATIENT_COLUMNS)
PATIENT_DDL = ", ".join(f"{name} {dtype}" for name, dtype in PATIENT_COLUMNS)

# The raw landed table: the clinical text columns plus landing metadata.
RAW_PATIENT_DDL = (
    "record_id bigint, patient_birth_date string, patient_gender string, disease_name string, "
    "subgroup_id string, region string, income_level string, smoking_status string, bmi string, "
    "comorbidity string, country string, recorded_at timestamp, received_at timestamp, "
    "source_file string"
)

RAW_PATIENT_COLUMN_NAMES = ("record_id", *PATIENT_SOURCE_COLUMNS, "recorded_at", "received_at", "source_file")

# Demographic dimensions of the breakdown reports, in report order.
DEMOGRAPHIC_DIMENSIONS = ("country", "region", "income_level", "gender")

# Disease-group lookup.
DISEASE_GROUP_SOURCE_COLUMNS = ("disease_name", "subgroup_id", "weight", "cause_description", "risk_factor")
DISEASE_GROUP_COLUMNS = (
    ("disease", "string"),
    ("subgroup_id", "string"),
    ("weight", "double"),
    ("cause_description", "string"),
    ("risk_factor", "string"),
)

# Subgroup catalogue.
SUBGROUP_CATALOG_SOURCE_COLUMNS = ("subgrp_id", "group_name", "cost", "group_ids")

# Disease catalogue.
DISEASE_CATALOG_SOURCE_COLUMNS = ("subgrp_id", "disease_id", "disease_name")


class MissingColumnsError(ValueError):
    """A source lacks columns that its loader requires."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = missing
        super().__init__(f"{source}: required column(s) missing: {', '.join(missing)}")
