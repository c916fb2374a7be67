"""Readers, typed loaders and table writers."""

from epicohort.sources.loaders import (
    load_disease_catalog,
    load_disease_groups,
    load_patients,
    load_subgroup_catalog,
    read_disease_groups,
    read_patients,
    read_raw,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "load_disease_catalog",
    "load_disease_groups",
    "load_patients",
    "load_subgroup_catalog",
    "read_disease_groups",
    "read_patients",
    "read_raw",
    "read_table",
    "require_columns",
    "table_path",
]
