"""Structured Streaming jobs that keep the reports current as extract files land."""

from epicohort.streaming.jobs import (
    stream_age_bands_by_disease,
    stream_daily_recorded_counts,
    stream_dedup_records,
    stream_disease_counts,
    stream_high_risk_segments,
    stream_late_records,
    stream_load_csv_extracts,
    stream_load_patients,
    stream_rejected_extracts,
    stream_top_disease_demographics,
    stream_top_diseases,
    stream_watermarked_daily_counts,
)
from epicohort.streaming.source import landed_csv_records, landed_patients, landed_records

__all__ = [
    "landed_csv_records",
    "landed_patients",
    "landed_records",
    "stream_age_bands_by_disease",
    "stream_daily_recorded_counts",
    "stream_dedup_records",
    "stream_disease_counts",
    "stream_high_risk_segments",
    "stream_late_records",
    "stream_load_csv_extracts",
    "stream_load_patients",
    "stream_rejected_extracts",
    "stream_top_disease_demographics",
    "stream_top_diseases",
    "stream_watermarked_daily_counts",
]
