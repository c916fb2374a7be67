"""DataFrame-to-DataFrame operators of the cohort analytics.

Every operator takes typed DataFrames (see :mod:`epicohort.sources`) and returns a lazy
DataFrame; none collects, caches or changes the session. Operators that describe one cohort take
``disease=TOP_DISEASE`` (the most frequent disease, resolved inside the plan) or a disease name.
"""

from epicohort.operators.age import (
    age_bands_by_disease,
    age_gender_by_disease,
    patient_age,
    patient_age_band,
    top_disease_age_bands,
    top_disease_age_gender,
    with_age,
)
from epicohort.operators.attribution import (
    cause_attribution_by_disease,
    risk_factor_attribution_by_disease,
    top_disease_causes,
    top_disease_risk_factors,
    unmatched_cohort_subgroups,
)
from epicohort.operators.case_control import match_cohort_controls, smoking_odds_by_disease
from epicohort.operators.demographics import (
    breakdown,
    demographics_by_country,
    demographics_by_disease,
    demographics_by_gender,
    demographics_by_income,
    demographics_by_region,
    population_demographics,
    top_disease_demographics,
)
from epicohort.operators.forecast import (
    NoTrainingRowsError,
    birth_year_counts,
    birth_year_counts_by_disease,
    current_count,
    forecast_accuracy_by_disease,
    forecast_by_disease,
    forecast_coefficients_by_disease,
    forecast_counts_keyed,
    forecast_counts_random,
    top_disease_outlook,
)
from epicohort.operators.intervals import cause_share_intervals
from epicohort.operators.levels import weekly_case_levels
from epicohort.operators.linkage import code_referral_diagnoses, link_referrals_to_patients
from epicohort.operators.quality import (
    catalog_coverage,
    disease_name_variants,
    first_landed_copies,
    flag_quarantine,
    landing_file_summary,
    last_landed_copies,
    lookup_key_duplicates,
    lookup_weight_totals,
    normalised_disease_counts,
    patient_quality_profile,
    patient_quarantine,
    repeated_records,
    year_parser_disagreement,
)
from epicohort.operators.ranking import (
    TOP_DISEASE,
    cohort,
    cohort_size,
    deduplicated_top_diseases,
    disease_counts,
    monthly_recorded_counts_by_disease,
    top_disease,
    top_diseases,
    top_diseases_within,
)
from epicohort.operators.release import release_anonymous_cohort
from epicohort.operators.risk import (
    high_risk,
    high_risk_segments_by_disease,
    high_risk_share_by_disease,
    top_disease_high_risk,
)
from epicohort.operators.surveillance import (
    disease_cost_burden,
    nowcast_weekly_cases,
    smoothed_disease_ratios_by_country,
    standardised_disease_ratios_by_country,
    weekly_outbreak_alerts,
)

__all__ = [name for name in dir() if not name.startswith("_")]
