"""Job registry. Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame."""

from caselake.plans.analysis.differences import profile_difference_tests
from caselake.plans.analysis.extracts import report_feature_table, review_sample
from caselake.plans.analysis.patients import approx_age_quantiles, demographic_cube
from caselake.plans.analysis.reactions import (
    drug_reaction_counts,
    indication_profile,
    pivot_reaction_drug,
    pivot_year_drug,
    reaction_profile,
    report_level_profile,
    top_reaction_rows,
    top_reactions_for_drug,
)
from caselake.plans.analysis.sketches import approx_distinct_counts
from caselake.plans.analysis.view import (
    analysis_overview,
    latest_reports,
    preview_rows,
    star_analysis_view,
    view_profile,
)
from caselake.plans.cases.case_star import build_case_star
from caselake.plans.cases.versions import (
    current_reports,
    followup_changes,
    report_version_history,
)
from caselake.plans.layers.backups import (
    archive_overwrite_by_term,
    replay_archive,
    verify_archive,
)
from caselake.plans.layers.gold import (
    build_gold,
    build_gold_strict,
    gold_drugs,
    gold_reactions,
    gold_reports,
)
from caselake.plans.layers.incremental import (
    backfill_late_years,
    merge_drug_dimension,
    merge_warehouse_loads,
)
from caselake.plans.layers.ingest import (
    fetch_from_service,
    fetch_outcomes,
    ingest_from_corpus,
    ingest_reports,
    search_reports,
)
from caselake.plans.layers.refresh import refresh_all_layers, resume_refresh
from caselake.plans.layers.release_changes import compare_gold_releases
from caselake.plans.layers.warehouse import (
    build_warehouse,
    rebuild_warehouse_for_catalog,
)
from caselake.plans.models.attribution import comedication_adjusted_profile
from caselake.plans.models.effects import adjusted_seriousness_effects
from caselake.plans.models.groupings import product_profile_clusters, reaction_syndromes
from caselake.plans.models.predictions import age_imputation, seriousness_model
from caselake.plans.models.shrinkage import shrunk_signal_scores
from caselake.plans.quality.drug_names import drug_name_variants, resolve_drug_names
from caselake.plans.quality.fields import (
    age_unit_audit,
    clean_report_fields,
    field_quality,
    json_schema_drift,
    sender_quality,
)
from caselake.plans.quality.flattening import (
    dropped_records,
    fanout_audit,
    flatten_drug_entries,
    flatten_reaction_entries,
)
from caselake.plans.quality.reconciliation import (
    layer_reconciliation,
    warehouse_sanity_report,
)
from caselake.plans.quality.search_overlap import search_term_overlap
from caselake.plans.quality.star_checks import (
    check_foreign_keys,
    check_not_null,
    check_unique_keys,
    load_star_checked,
)
from caselake.plans.signals.comedication import (
    comedication_ranking,
    drug_role_shares,
    interaction_screen,
)
from caselake.plans.signals.disproportionality import (
    disproportionality_signals,
    signal_first_detection,
    stratified_signals,
)
from caselake.plans.signals.profiles import approx_frequent_pairs, profile_similarity
from caselake.plans.signals.reaction_sets import (
    frequent_reaction_sets,
    reaction_hierarchy_rollup,
    reaction_pairs,
    unlisted_reaction_terms,
)
from caselake.plans.signals.summaries import periodic_safety_summary, reaction_outcomes
from caselake.plans.signals.timing import monthly_report_spikes, therapy_to_report_days
from caselake.streaming.counts import stream_monthly_counts, stream_reaction_profile
from caselake.streaming.layers import (
    stream_dedup_records,
    stream_ingest_pages,
    stream_warehouse,
)
from caselake.streaming.reports import stream_pair_alerts, stream_upsert_reports

__all__ = [
    "adjusted_seriousness_effects",
    "age_imputation",
    "age_unit_audit",
    "analysis_overview",
    "approx_age_quantiles",
    "approx_distinct_counts",
    "approx_frequent_pairs",
    "archive_overwrite_by_term",
    "backfill_late_years",
    "build_case_star",
    "build_gold",
    "build_gold_strict",
    "build_warehouse",
    "check_foreign_keys",
    "check_not_null",
    "check_unique_keys",
    "clean_report_fields",
    "comedication_adjusted_profile",
    "comedication_ranking",
    "compare_gold_releases",
    "current_reports",
    "demographic_cube",
    "disproportionality_signals",
    "dropped_records",
    "drug_name_variants",
    "drug_reaction_counts",
    "drug_role_shares",
    "fanout_audit",
    "fetch_from_service",
    "fetch_outcomes",
    "field_quality",
    "flatten_drug_entries",
    "flatten_reaction_entries",
    "followup_changes",
    "frequent_reaction_sets",
    "gold_drugs",
    "gold_reactions",
    "gold_reports",
    "indication_profile",
    "ingest_from_corpus",
    "ingest_reports",
    "interaction_screen",
    "json_schema_drift",
    "latest_reports",
    "layer_reconciliation",
    "load_star_checked",
    "merge_drug_dimension",
    "merge_warehouse_loads",
    "monthly_report_spikes",
    "periodic_safety_summary",
    "pivot_reaction_drug",
    "pivot_year_drug",
    "preview_rows",
    "product_profile_clusters",
    "profile_difference_tests",
    "profile_similarity",
    "reaction_hierarchy_rollup",
    "reaction_outcomes",
    "reaction_pairs",
    "reaction_profile",
    "reaction_syndromes",
    "rebuild_warehouse_for_catalog",
    "refresh_all_layers",
    "replay_archive",
    "report_feature_table",
    "report_level_profile",
    "report_version_history",
    "resolve_drug_names",
    "resume_refresh",
    "review_sample",
    "search_reports",
    "search_term_overlap",
    "sender_quality",
    "seriousness_model",
    "shrunk_signal_scores",
    "signal_first_detection",
    "star_analysis_view",
    "stratified_signals",
    "stream_dedup_records",
    "stream_ingest_pages",
    "stream_monthly_counts",
    "stream_pair_alerts",
    "stream_reaction_profile",
    "stream_upsert_reports",
    "stream_warehouse",
    "therapy_to_report_days",
    "top_reaction_rows",
    "top_reactions_for_drug",
    "unlisted_reaction_terms",
    "verify_archive",
    "view_profile",
    "warehouse_sanity_report",
]
