"""Registry of jobs by name. Each job takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.learning import imputation, segments, surprise
from starmart.matching import brands, duplicates, substitutes, tags
from starmart.plans import (
    bronze,
    dimensions,
    facts,
    metrics,
    migration,
    products,
    publish,
    release,
    silver,
    silver_merge,
    star_load,
    versioned_load,
    versions,
)
from starmart.quality import anomalies, files, integrity, losses, profile, scorecards
from starmart.reports import catalogue, history, nutrition
from starmart.streaming import ledger, monitoring, upkeep

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        bronze.bronze_typed,
        bronze.bronze_ingest_files,
        silver.silver_products,
        silver.silver_quality,
        silver.silver_preview,
        silver.dimension_keys,
        silver.ascii_key_map,
        silver_merge.silver_incremental_merge,
        metrics.quality_metrics,
        dimensions.dim_brand_build,
        dimensions.dim_country_build,
        dimensions.dim_category_build,
        dimensions.dim_time_build,
        dimensions.dim_append_new,
        products.gold_product,
        products.surrogate_keys,
        products.product_upsert,
        products.export_change_feed,
        star_load.mart_full_load,
        star_load.mart_reset_reload,
        star_load.mart_load_restart,
        star_load.mart_refresh_stable_ids,
        release.mart_plain_export,
        publish.mart_database_publish,
        versions.scd2_merge,
        versions.scd2_history_rebuild,
        versions.version_history_repair,
        facts.fact_snapshot_load,
        facts.fact_quality_backfill,
        facts.fact_version_repair,
        facts.fact_deduplicate,
        versioned_load.mart_create_if_absent,
        versioned_load.versioned_mart_load,
        migration.mart_layout_migration,
        integrity.check_not_null,
        integrity.check_unique,
        integrity.check_foreign_keys,
        integrity.check_widths,
        integrity.check_version_intervals,
        integrity.check_mart_constraints,
        files.file_schema_drift,
        files.malformed_line_quarantine,
        losses.dropped_row_quarantine,
        losses.cast_failure_audit,
        losses.unresolved_dimension_audit,
        losses.long_brand_mismatches,
        losses.duplicate_conflicts,
        profile.column_profile,
        profile.approx_heavy_keys,
        anomalies.anomaly_register,
        anomalies.salt_sodium_diagnosis,
        anomalies.category_outliers,
        scorecards.quality_scorecard,
        scorecards.completeness_patterns,
        scorecards.quality_trend_weekly,
        catalogue.report_top_brands,
        catalogue.report_grade_by_country,
        catalogue.report_top_sugars,
        catalogue.top_brands_per_country,
        catalogue.approx_brands_per_country,
        nutrition.nutrition_cube,
        nutrition.category_nutrient_stats,
        nutrition.sugar_peer_ranks,
        nutrition.approx_nutrient_quantiles,
        history.catalog_as_of,
        history.catalog_size_by_month,
        history.category_nutrition_trend,
        history.reformulation_changes,
        brands.brand_key_collisions,
        brands.brand_near_duplicates,
        brands.brand_alias_clusters,
        duplicates.golden_record,
        duplicates.duplicate_product_clusters,
        tags.product_tag_bridge,
        tags.category_tree,
        tags.country_name_mapping,
        substitutes.approx_healthier_substitute,
        ledger.stream_edit_ingest,
        upkeep.stream_silver_upsert,
        upkeep.stream_dimension_members,
        upkeep.stream_grade_by_country,
        monitoring.stream_quality_metrics,
        monitoring.stream_anomaly_transitions,
        monitoring.stream_edit_sessions,
        imputation.learn_missing_grade,
        imputation.learn_missing_category,
        imputation.learn_missing_energy,
        segments.learn_nutrient_clusters,
        surprise.learn_anomaly_score,
    )
}
