"""Every named analysis with its (spark, data_dir) function."""

from segscope import streaming
from segscope.plans import cleansing, coverage, customers, events, index, jobs, sales, segments, trends

ANALYSES = {
    "rebuild_period": cleansing.rebuild_period,
    "drop_null_periods": cleansing.drop_null_periods,
    "snapshot": jobs.snapshot,
    "period_counts": cleansing.period_counts,
    "null_profile": cleansing.null_profile,
    "null_budget": cleansing.null_budget,
    "orphan_counts": cleansing.orphan_counts,
    "orphan_interest_ids": cleansing.orphan_interest_ids,
    "key_uniqueness": cleansing.key_uniqueness,
    "enrich_with_map": cleansing.enrich_with_map,
    "rows_before_creation": cleansing.rows_before_creation,
    "rows_before_creation_month": cleansing.rows_before_creation_month,
    "map_version_conflicts": cleansing.map_version_conflicts,
    "interest_map_current": jobs.interest_map_current,
    "cleanse_interest_metrics": jobs.cleanse_interest_metrics,
    "data_quality_report": jobs.data_quality_report_job,
    "always_present": coverage.always_present,
    "coverage_distribution": coverage.coverage_distribution,
    "coverage_threshold": coverage.coverage_threshold,
    "removal_impact": coverage.removal_impact,
    "keep_established": coverage.keep_established,
    "retained_per_period": coverage.retained_per_period,
    "coverage_status": coverage.coverage_status,
    "interest_month_gaps": coverage.interest_month_gaps,
    "new_and_lost_interests": coverage.new_and_lost_interests,
    "coverage_report_job": jobs.coverage_report_job,
    "peak_rows": segments.peak_rows,
    "top_bottom_peaks": segments.top_bottom_peaks,
    "best_average_rank": segments.best_average_rank,
    "most_volatile": segments.most_volatile,
    "volatile_extremes": segments.volatile_extremes,
    "audience_profile": segments.audience_profile,
    "product_sales_peaks": sales.product_sales_peaks,
    "segment_report_job": jobs.segment_report_job,
    "decline_profile": segments.decline_profile,
    "with_avg_composition": index.with_avg_composition,
    "top_per_period": index.top_per_period,
    "most_frequent_in_top": index.most_frequent_in_top,
    "top_average": index.top_average,
    "period_leaders": index.period_leaders,
    "leader_trend": index.leader_trend,
    "index_report_job": jobs.index_report_job,
    "leader_streaks": index.leader_streaks,
    "average_composition_agreement": index.average_composition_agreement,
    "derive_rankings": index.derive_rankings,
    "ranking_consistency_check": index.ranking_consistency_check,
    "derive_composition": events.derive_composition,
    "build_metrics_from_events": jobs.build_metrics_from_events,
    "reach_by_period": jobs.reach_by_period,
    "stream_monthly_reach": streaming.stream_monthly_reach,
    "monthly_active_customers": events.monthly_active_customers,
    "audience_overlap": events.audience_overlap,
    "monthly_audience_overlap": events.monthly_audience_overlap,
    "derive_index": events.derive_index,
    "dedupe_events": events.dedupe_events,
    "ingest_events_stream": streaming.ingest_events_stream,
    "event_lateness_profile": events.event_lateness_profile,
    "unlisted_customer_events": events.unlisted_customer_events,
    "audience_list_profile": events.audience_list_profile,
    "stream_source_counts": streaming.stream_source_counts,
    "merge_metric_revisions": jobs.merge_metric_revisions,
    "revision_summary": trends.revision_summary,
    "composition_month_over_month": trends.composition_month_over_month,
    "rank_movers": trends.rank_movers,
    "composition_trend_slope": trends.composition_trend_slope,
    "interest_scorecard": trends.interest_scorecard,
    "client_scorecard": trends.client_scorecard,
    "interest_lifecycle_stage": trends.interest_lifecycle_stage,
    "composition_anomalies": trends.composition_anomalies,
    "customer_retention_cohorts": events.customer_retention_cohorts,
    "engagement_decline_drivers": events.engagement_decline_drivers,
    "late_event_restatements": events.late_event_restatements,
    "restatement_impact_report": index.restatement_impact_report,
    "campaign_audience_export": jobs.campaign_audience_export,
    "past_list_composition": customers.past_list_composition,
    "reconcile_measures_with_events": customers.reconcile_measures_with_events,
    "interest_journeys": customers.interest_journeys,
    "erase_customers": customers.erase_customers,
}
