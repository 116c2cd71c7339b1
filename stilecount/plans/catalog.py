"""Every job by name, for the command line and for tests.

Each job is a function (spark, data_dir, out_dir=None) -> DataFrame.
"""

from __future__ import annotations

from stilecount.plans import approx_jobs, flow_jobs, model_jobs, relation_jobs, report_jobs, positivity_jobs, study_jobs

JOBS = {
    "load_readings": flow_jobs.load_readings,
    "readings_row_reconcile": flow_jobs.readings_row_reconcile,
    "clean_readings": flow_jobs.clean_readings,
    "sort_readings": flow_jobs.sort_readings,
    "export_formatted_readings": flow_jobs.export_formatted_readings,
    "readings_partitioned_export": flow_jobs.readings_partitioned_export,
    "device_daily_flow": flow_jobs.device_daily_flow,
    "device_repair_summary": flow_jobs.device_repair_summary,
    "station_daily_flow": flow_jobs.station_daily_flow,
    "zone_daily_flow": flow_jobs.zone_daily_flow,
    "readings_to_zone_daily": flow_jobs.readings_to_zone_daily,
    "borough_daily_flow": flow_jobs.borough_daily_flow,
    "city_daily_flow": flow_jobs.city_daily_flow,
    "audit_zone_daily": flow_jobs.audit_zone_daily,
    "flow_daily_change": flow_jobs.flow_daily_change,
    "zone_daily_change": flow_jobs.zone_daily_change,
    "zone_monthly_mean": flow_jobs.zone_monthly_mean,
    "zone_period_total": flow_jobs.zone_period_total,
    "zone_decrease_rate": flow_jobs.zone_decrease_rate,
    "station_decrease_rate": flow_jobs.station_decrease_rate,
    "top_station_falls": flow_jobs.top_station_falls,
    "zone_month_yoy": flow_jobs.zone_month_yoy,
    "unmapped_stations": flow_jobs.unmapped_stations,
    "reading_key_collisions": report_jobs.reading_key_collisions,
    "reading_collision_rows": report_jobs.reading_collision_rows,
    "station_reading_counts": report_jobs.station_reading_counts,
    "reading_domain_values": report_jobs.reading_domain_values,
    "counter_extremes": report_jobs.counter_extremes,
    "late_reading_report": report_jobs.late_reading_report,
    "stale_reversed_devices": report_jobs.stale_reversed_devices,
    "geocode_requests": report_jobs.geocode_requests,
    "profile_readings": report_jobs.profile_readings,
    "test_positive_extremes": report_jobs.test_positive_extremes,
    "rate_over_limit": report_jobs.rate_over_limit,
    "positive_over_total": report_jobs.positive_over_total,
    "rate_text_audit": report_jobs.rate_text_audit,
    "snapshot_row_counts": report_jobs.snapshot_row_counts,
    "zone_row_counts": report_jobs.zone_row_counts,
    "profile_tests": report_jobs.profile_tests,
    "clean_tests": positivity_jobs.clean_tests,
    "city_daily_rate": positivity_jobs.city_daily_rate,
    "city_rate_change": positivity_jobs.city_rate_change,
    "zone_rate_change": positivity_jobs.zone_rate_change,
    "zone_case_total": positivity_jobs.zone_case_total,
    "test_zone_coverage": positivity_jobs.test_zone_coverage,
    "stations_without_tests": positivity_jobs.stations_without_tests,
    "zone_flow_vs_cases": positivity_jobs.zone_flow_vs_cases,
    "clean_income": relation_jobs.clean_income,
    "zone_relation": relation_jobs.zone_relation,
    "zone_relation_latest": relation_jobs.zone_relation_latest,
    "zone_relation_correlation": relation_jobs.zone_relation_correlation,
    "relation_linear_fit": relation_jobs.relation_linear_fit,
    "relation_end_to_end": relation_jobs.relation_end_to_end,
    "station_zones_from_geocodes": relation_jobs.station_zones_from_geocodes,
    "geocode_lookup_diff": relation_jobs.geocode_lookup_diff,
    "approx_station_daily_devices": approx_jobs.approx_station_daily_devices,
    "approx_top_stations": approx_jobs.approx_top_stations,
    "approx_zone_flow_quantiles": approx_jobs.approx_zone_flow_quantiles,
    "zone_flow_clusters": model_jobs.zone_flow_clusters,
    "station_flow_clusters": model_jobs.station_flow_clusters,
    "device_flow_anomalies": model_jobs.device_flow_anomalies,
    "published_rate_list": study_jobs.published_rate_list,
    "readings_quality_gate": study_jobs.readings_quality_gate,
    "zone_new_cases": study_jobs.zone_new_cases,
    "station_hour_band_flow": study_jobs.station_hour_band_flow,
    "device_silence_report": study_jobs.device_silence_report,
    "zone_weekday_recovery": study_jobs.zone_weekday_recovery,
    "traffic_case_lag": study_jobs.traffic_case_lag,
    "income_band_weekly_traffic": study_jobs.income_band_weekly_traffic,
    "find_reversed_devices": study_jobs.find_reversed_devices,
    "carry_over_backtest": study_jobs.carry_over_backtest,
    "station_lookup_refresh": study_jobs.station_lookup_refresh,
    "station_commute_balance": study_jobs.station_commute_balance,
    "zone_fall_date": study_jobs.zone_fall_date,
    "zone_fall_by_cause": study_jobs.zone_fall_by_cause,
}
