"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``.sql`` file sits beside the code of its query and is named after it.
Run over the same tables, registered as views under their names, it must
return the same rows as the Spark job; the tests check this.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = {
    "alert_lateness": "operators",
    "archive_name": "operators",
    "arrivals_after_midnight": "operators",
    "batch_status": "operators",
    "busiest_stations_top_k": "operators",
    "cast_trips": "functions",
    "category_late_counts": "operators",
    "circular_trips": "operators",
    "clean_trip_labels": "operators",
    "completed_batches": "operators",
    "congestion_rollup": "operators",
    "daily_route_delay": "operators",
    "data_catalogue": "operators",
    "data_quality_report": "operators",
    "date_hierarchy": "operators",
    "dedup_trips": "operators",
    "delay_anomaly_days": "operators",
    "delay_by_weekday": "operators",
    "delay_category": "operators",
    "delay_category_distribution": "operators",
    "delay_features": "operators",
    "delay_histogram": "operators",
    "derive_trip_columns": "operators",
    "disruption_episodes": "operators",
    "duplicate_file_detection": "operators",
    "elapsed_clock": "operators",
    "enrich_trips": "operators",
    "exact_delay_percentiles": "operators",
    "feed_month_kpis": "operators",
    "feed_overview": "operators",
    "flag_weather_trips": "operators",
    "fleet_requirement": "operators",
    "format_clock": "operators",
    "header_check": "operators",
    "hourly_load_profile": "operators",
    "journey_time_histogram": "operators",
    "late_batch_report": "operators",
    "late_trip_rows": "operators",
    "missed_connections": "operators",
    "mode_share_monthly": "operators",
    "month_restatement": "operators",
    "monthly_route_trend": "operators",
    "network_peak_load": "operators",
    "night_departures": "operators",
    "normalize_arrival": "functions",
    "out_of_order_files": "operators",
    "parse_clock": "operators",
    "peak_hours_by_hour": "operators",
    "peak_label": "operators",
    "peak_share_by_route": "operators",
    "pending_batches": "operators",
    "period_coverage": "operators",
    "period_days": "operators",
    "processed_manifest": "operators",
    "raw_manifest": "operators",
    "recorded_delay_category": "operators",
    "retention_candidates": "operators",
    "rolling_route_delay_7d": "operators",
    "route_average_delay": "operators",
    "route_average_passengers": "operators",
    "route_batch_stats": "operators",
    "route_delay_cube": "operators",
    "route_headways": "operators",
    "route_stats_all_batches": "operators",
    "route_stats_merge": "operators",
    "route_total_delay": "operators",
    "route_trip_count": "operators",
    "short_turnarounds": "operators",
    "station_activity": "operators",
    "station_delay_hotspots": "operators",
    "station_dwell_pairs": "operators",
    "station_pair_flows": "operators",
    "trip_history": "operators",
    "true_elapsed_time": "operators",
    "validate_trips": "operators",
    "validation_counts": "operators",
    "weather_day_summary": "operators",
    "weather_delay_impact": "operators",
    "worst_routes_top_k": "operators",
    "write_raw_batches": "operators",
    "zone_batch_counts": "operators",
}


def reference_sql(name: str) -> str:
    """The text of the reference SQL of query ``name``."""
    package = f"transitlake.{REFERENCE_SQL[name]}"
    return resources.files(package).joinpath(f"{name}.sql").read_text()
