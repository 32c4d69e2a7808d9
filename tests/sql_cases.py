"""Pairs of (job, SQL statement of the same result) checked against each other."""

from crashlens.plans import (
    breakdowns, clean, duplicates, exports, matching, olap, profiles, reports, revisions, safety, steps, timeline, vehicles,
)

CASES = {
    "clean_collisions": (clean.clean_collisions, clean.CLEAN_COLLISIONS_SQL),
    "quarantine_incomplete_collisions": (clean.quarantine_incomplete_collisions,
                                         clean.QUARANTINE_INCOMPLETE_COLLISIONS_SQL),
    "join_calendar": (clean.join_calendar, clean.JOIN_CALENDAR_SQL),
    "collision_report_suite": (reports.collision_report_suite, reports.COLLISION_REPORT_SUITE_SQL),
}
for _name in [
    "top_intersections_by_casualties", "top_intersections_by_injured",
    "top_intersections_by_killed", "top_intersections_by_gap",
    "top_weekday_hours_by_casualties", "top_weekday_hours_by_injured",
    "top_weekday_hours_by_killed", "top_weekday_hours_by_gap",
    "top_vehicle_types_by_casualties", "top_vehicle_types_by_injured",
    "top_vehicle_types_by_killed", "top_vehicle_types_by_gap",
]:
    CASES[_name] = (getattr(reports, _name), getattr(reports, _name.upper() + "_SQL"))


for _mod, _names in [
    (breakdowns, ["totals_by_intersection", "totals_by_weekday_hour", "totals_by_vehicle_type",
                  "factor_counts_by_intersection", "factor_counts_by_weekday_hour",
                  "top_factors_by_intersection", "top_factors_by_weekday_hour"]),
    (vehicles, ["vehicle_category_totals", "unmapped_vehicle_codes",
                "average_casualties_by_vehicle_type", "vehicle_pair_counts"]),
    (timeline, ["casualties_by_borough_month", "daily_collisions_rolling_week", "weekday_hour_heatmap",
                "monthly_change_by_borough", "intersection_first_last_collision",
                "intersection_daily_anomalies", "collision_bursts_by_intersection",
                "weekday_hour_totals_all_dates"]),
]:
    for _name in _names:
        CASES[_name] = (getattr(_mod, _name), getattr(_mod, _name.upper() + "_SQL"))


for _mod, _names in [
    (olap, ["casualties_rollup_borough_street", "casualties_cube_borough_vehicle",
            "intersection_share_of_borough", "intersection_dense_rank", "factor_pair_counts",
            "factor_severity_rates", "casualties_per_collision_quantiles", "location_grid_hotspots",
            "top_intersections_unordered", "distinct_streets_per_borough"]),
    (profiles, ["collision_quality_report", "location_consistency_check", "invalid_coordinates",
                "street_name_variants"]),
]:
    for _name in _names:
        CASES[_name] = (getattr(_mod, _name), getattr(_mod, _name.upper() + "_SQL"))


for _name in ["dedupe_collisions", "conflicting_collision_keys", "apply_collision_revisions",
              "collision_snapshot_as_of", "collision_revision_history", "out_of_order_revisions"]:
    CASES[_name] = (getattr(revisions, _name), getattr(revisions, _name.upper() + "_SQL"))
CASES["top_intersections_after_revisions"] = (revisions.top_intersections_after_revisions,
                                              revisions.TOP_INTERSECTIONS_AFTER_REVISIONS_SQL)
CASES["export_file_inventory"] = (exports.export_file_inventory, exports.EXPORT_FILE_INVENTORY_SQL)
CASES["near_duplicate_collisions"] = (duplicates.near_duplicate_collisions, duplicates.NEAR_DUPLICATE_COLLISIONS_SQL)

for _name in ["drop_header_rows", "parse_collisions", "filter_complete", "project_casualties", "stack_factors",
              "stack_vehicle_types", "collect_factor_counts", "attach_top_factors", "join_injured_killed",
              "injured_killed_gap", "top_n", "trim_text_fields", "coerce_counts", "normalize_location",
              "split_date_parts", "extract_hour"]:
    CASES[_name] = (getattr(steps, _name), getattr(steps, _name.upper() + "_SQL"))

for _name in ["factor_trend_by_month", "borough_fatality_rate_by_hour"]:
    CASES[_name] = (getattr(timeline, _name), getattr(timeline, _name.upper() + "_SQL"))

CASES["locate_incomplete_collisions"] = (matching.locate_incomplete_collisions, matching.LOCATE_INCOMPLETE_COLLISIONS_SQL)
for _name in ["intersection_safety_screening", "road_user_casualties", "vehicle_category_severity_by_hour"]:
    CASES[_name] = (getattr(safety, _name), getattr(safety, _name.upper() + "_SQL"))
