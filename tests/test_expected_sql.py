"""Every job with expected-result SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duck
from tripmart.plans import analytics, builds, checks, core, fleet, loads
from tripmart.streaming import jobs as streaming

CASES = {
    "stage_trips": (core.stage_trips, core.STAGE_TRIPS_SQL),
    "stage_zones": (core.stage_zones, core.STAGE_ZONES_SQL),
    "enrich_trips": (core.enrich_trips, core.ENRICH_TRIPS_SQL),
    "fact_trips": (core.fact_trips, core.FACT_TRIPS_SQL),
    "dim_zones": (core.dim_zones, core.DIM_ZONES_SQL),
    "daily_metrics": (core.daily_metrics, core.DAILY_METRICS_SQL),
    "zone_performance": (core.zone_performance, core.ZONE_PERFORMANCE_SQL),
    "dropoff_zone_performance": (core.dropoff_zone_performance, core.DROPOFF_ZONE_PERFORMANCE_SQL),
    "hourly_demand_by_zone": (analytics.hourly_demand_by_zone, analytics.HOURLY_DEMAND_BY_ZONE_SQL),
    "weekday_hour_profile": (analytics.weekday_hour_profile, analytics.WEEKDAY_HOUR_PROFILE_SQL),
    "hourly_speed_by_borough": (analytics.hourly_speed_by_borough, analytics.HOURLY_SPEED_BY_BOROUGH_SQL),
    "monthly_metrics": (analytics.monthly_metrics, analytics.MONTHLY_METRICS_SQL),
    "rolling_7day_trips": (analytics.rolling_7day_trips, analytics.ROLLING_7DAY_TRIPS_SQL),
    "day_over_day_revenue_change": (
        analytics.day_over_day_revenue_change,
        analytics.DAY_OVER_DAY_REVENUE_CHANGE_SQL,
    ),
    "peak_hour_per_day": (analytics.peak_hour_per_day, analytics.PEAK_HOUR_PER_DAY_SQL),
    "cumulative_monthly_revenue": (analytics.cumulative_monthly_revenue, analytics.CUMULATIVE_MONTHLY_REVENUE_SQL),
    "anomalous_days": (analytics.anomalous_days, analytics.ANOMALOUS_DAYS_SQL),
    "zone_daily_metrics": (analytics.zone_daily_metrics, analytics.ZONE_DAILY_METRICS_SQL),
    "vendor_daily_share": (analytics.vendor_daily_share, analytics.VENDOR_DAILY_SHARE_SQL),
    "borough_flow_matrix": (analytics.borough_flow_matrix, analytics.BOROUGH_FLOW_MATRIX_SQL),
    "top_routes_per_month": (analytics.top_routes_per_month, analytics.TOP_ROUTES_PER_MONTH_SQL),
    "route_travel_times": (analytics.route_travel_times, analytics.ROUTE_TRAVEL_TIMES_SQL),
    "duration_percentiles_by_borough": (
        analytics.duration_percentiles_by_borough,
        analytics.DURATION_PERCENTILES_BY_BOROUGH_SQL,
    ),
    "highest_fares_per_day": (analytics.highest_fares_per_day, analytics.HIGHEST_FARES_PER_DAY_SQL),
    "top_pickup_zones_per_borough": (
        analytics.top_pickup_zones_per_borough,
        analytics.TOP_PICKUP_ZONES_PER_BOROUGH_SQL,
    ),
    "zone_revenue_rank_by_month": (analytics.zone_revenue_rank_by_month, analytics.ZONE_REVENUE_RANK_BY_MONTH_SQL),
    "payment_mix_by_borough": (analytics.payment_mix_by_borough, analytics.PAYMENT_MIX_BY_BOROUGH_SQL),
    "rate_code_summary": (analytics.rate_code_summary, analytics.RATE_CODE_SUMMARY_SQL),
    "tip_pct_buckets": (analytics.tip_pct_buckets, analytics.TIP_PCT_BUCKETS_SQL),
    "passenger_count_distribution": (
        analytics.passenger_count_distribution,
        analytics.PASSENGER_COUNT_DISTRIBUTION_SQL,
    ),
    "unlabeled_codes": (analytics.unlabeled_codes, analytics.UNLABELED_CODES_SQL),
    "airport_trip_breakdown": (analytics.airport_trip_breakdown, analytics.AIRPORT_TRIP_BREAKDOWN_SQL),
    "airport_daily_trips": (analytics.airport_daily_trips, analytics.AIRPORT_DAILY_TRIPS_SQL),
    "year_over_year_monthly": (analytics.year_over_year_monthly, analytics.YEAR_OVER_YEAR_MONTHLY_SQL),
    "fare_component_gaps": (fleet.fare_component_gaps, fleet.FARE_COMPONENT_GAPS_SQL),
    "next_pickup_wait": (fleet.next_pickup_wait, fleet.NEXT_PICKUP_WAIT_SQL),
    "peak_trips_in_progress": (fleet.peak_trips_in_progress, fleet.PEAK_TRIPS_IN_PROGRESS_SQL),
    "implausible_trips": (fleet.implausible_trips, fleet.IMPLAUSIBLE_TRIPS_SQL),
    "refresh_and_check": (checks.refresh_and_check, checks.REFRESH_AND_CHECK_SQL),
    "refresh_restart_after_stop": (checks.refresh_restart_after_stop, checks.REFRESH_RESTART_AFTER_STOP_SQL),
    "duplicate_zone_ids": (checks.duplicate_zone_ids, checks.DUPLICATE_ZONE_IDS_SQL),
    "unaccepted_boroughs": (checks.unaccepted_boroughs, checks.UNACCEPTED_BOROUGHS_SQL),
    "negative_amount_trips": (checks.negative_amount_trips, checks.NEGATIVE_AMOUNT_TRIPS_SQL),
    "orphan_location_trips": (checks.orphan_location_trips, checks.ORPHAN_LOCATION_TRIPS_SQL),
    "duplicate_trip_groups": (checks.duplicate_trip_groups, checks.DUPLICATE_TRIP_GROUPS_SQL),
    "out_of_year_trips": (checks.out_of_year_trips, checks.OUT_OF_YEAR_TRIPS_SQL),
    "late_file_records": (checks.late_file_records, checks.LATE_FILE_RECORDS_SQL),
    "raw_null_profile": (checks.raw_null_profile, checks.RAW_NULL_PROFILE_SQL),
    "source_freshness": (checks.source_freshness, checks.SOURCE_FRESHNESS_SQL),
    "staging_rejects": (checks.staging_rejects, checks.STAGING_REJECTS_SQL),
    "mart_reconciliation": (checks.mart_reconciliation, checks.MART_RECONCILIATION_SQL),
    "reversal_matches": (checks.reversal_matches, checks.REVERSAL_MATCHES_SQL),
    "ingest_trips_year": (loads.ingest_trips_year, loads.INGEST_TRIPS_YEAR_SQL),
    "ingest_zones": (loads.ingest_zones, loads.INGEST_ZONES_SQL),
    "backfill_years": (loads.backfill_years, loads.BACKFILL_YEARS_SQL),
    "trips_for_day": (loads.trips_for_day, loads.TRIPS_FOR_DAY_SQL),
    "streaming_arrivals_by_zone": (streaming.streaming_arrivals_by_zone, streaming.STREAMING_ARRIVALS_BY_ZONE_SQL),
}

# Slower jobs checked on the smallest tables only.
SLOW = {
    "load_and_build_year": (builds.load_and_build_year, builds.LOAD_AND_BUILD_YEAR_SQL),
    "keep_newest_versions": (builds.keep_newest_versions, builds.KEEP_NEWEST_VERSIONS_SQL),
    "incremental_fact_by_month": (loads.incremental_fact_by_month, loads.INCREMENTAL_FACT_BY_MONTH_SQL),
    "streaming_ingest_trips": (streaming.streaming_ingest_trips, loads.INGEST_TRIPS_YEAR_SQL),
    "streaming_stage_trips": (streaming.streaming_stage_trips, core.STAGE_TRIPS_SQL),
    "streaming_daily_metrics": (streaming.streaming_daily_metrics, core.DAILY_METRICS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_small(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_small), duck(sql, sf_small))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(sql, odd_dir))


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_jobs_match_expected_sql(spark, sf_small, name):
    job, sql = SLOW[name]
    assert_same_rows(job(spark, sf_small), duck(sql, sf_small))
