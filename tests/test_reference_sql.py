"""Every job with a reference SQL statement returns the same rows as DuckDB on the same raw tables."""

import os

import pytest

from tarmac.plans import connections, dashboard, data_quality, guarded_load, history, registrations, reports, rotations, star, traversal
from tarmac.streaming import flights as streaming
from tests.reference_check import assert_matches, duck

CASES = [
    (star.clean_flight_records, star.CLEAN_FLIGHTS_SQL),
    (star.clean_flight_records_rollover, star.CLEAN_FLIGHTS_ROLLOVER_SQL),
    (star.published_flights, star.PUBLISH_FLIGHTS_SQL),
    (star.carrier_dimension, star.CLEAN_CARRIERS_SQL),
    (star.carrier_dimension_fold_case, star.CLEAN_CARRIERS_FOLD_CASE_SQL),
    (star.carrier_dimension_from_dumps, star.CONFORM_CARRIER_DUMPS_SQL),
    (star.plane_dimension, star.CLEAN_PLANES_SQL),
    (star.flights_from_both_dumps, star.CONFORM_FLIGHT_DUMPS_SQL),
    (star.published_flights_capped, star.PUBLISH_FLIGHTS_SQL),
    (star.airport_dimension, star.CLEAN_AIRPORTS_SQL),
    (star.enriched_flights, star.ENRICH_FLIGHTS_SQL),
    (star.star_schema_tables, star.BUILD_STAR_SQL),
    (star.partitioned_flight_counts, star.WRITE_PARTITIONED_FLIGHTS_SQL),
    (reports.carrier_share_and_median_delay, reports.CARRIER_SHARE_MEDIAN_DELAY_SQL),
    (reports.overall_median_delay, reports.MEDIAN_DELAY_SQL),
    (reports.carrier_market_share, reports.MARKET_SHARE_SQL),
    (reports.monthly_market_share, reports.MARKET_SHARE_BY_MONTH_SQL),
    (reports.airport_carrier_shares, reports.CARRIER_SHARE_BY_AIRPORT_SQL),
    (reports.route_median_delays, reports.MEDIAN_DELAY_BY_ROUTE_SQL),
    (reports.origin_monthly_median_delay, reports.MEDIAN_DELAY_BY_ORIGIN_MONTH_SQL),
    (reports.daily_operations, reports.DAILY_OPERATIONS_SUMMARY_SQL),
    (reports.airport_delay_map, reports.AIRPORT_DELAY_MAP_SQL),
    (reports.carrier_punctuality, reports.PUNCTUALITY_BY_CARRIER_SQL),
    (reports.airport_departure_punctuality, reports.PUNCTUALITY_BY_AIRPORT_SQL),
    (reports.route_carrier_punctuality, reports.PUNCTUALITY_BY_ROUTE_SQL),
    (reports.hourly_punctuality, reports.PUNCTUALITY_BY_HOUR_SQL),
    (reports.weekday_punctuality, reports.PUNCTUALITY_BY_WEEKDAY_SQL),
    (reports.carrier_monthly_on_time_trend, reports.CARRIER_MONTHLY_TREND_SQL),
    (reports.carrier_rolling_on_time_rate, reports.ROLLING_ON_TIME_RATE_SQL),
    (reports.tail_fleet_usage, reports.FLEET_USAGE_BY_TAIL_SQL),
    (reports.model_fleet_usage, reports.FLEET_USAGE_BY_MODEL_SQL),
    (reports.build_decade_delays, reports.AIRCRAFT_AGE_DELAY_SQL),
    (reports.carrier_aircraft_utilization, reports.AIRCRAFT_DAILY_UTILIZATION_SQL),
    (reports.carrier_overnight_arrivals, reports.OVERNIGHT_ARRIVALS_SQL),
    (reports.carrier_missing_actuals, reports.MISSING_ACTUALS_BY_CARRIER_SQL),
    (reports.busiest_airports, reports.BUSIEST_AIRPORTS_SQL),
    (reports.most_delayed_routes, reports.TOP_DELAYED_ROUTES_SQL),
    (reports.airport_hub_concentration, reports.HUB_CONCENTRATION_SQL),
    (reports.route_summary, reports.ROUTE_SUMMARY_SQL),
    (reports.route_en_route_gain, reports.EN_ROUTE_TIME_GAIN_SQL),
    (reports.route_heavy_hitters, reports.APPROX_ROUTE_HEAVY_HITTERS_SQL),
    (reports.carrier_delay_causes, reports.CARRIER_DELAY_CAUSES_SQL),
    (data_quality.flight_quality_report, data_quality.FLIGHT_QUALITY_REPORT_SQL),
    (data_quality.quarantine_rejected_flights, data_quality.QUARANTINE_REJECTED_FLIGHTS_SQL),
    (data_quality.duplicate_flight_keys, data_quality.DUPLICATE_FLIGHT_KEYS_SQL),
    (data_quality.dimension_orphans, data_quality.DIMENSION_ORPHANS_SQL),
    (data_quality.dimension_key_conflicts, data_quality.DIMENSION_KEY_CONFLICTS_SQL),
    (data_quality.late_landing_report, data_quality.LATE_LANDING_REPORT_SQL),
    (data_quality.dump_reconciliation, data_quality.DUMP_RECONCILIATION_SQL),
    (data_quality.object_links, data_quality.PUBLISH_OBJECT_LINKS_SQL),
    (data_quality.profile_raw_tables, data_quality.PROFILE_RAW_TABLES_SQL),
    (registrations.aircraft_as_registered, registrations.AIRCRAFT_AS_REGISTERED_SQL),
    (dashboard.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    (dashboard.refresh_dashboard, dashboard.REFRESH_DASHBOARD_SQL),
    (guarded_load.guarded_star_load, guarded_load.GUARDED_STAR_LOAD_SQL),
    (history.month_end_restatement, history.MONTH_END_RESTATEMENT_SQL),
    (history.flight_history, history.FLIGHT_HISTORY_SQL),
    (reports.route_seasonality, reports.ROUTE_SEASONALITY_SQL),
    (reports.route_service_periods, reports.ROUTE_SERVICE_PERIODS_SQL),
    (traversal.drill_down_flights, traversal.DRILL_DOWN_FLIGHTS_SQL),
    (traversal.flights_arriving_in_state, traversal.FLIGHTS_ARRIVING_IN_STATE_SQL),
    (traversal.flights_of_manufacturer, traversal.FLIGHTS_OF_MANUFACTURER_SQL),
    (traversal.airports_served_by_carrier, traversal.AIRPORTS_SERVED_BY_CARRIER_SQL),
    (traversal.flight_object_view, traversal.FLIGHT_OBJECT_VIEW_SQL),
    (rotations.tail_rotation_breaks, rotations.TAIL_ROTATION_CHECK_SQL),
    (rotations.aircraft_turnaround, rotations.AIRCRAFT_TURNAROUND_SQL),
    (rotations.delay_propagation, rotations.DELAY_PROPAGATION_SQL),
    (rotations.delay_origins, rotations.DELAY_ORIGINS_SQL),
    (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    (streaming.incremental_flight_load_job, streaming.INCREMENTAL_FLIGHT_LOAD_SQL),
    (streaming.stream_publish_flights_job, star.PUBLISH_FLIGHTS_SQL),
    (streaming.stream_carrier_share_job, reports.MARKET_SHARE_SQL),
    (streaming.stream_hourly_delay_job, streaming.STREAM_HOURLY_DELAY_SQL),
    (streaming.stream_enrich_flights_job, streaming.STREAM_ENRICH_FLIGHTS_SQL),
    (streaming.stream_late_quarantine_job, streaming.STREAM_LATE_QUARANTINE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_matches(job(spark, path), con, sql)
