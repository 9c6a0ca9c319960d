"""Registrations, service periods, restatements, versions, seasonality, links and profiles on rows with hand-worked results."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.plans import common, dashboard, data_quality, guarded_load, history, registrations, reports
from tarmac.plans.airline import clean_flights

KEY = "FlightDate date, Carrier string, FlightNumber long, Origin string, Dest string"


def date(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_registration_dates(spark):
    texts = ["02/29/2004", "02/29/2005", "2/9/2004", "None", "12/31/1999 ", "12/31/1999\n", "00/10/2000", None, "12/31/1999"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(registrations.registration_date("t")).collect()
    assert [r[0] for r in found] == [date("2004-02-29"), None, None, None, None, None, None, None, date("1999-12-31")]


def test_each_flight_meets_the_registration_in_force(spark):
    registry = [("N1", date("2004-05-01"), "Boeing", "B1", "jet", 1990), ("N1", date("2006-05-01"), "Airbus", "A1", "jet", 2005),
                ("N1", date("2006-05-01"), "Airbus", "A1", "jet", 2005), ("N1", date("2006-05-01"), None, "A0", "jet", 2005),
                ("N2", None, "Cessna", "C2", None, 1980), ("N2", None, "Cessna", "C1", None, 1980), ("N2", date("2005-01-01"), "Saab", "S", None, 1999),
                ("N3", date("2007-01-01"), "Late", "L", None, 2006)]
    periods = registrations.registration_periods(spark.createDataFrame(
        registry, "TailNum string, registered_on date, Manufacturer string, Model string, AircraftType string, YearManufactured int"))
    flights = [("N1", "2004-04-30", None), ("N1", "2004-05-01", "B1"), ("N1", "2006-04-30", "B1"), ("N1", "2006-05-01", "A1"),
               ("N2", "2004-12-31", "C1"), ("N2", "2005-01-01", "S"), ("N3", "2006-12-31", None), ("N4", "2006-01-01", None)]
    table = spark.createDataFrame([(i, t, date(d)) for i, (t, d, _) in enumerate(flights)], "i int, TailNum string, FlightDate date")
    for broadcast in (True, False):
        found = registrations.as_registered(table, periods, broadcast).select("i", "Model").collect()
        assert sorted(map(tuple, found)) == [(i, model) for i, (_, _, model) in enumerate(flights)]


def test_dashboard_cube(spark):
    flights = [("2005-01-01", "AA", "X", "N1", 10, 20), ("2005-02-01", "AA", "X", "N1", 20, None), ("2005-03-01", None, "X", "N2", None, 14),
               ("2006-01-01", "AA", None, "N3", 40, -5)]
    table = spark.createDataFrame([(date(d), c, o, t, dep, arr) for d, c, o, t, dep, arr in flights],
                                  "FlightDate date, Carrier string, Origin string, TailNum string, DepDelay int, ArrDelay int")
    found = {tuple(r[:6]): tuple(r[6:]) for r in dashboard.cube_figures(table).collect()}
    # 1 row over all, 2 years, 2 carriers, 2 airports, 3 year-carrier, 2 year-airport, 3 carrier-airport, 3 full choices
    assert len(found) == 18
    assert found[False, False, False, None, None, None] == (4, 3, 2 / 3, 20.0)
    assert found[False, True, False, None, None, None] == (1, 1, 1.0, None)
    assert found[True, True, False, 2005, "AA", None] == (2, 1, 0.0, 15.0)
    assert found[False, False, True, None, None, None] == (1, 1, 1.0, 40.0)
    assert found[False, False, True, None, None, "X"] == (3, 2, 0.5, 15.0)
    assert dashboard.cube_figures(table.limit(0)).count() == 0


def test_service_periods(spark):
    days = ["2005-01-01", "2005-01-01", "2005-01-08", "2005-01-16", "2005-02-01"]
    flights = [(date(d), "AA", i, "X", "Y") for i, d in enumerate(days)] + [(date("2005-01-05"), "AA", 9, "Y", "X"), (date("2005-01-05"), None, 9, "X", "Y")]
    found = reports.route_service_periods(spark, "", flights=spark.createDataFrame(flights, KEY))
    assert rows(found) == [
        ("AA", "X", "Y", date("2005-01-01"), date("2005-01-08"), 2, 3, None),
        ("AA", "X", "Y", date("2005-01-16"), date("2005-01-16"), 1, 1, 8),
        ("AA", "X", "Y", date("2005-02-01"), date("2005-02-01"), 1, 1, 16),
        ("AA", "Y", "X", date("2005-01-05"), date("2005-01-05"), 1, 1, None)]


def test_seasonality_compares_with_all_flights_of_the_year(spark):
    flights = [("2005-01-01", 1), ("2005-01-02", 3), ("2005-01-03", None), ("2005-07-01", 10), ("2005-07-02", 10), ("2005-07-03", 40), ("2006-01-01", None)]
    table = spark.createDataFrame([(date(d), "AA", i, None, "Y", x) for i, (d, x) in enumerate(flights)], KEY + ", DepDelay int")
    assert rows(reports.route_seasonality(spark, "", flights=table)) == [
        (None, "Y", 2005, 1, 3, 2.0, 10.0, -8.0), (None, "Y", 2005, 7, 3, 10.0, 10.0, 0.0), (None, "Y", 2006, 1, 1, None, None, None)]


LANDED = KEY + ", TailNum string, ArrDelay int, landed string"


def _landed(spark, flights):
    return spark.createDataFrame(flights, LANDED).withColumn("landed_at", F.to_timestamp("landed")).drop("landed")


def test_months_are_restated_by_late_and_corrected_flights(spark):
    d = date("2005-01-31")
    found = history.restated_months(_landed(spark, [
        (d, "AA", 1, "X", "Y", "N1", 10, "2005-01-31 23:59:59"), (d, "AA", 1, "X", "Y", "N1", 20, "2005-02-01 00:00:00"),  # corrected
        (d, "AA", 2, "X", None, "N1", None, "2005-01-31 12:00:00"), (d, "AA", 2, "X", None, "N2", None, "2005-03-01 12:00:00"),  # same delay
        (d, "AA", 3, "X", "Y", "N1", 5, "2005-02-02 00:00:00"),  # late
        (date("2005-02-01"), "AA", 1, "X", "Y", "N1", None, "2005-04-01 00:00:00")]))
    assert rows(found) == [(2005, 1, 2, 3, 1.0, 0.5, 1), (2005, 2, 0, 1, None, None, 0)]


@pytest.fixture
def versions(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_records.parquet"))
    base = clean_flights(raw).where("DepDelay IS NOT NULL").limit(1).first().asDict()
    steps = [("10:00", "N1"), ("11:00", "N1"), ("12:00", "N2"), ("12:00", "N3"), ("13:00", "N1"), ("13:00", "N1")]
    changed = [tuple({**base, "TailNum": tail, "landed_at": dt.datetime.fromisoformat(f"2008-01-01 {at}")}.values()) for at, tail in steps]
    return history.flight_versions(spark.createDataFrame(changed, clean_flights(raw).schema).repartition(3))


def test_versions_of_a_flight(versions):
    found = [(r["TailNum"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in versions.orderBy("valid_from").collect()]
    assert found == [("N1", 10, 12), ("N2", 12, 13), ("N1", 13, None)]


def test_current_versions_are_the_published_flights(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    current = history.flight_history(spark, sf).where("valid_to IS NULL")
    assert current.count() == common.published_rows(spark, sf, []).count()


def test_links_and_orphans_cover_every_flight(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    n = common.published_rows(spark, sf, []).count()
    links = {r["link"]: r["count"] for r in data_quality.object_links(spark, sf).groupBy("link").count().collect()}
    for r in data_quality.dimension_orphans(spark, sf).collect():
        assert links[r["link"]] + r["orphan_flights"] + r["null_flights"] == n


def test_profile_of_odd_values(spark):
    table = spark.createDataFrame([("a", 0.0), (" a", -0.0), ("a", None), ("", 1.5), ("  ", 1.5), (None, 1.5), ("\t", 2.0), ("é ", 2.0)], "`a text` string, x double")
    assert rows(data_quality.profile_columns(table)) == [("a text", 8, 1, 6, 2, 2, 2), ("x", 8, 1, 3, None, None, None)]
    assert rows(data_quality.profile_columns(table.limit(0))) == [("a text", 0, 0, 0, 0, 0, None), ("x", 0, 0, 0, None, None, None)]


def test_profile_tells_instants_of_a_repeated_hour_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        table = spark.sql("SELECT timestamp_micros(x) AS t FROM VALUES (1130632200000000), (1130635800000000) AS v(x)")
        assert data_quality.profile_columns(table).first()["distinct_values"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_refresh_stores_every_report_and_can_be_repeated(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    first = rows(dashboard.refresh_dashboard(spark, sf, output=out))
    assert rows(dashboard.refresh_dashboard(spark, sf, output=out)) == first
    n = spark.read.parquet(f"{out}/star/flights").count()
    totals = {name: flights for name, _, flights in first}
    whole = ("carrier_share_median_delay", "market_share_by_month", "punctuality_by_carrier", "punctuality_by_airport",
             "fleet_usage_by_tail", "daily_operations_summary")
    assert [totals[name] for name in whole] == [n] * len(whole) and totals["median_delay"] is None
    stored = spark.read.parquet(f"{out}/reports/route_summary")
    assert rows(stored) == rows(reports.route_summary(spark, sf, flights=spark.read.parquet(f"{out}/star/flights")))


def test_only_checked_tables_are_shown(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="guarded-", dir="/tmp")
    checks = guarded_load.guarded_star_load(spark, sf, out, limit_percent=0).collect()
    assert len(checks) == 6 and not any(r["published"] for r in checks) and guarded_load.published_version(spark, out) == {}
    assert all(r["published"] and r["passed"] for r in guarded_load.guarded_star_load(spark, sf, out, limit_percent=100).collect())
    shown = guarded_load.published_version(spark, out)
    assert shown["flights"].count() == common.published_rows(spark, sf, []).count() and len(shown) == 5
    guarded_load.guarded_star_load(spark, sf, out, limit_percent=0)
    assert guarded_load.published_version(spark, out)["flights"].inputFiles() == shown["flights"].inputFiles()
    guarded_load.guarded_star_load(spark, sf, out, limit_percent=100)
    assert guarded_load.published_version(spark, out)["flights"].inputFiles() != shown["flights"].inputFiles()
