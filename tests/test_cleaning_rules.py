"""Row-level rules of the cleaning pipelines, on small rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import epoch_date, minutes_between, time_of_day_seconds, truncated_int
from tarmac.plans.airline import (
    clean_airports,
    clean_carriers,
    clean_flights,
    clean_planes,
    enrich_flights,
    publish_flights,
)

DUMMY_DAY = -2209161600000000  # 1899-12-30 00:00 in Unix microseconds
FLIGHT_SCHEMA = ("Year_Month_Day_Micros long, Carrier string, FlightNum long, Origin string, Dest string, "
                 "TailNum string, CRSDepTime long, DepTime long, ArrDelay int")


def clock(h, m, s=0):
    return DUMMY_DAY + ((h * 60 + m) * 60 + s) * 1_000_000


def day(year, month, date):
    return (dt.date(year, month, date) - dt.date(1970, 1, 1)).days * 86_400_000_000


def test_small_dump(spark):
    rows = [
        (day(2006, 3, 5), "XZ", 17, " OSL ", "BGO", "LN17", clock(9, 12, 30), clock(9, 13, 30), 3),
        (day(2006, 3, 5), "QP", 44, "BGO", "TRD", None, clock(7, 5), clock(7, 5), -2),
        (day(2006, 3, 4), "XZ", 17, " OSL ", "BGO", "LN17", clock(6, 20), clock(6, 41), 12),
    ]
    out = clean_flights(spark.createDataFrame(rows, FLIGHT_SCHEMA)).orderBy("FlightDate").collect()
    assert [r["FlightDate"] for r in out] == [dt.date(2006, 3, 4), dt.date(2006, 3, 5)]
    assert [r["ScheduledDepTime"] for r in out] == [dt.datetime(2006, 3, 4, 6, 20), dt.datetime(2006, 3, 5, 9, 12, 30)]
    assert [r["DepDelay"] for r in out] == [21, 1]
    assert {r["Origin"] for r in out} == {"OSL"}
    assert all(r["ScheduledArrTime"] is None and r["ActualArrTime"] is None for r in out)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Paris"])
def test_times_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(561081600000000, "AA", 101, "JFK", "LHR", "N1", clock(14, 45), clock(14, 55), 5)]
        r = clean_flights(spark.createDataFrame(rows, FLIGHT_SCHEMA)).first()
        assert r["FlightDate"] == dt.date(1987, 10, 13)
        assert r["ScheduledDepTime"] == dt.datetime(1987, 10, 13, 14, 45)
        assert r["DepDelay"] == 10
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_and_clock_functions(spark):
    df = spark.createDataFrame([(-1, clock(0, 0, 59) + 999_999, 1445)], "a long, b long, c long")
    r = df.select(epoch_date("a").alias("d"), time_of_day_seconds("b").alias("s"),
                  time_of_day_seconds("c").alias("legacy")).first()
    assert r["d"] == dt.date(1969, 12, 31)
    assert r["s"] == 59
    assert r["legacy"] == 0


def test_minutes_between_truncates_and_ignores_daylight_saving(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2007-03-11 02:30:00' a, TIMESTAMP_NTZ'2007-03-11 03:30:00' b, "
                       "TIMESTAMP_NTZ'2007-03-11 02:28:30' c, CAST(NULL AS TIMESTAMP_NTZ) n")
        r = df.select(minutes_between("a", "b").alias("dst"), minutes_between("a", "c").alias("early"),
                      minutes_between("a", "n").alias("none")).first()
        assert (r["dst"], r["early"], r["none"]) == (60, -1, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_midnight_without_and_with_rollover(spark):
    rows = [(561081600000000, "AA", 1, "JFK", "LHR", "N1", clock(23, 50), clock(0, 10), 5)]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert clean_flights(df).first()["DepDelay"] == -1420
    rolled = clean_flights(df, rollover=True).first()
    assert rolled["DepDelay"] == 20
    assert rolled["ActualDepTime"] == dt.datetime(1987, 10, 14, 0, 10)


def test_rollover_arrival_and_twelve_hour_tie(spark):
    schema = FLIGHT_SCHEMA.replace("ArrDelay int", "CRSArrTime long, ArrTime long")
    rows = [(0, "AA", 1, "A", "B", "N1", clock(22, 0), clock(10, 0), clock(1, 0), clock(0, 50))]
    r = clean_flights(spark.createDataFrame(rows, schema), rollover=True).first()
    assert r["ScheduledArrTime"] == dt.datetime(1970, 1, 2, 1, 0)
    assert r["ActualArrTime"] == dt.datetime(1970, 1, 2, 0, 50)
    assert r["ActualDepTime"] == dt.datetime(1970, 1, 1, 10, 0)
    assert r["DepDelay"] == -720


def test_an_arrival_can_fall_two_days_after_the_flight_date(spark):
    schema = FLIGHT_SCHEMA.replace("ArrDelay int", "CRSArrTime long, ArrTime long")
    rows = [(0, "AA", 1, "A", "B", "N1", clock(23, 55), clock(23, 55), clock(23, 50), clock(0, 10)),
            (0, "AA", 2, "A", "B", "N1", clock(9, 0), clock(9, 0), None, clock(0, 10))]
    late, unscheduled = clean_flights(spark.createDataFrame(rows, schema), rollover=True).orderBy("FlightNumber").collect()
    assert late["ScheduledArrTime"] == dt.datetime(1970, 1, 2, 23, 50)
    assert late["ActualArrTime"] == dt.datetime(1970, 1, 3, 0, 10)
    assert unscheduled["ActualArrTime"] == dt.datetime(1970, 1, 1, 0, 10)


def test_delay_column_is_chosen_by_header(spark):
    base = [(561081600000000, "AA", 1, "JFK", "LHR", "N1", clock(10, 0), clock(10, 30))]
    with_dep = spark.createDataFrame([base[0] + (None, 7)], FLIGHT_SCHEMA.replace("ArrDelay int", "DepDelay int, DEP_DELAY int"))
    assert clean_flights(with_dep).first()["DepDelay"] is None
    only_alias = spark.createDataFrame([base[0] + ("7.9",)], FLIGHT_SCHEMA.replace("ArrDelay int", "DEP_DELAY string"))
    assert clean_flights(only_alias).first()["DepDelay"] == 7


def test_tail_placeholders_and_missing_columns(spark):
    tails = [None, " ", "unknow", "UNKNOWN", " n1 ", ""]
    rows = [(0, "AA", i, "A", "B", t, clock(8, 0), clock(8, 0), 0) for i, t in enumerate(tails)]
    kept = {r["TailNum"] for r in clean_flights(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()}
    assert kept == {"UNKNOWN", "N1"}
    no_sched = spark.createDataFrame([(0, "N1")], "d long, TailNum string")
    assert clean_flights(no_sched).count() == 0
    with pytest.raises(ValueError, match="TailNum"):
        clean_flights(spark.createDataFrame([(0, "A")], "d long, Carrier string"))


def test_arrival_delay_text(spark):
    df = spark.createDataFrame([("NA",), ("12.7",), (" 12 ",), ("-3.9",), ("NaN",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(truncated_int("v")).collect()] == [None, 12, 12, -3, None, None, None]


def test_publish_keeps_latest_landing_and_null_keys_equal(spark):
    schema = FLIGHT_SCHEMA + ", landed_at timestamp"
    t0 = dt.datetime(2020, 1, 1)
    rows = [
        (0, None, 1, "A", "B", "N1", clock(8, 0), clock(8, 5), 1, t0),
        (0, None, 1, "A", "B", "N2", clock(8, 0), clock(8, 5), 1, t0 + dt.timedelta(days=1)),
        (0, "X", 1, "A", "B", "N3", clock(8, 0), clock(8, 5), 1, t0),
        (0, "X", 1, "A", "B", "N3", clock(8, 0), clock(8, 5), 1, t0),
    ]
    out = publish_flights(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["Carrier"] or "-", r["TailNum"]) for r in out) == [("-", "N2"), ("X", "N3")]
    assert out[0]["ingestion_ts_utc"] == out[1]["ingestion_ts_utc"]


def test_carrier_rules(spark):
    rows = [(" A-A ", "x"), ("aa", "Long name"), ("c12", " N/A "), ("A", "y"), ("ABCD", "n/a"), (None, "z"),
            ("BB", "Blue"), ("BB", "Blue Jet"), ("BB", "Blue Air"), ("BB", None), ("CC", None),
            ("DD", "Big   Air"), ("EE", "\tAir")]
    df = spark.createDataFrame(rows, "Code string, Description string")
    out = {r["carrier_code"]: r["carrier_name"] for r in clean_carriers(df).collect()}
    assert out == {"AA": "x", "12": None, "ABCD": "n/a", "BB": "Blue Air", "CC": None, "DD": "Big Air",
                   "EE": " Air"}
    folded = {r["carrier_code"] for r in clean_carriers(df, fold_case=True).collect()}
    assert {"AA", "C12"} <= folded


def test_carrier_aliases_and_absent_code(spark):
    both = spark.createDataFrame([("AA", "ZZ", "n")], "Code string, CarrierCode string, name string")
    assert clean_carriers(both).first()["carrier_code"] == "AA"
    no_code = spark.createDataFrame([("n",)], "Description string")
    assert clean_carriers(no_code).count() == 0


def test_plane_rules(spark):
    rows = [(" n1 ", "1899"), ("N2", "1900"), ("N3", "2020"), ("N4", "2021"), ("N5", None), ("", "1990"),
            ("N6", "None"), ("N7", "1990.6")]
    df = spark.createDataFrame(rows, "tailnum string, year string")
    out = {r["TailNum"]: r["YearManufactured"] for r in clean_planes(df, as_of=dt.date(2020, 6, 1)).collect()}
    assert out == {"N2": 1900, "N3": 2020, "N7": 1990}
    no_year = clean_planes(spark.createDataFrame([("n9",)], "tailnum string"))
    assert "YearManufactured" not in no_year.columns and no_year.first()["TailNum"] == "N9"


def test_airports_keep_padding_and_fan_out_flights(spark):
    ap = spark.createDataFrame([(c, "n", "c", "s", "USA", 1.0, 2.0) for c in ["jfk", " JFK", "", None]],
                               "iata string, airport string, city string, state string, country string, "
                               "lat double, long double")
    clean = clean_airports(ap)
    assert sorted(r["iata"] for r in clean.collect()) == ["", " JFK", "JFK"]
    with pytest.raises(ValueError, match="long"):
        clean_airports(ap.drop("long"))
    flights = spark.createDataFrame([(dt.date(2000, 1, 1), "ZZ", 1, "N1", "JFK", "LAX")],
                                    "FlightDate date, Carrier string, FlightNumber long, TailNum string, "
                                    "Origin string, Dest string")
    carriers = spark.createDataFrame([], "carrier_code string, carrier_name string")
    planes = spark.createDataFrame([], "TailNum string")
    out = enrich_flights(flights, clean, carriers, planes).collect()
    assert len(out) == 2 and all(r["CarrierName"] is None for r in out)
    assert [r["PlaneModel"] for r in out] == [None, None]


def test_enrich_keeps_flights_and_stamps_once(spark):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    flights = spark.createDataFrame([(dt.date(2000, 1, 1), "AA", 1, "N1", "A", "B", 2000)],
                                    "FlightDate date, Carrier string, FlightNumber long, TailNum string, "
                                    "Origin string, Dest string, Year int")
    carriers = spark.createDataFrame([(" AA", "Alpha")], "carrier_code string, carrier_name string")
    airports = spark.createDataFrame([("A ", "Aport")], "iata string, airport string")
    planes = spark.createDataFrame([(" N1", "Mk", None)], "TailNum string, Manufacturer string, Model string")
    out = enrich_flights(flights, airports, carriers, planes, at=at)
    assert out.columns[-1] == "ingestion_ts_utc" and "Year" not in out.columns
    r = out.first()
    assert (r["CarrierName"], r["OriginAirportName"], r["DestAirportName"], r["PlaneManufacturer"]) == \
        ("Alpha", "Aport", None, "Mk")
    assert out.select(F.col("ingestion_ts_utc").cast("long")).first()[0] == int(at.timestamp())


def test_legs_paired_by_minute_match_the_whole_day_in_order(spark):
    from tarmac.plans.rotations import pair_consecutive_legs

    base = dt.datetime(2000, 1, 1)
    rows = []
    for i in range(400):
        minute = (i * 7) % 300
        dest = None if i % 37 == 0 else f"D{i % 5}"
        sched = None if i % 101 == 0 else base + dt.timedelta(minutes=minute)
        rows.append(("N1", dt.date(2000, 1, 1), sched, f"C{i % 3}", i, f"O{i % 4}", dest,
                     base + dt.timedelta(minutes=minute + 30), i % 20))
    rows.append(("N2", dt.date(2000, 1, 1), base, "C", 1, "A", "B", base, 1))
    schema = ("TailNum string, FlightDate date, ScheduledDepTime timestamp_ntz, Carrier string, "
              "FlightNumber long, Origin string, Dest string, ActualArrTime timestamp_ntz, ArrDelay int")
    legs = spark.createDataFrame(rows, schema)
    cols = ["TailNum", "FlightNumber", "leg", "prev_dest", "prev_arr", "prev_arr_delay"]
    got = {tuple(r) for r in pair_consecutive_legs(legs).select(cols).collect()}
    expected = set()
    for tail in ("N1", "N2"):
        day = sorted((r for r in rows if r[0] == tail), key=lambda r: (r[2] is not None, r[2] or base, r[3], r[4]))
        for i, r in enumerate(day):
            before = day[i - 1] if i else (None,) * 9
            expected.add((tail, r[4], i + 1, before[6], before[7], before[8]))
    assert got == expected
    assert len(got) == 401


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_hour_start_ignores_session_zone(spark, zone):
    from tarmac.streaming.flights import hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2007-03-11 02:45:10' AS t")
        assert df.select(hour_start("t")).first()[0] == dt.datetime(2007, 3, 11, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
