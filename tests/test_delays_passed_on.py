"""Late chains of aircraft and missed connections on rows with hand-worked results."""

import datetime as dt

from tarmac.plans.connections import broken_connections
from tarmac.plans.rotations import late_chains


def test_late_departures_go_back_to_where_the_chain_began(spark):
    # leg, origin, previous destination, previous arrival delay, departure delay
    days = {"N1": [(1, "A", None, None, 20), (2, "B", "B", 30, 25), (3, "C", "C", 15, 15), (4, "D", "D", 14, 40), (5, "E", "X", 60, 16)],
            "N2": [(1, "A", None, None, 0), (2, "B", "B", 50, 45), (3, "C", "C", 50, None)],
            "N3": [(1, None, None, None, 5), (2, "B", "B", 15, 15), (3, "F", "F", 2, 2)]}
    legs = [(tail, dt.date(2005, 1, 1), *leg) for tail, day in days.items() for leg in day]
    table = spark.createDataFrame(legs, "TailNum string, FlightDate date, leg long, Origin string, prev_dest string, prev_arr_delay int, DepDelay int")
    assert {tuple(r) for r in late_chains(table).collect()} == {
        ("A", 1, 3, 85, 2), ("D", 1, 0, 0, 0), ("E", 1, 0, 0, 0), (None, 0, 1, 15, 1)}


def test_missed_connections(spark):
    def at(text):
        return text and dt.datetime.fromisoformat(f"2005-01-{text}")

    # origin, destination, scheduled and actual departure, scheduled and actual arrival
    flights = [("A", "H", "01 20:00", "01 20:00", "01 23:00", "01 23:40"),
               ("H", "B", "01 23:30", "02 00:10", "02 02:00", None),  # 30 minutes after as planned, and exactly so in fact
               ("H", "C", "02 00:00", "02 00:09", "02 02:00", None),  # one minute short
               ("H", "D", "02 02:00", None, "02 04:00", None),  # 180 minutes after, never seen leaving
               ("H", "E", "02 02:01", "02 02:01", "02 04:00", None), ("H", "F", "01 23:29", "01 23:29", "02 04:00", None),
               ("H", "A", "02 00:00", "02 00:00", "02 04:00", None), ("H", None, "02 00:00", "02 00:00", "02 04:00", None)]
    table = spark.createDataFrame([(o, d, *map(at, t)) for o, d, *t in flights], "Origin string, Dest string, ScheduledDepTime timestamp_ntz, "
                                  "ActualDepTime timestamp_ntz, ScheduledArrTime timestamp_ntz, ActualArrTime timestamp_ntz")
    assert [tuple(r) for r in broken_connections(table).collect()] == [("H", 3, 2, 1, 0.5)]
    assert broken_connections(table.limit(0)).count() == 0
