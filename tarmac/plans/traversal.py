"""Link traversal and drill-down: following the flight's links to airports, aircraft and carriers.

Links are many-to-one foreign keys, compared after trimming the dimension
key: Carrier to carrier_code, Origin and Dest to iata, TailNum to the
registry tail. A traversal from a set of dimension rows to flights is a left
semi join, so a flight appears once however many dimension rows match.

When a parameter is not given, the job picks the value the dashboard would
open on (the busiest carrier, the state with most airports, ...); that value
is one small aggregate over the published flights, which are stored first so
that the main query reads the same copy.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.links import Link, follow_link, object_view
from tarmac.operators.metrics import drill_down
from tarmac.plans import common
from tarmac.plans.star import CLEAN_AIRPORTS_SQL, CLEAN_CARRIERS_SQL, CLEAN_PLANES_SQL, PUBLISHED_ROWS_SQL
from tarmac.session import cut_lineage

_P = f"WITH published AS ({PUBLISHED_ROWS_SQL})\n"


def top_values(df: DataFrame, col: str, n: int = 1) -> list:
    """The ``n`` non-null values of ``col`` with the most rows, ties by smaller value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    return [r[col] for r in counts.orderBy(F.col("__n").desc(), F.col(col).asc()).take(n)]


def busiest_carriers(flights: DataFrame, n: int = 1) -> list[str]:
    return top_values(flights, "Carrier", n)


DRILL_DOWN_FLIGHTS_SQL = _P + """
, tc AS (SELECT Carrier FROM published WHERE Carrier IS NOT NULL GROUP BY Carrier ORDER BY count(*) DESC, Carrier LIMIT 2),
  o AS (SELECT Origin FROM published WHERE Origin IS NOT NULL GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1)
SELECT *, current_timestamp AS ingestion_ts_utc FROM published
WHERE Carrier IN (SELECT Carrier FROM tc) AND FlightDate BETWEEN DATE '2006-01-01' AND DATE '2006-03-31'
  AND Origin = (SELECT Origin FROM o) AND DepDelay >= 15
"""


def drill_down_flights(spark: SparkSession, data_dir: str, carriers: Sequence[str] | None = None,
                       first_date: _dt.date = _dt.date(2006, 1, 1), last_date: _dt.date = _dt.date(2006, 3, 31),
                       origin: str | None = None, min_dep_delay: int = 15) -> DataFrame:
    """Published flights of the given carriers, date range, origin and minimum departure delay.

    Defaults: the two busiest carriers and the busiest origin.
    """
    flights = common.published(spark, data_dir)
    if carriers is None or origin is None:
        flights = cut_lineage(flights)
    if carriers is None:
        carriers = busiest_carriers(flights, 2)
    if origin is None:
        origin = (top_values(flights, "Origin", 1) or [None])[0]
    return drill_down(flights, equals={"Origin": origin}, within={"Carrier": carriers},
                      ranges={"FlightDate": (first_date, last_date), "DepDelay": (min_dep_delay, None)})


FLIGHTS_ARRIVING_IN_STATE_SQL = _P + f"""
, a AS ({CLEAN_AIRPORTS_SQL}),
  s AS (SELECT state FROM a WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)
SELECT *, current_timestamp AS ingestion_ts_utc FROM published
WHERE Dest IN (SELECT trim(iata, ' ') FROM a WHERE state = (SELECT state FROM s))
"""


def flights_arriving_in_state(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Published flights arriving at any listed airport of ``state`` (default: the state with most airports)."""
    airports = common.airports(spark, data_dir)
    if state is None:
        state = (top_values(airports, "state", 1) or [None])[0]
    in_state = airports.where(F.col("state") == F.lit(state))
    small = common.dimension_fits_broadcast(spark, data_dir, "airport_list")
    return follow_link(in_state, common.published(spark, data_dir), "iata", "Dest", trim_source=True,
                       broadcast=small)


FLIGHTS_OF_MANUFACTURER_SQL = _P + f"""
, p AS ({CLEAN_PLANES_SQL}),
  m AS (SELECT Manufacturer FROM p WHERE Manufacturer IS NOT NULL GROUP BY Manufacturer
        ORDER BY count(*) DESC, Manufacturer LIMIT 1)
SELECT *, current_timestamp AS ingestion_ts_utc FROM published
WHERE TailNum IN (SELECT trim(TailNum, ' ') FROM p WHERE Manufacturer = (SELECT Manufacturer FROM m))
"""


def flights_of_manufacturer(spark: SparkSession, data_dir: str, manufacturer: str | None = None) -> DataFrame:
    """Published flights flown by aircraft of ``manufacturer`` (default: the maker with most registry rows)."""
    planes = common.planes(spark, data_dir)
    if manufacturer is None:
        manufacturer = (top_values(planes, "Manufacturer", 1) or [None])[0]
    fleet = planes.where(F.col("Manufacturer") == F.lit(manufacturer))
    small = common.dimension_fits_broadcast(spark, data_dir, "plane_registry")
    return follow_link(fleet, common.published(spark, data_dir), "TailNum", "TailNum", trim_source=True,
                       broadcast=small)


AIRPORTS_SERVED_BY_CARRIER_SQL = _P + f"""
, tc AS (SELECT Carrier FROM published WHERE Carrier IS NOT NULL GROUP BY Carrier ORDER BY count(*) DESC, Carrier LIMIT 1),
  f AS (SELECT * FROM published WHERE Carrier = (SELECT Carrier FROM tc)),
  m AS (SELECT Origin AS code, 1 AS dep, 0 AS arr FROM f UNION ALL SELECT Dest, 0, 1 FROM f)
SELECT code AS airport_code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM m
WHERE code IN (SELECT trim(iata, ' ') FROM ({CLEAN_AIRPORTS_SQL}) a) GROUP BY code
"""


def airports_served_by_carrier(spark: SparkSession, data_dir: str, carrier: str | None = None) -> DataFrame:
    """Listed airports a carrier flies from or to, with its departures and arrivals at each (two hops)."""
    from tarmac.plans.reports import airport_movements

    flights = common.published_rows(spark, data_dir, ())
    if carrier is None:
        flights = cut_lineage(flights)
        carrier = (busiest_carriers(flights, 1) or [None])[0]
    moves = airport_movements(flights.where(F.col("Carrier") == F.lit(carrier)))
    small = common.dimension_fits_broadcast(spark, data_dir, "airport_list")
    return follow_link(common.airports(spark, data_dir), moves, "iata", "airport_code", trim_source=True,
                       broadcast=small)


_AIRPORT_ATTRS = {"airport": "Airport", "city": "City", "state": "State", "country": "Country",
                  "latitude": "Latitude", "longitude": "Longitude"}
_PLANE_ATTRS = {"Manufacturer": "PlaneManufacturer", "Model": "PlaneModel", "AircraftType": "PlaneAircraftType",
                "YearManufactured": "PlaneYearManufactured"}

FLIGHT_OBJECT_VIEW_SQL = _P + f"""
, tc AS (SELECT Carrier FROM published WHERE Carrier IS NOT NULL GROUP BY Carrier ORDER BY count(*) DESC, Carrier LIMIT 1),
  td AS (SELECT FlightDate FROM published WHERE Carrier = (SELECT Carrier FROM tc) GROUP BY FlightDate
         ORDER BY count(*) DESC, FlightDate LIMIT 1),
  f AS (SELECT * FROM published WHERE Carrier = (SELECT Carrier FROM tc) AND FlightDate = (SELECT FlightDate FROM td)),
  a AS (SELECT trim(iata, ' ') AS k, * FROM ({CLEAN_AIRPORTS_SQL}) x),
  c AS (SELECT trim(carrier_code, ' ') AS k, carrier_name FROM ({CLEAN_CARRIERS_SQL}) x),
  p AS (SELECT trim(TailNum, ' ') AS k, * FROM ({CLEAN_PLANES_SQL}) x)
SELECT f.*, o.airport AS OriginAirport, o.city AS OriginCity, o.state AS OriginState, o.country AS OriginCountry,
       o.latitude AS OriginLatitude, o.longitude AS OriginLongitude,
       d.airport AS DestAirport, d.city AS DestCity, d.state AS DestState, d.country AS DestCountry,
       d.latitude AS DestLatitude, d.longitude AS DestLongitude, c.carrier_name AS CarrierName,
       p.Manufacturer AS PlaneManufacturer, p.Model AS PlaneModel, p.AircraftType AS PlaneAircraftType,
       p.YearManufactured AS PlaneYearManufactured
FROM f LEFT JOIN a o ON f.Origin = o.k LEFT JOIN a d ON f.Dest = d.k LEFT JOIN c ON f.Carrier = c.k
       LEFT JOIN p ON f.TailNum = p.k
"""


def flight_object_view(spark: SparkSession, data_dir: str, carrier: str | None = None,
                       flight_date: _dt.date | None = None) -> DataFrame:
    """Chosen flights with every attribute of their carrier, both airports and aircraft resolved.

    Default choice: the busiest carrier and its busiest flight date.
    """
    flights = common.published_rows(spark, data_dir)
    if carrier is None or flight_date is None:
        flights = cut_lineage(flights)
    if carrier is None:
        carrier = (busiest_carriers(flights, 1) or [None])[0]
    of_carrier = flights.where(F.col("Carrier") == F.lit(carrier))
    if flight_date is None:
        flight_date = (top_values(of_carrier, "FlightDate", 1) or [None])[0]
    chosen = of_carrier.where(F.col("FlightDate") == F.lit(flight_date))
    airports = common.airports(spark, data_dir)
    small = common.small_dimensions(spark, data_dir)
    links = [
        Link("Origin", airports, "iata", {k: f"Origin{v}" for k, v in _AIRPORT_ATTRS.items()},
             small["airports"]),
        Link("Dest", airports, "iata", {k: f"Dest{v}" for k, v in _AIRPORT_ATTRS.items()},
             small["airports"]),
        Link("Carrier", common.carriers(spark, data_dir), "carrier_code", {"carrier_name": "CarrierName"},
             small["carriers"]),
        Link("TailNum", common.planes(spark, data_dir), "TailNum", _PLANE_ATTRS, small["planes"]),
    ]
    return object_view(chosen, links)
