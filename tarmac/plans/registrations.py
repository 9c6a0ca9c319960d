"""Flights credited to the aircraft registration in force on their date.

A tail number can be registered again, for another aircraft. Joined on the tail
number alone, such flights repeat and show the wrong model. Here every
registration gets the dates between which it holds, so each flight meets one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.links import maybe_broadcast
from tarmac.operators.quality import keep_best
from tarmac.plans import common
from tarmac.plans.airline import FLIGHT_KEY, clean_planes
from tarmac.plans.star import published_sql
from tarmac.sources.io import raw_table

ATTRIBUTES = ("Manufacturer", "Model", "AircraftType", "YearManufactured")

AIRCRAFT_AS_REGISTERED_SQL = f"""
WITH published AS ({published_sql('TailNum')}),
  r AS (
    SELECT upper(trim(tailnum, ' ')) AS tail, manufacturer AS Manufacturer, model AS Model, type AS AircraftType,
           TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS YearManufactured,
           CASE WHEN regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS registered_on
    FROM plane_registry)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, TailNum, registered_on, Manufacturer, Model, AircraftType, YearManufactured
FROM published LEFT JOIN r ON tail = TailNum AND YearManufactured BETWEEN 1900 AND year(current_date)
                              AND (registered_on IS NULL OR registered_on <= FlightDate)
QUALIFY row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)}
                           ORDER BY registered_on DESC NULLS LAST, {', '.join(f'{c} NULLS LAST' for c in ATTRIBUTES)}) = 1
"""


def registration_date(text: str) -> Column:
    """The date in a text written exactly MM/DD/YYYY, else null."""
    exact = F.when(F.col(text).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.col(text))
    return F.try_to_timestamp(exact, F.lit("MM/dd/yyyy")).cast("date")


def registration_periods(registry: DataFrame) -> DataFrame:
    """One row per tail number and date of registration, with the date of the next one.

    Takes cleaned registry rows with ``registered_on``. Of several for one tail
    and date the first by maker, model, type and build year counts. A
    registration without a date holds until the first dated one.
    """
    rows = keep_best(registry.select("TailNum", "registered_on", *ATTRIBUTES), ["TailNum", "registered_on"],
                     [F.col(c).asc_nulls_last() for c in ATTRIBUTES])
    by_date = Window.partitionBy("TailNum").orderBy(F.asc_nulls_first("registered_on"))
    return rows.withColumn("replaced_on", F.lead("registered_on").over(by_date))


def as_registered(flights: DataFrame, periods: DataFrame, broadcast: bool | str = "auto") -> DataFrame:
    """Attach to each flight the registration of its tail number that held on its date; nulls if there was none."""
    r = maybe_broadcast(periods.withColumnRenamed("TailNum", "__tail"), broadcast)
    holds = (flights["TailNum"] == r["__tail"]) \
        & (r["registered_on"].isNull() | (r["registered_on"] <= flights["FlightDate"])) \
        & (r["replaced_on"].isNull() | (r["replaced_on"] > flights["FlightDate"]))
    return flights.join(r, holds, "left").drop("__tail", "replaced_on")


def aircraft_as_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published flight, once, with the aircraft its tail number stood for on that day."""
    registry = clean_planes(raw_table(spark, data_dir, "plane_registry"), keep=["issue_date"])
    periods = registration_periods(registry.withColumn("registered_on", registration_date("issue_date")))
    flights = common.published_rows(spark, data_dir, ["TailNum"]).select(*FLIGHT_KEY, "TailNum")
    return as_registered(flights, periods, common.dimension_fits_broadcast(spark, data_dir, "plane_registry"))
