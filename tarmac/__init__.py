"""tarmac: airline operations data on Spark.

Turns raw, drifting flight, carrier, aircraft and airport dumps into a clean
star schema (flights fact plus three dimensions), and answers operational
questions about it: punctuality, market share, fleet usage, data quality,
link traversal, route-network analysis, streaming loads and a late-arrival
model.

Layout:

* ``tarmac.sources``    reading raw dumps and writing tables
* ``tarmac.functions``  column expressions (codes, names, epoch times, numbers)
* ``tarmac.operators``  DataFrame -> DataFrame building blocks
* ``tarmac.plans``      the airline pipelines and the analytical jobs
* ``tarmac.streaming``  Structured Streaming loads of the flight dump
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
