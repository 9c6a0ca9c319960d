"""Jobs whose results are checked against a brute-force computation, a round trip or a quality bar."""

import math
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tarmac.plans import common, network, reports, star
from tarmac.streaming import flights as streaming


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def published(spark, sf):
    return [r.asDict() for r in common.published_rows(spark, sf).collect()]


def _rank_ok(values, q, v, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_approx_quantiles_meet_rank_bound(spark, sf, published):
    by_origin = defaultdict(list)
    for r in published:
        if r["DepDelay"] is not None:
            by_origin[r["Origin"]].append(r["DepDelay"])
    for row in reports.airport_approx_delay_quantiles(spark, sf).collect():
        values = by_origin.get(row["Origin"], [])
        assert row["known"] == len(values)
        if not values:
            assert row["p50"] is None
            continue
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, q, row[name])


def test_approx_distinct_tails_within_five_percent(spark, sf, published):
    exact = defaultdict(set)
    for r in published:
        exact[r["Carrier"]].add(r["TailNum"])
    for row in reports.carrier_approx_distinct_tails(spark, sf).collect():
        assert abs(row["approx_tails"] - len(exact[row["Carrier"]])) <= 0.05 * len(exact[row["Carrier"]])


def _graph(published):
    edges = [(r["Origin"], r["Dest"]) for r in published if r["Origin"] is not None and r["Dest"] is not None]
    nodes = {c for r in published for c in (r["Origin"], r["Dest"]) if c is not None}
    return nodes, edges


def test_components_match_brute_force(spark, sf, published):
    nodes, edges = _graph(published)
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    expected = {}
    for n in nodes:
        if n in expected:
            continue
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        for m in seen:
            expected[m] = (min(seen), len(seen))
    got = {r["airport_code"]: (r["component"], r["component_size"])
           for r in network.route_network_components(spark, sf).collect()}
    assert got == expected


def test_min_legs_match_brute_force(spark, sf, published):
    nodes, edges = _graph(published)
    counts = defaultdict(int)
    for r in published:
        if r["Origin"] is not None:
            counts[r["Origin"]] += 1
    start = sorted(counts, key=lambda c: (-counts[c], c))[0]
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, todo = {start: 0}, deque([start])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    del dist[start]
    got = {r["airport_code"]: r["legs"] for r in network.min_legs_from_airport(spark, sf).collect()}
    assert got == dist


def test_hub_rank_solves_the_stationary_equation(spark, sf, published):
    nodes, edges = _graph(published)
    nodes = sorted(nodes)
    w = defaultdict(float)
    for a, b in edges:
        w[(a, b)] += 1
    out = defaultdict(float)
    for (a, _), x in w.items():
        out[a] += x
    n, d = len(nodes), 0.85
    r = {v: 1.0 / n for v in nodes}
    for _ in range(400):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (a, b), x in w.items():
            nxt[b] += d * r[a] * x / out[a]
        r = nxt
    got = {row["airport_code"]: row["score"] for row in network.airport_hub_rank(spark, sf).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    assert max(abs(got[v] - r[v]) for v in nodes) < 1e-8


def test_streamed_upsert_equals_batch_publishing(spark, sf):
    streamed = streaming.incremental_flight_load_job(spark, sf)
    batch = star.published_flights(spark, sf).drop("ingestion_ts_utc")
    assert streamed.drop("landed_at").exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.drop("landed_at")).count() == 0


def test_streamed_share_equals_market_share(spark, sf):
    live = {r["Carrier"]: (r["flights"], round(r["share"], 12))
            for r in streaming.stream_carrier_share_job(spark, sf).collect()}
    batch = {r["Carrier"]: (r["flights"], round(r["share"], 12))
             for r in reports.carrier_market_share(spark, sf).collect()}
    assert live == batch


def test_streamed_late_rows_and_hourly_totals(spark, sf, published):
    raw = spark.read.parquet(f"{sf}/flight_records.parquet")
    late = streaming.stream_late_quarantine_job(spark, sf)
    first = raw.columns[0]
    lag = F.unix_micros("landed_at") - (F.col(first) - F.pmod(F.col(first), F.lit(86400000000)))
    expected = raw.where(F.col(first).isNotNull() & (lag > 7 * 86400000000))
    assert late.drop("lag_days").exceptAll(expected).count() == 0
    assert expected.exceptAll(late.drop("lag_days")).count() == 0
    hourly = streaming.stream_hourly_delay_job(spark, sf)
    assert hourly.agg(F.sum("departures")).first()[0] == len(published)


def test_streamed_enrichment_keeps_one_row_per_first_landing(spark, sf):
    gold = streaming.stream_enrich_flights_job(spark, sf)
    batch = star.enriched_flights(spark, sf)
    assert gold.count() == batch.count()
    assert gold.columns == batch.columns


def test_capped_publishing_keeps_at_most_n_unique_keys(spark, sf):
    capped = star.published_flights_capped(spark, sf, n=1000)
    keys = ["FlightDate", "Carrier", "FlightNumber", "Origin", "Dest"]
    assert capped.count() <= 1000
    assert capped.count() == capped.select(*keys).distinct().count()
    clean = common.clean_flight_rows(spark, sf).select(*[c for c in capped.columns if c != "ingestion_ts_utc"])
    assert capped.drop("ingestion_ts_utc").exceptAll(clean).count() == 0
