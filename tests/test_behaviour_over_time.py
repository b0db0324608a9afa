"""Sessions, attack runs, latency shifts, routes, returning clients and alerts against plain loops over the same events."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from lines import dated_lines_frame, line, lines_frame
from pyspark.sql import functions as F

from logbeam import jobs
from logbeam.operators import classify as C
from logbeam.operators.attacks import attack_sequences
from logbeam.operators.format_drift import format_drift_report, line_shape
from logbeam.operators.returning import client_summaries, returning_clients
from logbeam.operators.routes import endpoint_routes, route_discovery
from logbeam.operators.sessions import _request_slices, client_sessions
from logbeam.operators.sharing import shareable_events
from logbeam.operators.shifts import latency_shifts
from logbeam.schemas import ACCESS_LINES, LOG_DELIVERIES


@pytest.fixture(scope="module")
def classified(spark, small_dir):
    return C.classify_lines(jobs._all_lines(spark, small_dir))


@pytest.fixture(scope="module")
def events(classified):
    return C.parsed_events(classified).collect()


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "work")


def by_client(events):
    clients = defaultdict(list)
    for e in events:
        clients[e.ip].append(e)
    return clients


def test_sessions_match_a_loop_over_each_client(classified, events, folder):
    expected = []
    for ip, requests in by_client(events).items():
        requests.sort(key=lambda e: e.timestamp)
        visits = []
        for e in requests:
            if not visits or e.timestamp - visits[-1][-1].timestamp > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(e)
        for v in visits:
            first, last = v[0].timestamp, v[-1].timestamp
            ends = [min(e.endpoint for e in v if e.timestamp == at) for at in (first, last)]
            expected.append((ip, first, last, len(v), len({e.endpoint for e in v}), sum(e.status_code >= 400 for e in v), sum(e.bytes_sent for e in v), *ends))
    assert sorted(map(tuple, client_sessions(classified, folder).collect())) == sorted(expected)


def test_a_pause_of_exactly_the_gap_keeps_a_session(spark, folder):
    times = ("23:20:00", "23:50:00", "23:59:59")
    lines = [line(time=f"15/Jan/2024:{t} +0000") for t in times] + [line(time=f"16/Jan/2024:{t} +0000") for t in ("00:29:59", "01:00:00")]
    found = sorted(client_sessions(C.classify_lines(lines_frame(spark, lines)), folder).collect())
    assert [r.request_count for r in found] == [4, 1]


def test_visits_are_counted_after_requests_are_dealt_out(classified):
    # Partial counts are wider than the requests themselves.
    plan = _request_slices(classified, 30)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_attacks_match_a_loop_over_each_client(classified, events, folder):
    expected = []
    for ip, requests in by_client(events).items():
        run = []
        ordered = sorted(requests, key=lambda e: (e.timestamp, e.status_code < 400, e.endpoint))
        for e in ordered:
            if e.status_code >= 400:
                run.append(e)
                continue
            if len(run) >= 1:
                expected.append((ip, run[0].timestamp, e.timestamp, len(run), len({r.endpoint for r in run}), e.endpoint))
            run = []
    assert expected
    assert sorted(map(tuple, attack_sequences(classified, folder, min_failures=1).collect())) == sorted(expected)


def test_attack_runs_are_found_in_one_pass_over_a_client(classified, folder):
    # A frame that reaches to the end is searched anew for every row.
    plan = attack_sequences(classified, folder)._jdf.queryExecution().toString().lower()
    assert "currentrow" in plan and "unboundedfollowing" not in plan


def test_latency_shifts_match_a_loop_over_all_cuts(classified, events, folder):
    expected = {}
    endpoints = defaultdict(list)
    for e in events:
        endpoints[e.endpoint].append((e.window_start, e.response_time_ms))
    for endpoint, requests in endpoints.items():
        median = np.median([ms for _, ms in requests])
        slow = [(w, ms > median) for w, ms in requests]
        cuts = []
        for cut in sorted({w for w, _ in requests}):
            before = [s for w, s in slow if w < cut]
            if len(before) >= 5 and len(slow) - len(before) >= 5:
                cuts.append((-(len(before) * sum(s for _, s in slow) - len(slow) * sum(before)), cut))
        if cuts:
            cut = min(cuts)[1]
            sides = [[ms for w, ms in requests if (w >= cut) == after] for after in (False, True)]
            if np.median(sides[1]) > 1.1 * np.median(sides[0]):
                expected[endpoint] = (cut, len(sides[0]), len(sides[1]), *(pytest.approx(np.percentile(s, q), abs=0.0051) for q in (50, 95) for s in sides))
    found = {r.endpoint: tuple(r)[1:] for r in latency_shifts(classified, folder, factor=1.1, min_requests=5).collect()}
    assert expected and found == expected


def plain_routes(endpoints, most):
    routes = {e: [] for e in endpoints}
    for position in range(max(e.count("/") for e in endpoints) + 1):
        branches = defaultdict(list)
        for e in endpoints:
            if e.count("/") >= position:
                branches[e.count("/"), tuple(routes[e])].append(e)
        for members in branches.values():
            many = len({e.split("/")[position] for e in members}) > most
            for e in members:
                routes[e].append("{}" if many else e.split("/")[position])
    return {e: "/".join(r) for e, r in routes.items()}


def test_routes_match_a_loop_over_positions(spark, folder):
    # Made-up paths: ids at two levels, a deep path, empty segments and a placeholder as text.
    endpoints = [f"/user/{i}/orders/{i % 7}" for i in range(30)] + [f"/user/1/orders/x{i}" for i in range(9)]
    endpoints += [f"/shop/{c}/{i}" for c in "ab" for i in range(4 if c == "a" else 6)] + ["", "/", "//", "*", "/{}", "/shop/{}/1", "/a" * 300]
    frame = spark.createDataFrame([(e,) for e in endpoints], "endpoint string")
    assert {r.endpoint: r.route for r in endpoint_routes(frame, folder, most_texts=5).collect()} == plain_routes(endpoints, 5)


def test_route_traffic_matches_a_loop(classified, events, folder):
    routes, members = plain_routes({e.endpoint for e in events}, 10), defaultdict(list)
    for e in events:
        members[routes[e.endpoint]].append(e)
    expected = {
        route: (len({e.endpoint for e in of}), len(of), float(round(Fraction(100 * sum(e.status_code >= 400 for e in of), len(of)), 2)),
                pytest.approx(np.percentile([e.response_time_ms for e in of], 95), abs=0.0051))
        for route, of in members.items()
    }
    assert {r.route: tuple(r)[1:] for r in route_discovery(classified, folder, most_texts=10).collect()} == expected


def test_small_dates_have_exact_returning_clients(classified, events):
    clients = defaultdict(set)
    for e in events:
        clients[e.log_date].add(e.ip)
    expected = {(a, b): (len(clients[a]), len(clients[a] & clients[b])) for a in clients for b in clients if a < b}
    found = returning_clients(client_summaries(classified)).collect()
    assert {(r.log_date, r.later_log_date): (r.clients, r.returning_clients) for r in found} == expected


def test_tokens_replace_addresses_and_hide_the_key(classified, events):
    key = b"made up for this test"
    shared = shareable_events(classified, key)
    rows = shared.collect()
    assert len(rows) == len(events) and "ip" not in shared.columns
    assert len({r.client_token for r in rows}) == len({e.ip for e in events})
    assert {r.client_token for r in rows} == {r.client_token for r in shareable_events(classified, key).collect()}
    assert not {r.client_token for r in rows} & {r.client_token for r in shareable_events(classified, key[::-1]).collect()}
    plan = shared._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex() not in plan.lower()


@pytest.mark.parametrize("text, shape", [
    (line(), 'x - - [] "" x x x'),
    ("  a\t[b c]d [e f] ", "x x x []"),
    ('"a b" "c d"e -- - "', '"" x x x - x'),
    ("[a]b] []", "x []"),
])
def test_line_shapes(spark, text, shape):
    assert spark.createDataFrame([(text,)], "value string").select(line_shape(F.col("value"))).head()[0] == shape


def test_drift_report_names_server_and_peak(spark):
    lines = dated_lines_frame(spark, [("a b", d) for d in ("2024-01-03", "2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03")] + [("", "2024-01-01")])
    unknown = dated_lines_frame(spark, [("c", "2024-01-01")], delivery_id=9)
    files = spark.createDataFrame([(1, "k", "web", 2024, 1, 1, "h", dt.datetime(2024, 1, 2))], LOG_DELIVERIES)
    found = {tuple(r) for r in format_drift_report(C.classify_lines(lines.union(unknown)), files).collect()}
    assert found == {("web", "x x", 5, "2024-01-01", "2024-01-03", "2024-01-02", 2, "a b"), (None, "x", 1, "2024-01-01", "2024-01-01", "2024-01-01", 1, "c")}
