"""Station reachability and components against a plain breadth-first search."""

from __future__ import annotations

from collections import defaultdict, deque

from railhouse.operators.graph import connected_components, reachability, station_links
from railhouse.sources.tables import train_runs


def _bfs(adj, start):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def test_closure_and_components_match_bfs(spark, data_dir):
    links = station_links(train_runs(spark, f"{data_dir}/sf0.001"))
    pairs = [tuple(r) for r in links.collect()]
    adj, und = defaultdict(set), defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        und[a].add(b)
        und[b].add(a)
    want = {(s, t): d for s in list(adj) for t, d in _bfs(adj, s).items() if t != s}
    got = {(r.from_station, r.to_station): r.hops for r in reachability(links).collect()}
    assert got == want
    comp = {}
    for s in list(und):
        members = set(_bfs(und, s))
        comp[s] = (min(members, key=lambda c: c.encode()), len(members))
    got_c = {r.station: (r.component, r.size) for r in connected_components(links).collect()}
    assert got_c == comp


def test_links_skip_null_and_self_links(spark):
    from tests.fixtures import event, frame, run, ts

    runs = frame(
        spark,
        [
            run(1, "2024-03-04", "Commuter", [
                event("A", "DEPARTURE", ts(4, "10:00")),
                event("B", "ARRIVAL", ts(4, "10:10")),
                event("B", "DEPARTURE", ts(4, "10:11")),
                event(None, "ARRIVAL", ts(4, "10:20")),
                event("C", "DEPARTURE", ts(4, "10:21")),
                event("C", "ARRIVAL", ts(4, "10:30")),
            ])
        ],
    )
    assert sorted(tuple(r) for r in station_links(runs).collect()) == [("A", "B")]
