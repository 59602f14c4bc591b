"""Golden tests of the bronze, silver and gold layers on hand-written runs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import corridor_timeliness
from railhouse.plans.reports import timeliness_summary
from railhouse.plans.silver import stop_facts, train_routes
from tests.fixtures import frame, golden_runs


def _layers(spark):
    bronze = bronze_runs(frame(spark, golden_runs()))
    return bronze, stop_facts(bronze), train_routes(bronze)


def test_bronze_keys_every_row(spark):
    bronze, _, _ = _layers(spark)
    assert bronze.count() == 10
    first = bronze.filter((F.col("trainNumber") == 61) & (F.col("departureDate") == "2024-03-04")).first()
    # md5 of '61' || '2024-03-04' || '10'
    import hashlib

    assert first.route_sk == hashlib.md5(b"612024-03-0410").hexdigest()


def test_stop_facts_pivot_first_event_and_causes(spark):
    _, facts, _ = _layers(spark)
    assert facts.count() == 30
    rows = {(r.train_id, r.station_name, str(r.arrival_schedule)[:10]): r for r in facts.collect()}
    kuo = rows[(61, "KUO", "2024-03-04")]
    assert (kuo.arrival_lateness, kuo.departure_lateness) == (5, 4)
    assert kuo.arrival_schedule == datetime.datetime(2024, 3, 4, 8, 0) and kuo.departure_schedule is None
    assert [c.id for c in kuo.lateness_causes] == [1, 2]
    # A station visited twice collapses; the first event (an arrival) gives the schedule.
    psl = [r for r in facts.collect() if r.train_id == 65 and r.station_name == "PSL"][0]
    assert (psl.arrival_lateness, psl.departure_lateness) == (4, 3)
    assert psl.arrival_schedule == datetime.datetime(2024, 3, 4, 10, 5) and psl.departure_schedule is None
    hki = [r for r in facts.collect() if r.train_id == 65 and r.station_name == "HKI"][0]
    assert (hki.arrival_lateness, hki.departure_lateness, hki.arrival_schedule) == (5, 0, None)
    cancelled = [r for r in facts.collect() if r.train_id == 66 and r.station_name == "PSL"][0]
    assert cancelled.arrival_lateness is None and cancelled.lateness_causes == []


def test_train_routes_lists_span_days_and_categories(spark):
    _, _, routes = _layers(spark)
    got = {(r.train_id, r.train_category): r.stop_names_string for r in routes.collect()}
    assert got == {
        (61, "Long-distance"): "KAJ-KUO-PSL-KAJ-KUO-PSL",
        (62, "Long-distance"): "KAJ-KUO-PSL",
        (63, "Long-distance"): "KAJ-PSL",
        (64, "Long-distance"): "KAJ-KUO",
        (65, "Commuter"): "HKI-PSL-LEN-PSL",
        (66, "Long-distance"): "KAJ-PSL",
        (67, "Cargo"): "KAJ-PSL-KAJ-PSL",
        (67, "Long-distance"): "KAJ-PSL",
    }


def test_gold_and_summary(spark):
    _, facts, routes = _layers(spark)
    gold = corridor_timeliness(facts, routes)
    got = {(r.train_id, str(r.day)): (r.KAJ_departure_timeliness, r.HKI_arrival_timeliness) for r in gold.collect()}
    assert got == {
        (61, "2024-03-04"): (3, 7),
        (61, "2024-03-05"): (0, 0),
        (62, "2024-03-04"): (9, 0),
        (62, "2024-03-05"): (0, 0),
        (63, "2024-03-04"): (-2, 0),
        (63, "2024-03-05"): (0, 8),
        (66, "2024-03-04"): (0, 0),
        (67, "2024-03-04"): (1, 2),
        (67, "2024-03-05"): (3, 4),
    }
    s = timeliness_summary(gold).first()
    assert s.trains == [61, 62, 63, 66, 67]
    assert (s.departure_total, s.arrival_total) == (14, 21)
    assert abs(s.departure_mean - 14 / 9) < 1e-9 and (s.departure_mean_minutes, s.arrival_mean_minutes) == (2, 2)


def test_results_do_not_depend_on_input_order_or_partitions(spark):
    runs = frame(spark, golden_runs())
    shuffled = frame(spark, list(reversed(golden_runs()))).repartition(5)
    for build in (lambda r: stop_facts(bronze_runs(r)), lambda r: train_routes(bronze_runs(r))):
        a = build(runs).drop("lateness_causes") if "lateness_causes" in build(runs).columns else build(runs)
        b = build(shuffled).drop("lateness_causes") if "lateness_causes" in build(shuffled).columns else build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_candidate_filtered_gold_equals_full_definition(spark, data_dir):
    from railhouse.plans.gold import corridor_timeliness_from_bronze
    from railhouse.sources.tables import read_table, train_runs

    source = f"{data_dir}/odd"
    bronze = bronze_runs(train_runs(spark, source))
    facts, routes = stop_facts(bronze), train_routes(bronze)
    for c in read_table(spark, source, "corridors").collect():
        full = corridor_timeliness(facts, routes, c.origin, c.destination, c.train_category)
        fast = corridor_timeliness_from_bronze(bronze, c.origin, c.destination, c.train_category)
        assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0, c


def test_stop_facts_bring_runs_together_before_dividing_them(spark, capsys):
    stop_facts(bronze_runs(frame(spark, golden_runs()))).explain()
    assert "hashpartitioning(route_sk" in capsys.readouterr().out


def test_train_routes_read_the_runs_once(spark, capsys):
    train_routes(bronze_runs(frame(spark, golden_runs()))).explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
