"""Plan shape: no Python in the layer plans, and scans read only needed nested fields."""

from __future__ import annotations

from railhouse.operators.route_days import route_days
from railhouse.operators.versions import current_runs
from railhouse.plans.bronze import bronze_runs
from railhouse.plans.gold import corridor_timeliness
from railhouse.plans.operations import station_daily_delays
from railhouse.plans.silver import stop_facts, train_routes
from railhouse.sources.tables import train_runs
from tests.fixtures import frame, golden_runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_run_without_python(spark, data_dir):
    bronze = bronze_runs(train_runs(spark, f"{data_dir}/sf0.001"))
    gold = corridor_timeliness(stop_facts(bronze), train_routes(bronze))
    plan = _plan(gold)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_station_delays_scan_prunes_event_fields(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    runs = train_runs(spark, f"{data_dir}/sf0.001")
    df = station_daily_delays(current_runs(runs, [], ["stationShortCode", "type", "scheduledTime", "differenceInMinutes"]))
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "causes" not in read_schema and "description" not in read_schema
    assert "stationShortCode" in read_schema


def test_route_days_move_whole_runs_once(spark):
    plan = _plan(route_days(bronze_runs(frame(spark, golden_runs()))))
    assert plan.count("Exchange") == 1 and "Window" not in plan
