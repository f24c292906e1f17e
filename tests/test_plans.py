"""Checks on physical plans: work stays in the JVM, scans read only what
they need, and lookups do not add joins."""

import re

from dockwise.plans import enrichment, processed_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_no_python_and_two_joins(spark, small):
    plan = _plan(enrichment.enriched_readings(spark, small))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan)) == 2


def test_report_reads_only_its_columns(spark, small):
    plan = _plan(processed_reports.snapshot_collected_at(spark, small))
    (schema,) = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schema == "struct<collected_at:string,snapshot_id:string>"


def test_flatten_reads_only_used_fields(spark, small):
    plan = _plan(enrichment.station_listings(spark, small))
    (schema,) = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "rental_methods" not in schema and "stationCode" not in schema


def test_snapshot_filter_reaches_the_scan(spark, small):
    plan = _plan(processed_reports.filter_snapshot(spark, small, "20241013T060000Z"))
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id,20241013T060000Z)]" in plan
