"""The lag of ingestion at its boundaries, on runs made up for the test."""

import datetime as dt

from docweave.operators.tasks import ingestion_lag


def at(day, hour):
    return dt.datetime(2026, 3, day, hour)


def test_the_run_that_completes_first_counts(spark):
    runs = spark.createDataFrame([
        ("slow", "doc_ingest_task", at(2, 8), at(4, 0), "SUCCEEDED"),
        ("b", "doc_ingest_task", at(3, 8), at(3, 9), "SUCCEEDED"),
        ("a", "doc_ingest_task", at(3, 7), at(3, 9), "SUCCEEDED"),
        ("a", "doc_ingest_task", at(3, 7), at(3, 9), "SUCCEEDED"),
        ("failed", "doc_ingest_task", at(2, 9), at(2, 10), "FAILED"),
        ("other", "another_task", at(2, 9), at(2, 10), "SUCCEEDED"),
        ("open", "doc_ingest_task", at(5, 9), None, "SUCCEEDED"),
    ], "run_id string, task_name string, query_start_time timestamp_ntz, completed_time timestamp_ntz, state string")
    files = spark.createDataFrame([
        ("overtaken", at(2, 8)), ("at start", at(3, 8)), ("exactly a day", at(2, 9)), ("too late", at(3, 10)), ("old", dt.datetime(2020, 3, 3)),
    ], "path string, modified_at timestamp_ntz")
    found = {r.path: tuple(r)[1:] for r in ingestion_lag(files, runs).collect()}
    years = (at(3, 9) - dt.datetime(2020, 3, 3)).total_seconds() / 3600
    assert found == {"overtaken": ("a", 25.0, True), "at start": ("b", 1.0, False), "exactly a day": ("a", 24.0, False),
                     "too late": (None, None, None), "old": ("a", years, True)}
    assert {r.run_id for r in ingestion_lag(files, runs.limit(0)).collect()} == {None}
    assert ingestion_lag(files.limit(0), runs).count() == 0
