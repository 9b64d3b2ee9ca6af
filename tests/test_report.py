"""The run report agrees with the run's own counts, failures and warnings."""

import os

import pytest

from docweave.jobs import files, layouts, ledger, run
from docweave.plans.ingest import OUTCOME_SCHEMA, ledger_errors


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_the_run(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = run.run_report(spark, root).collect()
    of = lambda event: [r for r in rows if r.event == event]
    queued = files.discover_files(spark, root).select("file_name")
    assert [r.n for r in of("queued")] == [queued.count()]
    failed = {r.file_name: r.error_msg for r in ledger.record_file_errors(spark, root).collect()}
    assert {r.file_name: r.detail[:2000] for r in of("extraction_failed")} == failed
    # Unreadable PDFs can have good parser results; the run leaves them for the next one.
    by_type = {r.doc_type: r.n_files for r in run.count_by_doc_type(spark, root).collect()}
    assert sum(r.n for r in of("extracted")) + len(of("unreadable")) == sum(by_type.values())
    # Warnings of files that this run did not queue are not in its report.
    warned = layouts.collect_image_warnings(spark, root).join(queued, "file_name", "left_semi")
    assert {(r.file_name, r.image_index, r.detail) for r in of("image_left_out")} == {tuple(r) for r in warned.collect()}
    assert [r.step for r in rows] == sorted(r.step for r in rows)


OUTCOMES = [("m.pdf", "/stage/m.pdf", "pdf", "MIXED", "text", 120, True, 3, False, None, False),
            ("t.txt", "/stage/t.txt", "text", "TEXT", "hello", 5, False, None, False, None, False),
            ("bad.pdf", "/stage/bad.pdf", "pdf", None, None, None, None, None, True, "parser failed", True),
            ("gone.pdf", "/stage/gone.pdf", "pdf", "DIGITAL", "text", 70, False, None, False, None, True)]


def test_the_parsers_message_wins_over_unreadable_bytes(spark):
    errors = dict(map(tuple, ledger_errors(spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA)).collect()))
    assert errors == {"bad.pdf": "parser failed", "gone.pdf": "file could not be read: no content"}
