"""Parser and OCR callables run as Spark jobs over file bytes.

The layout parser and the OCR engine are pluggable per-file callables; these
operators run them inside ``mapInPandas`` next to the file bytes, so the
bytes never cross the driver and a file that makes the callable fail gets an
``error`` row while the rest of its batch goes on.  Their output has the
shape of the ``layouts`` and ``ocr_results`` tables that a run reads.

Spark may evaluate a plan more than once, and tasks can be retried, so write
the result (or let the run write it) before branching on it: each callable
then runs once per file and pass.

Callable contracts:

* ``parser(content: bytes, extract_images: bool)`` returns the layout result
  as a JSON string or a JSON-serialisable object with ``content`` and,
  with image extraction, ``images``;
* ``ocr(content: bytes)`` returns the OCR result the same way, with
  ``content`` holding the recognised text.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_CONTENT = "file could not be read: no content"

LAYOUT_SCHEMA = "path string, pass int, layout_json string, error string, parsed_at timestamp_ntz"
OCR_SCHEMA = "path string, ocr_json string, error string, ocr_at timestamp_ntz"


# Files whose results are held at a time; with images, they can be larger than the files.
FILES_AT_ONCE = 64


def _few_at_a_time(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), FILES_AT_ONCE):
            yield batch.iloc[start:start + FILES_AT_ONCE].reset_index(drop=True)


def _call(fn: Callable, *args) -> tuple[str | None, str | None]:
    """``(json_text, None)`` on success, ``(None, message)`` when the call fails."""
    try:
        out = fn(*args)
    except Exception as exc:  # the callable's failure is this file's error, not the job's
        return None, f"{type(exc).__name__}: {exc}"
    if out is None:
        return None, "callable returned no result"
    if isinstance(out, (bytes, bytearray)):
        out = bytes(out).decode("utf-8", errors="replace")
    return (out if isinstance(out, str) else json.dumps(out)), None


def extract_layout(files: DataFrame, parser: Callable[[bytes, bool], object], pass_no: int = 1,
                   now: _dt.datetime | None = None) -> DataFrame:
    """Layout results of ``files`` (``path, content``): one row per file.

    Pass 1 is the plain parse; pass 2 asks the parser to extract images too,
    and is meant for the files classified MIXED after pass 1.
    """
    extract_images = pass_no == 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _few_at_a_time(batches):
            out = [(None, NO_CONTENT) if c is None else _call(parser, bytes(c), extract_images)
                   for c in pdf["content"]]
            yield pd.DataFrame({"path": pdf["path"], "pass": pass_no,
                                "layout_json": [o[0] for o in out], "error": [o[1] for o in out]})

    called = files.select("path", "content").mapInPandas(
        run, "path string, pass int, layout_json string, error string")
    return called.withColumn("parsed_at", _stamp(now))


def run_ocr(files: DataFrame, ocr: Callable[[bytes], object],
            now: _dt.datetime | None = None) -> DataFrame:
    """OCR results of ``files`` (``path, content``): one row per file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _few_at_a_time(batches):
            out = [(None, NO_CONTENT) if c is None else _call(ocr, bytes(c)) for c in pdf["content"]]
            yield pd.DataFrame({"path": pdf["path"], "ocr_json": [o[0] for o in out],
                                "error": [o[1] for o in out]})

    called = files.select("path", "content").mapInPandas(run, "path string, ocr_json string, error string")
    return called.withColumn("ocr_at", _stamp(now))


def _stamp(now: _dt.datetime | None):
    return F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
