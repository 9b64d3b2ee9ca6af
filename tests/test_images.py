"""Image entries: positions, decoding, size floor and byte-pair vectors."""

import base64
import json

import numpy as np
from pyspark.sql import functions as F

from docweave.functions import binary
from docweave.jobs import layouts as layout_jobs
from docweave.operators import images, layout
from docweave.operators.embed import embed_images
from docweave.sources.tables import Tables


def _mixed(spark, entries):
    raw = json.dumps({"content": "x", "images": entries})
    df = spark.createDataFrame([("/stage/m.pdf", 2, raw, None, None)],
                               "path string, pass int, layout_json string, error string, parsed_at timestamp_ntz")
    parsed = layout.parse_layout_json(df)
    return parsed.select(F.lit("m.pdf").alias("file_name"), "path", "images", "failed")


def test_positions_decoding_and_floor(spark):
    # Made-up payloads of chosen sizes; the bytes mean nothing.
    b4999 = base64.b64encode(bytes(range(256)) * 19 + bytes(135)).decode()
    b5000 = base64.b64encode(bytes(5000)).decode()
    entries = [
        {"image_base64": "data:image/png;base64," + b5000},
        {"image_base64": ""},
        json.dumps({"image_base64": b5000[:40] + "\n!!" + b5000[40:]}),
        "not json",
        {"image_base64": b4999},
        42,
        {"image_base64": "aGk"},
        None,
    ]
    ex = images.extract_images(_mixed(spark, entries))
    out = {r.image_index: r for r in ex.collect()}
    # JSON null is a non-object entry like 42: it is reported, not dropped.
    assert sorted(out) == [0, 2, 5, 6, 7]
    assert out[7].warning and out[7].n_bytes is None
    assert out[0].n_bytes == 5000 and out[0].warning is None
    assert out[2].n_bytes == 5000 and out[2].warning is None
    assert out[5].warning and out[5].n_bytes is None
    assert out[6].warning and len(out[6].warning) <= 150


def test_byte_pair_vector_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    blobs = [rng.integers(0, 256, n, dtype=np.uint8).tobytes() for n in (5000, 7000, 2)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, image_bytes binary")
    got = {r.i: np.array(r.image_vector) for r in embed_images(df).collect()}
    for i, blob in enumerate(blobs):
        counts = np.zeros(1024)
        for a, b in zip(blob[:-1], blob[1:]):
            counts[(257 * a + b) % 1024] += 1
        expect = counts / np.linalg.norm(counts)
        assert np.allclose(got[i], expect, atol=1e-6)


def _histogram(blob):
    b = np.frombuffer(bytes(blob), np.uint8).astype(int)
    counts = np.bincount((257 * b[:-1] + b[1:]) % 1024, minlength=1024)
    return counts / np.linalg.norm(counts)


def test_stored_image_vectors_are_those_of_the_kept_images(spark, data_dir):
    root = f"{data_dir}/odd"
    kept = {(r.file_name, r.image_index): _histogram(r.image_bytes)
            for r in layout_jobs._extracted(Tables(spark, root)).filter("warning IS NULL").collect()}
    rows = layout_jobs.store_image_vectors(spark, root).collect()
    assert len(rows) == len(kept) and {(r.file_name, r.image_index) for r in rows} == set(kept)
    assert all(np.allclose(r.image_vector, kept[r.file_name, r.image_index], atol=1e-6) for r in rows)


def test_payloads_are_decoded_once(spark):
    """Cleaning a payload takes two replacements, however many columns and filters use the result."""
    # Payloads made up for the test.
    found = images.extract_images(_mixed(spark, [{"image_base64": "AAAA"}, 7, {"image_base64": "AAA"}]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 2
    assert [(r.image_index, r.warning) for r in found.orderBy("image_index").collect()] == [
        (1, "image entry is not an object (entry 1 of m.pdf)"),
        (2, "invalid base64: length 3 is not a multiple of 4 (entry 2 of m.pdf)")]
