"""URL filters, WARC archives and top-k search against plain Python."""

import gzip
import random

import numpy as np
from docweave.llm import top_k, url_filter, warc
from docweave.session import new_folder


def test_url_rules(spark):
    entries = [("net/", "block", True), ("example.net/en/", "allow", True), ("bad.org/", "block", False), ("org/fr/", "allow", True)]
    name = url_filter.share_index(spark, url_filter.build_index(entries))
    cases = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
             "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
             "http://x.net": ("x.net", "", None, "allow"), "http://notbad.org/": ("notbad.org", "/", None, "allow"),
             "https://w.bad.org/de#/fr/": ("w.bad.org", "/de", None, "block"),
             "https://w.bad.org/fr/": ("w.bad.org", "/fr/", "org/fr/", "allow")}
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(cases)], "page_id long, url string, host string, rule string")
    rows = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, name).collect()}
    assert rows == dict(enumerate(cases.values()))
    assert url_filter.filter_urls(pages.limit(0), name).count() == 0


def test_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda _: 7)
    index = url_filter.UrlIndex(np.frombuffer(url_filter.build_index([("a.com/", "block", True), ("b.com/", "allow", True)]), np.uint8))
    assert index.judge(["a.com", "b.com", "c.com"], ["/"] * 3) == (["a.com/", "b.com/", None], ["block", "allow", "allow"])


def test_archives_round_trip(spark):
    html = [None, "", "<p>é\r\n\r\nWARC/1.1\r\n</p>", "same", "same", "same", "x" * 200_000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i}\r\nX: y", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, sha1 string")
    path = new_folder(spark, "warc")
    warc.write_pages(pages.repartition(2), path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).withColumn("page_id", warc.page_id("record_id"))
            .withColumn("first", warc.page_id("refers_to")).collect()}
    first = {"": 0, "same": 3}
    for i, h in enumerate(html):
        payload, original = (h or "").encode(), first.get(h or "", i)
        r = rows[i]
        assert r.gap is None and (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest_of(payload))
        assert (r.record_type, r.first) == (("response", None) if i == original else ("revisit", original))
        assert i != original or bytes(r.payload) == payload
    warc.write_pages(pages.limit(0), f"{path}-none")
    assert warc.read_archives(spark, f"{path}-none").count() == 0


def record(text):
    block = text.encode()
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{warc.digest_of(block)}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_salvage_recovers_what_follows_damage():
    """Archives damaged on purpose."""
    parts = [record(t) for t in ("one", "two two", "three", "four")]
    for pack in (bytes, gzip.compress):
        members = [pack(p) for p in parts]
        whole = b"".join(members)
        assert [x[3] for x in warc.salvage(whole)] == [b"one", b"two two", b"three", b"four"]
        cut = len(members[0])
        for broken in (whole[:cut] + whole[cut + 9:],
                       whole[:cut] + b"junk" + whole[cut + 4:],
                       whole[:cut + len(members[1]) - 6] + b"\x00" + whole[cut + len(members[1]) - 5:]):
            found = list(warc.salvage(broken))
            assert [x[3] for x in found if x[2] is not None] == [b"one", b"three", b"four"]
            assert [x[0] for x in found if x[2] is None] == [cut]
            assert sum(x[1] for x in found) == len(broken)
    assert [x[2] for x in warc.salvage(b"no archive")] == [None] and list(warc.salvage(b"")) == []


def test_salvage_recovers_the_good_records_of_a_damaged_member():
    """Archives of one member with several records, damaged on purpose."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=9_000)) for _ in range(4)]
    parts = [record(t) for t in texts]
    good = lambda data: [x[3].decode() for x in warc.salvage(data) if x[2] is not None]
    gaps = lambda data: sum(x[2] is None for x in warc.salvage(data))
    bad_record = gzip.compress(parts[0] + parts[1].replace(texts[1][:9].encode(), b"?" * 9) + parts[2] + parts[3])
    assert good(bad_record) == [texts[0], texts[2], texts[3]] and gaps(bad_record) == 1
    whole, last = gzip.compress(b"".join(parts)), gzip.compress(record("last"))
    cut = whole[:len(whole) * 5 // 8]
    assert good(cut) == texts[:2] and gaps(cut) == 1
    assert good(cut + last) == [*texts[:2], "last"] and gaps(cut + last) == 1


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_GROUP", 40)
    monkeypatch.setattr(top_k, "QUERY_GROUP", 7)
    rng = random.Random(4)
    vectors = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(150)] + [[0.5] * 5] * 60
    vectors += [None, [None, 1.0, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [], [1.0]]
    rows = list(enumerate(vectors))
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    usable = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in [i for i in usable if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in top_k.top_k(frame, frame.where("vec_id % 10 = 0"), 5).collect()} == expected
    few = frame.where("vec_id < 3")
    assert top_k.top_k(few, few, 5).count() == 6
    assert top_k.top_k(frame.limit(0), frame.limit(0), 5).count() == 0
