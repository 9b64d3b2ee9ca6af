"""URL filtering against a sorted array of digests.

Entries such as ``example.com/de/`` apply to a host with all its subdomains and to
the paths that start with the entry's.  An index file holds their 64-bit xxHash
keys in order, and the full strings.  Spark copies it to every executor, where
tasks map it into memory, probe all candidate keys of a batch by one binary
search and compare the stored strings, so that equal digests decide nothing.

The longest host wins, then the longest path; rules win over listed hosts.  URLs
that nothing matches are allowed.  Null URLs and those without ``://`` have an
empty host and path, and are allowed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import new_folder

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The index is copied to every executor; larger lists are refused.
MAX_INDEX_BYTES = 1 << 30


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def build_index(entries: Iterable[tuple[str, str, bool]]) -> bytes:
    """An index of ``(entry, verdict, is_rule)``, an entry being a host and a path that starts with ``/``.

    Layout: counts, sorted keys, string ends, path lengths, flags, strings.
    """
    rows = sorted((xxhash.xxh64_intdigest(e), e.encode(), verdict == "block", rule) for e, verdict, rule in {*entries})
    lengths = sorted({len(e) - e.index(b"/") for _, e, _, _ in rows})
    strings = b"".join(r[1] for r in rows)
    index = b"".join([np.array([len(rows), len(lengths)], "<u8").tobytes(),
                      np.array([r[0] for r in rows], "<u8").tobytes(),
                      np.cumsum([len(r[1]) for r in rows], dtype="<u8").tobytes(),
                      np.array(lengths, "<u8").tobytes(),
                      bytes(r[2] + 2 * r[3] for r in rows), strings])
    if len(index) > MAX_INDEX_BYTES:
        raise ValueError(f"the index takes {len(index)} bytes; at most {MAX_INDEX_BYTES} are copied to each executor")
    return index


def share_index(spark: SparkSession, index: bytes) -> str:
    """Writes the index to the shared folder and has Spark copy it to the executors; returns its name."""
    name = f"url-index-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{new_folder(spark, 'urls')}/{name}")
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = store.create(target)
    stream.write(index)
    stream.close()
    spark.sparkContext.addFile(store.makeQualified(target).toString())
    return name


class UrlIndex:
    """An index file mapped into memory."""

    def __init__(self, data: np.ndarray):
        n, lengths = data[:16].view("<u8").tolist()
        numbers = data[16:16 + 8 * (2 * n + lengths)].view("<u8")
        self._keys, self._ends, self._lengths = numbers[:n], numbers[n:2 * n], numbers[2 * n:].tolist()
        rest = 16 + 8 * (2 * n + lengths)
        self._flags, self._strings = data[rest:rest + n], data[rest + n:]

    def _entry(self, i: int) -> bytes:
        return self._strings[int(self._ends[i - 1]) if i else 0:int(self._ends[i])].tobytes()

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The rule that decides on each URL, if any, and the verdict."""
        candidates, owners = [], []
        for i, (h, p) in enumerate(zip(hosts, paths)):
            raw = p.encode()
            prefixes = [raw[:n] for n in reversed(self._lengths) if n <= len(raw)]
            name = h.encode()
            while name:
                candidates += [name + p for p in prefixes]
                owners += [i] * len(prefixes)
                name = name.partition(b".")[2]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), "<u8", len(candidates))
        at = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys[np.minimum(at, len(self._keys) - 1)] == keys) if len(self._keys) else []
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        for c in map(int, hits):
            i, k = owners[c], int(at[c])
            # Entries with equal digests lie next to each other.
            while k < len(self._keys) and self._keys[k] == keys[c]:
                if self._entry(k) == candidates[c]:
                    is_rule = self._flags[k] >= 2
                    if verdicts[i] is None or is_rule and rules[i] is None:
                        verdicts[i] = "block" if self._flags[k] & 1 else "allow"
                        rules[i] = candidates[c].decode() if is_rule else None
                k += 1
        return rules, [v or "allow" for v in verdicts]


def filter_urls(pages: DataFrame, index_name: str, url_column: str = "url", id_column: str = "page_id") -> DataFrame:
    """``id_column, host, path, rule, verdict`` of every row."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = UrlIndex(np.memmap(SparkFiles.get(index_name), np.uint8, "r"))
        for batch in batches:
            rules, verdicts = index.judge(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                             names=["id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_column).alias("id"), host(F.col(url_column)).alias("host"), path(F.col(url_column)).alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_column))
