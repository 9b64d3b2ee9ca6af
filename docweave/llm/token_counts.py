"""Token counts under a unigram model, by dynamic programming along a trie.

Each piece of the vocabulary has a log probability; a pre-token (a word with the
space before it, a number, a run of signs) is cut into the pieces with the highest
sum, ties going to the first found from the shortest last piece on.  The distinct
pre-tokens of a block of texts form a trie: walked in sorted order, a prefix that
several share is scored once, and each pre-token's count is stored where it ends.

Null and empty texts count 0; repeated rows have equal counts.  Memory is bounded
by the block of texts and ``cache_entries`` pre-tokens per worker process.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.bpe import BoundaryEncoder, read_definition, text_slices

# Splits texts as byte-level tokenizers do: contractions, words, numbers, signs and white space.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_ABSENT = object()


def zipf_scores(pieces: list[bytes]) -> dict[bytes, float]:
    """Log probabilities of pieces listed from frequent to rare, after Zipf's law."""
    total = math.log(sum(1 / (r + 2.7) for r in range(len(pieces))))
    scores: dict[bytes, float] = {}
    for rank, piece in enumerate(pieces):
        if piece:
            scores.setdefault(piece, -math.log(rank + 2.7) - total)
    return scores


class TrieCounter:
    """Counts tokens of pre-tokens; every single byte must be a piece."""

    def __init__(self, scores: dict[bytes, float], cache_entries: int = 500_000):
        # Suffixes of pieces that are no pieces themselves hold None: a longer piece may still end here.
        self._scores: dict[bytes, float | None] = {}
        for piece in scores:
            for k in range(1, len(piece)):
                self._scores.setdefault(piece[k:], None)
        self._scores.update(scores)
        self._counts: dict[str, int] = {}
        self._cache_entries = cache_entries

    def _insert(self, pre_tokens: list[str]) -> None:
        get, absent = self._scores.get, _ABSENT
        best, count, last = [0.0], [0], b""
        for raw, text in sorted((t.encode(), t) for t in pre_tokens):
            shared, most = 0, min(len(raw), len(last))
            while shared < most and raw[shared] == last[shared]:
                shared += 1
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(raw) + 1):
                top, n = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = get(raw[start:end], absent)
                    if score is absent:
                        break
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, count[start] + 1
                best.append(top)
                count.append(n)
            self._counts[text] = count[-1]
            last = raw

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Tokens and pre-tokens of each text."""
        split = [PRE_TOKENS.findall(t) for t in texts]
        if len(self._counts) > self._cache_entries:
            self._counts.clear()
        self._insert([*set().union(*split).difference(self._counts)])
        return [(sum(map(self._counts.__getitem__, s)), len(s)) for s in split]


_COUNTERS: dict[str, TrieCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column, n_tokens, n_pre_tokens`` of every whole text.

    The pieces are those of a byte-level vocabulary, whose ids run from frequent
    to rare.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition.value not in _COUNTERS:
            _COUNTERS[definition.value] = TrieCounter(zipf_scores(BoundaryEncoder(definition.value).tokens))
        counter = _COUNTERS[definition.value]
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                counts = np.array(counter.count(texts), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(counts[:, 0]),
                                                  pa.array(counts[:, 1])], names=["id", "n_tokens", "n_pre_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_tokens long, n_pre_tokens long")
            .withColumnRenamed("id", id_column))
