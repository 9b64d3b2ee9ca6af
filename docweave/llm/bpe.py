"""Byte-level BPE encoding and decoding by forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged across,
so the text may be cut there and the fragments encoded on their own.  Of these
cuts only those are used at which the tokenizer's own splitting starts afresh
whatever stands around them: before white space or punctuation that follows a
letter or sign, and after a single newline.  The joined ids then equal those of
the whole text.  Fragments repeat (most are words), and each distinct one is
encoded once per worker process.

Null texts count as empty and give no ids.  Memory is bounded by the Arrow
batch, its longest text and ``cache_entries`` fragments.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_SPACES = (9, 10, 11, 12, 13, 32)
_LETTERS = (*range(65, 91), *range(97, 123))
_PUNCTUATION = tuple(b for b in range(33, 127) if not chr(b).isalnum())
# Last bytes of the multi-byte white-space characters, and the bytes before them.
_SPACE_TAILS = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
_SPACE_HEADS = (0xC2, 0x9A, 0x80, 0x81)
# First bytes of the multi-byte characters that may be white space.
_SPACE_STARTS = (0xC2, 0xE1, 0xE2, 0xE3)
# A Latin word with at most one space before it: a single piece to the tokenizer.
_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


def byte_of_symbol() -> dict[str, int]:
    """Bytes by the printable symbols that stand for them in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class _FragmentIds(dict):
    """Packed ids by fragment; a fragment is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self[fragment] = self._encode(fragment)
        return ids


class BoundaryEncoder:
    """Encodes and decodes many texts at once with one tokenizer definition."""

    def __init__(self, definition: str, cache_entries: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        symbols = byte_of_symbol()
        self._symbol_table = {b: s for s, b in symbols.items()}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        added = {t["content"] for t in json.loads(definition).get("added_tokens", [])}
        # A word that holds an added token must be found by the tokenizer itself.
        self._words_are_plain = not any(map(_WORD.fullmatch, added))
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for symbol, i in vocabulary.items():
            self.tokens[i] = symbol.encode() if symbol in added else bytes(map(symbols.__getitem__, symbol))
        self._packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self._certain = self._certain_cuts()
        self._cache = _FragmentIds(self._encode_fragment)
        self._cache_entries = cache_entries

    def _certain_cuts(self) -> np.ndarray:
        """By 256 * left byte + right byte: a cut is certain there, as no token holds the pair."""
        certain = np.zeros((256, 256), bool)
        certain[:, _SPACES] = True
        # White space and the separator controls on the left would join the white space on the right.
        certain[[*_SPACES, 0x1C, 0x1D, 0x1E, 0x1F]] = False
        certain[np.ix_(_LETTERS, _PUNCTUATION)] = True
        for token in self.tokens:
            for left, right in zip(token, token[1:]):
                certain[left, right] = False
        return certain.ravel()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Flags of the positions in the UTF-8 bytes ``data`` at which it may be cut."""
        flags = np.zeros(len(data) + 1, bool)
        pairs = data[:-1].astype(np.uint16)
        pairs <<= 8
        pairs |= data[1:]
        flags[1:-1] = self._certain[pairs]
        at = np.flatnonzero(flags)
        wide = at[data[at - 1] >= 0x80]
        wide = wide[np.isin(data[wide - 1], _SPACE_TAILS) & np.isin(data[wide - 2], _SPACE_HEADS)]
        flags[wide] = False
        line = at[(data[at] == 10) & (at + 1 < len(data))]
        line = line[flags[line] & ~np.isin(data[line + 1], (*_SPACES, *_SPACE_STARTS))]
        flags[line + 1] = True
        return flags

    def _encode_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode("utf-8", "replace")
        if not (self._words_are_plain and _WORD.fullmatch(text)):
            encoding, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(encoding.ids, "<u4").tobytes()
        # ASCII letters are their own symbols; only the space and other bytes are not.
        symbols = "\u0120" + text[1:] if fragment.isascii() and text[0] == " " else (
            text if fragment.isascii() else fragment.decode("latin-1").translate(self._symbol_table))
        packed = self._packed
        return b"".join([packed[token.id] for token in self._model.tokenize(symbols)])

    @staticmethod
    def _fragments(data: bytes, view: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """``data`` between each two neighbouring ``cuts``, the first and last of which are its ends."""
        if b"\xff" in data:  # not valid UTF-8
            bounds = cuts.tolist()
            return [data[a:b] for a, b in zip(bounds, bounds[1:])]
        # Splitting at a byte that no text holds is faster than slicing.
        return np.insert(view, cuts[1:-1], 0xFF).tobytes().split(b"\xff")

    def encode(self, data: bytes, offsets: np.ndarray) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        ``data`` holds the texts' UTF-8 bytes one after another; text ``i``
        spans ``offsets[i]`` to ``offsets[i + 1]``.
        """
        if offsets[-1] == offsets[0]:
            return [b""] * (len(offsets) - 1)
        view = np.frombuffer(data, np.uint8)
        flags = self.cuts(view)
        flags[offsets] = True
        cuts = np.flatnonzero(flags)
        if len(self._cache) > self._cache_entries:
            self._cache.clear()
        ids = list(map(self._cache.__getitem__, self._fragments(data, view, cuts)))
        first = np.searchsorted(cuts, offsets).tolist()
        return [b"".join(ids[a:b]) for a, b in zip(first, first[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of a text column as (first row, end row, bytes, offsets from 0), nulls as empty texts.

    A run holds at most ``max_bytes``, or a single longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        low, high = int(offsets[row]), int(offsets[end])
        yield row, end, data.slice(low, high - low).to_pybytes() if high > low else b"", offsets[row:end + 1] - low
        row = end


_ENCODERS: dict[str, BoundaryEncoder] = {}


def encoder_for(definition: str) -> BoundaryEncoder:
    """This worker process's encoder for a tokenizer definition (JSON text)."""
    if definition not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS.clear()
        _ENCODERS[definition] = BoundaryEncoder(definition)
    return _ENCODERS[definition]


def read_definition(tokenizer_path: str) -> str:
    """The tokenizer's JSON text, read where the job is planned and sent along with its tasks."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Ids of every whole text and the text decoded from them again.

    Returns ``id_column``, ``ids array<int>`` and ``decoded string``, one row per
    input row; repeated rows stay repeated and other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                raw = encoder.encode(data, offsets)
                lengths = np.array([len(r) // 4 for r in raw], np.int64)
                ids = np.frombuffer(b"".join(raw), "<i4")
                ends = np.concatenate([[0], np.cumsum(lengths)])
                decoded = [encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(decoded, pa.string())], names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_column))
