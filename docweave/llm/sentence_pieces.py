"""SentencePiece BPE encoding that maps every piece back to the bytes it came from.

A text is normalised by longest prefixes looked up in the model's compiled character
map, and each normalised byte keeps the source bytes it stands for.  The normalised
text is cut before white space, where no piece of the vocabulary reaches across;
each different fragment is encoded once per worker process.  The lengths of the pieces
then place them in the normalised text and, by its alignment, in the source.

Null texts count as empty and have no pieces but the begin and end ids.  Repeated rows
stay repeated, an empty table gives an empty result, and other columns are not read.
Memory is bounded by an Arrow batch's longest run of texts and ``cache_entries`` fragments.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as formats

from docweave.llm.bpe import text_slices

SPACE = "▁"
# Texts of about so many bytes are encoded together.
RUN_BYTES = 1 << 20


class CharacterMap:
    """Replacements of the longest known prefix, from a model's compiled map.

    The map is a double-array trie of 32-bit units, preceded by its size in bytes and
    followed by the replacements, each ended by a zero byte.  A unit holds the label in
    its lowest 8 bits, a flag for a value in bit 8, and the distance to its children
    from bit 10 on, times 256 if bit 9 is set; a unit with bit 31 set is a value.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self._units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self._texts = compiled[4 + size:]
        # Only these bytes begin a known prefix.
        heads = [b for b in range(256) if self._units and self._child(self._children(0), b) is not None]
        self._heads = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in heads) + b"]") if heads else None

    def _children(self, at: int) -> int:
        unit = self._units[at]
        return at ^ ((unit >> 10) << (8 if unit & 0x200 else 0))

    def _child(self, base: int, label: int) -> int | None:
        at = base ^ label
        return at if at < len(self._units) and self._units[at] & 0x800000FF == label else None

    def _longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of the text from ``start``."""
        base, found = self._children(0), None
        for end in range(start, len(text)):
            at = self._child(base, text[end])
            if at is None:
                break
            base = self._children(at)
            if self._units[at] & 0x100:
                first = self._units[base] & 0x7FFFFFFF
                found = end + 1 - start, self._texts[first:self._texts.index(0, first)]
        return found

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The new text, and for each of its bytes where the source bytes it stands for start and end."""
        out, starts, ends, at, kept = [], [], [], 0, 0

        def keep(to: int) -> None:
            out.append(text[kept:to])
            starts.append(np.arange(kept, to))
            ends.append(np.arange(kept + 1, to + 1))

        while self._heads and (head := self._heads.search(text, at)):
            found = self._longest(text, head.start())
            if found is None:
                at = head.end()
                while at < len(text) and text[at] & 0xC0 == 0x80:
                    at += 1
                continue
            keep(head.start())
            at = kept = head.start() + found[0]
            out.append(found[1])
            starts.append(np.full(len(found[1]), head.start()))
            ends.append(np.full(len(found[1]), at))
        keep(len(text))
        return b"".join(out), np.concatenate(starts), np.concatenate(ends)


class AlignedEncoder:
    """Encodes texts with one model (its serialized definition) and aligns the pieces."""

    def __init__(self, definition: bytes, cache_entries: int = 500_000):
        model = formats.ModelProto.FromString(definition)
        rules, kinds = model.normalizer_spec, formats.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != 2 or not rules.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or not any(p.type == kinds.BYTE for p in model.pieces)):
            raise ValueError("only BPE models with byte fallback, leading white space and no pieces of the user's own are known")
        self.processor = SentencePieceProcessor(model_proto=definition)
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._dummy_prefix, self._squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        # Fragments are normalised already.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self._fragments = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        whole = any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        lines = any("\n" in p.piece for p in model.pieces)
        self._cut = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if lines
                               else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+").findall
        self._cache: dict[str, bytes] = {}
        self._cache_entries = cache_entries

    def normalise(self, text: bytes) -> tuple[str, np.ndarray, np.ndarray]:
        """The text as the model sees it, and the source range of each of its bytes."""
        data, starts, ends = self._map.replace(text)
        view = np.frombuffer(data, np.uint8)
        blank = view == 32
        if self._squeeze and len(view):
            # Spaces at the beginning and after another space go.
            keep = ~blank | np.concatenate([[False], ~blank[:-1]])
            data, blank, starts, ends = view[keep].tobytes(), blank[keep], starts[keep], ends[keep]
        mark = SPACE.encode()
        widths = np.where(blank, len(mark), 1)
        starts, ends = np.repeat(starts, widths), np.repeat(ends, widths)
        data = data.replace(b" ", mark)
        if self._dummy_prefix and text:
            first = np.full(len(mark), starts[0] if len(starts) else 0)
            data, starts, ends = mark + data, np.concatenate([first, starts]), np.concatenate([first, ends])
        while self._squeeze and data.endswith(mark):
            data = data[:-len(mark)]
        return data.decode("utf-8", "replace"), starts, ends

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and where the source bytes of each start and end."""
        normal = [self.normalise(text) for text in texts]
        fragments = [self._cut(text) for text, _, _ in normal]
        if len(self._cache) > self._cache_entries:
            self._cache.clear()
        # All new fragments at once, as each call of the library has a cost of its own.
        new = list({f for found in fragments for f in found if f not in self._cache})
        self._cache.update(zip(new, (array("I", ids).tobytes() for ids in self._fragments.encode(new, num_threads=1))))
        for (_, starts, ends), found in zip(normal, fragments):
            ids = np.frombuffer(b"".join(map(self._cache.__getitem__, found)), np.uint32)
            lengths = self._lengths[ids]
            places = np.cumsum(lengths)
            yield ids, starts[places - lengths], ends[places - 1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` as the library gives it."""
        return self.processor.decode(ids.tolist())


_ENCODERS: dict[bytes, AlignedEncoder] = {}


def encoder_for(definition: bytes) -> AlignedEncoder:
    """This worker process's encoder for a model."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = AlignedEncoder(definition)
    return _ENCODERS[definition]


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, ids, starts, ends, decoded`` of every whole text, with begin and end ids.

    ``ids``, ``starts`` and ``ends`` are packed as little-endian unsigned 32-bit integers.  A piece's
    source is its text's UTF-8 bytes from start to end; the begin and end ids stand for none.
    """
    with open(model_path, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        begin, end_id = encoder.processor.bos_id(), encoder.processor.eos_id()
        pack = lambda first, values, last: np.concatenate([[first], values, [last]]).astype("<u4")
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1), RUN_BYTES):
                out, texts = [], [data[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                for text, (ids, starts, ends) in zip(texts, encoder.encode(texts)):
                    ids, size = pack(begin, ids, end_id), len(text)
                    out.append((ids.tobytes(), pack(0, starts, size).tobytes(), pack(0, ends, size).tobytes(), encoder.decode(ids)))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.binary()] * 3 + [pa.string()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns],
                                                 names=["id", "ids", "starts", "ends", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {kind}, ids binary, starts binary, ends binary, decoded string")
            .withColumnRenamed("id", id_column))
