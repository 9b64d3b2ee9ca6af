"""Secrets in texts: key assignments, access keys, hex digests and high-entropy strings.

The entropy scan slides a window over each candidate string, once per character
class.  It holds the count of every character of the class; a step changes two
counts and the sum of c * log2(c), from which the window's Shannon entropy
follows.  Windows above the class's threshold merge into spans.  Allow-listed
parts are cut out of the strings for the entropy scan only.  All steps are DataFrame
operations.

Spans are ``kind, start, end`` in code points, end exclusive.  Null and empty
texts have none; repeated rows have equal spans; an empty table gives an empty
one.  Texts of any length are scanned whole; their cost grows a little faster than
the number of matches.  Every input column is kept, but for one with the name of
the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.words import free_name, let, running


@dataclass(frozen=True)
class Pattern:
    """Matches of ``regex`` whose group ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``alphabet`` whose windows of ``window`` characters exceed ``min_entropy`` bits.

    Runs longer than ``longest`` are left to other classes, and runs that do not match
    ``needs`` are taken for words or numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float
    longest: int | None = None
    needs: str = ""


PATTERNS = (
    Pattern("assign", r"""(?=[pstaPSTA])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of hex digits are matched whole, so shorter ones need not be listed first.
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_MIXED = "(?=.*[0-9]).*[A-Za-z]"
# A smaller alphabet or window has less entropy to reach.  The thresholds of the classes with
# ``needs`` are those that at most about one random key in a hundred stays below.
CLASSES = (
    CharacterClass("entropy_hex", _DIGITS + "abcdefABCDEF", 24, 3.0),
    CharacterClass("entropy_base64", _DIGITS + _LOWER + _LOWER.upper() + "+/_=-", 24, 4.1),
    CharacterClass("entropy_lower", _DIGITS + _LOWER, 24, 3.4, needs=_MIXED),
    CharacterClass("entropy_upper", _DIGITS + _LOWER.upper(), 24, 3.4, needs=_MIXED),
    CharacterClass("entropy_hex", _DIGITS + "abcdefABCDEF", 16, 2.6, 23, _MIXED),
    CharacterClass("entropy_lower", _DIGITS + _LOWER, 16, 3.1, 23, _MIXED),
    CharacterClass("entropy_upper", _DIGITS + _LOWER.upper(), 16, 3.1, 23, _MIXED),
    CharacterClass("entropy_base64", _DIGITS + _LOWER + _LOWER.upper() + "+/_=-", 16, 3.3, 23,
                   "(?=.*[0-9])(?=.*[a-z]).*[A-Z]"),
)
# Parts of candidates that are known to be no secrets: placeholders, alphabets as far as they go, and
# repeated characters.  What stands before and after them is scanned.
ALLOWED = (r"(?i)example|placeholder|dummy|0123456789|abcdefghij" + "".join(f"(?:{c}" for c in _LOWER[10:]) + ")?" * 16
           + r"|(.)\1{7,}")

# Characters of the blocks that a text is cut into for redaction.
BLOCK = 1024


def _matches(text: Column, regex: str | Column) -> Column:
    """``start, match`` of all matches, from the lengths of the pieces between them."""
    regex = F.lit(regex)

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, regex), lambda piece: F.length(piece))
        return let(gaps, lambda gap: let(running(
            F.transform(found, lambda match, i: F.get(gap, i) + F.length(match)), F.lit(0), lambda a, b: a + b),
            lambda ends: F.transform(found, lambda match, i: F.struct(
                (F.get(ends, i) - F.length(match)).alias("start"), match.alias("match")))))

    return F.when(F.rlike(text, regex), let(F.regexp_extract_all(text, regex, F.lit(0)), placed)).otherwise(
        F.array().cast("array<struct<start:int,match:string>>"))


def _pattern_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    groups = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group))
    long_enough = let(groups, lambda g: F.filter(
        _matches(text, pattern.regex), lambda _, i: F.length(F.get(g, i)) >= pattern.min_length))
    return F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["match"])).alias("end"),
        F.lit(pattern.kind).alias("kind")))


def _as_column(cls: CharacterClass, rank: int = 0) -> Column:
    """The class as a value, so that one expression serves all classes."""
    letters = cls.alphabet.replace("-", "\\-")
    return F.struct(
        F.lit(cls.kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(cls.alphabet).alias("alphabet"),
        F.lit(cls.window).alias("window"), F.lit(cls.longest or 2**31 - 1).alias("longest"), F.lit(cls.needs).alias("needs"),
        # Possessive: a run is a candidate whole or not at all.
        F.lit(f"[{letters}]{{{cls.window},}}+").alias("regex"),
        (F.lit(cls.window).cast("double") * (F.log2(F.lit(float(cls.window))) - cls.min_entropy)).alias("least_sum"))


def entropy_windows(candidate: Column, cls: CharacterClass) -> Column:
    """Merged ``start, end`` ranges of a candidate's high-entropy windows."""
    return let(_as_column(cls), lambda c: _windows(candidate, c))


def _windows(candidate: Column, cls: Column) -> Column:
    window = cls["window"]
    weight = lambda c: F.when(c > 0, c * F.log2(c.cast("double"))).otherwise(0.0)

    def step(codes: Column, state: Column, code: Column, i: Column) -> Column:
        leaving = F.get(codes, i - window)
        entered = F.get(state["counts"], code)
        more = state["sum"] - weight(entered) + weight(entered + 1)
        # The count of the leaving character as it stands after the new one came in.
        left = F.get(state["counts"], leaving) + (leaving == code).cast("int")
        total = F.when(leaving.isNull(), more).otherwise(more - weight(left) + weight(left - 1))
        counts = F.transform(state["counts"], lambda c, k: c + (k == code).cast("int")
                             - F.coalesce((k == leaving).cast("int"), F.lit(0)))
        hit = (i >= window - 1) & (total < cls["least_sum"])
        start, last = i - (window - 1), F.get(state["spans"], F.size(state["spans"]) - 1)
        joins = F.coalesce(last["end"] >= start, F.lit(False))
        head = F.when(joins, F.slice(state["spans"], F.lit(1), F.size(state["spans"]) - 1)).otherwise(state["spans"])
        grown = F.concat(head, F.array(F.struct(F.when(joins, last["start"]).otherwise(start).alias("start"),
                                                (i + 1).alias("end"))))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(hit, grown).otherwise(state["spans"]).alias("spans"))

    codes = F.transform(F.split(candidate, ""), lambda c: F.instr(cls["alphabet"], c) - 1)
    start = F.struct(F.array_repeat(F.lit(0), F.length(cls["alphabet"])).alias("counts"), F.lit(0.0).alias("sum"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return let(F.filter(codes, lambda c: c >= 0), lambda known: F.aggregate(
        F.transform(known, lambda c, i: F.struct(c.alias("code"), i.alias("i"))), start,
        lambda state, x: step(known, state, x["code"], x["i"]), lambda state: state["spans"]))


def _entropy_spans(text: Column, cls: Column) -> Column:
    def pieces(candidate: Column) -> Column:
        """``start, piece`` of what is left of a candidate between its allow-listed parts."""
        return let(_matches(candidate, ALLOWED), lambda cuts: F.transform(F.split(candidate, ALLOWED), lambda piece, i: F.struct(
            F.coalesce(F.get(cuts, i - 1)["start"] + F.length(F.get(cuts, i - 1)["match"]), F.lit(0)).alias("start"),
            piece.alias("piece"))))

    def scan(at: Column, piece: Column) -> Column:
        ranges = F.when(F.rlike(piece, cls["needs"]) & F.length(piece).between(cls["window"], cls["longest"]),
                        _windows(piece, cls))
        return F.transform(F.coalesce(ranges, F.array().cast("array<struct<start:int,end:int>>")),
                           lambda r: F.struct((at + r["start"]).alias("start"), cls["rank"].alias("rank"),
                                              (at + r["end"]).alias("end"), cls["kind"].alias("kind")))

    return F.flatten(F.transform(_matches(text, cls["regex"]), lambda m: F.flatten(F.transform(
        pieces(m["match"]), lambda p: scan(m["start"] + p["start"], p["piece"])))))


def with_secrets(docs: DataFrame, text_column: str = "text", result: str = "secret_spans") -> DataFrame:
    """Adds ``result``, sorted by start and then kind as listed in PATTERNS and CLASSES.

    An entropy span that lies inside a pattern's span adds nothing and is left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    classes = F.array(*[_as_column(c, len(PATTERNS) + i) for i, c in enumerate(CLASSES)])
    spans = F.sort_array(F.concat(*[_pattern_spans(text, p, i) for i, p in enumerate(PATTERNS)],
                                  F.flatten(F.transform(classes, lambda c: _entropy_spans(text, c)))))
    of_pattern = lambda s: s["rank"] < len(PATTERNS)

    def outside(spans: Column) -> Column:
        """Patterns' spans come first among equal starts, so those before a span are all that can hold it."""
        return let(running(F.transform(spans, lambda s: F.when(of_pattern(s), s["end"]).otherwise(0)), F.lit(0), F.greatest),
                   lambda ends: F.filter(spans, lambda s, i: of_pattern(s) | (s["end"] > F.get(ends, i))))

    return docs.withColumn(result, let(spans, outside))


def redact(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replaces every secret in the text by ``mark``; columns stay as they are, null texts too."""
    text, spans = F.col(text_column), free_name(docs, "secret_spans")

    def part(blocks: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, looked up in its blocks, as a text is read from its beginning."""
        first = F.floor(start / BLOCK).cast("int")
        held = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * BLOCK + 1, end - start)

    def cut(found: Column, blocks: Column, ends: Column) -> Column:
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        kept = F.transform(found, lambda s, i: F.when(
            s["start"] >= before(i), F.concat(part(blocks, before(i), s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), part(blocks, F.element_at(ends, -1), F.length(text)))

    redacted = let(F.col(spans), lambda found: let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: let(
            running(F.transform(found, lambda s: s["end"]), F.lit(0), F.greatest), lambda ends: cut(found, blocks, ends))))
    return (with_secrets(docs, text_column, spans)
            .withColumn(text_column, F.when(F.size(spans) > 0, redacted).otherwise(text)).drop(spans))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
