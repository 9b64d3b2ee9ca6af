"""Document quality: fixed rules, and a log-likelihood ratio of hashed word n-grams.

Two multinomials over hashed words and word pairs are counted: one over all
documents, one over a trusted target set.  A document's score is the mean, per
n-gram, of log p_target - log p_raw; documents below a threshold are rejected.
Counts and scores cover whole texts, and every step is a DataFrame operation.

The threshold follows from labelled documents that the model did not see: a
quarter of the trusted ones, chosen by id hash, is scored by a model of the other
three quarters.  It lies halfway between their lowest percent and the highest
twentieth of the documents known to be poor.  The verdicts then come from a model of
all trusted documents.

Null and blank texts have no words, score 0 and fail the rules.  Repeated rows
get equal verdicts.  An empty table gives an empty result; without trusted
documents only the fixed rules reject anything.  Every input column is kept, but
for one with the name of the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.words import let, without_spaces, words
from docweave.session import new_folder

# Hash buckets per square root of the corpus's characters: the model grows with the corpus,
# but slowly enough to be sent to every task (40 million buckets for 100 TB of text).
BUCKETS_PER_ROOT = 4
MIN_BUCKETS = 1 << 12
# Neighbouring buckets that are gathered as one row.
SLICE = 1 << 12
# Added to each bucket's count, so that unseen n-grams keep a probability.
SMOOTHING = 1.0
# Labelled documents of a kind that are used at most, about; with more, an id hash chooses among them.
LABELLED_ROWS = 1_000_000
# One in so many trusted documents is left out of the first model and sets the threshold.
HELD_OUT = 4
TRUSTED_PERCENTILE = 0.01
POOR_PERCENTILE = 0.95
MIN_WORDS = 50
REPEAT_PERCENT = 50


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _ngrams(texts: DataFrame) -> DataFrame:
    """``trusted, ngram``: a hash for each word and each pair of neighbours of ``trusted, words``."""
    # Each word with the next one; the last word has none and gives no pair.
    neighbours = F.arrays_zip("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))).alias("next"))
    return (texts.select("trusted", F.explode(neighbours).alias("w"))
            .select("trusted", F.xxhash64("w.words").alias("word"),
                    F.when(F.col("w.next").isNotNull(), F.xxhash64("w.next")).alias("next"))
            .select("trusted", F.explode(F.array(
                "word", F.when(F.col("next").isNotNull(), F.xxhash64("word", "next")))).alias("ngram"))
            .where("ngram IS NOT NULL"))


def _labelled(ids: DataFrame, id_column: str) -> DataFrame:
    """``labelled, draw``: about LABELLED_ROWS different ids at most, with a hash to deal them by."""
    different = ids.select(F.col(id_column).alias("labelled")).dropna().distinct().withColumn(
        "draw", F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)))
    share = min(1.0, LABELLED_ROWS / max(1, different.count()))
    return F.broadcast(different.where(F.col("draw") < int(share * (1 << 30))))


def write_models(docs: DataFrame, trusted: DataFrame, path: str, id_column: str, text_column: str) -> None:
    """Writes two models as one row each: ``part`` is 0 for the trusted documents not held out, 1 for all.

    log p_target - log p_raw of a bucket is its place in ``ratios array<float>`` plus ``offset``.
    """
    characters = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    buckets = max(MIN_BUCKETS, int(BUCKETS_PER_ROOT * math.sqrt(characters)))
    marked = (docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
              .join(trusted, F.col("id") == F.col("labelled"), "left")
              .select(F.when(F.col("draw").isNull(), 0).when(F.col("draw") % HELD_OUT == 0, 1).otherwise(2).alias("trusted"),
                      "words"))
    found = _ngrams(marked).select(F.pmod("ngram", F.lit(buckets)).alias("bucket"), F.lit(1).alias("raw"),
                                   (F.col("trusted") == 2).cast("int").alias("fitted"),
                                   (F.col("trusted") > 0).cast("int").alias("target"))
    # Buckets without n-grams count too.
    none = F.lit(0)
    every = docs.sparkSession.range(buckets).select(
        F.col("id").alias("bucket"), none.alias("raw"), none.alias("fitted"), none.alias("target"))
    ratio = lambda target: F.transform("n", lambda b: (
        F.log(b[target] + SMOOTHING) - F.log(b["raw"] + SMOOTHING)).cast("float"))
    slices = (found.union(every).groupBy("bucket")
              .agg(*[F.sum(c).alias(c) for c in ("raw", "fitted", "target")])
              .groupBy(F.floor(F.col("bucket") / SLICE).alias("slice"))
              .agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "fitted", "target"))).alias("n"),
                   *[F.sum(c).alias(c) for c in ("raw", "fitted", "target")])
              .select("slice", "raw", F.explode(F.array(
                  F.struct(F.lit(0).alias("part"), F.col("fitted").alias("target"), ratio("fitted").alias("ratios")),
                  F.struct(F.lit(1).alias("part"), F.col("target").alias("target"), ratio("target").alias("ratios")))).alias("m"))
              .select("slice", "raw", "m.*"))
    # The logarithms of the totals are the same for all buckets and are added at the end.
    (slices.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("slice", "ratios"))).alias("s"),
                                F.sum("raw").alias("raw"), F.sum("target").alias("target"))
     .select("part", F.flatten("s.ratios").alias("ratios"),
             (F.log(F.col("raw") + SMOOTHING * buckets) - F.log(F.col("target") + SMOOTHING * buckets)).alias("offset"))
     .write.parquet(path))


def _repeat_words(grams: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hashes.
    """
    keyed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    # The windows that equal a neighbour in sorted order, by place in the text.
    starts = let(keyed, lambda windows: F.sort_array(F.array_compact(F.transform(windows, lambda x, i: F.when(
        F.coalesce(x["g"] == F.get(windows, i - 1)["g"], F.lit(False))
        | F.coalesce(x["g"] == F.get(windows, i + 1)["g"], F.lit(False)), x["i"])))))
    covered = let(starts, lambda at: F.transform(
        at, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - s, F.lit(3)))))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long")


def _threshold(docs: DataFrame, trusted: DataFrame, poor: DataFrame | None, model: Column, id_column: str,
               text_column: str) -> float:
    """The least score of a good document, from labelled documents that ``model`` did not see."""
    held = trusted.where(F.col("draw") % HELD_OUT == 0).select("labelled", F.lit(True).alias("good"))
    known = held if poor is None else held.union(poor.select("labelled", F.lit(False)))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(known), F.col("id") == F.col("labelled")).select("good", "text"))
    scored = _measured(texts, "text", model, -math.inf, "m")
    # A filter on the verdict would be pushed below the join and judge every document.
    of = lambda good, share: F.percentile(
        F.when((F.col("good") == good) & ~F.col("m.failed"), F.col("m.score")), F.lit(share))
    low, middle, high = scored.agg(of(True, TRUSTED_PERCENTILE), of(True, 0.5), of(False, POOR_PERCENTILE)).first()
    if low is None:
        return -math.inf
    # Without known poor documents, as far below the lowest percent as that is below the middle.
    return (low + high) / 2 if high is not None else 2 * low - middle


def with_quality(docs: DataFrame, trusted_ids: DataFrame, poor_ids: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text", result: str = "quality") -> DataFrame:
    """Adds ``result``, a struct of the rules' counts, the score and the verdicts, to every document.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    score, failed`` (the fixed rules) and ``kept``.  ``trusted_ids`` and ``poor_ids`` have the
    id column.  The model is written first, under the shared folder.
    """
    spark, path = docs.sparkSession, new_folder(docs.sparkSession, "quality")
    trusted = _labelled(trusted_ids, id_column)
    write_models(docs, trusted, path, id_column, text_column)
    model = lambda part: spark.read.parquet(path).where(F.col("part") == part).select(F.struct("ratios", "offset")).scalar()
    poor = None if poor_ids is None else _labelled(poor_ids, id_column)
    threshold = _threshold(docs, trusted, poor, model(0), id_column, text_column)
    return _measured(docs, text_column, model(1), threshold, result)


def _measured(docs: DataFrame, text_column: str, model: Column, threshold: float, result: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))

    def score(hashes: Column, model: Column) -> Column:
        """The mean weight of the words and of the pairs of neighbouring words."""
        def mean(ratios: Column, buckets: Column) -> Column:
            ratio = lambda h: F.get(ratios, F.pmod(h, buckets).cast("int")).cast("double")
            per_word = F.transform(hashes, lambda h, i: ratio(h) + F.when(
                i + 1 < F.size(hashes), ratio(F.xxhash64(h, F.get(hashes, i + 1)))).otherwise(0.0))
            return F.aggregate(per_word, F.lit(0.0), lambda total, w: total + w) / (2 * F.size(hashes) - 1)

        return F.when(F.size(hashes) > 0, let(model["ratios"], lambda r: let(
            F.size(r), lambda n: mean(r, n))) + model["offset"]).otherwise(0.0)

    def repeats(hashes: Column) -> Column:
        grams = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return let(F.slice(grams, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))), lambda g: F.when(
            F.size(F.array_distinct(g)) < F.size(g), _repeat_words(g)).otherwise(F.lit(0).cast("long")))

    def measures(hashes: Column, model: Column) -> Column:
        return F.struct(F.size(hashes).cast("long").alias("n_words"), repeats(hashes).alias("n_repeat_words"),
                        score(hashes, model).alias("score"))

    def verdicts(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > REPEAT_PERCENT * m["n_words"])
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
        return F.struct(
            m["n_words"].alias("n_words"),
            F.length(without_spaces(text)).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"), m["score"].alias("score"), failed.alias("failed"),
            (~failed & (m["score"] >= F.lit(threshold))).alias("kept"))

    # One expression, in which each step is computed once wherever the optimizer moves it.  It names
    # the model's column once, so that the optimizer puts the model in place and copies it to no row.
    return docs.withColumn(result, model).withColumn(result, let(F.col(result), lambda m: let(
        let(word_hashes(F.col(text_column)), lambda hashes: measures(hashes, m)), verdicts)))
