"""Extract collocations: strongly associated word sequences such as names, idioms or boilerplate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ngrams import NgramCounts, count_ngrams
from skyledger.llm.ranks import top_per_group
from skyledger.operators.joins import lookup, same


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    per_language: int = 2000,
) -> DataFrame:
    """Return each language's top phrases of 2 to `max_words` words seen at least `min_count` times.

    See `count_ngrams` for tokenization and the handling of nulls, duplicate rows, very long texts
    and empty input. See `rank_collocations` for scoring and selection.
    """
    return rank_collocations(
        count_ngrams(docs, min_count, max_words), nested_percent, per_language
    )


def rank_collocations(
    counts: NgramCounts, nested_percent: int = 80, per_language: int = 2000
) -> DataFrame:
    """Return the top phrases per language as `lang, rank, phrase, a, l, r, n, score`.

    A phrase that occurs `a` times is split into two parts, which occur `l` and `r` times among the
    `n` words of its language. Its `score` is their Dice coefficient in millionths, rounded down, at
    the lowest-scoring split (the first one on ties). A phrase is dropped if a longer phrase that
    contains it accounts for at least `nested_percent` of its occurrences. Ranking ties are broken
    by descending `a`, then by phrase in byte order.
    """
    ngram_counts = counts.phrases
    candidates = ngram_counts.where("contains(phrase, ' ')").select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    scored = _score_weakest_split(
        _drop_nested_phrases(candidates, nested_percent), ngram_counts
    )
    sort_keys = [-F.col("score"), -F.col("a"), F.col("phrase")]
    ranked = top_per_group(scored, "lang", sort_keys, per_language).join(
        counts.totals, "lang"
    )
    return ranked.selectExpr(
        "lang", "bigint(rank)", "phrase", "a", "l", "r", "words AS n", "score"
    )


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    n_words = F.size("words")
    subphrases = (
        candidates.where(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), n_words - F.col("length") + 1))
        )
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    not_nested = F.col("longer").isNull() | (
        _to_decimal("longer") * 100 < _to_decimal("a") * percent
    )
    return (
        lookup(candidates, subphrases, same("lang", "phrase"))
        .where(not_nested)
        .drop("longer")
    )


def _score_weakest_split(candidates: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Score each phrase by its minimum Dice coefficient over all two-way splits.

    Every subphrase of a frequent phrase is also frequent, so the count lookups always match.
    """
    n_words, split_at = F.size("words"), F.col("cut")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    for side, part in {
        "l": _part(F.lit(1), split_at),
        "r": _part(split_at + 1, n_words - split_at),
    }.items():
        join_keys = {"lang": F.col("lang"), "phrase": part}
        splits = lookup(
            splits, ngram_counts.withColumnRenamed("count", side), join_keys
        )
    score = F.call_function(
        "div", _to_decimal("a") * 2_000_000, _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    phrases = splits.groupBy("lang", "phrase", "a").agg(weakest_split)
    return phrases.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _to_decimal(count_column: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return F.col(count_column).cast("decimal(20, 0)")
