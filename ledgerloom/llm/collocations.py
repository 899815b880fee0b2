"""Extract the top collocations for each language, ranked by Dice coefficient."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import clean_text
from ledgerloom.llm.frequent_phrases import (
    DEFAULT_SEARCH_CONFIG,
    PhraseSearchConfig,
    mine_phrases,
)
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import lookup, top_n
from ledgerloom.workspace import spooled

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000

_SCORES_PER_BAND = 100
_PHRASE_KEYS = ["phrase", "lang"]


def find_collocations(
    docs_df: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_threshold: Fraction = Fraction(80, 100),
    limit: int = 2000,
    search_config: PhraseSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the top ``limit`` phrases of 2 to ``max_words`` words per ``lang``, with ``rank``.

    Text is lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and then into
    words at spaces and tabs. A candidate is a ``phrase`` within one segment whose ``frequency`` in
    its language is at least ``min_count``; ``n_words`` is that language's total word count. The
    ``score`` is the minimum Dice coefficient, in millionths, over all two-way splits of the phrase.
    ``left_frequency`` and ``right_frequency`` count the two sides of the lowest-scoring split, using
    the first split on ties. A candidate is dropped if a longer candidate containing it accounts for
    at least ``subsumption_threshold`` of its occurrences. Ranking ties are broken by frequency and
    then by the phrase's byte order.

    A null language becomes 'und' and null text is treated as empty. Text is never truncated, and
    rows are not deduplicated. Ids and other columns are ignored. Empty input yields empty output.
    """
    lang = F.when(F.isnull("lang"), UNKNOWN_LANGUAGE).otherwise(clean_text("lang"))
    texts_df = spread(docs_df.select(lang.alias("lang"), clean_text().alias("text")))
    mined = mine_phrases(texts_df, min_count, max_words, search_config)
    scored_df = _filter_top_score_bands(
        spooled(score_phrases(mined.phrases, subsumption_threshold)), limit
    )
    top_df = top_n(
        scored_df, ["lang"], [F.desc("score"), F.desc("frequency"), "phrase"], limit
    )
    count_cols = (
        "frequency",
        "left_frequency",
        "right_frequency",
        F.col("n").alias("n_words"),
    )
    return top_df.join(mined.totals, "lang").select(
        "lang", "rank", "phrase", *count_cols, "score"
    )


def score_phrases(phrases_df: DataFrame, subsumption_threshold: Fraction) -> DataFrame:
    """Drop subsumed candidates and score the rest by their minimum Dice coefficient over splits.

    Every subphrase of a frequent phrase is also frequent, so ``phrases_df`` has all required counts.
    """
    candidates_df = phrases_df.where("n_words > 1")
    splits_df = _drop_subsumed_phrases(
        candidates_df, Fraction(subsumption_threshold).limit_denominator(10**6)
    )
    splits_df = splits_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for side, n_words in (
        ("left", F.col("cut")),
        ("right", F.col("cut") - F.col("n_words")),
    ):
        subphrases_df = phrases_df.select("phrase", "lang", "frequency")
        subphrases_df = subphrases_df.toDF("part", "lang", f"{side}_frequency")
        splits_df = lookup(
            splits_df.withColumn("part", _phrase_prefix_or_suffix(n_words)),
            subphrases_df,
            ["part", "lang"],
        )

    frequency_sum = _to_exact_decimal("left_frequency") + _to_exact_decimal(
        "right_frequency"
    )
    score = F.call_function(
        "div", _to_exact_decimal("frequency") * (2 * MAX_SCORE), frequency_sum
    ).alias("score")
    min_split = F.min(
        F.struct(score, "cut", "left_frequency", "right_frequency")
    ).alias("weakest")
    scored_df = splits_df.groupBy(*_PHRASE_KEYS, "frequency").agg(min_split)
    return scored_df.select(*_PHRASE_KEYS, "frequency", "weakest.*").drop("cut")


def _filter_top_score_bands(scored_df: DataFrame, limit: int) -> DataFrame:
    """Keep only the highest score bands needed to cover the top ``limit`` rows per language."""
    banded_df = scored_df.withColumn("band", F.floor(F.col("score") / _SCORES_PER_BAND))
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    bands_df = (
        banded_df.groupBy("band", "lang")
        .count()
        .withColumn("n_above", running_count - F.col("count"))
    )
    return lookup(
        banded_df, bands_df.where(F.col("n_above") < limit), ["band", "lang"], "semi"
    )


def _drop_subsumed_phrases(candidates_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop phrases that have at least ``threshold`` of their occurrences in one longer candidate.

    Frequency never increases as a phrase grows, so only candidates one word longer are checked.
    """
    subphrase_length = F.col("n_words") - 1
    subphrase = F.explode(
        F.array(
            _phrase_prefix_or_suffix(subphrase_length),
            _phrase_prefix_or_suffix(-subphrase_length),
        )
    )
    superphrase_counts_df = (
        candidates_df.select(subphrase.alias("phrase"), "lang", "frequency")
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("frequency").alias("around"))
    )
    is_below_threshold = (
        _to_exact_decimal("around") * threshold.denominator
        < _to_exact_decimal("frequency") * threshold.numerator
    )
    joined_df = candidates_df.join(superphrase_counts_df, _PHRASE_KEYS, "left")
    return joined_df.where(F.isnull("around") | is_below_threshold).drop("around")


def _phrase_prefix_or_suffix(n_words: Column) -> Column:
    """Return the first ``n_words`` words of the phrase, or the last ``-n_words`` if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _to_exact_decimal(col_name: str) -> Column:
    """Cast a count column to decimal to avoid 64-bit overflow in multiplication."""
    return F.col(col_name).cast("decimal(20,0)")
