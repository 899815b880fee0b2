"""Document-level quality rules and host-level filtering by failure rate."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, Ragged, map_slices
from ledgerloom.llm.documents import WORD_PATTERN, select_texts
from ledgerloom.llm.words import TokenizedTexts
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import spooled

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

_METRICS_SCHEMA = (
    "doc_id BIGINT, host STRING, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, "
    "n_dup_lines BIGINT, n_repeat_words BIGINT"
)
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates: its mean and its effective sample size in documents."""

    mean: float
    strength: float


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each ``doc_id`` with its quality metrics, ``base_failed``, host results and ``kept``.

    A document fails if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them belong to trigrams repeated within it. A host fails if its
    smoothed failure rate (see ``compute_host_failure_rates``) exceeds ``max_host_failure_rate``, in
    which case all of its documents are rejected. ``host`` is a column, e.g. ``extract_domain("url")``.

    Null text has zero words. Rows with a null host get a null ``host_failure_rate`` and are subject
    only to the document-level rules. Every row is returned and counted, including duplicates, and
    texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    checked_docs = spooled(compute_quality_metrics(docs, host)).withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )
    rates = compute_host_failure_rates(checked_docs).select("host", "host_failure_rate")
    host_failed = F.coalesce(
        F.col("host_failure_rate") > max_host_failure_rate, F.lit(False)
    )
    return lookup(checked_docs, rates, ["host"]).select(
        *checked_docs.drop("host").columns,
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        "host",
        "host_failure_rate",
        host_failed.alias("host_failed"),
    )


def extract_domain(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname without the ``www.`` prefix, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_quality_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    """Count words, word characters, symbols, duplicate lines and repeated words per document."""
    host = F.col(host) if isinstance(host, str) else host
    texts = select_texts(spread(docs), host.cast("string").alias("host"))
    return map_slices(texts, _compute_batch_metrics, _METRICS_SCHEMA)


def _compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    text_bytes = Ragged(words.data, np.diff(words.text_starts))
    return {
        "doc_id": batch["doc_id"],
        "host": batch["host"],
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": text_bytes.where(is_symbol[words.data]).sizes,
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": words.total(words.repeated(REPEAT_NGRAM_SIZE)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    codes = Ragged(
        lines.dictionary_encode().indices.to_numpy(), split.value_lengths().to_numpy()
    )
    non_blank = codes.where(
        pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(zero_copy_only=False)
    )
    return non_blank.sizes - non_blank.distinct().sizes


def compute_host_failure_rates(checked_docs: DataFrame) -> DataFrame:
    """Compute ``n_documents``, ``n_failed`` and a smoothed ``host_failure_rate`` per ``host``.

    The rate is the posterior mean under a beta prior fitted to all hosts. Large hosts stay close to
    their observed rate, while hosts with few documents shrink toward the corpus-wide mean.
    """
    host_counts = spooled(
        checked_docs.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if("base_failed").alias("n_failed"),
        )
    )
    mean, strength = fit_prior(host_counts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    return host_counts.withColumn("host_failure_rate", rate)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to host rates by the method of moments, correcting for sampling variance.

    Hosts are weighted equally so that the largest cannot dominate. Falls back to a weak prior when
    hosts are too few or too small to estimate the between-host variance.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    )
    mean, variance, mean_inverse_size = moments.first()
    if variance is None or not 0 < mean < 1 or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, _WEAKEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1
    return BetaPrior(mean, max(strength, _WEAKEST_PRIOR))
