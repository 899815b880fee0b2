"""Predefined reports that run each corpus operator on its full input table in a folder."""

import warnings
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chat import format_conversations
from ledgerloom.llm.chat_digests import digest_conversations
from ledgerloom.llm.collocations import find_collocations
from ledgerloom.llm.cotraining import classify
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.documents import normalize_whitespace, clean_text, word_count
from ledgerloom.llm.embedding_dedup import find_similar_vectors
from ledgerloom.llm.host_rules import apply_host_rules
from ledgerloom.llm.jaccard_join import find_similar_documents
from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.mixing import assign_cyclic_weights, plan_mix
from ledgerloom.llm.pii import replace_personal_data
from ledgerloom.llm.resampling import score_documents
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.tables import label_criteria, read_corpus_table
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.vocabulary import load_tokenizer
from ledgerloom.operators.costly import spread
from ledgerloom.sources.tables import table_path
from ledgerloom.workspace import spooled

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
WEIGHT_CYCLE = (5, 2, 1)

SURROGATE_KEY_SETTING = "spark.ledgerloom.surrogateSecret"
# Anyone who knows the key can test guesses against surrogates. This default is for demos only.
PUBLIC_SURROGATE_KEY = "not a secret"


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(column: str) -> Column:
    return F.size(column).cast("bigint")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and civility probabilities, and whether it is kept."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = classify(docs, labels, label_criteria())
    return scored.select("doc_id", "kept", "quality_score", "civility_score")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations for fine-tuning and hash the content decoded from the tokens."""
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    return digest_conversations(format_conversations(turns, tokenizer), tokenizer)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_positions").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = _read_texts(spark, folder)
    return find_similar_documents(
        docs, shingle_words=3, threshold=Fraction(9, 10), count_links=False
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each text with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    if secret_key == PUBLIC_SURROGATE_KEY:
        warnings.warn(
            f"The surrogates' key is public. Set {SURROGATE_KEY_SETTING}.", stacklevel=2
        )
    replaced = replace_personal_data(_read_texts(spark, folder), secret_key.encode())
    return replaced.select(
        "doc_id", "text", _array_size("replaced").alias("n_replaced")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and the rule results for the document and its source."""
    return apply_host_rules(read_corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed by 20-gram deduplication and hash the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, folder))
    remaining_text = normalize_whitespace(F.col("text"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines duplicated from earlier documents and hash the remaining text."""
    deduplicated = drop_repeated_lines(_read_texts(spark, folder))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context."""
    token_counts = count_tokens(
        _read_texts(spark, folder), load_tokenizer(TOKENIZER_FILE)
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, folder, "documents")
    doc_sizes = spooled(
        spread(docs).select("doc_id", "source", word_count(clean_text()).alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes, WEIGHT_CYCLE))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings at a cosine threshold of 0.9 and mark one to keep per cluster."""
    return find_similar_vectors(spark.read.parquet(table_path(folder, "embeddings")))


def firmest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the counts used to score them."""
    collocations = find_collocations(read_corpus_table(spark, folder, "documents"))
    return collocations.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def likeness_to_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the sampled 5%."""
    scored = score_documents(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
