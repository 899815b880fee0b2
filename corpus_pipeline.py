"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. It ignores columns outside the ``documents`` schema and
returns an empty DataFrame for empty input. Null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.cotraining import classify
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.documents import DOCUMENT_COLUMNS, WORD_PATTERN
from ledgerloom.llm.jaccard_join import find_similar_documents
from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.mixing import assign_cyclic_weights, mix_documents
from ledgerloom.llm.queries import WEIGHT_CYCLE
from ledgerloom.llm.tables import label_criteria, read_corpus_table
from ledgerloom.operators.costly import where_once
from ledgerloom.operators.grouped import first_per_key
from ledgerloom.sources import filesystem
from ledgerloom.workspace import new_temp_path, releasing_spools

STUMP_MIN_SHARE = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or abusive. Keep all if there are no labels."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    scored = classify(docs.select(*DOCUMENT_COLUMNS), labels, label_criteria())
    return scored.where("kept").select(*DOCUMENT_COLUMNS)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    A document that loses 80% of its characters, or every word, is dropped as a near-duplicate.
    Its remaining text would no longer resemble the original, so the next stage would miss it.
    """
    deduped = drop_repeated_lines(
        docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("before"))
    )
    has_enough_text = F.col("text").rlike(WORD_PATTERN) & (
        F.length("text") > STUMP_MIN_SHARE * F.col("before")
    )
    filtered = where_once(deduped, (F.col("n_dropped") == 0) | has_enough_text)
    return filtered.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Rows are also deduplicated on id and text. Rows with a null id or no words are only removed
    as exact duplicates.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clustered = find_similar_documents(docs, count_links=False)
    duplicates = clustered.where(F.col("doc_id") > F.col("component_id"))
    keyed_docs = docs.withColumn("home", F.coalesce("doc_id", F.xxhash64("text")))
    duplicate_ids = duplicates.select(F.col("doc_id").alias("loser")).distinct()
    is_duplicate = (F.col("home") == F.col("loser")) & F.col("doc_id").isNotNull()
    filtered = keyed_docs.join(duplicate_ids, is_duplicate, "anti").withColumn(
        "digest", F.sha2("text", 256)
    )
    deduped = first_per_key(
        filtered, ["home", "doc_id", "digest"], ["lang", "source", "n_chars"]
    )
    return deduped.select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return flagged.where(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document and ``epoch``, with its ``size`` in words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_documents(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Each intermediate result is deleted as soon as the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_temp_path(spark, name)
        with releasing_spools(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if previous_path:
            filesystem.delete(spark, previous_path)
        docs = spark.read.parquet(path)
        previous_path = path
    return docs
