"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, whose labels are used to train
the filters. Every stage except the last returns a subset of its input rows and preserves all columns, regardless of
their names. Empty input produces empty output, and rows with a null id get no special treatment.
"""

from pyspark.sql import DataFrame, SparkSession

from moodtide.llm import queries
from moodtide.llm.exact_dedup import drop_exact_duplicates
from moodtide.llm.jaccard_join import JaccardJoin
from moodtide.llm.packing import pack_documents
from moodtide.llm.staging import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null or empty texts and duplicate rows are kept."""
    return queries.fit_corpus_toxicity_filter(spark, sf_dir).keep_clean(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted set, including null or empty texts."""
    return queries.fit_corpus_quality_filter(spark, sf_dir, docs).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words are never clustered."""
    return JaccardJoin(docs).drop_near_duplicates()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null or empty text yields only the end token."""
    return pack_documents(docs, queries.load_word_tokenizer(queries.PACKING_END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written to the shared directory and read back."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
