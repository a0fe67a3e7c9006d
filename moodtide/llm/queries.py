"""Named corpus queries. Each takes a SparkSession and the directory of ``documents``, ``labels`` and ``pages``."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from moodtide.llm import n_best
from moodtide.llm.exact_dedup import find_exact_duplicates, normalised_text
from moodtide.llm.html_extraction import (
    ArticleExtractor,
    load_example_pages,
    extract_labelled_blocks,
)
from moodtide.llm.jaccard_join import JaccardJoin
from moodtide.llm.labels import is_held_out, sample_labelled_texts
from moodtide.llm.licenses import scan_licenses
from moodtide.llm.packing import pack_documents
from moodtide.llm.quality import QualityFilter
from moodtide.llm.token_counts import count_tokens
from moodtide.llm.token_files import TokenStore
from moodtide.llm.token_ids import DocumentTokenizer, resolve_tokenizer_path
from moodtide.llm.toxicity import ToxicityFilter
from moodtide.support.folder import escape_glob, create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FILE_END_ID = 2
PACKING_END_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def fit_corpus_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Fit a toxicity filter on the corpus labels, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityFilter().fit(read_corpus_table(spark, data_dir), labels)


def fit_corpus_quality_filter(
    spark: SparkSession, data_dir: str, raw: DataFrame
) -> QualityFilter:
    """Fit a quality filter for ``raw``, trusting documents labelled high quality outside the 20% holdout set."""
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out() & (col("quality") == 1)
    )
    return QualityFilter.fit(
        sample_labelled_texts(
            read_corpus_table(spark, data_dir), positive_labels, "quality"
        ),
        raw,
    )


def load_word_tokenizer(
    end_id: int, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the tokenizer used for token files and training sequences."""
    return DocumentTokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), predicted label and holdout flag."""
    scores = fit_corpus_toxicity_filter(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_matches",
        "n_words",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license texts and notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location, length and checksum."""
    token_store = TokenStore(spark, create_scratch_folder(spark) / "tokens")
    token_store.write(
        read_corpus_table(spark, data_dir),
        load_word_tokenizer(FILE_END_ID, tokenizer_dir),
    )
    return token_store.read(zlib.crc32, "ids_crc32 BIGINT")


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule counts, its likelihood ratio, and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir)
    return fit_corpus_quality_filter(spark, data_dir, docs).judge(docs)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extractor = ArticleExtractor.fit(extract_labelled_blocks(load_example_pages(spark)))
    return extractor.extract(read_corpus_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir)).components()


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation."""
    return count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each document chunk."""
    return pack_documents(
        read_corpus_table(spark, data_dir),
        load_word_tokenizer(PACKING_END_ID, tokenizer_dir),
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four most likely segmentations, and whether the best round-trips to the original text."""
    return n_best.encode(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy and text digest of its exact duplicate group, ignoring whitespace."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir),
        [sha2(normalised_text(), 256).alias("text_sha256")],
    )
