"""Labelled training examples for the model-based filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from moodtide.llm.staging import store

MAX_EXAMPLES = 200_000
_NUM_FOLDS = 5
_SAMPLING_BUCKETS = 1 << 40


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% held out for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for at most ``max_examples`` labelled ids, sampled by id hash.

    The limit allows the labels to be broadcast, which avoids shuffling the text. Null ids and labels are ignored, and
    an id with conflicting labels is treated as positive.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") == 1).alias("label")
    ).dropna()
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    # Prefilter to twice the required fraction so that the final top-k has few rows to merge.
    candidates = valid_labels.filter(
        bucket < 2 * max_examples / max(valid_labels.count(), 1) * _SAMPLING_BUCKETS
    )
    sampled = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(store(sampled)), "doc_id")
        .select("text", "label")
    )
