"""Scorer agreement metrics. Baselines and models are only valid if live and historical posts are scored consistently."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)

from moodtide.functions.sentiment import classify
from moodtide.operators.scoring import Scorer


def _add_scorer_columns(posts: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Add one score column per scorer, named after its key in ``scorers``."""
    for name, scorer in scorers.items():
        posts = scorer.score(posts, "text").withColumnRenamed("sentiment", name)
    return posts


def count_class_transitions(
    posts: DataFrame, old_scorer: Scorer, new_scorer: Scorer
) -> DataFrame:
    """Return the post count and mean score change for each (old class, new class) pair when switching scorers."""
    scored_posts = _add_scorer_columns(
        posts.select("text").dropna(), {"old": old_scorer, "new": new_scorer}
    )
    class_cols = [classify(col(name)).alias(f"{name}_class") for name in ("old", "new")]
    return scored_posts.groupBy(*class_cols).agg(
        count("*").alias("posts"), expr("avg(new - old) AS avg_shift")
    )


def evaluate_scorers(records: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Compute each scorer's class agreement rate and RMSE against the stored sentiment scores."""
    posts = records.select("text", col("sentiment").alias("stored")).dropna()
    stored_score = col("stored")
    metrics = [
        struct(
            lit(name).alias("scorer"),
            count("*").alias("posts"),
            avg((classify(col(name)) == classify(stored_score)).cast("int")).alias(
                "class_agreement"
            ),
            sqrt(avg((col(name) - stored_score) ** 2)).alias("rmse"),
        )
        for name in scorers
    ]
    return (
        _add_scorer_columns(posts, scorers)
        .agg(array(*metrics).alias("rows"))
        .select(inline("rows"))
    )
