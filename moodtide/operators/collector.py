"""Convert raw statuses to scored records: filter them, then extract, clean and score their text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodtide.functions.status import (
    ENGLISH,
    body,
    is_extended,
    is_in_language,
    is_original,
)
from moodtide.functions.text import normalize_whitespace, remove_links
from moodtide.operators.scoring import Scorer
from moodtide.operators.tracking import Tracker


def filter_original_posts(
    statuses: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Return statuses in the given languages, excluding reposts, with their ``timestamp`` and untruncated ``body``."""
    return statuses.filter(is_in_language(languages) & is_original()).select(
        "status_id",
        "user_id",
        col("created_at").alias("timestamp"),
        body().alias("body"),
        is_extended().alias("is_extended"),
    )


def clean_and_score(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace ``body`` with the cleaned ``text`` and its ``sentiment``.

    Whitespace does not affect scores, so it is normalized after scoring and jobs that drop the text skip that cost.
    """
    without_links = posts.withColumn("text", remove_links(col("body"))).drop("body")
    return scorer.score(without_links, "text").withColumn(
        "text", normalize_whitespace("text")
    )


@dataclass(frozen=True)
class Collector:
    """Filters statuses by language and tracked phrase, and scores the matching original posts."""

    tracker: Tracker
    scorer: Scorer
    languages: Sequence[str] = ENGLISH

    def screen(self, statuses: DataFrame) -> DataFrame:
        """Apply the cheap language and repost filters. On a stream, filters and projection push down to the file scan."""
        return filter_original_posts(statuses, self.languages)

    def records(self, posts: DataFrame) -> DataFrame:
        """Return a scored record for each prefiltered post that matches a tracked phrase."""
        return clean_and_score(self.tracker.keep(posts, "body"), self.scorer)

    def subject_records(self, posts: DataFrame) -> DataFrame:
        """Return a scored record for each prefiltered post and matching ``subject``."""
        return clean_and_score(self.tracker.by_subject(posts, "body"), self.scorer)
