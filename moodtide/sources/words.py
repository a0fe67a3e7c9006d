"""Lookup tables used by the collectors: the lexicon, the modifier words and the tracked phrases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from moodtide.functions.sentiment import to_tenths
from moodtide.sources.tables import SnapshotTable
from moodtide.support.files import read_table
from moodtide.support.folder import escape_glob
from moodtide.support.frames import create_small_df

LEXICON_SCHEMA = "token STRING, valence_tenths INT"
MODIFIER_SCHEMA = "word STRING, kind STRING"
PHRASE_SCHEMA = "phrase_id BIGINT, subject STRING, phrase STRING"

_TEXT_SUFFIXES = (".txt", ".tsv")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from Parquet, a snapshot table of learned valences, or a text file in the usual published format.

    Each line of a text file contains a token, a tab and a valence such as -1.5; additional fields are ignored.
    Duplicate tokens get the mean of their valences.
    """
    if path.endswith(_TEXT_SUFFIXES):
        entries = spark.read.csv(
            escape_glob(path), "token STRING, valence DOUBLE", sep="\t", quote=""
        )
        return (
            entries.dropna()
            .groupBy("token")
            .agg(to_tenths(avg("valence")).alias("valence_tenths"))
        )
    snapshot_table = SnapshotTable(spark, path)
    is_snapshot = not snapshot_table.folder.is_file() and snapshot_table.exists()
    return (
        snapshot_table.read()
        if is_snapshot
        else read_table(spark, path, LEXICON_SCHEMA)
    )


def read_modifiers(spark: SparkSession, path: str) -> DataFrame:
    """Read modifier words from Parquet. ``kind`` is 'negator', 'booster' or 'dampener'."""
    return read_table(spark, path, MODIFIER_SCHEMA)


def read_phrases(spark: SparkSession, path: str) -> DataFrame:
    """Read tracked phrases and their subjects from Parquet."""
    return read_table(spark, path, PHRASE_SCHEMA)


def phrases_from_list(spark: SparkSession, phrases: Sequence[str]) -> DataFrame:
    """Create a DataFrame of tracked phrases from a list, using each phrase as its own subject."""
    rows = (
        {"phrase_id": phrase_id, "subject": phrase, "phrase": phrase}
        for phrase_id, phrase in enumerate(phrases, 1)
    )
    return create_small_df(spark, rows, PHRASE_SCHEMA)
