"""Queries that train, evaluate and apply models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtide.models import count_models, studies
from moodtide.models.poisson import describe_poisson, fit_poisson
from moodtide.models.valences import to_lexicon, learn_valences
from moodtide.operators.agreement import evaluate_scorers
from moodtide.operators.scoring import LexiconScorer
from moodtide.operators.windows import filter_scored, window_totals
from moodtide.plans.workspace import Workspace
from moodtide.sources.tables import SnapshotTable, new_write_token
from moodtide.support.frames import materialize

TEST_FROM = datetime(2024, 2, 26, tzinfo=UTC)


def fit_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three elastic-net count models on the history and summarize them with their training errors."""
    windows = Workspace(spark, data_dir).history_windows()
    return count_models.describe_linear(windows, count_models.fit_linear(windows))


def predict_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload models trained on the history, then return predictions and residuals per archived window."""
    ws = Workspace(spark, data_dir)
    count_models.save_models(
        spark, count_models.fit_linear(ws.history_windows()), ws.place("models")
    )
    return count_models.compute_residuals(
        ws.archive_windows(), count_models.load_models(spark, ws.place("models"))
    )


def count_model_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path on the history: the selected features and error at each penalty."""
    return studies.compute_regularization_path(
        window_totals(Workspace(spark, data_dir).history().records())
    )


def evaluate_count_models(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Evaluate models trained on the archive against a mean baseline, using later days as the holdout set."""
    return studies.evaluate_holdout(
        Workspace(spark, data_dir).archive_windows(), test_from
    )


def tune_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's regularization strength and L1 ratio by cross-validation over the archive's days."""
    return studies.cross_validate(Workspace(spark, data_dir).archive_windows())


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count models' fit on the archive across candidate window lengths from ten seconds to an hour."""
    return studies.sweep_window_lengths(Workspace(spark, data_dir).archive())


def backtest_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining on the archive, comparing each day's error with a mean baseline."""
    return studies.backtest(Workspace(spark, data_dir).archive_windows())


def subject_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate count models and compute mean counts for each tracked subject."""
    ws = Workspace(spark, data_dir)
    records = ws.tracker.by_subject(filter_scored(ws.archive()), "text")
    return studies.fit_models_by_key(
        window_totals(records, keys=["subject"]), "subject"
    )


def nonnegative_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Poisson count models on the archive. Unlike the linear models, they cannot predict negative counts."""
    windows = materialize(Workspace(spark, data_dir).archive_windows())
    return describe_poisson(windows, fit_poisson(windows))


def forecast_next_window(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Forecast each window's class counts from the previous three windows, without using its own posts."""
    return studies.forecast(Workspace(spark, data_dir).archive_windows(), test_from)


def learn_token_valences(
    spark: SparkSession, data_dir: str, lexicon_dir: str | None = None
) -> DataFrame:
    """Learn token valences from the archive's stored scores and write them to a lexicon table."""
    ws = Workspace(spark, data_dir)
    valences = learn_valences(ws.archive())
    SnapshotTable(spark, lexicon_dir or ws.place("lexicon")).replace(
        to_lexicon(valences), new_write_token()
    )
    return valences


def learned_lexicon_accuracy(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Evaluate the provided lexicon and one learned from earlier posts against the stored scores of later posts."""
    ws = Workspace(spark, data_dir)
    posts = ws.archive()
    is_test = col("timestamp") >= test_from
    learned_scorer = LexiconScorer(to_lexicon(learn_valences(posts.filter(~is_test))))
    return evaluate_scorers(
        posts.filter(is_test), {"given": ws.scorer, "learned": learned_scorer}
    )
