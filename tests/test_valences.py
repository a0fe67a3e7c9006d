"""Tests for learned valences against the closed-form ridge regression solution."""

import re
from collections import Counter

import numpy as np
import pytest

from moodtide.models.valences import learn_valences
from moodtide.plans import learning
from moodtide.sources.dataset import Dataset
from moodtide.sources.words import read_lexicon
from tests.brute_force import rmse
from tests.helpers import collect_rows


def _bag_of_words(post: dict) -> Counter:
    return Counter(re.findall("[a-z]+", post["text"].lower()))


class ReferenceRidge:
    """Reference ridge regression on a dense matrix. ``best`` maps each token to its optimal valence."""

    def __init__(self, posts: list[dict]):
        non_null_posts = [
            post for post in posts if None not in (post["text"], post["sentiment"])
        ]
        train_posts = [post for post in non_null_posts if abs(post["sentiment"]) < 1]
        bags = [_bag_of_words(post) for post in train_posts]
        scores = np.array([post["sentiment"] for post in train_posts])
        self.posts = {
            token: n
            for token, n in Counter(token for bag in bags for token in bag).items()
            if n >= 5
        }
        self.x = np.array(
            [[bag[token] for token in self.posts] for bag in bags], dtype=float
        )
        self.y = scores * np.sqrt(15 / (1 - scores**2))
        solution = np.linalg.solve(
            self.x.T @ self.x + np.eye(len(self.posts)), self.x.T @ self.y
        )
        self.best = dict(zip(self.posts, solution))


def _assert_near_minimum(valence_rows: list[dict], posts: list[dict]) -> None:
    ridge = ReferenceRidge(posts)
    assert {row["token"]: row["posts"] for row in valence_rows} == ridge.posts
    assert {row["token"]: row["valence"] for row in valence_rows} == pytest.approx(
        ridge.best, abs=5e-4
    )


def test_valences_converge_and_are_saved_as_lexicon(spark, data_dir, tmp_path):
    valence_rows = collect_rows(
        learning.learn_token_valences(spark, data_dir, str(tmp_path))
    )
    _assert_near_minimum(valence_rows, collect_rows(Dataset(spark, data_dir).archive()))
    lexicon = {
        row["token"]: row["valence_tenths"]
        for row in collect_rows(read_lexicon(spark, str(tmp_path)))
    }
    assert lexicon == {row["token"]: round(row["valence"] * 10) for row in valence_rows}


def test_table_solver_converges_when_vocabulary_exceeds_vector_limit(
    spark, awkward_dir
):
    archive = Dataset(spark, awkward_dir).archive()
    _assert_near_minimum(
        collect_rows(learn_valences(archive, vector_limit=0, posts_per_key=50)),
        collect_rows(archive),
    )


@pytest.mark.parametrize("text", ["same words", "same same", "12345"])
def test_valences_converge_on_identical_posts(spark, text):
    posts = spark.range(6).selectExpr(
        "id AS record_id", f"'{text}' AS text", "0.5D AS sentiment"
    )
    _assert_near_minimum(collect_rows(learn_valences(posts)), collect_rows(posts))


def test_accuracy_is_evaluated_on_held_out_posts(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    posts = collect_rows(dataset.archive().dropna())
    test_posts = [post for post in posts if post["timestamp"] >= learning.TEST_FROM]
    reference_valences = ReferenceRidge(
        [post for post in posts if post["timestamp"] < learning.TEST_FROM]
    ).best
    lexicons = {
        "given": {
            row["token"]: row["valence_tenths"] / 10
            for row in collect_rows(dataset.lexicon())
        },
        "learned": {
            token: round(valence, 1) for token, valence in reference_valences.items()
        },
    }
    labels = np.array([post["sentiment"] for post in test_posts])

    rows = collect_rows(learning.learned_lexicon_accuracy(spark, data_dir))
    assert [(row["scorer"], row["posts"]) for row in rows] == [
        (name, len(test_posts)) for name in lexicons
    ]
    for row, lexicon in zip(rows, lexicons.values()):
        sums = np.array(
            [
                sum(lexicon.get(token, 0) for token in _bag_of_words(post).elements())
                for post in test_posts
            ]
        )
        scores = sums / np.sqrt(sums**2 + 15)
        same_class = np.sign(scores) * (abs(scores) > 0.1) == np.sign(labels) * (
            abs(labels) > 0.1
        )
        # After rounding, a learned valence may differ from the exact solution by one tenth.
        tolerance = 0.01 if row["scorer"] == "learned" else 1e-9
        assert row["class_agreement"] == pytest.approx(same_class.mean(), abs=tolerance)
        assert row["rmse"] == pytest.approx(rmse(labels, scores), abs=tolerance)
