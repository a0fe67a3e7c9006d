"""Extract main content from web pages by classifying text blocks with a decision tree fit on a small labelled set."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length

from moodtide.llm.html_blocks import FEATURES, extract_block_features
from moodtide.llm.tasks import apply_text_udf
from moodtide.support.frames import cached, create_small_df

MAIN_CONTENT_MARKER = "¶"
MAX_DEPTH = 6

_MIN_BLOCKS_PER_LEAF = 3
_ROOT_FEATURE = "has_core"
_PAGE_BREAK = "<!-- next page -->"
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")

# A leaf prediction, or a split of (feature index, threshold, left, right). Values <= threshold go left.
type Tree = bool | tuple[int, float, Tree, Tree]


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages, which cover common page layouts, into an ``html`` column."""
    pages = (
        files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
        .split(_PAGE_BREAK)
    )
    return create_small_df(spark, [{"html": page} for page in pages], "html: STRING")


def extract_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return each block's features and ``label``, given pages whose ``html`` marks main content blocks with ``¶``."""

    def label_blocks(html: bytes) -> list[tuple[float, ...]]:
        blocks = extract_block_features(html.decode(errors="replace"))
        return [
            tuple(map(float, [*features, MAIN_CONTENT_MARKER in text]))
            for text, features in blocks
        ]

    fields = ", ".join(f"{name}: DOUBLE" for name in (*FEATURES, "label"))
    return pages.select(
        inline(apply_text_udf("html", lambda: label_blocks, f"ARRAY<STRUCT<{fields}>>"))
    )


def _parse_tree(lines: Iterator[str]) -> Tree:
    """Parse a decision tree from the lines of Spark's ``toDebugString`` output."""
    line = next(lines)
    if not (split_match := _TREE_SPLIT_PATTERN.search(line)):
        return float(line.partition(":")[2]) == 1
    left = _parse_tree(lines)
    next(lines)
    return int(split_match[1]), float(split_match[2]), left, _parse_tree(lines)


def _fit_tree(train_df: DataFrame, max_depth: int) -> Tree:
    if train_df.isEmpty():
        return False
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=_MIN_BLOCKS_PER_LEAF, impurity="entropy"
    )
    return _parse_tree(iter(estimator.fit(train_df).toDebugString.splitlines()[1:]))


@dataclass(frozen=True)
class ArticleExtractor:
    """A fitted block classifier. Inference runs in the task that parses each page, so blocks are never shuffled."""

    tree: Tree

    @classmethod
    def fit(cls, blocks: DataFrame, max_depth: int = MAX_DEPTH) -> "ArticleExtractor":
        """Train on labelled blocks, as returned by ``extract_labelled_blocks``.

        The root always splits on ``has_core``, since a small training set would otherwise conflate the rules for pages
        with and without a main content element. A branch with no training examples drops every block.
        """
        features_df = blocks.select(
            array_to_vector(array(*FEATURES)).alias("features"), "label", _ROOT_FEATURE
        )
        with cached(features_df) as train_df:
            branches = [
                _fit_tree(train_df.filter(col(_ROOT_FEATURE) == value), max_depth)
                for value in (0, 1)
            ]
        return cls((FEATURES.index(_ROOT_FEATURE), 0.5, *branches))

    def _keeps(self, features: list[float]) -> bool:
        node = self.tree
        while not isinstance(node, bool):
            feature_index, threshold, left, right = node
            node = left if features[feature_index] <= threshold else right
        return node

    def _main_text(self, html: bytes) -> str:
        blocks = extract_block_features(html.decode(errors="replace"))
        return "\n".join(text for text, features in blocks if self._keeps(features))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row (``page_id``, ``url``, ``html``).

        Character references are decoded, ASCII whitespace within a block is collapsed, and retained blocks are joined
        with newlines. Null or empty pages and pages without an article yield an empty string. Malformed HTML is parsed
        on a best-effort basis. Duplicate rows produce identical output, and other columns are ignored.
        """
        texts = pages.select(
            "page_id",
            "url",
            apply_text_udf("html", lambda: self._main_text, "STRING").alias("text"),
        )
        return texts.withColumn("n_chars", length("text").cast("long"))
