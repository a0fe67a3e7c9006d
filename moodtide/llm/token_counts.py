"""Count tokens under a unigram model without materializing the tokens."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from moodtide.llm.piece_model import MAX_TRIE_NODES, get_forward_trie
from moodtide.llm.tasks import apply_slice_udf, text_bytes


def count_tokens(
    docs: DataFrame, model_file: Path | str, trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` in the full text's most likely segmentation, and ``n_bytes`` for each row.

    Each task inserts its distinct pre-tokens into a trie, which scores every prefix once and stores the token count
    at each pre-token's terminal node. A text's count is the sum over its pre-tokens. No shuffle is needed, and
    ``trie_nodes`` bounds task memory without affecting the counts. Null or empty texts have zero tokens, and
    duplicate rows get the same count.
    """
    model_proto = Path(model_file).read_bytes()

    def build_counter() -> Callable[[pa.Array], pa.Array]:
        trie = get_forward_trie(model_proto, trie_nodes)

        def count_batch(texts: pa.Array) -> pa.Array:
            pre_tokens, indices, text_offsets = trie.model.pre_tokens(texts.to_pylist())
            counts = np.array(
                [trie.counts[node] for node in trie.terminals(pre_tokens)], np.int64
            )
            return pa.array(
                np.diff(
                    np.cumulative_sum(counts[indices], include_initial=True)[
                        text_offsets
                    ]
                )
            )

        return count_batch

    token_count = apply_slice_udf(text_bytes(), build_counter, "BIGINT").alias(
        "n_tokens"
    )
    return docs.select(
        "doc_id", token_count, octet_length(text_bytes()).cast("long").alias("n_bytes")
    )
