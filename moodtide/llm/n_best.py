"""SentencePiece encoding with the n likeliest segmentations of each whole text, and decoding.

The forward Viterbi pass gives the best score of every prefix. Searching backwards from the end with A*, that score is
exactly what a partial path can still gain, so complete paths leave the agenda in the order of their scores.
"""

import heapq
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)

from moodtide.llm.piece_model import (
    NO_RUNNER_UP,
    SCORE_UNIT,
    ForwardTrie,
    PieceModel,
    get_forward_trie,
    get_piece_model,
)
from moodtide.llm.tasks import to_arrow_data_type, apply_slice_udf, text_bytes

N_BEST = 4

_ALTERNATIVES_TYPE = "ARRAY<STRUCT<score: DOUBLE, changes: ARRAY<STRUCT<start: INT, stop: INT, ids: ARRAY<INT>>>>>"
_ENCODING_SCHEMA = f"ids ARRAY<INT>, score DOUBLE, alternatives {_ALTERNATIVES_TYPE}, round_trip BOOLEAN"


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    spellings = pa.array(model.spellings)

    def decode(lists: pa.Array) -> pa.Array:
        offsets = lists.offsets.to_numpy()
        spelled = pa.ListArray.from_arrays(
            offsets - offsets[0], spellings.take(lists.flatten()), mask=lists.is_null()
        )
        texts = pc.binary_join(spelled, b"").to_pylist()
        return pa.array(
            [
                text and text.removeprefix(b" ").decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    return decode


class _Segmenter:
    """The n best segmentations of the texts of one task."""

    def __init__(self, trie: ForwardTrie, n_best: int, alternatives_type: pa.DataType):
        self._model = trie.model
        self._trie = trie
        self._decode = _build_decoder(trie.model)
        self._n_best = n_best
        self._alternatives_type = alternatives_type

    def __call__(self, texts: pa.Array) -> pa.Array:
        distinct, order, bounds = self._model.pre_tokens(texts.to_pylist())
        nodes = self._trie.terminals(distinct)
        best = [self._trie.best_ids(node) for node in nodes]
        in_order = pa.array(best, pa.list_(pa.int32())).take(order)
        ids = in_order.flatten()
        places = in_order.offsets.to_numpy()
        gained = np.cumulative_sum(
            np.array(self._model.scores)[ids.to_numpy()], include_initial=True
        )
        scores = np.diff(gained[places[bounds]])
        margins = np.array([self._trie.margins[node] for node in nodes], np.int64)[
            order
        ]

        alternatives = []
        for score, first, last in zip(scores.tolist(), bounds, bounds[1:]):
            open_calls = first + self._closest_calls(margins[first:last])
            chosen, starts = (
                order[open_calls].tolist(),
                (places[open_calls] - places[first]).tolist(),
            )
            rivals = self._rivals(
                [distinct[i] for i in chosen], [best[i] for i in chosen], starts
            )
            alternatives.append(
                [((score - loss) * SCORE_UNIT, changes) for loss, changes in rivals]
            )
        by_text = pa.ListArray.from_arrays(places[bounds], ids)
        round_trip = pc.equal(self._decode(by_text).cast(texts.type), texts)
        columns = [
            by_text,
            scores * SCORE_UNIT,
            pa.array(alternatives, self._alternatives_type),
            round_trip,
        ]
        return pa.StructArray.from_arrays(
            columns, ["ids", "score", "alternatives", "round_trip"]
        )

    def _closest_calls(self, margins: np.ndarray) -> np.ndarray:
        """The n - 1 pre-tokens whose second best path loses least, in text order.

        Each of them alone gives a rival of the whole text. A path that changes any other pre-token loses at least as
        much as all of these, so the search can leave the others on their best paths.
        """
        wanted = min(self._n_best - 1, len(margins))
        if not wanted:
            return np.zeros(0, np.intp)
        close = np.flatnonzero(
            margins
            <= min(np.partition(margins, wanted - 1)[wanted - 1], NO_RUNNER_UP - 1)
        )
        return np.sort(close[np.argsort(margins[close], kind="stable")[:wanted]])

    def _rivals(
        self, chain: list[str], best: list[list[int]], places: list[int]
    ) -> list[tuple[int, list]]:
        """The paths after the best, each as its loss and as the ids that it replaces."""
        rivals = []
        for loss, path in self._search(chain):
            if changes := [
                (at, at + len(old), new)
                for at, old, new in zip(places, best, path)
                if new != old
            ]:
                rivals.append((loss, changes))
        return rivals[: self._n_best - 1]

    def _search(self, chain: list[str]) -> Iterator[tuple[int, list[list[int]]]]:
        """The n best paths through a chain of pre-tokens: their loss against the best, and each pre-token's ids.

        With an exact heuristic every partial path reaches its estimate, so the agenda never needs more than n.
        """
        nodes = [self._trie.path(pre_token) for pre_token in chain]
        forward = self._trie.scores
        newest_first, wanted = count(0, -1), self._n_best
        agenda = [(0, next(newest_first), len(chain), 0, None)]
        while agenda and wanted:
            loss, _, link, end, tail = heapq.heappop(agenda)
            if not end and not link:
                wanted -= 1
                yield loss, _reconstruct_path(tail, len(chain))
                continue
            if not end:
                link, end = link - 1, len(chain[link - 1])
            for length, score, ids in self._trie.edges_into(nodes[link][end]):
                estimate = (
                    loss
                    + forward[nodes[link][end]]
                    - score
                    - forward[nodes[link][end - length]]
                )
                heapq.heappush(
                    agenda,
                    (
                        estimate,
                        next(newest_first),
                        link,
                        end - length,
                        (link, ids, tail),
                    ),
                )
            if len(agenda) > 4 * wanted:
                agenda = sorted(agenda)[:wanted]


def _reconstruct_path(tail: tuple | None, links: int) -> list[list[int]]:
    path = [[] for _ in range(links)]
    while tail:
        link, ids, tail = tail
        path[link] += ids
    return path


def encode(docs: DataFrame, model_file: Path | str, n_best: int = N_BEST) -> DataFrame:
    """For every row: ``doc_id``, the best ``ids``, their log probability ``score``, ``alternatives``, ``round_trip``.

    The alternatives are the next ``n_best - 1`` segmentations of the whole text in falling order, or all if there are
    fewer. Each has its ``score`` and the ``changes`` that make it: ``ids`` in place of the best ones from ``start`` to
    before ``stop``. Equal scores come in a fixed order. ``round_trip`` tells whether the ids decode to the text, which
    fails only if it is not valid UTF-8.

    A null or empty text has no ids, a score of 0 and no alternatives. Repeated rows are encoded alike.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    definition = Path(model_file).read_bytes()
    alternatives_type = to_arrow_data_type(_ALTERNATIVES_TYPE)
    pieces = apply_slice_udf(
        text_bytes(),
        lambda: _Segmenter(get_forward_trie(definition), n_best, alternatives_type),
        _ENCODING_SCHEMA,
    )
    return docs.select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.*")


def explode_segmentations(encodings: DataFrame) -> DataFrame:
    """The result of ``encode`` written out: ``doc_id``, ``rank`` from 0, ``score`` and all ``ids`` of each."""

    def changed(ids: Column, change: Column) -> Column:
        return concat(
            F.slice(ids, 1, change["start"]),
            change["ids"],
            F.slice(ids, change["stop"] + 1, size(ids)),
        )

    def written_out(rival: Column) -> Column:
        ids = aggregate(reverse(rival["changes"]), "ids", changed)
        return struct(rival["score"].alias("score"), ids.alias("ids"))

    paths = concat(
        array(struct("score", "ids")), transform("alternatives", written_out)
    )
    return encodings.select("doc_id", posexplode(paths).alias("rank", "path")).select(
        "doc_id", "rank", "path.*"
    )


def decode_ids(ids: Column | str, model_file: Path | str) -> Column:
    """The text that an array of ids stands for.

    Null gives null. Control ids give nothing, bytes that form no character give U+FFFD, and an id outside the
    vocabulary is an error.
    """
    definition = Path(model_file).read_bytes()
    return apply_slice_udf(
        col(ids) if isinstance(ids, str) else ids,
        lambda: _build_decoder(get_piece_model(definition)),
        "STRING",
    )
