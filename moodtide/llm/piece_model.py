"""Unigram model built from a SentencePiece vocabulary, with a Viterbi forward pass over a trie of pre-tokens."""

import math
from array import array
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from moodtide.llm.tasks import get_or_build_cached

# Scores are fixed-point integers in units of 1e-6 nats, so sums are exact and ties break deterministically.
SCORE_UNIT = 1e-6
NO_RUNNER_UP = 1 << 62
MAX_TRIE_NODES = 1_250_000

_SPACE_MARKER = "▁"
_BYTE_PENALTY = 10.0
_ALL_BYTES = [bytes([byte]) for byte in range(256)]
_NO_PATH = -2 * NO_RUNNER_UP
# A prime larger than any node index, used to combine a character and a node into one well-distributed key.
_STRIDE = 2_654_435_761

# A lattice edge: (length in characters, score, token ids).
Edge = tuple[int, int, tuple[int, ...]]
State = tuple[str, list[Edge]]


def _log_probabilities(scores: dict[int, float]) -> dict[int, float]:
    """Return unigram scores unchanged, or convert integer BPE merge ranks to log probabilities using Zipf's law."""
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = math.fsum(1 / (piece_id + 1) for piece_id in scores)
    return {piece_id: -math.log((piece_id + 1) * total) for piece_id in scores}


class PieceModel:
    """A SentencePiece vocabulary with byte fallback, with the word boundary marker replaced by a space.

    Texts are prefixed with one space but not normalized, so decoding is lossless. An out-of-vocabulary character
    can be encoded as byte tokens, each scoring 10 nats below the lowest-scoring piece.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the SentencePiece model must have byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        scores = _log_probabilities(
            {
                i: model.get_score(i)
                for i in ids
                if not any(check(i) for check in special_checks)
            }
        )
        byte_score = min(scores.values()) - _BYTE_PENALTY
        self.scores = [round(scores.get(i, byte_score) / SCORE_UNIT) for i in ids]

        self.ids = {model.id_to_piece(i).replace(_SPACE_MARKER, " "): i for i in scores}
        self.spellings = [b""] * len(ids)
        for i, piece_bytes in [
            *zip(self.ids.values(), map(str.encode, self.ids)),
            *zip(self.byte_ids, _ALL_BYTES),
        ]:
            self.spellings[i] = piece_bytes
        prefixes = {
            piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)
        }
        self._states = {
            prefix: (prefix, self._edges_into(prefix)) for prefix in prefixes
        }
        # Mask of byte pairs that must not be split because they occur inside a UTF-8 character or a piece.
        self._joined = np.tile(np.arange(256) & 0xC0 == 0x80, 256)
        self._joined[
            [
                a << 8 | b
                for piece_bytes in self.spellings
                for a, b in pairwise(piece_bytes)
            ]
        ] = True

    def _edges_into(self, text: str) -> list[Edge]:
        suffixes = (
            (len(text) - start, self.ids.get(text[start:]))
            for start in range(len(text))
        )
        edges = [
            (length, self.scores[i], (i,)) for length, i in suffixes if i is not None
        ]
        if text[-1] not in self.ids:
            fallback_ids = tuple(self.byte_ids[byte] for byte in text[-1].encode())
            edges.append(
                (1, len(fallback_ids) * self.scores[fallback_ids[0]], fallback_ids)
            )
        return edges

    def advance(self, context: str, character: str) -> State:
        """Return the next state: the longest suffix that is a prefix of some piece, and the edges ending here."""
        suffix, states = context + character, self._states
        while suffix and suffix not in states:
            suffix = suffix[1:]
        return states[suffix] if suffix else ("", self._edges_into(character))

    def pre_tokens(
        self, texts: list[bytes]
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's dictionary index, and text offsets into those indices.

        Texts are split between any two bytes that are never adjacent in a piece, which preserves every lattice path.
        """
        prefixed = [
            b" " + text.decode(errors="replace").encode() if text else b""
            for text in texts
        ]
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )


def get_piece_model(model_proto: bytes) -> PieceModel:
    """Return the model for the given ``.model`` file contents, cached across a worker's consecutive tasks."""
    return get_or_build_cached(PieceModel, model_proto)


class ForwardTrie:
    """A trie of pre-tokens that memoizes the Viterbi forward pass, so shared prefixes are scored only once.

    Each node stores its prefix's best path score (``scores``), that path's token count (``counts``), last edge
    and lead over the second-best path (``margins``), and the model state.
    """

    def __init__(self, model: PieceModel, max_nodes: int = MAX_TRIE_NODES):
        self.model, self._most_nodes = model, max_nodes
        self._children: dict[int, int] = {}
        self.scores = array("q", [0])
        self.margins = array("q", [NO_RUNNER_UP])
        self.counts = array("i", [0])
        self._previous = array("i", [0])
        self._last_ids = [()]
        self._states = [("", [])]

    def __len__(self) -> int:
        return len(self.counts)

    def terminals(self, pre_tokens: list[str]) -> list[int]:
        """Insert pre-tokens and return the terminal node of each.

        A full trie first evicts its newer half, since frequent prefixes tend to be inserted early. Eviction
        invalidates previously returned nodes.
        """
        if len(self) > self._most_nodes:
            num_retained = self._most_nodes // 2
            self._children = dict(islice(self._children.items(), num_retained))
            for values in (
                self.scores,
                self.margins,
                self.counts,
                self._previous,
                self._last_ids,
                self._states,
            ):
                del values[num_retained + 1 :]
        return [self.path(pre_token)[-1] for pre_token in pre_tokens]

    def path(self, pre_token: str) -> list[int]:
        """Return the node for each prefix of a pre-token, indexed by prefix length, inserting any missing nodes."""
        children, path, node = self._children, [0], 0
        for character in pre_token:
            child_key = ord(character) * _STRIDE + node
            if (node := children.get(child_key)) is None:
                node = children[child_key] = self._add_node(path, character)
            path.append(node)
        return path

    def edges_into(self, node: int) -> list[Edge]:
        """Return the incoming lattice edges of a node."""
        return self._states[node][1]

    def best_ids(self, node: int) -> list[int]:
        """Return the token ids on the best path to a node."""
        reversed_ids = []
        while node:
            reversed_ids += self._last_ids[node][::-1]
            node = self._previous[node]
        return reversed_ids[::-1]

    def _add_node(self, path: list[int], character: str) -> int:
        state = self.model.advance(self._states[path[-1]][0], character)
        scores = self.scores
        best = _NO_PATH
        second_best = _NO_PATH
        for length, score, ids in state[1]:
            score += scores[path[-length]]
            if score > best:
                best, second_best, previous, last_ids = score, best, path[-length], ids
            elif score > second_best:
                second_best = score
        scores.append(best)
        self.margins.append(min(self.margins[previous], best - second_best))
        self.counts.append(self.counts[previous] + len(last_ids))
        self._previous.append(previous)
        self._last_ids.append(last_ids)
        self._states.append(state)
        return len(scores) - 1


def _build_trie(settings: tuple[bytes, int]) -> ForwardTrie:
    model_proto, max_nodes = settings
    return ForwardTrie(PieceModel(model_proto), max_nodes)


def get_forward_trie(
    model_proto: bytes, max_nodes: int = MAX_TRIE_NODES
) -> ForwardTrie:
    """Return the trie for the given ``.model`` file contents, reused and extended by a worker's consecutive tasks."""
    return get_or_build_cached(_build_trie, (model_proto, max_nodes))
