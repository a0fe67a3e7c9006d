"""Encode text with a ``tokenizers`` file, caching token ids per word on each worker to avoid repeated encoding."""

import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moodtide.llm.tasks import get_or_build_cached

ID_BYTES = 4

Encoder = Callable[[list[bytes]], list[bytes]]

_REMEMBERED_WORDS = 450_000
_LOWERCASE_LATIN_WORD_PATTERN = re.compile("[a-zß-öø-ÿ]+")
_STOP_AFTER_WORD = re.compile(rb"\.(?<=[a-z].)")
_COMMA_AFTER_WORD = re.compile(rb",(?<=[a-z].)")
# If word-by-word and full-text encoding agree on this text, they are assumed to agree on all texts.
_PROBE_TEXT = "  The cat's\tHAT, it is.\r\nNew York, 1984: naïve  café... re-entry\x0bdon't stop.\n\nJUMPING over, x2.  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_byte_level_mapping() -> dict[int, str]:
    """Map the code point of each lowercase Latin letter to its byte-level vocabulary representation."""
    pre_tokenize = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {
        code: pre_tokenize(chr(code))[0][0]
        for code in range(256)
        if _LOWERCASE_LATIN_WORD_PATTERN.fullmatch(chr(code))
    }


class _WordIdCache(dict[bytes, bytes]):
    """A cache of packed token ids keyed by word, for case-insensitive tokenizers that discard whitespace.

    Words made of lowercase letters need no normalization or pre-tokenization, so they go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spellings = _build_byte_level_mapping()
        self._added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def of_whole(self, texts: list[bytes]) -> list[bytes]:
        strings = [text.decode(errors="replace") for text in texts]
        return [
            _pack_ids(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def of_words(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            oldest_entries = list(islice(self.items(), _REMEMBERED_WORDS // 2))
            self.clear()
            self.update(oldest_entries)
        normalized = pa.array(map(self._simplified, texts), pa.large_binary())
        words = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        dict_encoded = words.values.view(pa.large_binary()).dictionary_encode()
        ids = pa.array(
            list(
                map(
                    self.__getitem__,
                    dict_encoded.dictionary.to_numpy(zero_copy_only=False),
                )
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        ).to_pylist()

    def _simplified(self, text: bytes) -> bytes:
        """Normalize text to reduce distinct words without changing its ids. Only added tokens are case-sensitive."""
        lowered = text.lower()
        if any(token in lowered for token in self._added):
            return text
        return _COMMA_AFTER_WORD.sub(b" ,", _STOP_AFTER_WORD.sub(b" .", lowered))

    def __missing__(self, word: bytes) -> bytes:
        decoded = word.decode(errors="replace")
        if _LOWERCASE_LATIN_WORD_PATTERN.fullmatch(decoded):
            byte_level_word = (
                decoded if decoded.isascii() else decoded.translate(self._spellings)
            )
            ids = _pack_ids([token.id for token in self._merge(byte_level_word)])
        else:
            [ids] = self.of_whole([word])
        self[word] = ids
        return ids


def _build_encoder(definition: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordIdCache(tokenizer)
    probe = [_PROBE_TEXT.encode()]
    return (
        cache.of_words
        if cache.of_words(probe) == cache.of_whole(probe)
        else cache.of_whole
    )


@dataclass(frozen=True)
class DocumentTokenizer:
    """A serialized tokenizer, shipped to executors with the job, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: Path | str, end_id: int) -> "DocumentTokenizer":
        """Read a ``tokenizers`` JSON file. The file only needs to exist on the submitting machine."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encoder(self) -> Encoder:
        """Return a function that encodes each text as its token ids plus ``end_id``, packed as little-endian uint32.

        No other special tokens are added, and nothing is truncated.
        """
        encode = get_or_build_cached(_build_encoder, self.definition)
        packed_end_id = _pack_ids([self.end_id])
        return lambda texts: [ids + packed_end_id for ids in encode(texts)]
