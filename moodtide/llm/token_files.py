"""Store a tokenized corpus as binary shards that support random access to individual tokens.

A store is a directory. ``shards/`` holds the shard files, and the Parquet table ``index/`` records each shard's offset
in the corpus. The index is written last, so its presence marks the store as complete. Shard layout, in little-endian
64-bit words:

- header: the magic bytes ``MTDAC001``, the writer's partition id, the shard's token offset within that partition,
  its token count, its document count, and the number of documents with a non-null id;
- the non-null document ids, then the exclusive end offset of each document;
- the tokens as directly addressable codes, followed by one line feed.

Shards use Spark's built-in file writer and reader, so they work on any file system Spark supports and task retries
do not leave duplicate files.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    floor,
    inline,
    sequence,
    substring,
    xxhash64,
)

from moodtide.llm import addressable_codes
from moodtide.llm.staging import store
from moodtide.llm.tasks import batched_by, map_rows, text_bytes
from moodtide.llm.token_ids import ID_BYTES, DocumentTokenizer
from moodtide.support.files import read_table
from moodtide.support.folder import escape_glob
from moodtide.support.frames import broadcast_if_small
from moodtide.support.skew import salted_lookup

SHARD_TOKENS = 1 << 21

_MAGIC = b"MTDAC001"
_HEADER = struct.Struct("<8s5q")
_INDEX_SCHEMA = "file STRING, first BIGINT, tokens BIGINT"
_ENCODE_BATCH_BYTES = 6 << 20
_DECODE_BATCH_TOKENS = 1 << 16
_PAGE_TOKENS = 1 << 20

# A document id paired with either its text or its packed token ids.
_Document = tuple[int | None, bytes]


class Shard:
    """A shard backed by a buffer, such as a memory-mapped file. Use ``codes.at(positions)`` for random access."""

    def __init__(self, buffer):
        magic, _, _, _, num_docs, num_doc_ids = _HEADER.unpack_from(buffer)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        table = np.frombuffer(buffer, "<i8", num_doc_ids + num_docs, _HEADER.size)
        self._doc_ids = table[:num_doc_ids]
        self._ends = table[num_doc_ids:]
        self.codes = addressable_codes.DirectlyAddressableCodes(
            buffer, _HEADER.size + table.nbytes
        )

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, start offset within the shard, and tokens."""
        ends = self._ends.tolist()
        doc_ids = self._doc_ids.tolist() + [None] * (len(ends) - len(self._doc_ids))
        for spans in batched_by(
            zip(doc_ids, [0, *ends], ends),
            lambda span: span[2] - span[1],
            _DECODE_BATCH_TOKENS,
        ):
            offset = spans[0][1]
            tokens = self.codes.between(offset, spans[-1][2])
            yield from (
                (doc_id, start, tokens[start - offset : end - offset])
                for doc_id, start, end in spans
            )


def _encode_documents(
    rows: Iterator[_Document], tokenizer: DocumentTokenizer
) -> Iterator[_Document]:
    encode = tokenizer.encoder()
    for batch in batched_by(
        rows, lambda row: len(row[1]) + _HEADER.size, _ENCODE_BATCH_BYTES
    ):
        doc_ids, texts = zip(*batch)
        yield from zip(doc_ids, encode(texts))


def _serialize_shard(
    partition_id: int, token_offset: int, documents: list[_Document]
) -> bytes:
    doc_ids = [doc_id for doc_id, _ in documents if doc_id is not None]
    ends = np.cumsum([len(ids) // ID_BYTES for _, ids in documents], dtype="<i8")
    header = _HEADER.pack(
        _MAGIC, partition_id, token_offset, ends[-1], len(documents), len(doc_ids)
    )
    codes = addressable_codes.encode(
        np.frombuffer(b"".join(ids for _, ids in documents), "<u4")
    )
    return b"".join([header, np.array(doc_ids, "<i8").tobytes(), ends.tobytes(), codes])


def _unpack_headers(
    files: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[str, int, int, int]]:
    return ((file, *_HEADER.unpack(header)[1:4]) for file, header in files)


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards and their index."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each text in full and write the ids in ascending ``doc_id`` order. The store must not exist yet.

        A null or empty text produces only the end-of-document id. Duplicate rows are kept, ties on ``doc_id`` are
        ordered by text hash, and null ids sort last. A shard ends after the document that brings it to
        ``shard_tokens``, so documents never span shards.
        """

        def build_shards(rows: Iterator[_Document]) -> Iterator[tuple[bytes]]:
            partition_id = TaskContext.get().partitionId()
            token_offset = 0
            for documents in batched_by(
                _encode_documents(rows, tokenizer),
                lambda row: len(row[1]),
                shard_tokens * ID_BYTES,
            ):
                yield (_serialize_shard(partition_id, token_offset, documents),)
                token_offset += sum(len(ids) for _, ids in documents) // ID_BYTES

        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        shards = map_rows(
            texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            build_shards,
            "content BINARY",
        )
        # The text writer copies bytes verbatim, so writing one record per file produces binary files.
        writer = shards.select(col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(f"{self.path}/shards", compression="none", lineSep="\n")
        self._write_index()
        return self

    def _files(self) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(
            escape_glob(f"{self.path}/shards")
        )
        return files.filter("length > 0").select(
            col("_metadata.file_name").alias("file"), "content"
        )

    def _write_index(self) -> None:
        """Write the shard index. Shards are ordered by task, so the running sum needs only one row per task."""
        raw_headers = self._files().select(
            "file", substring("content", 1, _HEADER.size).alias("header")
        )
        headers = store(
            map_rows(
                raw_headers,
                _unpack_headers,
                "file STRING, task BIGINT, before BIGINT, tokens BIGINT",
            )
        )
        task_totals = headers.groupBy("task").agg(F.sum("tokens").alias("total"))
        offsets = task_totals.select(
            "task",
            (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("base"),
        )
        index = headers.join(offsets, "task").select(
            "file", (col("base") + col("before")).alias("first"), "tokens"
        )
        index.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return one row per shard: its name (``file``), corpus offset (``first``) and token count (``tokens``)."""
        return read_table(self.spark, f"{self.path}/index", _INDEX_SCHEMA)

    def read(
        self,
        convert_ids: Callable[[np.ndarray], object] = np.int64,
        field_ddl: str = "ids ARRAY<BIGINT>",
    ) -> DataFrame:
        """Return one row per document: ``doc_id``, its corpus offset ``start``, ``n_tokens`` and its token ids.

        ``convert_ids`` runs inside the task and maps the ids to the last column, which ``field_ddl`` declares.
        """

        def decode_shards(files: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
            for file, content in files:
                for doc_id, offset, ids in Shard(content).documents():
                    yield file, doc_id, offset, len(ids), convert_ids(ids)

        schema = (
            f"file STRING, doc_id BIGINT, place BIGINT, n_tokens BIGINT, {field_ddl}"
        )
        documents = map_rows(self._files(), decode_shards, schema)
        start = (col("first") + col("place")).alias("start")
        return documents.join(broadcast_if_small(self.index()), "file").select(
            "doc_id", start, *documents.columns[3:]
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each distinct ``position`` within the corpus bounds.

        Only the requested tokens are decoded. Each shard receives at most one request per token.
        """

        def lookup_tokens(
            requests: Iterator[tuple[bytes, int, list[int]]],
        ) -> Iterator[tuple[int, int]]:
            for content, shard_offset, requested in requests:
                yield from zip(
                    requested,
                    Shard(content)
                    .codes.at(np.array(requested) - shard_offset)
                    .tolist(),
                )

        first = col("first")
        last = col("first") + col("tokens") - 1
        page = explode(
            sequence(floor(first / _PAGE_TOKENS), floor(last / _PAGE_TOKENS))
        ).alias("page")
        shard_pages = self.index().select(page, F.struct("*").alias("shard"))
        distinct_positions = positions.select(col("position").cast("long")).distinct()
        position_pages = distinct_positions.withColumn(
            "page", floor(col("position") / _PAGE_TOKENS)
        )
        requests = (
            salted_lookup(
                position_pages,
                shard_pages.groupBy("page").agg(collect_list("shard").alias("shards")),
                "page",
                "position",
            )
            .select("position", inline("shards"))
            .filter(col("position").between(first, last))
            .groupBy("file", "first")
            .agg(collect_list("position").alias("wanted"))
        )
        requested_shards = (
            self._files().join(requests, "file").select("content", "first", "wanted")
        )
        return map_rows(
            requested_shards, lookup_tokens, "position BIGINT, token_id BIGINT"
        )
