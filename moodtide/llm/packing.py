"""Pack documents into training sequences with little padding, without splitting documents that fit in one sequence.

Pieces shorter than a sequence are hash-partitioned into pools of bounded size. Each pool is packed by a ring of
islands, each a Spark group that runs a grouping genetic algorithm. Between epochs, a shuffle migrates each island's
best packing to the next island. The result is never worse than best-fit decreasing on the same pools.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from moodtide.llm.island import Island
from moodtide.llm.staging import store, store_with_row_ids
from moodtide.llm.tasks import (
    to_arrow_data_type,
    map_groups,
    apply_slice_udf,
    text_bytes,
)
from moodtide.llm.token_ids import ID_BYTES, DocumentTokenizer
from moodtide.session import expected_cores

SEQUENCE_TOKENS = 2048

_ISLANDS_PER_TASK = 256
_PIECES_TYPE = "ARRAY<STRUCT<length: BIGINT, ids_crc32: BIGINT>>"
_MESSAGE_SCHEMA = "pool BIGINT, island INT, place INT, bins INT, lengths ARRAY<INT>, packing ARRAY<INT>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Pool size and genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0


def _split_token_ids(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    pieces = (
        ids[start : start + capacity * ID_BYTES]
        for start in range(0, len(ids), capacity * ID_BYTES)
    )
    return [(len(piece) // ID_BYTES, zlib.crc32(piece)) for piece in pieces]


def split_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` for each piece.
    """
    pieces_type = to_arrow_data_type(_PIECES_TYPE)

    def build_splitter() -> Callable[[pa.Array], pa.Array]:
        encode = tokenizer.encoder()
        return lambda texts: pa.array(
            [_split_token_ids(ids, capacity) for ids in encode(texts.to_pylist())],
            pieces_type,
        )

    pieces = apply_slice_udf(text_bytes(), build_splitter, _PIECES_TYPE)
    exploded = docs.select("doc_id", posexplode_outer(pieces).alias("piece", "ids"))
    return exploded.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        "ids.*",
    )


def _run_epoch(
    capacity: int,
    plan: EvolutionConfig,
    epoch: int,
    key: tuple[int, int],
    mail: Iterator[tuple],
) -> Iterator[tuple]:
    """Evolve an island for one epoch from the incoming messages in ``mail``.

    Yields the new population keyed to the same island, and its best packing keyed to the next island.
    """
    pool_id, island_id = key
    messages = list(mail)
    lengths = np.array(messages[0][2])
    island = Island(
        lengths, capacity, np.random.default_rng([plan.seed, pool_id, island_id, epoch])
    )
    incoming_packings = [
        np.array(packing, np.int32) for *_, packing in messages if packing
    ]
    population = island.evolve(
        incoming_packings or island.settle(plan.population),
        plan.population,
        plan.children,
    )
    for rank, packing in enumerate(population):
        yield pool_id, island_id, rank, packing.max() + 1, (
            None if rank else lengths
        ), packing
    yield pool_id, (island_id + 1) % plan.islands, plan.population, population[
        0
    ].max() + 1, None, population[0]


def _find_best_packings(
    pools: DataFrame, num_pools: int, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` found for each ``pool``.

    The RNG is seeded by pool, island and epoch, so task retries are deterministic.
    """
    messages = pools.select(
        "pool",
        explode(sequence(lit(0), lit(plan.islands - 1))).alias("island"),
        lit(0).alias("place"),
        lit(None).cast("int").alias("bins"),
        col("pieces.length").alias("lengths"),
        lit(None).cast("ARRAY<INT>").alias("packing"),
    )
    num_tasks = max(
        expected_cores(pools.sparkSession),
        num_pools * plan.islands // _ISLANDS_PER_TASK,
    )
    for epoch in range(plan.epochs):
        messages = map_groups(
            messages,
            ["pool", "island"],
            partial(_run_epoch, capacity, plan, epoch),
            _MESSAGE_SCHEMA,
            ["place"],
            num_tasks,
        )
    elites = messages.filter("place = 0")
    return elites.groupBy("pool").agg(
        min_by("packing", struct("bins", "island")).alias("packing")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    plan: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Each ``length`` must be between 1 and ``capacity``."""
    with_row_ids = store_with_row_ids(
        pieces.select("length", struct("*").alias("piece"))
    )
    full_pieces = with_row_ids.filter(col("length") >= capacity)
    short_pieces = with_row_ids.filter(col("length") < capacity)
    num_pools = max(math.ceil(short_pieces.count() / plan.pool_pieces), 1)
    pool_id = pmod(xxhash64("row"), lit(num_pools)).alias("pool")
    sorted_pieces = sort_array(
        collect_list(struct("length", "row", "piece")), asc=False
    )
    pools = store(short_pieces.groupBy(pool_id).agg(sorted_pieces.alias("pieces")))

    assignments = pools.join(
        _find_best_packings(pools, num_pools, capacity, plan), "pool"
    )
    assignments = assignments.select(
        "pool", inline(arrays_zip("pieces", "packing"))
    ).select("pool", "packing", "pieces.*")
    # Sequences of short pieces get odd ids, and sequences of one full piece get even ids.
    packed = assignments.withColumn(
        "sequence_id", 2 * (col("packing").cast("long") * num_pools + col("pool")) + 1
    )
    end_offset = expr(
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, row)"
    )
    return packed.select(
        "piece.*", "sequence_id", (end_offset - col("length")).alias("offset")
    ).union(full_pieces.select("piece.*", 2 * col("row"), lit(0)))


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    plan: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` for each piece.

    Only documents longer than ``capacity`` tokens are split. Sequences are filled contiguously from offset 0. A null
    or empty text yields one piece containing only the end token. Duplicate rows and rows with a null id are packed as
    separate documents.
    """
    return pack_pieces(split_documents(docs, tokenizer, capacity), capacity, plan)
