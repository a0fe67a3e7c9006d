"""An exact Jaccard self-join on word shingles, using only PartEnum signatures for candidate generation.

Identical sets are deduplicated up front. Near-duplicates also avoid pairwise comparison: each set is first compared
with one hub set that shares its signatures, which clusters a group of near-duplicates with one comparison per member.
Clusters are split into blocks of bounded size, and only blocks that share a signature are compared after that. For
connected components, blocks in the same cluster need no comparison at all.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from moodtide.llm.components import connected_components
from moodtide.llm.partenum import PartEnum
from moodtide.llm.shingles import build_set_membership, build_set_signatures
from moodtide.llm.staging import filter_documents, store
from moodtide.llm.tasks import map_groups
from moodtide.support.skew import salted_lookup, with_group_totals

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_SHINGLES = 1 << 18
TILE_ROWS = 256

_EDGE_SCHEMA = "a BIGINT, b BIGINT, similarity DOUBLE"


class _BlockIndex:
    """An inverted index over a block's sets that computes a probe set's overlap with all of them at once."""

    def __init__(self, members: list[tuple]):
        _, set_ids, sizes, buffers = zip(*members)
        self.set_ids = np.array(set_ids)
        self.sizes = np.array(sizes)
        shingles = np.frombuffer(b"".join(buffers), np.uint64)
        order = np.argsort(shingles, kind="stable")
        lengths = [len(buffer) // shingles.itemsize for buffer in buffers]
        self._shingles = shingles[order]
        self._holders = np.repeat(np.arange(len(members)), lengths)[order]

    def overlaps(self, buffer: bytes) -> np.ndarray:
        shingles = np.frombuffer(buffer, np.uint64)
        starts = np.searchsorted(self._shingles, shingles)
        counts = np.searchsorted(self._shingles, shingles, "right") - starts
        hits = np.arange(counts.sum()) + np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        )
        return np.bincount(self._holders[hits], minlength=len(self.set_ids))


def _probe_block(
    scheme: PartEnum, wanted: int | None, _: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield up to ``wanted`` edges (all if None) from each probe set to similar sets in a block.

    The block's own sets (the build side) must come first in ``rows``.
    """
    for is_probe, sets in groupby(rows, lambda row: row[0]):
        if not is_probe:
            index = _BlockIndex(list(sets))
            continue
        for _, set_id, size, buffer in sets:
            overlaps = index.overlaps(buffer)
            is_match = scheme.similar(overlaps, size, index.sizes) & (
                index.set_ids != set_id
            )
            for i in np.flatnonzero(is_match)[:wanted]:
                yield set_id, index.set_ids[i], overlaps[i] / (
                    size + index.sizes[i] - overlaps[i]
                )


def _may_be_similar(left_alias: str, right_alias: str) -> Column:
    """Build the size and difference filters that a similar pair must pass at its first shared signature."""
    size_filter = col(f"{right_alias}.size") <= col(f"{left_alias}.largest_partner")
    return size_filter & (
        col(f"{left_alias}.unspent") + col(f"{right_alias}.allowance") >= 0
    )


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words is a single
    shingle. Null, empty and blank texts have no shingles and match nothing, not even each other. Duplicate rows and
    rows with the same id are treated as separate documents.

    A task compares at most ``tile_rows`` rows with a block of about ``block_shingles`` shingles, or with the blocks
    that share one signature. Both settings only affect how the work is partitioned.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        width: int = SHINGLE_WORDS,
        block_shingles: int = BLOCK_SHINGLES,
        tile_rows: int = TILE_ROWS,
    ):
        self._docs, self._width = docs, width
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        self._block_shingles = block_shingles
        self._tile_rows = tile_rows

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` for each row. Identical sets share a ``set_id``."""
        return self._members.select("doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets: ``a`` < ``b`` (set ids from ``membership``) and ``similarity``.

        The output is quadratic in the size of a near-duplicate group. ``components`` avoids computing all pairs.
        """
        edges = self._verified(
            self._block_visits(within_clusters=True), self._places, wanted=None
        )
        return edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the connected component, with nulls last. ``kept`` is true for
        one row with that id.
        """
        return self._labelled().drop("row_key")

    def drop_near_duplicates(self) -> DataFrame:
        """Return the rows that ``components`` marks as ``kept``, with all columns, deduplicated by id and text."""
        return filter_documents(self._docs, self._labelled())

    @cached_property
    def _members(self) -> DataFrame:
        return build_set_membership(self._docs, self._width)

    @cached_property
    def _sets(self) -> DataFrame:
        return build_set_signatures(
            self._docs, self._members, self._width, self._scheme
        )

    def _tiled(
        self, rows: DataFrame, key_col: str, member_col: str, *aggregates: Column
    ) -> DataFrame:
        """Salt ``rows`` by adding the number of ``tiles`` each key needs and a hash-assigned ``tile`` per row."""
        num_tiles = ceil(count("*") / self._tile_rows).alias("tiles")
        with_totals = with_group_totals(
            rows, key_col, member_col, num_tiles, *aggregates
        )
        return with_totals.withColumn(
            "tile", pmod(xxhash64(member_col, key_col), "tiles")
        )

    def _verified(
        self, probe_sets: DataFrame, build_sets: DataFrame, wanted: int | None
    ) -> DataFrame:
        """Return verified edges (``a``, ``b``, ``similarity``) from probe sets to build sets in the same ``block``."""
        probe_rows = store(
            self._tiled(store(probe_sets), "block", "set_id").select(
                "block", "tile", "set_id"
            )
        )
        build_rows = build_sets.join(
            probe_rows.select("block", "tile").distinct(), "block"
        ).select(probe_rows.columns)
        combined = build_rows.withColumn("visiting", lit(False)).union(
            probe_rows.withColumn("visiting", lit(True))
        )
        rows = combined.join(self._sets, "set_id").select(
            "block", "tile", "visiting", "set_id", "size", "shingles"
        )
        return store(
            map_groups(
                rows,
                ["block", "tile"],
                partial(_probe_block, self._scheme, wanted),
                _EDGE_SCHEMA,
                ["visiting"],
            )
        )

    @cached_property
    def _spokes(self) -> DataFrame:
        """The edge from each set to its hub, if the two are similar.

        Each signature votes for its most central set (lowest ``rarity``), and the one with the most votes is the hub.
        """
        postings = self._sets.select(
            "set_id", "rarity", explode("signature").alias("signature")
        )
        hub = F.min(struct("rarity", "set_id"))["set_id"].alias("block")
        candidates = with_group_totals(postings, "signature", "set_id", hub).filter(
            "block != set_id"
        )
        votes = candidates.groupBy("set_id", "block").count()
        best_hubs = votes.groupBy("set_id").agg(
            F.max(struct("count", "block")).alias("best")
        )
        hubs = self._sets.select("set_id", col("set_id").alias("block"))
        return self._verified(best_hubs.select("set_id", "best.block"), hubs, wanted=1)

    @cached_property
    def _places(self) -> DataFrame:
        """Each set's ``block`` assignment within its ``cluster``. All sets in a cluster are known to be connected."""
        hubs = self._spokes.select(col("a").alias("set_id"), col("b").alias("hub"))
        joined = self._sets.join(hubs, "set_id", "left")
        clusters = joined.select(
            "set_id", "shared", coalesce("hub", "set_id").alias("cluster")
        )
        num_blocks = ceil(F.sum("shared") / self._block_shingles).alias("blocks")
        with_sizes = with_group_totals(
            clusters, "cluster", "set_id", num_blocks, count("*").alias("sets")
        )
        # Sort blocks of small clusters first, because the earlier block of a pair is shuffled as the probe side.
        block = struct("sets", "cluster", pmod("set_id", "blocks").alias("number"))
        return store(with_sizes.select("set_id", block.alias("block")))

    def _block_visits(self, within_clusters: bool) -> DataFrame:
        """Pair each block's sets with every later block that shares a signature and passes the candidate filters."""
        allowance = self._scheme.allowance(col("size"), col("shared")).alias(
            "allowance"
        )
        signatures = inline(arrays_zip("signature", "proven"))
        postings = self._sets.join(self._places, "set_id").select(
            "block", "size", "largest_partner", allowance, signatures
        )
        block_bounds = postings.groupBy("signature", "block").agg(
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
            F.max("allowance").alias("allowance"),
            F.max(col("allowance") - col("proven")).alias("unspent"),
        )
        spans_clusters = (F.min("block.cluster") != F.max("block.cluster")).alias(
            "mixed"
        )
        tiled = store(
            self._tiled(block_bounds, "signature", "block", spans_clusters).filter(
                col("mixed") | lit(within_clusters)
            )
        )
        replicated = tiled.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )

        needs_comparison = (
            col("one.block.cluster") != col("other.block.cluster")
        ) | lit(within_clusters)
        pairs = (
            tiled.alias("one")
            .join(replicated.alias("other"), ["signature", "tile"])
            .filter(needs_comparison & (col("one.block") <= col("other.block")))
            .filter(_may_be_similar("one", "other") & _may_be_similar("other", "one"))
            .select("one.block", col("other.block").alias("visited"))
            .distinct()
        )
        return pairs.join(self._places, "block").select(
            "set_id", col("visited").alias("block")
        )

    def _labelled(self) -> DataFrame:
        cross_cluster_edges = self._verified(
            self._block_visits(within_clusters=False), self._places, wanted=1
        )
        components = connected_components(
            self._spokes.union(cross_cluster_edges)
        ).withColumnRenamed("node", "set_id")

        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "row")
        sets = self._members.groupBy("set_id").agg(
            F.min(sort_key).alias("claim"), count("*").alias("rows")
        )
        with_components = sets.join(components, "set_id", "left").withColumn(
            "component", coalesce("component", "set_id")
        )
        aggregates = F.min("claim").alias("first"), F.sum("rows").alias("size")
        labels = with_group_totals(
            store(with_components), "component", "set_id", *aggregates
        ).select("set_id", "first", "size")
        representative = coalesce("first", sort_key)
        return salted_lookup(self._members, labels, "set_id", "row").select(
            "doc_id",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            coalesce("size", lit(1)).alias("component_size"),
            (representative["row"] == col("row")).alias("kept"),
            "row_key",
        )
