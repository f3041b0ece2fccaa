"""Near-duplicate detection using MinHash LSH, exact Jaccard verification and connected components.

A *node* is a distinct text, so exact duplicates add no work. Nodes that share an LSH *bucket* are candidates, but
candidate pairs are never materialised. Instead, nodes are partitioned into *tiles* of bounded size, each of which
compares the candidates that aren't connected yet and emits at most one edge per node. A bucket is *open* while it
spans multiple components and tiles.

1. Assign each node to one tile of its *leader*, the smallest node in any of its buckets. A leader with many nodes has
   several tiles and is replicated to each. This connects a near-duplicate cluster of any size in linear time.
2. If a leader isn't similar to its nodes, each tile yields a separate component. Compare representatives of those
   components in further tiles, and repeat while each round at least halves their number.
3. Prune from the open buckets any node that shares too few shingles with other components to match one, which removes
   texts that only share boilerplate. Compare the rest across pairs of blocks, so no candidate edge is missed.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import PositionalFrame, to_python_values, with_row_udf
from tillhouse.llm.minhash import CirculantMinHash, shingle_hashes, extract_shingles
from tillhouse.operators.components import label_connected_components, relabel
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet

# Fixed cost added to each node's shingle count when sizing blocks, which caps the number of short texts per block.
_NODE_OVERHEAD = 100
# Components with at least this many nodes in open buckets get dedicated blocks, which needn't be compared together.
_LARGE_COMPONENT = 32
# Buckets with at most this many multi-node components skip the representative rounds before block-pair comparison.
_FEW_COMPONENTS = 8


def _find_tile_edges(
    tile: pa.Table, shingle_words: int, similarity: Fraction
) -> pa.Table:
    """Return edges connecting the components in a tile whose candidate pairs meet the similarity threshold."""
    vocab: dict[bytes, int] = {}
    sets = [
        np.array(
            [
                vocab.setdefault(shingle, len(vocab))
                for shingle in extract_shingles(text, shingle_words)
            ],
            int,
        )
        for text in to_python_values(tile["text"])
    ]
    is_shared = np.bincount(np.concatenate(sets)) > 1
    sizes, sets = np.array([len(ids) for ids in sets]), [
        ids[is_shared[ids]] for ids in sets
    ]
    n_shared = np.array([len(ids) for ids in sets])
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
    )
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    in_current_set = np.zeros(len(vocab), bool)

    for node in range(1, len(sets)):
        # Minimum intersection size for the Jaccard similarity to reach `similarity`.
        min_overlap = -(
            -similarity.numerator
            * (sizes[:node] + sizes[node])
            // sum(similarity.as_integer_ratio())
        )
        candidates = np.flatnonzero(
            (labels[:node] != labels[node])
            & (np.minimum(n_shared[:node], n_shared[node]) >= min_overlap)
        )
        candidates = candidates[(buckets[candidates] == buckets[node]).any(axis=1)]
        in_current_set[sets[node]] = True
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if (
                np.count_nonzero(in_current_set[sets[candidate]])
                >= min_overlap[candidate]
            ):
                labels[labels == max(labels[node], labels[candidate])] = min(
                    labels[node], labels[candidate]
                )
                candidates = candidates[labels[candidates] != labels[node]]
        in_current_set[sets[node]] = False
    return pa.table(
        {
            "node": initial_labels[initial_labels != labels],
            "other": labels[initial_labels != labels],
        }
    )


def _select_representatives(memberships: DataFrame, seed: int) -> DataFrame:
    """Sample one node per multi-node component in buckets with many such components, using the bucket as `home`."""
    representative = min_by(
        struct("node", "size"), xxhash64(lit(seed), "bucket", "node")
    ).alias("envoy")
    groups = memberships.groupBy(col("bucket").alias("home"), "component").agg(
        representative, F.count("*").alias("nodes")
    )
    groups = groups.filter("nodes > 1").select("home", "component", "envoy.*")
    fragmented_buckets = (
        groups.groupBy("home").count().filter(col("count") > _FEW_COMPONENTS)
    )
    return join_aggregate(groups, fragmented_buckets, ["home"], "left_semi")


class _ComponentSearch:
    def __init__(
        self,
        shingle_words: int,
        similarity: float,
        block_shingles: int,
        scratch: ScratchSpace,
    ):
        self._shingle_words = shingle_words
        self._similarity = Fraction(similarity).limit_denominator(10**6)
        self._block_shingles = block_shingles
        self._table = scratch.table

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the `component` of each `node` that has a candidate. Nodes join to `texts` on `digest` and `id`."""
        memberships = nodes.select("node", explode("buckets").alias("bucket"))
        buckets = memberships.groupBy("bucket").agg(
            F.min("node").alias("lowest"), F.max("node").alias("highest")
        )
        memberships = self._table(
            memberships.join(
                self._table(buckets.filter("lowest < highest").drop("highest")),
                "bucket",
            )
        )
        candidates = (
            memberships.groupBy("node")
            .agg(F.min("lowest").alias("leader"))
            .join(nodes, "node")
        )
        candidates = self._table(
            self._in_blocks(candidates.withColumn("home", col("leader")))
        )
        texts = join_aggregate(
            texts, candidates, ["digest", "id"], nulls_match=True
        ).select("node", "buckets", "text")
        # Force a sort-merge join: near-duplicates compress so well that their file size could trigger a broadcast.
        texts = self._table(texts.dropDuplicates(["node"])).hint("merge")

        assignments = candidates.select(
            "node", "size", "leader", "block", col("node").alias("component")
        )
        leaders = assignments.select("block", col("leader").alias("node")).distinct()
        tile_nodes = (
            assignments.filter("node != leader").select("block", "node").union(leaders)
        )
        assignments = self._swept(
            assignments,
            tile_nodes.selectExpr("block AS tile", "node", "node AS component"),
            texts,
        )

        prev_count = math.inf
        for seed in count():
            memberships = self._open(
                memberships.select("node", "bucket").join(assignments, "node")
            )
            representatives = self._table(_select_representatives(memberships, seed))
            if not 0 < (n_representatives := representatives.count()) <= prev_count / 2:
                break
            tile_nodes = self._in_blocks(representatives).selectExpr(
                "block AS tile", "node", "component"
            )
            assignments = self._swept(assignments, tile_nodes, texts)
            prev_count = n_representatives

        if not memberships.isEmpty():
            memberships = self._open(self._able_to_link(memberships, texts))
        if not memberships.isEmpty():
            assignments = self._swept(assignments, self._meetings(memberships), texts)
        return assignments.select("node", "component")

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Add `block` by hash-partitioning the nodes of each `home` into as many blocks as their total size needs."""
        nodes = self._table(nodes)
        n_blocks = ceil(
            F.sum(col("size") + _NODE_OVERHEAD) / self._block_shingles
        ).alias("blocks")
        block = struct("home", pmod(xxhash64("node"), "blocks").alias("number")).alias(
            "block"
        )
        return join_aggregate(
            nodes, nodes.groupBy("home").agg(n_blocks), ["home"]
        ).select(*nodes.columns, block)

    def _swept(
        self, assignments: DataFrame, seats: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Merge the components in `assignments` that are connected within any `tile`. `seats` maps nodes to tiles."""
        shingle_words = self._shingle_words
        similarity = self._similarity
        tiles = seats.join(texts, "node").groupBy("tile")
        edges = tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, shingle_words, similarity),
            "node bigint, other bigint",
        )
        return self._table(
            relabel(assignments, "component", label_connected_components(edges))
        )

    def _open(self, memberships: DataFrame) -> DataFrame:
        """Filter `memberships` to open buckets and add each bucket's minimum set size as `least_size`."""
        memberships = self._table(memberships.drop("least_size"))
        differs = {
            name: F.min(name) < F.max(name)
            for name in ("component", "block.home", "block.number")
        }
        is_open = differs["component"] & (
            differs["block.home"] | differs["block.number"]
        )
        buckets = memberships.groupBy("bucket").agg(
            is_open.alias("is_open"), F.min("size").alias("least_size")
        )
        return self._table(
            join_aggregate(
                memberships, buckets.filter("is_open").drop("is_open"), ["bucket"]
            )
        )

    def _able_to_link(self, memberships: DataFrame, texts: DataFrame) -> DataFrame:
        """Filter `memberships` to nodes that share enough shingles with other components to reach the threshold."""
        shingle_words = self._shingle_words
        node_texts = (
            memberships.select("node", "component")
            .distinct()
            .join(texts.drop("buckets"), "node")
        )
        shingles = with_row_udf(
            node_texts,
            ["text"],
            "shingles array<bigint>",
            lambda text: (shingle_hashes(text, shingle_words),),
        )
        shingles = shingles.select(
            "node", "component", explode("shingles").alias("shingle")
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_foreign")
        )
        shared_counts = (
            shingles.join(
                self._table(shingle_flags.filter("is_foreign")), "shingle", "left_semi"
            )
            .groupBy("node")
            .count()
        )
        # Upper bound on similarity: assume all shared shingles occur in the bucket's smallest set.
        min_union = col("size") + greatest(col("least_size") - col("count"), lit(0))
        can_match = (
            col("count") * self._similarity.denominator
            >= min_union * self._similarity.numerator
        )
        return memberships.join(shared_counts, "node").filter(can_match).drop("count")

    def _meetings(self, memberships: DataFrame) -> DataFrame:
        """Assign each node to one `tile` per pairing of its block with a block that shares one of its buckets."""
        nodes = memberships.select("node", "size", "leader", "component").distinct()
        nodes = join_aggregate(nodes, nodes.groupBy("component").count(), ["component"])
        # Large components get a negative `home`, so it can't collide with a leader's id.
        block_key = when(
            col("count") >= _LARGE_COMPONENT, -1 - col("component")
        ).otherwise(col("leader"))
        nodes = self._in_blocks(nodes.withColumn("home", block_key)).select(
            "node", "component", "block"
        )
        memberships = self._table(
            memberships.select("node", "bucket").join(nodes, "node")
        )

        # Split the join so that block pairs within a bucket's dominant component aren't generated just to be dropped.
        main_key = mode(
            when(col("block.home") < 0, col("block.home")), deterministic=True
        ).alias("main")
        memberships = join_aggregate(
            memberships, memberships.groupBy("bucket").agg(main_key), ["bucket"]
        )
        memberships = self._table(
            memberships.withColumn("is_main", expr("block.home <=> main"))
        )
        blocks = memberships.selectExpr(
            "bucket", "is_main", "block AS other"
        ).distinct()
        non_main_pairs = join_aggregate(
            memberships, blocks.filter("NOT is_main").drop("is_main"), ["bucket"]
        )
        main_pairs = join_aggregate(
            memberships.filter("NOT is_main"),
            blocks.filter("is_main").drop("is_main"),
            ["bucket"],
        )
        block_pairs = non_main_pairs.unionByName(main_pairs).filter(
            "block.home >= 0 OR block.home != other.home"
        )
        tile = xxhash64(least("block", "other"), greatest("block", "other")).alias(
            "tile"
        )
        return block_pairs.select(tile, "node", "component").distinct()


def _with_id_and_digest(frame: PositionalFrame) -> DataFrame:
    digest = unhex(sha2(coalesce(frame["text"], lit("")), 256))
    return frame.rows.withColumns({"id": frame["doc_id"], "digest": digest})


def _cluster_distinct_texts(
    frame: PositionalFrame,
    shingle_words: int,
    similarity: float,
    seed: int,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per distinct text with its `digest`, shingle set `size`, lowest `id`, `copies` and `component`."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the similarity lies above 0 and up to 1, and a shingle has at least one word"
        )
    minhash = CirculantMinHash(similarity, seed=seed)

    def compute_signature(text: str | None) -> tuple[int, Sequence[int]]:
        hashes = shingle_hashes(text, shingle_words)
        return len(hashes), minhash.buckets(hashes)

    texts = _with_id_and_digest(frame).select(
        "id", "digest", frame["text"].alias("text")
    )
    by_digest = with_row_udf(
        texts, ["text"], "size bigint, buckets array<bigint>", compute_signature
    ).groupBy("digest", "size")
    nodes = by_digest.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = scratch.table(nodes.withColumn("node", monotonically_increasing_id()))
    labels = _ComponentSearch(
        shingle_words, similarity, block_shingles, scratch
    ).components(nodes.drop("copies"), texts)
    component = coalesce("component", "node").alias("component")
    return scratch.table(
        nodes.join(labels, "node", "left").select(
            "digest", "size", "id", "copies", component
        )
    )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    seed: int = 0,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Cluster the rows of `docs` (`doc_id`, `text`) whose word shingle sets are similar, directly or transitively.

    Two texts match if the exact Jaccard similarity of their shingle sets is at least `similarity`; LSH misses one in
    a million matches at that threshold. Adds or replaces the columns `n_shingles`, `component_id` (the smallest
    `doc_id` in the connected component) and `kept` (whether `component_id` is the row's own id).

    Texts that are null or have no words match nothing. A row with a null id is kept only if every id in its component
    is null. Rows with duplicate ids are each clustered by their own text, and the same `kept` rule applies to each.
    Empty input returns no rows. `block_shingles` controls memory use per task and doesn't affect the result.
    """
    frame = PositionalFrame(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        nodes = _cluster_distinct_texts(
            frame, shingle_words, similarity, seed, block_shingles, scratch
        )
        min_ids = nodes.groupBy("component").agg(F.min("id").alias("lowest"))
        digest_lookup = checkpoint_to_parquet(
            join_aggregate(nodes, min_ids, ["component"]).select(
                "digest", "size", "lowest"
            )
        )

    component = when(col("size") > 0, col("lowest")).otherwise(col("id"))
    new_cols = {
        "n_shingles": col("size"),
        "component_id": component,
        "kept": component.eqNullSafe(col("id")),
    }
    return frame.restore(
        _with_id_and_digest(frame).join(digest_lookup, "digest").withColumns(new_cols),
        *new_cols,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    seed: int = 0,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster that `mark_near_duplicates` finds.

    The row with the smallest id is kept, with nulls last. Ties on id are broken by keeping one row with the lowest text
    digest. Texts without words belong to no cluster and are always kept. Empty input returns no rows.
    """
    frame = PositionalFrame(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        nodes = _cluster_distinct_texts(
            frame, shingle_words, similarity, seed, block_shingles, scratch
        ).filter("size > 0")
        canonical = F.min(
            struct(isnull("id").alias("has_no_id"), "id", "digest")
        ).alias("keeper")
        clusters = nodes.groupBy("component").agg(
            canonical, F.sum("copies").alias("members")
        )
        # Most clusters are singletons and need no deduplication; excluding them greatly shrinks the join to the texts.
        duplicates = join_aggregate(
            nodes, clusters.filter("members > 1"), ["component"]
        )
        digest_lookup = checkpoint_to_parquet(
            duplicates.selectExpr(
                "digest", "id AS lowest", "digest = keeper.digest AS wins"
            )
        )

    rows = _with_id_and_digest(frame)
    deduped = rows.join(digest_lookup, "digest", "left").filter(
        "wins IS NULL OR (wins AND id <=> lowest)"
    )
    # Only rows with the same id can tie, so checking the id column is enough to tell whether this step is needed.
    if not rows.groupBy("id").count().filter("count > 1").isEmpty():
        deduped = deduped.filter("wins IS NULL").union(
            deduped.filter("wins").dropDuplicates(["digest"])
        )
    return frame.restore(deduped)
