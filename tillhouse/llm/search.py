"""Exact maximum inner product search (MIPS) for any number of queries and candidates.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each (block, shard) pair
forms one *tile*, which is searched using norm buckets. A shard is a random sample of the candidates, so every tile
contains some of the highest-norm vectors and can use them for pruning.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.norm_buckets import top_k_inner_products, build_vectors

# Number of a tile's queries scored against a bucket per batch. Bounds the size of the pairwise matrix.
_QUERIES_AT_ONCE = 512


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Multiply each component by `scale` and floor it. Return null if any is null, non-finite or overflows 64 bits."""
    scaled = transform(embedding, lambda component: component.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < 2.0**63),
        transform(scaled, lambda x: floor(x)),
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    sizes = pc.list_value_length(tile["vector"]).to_numpy()
    values = np.zeros((len(sizes), sizes.max()), np.int64)
    values[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        tile["vector"]
    ).to_numpy()
    vectors = build_vectors(tile["id"].to_numpy(), values)
    is_query = tile["query"].is_valid().to_numpy()
    queries = vectors.take(is_query)
    candidates = vectors.take(~is_query)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        results.append(
            top_k_inner_products(
                queries.take(slice(start, start + _QUERIES_AT_ONCE)), candidates, k
            )
        )
        results[-1][0] += start
    query_indices, candidate_ids, scores = np.hstack(results)
    query_keys = tile["query"].drop_null().take(query_indices)
    return pa.table(
        {
            "query": query_keys,
            "query_id": queries.ids[query_indices],
            "vec_id": candidate_ids,
            "score": scores,
        }
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, tile_values: int = 2**21
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate candidates are kept. Queries are deduplicated, but different vectors with the same id are
    ranked separately. If either input is empty, so is the result.

    A tile holds up to about `tile_values` components from each input; square tiles minimise replication of both.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = df.selectExpr(
            "bigint(vec_id) AS id", "CAST(vector AS array<bigint>) AS vector"
        )
        return vectors.filter(
            "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
        )

    def get_num_partitions(df: DataFrame) -> int:
        return (df.agg(F.sum(size("vector") + k)).first()[0] or 0) // tile_values + 1

    def assign_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    queries = select_valid_vectors(queries).distinct()
    candidates = select_valid_vectors(candidates)
    num_blocks = get_num_partitions(queries)
    num_shards = get_num_partitions(candidates)
    tiled_queries = queries.withColumns(
        {
            "query": xxhash64("vector"),
            "block": assign_partition(num_blocks),
            "shard": explode_partitions(num_shards),
        }
    )
    tiled_candidates = candidates.withColumns(
        {"shard": assign_partition(num_shards), "block": explode_partitions(num_blocks)}
    )
    tiles = tiled_queries.unionByName(
        tiled_candidates, allowMissingColumns=True
    ).groupBy("block", "shard")
    tile_results = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k),
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
