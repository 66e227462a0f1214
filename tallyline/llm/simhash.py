"""Detect near-duplicate documents using SimHash (Charikar, 2002) and BK-tree neighbour search.

Fingerprints are deduplicated first, so exact copies add no search cost. They are then partitioned
into *shards* by pairs of bit blocks, such that any two within the radius share a shard (Manku, Jain
and Das Sarma, 2007). Executors build one tree per shard, or several for a large shard. The trees
are joined to the fingerprints that query them, using a broadcast join if they are small enough.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm.bk_tree import BKTree
from tallyline.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    temp_column_name,
    join_findings,
)
from tallyline.llm.tasks import Batches, make_arrow_udf, map_batches, apply_text_udf
from tallyline.operators.components import connected_components
from tallyline.operators.joins import look_up
from tallyline.storage import materialize

HASH_SEED = 42

# Number of shingles per batch when counting hash bits.
_SHINGLE_BATCH_SIZE = 2**14


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, tree_size: int = 512
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the lowest id in the connected component, and `is_first` flags that document. `tree_size`,
    the number of fingerprints per tree in a large shard, affects only how work is partitioned.

    Texts are processed in full. Null and empty texts have fingerprint 0 and match like any other.
    Null ids sort last, and a group with only null ids has a null `component_id`. The text hash
    breaks ties between equal ids, and duplicate rows get the same result. Other columns are
    ignored, and empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return _to_signed_array(fingerprint(text, shingle_words) for text in encoded)

    fingerprint_col = apply_text_udf(docs.sparkSession, compute_fingerprints, "bigint")
    fingerprints = materialize(
        docs.select(*document_key(), fingerprint_col.alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("own"), F.count("*").alias("n")
    )
    distinct = materialize(distinct)

    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance, tree_size)
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    grouped = distinct.join(roots, "fingerprint", "left").filter(
        "n > 1 or root is not null"
    )
    grouped = materialize(grouped.withColumn("root", F.coalesce("root", "fingerprint")))
    min_keys = grouped.groupBy("root").agg(F.min("own").alias("first"))
    min_keys = materialize(
        look_up(grouped, min_keys, ["root"]).select("fingerprint", "first")
    )

    min_key = F.coalesce("first", sort_key)
    return look_up(fingerprints, min_keys, ["fingerprint"], "left").select(
        *fingerprints.columns,
        min_key.doc_id.alias("component_id"),
        (min_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the first row of each group from `near_duplicate_groups`, with all its columns.

    If several rows share that id and text, an arbitrary one is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicate_keys = materialize(
        key_counts.filter("not is_first or count > 1").drop("count")
    )
    is_first_col = temp_column_name()
    flagged = join_findings(
        docs, duplicate_keys.withColumnRenamed("is_first", is_first_col)
    )
    deduped = flagged.filter(F.isnull(is_first_col))
    if not duplicate_keys.filter("is_first").isEmpty():
        deduped = deduped.union(
            flagged.filter(F.col(is_first_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(is_first_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (islice(words, n, None) for n in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs in `radius`.

    The input's `fingerprint` values must be distinct.
    """
    keys = (F.col("fingerprint").bitwiseAND(mask) for mask in _shard_masks(radius))
    shards = F.array(*(F.xxhash64(F.lit(n), key) for n, key in enumerate(keys)))
    entries = fingerprints.select("fingerprint", F.explode(shards).alias("shard"))
    sizes = entries.groupBy("shard").count().filter("count > 1")
    sizes = materialize(
        sizes.select("shard", F.ceil(F.col("count") / tree_size).alias("n_parts"))
    )

    def build_trees(members: pa.Array) -> pa.Array:
        return pa.array(
            [BKTree.build(values).to_bytes() for values in _to_unsigned_lists(members)],
            pa.binary(),
        )

    # Skip single-fingerprint shards, which have no neighbours to find.
    partitions = materialize(
        look_up(entries, sizes, ["shard"])
        .groupBy(
            "shard", F.pmod(F.xxhash64("fingerprint"), F.col("n_parts")).alias("part")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .withColumn(
            "tree",
            make_arrow_udf(fingerprints.sparkSession, build_trees, "binary")("members"),
        )
    )
    # Each shard partition queries its own tree and all earlier ones. Queries can run in any task.
    queries = partitions.select(
        "shard", "members", F.explode(F.sequence(F.lit(0), "part"))
    )
    queries = queries.toDF("shard", "members", "part").hint("rebalance")
    queries = look_up(
        queries, partitions.select("shard", "part", "tree"), ["shard", "part"]
    )

    def search_trees(batches: Batches) -> Batches:
        for batch in batches:
            edges = [
                edge
                for probes, tree in zip(
                    _to_unsigned_lists(batch["members"]), batch["tree"]
                )
                for edge in _spanning_forest(
                    probes, BKTree.from_bytes(tree.as_py()), radius
                )
            ]
            src = _to_signed_array(edge[0] for edge in edges)
            dst = _to_signed_array(edge[1] for edge in edges)
            yield pa.record_batch({"one": src, "other": dst})

    return materialize(
        map_batches(queries, search_trees, "one bigint, other bigint").distinct()
    )


def _spanning_forest(
    probes: list[int], tree: BKTree, radius: int
) -> list[tuple[int, int]]:
    """Return an edge from each non-root fingerprint to its component's minimum, via union-find."""
    parents: dict[int, int] = {}

    def find_root(value: int) -> int:
        while (parent := parents.get(value, value)) != value:
            parents[value] = parents.get(parent, parent)
            value = parent
        return value

    for probe in probes:
        for neighbour in tree.within(probe, radius):
            probe_root = find_root(probe)
            neighbour_root = find_root(neighbour)
            if probe_root != neighbour_root:
                parents[max(probe_root, neighbour_root)] = min(
                    probe_root, neighbour_root
                )
    return [(value, find_root(value)) for value in parents]


def _shard_masks(radius: int) -> list[int]:
    """Return a bitmask for each pair of the ``radius + 2`` bit blocks.

    Fingerprints within `radius` of each other are equal under at least one mask.
    """
    if not 0 <= radius <= 62:
        raise ValueError("the distance must be between 0 and 62 bits")
    n_blocks = radius + 2
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return _to_signed_array(a | b for a, b in combinations(blocks, 2)).to_pylist()


def _to_signed_array(values: Iterable[int]) -> pa.Array:
    return pa.array(np.fromiter(values, np.uint64).view(np.int64))


def _to_unsigned_lists(lists: pa.Array) -> Iterator[list[int]]:
    return (item.values.to_numpy().view(np.uint64).tolist() for item in lists)
