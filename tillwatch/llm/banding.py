"""Tensored MinHash banding (Andoni and Indyk 2006), which reuses minhashes across LSH tables."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.draws import scrambled
from tillwatch.llm.batches import run_starts
from tillwatch.llm.words import HashLists
from tillwatch.session import get_parallelism

_KEYS_PER_SHARD = 2**18
_KEYS_PER_BLOCK = 2**20


@dataclass(frozen=True)
class Banding:
    """LSH scheme with ``collections`` groups of ``rows`` minhashes and a table per pair of groups.

    For example, 16 collections of 3 give 120 tables with six-minhash keys from only 48 minhashes,
    whereas independent bands would need 720.
    """

    collections: int
    rows: int = 3
    seed: int = 42

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> "Banding":
        """Return the smallest banding that meets ``max_miss_rate`` at the given similarity."""
        rows = 3 if similarity >= 0.7 else 2 if similarity >= 0.5 else 1
        schemes = (cls(collections, rows) for collections in count(2))
        return next(
            scheme
            for scheme in schemes
            if scheme.miss_rate(similarity) <= max_miss_rate
        )

    @property
    def tables(self) -> int:
        return self.collections * (self.collections - 1) // 2

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate: the probability that fewer than two collections match."""
        p_match = similarity**self.rows
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def half_keys(self, sets: HashLists) -> np.ndarray:
        """Return one hash per set and collection. Empty sets get all zeros."""
        rng = np.random.default_rng(self.seed)
        shape = (self.collections, self.rows, 2)
        permutations = rng.integers(2**32, size=shape, dtype=np.uint32) | 1
        is_nonempty = np.diff(sets.borders) > 0
        values = sets.values.astype(np.uint32)
        starts = sets.borders[:-1][is_nonempty]
        half_keys = np.zeros((len(is_nonempty), self.collections), np.uint64)
        for collection_idx, collection in enumerate(permutations):
            hashes = np.full(len(starts), collection_idx << 32, np.uint64)
            for factor, shift in collection:
                hashes = scrambled(
                    hashes ^ np.minimum.reduceat(values * factor + shift, starts)
                )
            half_keys[is_nonempty, collection_idx] = hashes
        return half_keys

    def table_keys(self, half_keys: np.ndarray) -> np.ndarray:
        """Combine pairs of half keys into one bucket key per set and table."""
        first, second = np.triu_indices(self.collections, 1)
        return scrambled(half_keys)[:, first] + half_keys[:, second]


def bucket_links(sketches: DataFrame, banding: Banding) -> DataFrame:
    """Return candidate edges (``left``, ``right``) that form a spanning tree of each LSH bucket.

    ``sketches`` must have ``doc_id`` and ``halves``. Within each block of rows, bucket members are
    linked to their minimum id. Only that representative is shuffled, then linked to the bucket's
    global minimum. A bucket of n documents yields n - 1 edges without being gathered in one task.
    """
    shards_by_size = sketches.count() * banding.tables // _KEYS_PER_SHARD
    num_shards = max(8 * get_parallelism(sketches.sparkSession), shards_by_size)

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for block in pa.table(batch).to_batches(
                _KEYS_PER_BLOCK // banding.tables + 1
            ):
                half_keys = np.frombuffer(
                    b"".join(block["halves"].to_pylist()), np.uint64
                )
                keys = banding.table_keys(half_keys.reshape(len(block), -1)).ravel()
                yield keys.view(np.int64), np.repeat(
                    block["doc_id"].to_numpy(), banding.tables
                )

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in iter_blocks(batches):
            yield from _link_to_representatives(keys, ids).to_batches()

    def shard_min_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in iter_blocks(batches):
            order, starts, min_ids = _buckets(keys, ids)
            yield _pack_by_shard(keys[order[starts]], min_ids, num_shards)

    def link_shard(shard: pa.Table) -> pa.Table:
        keys, ids = (
            shard[name].combine_chunks().flatten().to_numpy()
            for name in ("keys", "ids")
        )
        return _link_to_representatives(keys, ids)

    df = sketches.select("doc_id", "halves")
    edge_schema = "left long, right long"
    representatives = df.mapInArrow(
        shard_min_ids, "shard long, keys array<long>, ids array<long>"
    )
    global_edges = representatives.groupBy(col("shard")).applyInArrow(
        link_shard, edge_schema
    )
    return df.mapInArrow(link_blocks, edge_schema).unionByName(global_edges).distinct()


def _buckets(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the keys, plus each bucket's start offset and minimum id."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_starts(keys[order]))
    return order, starts, np.minimum.reduceat(ids[order], starts)


def _link_to_representatives(keys: np.ndarray, ids: np.ndarray) -> pa.Table:
    order, starts, min_ids = _buckets(keys, ids)
    left = ids[order]
    right = np.repeat(min_ids, np.diff(starts, append=len(keys)))
    edges = pa.table({"left": left, "right": right}).filter(left != right)
    return edges.group_by(["left", "right"], use_threads=False).aggregate([])


def _pack_by_shard(
    keys: np.ndarray, ids: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack keys and ids into one row per shard, far cheaper to shuffle than one row per key."""
    shard_ids = keys % num_shards
    order = np.argsort(shard_ids * len(keys) + np.arange(len(keys)))
    starts = np.flatnonzero(run_starts(shard_ids[order]))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]],
            "keys": pa.ListArray.from_arrays(offsets, keys[order]),
            "ids": pa.ListArray.from_arrays(offsets, ids[order]),
        }
    )
