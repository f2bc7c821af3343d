"""Search index shard: posting lists split into blocks of similar documents, with block summaries.

The layout follows Bruch, Nardini, Rulli and Venturini (2024), but without index pruning. Term ids
are assigned by descending document frequency. A search traverses the posting lists from the rarest
term, so a document first seen in the list of term t contains no query term with a higher id. A
block summary for that list therefore only needs the element-wise maximum over terms 0 to t.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import ranges, run_starts

MAX_IMPACT = 1_000_000

SHARD_SCHEMA = (
    "doc_ids array<long>, terms array<long>,"
    " vector_sizes array<int>, vector_terms array<int>, impacts array<int>,"
    " list_sizes array<int>, members array<int>,"
    " list_blocks array<int>, block_sizes array<int>, summaries binary"
)

# Quantisation step for uint8 summaries. Values are rounded up so they remain valid upper bounds.
_SUMMARY_UNIT = -(-MAX_IMPACT // 255)
# Any list beyond the first N holds at most 1/N of the shard's postings and is scanned in full.
_MAX_CLUSTERED_LISTS = 2048
_CLUSTERING_TERMS = 128
_BLOCKS_PER_CLUSTER = 4


def build_shard(
    doc_ids: np.ndarray,
    vector_sizes: np.ndarray,
    term_hashes: np.ndarray,
    impacts: np.ndarray,
    block_size: int,
) -> pa.RecordBatch:
    """Build a ``SHARD_SCHEMA`` row from flattened sparse document vectors.

    ``vector_sizes`` gives each document's number of entries in ``term_hashes`` and ``impacts``.
    A posting list that fits in one block gets no summary, as scoring it directly is just as fast.
    """
    terms, inverse, list_sizes = np.unique(
        term_hashes, return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-list_sizes, kind="stable")
    terms = terms[frequency_order]
    list_sizes = list_sizes[frequency_order]
    term_ids = np.argsort(frequency_order)[inverse]
    doc_indices = np.repeat(np.arange(len(vector_sizes)), vector_sizes)
    all_postings = doc_indices[np.argsort(term_ids, kind="stable")]

    n_clustered = min(np.count_nonzero(list_sizes > block_size), _MAX_CLUSTERED_LISTS)
    vectors = np.zeros((len(vector_sizes), n_clustered), np.uint8)
    is_dense = term_ids < n_clustered
    vectors[doc_indices[is_dense], term_ids[is_dense]] = -(
        -impacts[is_dense] // _SUMMARY_UNIT
    )
    normalised_vectors = vectors[:, :_CLUSTERING_TERMS].astype(np.float32)
    normalised_vectors /= np.linalg.norm(normalised_vectors, axis=1, keepdims=True) + 1
    block_sizes, summaries = [], []
    for term_id, postings in enumerate(
        np.split(all_postings, list_sizes[:n_clustered].cumsum())[:-1]
    ):
        postings[:], block_starts = _cluster_into_blocks(
            postings, normalised_vectors, vector_sizes, block_size
        )
        block_sizes.append(np.diff(block_starts, append=len(postings)))
        # Pad short blocks by repeating their last posting, which does not change the maximum.
        padded_indices = block_starts[:, None] + np.minimum(
            np.arange(block_size), block_sizes[-1][:, None] - 1
        )
        summaries.append(
            vectors[postings[padded_indices], : term_id + 1].max(axis=1).tobytes()
        )

    doc_term_order = np.argsort(doc_indices * len(terms) + term_ids)
    int_columns = {
        "vector_sizes": vector_sizes,
        "vector_terms": term_ids[doc_term_order],
        "impacts": impacts[doc_term_order],
        "list_sizes": list_sizes,
        "members": all_postings,
        "list_blocks": np.array([len(sizes) for sizes in block_sizes]),
        "block_sizes": np.concatenate([[], *block_sizes]),
    }
    arrays = {"doc_ids": doc_ids, "terms": terms}
    arrays |= {name: values.astype(np.int32) for name, values in int_columns.items()}
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch(row | {"summaries": [b"".join(summaries)]})


def _cluster_into_blocks(
    postings: np.ndarray,
    normalised_vectors: np.ndarray,
    vector_sizes: np.ndarray,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings reordered into blocks, and the start offset of each block.

    Evenly spaced documents serve as centroids, and each document is assigned to the nearest one by
    cosine similarity. Each cluster is split into blocks of documents with similar term counts.
    """
    centroids = normalised_vectors[postings[:: _BLOCKS_PER_CLUSTER * block_size]]
    cluster_ids = (normalised_vectors[postings] @ centroids.T).argmax(axis=1)
    order = np.lexsort((vector_sizes[postings], cluster_ids))
    positions = np.arange(len(postings))
    offsets_in_cluster = positions - np.maximum.accumulate(
        positions * run_starts(cluster_ids[order])
    )
    return postings[order], np.flatnonzero(offsets_in_cluster % block_size == 0)


class TopKCollector:
    """Collect the top k documents for one query, ordered by descending score, then ascending id."""

    def __init__(self, k: int):
        self._count = k
        self.doc_ids, self.scores = np.zeros((2, 0), np.int64)

    @property
    def floor(self) -> int:
        """The minimum score a document needs to enter the top k."""
        return self.scores[-1] if len(self.scores) == self._count else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the candidates that meet the score threshold into the top k."""
        meets_threshold = scores >= self.floor
        if meets_threshold.any():
            doc_ids = np.concatenate([self.doc_ids, doc_ids[meets_threshold]])
            scores = np.concatenate([self.scores, scores[meets_threshold]])
            top_indices = np.lexsort((doc_ids, -scores))[: self._count]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class Shard:
    """Searchable view of a stored shard that tracks the number of blocks read and skipped."""

    def __init__(self, row: pa.RecordBatch):
        def read_array(name: str) -> np.ndarray:
            return row[name].flatten().to_numpy()

        self._doc_ids, self._terms, self._impacts = map(
            read_array, ("doc_ids", "terms", "impacts")
        )
        doc_indices = np.repeat(
            np.arange(len(self._doc_ids)), read_array("vector_sizes")
        )
        self._cells = doc_indices * len(self._terms) + read_array("vector_terms")
        self._members = read_array("members")
        self._list_sizes = read_array("list_sizes")
        self._list_starts = self._list_sizes.cumsum() - self._list_sizes
        block_counts = read_array("list_blocks")
        self._block_sizes = np.split(read_array("block_sizes"), block_counts.cumsum())
        flat_summaries = np.frombuffer(row["summaries"][0].as_buffer(), np.uint8)
        chunks = np.split(
            flat_summaries,
            (block_counts * np.arange(1, len(block_counts) + 1)).cumsum(),
        )
        self._summaries = [
            chunk.reshape(count, -1) for count, chunk in zip(block_counts, chunks)
        ]
        self.read_blocks = self.skipped_blocks = 0

    @cached_property
    def _by_hash(self) -> np.ndarray:
        return np.argsort(self._terms)

    def numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the shard-local term id for each hash, or -1 if the term is not in this shard."""
        positions = np.searchsorted(self._terms, term_hashes, sorter=self._by_hash)
        candidate_ids = self._by_hash.take(positions, mode="clip")
        return np.where(self._terms[candidate_ids] == term_hashes, candidate_ids, -1)

    def search(
        self, query_term_ids: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Score every document that could enter the query's top k and offer it to ``collector``."""
        order = np.argsort(query_term_ids)[np.count_nonzero(query_term_ids < 0) :]
        term_ids, weights = query_term_ids[order], weights[order]
        is_unvisited = np.ones(len(self._doc_ids), bool)

        def score_and_collect(doc_indices: np.ndarray) -> None:
            if len(doc_indices):
                collector.offer(
                    self._doc_ids[doc_indices],
                    self._scores(doc_indices, term_ids, weights),
                )

        n_clustered = np.searchsorted(term_ids, len(self._summaries))
        unclustered_terms = term_ids[n_clustered:]
        postings = self._members[
            ranges(
                self._list_starts[unclustered_terms],
                self._list_sizes[unclustered_terms],
            )
        ]
        score_and_collect(np.unique(postings))
        is_unvisited[postings] = False
        for i in reversed(range(n_clustered)):
            term_id, prefix = term_ids[i], slice(i + 1)
            upper_bounds = _SUMMARY_UNIT * (
                self._summaries[term_id][:, term_ids[prefix]] @ weights[prefix]
            )
            meets_threshold = upper_bounds >= collector.floor
            start = self._list_starts[term_id]
            n_blocks_read = np.count_nonzero(meets_threshold)
            postings = self._members[start : start + self._list_sizes[term_id]]
            if n_blocks_read:
                score_and_collect(
                    postings[
                        meets_threshold.repeat(self._block_sizes[term_id])
                        & is_unvisited[postings]
                    ]
                )
            is_unvisited[postings] = False
            self.read_blocks += n_blocks_read
            self.skipped_blocks += len(upper_bounds) - n_blocks_read

    def _scores(
        self, doc_indices: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores from the document vectors, batching the terms of long queries."""
        scores = np.zeros(len(doc_indices), np.int64)
        batch_size = 256
        for start in range(0, len(term_ids), batch_size):
            lookup_keys = (
                doc_indices[:, None] * np.int64(len(self._terms))
                + term_ids[start:][:batch_size]
            )
            positions = np.minimum(
                self._cells.searchsorted(lookup_keys), len(self._cells) - 1
            )
            impacts = self._impacts[positions] * (self._cells[positions] == lookup_keys)
            scores += impacts @ weights[start:][:batch_size]
        return scores
