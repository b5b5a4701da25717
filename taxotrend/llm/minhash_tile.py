"""Per-tile MinHash join: merge posting lists, count collisions and verify candidate pairs."""

import numpy as np
import pyarrow as pa

from taxotrend.llm.arrays import (
    min_per_group,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from taxotrend.llm.shingles import build_shingle_sets

_COORDINATES_PER_STRIDE = 64
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "neighbour": pa.int64()})


class TileJoin:
    """Join probe-side rows (``probes``) to build-side rows (``listed``) on shared posting lists.

    Rows with the same ``label`` are already connected. The ``leader`` is the first probe row.
    """

    def __init__(
        self, rows: pa.Table, width: int, min_collisions: int, percent: int
    ) -> None:
        self.percent = percent
        self.min_collisions = min_collisions
        self.nodes = rows["node"].to_numpy()
        self.labels = rows["label"].to_numpy().copy()
        self.open = rows["listed"].to_numpy().copy()
        probes = np.flatnonzero(rows["probes"].to_numpy())
        is_non_leader = self.nodes[probes] != rows["leader"][0].as_py()
        self.probes = probes[np.argsort(is_non_leader, kind="stable")]
        self.signatures = flatten_lists(rows["signature"])[0].reshape(rows.num_rows, -1)

        list_ids, self.list_offsets = flatten_lists(rows["lists"])
        _, self.lists, self.lengths = np.unique(
            list_ids, return_inverse=True, return_counts=True
        )
        row_indices = np.repeat(np.arange(rows.num_rows), np.diff(self.list_offsets))
        self.postings = row_indices[np.argsort(self.lists)]
        self.posting_offsets = lengths_to_offsets(self.lengths)

        hashes, self.set_offsets = build_shingle_sets(
            rows["text"].combine_chunks(), width
        )
        unique_hashes, self.shingles = np.unique(hashes, return_inverse=True)
        self.sizes = np.diff(self.set_offsets)
        self.in_probe = np.zeros(len(unique_hashes), bool)

    def spanning_edges(self) -> pa.Table:
        """Merge matching components and link their representative nodes to the smallest one."""
        _, representatives = np.unique(self.labels, return_index=True)
        for row in self.probes:
            self.open[row] = False
            unconnected = self.open & (self.labels != self.labels[row])
            if unconnected.any():
                candidates = self._colliding(row, self._merged_lists(row, unconnected))
                matched_labels = self.labels[self._confirmed(row, candidates)]
                self.labels[np.isin(self.labels, matched_labels)] = self.labels[row]
        nodes = self.nodes[representatives]
        min_nodes = min_per_group(nodes, self.labels[representatives])
        return pa.table([nodes, min_nodes], _EDGES_SCHEMA).filter(nodes != min_nodes)

    def _merged_lists(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Return eligible rows that share a posting list with ``row`` and pass the size filter."""
        list_ids = self.lists[self.list_offsets[row] : self.list_offsets[row + 1]]
        shares_list = np.zeros(len(eligible), bool)
        shares_list[
            self.postings[
                concat_ranges(self.posting_offsets[list_ids], self.lengths[list_ids])
            ]
        ] = True
        smaller, larger = (
            func(self.sizes, self.sizes[row]) for func in (np.minimum, np.maximum)
        )
        return np.flatnonzero(
            shares_list & eligible & (100 * smaller >= self.percent * larger)
        )

    def _colliding(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that reach ``min_collisions``, pruning early those that cannot."""
        signature_length = self.signatures.shape[1]
        max_collisions = np.full(len(candidates), signature_length)
        for start in range(0, signature_length, _COORDINATES_PER_STRIDE):
            chunk = self.signatures[:, start : start + _COORDINATES_PER_STRIDE]
            max_collisions -= np.count_nonzero(chunk[candidates] != chunk[row], axis=1)
            can_match = max_collisions >= self.min_collisions
            candidates = candidates[can_match]
            max_collisions = max_collisions[can_match]
        return candidates

    def _confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        probe_shingles = self.shingles[
            self.set_offsets[row] : self.set_offsets[row + 1]
        ]
        sizes = self.sizes[candidates]
        self.in_probe[probe_shingles] = True
        hits = self.in_probe[
            self.shingles[concat_ranges(self.set_offsets[candidates], sizes)]
        ]
        self.in_probe[probe_shingles] = False
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * overlap >= self.percent * (len(probe_shingles) + sizes - overlap)
        ]
