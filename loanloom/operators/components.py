"""Connected components by iterative graph contraction, first within each partition and then across partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup_join
from loanloom.workspace import checkpoint, releasing_checkpoints


@releasing_checkpoints
def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in the edge list ``links`` (columns ``node``, ``neighbour``) with its ``component``.

    Self-loops are ignored. Each task contracts its edges, ``links_per_task`` at a time, into star graphs whose roots
    are chosen by hash. Roots that share a node form the edges of the next iteration. A node with millions of edges is
    therefore reduced to one row per task before the shuffle, and even a path graph shrinks by a steady fraction in
    each iteration. The label is an arbitrary member of the component.
    """
    contractions = []
    edges = links.filter("node != neighbour")
    while True:
        local_components = _find_local_components(
            edges, len(contractions), links_per_task
        )
        roots = checkpoint(
            local_components.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        contractions.append(
            roots.select("node", F.array_min("roots").alias("component"))
        )
        edges = roots.selectExpr(
            "explode(roots) AS node", "array_min(roots) AS neighbour"
        ).filter("node != neighbour")
        edge_count = edges.count()
        if not edge_count:
            break
        edges = edges.repartition(
            math.ceil(edge_count / links_per_task), "neighbour", "node"
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        label_lookup = labels.selectExpr("node AS component", "component AS merged")
        joined = lookup_join(
            contraction, label_lookup, ["component"], spread_by=["node"]
        )
        labels = joined.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _find_local_components(
    edges: DataFrame, seed: int, links_per_task: int
) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component within each chunk of a partition's edges."""

    # Nested functions are serialised by value, so executors do not need this package installed.
    def contract_edges(endpoints: pa.Table) -> pa.RecordBatch:
        encoded = endpoints["node"].combine_chunks().dictionary_encode()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[encoded.indices.to_numpy()] = endpoints["draw"].to_numpy()
        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[encoded.indices.to_numpy()].reshape(-1, 2).T
        roots = np.arange(len(hashes))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        nodes = encoded.dictionary.take(hash_order)
        return pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(pa.RecordBatch.from_struct_array(batch["ends"].flatten()))
            if sum(map(len, buffer)) > 2 * links_per_task:
                yield contract_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield contract_edges(pa.Table.from_batches(buffer))

    structs = ", ".join(
        f"named_struct('node', {col}, 'draw', xxhash64({col}, {seed}))"
        for col in ("node", "neighbour")
    )
    dtype = edges.schema["node"].dataType.simpleString()
    # Sort for determinism: a retried task must contract the same chunks of edges to produce the same rows.
    ordered = edges.sortWithinPartitions("node", "neighbour")
    return ordered.selectExpr(f"array({structs}) AS ends").mapInArrow(
        contract_partition, f"node {dtype}, root {dtype}"
    )
