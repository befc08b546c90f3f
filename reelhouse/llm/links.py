"""Connected components with a local contraction pass before the distributed iterations."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.operators.components import connected_components
from reelhouse.storage import InterimTable

EDGE_SCHEMA = "a bigint, b bigint"

_LINKS_PER_BATCH = 2**18


def resolve_components(edges: DataFrame) -> DataFrame:
    """Given ``(a, b)`` edges, return a ``(node, root)`` row for every node except each component's minimum.

    Many bands or trees emit the same edges, so each batch of about ``_LINKS_PER_BATCH`` is first contracted
    locally to star graphs, like a partial aggregate. This reduces both shuffle size and iteration count.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _LINKS_PER_BATCH:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    with InterimTable(edges.filter("a != b")) as stored_edges:
        n_batches = max(1, math.ceil(stored_edges.count() / _LINKS_PER_BATCH))
        return connected_components(
            stored_edges.coalesce(n_batches).mapInArrow(contract_partition, EDGE_SCHEMA)
        )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node to the minimum node in its component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"a": nodes, "b": nodes[roots]})
