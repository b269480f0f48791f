"""Connected components of the graph of duplicate pairs.

Alternates small-star and large-star steps (Kiveris et al., 2014). In the small-star step, each task contracts all of
its edges rather than those of a single vertex, so the shallow graphs formed by duplicates converge in one or two passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stayflow.llm.groups import map_groups
from stayflow.operators.joins import lookup
from stayflow.scratch import materialize

LINK_SCHEMA = "vertex long, component long"
_LINKS_PER_CONTRACTION = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for every non-root vertex. A component's id is its root, the smallest vertex.

    ``links`` must have two integer columns. The edge count never grows, and the loop runs until convergence.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(_contract_links(batch)) for batch in batches)

    # Contract before the first shuffle to limit skew: each vertex keeps at most one edge to a smaller vertex per batch.
    # The result depends on batch boundaries, so materialize it: a retried shuffle must not mix two contractions.
    links = links.toDF("vertex", "component").where("vertex != component")
    links = materialize(links.mapInArrow(contract_batches, LINK_SCHEMA))
    while True:
        links = materialize(
            map_groups(
                links,
                ["vertex"],
                _contract_links,
                LINK_SCHEMA,
                min_rows=_LINKS_PER_CONTRACTION,
            )
        )
        parents = materialize(_find_min_parents(links))
        if parents.where("unsettled").isEmpty():
            return parents.selectExpr("vertex", "parent AS component")
        with_parents = lookup(
            links, parents.selectExpr("vertex AS component", "parent"), ["component"]
        )
        links = with_parents.selectExpr(
            "vertex", "coalesce(parent, component) AS component"
        )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the given edges with one edge from each non-root vertex to the smallest vertex in its component."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(vertices))
    return vertices[is_leaf], vertices[root[is_leaf]]


def _contract_links(links: pa.Table | pa.RecordBatch) -> dict:
    vertex, component = contract_to_stars(
        links["vertex"].to_numpy(), links["component"].to_numpy()
    )
    return {"vertex": vertex, "component": component}


def _find_min_parents(links: DataFrame) -> DataFrame:
    """Return each vertex's smallest parent. A vertex is ``unsettled`` if it has multiple parents or is itself a parent."""
    endpoints = links.selectExpr(
        "stack(2, vertex, component, component, NULL) AS (vertex, parent)"
    )
    min_parents = endpoints.groupBy("vertex").agg(
        F.min("parent").alias("parent"),
        expr("min(parent) != max(parent) OR count(parent) < count(*) AS unsettled"),
    )
    return min_parents.where("parent IS NOT NULL")
