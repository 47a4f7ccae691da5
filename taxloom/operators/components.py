"""Connected components by randomised contraction.

Each iteration maps every node to a representative: the minimum of the node and its neighbours under
a random ordering. This merges a constant fraction of the nodes regardless of graph topology, so
even long chains need only a logarithmic number of iterations, each on fewer edges than the last
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.operators.joins import salted_join
from taxloom.sources.scratch import Scratch, save


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` in a bigint edge list (``a``, ``b``)."""
    mappings, prev_scratch = [], None
    while not mappings or not edges.isEmpty():
        # Reusing each seed for two iterations contracts a star of any size into a single node.
        mappings.append(save(_pick_min_neighbours(edges, seed=len(mappings) // 2)))
        scratch = Scratch(edges.sparkSession, "edges")
        edges = _contract_edges(edges, mappings[-1], scratch)
        if prev_scratch:
            prev_scratch.remove()
        prev_scratch = scratch
    prev_scratch.remove()

    labels = mappings.pop().toDF("node", "label")
    for mapping in reversed(mappings):
        next_labels = labels.toDF("name", "label")
        # A representative with no edges left in the next iteration is its component's final label.
        joined_df = salted_join(
            mapping, next_labels, ["name"], "left", spread_by="node"
        )
        labels = save(
            joined_df.select("node", F.coalesce("label", "name").alias("label"))
        )
    return labels


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("name")
        )
        .groupBy("node")
        .agg(F.min_by("name", hash_node("name")).alias("name"))
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, scratch: Scratch
) -> DataFrame:
    a_mapped_df = salted_join(
        edges, mapping.toDF("a", "x"), ["a"], "inner", spread_by="b"
    )
    mapped_df = salted_join(
        a_mapped_df,
        mapping.toDF("b", "y"),
        ["b"],
        "inner",
        spread_by="a",
        keys_of=edges,
    )
    return scratch.save(
        mapped_df.filter("x != y")
        .selectExpr("least(x, y) as a", "greatest(x, y) as b")
        .distinct()
    )
