"""Connected components of a document graph, using hooking and pointer jumping.

A *membership* table maps ``doc_id`` to ``component_id``, the minimum id in the component. The root
document itself has no row. Every step either supports partial aggregation or joins materialized
tables, where AQE splits skewed keys, so no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tillwatch.llm.tables import stored


def with_component(
    df: DataFrame, membership: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component id of the document in ``id_col``."""
    lookup = membership.select(
        col("doc_id").alias("member"), col("component_id").alias("root")
    )
    joined_df = df.join(lookup, col(id_col) == col("member"), "left")
    return joined_df.withColumn(output_col, coalesce("root", id_col)).drop(
        "member", "root"
    )


def get_cross_component_edges(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Map edge endpoints (``left``, ``right``) to their component ids and drop self-loops."""
    for endpoint in ("left", "right"):
        edges = with_component(edges, membership, endpoint, endpoint)
    return edges.filter(col("left") != col("right"))


def merge_components(
    edges: DataFrame, membership: DataFrame | None = None
) -> DataFrame:
    """Merge components connected by ``edges`` (``left``, ``right``) and return the new membership.

    Each iteration hooks every component onto its minimum neighbor, if that has a lower id, so two
    iterations at least halve the number of components that still have an edge.
    """
    if membership is None:
        membership = edges.selectExpr("left AS doc_id", "right AS component_id").limit(
            0
        )
    while True:
        edges = stored(get_cross_component_edges(edges, membership))
        if edges.isEmpty():
            return membership
        parents = edges.groupBy(greatest("left", "right").alias("doc_id")).agg(
            F.min(least("left", "right")).alias("component_id")
        )
        parents = _compress_paths(stored(parents))
        relabeled_df = with_component(
            membership, parents, "component_id", "component_id"
        )
        membership = stored(relabeled_df.unionByName(parents))


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = stored(with_component(parents, parents, "component_id", "above"))
        parents = grandparents.select("doc_id", col("above").alias("component_id"))
        if grandparents.filter(col("above") != col("component_id")).isEmpty():
            return parents
