"""Graph analytics over vertex and edge DataFrames (GraphX semantics, DataFrame algorithms).

Iterative jobs (PageRank, connected components) are joins and aggregates in a
driver loop; every few rounds the working table is checkpointed to the
cluster's checkpoint folder so the plan and lineage stay short. Edge-side
aggregates group by the receiving vertex with map-side partial sums, so a
vertex followed by a third of the graph is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def graph_vertices(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every account plus every edge endpoint; ``known`` marks ids with an account."""
    known = accounts.select(F.col("account_id").alias("id"), F.lit(True).alias("known"))
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    ends = ends.withColumn("known", F.lit(False))
    return known.unionByName(ends).groupBy("id").agg(F.max("known").alias("known"))


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    v = vertices.agg(F.count(F.lit(1)).alias("vertex_count"), F.count_if(~F.col("known")).alias("unknown_vertices"))
    e = edges.agg(F.count(F.lit(1)).alias("edge_count"), F.count_if(F.col("src") == F.col("dst")).alias("self_loops"))
    d = edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("distinct_edges"))
    return v.crossJoin(e).crossJoin(d)


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every vertex with an edge (a self loop counts in both)."""
    ends = (edges.select(F.col("src").alias("vertex"), F.lit(0).alias("i"), F.lit(1).alias("o"))
            .unionByName(edges.select(F.col("dst").alias("vertex"), F.lit(1).alias("i"), F.lit(0).alias("o"))))
    d = ends.groupBy("vertex").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def degree_stats(edges: DataFrame) -> DataFrame:
    d = degrees(edges)
    stats = d.agg(F.max("in_degree").alias("max_in"), F.max("out_degree").alias("max_out"),
                  F.max("degree").alias("max_degree"),
                  F.avg(F.when(F.col("in_degree") > 0, F.col("in_degree"))).alias("avg_in"),
                  F.avg(F.when(F.col("out_degree") > 0, F.col("out_degree"))).alias("avg_out"),
                  F.avg(F.when(F.col("degree") > 0, F.col("degree"))).alias("avg_degree"))
    return d.crossJoin(stats)


def pagerank(vertices: DataFrame, edges: DataFrame, rounds: int = 10, reset: float = 0.15,
             checkpoint_every: int = 3) -> DataFrame:
    """Static PageRank: start at 1, r = 0.15 + 0.85 × Σ r(u)/out(u); rescaled to sum to the vertex count."""
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = edges.select("src", "dst").join(out_deg, "src").withColumn("w", 1.0 / F.col("out")).drop("out").checkpoint()
    ids = vertices.select(F.col("id").alias("vertex"))
    ranks = ids.withColumn("rank", F.lit(1.0))
    for i in range(rounds):
        contrib = (weighted.join(ranks.withColumnRenamed("vertex", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        ranks = (ids.join(contrib.withColumnRenamed("dst", "vertex"), "vertex", "left")
                 .select("vertex", (F.lit(reset) + F.lit(1 - reset) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        if (i + 1) % checkpoint_every == 0:
            ranks = ranks.checkpoint()
    total = ranks.agg(F.sum("rank").alias("t"), F.count(F.lit(1)).alias("n"))
    return ranks.crossJoin(total).select("vertex", (F.col("rank") * F.col("n") / F.col("t")).alias("rank"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex that some edge joins to a smaller one: root is its component's smallest id.

    ``edges`` has columns ``a`` and ``b``; direction, self loops and repeats do not matter, and edges
    with a null end are left out. Alternating large-star and small-star rounds hang every vertex on its
    smallest known neighbour; the rounds grow with the logarithm of the component size, not with its
    diameter, and end only when nothing changes. Minima are combined before the shuffle, so a hub costs no more than others.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(below, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(below.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct())
        links = small.checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
        state = now


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components labelled by their smallest vertex id, with the size of each."""
    roots = component_roots(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = (vertices.select(F.col("id").alias("vertex")).join(roots, "vertex", "left")
              .select("vertex", F.coalesce("root", "vertex").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("vertex", "component", "component_size")


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Each undirected edge is oriented from the endpoint with the smaller
    (degree, id) to the larger, so a vertex's out-list holds at most about
    √(2m) entries; wedges are pairs of out-neighbours closed by a third edge.
    Every triangle is found exactly once and credited to its three vertices.
    """
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    deg = (pairs.select(F.col("a").alias("v")).unionByName(pairs.select(F.col("b").alias("v")))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    with_deg = (pairs.join(deg.withColumnRenamed("v", "a").withColumnRenamed("d", "da"), "a")
                .join(deg.withColumnRenamed("v", "b").withColumnRenamed("d", "db"), "b"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = with_deg.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                               F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
                               F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv"))
    rank = F.struct("dv", "v")
    e1 = oriented.select("u", F.col("v").alias("x"), rank.alias("rx"))
    e2 = oriented.select("u", F.col("v").alias("y"), rank.alias("ry"))
    wedges = e1.join(e2, "u").where(F.col("rx") < F.col("ry")).select("u", "x", "y")
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    tri = wedges.join(closing, ["x", "y"])
    credits = (tri.select(F.col("u").alias("vertex")).unionByName(tri.select(F.col("x").alias("vertex")))
               .unionByName(tri.select(F.col("y").alias("vertex"))).groupBy("vertex")
               .agg(F.count(F.lit(1)).alias("triangles")))
    per_vertex = (vertices.select(F.col("id").alias("vertex")).join(credits, "vertex", "left")
                  .withColumn("triangles", F.coalesce("triangles", F.lit(0))))
    total = per_vertex.agg((F.sum("triangles") / 3).cast("bigint").alias("total_triangles"))
    return per_vertex.crossJoin(total)


def follow_leaders(edges: DataFrame, k: int = 3) -> DataFrame:
    d = degrees(edges)
    out = []
    for kind, col in (("in", "in_degree"), ("out", "out_degree")):
        order = [F.desc(col), F.asc("vertex")]
        top = d.where(F.col(col) > 0).orderBy(*order).limit(k)
        out.append(top.select(F.lit(kind).alias("kind"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                              "vertex", F.col(col).alias("degree")))
    return out[0].unionByName(out[1])
