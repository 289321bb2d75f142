"""Clustering vectors around centroids with built-in expressions only.

Components become integers, so distances and means are exact and every rerun ends in the same
clusters, however Spark deals the rows. The centroids stand in the plan as literal arrays:
assigning a vector is one expression over its own row, and a round's new centroids come from
column sums that each task adds up before anything crosses the network. All that passes between
rounds is one row for each cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import read_table

#: Components from this size on could make a squared distance too large for a long.
TOO_LARGE = float(1 << 27)


def distance_part(vector: Column, centre: list[int]) -> Column:
    """Squared Euclidean distance of an array of longs to a fixed point c, but for the vector's own
    squares, which are the same for every point: |c|^2 - 2 cx."""
    point = F.expr(f"array({', '.join(f'{-2 * x}L' for x in centre)})")
    return F.aggregate(F.zip_with(vector, point, lambda x, c: x * c),
                       F.lit(sum(x * x for x in centre)).cast("long"), lambda total, part: total + part)


def nearest_centre(vector: Column, centres: list[list[int]]) -> Column:
    """``part, cluster`` of the nearest centre; of equally near ones the first."""
    return F.array_min(F.array(*[
        F.struct(distance_part(vector, c).alias("part"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)]))


def _squares(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0).cast("long"), lambda total, x: total + x * x)


def _assigned(rows: DataFrame, centres: list[list[int]]) -> DataFrame:
    return rows.withColumn("near", nearest_centre(F.col("vector"), centres))


def _moved(rows: DataFrame, centres: list[list[int]]) -> list[list[int]]:
    """Every centre at the mean of its vectors, rounded down; one without vectors stays."""
    sums = _assigned(rows, centres).groupBy("near.cluster").agg(
        F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(len(centres[0]))])
    out = list(centres)
    for cluster, count, *totals in sums.collect():
        out[cluster] = [total // count for total in totals]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable
    row of ``vectors`` (``vec_id, embedding``).

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors
    whose ids come first by a hash with ``seed``. ``distance`` is squared; the inertias add it
    up over the cluster and over all rows (NULL if the sum exceeds a long); ``centroid_sha256``
    is a hash of the cluster's final centroid, so that two runs can be compared.

    Vectors of another length, with missing or non-finite components, or with one of 2^27 or
    more after scaling take no part. A row without id is assigned but never a first centroid.
    Repeated rows count each time. Fewer vectors than ``clusters`` make fewer clusters, and an
    empty table gives no rows. ``vectors`` is read once a round, so write costly inputs first.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) * scale < TOO_LARGE, F.lit(False)))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where((F.size("embedding") == components) & fine)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")))
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = rows.where(F.col("vec_id").isNotNull()).orderBy(draw, "vec_id", "vector").limit(clusters)
    centres = [list(r["vector"]) for r in first.select("vector").collect()] or [[0] * components]
    for _ in range(rounds):
        before, centres = centres, _moved(rows, centres)
        if centres == before:
            break
    distance = F.col("near.part") + _squares(F.col("vector"))
    sums = (_assigned(rows, centres).groupBy("near.cluster")
            .agg(F.sum(distance.cast("decimal(20,0)"))).collect())
    inertia = {cluster: int(total) for cluster, total in sums}

    def long(value: int) -> Column:
        return F.lit(value if value < 1 << 63 else None).cast("long")

    def of_cluster(values: list[Column]) -> Column:
        return F.get(F.array(*values), F.col("near.cluster"))

    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return _assigned(rows, centres).select(
        "vec_id", "near.cluster", distance.alias("distance"),
        of_cluster([long(inertia.get(i, 0)) for i in range(len(centres))]).alias("cluster_inertia"),
        long(sum(inertia.values())).alias("inertia"),
        of_cluster([F.lit(n) for n in names]).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The 64-component vectors of ``embeddings`` in eight clusters, after ten rounds."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
