"""Cluster stems with similar measure means to find candidates for a coarser dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from sheetfold.analysis.percentages import compute_percentage_totals
from sheetfold.scratch import stage
from sheetfold.settings import DEFAULT_SETTINGS, Settings


def cluster_stems(
    rows: DataFrame,
    names: DataFrame,
    categories: Sequence[str],
    n_clusters: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run k-means on each stem's per-family means over all sheets, skipping stems missing any."""
    totals_df = compute_percentage_totals(rows, names, categories, ["stem"], settings)
    family_means = {}
    for family in settings.families:
        in_family = col("measure") == family.name
        total, n_values = (
            F.sum(when(in_family, col(name))) for name in ("total", "n_values")
        )
        family_means[f"{family.name.lower()}_mean"] = total / n_values

    means_df = totals_df.groupBy("stem").agg(
        *(mean.alias(name) for name, mean in family_means.items())
    )
    stems_df = stage(means_df.dropna())
    if stems_df.isEmpty():
        return stems_df.withColumn("cluster_no", lit(0))
    features_df = stems_df.withColumn("features", array_to_vector(array(*family_means)))
    kmeans = KMeans(k=n_clusters, predictionCol="cluster_no", maxIter=30, seed=1)
    return kmeans.fit(features_df).transform(features_df).drop("features")
