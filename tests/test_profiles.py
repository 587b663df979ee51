"""Clusters of demand profiles come to rest, however many rounds that takes."""

import numpy as np

from shelfwise.plans.analysis import kmeans_profiles
from shelfwise.sources.workspace import work_dir


def test_clusters_rest_after_a_short_fit(spark):
    work_dir(spark, "profiles")  # sets the folder for checkpoints
    # Made-up shares of two weekdays, spread evenly: centers move for many rounds.
    profiles = spark.range(300).selectExpr(
        "'AZ_1' AS store_id", "string(id) AS item_id", "array(id / 300, 1 - id / 300, 0D, 0D, 0D, 0D, 0D) AS profile")
    found = kmeans_profiles(profiles, k=3, fit_rounds=1).join(profiles, ["store_id", "item_id"]).toPandas()
    points, cluster = np.stack(found["profile"].to_numpy()), found["cluster"].to_numpy()
    centers = np.stack([points[cluster == k].mean(axis=0) for k in range(3)])
    apart = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (apart[np.arange(len(points)), cluster] <= apart.min(axis=1) + 1e-9).all()
