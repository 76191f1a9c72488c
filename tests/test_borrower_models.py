"""Borrower segments and category vectors."""

import numpy as np
from repaycast.plans.segments import segmented


def test_segments_are_nearest_to_their_own_mean(spark):
    points = [(i, [float(i % 8) * 10, float(i // 8 % 3)]) for i in range(96)]
    found = segmented(spark.createDataFrame(points, "user_id long, features array<double>")).toPandas()
    features = np.array([f for _, f in points])[found.user_id]
    means = np.array([features[found.segment == s].mean(axis=0) for s in range(8)])
    away = np.linalg.norm(features[:, None] - means[None], axis=2)
    assert np.allclose(found.score, away[np.arange(len(found)), found.segment])
    assert (found.score <= away.min(axis=1) + 1e-9).mean() >= 0.99
