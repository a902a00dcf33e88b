"""Operating points at wanted rates."""

from gridrisk.operators import evaluate as ev


def test_points_at_rates(spark):
    # Made-up curve: 0.7 and 0.9 are equally near to 0.8, so the higher threshold wins.
    curve = spark.createDataFrame([("a", float("inf"), 0.0, 0.0), ("a", 0.6, 0.1, 0.7), ("a", 0.3, 0.5, 0.9), ("a", 0.0, 1.0, 1.0),
                                   ("no fires", float("inf"), 0.0, None), ("no fires", 0.2, 1.0, None)], "model string, threshold double, fpr double, tpr double")
    got = {(r["model"], r["rate"]): r["threshold"] for r in ev.points_at_rates(curve, {"tpr": [0.8], "fpr": [0.4]}, ["model"]).collect()}
    assert got == {("a", "tpr"): 0.6, ("a", "fpr"): 0.3, ("no fires", "tpr"): None, ("no fires", "fpr"): float("inf")}
