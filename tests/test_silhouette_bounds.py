"""Silhouette limits against all pairs of points."""

from __future__ import annotations

import numpy as np

from sparklens.operators import ml
from sparklens.sources import sinks


def plain_silhouette(x, labels):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    found = []
    for i, own in enumerate(labels):
        same = (labels == own).sum()
        if same == 1:
            found.append(0.0)
            continue
        a = distance[i, labels == own].sum() / (same - 1)
        b = min(distance[i, labels == other].mean() for other in set(labels) - {own})
        found.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(found)


def test_limits_hold_and_narrow_with_more_balls(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(m, 0.6, (120, 2)) for m in (0, 2, 5)] + [np.full((3, 2), 9.0)])
    labels = {"three": np.repeat([0, 1, 2, 2], [120, 120, 120, 3]), "lone": np.r_[np.zeros(362, int), 7], "one": np.zeros(363, int)}
    rows = [(float(a), float(b), *(int(v[i]) for v in labels.values())) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, three int, lone int, one int")
    width = {}
    for balls in (16, 4096):
        found = {r.labelling: r for r in ml.silhouette_bounds(df, ["a", "b"], list(labels), balls).collect()}
        for name in ("three", "lone"):
            exact = plain_silhouette(x, labels[name])
            assert found[name].low - 1e-9 <= exact <= found[name].high + 1e-9
            assert found[name].low <= found[name].silhouette <= found[name].high
        assert found["one"].silhouette is None
        width[balls] = found["three"].high - found["three"].low
    assert width[4096] < 0.1 < width[16]


def test_csv_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 40)
    path = sinks.write_tables({"t": spark.range(100).coalesce(1)}, str(tmp_path), "csv")["t"]
    assert len(spark.read.text(path).inputFiles()) == 3
