"""Segments and campaign targeting on made-up customers."""

import glob

import numpy as np
import pandas as pd
import pytest
from clientele.plans.targeting import BEHAVIOUR, assign_segments, find_segments, lift_by_decile
from clientele.sources.tables import PRODUCT_COLUMNS


@pytest.fixture(scope="module")
def customers():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 400, (4, len(BEHAVIOUR)))
    rows = np.vstack([c + rng.integers(0, 60, (80, len(BEHAVIOUR))) for c in centres])
    rows = np.vstack([rows, rows[:40]])
    return pd.DataFrame(rows, columns=BEHAVIOUR).assign(num_deals=3, id=np.arange(len(rows)))


def test_segment_laws(spark, customers):
    df = spark.createDataFrame(customers)
    members, segments = find_segments(df, 4)
    got = members.toPandas().sort_values("id")
    again = find_segments(df.repartition(7), 4)[0].toPandas().sort_values("id")
    assert got["segment"].tolist() == again["segment"].tolist()
    assert got["segment"][:40].tolist() == got["segment"][-40:].tolist()        # equal behaviour
    x = customers[BEHAVIOUR].to_numpy(float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    means = np.array([x[got["segment"] == s].mean(axis=0) for s in range(1, 5)])
    apart = np.linalg.norm(x[:, None] - means, axis=2)
    own = apart[np.arange(len(x)), got["segment"] - 1]
    np.testing.assert_allclose(got["distance"], own, atol=1e-6)
    assert np.mean(own <= apart.min(axis=1) + 1e-9) >= 0.99
    spend = customers[PRODUCT_COLUMNS].sum(axis=1).groupby(got["segment"].to_numpy()).mean()
    assert spend.is_monotonic_decreasing and len(spend) == 4

    profile = segments.toPandas()
    assert profile["customers"].tolist() == got["segment"].value_counts().sort_index().tolist()
    new = assign_segments(df.where("id % 9 = 0"), segments).toPandas().sort_values("id")
    assert new["segment"].tolist() == (apart.argmin(axis=1) + 1)[::9].tolist()


def test_no_segment_is_empty_while_behaviours_differ(spark, customers):
    # One large group and four single customers who differ little.
    few = pd.concat([customers.iloc[[0]]] * 200 + [customers.iloc[[0]].assign(recency=r) for r in (500, 501, 502, 503)])
    df = spark.createDataFrame(few.assign(id=np.arange(204)))
    assert find_segments(df, 5)[0].select("segment").distinct().count() == 5
    assert find_segments(df.where("id < 202"), 5)[0].select("segment").distinct().count() == 3
    assert find_segments(df.limit(0), 5)[0].isEmpty()


@pytest.mark.parametrize("size", [0, 3, 23])
def test_deciles(spark, size):
    rows = [(i, int(i < 2), float(-(i // 2))) for i in range(size)]
    out = lift_by_decile(spark.createDataFrame(rows, "id long, response int, score double")).orderBy("decile").collect()
    sizes = [3, 3, 3] + [2] * 7 if size == 23 else [1] * size
    assert [(r["decile"], r["customers"]) for r in out] == list(enumerate(sizes, 1))
    if size:
        first = out[0]
        assert first["responses"] == min(2, sizes[0])
        assert first["lift"] == pytest.approx(first["responses"] / sizes[0] / (2 / size)) and out[-1]["lift"] == 0


def test_turns_of_the_segment_search_store_nothing(spark, customers):
    stored_rdds = lambda: len(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/rdd-*"))
    df, before = spark.createDataFrame(customers), stored_rdds()
    find_segments(df, 4)
    assert stored_rdds() - before <= 1                       # the rows that all turns read
