import numpy as np

from optlake.llm.whitening import whiten

ROWS = "vec_id long, embedding array<float>, n int"


def test_whitening_equals_a_direct_covariance(spark):
    made = np.random.default_rng(1)
    vectors = (made.normal(size=(300, 5)) @ made.normal(size=(5, 5))).astype(np.float32)
    odd = [(900, None, 0), (901, [], 0), (902, [1.0, None, 1.0, 1.0, 1.0], 0), (903, [float("nan")] * 5, 0), (904, [float("inf")] * 5, 0),
           (905, [1.0, 2.0], 0), (None, vectors[0].tolist(), 0), (0, vectors[0].tolist(), 0)]
    rows = spark.createDataFrame([(i, own.tolist(), 0) for i, own in enumerate(vectors)] + odd, ROWS).repartition(5)
    found = whiten(rows, count=3).toPandas()
    assert len(found) == 302 * 3 and found.vec_id.isna().sum() == 3 and not found.vec_id.ge(900).any()

    x = np.floor(64.0 * np.concatenate([vectors, vectors[:1], vectors[:1]]).astype(np.float64)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert (found.n == 302).all() and found.identity_error.max() < 1e-9
    for component in (1, 2, 3):
        own = found[(found.component == component) & (found.vec_id > 0)].sort_values("vec_id")
        expected = (x - x.mean(axis=0))[1:300] @ axes[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(own.whitened - expected).max(), np.abs(own.whitened + expected).max()) < 1e-8
        assert np.allclose(own.explained, values[-component] / values.sum())
    first = found[(found.vec_id == 7) & (found.component == 1)].deviation.iloc[0]
    whole = [[int(entry) for entry in row] for row in x]
    assert first == sum((302 * whole[7][i] - sum(row[i] for row in whole)) ** 2 for i in range(5))


def test_constant_dimensions_single_rows_and_empty_tables(spark):
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0, 2.0], 0)], ROWS)).toPandas()
    assert flat[flat.component == 1].whitened.abs().tolist() == [1.0, 1.0] and flat[flat.component == 2].whitened.isna().all()
    alone = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0)], ROWS)).collect()
    assert [(row.component, row.deviation, row.whitened, row.explained) for row in alone] == [(1, 0, None, 0.0), (2, 0, None, 0.0)]
    assert whiten(spark.createDataFrame([(1, None, 0)], ROWS)).count() == 0


def test_large_entries_keep_exact_deviations(spark):
    rows = whiten(spark.createDataFrame([(1, [2.0 ** 20, 0.0], 0), (2, [-2.0 ** 20, 0.0], 0), (3, [2.0 ** 40, 0.0], 0), (4, [-2.0 ** 40, 0.0], 0)], ROWS))
    found = {row.vec_id: row.deviation for row in rows.where("component = 1").collect()}
    assert found == {1: (4 * 2 ** 26) ** 2, 2: (4 * 2 ** 26) ** 2, 3: None, 4: None}
