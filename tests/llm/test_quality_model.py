import numpy as np

from marquee.llm import quality_model
from marquee.sources.tables import read_table
from tests.llm.conftest import data_dir


def test_learns_single_effects_and_an_interaction():
    rnd = np.random.default_rng(0)
    values = rnd.random((6000, 4))
    truth = (values[:, 0] > 0.6) ^ ((values[:, 1] > 0.5) & (values[:, 2] > 0.5))
    model = quality_model.fit(values[:4000], truth[:4000].astype(float))
    assert ((model.probability(values[4000:]) > 0.5) == truth[4000:]).mean() > 0.93
    assert quality_model.fit(np.zeros((0, 4)), np.zeros(0)).probability(values[:3]).tolist() == [0.5] * 3


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = quality_model.train(documents, labels.filter(~quality_model.held_out()))
    scored = quality_model.score(documents, model).join(labels, "doc_id").filter(quality_model.held_out()).toPandas()
    rank = scored["score"].rank()
    good = scored["quality"] == 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.97
    assert ((scored["score"] >= 0.3) == good).mean() > 0.95


def test_odd_rows(spark):
    rows = [(1, None, 3.0), (2, "", 1.0), (None, "word", None), (3, "a " * 50_000, 0.0), (3, "a " * 50_000, 0.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 7)], "doc_id long, quality int")
    model = quality_model.train(documents, labels)
    assert all(0 <= r.score <= 1 for r in quality_model.score(documents, model).collect())
    assert quality_model.score(documents.limit(0), model).count() == 0
    assert quality_model.train(documents, labels.limit(0)).probability(np.zeros((1, len(quality_model.FEATURES)))) == 0.5
