"""The recording classifier on features made up for the tests."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from logweave.operators.quality import FEATURES, bad_recording_classifier, fail_probability
from logweave.sources.tables import LOG_FILE_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA


@pytest.mark.parametrize("labels", [(0.0, 1.0), (1.0,), (0.0,)])
def test_probability_equals_the_model(spark, labels):
    rows = [(labels[(i // 3) % len(labels)], *[float((i * 7 + j * j) % 11) for j in range(len(FEATURES))]) for i in range(40)]
    table = spark.createDataFrame(rows, ["label", *FEATURES])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(vectors)
    for r in table.withColumn("got", fail_probability(model)).collect():
        features = Vectors.dense([r[name] for name in FEATURES])
        assert r.got == pytest.approx(model.predictProbability(features)[1], abs=1e-12)
        assert (r.got > 0.5) == (model.predict(features) == 1)


def test_recordings_are_scored_without_functions_over_vectors(spark):
    files = spark.createDataFrame([(f"f{i}", "v", "mcap", None, 10**i, True, None) for i in range(4)], LOG_FILE_SCHEMA)
    payload = lambda i: b"[1]" if i % 2 else b'{"a": 1}'
    messages = spark.createDataFrame([(f"f{i}", 0, "t", 1, 1, payload(i)) for i in range(4)], MESSAGE_SCHEMA)
    scored = bad_recording_classifier(files, messages, spark.createDataFrame([], RECORD_SCHEMA))
    assert {r.source: (r.predicted_fail, r.fails) for r in scored.collect()} == {f"f{i}": (i % 2 == 1, i % 2 == 1) for i in range(4)}
    assert "UDF" not in scored._jdf.queryExecution().toString()
