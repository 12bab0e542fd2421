"""Nearest vectors, token files and revisits on small tables made up for the tests."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm.nearest import nearest_vectors
from logweave.llm.queries import tokenizer_file
from logweave.llm.revisits import canonical_url, resolve_revisits
from logweave.llm.token_files import WaveletMatrix, read_token_files, token_counts, write_token_files


def test_nearest_equals_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-200, 200, 8).tolist()) for i in range(300)] + [(i, [5] * 8) for i in range(300, 320)] + [(400, None), (401, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(table, table.where("id % 50 = 0 OR id > 310"), 5).collect()}
    want = {}
    for q, v in rows:
        if v and (q % 50 == 0 or q > 310):
            scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if w and i != q and len(w) == len(v))
            want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert got == want
    assert nearest_vectors(table.where("id < 0"), table.where("id < 0")).count() == 0


def test_queries_are_never_broadcast(spark):
    """Their copies are many times larger than Spark's estimate."""
    table = spark.range(2000).select("id", F.array(F.col("id"), F.lit(1).cast("long")).alias("vector"))
    found = nearest_vectors(table, table.where("id % 50 = 0"))
    assert found.count() == 200 and len(found.collect()) == 200
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("top", [1, 2, 50, 50_000])
def test_wavelet_matrix_answers(top):
    tokens = np.random.default_rng(top).integers(0, top, 3001).astype(np.uint32)
    matrix = WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all()
    assert [matrix[i] for i in range(0, 3001, 101)] == tokens[::101].tolist()
    for token in {0, int(tokens[7]), top - 1, top + 5}:
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token, 13, 2500) == ((places >= 13) & (places < 2500)).sum()
        assert [matrix.find(token, i) for i in range(len(places))][:40] == places[:40].tolist()


def test_long_wavelet_matrix_takes_little_memory():
    """Planes of several parts, the last one cut short, built in a few bytes a token."""
    tokens = np.random.default_rng(1).integers(0, 50_000, 1_000_003).astype(np.uint32)
    tracemalloc.start()
    matrix = WaveletMatrix.build(tokens)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (matrix.tokens() == tokens).all()
    assert matrix.count(int(tokens[-1])) == (tokens == tokens[-1]).sum()
    assert peak < 12 * len(tokens), peak / len(tokens)


def test_token_files_round_trip(spark, tmp_path):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file())
    texts = [(i, None if i % 9 == 0 else "some words of text " * (i % 7)) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    write_token_files(table, f"{tmp_path}/files", tokenizer_file(), shard_tokens=200)
    want, at = {}, 0
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (at, len(ids), ids)
        at += len(ids)
    got = {r.id: (r.start, r.n_tokens, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in read_token_files(spark, f"{tmp_path}/files").collect()}
    assert got == want
    ends = token_counts(spark, f"{tmp_path}/files", 0).toPandas()
    assert ends["count"].sum() == sum(ids.count(0) for _, _, ids in want.values())
    assert ends["first"].min() == 0


def test_revisits_find_the_latest_earlier_response(spark):
    tag = lambda t, **more: {"ETag": t, "Content-Length": "9", **more}
    rows = [
        (1, "http://A.example:80/x?b=2&a=1#top", 100, 200, tag("one", Age="1")),
        (2, "http://a.example/x?a=1&b=2", 200, 304, {"etag": 'W/one', "Age": "7", "content-length": "0"}),
        (3, "http://a.example/x?a=1&b=2", 90_000_000, 200, tag("two")),
        (4, "http://a.example/x?a=1&b=2", 90_000_000, 304, tag("one")),
        (5, "http://a.example/x?a=1&b=2", 90_000_001, 304, tag("one")),
        (6, "http://a.example/other", 5, 304, None),
        (7, None, 5, 304, {}),
        (8, "http://a.example/x?a=1&b=2", None, 304, {}),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at long, status int, headers map<string,string>")
    got = {r.record_id: (r.response_id, r.outcome) for r in resolve_revisits(table).collect()}
    assert got == {2: (1, "resolved"), 4: (1, "resolved"), 5: (None, "changed"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing")}
    merged = resolve_revisits(table).where("record_id = 2").first().headers
    assert merged == {"etag": "W/one", "age": "7", "content-length": "9"}
    assert resolve_revisits(table.where("record_id < 0")).count() == 0
    assert spark.range(1).select(canonical_url(F.lit("HTTPS://u@Ex.org:443")).alias("u")).first().u == "https://ex.org/"


def test_repeated_rows_come_back_once_each(spark, tmp_path):
    """Equal documents that each fill a shard of their own."""
    table = spark.createDataFrame([(1, "one two three four five")] * 3 + [(None, None), (0, "a\n\n b 's  ''s \u3000x")], "doc_id long, text string")
    write_token_files(table, f"{tmp_path}/files", tokenizer_file(), shard_tokens=3)
    got = sorted((r.start, r.n_tokens) for r in read_token_files(spark, f"{tmp_path}/files").collect())
    assert len(got) == 5 and [a + n for a, n in got][:-1] == [a for a, _ in got][1:]
