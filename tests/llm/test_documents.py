"""The document operators against plain Python on small tables with odd rows. All texts here
are made up for the tests."""

import hashlib
import os
import random
import re
from math import comb

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from logweave.llm.bpe import _LATIN, PATTERN, BytePairCodec, TextCodec
from logweave.llm.joins import connected_components
from logweave.llm.mixing import mix_documents, mixing_plan, place_of, source_targets, with_plan
from logweave.llm.near_duplicates import COORDINATES, least_matches, near_duplicates
from logweave.llm.quality_rules import good_documents, with_statistics
from logweave.llm.queries import tokenizer_file
from logweave.llm.repeated_passages import remove_repeats
from logweave.llm.rule_ensemble import fit_rules, text_features
from logweave.llm.sharding import number_rows, shard_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, id long"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("the of and to alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, other = words(120, 1), words(90, 2)
    edited = base[:60] + ["changed"] + base[61:]
    texts = [
        " ".join(base), " ".join(edited), " ".join(base), " ".join(base).upper().replace("THE", "the"), None, "", " \n\t ", "one two", "one two",
        " ".join(other[:40] + base[20:50] + other[40:]), "same " * 300, "same " * 200, "é 漢字 " * 30 + "\x85x　y", " ".join(words(3000, 3)),
        "A B c d e f", "a b C d e f", "<|endoftext|> plain text", "line one\nline one\n\nline two\nline one",
    ]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_latin_texts_are_parted_by_the_same_rules():
    pattern, rng = regex.compile(PATTERN), random.Random(8)
    letters = [chr(c) for c in range(0x2B0)]
    for _ in range(20_000):
        text = "".join(rng.choice(letters if rng.random() < 0.5 else " '\nstremvld1a.\xa0²é") for _ in range(20))
        assert pattern.findall(text) == _LATIN.findall(text)


def test_bpe_equals_the_library(spark, docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer_file())
    codec = TextCodec(spark, tokenizer_file())
    coded = docs.select("text", codec.encode(F.col("text")).alias("ids"))
    for row in coded.select("text", "ids", codec.decode(F.col("ids")).alias("back")).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == want
        assert row.back == (row.text or "")
    assert empty.select(codec.encode(F.col("text"))).count() == 0


def test_bpe_on_random_strings():
    tokenizers = pytest.importorskip("tokenizers")
    library, rng = tokenizers.Tokenizer.from_file(tokenizer_file()), random.Random(5)
    with open(tokenizer_file(), encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    parts = ["the", "an", "ing", "er", " ", "  ", "\n", "'s", "aaa", "é", "1", "?!", "՘", "ﬁ", "漢"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + ["a" * 3000, "ab" * 999]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in codec.encode(texts)] == want


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).select("id", shard_of(F.col("id"), [1, 1, 2]).alias("old"), shard_of(F.col("id"), [1, 1, 2, 1]).alias("new")).toPandas()
    assert set(keys.new[keys.old != keys.new]) == {3}
    assert keys.old.value_counts().loc[[0, 1, 2]].tolist() == pytest.approx([1000, 1000, 2000], rel=0.1)


def test_slots_have_no_gaps_even_for_repeated_rows(spark):
    rows = [(None, "a")] * 50 + [(1, "a")] * 70 + [(i, "b") for i in range(30)]
    got = number_rows(spark.createDataFrame(rows, "key long, grp string").repartition(5), "grp", ["key"]).toPandas()
    assert {g: sorted(x.slot) for g, x in got.groupby("grp")} == {"a": list(range(120)), "b": list(range(30))}


def test_statistics_equal_a_plain_count(docs, empty):
    texts = texts_of(docs)
    for r in with_statistics(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect():
        text = texts[r.doc_id]
        w = WORD.findall(text)
        windows = [tuple(w[i: i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 1000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert covered is None or r.n_repeat_words == len(covered)
    assert good_documents(docs).columns == docs.columns
    assert good_documents(empty).count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = [("a", 100), ("b", 10), ("c", 1000), (None, 5), ("z", 0)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size long"), (1, 2, 3), 3).collect()}
    # a weighs 1, b 2, c 3, z 1, null 2; b, z and null stop at 30, 0 and 15; then a at 300 of 1070 * 1/4.
    assert got == pytest.approx({"b": 30, "z": 0, None: 15, "a": 267.5, "c": 802.5})


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, "w " * (i % 40 + 1), f"s{i % 4}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_documents(table).toPandas()
    assert mixed.doc_id.value_counts().max() <= 3
    size = mixed.text.str.count("w").groupby(mixed.source).sum()
    total = sum(i % 40 + 1 for i in range(2000))
    assert size.tolist() == pytest.approx([total * w / 7 for w in (1, 2, 3, 1)], rel=0.02)
    assert sorted(mixed.doc_id) == sorted(r.doc_id for r in mix_documents(table).collect())
    assert mix_documents(docs).columns == docs.columns
    assert mix_documents(empty).count() == 0


def test_large_source_reaches_a_small_target(spark):
    """One source with a third of all words among 2,000 others."""
    sized = spark.range(600_000).select(
        F.when(F.col("id") < 200_000, "large").otherwise(F.concat(F.lit("s"), F.col("id") % 2000)).alias("source"),
        place_of(F.col("id"), 0).alias("place"), F.lit(100).alias("size"),
    )
    plan = mixing_plan(sized, weights=(1,)).where("source = 'large'")
    drawn = with_plan(sized.where("source = 'large'"), plan, "source", F.col("place"))
    taken, target = drawn.agg(F.sum(F.col("row.size") * F.size("shards")), F.max("target")).first()
    assert taken == pytest.approx(target, rel=0.02)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def edited_copies(spark):
    """Copies of one text with two to five edits at few places, so that many are similar to
    others but not to the text itself."""
    rng, base = random.Random(8), words(146, 9)
    texts = [base]
    for _ in range(250):
        copy = list(base)
        for at in rng.sample(range(5, 140, 12), rng.randrange(2, 6)):
            copy[at] = f"new{rng.randrange(2)}"
        texts.append(copy)
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    for table in (docs, edited_copies(spark)):
        compare_with_all_pairs(table)
    compare_with_all_pairs(edited_copies(spark), percent=80)
    assert near_duplicates(empty).count() == 0


def test_few_pairs_at_the_limit_are_missed():
    for percent in (50, 80, 85, 95):
        p, least = percent / 100, least_matches(percent)
        missed = [comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k) for k in range(least + 1)]
        assert sum(missed[:-1]) <= 5e-5 < sum(missed)


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    base = words(104, 11)
    copy = base[:50] + ["x", "y", "z", "v", "w", "u"] + base[56:]  # 90 of 110 shingles are in both
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy)), (3, " ".join(words(104, 12)))], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def compare_with_all_pairs(docs, percent=85):
    sets = {}
    for i, text in texts_of(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


@pytest.mark.parametrize("size", [5, 13])
def test_repeats_equal_a_plain_walk(docs, empty, size):
    seen, want = {}, {}
    for i, text in sorted(texts_of(docs).items()):
        w = WORD.findall(text)
        gone = set()
        for k in range(len(w) - size + 1):
            if seen.setdefault(tuple(w[k: k + size]), i) < i:
                gone.update(range(k, k + size))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = remove_repeats(docs, size=size).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert remove_repeats(empty).count() == 0


def test_texts_of_one_key_are_searched_apart(spark):
    a, b, c, d = (words(30, seed) for seed in (21, 22, 23, 24))
    rows = [(1, a), (2, a), (2, b), (3, c + b), (4, a + d), (4, d + c)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = remove_repeats(table).select("row.doc_id", "kept_text").collect()
    want = [(1, a), (2, []), (2, b), (3, c), (4, d), (4, d)]
    assert sorted(tuple(r) for r in got) == sorted((i, " ".join(t)) for i, t in want)


def test_classifier_on_held_out_labels(spark, data_root, docs, empty):
    folder = os.path.join(data_root, "sf0.01")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rules = fit_rules(texts, labels.where(~held_out))
    scored = text_features(texts).select("row.doc_id", rules.score().alias("score")).join(labels.where(held_out), "doc_id").toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() > 0.9
    assert 0 <= text_features(docs).select(rules.score().alias("s")).toPandas().s.min()
    assert text_features(docs).select(fit_rules(empty, labels).score()).distinct().count() == 1
