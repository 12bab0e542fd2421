"""A quality classifier made of readable rules.

Shallow trees, grown on statistics of labelled texts, propose the rules: every path from a
root is a conjunction of thresholds, such as "more than 0.2 symbols a word and fewer than 5 %
stop words". A logistic regression with a lasso penalty weighs them and drops most. What is
left becomes one Spark column, so scoring needs no model at run time and no Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.quality_rules import STOP_WORDS, SYMBOLS
from logweave.llm.words import WORD
from logweave.session import materialize

#: feature, whether it must exceed the threshold, threshold
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]

FEATURES = (
    "n_words", "mean_word_chars", "symbols_per_word", "exclamations_per_word",
    "distinct_word_share", "distinct_line_share", "stop_word_share",
)


def text_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``df`` as ``row``, with the statistics in ``FEATURES``. A null text counts
    as empty, and all its statistics are 0."""
    cut = df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body")).select(
        "row", F.length("body").alias("n_chars"),
        F.regexp_extract_all("body", F.lit(WORD), F.lit(0)).alias("words"), F.split("body", "\n").alias("lines"),
        F.regexp_count("body", F.lit(f"[{SYMBOLS}]")).alias("symbols"), F.regexp_count("body", F.lit("!")).alias("exclamations"),
    )
    n = F.size("words")
    per_word = lambda c: F.coalesce(F.try_divide(c.cast("double"), n), F.lit(0.0))
    return cut.select(
        "row", n.cast("double").alias("n_words"),
        per_word(F.length(F.array_join("words", ""))).alias("mean_word_chars"),
        per_word(F.col("symbols")).alias("symbols_per_word"),
        per_word(F.col("exclamations")).alias("exclamations_per_word"),
        per_word(F.size(F.array_distinct("words"))).alias("distinct_word_share"),
        F.when(n > 0, F.size(F.array_distinct("lines")) / F.size("lines")).otherwise(0.0).alias("distinct_line_share"),
        per_word(F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS)))).alias("stop_word_share"),
    )


def _paths(node, path: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a fitted tree, as a rule."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = FEATURES[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), (*path, (name, False, threshold)))
        yield from _paths(node.rightChild(), (*path, (name, True, threshold)))


def _holds(rule: Rule) -> Column:
    tests = [F.col(name) > threshold if above else F.col(name) <= threshold for name, above, threshold in rule]
    return reduce(lambda a, b: a & b, tests).cast("double")


class RuleEnsemble:
    """Weighted rules; ``score()`` is the probability of label 1 over columns of features."""

    def __init__(self, intercept: float, weights: Sequence[tuple[Rule, float]]):
        self.intercept, self.weights = intercept, list(weights)

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [_holds(rule) * weight for rule, weight in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
    max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002,
) -> RuleEnsemble:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    About ``max_rows`` labelled rows are used, chosen by a hash of their key; that bounds the
    cost of training, whatever the size of the corpus. Rows without a key or label are left
    out. Without both labels present, the score is the share of 1 (one half if there is none).
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, marked.count()))
    chosen = materialize(marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct())
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    known = materialize(text_features(rows).select("row.label", *FEATURES).coalesce(4))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        positive = next(iter(counts), None)
        return RuleEnsemble({None: 0.0, 0.0: -10.0, 1.0: 10.0}[positive], [])

    vectors = known.select("label", array_to_vector(F.array(*FEATURES)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    held = known.select("label", array_to_vector(F.array(*[_holds(rule) for rule in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(held)
    return RuleEnsemble(fitted.intercept, [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w])
