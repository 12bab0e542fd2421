"""Rule-based document quality: a table of thresholds compiled into one projection.

All counts come from built-in functions over the whole text, row by row, so nothing is
shuffled and documents of any length are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import WORD

SYMBOLS = "#*$%&|<>"

#: Frequent short words of running text in English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "in", "is", "of", "that", "the", "to", "with",
    "das", "der", "die", "ein", "mit", "und", "von", "zu",
    "des", "du", "est", "et", "la", "le", "les", "un",
    "con", "de", "el", "en", "los", "por", "que", "y",
)

#: Statistic, comparison that rejects a document, threshold. The first two are the base rules.
RULES = (
    ("n_words", "<", 50),
    ("repeated_word_share", ">", 0.5),
    ("mean_word_chars", "<", 2.0),
    ("mean_word_chars", ">", 20.0),
    ("symbols_per_word", ">", 0.2),
    ("exclamations_per_word", ">", 0.3),
    ("repeated_line_share", ">", 0.5),
    ("stop_word_share", "<", 0.01),
)

BASE_RULES = RULES[:2]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice. Only texts with equal windows
    are searched for them: sorted by hash, they are neighbours. In order of place, each adds
    the words that lie beyond the one before it."""
    last = F.size(words) - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)]))

    def covered(windows: Column) -> Column:
        hash_at = lambda i: F.get(windows, i)["hash"]
        repeated = F.filter(windows, lambda w, i: w["hash"].eqNullSafe(hash_at(i - 1)) | w["hash"].eqNullSafe(hash_at(i + 1)))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w["at"])),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda got, at: F.struct((got["words"] + at + 3 - F.greatest(at, got["end"])).alias("words"), (at + 3).alias("end")),
            lambda got: got["words"],
        )

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    search = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _let(placed(h), covered))
    return F.coalesce(F.when(last > 0, _let(hashes, search)), F.lit(0))


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``df`` as ``row``, with counts and ratios of its text.

    ``word_chars`` counts the characters in words; ``n_symbols`` those of ``SYMBOLS``;
    ``n_dup_lines`` the lines with a word that equal an earlier line; ``n_repeat_words`` the
    words in three-word windows that occur at least twice in the text. A null text counts as
    empty; ratios of an empty text are 0.
    """
    cut = df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body")).select(
        "row",
        F.regexp_extract_all("body", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count("body", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit("!")).cast("long").alias("n_exclamations"),
    )
    counts = cut.select(
        "row", "n_symbols", "n_exclamations",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_exclamations", "n_words").alias("exclamations_per_word"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
    )


def failed(rules: Sequence[tuple[str, str, float]]) -> Column:
    """Whether a row of statistics breaks any of the rules."""
    over = {"<": lambda c, t: c < t, ">": lambda c, t: c > t}
    return reduce(lambda a, b: a | b, [over[how](F.col(name), F.lit(limit)) for name, how, limit in rules])


def good_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes all rules, unchanged.

    A plain filter would be pushed below the projection, and each rule would count anew.
    """
    passed = F.when(~failed(RULES), F.array("row"))
    return with_statistics(df, text).select(F.explode(passed).alias("row")).select("row.*")
