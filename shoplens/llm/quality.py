"""Rule-based quality filter for documents.

``RULES`` is a table of ratios with the lowest and highest value that running
text has.  It is compiled into column expressions, so that Spark measures and
judges every text inside the scan, without user functions or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec ce dans de des du elle en est et la le les par pas pour que qui sur un une
al como con del el es las los no para por se su una y
""".split()

# Marks that may stand before or after a word.
MARKS = ".,;:!?\"'()[]{}«»„“”‘’…¿¡*-–—"


@dataclass(frozen=True)
class Rule:
    """``measure`` is SQL over the measured columns; a text passes between ``least`` and ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars / n_words", least=2.0, most=12.0),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.25),
    Rule("stop_word_share", "n_stop_words / n_words", least=0.05),
    Rule("repeated_line_share", "n_dup_lines / n_lines", most=0.4),
)


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once.

    A plain select lets the optimizer copy their expressions into every place
    that uses them, such as a later filter, and even into loops over words.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def measured(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``docs`` with the counts that rules refer to; see ``judged``."""
    text = F.coalesce("text", F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    split = _computed(
        docs,
        word_chars=F.length(F.translate(text, SPACES, "")).cast("long"),
        n_symbols=(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        _words=F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        _lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)),
    )
    # Windows of three words as (hash, position), sorted so that equal windows are neighbours.
    window = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")),
    )
    counted = _computed(
        split,
        n_words=F.size("_words").cast("long"),
        n_lines=F.size("_lines").cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_stop_words=F.size(F.filter("_words", lambda w: F.lower(F.btrim(w, F.lit(MARKS))).isin(list(stop_words)))).cast("long"),
        _windows=F.sort_array(window),
    ).drop("_words", "_lines")
    repeated = F.filter(
        "_windows",
        lambda s, k: F.coalesce(s.h == F.get("_windows", k - 1).h, F.lit(False))
        | F.coalesce(s.h == F.get("_windows", k + 1).h, F.lit(False)),
    )
    # A repeated window adds the words that the one before it does not cover.
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda s: s.i)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(3), i - a.last)).alias("n")),
        lambda a: a.n.cast("long"),
    )
    return _computed(counted, n_repeat_words=covered).drop("_windows")


def _passes(rule: Rule) -> Column:
    value = F.coalesce(F.expr(f"try_divide({rule.measure.replace(' / ', ', ')})"), F.lit(0.0))
    kept = F.lit(True)
    if rule.least is not None:
        kept &= value >= rule.least
    if rule.most is not None:
        kept &= value <= rule.most
    return kept


def judged(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, least_words: int = 50, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """``docs`` with counts, ``base_failed``, the names of ``broken_rules``, and ``kept``.

    Needs a column ``text``; columns that have the name of an added one are
    replaced.  A null or empty text has no words and fails.  Texts under
    ``least_words`` words fail, and those with over half their words in
    three-word windows that occur again in the text; these are matched by
    64-bit hashes.  Stop words count in any case and with marks around them;
    for languages beside those of STOP_WORDS, pass their own.  Every row is judged on its own, so repeated rows get equal
    verdicts, and an empty table stays empty.
    """
    added = ["word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]
    counts = measured(docs.drop(*added, "base_failed", "broken_rules", "kept"), stop_words)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(~_passes(r), F.lit(r.name)) for r in rules]))
    verdicts = counts.select("*", failed.alias("base_failed"), broken.alias("broken_rules"))
    return verdicts.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "broken_rules",
    )
