"""Rule-based text quality: a table of thresholds over text ratios, compiled into Spark expressions.

Every measure is a built-in expression over the whole text, so all rules are
evaluated in generated code during one pass, without a shuffle or a user
function.  A rule bounds one ratio; a text is kept when it passes the base
rules and every rule of the table.

Defined results: a null or blank text has no words, no lines and fails the base
rules; a ratio over nothing is 0.  Repeated rows are judged alike, and extra
columns are not touched.  Repeated word windows are found by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have he i in is it not of on or that the this to was what will with you "
    "au aux dans de des du en est et il je la le les ne pas pour que qui sur un une vous "
    "als auf das dem den der des die ein eine für ich im ist mit nicht sie sich und von zu "
    "al con de del el en es la las lo los mi no para por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds, both included, of one measure of :func:`ratios`, for texts of at least ``min_words`` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


RULES = (
    Rule("mean_word_length", 2.0, 20.0),
    Rule("symbols_per_word", high=0.3),
    Rule("duplicate_line_share", high=0.4),
    Rule("stop_word_share", low=0.02, min_words=50),
    Rule("upper_case_share", high=0.6),
)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules rest on; ``df`` keeps its other columns."""
    body = F.coalesce(F.col(text), F.lit(""))
    words, lines, grams = F.col("_words"), F.col("_lines"), F.col("_grams")
    split = df.withColumns({
        "_words": F.filter(F.split(body, SPACES), lambda w: w != ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    # hashes of all five-word windows, and the same in order to see which occur twice
    hashed = split.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    at = lambda i: [F.get(F.col("_hashes"), i + k) for k in range(WINDOW)]
    windows = hashed.withColumn(
        "_grams",
        F.when(F.size(words) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*at(i))))
        .otherwise(F.array().cast("array<bigint>")),
    ).withColumn("_sorted", F.sort_array("_grams"))
    repeats = F.exists(
        F.sequence(F.lit(0), F.size("_sorted")), lambda i: F.get(F.col("_sorted"), i) == F.get(F.col("_sorted"), i + 1))
    return windows.select(
        *df.columns,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(grams)).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
    )


def _covered(grams: Column) -> Column:
    """Words inside windows whose hash occurs at least twice: the length of the union of those windows."""
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    same = lambda all_, i, j: F.get(all_, i)["g"] == F.get(all_, j)["g"]
    with_all = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    starts = with_all(placed, lambda p: F.sort_array(F.transform(
        F.filter(F.transform(p, lambda x, i: F.struct(
            x["i"].alias("i"), (F.coalesce(same(p, i - 1, i), F.lit(False)) | F.coalesce(same(p, i, i + 1), F.lit(False))).alias("twice"),
        )), lambda x: x["twice"]), lambda x: x["i"])))
    return with_all(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x))


def ratios() -> dict[str, Column]:
    """The measures that rules can bound, from the counts of :func:`measure`."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "upper_case_share": share("n_upper", "word_chars"),
    }


def judge(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names, in table order) and ``kept``."""
    of = ratios()
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    broken = F.array_compact(F.array(*[
        F.when((F.col("n_words") >= rule.min_words) & ~of[rule.measure].between(rule.low, rule.high), F.lit(rule.measure))
        for rule in rules
    ])) if rules else F.array().cast("array<string>")
    judged = counted.withColumns({"base_failed": base, "failed_rules": broken})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(measure(documents)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules",
    )
