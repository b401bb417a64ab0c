"""Quality rules: text statistics, fixed limits, and a decision list learned from labelled documents.

The statistics are built-in expressions over the whole text. The list is learned by sequential
covering: a rule starts empty and grows by the threshold that best separates rejected documents
from good ones, is then pruned on documents it has not seen, and leaves what it covers behind for
the next rule. The result is a chain of readable conditions, e.g. "n_symbols per word > 0.4 and
word_chars per word > 7", that Spark evaluates like any other ``CASE WHEN``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.session import freeze
from bucketry.sources.estate import read_table

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Ratios that the rules may test, from the statistics of a text.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs at least twice in the text."""

    def of_windows(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        pairs = lambda s: F.zip_with(
            s,
            F.slice(s, F.lit(2), F.greatest(F.size(s) - 1, F.lit(0))),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])),
        )
        starts = F.array_sort(F.array_distinct(F.flatten(F.array_compact(let(ordered, pairs)))))
        covered = lambda s: F.zip_with(
            s,
            F.slice(s, F.lit(2), F.greatest(F.size(s) - 1, F.lit(0))),
            lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))),
        )
        total = F.aggregate(let(starts, covered), F.lit(0), lambda sum, n: sum + n)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(F.lit(0))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashed,
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda at: F.xxhash64(F.slice(h, at, F.lit(WINDOW)))),
    )
    return F.when(F.size(words) > WINDOW, let(windows, of_windows)).otherwise(F.lit(0))


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns named in ``keep`` and the statistics of each text; null counts as no text.

    ``n_words`` blank-separated words, ``word_chars`` characters in them, ``n_symbols`` characters
    of ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` words in repeated eight-word windows, ``n_distinct_words``, ``n_capitals``
    (A-Z) and ``n_marks`` (``!`` and ``?``).
    """
    text = F.coalesce("text", F.lit(""))
    count_of = lambda characters: (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("bigint")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words"),
    )
    of_lines = lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")
    )
    counted = docs.select(
        "doc_id",
        *keep,
        let(F.array_remove(F.split(text, BLANK), ""), of_words).alias("of_words"),
        let(lines, of_lines).alias("of_lines"),
        count_of(r"[#*$%&|<>]").alias("n_symbols"),
        count_of("[A-Z]").alias("n_capitals"),
        count_of("[!?]").alias("n_marks"),
    )
    return counted.select("doc_id", *keep, "of_words.*", "of_lines.*", "n_symbols", "n_capitals", "n_marks")


def fails_limits() -> Column:
    """Too short, or too much of the text repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    covered = F.lit(True)
    for condition in rule:
        covered = covered & condition.column()
    return covered


def decision(rules: list[Rule]) -> Column:
    """1 for the first rule that covers a document, 2 for the second, ...; null if none does."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(_all(rule), F.lit(number)).otherwise(chosen)
    return chosen


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, cuts: int = 24, precision: float = 0.9, support: int = 5
) -> list[Rule]:
    """Rules that reject documents, from statistics with a column ``bad`` (boolean); null labels are not used.

    Thresholds lie midway between neighbouring quantiles of each feature. Only counts per feature, threshold interval and
    label reach the driver. Two thirds of the documents grow a rule; on the others it loses the
    conditions that do not help, and it is kept only if there at least ``precision`` of what it
    covers is bad and it covers ``support`` bad documents. Learning stops at the first rule that
    fails. Without labels, or with one kind only, there are no rules.
    """
    labelled = freeze(
        labelled.where("bad is not null").select(
            *[c for c in labelled.columns if c.startswith("n_") or c == "word_chars"],
            "bad",
            (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("unseen"),
        ),
        "labelled",
    )
    values = labelled.select("bad", *[F.expr(f).alias(name) for name, f in FEATURES.items()])
    shares = [k / cuts for k in range(1, cuts)]
    bounds = {True: {}, False: {}}
    for row in values.groupBy("bad").agg(*[F.percentile_approx(f, shares, 2000).alias(f) for f in FEATURES]).collect():
        bounds[row["bad"]] = row.asDict()
    if not bounds[True] or not bounds[False]:
        return []
    values_of = {f: sorted({*bounds[True][f], *bounds[False][f]}) for f in FEATURES}
    thresholds = {f: [(a + b) / 2 for a, b in pairwise(values)] for f, values in values_of.items() if len(values) > 1}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        open_rows = labelled.where(decision(rules).isNull())
        rule = _prune(open_rows, _grow(open_rows.where("not unseen"), thresholds, max_conditions), precision, support)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the greatest information gain until only bad documents are left."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        place = lambda f: F.size(F.filter(F.array(*map(F.lit, thresholds[f])), lambda t: F.expr(FEATURES[f]) > t))
        placed = rows.where(_all(rule)).select(
            "bad", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), place(f).alias("place")) for f in thresholds])).alias("x")
        )
        counts = placed.groupBy("x.feature", "x.place").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        best, gain = _best_condition([tuple(r) for r in counts.collect()], thresholds)
        if best is None or gain <= 0:
            break
        rule += (best,)
    return rule


def _best_condition(counts: list[tuple], thresholds: dict[str, list[float]]) -> tuple[Condition | None, float]:
    best, most = None, 0.0
    for feature, cuts in thresholds.items():
        of = sorted((place, bad, good) for f, place, bad, good in counts if f == feature)
        all_bad, all_good = sum(r[1] for r in of), sum(r[2] for r in of)
        if not all_bad:
            return None, 0.0
        before = math.log2(all_bad / (all_bad + all_good))
        for k, cut in enumerate(cuts):
            low_bad, low_good = sum(r[1] for r in of if r[0] <= k), sum(r[2] for r in of if r[0] <= k)
            for above, bad, good in ((True, all_bad - low_bad, all_good - low_good), (False, low_bad, low_good)):
                gain = bad * (math.log2(bad / (bad + good)) - before) if bad else 0.0
                if gain > most + 1e-9:
                    best, most = Condition(feature, above, float(cut)), gain
    return best, most


def _prune(rows: DataFrame, rule: Rule, precision: float, support: int) -> Rule:
    """The beginning of the rule that does best on unseen documents; nothing if none is precise enough."""
    if not rule:
        return ()
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    counts = rows.where("unseen").agg(
        *[F.count_if(_all(s) & F.col("bad")).alias(f"bad{k}") for k, s in enumerate(starts)],
        *[F.count_if(_all(s) & ~F.col("bad")).alias(f"good{k}") for k, s in enumerate(starts)],
    ).first()
    worth = {
        s: (bad - good) / (bad + good)
        for k, s in enumerate(starts)
        if (bad := counts[f"bad{k}"]) >= support and bad >= precision * (bad + (good := counts[f"good{k}"]))
    }
    return max(worth, key=lambda s: (worth[s], -len(s)), default=())


def judge_quality(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """The columns named in ``keep`` and the statistics of every document with ``base_failed``, ``rule`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad). A document is kept if it passes the fixed
    limits and no learned rule covers it; ``rule`` is the number of the first that does. Null and
    empty texts have no words and fail the limits. Repeated rows are judged alike.
    """
    stats = freeze(text_statistics(docs, *keep), "statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    rules = learn_rules(stats.where(~fails_limits()).join(known, "doc_id"))
    return (
        stats.withColumn("base_failed", fails_limits())
        .withColumn("rule", decision(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every row of the ``documents`` table, with rules learned from ``labels``."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents without those that the rules reject. Rows without a ``doc_id`` are judged too."""
    # Without an id it is the text that tells a document from others.
    digest = F.when(F.col("doc_id").isNull(), F.sha2(F.col("text").cast("binary"), 256))
    judged = judge_quality(docs.select("doc_id", "text", digest.alias("digest")), read_table(spark, data_dir, "labels"), "digest")
    rejected = judged.where("not kept").select(F.col("doc_id").alias("rejected_id"), F.col("digest").alias("rejected_digest")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & digest.eqNullSafe(F.col("rejected_digest"))
    return docs.join(rejected, same, "left_anti").select(docs.columns)
