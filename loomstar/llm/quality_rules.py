"""Learned quality rules: an ordered list of threshold conditions that reject poor documents.

Statistics of each text are built-in Spark expressions. Sequential covering learns from labelled
documents: a rule grows condition by condition towards the poor ones, is pruned on labelled rows
that it didn't grow on, and what it covers is set aside before the next rule. Learning works on
counts of labelled documents by binned statistics, of which there are at most as many as
labelled documents in the sample. The result is plain to read, and applies to any number of
documents as one conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.columns import let
from loomstar.session import cut_lineage
from loomstar.sources.tables import read_table

_OTHER_WHITE = "\t\n\u000b\f\r"
_VISIBLE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"

#: Texts with fewer words always fail, and so do those with a larger share (in percent) of repeats.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Labelled documents that the rules are learned from: all, or a sample by id of about this size.
MAX_LABELLED = 20_000


def _without(text: Column, characters: str, instead: str = "") -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def _words(text: Column) -> Column:
    """Runs of characters other than space and tab to return. Splitting at one fixed character needs no regex."""
    return F.array_remove(F.split(_without(text, _OTHER_WHITE, " "), " "), "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, the first included."""

    def at_repeats(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(ordered, at_repeats))

    def windows(w: Column) -> Column:
        hashed = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(let(hashed, covered))

    return windows(words)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_VISIBLE))
    count_words = lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
    )
    count_lines = lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))
    return {
        "words": let(_words(text), count_words),
        "lines": let(lines, count_lines),
        "n_symbols": F.length(text) - F.length(_without(text, _SYMBOLS)),
        "n_marks": F.length(text) - F.length(_without(text, "!?")),
    }


def with_statistics(docs: DataFrame, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """docs with a struct of text statistics and of base_failed, the verdict of the fixed limits.

    explode over one element keeps the optimizer from copying these costly expressions into
    every later place that reads a field.
    """
    computed = F.struct(*[c.alias(n) for n, c in text_statistics(F.col(f"`{text_col}`")).items()])
    raw = docs.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.array(computed)).alias(into))
    s = F.col(f"`{into}`")
    n, repeated = s["words"]["n"], s["words"]["repeated"]
    counts = {
        "n_words": n, "word_chars": s["words"]["chars"], "n_symbols": s["n_symbols"], "n_dup_lines": s["lines"]["repeated"],
        "n_repeat_words": repeated, "n_marks": s["n_marks"], "n_lines": s["lines"]["n"],
    }
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    return raw.withColumn(into, F.struct(*[c.cast("long").alias(k) for k, c in counts.items()], failed.alias("base_failed")))


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


#: What conditions may test, each from the statistics struct.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda s: s["n_words"].cast("double"),
    "letters_per_word": lambda s: _share(s["word_chars"], s["n_words"]),
    "symbol_share": lambda s: _share(s["n_symbols"], s["word_chars"]),
    "duplicate_line_share": lambda s: _share(s["n_dup_lines"], s["n_lines"]),
    "repeated_word_share": lambda s: _share(s["n_repeat_words"], s["n_words"]),
    "mark_share": lambda s: _share(s["n_marks"], s["word_chars"]),
    "words_per_line": lambda s: _share(s["n_words"], s["n_lines"]),
}


@dataclass(frozen=True)
class Condition:
    """feature > threshold, or <= threshold where above is false."""

    feature: str
    above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = FEATURES[self.feature](statistics)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass
class DecisionList:
    """Rules in order. A document that meets all conditions of any rule is rejected by the first such rule."""

    rules: list[list[Condition]] = field(default_factory=list)

    def rule_number(self, statistics: Column) -> Column:
        """The number of the first rule that covers a document, from 1; null if none does."""
        chain = F.lit(None).cast("int")
        for number in range(len(self.rules), 0, -1):
            chain = F.when(_all(c.column(statistics) for c in self.rules[number - 1]), number).otherwise(chain)
        return chain

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules) or "keep all"


def _all(conditions) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def learn_rules(
    labelled: DataFrame,
    bins: int = 32,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> DecisionList:
    """Learn rules that cover rows with poor = 1 and few others.

    labelled has columns statistics and poor. Thresholds come from quantiles of the poor and of
    the good rows. A rule counts only if, on the held-back third of the rows, at least
    min_precision of what it covers is poor; learning ends when the next rule isn't that good.
    Without any labelled row the list is empty and rejects nothing.
    """
    names = list(FEATURES)
    held_back = F.pmod(F.xxhash64("key"), F.lit(3)) == 0
    values = cut_lineage(labelled.select("poor", held_back.alias("held_back"), *[f(F.col("statistics")).alias(n) for n, f in FEATURES.items()]))
    steps = [i / bins for i in range(1, bins)]
    quantiles = values.groupBy("poor").agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).collect()
    thresholds = {n: sorted({q for row in quantiles for q in row[n] or ()}) for n in names}
    if not quantiles:
        return DecisionList()
    # Bin k of a feature holds the values above exactly k of its thresholds.
    bin_of = lambda n: F.size(F.filter(F.array(*map(F.lit, thresholds[n])), lambda t: t < F.col(n)))
    counted = values.select("poor", "held_back", *[bin_of(n).alias(n) for n in names]).groupBy("poor", "held_back", *names).count()
    rows = [r.asDict() for r in counted.collect()]

    def meets(row: dict, rule: list[Condition]) -> bool:
        return all((row[c.feature] > thresholds[c.feature].index(c.threshold)) == c.above for c in rule)

    def tally(some: list[dict]) -> tuple[int, int]:
        """(good, poor) documents."""
        poor = sum(r["count"] for r in some if r["poor"])
        return sum(r["count"] for r in some) - poor, poor

    def best_condition(some: list[dict]) -> Condition | None:
        """The condition that gains most information about the poor documents it keeps."""
        good, poor = tally(some)
        best, most = None, 0.0
        for name in names if good and poor else ():
            by_bin = [[0, 0] for _ in range(len(thresholds[name]) + 1)]
            for r in some:
                by_bin[r[name]][r["poor"]] += r["count"]
            below = [0, 0]
            for threshold, (g, p) in zip(thresholds[name], by_bin, strict=False):
                below = [below[0] + g, below[1] + p]
                for above, (g, p) in ((False, below), (True, [good - below[0], poor - below[1]])):
                    if p >= min_covered and (gain := p * math.log2(p / (p + g) * (good + poor) / poor)) > most:
                        best, most = Condition(name, above, threshold), gain
        return best

    found = DecisionList()
    while len(found.rules) < max_rules:
        rule: list[Condition] = []
        growing = [r for r in rows if not r["held_back"]]
        while len(rule) < max_conditions and (condition := best_condition(growing)):
            rule.append(condition)
            growing = [r for r in growing if meets(r, [condition])]
        if not rule:
            break
        held = [r for r in rows if r["held_back"]]
        covered = [tally([r for r in held if meets(r, rule[: i + 1])]) for i in range(len(rule))]
        # Prune to the shortest beginning that does best on held-back rows.
        last = max(range(len(rule)), key=lambda i: ((covered[i][1] + 1) / (sum(covered[i]) + 2), -i))
        if covered[last][1] < min_precision * sum(covered[last]) or not covered[last][1]:
            break
        found.rules.append(rule[: last + 1])
        rows = [r for r in rows if not meets(r, found.rules[-1])]
    return found


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Statistics and label of documents with a quality label, without those that fail the base limits.

    Beyond max_labelled labels, a sample by a hash of the id stands for all of them.
    """
    labels = labels.select("doc_id", "quality").dropna()
    count = labels.count()
    if count > max_labelled:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_labelled / count))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return (
        with_statistics(chosen)
        .select(F.col("doc_id").alias("key"), (F.col("quality") == 0).cast("int").alias("poor"), "statistics")
        .filter(~F.col("statistics.base_failed"))
    )


def judge_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Per row: doc_id, the counts, base_failed, the rule that rejects it (null: none), and kept.

    A null or empty text has no words, so it fails the base limits.
    """
    s = F.col("statistics")
    judged = with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
        s["n_dup_lines"].alias("n_dup_lines"), s["n_repeat_words"].alias("n_repeat_words"),
        s["base_failed"].alias("base_failed"), rules.rule_number(s).alias("rule"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows of docs that pass, with their own columns."""
    into = "statistics"
    while into in docs.columns:
        into += "_"
    s = F.col(into)
    return with_statistics(docs, into=into).filter(~s["base_failed"] & rules.rule_number(s).isNull()).drop(into)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document judged by rules learned from the labels table."""
    docs = read_table(spark, base_dir, "documents")
    rules = learn_rules(labelled_statistics(docs, read_table(spark, base_dir, "labels")))
    return judge_documents(docs, rules)
