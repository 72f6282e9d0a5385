"""Quality rules: a learned decision list over text statistics, all in Spark SQL.

Statistics of every text are computed by built-in functions. Sequential covering
then learns rules that reject: a rule grows by the threshold that best sets the
labelled bad texts it covers apart from the good ones, is pruned on rows it
did not grow on, and the rows it covers are set aside for the next. The list ends up
as one chain of WHEN conditions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import run_dir

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: What rules may test, as shares so that they mean the same at any length.
FEATURES = {
    "symbol_share": "n_symbols / greatest(n_chars, 1)",
    "capital_share": "n_capitals / greatest(n_chars, 1)",
    "mark_share": "n_marks / greatest(n_chars, 1)",
    "digit_share": "n_digits / greatest(n_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "CAST(n_words AS DOUBLE)",
}
THRESHOLDS = 24
MOST_RULES, MOST_CONDITIONS = 12, 4
#: A rule must be right this often on the rows it was pruned on.
LEAST_PRECISION = 0.9
#: How much a rule's precision counts against the bad texts it finds, as a power.
CARE = 12


def statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts of each whole text beside ``document`` (the columns of ``keep``).

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words in
    windows of three that occur twice or more in the text, the first included;
    ``n_dup_lines`` the lines with a word that equal an earlier line. Null texts
    count as empty.
    """
    keep = keep or ["doc_id"]
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), value.alias("t"))
    rows = rows.withColumn("w", F.array_remove(F.split("t", SPACE), ""))
    rows = rows.withColumn("lines", F.filter(F.split("t", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0))
    windows = F.when(
        F.size("w") > 2, F.expr("transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))")
    ).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn("h", windows)
    # Windows in the order of their hashes put equal ones side by side; their
    # places, in order again, then tell which words they cover.
    rows = rows.withColumn(
        "s", F.when(F.size(F.array_distinct("h")) < F.size("h"), F.sort_array(F.expr("transform(h, (x, i) -> struct(x AS h, i AS i))")))
    )
    places = F.sort_array(F.expr("transform(filter(s, (x, i) -> x.h = get(s, i - 1).h OR x.h = get(s, i + 1).h), x -> x.i)"))
    rows = rows.withColumn("p", places)
    covered = "aggregate(p, named_struct('last', -3, 'n', 0L), (a, i) -> named_struct('last', i, 'n', a.n + least(3, i - a.last)), a -> a.n)"
    found = {
        "n_words": F.size("w"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": _count(f"[^{SYMBOLS}]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.expr(covered), F.lit(0)),
        "n_chars": F.length("t"),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("w")),
        "n_capitals": F.length("t") - F.length(F.regexp_replace("t", "\\p{Lu}+", "")),
        "n_marks": _count("[^!?]+"),
        "n_digits": _count("[^0-9]+"),
    }
    return rows.select("document", *[c.cast("long").alias(n) for n, c in found.items()])


def _count(others: str) -> Column:
    """Characters of the text that the pattern doesn't match."""
    return F.length(F.regexp_replace("t", others, ""))


@dataclass
class Rule:
    """Rejects texts that meet all conditions: feature, ``>`` or ``<=``, threshold."""

    conditions: list[tuple[str, str, float]] = field(default_factory=list)

    def column(self) -> Column:
        return F.expr(" AND ".join(f"({FEATURES[name]}) {sign} {threshold!r}D" for name, sign, threshold in self.conditions))


def learn_rules(labelled: DataFrame, label: str = "label") -> list[Rule]:
    """Learns from ``statistics`` with a 0 or 1 in ``label``.

    Thresholds lie halfway between neighbouring quantiles of the two classes. Every
    step is one aggregation over all labelled rows: counts of good and bad rows by
    feature and threshold interval, whose number is fixed. Null labels and
    tables without bad rows give no rules.
    """
    values = {name: F.expr(text) for name, text in FEATURES.items()}
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).alias("label"), (F.xxhash64("n_chars", "word_chars", "n_distinct_words") % 3 == 0).alias("pruning"), *[c.alias(n) for n, c in values.items()]
    )
    shares = F.array(*[F.lit((i + 0.5) / THRESHOLDS) for i in range(THRESHOLDS)])
    quantiles = rows.groupBy("label").agg(*[F.percentile_approx(n, shares, F.lit(2000)).alias(n) for n in FEATURES]).collect()
    if len(quantiles) < 2:
        return []
    found = {n: sorted({float(x) for r in quantiles for x in r[n]}) for n in FEATURES}
    bounds = {n: [(a + b) / 2 for a, b in pairwise(values)] for n, values in found.items()}
    rows = rows.withColumn("places", F.array(*[_place(n, cuts) for n, cuts in bounds.items()])).checkpoint()
    rules, left = [], rows
    while len(rules) < MOST_RULES:
        rule, pruned, covered, worth = Rule(), [], left, 0.0
        while len(rule.conditions) < MOST_CONDITIONS:
            counts = covered.select("label", "pruning", F.inline("places")).groupBy("name", "place", "pruning", "label").count().collect()
            if not pruned:
                most = sum(r["count"] for r in counts if r["name"] == "words" and r["label"] == 0 and not r["pruning"])
            best = _best(counts, bounds, most, worth)
            if not best:
                break
            condition, worth, tested = best
            rule.conditions.append(condition)
            pruned.append(tested)
            covered = covered.where(_test(condition))
        value = [_worth(good, bad, 1) for good, bad in pruned]
        if not value or not max(value):
            break
        last = value.index(max(value))
        good, bad = pruned[last]
        if bad < LEAST_PRECISION * (good + bad):
            break
        del rule.conditions[last + 1 :]
        rules.append(rule)
        meets = F.lit(True)
        for condition in rule.conditions:
            meets = meets & _test(condition)
        left = left.where(~meets)
    return rules


def _place(name: str, cuts: list[float]) -> Column:
    """The interval between sorted thresholds that a feature's value falls in."""
    below = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name))
    return F.struct(F.lit(name).alias("name"), F.size(below).alias("place"))


def _test(condition: tuple[str, str, float]) -> Column:
    name, sign, threshold = condition
    return F.col(name) > threshold if sign == ">" else F.col(name) <= threshold


def _worth(good: int, bad: int, most: int) -> float:
    """Share of the bad rows found, times the precision to the power ``CARE``."""
    return bad / most * (bad / (bad + good)) ** CARE if bad else 0.0


def _best(counts: list, bounds: dict[str, list[float]], most: int, least: float):
    """The condition worth most on the growing part, if more than ``least``, with
    its worth and the (good, bad) rows that meet it on the pruning part."""
    cells = {(r["name"], r["pruning"], r["label"], r["place"]): r["count"] for r in counts}
    best = None
    for name, cuts in bounds.items():
        below = {
            key: list(accumulate(cells.get((name, *key, place), 0) for place in range(len(cuts) + 1)))
            for key in ((False, 1), (False, 0), (True, 1), (True, 0))
        }
        for i, cut in enumerate(cuts):
            for sign in (">", "<="):
                good, bad, *tested = (x[-1] - x[i] if sign == ">" else x[i] for x in below.values())
                if (worth := _worth(good, bad, most)) > least:
                    best, least = ((name, sign, cut), worth, tuple(tested)), worth
    return best


def verdict(rules: list[Rule]) -> Column:
    """False for the texts that a rule of the list rejects, else true."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.column(), F.lit(False))
    return chain.otherwise(F.lit(True)) if rules else F.lit(True)


def base_failed() -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rate(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Statistics of each text with ``base_failed`` and ``kept``.

    ``labels`` marks some documents, by their id, with 1 (good) or 0 (bad). A text
    stays if neither the base conditions nor a learned rule rejects it; rules learn
    from texts that pass the base conditions. Statistics are written to the shared folder once, for learning and for the result.
    """
    spark, path, keep = docs.sparkSession, run_dir(docs.sparkSession, "text-statistics"), keep or [doc_id]
    statistics(docs, text, keep).write.parquet(path)
    found = spark.read.parquet(path)
    marks = labels.select(F.col(f"`{doc_id}`").alias("marked"), F.col(f"`{label}`").alias("label"))
    labelled = found.where(~base_failed()).join(marks, F.col("document")[doc_id] == F.col("marked"))
    rules = learn_rules(labelled)
    return found.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))
