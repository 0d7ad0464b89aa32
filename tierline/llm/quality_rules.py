"""Judge documents by a learned, readable list of threshold rules.

``measure`` computes text statistics with SQL functions.  ``learn`` runs
sequential covering over labelled statistics: it grows a conjunction of
thresholds that singles out bad documents, prunes it on rows kept aside, removes
what it covers and starts again.  ``DecisionList.rejects`` is the result as one
ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import durable, free_names, strip, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "[#*$%&|<>]"

# What a rule may test: shares, which don't depend on a document's length, and length itself.
FEATURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``COUNTS``, replacing columns of those names.

    NULL, empty and blank texts have no words and count 0 throughout.

    Repeated windows of three words are found by sorting, which puts equal ones
    side by side.  The first sort is of plain integers, hashes whose low bits
    hold the window's position; the few windows that look alike there are
    compared by their full hashes.  Store the result before filtering on it, as Spark
    would otherwise work out the steps anew inside each condition.
    """
    tokens, hashes, grams, packed, alike, places, low = free_names(
        docs, "tokens", "hashes", "grams", "packed", "alike", "places", "low"
    )
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.size(tokens)
    mask = F.col(low)
    high = lambda x: F.coalesce(x, F.lit(0)).bitwiseAND(F.bitwise_not(mask))

    def near(array: str, same) -> Column:
        """Elements of a sorted array that equal a neighbour."""
        last = F.size(array) - 1
        return F.filter(
            array,
            lambda x, i: ((i > 0) & same(x, F.get(array, i - 1)))
            | ((i < last) & same(x, F.get(array, i + 1))),
        )

    lines = F.filter(F.split(body, "\n", -1), lambda x: strip(x) != "")
    steps = docs.withColumn(tokens, words(F.col(text)))
    # As many low bits as any position in this document needs.
    steps = steps.withColumn(low, F.pow(2, F.ceil(F.log2(n + 2))).cast("long") - 1)
    steps = steps.withColumn(hashes, F.transform(tokens, lambda w: F.xxhash64(w)))
    steps = steps.withColumn(
        grams,
        F.when(
            n >= 3,
            F.transform(
                F.sequence(F.lit(0), n - 3),
                lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    steps = steps.withColumn(
        packed,
        F.sort_array(F.transform(grams, lambda g, i: high(g).bitwiseOR(i.cast("long")))),
    )
    steps = steps.withColumn(
        alike,
        F.sort_array(
            F.transform(
                near(packed, lambda x, y: high(x) == high(y)),
                lambda x: F.struct(
                    F.get(grams, x.bitwiseAND(mask).cast("int")).alias("gram"),
                    x.bitwiseAND(mask).cast("int").alias("at"),
                ),
            )
        ),
    )
    steps = steps.withColumn(
        places,
        F.sort_array(
            F.transform(near(alike, lambda x, y: x["gram"] == y["gram"]), lambda x: x["at"])
        ),
    )
    covered = F.aggregate(
        F.transform(
            places,
            lambda p, i: F.when(i == 0, F.lit(3)).otherwise(F.least(F.lit(3), p - F.get(places, i - 1))),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )
    counted = steps.withColumn(grams, lines)
    return counted.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size(grams) - F.size(F.array_distinct(grams))).cast("long"),
            "n_repeat_words": covered.cast("long"),
        }
    ).drop(tokens, hashes, grams, packed, alike, places, low)


def base_failed() -> Column:
    """Documents too short or too repetitive for any rule to save."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that none of them covers is kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def rejects(self) -> Column:
        verdict = None
        for rule in self.rules:
            covers = both(rule)
            verdict = F.when(covers, True) if verdict is None else verdict.when(covers, True)
        return F.lit(False) if verdict is None else verdict.otherwise(False)

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, r)) for r in self.rules)


def both(rule: tuple[Condition, ...]) -> Column:
    covers = F.lit(True)
    for condition in rule:
        covers = covers & condition.column()
    return covers


def learn(
    labelled: DataFrame,
    label: str = "quality",
    min_precision: float = 0.8,
    min_covered: int = 5,
    max_rules: int = 8,
    max_conditions: int = 3,
    steps: int = 32,
) -> DecisionList:
    """Fit a decision list to documents labelled 0 (bad) or 1 (good).

    ``labelled`` has the columns of ``COUNTS``.  Every step counts all labelled
    rows per feature and threshold bin in one small aggregation; thresholds are
    quantiles, ``steps`` for each feature.  A third of the rows, chosen by their
    statistics' hash, only prunes.  Rows without a label are ignored; without
    bad or good rows the list is empty.
    """
    values = {name: F.expr(how) for name, how in FEATURES.items()}
    rows = durable(
        labelled.where(F.col(label).isNotNull()).select(
            *COUNTS,
            (F.col(label) == 0).alias("bad"),
            (F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0).alias("aside"),
        )
    )
    shares = [i / steps for i in range(steps + 1)]
    cuts = rows.where("bad").agg(
        *[F.percentile_approx(v, shares, 10000).alias(k) for k, v in values.items()]
    ).first()
    good_cuts = rows.where("not bad").agg(
        *[F.percentile_approx(v, shares, 10000).alias(k) for k, v in values.items()]
    ).first()
    edges = {k: sorted({*(cuts[k] or ()), *(good_cuts[k] or ())}) for k in values}

    def best(covered: DataFrame) -> tuple[Condition | None, float]:
        """The condition with the highest information gain over these rows."""
        bins = [
            F.struct(
                F.lit(k).alias("feature"),
                F.size(F.filter(F.array(*map(F.lit, edges[k])), lambda e: e < v)).alias("bin"),
            )
            for k, v in values.items()
            if edges[k]
        ]
        if not bins:
            return None, 0.0
        table = (
            covered.select("bad", F.explode(F.array(*bins)).alias("x"))
            .groupBy("x.feature", "x.bin")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
            .collect()
        )
        found, gain = None, 0.0
        for name in values:
            counts = {r["bin"]: (r["bad"], r["good"]) for r in table if r["feature"] == name}
            bad, good = (sum(c[i] for c in counts.values()) for i in (0, 1))
            if not bad:
                continue
            before = math.log2(bad / (bad + good))
            below = [0, 0]
            for at, edge in enumerate(edges[name]):
                # Bin b holds values above edges[b - 1] and up to edges[b].
                below = [below[i] + counts.get(at, (0, 0))[i] for i in (0, 1)]
                for above, (p, n) in ((False, below), (True, [bad - below[0], good - below[1]])):
                    if p >= min_covered and n < good:
                        worth = p * (math.log2(p / (p + n)) - before)
                        if worth > gain + 1e-9:
                            # Halfway to the next value, so that both sides have a margin.
                            beyond = edges[name][min(at + 1, len(edges[name]) - 1)]
                            found, gain = Condition(name, above, (edge + beyond) / 2), worth
        return found, gain

    rules: list[tuple[Condition, ...]] = []
    left = rows
    while len(rules) < max_rules:
        rule: tuple[Condition, ...] = ()
        grow = left.where("not aside")
        while len(rule) < max_conditions:
            condition, _ = best(grow.where(both(rule)))
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        # Prune: the shortest beginning of the rule that does best on the rows kept aside.
        worth = left.where("aside").agg(
            *[
                F.count_if(both(rule[: k + 1]) & (F.col("bad") == bad)).alias(f"{name}{k}")
                for k in range(len(rule))
                for name, bad in (("p", True), ("n", False))
            ]
        ).first()
        score = lambda k: (worth[f"p{k}"] - worth[f"n{k}"]) / max(1, worth[f"p{k}"] + worth[f"n{k}"])
        size = max(range(len(rule)), key=lambda k: (score(k), -k))
        p, n = worth[f"p{size}"], worth[f"n{size}"]
        if p < min_covered / 2 or p < min_precision * (p + n):
            break
        rules.append(rule[: size + 1])
        left = left.where(~both(rules[-1]))
    return DecisionList(tuple(rules))
