"""Association rules with one consequent, and their storage shape.

A rule comes from a frequent itemset I (size >= 2) and a consequent c in I;
its antecedent I - c is itself frequent (every subset of a frequent itemset
is), so its frequency is found by an equi-join on (segment key, sorted
antecedent) instead of a driver-side hash lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.operators.common import ratio_at_least
from txmine.schema import SEG
from txmine.workspace import materialize

DEFAULT_MIN_CONFIDENCE = 0.8


def candidate_rules(itemsets: DataFrame, key_cols: list[str]) -> DataFrame:
    """Every (itemset of size >= 2, consequent) with both frequencies.

    ``itemsets``: key columns + ``items`` (sorted) + ``freq``. When the keys
    hold ``seg_key`` (checked collision free when it is made), the antecedent
    lookup joins on it alone, so the six segment strings are neither hashed
    nor shuffled on the lookup side.
    """
    join_cols = ["seg_key"] if "seg_key" in key_cols else key_cols
    cand = itemsets.where(F.size("items") >= 2).select(
        *key_cols,
        F.col("freq").alias("freq_itemset"),
        F.col("items"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_except("items", F.array("consequent")))
    ante = itemsets.select(*join_cols, F.col("items").alias("antecedent"), F.col("freq").alias("freq_antecedent"))
    return cand.join(ante, [*join_cols, "antecedent"]).select(
        *key_cols,
        "antecedent",
        "consequent",
        (F.col("freq_itemset") / F.col("freq_antecedent")).alias("confidence"),
        "freq_antecedent",
        "freq_itemset",
    )


def association_rules(
    itemsets: DataFrame, key_cols: list[str], min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Rules with confidence >= ``min_confidence`` (decided exactly)."""
    return candidate_rules(itemsets, key_cols).where(
        ratio_at_least("freq_itemset", "freq_antecedent", min_confidence)
    )


def non_redundant_rules(
    itemsets: DataFrame, key_cols: list[str], min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Rules that no shorter rule covers: none with the same consequent and a
    part of the antecedent is at least as sure.

    ``key_cols`` must hold ``seg_key``. The best confidence below an antecedent
    is passed up one item at a time: each antecedent looks up the antecedents with
    one item less, which already know the best of all their own parts. So rules
    are never compared with each other, and a level is an equi-join. What is
    certain covers everything above it and isn't passed on: an antecedent without
    one of its parts is covered, and a level without rows is the last. Confidences
    have 19 decimal places, which tells apart any two fractions over fewer than
    three billion baskets.
    """
    exact = F.col("freq_itemset").cast("decimal(19,0)") / F.col("freq_antecedent").cast("decimal(19,0)")
    columns = [*key_cols, "antecedent", "consequent", "confidence", "freq_antecedent", "freq_itemset"]
    rules = candidate_rules(itemsets, key_cols).select(*columns, exact.alias("exact"), F.size("antecedent").alias("size"))
    rules = materialize(rules, "candidate-rules", ["size"])
    rule = ["seg_key", "antecedent", "consequent"]
    level = rules.where("size = 1").withColumn("best", F.col("exact"))
    kept, size = level.select(*columns), 1
    while True:
        size += 1
        known = level.where("best < 1").select("seg_key", F.col("antecedent").alias("part"), "consequent", "best")
        longer = rules.where(F.col("size") == size).withColumn("part", F.slice("antecedent", 1, size - 1))
        longer = longer.join(known, ["seg_key", "part", "consequent"], "left_semi").drop("part")
        parts = longer.select(*rule, F.explode("antecedent").alias("item"))
        parts = parts.withColumn("part", F.array_except("antecedent", F.array("item")))
        below = parts.join(known, ["seg_key", "part", "consequent"]).groupBy(*rule)
        below = below.agg(F.max("best").alias("below"), F.count(F.lit(1)).alias("parts")).where(F.col("parts") == size)
        level = longer.join(below, rule).withColumn("best", F.greatest("exact", "below"))
        level = materialize(level, "best-confidences")
        if level.isEmpty():
            break
        kept = kept.unionByName(level.where("exact > below").select(*columns))
    return kept.where(ratio_at_least("freq_itemset", "freq_antecedent", min_confidence))


def with_lift_support(
    rules: DataFrame, itemsets: DataFrame, counts: DataFrame | int, key_cols: list[str]
) -> DataFrame:
    """Add support = freq(I) / n and lift = confidence / (freq(c) / n).

    ``counts``: key columns + ``n_transactions`` per group, or the basket
    count itself when there are no key columns.
    """
    singles = itemsets.where(F.size("items") == 1).select(
        *key_cols, F.element_at("items", 1).alias("consequent"), F.col("freq").alias("freq_consequent")
    )
    out = rules.join(singles, [*key_cols, "consequent"])
    if isinstance(counts, DataFrame):
        out = out.join(counts.select(*key_cols, "n_transactions"), key_cols)
        n = F.col("n_transactions").cast("double")
    else:
        n = F.lit(float(counts))
    return out.withColumn("support", F.col("freq_itemset") / n).withColumn(
        "lift", F.col("confidence") / (F.col("freq_consequent") / n)
    )


def rule_id() -> F.Column:
    """Stable text id of a rule: the same segment, antecedent and consequent
    give the same id in every run.

    Two 64-bit hashes of (segment key, antecedent, consequent), started from
    different seeds, as 32 hex digits: n rules share an id with probability
    about n^2 / 2^129. Both hashes are codegen expressions over the array as
    it is, so no per-row text encoding is needed.
    """
    parts = [F.col("seg_key"), F.col("antecedent"), F.col("consequent")]
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts)), 16, "0") for seed in (0, 1)])


def with_rule_id(rules: DataFrame) -> DataFrame:
    """Add ``rule_id`` once, so master and detail rows reuse it."""
    return rules if "rule_id" in rules.columns else rules.withColumn("rule_id", rule_id())


def master_rows(rules: DataFrame) -> DataFrame:
    """Rule master rows: the stored frequency is that of the antecedent."""
    return with_rule_id(rules).select(
        "rule_id",
        *SEG,
        F.size("antecedent").cast("int").alias("antecedent_items_count"),
        "consequent",
        "confidence",
        F.col("freq_antecedent").alias("itemset_frequency"),
    )


def detail_rows(rules: DataFrame) -> DataFrame:
    """One detail row per antecedent item, keyed by the master's rule id."""
    return with_rule_id(rules).select(
        "rule_id",
        F.explode("antecedent").alias("order_code"),
        *SEG,
        "consequent",
        F.size("antecedent").cast("int").alias("antecedent_items_count"),
    )


def rule_size_histogram(rules: DataFrame) -> DataFrame:
    return rules.groupBy(*SEG, F.size("antecedent").cast("int").alias("antecedent_items_count")).agg(
        F.count(F.lit(1)).alias("n_rules")
    )


def rules_at_confidences(
    candidates: DataFrame, mineable: DataFrame, levels: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
) -> DataFrame:
    """Candidate rule counts at several confidence levels, one row per
    (mineable segment, level); segments without candidates get 0.

    Each candidate is counted once per level it reaches, through one
    aggregation over all levels side by side.
    """
    sums = [
        F.sum(F.when(ratio_at_least("freq_itemset", "freq_antecedent", m), 1).otherwise(0)).alias(f"l{i}")
        for i, m in enumerate(levels)
    ]
    per_seg = candidates.groupBy(*SEG).agg(*sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("m"), F.col(f"l{i}").alias("c")) for i, m in enumerate(levels)])
    )
    return (
        mineable.select(*SEG)
        .join(per_seg, SEG, "left")
        .select(*SEG, stacked.alias("s"))
        .select(
            *SEG,
            F.col("s.m").cast("double").alias("min_confidence"),
            F.coalesce(F.col("s.c"), F.lit(0)).cast("bigint").alias("n_rules"),
        )
    )
