"""Operators over the stored rule tables (master + detail)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.schema import SEG


def stored_rules_with_antecedents(master: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per master with its detail codes as a sorted antecedent
    (repeats kept, empty when it has no details); orphan details ignored."""
    ante = detail.groupBy("master_id").agg(F.sort_array(F.collect_list("order_code")).alias("antecedent"))
    out = master.join(ante, master["id"] == ante["master_id"], "left").select(
        "id",
        *SEG,
        F.coalesce(F.col("antecedent"), F.array().cast("array<string>")).alias("antecedent"),
        "antecedent_items_count",
        "consequent",
        "confidence",
        "itemset_frequency",
    )
    return out.withColumn("count_matches", F.col("antecedent_items_count") == F.size("antecedent"))


def rule_table_integrity(master: DataFrame, detail: DataFrame) -> DataFrame:
    """One-row integrity summary, computed as a single aggregation over a
    union of per-master and per-detail facts (no cartesian product)."""
    per_master_details = detail.groupBy("master_id").agg(F.count(F.lit(1)).alias("k"))
    ids = master.select(F.col("id").alias("master_id"), F.lit(True).alias("_has_master"))
    detail_facts = per_master_details.join(ids, "master_id", "left").select(
        F.lit(0).alias("masters"),
        F.col("k").alias("details"),
        F.when(F.col("_has_master").isNull(), F.col("k")).otherwise(0).alias("orphan_details"),
        F.lit(0).alias("masters_without_details"),
        F.lit(0).alias("count_mismatches"),
        F.lit(0).alias("duplicate_rules"),
    )
    stored = stored_rules_with_antecedents(master, detail)
    master_facts = stored.select(
        F.lit(1).alias("masters"),
        F.lit(0).alias("details"),
        F.lit(0).alias("orphan_details"),
        F.when(F.size("antecedent") == 0, 1).otherwise(0).alias("masters_without_details"),
        F.when(~F.col("count_matches"), 1).otherwise(0).alias("count_mismatches"),
        F.lit(0).alias("duplicate_rules"),
    )
    dup_facts = (
        stored.groupBy(*SEG, "consequent", "antecedent")
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") > 1)
        .select(
            F.lit(0).alias("masters"),
            F.lit(0).alias("details"),
            F.lit(0).alias("orphan_details"),
            F.lit(0).alias("masters_without_details"),
            F.lit(0).alias("count_mismatches"),
            (F.col("k") - 1).alias("duplicate_rules"),
        )
    )
    facts = master_facts.unionByName(detail_facts).unionByName(dup_facts)
    cols = ["masters", "details", "orphan_details", "masters_without_details", "count_mismatches", "duplicate_rules"]
    return facts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def rules_change_report(new_rules: DataFrame, stored: DataFrame, counts: DataFrame) -> DataFrame:
    """What a refresh would do to each segment's stored rules.

    ``new_rules``: SEG + antecedent + consequent + confidence (mineable only);
    ``stored``: stored_rules_with_antecedents; ``counts``: SEG + mineable.
    """
    key = [*SEG, "antecedent", "consequent"]
    n = new_rules.select(*key, F.col("confidence").alias("new_conf"), F.lit(True).alias("_new"))
    s = stored.select(*key, F.col("confidence").alias("old_conf"), F.lit(True).alias("_old"))
    matched = s.join(n, key, "full_outer")
    per = matched.groupBy(*SEG).agg(
        F.sum(F.when(F.col("_old") & F.col("_new"), 1).otherwise(0)).alias("_matched"),
        F.sum(F.when(F.col("_old") & F.col("_new").isNull(), 1).otherwise(0)).alias("_dropped"),
        F.sum(F.when(F.col("_new") & F.col("_old").isNull(), 1).otherwise(0)).alias("_added"),
        F.sum(
            F.when(F.col("_old") & F.col("_new") & (F.abs(F.col("old_conf") - F.col("new_conf")) > 1e-9), 1).otherwise(0)
        ).alias("_changed"),
        F.sum(F.when(F.col("_old"), 1).otherwise(0)).alias("_stored"),
    )
    mineable = counts.where("mineable").select(*SEG, F.lit(True).alias("_m"))
    stored_segs = stored.select(*SEG).distinct()
    segs = stored_segs.unionByName(mineable.select(*SEG)).distinct()
    z = F.lit(0)
    m = F.coalesce(F.col("_m"), F.lit(False))
    return (
        segs.join(per, SEG, "left")
        .join(mineable, SEG, "left")
        .select(
            *SEG,
            m.alias("mineable"),
            F.when(m, F.col("_matched")).otherwise(F.col("_stored")),
            F.when(m, F.col("_dropped")).otherwise(z),
            F.when(m, F.col("_added")).otherwise(z),
            F.when(m, F.col("_changed")).otherwise(z),
        )
        .toDF(*SEG, "mineable", "kept", "dropped", "added", "changed")
        .select(
            *SEG,
            "mineable",
            *[F.coalesce(F.col(c), z).cast("bigint").alias(c) for c in ["kept", "dropped", "added", "changed"]],
        )
    )


def basket_rule_suggestions(transactions: DataFrame, stored: DataFrame, item_frequency: DataFrame) -> DataFrame:
    """Items to suggest per basket from the stored rules that fire on it.

    Each rule is anchored on its antecedent item found in the fewest baskets
    of its segment; a basket meets only the rules anchored on one of its
    items, and the full containment test runs on those pairs. A rule with an
    item that no basket of the segment holds can never fire and drops out.
    """
    rules = stored.where(F.size("antecedent") > 0).select(
        F.col("id").alias("rule_id"), *SEG, F.array_distinct("antecedent").alias("ante"), "consequent", "confidence"
    )
    per_item = rules.select("rule_id", *SEG, F.explode("ante").alias("item")).join(
        item_frequency.select(*SEG, "item", "baskets"), [*SEG, "item"]
    )
    anchors = per_item.groupBy("rule_id").agg(
        F.min_by("item", F.struct("baskets", "item")).alias("anchor"), F.count(F.lit(1)).alias("_found")
    )
    rules = rules.join(anchors, "rule_id").where(F.col("_found") == F.size("ante")).drop("_found")
    basket_items = transactions.select(*SEG, "beacon_id", "items", F.explode("items").alias("anchor"))
    fired = basket_items.join(rules, [*SEG, "anchor"]).where(
        (F.size(F.array_except("ante", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    )
    return fired.groupBy(*SEG, "beacon_id", F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"),
        F.count(F.lit(1)).alias("n_rules"),
        F.min_by("rule_id", F.struct(-F.col("confidence"), F.col("rule_id"))).alias("rule_id"),
    )
