"""Basket-side queries: validation, baskets, itemsets and rules.

Each function takes ``(spark, root)``, where ``root`` is the folder holding
the input tables, and returns a DataFrame with the documented columns.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.operators import baskets as B
from txmine.operators import itemsets as I
from txmine.operators import rules as R
from txmine.schema import SEG
from txmine.sinks.tables import commit_tables, read_committed
from txmine.sources import read_table
from txmine.sources.text import parse_basket_lines
from txmine.workspace import materialize, new_work_dir

SUPPORT = 0.2
CONFIDENCE = 0.8


def _basket_item(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_item")


# ---------------------------------------------------------------- validation
def basket_item_clean(spark: SparkSession, root: str) -> DataFrame:
    return B.clean_basket_items(_basket_item(spark, root))


def basket_item_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return B.validation_report(_basket_item(spark, root))


def valid_basket_segments(spark: SparkSession, root: str) -> DataFrame:
    return B.valid_segments(_basket_item(spark, root))


# ------------------------------------------------------------------- baskets
def qualifying_beacons(spark: SparkSession, root: str) -> DataFrame:
    return B.qualifying_beacons(_basket_item(spark, root))


def segment_transactions(spark: SparkSession, root: str) -> DataFrame:
    return B.segment_transactions(_basket_item(spark, root))


def transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    return B.transaction_lines(B.segment_transactions(_basket_item(spark, root)))


def segment_transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    bi = _basket_item(spark, root)
    return B.segment_transaction_counts(bi, B.segment_transactions(bi), SUPPORT)


def gated_out_segments(spark: SparkSession, root: str) -> DataFrame:
    bi = _basket_item(spark, root)
    counts = B.segment_transaction_counts(bi, B.segment_transactions(bi), SUPPORT)
    return B.gated_out_segments(counts, read_table(spark, root, "rules_master"))


def cross_segment_beacons(spark: SparkSession, root: str) -> DataFrame:
    return B.cross_segment_beacons(_basket_item(spark, root))


def item_frequency_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return B.item_frequency_by_segment(B.segment_transactions(_basket_item(spark, root)))


def top_items_per_segment(spark: SparkSession, root: str) -> DataFrame:
    return B.top_items_per_segment(item_frequency_by_segment(spark, root), 10)


def item_code_spellings(spark: SparkSession, root: str) -> DataFrame:
    return B.item_code_spellings(_basket_item(spark, root))


def item_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    tx = B.segment_transactions(_basket_item(spark, root))
    return B.item_pair_cooccurrence(tx, B.item_frequency_by_segment(tx))


# ------------------------------------------------------------------ itemsets
def _mined(spark: SparkSession, root: str, support: float = SUPPORT):
    """Baskets (materialized once), mineable segments and their itemsets."""
    tx = materialize(B.segment_transactions(_basket_item(spark, root)), "segment-transactions")
    mineable = B.mineable_segments(tx, support)
    itemsets = I.mine_by_segment(tx, mineable)
    return tx, mineable, itemsets


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    _, _, its = _mined(spark, root)
    return its.drop("seg_key")


def itemsets_at_supports(spark: SparkSession, root: str) -> DataFrame:
    """Mine once at the lowest level, count every level from that result."""
    levels = (0.1, 0.2, 0.3, 0.5)
    from txmine.functions import exact_ceil
    tx = materialize(B.segment_transactions(_basket_item(spark, root)), "segment-transactions")
    mineable = B.mineable_segments(tx, min(levels))
    its = I.mine_by_segment(tx, mineable).join(mineable.select(*SEG, "n_transactions"), SEG)
    aggs = []
    for i, s in enumerate(levels):
        hit = F.col("freq") >= exact_ceil(s, "n_transactions")
        aggs.append(F.sum(F.when(hit, 1).otherwise(0)).alias(f"c{i}"))
        aggs.append(F.max(F.when(hit, F.col("size")).otherwise(0)).alias(f"m{i}"))
    per = its.groupBy(*SEG).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("s"), F.col(f"c{i}").alias("c"), F.col(f"m{i}").alias("m"))
                for i, s in enumerate(levels)
            ]
        )
    )
    return (
        mineable.select(*SEG)
        .join(per, SEG, "left")
        .select(*SEG, stacked.alias("x"))
        .select(
            *SEG,
            F.col("x.s").cast("double").alias("support"),
            F.coalesce("x.c", F.lit(0)).cast("bigint").alias("n_itemsets"),
            F.coalesce("x.m", F.lit(0)).cast("int").alias("max_size"),
        )
    )


def adaptive_min_support(spark: SparkSession, root: str) -> DataFrame:
    tx = B.segment_transactions(_basket_item(spark, root))
    return _adaptive(B.segment_counts(tx))


def _adaptive(counts: DataFrame) -> DataFrame:
    n = F.col("n_transactions")
    support = F.exp(F.lit(-0.001) * n - F.lit(0.002))
    return (
        counts.where(n >= B.MIN_TRANSACTIONS)
        .withColumn("min_support", support)
        .withColumn("min_count", F.greatest(F.ceil(F.col("min_support") * n), F.lit(1)).cast("bigint"))
        .select(*SEG, "n_transactions", "min_support", "min_count")
    )


def frequent_itemsets_adaptive(spark: SparkSession, root: str) -> DataFrame:
    tx = materialize(B.segment_transactions(_basket_item(spark, root)), "segment-transactions")
    policy = materialize(_adaptive(B.segment_counts(tx)), "adaptive-supports")
    its = I.mine_by_segment(tx, policy)
    return its.join(policy.select(*SEG, "min_support", "min_count"), SEG).drop("seg_key")


def sampled_frequent_itemsets(
    spark: SparkSession, root: str, exact_up_to: int = 5000, sample_size: int = 20000, seed: int = 17
) -> DataFrame:
    """Segments up to ``exact_up_to`` baskets are mined exactly; larger ones on
    a hash sample of about ``sample_size`` baskets (standard error of a
    support estimate <= 0.5 / sqrt(sample_size))."""
    from txmine.functions import exact_ceil
    tx = materialize(B.segment_transactions(_basket_item(spark, root)), "segment-transactions")
    counts = B.segment_counts(tx).where(F.col("n_transactions") >= B.MIN_TRANSACTIONS)
    frac = F.when(
        F.col("n_transactions") > exact_up_to, F.lit(float(sample_size)) / F.col("n_transactions")
    ).otherwise(F.lit(1.0))
    u = (F.pmod(F.xxhash64("beacon_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    sampled = materialize(
        tx.join(counts.select(*SEG, frac.alias("_f")), SEG).where(u < F.col("_f")).drop("_f"),
        "sampled-transactions",
    )
    m = B.segment_counts(sampled).withColumnRenamed("n_transactions", "m")
    mins = m.withColumn("min_count", exact_ceil(SUPPORT, "m")).select(*SEG, "m", "min_count")
    its = I.mine_by_segment(sampled, mins.select(*SEG, "min_count"))
    return its.join(mins, SEG).select(
        *SEG, "items", "size", (F.col("freq") / F.col("m")).alias("est_support")
    )


def frequent_itemsets_global(spark: SparkSession, root: str) -> DataFrame:
    baskets = materialize(B.beacon_baskets(_basket_item(spark, root)), "beacon-baskets")
    n = baskets.count()
    return I.mine_one_set(baskets, I.exact_min_count(SUPPORT, n))


def association_rules_global(spark: SparkSession, root: str) -> DataFrame:
    baskets = materialize(B.beacon_baskets(_basket_item(spark, root)), "beacon-baskets")
    n = baskets.count()
    its = materialize(I.mine_one_set(baskets, I.exact_min_count(SUPPORT, n)), "global-itemsets")
    rules = R.association_rules(its, [], CONFIDENCE)
    return R.with_lift_support(rules, its, n, []).select(
        "antecedent", "consequent", "confidence", "freq_antecedent", "freq_itemset", "support", "lift"
    )


# --------------------------------------------------------------------- rules
def _rules(spark: SparkSession, root: str):
    tx, mineable, its = _mined(spark, root)
    its = materialize(its, "segment-itemsets")
    rules = R.association_rules(its, ["seg_key", *SEG], CONFIDENCE)
    return tx, mineable, its, rules


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    _, mineable, _, rules = _rules(spark, root)
    return rules.join(mineable.select(*SEG, "n_transactions"), SEG).select(
        *SEG, "antecedent", "consequent", "confidence", "freq_antecedent", "freq_itemset", "n_transactions"
    )


def non_redundant_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rules without those that a shorter, equally sure rule already covers."""
    _, mineable, its = _mined(spark, root)
    rules = R.non_redundant_rules(materialize(its, "segment-itemsets"), ["seg_key", *SEG], CONFIDENCE)
    return rules.join(mineable.select(*SEG, "n_transactions"), SEG).select(
        *SEG, "antecedent", "consequent", "confidence", "freq_antecedent", "freq_itemset", "n_transactions"
    )


def rule_lift_support(spark: SparkSession, root: str) -> DataFrame:
    _, mineable, its, rules = _rules(spark, root)
    out = R.with_lift_support(rules, its, mineable, SEG)
    return out.select(*SEG, "antecedent", "consequent", "confidence", "support", "lift")


def rules_master_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.master_rows(_rules(spark, root)[3])


def rules_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.detail_rows(_rules(spark, root)[3])


def rule_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_size_histogram(_rules(spark, root)[3])


def rules_at_confidences(spark: SparkSession, root: str) -> DataFrame:
    _, mineable, its = _mined(spark, root)
    its = materialize(its, "segment-itemsets")
    cands = R.candidate_rules(its, ["seg_key", *SEG])
    return R.rules_at_confidences(cands, mineable)


def segment_mining_report(spark: SparkSession, root: str) -> DataFrame:
    """Per valid segment: baskets, gate, itemsets and rules found."""
    bi = _basket_item(spark, root)
    tx, mineable, its, rules = _rules(spark, root)
    counts = B.segment_transaction_counts(bi, tx, SUPPORT)
    n_its = its.groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_itemsets"))
    n_rules = rules.groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_rules"))
    return (
        counts.join(n_its, SEG, "left")
        .join(n_rules, SEG, "left")
        .select(
            *SEG,
            "n_transactions",
            "mineable",
            F.coalesce("n_itemsets", F.lit(0)).cast("bigint").alias("n_itemsets"),
            F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
        )
    )


def mining_run_summary(spark: SparkSession, root: str) -> DataFrame:
    rep = segment_mining_report(spark, root)
    return rep.agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.coalesce(F.sum(F.col("mineable").cast("int")), F.lit(0)).cast("bigint").alias("n_mineable"),
        F.coalesce(F.sum("n_transactions"), F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce(F.sum("n_itemsets"), F.lit(0)).cast("bigint").alias("n_itemsets"),
        F.coalesce(F.sum("n_rules"), F.lit(0)).cast("bigint").alias("n_rules"),
    )


# ---------------------------------------------------------------- text file
def text_baskets_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_basket_lines(read_table(spark, root, "basket_lines"))


def _text_itemsets(spark: SparkSession, root: str):
    baskets = materialize(text_baskets_parse(spark, root).select("items"), "text-baskets")
    n = baskets.count()
    its = materialize(I.mine_one_set(baskets, I.exact_min_count(SUPPORT, n)), "text-itemsets")
    return n, its


def text_basket_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return _text_itemsets(spark, root)[1]


def text_basket_rules(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rules of the basket text file. The run also commits its frequent itemsets,
    as the table ``frequent_itemsets`` below ``out_dir``."""
    _, its = _text_itemsets(spark, root)
    rules = R.association_rules(its, [], CONFIDENCE).select(
        "antecedent", "consequent", "confidence", "freq_itemset", "freq_antecedent"
    )
    out_dir = out_dir or new_work_dir(spark, "text-baskets")
    commit_tables(spark, out_dir, {"frequent_itemsets": its, "rules": rules})
    return read_committed(spark, out_dir, "rules")


# ------------------------------------------------------------ approximations
def approx_orders_per_segment(spark: SparkSession, root: str) -> DataFrame:
    from txmine.operators.sketches import approx_orders_per_segment as orders

    return orders(_basket_item(spark, root))


def approx_hot_codes(spark: SparkSession, root: str) -> DataFrame:
    from txmine.operators.sketches import hot_codes

    return hot_codes(_basket_item(spark, root))


def approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from txmine.operators.sketches import basket_size_quantiles

    return basket_size_quantiles(B.segment_transactions(_basket_item(spark, root)))
