"""The rules job: mine every mineable segment and replace its stored rules.

Replacement is keyed on the segments that were *mined*, not on segments that
produced rules: a mined segment without rules is emptied, while a segment
under the gate keeps its old rules untouched. The incremental variant mines
only segments touched by rows loaded after the previous run's high-water
mark and records the new mark in the same atomic commit.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.operators import baskets as B
from txmine.operators import itemsets as I
from txmine.operators import rules as R
from txmine.operators.stored_rules import (
    basket_rule_suggestions as _suggest,
    rule_table_integrity as _integrity,
    rules_change_report as _change_report,
    stored_rules_with_antecedents as _stored,
)
from txmine.schema import SEG
from txmine.sinks.tables import (
    BUCKET,
    buckets_of,
    commit_buckets,
    commit_tables,
    has_buckets,
    latest_commit,
    read_committed,
    segment_bucket,
)
from txmine.sources import read_table
from txmine.workspace import materialize, new_work_dir

SUPPORT = 0.2
CONFIDENCE = 0.8
FINAL_COLUMNS = [
    "rule_id", *SEG, "antecedent", "antecedent_items_count", "consequent", "confidence", "itemset_frequency"
]


def _new_rules(tx: DataFrame, to_mine: DataFrame, support: float, confidence: float) -> DataFrame:
    its = materialize(I.mine_by_segment(tx, to_mine.select(*SEG, "min_count")), "segment-itemsets")
    return R.association_rules(its, ["seg_key", *SEG], confidence), its


def run_rules_refresh(
    spark: SparkSession,
    basket_item: DataFrame,
    master: DataFrame | None,
    detail: DataFrame | None,
    out_dir: str,
    support: float = SUPPORT,
    confidence: float = CONFIDENCE,
    loaded_after: datetime | None = None,
) -> tuple[str, DataFrame]:
    """Mine, replace and commit master, detail and run-report tables.

    With ``loaded_after`` only mineable segments touched by rows loaded after
    it are re-mined, baskets are built and reported for no others, and the tables
    are kept in buckets of segments. ``master`` and ``detail`` are the stored rules;
    None takes those of the last such run and writes only the buckets of re-mined
    segments. Returns the committed version and the final master rows with their
    antecedents, after a full run from the same materialized rules that were
    committed (reading the detail table back would shuffle all of it again).
    """
    high_water = basket_item.agg(F.max("loaded_at")).first()[0]
    if loaded_after is not None:
        near, basket_item = B.rows_of_touched_segments(basket_item, loaded_after)
        near, basket_item = materialize(near, "touched-segments"), materialize(basket_item, "touched-orders")
    tx = materialize(B.segment_transactions(basket_item), "segment-transactions")
    counts = B.segment_transaction_counts(basket_item, tx, support)
    if loaded_after is not None:
        counts = counts.join(near, SEG, "left_semi")
    to_mine = counts.where("mineable").select(*SEG, "n_transactions", "min_count")
    if loaded_after is not None:
        fresh = basket_item.where(F.col("loaded_at") > F.lit(loaded_after)).select("beacon_id").distinct()
        touched = tx.join(fresh, "beacon_id", "left_semi").select(*SEG).distinct()
        to_mine = to_mine.join(touched, SEG, "left_semi")
    to_mine = materialize(to_mine, "mined-segments")
    rules, its = _new_rules(tx, to_mine, support, confidence)
    rules = materialize(R.with_rule_id(rules), "new-rules")

    new_master = R.master_rows(rules)
    new_detail = R.detail_rows(rules).select("rule_id", "order_code")

    written = None
    if master is None:
        written = buckets_of(to_mine)
        master = read_committed(spark, out_dir, "rules_master", written).withColumnRenamed("rule_id", "id")
        detail = read_committed(spark, out_dir, "rules_detail", written).withColumnRenamed("rule_id", "master_id")
    kept = master.join(to_mine.select(*SEG), SEG, "left_anti")
    kept_master = kept.select(
        F.col("id").cast("string").alias("rule_id"),
        *SEG,
        "antecedent_items_count",
        "consequent",
        "confidence",
        "itemset_frequency",
    )
    kept_detail = detail.join(kept.select(F.col("id").alias("master_id")), "master_id", "left_semi").select(
        F.col("master_id").cast("string").alias("rule_id"), "order_code"
    )
    report = (
        counts.join(its.groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_itemsets")), SEG, "left")
        .join(rules.groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_rules")), SEG, "left")
        .join(to_mine.select(*SEG, F.lit(True).alias("replaced")), SEG, "left")
        .select(
            *SEG,
            "n_transactions",
            "mineable",
            F.coalesce("replaced", F.lit(False)).alias("replaced"),
            F.coalesce("n_itemsets", F.lit(0)).cast("bigint").alias("n_itemsets"),
            F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
        )
    )
    all_master, all_detail = kept_master.unionByName(new_master), kept_detail.unionByName(new_detail)
    meta = {"high_water": high_water.astimezone(timezone.utc).isoformat() if high_water else ""}
    if loaded_after is not None:
        all_master = materialize(all_master.withColumn(BUCKET, segment_bucket()), "rules-by-bucket")
        places = all_master.groupBy("rule_id").agg(F.min(BUCKET).alias(BUCKET))
        tables = {"rules_master": all_master, "rules_detail": all_detail.join(places, "rule_id")}
        version = commit_buckets(spark, out_dir, tables, written, {"run_report": report}, meta)
        return version, final_rules(spark, out_dir)
    tables = {"rules_master": all_master, "rules_detail": all_detail, "run_report": report}
    version = commit_tables(spark, out_dir, tables, meta)
    new_final = rules.select(
        "rule_id",
        *SEG,
        "antecedent",
        F.size("antecedent").cast("int").alias("antecedent_items_count"),
        "consequent",
        "confidence",
        F.col("freq_antecedent").alias("itemset_frequency"),
    )
    return version, _with_antecedents(kept_master, kept_detail).unionByName(new_final)


def _with_antecedents(master: DataFrame, detail: DataFrame) -> DataFrame:
    """Master rows (``rule_id`` keyed) with their detail codes as a sorted
    array; a master without detail rows gets an empty one."""
    ante = detail.groupBy("rule_id").agg(F.sort_array(F.collect_list("order_code")).alias("antecedent"))
    return master.join(ante, "rule_id", "left").select(
        "rule_id",
        *SEG,
        F.coalesce("antecedent", F.array().cast("array<string>")).alias("antecedent"),
        "antecedent_items_count",
        "consequent",
        "confidence",
        "itemset_frequency",
    )


def final_rules(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed master rows with their antecedents, read back."""
    return _with_antecedents(
        read_committed(spark, out_dir, "rules_master"), read_committed(spark, out_dir, "rules_detail")
    )


def basket_rules_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole rules job over the tables below ``root``; returns final masters."""
    out_dir = out_dir or new_work_dir(spark, "rules-job")
    _, final = run_rules_refresh(
        spark,
        read_table(spark, root, "basket_item"),
        read_table(spark, root, "rules_master"),
        read_table(spark, root, "rules_detail"),
        out_dir,
    )
    return final


def rules_run_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Baskets, itemsets and rules of each segment that the newest committed
    run below ``out_dir`` mined. Without a folder, the job runs first."""
    if out_dir is None:
        out_dir = new_work_dir(spark, "rules-job")
        basket_rules_refresh(spark, root, out_dir)
    report = read_committed(spark, out_dir, "run_report").where("replaced")
    return report.select(*SEG, "n_transactions", "n_itemsets", "n_rules")


PREVIOUS_RUN_END = datetime(2026, 6, 1, tzinfo=timezone.utc)


def incremental_basket_rules(
    spark: SparkSession, root: str, out_dir: str | None = None, since: datetime | None = None
) -> DataFrame:
    """Restartable refresh of touched segments only.

    ``since`` defaults to the high-water mark of the last commit below
    ``out_dir``; on a first run without one, the end of the previous run.
    Stored rules come from the last commit when there is one, else from the
    input tables.
    """
    out_dir = out_dir or new_work_dir(spark, "rules-incremental")
    last = latest_commit(spark, out_dir)
    if since is None:
        since = datetime.fromisoformat(last["high_water"]) if last and last.get("high_water") else PREVIOUS_RUN_END
    if has_buckets(spark, out_dir, "rules_master"):
        master = detail = None
    elif last:
        master = read_committed(spark, out_dir, "rules_master").withColumnRenamed("rule_id", "id")
        detail = read_committed(spark, out_dir, "rules_detail").withColumnRenamed("rule_id", "master_id")
    else:
        master = read_table(spark, root, "rules_master")
        detail = read_table(spark, root, "rules_detail")
    _, final = run_rules_refresh(
        spark, read_table(spark, root, "basket_item"), master, detail, out_dir, loaded_after=since
    )
    return final


# -------------------------------------------------- queries on stored rules
def stored_rules_with_antecedents(spark: SparkSession, root: str) -> DataFrame:
    return _stored(read_table(spark, root, "rules_master"), read_table(spark, root, "rules_detail"))


def rule_table_integrity(spark: SparkSession, root: str) -> DataFrame:
    return _integrity(read_table(spark, root, "rules_master"), read_table(spark, root, "rules_detail"))


def rules_change_report(spark: SparkSession, root: str) -> DataFrame:
    bi = read_table(spark, root, "basket_item")
    tx = materialize(B.segment_transactions(bi), "segment-transactions")
    counts = B.segment_transaction_counts(bi, tx, SUPPORT)
    rules, _ = _new_rules(tx, counts.where("mineable"), SUPPORT, CONFIDENCE)
    return _change_report(rules, stored_rules_with_antecedents(spark, root), counts)


def basket_rule_suggestions(spark: SparkSession, root: str) -> DataFrame:
    tx = materialize(B.segment_transactions(read_table(spark, root, "basket_item")), "segment-transactions")
    return _suggest(tx, stored_rules_with_antecedents(spark, root), B.item_frequency_by_segment(tx))
