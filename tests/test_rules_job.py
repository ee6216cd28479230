"""The rules job writes master and detail tables that read back as the rows it
returns, gives a rule the same id in every run, and a second incremental run
with nothing newly loaded leaves the stored rules as they are."""

import tempfile
from datetime import timedelta
from pathlib import Path

from tests.fixtures import SEG_A, SEG_B, T0, basket_rows
from txmine.operators import baskets
from txmine.plans import rules_job


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _out_dir():
    return tempfile.mkdtemp(prefix="rules-", dir="/tmp")


def test_committed_tables_read_back_as_returned(spark, data_dir):
    root = f"{data_dir}/odd"
    out = _out_dir()
    got = rules_job.basket_rules_refresh(spark, root, out_dir=out)
    assert _same_rows(got, rules_job.final_rules(spark, out))


def test_rule_ids_are_stable_across_runs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = rules_job.basket_rules_refresh(spark, root, out_dir=_out_dir())
    b = rules_job.basket_rules_refresh(spark, root, out_dir=_out_dir())
    assert a.count() > 0
    assert _same_rows(a, b)


def test_incremental_rerun_without_new_rows_keeps_rules(spark, data_dir):
    root = f"{data_dir}/odd"
    out = _out_dir()
    first = rules_job.incremental_basket_rules(spark, root, out_dir=out)
    second = rules_job.incremental_basket_rules(spark, root, out_dir=out)
    assert _same_rows(first, second)
    assert _same_rows(second, rules_job.final_rules(spark, out))


def test_new_rows_of_one_segment_change_only_its_rules(spark, data_dir):
    old = [(seg, order, code) for seg, first in ((SEG_A, 10), (SEG_B, 20)) for order in range(first, first + 3) for code in "xy"]
    rows = basket_rows(spark, [*old, (SEG_A, 30, "x", 9), (SEG_A, 30, "z", 9)])
    after = T0 + timedelta(days=5)
    touched, near = baskets.rows_of_touched_segments(rows, after)
    assert [tuple(r) for r in touched.collect()] == [SEG_A]
    assert {r["beacon_id"] for r in near.collect()} == {10, 11, 12, 30}

    stored = [(1, *SEG_A, 1, "old", 0.9, 5), (2, *SEG_B, 1, "old", 0.9, 5)]
    root = f"{data_dir}/odd"
    master = spark.createDataFrame(stored, spark.read.parquet(f"{root}/rules_master.parquet").schema)
    detail = spark.createDataFrame([(1, "p"), (2, "q")], "master_id long, order_code string")
    out = _out_dir()
    _, final = rules_job.run_rules_refresh(spark, rows, master, detail, out, loaded_after=after)
    got = {(r["catalog_id"], *r["antecedent"], r["consequent"], r["confidence"]) for r in final.collect()}
    # z is in one of four baskets, which reaches the support of 0.2.
    a = SEG_A[-1]
    assert got == {(a, "y", "x", 1.0), (a, "z", "x", 1.0), (SEG_B[-1], "q", "old", 0.9)}
    report = rules_job.rules_run_report(spark, root, out).collect()
    assert [tuple(r) for r in report] == [(*SEG_A, 4, 5, 2)]
    # From its own tables, a run writes the touched segment's bucket and keeps the other's files.
    _, again = rules_job.run_rules_refresh(spark, rows, None, None, out, loaded_after=after)
    assert _same_rows(again, final)
    for name in ("rules_master", "rules_detail"):
        assert [len(list(v.glob(f"{name}/*=*"))) for v in sorted(Path(out).glob("v*"))] == [2, 1]
