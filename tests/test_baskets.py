from pyspark.sql import functions as F

from tests.fixtures import SEG_A, SEG_B, basket_rows
from txmine.operators import baskets as B
from txmine.schema import SEG


def test_rows_without_a_beacon_make_no_basket(spark):
    rows = basket_rows(spark, [(SEG_A, None, "x"), (SEG_A, None, "y"), (SEG_A, 1, "x"), (SEG_A, 1, "z")])
    assert [(r["beacon_id"], r["items"]) for r in B.segment_transactions(rows).collect()] == [(1, ["x", "z"])]
    assert {(r["beacon_id"], r["n_rows"]) for r in B.qualifying_beacons(rows).collect()} == {(None, 2), (1, 2)}


def _rows(spark):
    return basket_rows(
        spark,
        [
            (SEG_A, 1, "x"), (SEG_A, 1, "y"), (SEG_B, 1, "z"),  # beacon 1 leaks z into A
            (SEG_A, 2, "x"), (SEG_A, 2, "x"),  # rows count, not codes
            (SEG_A, 3, "x"),  # one row only
            (SEG_A, 4, "x"), (SEG_A, 4, "y"), (SEG_A, 4, None), (SEG_A, 4, "  "),
            (SEG_A, 5, "a b"), (SEG_A, 5, " c"),
            ((None, "UK", "en", "SMB", "C1", 1), 6, "x"),
            ((" ", "UK", "en", "SMB", "C1", 1), 6, "y"),
            (("EU", "UK", "en", None, "C1", 1), 7, "x"),
            (("EU", "UK", "en", "", "C1", 1), 7, "y"),
            (("EU", None, "en", "SMB", "C1", 1), 8, "x"),
            (("EU", None, "en", "SMB", "C1", 1), 8, "y"),
        ],
    )


def test_baskets_follow_the_beacon_across_segments(spark):
    tx = B.segment_transactions(_rows(spark))
    got = {(tuple(r[c] for c in SEG), r["beacon_id"]): list(r["items"]) for r in tx.collect()}
    assert got == {
        (SEG_A, 1): ["x", "y", "z"],
        (SEG_A, 2): ["x"],
        (SEG_A, 4): ["x", "y"],
        (SEG_A, 5): ["a b", "c"],
    }


def test_invalid_segments_are_not_listed(spark):
    segs = {tuple(r) for r in B.valid_segments(_rows(spark)).collect()}
    assert segs == {SEG_A, SEG_B}


def test_validation_reasons_cover_every_row(spark):
    rows = _rows(spark)
    rep = {r["reason"]: r["rows"] for r in B.validation_report(rows).collect()}
    assert sum(rep.values()) == rows.count()
    assert rep["bad_region"] == 2 and rep["bad_sales_segment"] == 2 and rep["null_segment_column"] == 2
    assert rep["null_code"] == 1 and rep["blank_code"] == 1


def test_counts_and_gate(spark):
    rows = _rows(spark)
    counts = {tuple(r[c] for c in SEG): r for r in B.segment_transaction_counts(rows, B.segment_transactions(rows)).collect()}
    assert counts[SEG_A]["n_transactions"] == 4 and counts[SEG_A]["mineable"] and counts[SEG_A]["min_count"] == 1
    assert counts[SEG_B]["n_transactions"] == 0 and not counts[SEG_B]["mineable"]
    assert counts[SEG_B]["min_count"] is None


def test_pairs_equal_brute_force(spark):
    rows = _rows(spark)
    tx = B.segment_transactions(rows)
    pairs = B.item_pair_cooccurrence(tx, B.item_frequency_by_segment(tx))
    got = {(r["item_a"], r["item_b"]): r["together"] for r in pairs.collect()}
    expected = {}
    for r in tx.collect():
        items = sorted(r["items"])
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                expected[(items[i], items[j])] = expected.get((items[i], items[j]), 0) + 1
    assert got == expected


def test_top_items_ties_by_item(spark):
    rows = _rows(spark)
    tx = B.segment_transactions(rows)
    top = B.top_items_per_segment(B.item_frequency_by_segment(tx), k=2).orderBy("rank").collect()
    assert [(r["rank"], r["item"], r["baskets"]) for r in top] == [(1, "x", 3), (2, "y", 2)]
    assert tx.where(F.size("items") == 0).count() == 0
