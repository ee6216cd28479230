from itertools import combinations

from pyspark.sql import functions as F

from tests.fixtures import SAMPLE_BASKET_LINES, SEG_A, SEG_B, basket_rows
from txmine.operators import baskets as B
from txmine.operators import itemsets as I
from txmine.operators import rules as R
from txmine.schema import SEG
from txmine.sources.text import parse_basket_lines


def _sample(spark):
    lines = spark.createDataFrame(list(enumerate(SAMPLE_BASKET_LINES, start=1)), "line_no long, line string")
    return parse_basket_lines(lines)


def test_sample_itemsets_and_rules(spark):
    baskets = _sample(spark)
    its = I.mine_one_set(baskets, I.exact_min_count(0.2, baskets.count()))
    sizes = {r["size"]: r["c"] for r in its.groupBy("size").agg(F.count("*").alias("c")).collect()}
    assert its.count() == 54 and sizes == {1: 8, 2: 18, 3: 17, 4: 9, 5: 2}
    singles = {r["items"][0]: r["freq"] for r in its.where("size = 1").collect()}
    assert singles == {"z": 5, "x": 4, "y": 3, "r": 3, "s": 3, "t": 3, "p": 2, "q": 2}
    rules = R.association_rules(its, [], 0.8)
    assert rules.count() == 85
    assert rules.where("confidence < 1.0").count() == 0
    one = sorted(f"{r['antecedent'][0]}>{r['consequent']}" for r in rules.where(F.size("antecedent") == 1).collect())
    assert one == sorted(
        ["p>r", "p>z", "q>t", "q>x", "q>y", "q>z", "s>x", "t>x", "t>y", "t>z", "y>t", "y>x", "y>z"]
    )


def _brute(baskets, min_count):
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for c in combinations(sorted(b), k):
                counts[c] = counts.get(c, 0) + 1
    return {c: f for c, f in counts.items() if f >= min_count}


def test_per_segment_support_equals_brute_force(spark):
    # segment A: 5 baskets (min count 1); segment B: 12 baskets (min count 3)
    rows = []
    a = [["p", "q", "r"], ["p", "q"], ["q", "s"], ["r"], ["p", "s", "t"]]
    b = [["u", "v"], ["u", "v", "w"], ["u"], ["v", "w"], ["u", "w"], ["x", "u"]] * 2
    beacon = 100
    for seg, baskets in [(SEG_A, a), (SEG_B, b)]:
        for items in baskets:
            beacon += 1
            codes = items if len(items) > 1 else items * 2
            rows += [(seg, beacon, c) for c in codes]
    df = basket_rows(spark, rows)
    tx = B.segment_transactions(df)
    its = I.mine_by_segment(tx, B.mineable_segments(tx)).collect()
    got = {}
    for r in its:
        got.setdefault(tuple(r[c] for c in SEG), {})[tuple(r["items"])] = r["freq"]
    assert got[SEG_A] == _brute(a, 1)
    assert got[SEG_B] == _brute(b, 3)
    # every subset of a frequent itemset is frequent with a count at least as high
    for seg in got.values():
        for items, f in seg.items():
            for k in range(1, len(items)):
                for sub in combinations(items, k):
                    assert seg[sub] >= f


def test_rule_confidence_is_exact_at_the_bound(spark):
    its = spark.createDataFrame(
        [(["a"], 5), (["b"], 4), (["a", "b"], 4)], "items array<string>, freq long"
    )
    rules = {(tuple(r["antecedent"]), r["consequent"]) for r in R.association_rules(its, [], 0.8).collect()}
    assert rules == {(("a",), "b"), (("b",), "a")}


def test_tasks_of_a_fit_follow_the_number_of_items(spark, monkeypatch):
    """However few bytes the baskets take, no task mines more than its share."""
    monkeypatch.setattr(I, "ITEMS_PER_TASK", 10)
    baskets = [[f"i{(k * step) % 23}" for step in (1, 2, 3, 5)] for k in range(1, 23)] * 5
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>").coalesce(1)
    read = []
    fit = I.FPGrowth.fit
    monkeypatch.setattr(I.FPGrowth, "fit", lambda self, d: read.append((d.rdd.getNumPartitions(), self.getNumPartitions())) or fit(self, d))
    its = I.mine_one_set(df, 5).collect()
    assert {tuple(r["items"]): r["freq"] for r in its} == _brute(baskets, 5)
    tasks = 4 * len(baskets) // 10
    assert read[0][0] >= tasks and read[0][1] >= tasks
