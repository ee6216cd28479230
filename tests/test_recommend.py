"""Recommendations from ratings: a known small answer, what a refresh replaces,
and lists for one user that agree with those for all."""

import tempfile
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.fixtures import SAMPLE_RATINGS, SEG_A, SEG_B, T0, rating_rows
from txmine.operators.ratings import clean_ratings
from txmine.operators.similarity import similar_item_pairs
from txmine.plans import recommend

STORED = (
    "region string, country string, language string, sales_segment string, cms_segment string, catalog_id int, "
    "user_id long, order_code_id long, rating double"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two segments with the same users: in the first, users like odd or even
    items; the second has two items of its own."""
    root = str(tmp_path_factory.mktemp("ratings"))
    rows = [(SEG_A, u, i, r) for u, i, r in SAMPLE_RATINGS] + [(SEG_B, u, i, 4.0) for u in (1, 3) for i in (90, 91)]
    rating_rows(spark, rows).write.parquet(f"{root}/user_order_code_rating.parquet")
    return root


def _lists(df):
    out = {}
    for r in df.orderBy("rank").collect():
        out.setdefault((r["catalog_id"], r["user_id"]), []).append((r["order_code_id"], r["rating"]))
    return out


def test_top_items_follow_taste_and_stay_in_the_segment(spark, tables):
    lists = _lists(recommend.segment_user_top5(spark, tables))
    a, b = SEG_A[-1], SEG_B[-1]
    assert lists.keys() == {(a, 1), (a, 2), (a, 3), (a, 4), (b, 1), (b, 3)}
    for (segment, user), items in lists.items():
        assert {i for i, _ in items} == ({1, 2, 3, 4} if segment == a else {90, 91})
        assert [r for _, r in items] == sorted((r for _, r in items), reverse=True)
        if segment == a:
            assert {i for i, _ in items[:2]} == ({1, 3} if user <= 2 else {2, 4})


def test_one_user_gets_the_same_list(spark, tables):
    every = _lists(recommend.segment_user_top5(spark, tables))
    for asked, got in ((3, 3), (2, 2), (77, 1)):
        lists = _lists(recommend.recommend_for_user(spark, tables, asked))
        assert lists.keys() == {k for k in every if k[1] == got}
        for key, items in lists.items():
            assert [r for _, r in items] == pytest.approx([r for _, r in every[key]], abs=0.01)


def test_incremental_refresh_fits_only_rerated_segments(spark, tmp_path):
    """The first segment has a new rating, the second only old ones."""
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = [(SEG_A, u, i, r) for u, i, r in SAMPLE_RATINGS] + [(SEG_A, 1, 4, 1.0, 5000)]
    rows += [(SEG_B, u, i, 4.0) for u in (1, 3) for i in (90, 91)]
    rating_rows(spark, rows).write.parquet(f"{root}/user_order_code_rating.parquet")
    stored = spark.createDataFrame([(*SEG_A, 9, 9, 1.0), (*SEG_B, 9, 9, 1.0), (*SEG_B, 9, 9, 1.0)], STORED)
    stored.withColumn("recommendation_id", F.lit(1).cast("long")).write.parquet(f"{root}/order_code_recommendation.parquet")

    def run(**more):
        return sorted(tuple(r) for r in recommend.incremental_rating_recommend(spark, root, out, **more).collect())

    final = run(since=T0 + timedelta(hours=4000))
    assert sorted((r[5], r[6]) for r in final) == sorted([(SEG_A[-1], u) for u in (1, 2, 3, 4) for _ in range(4)] + [(SEG_B[-1], 9)] * 2)
    assert len(list(Path(out).glob("v*/order_code_recommendation/*=*"))) == 2
    assert run() == final  # starts from its own mark, after which nothing was rated
    again = run(since=T0 + timedelta(hours=4000))  # the same ratings once more leave no double rows
    assert [r[:8] for r in again] == [r[:8] for r in final]
    # Of both later runs, only the last has changed a segment, and wrote the bucket of this one alone.
    assert [len(list(v.glob("order_code_recommendation/*=*"))) for v in sorted(Path(out).glob("v*"))] == [2, 0, 1]


def test_pairs_of_a_user_in_many_blocks(spark):
    """A user with more items than a block holds, and an item with nothing but zeros."""
    rows = [(SEG_A, 1, i, float(i % 5)) for i in range(40)] + [(SEG_A, 2, i, 3.0) for i in range(0, 40, 3) if i % 5]
    valid = clean_ratings(rating_rows(spark, rows))
    few, many = (sorted(map(str, similar_item_pairs(valid, n).withColumn("similarity", F.round("similarity", 9)).collect())) for n in (1000, 3))
    assert few == many and len(few) == 40 * 39 // 2
    assert "similarity=None" in few[0]


def test_holdout_error_covers_every_split_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    split = {r["rating_id"]: r["split"] for r in recommend.rating_split(spark, root).collect()}
    predicted = recommend.als_holdout_predictions(spark, root).collect()
    assert {r["rating_id"]: r["split"] for r in predicted} == split
    assert len(split) == clean_ratings(spark.read.parquet(f"{root}/user_order_code_rating.parquet")).count()
    assert 0.7 < sum(s == "train" for s in split.values()) / len(split) < 0.9
    errors = recommend.als_holdout_rmse(spark, root).where("split = 'train'")
    total = errors.agg(F.sqrt(F.sum(F.col("rows") * F.col("rmse") ** 2) / F.sum("rows"))).first()[0]
    assert total <= 0.5
