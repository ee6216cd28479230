"""The per-iteration training loss replays one ALS fit: for every segment the
objective ALS minimises does not rise from one iteration to the next."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from txmine.operators import factorization
from txmine.operators.factorization import REG_PARAM, GroupFactorization, dot, top_k_items, training_objective
from txmine.plans import recommend
from txmine.schema import SEG


def test_top_five_do_not_depend_on_partitions(spark, data_dir):
    """Two fits over other partitions give the same lists; the items of one fit
    and the users of the other still explain the ratings."""
    valid = recommend.rating_rows_clean(spark, f"{data_dir}/sf0.001").select(*SEG, "user_id", "order_code_id", "rating")
    before, fits = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        fits.append(GroupFactorization(valid.repartition(int(partitions)), SEG))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    tops = []
    for fit in fits:
        top = top_k_items(fit.user_factors(), fit.item_factors(), SEG, 5).collect()
        assert max(r["rank"] for r in top) <= 5
        tops.append({(*(r[c] for c in SEG), r["user_id"], r["rank"]): (r["order_code_id"], r["rating"]) for r in top})
    assert tops[0].keys() == tops[1].keys()
    for key, (item, score) in tops[0].items():
        other, other_score = tops[1][key]
        assert abs(score - other_score) < 1e-2
        assert item == other or abs(score - other_score) < 1e-3
    users = fits[0].user_factors().withColumnRenamed("features", "x")
    items = fits[1].item_factors().withColumnRenamed("features", "y")
    both = valid.join(users, [*SEG, "user_id"]).join(items, [*SEG, "order_code_id"])
    assert both.agg(F.sqrt(F.avg((dot("x", "y") - F.col("rating")) ** 2))).first()[0] <= 0.5


def test_objective_does_not_rise(spark, data_dir):
    loss = recommend.als_training_loss(spark, f"{data_dir}/sf0.001", max_iter=5)
    seg = ["region", "country", "language", "sales_segment", "cms_segment", "catalog_id"]
    w = Window.partitionBy(*seg).orderBy("iteration")
    steps = loss.withColumn("prev", F.lag("objective").over(w)).where(F.col("prev").isNotNull())
    assert loss.select("iteration").distinct().count() == 5
    rises = steps.where(F.col("objective") > F.col("prev") * (1 + 1e-6) + 1e-9)
    assert steps.count() > 0
    assert rises.count() == 0, rises.limit(5).collect()


def test_objectives_of_one_fit_equal_those_of_longer_fits(spark, monkeypatch):
    """One iteration is fitted, whether groups are packed or cut into blocks, and
    the rest follows from it; a repeated rating counts twice."""
    ratings = spark.range(900).selectExpr("id % 3 as g", "id % 37 as user_id", "id % 29 % 23 as order_code_id", "cast(id * 7 % 9 / 2 + 1 as float) as rating")
    ratings = ratings.union(ratings.limit(5)).union(spark.sql("select 9L, 1L, 1L, cast(3 as float)")).localCheckpoint()
    fitted, fit = [], factorization.fit_als
    monkeypatch.setattr(factorization, "fit_als", lambda obs, **k: fitted.append(k["max_iter"]) or fit(obs, **k))
    start = GroupFactorization(ratings, ["g"], max_iter=1)
    found = [{(r["g"], r["iteration"]): r for r in training_objective(start, 3, solved_ratings=n).collect()} for n in (1 << 17, 100)]
    assert fitted == [1]
    for t in (1, 3):
        rows = GroupFactorization(ratings, ["g"], max_iter=t)
        x, y = rows.user_factors().withColumnRenamed("features", "x"), rows.item_factors().withColumnRenamed("features", "y")
        square = (F.col("rating") - dot("x", "y")) ** 2
        loss = ratings.join(x, ["g", "user_id"]).join(y, ["g", "order_code_id"]).groupBy("g").agg(
            F.count("*").alias("n"), F.avg(square).alias("mse"), F.sum(square + REG_PARAM * (dot("x", "x") + dot("y", "y"))).alias("objective")
        )
        for want in loss.collect():
            for got in (f[want["g"], t] for f in found):
                assert got["n"] == want["n"]
                assert abs(got["mse"] - want["mse"]) < 1e-3 * want["mse"] + 1e-6
                assert abs(got["objective"] - want["objective"]) < 1e-3 * want["objective"]
    assert all(len(f) == 12 for f in found)
