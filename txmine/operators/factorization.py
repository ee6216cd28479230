"""Explicit-feedback matrix factorisation of many segments in one ALS fit,
and blocked top-k scoring.

Each (segment, user) and (segment, item) gets its own dense int id. The
rating matrix is then block diagonal: a user's least-squares step only sees
items of its own segment and its penalty scales with its own rating count,
so one ``pyspark.ml`` ALS fit solves every segment as if fitted alone (up to
the random start), without a driver loop over segments.

Scoring never materialises user x item rows: users and items of a segment
are cut into blocks, every (user block, item block) pair of a segment meets
in one ``cogroup(...).applyInPandas`` call that multiplies the two factor
matrices with numpy and keeps each user's best k items; the per-block
winners are then merged. Memory per call is bounded by the block sizes.

The objective after every iteration comes from one fit: its first iteration
starts the factors, and each later one is solved from the last. Groups up to a
block of ratings are packed together and take all their iterations in one call;
larger ones are cut into blocks that exchange factors in each half of an iteration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmine.workspace import checkpoint, ensure_checkpoint_dir, materialize

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
SEED = 7
LEAST_BLOCKS, RATINGS_PER_BLOCK = 8, 2_000_000
USER_BLOCK = 2048
ITEM_BLOCK = 4096
#: Ratings that one call solves for the objectives; larger groups are cut.
SOLVED_RATINGS = 1 << 17
MAX_DENSE_ID = 2**31 - 1
SCORE_DECIMALS = 9


def dense_ids(keys: DataFrame, id_col: str) -> DataFrame:
    """Number distinct ``keys`` rows 0..n-1 as INT ``id_col``, in the order of
    their values, so that the ids do not depend on partitions or cores.

    The sorted keys are checkpointed first so their partitions are fixed; the
    id is the partition's offset (a prefix sum over one row per partition) plus
    the row's position inside its partition. No step sees more than one
    partition's rows, and the offset table has one row per partition.
    """
    keys = checkpoint(keys.distinct().orderBy(*keys.columns))
    tagged = keys.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    if total > MAX_DENSE_ID:
        raise ValueError(f"{total} keys exceed the int id range ALS accepts")
    return tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid").select(
        *keys.columns, (F.col("_off") + F.col("_pos")).cast("int").alias(id_col)
    )


def fit_als(
    obs: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
    num_blocks: int | None = None,
) -> ALSModel:
    """ALS on (u INT, i INT, rating) with explicit feedback. The random start
    depends on the number of blocks, so that follows the number of ratings by
    default, never the cluster."""
    ensure_checkpoint_dir(obs.sparkSession)
    nb = num_blocks or max(LEAST_BLOCKS, -(-obs.count() // RATINGS_PER_BLOCK))
    als = ALS(
        userCol="u",
        itemCol="i",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        numUserBlocks=nb,
        numItemBlocks=nb,
        checkpointInterval=5,
        coldStartStrategy="nan",
    )
    return als.fit(obs.select("u", "i", F.col("rating").cast("float").alias("rating")))


class GroupFactorization:
    """One ALS fit over several independent groups (segments).

    ``ratings``: group columns + user column + item column + ``rating``.
    Exposes user and item factors keyed by their original ids.
    """

    def __init__(
        self,
        ratings: DataFrame,
        group_cols: list[str],
        user_col: str = "user_id",
        item_col: str = "order_code_id",
        **als_params,
    ) -> None:
        self.group_cols = list(group_cols)
        self.user_col, self.item_col = user_col, item_col
        self.users = checkpoint(dense_ids(ratings.select(*group_cols, user_col), "u"))
        self.items = checkpoint(dense_ids(ratings.select(*group_cols, item_col), "i"))
        obs = ratings.join(self.users, [*group_cols, user_col]).join(self.items, [*group_cols, item_col])
        group = F.xxhash64(*group_cols) if group_cols else F.lit(0).cast("long")
        self.observations = materialize(
            obs.select("u", "i", F.col("rating").cast("float").alias("rating"), group.alias("g")), "observations"
        )
        self.model = fit_als(self.observations, **als_params)

    def user_factors(self) -> DataFrame:
        f = self.model.userFactors.withColumnRenamed("id", "u")
        return self.users.join(f, "u").drop("u")

    def item_factors(self) -> DataFrame:
        f = self.model.itemFactors.withColumnRenamed("id", "i")
        return self.items.join(f, "i").drop("i")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (DOUBLE) to rows holding group, user and item
        columns; NULL when the user or item was not in the fit."""
        g, u, i = self.group_cols, self.user_col, self.item_col
        uf = self.user_factors().withColumnRenamed("features", "_uf")
        itf = self.item_factors().withColumnRenamed("features", "_if")
        j = rows.join(uf, [*g, u], "left").join(itf, [*g, i], "left")
        return j.withColumn("prediction", dot("_uf", "_if")).drop("_uf", "_if")


def dot(a: str, b: str) -> F.Column:
    """Dot product of two float arrays in double precision; NULL if either is."""
    prod = F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(
        F.col(a).isNotNull() & F.col(b).isNotNull(), F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x)
    )


def _score_blocks(k: int, key_cols: list[str], user_col: str, item_col: str):
    out_cols = [*key_cols, user_col, item_col, "score"]

    def one_group(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(item_col, kind="stable")
        U = np.stack(users["features"].to_numpy()).astype(np.float64)
        V = np.stack(items["features"].to_numpy()).astype(np.float64)
        # Rounded so that scores equal up to summation order tie exactly and
        # the smaller item id decides, whatever block shape computed them.
        S = np.round(U @ V.T, SCORE_DECIMALS)
        kk = min(k, S.shape[1])
        # Stable sort of the negated score keeps ties in ascending item order.
        order = np.argsort(-S, axis=1, kind="stable")[:, :kk]
        rows = np.repeat(np.arange(S.shape[0]), kk)
        cols = order.reshape(-1)
        out = pd.DataFrame(
            {
                user_col: users[user_col].to_numpy()[rows],
                item_col: items[item_col].to_numpy()[cols],
                "score": S[rows, cols],
            }
        )
        for c in key_cols:
            out[c] = users[c].iloc[0]
        return out[out_cols]

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame(columns=out_cols)
        by_item_group = {g: f for g, f in items.groupby("_g", sort=False)}
        parts = [
            one_group(u, by_item_group[g]) for g, u in users.groupby("_g", sort=False) if g in by_item_group
        ]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=out_cols)

    return score


def top_k_items(
    user_factors: DataFrame,
    item_factors: DataFrame,
    group_cols: list[str],
    k: int,
    user_col: str = "user_id",
    item_col: str = "order_code_id",
    user_block: int = USER_BLOCK,
    item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """Each user's k best items of its own group, ties by smaller item id.

    A group larger than a block on either side is cut into (user block,
    item block) cells; small groups are packed together by hash so that a
    pack holds about a block of users and of items, and one pandas call
    scores all groups of its pack. Returns group columns, user, item,
    ``rating`` (the score) and ``rank``.
    """
    g = list(group_cols)
    key = F.xxhash64(*[F.col(c) for c in g]) if g else F.lit(0).cast("long")
    uf = user_factors.withColumn("_g", key)
    itf = item_factors.withColumn("_g", key)
    nu = uf.groupBy("_g").agg(F.count(F.lit(1)).alias("_nu"))
    ni = itf.groupBy("_g").agg(F.count(F.lit(1)).alias("_ni"))
    stats = nu.join(ni, "_g").withColumn(
        "_large", (F.col("_nu") > user_block) | (F.col("_ni") > item_block)
    )
    small = stats.where(~F.col("_large")).agg(F.sum("_nu"), F.sum("_ni")).first()
    packs = max(1, -(-(small[0] or 0) // user_block), -(-(small[1] or 0) // item_block))
    large = F.col("_large")
    stats = stats.select(
        "_g",
        large.alias("_large"),
        F.when(large, F.col("_g")).otherwise(F.pmod(F.col("_g"), F.lit(packs))).alias("_pack"),
        F.when(large, F.ceil(F.col("_nu") / user_block)).otherwise(1).cast("int").alias("_nbu"),
        F.when(large, F.ceil(F.col("_ni") / item_block)).otherwise(1).cast("int").alias("_nbi"),
    )
    cell = ["_large", "_pack", "_ub", "_ib"]
    users = (
        uf.join(stats, "_g")
        .withColumn("_ub", F.pmod(F.xxhash64(F.col(user_col)), F.col("_nbu")).cast("int"))
        .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.col("_nbi") - 1)))
        .select(*cell, "_g", *g, user_col, "features")
    )
    items = (
        itf.join(stats, "_g")
        .withColumn("_ib", F.pmod(F.xxhash64(F.col(item_col)), F.col("_nbi")).cast("int"))
        .withColumn("_ub", F.explode(F.sequence(F.lit(0), F.col("_nbu") - 1)))
        # fresh aliases: both sides derive from ``stats``, and cogroup needs
        # their key columns to be distinct attributes
        .select(*[F.col(c).alias(c) for c in cell], "_g", item_col, "features")
    )
    types = dict(user_factors.dtypes) | dict(item_factors.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*g, user_col, item_col]) + ", score double"
    scorer = _score_blocks(k, g, user_col, item_col)
    cand = users.groupBy(*cell).cogroup(items.groupBy(*cell)).applyInPandas(scorer, schema)
    w = Window.partitionBy(*g, user_col).orderBy(F.col("score").desc(), F.col(item_col).asc())
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*g, user_col, item_col, F.col("score").alias("rating"), F.col("rank").cast("int"))
    )


def _solved(owner: np.ndarray, other: np.ndarray, rating: np.ndarray, factors: np.ndarray, reg_param: float) -> np.ndarray:
    """Least-squares factors of each owner (0..n-1, in order, none without a
    rating) from the ``factors`` of the others, with the penalty that ALS gives them."""
    n, k = int(owner[-1]) + 1, factors.shape[1]
    start, out = np.searchsorted(owner, np.arange(n + 1)), np.empty((n, k), np.float32)
    for low in range(0, n, 1 << 12):
        high = min(low + (1 << 12), n)
        left, right = np.zeros((high - low, k, k)), np.zeros((high - low, k))
        for at in range(start[low], start[high], 1 << 14):
            part = slice(at, min(at + (1 << 14), start[high]))
            y = factors[other[part]].astype(np.float64)
            own, first = np.unique(owner[part] - low, return_index=True)
            left[own] += np.add.reduceat(y[:, :, None] * y[:, None, :], first)
            right[own] += np.add.reduceat(y * rating[part, None], first)
        left[:, np.arange(k), np.arange(k)] += reg_param * np.diff(start[low : high + 1])[:, None]
        out[low:high] = np.linalg.solve(left, right[:, :, None])[:, :, 0]
    return out


def _losses(obs: pd.DataFrame, user: np.ndarray, item: np.ndarray, x: np.ndarray, y: np.ndarray, reg_param: float) -> pd.DataFrame:
    """Squared error and objective of each user's ratings. Each rating adds the
    penalty of its user and of its item once."""
    x, y = x[user].astype(np.float64), y[item].astype(np.float64)
    square = (obs["rating"].to_numpy(np.float64) - (x * y).sum(1)) ** 2
    objective = square + reg_param * ((x * x).sum(1) + (y * y).sum(1))
    return pd.DataFrame({"n": np.bincount(user), "sse": np.bincount(user, square), "objective": np.bincount(user, objective)})


def _coded(obs: pd.DataFrame, factors: pd.DataFrame, solve: str, given: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ratings by the ids to solve, these ids, both sides' places, and the given factors."""
    obs, factors = obs.sort_values([solve, given, "rating"]), factors.sort_values(given)
    ids, owner = np.unique(obs[solve].to_numpy(), return_inverse=True)
    other = np.searchsorted(factors[given].to_numpy(), obs[given].to_numpy())
    return obs, ids, owner, other, np.stack(factors["features"].to_numpy())


def _packed_losses(obs: DataFrame, items: DataFrame, packs: int, iterations: int, reg_param: float) -> DataFrame:
    """Losses by user and iteration of groups that each fit into one call."""

    def all_iterations(obs: pd.DataFrame, factors: pd.DataFrame) -> pd.DataFrame:
        obs, ids, user, item, y = _coded(obs, factors, "u", "i")
        rating, by_item, parts = obs["rating"].to_numpy(np.float64), np.argsort(item, kind="stable"), []
        for t in range(1, iterations + 1):
            if t > 1:
                y = _solved(item[by_item], user[by_item], rating[by_item], x, reg_param)
            x = _solved(user, item, rating, y, reg_param)
            parts.append(_losses(obs, user, item, x, y, reg_param).assign(u=ids, iteration=t))
        return pd.concat(parts)

    pack = F.pmod("g", F.lit(packs)).alias("pack")
    sent = items.join(obs.select("i", pack).distinct(), "i")
    rows = obs.select("u", "i", "rating", pack).groupBy("pack").cogroup(sent.groupBy("pack"))
    return rows.applyInPandas(all_iterations, "u int, iteration int, n long, sse double, objective double")


def _half_iteration(obs: DataFrame, factors: DataFrame, solve: str, given: str, blocks: int, reg_param: float) -> DataFrame:
    """Factors of all ids ``solve`` from those of the ids ``given``, with the
    losses of their ratings. A block gets each factor that it needs once."""

    def one_block(obs: pd.DataFrame, factors: pd.DataFrame) -> pd.DataFrame:
        obs, ids, owner, other, y = _coded(obs, factors, solve, given)
        x = _solved(owner, other, obs["rating"].to_numpy(np.float64), y, reg_param)
        return _losses(obs, owner, other, x, y, reg_param).assign(**{solve: ids, "features": list(x)})

    block = F.pmod(F.xxhash64(solve), F.lit(blocks)).alias("block")
    sent = factors.select(given, "features").join(obs.select(given, block).distinct(), given)
    rows = obs.select("u", "i", "rating", block).groupBy("block").cogroup(sent.groupBy("block"))
    return rows.applyInPandas(one_block, f"{solve} int, features array<float>, n long, sse double, objective double")


def training_objective(
    fz: GroupFactorization, iterations: int, reg_param: float = REG_PARAM, solved_ratings: int = SOLVED_RATINGS
) -> DataFrame:
    """Per group and iteration: mean squared error, and squared error plus the
    weighted penalty ALS minimises, lambda * (sum_u n_u |x_u|^2 + sum_i n_i |y_i|^2).

    ``fz`` is a fit of one iteration. Each iteration solves the items, then the
    users, so the states that follow are those of a longer fit."""
    obs, items = fz.observations, fz.model.itemFactors.withColumnRenamed("id", "i")
    sizes = materialize(obs.groupBy("g").count(), "group-sizes")
    large = sizes.where(F.col("count") > solved_ratings)
    packed, cut = (sizes.agg(F.sum(F.when(c, F.col("count")))).first()[0] or 0 for c in (F.col("count") <= solved_ratings, F.col("count") > solved_ratings))
    few = F.broadcast(large.select("g"))
    losses = _packed_losses(obs.join(few, "g", "left_anti") if cut else obs, items, -(-packed // solved_ratings) or 1, iterations, reg_param)
    if cut:
        obs, blocks = materialize(obs.join(few, "g", "left_semi"), "cut-groups"), -(-cut // solved_ratings)
        for t in range(1, iterations + 1):
            if t > 1:
                items = _half_iteration(obs, users, "i", "u", blocks, reg_param)
            users = materialize(_half_iteration(obs, items, "u", "i", blocks, reg_param), "user-factors")
            losses = losses.union(users.select("u", F.lit(t), "n", "sse", "objective"))
    totals = losses.join(fz.users, "u").groupBy(*fz.group_cols, "iteration").agg(*(F.sum(c).alias(c) for c in ("n", "sse", "objective")))
    return totals.select(*fz.group_cols, "iteration", "n", (F.col("sse") / F.col("n")).alias("mse"), "objective")
