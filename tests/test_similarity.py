"""Nearest neighbours, clusters and similar listeners against numpy brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tunelens.functions.moods import FEATURES, MOODS
from tunelens.operators import similarity
from tunelens.plans import similarity_jobs


def _points(d):
    f = pd.read_parquet(f"{d}/audio_features.parquet")
    ok = f[list(FEATURES)].notna().all(axis=1)
    f = f[ok]
    return f["track_id"].to_numpy(), f[list(FEATURES)].to_numpy(dtype=float)


def _exact_knn(ids, x, k):
    out = {}
    for start in range(0, len(ids), 1024):
        block = x[start : start + 1024]
        d = np.sqrt(((block[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
        for i, row in enumerate(d):
            row[start + i] = np.inf
            kth = np.partition(row, k - 1)[k - 1]
            out[ids[start + i]] = (kth, {ids[j] for j in np.nonzero(row <= kth)[0]})
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_similar_tracks_recall(spark, sf):
    d = os.path.join(data_root(), sf)
    ids, x = _points(d)
    exact = _exact_knn(ids, x, 10)
    got = similar_tracks = similarity_jobs.similar_tracks(spark, d).toPandas()
    index = {t: i for i, t in enumerate(ids)}
    true = np.sqrt(((x[[index[t] for t in got.track_id]] - x[[index[t] for t in got.neighbor_id]]) ** 2).sum(axis=1))
    assert np.allclose(true, got.distance.to_numpy())
    assert (got.track_id != got.neighbor_id).all()
    hits = sum(n in exact[t][1] for t, n in zip(got.track_id, got.neighbor_id))
    assert hits >= 0.9 * 10 * len(ids)
    ordered = similar_tracks.sort_values(["track_id", "rank"])
    assert (ordered.groupby("track_id")["distance"].diff().dropna() >= 0).all()


def _lloyd(x, centres, iters=300):
    for _ in range(iters):
        lab = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[lab == c].mean(axis=0) if (lab == c).any() else centres[c] for c in range(len(centres))])
        if np.allclose(new, centres):
            break
        centres = new
    lab = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    return ((x - centres[lab]) ** 2).sum()


def _kmeans_pp(x, k, rng):
    centres = [x[rng.integers(len(x))]]
    for _ in range(k - 1):
        d = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(axis=2).min(axis=1)
        centres.append(x[rng.choice(len(x), p=d / d.sum())])
    return np.array(centres)


def test_feature_clusters_fixed_point(spark):
    d = os.path.join(data_root(), "sf0.01")
    ids, x = _points(d)
    got = similarity_jobs.feature_clusters(spark, d).toPandas().set_index("track_id").loc[ids, "cluster"].to_numpy()
    labels = sorted(set(got))
    assert len(labels) == 8
    centres = np.array([x[got == c].mean(axis=0) for c in labels])
    dist = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), [labels.index(c) for c in got]]
    assert (own <= dist.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    wcss = own.sum()
    rng = np.random.default_rng(0)
    best = min(_lloyd(x, _kmeans_pp(x, 8, rng)) for _ in range(10))
    assert wcss <= 1.05 * best


def test_clustering_spreads_the_points_of_a_single_file(spark, tmp_path):
    columns = [F.rand(seed).alias(c) for seed, c in enumerate(FEATURES)]
    points = spark.range(4000).select(F.col("id").cast("string").alias("track_id"), *columns)
    points.coalesce(1).write.parquet(f"{tmp_path}/points")
    clusters = similarity.feature_clusters(spark.read.parquet(f"{tmp_path}/points"), seeds=(1,))
    sizes = [r["count"] for r in clusters.groupBy(F.spark_partition_id()).count().collect()]
    cores = spark.sparkContext.defaultParallelism
    assert sum(sizes) == 4000 and max(sizes) <= 2 * 4000 / cores


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_similar_listeners_exact(spark, sf):
    d = os.path.join(data_root(), sf)
    h = pd.read_parquet(f"{d}/listening_history.parquet")
    h = h[h["user_id"].notna() & h["mood"].isin(MOODS)]
    v = h.pivot_table(index="user_id", columns="mood", aggfunc="size", fill_value=0).reindex(columns=list(MOODS), fill_value=0)
    users = v.index.to_numpy()
    x = v.to_numpy(dtype=float)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    sim = u @ u.T
    got = similarity_jobs.similar_listeners(spark, d).toPandas()
    for i, user in enumerate(users):
        others = [(-sim[i, j], users[j]) for j in range(len(users)) if j != i]
        want = [o for _, o in sorted(others)[:5]]
        mine = got[got.user_id == user].sort_values("rank")
        assert list(mine.other_user_id) == want, user
        assert np.allclose(mine.similarity, [sim[i, list(users).index(o)] for o in want])


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_collaborative_recommendations_match_exact_scoring(spark, request, dataset):
    from tunelens.operators import collaborative

    d = request.getfixturevalue(dataset)
    history = spark.read.parquet(f"{d}/listening_history.parquet")
    counts = collaborative.play_counts(history).cache()
    user_f, track_f = collaborative.fit_factors(counts)
    got = collaborative.recommend_unplayed(counts, user_f, track_f, 10).toPandas()
    uf = {r.user_id: np.array(r.uf) for r in user_f.collect()}
    tf = {r.track_id: np.array(r.tf) for r in track_f.collect()}
    played = {}
    for r in counts.collect():
        played.setdefault(r.user_id, set()).add(r.track_id)
    track_ids = list(tf)
    t = np.array([tf[i] for i in track_ids])
    hits = total = 0
    for user, vec in uf.items():
        scores = t @ vec
        ranked = [track_ids[j] for j in np.argsort(-scores, kind="stable") if track_ids[j] not in played[user]][:10]
        mine = got[got.user_id == user].sort_values("rank")
        assert len(mine) == len(ranked)
        assert (mine.score.diff().dropna() <= 1e-9).all()
        assert not set(mine.track_id) & played[user]
        hits += len(set(mine.track_id) & set(ranked))
        total += len(ranked)
    assert hits >= 0.9 * total


@pytest.mark.parametrize("cosine", [False, True])
def test_exact_search_repairs_poor_candidates(spark, cosine):
    from tunelens.operators.neighbors import exact_nearest_neighbors

    # Made-up points: clustered, with exact duplicates, and a starved candidate search.
    rng = np.random.default_rng(3)
    centres = rng.uniform(0, 1, size=(5, 4))
    x = np.abs(centres[rng.integers(0, 5, 3000)] + rng.normal(0, 0.05, size=(3000, 4)))
    x[100:140] = x[99]
    ids = [f"p{i:05d}" for i in range(len(x))]
    df = spark.createDataFrame([(ids[i], *map(float, x[i])) for i in range(len(x))], "pid string, a double, b double, c double, d double")
    got = exact_nearest_neighbors(df, "pid", ["a", "b", "c", "d"], k=5, cosine=cosine, window=2, curves=1).toPandas()
    if cosine:
        u = x / np.linalg.norm(x, axis=1, keepdims=True)
        score = 1.0 - u @ u.T
    else:
        score = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(score, np.inf)
    by_id = {pid: g.sort_values("rank") for pid, g in got.groupby("id")}
    for i in range(0, len(x), 7):
        order = sorted(range(len(x)), key=lambda j: (round(score[i, j], 12), ids[j]))[:5]
        mine = by_id[ids[i]]
        assert np.allclose(mine.score.to_numpy(), score[i, order], atol=1e-9)
        exact_ties = {ids[j] for j in range(len(x)) if score[i, j] <= score[i, order[-1]] + 1e-12}
        assert set(mine.neighbor_id) <= exact_ties


def test_points_are_compared_with_few_cells():
    from tunelens.operators.neighbors import _cell_cuts, _cell_of, _route_queries

    x = np.random.default_rng(5).random((12_800, 3))
    cell = _cell_of(x, *_cell_cuts(x, 7))
    assert np.bincount(cell, minlength=128).tolist() == [100] * 128
    lows, highs = (np.array([end(x[cell == c], axis=0) for c in range(128)]) for end in (np.min, np.max))
    points = pd.DataFrame(x, columns=list("abc")).assign(_id=range(len(x)), _limit=np.inf, _cell=cell)
    route = _route_queries(5, False, list("abc"), np.arange(128), lows, highs)
    reached = sum(len(route(own)) for _, own in points.groupby("_cell"))
    assert reached < 8 * len(x)


@pytest.mark.parametrize("cosine", [False, True])
def test_exact_search_over_many_cells(spark, cosine, monkeypatch):
    from tunelens.operators import neighbors

    monkeypatch.setattr(neighbors, "POINTS_PER_CELL", 50)
    x = np.random.default_rng(6).normal(size=(1_500, 3)).round(2)
    x[:3] = 0.0, 40.0, 41.0
    rows = spark.createDataFrame(pd.DataFrame(x, columns=list("abc")).assign(pid=range(len(x))))
    got = neighbors.exact_nearest_neighbors(rows, "pid", list("abc"), k=5, cosine=cosine, window=2, curves=1).toPandas()
    if cosine:
        sizes = np.linalg.norm(x, axis=1, keepdims=True)
        unit = np.divide(x, sizes, out=np.zeros_like(x), where=sizes > 0)
        apart = 1.0 - unit @ unit.T
    else:
        apart = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    scores = got.sort_values(["id", "rank"])["score"].to_numpy().reshape(len(x), 5)
    assert np.allclose(scores, np.sort(apart, axis=1)[:, :5], atol=1e-9)


@pytest.mark.parametrize("cosine", [False, True])
def test_exact_search_with_a_hot_duplicate_group(spark, cosine):
    from tunelens.operators.neighbors import exact_neighbors_deduplicated

    # Made-up points: a third of them share one vector, plus small duplicate groups.
    rng = np.random.default_rng(5)
    x = np.abs(rng.normal(0.5, 0.2, size=(1500, 3)))
    x[:500] = [0.4, 0.4, 0.2]
    x[500:503] = x[900]
    ids = [f"q{(i * 7919) % 1500:05d}" for i in range(len(x))]
    df = spark.createDataFrame([(ids[i], *map(float, x[i])) for i in range(len(x))], "pid string, a double, b double, c double")
    got = exact_neighbors_deduplicated(df, "pid", ["a", "b", "c"], k=4, cosine=cosine, window=3, curves=2).toPandas()
    if cosine:
        u = x / np.linalg.norm(x, axis=1, keepdims=True)
        score = np.clip(1.0 - u @ u.T, 0.0, None)
    else:
        score = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(score, np.inf)
    by_id = {pid: g.sort_values("rank") for pid, g in got.groupby("id")}
    assert len(by_id) == len(x)
    for i in list(range(0, 30)) + list(range(490, 1500, 11)):
        order = sorted(range(len(x)), key=lambda j: (round(score[i, j], 9), ids[j]))[:4]
        mine = by_id[ids[i]]
        assert np.allclose(np.clip(mine.score.to_numpy(), 0.0, None), score[i, order], atol=1e-9)
        if score[i, order[-1]] < 1e-9:
            assert list(mine.neighbor_id) == [ids[j] for j in order]


def test_listener_with_no_known_mood_has_similarity_zero(spark):
    from pyspark.sql import functions as F

    from tunelens.operators.similarity import similar_listeners

    # Made-up history: u0 only has mood text outside the eight moods.
    rows = [("u0", "Unknown")] + [(f"u{i}", m) for i, m in enumerate(["Dance", "Sad", "Dance", "Rap", "Calm", "Sad"], 1)]
    history = spark.createDataFrame(rows, "user_id string, mood string")
    got = similar_listeners(history).toPandas()
    zero = got[got.user_id == "u0"].sort_values("rank")
    assert list(zero.other_user_id) == ["u1", "u2", "u3", "u4", "u5"]
    assert (zero.similarity == 0.0).all()
    assert set(got.user_id) == {f"u{i}" for i in range(7)}
    u1 = got[got.user_id == "u1"].sort_values("rank")
    assert list(u1.other_user_id[:1]) == ["u3"] and u1.similarity.iloc[0] == pytest.approx(1.0)


def test_every_user_gets_the_best_unplayed_tracks_among_many_users(spark):
    from tunelens.operators import collaborative

    rng = np.random.default_rng(3)
    users, tracks = rng.normal(size=(3000, 4)), rng.normal(size=(60, 4)) * rng.exponential(size=(60, 1))
    tracks[50:] = tracks[0]
    plays = rng.random((3000, 60)) < rng.random((3000, 1)) * 0.8
    plays[0], plays[1, 5:] = True, True
    counts = spark.createDataFrame([(f"u{u}", f"t{t:02}") for u, t in np.argwhere(plays).tolist()], "user_id string, track_id string")
    user_f = spark.createDataFrame([(f"u{i}", v) for i, v in enumerate(users.tolist())], "user_id string, uf array<double>")
    track_f = spark.createDataFrame([(f"t{i:02}", v) for i, v in enumerate(tracks.tolist())], "track_id string, tf array<double>")
    got = {}
    for row in collaborative.recommend_unplayed(counts, user_f, track_f, 10, tracks_per_block=16).orderBy("user_id", "rank").collect():
        got.setdefault(row["user_id"], []).append(row["track_id"])
    scores = np.zeros((3000, 60))
    for i in range(4):
        scores += users[:, i, None] * tracks[None, :, i]
    order = np.argsort(-np.where(plays, -np.inf, scores), axis=1, kind="stable")
    want = {f"u{u}": [f"t{t:02}" for t in order[u] if not plays[u, t]][:10] for u in range(3000)}
    assert got == {user: best for user, best in want.items() if best}
