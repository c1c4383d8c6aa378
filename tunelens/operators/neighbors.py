"""Nearest neighbours in a low-dimensional feature space without comparing all pairs.

Three layers, each a Spark job over bounded pieces:

* ``nearest_neighbors`` (approximate): points are sorted along several Z-order (Morton)
  curves, each over a random rotation and shift of the space. Points close in space
  tend to be close along at least one curve, so each point takes as candidates the
  ``window`` points on either side of it along each curve and keeps the best ``k`` by
  exact distance. Sorting is a range-partitioned Spark sort; candidates are scored per
  partition with numpy inside ``mapInPandas``, each partition holding a bounded number
  of points. The work is points x curves x window, never points squared.
* ``exact_nearest_neighbors``: the k-th candidate of each point bounds how far a closer
  point can be; the space is cut into cells, and each point is compared with the points of
  those cells only that lie within that radius.
* ``exact_neighbors_deduplicated``: identical vectors are searched once as a group, so a
  group holding a large share of the points does not turn the scan quadratic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS_PER_PARTITION = 50_000
# Rows scored at once inside a partition, bounding the Python worker's memory.
_ROWS_PER_BLOCK = 2048
# Largest number of dimensions interleaved into a sort key.
_MAX_KEY_DIMS = 8
# Candidate search used ahead of the exact scan of cells.
_EXACT_CURVES = 2
_EXACT_WINDOW = 16
POINTS_PER_CELL = 8_000
# Points that settle where cells end.
_CUT_SAMPLE = 100_000
# Pairs of a query and a point compared at once, bounding the Python worker's memory.
_PAIRS_AT_ONCE = 2_000_000
# Added to limits for what rounding may take off a distance.
_SLACK = 1e-12


def _morton_key(cols: list[str], lows: list[float], highs: list[float], shift: list[float]) -> F.Column:
    """Interleave the bits of the shifted, quantised coordinates into one BIGINT key."""
    d = len(cols)
    bits = max(1, 62 // d)
    scale = (1 << bits) - 1
    quantised = []
    for c, lo, hi, s in zip(cols, lows, highs, shift):
        span = (hi - lo) or 1.0
        unit = (F.col(c) - F.lit(lo)) / F.lit(span) * F.lit(0.5) + F.lit(s)
        quantised.append(F.least(F.greatest(F.floor(unit * scale), F.lit(0)), F.lit(scale)).cast("long"))
    key = F.lit(0).cast("long")
    for b in range(bits):
        for j, q in enumerate(quantised):
            bit = F.shiftright(q, b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * d + j))
    return key


def _score_partition(
    id_col: str,
    vec_cols: list[str],
    k: int,
    window: int,
    cosine: bool,
    role_col: str | None = None,
    k_col: str | None = None,
):
    def run(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        ids = pdf[id_col].to_numpy()
        x = pdf[vec_cols].to_numpy(dtype=np.float64)
        if cosine:
            norms = np.linalg.norm(x, axis=1)
            x = np.divide(x, norms[:, None], out=np.zeros_like(x), where=norms[:, None] > 0)
        m = len(ids)
        if role_col is not None:
            roles = pdf[role_col].to_numpy()
            is_query, is_target = roles != "target", roles != "query"
        else:
            is_query = is_target = np.ones(m, dtype=bool)
        wanted = pdf[k_col].to_numpy(dtype=np.int64) if k_col is not None else np.full(m, k)
        # Rank of each id in binary text order, so ties are broken without string sorts.
        id_rank = np.empty(m, dtype=np.int64)
        id_rank[np.argsort(np.array([str(v).encode("utf-8") for v in ids], dtype=object), kind="stable")] = np.arange(m)
        offsets = np.array([o for o in range(-window, window + 1) if o != 0])
        queries = np.nonzero(is_query)[0]
        for start in range(0, len(queries), _ROWS_PER_BLOCK):
            rows = queries[start : start + _ROWS_PER_BLOCK]
            cols = rows[:, None] + offsets[None, :]
            valid = (cols >= 0) & (cols < m)
            cols = np.where(valid, cols, 0)
            valid &= is_target[cols]
            if cosine:
                score = 1.0 - np.einsum("ij,ikj->ik", x[rows], x[cols])
            else:
                score = np.sqrt(((x[rows][:, None, :] - x[cols]) ** 2).sum(axis=2))
            score = np.where(valid, score, np.inf)
            tie = np.where(valid, id_rank[cols], np.iinfo(np.int64).max)
            limit = int(min(wanted[rows].max(), len(offsets)))
            order = np.lexsort((tie, score), axis=1)[:, :limit]
            best_cols = np.take_along_axis(cols, order, axis=1)
            best_score = np.take_along_axis(score, order, axis=1)
            keep = np.isfinite(best_score) & (np.arange(order.shape[1])[None, :] < wanted[rows][:, None])
            owner = np.repeat(rows[:, None], order.shape[1], axis=1)
            yield pd.DataFrame(
                {"id": ids[owner[keep]], "neighbor_id": ids[best_cols[keep]], "score": best_score[keep]}
            )

    return run


def _rotation(d: int, rng: np.random.Generator) -> np.ndarray:
    """A random orthogonal matrix (QR of a Gaussian matrix, signs fixed)."""
    q, r = np.linalg.qr(rng.normal(size=(d, d)))
    return q * np.sign(np.diag(r))


def nearest_neighbors(
    points: DataFrame,
    id_col: str,
    vec_cols: list[str],
    k: int = 10,
    window: int = 64,
    curves: int = 8,
    cosine: bool = False,
    seed: int = 17,
    role_col: str | None = None,
    k_col: str | None = None,
    materialised: bool = False,
) -> DataFrame:
    """Up to k neighbours per point: (id, rank, neighbor_id, score), score ascending.

    With ``role_col`` (values 'query', 'target' or 'both') only query points get
    neighbours and only target points are offered; ``k_col`` gives each query its own k.

    ``score`` is the Euclidean distance, or ``1 - cosine similarity`` with ``cosine``.
    Ties are broken by neighbour id. ``points`` must have non-null, finite coordinates
    and a unique id. Each curve sees the points after its own random rotation and shift,
    so the curves do not share their cell boundaries.
    """
    spark = points.sparkSession
    # Every curve rescans the points: materialise them once in the checkpoint folder
    # (unless the caller already has).
    points = points.select(id_col, *vec_cols, *[c for c in (role_col, k_col) if c])
    if not materialised:
        points = points.checkpoint()
    d = len(vec_cols)
    if cosine:
        norm = F.sqrt(sum((F.col(c) * F.col(c) for c in vec_cols), F.lit(0.0)))
        unit = [F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)) for c in vec_cols]
    else:
        unit = [F.col(c) for c in vec_cols]
    stats = points.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(u).alias(f"lo{j}") for j, u in enumerate(unit)],
        *[F.max(u).alias(f"hi{j}") for j, u in enumerate(unit)],
    ).first()
    n = stats["n"]
    id_type = points.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, neighbor_id {id_type}, score double"
    if not n:
        return spark.createDataFrame([], schema).withColumn("rank", F.lit(1)).select(
            "id", "rank", "neighbor_id", "score"
        )
    lows = np.array([float(stats[f"lo{j}"]) for j in range(d)])
    highs = np.array([float(stats[f"hi{j}"]) for j in range(d)])
    centre, half = (lows + highs) / 2, max(float((highs - lows).max()) / 2, 1e-12)
    # Centred and scaled, every point lies in a ball of radius sqrt(d); so does any rotation.
    radius = math.sqrt(d)
    scaled = [(u - F.lit(float(c))) / F.lit(half) for u, c in zip(unit, centre)]
    parts = max(1, math.ceil(n / POINTS_PER_PARTITION))
    rng = np.random.default_rng(seed)
    found = None
    # Wide vectors are sorted on a projection to a few dimensions (distances stay exact).
    key_dims = min(d, _MAX_KEY_DIMS)
    extra = [c for c in (role_col, k_col) if c is not None]
    for curve in range(curves):
        rot = np.eye(d) if curve == 0 else _rotation(d, rng)
        shift = np.zeros(key_dims) if curve == 0 else rng.uniform(0.0, 0.5, size=key_dims)
        coords = []
        for j in range(key_dims):
            r = sum((scaled[i] * F.lit(float(rot[j, i])) for i in range(d)), F.lit(0.0))
            coords.append(r.alias(f"_c{j}"))
        keyed = points.select(id_col, *vec_cols, *extra, *coords)
        key = _morton_key(
            [f"_c{j}" for j in range(key_dims)], [-radius] * key_dims, [radius] * key_dims, list(shift)
        )
        keyed = keyed.withColumn("_key", key)
        # One partition needs no range boundaries, so it skips the sampling pass.
        spread = keyed.repartitionByRange(parts, "_key", id_col) if parts > 1 else keyed.repartition(1)
        ordered = spread.sortWithinPartitions("_key", id_col).select(id_col, *vec_cols, *extra)
        scorer = _score_partition(id_col, list(vec_cols), k, window, cosine, role_col, k_col)
        scored = ordered.mapInPandas(scorer, schema)
        found = scored if found is None else found.unionByName(scored)
    best = found.groupBy("id", "neighbor_id").agg(F.min("score").alias("score"))
    w = Window.partitionBy("id").orderBy(F.col("score").asc(), F.col("neighbor_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w))
    if k_col is not None:
        return ranked.select("id", "rank", "neighbor_id", "score")
    return ranked.filter(F.col("rank") <= k).select("id", "rank", "neighbor_id", "score")


def _unit_coords(vec_cols: list[str], cosine: bool) -> list[F.Column]:
    if not cosine:
        return [F.col(c).cast("double") for c in vec_cols]
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in vec_cols), F.lit(0.0)))
    return [F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)) for c in vec_cols]


def _cell_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A binary tree in heap order: the column and the value that part each node's points in half."""
    axes, cuts, members = np.zeros(2**depth - 1, dtype=np.int64), np.zeros(2**depth - 1), [sample]
    for node in range(len(axes)):
        x = members[node]
        if len(x):
            low, high = np.quantile(x, [0.25, 0.75], axis=0)
            axes[node] = np.argmax(high - low)
            cuts[node] = np.median(x[:, axes[node]])
        right = x[:, axes[node]] > cuts[node]
        members += [x[~right], x[right]]
    return axes, cuts


def _cell_of(x: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leaf of the tree that each point falls into."""
    node = np.zeros(len(x), dtype=np.int64)
    for _ in range(len(axes).bit_length()):
        node = 2 * node + 1 + (x[np.arange(len(x)), axes[node]] > cuts[node])
    return node - len(axes)


def _gaps(q: np.ndarray, x: np.ndarray, cosine: bool) -> np.ndarray:
    """Half the squared distance of each pair, or 1 - cosine of unit vectors, which is never less."""
    if cosine:
        return 1.0 - q @ x.T
    return (q**2).sum(axis=1)[:, None] / 2 + (x**2).sum(axis=1)[None, :] / 2 - q @ x.T


def _blocks(queries: int, points: int):
    """Slices of the queries that keep the table of their pairs with the points small."""
    step = max(1, _PAIRS_AT_ONCE // max(1, points))
    return [slice(start, start + step) for start in range(0, queries, step)]


def _route_queries(k: int, cosine: bool, cols: list[str], cells: np.ndarray, lows: np.ndarray, highs: np.ndarray):
    """Send each point of a cell to all cells that may hold one of its k nearest."""

    def run(pts: pd.DataFrame) -> pd.DataFrame:
        x, limit = pts[cols].to_numpy(dtype=np.float64), pts["_limit"].to_numpy(dtype=np.float64).copy()
        owners, targets = [], []
        for rows in _blocks(len(x), max(len(x), len(cells))):
            if len(x) > k:
                # The point itself is among the k + 1 nearest of its cell.
                nearest = np.partition(_gaps(x[rows], x, cosine), k, axis=1)[:, k]
                limit[rows] = np.minimum(limit[rows], nearest)
            limit[rows] += _SLACK * (1.0 + (x[rows] ** 2).sum(axis=1))
            apart = np.zeros((len(x[rows]), len(cells)))
            for j in range(len(cols)):
                value = x[rows, j][:, None]
                apart += np.maximum(np.maximum(lows[:, j] - value, value - highs[:, j]), 0.0) ** 2
            owner, target = np.nonzero(apart <= 2 * limit[rows][:, None])
            owners.append(owner + rows.start)
            targets.append(target)
        owner = np.concatenate(owners)
        routed = pts[["_id", *cols]].iloc[owner]
        return routed.assign(_limit=limit[owner], _cell=cells[np.concatenate(targets)])

    return run


def _scan_cell(cosine: bool, cols: list[str]):
    """All points of a cell within the limit of each query sent there."""

    def run(queries: pd.DataFrame, pts: pd.DataFrame) -> pd.DataFrame:
        q, x = (side[cols].to_numpy(dtype=np.float64) for side in (queries, pts))
        q_ids, ids, limit = queries["_id"].to_numpy(), pts["_id"].to_numpy(), queries["_limit"].to_numpy()
        found = [pd.DataFrame({"id": q_ids[:0], "neighbor_id": ids[:0], "score": np.empty(0)})]
        for rows in _blocks(len(q), len(x)):
            one, other = np.nonzero(_gaps(q[rows], x, cosine) <= limit[rows][:, None])
            one += rows.start
            different = q_ids[one] != ids[other]
            one, other = one[different], other[different]
            if cosine:
                score = 1.0 - (q[one] * x[other]).sum(axis=1)
            else:
                score = np.sqrt(((q[one] - x[other]) ** 2).sum(axis=1))
            found.append(pd.DataFrame({"id": q_ids[one], "neighbor_id": ids[other], "score": score}))
        return pd.concat(found, ignore_index=True)

    return run


def exact_nearest_neighbors(
    points: DataFrame,
    id_col: str,
    vec_cols: list[str],
    k: int = 10,
    cosine: bool = False,
    materialised: bool = False,
    **search,
) -> DataFrame:
    """The exact k nearest neighbours (ties by id), checked without comparing all pairs.

    The space is cut into cells of about equally many points. A point's k-th candidate from
    ``nearest_neighbors``, or the k-th nearest point of its own cell if that is closer, bounds
    how far a nearer point can be. Each point is then compared with the points of all cells
    within that distance, which are few however many cells there are.
    ``search`` passes window and curve settings to the candidate search; ``materialised``
    says the points are already checkpointed.
    """
    points = points.select(id_col, *vec_cols)
    if not materialised:
        points = points.checkpoint()
    # The scan below makes the answer exact, so a light candidate search is enough.
    settings = {"curves": _EXACT_CURVES, "window": _EXACT_WINDOW, **search}
    cand = nearest_neighbors(points, id_col, vec_cols, k=k, cosine=cosine, materialised=True, **settings)
    kth = cand.groupBy(F.col("id").alias("_id")).agg(F.max("score").alias("_kscore"), F.count(F.lit(1)).alias("_found"))
    cols = [f"_u{i}" for i in range(len(vec_cols))]
    coords = points.select(F.col(id_col).alias("_id"), *[c.alias(n) for c, n in zip(_unit_coords(vec_cols, cosine), cols)])
    n = coords.count()
    depth = max(0, math.ceil(math.log2(max(n, 1) / POINTS_PER_CELL)))
    # The sample only settles where cells end; every point is placed and compared.
    sample = coords.select(*cols).sample(min(1.0, _CUT_SAMPLE / n), seed=17).toPandas() if depth else pd.DataFrame(columns=cols)
    axes, cuts = _cell_cuts(sample.to_numpy(dtype=np.float64), depth)

    def place(batches):
        for batch in batches:
            yield batch.assign(_cell=_cell_of(batch[cols].to_numpy(dtype=np.float64), axes, cuts))

    gap = F.col("_kscore") if cosine else F.col("_kscore") * F.col("_kscore") / F.lit(2.0)
    limited = coords.join(kth, "_id", "left").select(
        "_id", *cols, F.when(F.col("_found") >= k, gap).otherwise(F.lit(float("inf"))).alias("_limit")
    )
    id_type = points.schema[id_col].dataType.simpleString()
    placed_schema = f"_id {id_type}, {', '.join(f'{c} double' for c in cols)}, _limit double, _cell long"
    placed = limited.mapInPandas(place, placed_schema).checkpoint()
    ends = [f(c).alias(f"{name}{c}") for name, f in (("lo", F.min), ("hi", F.max)) for c in cols]
    boxes = placed.groupBy("_cell").agg(*ends).toPandas()
    lows, highs = (boxes[[f"{name}{c}" for c in cols]].to_numpy(dtype=np.float64) for name in ("lo", "hi"))
    route = _route_queries(k, cosine, cols, boxes["_cell"].to_numpy(), lows, highs)
    routed = placed.groupBy("_cell").applyInPandas(route, placed_schema)
    best = routed.groupBy("_cell").cogroup(placed.groupBy("_cell")).applyInPandas(
        _scan_cell(cosine, cols), f"id {id_type}, neighbor_id {id_type}, score double"
    )
    order = Window.partitionBy("id").orderBy(F.col("score").asc(), F.col("neighbor_id").asc())
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "id", "rank", "neighbor_id", "score"
    )


def exact_neighbors_deduplicated(
    points: DataFrame,
    id_col: str,
    vec_cols: list[str],
    k: int = 10,
    cosine: bool = False,
    **search,
) -> DataFrame:
    """Exact k nearest neighbours (ties by id) when many points share one vector.

    Points with identical vectors form a group. Each group keeps its k + 1 smallest ids
    (a per-group limit that Spark applies before the shuffle), the exact search runs on
    the distinct vectors only, and every group gets one list of its k + 1 best candidate
    points: its own members at distance 0, then the members of its nearest groups. A
    point's answer is that list without itself. So a group holding a third of all points
    costs k + 1 rows per member, never a scan of the group for each member.
    """
    ordered = Window.partitionBy(*vec_cols).orderBy(F.col(id_col).asc())
    firsts = points.withColumn("_n", F.row_number().over(ordered)).filter(F.col("_n") <= k + 1)
    groups = firsts.groupBy(*vec_cols).agg(F.sort_array(F.collect_list(id_col)).alias("_ids"))
    groups = groups.withColumn("_rep", F.element_at("_ids", 1)).checkpoint()
    near = exact_nearest_neighbors(
        groups.select(F.col("_rep").alias(id_col), *vec_cols),
        id_col,
        vec_cols,
        k=k,
        cosine=cosine,
        materialised=True,
        **search,
    )
    own = groups.select("_rep", F.lit(0.0).alias("score"), "_ids")
    others = near.join(
        groups.select(F.col("_rep").alias("neighbor_id"), "_ids"), "neighbor_id"
    ).select(F.col("id").alias("_rep"), "score", "_ids")
    candidates = own.unionByName(others).select("_rep", "score", F.explode("_ids").alias("neighbor_id"))
    per_group = Window.partitionBy("_rep").orderBy(F.col("score").asc(), F.col("neighbor_id").asc())
    shortlist = candidates.withColumn("_c", F.row_number().over(per_group)).filter(F.col("_c") <= k + 1)
    # Every point learns its group's representative from a per-vector minimum, which
    # aggregates partially; the hot-group join side holds one row per vector.
    reps = points.groupBy(*vec_cols).agg(F.min(id_col).alias("_rep"))
    members = points.join(reps, vec_cols).select(F.col(id_col).alias("id"), "_rep")
    joined = members.join(shortlist, "_rep").filter(F.col("neighbor_id") != F.col("id"))
    per_point = Window.partitionBy("id").orderBy(F.col("score").asc(), F.col("neighbor_id").asc())
    return joined.withColumn("rank", F.row_number().over(per_point)).filter(F.col("rank") <= k).select(
        "id", "rank", "neighbor_id", "score"
    )
