"""Missing-value fills: constants, modes, medians and nearest neighbours."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import exact_quantiles
from riskframe.operators.profile import column_modes, present
from riskframe.session import cut_lineage

# Sentinel fills for loan credit-history columns.
CREDIT_SENTINELS = {"mths_since_last_delinq": 3000.0, "mths_since_last_record": 3000.0,
                    "revol_util": -100.0, "collections_12_mths": 0.0, "tot_cur_bal": -1000.0}


TRIAL_BLOCK = 4000
FIRST_DONORS = 128
REACH_SAMPLE, LEAST_SAMPLED = 16_384, 4
NEVER = 255
KNN_BLOCK = 50_000
TILE_ROWS, TILE = 256, 4096
EXACT_PAIRS = 500_000
KEPT_PAIRS = 2_000_000
RUN = 32
ROUNDING = 1e-13
DONORS_PER_CELL = 25_000


def impute_constant(df: DataFrame, values: dict) -> DataFrame:
    return df.na.fill(values)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    return {r["column"]: r["mode"] for r in column_modes(df, columns).collect()}


def impute_mode(df: DataFrame, columns: Sequence[str], modes: dict | None = None) -> DataFrame:
    modes = modes if modes is not None else fit_modes(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c))) for c in columns})


def fit_median(df: DataFrame, column: str) -> float | None:
    """Exact median of the observed values (mean of the two middle ones when even)."""
    found = exact_quantiles(df.select(present(df, column).alias("x")), [], "x", [0.5]).first()
    return found and found["quantile"]


def impute_median(df: DataFrame, columns: Sequence[str], medians: dict | None = None) -> DataFrame:
    medians = medians if medians is not None else {c: fit_median(df, c) for c in columns}
    return df.withColumns({c: F.coalesce(present(df, c), F.lit(medians[c])) for c in columns})


def _pairs_within(rows: np.ndarray, others: np.ndarray, reach: Callable[[np.ndarray, np.ndarray], np.ndarray]) \
        -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places and distances of the pairs that are no further apart than each row's reach.

    ``reach`` gets the numbers of some rows and their rough distances to the first tile of ``others``.  Matrix products
    over tiles that fit the processor's cache rule out most pairs; only the rest are measured exactly.
    """
    whole_first = np.argsort(np.isnan(others).any(axis=1), kind="stable")  # gaps make a tile slower
    tiles = [(places, _to_centres(others[places])) for places in np.split(whole_first, range(TILE, len(others), TILE))]
    largest = np.nansum(others * others, axis=1).max(initial=0)
    by_gaps = np.argsort(np.isnan(rows).any(axis=1), kind="stable")
    for own in np.split(by_gaps, range(TILE_ROWS, len(rows), TILE_ROWS)):
        part = rows[own]
        first = tiles[0][1](part)
        slack = ROUNDING * (np.nansum(part * part, axis=1) + largest)
        limit = np.minimum(reach(own, first) + slack, np.finfo(float).max)[:, None]
        for places, distances in tiles:
            rough = first if places is tiles[0][0] else distances(part)
            i, j = np.divmod(np.flatnonzero(rough <= limit), len(places))
            for some in range(0, len(i), EXACT_PAIRS):
                a, b = own[i[some:some + EXACT_PAIRS]], places[j[some:some + EXACT_PAIRS]]
                diff = rows[a] - others[b]
                yield a, b, np.nansum(diff ** 2, axis=1) / (~np.isnan(diff)).sum(axis=1)


def _knn_block(k: int, features: list[str], key: str, target: str):
    """Each recipient's k nearest donors."""

    def run(rec: pd.DataFrame, don: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"_row": np.zeros(0, np.int64), "_rid": np.zeros(0, np.int64), "_did": np.zeros(0, np.int64), "_dist": np.zeros(0), "_val": np.zeros(0)})]
        if rec.empty or don.empty:
            return found[0].drop(columns="_row")
        a, b = (np.ascontiguousarray(side[features].to_numpy(dtype="float64")) for side in (rec, don))
        rids, dids, vals = rec[key].to_numpy(), don[key].to_numpy(), don[target].to_numpy(dtype="float64")
        pending = 0
        for row, donor, distance in _pairs_within(a, b, lambda _, rough: _at_least_kth(rough, k)):
            found.append(pd.DataFrame({"_row": row, "_rid": rids[row], "_did": dids[donor], "_dist": distance, "_val": vals[donor]}))
            pending += len(row)
            if pending > KEPT_PAIRS:
                found, pending = [_nearest(pd.concat(found), k)], 0
        return _nearest(pd.concat(found), k)[["_rid", "_did", "_dist", "_val"]]
    return run


def _nearest(pairs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k pairs of least distance (ties: least donor) of each recipient."""
    return pairs[np.isfinite(pairs["_dist"])].sort_values(["_row", "_dist", "_did"]).groupby("_row").head(k)


def _at_least_kth(values: np.ndarray, k: int) -> np.ndarray:
    """Per line, a bound that at least k values do not exceed: the k-th least of the minima of short runs."""
    runs = values.shape[1] // RUN
    if runs < 4 * k:
        return np.partition(values, k - 1, axis=1)[:, k - 1] if values.shape[1] > k else np.full(len(values), np.inf)
    least = values[:, :runs * RUN].reshape(len(values), runs, RUN).min(axis=2)
    return np.partition(least, k - 1, axis=1)[:, k - 1]


def _knn_sides(df: DataFrame, key: str, target: str, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that lack ``target``, and rows that have it."""
    base = df.select(key, present(df, target).alias(target), *[present(df, c).alias(c) for c in features])
    return base.where(F.col(target).isNull()), base.where(F.col(target).isNotNull())


def _nearest_in_cells(rec: DataFrame, don: DataFrame, key: str, target: str, features: Sequence[str], k: int,
                      block_rows: int) -> DataFrame:
    """Each recipient's k nearest donors among the donor blocks of its ``_cell``.

    Both sides of a cell are cut into blocks of about ``block_rows``, and each pair of blocks is a group of its own.
    """
    count = lambda side, name: side.groupBy("_cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    sizes = count(don, "_dons").join(count(rec, "_recs"), "_cell").collect()  # one small row per cell
    blocks = F.broadcast(rec.sparkSession.createDataFrame(sizes, "_cell int, _dons int, _recs int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    don = don.join(blocks, "_cell").withColumn("_don", own("_dons")).withColumn("_rec", every("_recs"))
    rec = rec.join(blocks, "_cell").withColumn("_rec", own("_recs")).withColumn("_don", every("_dons"))
    don = don.select(*[F.col(c).alias(c) for c in don.columns])  # both sides may come from one table
    schema = T.StructType([T.StructField("_rid", T.LongType()), T.StructField("_did", T.LongType()),
                           T.StructField("_dist", T.DoubleType()), T.StructField("_val", T.DoubleType())])
    group = ["_cell", "_rec", "_don"]
    return rec.groupBy(*group).cogroup(don.groupBy(*group)).applyInPandas(_knn_block(k, list(features), key, target), schema)


def knn_fill(df: DataFrame, key: str, target: str, features: Sequence[str], k: int = 3, block_rows: int = KNN_BLOCK) -> DataFrame:
    """Fill ``target`` where it is null from the k nearest rows that have it.

    Distance is the mean squared difference over features present in both rows; ties go to the smaller key; the fill
    is the mean of donor values weighted by 1 / max(d, 1e-6).  Every block of recipients meets every block of donors in
    a task of its own, and the candidates are merged by key.  Work is exact and quadratic; ``approx_knn_fill`` compares
    less.
    """
    rec, don = (side.withColumn("_cell", F.lit(0)) for side in _knn_sides(df, key, target, features))
    return merge_candidates(_nearest_in_cells(rec, don, key, target, features, k, block_rows), key, target, k)


def _to_centres(centres: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function for the mean squared difference of rows to each centre over the features present in both."""
    square = lambda x: (x ** 2).mean(axis=1)[:, None]
    centre_gaps, b = np.isnan(centres).any(axis=1), np.nan_to_num(centres)
    turned = np.ascontiguousarray(np.hstack([b, np.ones((len(b), 1)), square(b)]).T)

    def distances(rows: np.ndarray) -> np.ndarray:
        gaps, a = np.isnan(rows).any(axis=1), np.nan_to_num(rows)
        found = np.hstack([a * (-2 / a.shape[1]), square(a), np.ones((len(a), 1))]) @ turned
        if gaps.any():
            found[gaps] = _distances_with_gaps(rows[gaps], centres)
        if centre_gaps.any():
            found[:, centre_gaps] = _distances_with_gaps(rows, centres[centre_gaps])
        return found
    return distances


def _distances_with_gaps(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    has_a, has_b = (~np.isnan(rows)).astype(float), (~np.isnan(centres)).astype(float)
    a, b = np.nan_to_num(rows), np.nan_to_num(centres)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (a ** 2 @ has_b.T + has_a @ (b ** 2).T - 2 * a @ b.T) / (has_a @ has_b.T)
    return np.where(np.isnan(found), np.inf, found)


def approx_knn_fill(df: DataFrame, key: str, target: str, features: Sequence[str], k: int = 3, recall: float = 0.97,
                    tried: int = 400, block_rows: int = KNN_BLOCK) -> DataFrame:
    """``knn_fill`` that compares each recipient only with the donors of the cells around it.

    Cells are ranges of the feature that varies most, with about ``DONORS_PER_CELL`` donors each; donors without it have a
    cell that all recipients search.  How far to search is measured: up to ``tried`` recipients, picked by a hash of their
    key, are compared with all donors, and the span is as wide as it takes for a share ``recall`` of them to find all
    their neighbours.  A recipient without the feature, or that meets fewer than k donors, is compared with all of them.
    """
    features = list(features)
    rec, don = map(cut_lineage, _knn_sides(df, key, target, features))
    spread = don.agg(F.count("*").alias("n"), *[F.stddev_pop(c).alias(c) for c in features]).first()
    wide = max(features, key=lambda c: spread[c] or 0.0)
    cells = -(-spread["n"] // DONORS_PER_CELL)
    if cells < 2 or not spread[wide]:
        return knn_fill(df, key, target, features, k, block_rows)
    edges = np.unique(don.approxQuantile(wide, [cell / cells for cell in range(1, cells)], 0.1 / cells))
    without = len(edges) + 1

    def cell_of(values: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(values), without, np.searchsorted(edges, values, side="right"))

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(_cell=cell_of(batch[wide].to_numpy(float)).astype("int32"))

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[wide].to_numpy(float)
            first, last = (np.searchsorted(edges, values + side, side="right") for side in (-span, span))
            first = np.where(np.isnan(values), 0, first)
            number = last - first + 2  # the last one is the cell of donors without the feature
            place = np.arange(number.sum()) - np.repeat(number.cumsum() - number, number)
            cell = np.where(place == np.repeat(number, number) - 1, without, np.repeat(first, number) + place)
            yield batch.loc[batch.index.repeat(number)].assign(_cell=cell.astype("int32"))

    everywhere = lambda side: side.withColumn("_cell", F.lit(0))
    sample = cut_lineage(rec.orderBy(F.xxhash64(F.lit("cell"), key), key).limit(tried))
    truth = _nearest_in_cells(everywhere(sample), everywhere(don), key, target, features, k, block_rows)
    truth = truth.groupBy("_rid").agg(F.slice(F.array_sort(F.collect_list(F.struct("_dist", "_did"))), 1, k).alias("near"))
    truth = truth.select("_rid", F.explode("near._did").alias(key)).join(don.select(key, F.col(wide).alias("_near")), key)
    truth = truth.select("_rid", "_near").join(sample.select(F.col(key).alias("_rid"), wide), "_rid").toPandas()
    own, near = truth[wide].to_numpy(float), truth["_near"].to_numpy(float)
    apart = np.isin(cell_of(near), without, invert=True) & (cell_of(own) != cell_of(near)) & ~np.isnan(own)
    needed = pd.Series(np.where(apart, np.abs(own - near), 0.0)).groupby(truth["_rid"].to_numpy()).max()
    span = float(needed.quantile(recall, interpolation="higher")) if len(needed) else 0.0

    with_cell = T.StructType([*don.schema.fields, T.StructField("_cell", T.IntegerType())])
    near = cut_lineage(_nearest_in_cells(rec.mapInPandas(around, with_cell), don.mapInPandas(home, with_cell), key, target,
                                         features, k, block_rows))
    enough = near.groupBy(F.col("_rid").alias(key)).agg(F.count("*").alias("met")).where(F.col("met") >= k)
    rest = _nearest_in_cells(everywhere(rec.join(enough, key, "left_anti")), everywhere(don), key, target, features, k, block_rows)
    return merge_candidates(near.union(rest), key, target, k)


def merge_candidates(cand: DataFrame, key: str, target: str, k: int) -> DataFrame:
    """Keep each recipient's k nearest distinct candidates and take the weighted mean."""
    best = cand.dropDuplicates(["_rid", "_did"]).groupBy("_rid").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("_dist", "_did", "_val"))), 1, k).alias("_top"))
    w = lambda x: F.lit(1.0) / F.greatest(x["_dist"], F.lit(1e-6))
    num = F.aggregate(F.col("_top"), F.lit(0.0), lambda acc, x: acc + w(x) * x["_val"])
    den = F.aggregate(F.col("_top"), F.lit(0.0), lambda acc, x: acc + w(x))
    return best.select(F.col("_rid").alias(key), (num / den).alias(target))


def _levels(rows: pd.DataFrame, rates: np.ndarray) -> np.ndarray:
    """Per row and trial, at how many of the ascending missing rates the row keeps its value."""
    return np.searchsorted(rates, np.stack(rows["mask"]), side="right").astype(np.uint8)


def _chosen(near: np.ndarray, line: np.ndarray, blank: np.ndarray, k: int, rates: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per missing rate and trial: rows to fill, their fills (NaN without a donor), and which of them found k donors.

    ``near`` holds the donors around each row and ``line`` the ascending number of that row.  ``blank`` tells from
    which rate on a row lacks its value in a trial; rows outside of the trial never do.
    """
    order = np.lexsort((near["donor"], near["distance"], line))
    near, line = near[order], line[order]
    start = np.searchsorted(line, np.arange(len(blank)))
    place = np.arange(len(line)) - start[line]
    width = int(place.max(initial=0)) + 1
    kept = np.zeros((blank.shape[1], len(blank), width), np.uint8)
    kept[:, line, place] = near["kept"].T
    weight, value = np.zeros((2, len(near) + 1))
    weight[:-1], value[:-1] = 1 / np.maximum(near["distance"], 1e-6), near["value"]
    for rate in range(rates):
        for trial in range(blank.shape[1]):
            rows = np.flatnonzero(blank[:, trial] <= rate)
            rank = (kept[trial, rows] > rate).cumsum(axis=1, dtype=np.int32)
            total, weights = np.zeros((2, len(rows)))
            for turn in range(1, k + 1):
                donor = np.where(rank[:, -1] >= turn, start[rows] + (rank >= turn).argmax(axis=1), len(near))
                total, weights = total + weight[donor] * value[donor], weights + weight[donor]
            fill = np.divide(total, weights, out=np.full(len(rows), np.nan), where=weights > 0)
            yield np.full(len(rows), rate), np.full(len(rows), trial), rows, fill, rank[:, -1] >= k


def trial_fills(rows: DataFrame, rates: Sequence[float], k: int = 3) -> DataFrame:
    """``(key, fills)``: nearest-neighbour fills of a training column for many trials and missing rates at once.

    ``rows`` holds ``key``, ``target``, ``others`` (the features to compare, missing ones NaN) and, per trial,
    ``in_train`` and a draw ``mask``: at a rate, values whose draw is below it are blanked.  ``fills`` maps a slot,
    ``rate number * trials + trial``, to the mean of the k nearest training rows that keep their value, weighted by
    1 / max(distance, 1e-6); only blanked training rows have an entry.

    Rows are compared block by block, once for all trials.  Each row gets all donors within a reach that holds about
    ``FIRST_DONORS`` of them, judged by a bounded sample.  Rows for which these do not suffice in every trial come again
    with a wider reach, at last with all donors.  So the donors kept grow with the rows; only the rough comparison of
    pairs is quadratic.
    """
    by_rate = np.argsort(rates, kind="stable")
    ascending = np.asarray(rates, float)[by_rate]
    donors = rows.where("target is not null and exists(in_train, x -> x)").select("key", "target", "others", "in_train", "mask")
    number = donors.count()
    sample = donors.orderBy(F.xxhash64(F.lit("reach"), "key")).limit(REACH_SAMPLE).select("others").toPandas()["others"]
    if not len(sample):
        return rows.select("key", F.lit(None).cast("map<int,double>").alias("fills")).limit(0)
    shared = rows.sparkSession.sparkContext.broadcast(np.stack(sample))
    takers = rows.where("exists(in_train, x -> x)").select("key", "target", "others", "in_train", "mask")
    parts, wanted = [], FIRST_DONORS
    while True:
        near = _donors_within_reach(takers, donors, number, wanted, shared, ascending)
        found = cut_lineage(_fills_of_rows(near, by_rate, k, wanted >= number))
        parts.append(found.where("settled").select("key", F.map_from_arrays("slots", "fills").alias("fills")))
        rest = found.where("not settled").select("key").distinct()
        if wanted >= number or rest.isEmpty():
            break
        takers, wanted = takers.join(rest, "key", "left_semi"), wanted * 8
    return functools.reduce(DataFrame.union, parts).where("size(fills) > 0")


def _donors_within_reach(takers: DataFrame, donors: DataFrame, number: int, wanted: int, sample: Broadcast,
                         rates: np.ndarray) -> DataFrame:
    """``key, blank, near``: from each block of donors, those within a row's reach, packed; about ``wanted`` in all."""
    blocks = math.ceil(math.sqrt(number / TRIAL_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    takers = takers.withColumn("_taker", own).withColumn("_giver", every)
    donors = donors.withColumn("_giver", own).withColumn("_taker", every)
    donors = donors.select(*[F.col(c).alias(c) for c in donors.columns])  # both sides come from one table

    def within(taker: pd.DataFrame, giver: pd.DataFrame) -> pd.DataFrame:
        if taker.empty or giver.empty:
            return pd.DataFrame({"key": [], "blank": [], "near": []})
        a, b = np.stack(taker["others"]).astype(float), np.stack(giver["others"]).astype(float)
        place = max(LEAST_SAMPLED, -(-wanted * len(sample.value) // number))
        to_sample = _to_centres(sample.value)

        def reach(own: np.ndarray, _: np.ndarray) -> np.ndarray:
            if wanted >= number or place >= len(sample.value):
                return np.full(len(own), np.inf)
            return np.partition(to_sample(a[own]), place - 1, axis=1)[:, place - 1]

        pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0)), *_pairs_within(a, b, reach)]
        row, donor, distance = map(np.concatenate, zip(*pairs))
        order = np.argsort(row, kind="stable")
        row, donor = row[order], donor[order]
        levels = np.where(np.stack(giver["in_train"]), _levels(giver, rates), 0)
        near = np.empty(len(row), _near_type(levels.shape[1]))
        near["distance"], near["donor"], near["value"] = distance[order], giver["key"].to_numpy()[donor], giver["target"].to_numpy()[donor]
        near["kept"] = levels[donor]
        blank = np.where(taker["target"].isna().to_numpy()[:, None], 0, _levels(taker, rates))
        blank = np.where(np.stack(taker["in_train"]), blank, NEVER).astype(np.uint8)
        ends = np.searchsorted(row, np.arange(len(a) + 1))
        return pd.DataFrame({"key": taker["key"], "blank": [x.tobytes() for x in blank],
                             "near": [near[i:j].tobytes() for i, j in zip(ends, ends[1:])]})

    near = takers.groupBy("_taker", "_giver").cogroup(donors.groupBy("_taker", "_giver")).applyInPandas(
        within, "key long, blank binary, near binary")
    groups = max(1, math.ceil(number / TRIAL_BLOCK) * max(1, wanted // FIRST_DONORS // 8))
    return near.withColumn("_group", F.pmod(F.xxhash64("key"), F.lit(groups)))


def _near_type(trials: int) -> np.dtype:
    return np.dtype([("distance", "<f8"), ("donor", "<i8"), ("value", "<f8"), ("kept", "u1", (trials,))])


def _fills_of_rows(near: DataFrame, by_rate: np.ndarray, k: int, last: bool) -> DataFrame:
    """``key, slots, fills, settled``; a row is settled once it met k donors for each of its slots, or all there are."""

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        keys, first, line = np.unique(group["key"].to_numpy(), return_index=True, return_inverse=True)
        blank = np.stack([np.frombuffer(x, np.uint8) for x in group["blank"].iloc[first]])
        kind = _near_type(blank.shape[1])
        sizes = group["near"].str.len().to_numpy() // kind.itemsize
        found = np.frombuffer(b"".join(group["near"]), kind)
        rate, trial, row, fill, enough = map(np.concatenate, zip(
            *_chosen(found, np.repeat(line, sizes), blank, k, len(by_rate))))
        settled = np.ones(len(keys), bool)
        settled[row[~enough]] = last
        slot, has = by_rate[rate] * blank.shape[1] + trial, ~np.isnan(fill)
        order = np.argsort(row[has], kind="stable")
        row, slot, fill = row[has][order], slot[has][order], fill[has][order]
        ends = np.searchsorted(row, np.arange(1, len(keys)))
        return pd.DataFrame({"key": keys, "slots": np.split(slot, ends), "fills": np.split(fill, ends), "settled": settled})

    return near.groupBy("_group").applyInPandas(choose, "key long, slots array<int>, fills array<double>, settled boolean")
