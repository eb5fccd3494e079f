"""Groups of near-duplicate texts by MinHash with sequential Bayesian verification.

Texts are sets of word shingles. Equal sets are joined first. The others meet in buckets of equal
signature bands; their signatures are compared a batch of hashes at a time, and a pair is dropped
as soon as the posterior probability that it is similar enough falls below the chosen miss
probability. Survivors are confirmed on the full sets.

Only what groups are needs to be known, not every pair. First, blocks of a bucket propose the
likeliest links that would join their members. Once those are confirmed, members of the same
bucket that are still apart are all compared with each other, and every survivor is confirmed in
the task that found it, so only links that join something leave it. A large group thus costs
little more than its number of members, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.llm.common import in_parts, maybe_among, staged, whole_groups
from pitwall.llm.components import connected_components
from pitwall.llm.words import mixed, shingle_sets

HASHES = 120
BATCH = 24  # signature places compared between two looks at the posterior
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 22  # 32 MB of full sets
_PAIRS_AT_ONCE = 1 << 17
_KEYS = np.random.default_rng(10).integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(similarity: float, miss: float) -> int:
    """The most rows a band can have so that texts this similar meet in none with probability ``miss`` at most."""
    fits = [r for r in range(1, 21) if (1 - similarity**r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, the fewest matches at which a pair may still be this similar.

    Under a uniform prior, the posterior probability of at least ``similarity`` after m matches
    in n places is that of at most m successes in n + 1 draws.
    """
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' 32-bit hashes under each key; blocks stay within a core's cache."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    hashed = np.empty((256, HASHES), np.uint32)
    for a in range(0, len(short), 256):
        part = np.multiply(short[a : a + 256], _KEYS, out=hashed[: len(short) - a])
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return mixed(lowest.astype(np.uint64))


def _sketches(df: DataFrame, id_col: str, text_col: str, words: int, rows: int) -> DataFrame:
    """Per text: size and fingerprint of its set, a byte per signature place, a hash per band."""
    schema = StructType([
        StructField("id", df.schema[id_col].dataType),
        *StructType.fromDDL("n_shingles long, print binary, signature binary, bands array<long>").fields,
    ])
    bands = HASHES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), words)
            places = np.array([_signature(s) for s in sets], np.uint64).reshape(len(sets), HASHES)
            keys = np.zeros((len(sets), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for r in range(rows):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + places[:, r : r + rows * bands : rows])
            ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([p.tobytes() for p in places.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64))),
            ], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(in_parts(run), schema)


def _forest(count: int, a: np.ndarray, b: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Which pairs join all that the pairs can join, those with the most matches first."""
    order = np.argsort(matches, kind="stable")
    a, b = a[order], b[order]
    label, chosen = np.arange(count), np.zeros(len(a), bool)
    while len(apart := np.flatnonzero(label[a] != label[b])):
        best = np.full(count, -1)
        np.maximum.at(best, label[a[apart]], apart)
        np.maximum.at(best, label[b[apart]], apart)
        picked = np.unique(best[best >= 0])
        chosen[picked] = True
        while (label[a[picked]] != label[b[picked]]).any():
            low = np.minimum(label[a[picked]], label[b[picked]])
            np.minimum.at(label, label[a[picked]], low)
            np.minimum.at(label, label[b[picked]], low)
            while (label != label[label]).any():
                label = label[label]
    return order[chosen]


def _candidates(tiles: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Pairs (a, b) that would join all members of a tile whose signatures survive the comparison.

    ``tiles`` has bucket, tile, id and signature.
    """
    least = least_matches(similarity, miss)
    kind = tiles.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            group = _tile_numbers(table)
            places = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            found: list[tuple[np.ndarray, ...]] = []
            rows, step = np.arange(len(group)), 1
            while len(rows := rows[rows + step < len(group)]):
                rows = rows[group[rows] == group[rows + step]]
                for at in range(0, len(rows), _PAIRS_AT_ONCE):
                    a = rows[at : at + _PAIRS_AT_ONCE]
                    near, matches = _similar(places, a, a + step, least)
                    found.append((a[near], a[near] + step, matches))
                step += 1
            if found:
                a, b, matches = map(np.concatenate, zip(*found, strict=True))
                kept = _forest(len(group), a, b, matches)
                ids = table["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(x[kept])) for x in (a, b)], names=["a", "b"])

    ready = tiles.select("bucket", "tile", "id", "signature")
    pairs = ready.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile").mapInArrow(
        run, StructType([StructField("a", kind), StructField("b", kind)])
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _tile_numbers(table: pa.Table) -> np.ndarray:
    """The tile of each row, from 0, of rows sorted by bucket and tile."""
    bucket, tile = table["bucket"].to_numpy(), table["tile"].to_numpy()
    return np.cumsum(np.append(0, (np.diff(bucket) != 0) | (np.diff(tile) != 0)))


def _similar(places: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signatures are never dropped, and their matches."""
    near, matches = np.arange(len(b)), np.zeros(len(b), int)
    for n, fewest in enumerate(least):
        part = slice(n * BATCH, (n + 1) * BATCH)
        matches += (places[a[near], part] == places[b[near], part]).sum(axis=1)
        near, matches = near[matches >= fewest], matches[matches >= fewest]
    return near, matches


def _shared(one: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each of the sets has in common with ``one``; all are sorted and not empty."""
    every = np.concatenate(sets)
    place = np.minimum(np.searchsorted(one, every), len(one) - 1)
    return np.add.reduceat(one[place] == every, np.cumsum([0, *map(len, sets[:-1])]), dtype=np.int64)


def _joining_links(tiles: DataFrame, similarity: float, miss: float, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the components which meet in a tile.

    ``tiles`` has bucket, tile, id, component, asks, signature, bands and shingles. Rows that ask
    are compared with those of their tile that don't. A pair that meets in several buckets is
    confirmed in that of its first common band.
    """
    least = least_matches(similarity, miss)
    kind = tiles.schema["id"].dataType

    def links_of(tile: pa.Table) -> Iterator[tuple[int, int]]:
        bucket = tile["bucket"][0].as_py()
        asks = tile["asks"].to_numpy()
        component = tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        places = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(places), -1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]]
        others = np.flatnonzero(~asks)
        for a in np.flatnonzero(asks).tolist():
            b = others[component[others] != component[a]]
            b = b[_similar(places, np.full(len(b), a), b, least)[0]]
            b = b[bands[a, (bands[b] == bands[a]).argmax(axis=1)] == bucket]
            if len(b):
                both = _shared(sets[a], [sets[k] for k in b])
                union = np.array([len(sets[k]) for k in b]) + len(sets[a]) - both
                for k in b[100 * both >= percent * union].tolist():
                    if component[k] != component[a]:
                        component[component == component[k]] = component[a]
                        yield a, k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            edges = np.flatnonzero(np.diff(_tile_numbers(table), prepend=-1, append=-1)).tolist()
            for start, end in zip(edges, edges[1:]):
                tile = table.slice(start, end - start)
                if found := list(links_of(tile)):
                    ids = tile["id"].combine_chunks()
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(x)) for x in zip(*found)], names=["a", "b"])

    ready = tiles.select("bucket", "tile", "id", "component", "asks", "signature", "bands", "shingles")
    return ready.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile").mapInArrow(
        run, StructType([StructField("a", kind), StructField("b", kind)])
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(side.as_py(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(run, pairs.schema)


def near_duplicates(
    df: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80, miss: float = 1e-5
) -> DataFrame:
    """One row per text: id, n_shingles, component_id (the smallest id reachable), kept.

    Two texts are linked if their sets of ``words``-word shingles share at least ``percent`` of
    their union; a text with fewer words has one shingle, all of it. Null texts and texts without
    words have no shingles and are linked with nothing. Ids must be unique and not null; other
    columns are ignored. A pair this similar is overlooked with a probability of about ``miss``.
    """
    similarity = percent / 100
    sketches = staged(_sketches(df, id_col, text_col, words, band_rows(similarity, miss)), "sketches")
    full = sketches.where("n_shingles > 0")
    distinct = staged(
        full.groupBy("print").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"), F.first("bands").alias("bands"),
        ),
        "distinct-sets",
    )
    placed = distinct.select(F.explode("bands").alias("bucket"), "id")
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = staged(
        placed.join(shared, "bucket").join(distinct.select("id", "n_shingles", "signature"), "id"), "buckets"
    )
    first = members.withColumn("tile", F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK_ROWS)))
    wanted = members.select(F.col("id").alias(id_col)).distinct()
    texts = maybe_among(df.select(id_col, text_col), id_col, wanted, "_wanted").where("_wanted")
    sets = staged(_sets(texts.join(wanted, id_col), id_col, text_col, words), "shingles")
    links = staged(_links(_candidates(first, similarity, miss), sets, percent), "links")

    groups = connected_components(links)
    joined = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = joined.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles")
    )
    split = sizes.groupBy("bucket").agg(
        F.max(F.struct("texts", "shingles", "component")).alias("main"),
        F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles"),
    ).where("texts > main.texts")

    def blocks(texts: Column, shingles: Column) -> Column:
        return F.greatest(F.ceil(texts / BLOCK_ROWS), F.ceil(shingles / BLOCK_SHINGLES))

    # The texts outside a bucket's main component ask all its texts: a grid of tiles.
    apart = joined.join(
        split.select(
            "bucket", F.col("main.component").alias("main"),
            blocks(F.col("texts") - F.col("main.texts"), F.col("shingles") - F.col("main.shingles")).alias("rows"),
            blocks(F.col("texts"), F.col("shingles")).alias("columns"),
        ),
        "bucket",
    )
    own = F.xxhash64("id")
    asked = apart.withColumns({
        "asks": F.lit(False), "row": F.explode(F.sequence(F.lit(0), F.col("rows") - 1)),
        "column": F.pmod(own, F.col("columns")),
    })
    asking = apart.where("component <> main").withColumns({
        "asks": F.lit(True), "row": F.pmod(own, F.col("rows")),
        "column": F.explode(F.sequence(F.lit(0), F.col("columns") - 1)),
    })
    grid = asked.unionByName(asking).withColumn("tile", F.col("row") * F.col("columns") + F.col("column"))
    full_sets = sets.join(distinct.select("id", "bands"), "id")
    more = _joining_links(grid.join(full_sets, "id"), similarity, miss, percent)

    # From each text to its set's representative, and from there to the smallest of the group.
    nodes = connected_components(links.unionAll(more))
    group_of = distinct.join(nodes, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    grouped = full.select("id", "n_shingles", "print").join(group_of, "print").drop("print")
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionAll(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def _sets(df: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Ids and full shingle sets, as packed 64-bit hashes in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "shingles"])

    schema = StructType([StructField("id", df.schema[id_col].dataType), *StructType.fromDDL("shingles binary").fields])
    return df.select(id_col, text_col).mapInArrow(in_parts(run), schema)
