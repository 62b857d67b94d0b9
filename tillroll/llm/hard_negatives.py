"""Hard negatives: rows of another label that score nearly as high as a positive.

All rows are stored in blocks along a Hilbert curve, so that neighbours in space
tend to share a block. Beside its rows, each block has a zone map: the smallest
and largest value of every dimension. By interval arithmetic they bound the score
that any row of the block can reach with an anchor, so an anchor reads only the
blocks that may hold a row in one of its score windows. It first looks into its
own block; what it finds there narrows the windows for all others.

Components are whole numbers, so scores are exact and ties are true ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

BLOCK_ROWS = 1_024
ANCHORS_AT_ONCE = 256
ZONES_AT_ONCE = 1_024
CELL_BITS = 2
LONGEST_SQUARE = 2.0 ** 56
FARTHEST = 2 ** 62

ZONE = "block long, least_label long, most_label long, low array<long>, high array<long>"
ANCHOR = "anchor_id long, label long, home long, codes binary, windows array<struct<positive_id:long,positive_score:long,low:long,high:long>>"
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's place on the Hilbert curve through a grid of ``2 ** bits`` cells per dimension, as sortable bytes.

    Follows Skilling (2004): undo the turns from the coarsest level down, then Gray-code the axes.
    """
    x = cells.T.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        lower = np.uint8((1 << level) - 1)
        for axis in x:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(turned, lower, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turn = np.zeros(x.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0).astype(np.uint8)
    x ^= turn
    planes = np.concatenate([x >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(planes, axis=0).T


def matrix(codes: pa.Array, kind: str, rows: int) -> np.ndarray:
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    return np.frombuffer(b"".join(codes.to_pylist()), kind).reshape(rows, -1)


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy()


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, steps: int = 256) -> DataFrame:
    """For each anchor and positive, the rows of another label that come closest below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Components are multiplied by ``steps`` and rounded down; a score is the inner
    product of two such vectors. An anchor's positives are its ``positives`` best
    other rows of the same label. The negatives of each are the best rows of other
    labels that score from ``least_percent`` to ``most_percent`` of the positive's
    score; a positive with a negative score has none. Ties go to the smaller
    id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, with NULL or non-finite components, or so
    long that scores would not fit 64 bits take no part. Short vectors count
    as filled up with zeros. Of rows that share an id, only one counts: the one with
    the smallest label, then the smallest vector.
    """
    spark = vectors.sparkSession
    code = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    short = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x * steps * steps) < LONGEST_SQUARE
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .where(F.when(finite, short)).where(F.size("embedding") > 0)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), code.alias("codes"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .groupBy("id").agg(F.min(F.struct("label", "codes", "is_anchor")).alias("row")).select("id", "row.*"))
    size, low, high = rows.agg(F.max(F.size("codes")), F.min(F.array_min("codes")), F.max(F.array_max("codes"))).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if size is None:
        return spark.createDataFrame([], result)
    largest = max(-low, high, 1)
    kind = next(k for k in ("<i2", "<i4", "<i8") if largest <= np.iinfo(k).max)
    exact = np.float64 if size * largest ** 2 < 2 ** 53 else np.int64  # products of doubles are faster

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = batch.column("codes").flatten().to_numpy().reshape(batch.num_rows, -1)
                cells = (codes - low) / (high - low + 1) * 2 ** CELL_BITS
                yield pa.RecordBatch.from_arrays(
                    [*batch.drop_columns("codes").columns, pa.array([c.tobytes() for c in codes.astype(kind)], pa.binary()),
                     pa.array([k.tobytes() for k in hilbert_keys(cells.astype(np.uint8), CELL_BITS)], pa.binary())],
                    ["id", "label", "is_anchor", "codes", "place"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            while held.num_rows >= BLOCK_ROWS:
                yield block(number, held.slice(0, BLOCK_ROWS))
                number, held = number + 1, held.slice(BLOCK_ROWS)
        if held is not None and held.num_rows:
            yield block(number, held)

    def block(number: int, held: pa.Table) -> pa.RecordBatch:
        held = held.sort_by("id").combine_chunks()
        codes, labels = matrix(held["codes"], kind, held.num_rows), numbers(held["label"])
        columns = [number, labels.min(), labels.max(), codes.min(axis=0).tolist(), codes.max(axis=0).tolist(),
                   held["id"].to_pylist(), labels.tolist(), held["is_anchor"].to_pylist(), codes.tobytes()]
        return pa.RecordBatch.from_pylist([dict(zip(
            ["block", "least_label", "most_label", "low", "high", "ids", "labels", "anchors", "codes"], columns))],
            schema=pa.schema([("block", pa.int64()), ("least_label", pa.int64()), ("most_label", pa.int64()),
                              ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())),
                              ("labels", pa.list_(pa.int64())), ("anchors", pa.list_(pa.bool_())), ("codes", pa.binary())]))

    filled = F.slice(F.concat("codes", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    blocks = stored(
        rows.select("id", "label", "is_anchor", filled.alias("codes"))
        .mapInArrow(place, "id long, label long, is_anchor boolean, codes binary, place binary")
        .repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place")
        .mapInArrow(to_blocks, f"{ZONE}, ids array<long>, labels array<long>, anchors array<boolean>, codes binary"), "blocks")

    def own_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everything = [{"positive_id": None, "positive_score": None, "low": -FARTHEST, "high": FARTHEST}]
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.frombuffer(row["codes"], kind).reshape(len(row["ids"]), -1)
                chosen = np.flatnonzero(row["anchors"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["ids"][i] for i in chosen], pa.int64()), pa.array([row["labels"][i] for i in chosen], pa.int64()),
                     pa.array([row["block"]] * len(chosen), pa.int64()), pa.array([codes[i].tobytes() for i in chosen], pa.binary()),
                     pa.array([everything] * len(chosen), WINDOWS)], ["anchor_id", "label", "home", "codes", "windows"])

    def first_in_windows(anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows in each window of each anchor, of its own label or of all others."""

        def read(asked: pa.Table, found: pa.Table) -> pa.Table:
            """Scores the anchors that ask for a block against all its rows."""
            held = {name: found[name][0] for name in ("ids", "labels", "codes")} if found.num_rows else None
            out = []
            if held and asked.num_rows:
                ids, labels = (held[c].values.to_numpy() for c in ("ids", "labels"))
                rows_of_block = np.frombuffer(held["codes"].as_py(), kind).reshape(len(ids), -1).astype(exact)
                scores = (matrix(asked["codes"], kind, asked.num_rows).astype(exact) @ rows_of_block.T).astype(np.int64)
                for anchor, label, windows, score in zip(asked["anchor_id"].to_pylist(), asked["label"].to_pylist(),
                                                         asked["windows"].to_pylist(), scores):
                    fits = ((labels == label) == same_label) & (ids != anchor)
                    for w in windows:
                        near = np.flatnonzero(fits & (score >= w["low"]) & (score <= w["high"]))
                        near = near[np.argsort(-score[near], kind="stable")[:k]]
                        out += [(anchor, w["positive_id"], w["positive_score"], int(ids[i]), int(score[i])) for i in near]
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)],
                                        ["anchor_id", "positive_id", "positive_score", "other_id", "score"])

        def scored(asked: DataFrame) -> DataFrame:
            """``asked`` has a row for each anchor and block to read. Groups hold one block and a bounded number of anchors."""
            contents = (asked.selectExpr("block as block", "part as part").distinct()
                        .join(blocks.select("block", "ids", "labels", "codes"), "block"))
            return asked.groupBy("block", "part").cogroup(contents.groupBy("block", "part")).applyInArrow(read, FOUND)

        def choose(asking: pa.Table, zones: pa.Table) -> pa.Table:
            """Pairs anchors with the blocks whose score bounds overlap one of their windows."""
            vectors = matrix(asking["codes"], kind, asking.num_rows).astype(np.float64) if asking.num_rows else np.zeros((0, size))
            low, high = (np.array(zones[c].to_pylist(), np.float64).reshape(-1, size).T for c in ("low", "high"))
            above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
            slack = np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)) * 2.0 ** -40  # rounding of very large values
            most, least = above @ high + below @ low + slack, above @ low + below @ high - slack
            windows = asking["windows"].combine_chunks()
            owner = np.repeat(np.arange(asking.num_rows), windows.value_lengths())
            open_ = np.zeros(most.shape, bool)
            for anchor, floor, top in zip(owner, *(windows.flatten().field(f).to_pylist() for f in ("low", "high"))):
                open_[anchor] |= (most[anchor] >= floor) & (least[anchor] <= top)
            label, first, last = (numbers(t[c]) for t, c in ((asking, "label"), (zones, "least_label"), (zones, "most_label")))
            label = label[:, None]
            open_ &= (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
            open_ &= numbers(asking["home"])[:, None] != numbers(zones["block"])
            anchor, block = np.nonzero(open_)
            return asking.take(anchor).append_column("block", zones["block"].take(block)).select(
                ["block", "part", *[c for c in asking.column_names if c not in ("part", "page")]])

        window = ["anchor_id", "positive_id"]
        best = Window.partitionBy(*window).orderBy(F.desc("score"), "other_id")
        parts = F.pmod(F.xxhash64("anchor_id"), F.lit(-(-anchors.count() // ANCHORS_AT_ONCE) or 1)).cast("int")
        asking = anchors.withColumn("part", parts)
        at_home = stored(scored(asking.withColumn("block", F.col("home"))), "found_at_home")
        # A window that is already full at home needs nothing below its last row there.
        full = (at_home.groupBy(*window).agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
                .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "floor")).alias("full")))

        def narrowed(w: Column) -> Column:
            floors = F.transform(F.filter("full", lambda f: f["positive_id"].eqNullSafe(w["positive_id"])), lambda f: f["floor"])
            return w.withField("low", F.greatest(w["low"], F.get(floors, 0)))

        asking = (asking.join(full, "anchor_id", "left").withColumn("windows", F.transform("windows", narrowed))
                  .select("part", "anchor_id", "label", "home", "codes", "windows"))
        n_parts, pages = asking.select("part").distinct().count(), -(-blocks.count() // ZONES_AT_ONCE)
        zones = blocks.select("block", "least_label", "most_label", "low", "high",
                              F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page"))
        # Every anchor looks at every zone map, a bounded number of both at a time.
        part_list = asking.selectExpr("part as part").distinct()
        pairs = asking.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).groupBy("part", "page").cogroup(
            part_list.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page").groupBy("part", "page"))
        elsewhere = scored(stored(pairs.applyInArrow(choose, f"block long, part int, {ANCHOR}"), "asked"))
        return (at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    anchors = stored(blocks.where(F.exists("anchors", lambda a: a)).select("block", "ids", "labels", "anchors", "codes")
                     .mapInArrow(own_anchors, ANCHOR), "anchors")
    found = first_in_windows(anchors, True, positives).where(F.col("score") >= 0)
    windows = found.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {least_percent} + 99) div 100").alias("low"),
        F.expr(f"score * {most_percent} div 100").alias("high"))).alias("windows"))
    asking = stored(anchors.drop("windows").join(windows, "anchor_id"), "windows")
    return first_in_windows(asking, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


WINDOWS = pa.list_(pa.struct([(name, pa.int64()) for name in ("positive_id", "positive_score", "low", "high")]))
