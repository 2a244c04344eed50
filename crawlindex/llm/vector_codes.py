"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are improved by Lloyd's rounds over cover trees.  A block of vectors
keeps one tree per part; a node holds the points within its radius of its centre,
and running sums give the total of all its points at once.  If the triangle
inequality shows that an entry is nearest for the whole ball, all its points
follow; only nodes in doubt are opened, and points are compared one by one only
at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored

#: Vectors in one block of trees, and points that a node needs to be divided.
BLOCK_ROWS, LEAF_POINTS = 16_384, 16
_NODE = np.dtype([("first", "<i8"), ("end", "<i8"), ("centre", "<i8"), ("child", "<i8"), ("children", "<i8"), ("radius", "<f8")])


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``(vec_id, label, values)`` with components ``floor(scale * x)``, without null or non-finite ones."""
    components = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall(components, finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label"),
        F.transform(components, lambda x: F.floor(x * scale).cast("long")).alias("values"),
    )


class CoverTree:
    """Cover trees over some groups of points, one root each; a node's points lie next to each other.

    Children of a node with radius r are centred on its points, more than r/2 apart,
    and hold the points within r/2.  ``nodes`` lists the roots first and the
    children of a node together.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self.points, self.order, self.nodes = points, order, nodes
        self._sums = np.concatenate([np.zeros((1, points.shape[1]), points.dtype), np.cumsum(points, axis=0)])

    @classmethod
    def over(cls, points: np.ndarray, groups: int) -> CoverTree:
        """Build the trees of ``groups`` equally large groups of points."""
        order = np.arange(len(points))
        size = len(points) // groups
        firsts = np.arange(groups) * size
        distance = _lengths(points - np.repeat(points[firsts], size, axis=0))
        level = np.zeros(groups, _NODE)
        level["first"], level["end"], level["centre"] = firsts, firsts + size, firsts
        level["radius"] = np.maximum.reduceat(distance, firsts)
        levels, known = [], groups
        while len(level):
            levels.append(level)
            divided = np.flatnonzero((level["end"] - level["first"] > LEAF_POINTS) & (level["radius"] > 0))
            level = cls._divide(points, order, level, divided, known)
            known += len(level)
        # Centres are told by their place among the sorted points.
        nodes = np.concatenate(levels)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        nodes["centre"] = place[nodes["centre"]]
        return cls(points[order], order, nodes)

    @staticmethod
    def _divide(points: np.ndarray, order: np.ndarray, level: np.ndarray, divided: np.ndarray, known: int) -> np.ndarray:
        """The children of some nodes; sorts ``order`` so that each child's points lie together."""
        sizes = level["end"][divided] - level["first"][divided]
        node = np.repeat(np.arange(len(divided)), sizes)
        place = np.arange(len(node)) + np.repeat(level["first"][divided] - np.cumsum(sizes) + sizes, sizes)
        child = np.zeros(len(node), np.int64)
        centre = np.repeat(level["centre"][divided], sizes)
        distance = np.zeros(len(node))
        limit = level["radius"][divided] / 2
        left, round_ = np.arange(len(node)), 0
        centres = level["centre"][divided]  # a node's own centre is the centre of its first child
        while len(left):
            at = node[left]
            if round_:
                new = np.flatnonzero(np.diff(at, prepend=-1))
                centres[at[new]] = order[place[left[new]]]
            far = _lengths(points[order[place[left]]] - points[centres[at]])
            near = far <= limit[at]
            covered = left[near]
            child[covered], centre[covered], distance[covered] = round_, centres[at[near]], far[near]
            left = left[~near]
            round_ += 1
        by_child = np.lexsort((child, node))
        order[place] = order[place[by_child]]
        node, child = node[by_child], child[by_child]
        starts = np.flatnonzero(np.diff(node * (round_ + 1) + child, prepend=-1))
        below = np.zeros(len(starts), _NODE)
        if len(starts):
            below["first"] = place[starts]
            below["end"] = place[np.append(starts[1:], len(node)) - 1] + 1
            below["centre"] = centre[by_child][starts]
            below["radius"] = np.maximum.reduceat(distance[by_child], starts)
            children = np.bincount(node[starts], minlength=len(divided))
            level["children"][divided] = children
            level["child"][divided] = known + np.cumsum(children) - children
        return below

    def assign(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each sorted point, and the sums and counts of the points of every entry.

        ``codebooks[group, entry]`` are whole numbers; ties go to the lower entry.
        """
        groups, entries, width = codebooks.shape
        size = len(self.points) // groups
        found = np.zeros(len(self.points), np.int64)
        sums, counts = np.zeros((groups, entries, width), np.int64), np.zeros((groups, entries), np.int64)
        open_ = np.arange(groups)
        while len(open_):
            nodes = self.nodes[open_]
            nearest, sure = self._compare(nodes, codebooks, size)
            whole = nodes[sure]
            total = self._sums[whole["end"]] - self._sums[whole["first"]]
            at = (whole["first"] // size, nearest[sure])
            np.add.at(sums, at, total)
            np.add.at(counts, at, whole["end"] - whole["first"])
            found[_spread(whole)] = np.repeat(nearest[sure], whole["end"] - whole["first"])
            doubtful = nodes[~sure]
            single = _spread(doubtful[doubtful["children"] == 0])
            for group, part in _by_group(single // size):
                rows = single[part]
                found[rows] = _distances(self.points[rows], codebooks[group]).argmin(axis=1)
                np.add.at(sums[group], found[rows], self.points[rows])
                counts[group] += np.bincount(found[rows], minlength=entries)
            parents = doubtful[doubtful["children"] > 0]
            open_ = _ranges(parents["child"], parents["children"])
        return found, sums, counts

    def _compare(self, nodes: np.ndarray, codebooks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each node's centre, and whether it is nearest for the whole node."""
        nearest, sure = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), bool)
        for group, part in _by_group(nodes["first"] // size):
            far = _distances(self.points[nodes["centre"][part]], codebooks[group])
            nearest[part] = far.argmin(axis=1)
            if far.shape[1] == 1:
                sure[part] = True
                continue
            least, second = np.sqrt(np.partition(far, 1, axis=1)[:, :2]).T
            radius = nodes["radius"][part]
            # The margin is far above the rounding of the roots; a ball of radius 0 is one point.
            sure[part] = (second - least > 2 * radius + 1e-9 * (1 + second)) | (radius == 0)
        return nearest, sure


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows).astype(float))


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances ``[point, entry]`` of whole numbers."""
    return sum((points[:, i, None] - entries[None, :, i]) ** 2 for i in range(points.shape[1]))


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _spread(nodes: np.ndarray) -> np.ndarray:
    return _ranges(nodes["first"], nodes["end"] - nodes["first"])


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for g in np.unique(group).tolist():
        yield g, np.flatnonzero(group == g)


def _build_trees(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of vectors, each with the cover trees of its parts."""
    label = vectors.schema["label"].dataType.simpleString()

    def block(rows: pa.Table) -> pa.RecordBatch:
        values = rows["values"].combine_chunks()
        sizes = np.diff(values.offsets.to_numpy())
        table = np.zeros((len(rows), parts * width), np.int64)  # missing last components are 0
        table[np.repeat(np.arange(len(rows)), sizes), _ranges(np.zeros(len(sizes), np.int64), sizes)] = values.flatten().to_numpy()
        points = table.reshape(len(rows), parts, width).swapaxes(0, 1).reshape(-1, width)
        tree = CoverTree.over(points, parts)
        columns = [pa.ListArray.from_arrays([0, len(rows)], rows[n].combine_chunks()) for n in ("vec_id", "label")]
        arrays = (tree.points.astype("<i8"), tree.order.astype("<i4"), tree.nodes)
        return pa.RecordBatch.from_arrays(
            [*columns, *(pa.array([x.tobytes()], pa.binary()) for x in arrays)], ["vec_ids", "labels", "points", "order", "nodes"]
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, BLOCK_ROWS - sum(x.num_rows for x in held)))
                batch = batch.slice(held[-1].num_rows)
                if sum(x.num_rows for x in held) == BLOCK_ROWS:
                    yield block(pa.Table.from_batches(held))
                    held = []
        if held:
            yield block(pa.Table.from_batches(held))

    return vectors.select("vec_id", "label", "values").mapInArrow(
        build, f"vec_ids array<long>, labels array<{label}>, points binary, order binary, nodes binary"
    )


def _tree(batch: pa.RecordBatch, at: int, width: int) -> CoverTree:
    points, order, nodes = (batch.column(n)[at].as_py() for n in ("points", "order", "nodes"))
    return CoverTree(
        np.frombuffer(points, "<i8").reshape(-1, width), np.frombuffer(order, "<i4"), np.frombuffer(nodes, _NODE)
    )


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its points; entries without points stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                _, more, n = _tree(batch, at, width).assign(codebooks)
                sums += more
                counts += n
        some = np.flatnonzero(counts)
        rows = np.concatenate([counts.reshape(-1, 1), sums.reshape(-1, width)], axis=1)[some]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(rows.tolist(), pa.list_(pa.int64()))], ["entry", "sums"]
        )

    found = trees.select("points", "order", "nodes").mapInArrow(add, "entry long, sums array<long>")
    sums = found.groupBy("entry").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)))
    out = codebooks.reshape(-1, width).copy()
    for entry, count, *total in sums.collect():  # at most one row per codebook entry
        out[entry] = [x // count for x in total]
    return out.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes ``(vec_id, label, code, error)`` of all vectors, and the codebooks ``[part, entry, place]``.

    ``vectors(vec_id, embedding, label)``: components become ``floor(scale * x)``, and
    vectors are cut into ``parts`` equal parts.  The codebooks begin with the
    ``entries`` smallest ids and are improved by ``rounds`` of Lloyd's method.
    ``code`` lists the entry numbers; ``error`` is the squared distance to them.
    Ties go to the lower entry.  Vectors that are null or hold a null or non-finite
    component are dropped; missing last components count as 0.  Repeated ids each
    return a row, and null ids count as the largest.  Fewer vectors than ``entries``
    give smaller codebooks, none give no rows.  Squared distances must fit 63 bits.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, scale)
    longest = kept.agg(F.max(F.size("values"))).first()[0]
    width = max(1, -(-(longest or 0) // parts))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).select("values").collect()
    label = kept.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code array<int>, error long"
    if not first:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, width), np.int64)
    start = np.array([[*r["values"], *[0] * (parts * width - len(r["values"]))] for r in first], np.int64)
    codebooks = start.reshape(len(first), parts, width).swapaxes(0, 1).copy()
    trees = stored(_build_trees(kept, parts, width), "vector-trees")
    for _ in range(rounds):
        codebooks = _next_codebooks(trees, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                tree = _tree(batch, at, width)
                found, _, _ = tree.assign(codebooks)
                n = len(found) // parts
                chosen = codebooks[np.repeat(np.arange(parts), n), found]
                codes, errors = np.empty(len(found), np.int32), np.empty(len(found), np.int64)
                codes[tree.order] = found
                errors[tree.order] = ((tree.points - chosen) ** 2).sum(axis=1)
                codes = pa.array(codes.reshape(parts, n).T.ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_ids")[at].values,
                        batch.column("labels")[at].values,
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * parts, pa.int32()), codes),
                        pa.array(errors.reshape(parts, n).sum(axis=0)),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return trees.mapInArrow(code, schema), codebooks


def vector_codes(spark, folder: str) -> DataFrame:
    """Compress all vectors of a folder to 16 bytes each, with the error of each vector and each label."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", digits), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))).cast("binary"), 256).alias("codebooks_sha256"),
    )
