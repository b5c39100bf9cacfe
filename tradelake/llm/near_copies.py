"""Near-duplicate documents by an exact Jaccard join on word shingles.

1. One scan reduces every text to its set of hashed shingles.  Two documents can
   only link if each shares at least 75 % of its shingles with other texts, so the scan's
   hashes are compared by value range and all other documents drop out at once.
2. The sets that remain are grouped: sorted from rare to common, two linked sets
   share an element among their first quarter.  Sharing one makes candidates, whose connected
   components form the groups.
3. Inside the groups a T-occurrence search finds the links.  A group too large for
   one task is searched in blocks: all its sets against a first block, then the few
   sets left outside the largest component against the others.

Equal sets are one set throughout, so exact copies cost nothing after the scan.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.overlap_search import linked_groups
from tradelake.llm.shingles import shingle_set
from tradelake.llm.text import read_table, staged, text_bytes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Text bytes behind one value range, shingles the scan holds at a time, and shingles a search task takes.
RANGE_BYTES = 32 * 2**20
CHUNK_SHINGLES = 1_000_000
TASK_SHINGLES = 2_000_000

_SIGNATURE = 16


def _signature(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=_SIGNATURE).digest()


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The value range of each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


# ------------------------------------------------------------ 1. shared shingles


def _chunk_rows(chunk: int, ids: list, sets: list[np.ndarray], ranges: int) -> Iterator[tuple]:
    """A chunk of documents as one row about them and one row for each value range.

    A shingle that several documents of the chunk hold is sent once, without an owner, and counted here as shared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    first = np.append(True, hashes[1:] != hashes[:-1])
    alone = first & np.append(first[1:], True)
    inside = np.bincount(owners[~alone], minlength=len(sets))
    about = {
        "doc_id": pa.array(ids, pa.int64()),
        "n": pa.array(sizes),
        "inside": pa.array(inside),
        "signature": pa.array([_signature(s) for s in sets], pa.binary(_SIGNATURE)),
    }
    sink = pa.BufferOutputStream()
    table = pa.table(about)
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    yield -1 - chunk % ranges, chunk, sink.getvalue().to_pybytes(), b""
    owners = np.where(alone, owners, len(sets))[first].astype(np.uint32)
    hashes = hashes[first]
    edges = np.searchsorted(_range_of(hashes, ranges), np.arange(ranges + 1))
    for r, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            yield r, chunk, hashes[a:b].astype(np.uint32).tobytes(), _packed_owners(owners[a:b], len(sets))


def _packed_owners(owners: np.ndarray, documents: int) -> bytes:
    return owners.astype(np.uint16 if documents < 2**16 else np.uint32).tobytes()


def _shingle_chunks(ranges: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0

        def rows():
            columns = zip(*_chunk_rows(chunk, ids, sets, ranges))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["range", "chunk", "values", "owners"]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                ids.append(doc_id)
                sets.append(shingle_set(text, width))
                held += len(sets[-1])
                if held >= CHUNK_SHINGLES or len(ids) == 2**16 - 1:
                    yield rows()
                    chunk, ids, sets, held = chunk + 1, [], [], 0
        if ids:
            yield rows()

    return run


def _count_shared(table: pa.Table) -> pa.Table:
    """For each chunk of a value range, how many shingles of each document other chunks hold too."""
    if not table.num_rows or table.column("range")[0].as_py() < 0:
        return table.select(["chunk", "values"]).append_column("about", pa.array([True] * table.num_rows, pa.bool_()))
    values = [np.frombuffer(v, np.uint32) for v in table.column("values").to_pylist()]
    sizes = [len(v) for v in values]
    key = (np.concatenate(values).astype(np.uint64) << np.uint64(32)) | np.arange(sum(sizes), dtype=np.uint64)
    key.sort()
    value = key >> np.uint64(32)
    same = value[1:] == value[:-1]
    shared = np.zeros(len(key), bool)
    shared[(key & np.uint64(0xFFFFFFFF)).astype(np.int64)] = np.append(same, False) | np.append(False, same)
    counts = []
    for part, raw in zip(np.split(shared, np.cumsum(sizes)[:-1]), table.column("owners").to_pylist()):
        owners = np.frombuffer(raw, np.uint16 if len(raw) == 2 * len(part) else np.uint32)
        counts.append(np.bincount(owners[part]).astype(np.uint32).tobytes())
    about = pa.array([False] * table.num_rows, pa.bool_())
    return pa.table([table.column("chunk"), pa.array(counts, pa.binary()), about], names=["chunk", "values", "about"])


def _documents_of(percent: int):
    def run(table: pa.Table) -> pa.Table:
        about = table.column("about").to_pylist()
        values = table.column("values").to_pylist()
        docs = pa.ipc.open_stream(values[about.index(True)]).read_all()
        shared = docs.column("inside").to_numpy().astype(np.int64)  # a copy to add to
        for raw, head in zip(values, about):
            if not head:
                counts = np.frombuffer(raw, np.uint32)[: len(shared)]  # beyond: shingles without an owner
                shared[: len(counts)] += counts
        n = np.array(docs.column("n"), np.int64)
        may_link = pa.array((n > 0) & (100 * shared >= percent * n))
        return pa.table(
            [docs.column("doc_id"), docs.column("n"), docs.column("signature").cast(pa.binary()), may_link],
            names=["doc_id", "n_shingles", "signature", "may_link"],
        )

    return run


def shingled_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a ``signature`` equal for equal sets, and ``may_link``.

    ``may_link`` is false only where too few shingles occur in other rows for any link.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE_BYTES))
    chunks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _shingle_chunks(ranges, width), "range bigint, chunk bigint, values binary, owners binary"
    )
    counted = chunks.groupBy("range").applyInArrow(_count_shared, "chunk bigint, values binary, about boolean")
    schema = "doc_id bigint, n_shingles bigint, signature binary, may_link boolean"
    return counted.groupBy("chunk").applyInArrow(_documents_of(percent), schema)


# ------------------------------------------------------------------- 2. groups


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in text_bytes(batch)]
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            signature = pa.array([_signature(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([signature, shingles], names=["signature", "shingles"])

    return run


def candidate_links(sets: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets sharing an element among their rarest.

    Of n elements, a partner shares at least ``percent``, so one of the first n - needed + 1.  Elements of one set only
    come first and link nothing; they are counted, not moved.
    """
    held = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    by_set = held.join(common, "shingle").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("common"))
    needed = F.ceil(F.col("n") * percent / 100)
    first = F.greatest(F.lit(0), F.size("common") - needed + 1).cast("int")
    rare = by_set.select("node", F.explode(F.slice("common", 1, first)).alias("e")).select("node", "e.shingle")
    rare = staged(rare, "rare-shingles")
    pivots = rare.groupBy("shingle").agg(F.min("node").alias("pivot"), F.count("*").alias("sets")).filter("sets > 1")
    return rare.join(pivots.drop("sets"), "shingle").select(F.col("pivot").alias("a"), F.col("node").alias("b"))


# ------------------------------------------------------------------- 3. search


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = np.array(table.column("node"), np.int64)
        groups, indexed = np.array(table.column("group"), np.int64), np.array(table.column("indexed"))
        flat, bounds = _flat(table.column("shingles"))
        a, b = [], []
        for group in np.unique(groups):
            rows = [np.flatnonzero((groups == group) & side) for side in (indexed, ~indexed)]
            index, queries = [[flat[bounds[i] : bounds[i + 1]] for i in r] for r in rows]
            root = linked_groups(index, queries or None, percent)
            members = nodes[np.concatenate(rows)]
            a.append(members[root])
            b.append(members)
        columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (a, b)]
        return pa.table(columns, names=["a", "b"])

    return run


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column as one array of values and the bounds of its rows."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(np.array(lists.offsets))
    return np.array(lists.flatten()).view(np.uint64), np.append(0, np.cumsum(sizes))


def set_links(sets: DataFrame, groups: DataFrame, percent: int = MIN_PERCENT, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links ``a``, ``b`` whose connected components are those of all true links within the groups.

    Small groups share a task.  A larger one is cut into blocks of about ``task_shingles``.
    """
    groups = groups.select("node", F.col("root").alias("group"))
    members = staged(sets.join(groups, "node").select("node", "group", "shingles"), "candidate-sets")
    sizes = members.groupBy("group").agg(F.sum(F.size("shingles")).alias("shingles")).select(
        "group", F.ceil(F.col("shingles") / task_shingles).cast("int").alias("blocks")
    )
    tasks = max(1, math.ceil((members.agg(F.sum(F.size("shingles"))).first()[0] or 0) / task_shingles))
    members = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    result = "a bigint, b bigint"

    whole = members.filter("blocks = 1").select("*", F.lit(True).alias("indexed"))
    whole = whole.groupBy(F.pmod(F.xxhash64("group"), F.lit(tasks * 4)).alias("task"))
    links = whole.applyInArrow(_search(percent), result)
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links

    def against(queries: DataFrame, index: DataFrame) -> DataFrame:
        """``queries`` (with the ``part`` they go in) against each ``block`` of ``index`` in their group."""
        parts = queries.select("group", "part").distinct()
        blocks = index.select("group", "block").distinct()
        sides = [
            index.join(parts, "group").withColumn("indexed", F.lit(True)),
            queries.drop("block").join(blocks, "group").withColumn("indexed", F.lit(False)),
        ]
        columns = ["node", "group", "shingles", "indexed", "part", "block"]
        both = sides[0].select(columns).union(sides[1].select(columns))
        return both.groupBy("group", "part", "block").applyInArrow(_search(percent), result)

    first = large.filter("block = 0")
    own = first.select("*", F.lit(True).alias("indexed")).groupBy("group").applyInArrow(_search(percent), result)
    found = staged(own.union(against(large.filter("block > 0").withColumn("part", F.col("block")), first)), "first-block")
    parts = connected_components(found)
    labelled = large.join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = labelled.groupBy("group", "root").count().groupBy("group").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    outside = labelled.join(largest, "group").filter("root <> largest").withColumn("part", F.col("block"))
    rest = against(outside.select(*large.columns, "part"), large.filter("block > 0"))
    return links.union(found).union(rest)


def near_copy_classes(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two texts link when the Jaccard similarity of their shingle sets is at least ``percent`` / 100.  Only
    ``doc_id`` and ``text`` are read.  Null texts and texts without words have no shingles and link with nothing.  Repeated
    rows are copies of each other.  No rows give none.
    """
    documents = staged(shingled_documents(docs, width, percent), "shingled-documents")
    wanted = documents.filter("may_link").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"
    )
    sets = texts.select("text").mapInArrow(_sets(width), "signature binary, shingles array<bigint>")
    sets = staged(sets.filter("size(shingles) > 0").withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    groups = connected_components(candidate_links(sets, percent))
    roots = connected_components(set_links(sets, groups, percent))
    linked = sets.select("signature", "node").join(roots, "node").groupBy("signature").agg(F.min("root").alias("root"))
    # Stored first, these sides leave the joins free to split a class that holds many rows.
    linked = staged(linked, "linked-signatures")
    # Equal sets share a signature; linked sets share a root.
    classes = documents.join(linked, "signature", "left").withColumn(
        "class", F.when(F.col("may_link"), F.coalesce(F.col("root").cast("string"), F.hex("signature")))
    )
    classes = staged(classes.select("doc_id", "n_shingles", "class"), "near-copy-classes")
    classed = classes.filter("class is not null")
    smallest = staged(classed.groupBy("class").agg(F.min("doc_id").alias("component_id")), "class-ids")
    classed = classed.join(smallest, "class").select("doc_id", "n_shingles", "component_id")
    return classed.union(classes.filter("class is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of every class the row with the smallest ``doc_id`` stays, with all its columns.

    Where ids are null or repeat, rows are numbered instead and the first one stays.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        others = near_copy_classes(docs).filter("doc_id <> component_id")
        return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.monotonically_increasing_id().alias("doc_id"))
    return keep_one_copy(staged(numbered, "numbered-documents")).select("doc.*")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_copy_classes(read_table(spark, tables_dir, "documents"))
