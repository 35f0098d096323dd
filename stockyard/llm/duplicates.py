"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each text becomes the set of its word shingles, and the set a signature of
small hash values.  Signatures are cut into chunks, and each chunk is looked up
under every way to leave one value out, so two signatures meet whenever some
chunk differs in one value at most.  By the pigeonhole principle that holds for
all pairs within `2 * CHUNKS - 1` differing values of the indexed part.  Pairs
that meet are thinned by their whole signatures and confirmed on the full sets.

A bucket of many texts is not expanded into all its pairs.  First each text is
compared with its bucket's leader, one of a few that differ from chunk to chunk.
Then texts of one bucket that are still in different components are compared in
blocks.  A block finds the texts with a possible partner by signature, gets the
full sets of these, and returns only links that join components, so it returns
fewer links than it has texts and loses no connection between them.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.llm.storage import stored
from stockyard.llm.words import shingles, split_words, text_slices
from stockyard.session import read_table

#: Values of a signature, one byte each; the first CHUNKS * CHUNK_VALUES are indexed.
VALUES = 512
CHUNKS = 10
CHUNK_VALUES = 6
#: Leaders that the buckets of one group of texts have; later steps link what they leave apart.
LEADERS = 3
#: Texts of a bucket that are compared with each other at once; a long one counts once more for each LONG shingles.
BLOCK = 1500
LONG = 2000
#: Standard deviations by which a pair at the threshold may miss its expected distance.
TOLERANCE = 4.5

#: Columns that name a group of rows compared with each other: a bucket and two of its blocks.
GROUP = ["key", "low", "high"]

_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 1 << 31, VALUES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_TURNS = np.random.default_rng(5).integers(-(1 << 62), 1 << 62, 16)
_SHIFTS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One byte of each of VALUES minima over a set of 64-bit hashes."""
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    least = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 512):
        values = (low[at : at + 512, None] ^ _SHIFTS) * _FACTORS
        values ^= values >> np.uint32(15)  # without this, a factor's minima favour some shingles
        values *= np.uint32(0x85EBCA6B)
        np.minimum(least, values.min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def most_differing(similarity: float) -> int:
    """Differing signature values up to which a pair may reach `similarity`."""
    differs = (1 - similarity) * 255 / 256
    return math.floor(VALUES * differs + TOLERANCE * math.sqrt(VALUES * differs * (1 - differs)))


def signed(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set; null if empty) and signature of each row."""

    def sign(batches):
        for batch in text_slices(batches):
            sets = shingles(split_words(batch.column("text")), size, lower=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "node", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, node long, signature binary")


def _node(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def index_keys(signatures: DataFrame) -> DataFrame:
    """(node, signature) -> (node, key): every chunk, with each of its values left out once."""

    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.stack([np.frombuffer(s, np.uint8, CHUNKS * CHUNK_VALUES) for s in batch.column("signature").to_pylist()])
            chunks = values.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.int64)
            keys = np.empty((batch.num_rows, CHUNKS, CHUNK_VALUES), np.int64)
            for out in range(CHUNK_VALUES):
                key = np.arange(CHUNKS) * CHUNK_VALUES + out
                for at in range(CHUNK_VALUES):
                    if at != out:
                        key = (key << 8) | chunks[:, :, at]
                keys[:, :, out] = key
            nodes = np.repeat(batch.column("node").to_numpy(), CHUNKS * CHUNK_VALUES)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys.reshape(-1))], ["node", "key"])

    return signatures.select("node", "signature").mapInArrow(index, "node long, key long")


def near_by_signature(pairs: DataFrame, signatures: DataFrame, most: int) -> DataFrame:
    """Those (a, b) pairs whose signatures differ in `most` values at most."""

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, VALUES) for c in ("sa", "sb")
                )
                near = pa.array((left != right).sum(axis=1) <= most)
                yield batch.select(["a", "b"]).filter(near)

    sides = [signatures.select(F.col("node").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")


def shingle_sets(nodes: DataFrame, docs: DataFrame, signatures: DataFrame, size: int) -> DataFrame:
    """(node, hashes) for each of `nodes`: the sorted shingle set, taken from the text of one of its documents."""

    def sets_of(batches):
        for batch in text_slices(batches):
            sets = shingles(split_words(batch.column("text")), size, lower=True)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            values = pa.array(np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, sets), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                ["node", "hashes"],
            )

    ids = signatures.join(nodes, "node", "left_semi").select("doc_id")
    # Another text may have the same doc_id, so the set itself tells which node it is.
    sets = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(sets_of, "node long, hashes array<long>")
    return stored(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, signatures: DataFrame, size: int, similarity: float) -> DataFrame:
    """Those (a, b) pairs whose full shingle sets reach `similarity`."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = shingle_sets(nodes, docs, signatures, size)
    left, right = (sets.select(F.col("node").alias(c), F.col("hashes").alias(f"h{c}")) for c in "ab")
    both = F.size(F.array_intersect("ha", "hb")).cast("long")
    union = F.size("ha") + F.size("hb") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= _percent(similarity) * union).select("a", "b")


def _percent(similarity: float) -> int:
    return round(similarity * 100)


def in_blocks(members: DataFrame, groups: DataFrame, signatures: DataFrame) -> DataFrame:
    """Members of the buckets that span several components, dealt to the pairs of blocks (low, high) that compare them.

    Members of a bucket's largest component need no comparison with each other,
    so their blocks meet those of the other members only.
    """
    placed = members.where("members > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    weights = signatures.select("node", (1 + F.floor(F.col("n_shingles") / LONG)).alias("weight"))
    placed = placed.join(spans.where("least <> greatest").select("key"), "key").join(weights, "node")
    placed = stored(placed.select("key", "node", "leader", "component", "weight"), "open-buckets")

    parts = placed.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    buckets = parts.groupBy("key").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"), F.max("weight").alias("most"), F.sum("weight").alias("all")
    )
    small = F.col("all") <= BLOCK
    buckets = buckets.select(
        "key",
        "largest",
        F.when(small, 1).otherwise(F.ceil((F.col("all") - F.col("most")) / BLOCK)).alias("outer"),
        F.when(small, 0).otherwise(F.ceil(F.col("most") / BLOCK)).alias("inner"),
    )
    in_largest = F.col("component") == F.col("largest")
    dealt = placed.join(buckets, "key").select(
        "key",
        "node",
        "leader",
        "component",
        F.when(in_largest & (F.col("inner") > 0), F.col("outer") + F.pmod(F.xxhash64("node"), F.greatest("inner", F.lit(1))))
        .otherwise(F.pmod(F.xxhash64("node"), "outer"))
        .alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(in_largest, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)).alias("other"),
    )
    return dealt.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "leader", "component", "block")


def _block_groups(batches):
    """Tables of whole (key, low, high) groups with the groups' bounds; the batches come sorted by them."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        if rest is None or not rest.num_rows:
            continue
        group = [rest.column(c).to_numpy() for c in GROUP]
        changes = np.flatnonzero(np.any([g[1:] != g[:-1] for g in group], axis=0)) + 1
        bounds = [0, *changes.tolist(), *([rest.num_rows] if batch is None else [])]
        if len(bounds) > 1:
            yield rest.slice(0, bounds[-1]), bounds
            rest = rest.slice(bounds[-1])


def _near_in_group(table: pa.Table, most: int):
    """Yield each row of one group with the rows that its signature allows to be linked with it.

    Returned pairs are in different components, and this group's key is the
    first that they share.  The leader was compared before.  A caller may merge
    components while it reads on: the yielded array of them is looked at again.
    """
    key, low, high = (table.column(c)[0].as_py() for c in GROUP)
    nodes, leaders, blocks = (table.column(c).to_numpy() for c in ("node", "leader", "block"))
    components = table.column("component").to_numpy().copy()
    values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
    chunk, out = divmod(key >> (8 * (CHUNK_VALUES - 1)), CHUNK_VALUES)
    rights = np.flatnonzero((blocks == high) & (nodes != leaders))
    for i in np.flatnonzero((blocks == low) & (nodes != leaders)):
        others = rights[rights > i] if low == high else rights
        others = others[components[others] != components[i]]
        if not len(others):
            continue
        differs = values[others] != values[i]
        near = differs.sum(axis=1) <= most
        others, differs = others[near], differs[near, : CHUNKS * CHUNK_VALUES]
        by_chunk = differs.reshape(-1, CHUNKS, CHUNK_VALUES).sum(axis=2)
        first = ~(by_chunk[:, :chunk] <= 1).any(axis=1) & ((by_chunk[:, chunk] == 1) | (out == 0))
        if first.any():
            yield i, others[first], components


def with_possible_partner(dealt: DataFrame, signatures: DataFrame, most: int) -> DataFrame:
    """Those rows of `dealt` whose signature allows a link to another component in their group."""
    columns = dealt.columns

    def mark(batches):
        for table, bounds in _block_groups(batches):
            marked = np.zeros(table.num_rows, bool)
            for start, end in itertools.pairwise(bounds):
                for i, others, _ in _near_in_group(table.slice(start, end - start), most):
                    marked[start + i] = marked[start + others] = True
            yield from table.filter(pa.array(marked)).select(columns).to_batches()

    rows = dealt.join(signatures.select("node", "signature"), "node").select(*columns, "signature")
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(mark, dealt.schema)


def joining_links(rows: DataFrame, signatures: DataFrame, sets: DataFrame, most: int, similarity: float) -> DataFrame:
    """(a, b) links, confirmed on the full sets, that join the components of each group."""
    percent = _percent(similarity)

    def join(batches):
        for table, bounds in _block_groups(batches):
            links = [link for start, end in itertools.pairwise(bounds) for link in joined(table.slice(start, end - start))]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    def joined(group):
        nodes = group.column("node").to_numpy()
        hashes = group.column("hashes").combine_chunks()
        values, ends = hashes.flatten().to_numpy(), np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy())])
        sizes = np.diff(ends)
        for i, others, components in _near_in_group(group, most):
            own = np.sort(values[ends[i] : ends[i + 1]])
            for j in others:
                least, greatest = sorted((sizes[i], sizes[j]))
                if components[i] == components[j] or 100 * least < percent * greatest:
                    continue
                other = values[ends[j] : ends[j + 1]]
                both = np.count_nonzero(own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other)
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    components[components == components[j]] = components[i]
                    yield nodes[i], nodes[j]

    full = rows.join(signatures.select("node", "signature"), "node").join(sets, "node")
    return full.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(join, "a long, b long")


def grouped(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, node, component_id and stays (whether the row's text represents its group) of each row."""
    most = most_differing(similarity)
    rows = stored(signed(docs, size), "signatures")
    signatures = rows.where("node is not null").groupBy("node")
    signatures = stored(
        signatures.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "distinct-sets",
    )
    keys = index_keys(signatures)
    # Chunks order nodes by their bits turned over in another way, so a large group gets LEADERS leaders.
    chunk = F.shiftright("key", 8 * (CHUNK_VALUES - 1)) / CHUNK_VALUES
    turned = F.element_at(F.array(*(F.lit(int(m)) for m in _TURNS)), (F.floor(chunk) % LEADERS + 1).cast("int"))
    buckets = keys.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(turned)).alias("_least"), F.count("*").alias("members"))
    buckets = stored(
        buckets.where("members > 1").select("key", F.col("_least").bitwiseXOR(turned).alias("leader"), "members"), "buckets"
    )
    members = stored(keys.join(buckets, "key"), "members")

    to_leader = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    near = stored(near_by_signature(to_leader, signatures, most), "near-leader")
    links = stored(confirmed(near, docs, signatures, size, similarity), "links")

    dealt = in_blocks(members, connected_components(links), signatures)
    open_rows = stored(with_possible_partner(dealt, signatures, most), "possible-partners")
    sets = shingle_sets(open_rows.select("node").distinct(), docs, signatures, size)
    groups = connected_components(links.unionByName(stored(joining_links(open_rows, signatures, sets, most, similarity), "links")))

    placed = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "node"))
    first = placed.where("component is not null").groupBy("component").agg(F.min(named).alias("first"))
    return placed.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        "node",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.struct("doc_id", "node") == F.col("first"), F.lit(True)).alias("stays"),
    )


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents that are linked by near-equal shingle sets.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id)
    and kept (whether the document is that one) for each row of docs
    (doc_id, text).  A-Z are lower-cased.  Shorter texts count as one shingle;
    null texts and those without words stay alone.  Rows that repeat a doc_id
    are grouped by their own texts.
    """
    return grouped(docs, size, similarity).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def without_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of `docs` that remain when one document of each near-duplicate group stays.

    Of rows that repeat a doc_id, those with different texts are judged apart,
    and one of equal ones stays.  Rows without doc_id stay.
    """
    groups = stored(grouped(docs, size, similarity).where("doc_id is not null").select("doc_id", "node", "stays"), "groups")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    gone = groups.where("not stays").select("doc_id")
    if repeated.isEmpty():
        return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    whole = docs.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), "doc_id", "text")

    def name(batches):
        for batch in text_slices(batches):
            sets = shingles(split_words(batch.column("text")), size, lower=True)
            nodes = pa.array([_node(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), nodes], ["row", "doc_id", "node"])

    named = whole.mapInArrow(name, whole.drop("text").schema.add("node", "long")).alias("named")
    staying = groups.where("stays").join(repeated, "doc_id", "left_semi").distinct().alias("staying")
    same = F.expr("named.doc_id = staying.doc_id and named.node <=> staying.node")
    once = named.join(staying, same, "left_semi").dropDuplicates(["doc_id", "node"]).select("row.*")
    others = docs.join(gone.unionByName(repeated), "doc_id", "left_anti")
    return others.select(*docs.columns).unionByName(once)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the folder's documents, by four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4)
