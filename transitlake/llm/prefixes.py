"""The tree of shared beginnings of conversations, some of which start with turns of another.

A conversation may take over the first turns of a base conversation in place
of its own. Fingerprints of turn sequences form a monoid: every turn is a map
x -> scale * x + shift over a prime field, and a sequence is its turns' maps
applied in turn. Products of base beginnings and of own endings are thus
computed once and combined as they are; the taken-over texts are never copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.digests import joined_digests
from transitlake.llm.storage import settled

#: Fields of the fingerprints: the next larger one is used if two sequences ever share a fingerprint.
PRIMES = (2**127 - 1, 2**521 - 1)

#: 2 ** ID_BITS neighbouring ids are joined into one text before the running digest reads them.
ID_BITS = 12

WORDS = r"[^\x20\x09-\x0D]+"


def element(digest: bytes, prime: int) -> tuple[int, int]:
    """The map of one turn, from the digest of its role and text."""
    half = len(digest) // 2
    return int.from_bytes(digest[:half]) % (prime - 1) + 1, int.from_bytes(digest[half:]) % prime


def combine(first: tuple[int, int], then: tuple[int, int], prime: int) -> tuple[int, int]:
    """The map of one sequence followed by another."""
    return first[0] * then[0] % prime, (first[1] * then[0] + then[1]) % prime


NOTHING = (1, 0)


def _width(prime: int) -> int:
    return (prime.bit_length() + 7) // 8


def packed(product: tuple[int, int], prime: int) -> bytes:
    return b"".join(v.to_bytes(_width(prime)) for v in product)


def unpacked(data: bytes | None, prime: int) -> tuple[int, int]:
    if data is None:
        return NOTHING
    return int.from_bytes(data[:_width(prime)]), int.from_bytes(data[_width(prime):])


def _products(turns: DataFrame, prime: int) -> DataFrame:
    """Add to sorted turns ``start``, the product from the first turn on, and ``own``, that of turns after ``head``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start, own = None, NOTHING, NOTHING
        for batch in batches:
            starts, owns = [], []
            for conv, place, head, digest in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "head", "digest"))):
                if conv != now:
                    now, start, own = conv, NOTHING, NOTHING
                turn = element(digest, prime)
                start = combine(start, turn, prime)
                if place > head:
                    own = combine(own, turn, prime)
                starts.append(packed(start, prime))
                owns.append(packed(own, prime))
            yield pa.record_batch([*batch.columns, pa.array(starts, pa.binary()), pa.array(owns, pa.binary())],
                                  names=[*batch.schema.names, "start", "own"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    return turns.mapInArrow(scan, f"{kinds}, start binary, own binary")


def _combined(start: Column, own: Column, prime: int) -> Column:
    def run(starts: pa.Array, owns: pa.Array) -> pa.Array:
        return pa.array([packed(combine(unpacked(s, prime), unpacked(o, prime), prime), prime)
                         for s, o in zip(starts.to_pylist(), owns.to_pylist())], pa.binary())

    return F.arrow_udf(run, "binary")(start, own)


def _beginnings(turns: DataFrame, prime: int) -> DataFrame:
    """One row for each conversation and each number of its first turns, none included."""
    scanned = settled(_products(turns, prime), "turn-products")
    conversations = scanned.groupBy("conv_id").agg(F.first("base").alias("base"), F.first("head").alias("head"))
    taken = conversations.join(scanned.select(
        F.col("conv_id").alias("base"), "place", "start", "digest", "words"), "base").where("place <= head").select(
        "conv_id", F.col("place").alias("depth"), F.col("start").alias("print"), "digest", "words")
    joints = taken.groupBy("conv_id").agg(F.max("depth").alias("taken"), F.max_by("print", "depth").alias("joint"))
    own = scanned.where("place > head").join(joints, "conv_id", "left").select(
        "conv_id", (F.coalesce("taken", F.lit(0)) + F.col("place") - F.col("head")).alias("depth"),
        _combined(F.col("joint"), F.col("own"), prime).alias("print"), "digest", "words")
    root = conversations.select("conv_id", F.lit(0).cast("long"), F.lit(packed(NOTHING, prime)), F.lit(b""),
                                F.lit(0).cast("long"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    return root.toDF(*own.columns).unionByName(taken).unionByName(own).select(
        "*", F.lag("print").over(along).alias("before"), F.lead("print").over(along).isNull().alias("last"))


def prefix_tree(conversations: DataFrame, base: Column | None = None, head: Column | None = None,
                primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """Every distinct beginning of the conversations as a tree node.

    ``conversations`` needs ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``. Turns follow each other by ``turn``, nulls first, then by role and
    text; repeated rows are turns of their own, and a null role or text is
    empty. With ``base`` and ``head``, expressions of ``conv_id``, the first
    ``head`` turns of conversation ``base`` stand in for a conversation's own
    first ``head``: all of them if there are fewer, none if there is no such
    conversation. Rows without a ``conv_id`` belong to no conversation. An empty
    table gives no nodes; further columns are ignored.

    Returns per node: ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, null for the root; ``n_convs``; ``n_children``;
    ``n_leaves``; ``saved_tokens``, the words below and in the node that members
    share with an earlier one; ``ends_sha256``, a digest of the ids of members
    that end there. A conversation is sorted by one task, which spills; nodes of
    many members are aggregated before each shuffle.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                                            role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    own_id = F.col("conv_id")
    turns = rows.withColumns({
        "digest": F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)),
        "words": F.regexp_count("text", F.lit(WORDS)).cast("long")}).select(
        "conv_id", F.row_number().over(order).cast("long").alias("place"), "digest", "words",
        (own_id if base is None else base).cast("long").alias("base"),
        (F.lit(0) if head is None else head).cast("long").alias("head"))
    turns = settled(turns, "turns").repartition("conv_id").sortWithinPartitions("conv_id", "place")

    for prime in primes:
        members = settled(_beginnings(turns, prime), "beginnings")
        # Members of a node agree on its last turn and on the node before, hence on every turn.
        nodes = settled(members.groupBy("depth", "print", "before", "digest").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")), "nodes")
        if nodes.groupBy("depth", "print").count().where("count > 1").isEmpty():
            return _measured(members, nodes)
    raise ValueError("different conversations share a fingerprint in every field")


def _measured(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes with their parents, children and the sums over their subtrees.

    A node below another has its smallest member among the other's members. So
    each node's own figures are put on its smallest member, summed from the end
    of each conversation to its start, and then over the members of a node: no
    step grows with the depth of the tree times its size.
    """
    node = ["depth", "print"]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("print")).agg(
        F.count("*").alias("n_children"))
    known = settled(nodes.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                    "known-nodes")
    own = known.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = members.select("conv_id", *node).join(own, ["conv_id", "depth"], "left").select(
        *node, F.sum("leaf").over(below).alias("leaf"), F.sum("saved").over(below).alias("saved")).groupBy(*node).agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    blocks = members.where("last").groupBy(*node, F.shiftright("conv_id", ID_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = joined_digests(blocks, node, ["block"], "ids", ",")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("before"),
                           F.col("conv_id").alias("parent_conv_id"))
    whole = settled(known.join(sums, node).join(ends, node, "left"), "measured-nodes")
    return whole.join(parents, ["depth", "before"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
