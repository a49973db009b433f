"""SimHash near-duplicates: 64-bit fingerprints, linked within a Hamming radius.

Equal fingerprints are one entry.  Two fingerprints within the radius agree on at
least two of ``radius + 2`` bit blocks, so each is filed under every pair of its
blocks.  Each such shard is searched with a BK-tree (children keyed by Hamming
distance to their parent), following only edges within the radius, and shards
return a few links per fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from feedforge.operators.components import connect, with_group
from feedforge.storage import materialize

BITS = 64
SEED = 42
# Largest number of fingerprints in one tree; larger shards are searched in parts,
# two at a time, so that no task holds an unbounded shard.
SHARD_SIZE = 50_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """The unsigned fingerprint of a text: each bit is set if over half of the
    shingles' hashes have it.  A text without words has fingerprint zero."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(sizes)
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    first = (ends - sizes)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first.tolist(), (last - 1).tolist())),
                         "<u8", len(last))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """Fingerprint of each text as a signed long."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return run(text)


class Tree:
    """A BK-tree that joins what it links: ``add`` unites an entry with every group
    that has a member within the radius.

    A subtree known to lie in one group is passed over once the entry is in that
    group, so dense clusters cost little more than sparse ones.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []
        self.uniform: list[bool] = []

    def find(self, node: int) -> int:
        group = self.group
        while group[node] != node:
            group[node] = group[group[node]]
            node = group[node]
        return node

    def add(self, code: int) -> None:
        new, radius, codes, children, group = len(self.codes), self.radius, self.codes, self.children, self.group
        codes.append(code)
        children.append({})
        group.append(new)
        self.uniform.append(True)
        if not new:
            return
        stack, own = [0], new
        while stack:
            node = stack.pop()
            if own != new and self.uniform[node] and self.find(node) == own:
                continue
            apart = (codes[node] ^ code).bit_count()
            if apart <= radius:
                own = self.find(new)
                other = self.find(node)
                if own != other:
                    group[own] = other
                    own = other
            near = [(abs(d - apart), child) for d, child in children[node].items() if -radius <= d - apart <= radius]
            if len(near) > 1:
                near.sort(reverse=True)
            stack += [child for _, child in near]
        own, node = self.find(new), 0
        while True:
            if self.uniform[node] and self.find(node) != own:
                self.uniform[node] = False
            apart = (codes[node] ^ code).bit_count()
            if apart not in children[node]:
                children[node][apart] = new
                return
            node = children[node][apart]


def _tree_links(codes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that hold together each group of one shard."""
    if len(codes) == 2:
        if (int(codes[0]) ^ int(codes[1])).bit_count() <= radius:
            yield int(codes[0]), int(codes[1])
        return
    tree = Tree(radius)
    for code in codes.tolist():
        tree.add(code)
    # A group is held by its least code, so that shards agree on the holder.
    least: dict[int, int] = {}
    groups = [tree.find(node) for node in range(len(tree.codes))]
    for group, code in zip(groups, tree.codes):
        least[group] = min(code, least.get(group, code))
    for group, code in zip(groups, tree.codes):
        if code != least[group]:
            yield code, least[group]


def _linker(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shard: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(shard[1:] != shard[:-1]) + 1
            bounds = np.concatenate(([0], edges, [len(shard)]))
            found = [x for i in np.flatnonzero(np.diff(bounds) > 1)
                     for x in _tree_links(codes[bounds[i]:bounds[i + 1]], radius)]
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        rest = (np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in batches:
            shard = np.concatenate((rest[0], batch.column(0).to_numpy(zero_copy_only=False)))
            codes = np.concatenate((rest[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if not len(shard):
                continue
            cut = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on in the next batch
            rest = (shard[cut:], codes[cut:])
            yield links(shard[:cut], codes[:cut])
        yield links(*rest)

    return run


def _shards(codes: DataFrame, radius: int) -> DataFrame:
    """Each code under every pair of its bit blocks: ``shard`` and ``code``."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("code", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.xxhash64(F.lit(i), part[a], part[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))])
    return codes.select("code", F.explode(keys).alias("shard"))


def link_codes(codes: DataFrame, radius: int = 4, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values within ``radius`` bits."""
    shards = _shards(codes, radius)
    large = (shards.groupBy("shard").agg(F.count("*").alias("size")).filter(F.col("size") > shard_size)
             .select("shard", F.ceil(F.col("size") / shard_size).alias("parts")))
    # Parts of a large shard meet pairwise, each pair under a key of its own.
    own = F.pmod(F.xxhash64("code", F.lit(1)), F.col("parts"))
    dealt = (shards.join(large, "shard", "left")
             .select("code", "shard", F.coalesce("parts", F.lit(1)).alias("parts"))
             .select("code", "shard", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "code"))
    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_linker(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    ``component_id`` is the least id reachable over links of at most ``radius``
    differing bits.  Texts that are null, empty or blank share fingerprint zero and
    are linked like any others; repeated rows each get a row.  Other columns of
    ``docs`` play no part.
    """
    marked = materialize(docs.select(F.col(id_column).alias("doc_id"),
                                     fingerprints(F.col(text_column), words).alias("code")))
    codes = materialize(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = connect(link_codes(codes.select("code"), radius))
    rooted = codes.join(roots, codes.code == roots.node, "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = with_group(rooted, least, "root").select("code", "component_id")
    return marked.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the least id.

    Rows without an id come last.  Rows are told apart by id and text, so an id that
    stands for several texts doesn't tie their groups together.
    """
    rank = F.struct(F.col(id_column).isNull().alias("without"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    marked = materialize(docs.select(fingerprints(F.col(text_column), words).alias("code"), rank.alias("row")))
    codes = materialize(marked.groupBy("code").agg(F.min("row").alias("row")))
    roots = connect(link_codes(codes.select("code"), radius))
    firsts = (codes.join(roots, codes.code == roots.node, "left").groupBy(F.coalesce("root", "code"))
              .agg(F.min("row").alias("row")).select("row.id", "row.text"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    kept = keyed.join(firsts, keyed["id"].eqNullSafe(firsts["id"]) & (keyed["text"] == firsts["text"]), "left_semi")
    return kept.dropDuplicates(["id", "text"]).select("row.*")
