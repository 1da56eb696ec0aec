"""Near-duplicate texts: an exact Jaccard join on word n-grams, partitioned vertically.

The hash order of all n-grams is cut into fragments. Every text sends each fragment only the
piece of its n-gram set that falls there, so no n-gram is shuffled twice and fragments are
even whatever the texts are. A fragment sees all texts that hold its n-grams, so it knows alone
how much of every text is shared with any other; these counts are summed per text. A text that
shares less than the threshold's part of itself has no partner and leaves the join here, which
is most texts of a corpus. For candidate pairs of the rest, every fragment counts its part of the
overlap, and the parts are summed per pair.

Texts with equal n-gram sets are one set from the start, so copies never form pairs. In a large
group of near copies, each set is compared with the group's most typical one first. Sets that miss
it have many n-grams of their own. Of these, only pairs in different components are compared whose
n-grams leave room for a large enough overlap, so a group does not produce all its pairs, and still
every link between two components is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.components import connected_components
from wellspark.llm.storage import stored
from wellspark.llm.words import (
    SHINGLE_WORDS,
    joined_bytes,
    shingle_hashes,
    text_bytes,
    texts_in_groups,
    word_hashes,
)

#: Bytes of an n-gram's hash that are kept.
GRAM_BYTES = 7
#: N-grams of all texts that one fragment takes: 40 MB.
FRAGMENT_GRAMS = 5_000_000
#: Fragments in which the overlaps of candidate pairs are counted.
OVERLAP_FRAGMENTS = 4
#: Sizes of sets are told apart by this many steps for each doubling.
SIZE_STEPS = 16


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The id and the n-gram hashes of every text's set; equal sets have equal ids."""
    hashes, offsets = word_hashes(*text_bytes(batch.column("text")))
    for k in range(batch.num_rows):
        grams = shingle_hashes(hashes[offsets[k] : offsets[k + 1]], words) >> np.uint64(8)
        total = int(grams.sum()) * 0x9E3779B97F4A7C15 + int(np.bitwise_xor.reduce(grams * grams))
        yield (total & (1 << 64) - 1) - (1 << 63), grams


def set_sizes(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, set_id (null for a text without words) and n_shingles of every row."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_in_groups(batches):
            found = [(i if len(g) else None, len(g)) for i, g in _sets(batch, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())],
                ["doc_id", "set_id", "n_shingles"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sizes, f"doc_id {kind}, set_id long, n_shingles long")


def _fragments(documents: DataFrame, words: int, fragments: int) -> DataFrame:
    """The n-gram sets cut into fragments of the hash order: a row for each batch and fragment."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        edges = (np.arange(1, fragments, dtype=object) * (1 << 56) // fragments).astype(np.uint64)
        for batch in texts_in_groups(batches):
            ids, grams = [], []
            for i, g in _sets(batch, words):
                if len(g) and i not in seen:
                    seen.add(i)
                    ids.append(i)
                    grams.append(g)
            if not ids:
                continue
            cuts = np.array([[0, *np.searchsorted(g, edges), len(g)] for g in grams])
            counts = np.diff(cuts)
            header = np.stack([np.array(ids, np.int64), np.array([len(g) for g in grams], np.int64)], 1)
            rows = []
            for f in range(fragments):
                has = np.flatnonzero(counts[:, f])
                if len(has):
                    part = np.concatenate([grams[k][cuts[k, f] : cuts[k, f + 1]] for k in has])
                    rows.append((f, header[has].tobytes(), counts[has, f].astype(np.uint32).tobytes(), part.view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["fragment", "sets", "counts", "grams"])

    return documents.select("text").mapInArrow(cut, "fragment long, sets binary, counts binary, grams binary")


def _shared(fragment: pa.Table, buckets: int) -> pa.Table:
    """For each set of a fragment, the n-grams that another set has too, packed by buckets of sets.

    A gram is returned as its frequency class in the top bits and its hash below, so that
    the natural order of the numbers is the global order by rising frequency.
    """
    sets = joined_bytes(fragment, "sets").view(np.int64).reshape(-1, 2)
    packed = joined_bytes(fragment, "grams").reshape(-1, GRAM_BYTES)
    grams = np.zeros((len(packed), 8), np.uint8)
    grams[:, :GRAM_BYTES] = packed
    grams = grams.view(np.int64).ravel()
    counts = joined_bytes(fragment, "counts").view(np.uint32)
    _, first, number = np.unique(sets[:, 0], return_index=True, return_inverse=True)
    owner = np.repeat(number, counts)
    once = np.repeat(first[number] == np.arange(len(sets)), counts)  # a set may come from several tasks
    grams, owner = grams[once], owner[once]
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    edge = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
    found = np.repeat(np.diff(edge), np.diff(edge))
    shared = found > 1
    rank = np.minimum(127, 5 * np.log2(found[shared])).astype(np.int64) << 56 | grams[shared]
    sets = sets[first]  # by number now
    owner = owner[shared]
    bucket = sets[:, 0] % buckets
    order = np.lexsort((owner, bucket[owner]))
    rank, owner = rank[order], owner[order]
    cuts = np.searchsorted(bucket[owner], np.arange(buckets + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        own, n = np.unique(owner[cuts[k] : cuts[k + 1]], return_counts=True)
        rows.append((int(k), sets[own].tobytes(), n.astype(np.uint32).tobytes(), rank[cuts[k] : cuts[k + 1]].tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, _PACKED.types)], schema=_PACKED)


_PACKED = pa.schema([("bucket", pa.int64()), ("sets", pa.binary()), ("counts", pa.binary()), ("grams", pa.binary())])


def _able(bucket: pa.Table, percent: int) -> pa.Table:
    """The sets of a bucket that share enough n-grams over all fragments to have a partner.

    `typical` is the mean frequency class of a set's n-grams, those of its own counted as 0.
    """
    sets = joined_bytes(bucket, "sets").view(np.int64).reshape(-1, 2)
    counts, grams = joined_bytes(bucket, "counts").view(np.uint32), joined_bytes(bucket, "grams").view(np.int64)
    _, first, number = np.unique(sets[:, 0], return_index=True, return_inverse=True)
    sets, total = sets[first], np.bincount(number, counts, len(first)).astype(np.int64)
    able = 100 * total >= percent * sets[:, 1]
    owner = np.repeat(number, counts)
    typical = np.bincount(owner, grams >> 56, len(first)) / sets[:, 1]
    grams, owner = grams[able[owner]], owner[able[owner]]
    grams = grams[np.lexsort((grams, owner))]
    offsets = pa.array(np.append(0, np.cumsum(total[able])).astype(np.int32))
    return pa.table({"set_id": sets[able, 0], "n": sets[able, 1], "typical": typical[able], "grams": pa.ListArray.from_arrays(offsets, pa.array(grams))})


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets with n_a and n_b n-grams whose overlap reaches `percent` of their union.

    Every fragment counts its part of a pair's overlap by itself.
    """
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    # Few sets are leaders: only theirs have to travel.
    leaders = sets.join(pairs.select(F.col("b").alias("set_id")).distinct(), "set_id", "left_semi")

    def pieces(of: DataFrame, name: str) -> DataFrame:
        parts = F.transform(
            F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1)), lambda k: F.filter("grams", lambda gram: gram % OVERLAP_FRAGMENTS == k)
        )
        return of.select(F.col("set_id").alias(name), F.posexplode(parts).alias("fragment", f"grams_{name}"))

    parts = pairs.join(pieces(sets, "a"), "a").join(pieces(leaders, "b"), ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("part")
    )
    both = F.col("both")
    return (
        parts.groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("both"))
        .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")
    )


def near_duplicate_sets(documents: DataFrame, grams: int, percent: int = 75, words: int = SHINGLE_WORDS) -> DataFrame:
    """set_id, component: the sets that link to another one, directly or through others.

    `grams`, the number of n-grams in all texts, says how many fragments there are.
    """
    fragments = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-grams // FRAGMENT_GRAMS))
    packed = ", ".join(f"{f.name} {'long' if f.name == 'bucket' else 'binary'}" for f in _PACKED)
    sets = stored(
        _fragments(documents, words, fragments)
        .groupBy("fragment").applyInArrow(lambda fragment: _shared(fragment, fragments), packed)
        .groupBy("bucket").applyInArrow(lambda bucket: _able(bucket, percent), "set_id long, n long, typical double, grams array<long>"),
        "sets",
    )
    # Two sets that link share one of the rarest grams that each can miss, plus one.
    # `left` is the number of a set's grams from this one on.
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    prefix = sets.select(
        "set_id", "n", "typical", F.size("grams").alias("shared"), F.posexplode(F.slice("grams", 1, F.size("grams") - least + 1)).alias("place", "gram")
    ).select("set_id", "n", "typical", (F.col("shared") - F.col("place")).alias("left"), "gram")
    labelled = _open(stored(prefix, "prefix").withColumn("component", F.col("set_id")))

    # Every set is compared with a leader: of the most typical sets for each of its rare grams, the
    # one that it shares most of them with.
    leaders = labelled.groupBy("gram").agg(F.max_by(F.struct("set_id", "n"), F.struct("typical", "set_id")).alias("leader"))
    tried = labelled.join(leaders, "gram").where("set_id <> leader.set_id").select(
        F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("leader.set_id").alias("b"), F.col("leader.n").alias("n_b")
    )
    chosen = tried.groupBy("a", "n_a", "b", "n_b").count().groupBy("a", "n_a").agg(
        F.max_by(F.struct("b", "n_b"), F.struct("count", "b")).alias("leader")
    )
    links = stored(_linked(chosen.select("a", "n_a", "leader.*"), sets, percent), "links")
    found = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("now"))
    labelled = _open(labelled.join(found, "set_id", "left").withColumn("component", F.coalesce("now", "component")).drop("now"))

    rest = stored(_linked(_possible_pairs(labelled, percent), sets, percent), "links")
    return connected_components(links.union(rest)).withColumnRenamed("node", "set_id")


def _possible_pairs(labelled: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets in different components that may link, by the rare grams they share.

    Linked sets have percent * (n_a + n_b) / (100 + percent) grams in common at least. From the first
    of these on, both sets must have as many left. So a gram tells how large a partner can be
    at most, and sets with many grams of their own have no partner of their size.
    """
    size = lambda n: F.floor(SIZE_STEPS * F.log2(n))
    largest = F.floor(F.col("left") * (100 + percent) / percent) - F.col("n")
    outside = labelled.where("component <> main").select(
        "gram", F.col("set_id").alias("x"), F.col("n").alias("n_x"), F.col("component").alias("component_x"), largest.alias("largest_x"),
        F.explode(F.sequence(size(F.ceil(F.col("n") * percent / 100)), size(F.greatest(largest, F.ceil(F.col("n") * percent / 100))))).alias("size"),
    )
    inside = labelled.select("gram", "set_id", "n", "component", "main", largest.alias("largest"), size(F.col("n")).alias("size"))
    return (
        outside.join(inside, ["gram", "size"])
        .where("component <> component_x and (component = main or x < set_id)")  # every pair once for a gram
        .where("n <= largest_x and n_x <= largest")
        .select(*(F.when(F.col("x") < F.col("set_id"), F.col(p)).otherwise(F.col(q)).alias(name)
                  for name, p, q in (("a", "x", "set_id"), ("n_a", "n_x", "n"), ("b", "set_id", "x"), ("n_b", "n", "n_x"))))
        .distinct()
    )


def _open(labelled: DataFrame) -> DataFrame:
    """The rare grams whose sets are in several components yet, each with the largest as `main`.

    Components only grow, so the other grams have nothing left to tell. Every missing pair has a
    set outside of its gram's main component.
    """
    labelled = labelled.drop("main")
    main = labelled.groupBy("gram", "component").count().groupBy("gram").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")
    )
    return stored(labelled.join(main.where("parts > 1").drop("parts"), "gram"), "open")


def near_duplicates(documents: DataFrame, percent: int = 75, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of documents (doc_id, text).

    Two texts link if their sets of distinct `words`-word runs overlap in at least `percent`
    of their union; component_id is the smallest doc_id reachable by links. A text with fewer
    words is one run. A null or blank text has no run, links with nothing and keeps its own id;
    so does a lone text. Repeated rows each return a row. Rows without a doc_id take part and
    get the smallest id of their component, or null. An empty table returns no rows. Other
    columns are ignored.
    """
    members = stored(set_sizes(documents, words), "members")
    grams = members.agg(F.sum("n_shingles")).first()[0] or 0
    components = near_duplicate_sets(documents, grams, percent, words)
    members = members.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
