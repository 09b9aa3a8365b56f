"""Documents whose sets of word n-grams are nearly equal, and the groups that
such links form.

The n-grams of all documents have one global order: rare ones first, then
frequent ones, each by hash.  Two sets that are similar enough share an n-gram
among the first few of both, so documents are compared only when they meet
there.  For the comparison the order is cut into fragments.  Each fragment of
two documents is intersected for itself, on whatever executor holds it, and
the partial overlaps are summed per pair.

Documents with equal sets are one document here, known by the set's digest.  Groups of near copies are
compared in rounds.  Each n-gram's documents first meet a few of them, those
with the fewest n-grams of their own, then all, but never a document that a
found link already joins to them.  Every pair from different
groups that could be similar is compared in the end, so no link between groups
is missed, yet a large group of near copies needs about as many comparisons as
it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import discard, free_name, staged
from orderlens.llm.word_windows import distinct, list_array, mixed, window_hashes, word_hashes
from orderlens.operators.components import connected_components
from orderlens.operators.joins import fits_broadcast

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
FRAGMENTS = 8
#: Documents met per n-gram in each round; the last round has no bound.
ROUNDS = (2, None)

#: The most frequent n-grams of all documents are listed, at most so many.  The
#: list only decides the order, never the result.
MOST_FREQUENT = 100_000
_FREQUENT_FROM = 4
#: N-grams that a task counts together.  Those that occur once among so many
#: are left out there, so rare ones are never shuffled.
_COUNTED_TOGETHER = 2_000_000


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's different n-grams, A-Z taken as a-z; a
    shorter text is one n-gram, an empty one has none."""
    hashes = word_hashes((text or "").encode(), fold_case=True)
    return distinct(window_hashes(hashes, min(words, max(1, len(hashes)))))


def _shingle_column(text: Column | str, words: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        return list_array([shingles(t, words) for t in texts.to_pylist()])

    return find(text)


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    """N-grams that several of the sets have, and how many do."""
    found, counts = np.unique(np.concatenate(sets), return_counts=True)
    several = counts > 1
    return pa.RecordBatch.from_arrays(
        [pa.array(found[several].view(np.int64)), pa.array(counts[several], pa.int64())], names=["h", "documents"])


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent n-grams, and in how many documents each was
    counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(shingles(text.as_py(), words))
                size += len(sets[-1])
                if size >= _COUNTED_TOGETHER:
                    yield _repeated(sets)
                    sets, size = [], 0
        if sets:
            yield _repeated(sets)

    rows = (
        docs.select("text").mapInArrow(count, "h bigint, documents bigint")
        .groupBy("h").agg(F.sum("documents").alias("count")).filter(F.col("count") >= _FREQUENT_FROM)
        .orderBy(F.desc("count"), "h").limit(MOST_FREQUENT).collect()
    )
    hashes = np.array([r["h"] for r in rows], dtype=np.int64).view(np.uint64)
    counts = np.array([r["count"] for r in rows], dtype=np.int64)
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def _digest(found: np.ndarray) -> int:
    """Digest of a set of n-grams."""
    return int(mixed(found * np.uint64(0x2545F4914F6CDD1D) + np.uint64(len(found))).sum().view(np.int64))


def _weights(found: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Place of n-grams in the global order before their hash: 0 if rare, else
    their count."""
    listed, counts = frequent
    if not len(listed):
        return np.zeros(len(found), dtype=np.int64)
    at = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
    return np.where(listed[at] == found, counts[at], 0)


def _outline(text: Column | str, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> Column:
    """Size and digest of a text's set, and its first n-grams in the global
    order: as many as two similar sets cannot both lack."""

    @F.arrow_udf("struct<n: bigint, digest: bigint, first: array<bigint>>")
    def outline(texts: pa.Array) -> pa.Array:
        sizes, digests, firsts = [], [], []
        for text in texts.to_pylist():
            found = shingles(text, words)
            n = len(found)
            needed = n - -(-percent * n // 100) + 1 if n else 0
            sizes.append(n)
            digests.append(_digest(found))
            firsts.append(found[np.lexsort((found, _weights(found, frequent)))[:needed]])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), list_array(firsts)],
            names=["n", "digest", "first"],
        )

    return outline(text)


def _small(ids: DataFrame) -> DataFrame:
    """Ids to be broadcast if a count proves them few, else as they are."""
    return F.broadcast(ids) if fits_broadcast(ids, 1_000_000) else ids


def _once(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each of ``keys``.  Only rows marked ``repeated`` can occur
    again, so only they are shuffled."""
    return rows.filter("NOT repeated").unionByName(rows.filter("repeated").dropDuplicates(keys)).drop("repeated")


def _fragments(docs: DataFrame, sets: DataFrame, words: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The n-gram sets in ``sets`` (``id``, ``first_id``, ``repeated``), each cut
    once into fragments of the global order: ``id``, ``fragment``, ``part``.
    Rare n-grams are cut by hash; the frequent ones are the last fragment."""
    edges = np.arange(1, FRAGMENTS - 1, dtype=np.uint64) * np.uint64((1 << 64) // (FRAGMENTS - 1))

    @F.arrow_udf("array<array<bigint>>")
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        parts, ends = [], [0]
        for text, digest in zip(texts.to_pylist(), digests.to_pylist()):
            found = shingles(text, words)
            # Another text of the same id has another set.
            if _digest(found) == digest:
                is_rare = _weights(found, frequent) == 0
                rare = found[is_rare]
                parts += [*np.split(rare, np.searchsorted(rare, edges)), found[~is_rare]]
            ends.append(len(parts))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), list_array(parts))

    texts = docs.withColumnRenamed("id", "first_id").join(_small(sets), "first_id")
    cuts = texts.select("id", "repeated", F.posexplode(cut("text", "id")).alias("fragment", "part"))
    return _once(cuts, ["id", "fragment"])


def _overlap(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs with what their sets have in these fragments: partial
    overlaps, summed, and the sizes of the parts compared."""
    left = fragments.select(F.col("id").alias("a"), "fragment", F.col("part").alias("part_a"))
    right = fragments.select(F.col("id").alias("b"), "fragment", F.col("part").alias("part_b"))
    return pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        *pairs.columns, F.size(F.array_intersect("part_a", "part_b")).alias("common"),
        F.size("part_a").alias("size_a"), F.size("part_b").alias("size_b"),
    ).groupBy(*pairs.columns).agg(*[F.sum(c).alias(c) for c in ("common", "size_a", "size_b")])


def _links(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b`` with sizes ``na``, ``nb``) that are similar.

    The first fragment alone rules out most pairs: even if all others were
    equal, the overlap would be too small.
    """
    enough = f"(100 + {percent}) * {{}} >= {percent} * (na + nb)"
    first = _overlap(pairs, fragments.filter("fragment = 0"))
    open_pairs = staged(
        first.filter(enough.format("(common + least(na - size_a, nb - size_b))"))
        .select("a", "b", "na", "nb", F.col("common").alias("so_far")), "open-pairs",
    )
    ends = open_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    rest = fragments.filter("fragment > 0").join(_small(ends), "id", "left_semi")
    links = staged(_overlap(open_pairs, rest).filter(enough.format("(so_far + common)")).select("a", "b"), "links")
    discard(open_pairs)
    return links


def link_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (smallest id reachable by
    links, itself included) for every row.

    Two documents link if 100 times the size of the intersection of their
    n-gram sets is at least ``percent`` times the size of the union.  Null and
    empty texts link with nothing.  Rows that share an id are taken as linked.
    A row without an id is its own group, with a null component.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    frequent = _frequent(docs, shingle_words)
    outlines = staged(
        docs.select("id", _outline("text", shingle_words, percent, frequent).alias("o")).select("id", "o.*"),
        "outlines",
    )
    known = outlines.filter("id IS NOT NULL AND n > 0")
    sets = staged(
        known.groupBy("n", "digest", "id").agg((F.count(F.lit(1)) > 1).alias("repeated"))
        .groupBy("n", "digest").agg(F.min(F.struct("id", "repeated")).alias("f"))
        .select("n", "digest", F.col("f.id").alias("first_id"), "f.repeated"), "shingle-sets",
    )
    firsts = _once(outlines.join(_small(sets.withColumnRenamed("first_id", "id")), ["id", "n", "digest"]), ["n", "digest"])

    # The changing columns stand together, as shuffled rows compress better so.
    keys = firsts.select(F.col("digest").alias("id"), "n", F.posexplode("first").alias("k", "h")).select("id", "n", "h", "k")
    met = staged(
        keys.groupBy("h").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1").select("h"), "met-shingles"
    )
    shared = staged(keys.join(met, "h"), "shared-shingles")
    # The n-grams are not needed again, and are most of the table.
    rows = staged(outlines.drop("first"), "outlines")
    known = rows.filter("id IS NOT NULL AND n > 0")
    discard(outlines, met)
    own = shared.groupBy("id", "n").agg((F.first("n") * (100 - percent) / 100 - F.count(F.lit(1))).alias("own"))
    ranked = staged(shared.join(own.select("id", "own"), "id"), "ranked-shingles")
    discard(shared)

    groups = sets.select(F.col("digest").alias("node"), F.col("digest").alias("component")).limit(0)
    compared, cuts = groups.select(F.col("node").alias("a"), F.col("component").alias("b")), []
    # Different texts of one id are linked from the start.
    several = known.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a < b")
    links = staged(known.join(several.select("id", "a"), "id").select("a", F.col("digest").alias("b")).distinct(), "links")
    for most in ROUNDS:
        members = ranked.join(groups, F.col("id") == F.col("node"), "left").select(
            "h", "id", "n", "k", "own", F.coalesce("component", "id").alias("component")
        )
        mixed_keys = members.groupBy("h").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least_n")
        ).filter("low < high").select("h", "least_n")
        # Drops a document from an n-gram where what follows it is too little
        # for even the smallest document there, before any pairs are formed.
        members = staged(
            members.join(mixed_keys, "h").filter(f"(100 + {percent}) * (n - k) >= {percent} * (n + least_n)")
            .drop("least_n"), "open-shingles",
        )
        chosen = members
        if most:
            rank = Window.partitionBy("h").orderBy("own", "id")
            chosen = members.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= most).drop("rank")
        others = members.select("h", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "k", "component")])
        pairs = (
            chosen.join(others, "h")
            .filter("component <> other_component")
            # What follows the first common n-gram must suffice for the overlap.
            .filter(f"(100 + {percent}) * least(n - k, other_n - other_k) >= {percent} * (n + other_n)")
            .select(
                F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"),
                F.when(F.col("id") < F.col("other_id"), F.col("n")).otherwise(F.col("other_n")).alias("na"),
                F.when(F.col("id") < F.col("other_id"), F.col("other_n")).otherwise(F.col("n")).alias("nb"),
            ).distinct()
        )
        pairs = staged(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        discard(members)
        # Sets compared in an earlier round have their fragments already.
        ends, done = (p.select(F.explode(F.array("a", "b")).alias("id")).distinct() for p in (pairs, compared))
        new = ends.join(done, "id", "left_anti").join(sets.select(F.col("digest").alias("id"), "first_id", "repeated"), "id")
        new = staged(new, "sets-to-cut")
        cuts.append(staged(_fragments(docs, new, shingle_words, frequent), "fragments"))
        discard(new)
        compared = compared.unionByName(pairs.select("a", "b"))
        links = links.unionByName(_links(pairs, reduce(DataFrame.unionByName, cuts), percent))
        groups = staged(connected_components(links), "groups")
    discard(ranked, *cuts)

    rooted = sets.join(groups, F.col("digest") == F.col("node"), "left").select(
        "n", "digest", "first_id", F.coalesce("component", "digest").alias("root")
    )
    names = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "group-names")
    # Broadcast where it fits: a large group has one root.
    classes = rooted.join(_small(names), "root").select("n", "digest", "component")
    joined = rows.join(classes, ["n", "digest"], "left")
    return joined.select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
    )


def keep_one_of_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """The document with the smallest id of each group; rows without an id
    and texts without words all stay."""
    linked = link_similar(docs, id_column, text_column, shingle_words, percent)
    name = free_name(docs, "gone")
    gone = linked.filter("id <> component").select(F.col("id").alias(name)).distinct()
    return docs.join(gone, F.col(f"`{id_column}`") == F.col(name), "left_anti")
