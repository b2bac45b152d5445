"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Texts become sets of five-word shingles.  Equal sets fall into one class, so exact
   copies cost nothing from here on.
2. Each class has a MinHash signature.  Two classes of similarity 0.75 agree in about
   three quarters of its coordinates.  A class is posted under its coordinate-value pairs,
   rarest first, and gathered only by as many as guarantee that two classes with the required
   number of agreements meet at least once (prefix filter).  Common values, which stem
   from passages that many texts share, come last and are mostly skipped.  Classes that
   share too few values with others to reach the required number drop out here.
3. The classes of a posting list gather round a hub, the one with most copies.  Lists with
   the same hub merge into one group, which is dealt out in blocks.  Each block is compared
   with itself and with the hub: agreements are counted first, and what reaches the match
   threshold is confirmed on the full shingle sets.  Only a spanning forest of the links
   leaves the task.
4. Groups of more than one block may hide links between their blocks.  Where such a group
   holds classes that are not connected to its hub, its classes are posted under their
   rarest shingles, by as many as two similar sets must share one of.  Only classes that
   meet there and are not yet connected are compared, again in blocks.  Texts that merely
   share a long passage differ in their rarest shingles and never meet.

No group has to fit into one task, and no step pairs up a group's members because of a
passage they share, unless it makes up three quarters of their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.components import connected_components
from hostlens.llm.shingles import mixed, shingle_sets, word_hashes
from hostlens.llm.tables import maybe_in, read_table, staged

WORDS = 5
PERCENT = 75
COORDINATES = 32
MATCHES = 13
"""Of 32 coordinates, classes of similarity 0.75 agree in fewer than 13 about once in 100,000 pairs."""
BLOCK = 128
COMMON_SLOTS = 1 << 20
_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least of each row's rehashed shingles, for every coordinate; rows must not be empty."""
    out = np.empty((len(bounds) - 1, COORDINATES), np.uint64)
    for k, seed in enumerate(_SEEDS):
        # whole 64-bit minima: shorter ones would agree by chance in a large corpus
        out[:, k] = np.minimum.reduceat((hashes ^ seed) * np.uint64(0xD6E8FEB86659FD93), bounds[:-1])
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n_shingles, two hashes of the set, signature)."""
    for batch in batches:
        ids = batch.column(0)
        for first, words, bounds in word_hashes(batch.column(1)):
            hashes, at = shingle_sets(words, bounds, WORDS)
            counts = np.diff(at)
            full = np.flatnonzero(counts)
            sums = np.zeros((2, len(counts)), np.uint64)
            signatures = np.full(len(counts), None, object)
            if len(full):
                starts = at[:-1][full]
                sums[0, full] = np.add.reduceat(hashes, starts)
                sums[1, full] = np.add.reduceat(mixed(hashes), starts)
                signed = _signatures(hashes, np.append(starts, len(hashes)))
                signatures[full] = [row.tobytes() for row in signed]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(counts)), pa.array(counts, pa.int64()),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set1", "set2", "signature"])


def _frequencies(common: dict[int, int], slots: int) -> Callable[[np.ndarray], np.ndarray]:
    """How often values occur, by their slot; 0 for all but the common ones."""
    heavy = np.array(sorted(common), np.int64)
    weight = np.array([common[x] for x in heavy], np.int64)

    def frequency(values: np.ndarray) -> np.ndarray:
        if not len(heavy):
            return np.zeros(values.shape, np.int64)
        slot = (values % np.uint64(slots)).astype(np.int64)
        at = np.minimum(np.searchsorted(heavy, slot), len(heavy) - 1)
        return np.where(heavy[at] == slot, weight[at], 0)
    return frequency


def _post(common: dict[int, int], slots: int):
    """Post each class under its coordinate-value pairs; the rarest ones lead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = _frequencies(common, slots)
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = _tokens(batch.column("signature"))
            order = np.lexsort((tokens, frequency(tokens)), axis=1)
            repeat = np.repeat(np.arange(batch.num_rows), COORDINATES)
            lead = np.tile(np.arange(COORDINATES) <= COORDINATES - MATCHES, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(tokens, order, 1).ravel().view(np.int64)),
                 batch.column("class").take(pa.array(repeat)), pa.array(lead)], ["token", "class", "lead"])
    return run


def _tokens(signatures: pa.Array) -> np.ndarray:
    """One number for each coordinate and its value."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64).reshape(-1, COORDINATES)
    return mixed(values + _SEEDS)


def _hashes(sets: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sets.to_pylist()), np.uint64)


def _post_rarest(common: dict[int, int], slots: int):
    """Post each class under its rarest shingles.

    Of two similar sets, the longer one shares at least ``PERCENT`` of its shingles and the
    shorter one more, so both hold their rarest common shingle within these beginnings.
    ``short`` marks the beginning that is enough for the shorter set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = _frequencies(common, slots)
        for batch in batches:
            posted, marks = [np.empty(0, np.uint64)], [np.empty(0, bool)]
            for row in batch.column("shingles"):
                hashes = np.frombuffer(row.as_py(), np.uint64)
                n = len(hashes)
                lead = n + 1 + (-PERCENT * n // 100)
                posted.append(hashes[np.lexsort((hashes, frequency(hashes)))[:lead]])
                marks.append(np.arange(lead) <= n + (-2 * PERCENT * n // (100 + PERCENT)))
            repeat = pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in posted[1:]]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(posted).view(np.int64)), batch.column("class").take(repeat),
                 batch.column("part").take(repeat), pa.array(np.concatenate(marks))],
                ["token", "class", "part", "short"])
    return run


def _count_slots(slots: int, values: Callable[[pa.Array], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.int64)
        for batch in batches:
            if batch.num_rows:
                found = (values(batch.column(0)).ravel() % np.uint64(slots)).astype(np.int64)
                counts += np.bincount(found, minlength=slots)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])
    return run


def _common_slots(column: DataFrame, values: Callable[[pa.Array], np.ndarray]) -> dict[int, int]:
    """How often the commonest values occur, by slot: at most 65,536 entries at any input size."""
    counts = column.mapInArrow(_count_slots(COMMON_SLOTS, values), "slot long, n long") \
        .groupBy("slot").agg(F.sum("n").alias("n"))
    rows = counts.where("n >= 64").orderBy(F.desc("n"), "slot").limit(1 << 16).collect()
    return {r["slot"]: r["n"] for r in rows}


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, bounds in word_hashes(batch.column(1)):
            hashes, at = shingle_sets(words, bounds, WORDS)
            sets = [hashes[at[i]:at[i + 1]].tobytes() for i in range(len(at) - 1)]
            sums = [int(hashes[at[i]:at[i + 1]].sum(dtype=np.uint64).view(np.int64)) for i in range(len(sets))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array(sums, pa.int64()),
                 pa.array(sets, pa.binary())], ["class", "set1", "shingles"])


def _roots(n: int, links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The links that join two parts not yet connected: a spanning forest."""
    parent, forest = list(range(n)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        if (ra := root(a)) != (rb := root(b)):
            parent[rb] = ra
            forest.append((a, b))
    return forest


def _compare(table: pa.Table) -> pa.Table:
    """Links within one block: rows with ``ask`` are compared with all rows of other parts."""
    ids, part = table["class"].to_numpy(), table["part"].to_numpy()
    asking = np.flatnonzero(table["ask"].to_numpy(zero_copy_only=False))
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64) \
        .reshape(-1, COORDINATES)
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])

    def links() -> Iterator[tuple[int, int]]:
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        for a in asking:
            agree = (signatures == signatures[a]).sum(1) >= MATCHES
            agree &= (part != part[a]) & (ids != ids[a])
            if not agree.any():
                continue
            low, high = np.searchsorted(every, sets[a], "left"), np.searchsorted(every, sets[a], "right")
            hits = high - low
            at = np.repeat(low - np.append(0, np.cumsum(hits)[:-1]), hits) + np.arange(hits.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            union = sizes[a] + sizes - shared
            for b in np.flatnonzero(agree & (100 * shared >= PERCENT * union)):
                yield int(a), int(b)

    forest = _roots(len(ids), links()) if len(ids) > 1 else []
    return pa.table({"a": pa.array([int(ids[a]) for a, _ in forest], pa.int64()),
                     "b": pa.array([int(ids[b]) for _, b in forest], pa.int64())})


def _links(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compare the members of each block: columns ``keys``, class, part, ask, signature, shingles."""
    return members.groupBy(*keys).applyInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of 0.75 or more.

    ``docs`` needs ``doc_id`` (long, not null) and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links.  Texts without words (null, empty or blank) have no shingles and link to nothing.
    Rows that share a ``doc_id`` but not their text are grouped by text.  An empty table
    gives an empty result.
    """
    described = staged(docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, set1 long, set2 long, signature binary"),
        "near-described")
    key = ["set1", "set2", "n_shingles"]
    classes = staged(described.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("class"), F.count(F.lit(1)).alias("copies"),
        F.first("signature").alias("signature")), "near-classes")

    postings = staged(classes.select("class", "signature").mapInArrow(
        _post(_common_slots(classes.select("signature"), _tokens), COMMON_SLOTS), "token long, class long, lead boolean"), "near-postings")
    shared = staged(postings.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("token"), "near-shared")
    held = staged(maybe_in(postings, F.col("token"), shared, F.col("token"), 1 << 20)
                  .join(shared, "token", "left_semi"), "near-held")
    # a class that shares too few of its values with any other class links to none
    likely = held.groupBy("class").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MATCHES).select("class")
    likely = staged(classes.select("class", "copies").join(likely, "class"), "near-likely")
    leads = staged(held.where("lead").select("token", "class").join(likely, "class"), "near-leads")
    hubs = staged(leads.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("copies", (-F.col("class")).alias("class"))).alias("hub"))
        .where("n > 1").select("token", (-F.col("hub.class")).alias("hub")), "near-hubs")
    members = staged(leads.join(hubs, "token").select("hub", "class").distinct(), "near-members")
    sizes = staged(members.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")),
                   "near-sizes")
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("block")
    members = staged(members.join(sizes, "hub").select("hub", "class", "blocks", block), "near-blocks")

    # each set carries its few places along, so it is shuffled once to its blocks; hubs follow below
    place = F.when((F.col("class") != F.col("hub")) | (F.col("blocks") == 1), F.struct("hub", "block"))
    places = members.groupBy("class").agg(F.collect_list(place).alias("places"))
    wanted = staged(maybe_in(classes.select("class", "set1", "signature"), F.col("class"), members, F.col("class"),
                             1 << 20).join(places, "class"), "near-wanted")
    sets = maybe_in(docs.select("doc_id", "text"), F.col("doc_id"), wanted, F.col("class"), 1 << 20) \
        .mapInArrow(_shingles, "class long, set1 long, shingles binary")
    # rows that share a doc_id may differ in text: the set must be that of the class
    sets = staged(sets.join(wanted, ["class", "set1"]).dropDuplicates(["class", "set1"])
                  .select("class", "signature", "shingles", "places"), "near-sets")

    placed = sets.select("class", "signature", "shingles", F.inline("places"))
    sets = sets.drop("places")
    hub_rows = sizes.where("blocks > 1").select(
        F.col("hub").alias("class"), "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    hub_sets = maybe_in(sets, F.col("class"), hub_rows, F.col("class")).join(hub_rows, "class")
    first = placed.unionByName(hub_sets).withColumns({"part": F.col("class"), "ask": F.lit(True)})
    links = staged(_links(first, ["hub", "block"]), "near-links")
    links = links.union(_late_links(members.where("blocks > 1"), links, sets))
    found = staged(connected_components(links), "near-components")

    # only classes with copies or links have documents that move to another id
    moved = staged(classes.join(found, classes["class"] == found["node"], "left").where(
        "copies > 1 or component is not null").select(
            *key, F.coalesce("component", "class").alias("component_id")), "near-moved")
    return described.select("doc_id", *key).join(moved, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _late_links(members: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the blocks of large groups, for classes that share a rare shingle."""
    if members.isEmpty():
        return links.limit(0)
    found = staged(connected_components(links), "near-components")
    part = F.coalesce(F.col("component"), F.col("class")).alias("part")
    members = members.join(found, members["class"] == found["node"], "left").select("hub", "class", part)
    hub_parts = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_part"))
    members = staged(members.join(hub_parts, "hub", "left").withColumn(
        "apart", F.col("part") != F.coalesce("hub_part", "hub")), "near-parts")
    unsettled = members.where("apart").select("hub").distinct()
    late = staged(members.join(unsettled, "hub", "left_semi").select("class", "part").distinct(), "near-late")
    if late.isEmpty():
        return links.limit(0)
    sets = staged(maybe_in(sets, F.col("class"), late, F.col("class")).join(late, "class"), "near-late-sets")

    common = _common_slots(sets.select("shingles"), _hashes)
    posted = staged(sets.select("class", "part", "shingles").mapInArrow(
        _post_rarest(common, COMMON_SLOTS), "token long, class long, part long, short boolean"), "near-rarest")
    # what hangs together already, or holds no set short enough, needs no comparison
    hubs = staged(posted.groupBy("token").agg(
        F.min("class").alias("hub"), F.min("part").alias("low"), F.max("part").alias("high"),
        F.max("short").alias("short")).where("low < high and short").select("token", "hub"), "near-rare-hubs")
    members = staged(posted.join(hubs, "token").groupBy("hub", "class").agg(
        F.first("part").alias("part"), F.max("short").alias("short")), "near-rare-members")

    # every missing link has a shorter end, and an end outside the largest part: the fewer of them ask
    parts = members.groupBy("hub", "part").agg(F.count(F.lit(1)).alias("n"), F.count_if("short").alias("shorts"))
    rows = parts.groupBy("hub").agg(F.sum("n").alias("n"), F.sum("shorts").alias("shorts"),
                                    F.max(F.struct("n", "part")).alias("main"))
    others = F.col("n") - F.col("main.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    rows = staged(rows.select("hub", F.col("main.part").alias("main"), (F.col("shorts") < others).alias("by_short"),
                              blocks(F.col("n")).alias("blocks"),
                              blocks(F.least("shorts", others)).alias("askers")), "near-askers")
    members = members.join(rows, "hub").withColumn(
        "ask", F.when(F.col("by_short"), F.col("short")).otherwise(F.col("part") != F.col("main")))
    slot = lambda seed, n: F.pmod(F.xxhash64("class", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = members.select("hub", "class", "part", F.lit(False).alias("ask"),
                           slot(0, "blocks").alias("block"), every("askers").alias("asker"))
    askers = members.where("ask").select("hub", "class", "part", "ask",
                                         every("blocks").alias("block"), slot(1, "askers").alias("asker"))
    both = asked.union(askers).groupBy("hub", "block", "asker", "class").agg(
        F.first("part").alias("part"), F.max("ask").alias("ask"))
    return staged(_links(both.join(sets.drop("part"), "class"), ["hub", "block", "asker"]), "near-links")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: shingles, the smallest id of its group, and whether it is that document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
