"""Join documents whose word shingles overlap, by grouped prefixes.

Sets are sorted by one order of all shingles, common ones last. Two sets can only be similar
enough if the first members of each, their prefixes, share some shingles: prefixes are a
twentieth of the set longer than needed for one, so similar sets share that many more, which
sets with only a passage in common do not. Documents with equal prefixes and sizes form one
group that enters the search once; groups that meet are expanded to their members, whose whole
sets are compared.

A family of near copies meets at hundreds of shingles, so its pairs are not all compared:
sets already linked through others are left out. Each shingle first compares a few of its sets
with all others, again with other ones as long as that links many; what is not linked after that
is compared in full. Each set carries a bit per slot of its hashes, on for an odd number of
members: sets that differ in more bits than similar ones can differ in members are told apart
where they meet, before any pair is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.llm.components import components
from tunelens.llm.texts import discard, free_worker, keyed_texts, split_words, stored, text_lots

#: Bytes of text whose words a task holds at once.
_TEXT_AT_ONCE = 1 << 20
_SLOT_BITS = 20
_SEGMENTS = 64
_FACTORS = np.random.default_rng(5).integers(1, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = [f"bits_{place}" for place in range(8)]
_MORE_SHARED = 20
_BROADCAST_KEYS = 1_000_000
_HEADS = 4
#: Heads are chosen anew while a round links more than one in so many sets.
_WORTH_A_ROUND = 20


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The hashes of each text's runs of ``width`` words, repeats kept.

    Words are free of ASCII white space, A-Z lower-cased. A text with fewer words gives one
    hash of all of them, one without words none.
    """
    flat, sizes = split_words(texts)
    words = flat.dictionary_encode()
    codes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object))
    stream = codes[words.indices.to_numpy(zero_copy_only=False)] if len(words) else np.empty(0, np.uint64)
    count = max(0, len(stream) - width + 1)
    runs = np.zeros(count, np.uint64)
    for place in range(width):
        runs += stream[place : place + count] * _FACTORS[place]
    runs = _mix(runs)
    hashes, start = [], 0
    for size in sizes.tolist():
        if size >= width:
            hashes.append(runs[start : start + size - width + 1])
        else:
            short = (stream[start : start + size] * _FACTORS[:size]).sum(dtype=np.uint64) + np.uint64(size)
            hashes.append(_mix(np.array([short] if size else [], np.uint64)))
        start += size
    return hashes


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _commonness(rows: DataFrame, width: int) -> np.ndarray:
    """How far each slot of the shingle hashes lies above the mean count, in powers of two.

    All shingles are counted, in a table of fixed size. It only settles which shingles come
    last in the common order, so two shingles in one slot do no harm.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        counts = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in text_lots(batches, _TEXT_AT_ONCE):
            hashes = np.concatenate(shingle_hashes(batch["text"], width))
            counts += np.bincount((hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64), minlength=len(counts))
        parts = [part.astype("<u4").tobytes() for part in np.split(np.minimum(counts, 2**32 - 1), _SEGMENTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SEGMENTS), pa.int32()), pa.array(parts)], ["segment", "counts"])

    def add(segment: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << _SLOT_BITS) // _SEGMENTS, np.int64)
        for batch in parts:
            for part in batch["counts"]:
                total += np.frombuffer(part.as_py(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array([segment[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["segment", "counts"])

    kind = "segment int, counts binary"
    parts = rows.select("text").mapInArrow(count, kind).groupBy("segment").applyInArrow(add, kind).collect()
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for row in parts:
        size = len(counts) // _SEGMENTS
        counts[row["segment"] * size : (row["segment"] + 1) * size] = np.frombuffer(row["counts"], np.int64)
    return np.log2(np.maximum(counts / max(1.0, 2 * counts.mean()), 1.0)).astype(np.uint64)


def _sets(texts: pa.Array, width: int, common: np.ndarray) -> list[np.ndarray]:
    """Each text's set, sorted by the common order: how common a shingle is, then its hash."""
    return [
        np.unique((common[(x >> np.uint64(64 - _SLOT_BITS)).view(np.int64)] << np.uint64(57)) | (x >> np.uint64(7)))
        for x in shingle_hashes(texts, width)
    ]


def _identity(values: np.ndarray) -> int:
    """A 64-bit hash of a sorted set."""
    place = np.arange(1, len(values) + 1, dtype=np.uint64)
    return int(_mix(_mix(values + place * _FACTORS[0]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _parities(values: np.ndarray) -> np.ndarray:
    """One bit per slot of the hashes: whether an odd number of the set's members fall into it."""
    slots = 64 * len(_SKETCH)
    counts = np.bincount((values % np.uint64(slots)).view(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _profiles(rows: DataFrame, width: int, percent: int, common) -> DataFrame:
    """For each row: set size ``n``, ``node`` (the set), its parities, ``family`` (prefix and size), ``prefix``.

    A task gives a family's prefix once only, so copies do not enter the search again.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        seen: set[int] = set()
        for batch in text_lots(batches, _TEXT_AT_ONCE):
            sizes, nodes, parities, families, prefixes = [], [], [], [], []
            for values in _sets(batch["text"], width, common.value):
                n = len(values)
                prefix = values[: n - -(-percent * n // 100) + 1 + n // _MORE_SHARED]
                family = _identity(np.append(prefix, np.uint64(n))) if n else None
                sizes.append(n)
                nodes.append(_identity(values) if n else None)
                parities.append(_parities(values))
                families.append(family)
                prefixes.append(None if family is None or family in seen else prefix.view(np.int64))
                seen.add(family)
            columns = [
                batch["key"],
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                *(pa.array(column) for column in np.array(parities).reshape(-1, len(_SKETCH)).T.copy()),
                pa.array(families, pa.int64()),
                pa.array(prefixes, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "node", *_SKETCH, "family", "prefix"])

    bits = ", ".join(f"{column} long" for column in _SKETCH)
    return rows.mapInArrow(profile, f"key long, n long, node long, {bits}, family long, prefix array<long>")


def _shared_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted distinct (place, family) rows those whose place has several families.

    The first and last row of a partition stay, as their place may go on in another one.
    """
    last, kept = None, True
    for batch in batches:
        place, family = (batch[c].to_numpy() for c in ("place", "family"))
        if last is not None:
            place, family = np.append(last[0], place), np.append(last[1], family)
        new = np.append(True, (np.diff(place) != 0) | (np.diff(family) != 0))
        place, family = place[new], family[new]
        same = np.diff(place) == 0
        keep = np.append(kept, same) | np.append(same, False)
        last, kept = (place[-1:], family[-1:]), bool(keep[-1])
        keep[-1] = False
        yield pa.RecordBatch.from_arrays([pa.array(place[keep]), pa.array(family[keep])], ["place", "family"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array(last[0]), pa.array(last[1])], ["place", "family"])


def _meetings(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Where different sets meet: ``place`` (a shingle or a family), ``node``, ``n``, ``weight``.

    ``weight`` is how many shingles the sets share there: one, or for a family the prefix.
    Rows are dealt by ranges of place and family together, so a place that very many families
    share spreads over several tasks.
    """
    sets = sets.select("family", "node", "n")
    met = (
        profiles.where("prefix is not null")
        .select(F.explode("prefix").alias("place"), "family")
        .repartitionByRange("place", "family")
        .sortWithinPartitions("place", "family")
        .mapInArrow(_shared_places, "place long, family long")
    )
    families = sets.groupBy("family").agg(F.count("*").alias("members")).where("members > 1")
    within = sets.join(families, "family").select(F.xxhash64("family").alias("place"), "node", "n", "n")
    return met.join(sets, "family").select("place", "node", "n", F.lit(1).cast("long").alias("weight")).union(within)


def _may_be_similar(percent: int, parities: list[str]) -> Column:
    """Whether the sizes and ``parities`` of two sets leave room for enough overlap."""
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in parities), F.lit(0))
    sizes = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
    return sizes & ((100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("other_n")))


def _similar(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    one = members.select(F.col("node").alias("a"), F.col("members").alias("of_a"))
    other = members.select(F.col("node").alias("b"), F.col("members").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.join(one, "a").join(other, "b").where(100 * both >= percent * either).select("a", "b")


def _rows_with(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with one of ``keys``; these are broadcast if they are few enough."""
    few = keys.limit(_BROADCAST_KEYS + 1).count() <= _BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, "key", "leftsemi")


def link_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Each row's key, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of distinct ``width``-word shingles share at least
    ``percent`` of what either holds. ``component_id`` is the smallest key that links lead to.
    No link between different texts is lost; copies count as one set and are not paired.

    Keys are integers. A NULL text is empty; a document without words links with nothing.
    Repeated rows stay and link with each other. Sets and shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = keyed_texts(docs, key, text).withColumn("key", F.col("key").cast("long"))
    common = spark.sparkContext.broadcast(_commonness(rows, width))
    profiles = stored(_profiles(rows, width, percent, common))
    sets = stored(
        profiles.where("n > 0")
        .groupBy("node")
        .agg(F.min("key").alias("first"), *(F.min(c).alias(c) for c in ("n", "family", *_SKETCH)))
    )
    meetings = stored(_meetings(profiles, sets))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in text_lots(batches, _TEXT_AT_ONCE):
            found = [x for x in _sets(batch["text"], width, common.value) if len(x)]
            nodes = pa.array([_identity(x) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([nodes, pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["node", "members"])

    def link(pairs: DataFrame, links: DataFrame | None) -> DataFrame:
        """All links so far and those among the pairs of sets that met often enough."""
        pairs = stored(
            pairs.where("label != other_label")
            .groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
            .agg(F.sum("weight").alias("shared"), F.min(F.least("n", "other_n")).alias("n"))
            .where(F.col("shared") > F.floor(F.col("n") / _MORE_SHARED))
            .select("a", "b")
        )
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        keys = sets.join(wanted, "node").select(F.col("first").alias("key")).distinct()
        members = stored(_rows_with(rows, keys).mapInArrow(gather, "node long, members array<long>").dropDuplicates(["node"]))
        found = _similar(pairs, members, percent)
        together = stored(found if links is None else links.union(found))
        discard(pairs, members, *([] if links is None else [links]))
        return together

    def label(links: DataFrame) -> DataFrame:
        """Each set with the label of its component."""
        joined = components(links)
        labels = stored(sets.join(joined, "node", "left").select("node", F.coalesce("label", "node").alias("label")))
        discard(joined)
        return labels

    links, labels, left, salt = None, stored(sets.select("node", F.col("node").alias("label"))), sets.count(), 0
    carried = ("node", "n", "label")
    while True:
        labelled = meetings.join(labels, "node")
        first = [F.min(F.struct(F.xxhash64(F.lit(salt + place), "node"), *carried)) for place in range(_HEADS)]
        heads = F.array_distinct(F.array(*(F.struct(*(head[c].alias(f"other_{c}") for c in carried)) for head in first)))
        several = F.min("label") < F.max("label")
        heads = labelled.groupBy("place").agg(F.when(several, heads).alias("heads")).select("place", F.inline("heads"))
        links = link(labelled.join(heads, "place").where(_may_be_similar(percent, [])), links)
        earlier, labels = labels, label(links)
        discard(earlier)
        before, left = left, labels.select("label").distinct().count()
        salt += _HEADS
        if before - left <= before // _WORTH_A_ROUND:
            break

    carried = ("node", "n", "label", *_SKETCH)
    labelled = meetings.join(labels, "node").join(sets.select("node", *_SKETCH), "node")
    shares = labelled.groupBy("place", "label").agg(F.count("*").alias("size"))
    largest = shares.groupBy("place").agg(F.max(F.struct("size", "label"))["label"].alias("largest"))
    other = labelled.join(largest, "place").where("label != largest").select("place", *(F.col(c).alias(f"other_{c}") for c in carried))
    links = link(labelled.join(other, "place").where(_may_be_similar(percent, _SKETCH)), links)
    earlier, labels = labels, label(links)
    discard(earlier, links, meetings)

    smallest = sets.join(labels, "node").select("node", "first", "label")
    least = smallest.groupBy("label").agg(F.min("first").alias("component_id"))
    return (
        profiles.join(smallest.join(least, "label").select("node", "component_id"), "node", "left")
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each component, that with the smallest key, with all columns of ``docs``.

    Rows without a key stay, as nothing tells them apart. Of rows that share a key, the one whose
    text comes first in code-point order stays, a NULL text before all others.
    """
    linked = link_documents(docs, key, text, **options)
    firsts = linked.where(F.col(key) == F.col("component_id")).select(key).distinct()
    first = F.row_number().over(Window.partitionBy(F.col(key)).orderBy(F.col(text))) == 1
    kept = docs.join(firsts, key, "leftsemi").select(*docs.columns, first.alias("__first")).where("__first").select(docs.columns)
    return kept.union(docs.where(F.col(key).isNull()))
