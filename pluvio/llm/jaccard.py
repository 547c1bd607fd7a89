"""Groups of near copies by an exact n-gram Jaccard join.

Documents and their word n-grams form a sparse incidence matrix; two documents overlap by
the entry of its product with its own transpose. Only entries that can reach the
similarity are computed:

1. Two similar sets share an n-gram among the rarest fifth of each. Those columns name the
   candidates. Rarity comes from a count table of fixed size over all documents.
2. Candidates are multiplied block by block of n-grams and their overlaps added up. Pairs
   whose sizes alone rule them out are never multiplied.
3. Only connections matter, so a column's documents first meet one of them, its pivot. Then only
   members of different groups still meet, in the columns they share and where their sizes
   allow a link. No link between groups is lost, and a large group never meets itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.llm.rowids import with_row_ids
from pluvio.llm.sketch import bitmap, has_bit
from pluvio.llm.wordhash import mix, per_text, run_hashes, slices, text_bytes, word_bounds, word_hashes

#: Words in an n-gram, and the least similarity of a link in hundredths.
N, PERCENT = 5, 80
#: Slots of the table that counts n-grams, and the parts it is summed in.
COUNTERS, PARTS = 1 << 22, 64
#: N-grams of a document that are multiplied at a time, about.
BLOCK = 50_000


def _shingles(texts: pa.Array, n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams as 48-bit hashes, and the text each belongs to."""
    raw, at = text_bytes(texts)
    starts, ends, first = word_bounds(raw, at)
    words, counts = word_hashes(raw, starts, ends, fold=True), np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    grams = run_hashes(words, n)
    whole = np.flatnonzero(np.arange(len(grams)) + n <= first[text_of[: len(grams)] + 1])
    hashes, text = [grams[whole]], [text_of[whole]]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        hashes.append(run_hashes(words, k, salt=k)[first[short]])
        text.append(short)
    return np.concatenate(hashes) >> np.uint64(16), np.concatenate(text)


def shingle_sets(texts: pa.Array, n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as 48-bit hashes, and the text each belongs to, in order.

    A text of fewer than n words has its whole word sequence as its only one.
    """
    hashes, text = _shingles(texts, n)
    both = np.sort(text.astype(np.uint64) << np.uint64(48) | hashes)
    new = np.ones(len(both), dtype=bool)
    new[1:] = both[1:] != both[:-1]
    both = both[new]
    return both & np.uint64((1 << 48) - 1), (both >> np.uint64(48)).astype(np.int64)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How common n-grams are over all documents: a rough logarithm per slot of a hash table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch["text"]):
                table += np.bincount((_shingles(texts)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = [zlib.compress(x.tobytes(), 1) for x in np.split(table, PARTS)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // PARTS, dtype=np.int64)
        for batch in rows:
            for counts in batch["counts"]:
                total += np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.int64)
        level = np.round(1.5 * np.log2(1 + total)).clip(max=63).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([level.tobytes()], pa.binary())})

    summed = docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, levels binary")
    return np.concatenate([np.frombuffer(row.levels, dtype=np.uint8) for row in sorted(summed.collect())])


def _set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 for an empty one."""
    sums = np.concatenate([[0], np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)), dtype=np.uint64)]).astype(np.uint64)
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0)


def _column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def document_sets(docs: DataFrame) -> DataFrame:
    """Each document's `n_shingles` and `set_key`, equal for equal sets."""

    def rows(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        hashes, text = shingle_sets(texts)
        sizes = np.bincount(text, minlength=len(texts))
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes), _column(_set_keys(hashes, sizes))], ["doc_id", "n_shingles", "set_key"])

    return per_text(docs, rows, "doc_id long, n_shingles long, set_key long")


def rare_grams(docs: DataFrame, levels: np.ndarray, percent: int, wanted: np.ndarray | None = None) -> DataFrame:
    """The columns that name candidates: (`gram`, `set_key`) for the rarest n-grams of each set.

    Any similar set shares at least one of them. With `wanted`, a bitmap, only those it has,
    and `place`, how many rarer n-grams the set has.
    """
    spark = docs.sparkSession.sparkContext
    shared = spark.broadcast(levels)

    def rows(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        hashes, text = shingle_sets(texts)
        sizes = np.bincount(text, minlength=len(texts))
        keys = _set_keys(hashes, sizes)
        once = np.zeros(len(texts), dtype=bool)
        once[np.unique(keys, return_index=True)[1]] = True  # equal sets are one row of the matrix
        hashes, text = hashes[once[text]], text[once[text]]
        level = shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
        order = np.argsort(text.astype(np.uint64) << np.uint64(48) | level << np.uint64(42) | hashes >> np.uint64(6))
        hashes, text = hashes[order], text[order]
        kept = np.where(once, sizes, 0)
        place = np.arange(len(text)) - np.repeat(np.cumsum(kept) - kept, kept)
        rare = place <= sizes[text] - -(-percent * sizes[text] // 100)
        hashes, text, place = hashes[rare], text[rare], place[rare]
        if wanted is None:
            return pa.RecordBatch.from_arrays([_column(hashes), _column(keys[text])], ["gram", "set_key"])
        there = has_bit(wanted.value, hashes)
        columns = [_column(hashes[there]), _column(keys[text[there]]), _column(place[there])]
        return pa.RecordBatch.from_arrays(columns, ["gram", "set_key", "place"])

    return per_text(docs, rows, "gram long, set_key long" + (", place long" if wanted is not None else ""))


def set_blocks(docs: DataFrame, members: DataFrame, blocks: int) -> DataFrame:
    """The whole sets of the documents in `members`: (`id`, `block`, `grams`)."""
    chosen = bitmap(members, "id")

    def rows(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        there = pa.array(has_bit(chosen.value, ids.to_numpy(zero_copy_only=False)))
        ids = ids.filter(there)
        hashes, text = shingle_sets(texts.filter(there))
        block = (hashes >> np.uint64(24)) % np.uint64(blocks)
        if blocks > 1:
            order = np.lexsort((block, text))
            hashes, text, block = hashes[order], text[order], block[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (block[1:] != block[:-1])
        heads = np.flatnonzero(new)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[heads, len(text)].astype(np.int32)), _column(hashes))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(text[heads])), pa.array(block[heads].astype(np.int32)), lists], ["id", "block", "grams"])

    return per_text(docs, rows, "id long, block int, grams array<long>")


def _can_link(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes allow a link, if `place` n-grams of each set are surely not shared."""
    most = F.least(a.size - a.place, b.size - b.place)
    return (100 + percent) * most >= percent * (a.size + b.size)


def links(docs: DataFrame, pairs: DataFrame, blocks: int, percent: int = PERCENT) -> DataFrame:
    """The pairs (`a`, `b`, sizes `size_a`, `size_b`) whose sets are similar.

    A pair's overlap is the sum of its overlaps in each block of n-grams.
    """
    left = set_blocks(docs, pairs.select(F.col("a").alias("id")), blocks).toDF("a", "block", "grams_a")
    right = set_blocks(docs, pairs.select(F.col("b").alias("id")), blocks).toDF("b", "block", "grams_b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    overlaps = pairs.join(left, "a").join(right, ["b", "block"]).select("a", "b", "size_a", "size_b", shared.alias("shared"))
    if blocks > 1:
        overlaps = overlaps.groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
    return overlaps.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _ordered(pairs: DataFrame, one: str, other: str, percent: int) -> DataFrame:
    """Distinct pairs with the smaller id first, without those that their sizes rule out."""
    low, high = F.least(one, other), F.greatest(one, other)  # structs of id, size and place
    return (
        pairs.where((F.col(one).id != F.col(other).id) & _can_link(F.col(one), F.col(other), percent))
        .select(low.id.alias("a"), high.id.alias("b"), low.size.alias("size_a"), high.size.alias("size_b"))
        .distinct()
    )


def _pivot_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every member of a column with the column's pivot.

    The pivot is a member with few n-grams of its own: those resemble most others.
    """
    near = F.floor(F.log2(F.col("member.place") + 1))
    heads = members.groupBy("gram").agg(F.min_by("member", F.struct(near, F.xxhash64("member.id"))).alias("pivot"))
    return _ordered(members.join(heads, "gram"), "member", "pivot", percent)


def _remaining_pairs(members: DataFrame, found: DataFrame, done: DataFrame, percent: int) -> DataFrame:
    """Pairs still to be compared: members of different groups that share a column.

    In each column only the members outside its largest group meet the others. The first
    n-gram that two sets share is a column of both, and the places there bound their overlap.
    """
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("many"))
    rows = members.join(found.join(sizes, "component"), F.col("member.id") == F.col("id"), "left").select(
        "gram", "member", F.struct(F.coalesce("many", F.lit(1)).alias("many"), F.coalesce("component", "member.id").alias("id")).alias("group")
    )
    several = rows.groupBy("gram").agg(
        F.min("group").alias("least_group"), F.max("group").alias("main"), F.min("member.size").alias("least_size")
    )
    member = F.col("member")
    rows = rows.join(several.where("least_group < main"), "gram").where(
        (100 + percent) * (member.size - member.place) >= percent * (member.size + F.col("least_size"))
    )
    outside = rows.where("group < main").select(F.col("gram").alias("column"), F.col("member").alias("one"), F.col("group").alias("group_one"))
    meets = (F.col("column") == F.col("gram")) & (F.col("group_one") < F.col("group"))
    pairs = outside.join(rows, meets & _can_link(F.col("one"), member, percent)).select("one", "member")
    return _ordered(pairs, "one", "member", percent).join(done.select("a", "b"), ["a", "b"], "left_anti")


def near_copy_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each document's `n_shingles` and `component_id`, the smallest id its links reach.

    Words are lower-cased in A-Z. Two documents link when their sets of distinct 5-word
    shingles have a Jaccard similarity of at least `percent` hundredths; documents with
    equal sets always do. Null, empty and blank texts have no shingles, link with nothing
    and form a component each. Documents without an id link like others; a component in which
    no document has one is null. Ids are expected to be unique: rows that share an id are one
    document with several sets. Other columns are ignored.
    """
    rows, nameless = with_row_ids(docs.select("doc_id", "text"))
    groups = _groups(rows.select(F.col("row_id").alias("doc_id"), "text"), percent)
    if nameless is None:
        return groups
    stand_ins = nameless.select("row_id", F.lit(True).alias("stands_in"))
    known = groups.join(stand_ins, F.col("doc_id") == F.col("row_id"), "left").select(
        F.when(F.col("stands_in").isNull(), F.col("doc_id")).alias("doc_id"), "n_shingles", "component_id"
    )
    # Components named by a stand-in take their smallest id instead.
    renamed = known.join(stand_ins, F.col("component_id") == F.col("row_id")).groupBy("row_id").agg(F.min("doc_id").alias("least_id"))
    component = F.when(F.col("row_id").isNull(), F.col("component_id")).otherwise(F.col("least_id"))
    return known.join(renamed, F.col("component_id") == F.col("row_id"), "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    """As near_copy_groups, for documents that all have an id."""
    sets = document_sets(docs).checkpoint()
    distinct = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("size"))
    longest = distinct.agg(F.max("size")).first()[0] or 0
    blocks = 1 + longest // BLOCK
    levels = gram_counts(docs)
    held = rare_grams(docs, levels, percent).groupBy("gram").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
    columns = held.where("low <> high").select("gram").checkpoint()
    members = (
        rare_grams(docs, levels, percent, bitmap(columns, "gram"))
        .join(columns, "gram")
        .distinct()
        .join(distinct, "set_key")
        .select("gram", F.struct("id", "size", "place").alias("member"))
        .checkpoint()
    )
    first = _pivot_pairs(members, percent).checkpoint()
    found = links(docs, first, blocks, percent).checkpoint()
    rest = _remaining_pairs(members, components(found), first, percent).checkpoint()
    every = components(found.unionByName(links(docs, rest, blocks, percent)))
    classes = distinct.join(every, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return sets.join(classes, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
