"""Document fingerprints from a randomised edit embedding.

A shared random walk reads a text: at every step it either stays at its character or goes
on to the next one, as a random bit for that step and character says. The characters it
stands on spell the embedding, in which texts a few edits apart differ in few places: the
walks part at an edit and soon meet again. A fingerprint samples the embedding at random
places, so that the share of equal samples estimates the likeness of two texts.

Two walks with random bits of their own read each text, since a single one may stay apart
for long after an edit; the walk on which two texts agree best counts.

Each sample has an endless random order of places and takes the first that the walk
reached. Texts of similar length then share nearly all their places, at any length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pluvio.llm.components import components, in_large_parts

#: Samples in a fingerprint, each written as two hexadecimal digits.
SAMPLES = 128
#: Walks over a text; every WALKS-th sample belongs to the same one.
WALKS = 2
#: Steps after which the walk's random bits repeat, and classes of characters.
PERIOD, CLASSES = 4096, 256
#: Longest embedding that samples are drawn for.
LONGEST = 1 << 40


def _stays(seed: int) -> np.ndarray:
    """Steps spent on a character of each class when reached at each step of a period."""
    rng = np.random.default_rng(seed)
    leaves = rng.integers(0, 2, (CLASSES, PERIOD), dtype=np.int8).astype(bool)
    leaves[:, -1] = True
    out = np.zeros((CLASSES, 2 * PERIOD), dtype=np.int16)
    twice = np.hstack([leaves, leaves])
    wait = np.zeros(CLASSES, dtype=np.int16)
    for step in range(2 * PERIOD - 1, -1, -1):
        wait = np.where(twice[:, step], 1, wait + 1)
        out[:, step] = wait
    return np.ascontiguousarray(out[:, :PERIOD]).ravel()


def _sample_orders() -> np.ndarray:
    """A row for each sample: the places that come before all smaller ones in its random order."""
    rng = np.random.default_rng(12)
    orders = []
    for _ in range(SAMPLES):
        places = [0]
        while places[-1] < LONGEST:  # the next such place lies beyond p/u for a uniform u
            places.append(int((places[-1] + 1) / rng.uniform(1e-9, 1)))
        orders.append(np.unique(places))
    width = max(map(len, orders))
    return np.array([np.pad(x, (0, width - len(x)), mode="edge") for x in orders])


_STAYS, _ORDERS = [_stays(seed) for seed in (11, 21)], _sample_orders()
_EMPTY = np.zeros(SAMPLES, dtype=np.uint8)


def _walk(stays: np.ndarray, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The step at which the walk reaches each character; texts come longest first."""
    reached = np.zeros(len(classes), dtype=np.int64)
    at, now = starts.copy(), np.zeros(len(starts), dtype=np.int64)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for k in active.tolist():
        place, step = at[:k], now[:k]
        reached[place] = step
        step += stays[classes[place].astype(np.int64) * PERIOD + (step & (PERIOD - 1))]
        place += 1
    return reached


def fingerprint_texts(texts: list[str], piece: int = 1 << 20) -> list[str]:
    """The fingerprints of whole texts; about `piece` characters are walked at a time."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    out, i = [_EMPTY.tobytes().hex()] * len(texts), 0
    while i < len(order) and texts[order[i]]:
        j, size = i, 0
        while j < len(order) and texts[order[j]] and (j == i or size + len(texts[order[j]]) <= piece):
            size += len(texts[order[j]])
            j += 1
        chars = np.frombuffer("".join(texts[k] for k in order[i:j]).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(texts[k]) for k in order[i:j]])
        starts = np.cumsum(lengths) - lengths
        prints = np.zeros((j - i, SAMPLES), dtype=np.uint8)
        for walk, stays in enumerate(_STAYS):
            reached = _walk(stays, (chars % CLASSES).astype(np.uint8), starts, lengths)
            for k, (start, n) in enumerate(zip(starts.tolist(), lengths.tolist(), strict=True)):
                steps = reached[start : start + n]
                sampled = _places(int(steps[-1]) + 1)[walk::WALKS]
                stands = np.searchsorted(steps, sampled, side="right") - 1
                # 0 is kept for the empty text.
                prints[k, walk::WALKS] = 1 + chars[start + stands] % 255
        for k, own in zip(order[i:j], prints, strict=True):
            out[k] = own.tobytes().hex()
        i = j
    return out


def _places(length: int) -> np.ndarray:
    """Where each sample looks at an embedding of this length."""
    return _ORDERS[np.arange(SAMPLES), (_ORDERS < length).sum(axis=1) - 1]


#: Members of a band's largest class that the others are compared with before they meet all.
TYPICAL = 8


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """A text's fingerprint; null counts as empty, equal texts have equal fingerprints."""
    return pa.array(fingerprint_texts([x or "" for x in texts.to_pylist()]), pa.string())


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples on the better walk of two fingerprints, from 0 to 1."""
    return _likeness(F.unhex(left), F.unhex(right))


def _likeness(left: Column, right: Column) -> Column:
    """As likeness, for the bytes of two fingerprints."""
    # An array of one pair, so that the bytes are read once and not for every sample.
    pair = F.array(F.struct(left.alias("a"), right.alias("b")))

    def equal(p: Column) -> Column:
        def add(n: Column, i: Column) -> Column:
            return n + F.when(F.substring(p.a, i, F.lit(1)) == F.substring(p.b, i, F.lit(1)), 1).otherwise(0)

        walks = [F.sequence(F.lit(walk), F.lit(SAMPLES), F.lit(WALKS)) for walk in range(1, WALKS + 1)]
        return F.greatest(*[F.aggregate(places, F.lit(0), add) for places in walks])

    same = F.transform(pair, equal)[0]
    return same / F.lit(float(SAMPLES // WALKS))


def _alike(pairs: DataFrame, prints: DataFrame, at_least: float) -> DataFrame:
    """The pairs (`a`, `b`) of fingerprint numbers that nearly agree."""
    one, other = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("print_a")), prints.toDF("b", "print_b")
    near = _likeness(F.col("print_a"), F.col("print_b"))
    return pairs.distinct().join(one, "a").join(other, "b").where(near >= at_least).select("a", "b")


def with_classes(prints: DataFrame, bands: int = 20, width: int = 7, at_least: float = 0.8) -> DataFrame:
    """Add `class_id` to the documents: the smallest id that their near copies lead to.

    Each band is a fixed random choice of `width` samples of one walk. Documents that agree on one are
    first compared with the smallest id there, then with typical members of the band's largest
    class; those still in different classes are compared with each other, so every pair of a band is either compared or already in one
    class. `prints` needs doc_id and fingerprint, as text or as its bytes, which take half the room. Equal fingerprints are one class. Empty texts
    are classes of their own; a document without an id joins the class of an equal fingerprint.
    """
    rng = np.random.default_rng(13)
    picks = [np.sort(rng.choice(np.arange(n % WALKS, SAMPLES, WALKS), width, replace=False)) for n in range(bands)]
    keys = [F.xxhash64(F.lit(n), *[F.substring("fingerprint", int(s + 1), 1) for s in pick]) for n, pick in enumerate(picks)]
    is_text = isinstance(prints.schema["fingerprint"].dataType, StringType)
    named = prints.where("doc_id IS NOT NULL").select("doc_id", (F.unhex("fingerprint") if is_text else F.col("fingerprint")).alias("fingerprint"))
    written = named.where(F.col("fingerprint") != F.unhex(F.lit(_EMPTY.tobytes().hex())))
    distinct = written.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).select("id", "fingerprint").checkpoint()
    rows = distinct.select("id", F.explode(F.array(*keys)).alias("band"))
    heads = rows.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "head")
    rows = rows.join(heads, "band").checkpoint()
    n_rows = rows.count()
    rows = in_large_parts(rows, n_rows)
    found = _alike(rows.where("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")), distinct, at_least).checkpoint()
    before = math.inf
    while True:
        grouped = rows.join(components(found), "id", "left").select("band", "id", F.coalesce("component", "id").alias("class"))
        grouped = in_large_parts(grouped, n_rows).checkpoint()
        sizes = grouped.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("band").agg(F.max(F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes"), F.sum("n").alias("members"))
        open_rows = grouped.join(largest.where("classes > 1"), "band")
        outside = open_rows.where(F.col("class") != F.col("main.class"))
        left = outside.agg(F.sum("members")).first()[0] or 0
        # Typical members are no longer worth asking once they settle less than half of the pairs.
        if left == 0 or left > before / 2:
            break
        before = left
        # Members of a large group of copies may be unlike its smallest id, but rarely unlike all of these.
        order = [F.min(F.struct(F.xxhash64("id", F.lit(n)), "id"))["id"] for n in range(TYPICAL)]
        typical = open_rows.where(F.col("class") == F.col("main.class")).groupBy("band").agg(F.array_distinct(F.array(*order)).alias("typical"))
        asked = outside.join(typical, "band").select("id", F.explode("typical").alias("other"))
        linked = _alike(asked.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), distinct, at_least)
        found = found.unionByName(linked).checkpoint()
    # Only members outside a band's largest class are left to meet the others.
    outside = outside.select("band", F.col("id").alias("one"), F.col("class").alias("class_one"))
    meets = outside.join(open_rows, "band").where((F.col("class") != F.col("class_one")) & (F.col("id") != F.col("one")))
    rest = _alike(meets.select(F.least("one", "id").alias("a"), F.greatest("one", "id").alias("b")), distinct, at_least)
    classes = distinct.join(components(found.unionByName(rest)), "id", "left")
    known = F.lower(F.hex("fingerprint")) if is_text else F.col("fingerprint")
    classes = classes.select(known.alias("fingerprint"), F.coalesce("component", "id").alias("class_id"))
    return prints.join(classes, "fingerprint", "left").select(*[prints[c] for c in prints.columns], F.coalesce("class_id", "doc_id").alias("class_id"))


def in_id_order(docs: DataFrame, parts: int | None = None) -> tuple[DataFrame, WindowSpec]:
    """Deal documents out by ranges of doc_id so that a window finds each one's successor.

    Adds `id_range` and `is_next`. Besides its own rows a range ends with a copy of the next
    range's first row, marked `is_next`; after the last range comes the first. Use `lead` over
    the returned window, then drop the marked rows. Null ids come first.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [n / parts for n in range(1, parts)] or [0.5], 10 * parts)).first()[0] or []
    cuts = sorted(set(cuts)) or [0]
    by_range = Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="id_as_double", outputCol="id_range")
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308))
    rows = by_range.transform(docs.withColumn("id_as_double", key)).drop("id_as_double")
    # One id for each range.
    firsts = [(r.id_range, r.first) for r in rows.groupBy("id_range").agg(F.min("doc_id").alias("first")).orderBy("id_range").collect()]
    after = [(firsts[n - 1][0], first) for n, (_, first) in enumerate(firsts)]
    heads = spark.createDataFrame(after, "range_before double, first_id long")
    copies = docs.join(F.broadcast(heads), F.col("doc_id") == F.col("first_id"))
    copies = copies.select(*[docs[c] for c in docs.columns], F.col("range_before").alias("id_range"), F.lit(True).alias("is_next"))
    every = rows.withColumn("is_next", F.lit(False)).unionByName(copies)
    return every, Window.partitionBy("id_range").orderBy("is_next", "doc_id")
