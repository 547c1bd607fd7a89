"""Drop template lines that recur across documents.

Lines pass through a log-template tree of fixed depth: first the number of tokens, then
the leading tokens, then the closing ones. Tokens with a digit are variable fields at any
level, and so is everything between the two ends, so that "Page 3 of 12" and "Page 4 of
12" share a template. A template is boilerplate when enough different documents hold it,
whatever stands next to it. Copies of a whole document count as one, edited or not, so
that copying alone makes no line boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that make a line's path in the tree, at each end.
DEPTH = 4
#: Different documents that must hold a template before it is dropped.
MIN_DOCUMENTS = 10
#: Random orders of word triples that tell edited copies: two hashes, each from both ends.
SKETCHES = 4


def template(line: Column, depth: int = DEPTH) -> Column:
    """The leaf of the tree that a line falls into, as a hash; null for a blank line."""
    tokens = F.trim(F.regexp_replace(line, "[ \\t\\r]+", " "))
    size = F.length(tokens) - F.length(F.replace(tokens, F.lit(" "), F.lit("")))
    masked = [
        F.regexp_replace(F.substring_index(tokens, " ", n), "[^ ]*[0-9][^ ]*", "*") for n in (depth, -depth)
    ]
    return F.when(tokens != "", F.xxhash64(size, *masked))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply `use` to a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def _sketch(line: Column) -> Column:
    """The first of a line's word triples in each of several random orders; edited copies share most."""

    def triples(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def ends(hashes: Column) -> Column:
        return F.array(F.array_min(hashes), F.array_max(hashes))

    hashes = _once(F.split(line, " "), triples)
    return _once(hashes, lambda x: F.concat(ends(x), _once(F.transform(x, lambda h: F.xxhash64(h)), ends)))


def line_templates(docs: DataFrame) -> DataFrame:
    """Per document its id, a hash of its text, and the template and sketch of each of its lines."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.transform(lines, lambda line: template(line)).alias("leaves"),
        F.transform(lines, lambda line: _sketch(line)).alias("sketches"),
    )


def recurring_templates(leaves: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The templates (`leaf`) that at least `min_documents` different documents hold.

    Copies of a text count once. So do its edited copies, which the lines that do not recur
    tell: documents whose first word triple there is the same in any order count as one, and
    so do all that have no such line.
    """
    held = leaves.select("text_hash", F.explode(F.array_distinct("leaves")).alias("leaf")).where("leaf IS NOT NULL").distinct()
    often = held.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("leaf", F.lit(True).alias("often"))
    lines = leaves.select("text_hash", F.explode(F.arrays_zip("leaves", "sketches")).alias("line")).where("line.leaves IS NOT NULL")
    lines = lines.select("text_hash", F.col("line.leaves").alias("leaf"), F.col("line.sketches").alias("sketch")).join(often, "leaf", "left")
    own = [(F.min, F.max)[n % 2](F.when(F.col("often").isNull(), F.col("sketch")[n])) for n in range(SKETCHES)]
    texts = lines.groupBy("text_hash").agg(F.collect_set(F.when(F.col("often"), F.col("leaf"))).alias("held"), F.array(*own).alias("own"))
    triples = texts.select("text_hash", "own", F.explode("held").alias("leaf")).select("text_hash", "leaf", F.posexplode("own").alias("n", "triple"))
    firsts = triples.groupBy("leaf", "n", "triple").agg(F.min("text_hash").alias("first"))
    # A document is a new one if it comes first by each of its triples.
    new = firsts.groupBy("leaf", "first").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == SKETCHES)
    return new.groupBy("leaf").agg(F.count(F.lit(1)).alias("n_documents")).where(F.col("n_documents") >= min_documents).select("leaf")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without their boilerplate lines; adds `n_lines` and `n_dropped`.

    Blank lines always stay. A null text stays null and has no lines, an empty one has one.
    A document may become empty, but its row stays. Rows with the same id and text are
    treated alike, and columns already named as the new ones are replaced.
    """
    # Written once: 40 bytes a line, read for the counts and again for the marks.
    leaves = line_templates(docs).checkpoint()
    dropped = recurring_templates(leaves, min_documents)
    marks = (
        leaves.select("doc_id", "text_hash", F.posexplode("leaves").alias("at", "leaf"))
        .join(dropped, "leaf")
        .groupBy(F.col("doc_id").alias("marked_id"), F.col("text_hash").alias("marked_hash"))
        .agg(F.collect_set("at").alias("marked_lines"))
    )
    rows = docs.join(
        marks, docs["doc_id"].eqNullSafe(F.col("marked_id")) & (F.xxhash64(docs["text"]) == F.col("marked_hash")), "left"
    )
    lines = F.split(docs["text"], "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("marked_lines", i))
    text = F.when(F.col("marked_lines").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    new = {
        "text": text,
        "n_lines": F.when(docs["text"].isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.when(F.col("marked_lines").isNull(), 0).otherwise(F.size("marked_lines")),
    }
    names = [*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns)]
    return rows.select(*[new[c].alias(c) if c in new else docs[c] for c in names])
