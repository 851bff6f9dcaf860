"""Removal of line passages that stand in several documents.

Every shortest run of whole lines with more than 50 words is matched, those that start and
those that end at each line.  A shared passage of more than 50 words consists of such runs
from its first line to its last, whatever stands around it.

Shorter passages are matched as chunks of lines.  A document is cut at places that depend
only on the lines around them: after a line whose rolling hash, over the hashes of two
lines, is larger than those of its neighbours.  So lines inserted before a passage don't
move the cuts inside it, and chunks have two lines at least and three on average.

Runs and chunks are first matched by hash and then by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.shared import bound, other_columns, stored, table

#: Lines that have more words together count as a passage wherever they start.
PASSAGE_WORDS = 50
#: Chunks with fewer words stay: brackets, blank lines and short statements recur in unrelated texts.
CHUNK_WORDS = 10


def _runs(counts: Column) -> Column:
    """Array of (start, lines) of the shortest runs of lines with more than PASSAGE_WORDS words."""

    def from_owners(owners: Column) -> Column:
        # Two words PASSAGE_WORDS apart span a run if the first starts or the second ends its line.
        def run(i: Column) -> Column:
            start, end = owners[i], owners[i + PASSAGE_WORDS]
            at_edge = ~F.get(owners, i - 1).eqNullSafe(start) | ~F.get(owners, i + PASSAGE_WORDS + 1).eqNullSafe(end)
            return F.when(at_edge, F.struct(start.alias("start"), (end - start + 1).alias("lines")))

        return F.when(F.size(owners) > PASSAGE_WORDS, F.array_distinct(F.array_compact(
            F.transform(F.sequence(F.lit(0), F.size(owners) - PASSAGE_WORDS - 1), run))))

    # The line of every word; more words than a passage needs don't change where runs end.
    owners = F.flatten(F.transform(counts, lambda n, i: F.array_repeat(i, F.least(n, F.lit(PASSAGE_WORDS + 1)))))
    return F.coalesce(bound(owners, from_owners), F.array().cast("array<struct<start:int,lines:int>>"))


def _short_chunks(marks: Column) -> Column:
    """Array of (start, lines) of the chunks with several lines and CHUNK_WORDS to PASSAGE_WORDS words."""
    rolled = F.transform(marks, lambda x, i: F.struct(
        F.xxhash64(F.get(marks, i - 1)["hash"], x["hash"]).alias("hash"), (x["words"] > PASSAGE_WORDS).alias("long")))

    def ends_chunk(m: Column, i: Column) -> Column:
        here, before, after = m[i - 1], F.get(m, i - 2), F.get(m, i)
        peak = (here["hash"] > before["hash"]) & (here["hash"] > after["hash"])
        return (i == F.size(m)) | here["long"] | F.coalesce(after["long"] | peak, F.lit(False))

    def from_ends(ends: Column) -> Column:
        return F.transform(ends, lambda end, i: bound(F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda start: F.struct(
            start.alias("start"), (end - start).alias("lines"))))

    ends = bound(rolled, lambda m: F.filter(F.sequence(F.lit(1), F.size(m)), lambda i: ends_chunk(m, i)))
    return F.filter(bound(ends, from_ends), lambda c: (c["lines"] > 1) & F.aggregate(
        F.slice(marks, c["start"] + 1, c["lines"]), F.lit(0), lambda n, x: n + x["words"]).between(CHUNK_WORDS, PASSAGE_WORDS))


def _passages(text: Column) -> Column:
    """Array of (start, lines, key) of the runs and short chunks of a text."""

    def from_marks(marks: Column) -> Column:
        return F.transform(F.concat(_short_chunks(marks), _runs(marks["words"])), lambda c: F.struct(
            c["start"].alias("start"), c["lines"].alias("lines"),
            F.xxhash64(F.slice(marks["hash"], c["start"] + 1, c["lines"])).alias("key")))

    return bound(F.transform(F.split(text, "\n"), lambda x: F.struct(
        F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))), from_marks)


def _joined(spans: Column) -> Column:
    """Sorted (start, lines) pairs with those that overlap or touch the one before made one."""

    def from_breaks(breaks: Column) -> Column:
        def span(first: Column, k: Column) -> Column:
            members = F.slice(spans, first + 1, F.coalesce(F.get(breaks, k + 1), F.size(spans)) - first)
            end = F.array_max(F.transform(members, lambda s: s["start"] + s["lines"]))
            return F.struct(spans[first]["start"].alias("start"), (end - spans[first]["start"]).alias("lines"))

        return F.transform(breaks, span)

    return bound(F.filter(F.sequence(F.lit(0), F.size(spans) - 1), lambda i: F.coalesce(
        spans[i]["start"] > F.get(spans, i - 1)["start"] + F.get(spans, i - 1)["lines"], F.lit(True))), from_breaks)


def _without(text: Column, cuts: Column) -> Column:
    """The text without the lines whose indexes ``cuts`` holds."""
    return F.array_join(bound(F.split(text, "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cuts), lambda i: lines[i])), "\n")


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every passage of lines that an earlier document, or the same one, already has.

    Returns all rows and columns with the text shortened, and ``removed_lines`` (an
    input column of that name is replaced).  The occurrence with the smallest id and
    position stays.  Passages are whole lines with more than 50 words together, and
    chunks of several lines with 10 words or more.  Rows whose every line was removed have an empty
    text; null and empty texts and rows without id don't change.  Rows that agree in id
    and text count as one document.
    """
    doc, text = F.col(id_column), F.col(text_column)
    keyed = documents.select(doc.alias("doc"), F.xxhash64(text).alias("version"), text.alias("text")).where(
        doc.isNotNull() & text.isNotNull())
    passages = stored(keyed.select("doc", "version", F.inline(_passages(F.col("text")))), "line-passages")
    repeated = (passages.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc", "version", "start")).alias("first"))
                .where("n > 1").select("key", "first"))
    shift = F.col("start") - F.col("first.start")
    same = (F.col("doc") == F.col("first.doc")) & (F.col("version") == F.col("first.version"))
    # Where a passage overlaps its own first occurrence, only the lines after that one go.
    cut = F.when(same, F.least("lines", shift)).otherwise(F.col("lines"))
    # Passages that follow each other in both documents are compared as one.
    later = stored(
        passages.join(repeated, "key").where(~same | (shift > 0))
        .select("doc", "version", F.col("first.doc").alias("from_doc"), F.col("first.version").alias("from_version"),
                shift.alias("shift"), F.struct((F.col("start") + F.col("lines") - cut).alias("start"), cut.alias("lines")).alias("span"))
        .groupBy("doc", "version", "from_doc", "from_version", "shift").agg(F.array_sort(F.collect_set("span")).alias("spans"))
        .select("doc", "version", "from_doc", "from_version", "shift", F.inline(_joined(F.col("spans"))))
        .withColumn("from_start", F.col("start") - F.col("shift")).drop("shift"), "later-passages")

    origin = ["from_doc", "from_version", "from_start"]
    firsts = later.select(*(F.col(name).alias(name.removeprefix("from_")) for name in origin), "lines").distinct()
    spans = (later.unionByName(firsts, allowMissingColumns=True).groupBy("doc", "version")
             .agg(F.collect_set(F.struct("start", "lines", *origin)).alias("spans")))

    def with_text(lines: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(
            *(s[name].alias(name) for name in ("start", "lines", *origin)),
            F.array_join(F.slice(lines, s["start"] + 1, s["lines"]), "\n").alias("passage")))

    found = stored(keyed.join(spans, ["doc", "version"])
                   .select("doc", "version", F.inline(bound(F.split("text", "\n"), with_text))), "repeated-passages")
    firsts = found.where("from_start IS NULL").select(
        F.col("doc").alias("from_doc"), F.col("version").alias("from_version"), F.col("start").alias("from_start"), "lines",
        F.col("passage").alias("first_passage")).dropDuplicates([*origin, "lines"])
    cuts = (found.join(firsts, [*origin, "lines"]).where("passage = first_passage")
            .groupBy("doc", "version").agg(F.collect_set(F.struct("start", "lines")).alias("spans"))
            .select("doc", "version", F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
                s["start"], s["start"] + s["lines"] - 1)))).alias("cuts")))
    shortened = F.when(F.col("cuts").isNull(), F.col("whole")).otherwise(_without(F.col("whole"), F.col("cuts")))
    rows = documents.select(F.struct(*other_columns(documents, text_column, "removed_lines")).alias("row"), doc.alias("doc"),
                            F.xxhash64(text).alias("version"), text.alias("whole"))
    return rows.join(cuts, ["doc", "version"], "left").select(
        "row.*", shortened.alias(text_column), F.coalesce(F.size("cuts"), F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table without passages that stand in earlier ones."""
    return remove_repeated_passages(table(spark, folder, "documents"))
