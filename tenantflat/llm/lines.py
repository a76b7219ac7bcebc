"""Remove blocks of lines that occur in more than one place of a corpus.

Texts are cut into chunks of two or more lines where their content says so: a rolling hash runs
over the hashes of neighbouring lines, and a chunk begins where it is smaller than before and
after.  Lines that are added or lost elsewhere don't shift these borders, so the inner chunks of a
repeated block are the same wherever it stands.  As blocks of few lines may hold no whole chunk, the
corpus is cut in several ways, each with a rolling hash of its own.

A chunk that occurs again is matched with its first occurrence (the smallest doc_id, then the highest
place in the text), and grows in both directions line by line, as long as the lines there have equal
hashes.  Matches that overlap make one block.  Up to here only hashes are shuffled.  Then each block is compared
with the first one byte by byte, and cut if equal, so an equal line before it stays for each line that goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tenantflat.llm.membership import mark_members, possible_members
from tenantflat.llm.storage import stored

WAYS = 8  # in which texts are cut into chunks


def _borders(way: int) -> Column:
    """Where chunks begin, and the number of lines at the end; two lines at least lie between."""
    def rolling(i: Column) -> Column:
        return F.xxhash64(F.lit(way), F.get("_hashes", i - 1), F.get("_hashes", i))

    inner = F.filter(F.when(F.size("_hashes") > 3, F.sequence(F.lit(2), F.size("_hashes") - 2)).otherwise(F.array()),
                     lambda i: (rolling(i) < rolling(i - 1)) & (rolling(i) <= rolling(i + 1)))
    return F.concat(F.array(F.lit(0)), inner, F.array(F.size("_hashes")))


def _chunks(texts: DataFrame) -> DataFrame:
    """Every chunk of two or more lines, with the lines' hashes up to the ends of its neighbours."""
    hashed = (texts.where("text is not null and instr(text, '\n') > 0")
              .withColumn("_hashes", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))))
    # No array is empty.  Inner ones would compute each twice, to see whether it is.
    cut = hashed.withColumn("_borders", F.explode_outer(F.array(*(_borders(way) for way in range(WAYS)))))
    placed = cut.select("doc_id", "tag", "_hashes", "_borders", F.posexplode_outer("_borders").alias("_n", "start"))

    def border(n: int) -> Column:  # n chunks further, or the text's start or end
        return F.get("_borders", F.least(F.greatest(F.col("_n") + n, F.lit(0)), F.size("_borders") - 1))

    start, end = F.col("start"), border(1)
    first = F.greatest(border(-1) - 2, F.lit(0))
    return placed.where(F.col("_n") < F.size("_borders") - 1).select(
        "doc_id", "tag", "start", end.alias("end"),
        F.xxhash64(F.slice("_hashes", start + 1, end - start)).alias("digest"),
        F.reverse(F.slice("_hashes", first + 1, start - first)).alias("before"),
        F.slice("_hashes", end + 1, border(2) + 2 - end).alias("after"))


def _agreeing(own: str, first: str) -> Column:
    """How many lines agree before the first difference."""
    differs = F.zip_with(own, first, lambda a, b: ~a.eqNullSafe(b))
    at = F.array_position(differs, True)
    return F.when(at > 0, at - 1).otherwise(F.size(own)).cast("int")


def _merged(blocks: str) -> Column:
    """Blocks (start, end) in order, with those that overlap or touch made one."""
    def add(done: Column, block: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], block["end"]).alias("end"))
        return F.when(last["end"] >= block["start"],
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(
                          F.concat(done, F.array(block)))

    return F.aggregate(F.array_sort(blocks), F.array().cast("array<struct<start: int, end: int>>"), add)


def _text(lines: str, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start), "\n")


def _repeated_blocks(chunks: DataFrame) -> DataFrame:
    """Blocks that occurred before, by their hashes.

    _id, _tag, start and end are the block's, first_id, first_tag, first_start and first_end those of the first one.
    """
    places = chunks.select("digest", F.xxhash64("doc_id", "tag", "start").alias("_place"))
    repeated = stored(places.groupBy("digest").agg(F.min("_place").alias("a"), F.max("_place").alias("b"))
                      .where("a != b").select("digest"))
    again = stored(possible_members(chunks, repeated, ["digest"])).withColumn("place", F.struct("doc_id", "tag", "start"))
    firsts = again.groupBy("digest").agg(F.min_by(F.struct("place", "before", "after"), "place").alias("first"))
    # Dealt out anew, so that a chunk with very many copies can be split among tasks.
    matches = again.join(firsts.hint("rebalance"), "digest").where("place != first.place")
    key = ["_id", "_tag", "first_id", "first_tag", "shift"]
    grown = matches.select(
        F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), F.col("first.place.doc_id").alias("first_id"),
        F.col("first.place.tag").alias("first_tag"), (F.col("start") - F.col("first.place.start")).alias("shift"),
        F.struct((F.col("start") - _agreeing("before", "first.before")).alias("start"),
                 (F.col("end") + _agreeing("after", "first.after")).alias("end")).alias("block"))
    return (grown.groupBy(*key).agg(F.collect_set("block").alias("_blocks"))
            .select(*key, F.inline_outer(_merged("_blocks")))
            .withColumn("first_start", F.col("start") - F.col("shift"))
            .withColumn("first_end", F.col("end") - F.col("shift")).drop("shift"))


def _first_texts(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """The text of every first block that ``blocks`` refer to."""
    key, place = ["first_id", "first_tag"], ["first_start", "first_end"]
    wanted = blocks.groupBy(*key).agg(F.collect_set(F.struct(*place)).alias("_wanted"))
    named = texts.select(F.col("doc_id").alias("first_id"), F.col("tag").alias("first_tag"), "text")
    once = possible_members(named, wanted, key).groupBy(*key).agg(F.first("text").alias("text"))
    return (once.join(wanted, key).select(*key, F.split("text", "\n").alias("_lines"), F.inline_outer("_wanted"))
            .select(*key, *place, _text("_lines", *map(F.col, place)).alias("block")))


def _without_blocks(documents: DataFrame) -> DataFrame:
    """``text`` without the lines of all ``_blocks`` (start, end, block) that have the block's text."""
    split = documents.withColumn("_lines", F.split("text", "\n"))
    same = F.filter("_blocks", lambda b: _text("_lines", b["start"], b["end"]) == b["block"])
    gone = F.flatten(F.transform(same, lambda b: F.sequence(b["start"], b["end"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    return split.withColumn("_kept", kept).withColumn("text", F.when(F.col("_blocks").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n")))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated blocks cut from ``text``; all columns and rows stay.

    A text of which all goes becomes empty.  Null texts stay null.  Rows without a doc_id
    lose nothing.  Rows that share doc_id and text count as one, and all keep what this one keeps.
    """
    tag = F.xxhash64("text")
    texts = documents.select("doc_id", "text", tag.alias("tag")).where("doc_id is not null")
    blocks = stored(_repeated_blocks(_chunks(texts)))
    firsts = _first_texts(texts, blocks).hint("rebalance")
    gone = stored(blocks.join(firsts, ["first_id", "first_tag", "first_start", "first_end"])
                  .groupBy("_id", "_tag").agg(F.collect_set(F.struct("start", "end", "block")).alias("_blocks")))

    key = ["_id", "_tag"]
    marked = mark_members(documents.withColumn("_tag", tag).withColumn("_id", F.col("doc_id")), gone, key, "_cut")
    columns = [F.col(f"`{c}`") for c in documents.columns]
    cut = _without_blocks(marked.where("_cut").join(gone, key, "left"))
    return marked.where("not _cut").select(*columns).unionByName(cut.select(*columns))
