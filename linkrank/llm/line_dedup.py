"""Repeated and nearly repeated lines across a corpus.

Two lines within ``max_edits`` single-character edits must agree on one of
``max_edits + 1`` segments: cut one line into that many parts, and the edits can
touch all but one of them. Every line posts its segments under its length; every
line also probes the substrings where a segment of an equally long or slightly
shorter line could have moved to. Pairs that meet are verified with a
bit-parallel edit distance that follows only the band around the diagonal.

In a longer line, whole words may differ: one for every ``WORDS_PER_EDIT``. Cut
into runs of a few words, one of two such lines keeps at least one run that also
stands in the other, at nearly the same place. Those that share one are verified
by their edit distance in words.

Distinct lines are compared, so a line that stands in every document counts
once. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.components import connected_components
from linkrank.operators.lineage import brief_shuffles
from linkrank.sources.tables import new_run_dir

MAX_EDITS = 2
MIN_CHARS = 20  # in lines down to half this length one edit counts; below, only exact copies do
WORDS_PER_EDIT = 10
# Words in a run, and neighbouring runs of which one is kept, for lines of so many words. Two near lines
# always lie in one of the ranges together, and agree in some ``words + runs - 1`` words in a row.
RUNS = ((4, 2, WORDS_PER_EDIT, 31), (4, 4, 30, None))
LETTERS = "abcdefghijklmnopqrstuvwxyz ,."  # counted to tell apart lines that share a segment


def lines_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, id)``: trimmed lines that are not blank, numbered from 0.

    A document without any has one row with a null line.
    """
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line_no"), F.btrim(x, F.lit(" \t\r\x0b\x0c")).alias("line")))
    filled = F.filter(lines, lambda x: x["line"] != "")
    return (
        docs.select("doc_id", F.explode_outer(filled).alias("x"))
        .select("doc_id", "x.*")
        .withColumn("id", F.when(F.col("line").isNotNull(), F.xxhash64("line")))
    )


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of each of ``edits + 1`` parts; the last ones take the remainder."""
    parts, out, start = edits + 1, [], F.lit(1)
    for i in range(parts):
        size = F.floor((length + i) / parts).cast("int")
        out.append((start, size))
        start = start + size
    return out


def _posts(edits: int) -> Column:
    """The keys under which a line can be found."""
    n = F.length("line")
    return F.array(*[F.xxhash64(n, F.lit(i), F.substring("line", at, size)) for i, (at, size) in enumerate(_segments(n, edits))])


def _probes(edits: int) -> Column:
    """The keys under which lines of the same length, or up to ``edits`` shorter, could be found.

    If segment i (from 0) is the first without an edit, at most i edits lie before
    it and at most ``edits - i`` after it, which bounds how far it can have moved.
    """
    keys = []
    for shorter in range(edits + 1):
        n = F.length("line") - shorter
        for i, (at, size) in enumerate(_segments(n, edits)):
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(n, F.lit(i), F.substring("line", at + moved, size)))
    return F.array_distinct(F.array(*keys))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions or substitutions apart.

    Column j of the edit table is kept as two words of ``2 * edits + 1`` bits: where
    the distance rises, and where it falls, from one row of the band to the next.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    rows, columns = F.split(a, ""), F.filter(F.split(b, ""), lambda c: c != "")
    n_rows, n_columns = F.length(a), F.length(b)

    def bits(value: Column) -> Column:
        return value.bitwiseAND(F.lit(full))

    def matched(state: Column, letter: Column, j: Column) -> Column:
        same = F.lit(0)
        for k in range(width):
            same = same + F.when(F.get(state["rows"], j - edits + k) == letter, 1 << k).otherwise(0)
        return F.struct(*[state[c].alias(c) for c in ("rows", "up", "down", "far")], same.alias("same"))

    def diagonal(s: Column) -> Column:
        return bits((s["same"].bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]).bitwiseOR(s["same"]).bitwiseOR(s["down"]))

    def next_column(state: Column, letter: Column, j: Column) -> Column:
        def from_flat(flat: Column, s: Column) -> Column:
            rise = s["down"].bitwiseOR(bits(F.bitwise_not(flat.bitwiseOR(s["up"]))))
            fall = flat.bitwiseAND(s["up"])
            moved = F.shiftright(flat, 1)
            return F.struct(
                s["rows"].alias("rows"),
                fall.bitwiseOR(bits(F.bitwise_not(moved.bitwiseOR(rise)))).alias("up"),
                moved.bitwiseAND(rise).alias("down"),
                (s["far"] + 1 - F.shiftright(flat, width - 1)).alias("far"),
            )

        # One-element arrays bind values that are used several times.
        flat = F.transform(F.array(matched(state, letter, j)), lambda s: F.struct(s.alias("s"), diagonal(s).alias("flat")))
        return F.transform(flat, lambda x: from_flat(x["flat"], x["s"]))[0]

    start = F.struct(rows.alias("rows"), F.lit(full >> edits << edits).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("far"))
    numbered = F.transform(columns, lambda c, j: F.struct(c.alias("c"), j.alias("j")))
    # The lowest row of the band never gets nearer than the result by more than the band's width.
    hopeless = 3 * edits

    def finish(state: Column) -> Column:
        # The band reaches below the last row; take back what the distance changes there.
        below = F.lit(1 << (width - 1)) - F.pow(F.lit(2), n_rows - n_columns + edits).cast("int")
        return state["far"] - F.bit_count(state["up"].bitwiseAND(below)) + F.bit_count(state["down"].bitwiseAND(below))

    distance = F.aggregate(
        numbered,
        start,
        lambda s, x: F.when(s["far"] > hopeless, s).otherwise(next_column(s, x["c"], x["j"])),
        lambda s: F.when(s["far"] > hopeless, edits + 1).otherwise(finish(s)),
    )
    return F.when(F.abs(n_rows - n_columns) > edits, False).otherwise(distance <= edits)


def _letter_counts() -> Column:
    """How often each of ``LETTERS`` stands in the line, modulo 4, in two bits each.

    The codes 00, 01, 11 and 10 of neighbouring counts differ in one bit. An edit
    removes and adds at most one letter, so it changes at most two bits.
    """
    bits = F.lit(0).cast("bigint")
    for i, letter in enumerate(LETTERS):
        count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter), F.lit("")))
        half = F.shiftright(count, 1)
        code = half.bitwiseXOR(count).bitwiseAND(F.lit(1)) + half.bitwiseAND(F.lit(1)) * 2
        bits = bits.bitwiseOR(F.shiftleft(code.cast("bigint"), 2 * i))
    return bits


def _meeting(lines: DataFrame, max_edits: int) -> DataFrame:
    """The ``lines`` that share a key with another line. No row multiplies, however many share it.

    A line also probes what it posts. So of the lines that post a key, it is enough
    to name one to each line that probes it.
    """
    posted = lines.select(F.col("id").alias("a"), F.explode(_posts(max_edits)).alias("key"))
    probing = lines.select(F.col("id").alias("b"), F.explode(_probes(max_edits)).alias("key"))
    known = posted.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high"))
    met = probing.join(known, "key").where("b <> low or b <> high")
    return lines.join(met.select(F.explode(F.array("b", "low")).alias("id")), "id", "left_semi")


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """All pairs ``(a, b)`` of ids in ``lines(id, line)``, one row for each distinct line, within ``max_edits``.

    Most lines share no segment with another and are left behind first. The join
    of the others writes only pairs whose letters could be that close, so lines
    with a common start or end but other words elsewhere cost a comparison of
    counts and no row.
    """
    spark = lines.sparkSession
    path = os.path.join(new_run_dir(spark, "near-lines"), "meeting")
    _meeting(lines, max_edits).select("id", "line", _letter_counts().alias("letters")).write.parquet(path)
    some = spark.read.schema("id bigint, line string, letters bigint").parquet(path)
    posted = some.select(F.col("id").alias("a"), F.col("letters").alias("letters_a"), F.explode(_posts(max_edits)).alias("key"))
    probing = some.select(F.col("id").alias("b"), F.col("letters").alias("letters_b"), F.explode(_probes(max_edits)).alias("probe"))
    close = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * max_edits
    met = posted.join(probing, (F.col("key") == F.col("probe")) & (F.col("a") != F.col("b")) & close)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one, other = (some.select(F.col("id").alias(c), F.col("line").alias(f"line_{c}")) for c in ("a", "b"))
    # An interpreted bit-parallel pass takes milliseconds for a line, so clear misses go first.
    hopeful = pairs.join(one, "a").join(other, "b").where(F.levenshtein("line_a", "line_b", max_edits) >= 0)
    return hopeful.where(within_edits(F.col("line_a"), F.col("line_b"), max_edits)).select("a", "b")


def _word_runs(lines: DataFrame, *columns: str) -> DataFrame:
    """``(key, at)`` and ``columns`` for the runs of words that each line keeps.

    A run is kept if its hash is the smallest of some neighbouring runs in a row.
    Where two lines agree for long enough, they therefore keep the same run.
    """
    kept = []
    for size, window, least, most in RUNS:
        fits = F.col("n").between(least, most) if most else F.col("n") >= least
        hashes = F.expr(f"transform(sequence(1, n - {size - 1}), i -> xxhash64({size}, slice(words, i, {size})))")
        # A neighbour beyond an end is no smaller, but a row of runs must lie inside the line.
        rows = []
        for first in range(1 - window, 1):
            others = [f"coalesce(get(keys, i + {j}) >= key, false)" for j in range(first, first + window) if j]
            rows.append(" and ".join(others))
        chosen = F.expr(f"filter(transform(keys, (key, i) -> if({' or '.join(f'({r})' for r in rows)}, struct(key, i as at), null)), x -> x is not null)")
        found = lines.where(fits).select(*columns, hashes.alias("keys")).select(*columns, F.explode_outer(chosen).alias("x"))
        kept.append(found.select("x.*", *columns))
    return kept[0].union(kept[1])


def near_worded_lines(lines: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of ids in ``lines(id, line)`` that differ in few words.

    At most one word for every ``WORDS_PER_EDIT`` of the shorter line may be
    inserted, deleted or replaced. The distance is taken over 20 bits of each
    word's hash, so about one changed word in a million passes for unchanged.

    Lines that share a run meet only if their numbers of words and the run's places
    are close, so that a passage which stands in many lines at different places
    does not bring them all together.
    """
    spark = lines.sparkSession
    path = os.path.join(new_run_dir(spark, "near-worded-lines"), "meeting")
    words = F.transform(F.split("line", r"\s+"), lambda w: F.xxhash64(w))
    worded = lines.select("id", words.alias("words")).withColumn("n", F.size("words")).where(F.col("n") >= WORDS_PER_EDIT)
    same_key = Window.partitionBy("key")
    shared = _word_runs(worded, "id").select("id", F.min("id").over(same_key).alias("low"), F.max("id").over(same_key).alias("high")).where("low <> high")
    # Whether a word's bucket, of 256, holds an odd number of words: an edit changes at most two of these bits.
    odd = [F.expr(f"aggregate(words, 0L, (s, w) -> s ^ if((w >> 6 & 3) = {i}, shiftleft(1L, int(w & 63)), 0L))").alias(f"odd{i}") for i in range(4)]
    letters = F.expr("decode(unhex(array_join(transform(words, w -> lpad(hex(65536 + (w >> 8 & 1048575)), 8, '0')), '')), 'UTF-32')")
    worded.join(shared.select("id").distinct(), "id", "left_semi").select("id", "n", "words", letters.alias("letters"), *odd).write.parquet(path)
    some = spark.read.parquet(path)
    runs = _word_runs(some, "id", "n", *(f"odd{i}" for i in range(4)))
    # Near lines lie in the same band of lengths or in neighbouring ones, and in a band no run moves further than ``step``.
    size, step = f"int(floor(ln(n) / ln(1 + 1 / {WORDS_PER_EDIT})))", f"(int(pow(1 + 1 / {WORDS_PER_EDIT}, band + 2) / {WORDS_PER_EDIT}) + 1)"
    posted = runs.withColumn("band", F.expr(size)).withColumn("place", F.expr(f"at div {step}"))
    # Only the bands and places that a line as long or longer could be in, which is often just one or two.
    edits = f"n div {WORDS_PER_EDIT}"
    longest = size.replace("ln(n)", f"ln(n + {edits})")
    places = f"sequence(greatest(at - {edits}, 0) div {step}, (at + {edits}) div {step})"
    probing = runs.withColumn("band", F.explode(F.expr(f"sequence({size}, {longest})"))).withColumn("place", F.explode(F.expr(places)))
    differing = " + ".join(f"bit_count(a.odd{i} ^ b.odd{i})" for i in range(4))
    edits = f"a.n div {WORDS_PER_EDIT}"
    close = f"(a.n, a.id) < (b.n, b.id) and b.n - a.n <= {edits} and abs(a.at - b.at) <= {edits} and {differing} <= 2 * ({edits})"
    met = probing.alias("a").join(posted.alias("b"), F.expr(f"a.key = b.key and a.band = b.band and a.place = b.place and {close}"))
    pairs = met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    one, other = (some.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("letters").alias(f"letters_{c}")) for c in ("a", "b"))
    near = F.expr(f"levenshtein(letters_a, letters_b, int(least(n_a, n_b) div {WORDS_PER_EDIT})) >= 0")
    return pairs.join(one, "a").join(other, "b").where(near).select("a", "b")


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """For every document, which of its lines repeat an earlier one.

    Lines are trimmed and blank lines ignored. Equal lines, lines of at least
    ``min_chars`` characters within ``max_edits`` edits of each other, lines of at
    least half that length within one edit, and lines that differ in at most one
    of ten words belong to one class, also over several steps. All but a class's first line (by
    ``doc_id``, then by line number) are repeats. Returns ``doc_id, n_lines,
    n_links`` (links of its lines to other texts) and ``repeats``, the line
    numbers from 0 in order. Rows with the same ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    path = os.path.join(new_run_dir(spark, "repeated-lines"), "lines")
    found = lines_of(docs)
    pairs_path = os.path.join(os.path.dirname(path), "pairs")
    # Each search is written by itself, so that only one at a time has its shuffle files on disk.
    with brief_shuffles(spark):
        found.where("line is not null").groupBy("id", "line").agg(F.min("doc_id").alias("first_doc")).write.parquet(path)
        lines = spark.read.parquet(path)
        texts, length = lines.select("id", "line"), F.length("line")
        near_lines(texts.where(length >= min_chars), max_edits).write.parquet(pairs_path)
        near_lines(texts.where(length.between(min_chars // 2, min_chars)), min(max_edits, 1)).write.mode("append").parquet(pairs_path)
        near_worded_lines(texts).write.mode("append").parquet(pairs_path)
    pairs = spark.read.schema("a bigint, b bigint").parquet(pairs_path).distinct()
    links = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    classes = connected_components(pairs).withColumnRenamed("node", "id")
    known = lines.select("id", "first_doc").join(classes, "id", "left").join(links, "id", "left").withColumn("class", F.coalesce("component", "id"))
    first = known.groupBy("class").agg(F.min("first_doc").alias("class_doc"))
    members = known.select("id", "class", "links").join(first, "class")
    of_document = (
        found.select("doc_id", "line_no", "id")
        .join(members, "id", "left")
        .groupBy("doc_id", "class", "class_doc")
        .agg(F.sort_array(F.collect_list("line_no")).alias("at"), F.sum("links").alias("links"))
    )
    later = F.when(F.col("doc_id").eqNullSafe(F.col("class_doc")), F.slice("at", 2, F.greatest(F.size("at"), F.lit(1)))).otherwise(F.col("at"))
    return of_document.groupBy("doc_id").agg(
        F.sum(F.size("at")).alias("n_lines"),
        F.coalesce(F.sum("links"), F.lit(0)).alias("n_links"),
        F.array_sort(F.flatten(F.collect_list(later))).alias("repeats"),
    )
