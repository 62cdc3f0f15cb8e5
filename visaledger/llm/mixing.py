"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, which is cut into blocks of
equal length. The mix is a row of slots: slot n goes to the source into whose share of the
cumulative targets the golden-ratio point frac(n * phi) falls, and the slots of a source take
its blocks in order, starting over when they run out. Its last slot ends with its target, and the few slots
that a source has too many go to sources that have too few, so each gives its target to the word. Any stretch of
the mix holds the sources in nearly their target proportions, and no random draw is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from visaledger.llm.common import materialised, row_hash, without

#: Words that separate at ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: One word with the white space before it, for patterns that never step back.
SPACED_WORD = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++)"

#: frac(n * phi), in steps of 2**-32, is n * GOLDEN modulo 2**32.
GOLDEN = 2654435769

#: Words in a block.
BLOCK_WORDS = 128

#: Slots, or documents of one source, that are ranked together.
CHUNK = 1 << 14

#: Cells that the points' range is cut into, so that points find their source by an equality.
CELL_BITS = 16


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row for each source: its size, weight and target.

    Weights repeat over the sources in code-point order, null last. Targets share ``share`` times
    all words by weight. Where that exceeds ``most`` times a source's words, the target stops there
    and the rest is shared again; sorted by words for each unit of weight, the sources that stop
    are the first ones, so running sums give the same targets as repeated sharing.
    """
    by_name = Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.partitionBy(F.lit(1)).orderBy(F.col("source_size") / F.col("weight"),
                                                    F.col("source").asc_nulls_last())
    before, behind = by_limit.rowsBetween(Window.unboundedPreceding, -1), \
        by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                           (F.row_number().over(by_name) - 1) % len(weights) + 1)) \
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(behind)
    # The first source that its level does not fill sets the level of all sources behind it.
    return found.withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                    .over(everything)) \
        .select("source", "source_size", "weight",
                F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"))


def running_total(rows: DataFrame, keys: list[str], chunk: str, order: list[Column], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group, in order.

    A group is cut into chunks that follow each other, so one task ranks a chunk, not a group.
    """
    chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, chunk).agg(F.sum(value).alias("held")) \
        .select(*keys, chunk, F.coalesce(F.sum("held").over(chunks), F.lit(0)).alias("start"))
    within = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in [*keys, chunk]]
    return ranked.alias("r").join(starts.alias("s"), same).select(
        *(f"r.{c}" for c in rows.columns), (F.col(f"r.{name}") + F.col("s.start")).alias(name))


def turns_due(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's ``blocks``, the slots it needs (``turns``) and the words of its last round (``rest``)."""
    due = F.round("target").cast("long")
    return targets.withColumn("blocks", F.ceil(F.col("source_size") / block_words)) \
        .withColumn("rest", F.when(F.col("source_size") > 0, due % F.col("source_size")).otherwise(0)) \
        .withColumn("turns", F.coalesce(F.try_divide(due - F.col("rest"), "source_size").cast("long"), F.lit(0)) * F.col("blocks")
                    + F.ceil(F.col("rest") / block_words))


def golden_slots(needs: DataFrame, slots: int) -> DataFrame:
    """One row (slot, source, turns) for each of ``slots`` slots: the source into whose share its point falls."""
    upto = Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())
    scale = 2.0 ** 32 / max(slots, 1)
    shift = 32 - CELL_BITS
    shares = needs.where("turns > 0").withColumn("upto", F.sum("turns").over(upto) * scale) \
        .withColumn("above", F.coalesce(F.lag("upto").over(upto), F.lit(0.0))) \
        .withColumn("upto", F.when(F.lead("upto").over(upto).isNull(), F.lit(2.0 ** 32)).otherwise(F.col("upto"))) \
        .withColumn("cell", F.explode(F.sequence(
            F.shiftright(F.floor("above"), shift),
            F.shiftright(F.least(F.floor("upto"), F.lit((1 << 32) - 1)), shift)))) \
        .select("source", "turns", "above", "upto", "cell")
    points = needs.sparkSession.range(slots).select(
        F.col("id").alias("slot"), (F.col("id") % (1 << 31) * GOLDEN % (1 << 32)).alias("point"))
    return points.withColumn("cell", F.shiftright("point", shift)).join(shares, "cell") \
        .where("point >= above and point < upto").select("slot", "source", "turns")


def dealt_slots(needs: DataFrame) -> DataFrame:
    """The mix in order: one row (slot, source, turn) for each slot, where turn n is its source's n-th slot.

    The points give a source a few slots more or fewer than it needs. Surplus slots, at most a few for each source, go to the
    turns that are still missing.
    """
    slots = golden_slots(needs, needs.agg(F.sum("turns")).first()[0] or 0) \
        .withColumn("chunk", F.floor(F.col("slot") / CHUNK)).withColumn("one", F.lit(1).cast("long"))
    dealt = materialised(running_total(slots, ["source"], "chunk", [F.col("slot")], "one", "turn"), "mix-slots")
    surplus = dealt.where("turn >= turns").select("slot", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("slot")).alias("n"))
    given = dealt.groupBy(F.col("source").alias("from")).agg(F.count("*").alias("given"))
    missing = needs.join(given, F.col("source").eqNullSafe(F.col("from")), "left") \
        .withColumn("given", F.coalesce("given", F.lit(0))).where("given < turns") \
        .select("source", F.explode(F.sequence(F.col("given"), F.col("turns") - 1)).alias("turn")) \
        .withColumn("n", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("turn", F.col("source").asc_nulls_last())))
    return dealt.where("turn < turns").select("slot", "source", "turn") \
        .unionByName(missing.join(surplus, "n").select("slot", "source", "turn"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                block_words: int = BLOCK_WORDS, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it is made of.

    The mix has one row for each piece of a document in a slot: slot, offset (words of the slot before
    the piece), source, doc_id, row, start, first_word and words (the piece's range in the document), and
    whether the source's target ends within the block's part of the document (``ends``).
    Ordered by slot and offset, the pieces are the mix. A source gives its target, rounded to a word, which is
    at most ``most`` times its words.

    Each document has one row: doc_id, source, row, size, start, source_size and target. ``size``
    counts its words, ``start`` the words before it in its source's stream, ``target`` is its source's
    share of the mix in words, and ``row`` the hash of its row in ``docs``. A null source is a source;
    null and blank texts have size 0, no start and no piece. Documents are shuffled by a hash of id and
    size, so reruns agree, and repeated rows each have their own place in the stream.
    """
    sizes = materialised(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                     row_hash(docs).alias("row"), word_count(F.col(text)).alias("size")), "mix-sizes")
    targets = materialised(source_targets(sizes, weights, share, most), "mix-targets")
    chunk_bits = (sizes.count() // CHUNK).bit_length()

    # The place of each document in its source's stream of words.
    order = F.xxhash64("doc_id", "size")
    streams = running_total(
        sizes.where("size > 0").withColumn("order", order)
        .withColumn("chunk", F.shiftrightunsigned("order", 64 - chunk_bits) if chunk_bits else F.lit(0).cast("long")),
        ["source"], "chunk", [F.col("order"), F.col("doc_id"), F.col("size"), F.col("row")], "size", "start") \
        .select("doc_id", "source", "row", "size", "start") \
        .unionByName(sizes.where("size = 0").withColumn("start", F.lit(None).cast("long")))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    placed = materialised(streams.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-streams")

    # The block that each slot takes, and how many of its words.
    needs = turns_due(targets, block_words)
    room = F.when((F.col("turn") == F.col("turns") - 1) & (F.col("rest") > 0), F.col("rest") - F.col("taken_block") * block_words)
    dealt = dealt_slots(needs).join(needs.select(F.col("source").alias("from"), "blocks", "turns", "rest"),
                                    F.col("source").eqNullSafe(F.col("from"))) \
        .withColumn("taken_block", F.col("turn") % F.col("blocks")) \
        .select("slot", "from", "taken_block", F.coalesce(room, F.lit(block_words)).alias("room"))

    end = F.col("start") + F.col("size")
    begin = F.col("block") * block_words
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))) \
        .withColumn("from_word", F.greatest("start", begin)) \
        .select("source", "doc_id", "row", "start", "block", (F.col("from_word") - begin).alias("offset"),
                (F.col("from_word") - F.col("start")).alias("first_word"),
                (F.least(end, begin + block_words) - F.col("from_word")).alias("words"))
    mix = pieces.join(dealt, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("taken_block"))) \
        .where("offset < room").withColumn("left", F.col("room") - F.col("offset")) \
        .select("slot", "offset", "source", "doc_id", "row", "start", "first_word", F.least("words", "left").alias("words"),
                (F.col("words") > F.col("left")).alias("ends"))
    return mix, placed


def words_taken(mix: DataFrame, placed: DataFrame) -> DataFrame:
    """One row for each document: doc_id, source, size, source_size, target and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats included.
    """
    taken = mix.groupBy(F.col("source").alias("from"), F.col("start").alias("at")).agg(F.sum("words").alias("taken"))
    return placed.join(taken, F.col("source").eqNullSafe(F.col("from")) & (F.col("start") == F.col("at")), "left") \
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_texts(docs: DataFrame, mix: DataFrame, block_words: int = BLOCK_WORDS, text: str = "text") -> DataFrame:
    """The pieces of the mix as rows of ``docs`` whose text is the piece, with their slot and offset.

    ``mix`` was made of ``docs`` with blocks of ``block_words``. White space stays with the word behind
    it, or at a document's end with the last word, so a document's pieces together are its whole text.
    Columns of ``docs`` named slot or offset give way to the place in the mix.
    """
    # A document is cut once, into all its pieces; the first one is what its first block has room for.
    room = F.lit(block_words) - F.col("start") % block_words
    piece = F.floor((F.col("start") + F.col("first_word")) / block_words) - F.floor(F.col("start") / block_words)
    last = F.when(F.col("ends"), F.col("words"))
    taken = mix.select("row", room.alias("room"), F.struct("slot", "offset", piece.cast("int").alias("piece"), last.alias("last")).alias("part")) \
        .groupBy("row", "room").agg(F.collect_list("part").alias("parts"))
    pattern = F.concat(F.lit(rf"(?:\A{SPACED_WORD}{{1,"), F.col("room").cast("string"),
                       F.lit(rf"}}+|{SPACED_WORD}{{1,{block_words}}}+)(?:[\x20\x09-\x0D]++\z)?+"))
    # The document stays in one column, so that its own columns can have any name.
    cut = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row_hash(docs).alias("row")) \
        .dropDuplicates(["row"]).join(taken, "row") \
        .withColumn("pieces", F.regexp_extract_all(F.col("doc").getField(text), pattern, F.lit(0)))

    def words_of(part: Column) -> Column:
        whole = F.get("pieces", part.piece)
        first = F.concat(F.lit(rf"\A{SPACED_WORD}{{1,"), part["last"].cast("string"), F.lit("}+"))
        return F.when(part["last"].isNull(), whole).otherwise(F.regexp_substr(whole, first))

    others = [c for c in without(docs.columns, ["slot", "offset"]) if c != text]
    parts = F.transform("parts", lambda p: F.struct(p.slot.alias("slot"), p.offset.alias("offset"), words_of(p).alias("piece")))
    return cut.select(F.struct(*(F.col("doc").getField(c).alias(c) for c in others)).alias("doc"), F.explode(parts).alias("part")) \
        .select(*(F.col("part.piece").alias(c) if c == text else F.col("doc").getField(c).alias(c)
                  for c in without(docs.columns, ["slot", "offset"])), "part.slot", "part.offset")
