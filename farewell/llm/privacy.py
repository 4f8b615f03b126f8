"""Finds and removes personal data, with built-in SQL functions only.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Terms can give a person away as well: if the documents that hold a term keep
holding the same protected value, whoever reads the term learns the value. The
corpus tells how strongly: ``P(value | term)`` is the share of a term's documents
that hold the value, and ``log2(P(value | term) / P(value))`` is the information
that the term discloses. Terms above both thresholds become spans too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.llm.joins import sendable
from farewell.operators.graph import connected_components
from farewell.runtime import read_table, shared_dir

# Patterns of each kind. Each matches from left to right without overlaps. A
# value can only begin where no value of its kind was just tried in vain, so the
# look-behinds and possessive repeats change no match and keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match of a kind holds.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
KINDS = (*PATTERNS, "term")
TERM = r"[\p{L}\p{N}]{3,}"
MIN_DOCS = 3
MIN_SHARE = 0.5
MIN_BITS = 4.0
# Near copies share many passages of this many words, estimated from this many
# min-hashes; unrelated documents share next to none.
PASSAGE_WORDS = 5
N_HASHES = 64
MIN_ALIKE = 0.15
# Matches, or characters, of a long text that are looked at together.
BLOCK = 256


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.split(F.reverse(digits), "")

    def add(total: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(total["odd"], 2).otherwise(1)
        return F.struct((total["sum"] + F.when(value > 9, value - 9).otherwise(value)).alias("sum"),
                        (~total["odd"]).alias("odd"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("odd"))
    return F.aggregate(F.filter(places, lambda d: d != ""), start, add)["sum"] % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(
            part, F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def all_before(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, what ``add`` makes of 0 and all before it.

    Blocks are added up first, so that very long arrays take little more for each value."""
    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), add)

    def block_totals(xs: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(xs) / BLOCK).cast("int"))
        return F.transform(blocks, lambda i: total(F.slice(xs, i * BLOCK + 1, BLOCK)))

    def sums(xs: Column, blocks: Column) -> Column:
        return F.transform(xs, lambda _, i: add(
            F.element_at(blocks, F.floor(i / BLOCK).cast("int") + 1),
            total(F.slice(xs, i - i % BLOCK + 1, i % BLOCK))))

    return let(values, lambda xs: let(
        let(block_totals(xs), lambda own: F.transform(own, lambda _, i: total(F.slice(own, F.lit(1), i)))),
        lambda blocks: sums(xs, blocks)))


def placed(kind: str) -> Column:
    """Valid matches of ``kind`` as an array of ``kind``, ``start``, ``end`` (code
    points, end exclusive) and ``value``, from the matches and the text between
    them: a match begins after everything before it."""
    found, between = F.col(f"{kind}.found"), F.col(f"{kind}.between")
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    gaps = F.transform(F.slice(between, F.lit(1), F.size(found)), lambda gap: F.length(gap))
    parts = F.zip_with(found, gaps, lambda value, gap: F.length(value) + gap)
    starts = F.zip_with(all_before(parts, lambda a, b: a + b), gaps, lambda a, b: a + b)
    spans = F.zip_with(found, starts, lambda value, start: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
        value.alias("value")))
    return F.when(F.size(found) > 0, F.filter(spans, lambda m: is_valid(kind, m["value"]))) \
        .otherwise(empty)


def split_at(text: Column, pattern: str, needs: str) -> Column:
    """Matches of ``pattern`` and the text between them; texts without any
    character of the class ``needs`` are not searched further."""
    none = F.array().cast("array<string>")
    worth = F.regexp_like(text, F.lit(needs))
    return F.struct(
        F.when(worth, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
        .alias("found"),
        F.when(worth, F.split(text, pattern)).otherwise(none).alias("between"))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``row`` and an array column of valid matches for each kind."""
    searched = docs.select("doc_id", "text", "row", *[
        split_at(F.col("text"), p, NEEDS[k]).alias(k) for k, p in PATTERNS.items()])
    return searched.select("doc_id", "text", "row", *[placed(k).alias(k) for k in PATTERNS])


def passage_hashes(text: Column) -> Column:
    """A hash for each run of ``PASSAGE_WORDS`` words; a shorter text is one run."""
    def passages(words: Column) -> Column:
        out = words
        for gap in range(1, PASSAGE_WORDS):
            out = F.zip_with(out, F.slice(words, F.lit(gap + 1), F.size(words)),
                             lambda a, b: F.xxhash64(a, b))
        return F.slice(out, F.lit(1), F.greatest(F.size(words) - (PASSAGE_WORDS - 1), F.lit(1)))

    # The words pass through an array of one element so that they are split only once.
    words = F.transform(F.split(F.trim(F.lower(text)), r"\s+"), lambda w: F.xxhash64(w))
    return F.flatten(F.transform(F.array(words), passages))


def copy_groups(texts: DataFrame) -> DataFrame:
    """Groups near copies among ``texts`` (``copy``, an id of the content, and ``rest``).

    Each content has ``N_HASHES`` min-hashes of its passages. Contents that share one
    are compared with one of them, and linked if ``MIN_ALIKE`` of all their min-hashes
    agree: a phrase that unrelated documents share never links them. Returns ``copy``
    and ``origin``, the same for all copies, for contents that have copies."""
    hashes = texts.select("copy", F.explode(passage_hashes(F.col("rest"))).alias("passage")) \
        .groupBy("copy").agg(F.array(*[
            F.min(F.xxhash64("passage", F.lit(i))) for i in range(N_HASHES)]).alias("hashes")) \
        .checkpoint()
    listed = hashes.select("copy", F.posexplode("hashes").alias("place", "hash"))
    # Another centre for each hash, so that copies meet even if some centres are unrelated.
    centres = listed.groupBy("place", "hash").agg(
        F.min_by("copy", F.xxhash64("copy", "place")).alias("centre"))
    alike = F.aggregate(F.zip_with("hashes", "others", lambda a, b: (a == b).cast("int")),
                        F.lit(0), lambda a, b: a + b)
    links = listed.join(centres, ["place", "hash"]).where("copy != centre") \
        .select("copy", "centre").distinct().join(hashes, "copy") \
        .join(hashes.select(F.col("copy").alias("centre"), F.col("hashes").alias("others")), "centre") \
        .where(alike >= MIN_ALIKE * N_HASHES) \
        .select(F.col("copy").alias("src"), F.col("centre").alias("dst"))
    return connected_components(None, links).select(
        F.col("node").alias("copy"), F.col("component").alias("origin"))


def term_hits(found: DataFrame, min_docs: int = MIN_DOCS, min_share: float = MIN_SHARE,
              min_bits: float = MIN_BITS) -> DataFrame | None:
    """Terms that disclose a protected value, with the documents that hold them.

    ``found`` is the result of :func:`pattern_spans`. A term is a lower-cased word
    of three letters or digits or more. It discloses a value if at least
    ``min_share`` of its documents hold the value, that is at least ``min_bits``
    bits of information, and the evidence comes from ``min_docs`` documents.
    Near copies, compared without their protected values, are one piece of evidence.
    Returns ``doc_id``, ``term``, or None if nothing is disclosed."""
    terms = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    total = found.count()
    matches = F.flatten(F.array(*PATTERNS))
    values = F.array_distinct(F.transform(
        matches, lambda m: F.concat_ws(":", m["kind"], m["value"])))
    held = found.where(F.size(matches) > 0).select(
        "text", matches.alias("matches"), F.explode(values).alias("value"))
    # A value that many documents hold can't be worth min_bits to anybody.
    known = held.groupBy("value").agg(F.count(F.lit(1)).alias("value_docs")) \
        .where((F.col("value_docs") >= min_docs)
               & (F.log2(F.lit(float(total)) / F.col("value_docs")) >= min_bits)).checkpoint()
    if known.isEmpty():
        return None
    rest = F.aggregate("matches", F.col("text"), lambda t, m: F.replace(t, m["value"], F.lit(" ")))
    holders = held.join(known, "value").select("value", "value_docs", "text", rest.alias("rest")) \
        .withColumn("copy", F.xxhash64("rest")).checkpoint()
    evidence = holders.join(copy_groups(holders), "copy", "left") \
        .withColumn("origin", F.coalesce("origin", "copy"))
    # No term has more evidence than its value.
    backed = evidence.groupBy("value").agg(F.count_distinct("origin").alias("origins")) \
        .where(F.col("origins") >= min_docs).select("value")
    pairs = evidence.join(backed, "value") \
        .select("value", "value_docs", "origin", F.explode(terms).alias("term")) \
        .where(~F.contains(F.lower("value"), F.col("term"))) \
        .groupBy("value", "value_docs", "term", "origin").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("value", "value_docs", "term") \
        .agg(F.sum("n").alias("both"), F.count(F.lit(1)).alias("origins")) \
        .where(F.col("origins") >= min_docs).checkpoint()
    if pairs.isEmpty():
        return None
    # All terms are counted within each task first, so that only counts are moved.
    held_terms = found.select("doc_id", F.explode(terms).alias("term"))
    term_docs = held_terms.groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
    share = F.col("both") / F.col("term_docs")
    disclosing = pairs.join(term_docs, "term") \
        .where((share >= min_share)
               & (F.log2(share * total / F.col("value_docs")) >= min_bits)) \
        .select("term").distinct().checkpoint()
    n_terms = disclosing.count()
    if not n_terms:
        return None
    return held_terms.join(sendable(disclosing, n_terms), "term", "left_semi").checkpoint()


def personal_spans(docs: DataFrame, min_docs: int = MIN_DOCS, min_share: float = MIN_SHARE,
                   min_bits: float = MIN_BITS) -> DataFrame:
    """All spans of personal data, a row for each input row.

    Returns ``doc_id``, ``text`` (empty for null), ``row`` (the input row's other
    columns as a struct) and an array column for each kind of ``KINDS`` with ``kind``, ``start``, ``end`` and ``value`` in order of start.
    Spans of different kinds may overlap. Only documents that hold a disclosing
    term are searched for terms; rows that repeat an id share their terms."""
    shared_dir(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = pattern_spans(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.struct(*others).alias("row")))
    hits = term_hits(found, min_docs, min_share, min_bits)
    if hits is None:
        return found.withColumn("term", F.slice("email", F.lit(1), F.lit(0)))
    listed = hits.groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    marked = found.join(sendable(listed, hits.count()), "doc_id", "left").withColumn("term", split_at(
        F.when(F.col("terms").isNotNull(), F.col("text")).otherwise(""), TERM, "."))
    terms = F.col("terms")
    return marked.withColumn("term", placed("term")).withColumn("term", F.filter(
        "term", lambda m: F.array_contains(terms, F.lower(m["value"])))).drop("terms")


def sanitise_rows(docs: DataFrame, min_docs: int = MIN_DOCS, min_share: float = MIN_SHARE,
                  min_bits: float = MIN_BITS) -> DataFrame:
    """The rows of ``docs`` with each personal span in ``text`` generalised to its kind, as
    in ``[email]``. Overlapping spans become one, named for the first and longest."""
    found = personal_spans(docs, min_docs, min_share, min_bits)
    spans = found.select("row", "text", F.sort_array(F.transform(
        F.flatten(F.array(*KINDS)), lambda m: F.struct(
            m["start"].alias("start"), (-m["end"]).alias("longest_first"), m["kind"].alias("kind"))))
        .alias("spans"))

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, from its blocks of ``BLOCK`` characters."""
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start % BLOCK + 1, end - start)

    def rebuilt(blocks: Column, reached: Column) -> Column:
        """Each span's text before it and its kind, unless an earlier one ``reached`` into it."""
        parts = F.zip_with("spans", reached, lambda s, at: F.when(s["start"] < at, "").otherwise(
            F.concat(piece(blocks, at, s["start"]), F.lit("["), s["kind"], F.lit("]"))))
        end = F.array_max(F.transform("spans", lambda s: -s["longest_first"]))
        return F.concat(F.array_join(parts, ""), piece(blocks, end, F.length("text")))

    reached = all_before(F.transform("spans", lambda s: -s["longest_first"]), lambda a, b: F.greatest(a, b))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    text = F.col("text")
    generalised = let(blocks, lambda b: let(reached, lambda r: rebuilt(b, r)))
    clean = spans.select("row", F.when(F.size("spans") > 0, generalised).otherwise(text).alias("text"))
    return clean.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`")
                          for c in docs.columns])


def span_digests(found: DataFrame) -> DataFrame:
    """For each row of :func:`personal_spans`, the number of matches of each
    pattern, ``base_sha256`` of their ``kind:start:end`` and all ``spans`` as text."""
    def written(*kinds: str) -> Column:
        return F.array_join(F.transform(F.flatten(F.array(*kinds)), lambda m: F.concat_ws(
            ":", m["kind"], m["start"], m["end"])), ",")

    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(written(*PATTERNS), 256).alias("base_sha256"), written(*KINDS).alias("spans"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in the whole ``documents`` table."""
    return span_digests(personal_spans(read_table(spark, base_dir, "documents")))
