"""Finding and masking personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by
pattern.  A name, nickname or place that keeps standing beside one address
reveals it just as well, so co-occurrence over the whole corpus measures how
many bits a term tells about the entity it accompanies; terms over the
disclosure threshold are generalised, or removed if they are as good as the
entity itself.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.functions.sizing import bounded_broadcast
from veldcast.llm import corpus
from veldcast.session import checkpoint_root

# Each pattern matches from where a run of its characters begins (or where the
# last match ended), with possessive repeats: the same matches as plain greedy
# ones, in time linear in the text.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Characters on either side of an entity in which terms stand beside it.
NEARBY = 60
WORD = r"\p{L}+"
#: What ends a slice of text in the middle of a word or address.
CUT = r"[\p{L}0-9._%+@-]+"
#: A term must stand beside an entity between this many different pairs of neighbours: copies of one text show one pair.
LEAST_CONTEXTS = 3
#: Share of a term's surroundings that are beside one entity, and bits it tells about it, from which it is masked; and the share from which it is removed.
GENERALISE_SHARE, REMOVE_SHARE, DISCLOSED_BITS = 0.5, 0.9, 3.0


def located(text: str, found: str, pattern: Column) -> Column:
    """Places of the matches in column ``found``: structs of start, end (code points) and value."""
    nothing = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value")))
        spans = F.when(part["value"].isNull(), so_far["spans"]).otherwise(F.concat(so_far["spans"], span))
        return F.struct(end.alias("at"), spans.alias("spans"))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.col(found).alias("value"))
    return F.when(F.size(found) == 0, nothing).otherwise(F.aggregate(parts, start, add, lambda end: end["spans"]))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    values = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The condition that a match of the kind's pattern has to meet."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False))),
        "card": passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def with_entities(texts: DataFrame) -> DataFrame:
    """Adds ``entities``: structs of start, rank of the kind, end, kind and value, in this order."""
    matched = texts.withColumns({f"_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    placed = matched.withColumns({f"_{k}": located("text", f"_{k}", F.lit(p)) for k, p in PATTERNS.items()})

    def of_kind(kind: str) -> Column:
        def entity(span: Column) -> Column:
            rank = F.lit(KINDS.index(kind)).alias("rank")
            return F.struct(span["start"].alias("start"), rank, span["end"].alias("end"), F.lit(kind).alias("kind"), span["value"].alias("value"))

        return F.transform(F.filter(f"_{kind}", lambda span: valid(kind, span["value"])), entity)

    entities = F.array_sort(F.concat(*[of_kind(kind) for kind in KINDS]))
    return placed.withColumn("entities", entities).drop(*[f"_{k}" for k in KINDS])


def count_of(kind: str) -> Column:
    """How many of the entities are of this kind."""
    return F.size(F.filter("entities", lambda entity: entity["kind"] == kind)).cast("long")


def outside_addresses(text: Column) -> Column:
    """Lower-case words of a text without those of its e-mail addresses."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, PATTERNS["email"], " ")), F.lit(WORD), F.lit(0))


def in_context(words: Column) -> Column:
    """Structs of each word as ``term`` and a hash of the words next to it as ``context``."""
    return F.transform(words, lambda word, i: F.struct(word.alias("term"), F.xxhash64(F.get(words, i - 1), F.get(words, i + 1)).alias("context")))


def surroundings(found: DataFrame) -> DataFrame:
    """Mentions of entities: ``entity``, ``around`` (a hash of the words next to it) and ``beside`` (the words near it, in context)."""

    def before(reach: int) -> Column:
        start = F.col("e.start")
        part = F.substring("text", F.greatest(start - reach - 1, F.lit(0)) + 1, F.least(start, F.lit(reach + 1)))
        return outside_addresses(F.when(start > reach, F.regexp_replace(part, f"^{CUT}", "")).otherwise(part))

    def after(reach: int) -> Column:
        part = F.substring("text", F.col("e.end") + 1, F.lit(reach + 1))
        return outside_addresses(F.when(F.length(part) > reach, F.regexp_replace(part, f"{CUT}$", "")).otherwise(part))

    # words are also read beyond NEARBY, as neighbours of the outermost terms
    slices = found.select(F.explode("entities").alias("e"), "text").select(
        F.concat_ws(":", "e.kind", F.lower("e.value")).alias("entity"),
        before(2 * NEARBY).alias("left"), after(2 * NEARBY).alias("right"), F.size(before(NEARBY)).alias("n_left"), F.size(after(NEARBY)).alias("n_right"),
    )
    near = F.slice(in_context(F.concat("left", "right")), F.size("left") - F.col("n_left") + 1, F.col("n_left") + F.col("n_right"))
    around = F.xxhash64(F.get("left", F.size("left") - 1), F.get("right", F.lit(0)))
    return slices.select("entity", around.alias("around"), near.alias("beside"))


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that disclose an entity, and the ``share`` of their surroundings beside it.

    A term tells log2(P(entity | term) / P(entity)) bits.  Terms and entities
    count once for each pair of words that they stand between, so that copies
    of a text change nothing.
    """
    mentioned = surroundings(found)
    beside = mentioned.select("entity", F.inline("beside")).distinct().checkpoint()
    joint = beside.groupBy("entity", "term").agg(F.count("*").alias("together")).filter(F.col("together") >= LEAST_CONTEXTS)
    # a term has at least the surroundings that it has beside all entities: most common words leave here
    least = beside.join(joint.select("term").distinct(), "term").select("term", "context").distinct().groupBy("term").agg(F.count("*").alias("least"))
    candidates = joint.join(least, "term").filter(F.col("together") >= GENERALISE_SHARE * F.col("least")).checkpoint()
    none = candidates.select("term", F.lit(0.0).alias("share")).limit(0)
    if candidates.isEmpty():  # spares counting words that nothing asks for
        return none
    mentions = mentioned.select("entity", "around").distinct().groupBy("entity").agg(F.count("*").alias("mentions")).checkpoint()
    total = mentions.agg(F.sum("mentions")).first()[0]
    words = found.select(outside_addresses(F.col("text")).alias("words")).select(F.inline(in_context(F.col("words"))))
    asked = bounded_broadcast(candidates.select("term").distinct())  # only these words are counted
    occurrences = words.join(asked, "term").distinct().groupBy("term").agg(F.count("*").alias("occurrences"))
    share = F.col("together") / F.greatest("occurrences", "least")
    bits = F.log2(F.col("share") / (F.col("mentions") / F.lit(total)))
    measured = candidates.join(occurrences, "term").join(mentions, "entity").withColumn("share", share)
    disclosing = measured.filter((F.col("share") >= GENERALISE_SHARE) & (bits >= DISCLOSED_BITS))
    return disclosing.groupBy("term").agg(F.max("share").alias("share")).checkpoint()


def find(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of the input), ``text``, ``entities`` and ``terms`` of every row.

    ``terms`` are structs of start, end and value like the entities', for
    disclosing terms outside entities.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    found = with_entities(rows)
    revealing = revealing_terms(found)
    nothing = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,share:double>>)")
    if revealing.isEmpty():
        return found.withColumn("terms", nothing)
    words = found.select("row.doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    known = words.join(bounded_broadcast(revealing), "term").groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("term", "share"))).alias("known"))
    known = bounded_broadcast(known.checkpoint())  # mostly few documents, for which no text has to be shuffled
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("known"), "|"), F.lit(r")(?!\p{L})"))
    marked = (
        found.join(known, F.col("row.doc_id") == known["doc_id"], "left")
        .drop("doc_id")
        .withColumn("pattern", pattern)
        .withColumn("_term", F.coalesce(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), F.array().cast("array<string>")))
        .withColumn("_term", located("text", "_term", F.col("pattern")))
    )
    outside = F.filter(
        "_term", lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))
    )
    shared = F.transform(outside, lambda t: t.withField("share", F.get(F.map_values("known"), F.array_position(F.map_keys("known"), F.lower(t["value"])).cast("int") - 1)))
    return marked.withColumn("terms", F.coalesce(shared, nothing)).select("row", "text", "entities", "terms")


def spans(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, counts per kind and the places of all personal data.

    ``base_sha256`` digests the entities' places, ``spans`` lists them with
    those of disclosing terms, as kind:start:end in code points.  A null
    text is empty and has none.
    """
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), t["end"].alias("end"), F.lit("term").alias("kind"), t["value"].alias("value")))
    return find(docs).select(
        "row.doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(F.transform("entities", place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.array_sort(F.concat("entities", terms)), place), ",").alias("spans"),
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked.

    Entities and most disclosing terms become their kind in angle brackets;
    terms that stand almost only beside one entity are removed.  A null text
    stays null.
    """
    masks = F.array_sort(
        F.concat(
            F.transform("entities", lambda e: F.struct(e["start"], e["end"], F.concat(F.lit("<"), e["kind"], F.lit(">")).alias("mask"))),
            F.transform("terms", lambda t: F.struct(t["start"], t["end"], F.when(t["share"] >= REMOVE_SHARE, "").otherwise("<term>").alias("mask"))),
        )
    )

    def cover(done: Column, span: Column) -> Column:
        between = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mask = F.when(span["start"] < done["at"], "").otherwise(span["mask"])  # overlaps are covered by one mask
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], between, mask).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("masks", start, cover, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    found = find(docs).withColumn("masks", masks)
    text = F.when(F.size("masks") == 0, F.col("row.text")).otherwise(masked)
    return found.withColumn("row", F.col("row").withField("text", text)).select("row.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in the ``documents`` table."""
    return spans(corpus.documents(spark, data_dir))
