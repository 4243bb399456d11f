"""Personal data in texts, and the words that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers. Taking
these out isn't enough where other words still point to them. So the corpus is asked how
much a word tells: ``bits = log2(P(entity | word) / P(entity))``, from the number of
documents in which the word stands near the entity, in which it occurs at all, and in
which the entity occurs. A word discloses an entity when it gives away at
least ``GENERALISE`` of the entity's own ``-log2 P(entity)`` bits, in two different
surroundings or more. In documents that hold the entity such words are
generalised, or removed from ``REMOVE`` on.

All steps are DataFrame expressions. Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored, whole_rows

#: Kinds in the order of ties. The patterns never try a run of characters twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must have for a kind to be looked for.
_HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": "\\+[0-9]"}
GENERALISE = 0.9
REMOVE = 0.95
#: Code points before and after an entity in which words count as near.
NEAR = 60
_BREAKS = r"[\x20\x09-\x0D]+"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    n = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(found))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str, rank: int, pattern: Column, valid) -> Column:
    """Where the pattern matches: from the lengths of matches and of what is between them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPANS).alias("out"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        keep = x["found"].isNotNull() & valid(x["found"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(F.coalesce(state["out"], F.array().cast(_SPANS)), F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    return F.coalesce(F.aggregate(pieces, start, add)["out"], F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """All spans of the four patterns, by start and then kind."""
    kinds = [
        F.when(text.rlike(_HINTS[kind]), _spans(text, kind, rank, F.lit(pattern), lambda m, k=kind: _valid(k, m))).otherwise(F.array().cast(_SPANS))
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*kinds))


def _near(text: Column, span: Column, others: Column) -> Column:
    """The whole words beside a span, folded to lower case, without ``others`` and addresses. Words with
    digits count too, as a customer's number tells as much as a name."""
    before = F.substring(text, F.greatest(span["start"] - NEAR + 1, F.lit(1)), F.least(span["start"], F.lit(NEAR)))
    after = F.substring(text, span["end"] + 1, F.lit(NEAR))
    # The outermost word may be cut and isn't taken, unless the text begins or ends there, nor is one that touches the entity.
    before = F.concat(F.when(span["start"] <= NEAR, " ").otherwise(""), before)
    after = F.concat(after, F.when(F.length(text) <= span["end"] + NEAR, " ").otherwise(""))
    before = F.regexp_replace(before, r"^[^\x20\x09-\x0D]*|[^\x20\x09-\x0D]*$", "")
    after = F.regexp_replace(after, r"^[^\x20\x09-\x0D]*|[^\x20\x09-\x0D]*$", "")
    found = F.split(F.lower(F.concat_ws(" ", before, after)), _BREAKS)
    return F.array_except(F.filter(found, lambda w: (F.length(w) > 0) & ~w.contains("@")), others)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash (xxhash64 of the text), base (the
    patterns' spans) and terms (spans of disclosing words, of kind ``term`` or
    ``remove``), both as arrays of (start, rank, end, kind).

    A null text is empty. Equal rows count once in the statistics.
    """
    prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.withColumn("base", base_spans(F.col("text")))
    of = lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))
    # Words of entities are masked anyway.
    found = found.withColumn("words", F.when(F.size("base") > 0, F.split(F.array_join(F.transform("base", of), " "), _BREAKS)))
    entity = lambda s: F.struct(F.xxhash64(s["kind"], of(s)).alias("entity"), _near(F.col("text"), s, F.col("words")).alias("near"))
    found = stored(found.select("doc_id", "text_hash", "base", F.transform("base", entity).alias("entities")), "personal-data")

    doc = F.xxhash64("doc_id", "text_hash").alias("doc")
    mentions = found.filter(F.size("entities") > 0).select(doc, F.inline("entities"))
    near = mentions.select("doc", "entity", F.xxhash64("near").alias("around"), F.explode("near").alias("term"))
    # Counting surroundings by their least and greatest hash: two that differ are enough.
    pair = stored(near.groupBy("term", "entity", "doc").agg(F.min("around").alias("a"), F.max("around").alias("b"))
                  .groupBy("term", "entity").agg(F.count(F.lit(1)).alias("together"), F.min("a").alias("a"), F.max("b").alias("b"))
                  .filter("a < b and together > 1").select("term", "entity", "together"), "pairs")
    own = mentions.select("doc", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("of_entity"))
    everywhere = (
        rows.select(F.explode(F.array_distinct(F.split(F.lower("text"), _BREAKS))).alias("term"))
        .join(pair.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    )
    total = found.count()
    bits = F.log2(F.col("together") / F.col("of_term") * total / F.col("of_entity")) / F.log2(F.lit(float(total)) / F.col("of_entity"))
    telling = stored(
        pair.join(own, "entity").join(everywhere, "term").filter(F.col("of_entity") < total).withColumn("share", bits)
        .filter(F.col("share") >= GENERALISE).select("term", "entity", "share"), "disclosing")

    # Documents with an entity, and the words that disclose it.
    affected = (
        mentions.select("doc", "entity").distinct().join(telling, "entity").groupBy("doc", "term").agg(F.max("share").alias("share"))
        .groupBy("doc").agg(F.collect_list(F.struct("term", "share")).alias("terms"))
    )
    affected = stored(affected, "affected")
    quoted = lambda least, most: F.array_join(F.transform(
        F.filter("terms", lambda t: (t["share"] >= least) & (t["share"] < most)),
        lambda t: F.concat(F.lit(r"\Q"), F.replace(t["term"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))), "|")
    spans = []
    for rank, (kind, words) in enumerate((("term", quoted(GENERALISE, REMOVE)), ("remove", quoted(REMOVE, float("inf")))), len(PATTERNS)):
        pattern = F.concat(F.lit(r"(?iu)(?<![^\x20\x09-\x0D])(?:"), words, F.lit(r")(?![^\x20\x09-\x0D])"))
        spans.append(F.when(words != "", _spans(F.col("text"), kind, rank, pattern, lambda m: F.lit(True))).otherwise(F.array().cast(_SPANS)))
    terms = (rows.withColumn("doc", F.xxhash64("doc_id", "text_hash")).join(affected, "doc").dropDuplicates(["doc"])
             .select("doc", F.array_sort(F.concat(*spans)).alias("terms")))
    return found.select("doc_id", "text_hash", "base", doc).join(terms, "doc", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("terms", F.array().cast(_SPANS)).alias("terms"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span's kind in its place; words to remove leave
    nothing. A span that begins inside the one before only adds what it covers beyond."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        tag = F.when(s["kind"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        fresh = s["start"] >= state["at"]
        between = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), tag)).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between).alias("out"))

    done = F.aggregate(spans, start, add)
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words masked in ``text``; texts without any stay as they are."""
    found = find_personal_data(docs).select(
        F.xxhash64("doc_id", "text_hash").alias("doc"), F.array_sort(F.concat("base", "terms")).alias("spans")).filter(F.size("spans") > 0)
    found = stored(found.dropDuplicates(["doc"]), "spans")
    rows = whole_rows(docs, doc=F.xxhash64("doc_id", F.xxhash64("text"))).join(found, "doc", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("spans")))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
