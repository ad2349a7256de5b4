r"""Personal data in texts: identifiers, and words that give them away.

Identifiers (mail and network addresses, card and phone numbers) are found by
their form.  A word gives an identifier away if knowing the word tells nearly as
much as the identifier itself: of the information content -log p(identifier), a
name that hardly occurs without one address carries almost all.  Both
probabilities are counted over the whole corpus.  Identifiers are generalised to
their kind, words that disclose too much are removed.

Everything here is a built-in Spark function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import row_key, written

# Forms of identifiers.  Each starts where none of its characters comes before, or
# where the last match ended, and takes runs whole: the same matches as without
# these marks, but in a time that grows with the text and not with its square.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone")

# Words that may give an identifier away: three letters or more, no part of an address.
WORD = r"(?<![\p{L}\p{N}.@_%+-])\p{L}{3,}+(?![\p{L}\p{N}@_%+-]|\.[\p{L}\p{N}])"
# Words on either side of an identifier that are seen as its company.
NEAR = 8
# Share of an identifier's information that a word may disclose, and the different
# surroundings in which the two must have met.
THRESHOLD, LEAST_CONTEXTS = 0.9, 3

# Entries of an array whose lengths are added up in one go.
_STEP = 256
_SPANS = "array<struct<kind:string,start:long,end:long>>"
_IDENTIFIERS = "array<struct<kind:string,value:string,start:long,end:long,before:string,after:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _running(lengths: Column) -> Column:
    """Sum of all earlier entries for each of an array of longs."""
    def steps(all_lengths: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_lengths) - 1) / _STEP).cast("int")),
                           lambda i: F.slice(all_lengths, i * _STEP + 1, F.lit(_STEP)))

    def add(state: Column, length: Column) -> Column:
        return F.struct((state["sum"] + length).alias("sum"), F.array_append(state["before"], state["sum"]).alias("before"))

    def add_step(state: Column, step: Column) -> Column:
        start = F.struct(state["sum"].alias("sum"), F.array().cast("array<long>").alias("before"))
        return _let(F.aggregate(step, start, add), lambda done: F.struct(
            done["sum"].alias("sum"), F.array_append(state["before"], done["before"]).alias("before")))

    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<array<long>>").alias("before"))
    return F.when(F.size(lengths) > 0, _let(lengths, lambda known: F.flatten(F.aggregate(steps(known), start, add_step)["before"]))
                  ).otherwise(F.array().cast("array<long>"))


def _matches(text: Column, pattern: str | Column) -> Column:
    """All matches in ``text`` with their place and the text on both sides, up to the next match."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    cut = F.struct(F.call_function("split", text, pattern, F.lit(-1)).alias("apart"),
                   F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    def joined(cut: Column) -> Column:
        count = F.size(cut["found"])
        before = F.slice(cut["apart"], F.lit(1), count)
        lengths = F.zip_with(before, cut["found"], lambda b, m: (F.char_length(b) + F.char_length(m)).cast("long"))
        placed = F.zip_with(F.arrays_zip(before.alias("before"), cut["found"].alias("found")), _running(lengths),
                            lambda x, n: F.struct(x["before"].alias("before"), x["found"].alias("found"),
                                                  (n + F.char_length(x["before"])).alias("start")))
        return F.zip_with(placed, F.slice(cut["apart"], F.lit(2), count), lambda x, after: F.struct(
            x["found"].alias("found"), x["start"].alias("start"), (x["start"] + F.char_length(x["found"])).alias("end"),
            x["before"].alias("before"), after.alias("after")))

    return _let(cut, joined)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """All identifiers of a text: by kind, then in order, with kind, value, place and surroundings."""
    def of_kind(kind: str, pattern: str, possible: Column, valid: Callable, value: Callable) -> Column:
        found = F.filter(F.when(possible, _matches(text, pattern)), lambda m: valid(m["found"]))
        found = F.transform(found, lambda m: F.struct(
            F.lit(kind).alias("kind"), value(m["found"]).alias("value"), m["start"].alias("start"), m["end"].alias("end"),
            m["before"].alias("before"), m["after"].alias("after")))
        return F.coalesce(found, F.array().cast(_IDENTIFIERS))

    return F.concat(
        of_kind("email", EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True), F.lower),
        of_kind("ip", IP, F.contains(text, F.lit(".")), lambda m: m.rlike(rf"\A{_PART}(?:\.{_PART}){{3}}\z"), lambda m: m),
        of_kind("card", CARD, F.lit(True), lambda m: F.char_length(_digits(m)).between(13, 19)
                & F.call_function("luhn_check", _digits(m)), _digits),
        of_kind("phone", PHONE, F.contains(text, F.lit("+")), lambda m: F.char_length(_digits(m)).between(9, 15), _digits))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def disclosing_words(docs: DataFrame, threshold: float = THRESHOLD, contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Words that disclose ``threshold`` or more of the information of an identifier.

    Returns ``word``, ``kind`` and ``value`` of the identifier, and ``disclosed``,
    the pointwise mutual information of the two over the identifier's own."""
    company = F.transform("identifiers", lambda i: F.struct(
        i["kind"].alias("kind"), i["value"].alias("value"),
        F.concat(F.slice(F.reverse(_words(i["before"])), 1, NEAR), F.slice(_words(i["after"]), 1, NEAR)).alias("words")))
    # The least hash stands for the surroundings: copies of a passage have the same.
    met = (docs.select(identifiers(F.col("text")).alias("identifiers")).where(F.size("identifiers") > 0)
           .withColumn("row", F.monotonically_increasing_id()).select("row", F.explode(company).alias("near"))
           .select("row", "near.kind", "near.value", F.array_min(F.transform("near.words", lambda w: F.xxhash64(w))).alias("context"),
                   F.explode_outer("near.words").alias("word")))
    met = written(met, "privacy-company")
    identifier = ["kind", "value"]
    holders = met.select("row", *identifier).distinct().groupBy(identifier).agg(F.count("*").alias("held"))
    often = (met.where("word IS NOT NULL").select(*identifier, "word", "context").distinct()
             .groupBy(*identifier, "word").count().where(F.col("count") >= contexts).drop("count"))
    together = written(met.join(often, [*identifier, "word"]).select("row", *identifier, "word").distinct()
                       .groupBy(*identifier, "word").agg(F.count("*").alias("both")).join(holders, identifier), "privacy-pairs")
    texts = docs.count()
    known = (docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
             .join(together.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("texts")))
    mutual = F.log(F.lit(texts) * F.col("both") / (F.col("held") * F.col("texts")))
    return (together.where(F.col("held") < texts).join(known, "word")
            .select("word", *identifier, (mutual / F.log(F.lit(texts) / F.col("held"))).alias("disclosed"))
            .where(F.col("disclosed") >= threshold))


def _sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, words by nothing; of overlapping spans the first counts."""
    def put(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        label = F.when(span["kind"] == "word", F.lit("")).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.array_append(state["parts"], F.concat(kept, label)).alias("parts"))).otherwise(state)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return _let(F.aggregate(ordered, start, put), lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))


def sanitised(docs: DataFrame, threshold: float = THRESHOLD, contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Find and take out personal data in the whole texts of ``docs`` (``doc_id``, ``text``).

    Returns every row and column of ``docs`` in the struct ``row``, with ``spans``
    (``kind``, ``start``, ``end`` in characters; by kind ``email``, ``ip``, ``card``,
    ``phone`` and ``word``, then by start) and ``sanitised``, the text with
    identifiers generalised to their kind and disclosing words removed.

    A null text counts as empty and has no spans; an empty table gives an empty
    result.  Repeated rows each get their spans, and further columns play no part.
    Texts of any length are searched whole.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    disclosing = written(disclosing_words(docs, threshold, contexts).select("word").distinct(), "privacy-words")
    held = (rows.select("doc_id", "row_key", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
            .join(disclosing, "word").groupBy("doc_id", "row_key").agg(F.sort_array(F.collect_set("word")).alias("words")))
    held = written(held, "privacy-rows").select(F.col("doc_id").alias("held_id"), F.col("row_key").alias("held_key"), "words")
    found = rows.join(held, (F.col("row_key") == F.col("held_key")) & F.col("doc_id").eqNullSafe(F.col("held_id")), "left")
    form = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}.@_%+-])(?:"), F.array_join("words", "|"),
                    F.lit(r")(?![\p{L}\p{N}@_%+-]|\.[\p{L}\p{N}])"))
    words = F.transform(_matches(F.col("text"), form), lambda m: F.struct(F.lit("word").alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    spans = F.transform(identifiers(F.col("text")), lambda i: F.struct(
        i["kind"].alias("kind"), i["start"].alias("start"), i["end"].alias("end")))
    spans = F.concat(spans, F.coalesce(F.when(F.col("words").isNotNull(), words), F.array().cast(_SPANS)))
    return found.select("row", "text", spans.alias("spans")).select("row", "spans", _sanitised(F.col("text"), F.col("spans")).alias("sanitised"))
