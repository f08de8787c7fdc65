"""Personal data: patterned values, and terms that give a protected value away.

Emails, addresses, card and phone numbers are found by pattern. Each of them is a
protected entity. A term that stands next to one entity again and again, and seldom
elsewhere, tells who is meant even after the entity is gone. How much it tells is
measured over the whole corpus, as the pointwise mutual information of term and
entity divided by the information content of the entity: 1 means that the term
occurs with that entity only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.common import saved

#: Kinds in the order that breaks ties between spans; the last two are terms.
KINDS = ["email", "ip", "card", "phone", "term", "drop"]
#: What stands in for a span of each kind.
TAGS = ["<EMAIL>", "<IP>", "<CARD>", "<PHONE>", "<TERM>", ""]
# Possessive repeats and the looks behind keep the time linear in the text; they don't change what is found.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TERM = r"(?<![\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}\p{N}]{2,}+"
_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _matches(text: Column, pattern: str, rank: int, keep) -> Column:
    """Spans of the matches that ``keep`` accepts, in code points."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(keep(piece["hit"]), F.concat(state["out"], span)).otherwise(state["out"]).alias("out"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out")), step, lambda s: s["out"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def patterned(text: Column) -> Column:
    """Spans of emails, IP addresses, card and phone numbers, by start and then kind.

    A null text has none. Matches of one kind never overlap; those that fail their
    check (address parts up to 255, 12 to 19 card digits with a valid check digit, 9
    to 15 phone digits) are left out.
    """
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    none, text = F.array().cast(_SPANS), F.coalesce(text, F.lit(""))
    found = [
        F.when(text.contains("@"), _matches(text, _EMAIL, 0, lambda hit: hit.isNotNull())),
        F.when(text.rlike(r"[0-9]\.[0-9]"), _matches(text, _IP, 1, lambda hit: hit.rlike(rf"^{part}(?:\.{part}){{3}}$"))),
        F.when(text.rlike(r"[0-9][\x20-]?[0-9]"), _matches(text, _CARD, 2, lambda hit: F.length(_digits(hit)).between(12, 19) & F.call_function("luhn_check", _digits(hit)))),
        F.when(text.contains("+"), _matches(text, _PHONE, 3, lambda hit: F.length(_digits(hit)).between(9, 15))),
    ]
    return F.array_sort(F.concat(*[F.coalesce(f, none) for f in found]))


def _key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def revealing_terms(docs: DataFrame, threshold: float = 0.8, remove: float = 0.95, min_contexts: int = 3, reach: int = 80) -> DataFrame:
    """Terms that give a protected value in a text away, per distinct text.

    A term is judged if it stands within ``reach`` characters of the same value in at
    least ``min_contexts`` different surroundings, so copies of one text prove nothing.
    From a disclosure of ``threshold`` on it is generalised, from ``remove`` on
    dropped. Every text that holds the value gets the term, however far apart they
    stand. Returns ``text_key`` and the lower-case terms ``generalised`` and
    ``dropped``, only for texts that hold a value with such terms.
    """
    text = F.coalesce("text", F.lit(""))
    held = docs.select(text.alias("text")).select("text", patterned(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    near = saved(held.select(_key(F.col("text")).alias("text_key"), "text", F.length("text").alias("n"), F.explode("spans").alias("s")).select(
        "text_key", "n", "s", F.lower(F.expr("substring(text, s.start + 1, s.end - s.start)")).alias("entity"), F.greatest(F.col("s.start") - reach, F.lit(0)).alias("base"),
        F.expr(f"substring(text, greatest(s.start - {reach}, 0) + 1, s.end + {reach} - greatest(s.start - {reach}, 0))").alias("around")), "contexts")
    words = near.select("text_key", "n", "entity", "s", "base", "around", F.xxhash64("around").alias("context"), F.explode(_matches(F.col("around"), _TERM, 4, lambda hit: hit.isNotNull())).alias("w"))
    # Words at the edges may be cut, unless the text itself ends there; those inside the value go with it.
    first, last = F.col("base") == 0, F.col("base") + F.length("around") == F.col("n")
    whole = (first | (F.col("w.start") > 0)) & (last | (F.col("w.end") < F.length("around"))) & ((F.col("base") + F.col("w.end") <= F.col("s.start")) | (F.col("base") + F.col("w.start") >= F.col("s.end")))
    seen = words.where(whole).select(
        "text_key", "entity", "context", F.lower(F.expr("substring(around, w.start + 1, w.end - w.start)")).alias("term"))
    # Distinct texts are counted, not rows, here and below.
    pairs = seen.groupBy("entity", "term").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("text_key").alias("both")).where(F.col("contexts") >= min_contexts)
    pairs = saved(pairs, "pairs")
    holders = near.select("entity", "text_key").distinct()
    entities = holders.groupBy("entity").agg(F.count("*").alias("with_entity"))
    # Each of n copies of a text counts as 1 / n; rounding takes away what the sums of such shares are off.
    keyed = docs.select(_key(F.col("text")).alias("text_key"), "text")
    copies = saved(keyed.groupBy("text_key").agg(F.count("*").alias("n")), "copies")
    total = F.lit(copies.count())
    terms = (keyed.join(copies.where("n > 1"), "text_key", "left").select((1 / F.coalesce("n", F.lit(1))).alias("share"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))).alias("term"))
             .groupBy("term").agg(F.round(F.sum("share")).alias("with_term")))
    content = F.log(total / F.col("with_entity"))
    disclosure = F.when(content > 0, F.log(total * F.least("both", "with_term") / (F.col("with_entity") * F.col("with_term"))) / content).otherwise(0.0)
    judged = pairs.join(entities, "entity").join(terms, "term").select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= threshold)
    dropped = F.col("disclosure") >= remove
    telling = judged.groupBy("entity").agg(F.collect_set(F.when(~dropped, F.col("term"))).alias("generalised"), F.collect_set(F.when(dropped, F.col("term"))).alias("dropped"))
    return holders.join(telling, "entity").groupBy("text_key").agg(*[F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in ("generalised", "dropped")])


def _occurrences(text: Column, terms: Column, rank: int, values: Column) -> Column:
    """Spans of all places where one of the lower-case ``terms`` stands outside ``values``."""
    found = _matches(text, _TERM, rank, lambda hit: F.array_contains(terms, F.lower(hit)))
    outside = F.filter(found, lambda t: ~F.exists(values, lambda v: (v["start"] <= t["start"]) & (t["end"] <= v["end"])))
    return F.when(F.size(terms) > 0, outside).otherwise(F.array().cast(_SPANS))


def find(docs: DataFrame, **limits) -> DataFrame:
    """Add ``base_spans`` (by pattern) and ``spans`` (with revealing terms) to every row.

    ``docs`` needs ``text``. Columns of the same names are replaced. Null texts count
    as empty and have no spans.
    """
    terms = saved(revealing_terms(docs, **limits), "terms").withColumnsRenamed({"text_key": "_text_key", "generalised": "_generalised", "dropped": "_dropped"})
    found = docs.withColumns({"base_spans": patterned(F.col("text")), "_text_key": _key(F.col("text"))}).join(terms, "_text_key", "left")
    told = [_occurrences(F.col("text"), F.col(c), rank, F.col("base_spans")) for c, rank in (("_generalised", 4), ("_dropped", 5))]
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", *told))).drop("_text_key", "_generalised", "_dropped")


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its tag; of overlapping spans the first counts."""
    tags = F.array(*map(F.lit, TAGS))

    def step(state: Column, s: Column) -> Column:
        before = text.substr(state["at"] + 1, s["start"] - state["at"])
        free = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(free, F.concat(state["out"], F.array(before, F.element_at(tags, s["rank"] + 1)))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["out"], ""), text.substr(s["at"] + 1, F.length(text))))).otherwise(text)
