"""Document fingerprints from closed syncmers of words.

A run of ``k`` words is an anchor if the smallest hash among its inner runs of ``s``
words lies at its first or last place. That depends on the run alone, so an edit
elsewhere never moves an anchor, and two documents that share a passage share the
anchors in it. A fingerprint keeps every anchor with the place of its first word, and
texts are compared by the anchors that match in order. Everything is a column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it in several places."""
    return F.transform(F.array(value), use)[0]


_ANCHORS = "array<struct<at:int,hash:bigint>>"


def fingerprint(text: Column, k: int = 5, s: int = 2) -> Column:
    """The closed syncmers of a text in order: ``at``, the place of the first word, and ``hash``.

    A text with words but no anchor has one: the hash of all its words. A null text or
    one without words has none.
    """
    last = k - s  # place of the last inner run
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def chosen(h: Column) -> Column:
        n = F.size(h)
        inner = F.transform(F.sequence(F.lit(0), F.greatest(n - s, F.lit(0))), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(s)]))

        def closed(runs: Column) -> Column:
            def edge(i: Column) -> Column:
                low = F.least(*[F.get(runs, i + j) for j in range(last + 1)])
                return (F.get(runs, i) == low) | (F.get(runs, i + last) == low)

            return F.transform(F.filter(F.sequence(F.lit(0), n - k), edge), lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(h, i + j) for j in range(k)]).alias("hash")))

        found = F.when(n >= k, _let(inner, closed)).otherwise(F.array().cast(_ANCHORS))
        return _let(found, lambda f: F.when((F.size(f) == 0) & (n > 0), F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(h).alias("hash")))).otherwise(f))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), chosen)


def anchors(text: Column, **runs) -> Column:
    """The hashes of a text's fingerprint, in order."""
    return fingerprint(text, **runs)["hash"]


def sketch(prints: Column, size: int = 64) -> Column:
    """The ``size`` smallest distinct hashes of a fingerprint; all of them if there are fewer."""
    return F.slice(F.sort_array(F.array_distinct(prints["hash"])), 1, size)


def _numbered(prints: Column, side: int) -> Column:
    """Anchors by hash; ``nth`` tells equal ones apart."""
    def number(s: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i)["hash"] != F.get(s, i - 1)["hash"]))

        def group(first: Column, after: Column) -> Column:
            return F.transform(F.sequence(first, after - 1), lambda i: F.struct(F.get(s, i)["hash"].alias("hash"), (i - first).alias("nth"), F.lit(side).alias("side"), F.get(s, i)["at"].alias("at")))

        return _let(firsts, lambda f: F.flatten(F.transform(f, lambda first, j: group(first, F.coalesce(F.get(f, j + 1), F.size(s))))))

    return _let(F.sort_array(F.transform(prints, lambda x: F.struct(x["hash"].alias("hash"), x["at"].alias("at")))), number)


def _rising(places: Column) -> Column:
    """Length of the longest rising subsequence."""
    def step(ends: Column, x: Column) -> Column:
        # ends[i] is the least place at which a rising subsequence of i + 1 places ends.
        put = _let(F.size(F.filter(ends, lambda e: e < x)), lambda k: F.concat(F.slice(ends, F.lit(1), k), F.array(x), F.slice(ends, k + 2, F.size(ends))))
        return F.when(F.coalesce(F.get(ends, F.size(ends) - 1) < x, F.lit(True)), F.concat(ends, F.array(x))).otherwise(put)

    return F.aggregate(places, F.array().cast("array<int>"), step, lambda ends: F.size(ends))


def matched(a: Column, b: Column) -> Column:
    """How many anchors of two fingerprints match in order.

    Of a hash that a text has several times, the first matches the other text's first,
    the second its second, and so on.
    """
    def in_order(a: Column, b: Column) -> Column:
        def places(both: Column) -> Column:
            twins = F.filter(F.sequence(F.lit(1), F.size(both) - 1), lambda i: (F.get(both, i)["hash"] == F.get(both, i - 1)["hash"]) & (F.get(both, i)["nth"] == F.get(both, i - 1)["nth"]))
            return F.sort_array(F.transform(twins, lambda i: F.struct(F.get(both, i - 1)["at"].alias("a"), F.get(both, i)["at"].alias("b"))))["b"]

        return F.when(F.arrays_overlap(a["hash"], b["hash"]), _rising(_let(F.sort_array(F.concat(_numbered(a, 0), _numbered(b, 1))), places))).otherwise(0)

    # What both texts begin with matches as it is.
    same = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int") - 1

    def after(n: Column) -> Column:
        rest = F.struct(*[F.slice(x, n + 1, F.size(x)).alias(name) for x, name in ((a, "a"), (b, "b"))])
        return n + _let(rest, lambda r: in_order(r["a"], r["b"]))

    return _let(same, lambda n: F.when(n < 0, F.size(a)).otherwise(after(n)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two fingerprints that match in order, 0 to 1.

    Two texts without words are alike.
    """
    return _let(matched(a, b), lambda m: F.coalesce(F.try_divide(m.cast("double"), (F.size(a) + F.size(b) - m).cast("double")), F.lit(1.0)))


def _hex(number: Column, digits: int) -> Column:
    return F.lower(F.lpad(F.hex(number), digits, "0"))


def printed(prints: Column) -> Column:
    """A fingerprint as text: for each anchor 8 hex digits of its place and 16 of its hash."""
    return F.array_join(F.transform(prints, lambda x: F.concat(_hex(x["at"], 8), _hex(x["hash"], 16))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: ``columns`` of the row that follows by falling ``doc_id``.

    The first row follows the last. Null ids come last; rows of equal id are ordered by
    text. Rows are sorted within ranges of ids, and each range also gets the first row
    of the range after it, so the texts are shuffled once and no task sorts them all.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("_id", [k / n for k in range(1, n)], 10_000).alias("c")).first()["c"]
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(bounds, lambda c: c < F.col("_id"))))
    tops = sorted((r["_range"], r["top"]) for r in ranged.groupBy("_range").agg(F.max("_id").alias("top")).collect())
    if not tops:
        return docs.drop("_id").withColumn("next", F.struct(*columns))
    # The row that closes each range: the top of the range below, or of the highest one.
    after = {tops[k - 1][1]: here for k, (here, _) in enumerate(tops)}
    closes = F.create_map(*[F.lit(x) for pair in after.items() for x in pair])
    order = [F.col("text"), *[F.col(c) for c in columns if c != "text"]]
    closing = docs.where(F.col("_id").isin(list(after))).groupBy("_id").agg(F.min(F.struct(*order)).alias("_first")).select(
        F.element_at(closes, F.col("_id")).alias("_range"), "_first.*", F.lit(True).alias("_closes"))
    rows = ranged.withColumn("_closes", F.lit(False)).unionByName(closing, allowMissingColumns=True)
    window = Window.partitionBy("_range").orderBy("_closes", F.desc("_id"), *order)
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(window)).where(~F.col("_closes")).drop("_id", "_range", "_closes")


def edited_copies(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last third comes from the next document.

    Takes ``doc_id`` and ``text``; other columns are ignored, null texts count as
    empty. ``near_edited`` and ``near_next`` compare a text's fingerprint with that of
    its edited copy and of the next document. ``sketch`` is a short form of the
    fingerprint for looking up candidates: 16 hex digits for each of its smallest hashes.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - cut), F.col("next.text").substr(F.lit(1), cut))
    # Fingerprints are larger than texts, so the next one is made anew rather than shuffled.
    rows = with_next(own, ["text"]).select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("own"), fingerprint(F.col("next.text")).alias("after"), edited.alias("edited"))
    rows = rows.select("*", fingerprint(F.col("edited")).alias("changed"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"), printed(F.col("own")).alias("fingerprint"), printed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"),
        F.array_join(F.transform(sketch(F.col("own")), lambda h: _hex(h, 16)), "").alias("sketch"))
