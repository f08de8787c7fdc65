"""Render dialogues once for every participant, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), stretch: int = 4096) -> DataFrame:
    """Every turn of every dialogue as each of its participants sees it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. For each
    ``perspective`` the speaker of that name is ``assistant`` and its words are
    ``trained``; others are ``user`` with their ``name``. Narrators aren't participants
    and keep their role. The rendered dialogue is ``rendered`` of its rows by ``start``;
    ``start``, ``learn_from`` and ``end`` are places in it, and the characters from
    ``learn_from`` to ``end`` are those to learn (none if both are equal).

    A dialogue stays a set of rows, so its length has no bound; offsets are summed
    over stretches of turns first. Turns with equal numbers are ordered by speaker and
    text. A null speaker is ``unknown``, a null text empty; rows without ``conv_id`` or
    ``turn`` belong to dialogue null and come first. Markers inside a text or a
    speaker's name are taken apart, and line ends in a name become a space, so neither can
    end a turn or begin one. A dialogue of narrators only has no perspective.
    """
    plain = lambda words: F.regexp_replace(words, r"<\|(im_start|im_end)\|>", "<$1>")
    speaker = F.regexp_replace(plain(F.coalesce("role", F.lit("unknown"))), r"[\r\n]+", " ")
    rows = turns.select("conv_id", "turn", speaker.alias("speaker"), plain(F.coalesce("text", F.lit(""))).alias("text"))
    people = rows.where(~F.col("speaker").isin(*narrators)).select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own, narrated = F.col("speaker") == F.col("perspective"), F.col("speaker").isin(*narrators)
    head = F.concat(F.lit(START), F.when(narrated, F.col("speaker")).when(own, "assistant").otherwise(F.concat(F.lit("user name="), F.col("speaker"))), F.lit("\n"))
    seen = rows.join(people, rows["conv_id"].eqNullSafe(people["of"])).select(
        "conv_id", "perspective", "turn", F.when(narrated, F.col("speaker")).when(own, "assistant").otherwise("user").alias("role"), F.when(~own & ~narrated, F.col("speaker")).alias("name"),
        own.alias("trained"), F.concat(head, "text", F.lit(END)).alias("rendered"), F.length(head).alias("head"), F.floor(F.col("turn") / stretch).alias("stretch"))
    by = ["conv_id", "perspective"]
    past = Window.partitionBy(*by).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = seen.groupBy(*by, "stretch").agg(F.sum(F.length("rendered")).alias("long")).select(*[F.col(c).alias(f"_{c}") for c in (*by, "stretch")], F.coalesce(F.sum("long").over(past), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*by, "stretch").orderBy("turn", "role", "name", "rendered").rowsBetween(Window.unboundedPreceding, 0)
    placed = seen.withColumn("upto", F.sum(F.length("rendered")).over(within))
    joined = placed.join(offsets, [placed[c].eqNullSafe(offsets[f"_{c}"]) for c in (*by, "stretch")])
    end = F.col("offset") + F.col("upto")
    start = end - F.length("rendered")
    return joined.select(*by, "turn", "role", "name", "trained", "rendered", start.alias("start"), F.when(F.col("trained"), start + F.col("head")).otherwise(end).alias("learn_from"), end.alias("end"))
