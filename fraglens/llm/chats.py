"""Chat transcripts without the partial snapshots that a chat service logs on the way.

A service that logs the whole conversation after every turn leaves a chain of
ever longer copies.  Every conversation gets a rolling hash of its first one,
two, three ... turns; one whose full hash is another's hash at that length is
a snapshot of it and goes.  Only the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.storage import stored


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Per turn of each conversation: its place ``n`` from 1, two hashes of all turns up to it, ``whole`` at the last."""
    own = Window.partitionBy("conv_id")
    ordered = own.orderBy("turn", "role", "text")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = (F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text"))
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .dropDuplicates(["conv_id", "turn", "role", "text"]).withColumn("n", F.row_number().over(ordered)))
    rolling = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "n", *said)).over(upto)
    return rows.select("conv_id", "n", rolling("a").alias("a"), rolling("b").alias("b"),
                       F.lead("n").over(ordered).isNull().alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that no longer one begins with; of equal ones the smallest."""
    prefixes = stored(turn_prefixes(turns), "turn_prefixes")
    key = ["n", "a", "b"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("NOT whole").select(*key).distinct(), key, "left_anti").select("conv_id")


def rendered_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``chat`` of every maximal conversation.

    A chat is its turns in order, each as ``<|role|>``, a line break, the text
    and a line break.  Repeated rows count once; turns with one number are
    ordered by role and text; a null role reads ``unknown`` and a null text is
    empty; rows without ``conv_id`` form one conversation.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    whole = turns.join(kept, turns["conv_id"].eqNullSafe(kept["kept_id"]), "left_semi").groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"),
                                                    F.coalesce(t["text"], F.lit("")), F.lit("\n")))
    return whole.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("chat"))
