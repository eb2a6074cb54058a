"""Dialogues rendered once for every participant.

In each rendering one speaker is the assistant and is trained on; everybody else
is a user under their own name. Long conversations are cut into parts of a
bounded number of turns, so no conversation has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subsight.session import materialize
from subsight.tables import read_table

PART_TURNS = 256
END = "<|end|>\n"


def _plain(text: str | None) -> str:
    """Text that cannot be taken for a marker of the template."""
    return (text or "").replace("<|", "< |")


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict]]:
    """The dialogue as ``speaker`` sees it, and the character spans that it is trained on."""
    out, at, spans = [], 0, []
    for turn in turns:
        role = turn["role"]
        if role == speaker:
            head = "<|assistant|>\n"
        elif role == "system":
            head = "<|system|>\n"
        else:
            head = f"<|user name={_plain(role) or 'unknown'}|>\n"
        body = _plain(turn["text"]) + END
        if role == speaker:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(head + body)
        at += len(head) + len(body)
    return "".join(out), spans


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with ``place``, their number within the conversation.

    All turns are sorted across the cluster, so a conversation of any length is
    spread over tasks; only the number of turns it has in each is added up.
    """
    keys = ["conv_id", "turn", "role", "tie"]
    turns = conversations.select("conv_id", "turn", "role", "text").distinct().withColumn("tie", F.xxhash64("text"))
    rows = materialize(turns.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "row", F.monotonically_increasing_id()), "turns")
    shares = rows.groupBy("conv_id", F.shiftright("row", 33).alias("task")).agg(F.min("row").alias("low"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task")) - F.col("n")
    shares = shares.select(F.col("conv_id").alias("_conv"), "task", "low", before.alias("before"))
    return rows.join(shares, rows["conv_id"].eqNullSafe(shares["_conv"]) & (F.shiftright("row", 33) == shares["task"])).select(
        "conv_id", "role", "text", (F.col("row") - F.col("low") + F.col("before")).alias("place"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every conversation from the side of each of its participants.

    Returns conv_id, speaker, part (from 0), n_turns, text and trained (spans of
    characters that the speaker says, each with its end marker). Turns go by
    turn, then role and text; repeated rows count once, a null text is empty. The
    system and turns without a role are never the assistant, so a conversation
    without other roles gives no row. Other columns are ignored.
    """
    turns = materialize(numbered_turns(conversations), "numbered-turns")
    parts = turns.groupBy("conv_id", F.floor(F.col("place") / part_turns).cast("int").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    speakers = turns.where("role <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    sides = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["_conv"])).select("conv_id", "speaker", "part", "turns")

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                turns = rows.column("turns").to_pylist()
                done = [render(t, s) for t, s in zip(turns, rows.column("speaker").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("conv_id"), rows.column("speaker"), rows.column("part"), pa.array(map(len, turns), pa.int32()),
                     pa.array([x[0] for x in done], pa.string()),
                     pa.array([x[1] for x in done], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["conv_id", "speaker", "part", "n_turns", "text", "trained"])

    return sides.mapInArrow(render_all, "conv_id long, speaker string, part int, n_turns int, text string, "
                                        "trained array<struct<start: int, end: int>>")


def run_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue of the conversations table from each participant's side."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
