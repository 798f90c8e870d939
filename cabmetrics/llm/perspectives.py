"""Render a dialogue once per participant, with that participant as the assistant.

The other speakers appear as named users, and the loss mask marks what the
chosen participant says, so that one conversation trains a model in every role.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
RENDERED = ("conv_id {id}, segment long, speaker string, n_turns int, text string, "
            "mask array<struct<start:int,end:int>>")


def render(turns: Iterable[dict], speaker: str, context_roles: Sequence[str]) -> tuple[str, list[dict]]:
    """The text seen from ``speaker`` and the character spans that ``speaker`` is trained on.

    A trained span holds what was said and the closing tag.  Turn markers
    inside a message are split by a zero-width space, so that no message can
    open or close a turn.
    """
    parts, mask, at = [], [], 0
    for turn in turns:
        role, said = turn["role"], (turn["text"] or "").replace("<|", "<\u200b|")
        own = role == speaker
        if own:
            head = f"{START}assistant\n"
        elif role in context_roles:
            head = f"{START}{role}\n"
        else:
            head = f"{START}user name={role or 'unknown'}\n"
        body = said + END
        if own:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), mask


def rotate_perspectives(turns: DataFrame, context_roles: Sequence[str] = ("system",),
                        segment_turns: int = 512, most_chars: int = 1 << 22) -> DataFrame:
    """One row per conversation, participant and segment.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``context_roles`` speak in every rendering but are no
    participants.  A conversation is cut by turn number into segments of
    ``segment_turns``, so that no conversation has to fit into one row; its segments in
    order give the whole dialogue.

    Exact repeats of a row count once.  Turns with the same number are ordered
    by role and text.  Turns without a number come last, in a segment of their
    own (``segment`` is NULL).  A turn without a role is shown as the user
    ``unknown``, who is no participant.  A NULL text is an empty message.  Tasks hand on what they
    rendered once it exceeds ``most_chars``.
    """
    said = (turns.select("conv_id", "turn", "role", "text").distinct()
            .withColumn("segment", F.floor(F.col("turn") / segment_turns)))
    speakers = (said.where(F.col("role").isNotNull() & ~F.col("role").isin(*context_roles))
                .groupBy("conv_id").agg(F.array_sort(F.collect_set("role")).alias("speakers"))
                .withColumnRenamed("conv_id", "speakers_conv"))
    segments = said.groupBy("conv_id", "segment").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    whole = segments.join(speakers, F.col("conv_id").eqNullSafe(F.col("speakers_conv"))).drop("speakers_conv")
    context = tuple(context_roles)
    ship_package(turns.sparkSession)

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "segment", "speaker", "n_turns", "text", "mask"]
        for batch in batches:
            rows, size = [], 0
            for row in batch.itertuples(index=False):
                for speaker in row.speakers:
                    text, mask = render(row.turns, speaker, context)
                    rows.append((row.conv_id, row.segment, speaker, len(row.turns), text, mask))
                    size += len(text)
                    if size > most_chars:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return whole.mapInPandas(rendered, RENDERED.format(id=dict(turns.dtypes)["conv_id"]))
