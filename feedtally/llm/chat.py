"""Build training texts with loss masks from chat service event logs.

A log has one row per event: ``conv_id``, ``seq`` (its order in the conversation), ``turn`` (the message it applies to),
``kind``, ``role`` and ``text``. The event kinds are:

- ``message``: starts a message with this text. Multiple messages in one turn are all kept, in order.
- ``delta``: appends the text to the turn's latest message.
- ``edit``: replaces that message's text and rewinds the conversation to this turn.
- ``regenerate``: restarts that message, with this text or subsequent deltas, and rewinds the conversation to this turn.

Rewinding to a turn discards all events previously logged for later turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtally.llm.chat_template import ChatTemplate
from feedtally.llm.expressions import null_to_empty
from feedtally.llm.tables import read_corpus

MESSAGE, DELTA, EDIT, REGENERATE = KINDS = ("message", "delta", "edit", "regenerate")

# Conversations are replayed and rendered in parts of this many turns, to spread very long ones across tasks.
TURNS_PER_PART = 256

# Batch size for converting rows between Arrow and Python.
BATCH_ROWS = 256

_RENDERED_SCHEMA = (
    "formatted string, loss_spans array<struct<start bigint, end bigint>>"
)
_SUMMARY_SCHEMA = "struct<n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint>"


def turns_to_events(conversations: DataFrame) -> DataFrame:
    """Convert completed conversations (``conv_id``, ``turn``, ``role``, ``text``) to one message event per row."""
    kind = F.lit(MESSAGE).alias("kind")
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), "turn", kind, "role", "text"
    )


def format_chats(
    events: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events and render the final messages as ``conv_id``, ``part``, ``whole``, ``formatted``, ``loss_spans``.

    A conversation's text is its parts concatenated in order. Most have events in a single part, flagged ``whole``.
    ``loss_spans`` holds the ``start`` and ``end`` of each training target, as code point offsets within the part.

    Null text is treated as empty, as is a role missing from all of a message's events. Null turns and sequence numbers
    sort last, and rows with a null ``conv_id`` form one conversation. Ties are broken by kind (in ``KINDS`` order), role
    and text. Duplicate message rows are separate messages; other duplicate events are redeliveries and are
    deduplicated. Events of unknown or null kind are skipped. A part whose turns were all discarded produces no row, nor
    does an empty log. Text length is unlimited, and extra columns are ignored.
    """
    max_bigint = F.lit((1 << 63) - 1)
    turn = F.coalesce(F.col("turn").cast("bigint"), max_bigint)
    normalized_df = events.where(F.col("kind").isin(*KINDS)).select(
        "conv_id",
        F.call_function("div", turn, F.lit(turns_per_part)).alias("part"),
        turn.alias("turn"),
        F.coalesce(F.col("seq").cast("bigint"), max_bigint).alias("seq"),
        "kind",
        F.make_valid_utf8("role").alias("role"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    sort_keys = (
        "turn",
        "seq",
        F.array_position(F.lit(list(KINDS)), F.col("kind")),
        null_to_empty("role"),
        "text",
    )
    with_carryover_df = normalized_df.unionByName(
        _build_carryover_edits(normalized_df), allowMissingColumns=True
    )
    sorted_df = with_carryover_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_rows in groupby(rows, itemgetter(0, 1)):
            first_row = next(part_rows)
            formatted, spans = template.render(
                replay_events(row[2:] for row in chain([first_row], part_rows))
            )
            if formatted:
                yield *key, first_row[2] is not None, formatted, spans

    return _map_partitions(
        sorted_df, render_partition, f"part bigint, whole boolean, {_RENDERED_SCHEMA}"
    )


def _build_carryover_edits(events: DataFrame) -> DataFrame:
    """Build a leading null-turn edit for each part of a split conversation, carrying earlier parts' latest rewind."""
    rewind_seq = F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq")))
    parts_df = events.groupBy("conv_id", "part").agg(rewind_seq.alias("rewound"))
    window = Window.partitionBy("conv_id").orderBy("part")
    prev_rewind_seq = F.max("rewound").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_split = F.count("*").over(window.rowsBetween(-1, 1)) > 1
    carryover_df = parts_df.withColumns(
        {"seq": F.coalesce(prev_rewind_seq, F.lit(-(1 << 63))), "is_split": is_split}
    )
    return carryover_df.where("is_split").select(
        "conv_id", "part", "seq", F.lit(EDIT).alias("kind")
    )


def replay_events(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Yield each final message's role and text from (turn, seq, kind, role, text) events sorted by turn and seq."""
    rewind_seq = float("-inf")
    for turn, turn_events in groupby(events, itemgetter(0)):
        roles, texts, prev_event = [], [], None
        for event in turn_events:
            _, seq, kind, role, text = event
            if seq < rewind_seq or (event == prev_event and kind != MESSAGE):
                continue
            if kind == MESSAGE or not texts:
                roles.append("")
                texts.append([])
            if kind in (EDIT, REGENERATE):
                texts[-1], rewind_seq = [], seq
            texts[-1].append(text)
            roles[-1], prev_event = roles[-1] or role or "", event
        if turn is not None:
            yield from zip(roles, map("".join, texts), strict=True)


def summarize_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Parse the output of :func:`format_chats` and return counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Single-part conversations are summarized map-side. Only split ones have their text shuffled:
    a digest must be computed sequentially, so their parts stream through a single task one at a time.
    """

    def summarize_single_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, is_whole, *rendered in rows:
            yield conv_id, part, *(
                (_summarize_conversation([rendered], template), None, None)
                if is_whole
                else (None, *rendered)
            )

    def finalize_summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, summary), parts in groupby(rows, itemgetter(0, 2)):
            yield conv_id, (
                tuple(summary.values())
                if summary
                else _summarize_conversation((row[3:] for row in parts), template)
            )

    rendered_df = formatted_df.select(
        "conv_id", "part", "whole", "formatted", "loss_spans"
    )
    partial_df = _map_partitions(
        rendered_df,
        summarize_single_part,
        f"part bigint, summary {_SUMMARY_SCHEMA}, {_RENDERED_SCHEMA}",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_partitions(
        sorted_df, finalize_summaries, f"summary {_SUMMARY_SCHEMA}"
    ).select("conv_id", "summary.*")


def _summarize_conversation(
    parts: Iterable[Sequence], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        formatted_chars += len(text)
        for role, content in template.parse(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], columns_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields ``conv_id`` followed by the ``columns_ddl`` fields."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), BATCH_ROWS)
        )
        results = func(
            row
            for rows in slices
            for row in zip(*rows.to_pydict().values(), strict=True)
        )
        while batch := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    return df.mapInArrow(process_batches, schema)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant messages."""
    return format_chats(
        turns_to_events(read_corpus(spark, data_dir, "conversations")), ChatTemplate()
    )
