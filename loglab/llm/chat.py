"""Convert a chat service's event log into training text with a loss mask.

An event has `conv_id`, `seq`, `turn`, `kind`, `role` and `text`. `turn` is the position of the message
it applies to, and `seq` orders the events within a conversation. The event kinds are:

- `message` and `edit` set the full text of the message.
- `regenerate` discards the accumulated text and restarts from the event's text, which is usually empty.
- `delta` appends a streamed chunk.
- `delete` removes the message, unless a later `message`, `edit` or `regenerate` restores it.

Conversations are processed and rendered in parts of `turns_per_part` turns, so that a very long
conversation causes neither a skewed task nor an oversized value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType

from loglab.llm.corpus import Batches, map_batches
from loglab.operators.joins import lookup_join
from loglab.session import spool

TURNS_PER_PART = 256
RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
TRAINED_ROLES = ("assistant",)
ESCAPE = "\\"
DIGEST_BATCH_SIZE = 4096
AUDIT_COLUMNS = (
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as `start`, role, `body`, text, `end`.

    `reserved` lists additional strings that the model's tokenizer treats as control tokens. In roles and
    texts, control strings are escaped with a backslash after their first character, and backslashes are doubled.
    """

    start: str = "<s>[INST]"
    body: str = "[/INST]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<unk>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in `text`."""
        control_start_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{control_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    train_on_end: bool = False,
) -> DataFrame:
    """Apply `fold_events` followed by `render_messages`, using a single shuffle."""
    return render_messages(fold_events(events, turns_per_part), template, train_on_end)


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Reduce the event log to each message's final state: `conv_id`, `part`, `turn`, `role` and `text`.

    Events are deduplicated, and those with a null or unknown kind are dropped. A null `seq` sorts
    last; ties on `seq` put deltas after other kinds, then sort by kind, text and role. A message
    takes the latest non-null role among its events. A null text or role becomes an empty string. Null
    `conv_id` values form one conversation, and null `turn` values one message that sorts last.
    """
    valid_df = events.where(F.col("kind").isin("delta", *RESET_EVENT_KINDS)).select(
        "conv_id",
        _part_index(turns_per_part).alias("part"),
        *("turn", "seq", "kind", "role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    deduped_df = valid_df.repartition("conv_id", "part").distinct()

    is_delta = F.col("kind") == "delta"
    newest_first = (
        F.desc_nulls_first("seq"),
        is_delta.desc(),
        F.desc("kind"),
        F.desc("text"),
        F.desc("role"),
    )
    message_window = Window.partitionBy("conv_id", "part", "turn").orderBy(
        *newest_first
    )
    is_superseded = (
        F.count_if(~is_delta).over(
            message_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    ranked_df = deduped_df.withColumns(
        {"age": F.row_number().over(message_window), "current": ~is_superseded}
    )

    chunks = F.sort_array(
        F.collect_list(F.when(F.col("current"), F.struct("age", "text"))), asc=False
    )
    messages_df = ranked_df.groupBy("conv_id", "part", "turn").agg(
        F.coalesce(
            F.min_by("role", F.when(F.isnotnull("role"), F.col("age"))), F.lit("")
        ).alias("role"),
        F.array_join(chunks["text"], "").alias("text"),
        F.bool_or(F.col("current") & (F.col("kind") == "delete")).alias("deleted"),
    )
    return messages_df.where("NOT deleted").drop("deleted")


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on_end: bool = False,
) -> DataFrame:
    """Render messages into one row per conversation part: `conv_id`, `part`, `formatted` and `loss_spans`.

    Spans are 0-based code point offsets into `formatted` and cover the text of each assistant turn,
    plus its end marker if `train_on_end` is set. Concatenating the parts in order, with a null `part`
    last, gives the full conversation. A conversation with no remaining messages produces no rows.
    """
    turns_df = messages.select(
        *("conv_id", "part", "turn"),
        F.concat(
            F.lit(template.start), template.escape(F.col("role")), F.lit(template.body)
        ).alias("head"),
        F.concat(template.escape(F.col("text")), F.lit(template.end)).alias("tail"),
        F.col("role").isin(*TRAINED_ROLES).alias("trained"),
    )
    turn_end = F.sum(F.length("head") + F.length("tail")).over(
        Window.partitionBy("conv_id", "part").orderBy("turn")
    )
    excluded_end_chars = 0 if train_on_end else len(template.end)
    loss_span = F.struct(
        turn_end - F.length("tail"), turn_end - excluded_end_chars
    ).cast("struct<start: int, stop: int>")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", F.concat("head", "tail").alias("text")))
    )
    return (
        turns_df.withColumn("span", F.when(F.col("trained"), loss_span))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["text"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")),
        )
        .toDF("conv_id", "part", "formatted", "loss_spans")
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text back into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            F.substr(turn, F.lit(len(template.start) + 1)), re.escape(template.body), 2
        )
        return F.struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.end)), ""), parse_turn
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by the loss spans, concatenated without a separator."""
    span_texts = F.transform(
        spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["stop"] - span["start"]
        ),
    )
    return template.unescape(F.array_join(span_texts, ""))


def audit_event_log(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Audit an event log; equivalent to `format_chats` followed by `audit_chats`, with less shuffling.

    Single-part conversations are parsed in the task that rendered them. Only multi-part conversations,
    which are identified from the id columns alone, are shuffled a second time.
    """
    is_split = F.expr(
        "min(part) < max(part) OR count(part) NOT IN (0, count(*)) AS is_split"
    )
    conversations_df = (
        events.select("conv_id", _part_index(turns_per_part).alias("part"))
        .groupBy("conv_id")
        .agg(is_split)
    )
    # Wrap the join key in a struct to make the join null-safe.
    multi_part_keys_df = spool(
        conversations_df.where("is_split").select(
            F.struct("conv_id").alias("conversation")
        )
    )
    keyed_df = events.withColumn("conversation", F.struct("conv_id"))
    single_part_df, multi_part_df = (
        format_chats(
            lookup_join(keyed_df, multi_part_keys_df, ["conversation"], how),
            template,
            turns_per_part,
        )
        for how in ("left_anti", "left_semi")
    )
    parsed_df, counts, hash_inputs = _parse_parts_for_audit(single_part_df, template)
    digests = {name: F.sha2(data, 256) for name, data in hash_inputs.items()}
    return (
        parsed_df.withColumns(counts | digests)
        .select("conv_id", *AUDIT_COLUMNS)
        .union(audit_chats(multi_part_df, template))
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute per-conversation counts and checksums from rendered parts, for reconciliation with the source.

    `turns_sha256` hashes role, newline, text, newline for every turn, and `loss_sha256` hashes the output
    of `extract_loss_text`. Hashing is sequential, so a conversation's parts stream through one task in order.
    """
    partitioned_df = parts.select(
        "conv_id", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    parsed_df, counts, hash_inputs = _parse_parts_for_audit(
        partitioned_df.sortWithinPartitions("conv_id", F.asc_nulls_last("part")),
        template,
    )
    count_cols = list(counts)
    hash_cols = list(hash_inputs)
    schema = parts.select("conv_id").schema.toNullable()
    for name in AUDIT_COLUMNS:
        schema.add(name, LongType() if name in counts else StringType())
    arrow_schema = to_arrow_schema(schema)

    def aggregate_conversations(batches: Batches) -> Iterator[dict]:
        for conv_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            totals, digests = dict.fromkeys(count_cols, 0), {
                name: hashlib.sha256() for name in hash_cols
            }
            for row in rows:
                totals = {name: total + row[name] for name, total in totals.items()}
                for name, digest in digests.items():
                    digest.update(row[name])
            yield {
                "conv_id": conv_id,
                **totals,
                **{name: digest.hexdigest() for name, digest in digests.items()},
            }

    def audit_partition(batches: Batches) -> Batches:
        results = aggregate_conversations(batches)
        while rows := list(islice(results, DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(
        parsed_df.withColumns(counts | hash_inputs).select("conv_id", *AUDIT_COLUMNS),
        audit_partition,
        schema,
    )


def _part_index(turns_per_part: int) -> Column:
    """Floor-divide `turn` by `turns_per_part`; exact for any 64-bit value."""
    return F.expr(f"turn DIV {turns_per_part:d} - int(turn % {turns_per_part:d} < 0)")


def _parse_parts_for_audit(
    parts: DataFrame, template: ChatTemplate
) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
    """Return the parsed parts, plus column expressions for the counts to sum and the bytes to hash."""
    text, newline = F.col("formatted"), F.lit("\n")
    parsed_df = parts.select(
        *("conv_id", "part", "formatted"),
        parse_turns(text, template).alias("turns"),
        extract_loss_text(text, F.col("loss_spans"), template).alias("loss"),
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
        ),
        "",
    )
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length("formatted"),
    }
    hash_inputs = {
        "turns_sha256": transcript.cast("binary"),
        "loss_sha256": F.col("loss").cast("binary"),
    }
    return parsed_df, counts, hash_inputs
