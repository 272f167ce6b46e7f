"""Test folding event logs into chat turns and formatting them. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from loglab.llm.chat import (
    ChatTemplate,
    audit_chats,
    audit_event_log,
    fold_events,
    format_chats,
)
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import bag, make_df

EVENT_SCHEMA = (
    "conv_id BIGINT, seq BIGINT, turn BIGINT, kind STRING, role STRING, text STRING"
)
OTHER_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ("<|im_end|>", "<|endoftext|>")
)


def fold_events_reference(events):
    roles, texts = {}, {}
    for conv_id, _, turn, kind, role, text in sorted(set(events)):
        key = conv_id, turn
        roles[key] = roles.get(key, "") if role is None else role
        prefix = texts.get(key, "") if kind == "delta" else ""
        texts[key] = (
            None if kind == "delete" or prefix is None else prefix + (text or "")
        )
    return Counter(
        (*key, roles[key], text) for key, text in texts.items() if text is not None
    )


def run_fold_events(spark, events):
    return bag(
        fold_events(with_clashing_columns(make_df(spark, EVENT_SCHEMA, events))),
        "conv_id",
        "turn",
        "role",
        "text",
    )


def test_fold_matches_reference_for_out_of_order_and_duplicate_events(spark):
    rng = random.Random(1)
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
    events = [
        (
            conv_id,
            seq,
            rng.randrange(4),
            rng.choice(kinds),
            rng.choice([None, None, "user", "tool"]),
            f"<{seq}>",
        )
        for conv_id in range(40)
        for seq in range(30)
    ]
    events += events[::3]
    rng.shuffle(events)
    assert run_fold_events(spark, events) == fold_events_reference(events)


def test_handles_nulls_sequence_ties_and_unknown_event_kinds(spark):
    events = [
        *[
            (1, None, 0, "delta", None, "d"),
            (1, 5, 0, "delta", None, "c"),
            (1, 5, 0, "delta", None, "b"),
        ],
        *[
            (1, 5, 0, "message", "user", "a"),
            (1, 6, 0, None, "tool", "x"),
            (1, 7, 0, "typing", "tool", "y"),
        ],
        *[
            (1, 1, None, "message", None, None),
            (None, 1, 0, "delta", "user", "e"),
            (2, 1, 0, "delete", None, None),
        ],
    ]
    assert run_fold_events(spark, events) == Counter(
        [(1, 0, "user", "abcd"), (1, None, "", ""), (None, 0, "user", "e")]
    )
    audited = audit_chats(format_chats(make_df(spark, EVENT_SCHEMA, events)))
    assert bag(audited, "conv_id", "n_turns") == {(1, 2): 1, (None, 1): 1}
    assert audit_chats(format_chats(make_df(spark, EVENT_SCHEMA, []))).collect() == []


def test_audit_event_log_matches_audit_chats_for_edge_case_turn_numbers(spark):
    turns = {
        None: [0, 9],
        1: [None],
        2: [None, 0],
        3: [-1, 0],
        4: [-4, -1],
        5: [-(2**63), 2**63 - 1],
        6: [0, 3, 3],
    }
    messages = [
        (conv_id, 0, turn, "message", "assistant", f"<{turn}>")
        for conv_id in turns
        for turn in turns[conv_id]
    ]
    events = with_clashing_columns(
        make_df(spark, EVENT_SCHEMA, [*messages, (6, 1, 99, "typing", None, None)])
    )
    parts = format_chats(events, turns_per_part=4)
    assert set(bag(parts, "conv_id", "part")) == {
        (row[0], None if row[2] is None else row[2] // 4) for row in messages
    }
    assert bag(audit_event_log(events, turns_per_part=4)) == bag(audit_chats(parts))
    assert audit_event_log(make_df(spark, EVENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "train_on_end, masked", [(False, r"😀<\/s>\\"), (True, r"😀<\/s>\\</s>")]
)
def test_template_delimits_turns_and_loss_mask_covers_assistant_text(
    spark, train_on_end, masked
):
    events = [
        (1, 0, 0, "message", "user", "[INST] hi"),
        (1, 1, 1, "message", "assistant", "😀</s>\\"),
    ]
    (row,) = format_chats(
        make_df(spark, EVENT_SCHEMA, events), train_on_end=train_on_end
    ).collect()
    assert (
        row.formatted
        == r"<s>[INST]user[/INST][\INST] hi</s><s>[INST]assistant[/INST]😀<\/s>\\</s>"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [masked]


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_round_trip_preserves_adversarial_text_and_long_conversations(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        *(control[:3] for control in template.controls),
        *"\\\n$1<[]>é😀 ",
    ]

    def generate_turn():
        role = rng.choice(["user", "assistant", "assistant", "system", template.body])
        return role, "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {n: [generate_turn() for _ in range(1 + n % 5)] for n in range(60)}
    conversations[-1] = [
        *(generate_turn() for _ in range(700)),
        ("assistant", generate_text(1, 30_000)),
    ]
    events = [
        (n, i, i, "message", *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parts = format_chats(
        make_df(spark, EVENT_SCHEMA, events), template, turns_per_part=50
    )

    rows, expected = parts.collect(), Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        formatted_length = sum(
            len(row.formatted) for row in rows if row.conv_id == conv_id
        )
        expected[
            conv_id,
            len(turns),
            turns_digest,
            len(assistant_text),
            loss_digest,
            formatted_length,
        ] += 1
    assert bag(audit_chats(parts, template)) == expected
    assert (
        bag(
            audit_event_log(
                make_df(spark, EVENT_SCHEMA, events), template, turns_per_part=50
            )
        )
        == expected
    )
    assert sum(row.formatted.count(template.end) for row in rows) == len(events)
    assert max(row.formatted.count(template.start) for row in rows) == 50


def test_format_chats_uses_single_shuffle(spark, capsys):
    format_chats(
        make_df(spark, EVENT_SCHEMA, [(1, 0, 0, "message", "user", "hi")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_template_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(body="\n")
