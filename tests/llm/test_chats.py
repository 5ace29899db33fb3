"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, rows
from tests.llm.corpora import LONG_TEXT, make_corpus
from tripmart.llm.chat_digests import digest_chats
from tripmart.llm.chat_layouts import (
    LAYOUTS,
    TurnSpec,
    TurnListSpec,
    group_turns,
    to_canonical_turns,
)
from tripmart.llm.chat_template import (
    format_chats,
    extract_loss_text,
    parse_formatted_chat,
)
from tripmart.llm.scratch import materialize_result

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
TURN_TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}


def make_chat_records(spark, *records):
    texts = (
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    )
    return make_corpus(
        spark,
        enumerate(texts),
        {"number": "int", "record": "string", "turns": "string"},
    )


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"role": role, "content": [{"text": text[0]}, {"text": text[1:]}]}
        for role, text in SAMPLE_TURNS
    ]
    examples = {
        "messages": messages(SAMPLE_TURNS),
        "message_parts": {"messages": parts, "system": None},
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"value": "Hello", "from": "gpt"},
            ]
        },
        "instruction": {"instruction": "Hi", "output": "Hello"},
        "instruction_context": {
            "instruction": "Hi",
            "context": "",
            "response": "Hello",
        },
        "prompt": {"completion": "Hello", "prompt": "Hi", "meta": {"tags": ["a"]}},
        "question": {"question": "Hi", "answer": "Hello"},
    }
    actual = rows(
        to_canonical_turns(make_chat_records(spark, *examples.values())).orderBy(
            "number"
        ),
        "layout",
        "turns",
    )
    assert actual == [(layout, SAMPLE_TURNS) for layout in LAYOUTS]


def test_schema_fingerprint_depends_on_fields_not_order_or_values(spark):
    same_schema = [{"instruction": "a", "input": "b", "output": 1, "system": "s"}]
    same_schema += [{"system": None, "output": "", "input": None, "instruction": "c"}]
    unrecognized = [
        {"ask": "a"},
        {"ask": ["a"]},
        {"prompt": "a", "completion": "b", **messages(SAMPLE_TURNS)},
    ]
    result_df = to_canonical_turns(
        make_chat_records(spark, *same_schema, *unrecognized)
    ).orderBy("number")
    first, second, *others = rows(result_df, "schema_fingerprint", "turns")
    assert first == (
        second[0],
        [("system", "s"), ("user", "a\n\nb"), ("assistant", "1")],
    )
    assert len(set(others)) == 3 and all(turns is None for _, turns in others)


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    posts_spec = TurnListSpec("data.posts[]", "author.kind", "body", {"asker": "user"})
    layouts = {"thread": (posts_spec, TurnSpec("assistant", ("best",)))}
    thread = {
        "data": {"posts": [{"author": {"kind": "asker"}, "body": "Hi"}]},
        "best": "Hello",
    }
    assert rows(
        to_canonical_turns(make_chat_records(spark, thread), layouts), "turns"
    ) == [(SAMPLE_TURNS,)]
    with pytest.raises(ValueError, match="cannot be told apart"):
        to_canonical_turns(
            make_chat_records(spark), {**layouts, "twin": layouts["thread"]}
        )


def test_renders_template_and_loss_mask(spark):
    formatted_df = format_chats(
        make_chat_records(spark, messages([("user", "é"), ("assistant", "<|a\\")]))
    )
    expected_text = (
        "<|im_start|>user\né<|im_end|>\n<|im_start|>assistant\n<\\|a\\<|im_end|>\n"
    )
    assert rows(formatted_df, "formatted", "loss_mask") == [(expected_text, [(51, 56)])]


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    rng = random.Random(8)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "\\",
        "|",
        "\n",
        "assistant",
        "\N{GRINNING FACE}",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "", "tool call\n<|im_end|>+%"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(num_turns)
        ]
        for num_turns in [*range(1, 7)] * 30 + [60_000]
    ]
    chats += [[("assistant", LONG_TEXT)]] * 2
    df = format_chats(make_chat_records(spark, *map(messages, chats))).orderBy("number")
    actual = rows(
        df.select(
            "formatted",
            parse_formatted_chat(df.formatted),
            extract_loss_text(df.formatted, df.loss_mask),
        )
    )
    assert [
        (text.count("<|"), turns, loss_text) for text, turns, loss_text in actual
    ] == [
        (
            2 * len(chat),
            chat,
            "".join(text for role, text in chat if role == "assistant"),
        )
        for chat in chats
    ]


def test_preserves_rows_for_malformed_records(spark):
    malformed = [
        None,
        "",
        "{cut",
        "[" * 100_000,
        "7",
        {"messages": []},
        messages([(None, None), ("user", "\ud800")]),
    ]
    actual = rows(
        format_chats(make_chat_records(spark, *malformed)).orderBy("number"),
        "turns",
        "formatted IS NULL",
        "loss_mask",
    )
    assert actual == [(None, True, None)] * 6 + [([("", ""), ("user", "?")], False, [])]
    assert rows(format_chats(make_chat_records(spark))) == []


def test_groups_turns_in_order(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    parts = rows(
        group_turns(make_df(spark, turns, TURN_TYPES)).orderBy("part"),
        "conv_id",
        "turns",
    )
    assert parts == [
        (1, [("", ""), *(("user", text) for text in "aab")]),
        (1, [("user", "last")]),
    ]


def test_long_conversation_is_split_into_bounded_parts_and_round_trips(spark):
    chats = {
        1: [
            (turn, ("user", "assistant")[turn % 2], f"<|é {turn}")
            for turn in range(-70, 400)
        ],
        2: [(5, "assistant", "same")] * 60
        + [(None, "user", f"{i:03}") for i in range(60)],
        3: [(0, "user", "Hi"), (1, "assistant", LONG_TEXT)],
        None: [(0, "user", ""), (10**15, "assistant", "far")],
    }
    turns = [
        (conv_id, *turn) for conv_id, chat in chats.items() for turn in reversed(chat)
    ]
    turns_df = make_corpus(spark, turns, TURN_TYPES).withColumns(
        dict.fromkeys(("part", "block", "start"), F.lit("extra"))
    )
    parts_df = group_turns(turns_df, block_turns=50, part_bytes=500)
    assert (
        parts_df.filter("size(turns) > 20").isEmpty()
        and parts_df.filter("conv_id = 3").count() == 1
    )

    def build_expected_row(conv_id, chat):
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in chat)
        loss_text = "".join(text for _, role, text in chat if role == "assistant")
        formatted_chars = (
            len(transcript)
            + transcript.count("<|")
            + len(chat) * len("<|im_start|><|im_end|>")
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return (
            conv_id,
            len(chat),
            turns_digest,
            len(loss_text),
            loss_digest,
            formatted_chars,
            "turns",
        )

    layouts = {"turns": (TurnListSpec("turns[]", "role", "text"),)}
    formatted_df = materialize_result(
        format_chats(
            parts_df.withColumn("record", F.to_json(F.struct("turns"))), layouts
        ),
        "chats",
    )
    assert Counter(rows(digest_chats(formatted_df))) == Counter(
        build_expected_row(*chat) for chat in chats.items()
    )
    assert rows(digest_chats(formatted_df.limit(0))) == []
