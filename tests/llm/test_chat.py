"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat import (
    HEADER_TEMPLATE,
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_chats,
    masked_text,
    parse_chat,
)
from skyledger.llm.chat_digests import formatting_digests
from skyledger.llm.layouts import (
    RepeatedTurns,
    Turn,
    normalize_turns,
    gather_turns,
    count_by_layout,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, get_executed_plan, table

CHATS_SCHEMA = "doc_id int, turns array<struct<role: string, text: string>>"
SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return table(spark, enumerate(texts), "doc_id int, record string")


def pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_all_layouts_normalize_to_same_turns(spark):
    def make_parts(*texts):
        return [{"type": "text", "text": text} for text in texts]

    messages = [
        {"role": "user", "content": "Q"},
        {"content": make_parts("A", ""), "role": "assistant"},
    ]
    conversations = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    contents = [
        {"role": "user", "parts": make_parts("Q")},
        {"role": "model", "parts": make_parts("A")},
    ]
    records_by_layout = {
        "messages": {
            "messages": messages,
            "source": {"name": "x", "tags": [1, {"a": 2}]},
        },
        "speakers": {"conversations": conversations},
        "parts": {"contents": contents},
        "exchanges": {"dialog": [{"user": "Q", "assistant": "A"}]},
        "instruction": {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction_response": {"response": "A", "instruction": "Q"},
        "prompt": {"prompt": "Q", "completion": "A", "id": 7},
        "question": {"question": "Q", "answer": "A"},
    }
    rows = collect_sorted(
        normalize_turns(make_records_df(spark, records_by_layout.values()))
    )
    assert [row["layout"] for row in rows] == list(records_by_layout)
    assert [pairs(row["turns"]) for row in rows] == [SAMPLE_TURNS] * len(
        records_by_layout
    )


def test_handles_optional_fields_nulls_and_unmatched_records(spark):
    records = [
        {"system": "S", "instruction": "Q", "input": "more", "output": 42},
        {"messages": [{"role": None, "content": None}, {"role": "user"}, None]},
        {"prompt": "Q", "completion": "A", "question": "Q", "answer": "A"},
        {"thread": {"posts": [{"by": "user", "body": "Q"}]}},
        {"thread": {"posts": [{"body": "R", "by": "user"}]}},
        "[1, 2]",
        "{broken",
        "",
        None,
    ]
    docs = make_records_df(spark, records).withColumns(
        {"parsed": F.lit(1), "layout": F.lit(2)}
    )
    normalized_df = normalize_turns(docs)
    assert normalized_df.columns == [
        "doc_id",
        "record",
        "parsed",
        "layout",
        "fingerprint",
        "turns",
    ]
    assert [pairs(row["turns"]) for row in collect_sorted(normalized_df)] == [
        [("system", "S"), ("user", "Q\n\nmore"), ("assistant", "42")],
        [("", ""), ("user", ""), ("", "")],
        *[None] * 7,
    ]
    layout_counts = {
        tuple(row.paths): row["count"] for row in count_by_layout(docs).collect()
    }
    assert (
        layout_counts[
            "thread", "thread.posts", "thread.posts[].body", "thread.posts[].by"
        ]
        == 2
    )

    custom_layouts = {
        "forum": [RepeatedTurns("thread.posts", [Turn("body", role_path="by")])]
    }
    assert pairs(collect_sorted(normalize_turns(docs, custom_layouts))[3]["turns"]) == [
        ("user", "Q")
    ]
    assert normalize_turns(docs.limit(0)).count() == 0


def test_rejects_layouts_with_same_fingerprint(spark):
    ambiguous_layouts = {
        "one": [Turn("a", "user")],
        "two": [Turn("a", "system"), Turn("b", optional=True)],
    }
    with pytest.raises(ValueError, match="cannot be told apart"):
        normalize_turns(make_records_df(spark, []), ambiguous_layouts)


def test_gather_turns_orders_deterministically(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 10, "b", None),
        (1, 2, None, "y"),
        (1, 10, "a", "x"),
    ]
    turns_df = table(
        spark, [*rows, rows[-1]], "conv_id int, turn int, role string, text string"
    )
    (row,) = collect_sorted(
        gather_turns(turns_df.withColumn("turns", F.lit(1))), "conv_id"
    )
    assert pairs(row["turns"]) == [
        ("", "y"),
        ("a", "x"),
        ("a", "x"),
        ("b", ""),
        ("user", "z"),
    ]


def test_long_conversations_split_losslessly_into_bounded_parts(spark):
    def make_turns(count):
        return [
            (("user", "assistant")[n // 2 % 2], f"</s>é{n // 2}") for n in range(count)
        ]

    chats = {
        0: make_turns(3_001),
        1: make_turns(50),
        2: make_turns(51),
        3: make_turns(2),
        None: make_turns(120),
    }
    rows = [
        (doc_id, n // 2, *turn)
        for doc_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    turns_df = table(spark, rows, "doc_id int, turn int, role string, text string")
    is_continuation = F.col("part") > 0
    parts_df = gather_turns(
        turns_df.withColumn("place", F.lit(1)), "doc_id", part_turns=50
    )
    formatted_df = format_chats(parts_df, continues=is_continuation)
    parsed_df = formatted_df.withColumn(
        "read", parse_chat(F.col("formatted"), continues=is_continuation)
    )
    assert "Python" not in get_executed_plan(parsed_df)
    all_parts = sorted(parsed_df.collect(), key=lambda row: row.part)

    for expected in collect_sorted(
        format_chats(table(spark, chats.items(), CHATS_SCHEMA))
    ):
        parts = [row for row in all_parts if row.doc_id == expected["doc_id"]]
        assert [row.part for row in parts] == list(
            range(math.ceil(len(expected["turns"]) / 50))
        )
        assert all(len(row.turns) <= 50 and row.read == row.turns for row in parts)
        assert all(row.is_whole == (len(parts) == 1) for row in parts)
        assert "".join(row.formatted for row in parts) == expected["formatted"]
        masked_spans = [
            row.formatted[start:end] for row in parts for start, end in row.loss_mask
        ]
        assert masked_spans == [
            expected["formatted"][span["start"] : span["end"]]
            for span in expected["loss_mask"]
        ]
    assert gather_turns(turns_df.limit(0), "doc_id").count() == 0


def test_format_chats_matches_hand_computed_text_and_loss_mask(spark):
    turns = [("user", "</s>[INST]"), ("assistant", "😀\\"), ("tool", "x")]
    chats = table(spark, [(0, turns), (1, []), (2, None)], CHATS_SCHEMA)
    rows = collect_sorted(format_chats(chats.withColumn("written", F.lit(1))))
    expected_text = (
        "<s>[INST]<\\/s>[\\INST][/INST][ANSWER]😀\\\\</s>[ROLE]tool[TEXT]x[/ROLE]"
    )
    assert [row["formatted"] for row in rows] == [expected_text, "<s>", None]
    assert [row["loss_mask"] for row in rows] == [[{"start": 36, "end": 39}], [], None]
    assert (
        collect_sorted(format_chats(chats, learn_to_stop=True))[0]["loss_mask"][0][
            "end"
        ]
        == 43
    )


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, HEADER_TEMPLATE])
def test_adversarial_and_very_long_conversations_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls(),
        *"\\\\<[]>\n",
        "/s>",
        "INST]",
        "<\\/s>",
        *EDGE_CASE_TEXTS[1:],
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    def make_turn():
        return (
            rng.choice(
                ["user", "assistant", "assistant", "system", make_adversarial_text()]
            ),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(rng.randint(0, 9))] for _ in range(150)]
    chats += [[make_turn() for _ in range(20_000)], [("assistant", "é<s>" * 300_000)]]
    parsed_df = format_chats(
        table(spark, enumerate(chats), CHATS_SCHEMA).repartition(2), template
    ).select(
        "doc_id",
        parse_chat(F.col("formatted"), template).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    assert "Python" not in get_executed_plan(parsed_df)
    for row, turns in zip(collect_sorted(parsed_df), chats, strict=True):
        assert pairs(row["turns"]) == turns
        assert row["loss"] == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_rejects_template_with_unescapable_control_strings():
    with pytest.raises(ValueError, match="escaped"):
        ChatTemplate("<<SYS>>", {}, ("[a]", "[b]", "[c]"))


def test_struct_record_supports_text_over_json_parser_limit(spark):
    record = F.expr(
        "struct('</s>' AS prompt, repeat('x', int(21000000 + id)) AS completion)"
    )
    parts_df = spark.range(1).selectExpr(
        "id", "id AS conv_id", "0 AS part", "true AS is_whole"
    )
    (row,) = formatting_digests(parts_df.withColumn("record", record)).collect()
    answer = b"x" * 21_000_000
    assert (row.n_turns, row.loss_chars, row.layout) == (2, len(answer), "prompt")
    assert (
        row.turns_sha256
        == hashlib.sha256(b"user\n</s>\nassistant\n%s\n" % answer).hexdigest()
    )
    assert row.loss_sha256 == hashlib.sha256(answer).hexdigest()
    with pytest.raises(Exception, match="too long to parse"):
        normalize_turns(parts_df.withColumn("record", F.to_json(record))).select(
            "layout"
        ).collect()
    with pytest.raises(Exception, match="no layout fits conversation 0"):
        formatting_digests(parts_df.withColumn("record", F.struct("id"))).collect()
