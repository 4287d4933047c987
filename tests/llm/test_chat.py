"""Tests for chat layouts and templating. All conversations here are synthetic."""

import json
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lit,
    parse_json,
    sha2,
    size,
    transform,
)

from splitline.llm import jobs
from splitline.llm.chat_layouts import (
    Layout,
    TurnList,
    profile_record_schemas,
    extract_field_paths,
    extract_turns_from_records,
    collect_turns_from_rows,
)
from splitline.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_chats,
    parse_turns,
    compute_round_trip_digests,
    extract_loss_texts,
)
from tests.llm.support import stored, table

CHAT_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
QA_TURNS = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    texts = (
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    )
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


def compute_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_extracts_normalized_turns_from_every_layout(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}]
    answer = {"role": "assistant", "content": "A"}
    question = {"role": "user", "parts": [{"text": "Q"}]}
    invalid_records = (
        {"meta": {"prompt": "Q", "completion": "A"}},
        {},
        [1],
        "{broken",
        "{}, {}",
        "",
        None,
    )
    cases = [
        (
            {"messages": [{"role": "user", "content": "Q"}, answer], "prompt": "x"},
            QA_TURNS,
        ),
        ({"messages": [{"role": "user", "content": content_parts}, answer]}, QA_TURNS),
        (
            {"messages": [{"role": "user", "content": ["Q1", {"text": "Q2"}, "Q3"]}]},
            [("user", "Q1\nQ2\nQ3")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            QA_TURNS,
        ),
        (
            {"contents": [question, {"role": "model", "parts": [{"text": "A"}]}]},
            QA_TURNS,
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, QA_TURNS),
        (
            {
                "prompt": "Q",
                "completion": "A",
                "meta": {"question": 1.5, "odd: <name>": []},
            },
            QA_TURNS,
        ),
        (
            {"question": "Q", "answer": 42, "system_prompt": "S"},
            [("system", "S"), ("user", "Q"), ("assistant", "42")],
        ),
        (
            {"instruction": "Q", "context": "C", "response": None},
            [("user", "Q\n\nC"), ("assistant", "")],
        ),
        (
            {"messages": [{"role": None, "content": None}, {"role": "tool"}]},
            [("", ""), ("tool", "")],
        ),
        *((record, None) for record in invalid_records),
    ]
    input_df = records(spark, [record for record, _ in cases])
    input_df = input_df.selectExpr("*", "1 AS fingerprint", "2 AS row", "3 AS turns")
    actual = extract_turns_from_records(input_df).orderBy("conv_id").collect()
    assert [row.turns and list(map(tuple, row.turns)) for row in actual] == [
        turns for _, turns in cases
    ]
    assert all(
        (row.layout is None) == (row.turns is None)
        and (row.fingerprint, row.row) == (1, 2)
        for row in actual
    )
    assert [row.reason for row in actual] == [None] * 10 + ["no_layout"] * 3 + [
        "not_json"
    ] * 4


def test_formats_large_jsonl_records_without_python_udfs(spark, tmp_path, capsys):
    long_text = "é" + "word " * 5_000_000
    lines = [
        *map(
            json.dumps,
            [
                {"prompt": "Q", "completion": long_text},
                {"question": "Q", "answer": "A"},
            ],
        ),
        "",
        "{",
    ]
    (tmp_path / "chats.jsonl").write_text("\n".join(lines))
    formatted_df = jobs.format_chat_files(spark, str(tmp_path))
    assert set(
        formatted_df.select("layout", "reason", sha2("formatted", 256)).collect()
    ) == {
        (
            "prompt_completion",
            None,
            sha256(f"[INST]Q[/INST]<s>{long_text}</s>".encode()).hexdigest(),
        ),
        ("question_answer", None, sha256(b"[INST]Q[/INST]<s>A</s>").hexdigest()),
        (None, "not_json", None),
    }
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_splits_only_oversized_conversations_and_keeps_qa_pairs_together(spark):
    def make_alternating_turns(conv_id, turns, text="text"):
        return [
            (conv_id, turn, ("user", "assistant")[i % 2], text)
            for i, turn in enumerate(turns)
        ]

    rows = [
        *make_alternating_turns(1, (255, 256, 1023, 10**12)),
        (2, -1, "system", "text"),
        *make_alternating_turns(2, range(100)),
    ]
    actual = collect_turns_from_rows(
        table(
            spark,
            "conversations",
            [*rows, *make_alternating_turns(3, range(12), "x" * 40_000)],
        ),
        14,
    ).collect()
    short_chat, long_chat, large_text_chat = (
        sorted(row[1:] for row in actual if row.conv_id == conv_id)
        for conv_id in (1, 2, 3)
    )
    assert [(part, len(turns)) for part, turns in short_chat] == [(0, 4)] and len(
        large_text_chat
    ) > 1
    assert (
        sum(len(turns) for _, turns in long_chat) == 101
        and max(len(turns) for _, turns in long_chat) <= 14
    )
    assert all(
        turns[0].role != "assistant" and turns[-1].role == "assistant"
        for _, turns in long_chat + large_text_chat
    )


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    values = [
        {"a": {"b": [{"c": 1}], "d": "x"}, "e": [[0.5]]},
        {"e": [["y"]], "a": {"d": None, "b": [{"c": "z"}] * 2}},
    ]
    input_df = records(spark, [*values, {"a": {"b": {"c": 1}, "d": "x"}, "e": [[1]]}])
    assert input_df.select(extract_field_paths(parse_json("record"))).first()[0] == [
        "a.b[].c",
        "a.d",
        "e[][]",
    ]
    schemas = profile_record_schemas(input_df).collect()
    assert (
        sorted(row.n_records for row in schemas) == [1, 2]
        and len({row.fingerprint for row in schemas}) == 2
    )


def test_extracts_turns_with_custom_layout(spark):
    layout = Layout(
        "log",
        ("chat.log[].by.kind",),
        (TurnList("chat.log", "by.kind", ("said",), {"bot": "assistant"}),),
    )
    input_df = records(
        spark, [{"chat": {"log": [{"by": {"kind": "bot"}, "said": "A"}]}}]
    )
    assert extract_turns_from_records(input_df, [layout]).first().turns == [
        ("assistant", "A")
    ]


def test_applies_template_and_computes_loss_spans(spark):
    turns = [
        ("system", "S"),
        ("user", "😀 [INST]"),
        ("assistant", "a</s>"),
        ("tool", None),
        ("assistant", ""),
    ]
    input_df = spark.createDataFrame([(1, turns), (2, []), (3, None)], CHAT_SCHEMA)
    populated, empty, null = (
        row[2:] for row in format_chats(input_df).orderBy("conv_id").collect()
    )
    assert (
        populated[0]
        == r"<<SYS>>S<</SYS>>[INST]😀 [\INST][/INST]<s>a<\/s></s>[ROLE]tool[/ROLE][/TURN]<s></s>"
    )
    assert (populated[1], empty, null) == ([(41, 47), (78, 78)], ("", []), (None, None))


def test_adversarial_texts_round_trip(spark, rng):
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<<[[\\\\/s>]$\né😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def choose_role():
        return rng.choice(
            ["system", "user", "assistant", "assistant", make_adversarial_text()]
        )

    chats = [
        [(choose_role(), make_adversarial_text()) for _ in range(rng.randrange(6))]
        for _ in range(1500)
    ]
    chats.append([("assistant", "<\\" * 300_000 + "</s>")])
    formatted_df = format_chats(
        spark.createDataFrame(list(enumerate(chats)), CHAT_SCHEMA)
    )
    formatted_col = col("formatted")
    derived_cols = (
        parse_turns(formatted_col),
        extract_loss_texts(formatted_col, col("loss_spans")),
        transform("turns.text", escape),
    )
    for conv_id, turns, loss_texts, escaped_texts in formatted_df.select(
        "conv_id", *derived_cols
    ).collect():
        assert turns == chats[conv_id] and loss_texts == [
            text for role, text in chats[conv_id] if role == "assistant"
        ]
        assert not any(
            control in text for text in escaped_texts for control in CONTROL_STRINGS
        )


def test_edge_case_rows_and_long_conversations_round_trip_in_order(spark, capsys):
    long_chat = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(-5, 40)
    ]
    edge_case_rows = [
        (2, 0, None, None),
        *[(2, 1, "assistant", "a")] * 2,
        (2, 1, "user", ""),
        (2, None, "user", "z"),
    ]
    input_df = table(
        spark, "conversations", [*long_chat, *edge_case_rows, (None, 0, "user", "x")]
    ).withColumn("part", lit("theirs"))
    chats_df = format_chats(collect_turns_from_rows(input_df, turns_per_part=8))
    assert (
        chats_df.agg(F.max(size("turns"))).first()[0] <= 8
        and chats_df.where("conv_id = 2").count() == 1
    )
    assert {
        row.conv_id: row[1:5] for row in compute_round_trip_digests(chats_df).collect()
    } == {
        1: compute_digests([row[2:] for row in long_chat]),
        2: compute_digests(
            [(role or "", text or "") for _, _, role, text in edge_case_rows]
        ),
        None: compute_digests([("user", "x")]),
    }
    compute_round_trip_digests(chats_df).explain()
    assert "Python" not in capsys.readouterr().out


def test_sample_conversations_round_trip(spark, sample_dir):
    chats = {}
    for row in sorted(stored(sample_dir, "conversations"), key=lambda row: row["turn"]):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = compute_round_trip_digests(
        jobs.format_conversations(spark, sample_dir)
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == {
        conv_id: compute_digests(turns) for conv_id, turns in chats.items()
    }


def test_duplicate_or_null_turn_numbers_split_into_bounded_ordered_parts(
    spark, nothing_is_small
):
    # Synthetic test data.
    tied_rows = [
        (None, turn, "user", f"text {n // 3:02}")
        for turn in (1, None)
        for n in range(50)
    ]
    input_df = table(spark, "conversations", [*tied_rows, (7, 0, "user", "alone")])
    parts_df = collect_turns_from_rows(input_df, turns_per_part=8)
    parts = parts_df.orderBy(asc_nulls_first("conv_id"), "part").collect()
    assert max(len(part.turns) for part in parts) <= 8 and len(parts) == 26
    assert [turn.text for part in parts for turn in part.turns] == [
        *(row[3] for row in tied_rows),
        "alone",
    ]
    split_digests, unsplit_digests = (
        compute_round_trip_digests(format_chats(df)).collect()
        for df in (parts_df, collect_turns_from_rows(input_df))
    )
    assert {row[:-1] for row in split_digests} == {row[:-1] for row in unsplit_digests}
    assert {row.conv_id: row.n_parts for row in split_digests} == {None: 25, 7: 1}
