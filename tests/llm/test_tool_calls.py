"""Test linking, ordering, validation and serialisation of tool calls. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from quadrangle.llm import queries
from quadrangle.llm.argument_schemas import schema_violations
from quadrangle.llm.tool_calls import format_conversations, link_tool_calls
from tests.llm.support import table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
BOOKING_SCHEMA = {
    "type": "object",
    "required": ["seats"],
    "additionalProperties": False,
    "properties": {
        "seats": {"type": "integer", "minimum": 1, "maximum": 8},
        "class": {"enum": ["first", 2, None]},
        "guests": {
            "type": "array",
            "items": {
                "required": ["name"],
                "properties": {"name": {"type": ["string", "null"]}},
            },
        },
    },
}
TOOLS = {"look": {}, "book": BOOKING_SCHEMA}
LONG_TEXT = 'say "é🎈"\n' * 100_000


def make_tool_call(call_id: str, *depends_on: str, name: str = "look", **fields) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'depends_on': depends_on} | fields)}</tool_call>"


def result(call_id: str, content="done") -> tuple[str, str]:
    return "tool", json.dumps({"id": call_id, "content": content}, indent=1)


CHATS = {
    "ordered": [
        ("user", "Go"),
        result("c", {"z": [{"b": 1, "a": 2}], "y": None}),
        (
            "assistant",
            "On it"
            + make_tool_call("c", "b", "a")
            + make_tool_call("b", "a")
            + make_tool_call("a", arguments={"z": 1, "a": {"d": 0, "c": 0}}),
        ),
        ("user", "Well?"),
        result("b"),
        result("a"),
        ("assistant", make_tool_call("d", "c", name="book", arguments='{"seats": 2}')),
        result("d"),
    ],
    "cyclic": [
        (
            "assistant",
            make_tool_call("a", "b")
            + make_tool_call("b", "a")
            + make_tool_call("c", "a")
            + make_tool_call("d"),
        ),
        *map(result, "abcd"),
    ],
    "unknown_dependency": [
        ("assistant", make_tool_call("a", "b")),
        ("assistant", make_tool_call("b")),
        *map(result, "ab"),
    ],
    "duplicate_id": [
        ("assistant", make_tool_call("a")),
        ("assistant", make_tool_call("a")),
        result("a"),
    ],
    "duplicate_result": [
        ("assistant", make_tool_call("a")),
        result("a", 1),
        result("a", 2),
    ],
    "unanswered": [("assistant", make_tool_call("a"))],
    "orphan": [("user", make_tool_call("a")), result("a")],
    "malformed": [
        ("assistant", "<tool_call>[1]</tool_call><tool_call>{broken"),
        ("tool", "no json"),
        ("tool", None),
    ],
    "unknown_tool": [("assistant", make_tool_call("a", name="fly")), result("a")],
    "maximum $.seats": [
        ("assistant", make_tool_call("a", name="book", arguments={"seats": 9})),
        result("a"),
    ],
    "long": [
        *(
            message
            for n in range(400)
            for message in [("assistant", make_tool_call(str(n))), result(str(n))]
        ),
        ("assistant", make_tool_call("lost")),
    ],
}


@pytest.fixture(scope="module")
def formatted(spark) -> dict:
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(CHATS.values())
        for turn, message in enumerate(chat)
    ]
    rows += [
        (None, None, None, None),
        (None, 1, "user", LONG_TEXT),
        (None, 1, "user", ""),
    ]
    conversations = format_conversations(
        table(spark, MESSAGES_SCHEMA, rows[::-1] + rows[::2]), TOOLS
    ).collect()
    return {
        (dict(enumerate(CHATS)).get(row.conv_id), row.part): row
        for row in conversations
    }


def messages(row) -> list[dict]:
    return json.loads(row.json)["messages"]


def summarize_messages(row) -> str:
    return " ".join(
        f"{message['role']}:{message['id']}" if "id" in message else message["role"]
        for message in messages(row)
    )


def test_calls_follow_dependencies_and_results_follow_calls(formatted):
    chat = formatted["ordered", 0]
    assert (chat.valid, chat.n_calls, chat.n_messages) == (True, 4, 12)
    assert summarize_messages(chat) == (
        "user assistant tool_call:a tool:a tool_call:b tool:b tool_call:c tool:c user assistant tool_call:d tool:d"
    )
    assert messages(chat)[1]["content"] == "On it" and messages(chat)[-2][
        "arguments"
    ] == {"seats": 2}
    assert summarize_messages(formatted["cyclic", 0]).startswith(
        "assistant tool_call:d tool:d tool_call:a"
    )


def test_all_output_is_canonical_json(formatted):
    for row in formatted.values():
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


@pytest.mark.parametrize(
    "problem", [name for name in CHATS if name not in ("ordered", "long")]
)
def test_reports_each_problem_without_dropping_messages(formatted, problem):
    chat = formatted[problem, 0]
    assert (chat.problems, chat.valid) == ([problem], False)
    assert chat.n_messages == len(CHATS[problem]) + chat.n_calls


def test_splitting_long_conversation_preserves_exchanges_and_validation_result(
    spark, formatted
):
    unsplit_chat = formatted["long", 0]
    assert (unsplit_chat.n_messages, unsplit_chat.problems) == (1_202, ["unanswered"])
    messages_df = table(
        spark,
        MESSAGES_SCHEMA,
        [(None, turn, *message) for turn, message in enumerate(CHATS["long"])] * 2,
    )
    parts = (
        format_conversations(messages_df, TOOLS, messages_per_part=500)
        .orderBy("part")
        .collect()
    )
    assert [(part.part, part.n_messages) for part in parts] == [
        (0, 501),
        (1, 501),
        (2, 200),
    ]
    assert all((part.problems, part.valid) == (["unanswered"], False) for part in parts)
    assert sum(map(messages, parts), []) == messages(unsplit_chat)
    assert all(summarize_messages(part).startswith("assistant") for part in parts)


def linked_by_hand(chat: list) -> tuple[str, list[str]]:
    """Return a chat's expected summary and problems. Each message is a result ID or a list of ``(id, deps)`` calls."""
    entries, problems = [], set()
    for turn, message in enumerate(chat):
        if isinstance(message, str):
            entries.append(("tool", message))
            continue
        entries.append(("assistant", None))
        known_ids = {
            call_id
            for earlier in chat[: turn + 1]
            if isinstance(earlier, list)
            for call_id, _ in earlier
        }
        problems |= {
            "unknown_dependency"
            for _, deps in message
            if not known_ids.issuperset(deps)
        }
        call_ids, ordered = [call_id for call_id, _ in message], []
        dep_indices = [
            {call_ids.index(dep) for dep in deps if dep in call_ids}
            for _, deps in message
        ]
        while layer := [
            i
            for i, required in enumerate(dep_indices)
            if i not in ordered and required <= set(ordered)
        ]:
            ordered += layer
        unresolved = [i for i in range(len(call_ids)) if i not in ordered]
        problems |= {"cyclic" for _ in unresolved}
        entries += [("tool_call", call_ids[i]) for i in ordered + unresolved]

    calls, results = (
        [call_id for role, call_id in entries if role == target_role]
        for target_role in ("tool_call", "tool")
    )
    for call_id in set(calls) & set(results):
        entries.remove(("tool", call_id))
        entries.insert(entries.index(("tool_call", call_id)) + 1, ("tool", call_id))
    checks = {
        "duplicate_id": len(set(calls)) < len(calls),
        "duplicate_result": any(results.count(call_id) > 1 for call_id in calls),
        "unanswered": set(calls) - set(results),
        "orphan": set(results) - set(calls),
    }
    problems |= {problem for problem, applies in checks.items() if applies}
    return " ".join(
        f"{role}:{call_id}" if call_id else role for role, call_id in entries
    ), sorted(problems)


def test_random_chats_match_reference_implementation(spark, rng):
    def generate_message() -> str | list:
        calls = [
            (rng.choice("abcdef"), rng.sample("abcdef", rng.choice([0, 0, 1, 2])))
            for _ in range(4)
        ]
        return rng.choice([calls[: rng.randrange(5)], *"abcd"[: rng.randrange(5)]])

    def format_message(message: str | list) -> tuple[str, str]:
        is_result = isinstance(message, str)
        return (
            result(message)
            if is_result
            else (
                "assistant",
                "".join(make_tool_call(call_id, *deps) for call_id, deps in message),
            )
        )

    chats = [[generate_message() for _ in range(rng.randint(1, 7))] for _ in range(500)]
    rows = [
        (conv_id, turn, *format_message(message))
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    conversations = (
        format_conversations(table(spark, MESSAGES_SCHEMA, rows), TOOLS)
        .orderBy("conv_id")
        .collect()
    )
    assert [(summarize_messages(row), row.problems) for row in conversations] == list(
        map(linked_by_hand, chats)
    )


def test_query_formats_conversations_using_schema_file(spark, tmp_path):
    rows = [
        (1, turn, *message) for turn, message in enumerate(CHATS["maximum $.seats"])
    ]
    table(spark, MESSAGES_SCHEMA, rows).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    (chat,) = queries.tool_chats(
        spark, str(tmp_path), str(tmp_path / "tools.json")
    ).collect()
    assert (summarize_messages(chat), chat.problems) == (
        "assistant tool_call:a tool:a",
        ["maximum $.seats"],
    )


def test_preserves_nulls_tied_turns_and_long_texts(formatted):
    null_message, *tied_messages = messages(formatted[None, 0])
    assert null_message == {"content": "", "role": "unknown"} and sorted(
        message["content"] for message in tied_messages
    ) == ["", LONG_TEXT]


def test_groups_thousands_of_calls_in_one_message_by_dependency_depth(spark):
    text = (
        make_tool_call("last", "0")
        + "".join(make_tool_call(str(n), "first") for n in range(5_000))
        + make_tool_call("first")
        + make_tool_call("own", "own")
    )
    linked_df = link_tool_calls(
        table(spark, MESSAGES_SCHEMA, [(1, 1, "assistant", text)]), {"look": {}}
    )
    counts_by_depth = sorted(
        linked_df.filter("kind = 'call'").groupBy("place.depth").count().collect()
    )
    assert [n_calls for _, n_calls in counts_by_depth] == [1, 5_000, 1, 1]


@pytest.mark.parametrize("order", [1, -1])
def test_long_dependency_chain_has_consecutive_depths(spark, order):
    text = "".join(
        [
            make_tool_call("0"),
            *(make_tool_call(str(n + 1), str(n)) for n in range(4_000)),
        ][::order]
    )
    calls_df = link_tool_calls(
        table(spark, MESSAGES_SCHEMA, [(1, 1, "assistant", text)]), {"look": {}}
    ).filter("kind = 'call'")
    assert [
        row.place.depth for row in calls_df.orderBy("place.index").collect()
    ] == list(range(4_001))[::order]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, MESSAGES_SCHEMA, []), {}).isEmpty()


def test_validates_nested_schemas(spark):
    cases = {
        '{"seats": 8, "class": null, "guests": [{"name": null}, 5]}': [],
        '{"seats": 1.0, "class": 2}': [],
        '{"seats": "0", "class": "2"}': ["type $.seats", "enum $.class"],
        '{"seats": 0.5}': ["type $.seats", "minimum $.seats"],
        '{"Seats": 1}': ["required $.seats", "additionalProperties $"],
        '{"seats": 1, "guests": [{}, {"name": 1}, {}]}': [
            "required $.guests[].name",
            "type $.guests[].name",
        ],
        '{"seats": null, "guests": {}}': ["type $.seats", "type $.guests"],
        "[]": ["type $"],
    }
    arguments_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    assert (
        dict(
            arguments_df.select(
                "text", schema_violations(F.parse_json("text"), BOOKING_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="patternProperties"):
        schema_violations(F.parse_json("text"), {"items": {"patternProperties": {}}})
