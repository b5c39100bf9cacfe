import json

from tradelake.llm.tool_calls import call_depths, linked_tool_calls

CALLS = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, uses string, depth string"
RESULTS = "conv_id bigint, turn bigint, call_id string, content string"
TOOLS = "tool string, parameters array<struct<name:string,type:string,required:boolean>>"


def linked(spark, calls, results=()):
    """Made-up calls of a made-up weather tool."""
    tools = [("weather", [("city", "string", True), ("days", "integer", False), ("near", "object", False)]), (None, None)]
    out = linked_tool_calls(
        spark.createDataFrame([(*c, None) for c in calls], CALLS), spark.createDataFrame(list(results), RESULTS), spark.createDataFrame(tools, TOOLS)
    )
    return {(r.conv_id, r.turn, r.call_id): r for r in out.collect()}


def test_results_meet_their_calls_as_canonical_json(spark):
    rows = linked(
        spark,
        [(1, 2, "a", "weather", ' {"near": {"y": 1, "x": [2, {"q": null, "b": 1.50}]}, "city":"Köln \\"K\\""}', None)],
        [(1, 5, "a", "late"), (1, 3, "a", "sunny"), (2, 3, "a", "other talk"), (1, 3, "b", "no call"), (1, 3, None, "no id")],
    )
    row = rows[1, 2, "a"]
    assert len(rows) == 1 and (row.n_results, row.problems, row.depth) == (2, [], 0)
    assert row.message == '{"arguments":{"city":"Köln \\"K\\"","near":{"x":[2,{"b":1.5,"q":null}],"y":1}},"id":"a","name":"weather","result":"sunny"}'


def test_arguments_are_checked_against_the_parameters(spark):
    given = {
        "ok": '{"city": "Rom", "days": 3}',
        "types": '{"city": 5, "days": "3", "near": []}',
        "missing": '{"days": 3.5, "extra": 1}',
        "broken": '{"city": ',
        "twice": '{"city": "a", "city": "b"}',
        "list": "[1]",
        "null": None,
    }
    rows = linked(spark, [(1, i, k, "weather", v, None) for i, (k, v) in enumerate(given.items())] + [(1, 9, "t", "nosuch", "{}", None), (1, 9, "u", None, "{}", None)])
    found = {k[2]: r.problems for k, r in rows.items()}
    no_object = ["arguments are no JSON object"]
    assert found == {
        "ok": [], "types": ["wrong type city", "wrong type days", "wrong type near"], "missing": ["missing city", "unknown extra", "wrong type days"],
        "broken": no_object, "twice": no_object, "list": no_object, "null": no_object, "t": ["unknown tool"], "u": ["unknown tool"],
    }
    assert all(json.loads(r.message)["id"] == k[2] for k, r in rows.items())


def test_calls_follow_the_calls_they_use(spark):
    one = '{"city": "Rom"}'
    calls = [(1, i, f"c{i}", "weather", one, f"c{i - 1}" if i else None) for i in range(40)]
    calls += [(2, 0, "x", "weather", one, "y"), (2, 1, "y", "weather", one, "x"), (2, 2, "z", "weather", one, "x"), (2, 3, "s", "weather", one, "s")]
    calls += [(3, 0, "p", "weather", one, "gone"), (3, 1, None, "weather", one, None), (3, 2, "late", "weather", one, "later"), (3, 3, "later", "weather", one, None)]
    rows = linked(spark, calls)
    assert len(rows) == len(calls) and [rows[1, i, f"c{i}"].depth for i in range(40)] == list(range(40))
    assert [r.depth for k, r in sorted(rows.items()) if k[0] == 2] == [None] * 4
    assert rows[3, 0, "p"].problems == ["uses an unknown call"] and rows[3, 2, "late"].depth == 1


def test_repeated_identifiers_multiply_nothing(spark):
    calls = [(1, i, "same", "weather", '{"city": "Rom"}', "same") for i in range(200)]
    rows = linked(spark, calls, [(1, i, "same", str(i)) for i in range(200)])
    assert len(rows) == 200 and {r.n_results for r in rows.values()} == {200}


def test_no_calls(spark):
    assert linked(spark, []) == {}
    assert call_depths(spark.createDataFrame([], "node bigint, parent bigint")).count() == 0
