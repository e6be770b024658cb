"""Column functions on literal rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import html
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions.digest import digest_message, event_date, event_label, event_summary, first_coin_symbol
from feedlake.functions.ids import document_ids
from feedlake.functions.json import _pretty_one, is_json_object, is_json_value, json_text
from feedlake.functions.keys import landing_key
from feedlake.functions.text import html_escape, is_permanent_failure, is_start_command, utf8_text, utf8_valid
from feedlake.operators.responses import lookback_hour


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_is_json_value(spark):
    cases = {
        ' {"a":1} ': True,
        '{"a":1,"a":2}': True,
        "[1,2]": True,
        '"x"': True,
        "null": True,
        "1e400": True,
        '{"a":1} x': False,
        '{"a":1} {"a":2}': False,
        "1] [2": False,
        "1,0] [": False,
        '{"a":NaN}': False,
        '{"a":1': False,
        "<html><body>busy</body></html>": False,
        "": False,
        "   ": False,
        None: False,
    }
    got = one_col(spark, list(cases), "string", is_json_value)
    assert got == list(cases.values())
    obj = one_col(spark, [' {"a":1}', "[1]", "{oops"], "string", is_json_object)
    assert obj == [True, False, False]


def test_event_date_rules(spark):
    cases = {
        "2025-03-04T00:00:00Z": "2025-03-04",
        "2025-03-04": "2025-03-04",
        "2025-03-04T23:30:00-02:00": "2025-03-05",
        "2025-03-04T10:00:00.000Z": "2025-03-04",
        "2025-03-04T21:00:00.5+05:30": "2025-03-04",
        "2025-03-04T10:00": "2025-03-04",
        "soon": None,
        "TBA": None,
        "": None,
        "2025-13-01": None,
        "Q3 2025": None,
        "2025": None,
        None: None,
    }
    assert one_col(spark, list(cases), "string", event_date) == list(cases.values())


def test_digest_edge_cases(spark):
    rows = [
        ("2025-03-04T00:00:00Z", "Launch", ["AAA", "BBB"]),
        ("2025-03-04T00:00:00Z", "Launch", []),
        ("2025-03-04T00:00:00Z", None, ["AAA"]),
        (None, "Launch", ["AAA"]),
        ("soon", "Launch", ["AAA"]),
        ("2025-03-04T23:30:00-02:00", "Launch", ["AAA"]),
        (None, 'Café "v2"', ["AAA"]),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "t string, title string, syms array<string>")
    coins = F.transform("syms", lambda s: F.struct(s.alias("symbol")))
    sym = first_coin_symbol(coins)
    summary = event_summary(event_date(F.col("t")), event_label(F.col("title"), sym))
    got = [r[0] for r in df.select(digest_message(F.col("t"), summary)).collect()]
    assert got == [
        '{"timestamp":"2025-03-04T00:00:00Z","summary":"2025-03-04 — Launch (AAA)"}',
        '{"timestamp":"2025-03-04T00:00:00Z","summary":"2025-03-04"}',
        '{"timestamp":"2025-03-04T00:00:00Z","summary":"2025-03-04"}',
        '{"summary":"Launch (AAA)"}',
        '{"timestamp":"soon","summary":"Launch (AAA)"}',
        '{"timestamp":"2025-03-04T23:30:00-02:00","summary":"2025-03-05 — Launch (AAA)"}',
        '{"summary":"Café \\"v2\\" (AAA)"}',
        '{"summary":""}',
    ]


def test_json_text_escapes_like_python(spark):
    texts = ["a\u001fb\u000bc\n\t\"\\/é😀", "\\u001F stays", "plain"]
    got = one_col(spark, texts, "string", lambda c: json_text(F.struct(c.alias("s"))))
    want = [json.dumps({"s": t}, ensure_ascii=False, separators=(",", ":")) for t in texts]
    assert got == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=30), min_size=1, max_size=20))
def test_html_escape_matches_stdlib(spark, texts):
    assert one_col(spark, texts, "string", html_escape) == [html.escape(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_utf8_validity_matches_python(spark, blobs):
    def py(b):
        try:
            return b.decode("utf-8")
        except UnicodeDecodeError:
            return None

    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "v binary")
    got = df.select(utf8_valid(F.col("v")), utf8_text(F.col("v"))).collect()
    assert [r[0] for r in got] == [py(b) is not None for b in blobs]
    assert [r[1] for r in got] == [py(b) for b in blobs]


def test_json_pretty_matches_python():
    cases = ['{"z":1,"a":"é"}', "{oops", '{"a":[],"b":{}}', '[1.0, 1e5, 2.5e-7, 1e16, 12345678901234567890]',
             '{"a":1,"a":2,"b":3}', ' {"x": NaN} ', '"\\u0001"']
    for c in cases:
        try:
            want = json.dumps(json.loads(c), ensure_ascii=False, indent=2)
        except ValueError:
            want = c
        assert _pretty_one(c) == want
    assert _pretty_one('{"z":1,"a":"é"}') == '{\n  "z": 1,\n  "a": "é"\n}'


def test_start_commands(spark):
    cases = {
        "/start": True,
        "/start@EventDigestBot": True,
        "/start ref_1234": True,
        " /start": True,
        "/start\n": True,
        "/START": False,
        "/startx": False,
        "start": False,
        "/start@OtherBot": False,
        None: False,
    }
    assert one_col(spark, list(cases), "string", is_start_command) == list(cases.values())


def test_permanent_failures(spark):
    cases = {
        "Forbidden: bot was blocked by the user": True,
        "Bad Request: chat not found": True,
        "Bad Request: Chat Not Found": False,
        "Request timeout": False,
        None: False,
    }
    assert one_col(spark, list(cases), "string", is_permanent_failure) == list(cases.values())


def test_document_ids(spark):
    cases = {
        '[3, "1", 3]': [3, 1, 3],
        '{"subscribers": [5, 4]}': [5, 4],
        "{}": [],
        "{oops": [],
        None: [],
        "": [],
        '[1, "x", 2]': [1, 2],
        '[2.0, 2.7, true, null, " 12 ", [7], {"a": 1}, "1.5", 1e2]': [2, 12, 100],
        '{"subscribers": {"a": 1}}': [],
        '{"other": [1]}': [],
        "[1, 2": [],
        "[1] x": [],
        '[-1009990000777, "-5"]': [-1009990000777, -5],
    }
    assert one_col(spark, list(cases), "string", document_ids) == list(cases.values())


def test_landing_key(spark):
    df = spark.createDataFrame([("A", "x/y", dt.datetime(2025, 3, 4, 5, 6, 7))], "a string, e string, t timestamp")
    key = df.select(landing_key(F.col("a"), F.col("e"), F.col("t"))).first()[0]
    assert key == "raw_data/A/x/y/2025/03/04/05/data_20250304050607.json"


def test_lookback_hour():
    assert lookback_hour(dt.datetime(2025, 1, 1, 0, 1, 59))[0] == dt.datetime(2024, 12, 31, 23)
    assert lookback_hour(dt.datetime(2025, 1, 1, 0, 2, 0))[0] == dt.datetime(2025, 1, 1, 0)
    start, end = lookback_hour(dt.datetime(2025, 3, 10, 12, 1, 30))
    assert (start, end) == (dt.datetime(2025, 3, 10, 11), dt.datetime(2025, 3, 10, 12))


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=5), inner, max_size=4),
    max_leaves=12,
)


@settings(max_examples=30, deadline=None)
@given(st.lists(_JSON_VALUES, min_size=1, max_size=8))
def test_json_pretty_udf_matches_stdlib(spark, values):
    from feedlake.functions.json import json_pretty

    texts = [json.dumps(v, ensure_ascii=False) for v in values] + ["{not json"]
    got = one_col(spark, texts, "string", json_pretty)
    want = [json.dumps(v, ensure_ascii=False, indent=2) for v in values] + ["{not json"]
    assert got == want


def _python_strict(text):
    def reject(c):
        raise ValueError(c)

    try:
        json.loads(text, parse_constant=reject)
        return True
    except (ValueError, RecursionError):
        return False


_JSONISH = st.text(alphabet=list('{}[]":,0123456789.-eE tnrufals\\\t\n\r\x01'), max_size=10) | st.sampled_from(
    ['"a\tb"', '{"a":\t1}', '{"a":"b\nc"}', '[1,\r\n2]', '{"a":1,"a":2}', ' "x" ']
)


@settings(max_examples=200, deadline=None)
@given(st.lists(_JSONISH, min_size=1, max_size=25))
def test_is_json_value_matches_strict_python(spark, texts):
    from feedlake.session import configure

    configure(spark)
    assert one_col(spark, texts, "string", is_json_value) == [_python_strict(t) for t in texts]
