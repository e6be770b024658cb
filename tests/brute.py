"""Plain-Python versions of jobs, computed row by row from the tables, to check
the Spark jobs whose rules SQL cannot state (JSON re-indenting, declared-schema
JSON text, line splitting)."""

from __future__ import annotations

import datetime as dt
import html
import json
import os

import duckdb

ITEM_KEYS = {
    "can_occur_before": None,
    "categories": {"id": None, "name": None},
    "coins": {"id": None, "name": None, "symbol": None},
    "date_event": None,
    "id": None,
    "source": None,
    "title": {"en": None},
    "votes": None,
}
ARTICLE_KEYS = ["id", "published_on", "title", "url", "lang", "text", "tags", "source", "upvotes"]


def table(tables_dir: str, name: str, sql: str = "SELECT * FROM t"):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def utc(ts):
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def decode(b):
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def display(topic, text):
    if topic == "post-stream":
        return text
    try:
        return json.dumps(json.loads(text), ensure_ascii=False, indent=2)
    except ValueError:
        return text


def route(text, limit=4000):
    esc = html.escape(text)
    if len(esc) <= limit:
        return "inline", f"<pre>{esc}</pre>", None
    return "attachment", text, "event.txt"


def strict_json(text):
    """Parse one strict JSON value (no NaN/Infinity), or raise ValueError."""

    def bad(c):
        raise ValueError(c)

    return json.loads(text, parse_constant=bad)


def project(value, keys):
    """A JSON value read with a declared struct: declared keys in order, missing
    or mistyped as null."""
    if value is None:
        return None
    if not isinstance(value, dict):
        return None
    out = {}
    for k, sub in keys.items():
        v = value.get(k)
        if isinstance(sub, dict):
            if isinstance(v, list):
                out[k] = [project(x, sub) for x in v]
            else:
                out[k] = project(v, sub) if isinstance(v, dict) else None
        else:
            out[k] = v
    return out


def event_item(value):
    if value is None:
        return None
    item = project(value, ITEM_KEYS)
    title = value.get("title")
    item["title"] = {"en": title.get("en")} if isinstance(title, dict) else None
    return item


def body_json(body):
    if body is None:
        return None
    return json.dumps([event_item(e) for e in body], ensure_ascii=False, separators=(",", ":"))


def stored_body_json(body):
    """Canonical text of a body as stored in Parquet (already typed)."""
    if body is None:
        return None
    return json.dumps(body, ensure_ascii=False, separators=(",", ":"))


def post_lines(chunks):
    seen = set()
    out = []
    for c in chunks:
        if c["chunk_id"] in seen:
            continue
        seen.add(c["chunk_id"])
        n = 0
        for line in c["chunk"].split("\n"):
            if line.endswith("\r"):
                line = line[:-1]
            if line.strip() == "":
                continue
            n += 1
            try:
                v = strict_json(line)
            except ValueError:
                continue
            if not isinstance(v, dict) or not isinstance(v.get("data"), dict):
                continue
            d = v["data"]
            if not isinstance(d.get("id"), str):
                continue
            text = d.get("text")
            author = d.get("author_id")
            out.append(
                (c["chunk_id"], c["connection_id"], utc(c["received_at"]), n, d["id"],
                 None if author is None else str(author) if isinstance(author, str) else json.dumps(author),
                 None if text is None else text if isinstance(text, str) else json.dumps(text))
            )
    return out
