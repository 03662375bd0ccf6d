"""Plain-Python versions of the feed rules, used to check the Spark jobs.

They read the landed tables with pyarrow and apply the rules row by row
with the standard csv and json modules; slow, but written independently
of the Spark code.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import numpy as np
import pyarrow.parquet as pq

FEED = ["time", "latitude", "longitude", "depth", "mag", "magType", "nst", "gap", "dmin", "rms",
        "net", "id", "updated", "place", "type", "horizontalError", "depthError", "magError",
        "magNst", "status", "locationSource", "magSource"]
NUMERIC = {"latitude", "longitude", "depth", "mag", "nst", "gap", "dmin", "rms",
           "horizontalError", "depthError", "magError", "magNst"}
NULLS = {"", "NA", "NaN", "null"}
DECIMAL = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
CUTOFF = dt.date(2000, 1, 1)


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(path: str) -> list[dict]:
    """Rows of a landed table, instants as naive UTC datetimes like Spark returns."""
    return [{k: _naive(v) for k, v in r.items()} for r in pq.read_table(path).to_pylist()]


def instant(text: str) -> dt.datetime | None:
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def f32(text: str | None):
    return None if text is None else float(np.float32(float(text)))


def parse_quake(body: str):
    """(header, records as dicts by header name with null tokens as None)."""
    recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    if not recs:
        return None, []
    header = recs[0]
    out = []
    for r in recs[1:]:
        d = {}
        for c in FEED:
            if c in header:
                i = header.index(c)
                v = r[i] if i < len(r) else None
                d[c] = None if v is None or v in NULLS else v
            else:
                d[c] = None
        out.append(d)
    return header, out


def storable(rec: dict) -> bool:
    for c in FEED:
        v = rec[c]
        if v is None:
            continue
        if c in NUMERIC:
            if not DECIMAL.match(v) or abs(float(v)) > 3.4028235e38:
                return False
        elif c in ("time", "updated"):
            if instant(v) is None:
                return False
        elif len(v) > 255:
            return False
    return True


def quake_outcomes(fetches: list[dict]) -> dict[int, tuple[str, list[dict]]]:
    out = {}
    for f in fetches:
        if f["http_status"] != 200:
            out[f["fetch_id"]] = ("http_error", [])
            continue
        header, recs = parse_quake(f["body"])
        if not recs:
            out[f["fetch_id"]] = ("empty", [])
        elif not set(FEED) <= set(header) or not all(storable(r) for r in recs):
            out[f["fetch_id"]] = ("undecodable", recs)
        else:
            ids = [r["id"] for r in recs]
            bad_keys = any(i is None for i in ids) or len(set(ids)) < len(ids)
            early = f["run_date"] < CUTOFF
            out[f["fetch_id"]] = ("history_only" if bad_keys or early else "warehouse", recs)
    return out


def quake_fact(fetches: list[dict]) -> dict[str, tuple]:
    """id -> (type, status, time, mag, mag_type, updated_at) after all warehouse runs."""
    outcomes = quake_outcomes(fetches)
    latest: dict[str, tuple] = {}
    for f in sorted(fetches, key=lambda f: f["run_seq"]):
        outcome, recs = outcomes[f["fetch_id"]]
        if outcome != "warehouse":
            continue
        for r in recs:
            latest[r["id"]] = (r["type"], r["status"], instant(r["time"]) if r["time"] else None,
                               f32(r["mag"]), r["magType"], f["load_ts"])
    return latest


def parse_json(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def joke_outcome(f: dict) -> str:
    if f["http_status"] != 200:
        return "http_error"
    if "setup" not in f["body"]:
        return "no_marker"
    o = parse_json(f["body"])
    if not isinstance(o, dict):
        return "bad_json"
    if not {"id", "type", "setup", "punchline"} <= set(o):
        return "missing_field"
    i = o["id"]
    if i is not None and not (type(i) is int and -2**31 <= i < 2**31):
        return "bad_id"
    if o["type"] is not None and len(str(o["type"])) > 50:
        return "too_long"
    return "loaded"


def joke_table(snapshot: list[dict], fetches: list[dict]) -> list[tuple]:
    """Rows (id, joke_id, joke_type, setup, punchline, created_at) after all fetches."""
    table = {r["id"]: dict(r) for r in snapshot}
    by_key = {r["joke_id"]: r["id"] for r in snapshot if r["joke_id"] is not None}
    next_id = max(table) if table else 0
    for f in sorted(fetches, key=lambda f: f["run_seq"]):
        if joke_outcome(f) != "loaded":
            continue
        o = json.loads(f["body"])
        vals = {"joke_type": o["type"], "setup": o["setup"], "punchline": o["punchline"]}
        k = o["id"]
        if k is not None and k in by_key:
            table[by_key[k]].update(vals)
        else:
            next_id += 1
            table[next_id] = {"id": next_id, "joke_id": k, **vals, "created_at": f["load_ts"]}
            if k is not None:
                by_key[k] = next_id
    return sorted((r["id"], r["joke_id"], r["joke_type"], r["setup"], r["punchline"], r["created_at"])
                  for r in table.values())


PERSON_LEAVES = [
    "gender", "name.title", "name.first", "name.last", "location.street.number",
    "location.street.name", "location.city", "location.state", "location.country",
    "location.postcode", "location.coordinates.latitude", "location.coordinates.longitude",
    "location.timezone.offset", "location.timezone.description", "email", "login.uuid",
    "login.username", "login.password", "login.salt", "login.md5", "login.sha1", "login.sha256",
    "dob.date", "dob.age", "registered.date", "registered.age", "phone", "cell", "id.name",
    "id.value", "picture.large", "picture.medium", "picture.thumbnail", "nat"]
_MISSING = object()


def leaf(obj, path: str):
    for k in path.split("."):
        if not isinstance(obj, dict) or k not in obj:
            return _MISSING
        obj = obj[k]
    return obj


def text(v):
    if v is None or v is _MISSING:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def person_outcome(f: dict):
    if f["http_status"] != 200:
        return "http_error", None
    if "results" not in f["body"]:
        return "no_marker", None
    o = parse_json(f["body"])
    if not isinstance(o, dict) or not isinstance(o.get("results"), list):
        return "bad_json", None
    res = o["results"]
    if not res:
        return "empty", res
    if any(all(leaf(e, p) is _MISSING for e in res) for p in PERSON_LEAVES):
        return "missing_field", res
    if any(len(t) > 255 for e in res for p in PERSON_LEAVES if (t := text(leaf(e, p))) is not None):
        return "too_long", res
    ids = [text(leaf(e, "id.value")) for e in res]
    ids = [i for i in ids if i is not None]
    if len(set(ids)) < len(ids):
        return "duplicate_key", res
    return "loaded", res


PARENT = ["gender", "email", "phone", "cell", "nat", "name_title", "name_first", "name_last",
          "dob_date", "dob_age", "registered_date", "registered_age", "id_name", "id_value",
          "picture_large", "picture_medium", "picture_thumbnail"]


def person_tables(snapshot: list[dict], fetches: list[dict]):
    """(parent rows, location rows, login rows) after applying all fetches in order."""
    parent = {r["id"]: dict(r) for r in snapshot}
    by_key = {r["id_value"]: r["id"] for r in snapshot if r["id_value"] is not None}
    next_id = max(parent) if parent else 0
    children = {"location": {}, "login": {}}
    child_key = {"location": {}, "login": {}}
    child_next = {"location": 0, "login": 0}
    for f in sorted(fetches, key=lambda f: f["run_seq"]):
        outcome, res = person_outcome(f)
        if outcome != "loaded":
            continue
        for e in res:
            flat = {p.replace(".", "_"): text(leaf(e, p)) for p in PERSON_LEAVES}
            vals = {c: flat[c] for c in PARENT}
            k = vals["id_value"]
            if k is not None and k in by_key:
                parent[by_key[k]].update(vals)
                uid = by_key[k]
            else:
                next_id += 1
                parent[next_id] = {"id": next_id, **vals, "created_at": f["load_ts"]}
                uid = None
                if k is not None:
                    by_key[k] = next_id
                    uid = next_id
            for child, prefix in (("location", "location_"), ("login", "login_")):
                cv = {c[len(prefix):]: v for c, v in flat.items() if c.startswith(prefix)}
                if uid is not None and uid in child_key[child]:
                    children[child][child_key[child][uid]].update(cv)
                else:
                    child_next[child] += 1
                    cid = child_next[child]
                    children[child][cid] = {"id": cid, "user_id": uid, **cv, "created_at": f["load_ts"]}
                    if uid is not None:
                        child_key[child][uid] = cid
    return parent, children["location"], children["login"]
