"""Plain-Python statements of the document request rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def as_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _text_like(v):
    return isinstance(v, (str, bool, int, float))


FORMS = [
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
]


def doc_time(value, with_fraction):
    if _is_int(value):
        text = str(value)
    elif isinstance(value, str):
        text = value
    else:
        return None
    for pattern, fmt in FORMS:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    if with_fraction and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}", text):
        try:
            base = dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return base + dt.timedelta(milliseconds=int(text[20:].ljust(3, "0")))
    if re.fullmatch(r"\d{1,15}", text):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    return None


def coerce(doc):
    """(accepted, reason, priority) for one non-delete request."""
    obj = as_object(doc)
    if obj is None:
        return False, "invalid_json", None
    reason = None
    for name in ["outid", "description", "event_status", "address"]:
        v = obj.get(name)
        if reason is None and v is not None and not _text_like(v):
            reason = name
    for name, frac in [("reporting_time", False), ("create_time", True), ("update_time", True)]:
        v = obj.get(name)
        if reason is None and v is not None and doc_time(v, frac) is None:
            reason = name
    p = obj.get("priority")
    priority = None
    if _is_int(p) and -(2**63) <= p < 2**63:
        priority = p
    elif isinstance(p, str) and re.fullmatch(r"[+-]?\d+", p) and -(2**63) <= int(p) < 2**63:
        priority = int(p)
    if reason is None and p is not None and priority is None:
        reason = "priority"
    tags = obj.get("tags")
    if reason is None and tags is not None:
        items = tags if isinstance(tags, list) else [tags]
        if not all(t is None or _text_like(t) for t in items):
            reason = "tags"
    return reason is None, reason, priority


def replay(ops):
    """Final {doc_id: (doc, last_seq)} after applying requests in seq order."""
    store = {}
    for seq, op, doc_id, doc in sorted(ops, key=lambda r: r[0]):
        if op != "delete" and not coerce(doc)[0]:
            continue
        key = doc_id if doc_id is not None else f"auto-{seq}"
        if op == "create":
            if key not in store:
                store[key] = (as_object(doc), seq)
        elif op == "index":
            store[key] = (as_object(doc), seq)
        elif op == "update":
            if key in store:
                merged = dict(store[key][0])
                merged.update(as_object(doc))
                store[key] = (merged, seq)
        elif op == "delete":
            store.pop(key, None)
    return store
