"""A plain-Python key-value store replaying a change log one change at a
time, in seq order.  Tests compare the Spark operators with it."""

from __future__ import annotations

import math
import re


def _num(v):
    if v is None:
        return None
    t = v.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


class Store:
    def __init__(self):
        self.strings = {}   # key -> [value, expiry_us or None]
        self.counters = {}
        self.lists = {}     # key -> list (head first)
        self.sets = {}
        self.maps = {}
        self.scores = {}
        self.previous = []  # (seq, key, value, previous) for each set

    def _alive(self, key, t):
        s = self.strings.get(key)
        if s is None:
            return False
        if s[1] is not None and s[1] <= t:
            del self.strings[key]
            return False
        return True

    def apply(self, c, use_ttl=True):
        k, op, t = c["key"], c["op"], c["ts_us"]
        if op == "delete":
            for d in (self.strings, self.counters, self.lists, self.sets, self.maps, self.scores):
                d.pop(k, None)
        elif op == "set":
            prev = self.strings.get(k, [None])[0] if (k in self.strings) else None
            self.previous.append((c["seq"], k, c["value"], prev))
            ttl = c.get("ttl_seconds")
            self.strings[k] = [c["value"], t + ttl * 1_000_000 if (use_ttl and ttl is not None) else None]
        elif op == "set_if_absent":
            alive = self._alive(k, t) if use_ttl else k in self.strings
            if not alive:
                self.strings[k] = [c["value"], None]
        elif op == "expire":
            if use_ttl and self._alive(k, t):
                ttl = c.get("ttl_seconds")
                self.strings[k][1] = t + ttl * 1_000_000 if ttl is not None else None
        elif op == "persist":
            if use_ttl and self._alive(k, t):
                self.strings[k][1] = None
        elif op == "incr":
            self.counters[k] = self.counters.get(k, 0) + (c["amount"] or 0)
        elif op == "reset":
            self.counters[k] = c["amount"] or 0
        elif op == "push_left":
            self.lists.setdefault(k, []).insert(0, c["value"])
        elif op == "push_right":
            self.lists.setdefault(k, []).append(c["value"])
        elif op == "add":
            self.sets.setdefault(k, set()).add(c["member"])
        elif op == "remove":
            self.sets.get(k, set()).discard(c["member"])
        elif op == "field_set":
            self.maps.setdefault(k, {})[c["field"]] = c["value"]
        elif op == "field_delete":
            self.maps.get(k, {}).pop(c["field"], None)
        elif op == "score_set":
            self.scores.setdefault(k, {})[c["member"]] = c["score"] or 0.0
        elif op == "score_add":
            m = self.scores.setdefault(k, {})
            m[c["member"]] = m.get(c["member"], 0.0) + (c["score"] or 0.0)
        elif op == "score_remove":
            self.scores.get(k, {}).pop(c["member"], None)


def replay(changes, use_ttl=True):
    seen, ordered = set(), []
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] not in seen:
            seen.add(c["seq"])
            ordered.append(c)
    st = Store()
    for c in ordered:
        st.apply(c, use_ttl)
    return st


def sorted_list(values):
    def key(iv):
        i, v = iv
        n = _num(v)
        return (n is None, n if n is not None else 0.0, v is None, v or "", i)
    return [v for _, v in sorted(enumerate(values), key=key)]


def ceil_seconds(us):
    return math.ceil(us / 1_000_000)
