"""Plain-Python versions of the metrics, used to check the Spark plans on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict


def _key(v):
    # Nulls first, then natural order.
    return (v is not None, v if v is not None else 0)


def daily_cadence(commits, bridge):
    """commits: [(repo, time_sec, day)], bridge: [(repo, language)] -> {(language, day): avg}."""
    by_repo = defaultdict(list)
    for repo, lang in bridge:
        if repo is not None:
            by_repo[repo].append(lang)
    per_lang = defaultdict(list)
    for repo, t, day in commits:
        if repo is None:
            continue
        for lang in by_repo.get(repo, []):
            per_lang[lang].append((t, day))
    sums, counts = defaultdict(int), defaultdict(int)
    for lang, rows in per_lang.items():
        rows.sort(key=lambda r: (_key(r[0]), _key(r[1])))
        prev = None
        for i, (t, day) in enumerate(rows):
            gap = 0 if i == 0 or t is None or prev is None else t - prev
            sums[(lang, day)] += gap
            counts[(lang, day)] += 1
            prev = t
    return {k: sums[k] / counts[k] for k in counts}


def previous_values(rows):
    """rows: [(key, order)] distinct -> {(key, order): previous order within key or None}."""
    per = defaultdict(list)
    for k, o in rows:
        per[k].append(o)
    out = {}
    for k, vals in per.items():
        vals.sort()
        for i, v in enumerate(vals):
            out[(k, v)] = vals[i - 1] if i else None
    return out


_ISO_ZONED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
_PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")


def parse_export_date(v):
    """Instant of an export date value under the export reader's rules, or None."""
    if not isinstance(v, str):
        return None
    if _ISO_ZONED.match(v):
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    if _PLAIN.match(v):
        return dt.datetime.fromisoformat(v)
    return None


def parse_export_body(body):
    """Records of a body as (repo_name, time_sec text, date) or None when the body is not a JSON array."""
    try:
        arr = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(arr, list):
        return None
    out = []
    for rec in arr:
        t = rec.get("time_sec")
        out.append((rec.get("repo_name"), t if t is None else str(t), parse_export_date(rec.get("date"))))
    return out


def usable_time(text):
    if text is None:
        return None
    s = text.strip()
    return int(s) if re.fullmatch(r"-?[0-9]{1,18}", s) else None


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def nearest_rank(values, q):
    vals = sorted(values)
    return vals[max(math.ceil(q * len(vals)), 1) - 1]


def generations(rows):
    """rows: [(commit, parents)] -> {commit: (generation or None, known parents)} by Kahn layering."""
    parents = defaultdict(set)
    for c, ps in rows:
        parents[c].update(ps or [])
    nodes = set(parents)
    parents = {c: {p for p in ps if p in nodes} for c, ps in parents.items()}
    children = defaultdict(list)
    for c, ps in parents.items():
        for p in ps:
            children[p].append(c)
    waiting = {c: len(ps) for c, ps in parents.items()}
    gen = {c: 0 for c, n in waiting.items() if n == 0}
    frontier = list(gen)
    while frontier:
        nxt = []
        for u in frontier:
            for c in children[u]:
                waiting[c] -= 1
                if waiting[c] == 0:
                    gen[c] = 1 + max(gen[p] for p in parents[c])
                    nxt.append(c)
        frontier = nxt
    return {c: (gen.get(c), len(parents[c])) for c in nodes}
