"""Direct, slow restatements of a few jobs, for checking on small inputs."""

from __future__ import annotations

import datetime as dt
import math


def haversine(lat1, lon1, lat2, lon2, r=3958.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(h, 1.0)))


def iso_date(text):
    if text is None or len(text) < 10:
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def complexes(fires, miles=5.0, days=3):
    """fires: list of (fire_id, start_date, lat, lon). Returns {fire_id: (complex_id, size)}."""
    parent = {f[0]: f[0] for f in fires}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(fires):
        for b in fires[i + 1:]:
            if abs((a[1] - b[1]).days) <= days and haversine(a[2], a[3], b[2], b[3]) < miles:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for f in fires:
        groups.setdefault(find(f[0]), []).append(f[0])
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


VALUE_COLUMNS = ("fire_size", "fire_size_class", "cont_date", "cont_doy", "fire_name")


def history(fires, updates):
    """fires: {fire_id: dict}; updates: list of dicts. Returns set of version tuples."""
    seen, revs = set(), {}
    for u in updates:
        if u["update_id"] in seen or u["fire_id"] not in fires:
            continue
        seen.add(u["update_id"])
        revs.setdefault(u["fire_id"], []).append(u)
    out = set()
    for fid, rec in fires.items():
        orig = tuple(rec[c] for c in VALUE_COLUMNS)
        versions = [(None, False, orig)]
        for u in sorted(revs.get(fid, []), key=lambda u: (u["revised_at"], u["update_id"])):
            prev_vals, prev_deleted = versions[-1][2], versions[-1][1]
            if u["action"] == "delete":
                versions.append((u["revised_at"], True, prev_vals))
            else:
                base = orig if prev_deleted else prev_vals
                vals = tuple(u[c] if u[c] is not None else b for c, b in zip(VALUE_COLUMNS, base))
                versions.append((u["revised_at"], False, vals))
        for i, (frm, deleted, vals) in enumerate(versions):
            to = versions[i + 1][0] if i + 1 < len(versions) else None
            out.add((fid, i, frm, to, deleted, i == len(versions) - 1) + vals)
    return out
