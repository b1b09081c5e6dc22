"""A plain-Python, row-at-a-time reading of the sensor-line rules, used only to check the Spark jobs."""
import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import duckdb

MEASURES = ["temperature1_c", "temperature2_c", "humidity1_pct", "humidity2_pct",
            "ultrasonic1_cm", "ultrasonic2_cm", "h2s_ppm", "co2_ppm", "nh3_ppm"]
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?")
TZ = ZoneInfo("Europe/Brussels")


def _reject_constant(name):
    raise ValueError(name)


def load_lines(folder):
    rows = duckdb.sql(f"SELECT line_id, site_id, ingest_ts, value FROM '{folder}/sensor_lines.parquet'").fetchall()
    seen = {}
    for r in rows:
        seen.setdefault((r[1], r[0]), r)
    return list(seen.values())


def classify(value):
    """(reason, doc, missing)."""
    if value is None or value.strip() == "":
        return "blank", None, []
    try:
        doc = json.loads(value.strip(), parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None, []
    if not isinstance(doc, dict):
        return "not_object", None, []
    missing = sorted(k for k in MEASURES if k not in doc)
    if missing:
        return "missing_key", None, missing
    return None, doc, []


def measure(v):
    """(value, junk)."""
    if v is None:
        return None, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, float)):
        return float(v), False
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v), False
    return None, True


def event_time(doc, ingest_ts):
    raw = doc.get("timestamp")
    if isinstance(raw, (int, float)) and not isinstance(raw, bool):
        ts = datetime.fromtimestamp(raw, tz=timezone.utc).astimezone(TZ).replace(tzinfo=None)
        return ts, "epoch"
    if isinstance(raw, str):
        m = ISO.match(raw)
        if m:
            frac = (m.group(7) or ".")[1:7].ljust(6, "0")
            try:
                ts = datetime(*[int(m.group(i)) for i in range(1, 7)], int(frac))
                return ts, "iso"
            except ValueError:
                pass
    return ingest_ts, "ingest"


def parse(folder):
    kept, rejected = [], []
    for line_id, site_id, ingest_ts, value in load_lines(folder):
        reason, doc, missing = classify(value)
        if reason:
            rejected.append(dict(line_id=line_id, site_id=site_id, ingest_ts=ingest_ts, value=value,
                                 reason=reason, missing=missing))
            continue
        row = dict(line_id=line_id, site_id=site_id, ingest_ts=ingest_ts)
        row["ts"], row["source"] = event_time(doc, ingest_ts)
        junk = []
        for k in MEASURES:
            row[k], is_junk = measure(doc[k])
            if is_junk:
                junk.append(k)
        row["junk"] = sorted(junk)
        err = doc.get("error")
        row["error"] = [e if e is None or isinstance(e, str) else json.dumps(e) for e in err] \
            if isinstance(err, list) else []
        kept.append(row)
    return kept, rejected


def repair(kept):
    """Twin fill, defaults, distance carry and tags; samples with junk distances dropped."""
    out = []
    last = {}
    for r in sorted(kept, key=lambda r: (r["site_id"], r["ts"], r["line_id"])):
        s = dict(r)
        tags = list(r["error"])
        for a, b, ta, tb in [("temperature1_c", "temperature2_c", "dht1", "dht2"),
                             ("humidity1_pct", "humidity2_pct", "humidity1", "humidity2")]:
            na = r[a] is None and a not in r["junk"]
            nb = r[b] is None and b not in r["junk"]
            s[a] = r[b] if na else r[a]
            s[b] = r[a] if nb else r[b]
            s["twin_" + a] = s[a]
            s["twin_" + b] = s[b]
            tags += [t for t, f in [(ta, na), (tb, nb)] if f]
        s["twin_tags"] = list(tags)
        for k, d in [("temperature1_c", 22.0), ("temperature2_c", 22.0), ("humidity1_pct", 60.0),
                     ("humidity2_pct", 60.0)]:
            if s[k] is None:
                s[k] = d
        s["gas_null"] = {g: r[g] is None and g not in r["junk"] for g in ("h2s_ppm", "co2_ppm", "nh3_ppm")}
        s["gas_tags"] = [t for g, t in [("h2s_ppm", "h2s"), ("co2_ppm", "co2"), ("nh3_ppm", "nh3")]
                         if s["gas_null"][g]]
        if "ultrasonic1_cm" in r["junk"] or "ultrasonic2_cm" in r["junk"]:
            s["dropped"] = True
            out.append(s)
            continue
        s["dropped"] = False
        dist_tags = []
        for k, t in [("ultrasonic1_cm", "ultrasonic1"), ("ultrasonic2_cm", "ultrasonic2")]:
            key = (r["site_id"], k)
            if r[k] is None:
                s[k] = last.get(key, 50.0)
                dist_tags.append(t)
            else:
                last[key] = r[k]
        s["distance_tags"] = dist_tags
        s["tags"] = tags + dist_tags + s["gas_tags"]
        out.append(s)
    return out


def window_of(ts):
    epoch = datetime(1970, 1, 1)
    secs = (ts - epoch) // timedelta(microseconds=1)
    start = secs - secs % (300 * 1000000)
    return epoch + timedelta(microseconds=start)


def windows(samples):
    groups = defaultdict(list)
    for s in samples:
        if not s["dropped"]:
            groups[(s["site_id"], window_of(s["ts"]))].append(s)
    out = {}
    for key, rows in groups.items():
        n = len(rows)
        rows.sort(key=lambda r: (r["ts"], r["line_id"]))

        def pooled(a, b):
            return round((math.fsum(r[a] for r in rows) + math.fsum(r[b] for r in rows)) / (2 * n), 2)
        w = dict(samples=n, ts=max(r["ts"] for r in rows),
                 temperature_c=pooled("temperature1_c", "temperature2_c"),
                 humidity_pct=pooled("humidity1_pct", "humidity2_pct"),
                 feeder_cm=sum(r["ultrasonic1_cm"] for r in rows) / n,
                 drinker_cm=sum(r["ultrasonic2_cm"] for r in rows) / n)
        tags = {t for r in rows for t in r["tags"] if t is not None}
        w["faults"] = ",".join(sorted(tags)) if tags else None
        for g, junk_value in [("h2s_ppm", 0.0), ("co2_ppm", 400.0), ("nh3_ppm", 0.0)]:
            w[g + "_known"] = math.fsum((r[g] if r[g] is not None else junk_value)
                                        for r in rows if not r["gas_null"][g])
            w[g + "_nulls"] = sum(1 for r in rows if r["gas_null"][g])
        out[key] = w
    return out


def impute(wins):
    out = {}
    prev = {}
    fallback = {"h2s_ppm": 5.0, "co2_ppm": 400.0, "nh3_ppm": 0.0}
    digits = {"h2s_ppm": 3, "co2_ppm": 1, "nh3_ppm": 3}
    for key in sorted(wins):
        w = wins[key]
        vals = {}
        for g in ("h2s_ppm", "co2_ppm", "nh3_ppm"):
            p = prev.get((key[0], g))
            f = fallback[g] if p is None or (g != "nh3_ppm" and p == 0) else p
            vals[g] = round((w[g + "_known"] + w[g + "_nulls"] * f) / w["samples"], digits[g])
            prev[(key[0], g)] = vals[g]
        out[key] = vals
    return out


def feeder_pct(cm):
    d = cm / 100
    return round(100 * min(max(0.973 - d, 0.0), 0.923) / 0.923, 2)


def drinker_pct(cm):
    d = cm / 100

    def vol(h):
        r = 0.104 - 0.024 * h / 0.205
        return math.pi * h / 3 * (r * r + 0.104 * r + 0.104 ** 2)
    h = min(max(0.205 - d, 0.0), 0.175)
    return round(100 * vol(h) / vol(0.175), 2)


def fill_label(p):
    return "full" if p > 70 else "normal" if p > 30 else "low" if p > 10 else "empty"
