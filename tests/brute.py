"""Sequential, single-process re-implementations used as references by the tests.

They replay fetch attempts one at a time exactly as the load rules describe (replace the
slice, then upsert the mart from the whole raw table) and decide quotas event by event.
They read small tables with pandas and share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

Q6 = Decimal("0.000001")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


def measure(v) -> Decimal | None:
    if v is None:
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Q6, rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 12 else None


def code(v):
    """(ok, value) for a code field: null is fine, other text must be a 32-bit integer."""
    if v is None:
        return True, None
    s = str(v)
    if not INT_TEXT.match(s):
        return False, None
    i = int(s)
    return (-(2 ** 31) <= i < 2 ** 31), i


def clean_name(name):
    return None if name is None else re.sub(r"\s*-\s*RS$", "", name)


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def ordered(df: pd.DataFrame) -> list[dict]:
    return df.sort_values(["fetched_at", "body_id"]).to_dict("records")


def _json(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


class ProductionReplay:
    def __init__(self, root: str):
        self.raw: dict = {}
        self.fact: dict = {}
        self.dim_m: dict = {}
        self.dim_c: dict = {}
        self.report: list = []
        self.conflict = False
        self.last_elements: dict = {}
        for a in ordered(read(root, "production_bodies")):
            self.apply(a)

    def parse(self, a):
        if a["http_status"] != 200:
            return None, "http_status"
        if a["body"] is None:
            return None, "no_body"
        ok, doc = _json(a["body"])
        if not ok:
            return None, "invalid_json"
        if isinstance(doc, dict):
            doc = [doc]
        if not isinstance(doc, list):
            return [], None
        rows, elements = [], []
        for e in doc[1:]:
            vals = {}
            for f in ("D1C", "D2C", "D3C", "D4C"):
                good, vals[f] = code(e.get(f))
                if not good:
                    return None, "bad_code"
            rows.append(dict(municipality_id=vals["D1C"], municipality=e.get("D1N"), year=vals["D3C"],
                             crop_id=vals["D4C"], crop=e.get("D4N"), variable_id=vals["D2C"],
                             variable=e.get("D2N"), unit=e.get("MN"), value=measure(e.get("V")),
                             value_text=None if e.get("V") is None else str(e.get("V"))))
        return rows, None

    def apply(self, a):
        rows, reason = self.parse(a)
        self.report.append(dict(feed="production", body_id=a["body_id"],
                                slice=f"{a['requested_year']}/{a['batch_id']}",
                                outcome="failed" if reason else "loaded",
                                rows_loaded=len(rows) if rows is not None else 0, reason=reason,
                                http_status=a["http_status"]))
        if reason:
            return
        self.raw[(a["requested_year"], a["batch_id"])] = rows
        everything = [r for rs in self.raw.values() for r in rs]
        names, crops = defaultdict(set), defaultdict(set)
        for r in everything:
            if r["municipality_id"] is not None and r["municipality"] is not None:
                names[r["municipality_id"]].add(clean_name(r["municipality"]))
            if r["crop_id"] is not None and r["crop"] is not None:
                crops[r["crop_id"]].add(r["crop"])
        if any(len(v) > 1 for v in names.values()) or any(len(v) > 1 for v in crops.values()):
            self.conflict = True
        for k, v in names.items():
            self.dim_m[k] = (sorted(v)[0], self.dim_m.get(k, (None, "RS"))[1])
        for k, v in crops.items():
            self.dim_c[k] = sorted(v)[0]
        groups = defaultdict(lambda: [None, None, None])
        for r in everything:
            key = (r["municipality_id"], r["year"], r["crop_id"])
            if None in key:
                continue
            g = groups[key]
            for i, var in enumerate((216, 214, 112)):
                if r["variable_id"] == var and r["value"] is not None:
                    g[i] = r["value"] if g[i] is None else max(g[i], r["value"])
        for key, g in groups.items():
            self.fact[key] = tuple(g)

    def raw_rows(self):
        return [r for rs in self.raw.values() for r in rs]


def season_of(d: dt.date):
    if d.month >= 10:
        return d.year + 1
    if d.month <= 3:
        return d.year
    return None


class WeatherReplay:
    def __init__(self, root: str):
        self.raw: dict = {}
        self.fact: dict = {}
        self.report: list = []
        for a in ordered(read(root, "weather_bodies")):
            self.apply(a)

    def parse(self, a):
        if a["http_status"] != 200:
            return None, "http_status"
        if a["body"] is None:
            return None, "no_body"
        ok, doc = _json(a["body"])
        if not ok:
            return None, "invalid_json"
        daily = doc.get("daily") if isinstance(doc, dict) else None
        if not isinstance(daily, dict) or daily.get("time") is None:
            return [], None
        time = daily["time"]
        rain = daily.get("precipitation_sum") or []
        et0 = daily.get("et0_fao_evapotranspiration") or []
        if len(rain) < len(time) or len(et0) < len(time):
            return None, "short_array"
        return [dict(municipality_id=a["municipality_id"], date=dt.date.fromisoformat(t),
                     rain_mm=measure(rain[i]), et0_mm=measure(et0[i])) for i, t in enumerate(time)], None

    def apply(self, a):
        rows, reason = self.parse(a)
        self.report.append(dict(feed="weather", body_id=a["body_id"], slice=str(a["municipality_id"]),
                                outcome="failed" if reason else "loaded",
                                rows_loaded=len(rows) if rows is not None else 0, reason=reason,
                                http_status=a["http_status"]))
        if reason:
            return
        self.raw[a["municipality_id"]] = rows
        groups = {}
        for r in (r for rs in self.raw.values() for r in rs):
            s = season_of(r["date"])
            if s is None:
                continue
            g = groups.setdefault((r["municipality_id"], s), [None, None])
            for i, f in enumerate(("rain_mm", "et0_mm")):
                if r[f] is not None:
                    g[i] = r[f] if g[i] is None else g[i] + r[f]
        for key, g in groups.items():
            self.fact[key] = tuple(g)

    def raw_rows(self):
        return [r for rs in self.raw.values() for r in rs]


class PriceReplay:
    def __init__(self, root: str, first_year: int = 2012):
        series = read(root, "price_series").set_index("series_id").to_dict("index")
        self.raw: dict = {}
        self.fact: dict = {}
        self.report: list = []
        for a in ordered(read(root, "price_bodies")):
            self.apply(a, series, first_year)

    def apply(self, a, series, first_year):
        reason, rows = None, []
        if a["http_status"] != 200:
            reason = "http_status"
        elif a["body"] is None:
            reason = "no_body"
        else:
            ok, doc = _json(a["body"])
            if not ok:
                reason = "invalid_json"
            elif a["series_id"] not in series:
                reason = "unknown_series"
            else:
                s = series[a["series_id"]]
                for p in (doc.get("value") or []) if isinstance(doc, dict) else []:
                    text = p.get("VALDATA")
                    if text is None:
                        continue
                    try:
                        d = dt.date.fromisoformat(str(text)[:10])
                    except ValueError:
                        continue
                    if d.year >= first_year:
                        rows.append(dict(series_id=a["series_id"], crop_id=int(s["crop_id"]), date=d,
                                         price=measure(p.get("VALVALOR")), kg_per_bag=int(s["kg_per_bag"])))
        self.report.append(dict(feed="prices", body_id=a["body_id"], slice=a["series_id"],
                                outcome="failed" if reason else "loaded",
                                rows_loaded=0 if reason else len(rows), reason=reason,
                                http_status=a["http_status"]))
        if reason:
            return
        self.raw[a["series_id"]] = rows
        groups = defaultdict(list)
        for r in (r for rs in self.raw.values() for r in rs):
            if r["price"] is not None:
                groups[(r["crop_id"], r["date"].year, r["date"].month)].append(r)
        for key, rs in groups.items():
            mean = (sum(r["price"] for r in rs) / len(rs)).quantize(Q6, rounding=ROUND_HALF_UP)
            self.fact[key] = (mean, max(r["kg_per_bag"] for r in rs))

    def raw_rows(self):
        return [r for rs in self.raw.values() for r in rs]


def client_of(forwarded_for, peer):
    if forwarded_for is not None:
        first = forwarded_for.split(",", 1)[0].strip()
        if first:
            return first
    if peer is not None and peer.strip():
        return peer.strip()
    return "unknown"


def sliding(events: list[tuple], window_us: int, limit: int) -> dict:
    """events: (key, t_us, event_id). Returns event_id -> admitted."""
    out = {}
    state = defaultdict(deque)
    for key, t, eid in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        q = state[key]
        while q and q[0] <= t - window_us:
            q.popleft()
        if len(q) < limit:
            q.append(t)
            out[eid] = True
        else:
            out[eid] = False
    return out


def micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def request_events(root: str) -> pd.DataFrame:
    df = read(root, "edge_requests").drop_duplicates("event_id")
    df["client"] = [client_of(f, p) for f, p in zip(df["forwarded_for"], df["peer"])]
    df["t"] = [micros(t) for t in df["ts"]]
    return df


def tiered(root: str, per_service: bool = False) -> dict:
    df = request_events(root)
    out = {}
    counted = df[df["path"] != "/healthz"]
    for eid in df.loc[df["path"] == "/healthz", "event_id"]:
        out[eid] = "exempt"
    client_ok = sliding(list(zip(counted["client"], counted["t"], counted["event_id"])), 60_000_000, 30)
    passed = []
    for r in counted.itertuples():
        if not client_ok[r.event_id]:
            out[r.event_id] = "client_limited"
        elif not (r.authorized is not None and not pd.isna(r.authorized) and bool(r.authorized)):
            out[r.event_id] = "unauthorized"
        else:
            passed.append((r.service if per_service else "*", r.t, r.event_id))
    for eid, ok in sliding(passed, 60_000_000, 120).items():
        out[eid] = "admitted" if ok else "shared_limited"
    return out
