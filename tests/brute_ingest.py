"""A plain-Python statement of the ingest rules, row by row, for tests.

It parses each body with the standard json module (keeping repeated keys and
the exact text of numbers) and applies every rule literally, so the Spark
jobs can be compared with an independent, obviously-correct version on small
tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

SERIES = "Time Series (Daily)"
FIELDS = (("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close"), ("5. volume", "volume"))
PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class Pairs(list):
    """A JSON object as its (key, value) pairs in text order."""


def _parse(body):
    if body is None or body == "":
        return None
    try:
        return json.loads(body, object_pairs_hook=Pairs, parse_float=str, parse_int=str)
    except ValueError:
        return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def real_date(key: str):
    if not ISO.fullmatch(key):
        return None
    try:
        return dt.date.fromisoformat(key)
    except ValueError:
        return None


def in_lookback(day: dt.date, fetched_at: dt.datetime, days: int = 90) -> bool:
    return dt.datetime.combine(day, dt.time()) >= fetched_at - dt.timedelta(days=days)


def to_decimal(text, scale: int):
    if text is None or not PLAIN.fullmatch(text):
        return None
    q = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if len(q.as_tuple().digits) > 38:
        return None
    return q


def to_volume(text):
    d = to_decimal(text, 0)
    if d is None or not (-(2**63) <= int(d) < 2**63):
        return None
    return int(d)


class Ingest:
    """Every intermediate of the ingest over a list of payload row dicts."""

    def __init__(self, payloads, market_data, price_scale=0, days=90):
        seen = {}
        for p in payloads:
            seen.setdefault(p["payload_id"], p)
        self.payloads = list(seen.values())
        self.scale = price_scale
        self.days = days
        self.validated = []
        self.flat = []
        self.rejects = []
        self.records = []
        for p in self.payloads:
            reason, series = self._classify(p)
            self.validated.append((p, reason is None, reason))
            entries = []
            if series is not None:
                for pos, (key, entry) in enumerate(series):
                    found = {}
                    for k, v in entry if isinstance(entry, Pairs) else ():
                        found[k] = v
                    vals = {name: _text(found.get(k)) for k, name in FIELDS}
                    missing = [k for k, _ in FIELDS if k not in found]
                    entries.append((pos, key, vals, missing))
                    self.flat.append(dict(payload_id=p["payload_id"], symbol=p["symbol"], fetched_at=p["fetched_at"],
                                          pos=pos, date_key=key, **vals, missing=missing))
                if any(real_date(k) is None for _, k, _, _ in entries):
                    reason = "bad_date"
                elif any(m and in_lookback(real_date(k), p["fetched_at"], days) for _, k, _, m in entries):
                    reason = "missing_field"
            if reason is not None:
                self.rejects.append(dict(payload_id=p["payload_id"], symbol=p["symbol"], fetched_at=p["fetched_at"],
                                         status_code=p["status_code"], reason=reason))
                continue
            for pos, key, vals, _ in entries:
                self.records.append(dict(payload_id=p["payload_id"], symbol=p["symbol"], fetched_at=p["fetched_at"],
                                         pos=pos, date_key=key, **vals, date=real_date(key)))
        self.lookback = [r for r in self.records if in_lookback(r["date"], r["fetched_at"], days)]
        self.coerced = []
        self.offending = []
        for r in self.lookback:
            typed = {c: to_decimal(r[c], price_scale) for _, c in FIELDS[:4]}
            typed["volume"] = to_volume(r["volume"])
            bad = any(v is None for v in typed.values())
            self.coerced.append(dict(payload_id=r["payload_id"], symbol=r["symbol"], fetched_at=r["fetched_at"],
                                     pos=r["pos"], date=r["date"], **typed, is_bad=bad))
            for _, c in FIELDS:
                if typed[c] is None:
                    self.offending.append(dict(run_date=r["fetched_at"].date(), payload_id=r["payload_id"], symbol=r["symbol"],
                                               entry_date=r["date"], pos=r["pos"], field=c, raw_value=r[c]))
        self.failed = {c["fetched_at"].date() for c in self.coerced if c["is_bad"]}
        best = {}
        for c in self.coerced:
            if c["fetched_at"].date() in self.failed:
                continue
            k = (c["symbol"], c["date"])
            order = (c["fetched_at"], c["payload_id"], c["pos"])
            if k not in best or order > best[k][0]:
                best[k] = (order, c)
        self.winners = {k: tuple(c[f] for _, f in FIELDS) for k, (_, c) in best.items()}
        self.start = {(m["symbol"], m["date"]): tuple(m[f] for _, f in FIELDS) for m in market_data}
        self.table = dict(self.start)
        self.table.update(self.winners)

    @staticmethod
    def _classify(p):
        if p["status_code"] != 200:
            return "status", None
        doc = _parse(p["body"])
        if not isinstance(doc, Pairs):
            return "unparsable", None
        series = [v for k, v in doc if k == SERIES]
        if not series or not isinstance(series[-1], Pairs):
            return "no_series", None
        return None, series[-1]

    def change_summary(self):
        out = {}
        for k, new in self.winners.items():
            old = self.start.get(k)
            change = "insert" if old is None else ("unchanged" if old == new else "update")
            out[k] = (change, None if old is None else old[3], new[3])
        return out

    def vendor_revisions(self):
        groups = {}
        for r in self.lookback:
            if any(r[c] is None or not PLAIN.fullmatch(r[c]) for _, c in FIELDS):
                continue
            groups.setdefault((r["symbol"], r["date"]), []).append(r)
        out = {}
        for k, rows in groups.items():
            tuples = {tuple(Decimal(r[c]) for _, c in FIELDS) for r in rows}
            if len(tuples) > 1:
                stamps = [r["fetched_at"] for r in rows]
                out[k] = (len(tuples), len(rows), min(stamps), max(stamps))
        return out

    def fetch_coverage(self, watchlist, first=dt.date(2026, 10, 1), last=dt.date(2026, 12, 31)):
        rejected_ids = {r["payload_id"] for r in self.rejects}
        accepted = {(p["symbol"], p["fetched_at"].date()) for p in self.payloads if p["payload_id"] not in rejected_ids}
        out = {}
        for w in watchlist:
            if not w["active"]:
                continue
            start = max(w["tracked_since"], first)
            stop = min(w["delisted_on"] or last, last)
            d = start
            while d <= stop:
                if (w["symbol"], d) not in accepted:
                    day = [p for p in self.payloads if p["symbol"] == w["symbol"] and p["fetched_at"].date() == d]
                    last_p = max(day, key=lambda p: (p["fetched_at"], p["payload_id"])) if day else None
                    out[(w["symbol"], d)] = (len(day), None if last_p is None else last_p["status_code"])
                d += dt.timedelta(days=1)
        return out
