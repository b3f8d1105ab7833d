"""Jobs without a SQL statement, checked against plain-Python folds over the odd tables."""

import re

import duckdb
import pytest

from pairwatch.plans import pricing, risk, screening, universe

RULES = [("TRANSFER_FROM_FAILED", 503), ("INSUFFICIENT_LIQUIDITY", 502), ("TRANSFER_FAILED", 102), ("execution reverted", 104)]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def table(root, name):
    return duckdb.sql(f"SELECT * FROM '{root}/{name}.parquet'").fetchall(), [
        d[0] for d in duckdb.sql(f"SELECT * FROM '{root}/{name}.parquet' LIMIT 0").description
    ]


def records(root, name):
    rows, cols = table(root, name)
    return [dict(zip(cols, r)) for r in rows]


def python_verdicts(root):
    probes = {}
    for p in records(root, "probe_responses"):
        probes.setdefault(p["probe_seq"], p)
    out = []
    for seq, p in sorted(probes.items()):
        token = p["token"].lower()
        if p["error"] is not None:
            code = next((c for text, c in RULES if text in p["error"]), None)
            if code is not None:
                out.append((seq, token, 1, code, None))
            continue
        payload = p["payload"]
        if payload is None or not re.fullmatch(r"0x[0-9a-fA-F]{384}", payload):
            continue
        w = [int(payload[2 + 64 * k : 2 + 64 * (k + 1)], 16) for k in range(6)]
        if w[0] == 0 or w[2] == 0:
            continue
        buy = round((w[0] - w[1]) / w[0] * 100 * 10) / 10
        sell = round((w[2] - w[3]) / w[2] * 100 * 10) / 10
        if buy + sell > 50:
            out.append((seq, token, 1, 504, None))
        if w[5] > 1_500_000:
            out.append((seq, token, 2, 505, None))
        if buy + sell == 0:
            out.append((seq, token, 3, 103, "Tax is 0.0"))
    return out


def test_verdicts_match(spark, root):
    got = sorted(
        (r["probe_seq"], r["token"], r["rule_rank"], r["reason"], r["reason_details"])
        for r in risk.risk_verdicts(spark, root).collect()
    )
    assert got == sorted(python_verdicts(root))


def python_flags(root, policy):
    existing = {}
    for f in records(root, "risk_flags"):
        existing.setdefault(f["token"].lower(), f)
    by_token = {}
    for v in python_verdicts(root):
        by_token.setdefault(v[1], []).append(v)
    out = {}
    for tok in set(existing) | set(by_token):
        e, vs = existing.get(tok), sorted(by_token.get(tok, []), key=lambda v: (v[0], v[2]))
        if policy == "first":
            if e is not None:
                out[tok] = (e["to_filter"], e["reason"], e["reason_details"], 2 if vs else e["failed_attempts"])
            else:
                v = vs[0]
                out[tok] = (v[3] >= 500, v[3], v[4], 1 if len(vs) == 1 else 2)
        else:
            if not vs:
                out[tok] = (e["to_filter"], e["reason"], e["reason_details"], e["failed_attempts"])
                continue
            top = max(v[0] for v in vs)
            v = min((v for v in vs if v[0] == top), key=lambda v: v[2])
            prior = 0 if e is None else (1 if e["failed_attempts"] is None else e["failed_attempts"])
            out[tok] = (v[3] >= 500, v[3], v[4], len(vs) + prior)
    return out


@pytest.mark.parametrize("policy", ["first", "latest"])
def test_flag_policies_match(spark, root, policy):
    job = risk.update_risk_flags if policy == "first" else risk.update_risk_flags_latest
    got = {r["token"]: (r["to_filter"], r["reason"], r["reason_details"], r["failed_attempts"]) for r in job(spark, root).collect()}
    assert got == python_flags(root, policy)


def test_active_pairs_after_risk_match(spark, root):
    flags = python_flags(root, "first")
    blocked = {t for t, f in flags.items() if f[0]} | {
        a["token"].lower() for a in records(root, "activity_flags") if a["to_filter"]
    }
    want = {p["pair"].lower() for p in records(root, "pairs") if p["token0"].lower() not in blocked and p["token1"].lower() not in blocked}
    assert {r["pair"] for r in risk.active_pairs_after_risk(spark, root).collect()} == want


def test_activity_merge_matches(spark, root):
    unq = universe.unquotable_pairs(spark, root).collect()
    incoming = {}
    for r in unq:
        for tok in (r["token0"], r["token1"]):
            incoming[tok] = incoming.get(tok, 0) + 1
    existing = {}
    for a in records(root, "activity_flags"):
        existing.setdefault(a["token"].lower(), a)
    want = {}
    for tok in set(existing) | set(incoming):
        e = existing.get(tok)
        if e is not None:
            want[tok] = (e["to_filter"], e["reason"], 2 if tok in incoming else e["failed_attempts"])
        else:
            want[tok] = (True, 2, 1 if incoming[tok] == 1 else 2)
    got = {r["token"]: (r["to_filter"], r["reason"], r["failed_attempts"]) for r in risk.merge_activity_flags(spark, root).collect()}
    assert got == want


def test_failed_quote_report_matches(spark, root):
    best = {}
    for q in records(root, "quotes"):
        ok = q["amounts"] is not None and len(q["amounts"]) >= 2 and q["error"] is None
        key = (q["ts"], q["pair"].lower())
        rank = (ok, (q["amounts"] or [None, None])[1] or "", q["error"] or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, ok, q["error"])
    counts = {}
    for _, ok, error in best.values():
        if not ok and error is not None and "INSUFFICIENT_LIQUIDITY" not in error:
            counts[error] = counts.get(error, 0) + 1
    got = {r["error"]: r["quotes"] for r in pricing.failed_quotes(spark, root).collect()}
    assert got == counts


def test_labelled_hits_and_bar_feed(spark, root):
    passing = {r["pair"] for r in screening.screen_pairs(spark, root).filter("verdict = 'pass'").collect()}
    firsts = {}
    for t in records(root, "ticks"):
        key = t["pair"].lower()
        if key not in firsts or (t["ts"], t["price_quote"]) < firsts[key][0]:
            firsts[key] = ((t["ts"], t["price_quote"]), t["target_token"].lower())
    names = {}
    for tok in records(root, "tokens"):
        names.setdefault(tok["token"].lower(), tok["name"])
    got = {r["pair"]: (r["target_token"], r["target_name"], r["link"]) for r in screening.screen_hits_labeled(spark, root).collect()}
    want = {p: (firsts[p][1], names.get(firsts[p][1]), screening.EXPLORER_PAIR_URL + p) for p in passing}
    assert got == want
    bars = {(r["pair"], r["day"]): r for r in screening.daily_price_bars(spark, root).collect()}
    feed = screening.bar_feed(spark, root).collect()
    assert len(feed) == len(bars)
    for f in feed:
        b = bars[(f["instrument"], f["ts"].date())]
        assert (f["open"], f["high"], f["low"], f["close"], f["adj_close"]) == (b["open"], b["high"], b["low"], b["close"], b["close"])
        assert f["volume"] is None and f["extras"] == {"tick_count": float(b["tick_count"])}
        assert (f["ts"].hour, f["ts"].minute, f["ts"].second) == (0, 0, 0)
