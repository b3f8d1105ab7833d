"""Jobs over captured logs and past prices against plain-Python versions."""

import bisect
import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pairwatch.operators import pools as O
from pairwatch.plans import discovery, history, pools, pricing, risk, screening, universe
from pairwatch.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, root):
    """Rows of a table, read once."""
    kept = {}

    def read(name):
        if name not in kept:
            kept[name] = read_table(spark, root, name).collect()
        return kept[name]

    return read


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def same(got, expected):
    """Equal rows by key, with doubles equal but for the last digits."""
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert all(close(a, b) for a, b in zip(got[key], row, strict=True)), (key, got[key], row)


def quote_tokens(rows):
    return {r.token.lower(): r.symbol for r in rows("quote_assets")}


def legs_of(rows, pairs):
    """(token0, token1, quote leg) of the pairs that have one."""
    assets = quote_tokens(rows)
    return {p: (a, b, a if a in assets else b) for p, (a, b) in pairs.items() if a in assets or b in assets}


def known_pairs(spark, root, rows):
    pairs = {r.pair.lower(): (r.token0.lower(), r.token1.lower()) for r in rows("pairs")}
    found = {r.pair: r for r in discovery.discover_pairs(spark, root).collect()}
    return pairs | {p: (r.token0, r.token1) for p, r in found.items()}, {p: r.start_time for p, r in found.items()}


def logs_of(rows, topic, words):
    """Each log once, from the capture seen first."""
    first = {}
    for r in rows("receipts"):
        for log in r.logs or []:
            data = (log.data or "")[2:]
            if log.topics and log.topics[0].lower() == topic and len(data) == 64 * words:
                key = (r.tx_hash.lower(), log.log_index)
                if key not in first or r.observed_at < first[key][0].observed_at:
                    first[key] = (r, log)
    for r, log in first.values():
        yield r, log, [int(log.data[2 + 64 * i : 66 + 64 * i], 16) for i in range(words)]


def rate_at(rows):
    """The newest good rate of a quote asset at a time."""
    known = defaultdict(dict)
    for r in rows("rate_quotes"):
        if r.amount_raw is not None:
            token = r.quote_token.lower()
            known[token][r.ts] = max(int(r.amount_raw) / 10**18, known[token].get(r.ts, 0))
    times = {token: sorted(rates) for token, rates in known.items()}
    assets = quote_tokens(rows)

    def rate(token, ts):
        if assets[token] == "USDT":
            return 1.0
        i = bisect.bisect_right(times.get(token, []), ts)
        return known[token][times[token][i - 1]] if i else None

    return rate


def test_traded_bars(spark, root, rows):
    active = {r.pair: (r.token0, r.token1) for r in universe.quotable_pairs(spark, root).collect()}
    legs = legs_of(rows, active)
    prices, volumes, counts = defaultdict(list), Counter(), Counter()
    for r in pricing.raw_prices_target(spark, root).collect():
        prices[r.pair, r.ts.date()].append((r.ts, r.price_quote))
    for r, log, numbers in logs_of(rows, O.SWAP_TOPIC, 4):
        pair = log.address.lower()
        if pair in legs:
            side = int(legs[pair][0] != legs[pair][2])
            volumes[pair, r.observed_at.date()] += numbers[side] + numbers[side + 2]
            counts[pair, r.observed_at.date()] += 1
    expected = {}
    for key in {*prices, *counts}:
        own = sorted(prices.get(key, []))
        bar = (own[0][1], max(p for _, p in own), min(p for _, p in own), own[-1][1]) if own else (None,) * 4
        expected[key] = (*bar, volumes[key] / 10**18, counts[key])
    same({(r.pair, r.day): tuple(r)[2:] for r in pools.traded_bars(spark, root).collect()}, expected)
    assert counts and prices


def test_volumes_of_256_bits(spark):
    """Made-up swaps of amounts above 38 digits, one of them captured twice."""
    most = 2**256 - 1
    pair, quote, token = ("0x" + c * 40 for c in "abc")

    def receipt(tx, amounts, second=0):
        data = "0x" + "".join(f"{n:064X}" for n in amounts)
        return tx, 1, 1, datetime(2026, 11, 20, 0, 0, second, tzinfo=timezone.utc), [(0, pair.upper(), [O.SWAP_TOPIC.upper().replace("X", "x")], data)]

    receipts = spark.createDataFrame(
        [receipt("0x1", (5, most, 7, 1)), receipt("0x1", (9, 1, 9, 1), 5), receipt("0x2", (1, most // 3, 1, 10**50))],
        "tx_hash string, block_number long, tx_index long, observed_at timestamp, "
        "logs array<struct<log_index:long,address:string,topics:array<string>,data:string>>",
    )
    legs = spark.createDataFrame([(pair, quote, token)], "pair string, quote_token string, token0 string")
    prices = spark.createDataFrame([], "ts timestamp, pair string, price_quote double")
    (bar,) = O.traded_bars(prices, O.pool_logs(receipts, O.SWAP_TOPIC, 4), legs).collect()
    assert bar.swap_count == 2 and close(bar.volume, (most + 1 + most // 3 + 10**50) / 10**18)


def test_pair_liquidity(spark, root, rows):
    legs = legs_of(rows, known_pairs(spark, root, rows)[0])
    last = {}
    for r, log, numbers in logs_of(rows, O.SYNC_TOPIC, 2):
        pair = log.address.lower()
        if pair in legs:
            order = (r.block_number, r.tx_index, log.log_index)
            key = (pair, r.observed_at.date())
            if key not in last or order > last[key][0]:
                last[key] = (order, r.observed_at, numbers[int(legs[pair][0] != legs[pair][2])] / 10**18)
    rate, peak, expected = rate_at(rows), {}, {}
    for (pair, day), (_, ts, reserve) in sorted(last.items()):
        peak[pair] = max(peak.get(pair, 0), reserve)
        price = rate(legs[pair][2], ts)
        expected[pair, day] = (reserve, None if price is None else 2 * reserve * price, 100 * reserve / peak[pair] if peak[pair] else None)
    same({(r.pair, r.day): tuple(r)[2:] for r in pools.pair_liquidity(spark, root).collect()}, expected)


def test_token_market_caps(spark, root, rows):
    assets = quote_tokens(rows)
    tokens = {r.token.lower(): (r.decimals, r.total_supply) for r in rows("tokens")}
    tokens |= {r.token: (r.decimals, r.total_supply) for r in discovery.discover_tokens(spark, root).collect()}
    tokens = {t: (18 if t in assets else d, int(s)) for t, (d, s) in tokens.items()}
    last = {}
    for r, log, numbers in logs_of(rows, O.SYNC_TOPIC, 2):
        order = (r.block_number, r.tx_index, log.log_index)
        last[log.address.lower()] = max(last.get(log.address.lower(), ((-1,),)), (order, numbers))
    sides = []
    for pair, legs in known_pairs(spark, root, rows)[0].items():
        if pair in last and all(last[pair][1]) and all(tokens.get(t, (None,))[0] is not None for t in legs):
            a, b = (n / 10 ** tokens[t][0] for n, t in zip(last[pair][1], legs))
            sides += [(legs[0], a, legs[1], b, pair), (legs[1], b, legs[0], a, pair)]
    rate = rate_at(rows)
    end = datetime(2100, 1, 1)
    values = {t: (0, rate(t, end), None) for t in assets if t in tokens and rate(t, end) is not None}
    hops = 0
    while True:
        best = {}
        for token, reserve, other, other_reserve, pair in sides:
            if token not in values and other in values and values[other][0] == hops:
                worth = other_reserve * values[other][1]
                best[token] = min(best.get(token, (0, "~", 1)), (-worth, pair, reserve))
        if not best:
            break
        hops += 1
        values |= {t: (hops, -worth / reserve, pair) for t, (worth, pair, reserve) in best.items()}
    expected = {t: (h, v, p, tokens[t][1] / 10 ** tokens[t][0] * v) for t, (h, v, p) in values.items()}
    same({r.token: tuple(r)[1:] for r in pools.token_market_caps(spark, root).collect()}, expected)
    assert hops >= 1


def test_replay_ticks(spark, root, rows):
    pairs, found = known_pairs(spark, root, rows)
    legs = legs_of(rows, pairs)
    blocked = {r.token.lower(): datetime.min for name in ("risk_flags", "activity_flags") for r in rows(name) if r.to_filter}
    flagged = {r.token.lower() for r in rows("risk_flags")}
    observed = {r.probe_seq: r.observed_at for r in risk.decode_probes(spark, root).collect()}
    judged = set()
    for v in sorted(risk.risk_verdicts(spark, root).collect(), key=lambda v: (v.probe_seq, v.rule_rank)):
        if v.token not in flagged | judged and v.to_filter:
            blocked[v.token] = min(observed[v.probe_seq], blocked.get(v.token, datetime.max))
        judged.add(v.token)
    quotes = {}
    for q in rows("quotes"):
        pair = q.pair.lower()
        if pair in legs and q.amounts is not None and len(q.amounts) >= 2 and q.error is None:
            if found.get(pair, datetime.min) <= q.ts and all(q.ts < blocked.get(t, datetime.max) for t in legs[pair][:2]):
                quotes[q.ts, pair] = max(q.amounts[1], quotes.get((q.ts, pair), ""))
    stored = {(r.ts, r.pair.lower()) for r in rows("ticks")}
    rate, remembered, expected = rate_at(rows), {}, {}
    for (ts, pair), amount in sorted(quotes.items()):
        if remembered.get(pair) == amount:
            continue
        if int(amount):
            remembered.setdefault(pair, amount)
        price = rate(legs[pair][2], ts)
        if price is not None and (ts, pair) not in stored:
            expected[ts, pair] = (amount, int(amount) / 10**18, int(amount) / 10**18 * price)
    got = history.replay_ticks(spark, root).collect()
    same({(r.ts, r.pair): (r.amount_raw, r.price_quote, r.price_usdt) for r in got}, expected)
    assert len(got) == len(expected) and any(pair in found for _, pair in expected)


def test_replay_at_the_moment_of_a_verdict(spark):
    """Made-up quotes just before, at and after the moments when a pair is found and one of its tokens is blocked."""
    at = [datetime(2026, 11, 20, 0, 0, s, tzinfo=timezone.utc) for s in range(6)]
    legs = spark.createDataFrame([("p", at[1], at[4])], "pair string, known_from timestamp, blocked_from timestamp")
    quotes = spark.createDataFrame([(ts, "p", str(i)) for i, ts in enumerate(at)], "ts timestamp, pair string, amount_raw string")
    assert sorted(r.amount_raw for r in history.quotes_that_count(quotes, legs).collect()) == ["1", "2", "3"]


def test_restate_ticks(spark, root, rows):
    assets = quote_tokens(rows)
    pairs = {r.pair.lower(): (r.token0.lower(), r.token1.lower()) for r in rows("pairs")}
    decimals = {r.token.lower(): r.decimals for r in rows("tokens")} | dict.fromkeys(assets, 18)
    expected = {}
    for r in rows("ticks"):
        pair, problem, prices = r.pair.lower(), None, (r.price_quote, r.price_usdt)
        token0, token1 = pairs.get(pair, (None, None))
        if token0 is None:
            problem = "unknown_pair"
        elif token0 not in assets and token1 not in assets:
            problem = "no_quote_leg"
        elif token0 in assets:
            raw = int(r.amount_raw) if r.amount_raw is not None else r.price_quote * 1e18
            if decimals.get(token1) is None:
                problem = "no_decimals"
            elif raw == 0:
                problem = "no_price"
            else:
                price = 10.0 ** (2 * decimals[token1] - 18) / raw
                prices = (price, price * (r.price_usdt / r.price_quote))
        expected[r.ts, pair] = (*((None, None) if problem else prices), r.tick_date, problem)
    same({(r.ts, r.pair): tuple(r)[2:] for r in history.restate_ticks(spark, root).collect()}, expected)


def test_screen_outcomes(spark, root, rows):
    verdicts = {r.pair: r.verdict for r in screening.screen_pairs(spark, root).collect()}
    ended, later = {}, defaultdict(list)
    for r in rows("ticks"):
        ended[r.pair.lower()] = max(r.ts, ended.get(r.pair.lower(), r.ts))
    for r in pricing.raw_prices(spark, root).collect():
        if r.pair not in ended or r.ts > ended[r.pair]:
            later[r.pair].append((r.ts, r.price_quote))
    legs = legs_of(rows, {r.pair.lower(): (r.token0.lower(), r.token1.lower()) for r in rows("pairs")})
    expected = {}
    for pair, verdict in verdicts.items():
        prices = [p for _, p in sorted(later[pair])]
        growth = None
        if prices:
            over, under = (prices[-1], prices[0]) if legs[pair][0] != legs[pair][2] else (prices[0], prices[-1])
            growth = over / under if under else None
        expected[pair] = (verdict, len(prices), growth)
    same({r.pair: tuple(r)[1:] for r in history.screen_outcomes(spark, root).collect()}, expected)
    summary = {r.verdict: r for r in history.screen_outcome_summary(spark, root).collect()}
    assert {v: r.pairs for v, r in summary.items()} == Counter(verdicts.values())
    assert sum(r.with_growth for r in summary.values()) == sum(e[2] is not None for e in expected.values())


def test_interface_risk(spark, root, rows):
    probed = {r.token.lower() for r in rows("probe_responses")}
    blocked = {r.token for r in risk.update_risk_flags(spark, root).where(F.col("to_filter")).collect()}
    traits, tokens = defaultdict(set), set()
    for r in discovery.resolve_abis(spark, root).collect():
        if r.address in probed:
            tokens.add(r.address)
            try:
                entries = json.loads(r.abi or "")
            except ValueError:
                entries = None
            if not isinstance(entries, list):
                traits["no_interface"].add(r.address)
                continue
            for e in entries:
                if isinstance(e, dict) and e.get("type") == "function" and isinstance(e.get("name"), str):
                    traits[e["name"] + "()"].add(r.address)
    expected = {}
    for trait, own in traits.items():
        others = tokens - own
        without = 100 * len(others & blocked) / len(others) if others else None
        expected[trait] = (len(own), len(own & blocked), 100 * len(own & blocked) / len(own), without)
    same({r.trait: tuple(r)[1:] for r in risk.interface_risk(spark, root).collect()}, expected)
