"""Every plan with a SQL statement of its result gives the same rows as DuckDB on the shipped tables."""

import importlib

import pytest

import oracle

CHECKED = {
    "discovery": [
        "decode_pair_events", "pair_rows_from_events", "token_legs", "enrich_token_legs",
        "validate_token_records", "validate_pair_records", "mark_known", "discover_pairs", "discover_tokens",
        "resolve_abis",
    ],
    "universe": [
        "active_pairs", "active_tokens", "blocked_tokens", "lookup_pairs", "lookup_tokens", "risk_flag_stats",
        "pricing_legs", "risk_targets", "quote_asset_names", "unquotable_pairs", "quotable_pairs",
    ],
    "pricing": [
        "quote_status", "quote_outcomes", "raw_prices", "rate_timeline", "usdt_prices", "changed_quotes_first",
        "changed_quotes_previous", "record_ticks",
    ],
    "risk": ["classify_probe_errors"],
    "screening": [
        "indexed_ticks", "all_time_highs", "series_span", "tail_stats", "screen_pairs", "screen_pairs_declining",
        "screen_pairs_cv", "screen_funnel", "screen_hit_rate", "mean_lifespan", "ath_timing_stats", "tick_counts",
        "busiest_pairs", "pair_price_history", "pair_price_window", "daily_price_bars", "hourly_price_bars",
        "nth_hit_series",
    ],
    "worklists": ["aged_pairs", "probe_candidates", "probe_worklist", "limited_probe_worklist", "quote_worklist"],
}
CASES = [(m, q) for m, qs in CHECKED.items() for q in qs]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, oracle.duckdb_over(root)


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_matches_sql_statement(spark, tables, module, query):
    root, con = tables
    m = importlib.import_module(f"pairwatch.plans.{module}")
    assert oracle.diff(getattr(m, query)(spark, root), con, getattr(m, f"{query.upper()}_SQL")) is None
