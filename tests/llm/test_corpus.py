"""Corpus operators against plain-Python versions, over texts made up for these tests."""

import hashlib
import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pairwatch.llm import decontaminate, language, line_dedup, merkle, mixing, near_dedup, packing, quality, span_dedup
from pairwatch.llm.components import components
from pairwatch.llm.token_counts import count_tokens

ODD_TEXTS = [None, "", " \n\t ", "one", "One two  three", "é ß　x", "!!! ...", "a" * 5000, "same " * 3000, "x\x00y \x1cz"]


def make_texts(n, seed):
    """Random texts of a small vocabulary, some of them copies with a few words changed."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 11))) for _ in range(60)]
    texts = list(ODD_TEXTS)
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.6:
            words = (rng.choice(texts) or "a").split()
            for _ in range(rng.randint(0, 4)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(1, 150))
        texts.append(" ".join(w + ("\n" if rng.random() < 0.05 else "") for w in words))
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_texts(160, 1)


def table(spark, texts):
    """Documents with ids in no order and columns whose names the operators use themselves."""
    rows = [(7 * i + 3, text, "x", i) for i, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, component string, key int").repartition(5)


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ids(texts):
    return {7 * i + 3: text for i, text in enumerate(texts)}


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 140)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of({n for link in links for n in link}, links)
    assert got == {n: c for n, c in expected.items() if any(n in link for link in links if link[0] != link[1])}


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = {}
    for doc_id, text in ids(texts).items():
        words = blank_words(fold(text))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups_of(sets, links)
    got = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        d: (len(sets[d]), c, c == d) for d, c in expected.items()
    }
    assert len(links) > 30


def test_hub_in_the_middle_of_its_copies(spark):
    """Copies that are each near one text but not near each other still form one group."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    copies = []
    for c in range(12):
        changed = list(words)
        for i in rng.sample(range(300), 7):
            changed[i] = f"c{c}x{i}"
        copies.append(" ".join(changed))
    copies.insert(6, " ".join(words))
    got = near_dedup.near_duplicates(table(spark, copies)).collect()
    assert {r.component_id for r in got} == {3}


@pytest.mark.parametrize("minimiser_words", [span_dedup.MINIMISER_WORDS, span_dedup.WINDOW])
def test_repeated_spans_equal_brute_force(spark, texts, monkeypatch, minimiser_words):
    monkeypatch.setattr(span_dedup, "MINIMISER_WORDS", minimiser_words)
    first = {}
    split = {d: blank_words(t) for d, t in sorted(ids(texts).items())}
    for doc_id, words in split.items():
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    expected = {}
    for doc_id, words in split.items():
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < doc_id for j in range(i, i + 13)}
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = span_dedup.remove_repeated_spans(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected
    assert sum(e[1] for e in expected.values()) > 500


def test_bucket_too_large_for_memory_passes_on(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(span_dedup, "CHUNK_BYTES", 100)
    monkeypatch.setattr(span_dedup, "BUCKET_BYTES", 400)
    words = " ".join(map(str, range(13)))
    sizes = {1: 2, 2: 40, 3: 2}
    rows = [(b, d, 0, None, words + f" {b}") for b, n in sizes.items() for d in range(n)]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
    batches = [
        pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i : i + 3]), kinds)], span_dedup._NAMES)
        for i in range(0, len(rows), 3)
    ]
    out = [r for batch in span_dedup._judge(iter(batches)) for r in batch.to_pylist()]
    assert sum(r["words"] is not None and r["bucket"] == 2 for r in out) == 40
    assert sorted(r["doc_id"] for r in out if r["words"] is None) == [1, 1]


def test_window_too_large_for_memory_is_still_removed(spark):
    """Eight copies of one window of 2.6 MB are more than a bucket may hold, even on their own."""
    window = " ".join(letter * 200_000 for letter in "abcdefghijklm")
    got = span_dedup.remove_repeated_spans(table(spark, [window] * 8))
    assert {r.doc_id: r.n_removed for r in got.select("doc_id", "n_removed").collect()} == {
        7 * i + 3: 13 if i else 0 for i in range(8)
    }


def test_aggregated_windows_equal_judged_ones(spark, texts):
    packed = [" ".join(blank_words(text)) for text in texts]
    rows = table(spark, packed).select("doc_id", F.lit(0).alias("first"), "text")
    expected, got = (
        {(r.doc_id, i) for r in found.collect() for i in range(r["first"], r["last"])}
        for found in (span_dedup._sweep(rows, span_dedup.WINDOW), span_dedup._aggregate(rows))
    )
    assert got == expected and len(got) > 500


def test_benchmark_overlap_equals_brute_force(spark, texts):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))

    long_texts = [t for t in texts if len(words_of(t)) > 40]
    items = [(i, " ".join(words_of(t)[i : i + 10 + i])) for i, t in enumerate(long_texts[:15])]
    items += [(90, " ".join(words_of(long_texts[3])[:3])), (91, None), (92, "!"), (93, items[2][1]), (94, "zz yy xx ww")]
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = {}
    for doc_id, text in ids(texts).items():
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                own = windows.get(tuple(words[i : i + size]), set())
                found |= own
                hit |= set(range(i, i + size)) if own else set()
        expected[doc_id] = (len(words), len(hit), sorted(found))
    items.append((None, items[4][1]))
    for found in expected.values():
        if "4" in found[2]:
            found[2].insert(0, "")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_overlap(table(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    assert all(sum(s.last - s.first for s in r.spans) == r.n_hit for r in got)


def test_comparing_sketches_is_compiled(spark):
    rows = spark.range(4).select("id", F.array(*[F.xxhash64("id", F.lit(i)) for i in range(near_dedup.SKETCH_LONGS)]).alias("sketch"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    pairs = rows.toDF("a", "one").hint("merge").join(rows.toDF("b", "other"), F.col("a") % 2 == F.col("b") % 2)
    pairs = pairs.where(near_dedup.alike(F.col("one"), F.col("other"))).select("a", "b")
    assert {(r.a, r.b) for r in pairs.collect()} == {(i, i) for i in range(4)}
    with_plan = spark._jvm.PythonSQLUtils.explainString(pairs._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", with_plan)]
    assert sizes and max(sizes) < 8000  # Java leaves larger methods uncompiled


def test_lines(spark):
    long_line = " ".join(f"word{i}" for i in range(120))
    docs = ["Some line of five words\nother", "SOME line, of five words!\nshort", long_line, long_line.replace("word60", "new"), None]
    got = {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(table(spark, docs)).collect()}
    assert got[3] == (2, []) and got[10] == (2, [0]) and got[17] == (1, []) and got[31] == (1, [])
    assert got[24] in ((1, [0]), (1, []))


def test_short_lines_repeat_only_when_their_words_are_equal(spark):
    docs = ["Read more\n\nHome", "read more!\n\n* * *\nRead less", "* * *\nHOME\nhome"]
    got = {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(table(spark, docs)).collect()}
    assert got == {3: (3, []), 10: (4, [0]), 17: (3, [1, 2])}


def test_every_line_with_a_tenth_of_its_words_edited_is_found(spark):
    rng = random.Random(3)
    docs, expected = [], []
    for n in [9, *range(10, 130, 3)] * 3:
        words = [f"w{rng.randrange(3000)}" for _ in range(n)]
        edited = list(words)
        if n == 9:
            edited.insert(rng.randrange(10), "new")
        for i in rng.sample(range(n), n // 10):
            edited[i] = f"new{rng.randrange(3000)}"
        further = list(words)
        for i in rng.sample(range(n), n // 10 + 2):
            further[i] = f"other{rng.randrange(3000)}"
        docs.append("\n".join(map(" ".join, (words, edited))))
        expected.append([1])
        docs.append(" ".join(further))
        expected.append([])
    got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(table(spark, docs)).collect()}
    assert [got[7 * i + 3] for i in range(len(docs))] == expected


def word_edits(a, b):
    """The edit distance of two lists of words."""
    row = list(range(len(b) + 1))
    for i, one in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (one != other))
    return row[-1]


def test_variants_of_a_line_are_grouped_and_runs_stored_once(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(40)]
    lines = []
    for i in range(60):
        words = list(base)
        for place in rng.sample(range(40), rng.randint(2, 5)):
            words[place] = f"new{i}x{place}"
        lines.append(words)
    first = list(range(60))
    for a, b in combinations(range(60), 2):
        if word_edits(lines[a], lines[b]) <= 4 and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    assert 1 < len(set(first)) < 60

    stored = {}
    keep = line_dedup.keep
    monkeypatch.setattr(line_dedup, "keep", lambda df, name: stored.setdefault(name, set()).update(df.dtypes) or keep(df, name))
    docs = spark.createDataFrame([(1, "\n".join(map(" ".join, lines)))], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).first().removed == [i for i in range(60) if first[i] != i]
    assert [name for name, columns in stored.items() if any("array" in kind for _, kind in columns)] == ["line-runs"]


def test_a_line_keeps_few_more_runs_than_it_may_have_edits(spark, monkeypatch):
    rng = random.Random(7)
    stored = {}
    keep = line_dedup.keep
    monkeypatch.setattr(line_dedup, "keep", lambda df, name: stored.setdefault(name, keep(df, name)))
    lines = [" ".join(f"w{rng.randrange(3000)}" for _ in range(63)) for _ in range(50)]
    line_dedup.repeated_lines(table(spark, lines))
    sizes = [len(row.runs) for row in stored["line-runs"].select("runs").collect()]
    assert len(sizes) == 50 and min(sizes) >= 8  # seven edits cannot destroy eight runs that are clear of each other
    assert sum(sizes) < 50 * 16


def test_fingerprints(spark, texts):
    got = {r.doc_id: r for r in merkle.compare_with_edits(table(spark, texts)).collect()}
    rows = sorted((d, t or "") for d, t in ids(texts).items())
    for i, (doc_id, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[: len(text) - half] + rows[(i + 1) % len(rows)][1][:half]
        assert got[doc_id].n_chars == len(text) and got[doc_id].edited == edited
        assert (got[doc_id].fingerprint == got[doc_id].edited_fingerprint) == (text == edited)
        assert 0 <= got[doc_id].near_edited <= 1
    assert len({r.fingerprint for r in got.values()}) == len({t for _, t in rows})


def test_edit_is_located(spark):
    trees = spark.createDataFrame([("one.\ntwo.\nthree. four.", "one.\ntwo!\nthree. four.")], "a string, b string")
    trees = trees.select(merkle.merkle_tree(F.col("a")).alias("a"), merkle.merkle_tree(F.col("b")).alias("b"))
    assert trees.select(merkle.edited_sections(F.col("a"), F.col("b"))).first()[0] == [1]


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["eau", "oi", "é"]}
    rows = [
        (i, " ".join("".join(rng.choices(s, k=3)) for _ in range(30)), lang)
        for i, (lang, s) in enumerate(list(sounds.items()) * 40)
    ]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 3 <> 0 or doc_id > 60"))
    got = language.identify_languages(docs, model).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.lang_score <= 1 for r in got)
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}


@pytest.mark.parametrize("n", [1, 2, 4, 6, 7, 30])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len(code) == n and all((a != b).sum() >= min(4, 2 ** (n - 2)) for a, b in combinations(code, 2))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = [(i, (" " if i % 2 else "## ").join(rng.choices(words, k=60)), i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    moves = quality.learn_quality(docs.drop("label"), docs.where("doc_id < 200").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, moves).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300)) and scores[900] == scores[901]


def test_mix_reaches_weights_and_keeps_documents(spark):
    rows = [(i, "w " * (1 + i % 50), s) for i, s in enumerate(["big"] * 3000 + ["mid"] * 800 + ["small"] * 300 + [None] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_passes=3.0)
    got = mixed.groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), " "))).alias("words"), F.first("mix_weight").alias("weight"), F.countDistinct("doc_id").alias("docs"), F.max("mix_pass").alias("last")
    ).collect()
    total = sum(r.words for r in got)
    assert sum(r.docs for r in got) == len(rows) and max(r["last"] for r in got) <= 2
    assert all(abs(r.words / total - r.weight) < 0.01 for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exponent_meets_entropy():
    tokens = {1: (1, 1000.0), 2: (3, 100.0), 3: (2, 10.0)}
    exponent = mixing.find_exponent(tokens, 100.0, entropy=2.0)
    assert abs(mixing.weigh(tokens, exponent) - 2.0) < 1e-6


def test_mix_equals_taking_blocks_by_hand(spark):
    """Weights, uses and the limit on passes, with column names that the operator could use itself."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 60), f"s{min(int(rng.expovariate(0.8)), 5)}", i, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words int, total string")
    got = mixing.mix_sources(docs, max_passes=2.0).collect()
    sizes = {}
    for _, text, source, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    largest, smallest = max(sizes.values()), min(sizes.values())
    exponent = 1 - math.log(2) / math.log(largest / smallest)
    uses = {}
    for row in got:
        assert (row.words, row.total) == (row.doc_id, "x")
        uses.setdefault(row.doc_id, []).append(row.mix_pass)
    assert all(sorted(u) == list(range(len(u))) and len(u) <= 2 for u in uses.values()) and len(uses) == len(rows)
    powers = sum(n**exponent for n in sizes.values())
    for source, n in sizes.items():
        own = [r for r in got if r.source == source]
        assert abs(own[0].mix_weight - n**exponent / powers) < 0.005
        assert abs(sum(len(r.text.split()) for r in own) - n * (largest / n) ** (1 - exponent)) <= 60


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packed_tokens_give_back_every_text(spark, texts, vocabulary):
    merge = tiktoken.Encoding(
        "plain", pat_str=packing.SPLIT, mergeable_ranks=packing.read_ranks(vocabulary), special_tokens={}
    )
    segments = {}
    rows = packing.pack_tokens(table(spark, texts), vocabulary, 256).collect()
    for row in rows:
        tokens = np.frombuffer(row.tokens, "<u2")
        assert len(tokens) == 256 and row.cu_seqlens[-1] == row.n_tokens and row.resets == row.cu_seqlens[:-1]
        for doc_id, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            segments.setdefault(doc_id, []).append((at, tokens[a:b].tolist()))
    for doc_id, text in ids(texts).items():
        assert sum((s for _, s in sorted(segments[doc_id])), []) == merge.encode_ordinary(text or "") + [50256]


def test_long_runs_of_blanks_keep_their_ids(vocabulary):
    """Runs of blanks, made up for this test, that the tokenizer can still split, and one that it can't."""
    encoder = packing.Encoder(packing.read_ranks(vocabulary))
    for text in ["a" + " " * 3000 + "b c", "\n" * 2500, " " * 1500 + "\t" * 999 + ".", "x" + "\r\n" * 900 + "\u3000y  z"]:
        assert encoder.encode(text).tolist() == encoder.split(text)
    assert len(encoder.encode("a" + "\n" * 1_500_000 + "b")) > 2


def test_best_fit_equals_a_plain_search():
    rng = random.Random(6)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    room, expected = [], []
    for piece in sorted(range(300), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[piece]]
        at = min(fits) if fits else 100
        if fits:
            room.remove(at)
        room.append(at - sizes[piece])
        expected.append(at)
    packed = packing.best_fit(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in s) for s in packed) == sorted(room)
    assert sorted(i for s in packed for i in s) == list(range(300))


def test_token_counts_equal_greedy_matching(spark, texts):
    pieces = {b" ", b" a", b" ab", b"abc", b"a", b"b", b"c", b"bcd", b"cde", b" abcde", b"d", b"eab", "é".encode(), "ß".encode()}

    def greedy(word):
        word, at, n = b" " + word, 0, 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in pieces]
            if not ends:
                return 1
            at, n = ends[0], n + 1
        return n

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(table(spark, texts), pieces).collect()}
    for doc_id, text in ids(texts).items():
        words = [w.encode() for w in blank_words(text)]
        assert got[doc_id] == (len(words), sum(map(greedy, words)))


@pytest.mark.parametrize(
    "operator",
    [
        near_dedup.near_duplicates,
        span_dedup.remove_repeated_spans,
        line_dedup.repeated_lines,
        merkle.compare_with_edits,
        mixing.mix_sources,
        lambda docs: decontaminate.benchmark_overlap(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
        lambda docs: language.identify_languages(docs, language.learn_languages(docs)),
        lambda docs: quality.score_quality(docs, quality.learn_quality(docs, docs.selectExpr("doc_id", "1 label"))),
    ],
)
def test_empty_table(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert operator(docs).count() == 0


def test_digest_of_kept_text_is_stable(spark):
    row = span_dedup.remove_repeated_spans(table(spark, ["a  b\nc"])).select(F.sha2("text", 256)).first()
    assert row[0] == hashlib.sha256(b"a b c").hexdigest()
