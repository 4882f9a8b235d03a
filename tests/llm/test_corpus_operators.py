"""Corpus operators against brute force on small rows that the tests build.

All texts, labels, numbers and addresses here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyhouse.llm import decontaminate, hilbert_shards, packing
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.decontaminate import ItemIndex, benchmark_leaks, drop_contaminated
from tallyhouse.llm.hamming_search import nearest_codes, sign_code
from tallyhouse.llm.hilbert_shards import curve_shards, hilbert_index
from tallyhouse.llm.licences import TEMPLATES, bigrams, licence_notices, normalised_words
from tallyhouse.llm.line_dedup import drop_repeated_lines, text_digest
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pseudonyms import pseudonymise
from tallyhouse.llm.rule_classifier import held_out, score_quality
from tallyhouse.llm.url_lists import judge_captures

BLANKS = " \t\n\x0b\x0c\r"
DOCS = "doc_id bigint, text string, source string, n_lines string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies in chains, shared lines, odd blanks and odd rows."""
    rng = random.Random(3)
    lines = ["A line that many documents share, É and all", "  short ", "\x0btwenty characters ok\x0c", "twenty characters o"]
    out = []
    for i in range(60):
        base = words(rng, rng.choice((3, 30, 60, 120))).split()
        for _ in range(rng.choice((1, 1, 2, 6))):
            if rng.random() < 0.7:
                base[rng.randrange(len(base))] = f"x{rng.randrange(10**6)}"
            text = " ".join(base)
            if rng.random() < 0.5:
                text = f"{text}\n{rng.choice(lines)}\n{rng.choice(lines).upper() if i % 3 else rng.choice(lines)}"
            out.append(text)
    out += ["", None, " \n\t ", "one", "ONE", "one two\tthree", "é " * 30, "a" * 200_000, words(rng, 30_000, 10**6)]
    rng.shuffle(out)
    return [(i * 7 % 1009, t, f"s{i % 3}", "clash") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_lines_against_brute_force(docs, texts):
    holders = defaultdict(set)

    def key(line):
        return lower(line.strip(BLANKS))

    for i, text, *_ in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 3 and len(k) >= 20}
    want = {}
    for i, text, *_ in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), i) == i]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    for bits in (1 << 27, 1 << 12):  # a filter that is far too small changes nothing
        got = drop_repeated_lines(docs, filter_bits=bits).select("doc_id", "n_lines", "n_dropped", text_digest("text"))
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert sum(w[1] for w in want.values()) > 20


def test_lines_of_repeated_and_null_ids(spark):
    line = "a line of more than twenty characters"
    rows = [(1, line, "", ""), (1, line, "", ""), (None, line, "", ""), (None, f"{line}\nown", "", "")]
    got = drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    assert sum(r["n_dropped"] for r in got.collect()) == 0  # two documents only
    got = drop_repeated_lines(spark.createDataFrame([*rows, (2, line, "", "")], DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, ""), (0, "own"), (1, ""), (1, ""), (2, line)]


def shingles(text):
    found = lower(text or "").encode().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_components(texts):
    sets = {i: shingles(t) for i, t, *_ in texts}
    least, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    pairs = [
        (a, b)
        for a in sets
        for b in sets
        if a != b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    for a, _ in pairs:
        links[a] += 1
    while any(least[a] > least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i], links[i]) for i in sets}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(7, 7), (3, 5)]
    got = {(r["node"], r["component"]) for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {(i, 100) for i in range(100, 181)} | {(3, 3), (5, 3)}


def test_every_leak_above_the_threshold_is_found(spark):
    rng = random.Random(5)
    items = [(i, f"{words(rng, rng.randrange(5, 40), 3000)}. {words(rng, 6, 3000)}.") for i in range(70)]
    items += [(70, None), (71, "."), (3, items[3][1])]
    rows = [(i, words(rng, 900, 3000)) for i in range(20)]
    for i in range(0, 20, 2):
        text = rows[i][1].split()
        at = rng.randrange(900)
        rows[i] = (i, " ".join(text[:at] + [items[i][1].upper()] + text[at:]))
    rows += [(None, items[1][1]), (90, None), (91, ""), (92, items[5][1].rsplit(". ", 1)[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(0, 20, 2)} | {(None, 1)}  # a question without its answer is no leak
    clean = {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()}
    assert clean == {*range(1, 20, 2), 90, 91, 92}
    assert benchmark_leaks(docs.limit(0), benchmark).count() == benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_block_bounds_lose_no_item():
    rng = random.Random(8)
    index = ItemIndex([(i, words(rng, 4 + i % 25, 90).encode(), b"") for i in range(100)])
    for _ in range(50):
        terms = np.array(sorted(rng.sample(range(len(index.terms)), 25)))
        scores = np.zeros(100)
        for t in terms:
            span = slice(index.starts[t], index.starts[t + 1])
            scores[index.items[span]] += index.parts[span]
        assert [i for i, _ in index.search(terms, 0.4)] == np.flatnonzero(scores >= 0.4 - 1e-9).tolist()
    assert decontaminate.split_item(b"One two. Three") == (b"One two", b"Three")


def test_nearest_codes_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 64)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (None, vectors[0].tolist()), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "id bigint, v array<double>").select("id", sign_code("v").alias("code"))
    got = defaultdict(list)
    for r in nearest_codes(table, table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["distance"], r["neighbour_id"]))
    signs = vectors > 0
    for q in range(0, 300, 20):
        distance = (signs != signs[q]).sum(axis=1)
        assert got.pop(q) == sorted((int(d), i) for i, d in enumerate(distance) if i != q)[:10]
    assert not got


def test_rules_find_held_out_junk(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(700):
        junk = i % 4 == 0
        text = " ".join(w + ("$$$" if junk else "") for w in words(rng, rng.randrange(5, 80)).split())
        rows.append((i, text))
        labels.append((i, int(not junk)))
    rows += [(9000, ""), (9001, None), (None, "w1 w2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    table = spark.createDataFrame([*labels, (9002, None), (None, 1)], "doc_id bigint, quality int")
    got = score_quality(docs, table).collect()
    assert len(got) == 703 and all(0 <= r["score"] <= 1 for r in got)
    right = [r["predicted"] == dict(labels)[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in dict(labels)]
    assert len(right) > 100 and np.mean(right) > 0.97
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got if r["doc_id"] is not None)
    one_kind = score_quality(docs, table.where("quality = 1"))
    assert {r["score"] for r in one_kind.select("score").distinct().collect()} == {1.0}
    assert {r["score"] for r in score_quality(docs, table.limit(0)).select("score").distinct().collect()} == {0.5}
    assert score_quality(docs.limit(0), table).where(held_out()).count() == 0


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    cards = [n for n in (str(4000000000000000 + i * 977) for i in range(900)) if luhn(n)]
    days = [f"20{y:02}-{m:02}-28" for y in range(20) for m in range(1, 13)]
    values = [*cards, *days, "+1 (017) 555-7713", "10.20.255.0", "Ann.Lee99@mail.example.com"]
    keep = ["4000000000000001", "2023-02-30", "999.1.2.3", "1600-01-01", "1.2.3.4.5", "12345"]
    rows = [(i, f"{v}, so {v}! {keep[i % len(keep)]}") for i, v in enumerate(values)] + [(-1, None), (-2, ""), (-3, "plain")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in pseudonymise(docs, "k").collect()}
    again = {r["doc_id"]: r["text"] for r in pseudonymise(docs.repartition(7), "k").collect()}
    other = {r["doc_id"]: r["text"] for r in pseudonymise(docs, "other").collect()}
    names = []
    for i, value in enumerate(values):
        text = got[i]["text"]
        name = text.split(", so ")[0]
        assert text == f"{name}, so {name}! {keep[i % len(keep)]}" and got[i]["n_replaced"] == 2 * (name != value)
        assert text == again[i]
        names.append(name)
    assert len(set(names)) == len(values)  # a permutation: no two values meet
    assert sum(n != v for n, v in zip(names, values, strict=True)) > len(values) - 3
    assert all(luhn(n) and len(n) == 16 for n in names[: len(cards)])
    assert all(np.datetime64(n) for n in names[len(cards) : -3])
    assert names[-3][:4] == "+1 (" and names[-3][7:9] == ") " and names[-1].endswith("@mail.example.com")
    assert all(int(p) < 256 for p in names[-2].split("."))
    assert sum(other[i] != again[i] for i in range(len(values))) > len(values) - 3
    assert [(got[i]["text"], got[i]["n_replaced"]) for i in (-1, -2, -3)] == [(None, 0), ("", 0), ("plain", 0)]


def test_captures_meet_the_entries_of_their_time(spark):
    changes = [
        ("spam", "bad.example", "2024-01-10", True),
        ("spam", "bad.example", "2024-02-01", False),
        ("spam", "bad.example", "2024-03-01", True),
        ("spam", "ok.example/ads", "2024-01-01", True),
        ("adult", "bad.example", "2024-01-15", True),
        ("adult", "bad.example", "2024-01-15", False),
        ("spam", None, "2024-01-01", True),
    ]
    captures = [
        (1, "http://www.BAD.example/x", "2024-01-09", []),
        (2, "http://www.bad.example/x?y", "2024-01-10", ["bad.example"]),
        (3, "https://u@bad.example:80", "2024-02-01", []),
        (4, "bad.example/", "2024-03-05", ["bad.example"]),
        (5, "https://ok.example/ads/1.html#top", "2024-03-05", ["ok.example/ads"]),
        (6, "https://ok.example/adsx", "2024-03-05", []),
        (7, "https://notbad.example/", "2024-03-05", []),
        (8, None, "2024-03-05", []),
        (9, "", "2024-03-05", []),
        (10, "bad.example", None, []),
        (4, "bad.example/", "2024-03-05", ["bad.example"]),
    ]
    table = spark.createDataFrame(captures, "id int, url string, fetched_at string, matches array<string>")
    lists = spark.createDataFrame(changes, "list string, entry string, changed_at string, active boolean")
    got = judge_captures(table, lists).collect()
    want = sorted((i, m) for i, _, _, m in captures)
    assert sorted((r["id"], [m["entry"] for m in r["matches"]]) for r in got) == want
    assert all(r["blocked"] == bool(r["matches"]) for r in got)


@pytest.fixture(scope="module")
def tokenizer_folder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_sequences_hold_every_token_once(spark, docs, texts, tokenizer_folder):
    from tokenizers import Tokenizer

    rows = [*texts[:200], (5000, "two  blanks \n and  <|endoftext|> it's 12", "", ""), (5001, " lead tail ", "", "")]
    rows = [r for r in rows if len(r[1] or "") < 190_000]
    table = spark.createDataFrame(rows, DOCS).repartition(4)
    got = pack_documents(table, f"file://{tokenizer_folder}/byte_bpe_50k.tiktoken").collect()
    encoder = Tokenizer.from_file(f"{tokenizer_folder}/byte_bpe_50k.json")
    encoder.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces.pop(i))):
            assert (piece, start) == (k, at) and (length == 1024 or k == 0)
            assert crc == zlib.crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids)
    assert not pieces
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024


@pytest.mark.parametrize("scale", [1, 300])
def test_few_sequences_are_wasted(scale):
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 1025, 5000), minlength=1025) * scale
    first, sequence, offset = packing.plan_runs(counts)
    sizes = np.repeat(np.arange(1024, -1, -1), counts[::-1])
    number = np.arange(len(sizes))
    at = np.searchsorted(first, number, side="right") - 1
    used = np.bincount(sequence[at] + number - first[at], sizes)
    assert used.max() <= 1024 and used.min() > 0
    assert len(used) <= 1.004 * sizes.sum() / 1024 + 1
    assert len(first) < 200_000


@pytest.mark.parametrize(("size", "n"), [(10, 6400), (1, 65_536), (300, 5000), (1024, 70), (513, 1000), (7, 3)])
def test_equal_pieces_fill_each_sequence(size, n):
    counts = np.zeros(1025, np.int64)
    counts[size] = n
    first, sequence, offset = packing.plan_runs(counts)
    number = np.arange(n)
    at = np.searchsorted(first, number, side="right") - 1
    places = set(zip((sequence[at] + number - first[at]).tolist(), offset[at].tolist(), strict=True))
    held = 1024 // size
    assert places == {(i // held, i % held * size) for i in range(n)}


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        grid = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1)
        index = hilbert_index(list(grid), bits)
        assert sorted(index) == list(range(len(index)))
        path = grid[:, np.argsort(index)]
        assert (np.abs(np.diff(path)).sum(axis=0) == 1).all()


def test_shards_are_even_and_narrow(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcdefgh"), rng.randrange(1000)) for i in range(3000)] + [(1, None, None)] * 50 + [(7, "z", 5)] * 950
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = curve_shards(table, [F.col("source"), F.col("size")], 16, ["size", "doc_id"])
    shards = defaultdict(list)
    for r in got.collect():
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(16)) and {len(s) for s in shards.values()} == {250}
    assert all(sorted(r["slot"] for r in s) == list(range(250)) for s in shards.values())
    spread = [len({r["source"] for r in s}) for s in shards.values()]
    assert np.mean(spread) < 5  # of nine values
    assert curve_shards(table.limit(0), [F.col("size")], 16, ["doc_id"]).count() == 0
    hilbert_shards.write_shards(got, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).where("shard = 3").count() == 250


def test_licence_passages_against_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i, (name, text) in enumerate(sorted(TEMPLATES.items())):
        changed = text.replace("License", "license -").upper() if i % 2 else text
        rows.append((i, f"{words(rng, 20)} {changed} {words(rng, 20)}"))
    rows += [(50, None), (51, ""), (52, "license"), (53, "This work is licensed to nobody in version 3")]
    got = {(r["doc_id"], r["licence"]): r["dice"] for r in licence_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    want = {}
    for i, text in rows:
        grams = bigrams(normalised_words(text or ""))
        for name, template in TEMPLATES.items():
            own = set(bigrams(normalised_words(template)))
            spans = [set(grams[a:b]) for a in range(len(grams)) for b in range(a + 1, min(len(grams), a + 2 * len(own)) + 1)]
            best = max((2 * len(s & own) / (len(s) + len(own)) for s in spans), default=0)
            if best >= 0.8:
                want[i, name] = best
    assert got == pytest.approx(want)
    assert {i for i, _ in want} == set(range(len(TEMPLATES)))
