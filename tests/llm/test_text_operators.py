"""Text operators on small made-up rows, each against a plain version or a known answer."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import count
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (byte_bpe, corpus_lm, jobs, joins, language_id, quality_rules, secret_scan, sequence_packing,
                        shingle_join, suffix_dedup, topk_search, url_filter)

SCHEMA = "doc_id long, text string, lang string, component string, score string"


def frame(spark, texts, langs=None):
    """Documents with two columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def words(rng, count, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def near_copies(rng):
    """Texts of 1 to 120 words with exact copies, small edits and one passage that many share."""
    texts = [None, "", " \n", "one", "one", "two words", "TWO words"]
    for size in (9, 12, 15, 22, 28, 31, 60, 120):
        for _ in range(4):
            base = words(rng, size)
            texts.append(" ".join(base))
            for _ in range(6):
                edited = list(base)
                for _ in range(rng.randrange(3)):
                    edited[rng.choice([0, -1, rng.randrange(size)])] = f"e{rng.randrange(99)}"
                texts.append(" ".join(edited + words(rng, rng.randrange(2))))
    return texts + [" ".join(words(rng, 20)) + " the same closing words stand under many texts here" for _ in range(30)]


def shingles(text, size=3):
    found = (text or "").lower().split()
    return ({tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if len(found) >= size
            else ({tuple(found)} if found else set()))


@pytest.mark.parametrize("size, percent, boundary", [(3, 90, None), (5, 80, None), (5, 80, 4), (5, 80, 9), (5, 80, 14)])
def test_similar_components_match_all_pairs(spark, monkeypatch, size, percent, boundary):
    if boundary:
        monkeypatch.setattr(shingle_join, "cheapest_boundary", lambda *_: boundary)
    texts = near_copies(random.Random(3))
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = {r[0]: (r[1], r[2]) for r in shingle_join.similar_components(frame(spark, texts), words=size, similarity=percent / 100).collect()}
    assert found == {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("boundary", [9, 19, 29])
def test_nine_shingles_link_with_ten_at_every_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(shingle_join, "cheapest_boundary", lambda *_: boundary)
    text = "a b c d e f g h i j k"
    rows = shingle_join.similar_components(frame(spark, [text, f"{text} l", "m n o p"])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {0: (9, 0), 1: (10, 0), 2: (2, 2)}


def test_one_of_each_group_stays(spark):
    docs = frame(spark, ["a b c d", "A b c d", None, "", "other text here"])
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_pipeline_drops_copies_from_four_fifths_of_five_words(spark):
    text = " ".join(f"w{i}" for i in range(24))
    docs = frame(spark, [text, text.replace("w21", "new"), text.replace("w12", "new")])  # 17 / 23 and 15 / 25 shared
    near = frame(spark, [text, text.replace("w22", "new")])  # 18 / 22
    assert corpus_pipeline.distinct_documents(spark, docs, "").count() == 3
    assert [r.doc_id for r in corpus_pipeline.distinct_documents(spark, near, "").collect()] == [0]


def cut_by_hand(texts):
    """What stays of each text when every 100-byte string that started before is removed."""
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept.append(bytes(b for b, g in zip(data, gone) if not g))
    return kept


@pytest.mark.parametrize("shard_segments", [20_000, 3])
def test_repeated_passages_match_plain_search(spark, monkeypatch, shard_segments):
    """The small shard limit deals each anchor over several shards, so they must be merged."""
    monkeypatch.setattr(suffix_dedup, "SHARD_SEGMENTS", shard_segments)
    rng = random.Random(5)
    shared = [" ".join(words(rng, 40)) for _ in range(3)] + ["é" * 120, "ab" * 90]
    texts = [None, "", "short"] + [" ".join([*words(rng, rng.randrange(30)), rng.choice(shared)[rng.randrange(9):],
                                             *words(rng, rng.randrange(30)), rng.choice(shared)]) for _ in range(60)]
    texts += [texts[10], "a" * 5000]
    rows = {r.doc_id: r for r in suffix_dedup.repeat_report(frame(spark, texts)).collect()}
    for i, left in enumerate(cut_by_hand(texts)):
        assert rows[i].n_removed == len((texts[i] or "").encode()) - len(left)
        assert rows[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_removed_text_keeps_columns(spark):
    docs = frame(spark, ["x" * 30, "word " * 40, "word " * 40, None])
    out = suffix_dedup.remove_repeats(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()}[3] is None


def test_bpe_matches_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(1)
    texts = [None, "", "a" * 3000, " " * 500 + "x", "\x1c \x85\xa0 b", "💥" * 40, "don't  I'LL", "½² 12"]
    texts += ["".join(rng.choice("aeinrst hx\n\té🙂") for _ in range(rng.randrange(200))) for _ in range(80)]
    encoded = byte_bpe.encode(frame(spark, texts), path)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert ids == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: bytes(r.data) for r in byte_bpe.decode(encoded, path).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_secret_formats_and_entropy(spark):
    """The keys below are made up for this test."""
    key = "AKIA" + "Q7" * 8
    text = f"é Token: \"abc.def1\" x {key} y {'0a' * 12} z password=short5 secret = tiny"
    spans = [(text.index("Token"), 0, text.index('" x')), (text.index(key), 1, text.index(key) + 20),
             (text.index("0a0a"), 2, text.index(" z ")), (text.index("password"), 0, text.index(" secret"))]
    assert secret_scan.format_spans(text) == spans
    random_key = "fR7kQ2mZ9xWb4LpT8vNc3HsD"
    assert secret_scan.scan_text(f"see {random_key} now") == [(4, 3, 28)]
    assert secret_scan.scan_text("123e4567-e89b-12d3-a456-426614174000 donaudampfschifffahrtsgesellschaft") == []
    rows = secret_scan.secret_report(frame(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert [r.n_assign for r in rows] == [2, 0, 0] and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = secret_scan.redact_secrets(frame(spark, [f"a {key} b", None])).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["a <secret> b", None]


def test_secrets_with_dots():
    """The key and the signed token below are made up for this test."""
    key = "fR7kQ2mZ9xWb4LpT8vNc3HsD"
    assert secret_scan.redact(f"Use {key}. Then ...{key}... or {key}.") == "Use <secret>. Then ...<secret>... or <secret>."
    parts = ["eyJhbGciOiJIUzI1NiIsInR5cCI6IkpXVCJ9", "eyJzdWIiOiI4MTQ3MjkwMzU2IiwibmFtZSI6Ik1hZGUgVXAifQ",
             "q7Zt3Vx9LmB2nKc8RfW5yHd1JpS6gTa4QeUoXiYwN0k"]
    masked = secret_scan.redact(f"sent {'.'.join(parts)} with it")
    assert masked == "sent <secret>.<secret>.<secret> with it"
    assert secret_scan.redact(f"https://host.example.org/reset/{key}") == "https://host.example.org/reset/<secret>"
    for plain in ("https://www.site.org/articles/2024/05/some-long-title-of-2024.html", "quarterly.report.version.2024.final.text"):
        assert secret_scan.redact(plain) == plain


def test_entropy_window_matches_recount():
    from collections import Counter
    from math import log2
    rng = random.Random(2)
    for _ in range(50):
        text = "".join(rng.choice("abcdefghijklmnop") for _ in range(60))
        inside = set()
        for i in range(41):
            counts = Counter(text[i:i + 20]).values()
            if -sum(c / 20 * log2(c / 20) for c in counts) >= 3.2:
                inside |= set(range(i, i + 20))
        assert {p for a, b in secret_scan.entropy_runs(text, 20, 3.2) for p in range(a, b)} == inside


def test_language_of_held_out_documents(spark, sf01):
    rows = jobs.languages(spark, sf01).join(jobs.table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out and lang is not null and lang_pred != 'und'")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 0


def test_sample_holds_distinct_texts_of_every_language(spark):
    """Thousands of copies and a common language leave room for a rare one."""
    texts = ["the same text"] * 3000 + [f"text number {i}" for i in range(3000)] + ["seltener Satz", "noch ein Satz"]
    docs = frame(spark, texts, ["en"] * 6000 + ["de"] * 2)
    features, labels = language_id.sample_features(docs, "text", "lang", 50)
    assert (labels.count("en"), labels.count("de")) == (50, 2)
    assert len(np.unique(features, axis=0)) == 52


def test_texts_without_letters_are_undetermined(spark):
    docs = frame(spark, ["the cat", "le chat", "the dog", "le chien"] * 10, ["en", "fr"] * 20)
    model = language_id.train_language_model(docs)
    rows = language_id.identify_languages(frame(spark, [None, "", "12 !?", "Ж"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False]
    assert [r.score for r in rows[:3]] == [0, 0, 0]
    assert language_id.keep_identified(docs.limit(0), model).columns == docs.columns


def count_by_hand(text):
    found = (text or "").split()
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    inside = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_match_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n", "é à", "a b c d e f g h " * 3]
    texts += ["".join(rng.choice(["ab ", "é", "# ", "\n", "c d\n", "|"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    rows = quality_rules.count_signals(frame(spark, texts)).collect()
    assert {r[0]: tuple(r)[1:6] for r in rows} == {i: count_by_hand(t) for i, t in enumerate(texts)}


def test_kept_matches_a_plain_choice_of_cutoffs(spark):
    """Made-up documents: a share of symbols that differs between good and bad ones, in two languages and one with few labels."""
    from math import comb
    rng = random.Random(12)
    rows = []
    for i in range(1300):
        lang, good = ("en", "de", "xx")[0 if i < 600 else 1 if i < 1200 else 2], i % 4 > 0
        symbols = rng.choice([0, 0, 0, 0, 0, 0, 0, 1, 2]) if good else rng.randrange(4, 30)
        rows.append((i, "\n".join(["#" * symbols + f"w{i}", *(f"v{rng.randrange(10**6)}" for _ in range(39))]), lang, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality long")
    got = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(table.drop("quality"), table.drop("text")).collect()}

    def suspicion(text):
        chars = len("".join(text.split()))
        return max(chars / 400, text.count("#") / 4, sum(map(str.isdigit, text)) / chars / 0.4)

    kept = {}
    for lang in ("en", "de", "xx"):
        mine = [(i, suspicion(text), good) for i, text, l, good in rows if l == lang]
        held, cutoff = [s for _, s, good in mine if good], float("inf")
        for cut in range(59, -1, -1):
            above = sum(s > cut / 20 for s in held)
            if sum(comb(len(held), k) * 0.02 ** k * 0.98 ** (len(held) - k) for k in range(above + 1)) > 0.05 / 3:
                break
            cutoff = cut / 20
        kept |= {i: s <= cutoff for i, s, _ in mine}
    assert got == kept
    assert all(got[i] for i in range(1200, 1300)) and not all(got[i] for i in range(600)) and not all(got[i] for i in range(600, 1200))


def test_certified_rate_is_the_exact_binomial_tail():
    from math import comb
    for rejected, total in [(0, 100), (2, 300), (5, 400), (20, 500)]:
        tail = sum(comb(total, k) * 0.03 ** k * 0.97 ** (total - k) for k in range(rejected + 1))
        assert quality_rules.certified(rejected, total, 0.03, 0.05) == (tail <= 0.05)


def test_language_models_prefer_the_target(spark):
    rng = random.Random(6)
    good = [" ".join(f"g{rng.randrange(50)}" for _ in range(60)) for _ in range(30)]
    other = [" ".join(f"b{rng.randrange(50)}" for _ in range(60)) for _ in range(30)]
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(40, 0), (None, 1)], "doc_id long, quality int")
    scored = corpus_lm.cross_entropy_difference(frame(spark, good + other + [None]), labels).collect()
    score = {r.doc_id: r.score for r in scored}
    assert max(score[i] for i in range(20, 30)) < min(score[i] for i in range(30, 60))
    assert score[60] is None


def losses_by_hand(texts, learned):
    """Mean loss of each text under a model of the ``learned`` texts, for each of two models."""
    from collections import Counter
    pairs_of = lambda text: list(zip([None, *text.split()], text.split()))
    vocabulary = {w for t in texts for w in t.split()}
    total = sum(len(t.split()) for t in learned[0])
    for model in learned:
        pairs = Counter(p for t in model for p in pairs_of(t))
        words = Counter(w for t in model for w in t.split())
        scale = total / sum(words.values())
        alone = lambda w: (words[w] * scale + 0.5) / (total + 0.5 * len(vocabulary))
        yield [np.mean([-np.log((pairs[p] * scale + 5 * alone(p[1])) / (words[p[0]] * scale + 5)) for p in pairs_of(t)]) for t in texts]


@pytest.mark.parametrize("common", [1 << 20, 200, 1])
def test_language_models_count_every_word_and_pair(spark, monkeypatch, common):
    """Smaller limits leave some or all pairs to the join."""
    monkeypatch.setattr(corpus_lm, "COMMON", common)
    rng = random.Random(12)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    labels = spark.createDataFrame([(i, int(i < 25)) for i in range(50)], "doc_id long, quality int")
    rows = corpus_lm.cross_entropy_difference(frame(spark, texts), labels).orderBy("doc_id").collect()
    target, background = losses_by_hand(texts, [texts[:25], texts])
    # A first word has no word before it: its pair counts like any other, over a previous count of 0.
    assert np.allclose([r.target_loss for r in rows], target) and np.allclose([r.background_loss for r in rows], background)
    assert [r.n_tokens for r in rows] == [len(t.split()) for t in texts]


def test_language_models_store_no_pairs(spark, monkeypatch, tmp_path):
    """Most pairs occur once. What is stored on the way must stay smaller than the texts."""
    numbers = count()
    monkeypatch.setattr(joins, "fresh_run_dir", lambda *_: str(tmp_path / str(next(numbers))))
    rng = random.Random(14)
    texts = [" ".join(words(rng, 500)) for _ in range(200)]
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert corpus_lm.cross_entropy_difference(frame(spark, texts), labels).count() == 200
    assert 0 < sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))


def test_texts_leave_python_in_short_batches():
    """However long the batches that come in, what is held and passed on at once stays small."""
    started = []
    docs = SimpleNamespace(
        columns=["text"], schema=None, select=lambda *columns: docs, mapInArrow=lambda run, schema: started.append(run),
        sparkSession=SimpleNamespace(sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))))
    texts = pa.array([f"some words of text number {i}" for i in range(3000)])
    model = language_id.LanguageModel(["en"], np.zeros((1, 1 << language_id.BITS), np.float32), np.zeros(1, np.float32), 1.0, 0.0)
    language_id.keep_identified(docs, model)
    like = shingle_join.Likeness.of(3, 0.9)
    with patch.object(shingle_join.F, "col"):
        shingle_join.describe_sets(docs, np.zeros(1 << shingle_join.CELL_BITS), like.boundaries()[0], like, "doc_id", "text")
    inputs = (pa.RecordBatch.from_arrays([texts], ["text"]),
              pa.RecordBatch.from_arrays([pa.array(range(3000)), texts], ["id", "text"]))
    for run, batch in zip(started, inputs, strict=True):
        sizes = [len(b) for b in run(iter([batch]))]
        assert sum(sizes) == 3000 and max(sizes) <= 500


def test_url_rules_and_trust(spark):
    rows = [("http://A.example.com/en/x?y", "com/", "allow"), ("https://example.com/en/", "example.com/en/", "block"),
            ("x://www.example.com/en/#a", "www.example.com/en/", "allow"), ("http://b.net/es/1", "net/es/", "block"),
            ("http://b.com", None, "allow"), ("no host", None, "allow"), (None, None, "allow"), ("http://bcom/", None, "allow")]
    rows[0] = ("http://A.example.com/en/x?y", "example.com/en/", "block")
    pages = spark.createDataFrame([(i, u, "", 1) for i, (u, _, _) in enumerate(rows)], "page_id long, url string, html string, host int")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(rows)}


def test_hosts_that_link_to_blocked_hosts_are_distrusted(spark):
    link = '<a href="http://bad.net/es/">x</a>'
    pages = spark.createDataFrame([(1, "http://bad.net/es/1", ""), (2, "http://fan.org/a", link), (3, "http://calm.org/a", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "allow"}


def test_pages_without_a_rule_do_not_clear_a_blocked_host(spark):
    urls = ["http://bad.net/es/1", "http://bad.net/a", "http://bad.net/b", "http://bad.net/c", "http://calm.net/a",
            "http://fine.org/ok/1", "http://fine.org/a", "http://fine.org/b"]
    link = '<a href="http://bad.net/">x</a>'
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)] + [(8, "http://fan.org/", link)],
                                  "page_id long, url string, html string")
    rules = [*url_filter.RULES, ("fine.org/ok/", "allow")]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: "block" if i in (0, 1, 2, 3, 8) else "allow" for i in range(9)}


def test_packing_keeps_every_token(spark):
    rng = random.Random(8)
    texts = [None, ""] + ["a " * rng.randrange(1500) for _ in range(200)] + ["b " * 9000]
    texts += ["".join(rng.choice("abcdefghXYZ0123456789") for _ in range(20_000)), "東京都の天気は晴れです。" * 900]
    path = jobs.vocabulary_path()
    ids = {r.doc_id: r.token_ids for r in byte_bpe.encode(frame(spark, texts), path).collect()}
    rows = sequence_packing.pack_documents(frame(spark, texts), path).collect()
    total, taken = {}, {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        taken.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.n_tokens))
    assert total == {i: len(ids[i]) + 1 for i in range(len(texts))} and total[len(texts) - 1] > 4096 < total[len(texts) - 2]
    for (_, length), parts in taken.items():
        end = 0
        for position, tokens in sorted(parts):
            assert position == end
            end += tokens
        assert end <= length and not any(end <= s < length for s in sequence_packing.LENGTHS)


def test_size_follows_from_the_parts_that_are_left():
    """The shortest size that holds the longest part would leave the others to sequences of their own."""
    assert sequence_packing.pack(np.array([251, 301, 401]))[2].tolist() == [1024]
    assert sequence_packing.pack(np.array([401, 651, 851]))[2].tolist() == [2048]


@pytest.mark.parametrize("sizes", [(4096,), (512, 1024, 2048, 4096)])
def test_parts_go_where_they_leave_least_room(sizes):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.geometric(0.002, 3000), 4096)
    place, offset, held = sequence_packing.pack(lengths, sizes)
    opened, room = [], []  # room that each sequence had when a part came
    for part in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[part]]
        if place[part] == len(room):
            assert not fits and offset[part] == 0
            ends = max(offset[place == len(room)] + lengths[place == len(room)])
            assert held[len(room)] == min(s for s in sizes if s >= ends)
            # The length it was opened with isn't returned; take the one that the rest of the run agrees with.
            left = np.bincount(lengths[[p for p in range(len(lengths)) if p not in opened]], minlength=4097).tolist()
            kinds = [n for n, count in enumerate(left) if count]
            room.append(min((s for s in sizes if s >= lengths[part]), key=lambda s: (
                (s + sequence_packing.OPENING_COST) / sequence_packing.filled(s, kinds, left), s)))
        else:
            assert room[place[part]] == min(fits)
        room[place[part]] -= lengths[part]
        opened.append(part)
    assert held.sum() < 1.02 * lengths.sum()


def test_branches_are_cut_as_a_whole():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(32, 16)) * 400
    matrix = np.round(np.repeat(centres, 256, 0) + rng.normal(size=(8192, 16)) * 5)
    order, spans, balls = topk_search.ball_tree(matrix)
    assert sorted(order) == list(range(8192)) and len(spans) == 127
    for first, end, *_ in spans:
        assert end > first
    best = topk_search.Best(np.array([-1]).tobytes(), matrix[:1].tobytes(), 16, 10)
    opened = best.visit(order, matrix[order], spans, balls)
    assert opened < 40
    assert best.scores[0].tolist() == sorted(matrix @ matrix[0], reverse=True)[:10]


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = np.round(rng.normal(size=(400, 8)), 1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (None, [1.0] * 8), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0, 2.0]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in topk_search.top_inner_products(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors.astype(float))
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        best = sorted((-scores[i], i) for i in range(400) if i != query)[:10]
        assert found[query] == [(i, int(-s)) for s, i in best]


def test_nearest_vectors_job_returns_twenty_ranks(spark, sf001):
    table = jobs.table(spark, sf001, "embeddings").where("embedding is not null").collect()
    ids = np.array([r.vec_id for r in table])
    whole = np.floor(64 * np.array([r.embedding for r in table], float))
    found = {}
    for r in jobs.nearest_vectors(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == sorted(i for i in ids.tolist() if i % 20 == 0)
    for query, rows in found.items():
        scores = whole @ whole[ids == query][0]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != query)[:20]
        assert rows == [(rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)]


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (shingle_join.similar_components(docs), suffix_dedup.repeat_report(docs), secret_scan.secret_report(docs),
                   byte_bpe.round_trip(docs, path), corpus_lm.cross_entropy_difference(docs, labels),
                   quality_rules.quality_verdicts(docs, labels), sequence_packing.pack_documents(docs, path),
                   language_id.identify_languages(docs, language_id.train_language_model(docs))):
        assert result.count() == 0


def test_columns_may_have_any_names(spark):
    """Two equal texts; the other columns are named like those the operators add."""
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(i, text, 1, 2, 3, 4) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, removed_from int, removed_spans int, copy_of_another int")
    assert [r.doc_id for r in shingle_join.keep_one_of_each(docs).collect()] == [0]
    cut = suffix_dedup.remove_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id, r.text == text, r.text == "", r.removed_spans) for r in cut.collect()) == [(0, True, False, 3), (1, False, True, 3)]
