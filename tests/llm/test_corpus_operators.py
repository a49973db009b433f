"""Operators over whole corpora, against brute force, round trips and held-out texts."""
import os
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from corpora import empty_documents, odd_documents, prose
from pyarrow import fs
from tokenizers import Tokenizer

from feedforge.llm import attention, decontamination, packing, simhash, subwords, token_files, urls
from feedforge.operators.components import connect


def test_pieces_are_encoded_as_whole_texts():
    odd = ["It's  a\n\n test.\t　x", "Größe, İstanbul! ΣΑΣ 12a", "<|endoftext|> a  ", "\x1c\x85 'll we'll", prose(1, 300)]
    for name in (subwords.WORD_FILE, subwords.BYTE_FILE):
        path = subwords.tokenizer_path(name)
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        for text in odd:
            want = plain.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(subwords.encoder(path).encode(text), "<u4").tolist() == want


def roots(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 300).split()
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 40, 4)] + [prose(i, 60) for i in range(2, 12)]
    docs = odd_documents(spark, texts)
    rows = [r for r in simhash.near_duplicates(docs).collect()]
    assert len(rows) == docs.count()
    codes = {int(r.fingerprint, 16) for r in rows}
    assert {int(r.fingerprint, 16) for r in rows if r.doc_id in (1, 2, 3)} == {0}
    group = roots([(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 4], codes)
    least = {}
    for r in rows:
        root = group[int(r.fingerprint, 16)]
        least[root] = min(least.get(root, 1 << 60), 1 << 60 if r.doc_id is None else r.doc_id)
    for r in rows:
        want = least[group[int(r.fingerprint, 16)]]
        assert r.component_id == (None if want == 1 << 60 else want)
    assert simhash.near_duplicates(empty_documents(spark)).count() == 0


def test_first_of_groups_keeps_all_columns(spark):
    text = prose(3, 80)
    docs = spark.createDataFrame([(2, text, 1, "b"), (1, text, 2, "a"), (3, prose(4, 80), 3, "c"), (3, prose(4, 80), 3, "c"), (None, None, 4, "d")],
                                 "doc_id long, text string, _text long, row string")
    kept = simhash.first_of_groups(docs)
    assert kept.schema == docs.schema and sorted(r["row"] for r in kept.collect()) == ["a", "c", "d"]
    assert simhash.first_of_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_size", [50_000, 20])
def test_codes_link_up_like_all_pairs(spark, shard_size):
    draw = np.random.default_rng(4)
    centre = int(draw.integers(1 << 62))
    codes = {centre ^ sum(1 << int(b) for b in draw.choice(62, draw.integers(0, 9), replace=False)) for _ in range(250)}
    codes |= {int(x) for x in draw.integers(1 << 62, size=100)}
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    found = {r.node: r.root for r in connect(simhash.link_codes(frame, 4, shard_size)).collect()}
    want = roots([(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 4], codes)
    for a, b in combinations(sorted(codes), 2):
        assert (found.get(a, a) == found.get(b, b)) == (want[a] == want[b])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connect(links).collect()}
    assert len({found[i] for i in range(61)}) == 1 and found[100] == found[101] != found[0]


def test_leaks_with_edits_case_and_breaks(spark):
    items = [(1, prose(50, 60)), (2, prose(51, 9)), (3, None), (4, "short")]
    item, small = items[0][1], items[1][1]
    edited = item[:30] + "#" + item[30:90].upper() + item[91:]
    texts = [f"{prose(60, 200)} {item} {prose(61, 90)}", edited.replace(" ", "\n"), f"x {small} y", prose(62, 400),
             item[:60] + " but " + prose(63, 50), "short"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(10, 1), (11, 1), (12, 2)}
    assert texts[0][found[10, 1].doc_start:found[10, 1].doc_end] in item and found[10, 1].edits == 0
    flagged = docs.filter(decontamination.is_leaked(docs.text, benchmark)).select("doc_id").collect()
    assert sorted(r.doc_id for r in flagged) == [10, 11, 12]
    assert decontamination.leaks(empty_documents(spark), benchmark).count() == 0
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_leak_after_a_short_match_is_found_at_every_place():
    item = prose(50, 60)
    benchmark = decontamination.Benchmark([(1, item)])
    # A short piece, a word two letters longer than the item's, and a whole stretch.
    leak = item[:20] + "#" * 12 + item[30:115]
    texts = [prose(60, 100)[:100 + i] + leak + prose(61, 30) for i in range(80)]
    found = {i: edits for i, *_, edits in decontamination.find_leaks(pa.array(texts), benchmark)}
    assert found == dict.fromkeys(range(80), 0)
    # At the edge of the edit budget.
    leak = item[:14] + "#" * 12 + "#".join(item[30 + i:50 + i] for i in (0, 21, 42, 63))
    texts = [prose(60, 100)[:100 + i] + leak + "##" + prose(61, 30) for i in range(80)]
    assert len(list(decontamination.find_leaks(pa.array(texts), benchmark))) == 80


def test_hilbert_curve_visits_neighbours():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cube, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cube[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_packed_pieces_hold_every_id_once(spark):
    path = subwords.tokenizer_path(subwords.WORD_FILE)
    docs = odd_documents(spark, [prose(i, 100 * i) for i in range(12)])
    pieces = packing.pack(docs, path, size=256).collect()
    sequences, texts = {}, {}
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.ids_crc32 == zlib.crc32(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, p.ids))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 256 and total & (total - 1) == 0
    end = np.array([1], "<u4").tobytes()
    for doc in docs.filter("doc_id <> 5").collect():
        assert b"".join(ids for _, ids in sorted(texts[doc.doc_id])) == subwords.encoder(path).encode(doc.text) + end
    assert packing.pack(empty_documents(spark), path).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    path = subwords.tokenizer_path(subwords.BYTE_FILE)
    docs = odd_documents(spark, [prose(i, 50 * i) for i in range(12)])
    folder = f"file://{tmp_path}/tokens"
    manifest = token_files.write_token_files(docs, folder, path).collect()
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, *range(10, 22)]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    texts = {d.doc_id: d.text for d in docs.collect()}
    end = np.array([0], "<u4").tobytes()
    assert all(r.tokens == subwords.encoder(path).encode(texts[r.doc_id]) + end for r in rows)
    # One document is read through the seek table alone.
    with fs.LocalFileSystem().open_input_file(os.path.join(tmp_path, "tokens", manifest[0]["file"])) as source:
        reader = token_files.Reader(source)
        assert len(reader.tokens(len(reader) - 1)) == next(r.n_tokens for r in rows if r.doc_id == reader.doc_id(len(reader) - 1))
    token_files.write_token_files(empty_documents(spark), f"{folder}-none", path)
    assert token_files.read_token_files(spark, f"{folder}-none").count() == 0


def test_scores(spark):
    texts = [prose(i, 400) for i in range(60)]
    docs = odd_documents(spark, texts)
    path = subwords.tokenizer_path(subwords.WORD_FILE)
    rows = attention.score(docs, path).collect()
    given = docs.select("doc_id", "text").collect()
    assert len(rows) == len(given)
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    counts = Counter(t for d in given if not attention.is_held_out(d.doc_id) for t in tokens(d.text))
    total = sum(counts.values())
    want = sorted((d.doc_id or -1, len(tokens(d.text)), sum(t in counts for t in tokens(d.text)),
                   round(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(d.text)), 5)) for d in given)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in rows) == want
    assert {r.train_tokens for r in rows} == {total}
    shuffled = "".join(reversed(texts[0]))
    other = attention.score(odd_documents(spark, [*texts[1:], shuffled, texts[0]]), path)
    last = {r.doc_id: r.score for r in other.filter("doc_id >= 69").collect()}
    assert last[69] < last[70]  # reversed text is less likely than text
    assert attention.score(empty_documents(spark), path).count() == 0


def test_every_subword_of_training_texts_is_learned():
    path = subwords.tokenizer_path(subwords.WORD_FILE)
    texts = [prose(i, 7 * i) for i in range(40)] + [None, ""]
    training = np.arange(len(texts)) % 5 != 2
    words, _ = attention._Words.of(texts, path)
    words, doc_ids = attention._Words.unpack(words.pack([None, *range(1, len(texts))]))
    assert doc_ids == [None, *range(1, len(texts))]
    targets = attention._training_windows(words, training)[:, -attention.model.SCORED:]
    end = subwords.encoder(path).vocabulary - 1
    want = [i for text, learned in zip(texts, training) if learned for word in [*(text or "").lower().split(), None]
            for i in (np.frombuffer(subwords.encoder(path)[word], "<u4").tolist() if word else [end])]
    assert targets[targets >= 0].tolist() == want


def test_context_tells_rare_subwords_apart():
    model, draw = attention.model, np.random.default_rng(1)
    known = model.Vocabulary(np.arange(3000, 0, -1))
    assert len(set(zip(known.row[255:3000].tolist(), known.column[255:3000].tolist()))) == 3000 - 255
    # Two rare subwords follow two others, each its own.
    pairs = np.array([[2000, 2500], [2001, 2501]])
    texts = pairs[draw.integers(0, 2, (400, 32))].reshape(400, 64)
    read, scored = model.windows(np.array([64]))
    steps = [np.append(-1, text) for text in texts]
    look = lambda text, places: np.where(places < 0, -2, text[places])
    fitted = model.train(model.start_parameters(known), known, ((look(t, read), look(t, scored)) for t in steps))
    right, wrong = (model.log_probabilities(fitted, known, np.array([-1, 2000, after]), np.array([2]))[2] for after in (2500, 2501))
    assert right > wrong + 1


def test_probabilities_of_all_subwords_sum_to_one_and_slopes_fit():
    model, draw = attention.model, np.random.default_rng(2)
    known = model.Vocabulary(draw.integers(0, 50, 700))
    p = {name: (value + draw.normal(0, 0.1, value.shape)).astype(np.float32) for name, value in model.start_parameters(known).items()}
    every = [model.log_probabilities(p, known, np.array([-1, 5, 600, i]), np.array([3]))[3] for i in range(700)]
    assert abs(np.exp(every).sum() - 1) < 1e-3
    text = np.append(-1, draw.integers(0, 700, 50))
    read, scored = (np.where(places < 0, -2, text[places]) for places in model.windows(np.array([50])))
    loss = lambda p: -float(model.log_probabilities(p, known, text, np.array([50])).astype(float).sum()) / 50
    slopes = model._slopes(p, known, read, scored)
    for name, slope in slopes.items():
        step = slope.reshape(p[name].shape) / np.linalg.norm(slope) * np.float32(0.02)
        change = (loss(p | {name: p[name] + step}) - loss(p | {name: p[name] - step})) / 0.04
        assert change == pytest.approx(np.linalg.norm(slope), rel=0.05, abs=2e-3), name


def test_held_out_texts_score_above_word_counts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    scores = attention.score(docs, subwords.tokenizer_path(subwords.WORD_FILE))
    model, base = scores.filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert model > base


def test_urls(spark):
    model = urls.train(urls.labelled_urls(spark))
    given = [("http://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/", "block"),
             ("https://example.org/en/12#x", "example.org", "/en/12", "example.org/en/1", "block"),
             ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
             ("http://notexample.org", "notexample.org", "", None, "allow"),
             ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
             ("http://grand-casino-bets.example.net/en/4", "grand-casino-bets.example.net", "/en/4", None, "block"),
             ("http://blog.village-school.example.net/en/4", "blog.village-school.example.net", "/en/4", None, "allow"),
             (None, "", "", None, "allow"), ("no url", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, g[0], "x", 1.0) for i, g in enumerate(given)],
                                  "page_id long, url string, features string, probability double")
    rows = urls.judge(pages, model).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [g[1:] for g in given]
    assert urls.judge(pages.limit(0), model).count() == 0


def test_url_classifier_on_held_out_urls(spark):
    labelled = urls.labelled_urls(spark)
    fold = labelled.selectExpr("*", "pmod(xxhash64(host), 4) AS fold")
    model = urls.train(fold.filter("fold <> 0").drop("fold"))
    held = fold.filter("fold = 0").selectExpr("label AS page_id", "concat('http://', host, path) AS url")
    right = urls.judge(held, model, rules={"none.invalid/": "allow"}).selectExpr("avg(int((verdict = 'block') = (page_id = 1)))").first()[0]
    assert right >= 0.7
