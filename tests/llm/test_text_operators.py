"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import batches, compression_quality, decontaminate, language_crf, packing, passages, sections, simhash_links, token_files, tokens, warc, winnowing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, length string"


def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}x{rng.randrange(9)}" for _ in range(n))


def table(spark, texts, ids=None):
    """Documents with extra columns whose names operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "fp", "length") for i, t in zip(ids, texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, white space, one word, a very long word, a very long text, repeats, other scripts."""
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a" * 50_000, sentence(rng, 30_000), "Same text, twice.", "Same text, twice.", "Été à la plage — ΣΟΦΟΣ!", "1234 5678"]
    return texts, table(spark, texts)


def reference_ids(texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_tokenizer())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_codes_of_slices_equal_codes_of_the_whole():
    texts = pa.array(["ÀB c", None, "d\n E  f", "", "G h I"] * 50)
    batch = pa.record_batch({"text": texts})
    parts = [batches.word_codes(batches.texts_of(p["text"]))[0] for p in batches.slices(batch, size=20)]
    assert (np.concatenate(parts) == batches.word_codes(batches.texts_of(texts))[0]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in odd[0] if t is None or len(t) < 1000] + ["It's 'quoted'. Isn't it?,", "a,b. c,, d."]
    own, tokenizer = tokens.TextEncoder(path, memo_words=5), Tokenizer.from_file(path)
    for _ in range(2):
        ids, bounds = own.encode(pa.array(texts))
        spans, span_bounds = own.spans(pa.array(texts))
        for k, text in enumerate(texts):
            expected = tokenizer.encode(text, add_special_tokens=False)
            assert ids[bounds[k] : bounds[k + 1]].tolist() == expected.ids
            assert spans[span_bounds[k] : span_bounds[k + 1]].tolist() == [list(o) for o in expected.offsets]


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for size in (0, 1, 511, 512, 513, 5000):
        for top in (1, 2, 300, 49_000, 2**32 - 1):
            ids = rng.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
            ids[rng.random(size) < 0.05] = 2**31  # outliers
            blocks = token_files.encode_blocks(ids)
            starts = np.cumsum([0, *map(len, blocks)])[:-1]
            assert not size or (token_files.decode_blocks(b"".join(blocks), starts) == ids).all()


def test_token_files_hold_every_document(spark, odd):
    texts, docs = odd
    rows = token_files.token_store(docs, word_tokenizer(), 1).orderBy("start").collect()
    expected, start = reference_ids(texts, 1), 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, ids in zip(rows, expected):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert token_files.token_store(docs.limit(0), word_tokenizer(), 1).count() == 0


def test_packing_places_every_token_once(spark, odd):
    texts, docs = odd
    rows = packing.pack_documents(docs, word_tokenizer(), 2, length=256).collect()
    for doc_id, ids in enumerate(reference_ids(texts, 2)):
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert r.start == at and bytes(r.ids) == ids[at : at + r.length].tobytes() and r.doc_tokens == len(ids)
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert packing.pack_documents(docs.limit(0), word_tokenizer(), 2).count() == 0


def test_patterns_leave_little_room():
    rng = random.Random(2)
    histogram = {}
    for _ in range(20_000):
        size = rng.randint(1, 4096)
        histogram[size] = histogram.get(size, 0) + 1
    slots = packing.plan_patterns(histogram, 4096)
    assert sum(s[2] for s in slots) == 20_000
    sequences = max(first + count for _, _, count, first, _ in slots)
    assert sum(k * n for k, n in histogram.items()) / (sequences * 4096) > 0.97


def test_section_tokens_add_up(spark, odd):
    texts, docs = odd
    for rule in sections.RULES:
        rows = sections.section_tokens(docs, word_tokenizer(), lambda text: np.unique([0, min(2, len(text)), len(text) // 2]), rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
        assert {r.doc_id: round(r.n, 6) for r in rows} == {k: len(ids) - 1 for k, ids in enumerate(reference_ids(texts, 2))}
    counts = sections.allocate(np.array([0, 3]), np.array([3, 7]), np.array([0, 4]), "share")
    assert counts.tolist() == [1.25, 0.75]
    assert sections.allocate(np.array([0, 3]), np.array([3, 7]), np.array([0, 4]), "start").tolist() == [2, 0]


def test_archives_round_trip(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nx" * 3000, "<p>a</p>", "b"]
    ids = [5, 6, 7, 3, 8, 9, None]
    pages = spark.createDataFrame([(i, None if i == 8 else "http://x.example/ y", h, "z") for i, h in zip(ids, html)], "page_id long, url string, html string, offset string").repartition(3)
    found = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert len(found) == len(ids)
    for i, h in zip(ids, html):
        data = (h or "").encode()
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == {5: ("revisit", 3), 9: ("revisit", 3), 7: ("revisit", 6)}.get(i, ("response", None))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_nearby_fingerprints_share_a_key():
    rng = np.random.default_rng(3)
    fps = rng.integers(0, 2**64, 500, dtype=np.uint64)
    near = fps.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)
    stored, looked_up = ({}, {})
    for target, values, wide in ((stored, near, False), (looked_up, fps, True)):
        for row, key in zip(*simhash_links.segment_keys(values, wide)):
            target.setdefault(int(row), set()).add(int(key))
    assert all(stored[k] & looked_up[k] for k in range(500))


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(4)
    texts = list(odd[0])
    for _ in range(12):
        base = sentence(rng, 300).split()
        for _ in range(6):
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    fps = [simhash_links.simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (fps[i] ^ fps[j]).bit_count() <= 3) for i in range(len(texts))]
    found = {r.doc_id: r.component_id for r in simhash_links.near_duplicates(table(spark, texts)).collect()}
    assert found == dict(enumerate(group))
    kept = {r.doc_id for r in simhash_links.keep_one(table(spark, texts)).collect()}
    assert kept == set(group)
    with pytest.raises(ValueError):
        simhash_links.links(spark.createDataFrame([], "fp long"), 4)


def test_simhash_counts_repeated_shingles():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b a", "b a b", "a b a")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash_links.simhash("A b\ta\n b A") == expected
    assert simhash_links.simhash(" \n") == 0


def test_passages_are_found_and_cut(spark):
    rng = random.Random(5)
    shared = sentence(rng, 80, 10**6).split()
    edited = list(shared)
    edited[20], edited[50] = "new", "words"
    texts = [" ".join([sentence(rng, 60, 10**6), *middle, sentence(rng, 60, 10**6)]) for middle in (shared, shared, edited, shared[:30], [])]
    texts += [None, "", texts[4]]
    docs = table(spark, texts)
    found = {(r.doc_id, r.source_id): r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {(1, 0), (2, 0), (7, 4)}
    assert all(found[k].start <= 62 and found[k].end >= 138 and found[k].similarity > 0.9 for k in ((1, 0), (2, 0)))
    left = {r.doc_id: r for r in passages.without_passages(docs, passages.repeated_passages(docs)).collect()}
    assert all(left[k].text == texts[k] for k in (0, 3, 4, 5, 6))
    assert len(left[1].text.split()) == 120 and left[1].n_chars == len(left[1].text) and left[7].text == ""
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_repeated_words_and_of_mixed_origin(spark):
    rng = random.Random(8)
    words = sentence(rng, 90, 10**6).split()
    around = lambda middle: " ".join([sentence(rng, 30, 10**6), *middle, sentence(rng, 30, 10**6)])
    line = words[:7]
    # The third text has 70 words of the second, 40 of which the first has too.
    texts = [around(words[:40]), around(words[:90]), around(words[:70]), around(["so"] * 90), around(["so"] * 80), around(line * 12), around(line * 11)]
    found = {(r.doc_id, r.source_id): r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {(2, 1), (4, 3), (6, 5)}
    assert all(found[k].start <= 30 + spare and found[k].end >= 30 + size - spare for k, size, spare in (((2, 1), 70, 0), ((4, 3), 80, 0), ((6, 5), 77, 7)))


def test_passages_on_both_sides_of_an_edit(spark):
    rng = random.Random(12)
    left, right = sentence(rng, 60, 10**6), sentence(rng, 60, 10**6)
    texts = [f"{left} {sentence(rng, 20, 10**6)} {right}" for _ in range(2)]
    found = passages.repeated_passages(table(spark, texts)).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.end, r.source_start, r.source_end) for r in found] == [(1, 0, 60, 0, 60), (1, 80, 140, 80, 140)]


def test_passages_whose_parts_are_in_earlier_documents(spark):
    rng = random.Random(13)
    around = lambda middle: " ".join([sentence(rng, 30, 10**6), *middle, sentence(rng, 30, 10**6)])
    texts, expected = [], set()
    for _ in range(20):
        words = sentence(rng, 90, 10**6).split()
        texts += [around(words[:45]), around(words[45:]), around(words), around(words)]
        expected.add((len(texts) - 1, len(texts) - 2, 30, 120))
    found = passages.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.source_id, r.start, r.end) for r in found} == expected and len(found) == 20


def test_chains_follow_the_order_of_both_texts():
    place = np.array([0, 6, 12, 20, 26])
    source = np.array([10, 16, 90, 30, 36])
    assert sorted(c.tolist() for c in passages.chains(place, source)) == [[0, 1, 3, 4], [2]]


def test_leaks_of_edited_items(spark, monkeypatch):
    rng = random.Random(6)
    items = [sentence(rng, 40, 10**6) for _ in range(3)] + ["too short", None, ""]
    edited = items[1].split()
    edited[10], edited[25] = "other", "terms"
    del edited[30]
    texts = [sentence(rng, 50), f"{sentence(rng, 50)} {items[0].upper()} end", f"{sentence(rng, 9)} {' '.join(edited)}", None, "", "too short"]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for bits in (1 << 26, 64):  # a filter this small lets everything pass
        monkeypatch.setattr(decontaminate, "FILTER_BITS", bits)
        found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, benchmark).collect()}
        assert set(found) == {(1, 0), (2, 1), (5, 3)}
        assert (found[1, 0].start, found[1, 0].end, found[1, 0].score) == (50, 90, 1.0)
    assert [r.doc_id for r in decontaminate.without_leaks(docs, benchmark).orderBy("doc_id").collect()] == [0, 3, 4]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("exact_copy", [False, True])
def test_leaks_with_every_eighth_word_changed(spark, exact_copy):
    rng = random.Random(11)
    item = sentence(rng, 40, 10**6)
    edited = " ".join("changed" if k % 8 == 7 else w for k, w in enumerate(item.split()))
    texts = [f"{sentence(rng, 20)} {edited} {sentence(rng, 20)}", sentence(rng, 50), *[item] * exact_copy]
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect()}
    assert set(found) == ({0, 2} if exact_copy else {0}) and found[0] > 0.8


def test_leaks_equal_whole_alignments(spark):
    """Every text whose best alignment reaches the limit is found once, also with words inserted in the middle."""
    rng = random.Random(21)
    items = [sentence(rng, 40, 10**6) for _ in range(3)]
    stock = " ".join(items[0].split()[:7])
    texts = []
    for added in range(0, 40, 2):
        words = items[added % 3].split()
        texts.append(" ".join([*sentence(rng, 60).split(), *words[:20], *sentence(rng, added).split(), *words[20:], *sentence(rng, 60).split()]))
    texts += [" ".join(["changed" if rng.random() < share else w for w in items[1].split()] + sentence(rng, 30).split()) for share in (0.05, 0.1, 0.15, 0.2, 0.3) for _ in range(4)]
    texts += [f"{stock} {sentence(rng, 40)} {stock} {items[0]} {sentence(rng, 30)} {items[0]} {stock}", f"{stock} {sentence(rng, 90)}"]
    encode = lambda t: batches.word_codes(pa.array([t]))[0]
    expected = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            score = decontaminate.align(encode(item), encode(text))[0] / 80
            seeds = np.isin(batches.gram_codes(encode(item), 5), batches.gram_codes(encode(text), 5)).any()
            if score >= 0.6 and seeds:
                expected[i, k] = [score] * (2 if i == len(texts) - 2 else 1)
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    found = {}
    for r in decontaminate.find_leaks(table(spark, texts).union(table(spark, texts[:3])), benchmark).collect():
        found.setdefault((r.doc_id, r.item_id), []).append(r.score)
    assert found == expected and len(expected) > 25


def test_forward_backward_equals_enumeration():
    from itertools import product

    rng = np.random.default_rng(7)
    scores, steps = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    chance, pairs = np.zeros((4, 3)), np.zeros((3, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            chance[t, k] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    found, found_pairs = language_crf.forward_backward(scores, steps)
    total = chance[0].sum()
    assert np.allclose(found[0], chance / total) and np.allclose(found_pairs, pairs / total)


def test_language_of_mixed_text(spark, odd):
    rng = random.Random(8)
    words = {"xx": ["abba", "bacca", "cabab", "acaba"], "yy": ["zuzy", "yxuz", "uzzyx", "xyzu"]}
    say = lambda k, n: " ".join(rng.choice(words[k]) for _ in range(n))
    rows = [(say(k, 30), k) for k in words for _ in range(30)] + [("", "xx"), (None, "yy"), ("word", None)]
    model = language_crf.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [say("xx", 20), say("yy", 20), f"{say('xx', 5)} {say('yy', 30)}", *odd[0]]
    found = {r.doc_id: r for r in language_crf.with_language(table(spark, texts), model).collect()}
    assert [found[k].lang_pred for k in range(3)] == ["xx", "yy", "yy"] and 0.7 < found[2].score < 0.95
    assert [found[3 + k].lang_pred for k in (0, 1, 2, 9)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_of_which_most_rows_are_copies(spark):
    rng = random.Random(14)
    words = {"xx": ["abba", "bacca", "cabab", "acaba"], "yy": ["zuzy", "yxuz", "uzzyx", "xyzu"]}
    say = lambda k, n: " ".join(rng.choice(words[k]) for _ in range(n))
    rows = [(say(k, 30), k) for k in words for _ in range(20)] + [("copy", "xx")] * 20_000
    model = language_crf.fit(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    found = language_crf.with_language(table(spark, [say("xx", 20), say("yy", 20)]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["xx", "yy"] and set(words["xx"]) <= set(model.lexicon)


def test_quality_score_separates_labels(spark, odd):
    rng = random.Random(9)
    good = [sentence(rng, 60) for _ in range(60)]
    bad = [" ".join(f"{w}$$$" for w in sentence(rng, 60).split()) for _ in range(40)]
    texts = [*good, *bad, None, "x"]
    labels = spark.createDataFrame([*enumerate([1] * 60 + [0] * 40 + [1, None]), (None, 1)], "doc_id long, quality int")
    model = compression_quality.fit(table(spark, texts), labels)
    fresh = [sentence(rng, 50), sentence(rng, 50).replace(" ", "$$$ ")]
    scored = {r.doc_id: r.score for r in compression_quality.with_score(table(spark, [*fresh, *odd[0]]), model).collect()}
    assert scored[0] > 0.7 > 0.3 > scored[1] and all(0 <= s <= 1 for s in scored.values())
    only_good = compression_quality.fit(table(spark, ["a"]), labels.where("quality = 1"))
    assert compression_quality.with_score(table(spark, ["a", None]), only_good).where("score > 0.9").count() == 2


def test_choices_are_rightmost_window_minima(spark, odd):
    texts = [*odd[0][:4], odd[0][6], sentence(random.Random(10), 200, 5)]
    df = winnowing.with_choices(table(spark, texts), "text", "all", w=1)
    df = winnowing.with_choices(df, "text", "chosen", w=4)
    for r in df.collect():
        grams = [(c >> winnowing.PLACE_BITS, winnowing.LAST_PLACE - (c & winnowing.LAST_PLACE)) for c in r["all"]]
        chosen = [(c >> winnowing.PLACE_BITS, winnowing.LAST_PLACE - (c & winnowing.LAST_PLACE)) for c in r["chosen"]]
        windows = [grams[i : i + 4] for i in range(max(1, len(grams) - 3))] if grams else []
        assert chosen == list(dict.fromkeys(min(w, key=lambda g: (g[0], -g[1])) for w in windows))


def test_edited_texts(spark, odd):
    texts = odd[0]
    found = {r.doc_id: r for r in winnowing.edit_sensitivity(odd[1]).collect()}
    for k, text in enumerate(texts):
        own, following = text or "", texts[k - 1] or ""  # the next by descending id; the first is followed by the last
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[k].n_chars == len(own)
    assert found[6].fingerprint == found[7].fingerprint and found[7].near_next == 1.0
    assert winnowing.edit_sensitivity(odd[1].limit(0)).count() == 0
