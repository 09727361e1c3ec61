"""Every text job and the corpus pipeline over small made-up tables, also over empty ones."""

import random
import zlib

import pytest

import corpus_pipeline
from kestrel.llm import jobs, passages, simhash_links

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score double, _spans string, n int"
GOOD = "the river carries water past old towns and over wide fields where people work all day and talk at night about weather".split()
BAD = "CLICK win $$$ cheap!!! pills 0x99 free>> now<< casino".split()


def made_up(rng, words, n):
    return " ".join(rng.choice(words) + (str(rng.randrange(99)) if rng.random() < 0.3 else "") for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Texts that read well or badly, with copies, a shared passage, a benchmark item, repeated rows and a repeated id."""
    rng = random.Random(12)
    item = made_up(rng, GOOD, 40)
    shared = made_up(rng, GOOD, 80)
    texts = [made_up(rng, GOOD if i % 2 else BAD, 150) for i in range(200)]
    texts[11] = texts[13] = texts[15]
    texts[21] = f"{texts[21]} {item} {texts[23]}"
    texts[31], texts[33] = f"{texts[31]} {shared}", f"{shared} {texts[33]}"
    texts[2], texts[4] = None, ""
    rows = [(i, t, "en" if i % 2 else "xx", "s", len(t or ""), 0.0, "kept", 1) for i, t in enumerate(texts)]
    rows += [rows[41], (43, made_up(rng, GOOD, 150), "en", "s", 9, 0.0, None, 1)]
    folder = tmp_path_factory.mktemp("tables")
    content = {
        "documents": (rows, DOCS),
        "labels": ([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(0, item), (1, None)], "item_id long, text string"),
        "pages": ([(1, "http://a.example", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None)], "page_id long, url string, html string"),
        "embeddings": ([(i, [float(i % 7), 1.0]) for i in range(30)], "vec_id long, embedding array<float>")}
    for name, (data, schema) in content.items():
        frame = spark.createDataFrame(data, schema)
        frame.write.parquet(f"{folder}/full/{name}.parquet")
        frame.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    return str(folder / "full"), str(folder / "empty"), texts, item


def test_pipeline_keeps_clean_documents_once(spark, tables):
    full, _, texts, item = tables
    docs = spark.read.parquet(f"{full}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, full).cache()
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        seen[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    assert set(ids["quality"]) == {2, 4, *range(1, 200, 2)}  # texts without words say nothing against them
    assert set(ids["near_duplicates"]) == set(ids["quality"]) - {4, 13, 15}
    assert ids["near_duplicates"].count(41) == 1 and ids["near_duplicates"].count(43) == 2  # one id with two texts
    text = {r.doc_id: r.text for r in seen["shared_passages"]}
    assert text[31] == texts[31] and len(text[33].split()) < 160
    assert set(ids["shared_passages"]) - set(ids["benchmark_leaks"]) == {21}
    packed = corpus_pipeline.run(spark, full).collect()
    assert {r.doc_id for r in packed} == set(ids["benchmark_leaks"]) and all(r.ids for r in packed)


def test_jobs_keep_their_folds_and_digests(spark, tables):
    full, _, texts, _ = tables
    quality = jobs.document_quality(spark, full).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in quality)
    assert all(r.predicted == r.doc_id % 2 for r in quality if texts[r.doc_id])
    languages = jobs.document_languages(spark, full).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in languages)
    assert {r.lang_pred for r in languages if not texts[r.doc_id]} == {"und"}
    for job in (jobs.stored_tokens, jobs.packed_sequences):
        rows = job(spark, full).collect()
        assert {r.doc_id for r in rows} == set(range(200))
    empty = zlib.crc32((2).to_bytes(4, "little"))
    assert {r.ids_crc32 for r in rows if not texts[r.doc_id]} == {empty}


JOBS = [jobs.page_archives, jobs.line_tokens, jobs.stored_tokens, jobs.shared_passages, jobs.similar_documents, jobs.document_languages, jobs.benchmark_leaks,
        jobs.packed_sequences, jobs.edited_fingerprints, jobs.document_quality, jobs.nearest_vectors, corpus_pipeline.run]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables_give_empty_results(spark, tables, job):
    assert job(spark, tables[1]).count() == 0


def test_rows_that_share_an_id_are_not_cut(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").where("doc_id IN (31, 43)")
    spans = spark.createDataFrame([(43, 100, 140), (31, 0, 150)], "doc_id long, start long, end long")
    left = passages.without_passages(docs, spans)
    assert sorted(len((r.text or "").split()) for r in left.collect()) == [80, 150, 150]
    assert simhash_links.keep_one(docs.union(docs)).count() == 3
