"""Corpus operators against plain versions of themselves, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import (bpe, compression_quality, decontaminate, graph, language, near_duplicates, quality_rules, queries, repeated_bytes, repeated_words,
                         toxicity, web_archive)
from keelson.llm.fm_index import FmIndex
from keelson.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, count long, word string"


def _prose(seed: int, words: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghijklmnopé") for _ in range(chosen.randint(2, 8))) for _ in range(words)]


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, odd rows and one very long text."""
    base, passage = _prose(1, 300), " ".join(_prose(2, 80))
    near = base.copy()
    near[150] = "changed"
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join(near)), (13, " ".join(_prose(3, 90)) + " " + passage), (14, passage + "\n" + " ".join(_prose(4, 70))),
            (15, None), (16, ""), (17, " \n\t "), (18, "one two"), (19, "One TWO"), (20, "a " * 400), (21, passage), (21, passage), (22, " ".join(_prose(5, 20_000))),
            (None, passage), (3, " ".join(_prose(6, 120)) + " " + " ".join(base[:60]))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(number, text, 1, "clash") for number, text in _texts()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_sorts_and_compares():
    chosen = np.random.default_rng(1)
    for turn in range(200):
        symbols = np.repeat(chosen.integers(0, 4, chosen.integers(0, 30)), 1 + turn % 4) * (1 if turn % 2 else 900)
        assert list(suffix_array(symbols)) == sorted(range(len(symbols)), key=lambda start: list(symbols[start:]))
    text = b"banana bandana banana"
    order = suffix_array(np.frombuffer(text, np.uint8))
    shared = common_prefixes(np.frombuffer(text, np.uint8), order, 100)
    assert list(shared[1:]) == [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]


def test_fm_index_finds_every_occurrence():
    symbols = np.append(np.random.default_rng(2).integers(0, 4, 500), 0)
    patterns = np.array([[1, 2, 0], [3, 3, 3], [2, 0, 0], [9, 1, 0]])
    lengths = np.array([2, 3, 1, 2])
    found = sorted(zip(*(values.tolist() for values in FmIndex(symbols).search(patterns, lengths))))
    assert found == [(row, start) for row, length in enumerate(lengths) for start in range(len(symbols)) if list(symbols[start:start + length]) == list(patterns[row, :length])]


def test_repeated_bytes(docs, no_docs):
    texts = [(text or "").encode() for _, text in _texts()]
    counts = Counter(text[start:start + 200] for text in texts for start in range(len(text) - 199))
    want = []
    for (number, _), text in zip(_texts(), texts):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for start in range(len(text) - 199):
            if counts[text[start:start + 200]] > 1:
                gone[start:start + 200] = True
        rest = bytes(byte for byte, cut in zip(text, gone) if not cut)
        want.append((number or -1, len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(rest).hexdigest()))
    found = repeated_bytes.remove_repeated_bytes(docs)
    assert sorted((row.doc_id or -1, row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) for row in found.collect()) == sorted(want)
    assert repeated_bytes.remove_repeated_bytes(no_docs).count() == 0


def test_repeated_words(docs, no_docs):
    rows = [(1 << 63 if number is None else number, (text or "").split()) for number, text in _texts()]
    first: dict[tuple, int] = {}
    for number, words in sorted(rows):
        for start in range(len(words) - 49):
            first.setdefault(tuple(words[start:start + 50]), number)
    want = []
    for number, words in rows:
        gone = [False] * len(words)
        for start in range(len(words) - 49):
            if first[tuple(words[start:start + 50])] < number:
                gone[start:start + 50] = [True] * 50
        rest = " ".join(word for word, cut in zip(words, gone) if not cut)
        want.append((-1 if number == 1 << 63 else number, len(words), sum(gone), hashlib.sha256(rest.encode()).hexdigest()))
    found = repeated_words.remove_repeated_words(docs)
    assert sorted((row.doc_id or -1, row.n_words, row.n_removed, row.kept_sha256) for row in found.collect()) == sorted(want)
    assert repeated_words.remove_repeated_words(no_docs).count() == 0


def test_near_duplicates(docs, no_docs):
    found = {row.doc_id: row for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {number: row.component_id for number, row in found.items()} == {
        10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 16, 17: 17, 18: 18, 19: 18, 20: 20, 21: 21, 22: 22, None: None, 3: 3}
    assert found[18].n_shingles == 1 and found[15].n_shingles == 0 and found[20].n_shingles == 1 and found[10].n_shingles == 296
    assert found[None].kept and found[10].kept and not found[11].kept
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_lose_no_link_of_a_loose_group(spark):
    """Copies that each changed on their own: many are similar to some others only."""
    chosen, base = random.Random(5), _prose(7, 200)
    texts = []
    for number in range(150):
        words = base.copy()
        for place in chosen.sample(range(200), chosen.randint(2, 12)):
            words[place] = f"w{number}x{place}"
        texts.append(" ".join(words))
    sets = [{tuple(words[start:start + 5]) for start in range(196)} for words in map(str.split, texts)]
    group = list(range(150))
    for one in range(150):
        for other in range(one):
            if 100 * len(sets[one] & sets[other]) >= 75 * len(sets[one] | sets[other]) and group[one] != group[other]:
                low, high = sorted((group[one], group[other]))
                group = [low if value == high else value for value in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [row.component_id for row in found.orderBy("doc_id").collect()] == group


def test_near_duplicates_compare_thousands_of_short_texts(spark):
    """One loose group of 6,000 short texts: each is similar to one other only, and far from the rest."""
    start, end = "a b c d e f g h i j", "k l m n o p q r"
    texts = spark.createDataFrame([(number, f"{start} {number // 2} {end} {number % 2}") for number in range(6000)], "node long, text string")
    members = texts.selectExpr("1L as bucket", "node", "node as group", "0L as main")
    found = near_duplicates._links_between_groups(members, texts).collect()
    assert sorted((row.node, row.other) for row in found) == [(number, number ^ 1) for number in range(1, 6000)]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(number, number + 1) for number in range(40)] + [(100, 99), (7, 7)], "node long, other long")
    assert {row.node: row.component for row in graph.components(edges).collect()} == {**{number: 0 for number in range(1, 41)}, 100: 99}


def test_benchmark_passages(spark, docs, no_docs):
    base = _prose(1, 300)
    items = [(1, " ".join(base[20:45]).replace("a", "A")), (2, "one, two!"), (2, "one, two!"), (3, None), (4, ""), (None, " ".join(base[100:112])), (10, " ".join(base[21:33]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row for row in decontaminate.remove_benchmark_passages(docs, benchmark).collect()}
    assert (found[10].n_hit, sorted(found[10].hit_items)) == (37, [1, 10])
    assert found[10].clean_text.split() == base[:20] + base[45:100] + base[112:]
    assert (found[19].n_hit, found[19].hit_items, found[19].clean_text) == (2, [2], "") and found[13].n_hit == 0
    assert found[15].n_words == 0 and found[15].clean_text is None
    assert decontaminate.remove_benchmark_passages(no_docs, benchmark).count() == 0
    assert decontaminate.remove_benchmark_passages(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_benchmark_in_several_blocks(spark, docs, monkeypatch):
    words = [text for text in (" ".join(_prose(1, 300)[start:start + 12]) for start in range(0, 280, 9))]
    benchmark = spark.createDataFrame([*enumerate(words), (90, "one two"), (91, None)], "item_id long, text string")

    def found():
        rows = decontaminate.remove_benchmark_passages(docs, benchmark).collect()
        return sorted((row.doc_id or -1, row.text or "", row.n_words, row.n_hit, sorted(row.hit_items), row.clean_text or "", row.word) for row in rows)
    whole = found()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 900)
    assert found() == whole and sum(row[3] > 0 for row in whole) > 4


def test_columns_called_like_those_of_an_operator(spark, docs):
    """Operators run on each other's results, and keep columns that they use the names of themselves."""
    names = ["text_a", "copied", "many", "found", "words", "hits", "tokens", "predicted", "a.b"]
    more = docs.filter("doc_id in (10, 11, 13, 14)").select("doc_id", "text", *[F.lit(name).alias(name) for name in names])
    benchmark = more.select(F.col("doc_id").alias("item_id"), "text").filter("item_id = 13")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    result = repeated_words.remove_repeated_words(repeated_bytes.remove_repeated_bytes(repeated_bytes.remove_repeated_bytes(more)))
    result = bpe.token_digests(decontaminate.remove_benchmark_passages(language.identify_languages(result, language.learn_languages(more.withColumn("lang", F.lit("aa")))), benchmark), path)
    rows = result.collect()
    assert len(rows) == 4 and all(row[name] == name for row in rows for name in names)
    assert len(set(result.columns)) == len(result.columns) and {row.n_bytes for row in rows} == {len(row.text.encode()) for row in rows}


def test_rule_ledger(docs, no_docs):
    entries = quality_rules.ledger(docs).cache()
    found = {row.doc_id: row for row in entries.collect()}
    assert (found[20].n_words, found[20].word_chars, found[20].n_repeat_words) == (400, 400, 400)
    assert found[15].n_words == 0 and found[15].failures & quality_rules.BASE.mask == 1
    assert found[10].word_chars == sum(map(len, _prose(1, 300))) and found[10].failures == 0
    costs = {row.rule: row for row in quality_rules.ablation(entries, quality_rules.PROSE).collect()}
    assert costs["few_words"].failed == 5 and costs["few_words"].failed_alone == 5 and costs["repeated_windows"].failed == 1
    assert quality_rules.ledger(no_docs).count() == 0


def test_language(spark, docs, no_docs):
    # Made-up languages: one with words of the first letters, one of the last.
    chosen = random.Random(3)
    words = {name: ["".join(chosen.choice(letters) for _ in range(4)) for _ in range(300)] for name, letters in (("aa", "abcdefg"), ("zz", "tuvwxyz"))}
    rows = [(number, " ".join(chosen.choices(words[name], k=30)), name) for number, name in enumerate(["aa", "zz"] * 40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(1, "gfedcba aabbccdd"), (2, "ZYXWVUT"), (3, "12 34"), (4, None)], "doc_id long, text string")
    found = {row.doc_id: row for row in language.identify_languages(test, model).collect()}
    assert [found[number].lang_pred for number in (1, 2, 3, 4)] == ["aa", "zz", "und", "und"] and 0.5 < found[1].score <= 1
    nothing = language.learn_languages(no_docs.withColumn("lang", F.lit("aa")))
    assert language.identify_languages(docs, nothing).filter("lang_pred <> 'und'").count() == 0


def test_toxicity_and_quality_on_held_out_rows(spark, no_docs):
    # Made-up insults and made-up junk: one word list marks toxic texts, rows of symbols mark bad ones.
    chosen, rows, labels = random.Random(4), [], []
    common = _prose(8, 400)
    for number in range(600):
        toxic, good = number % 5 == 0, number % 3 > 0
        words = chosen.choices(common, k=60)
        if toxic:
            words[::20] = [chosen.choice(["snorkwit", "blaghead", "grumblefool"]) for _ in words[::20]]
        if not good:
            words = [f"{word} |||" for word in words]
        rows.append((number, " ".join(words)))
        labels.append((number, int(good), int(toxic)))
    texts, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learned, rest = texts.filter("doc_id < 400"), texts.filter("doc_id >= 400").union(spark.createDataFrame([(0, None), (5, "")], "doc_id long, text string"))
    scored = toxicity.score_toxicity(rest, toxicity.learn_toxicity(learned, known)).join(known, "doc_id")
    assert scored.filter("doc_id >= 400 and (score >= 0.3) = (toxic = 1)").count() >= 190
    scored = compression_quality.score_quality(rest, compression_quality.learn_quality(learned, known)).join(known, "doc_id")
    assert scored.filter("doc_id >= 400 and (score >= 0.3) = (quality = 1)").count() >= 190
    for learn, score in ((toxicity.learn_toxicity, toxicity.score_toxicity), (compression_quality.learn_quality, compression_quality.score_quality)):
        assert score(rest, learn(no_docs, known)).filter("score between 0 and 1").count() == rest.count()


def test_toxicity_learns_hundreds_of_insults(spark):
    # Made-up insults, of the same letters as the other words.
    chosen, words = random.Random(9), sorted(set(_prose(10, 1500)))
    words = [word for word in words if len(word) > 4]
    chosen.shuffle(words)
    insults, common = words[:300], words[300:]
    rows = [(number, " ".join(chosen.choices(common, k=30) + chosen.choices(insults if number % 2 else common)), number % 2) for number in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, known = docs.select("doc_id", "text"), docs.select("doc_id", "toxic")
    scored = toxicity.score_toxicity(texts.filter("doc_id >= 7000"), toxicity.learn_toxicity(texts.filter("doc_id < 7000"), known)).join(known, "doc_id")
    found = {row.toxic: row.rejected for row in scored.groupBy("toxic").agg(F.count_if(F.col("score") >= toxicity.REJECTED_FROM).alias("rejected")).collect()}
    assert found[1] >= 450 and found[0] <= 50, found


def test_encoding_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    more = ["ΣΑΣ ΟΔΟΣ it's I'LL", "<|endoftext|> x<|startoftext|>y", "日本語 12345", "emoji 😀👍🏽 ...", "x\u001cy", "a" * 3000]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + number, text) for number, text in enumerate(more)], "doc_id long, text string"))
    for row in bpe.token_digests(texts, path).join(bpe.encode(texts, path).select("doc_id", "ids").distinct(), "doc_id").collect():
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        decoded = known.decode(ids, skip_special_tokens=False)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "x\r\n\r\n" * 40
    rows = [(5, "http://www.a.org/b?c", page, 3), (2, "https://a.org/", page, 9), (7, None, page, 1), (1, "http://z.com", "short", 2), (4, "http://z.com", "short", 1),
            (None, "http://z.com/é", None, None), (2, "https://a.org/", page, 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, second long").withColumn("captured_at", F.timestamp_seconds("second"))
    web_archive.write_archives(pages, f"{tmp_path}/pages")
    found = web_archive.merge_runs(web_archive.read_captures(spark, f"{tmp_path}/pages")).collect()
    assert [(row.url_key, row.page_id, row.record_type, row.refers_to, row.payload_bytes) for row in found] == [
        ("", 7, "revisit", 2, 203), ("com,z)", 4, "response", None, 5), ("com,z)", 1, "response", None, 5), ("com,z)/é", None, "response", None, 0),
        ("org,a)/", 2, "response", None, 203), ("org,a)/", 2, "response", None, 203), ("org,a,www)/b?c", 5, "revisit", 2, 203)]
    assert {row.payload_digest for row in found if row.payload_bytes == 203} == {hashlib.sha256(page.encode()).hexdigest()}
    web_archive.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert web_archive.merge_runs(web_archive.read_captures(spark, f"{tmp_path}/none")).count() == 0


def test_merge_of_runs():
    chosen = random.Random(6)
    for _ in range(50):
        runs = [sorted((chosen.randrange(5), chosen.random()) for _ in range(chosen.randrange(6))) for _ in range(chosen.randint(1, 9))]
        assert list(web_archive.merged(runs)) == sorted(row for run in runs for row in run)


def test_pipeline_stages_keep_columns_and_odd_rows(spark, small_dir):
    import corpus_pipeline
    extra = "doc_id long, text string, lang string, source string, n_chars long, score long, kept_text string, n_hit long"
    docs = spark.createDataFrame([(number, text, None, None, len(text or ""), 7, "own", 8) for number, text in _texts() if number != 22], extra)
    for start in (docs, docs.limit(0)):
        current = start
        for name, stage in corpus_pipeline.STAGES:
            current = stage(spark, current, small_dir)
            assert name == "token ids" or current.columns == docs.columns and current.filter("score <> 7 or kept_text <> 'own' or n_hit <> 8").count() == 0
        assert (current.count() > 5) == (start is docs)


def test_archive_index_takes_any_page_id(spark, tmp_path):
    ids = [1, -5, (1 << 63) - 1, None]
    spark.createDataFrame([(number, "http://a.org/", "x" * 200) for number in ids], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row.page_id: row for row in queries.archive_index(spark, str(tmp_path)).collect()}
    assert set(found) == set(ids) and {row.record_type for row in found.values()} == {"response", "revisit"} and found[1].refers_to == -5
