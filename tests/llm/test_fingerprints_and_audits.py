"""Whitening, source divergence and SimHash against plain versions, on rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from keelson.llm import queries, simhash, source_divergence, whitening


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[start:start + 3]) for start in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def _plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id that each id reaches over links, by comparing all pairs."""
    least = {number: number for number in prints}

    def root(number: int) -> int:
        while least[number] != number:
            number = least[number]
        return number
    for one in prints:
        for other in prints:
            if one < other and (prints[one] ^ prints[other]).bit_count() <= 3:
                low, high = sorted((root(one), root(other)))
                least[high] = low
    return {number: root(number) for number in prints}


def _texts() -> list[tuple[int | None, str | None]]:
    chosen = random.Random(5)
    words = ["".join(chosen.choice("abcdeABÄé") for _ in range(chosen.randint(1, 7))) for _ in range(300)]
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\r\n"), (4, "one"), (5, "ONE"), (6, " one\x0btwo "), (7, " a b c"), (None, "one")]
    for number in range(10, 60):
        near = words.copy()
        for _ in range(chosen.randint(0, 3)):
            near[chosen.randrange(300)] = "other"
        rows.append((number, chosen.choice([" ", "\n", " \n"]).join(near)))
    return rows + [(99, " ".join(words * 70))]


def test_simhash_groups(spark, monkeypatch):
    rows = _texts()
    want = {number: _plain_fingerprint(text) for number, text in rows if number is not None}
    groups = _plain_groups(want)
    assert len(set(groups.values())) < len(set(want.values()))  # some groups hold different fingerprints
    docs = spark.createDataFrame([(number, text, "clash", 1) for number, text in rows], "doc_id long, text string, node string, print int")
    for size in (simhash.LIST_SIZE, 25):  # the second splits lists
        monkeypatch.setattr(simhash, "LIST_SIZE", size)
        found = {row.doc_id: row for row in simhash.simhash_groups(docs).collect()}
        assert found.pop(None).component_id is None
        assert {number: int(row.fingerprint, 16) for number, row in found.items()} == want
        assert {number: row.component_id for number, row in found.items()} == groups
        assert all(len(row.fingerprint) == 16 for row in found.values())
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_simhash_links_every_close_pair():
    import pyarrow as pa
    chosen = np.random.default_rng(3)
    base = chosen.integers(0, 1 << 62, 40)
    flips = (np.uint64(1) << chosen.integers(0, 64, (40, 12)).astype(np.uint64)).cumsum(axis=1, dtype=np.uint64)
    prints = np.unique(np.concatenate([base.astype(np.uint64), (base.astype(np.uint64)[:, None] ^ flips).ravel()]))
    rows = [pa.table({"node": np.arange(len(prints)), "print": prints.view(np.int64), "bits": np.full(len(prints), part, np.uint64).view(np.int64), "value": (prints & np.uint64(part)).view(np.int64)})
            for part in simhash._parts(0)]
    links = simhash._link_lists(pa.concat_tables(rows))
    least = np.arange(len(prints))
    for _ in prints:
        np.minimum.at(least, links["node"].to_numpy(), least[links["other"].to_numpy()])
        np.minimum.at(least, links["other"].to_numpy(), least[links["node"].to_numpy()])
    assert dict(enumerate(least.tolist())) == _plain_groups(dict(enumerate(prints.tolist())))


def _plain_divergence(rows: list[tuple[str | None, str | None, str | None]]) -> dict[tuple, tuple[int, int]]:
    """Values and ranks by (lang, source, part, item), straight from the definition."""
    used: dict[str, dict[str, Counter]] = defaultdict(dict)
    docs: dict[str, Counter] = defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
        used[lang or ""].setdefault(source or "", Counter()).update(words)
        docs[lang or ""].update(set(words))
    result = {}
    for lang, sources in used.items():
        kept = [term for term, count in docs[lang].items() if count >= 3]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[term] for term in kept)
            return {term: 1 + 1_000_000_000 * (counts[term] + 1) // (total + len(kept)) for term in kept}
        usual = shares(sum(sources.values(), Counter()))
        own = {source: shares(counts) for source, counts in sources.items()}
        for source, counts in sources.items():
            p = own[source]
            pairs = {other: sum((p[term] - q[term])**2 // q[term] for term in kept) for other, q in own.items() if other != source}
            terms = {term: (p[term] - usual[term])**2 // usual[term] for term in kept if counts[term] and p[term] > usual[term]}
            for part, values in (("pair", pairs), ("term", terms)):
                order = sorted(values.items(), key=lambda pair: (-pair[1], pair[0].encode()))
                result |= {(lang, source, part, item): (value, rank) for rank, (item, value) in enumerate(order, 1) if part == "pair" or rank <= 200}
    return result


def test_source_divergence(spark, monkeypatch):
    chosen = random.Random(8)
    words = [f"{a}{b}" for a in ("Ab", "é", "z", "𝒳", "q") for b in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZäß"]
    rows = [(" 1".join(chosen.choices(words[chosen.randrange(200):], k=chosen.randint(1, 200))), chosen.choice(["en", "en", None]), chosen.choice(["x", "x", "y", "", None, "w"])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("12 34", "en", "digits"), ("", "none", "alone"), (None, "none", "other"), ("rare words", "few", "a"), ("rare words", "few", "b")]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, source string, term string, counts int")
    want = _plain_divergence(rows)
    for cells in (source_divergence.HELD_CELLS, 50):  # the second hands out counts many times
        monkeypatch.setattr(source_divergence, "HELD_CELLS", cells)
        found = source_divergence.source_divergence(docs).collect()
        assert {tuple(row[:4]): (row.value, row["rank"]) for row in found} == want and len(found) == len(want)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_are_counted_once_per_task():
    texts = ["Sea sea", "sea 1", "land", "", "SEA,land"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 5, "source": ["x", "x", "x", "x", "y"]})
    found = [tuple(row.values()) for part in source_divergence._fold(iter([batch, batch])) for row in part.to_pylist()]
    assert sorted(found) == [("en", "x", "land", 2, 2), ("en", "x", "sea", 4, 6), ("en", "y", "land", 2, 2), ("en", "y", "sea", 2, 2)]


def test_whitening_factors():
    chosen = np.random.default_rng(4)
    for width, rank in ((1, 1), (7, 3), (20, 20)):
        spread = chosen.normal(size=(width, rank)) * 10.0**-np.arange(rank)[None, :].clip(0, 5)
        matrix = spread @ spread.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape == (width, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-12)
        columns = whitening.orthogonal_columns(factor)
        inner = columns.T @ columns
        assert np.allclose(np.diag(inner), np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-13)
        assert np.abs(inner / np.sqrt(np.outer(np.diag(inner), np.diag(inner))) - np.eye(rank)).max() < 1e-12


@pytest.mark.parametrize("shift", [0.0, 40_000.0])
def test_whitening(spark, shift):
    chosen = np.random.default_rng(6)
    vectors = (chosen.normal(size=(300, 6)) @ chosen.normal(size=(6, 6)) + shift).tolist()
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = list(enumerate(vectors + vectors[:100] + odd))
    table = spark.createDataFrame([(number, vector, 1.0, 1) for number, vector in rows], "vec_id long, embedding array<double>, whitened double, n int")
    found = whitening.whiten(table).collect()
    assert {row.vec_id for row in found} == set(range(400)) and len(found) == 1600

    grid = [tuple(int(np.floor(256 * c)) for c in vector) for vector in vectors]
    distinct = sorted(set(grid))
    sums = [sum(column) for column in zip(*distinct)]
    centred = np.array([[float(x - Fraction(total, len(distinct))) for x, total in zip(vector, sums)] for vector in distinct])
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    for row in found:
        vector = (grid + grid[:100])[row.vec_id]
        assert row.n == len(distinct) and row.identity_error < 1e-9
        assert row.deviation == sum((row.n * x - total)**2 for x, total in zip(vector, sums))
        want = sum(float(x - Fraction(total, row.n)) * c for x, total, c in zip(vector, sums, directions[:, -row.component])) / np.sqrt(values[-row.component])
        assert abs(abs(row.whitened) - abs(want)) < 1e-8 and abs(row.explained - values[-row.component] / values.sum()) < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).count() == 0
    found = whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [2.0, 0.0]), (None, [])], schema)).collect()  # shorter vectors end in zeros
    assert [(row.component, row.n) for row in found] == [(1, 3)] * 3


@pytest.mark.parametrize("job", [queries.whitened_embeddings, queries.source_word_use, queries.fingerprint_groups])
def test_queries_read_whole_tables(spark, small_dir, job):
    assert job(spark, small_dir).count() >= 200
