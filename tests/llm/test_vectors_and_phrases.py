"""Whitening, repeated passages and collocations, against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import collocations, repeats, whitening

SCHEMA = "doc_id long, text string, lang string, block string, n string, words string"


def documents(spark, rows):
    """Documents with three further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).standard_normal((30, 12)),
    np.random.default_rng(2).standard_normal((30, 12)) * np.logspace(0, -6, 12),
    np.vstack([np.eye(9)] * 2),  # all values equal
    np.hstack([np.random.default_rng(3).standard_normal((30, 5))] * 2),  # half the directions have no spread
    np.diag([1.0, 2, 3, 0, 0, 1, 1]),
    np.zeros((4, 3)),
], ids=["plain", "steep", "equal", "flat", "diagonal", "zero"])
def test_principal_axes_match_singular_values(matrix):
    triangle = np.zeros((matrix.shape[1],) * 2)
    factor = np.linalg.qr(matrix, mode="r")
    triangle[: len(factor)] = factor
    values, axes = whitening.principal_axes(triangle)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == np.linalg.matrix_rank(matrix)
    np.testing.assert_allclose(values, expected[: len(values)], rtol=1e-10)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
    np.testing.assert_allclose(matrix.T @ (matrix @ axes), axes * values, atol=1e-12 * expected.max(initial=1))


def test_whitened_vectors_match_an_eigendecomposition(spark):
    random_ = np.random.default_rng(5)
    good = random_.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 100
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(7, good[7].tolist(), "x"), (None, good[8].tolist(), "x")]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"),
           (904, [], "x"), (905, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string").repartition(40)
    found = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int) + 1_000_000
    sums, n = x.sum(0), len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(4):
        part = found[found["component"] == k + 1].sort_values(["vec_id", "whitened"])
        expected = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        expected *= np.sign(expected[3]) * np.sign(part[part["vec_id"] == 3]["whitened"].iloc[0])
        np.testing.assert_allclose(np.sort(part["whitened"]), np.sort(expected), atol=1e-8)
        np.testing.assert_allclose(part["explained"], values[k] / values.sum(), rtol=1e-9)
    deviation = found[(found["vec_id"] == 5) & (found["component"] == 1)]["deviation"].iloc[0]
    assert deviation == sum(int(v) ** 2 for v in n * x[5] - sums)


def test_whitening_of_equal_huge_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0 and whitening.whiten(table.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 2.0]), (2, [-1e300, 2.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(huge).collect()
    assert len(found) == 6 and all(np.isfinite(r["whitened"]) for r in found)


def texts_with_repeats() -> list[tuple]:
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 7)))
    passages = [" ".join(word() for _ in range(pick.randint(12, 60))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [" ".join(word() for _ in range(pick.randint(0, 30))) if pick.random() < 0.5 else pick.choice(passages)
                 for _ in range(pick.randint(0, 5))]
        rows.append((pick.randint(-5, 140), " ".join(parts), "en"))
    rows += [(3, None, "en"), (4, "", None), (5, "ab" * 400, "en"), (6, "ab" * 300, "en"), (7, "a" * 49, "en"), (8, "a" * 49, "en"),
             (9, "\0" * 70, "en"), (10, "\0" * 60 + "\1", "en"), (None, passages[0], "en"), (None, passages[0], "en")]
    return rows + rows[:3]


def without_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    earliest: dict[bytes, int] = {}
    for i, text in texts:
        for at in range(len(text) - length + 1) if i is not None else ():
            earliest[text[at : at + length]] = min(i, earliest.get(text[at : at + length], i))
    out = Counter()
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1) if i is not None else ():
            if earliest[text[at : at + length]] < i:
                gone[at : at + length] = b"x" * length
        spans = len(re.findall(b"x+", bytes(gone)))
        out[i, len(text), gone.count(b"x"), spans, bytes(b for b, g in zip(text, gone) if not g)] += 1
    return out


@pytest.mark.parametrize("queue_bytes", [1 << 27, 4_000], ids=["in memory", "on disk"])
def test_repeated_passages_match_a_search_of_all_strings(spark, queue_bytes, monkeypatch):
    rows = texts_with_repeats()
    found = repeats.remove_repeats(documents(spark, rows).repartition(5), queue_bytes=queue_bytes).collect()
    expected = without_repeats(rows, repeats.LENGTH)
    assert Counter((*r[:4], bytes(r["kept"])) for r in found) == expected
    assert sum(r["n_removed"] for r in found) > 1000


def test_texts_longer_than_a_step_lose_their_repeats(spark):
    pick = random.Random(2)
    long = "".join(pick.choices("abcdefgh", k=repeats.STEP * 2 + 100))
    cut = repeats.STEP - 30
    rows = [(1, long[cut : cut + 60], "en"), (2, long, "en")]
    found = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, rows)).collect()}
    assert (found[2]["n_removed"], found[2]["n_spans"]) == (60, 1) and bytes(found[2]["kept"]).decode() == long[:cut] + long[cut + 60 :]
    assert repeats.remove_repeats(documents(spark, rows).limit(0)).count() == 0


def strongest_phrases(rows: list[tuple], threshold: int, within: int, top: int) -> set:
    places, sizes = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            places.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in places.items() if len(key[1]) > 1 and a >= threshold}
    longer = defaultdict(int)
    for (lang, words), a in frequent.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                longer[lang, part] = max(longer[lang, part], a)
    by_lang = defaultdict(list)
    for (lang, words), a in frequent.items():
        if 100 * longer[lang, words] < within * a:
            cuts = [(places[lang, words[:k]], places[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            by_lang[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score) for lang, found in by_lang.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


def test_collocations_match_counts_of_all_phrases(spark):
    pick = random.Random(4)
    words = ["Ä", "ä", "of", "New", "york", " ", "x\0", *(f"w{i}" for i in range(30))]
    rows = []
    for i in range(400):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(pick.randint(0, 40)))
        rows.append((i, text + pick.choice(["", "in New York City", "new york"]), pick.choice(["en", "en", "de", None, "und"])))
    rows += [(900, None, "en"), (901, "", "fr"), (902, "a " * 5000, "la"), (902, "a " * 5000, "la")]
    table = documents(spark, rows).repartition(7)
    found = [tuple(r) for r in collocations.mine_collocations(table, top=40).collect()]
    expected = strongest_phrases(rows, 10, 50, 40)
    assert len(found) == len(expected) and set(found) == expected
    assert collocations.mine_collocations(table.limit(0)).count() == 0


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    batch = documents(spark, [(1, "one two three. " * 40 + "word " * 60, "en")]).select("lang", "text").toArrow().to_batches()
    parts = [bytes(data) for _, data in collocations._blocks(iter(batch))]
    assert len(parts) > 5 and b"".join(parts).replace(b"\n", b"") == b"one two three. " * 40 + b"word " * 60
