"""Runs, spelling variants and token files against brute force, on small texts made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bucketry.llm import periodic_runs, spelling, token_files
from bucketry.llm.tokens import default_tokenizer

SCHEMA = "doc_id bigint, text string, word string, n int, start int"


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(doc_id, text, "w", 1, 2) for doc_id, text in rows], SCHEMA)


def brute_runs(words, least=12):
    smallest = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, 2 * q):
                smallest.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in smallest.items())


def repetitive_text(rng):
    letters = "abcdefghijkl"[: rng.choice([1, 2, 3, 12])]
    words = [rng.choice(letters) for _ in range(rng.randrange(1, 160))]
    first = rng.randrange(len(words))
    period = rng.randrange(1, len(words) - first + 1)
    words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
    if rng.random() < 0.3:
        words[rng.randrange(len(words))] = "z"
    return " ".join(words)


def test_runs_against_brute_force(spark):
    rng = random.Random(1)
    texts = [repetitive_text(rng) for _ in range(300)] + [None, "", " \n\t", "a a " * 20, "É é " * 9, "x" * 300_000]
    rows = [(k % 290, text) for k, text in enumerate(texts)] + [(None, "a " * 13)] * 2
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.collapse_runs(frame(spark, rows)).collect())
    want = Counter()
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in repeats)] += 1
    assert got == want
    assert periodic_runs.collapse_runs(frame(spark, [])).collect() == []


def test_runs_of_very_long_texts(spark):
    counting = [str(i % 30_011) for i in range(100_000)]
    interrupted = (["0"] * 30_000 + ["1"]) * 3
    rows = [(1, " ".join(counting)), (2, " ".join(interrupted)), (3, "0 " * 100_000)]
    got = {r.doc_id: {tuple(run) for run in r.runs} for r in periodic_runs.collapse_runs(frame(spark, rows)).collect()}
    assert got[1] == {(0, 100_000, 30_011)}
    assert got[2] == {(0, 90_003, 30_001), *((k * 30_001, 30_000, 1) for k in range(3))}
    assert got[3] == {(0, 100_000, 1)}


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 1000, (2, 64, 3))
    a[32:] = b[32:] = 0
    product = periodic_runs.transform_back(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs.PRIME)
    scale = pow(64, -1, periodic_runs.PRIME)
    for k in range(3):
        assert (product[:63, k] * scale % periodic_runs.PRIME == np.convolve(a[:32, k], b[:32, k])).all()


def brute_spelling(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = defaultdict(set)
    for a in counts:
        for b in counts:
            long, short = sorted((a, b), key=len, reverse=True)
            replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            if replaced or len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long))):
                near[a].add(b)
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}
    want = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return want


def test_spelling_against_brute_force(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randint(6, 11)))
        counts[word] += rng.choice([2, 30, 400])
        for _ in range(8):
            k = rng.randrange(len(word))
            counts[word[:k] + rng.choice(["", "a", "é", word[k] + "b"]) + word[k + 1 :]] += rng.choice([1, 2, 2, 3, 40])
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[at : at + 100]) for at in range(0, len(words), 100)]
    texts = [t.replace("a", "A") if k % 3 else t for k, t in enumerate(texts)]
    rows = [*enumerate(texts), (None, None), (1, ""), (2, "x" * 100_000), (3, "1234567 ~~~~~~~~")]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(frame(spark, rows)).collect()}
    want = brute_spelling(counts)
    assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 50
    assert spelling.spelling_variants(frame(spark, [])).collect() == []


def test_packed_ids_round_trip():
    rng = np.random.default_rng(4)
    for bits in (1, 4, 15, 16, 30, 60, 64):
        lengths = rng.integers(0, 300, 6)
        ids = (rng.integers(0, 2**63, lengths.sum(), dtype=np.uint64) * np.uint64(2) + np.uint64(1)) >> np.uint64(64 - bits)
        ids >>= rng.integers(0, bits, len(ids)).astype(np.uint64)
        words, sizes = token_files.pack_ids(ids, lengths)
        assert (token_files.unpack_ids(words) == ids).all()
        parts = np.split(words, np.cumsum(sizes)[:-1])
        for part, want in zip(parts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
            assert (token_files.unpack_ids(part) == want).all()


@pytest.mark.parametrize("text_per_file", [1 << 25, 100_000])
def test_token_files_round_trip(spark, scratch_dir, text_per_file):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the", "Wörter", "12", "\n", "👩‍👩", "of"]) for _ in range(rng.randrange(400))) for _ in range(120)]
    rows = [*enumerate([*texts, "", None, " " * 1_200_000 + "a", "word " * 20_000]), (None, "no id"), (7, "again"), (7, "again"), (-3, "x")]
    rng.shuffle(rows)
    folder = f"{scratch_dir}/tokens"
    index = token_files.write_token_files(frame(spark, rows), default_tokenizer(), folder, text_per_file)
    assert index.count() == 1 if text_per_file > 100_000 else index.count() > 5
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: -9 if d is None else d)
    encoder = Tokenizer.from_file(default_tokenizer())
    want = Counter((d, zlib.crc32(np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for d, t in rows)
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in got) == want
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens


def test_no_documents_give_no_token_files(spark, scratch_dir):
    token_files.write_token_files(frame(spark, []), default_tokenizer(), f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").collect() == []
