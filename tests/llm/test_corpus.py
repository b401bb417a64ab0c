"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bucketry.llm import (
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passages,
    personal_data,
    quality,
    shingles,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bcdlmnrst") for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(k, t, "en", source, None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and very long texts, copies, repeated rows and columns that clash with internal names."""
    rows = [
        (1, None, None, None, None), (2, "", "en", "s", 0), (3, prose(1, 60_000), "en", "s", 1), (4, prose(2, 80), "en", None, 1),
        (4, prose(2, 80), "en", None, 1), (5, prose(2, 80).upper(), "en", "t", 1), (None, prose(2, 80), "en", "t", 1), (6, " \n\t\n", "en", "t", 4),
        (7, "wörter 👩‍👩 " * 40, "de", "s", 1), (8, "x" * 300_000, "en", "s", 1),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.select("*", *[F.lit(9).alias(c) for c in ("key", "label", "copies", "component", "length", "owner", "bands", "size")])


OPERATORS = {
    "exact": lambda d, _: exact_dedup.exact_duplicates(d),
    "exact dropped": lambda d, _: exact_dedup.drop_exact_duplicates(d),
    "lines": lambda d, _: line_dedup.deduplicate_lines(d),
    "near": lambda d, _: near_dedup.near_duplicates(d),
    "near dropped": lambda d, _: near_dedup.drop_near_duplicates(d),
    "mix": lambda d, _: mixing.mix_sources(d),
    "quality": lambda d, labels: quality.judge_quality(d, labels),
    "packing": lambda d, _: packing.pack_documents(d, packing.default_tokenizer()),
    "passages": lambda d, _: passages.repeated_passages(d),
    "licenses": lambda d, _: licenses.scan_licenses(d),
    "personal data": lambda d, _: personal_data.find_personal_data(d),
    "toxicity": lambda d, labels: toxicity.train_toxicity(d, labels).score(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    labels = spark.createDataFrame([(1, 0, 1), (3, 1, 0), (4, None, None), (None, 1, 1)], LABELS)
    rows = OPERATORS[name](odd, labels).collect()
    if name in ("exact", "lines", "mix", "quality", "licenses", "personal data", "toxicity"):
        assert len(rows) == 10
    assert OPERATORS[name](odd.limit(0), labels.limit(0)).collect() == []


def test_exact_duplicates(spark):
    texts = ["Same Text", "same text", None, "", "same texT ", "sAme text", "Ä", "ä"]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    keep = {0: (5, 3), 1: (5, 3), 5: (5, 3), 2: (3, 2), 3: (3, 2), 4: (4, 1), 6: (6, 1), 7: (7, 1)}
    lower = lambda t: (t or "").encode().lower()
    assert got == {k: (*keep[k], keep[k][0] == k, hashlib.sha256(lower(t)).hexdigest()) for k, t in enumerate(texts)}


def test_trie_holds_what_a_dictionary_holds():
    rng = random.Random(5)
    words = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(500)]
    trie, want = exact_dedup.PatriciaTrie(), Counter(words)
    for word in words:
        node = trie.terminal(word)
        node[2] = (node[2] or 0) + 1
    assert list(trie.release()) == sorted(want.items())


def test_removed_document_gives_its_lines_back(spark):
    line = "a line that two documents share"
    docs = documents(spark, [f"{line}\nfirst own line", f"second own line\n  {line.upper()}", "short\nshort"])
    index, candidates = line_dedup.add_documents(docs.where("doc_id = 0"))
    assert candidates.count() == 0
    index, candidates = line_dedup.add_documents(docs.where("doc_id > 0"), index)
    assert [r.doc_id for r in line_dedup.repeated_lines(index, candidates).collect()] == [1]
    index = line_dedup.remove_documents(index, docs.where("doc_id = 0").select("doc_id"))
    assert line_dedup.repeated_lines(index, candidates).count() == 0
    _, candidates = line_dedup.add_documents(docs.where("doc_id = 0"), index)
    assert candidates.count() == 1  # the shared line; "first own line" was forgotten


@pytest.mark.parametrize("together", [True, False])
def test_lines_with_one_fingerprint_are_forgotten_one_by_one(spark, together):
    seen = {}
    for k in range(1_000_000):
        other = seen.setdefault(line_dedup.line_key(f"made-up line {k}")[:4], k)
        if other != k:
            break
    docs = documents(spark, [f"made-up line {other}", f"made-up line {k}", f"made-up line {k}"])
    index, _ = line_dedup.add_documents(docs.where("doc_id < 2" if together else "doc_id = 0"))
    if not together:
        index, _ = line_dedup.add_documents(docs.where("doc_id = 1"), index)
    index = line_dedup.remove_documents(index, docs.where("doc_id = 0").select("doc_id"))
    index, candidates = line_dedup.add_documents(docs.where("doc_id = 2"), index)
    assert [r.doc_id for r in line_dedup.repeated_lines(index, candidates).collect()] == [2]


def test_cuckoo_filter_never_misses():
    keys = [hashlib.blake2b(str(k).encode(), digest_size=16).digest() for k in range(3000)]
    held = line_dedup.CuckooFilter(500)
    for key in keys[:2000]:
        held.add(key)
    held = line_dedup.CuckooFilter.from_bytes(held.to_bytes())
    assert all(key in held for key in keys[:2000])
    assert sum(key in held for key in keys[2000:]) < 20
    for key in keys[:1000]:
        held.discard(key)
    assert all(key in held for key in keys[1000:2000])


def test_near_duplicates(spark):
    base = prose(3, 100).split()
    texts = [" ".join(base), " ".join([*base[:-1], "changed"]), " ".join(base).upper(), prose(4, 100), " ".join(base[:50]), ""]
    # More alike documents than one block holds.
    many = prose(5, 60)
    texts += [f"{many} end{k}" for k in range(near_dedup.BLOCK_DOCS + 200)]
    got = {r.doc_id: (r.class_id, r.links) for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [got[k] for k in range(6)] == [(0, 2), (0, 2), (0, 2), (3, 0), (4, 0), (5, 0)]
    assert {got[k] for k in range(6, len(texts))} == {(6, near_dedup.BLOCK_DOCS + 199)}


def test_repeated_passages(spark):
    shared = prose(6, 60)
    texts = [f"{prose(k, 50)} {shared} {prose(k + 50, 40)}" if k < 12 else prose(k, 120) for k in range(10, 30)]
    texts[7] = f"{prose(90, 30)}\n{shared.upper()}, {prose(91, 30)}"
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, r.keep_id, r.removed) for r in found.collect()} == {(0, 0, False), (1, 0, True), (7, 0, True)}
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs, found).collect()}
    assert left[0] == texts[0] and left[2] == texts[2] and len(left[1].split()) < 120 and left[1].split()[:45] == texts[1].split()[:45]


def test_shared_text_that_no_document_holds_as_a_whole_survives(spark):
    words = prose(8, 260).split()
    spans = {1: (0, 120), 2: (0, 200), 3: (80, 200), 4: (150, 260), 5: (60, 260)}
    texts = [prose(9, 30), *(" ".join(words[a:b]) for a, b in spans.values())]
    docs = documents(spark, texts)
    left = [r.text.split() for r in passages.drop_repeated_passages(docs, passages.repeated_passages(docs)).collect()]
    runs = {tuple(t[k : k + passages.PARAGRAPH]) for t in left for k in range(len(t))}
    hashes, bounds = shingles.word_hashes_of_all(texts)
    for start in passages.paragraph_starts(hashes, bounds).tolist():
        assert tuple(" ".join(texts).split()[start : start + passages.PARAGRAPH]) in runs
    assert sum(map(len, left)) < 400 < sum(len(t.split()) for t in texts)


def test_every_copy_of_forty_words_is_found(spark):
    shared = [prose(500 + k, 40) for k in range(60)]
    texts = [f"{prose(1000 + k, k)} {shared[k % 60]} {prose(2000 + k, 90 - k % 90)}" for k in range(120)]
    found = {r.doc_id: r.keep_id for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {k: k % 60 for k in range(120)}


def test_passages_with_one_changed_word_are_found(spark):
    shared = [prose(4000 + k, 56).split() for k in range(300)]
    changed = [[*words[:28], "changed", *words[29:]] for words in shared]
    texts = [f"{prose(5000 + k, 40)} {' '.join(words)} {prose(6000 + k, 40)}" for k, words in enumerate([*shared, *changed])]
    found = {r.doc_id: r.keep_id for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert sum(found.get(k + 300) == k for k in range(300)) >= 270


def test_alike_paragraphs_are_linked_though_the_smallest_document_has_another_one(spark):
    words = prose(6, 20).split()
    # One changed word at an end leaves 15 of 17 shingles, one at each end 14 of 18.
    texts = [" ".join(w) for w in (["x", *words[1:]], [*words[:-1], "y"], words, prose(7, 20).split())]
    sets = [set(shingles.shingle_set(t).tolist()) for t in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert (alike(0, 1), alike(0, 2), alike(1, 2)) == (False, True, True)
    found = {r.doc_id: r.keep_id for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(k, prose(k, rng.randint(1, 60)), "en", rng.choice("aaabc"), None) for k in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect())
    target, taken = {r.source: r.target for r in mixed}, Counter()
    for r in mixed:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(r.size for r in mixed)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 500)], "source string, source_size bigint")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30, "b": round(980 * 2 / 3, 6), None: round(980 / 3, 6)}


@pytest.mark.parametrize("n", [1, 25, 100_000])
def test_packing_finds_the_optimum_of_two_lengths(n):
    packed = packing.pack_histogram({700: 4 * n, 256: 4 * n})
    held = Counter()
    for lengths, times in packed:
        assert sum(lengths) <= 1024
        held.update({k: c * times for k, c in Counter(lengths).items()})
    assert held == {700: 4 * n, 256: 4 * n} and sum(times for _, times in packed) == 4 * n


def test_packed_ids_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [prose(k, 30 * k) for k in range(60)] + [None, "", "<|endoftext|> 'S  \n x"]
    reference = Tokenizer.from_file(packing.default_tokenizer())
    ids = [[*reference.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    rows = packing.pack_documents(documents(spark, texts), packing.default_tokenizer()).collect()
    import zlib

    import numpy as np

    at = Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == at[r.doc_id] and (r.length == 1024 or r.piece == 0)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        at[r.doc_id] += r.length
    assert at == {k: len(v) for k, v in enumerate(ids)}
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024 and len(used) <= -(-sum(used.values()) // 1024) + 2


def test_rules_reject_junk_and_keep_prose(spark):
    texts = [prose(k, 60) if k % 4 else " | ".join(prose(k, 60).split()) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0), None) for k in range(0, 400) if k % 3], LABELS)
    judged = quality.judge_quality(documents(spark, texts), labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged)


def test_toxicity_on_unseen_documents(spark):
    # Made-up insults stand for toxic words.
    texts = [prose(k, 80) + (" grumblefish " + prose(k + 1, 9) if k % 5 == 0 else "") for k in range(600)]
    labels = spark.createDataFrame([(k, None, int(k % 5 == 0)) for k in range(400)], LABELS)
    docs = documents(spark, texts)
    scored = toxicity.train_toxicity(docs, labels).score(docs).where("doc_id >= 400").collect()
    assert all((r.score >= toxicity.DECISION) == (r.doc_id % 5 == 0) for r in scored)


def test_personal_data_is_redacted(spark):
    # Made-up addresses and numbers.
    text = "write to ann.b@mail.example.com or +1 (555) 010-2345, from 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111"
    assert [r.text for r in personal_data.redact(documents(spark, [text, None])).orderBy("doc_id").collect()] == [
        "write to [email] or [phone], from 10.0.0.256 or [ip], card [card]",
        "",
    ]


def test_rare_kind_of_personal_data_gets_a_threshold(spark, monkeypatch):
    # Made-up addresses and numbers: few e-mail addresses among many IP addresses.
    monkeypatch.setattr(personal_data, "MAX_EXAMPLES", 1000)
    rng = random.Random(4)
    ip = lambda most: ".".join(str(rng.randint(1, most)) for _ in range(3)) + f".{rng.randint(most - 200, most)}"
    texts = [f"host {ip(255)} then {ip(999)} " * 10 for _ in range(400)]
    texts += [f"mail {prose(k, 1)}@{prose(k + 1, 1)}.example.com now" for k in range(60)]
    texts += [f"mail {prose(k, 1)} at {prose(k + 1, 1)} dot example dot com now" for k in range(100, 120)]
    found = personal_data.find_personal_data(documents(spark, texts)).where("doc_id >= 460").collect()
    assert len(found) == 20 and all([s.kind for s in r.added] == [0] for r in found)


def test_longer_license_name_wins(spark):
    text = "Licensed under the GNU Lesser General Public License, version 3. Also CC BY 4.0; mit dem Hund."
    row = licenses.scan_licenses(documents(spark, [text, None])).orderBy("doc_id").first()
    assert row.licenses == ["lgpl-3.0", "cc-by-4.0"] and row.phrases == ["gpl", "cc-by"]


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
        assert after.count() > docs.count() * 0.6, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_pipeline_stages_keep_clean_documents_without_an_id(spark, sf0001):
    texts = [prose(k, 60) for k in range(30)]
    rows = [(None if k % 3 else k, t, "en", "s", None) for k, t in enumerate(texts)] + [(None, "too short", "en", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.text for r in quality.quality_stage(spark, docs, sf0001).collect()) == sorted(texts)
    assert sorted(r.text for r in mixing.mixing_stage(spark, docs.where("text <> 'too short'"), sf0001).collect()) == sorted(texts)
