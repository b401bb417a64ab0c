"""License scan: ordered signature rules over the words of a text.

A text is reduced to its lower-case words with single spaces between them, so one pattern matches
a notice however it is wrapped or punctuated. Every rule has a keyword; only rules whose keyword
occurs are tried, and most texts try none. Where detections overlap, one that lies inside another
of at least its priority is suppressed: "GNU General Public License" inside "GNU Lesser General
Public License version 3" is no finding of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, texts, to_batches
from bucketry.sources.estate import read_table

# Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licenses by label: keyword, and how notices call them, as patterns over lower-case words.
LICENSES = {
    "apache-1.1": ("apache", r"apache (?:software )?licen[sc]e (?:version |v )?1 1"),
    "apache-2.0": ("apache", r"apache (?:software )?licen[sc]e (?:version |v )?2(?: 0)?"),
    "mit": ("mit", r"mit licen[sc]e"),
    "mit-0": ("mit", r"mit no attribution"),
    "isc": ("isc", r"isc licen[sc]e"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)?"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    "bsd-4-clause": ("bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    "0bsd": ("bsd", r"(?:zero clause bsd|0bsd)(?: licen[sc]e)?"),
    "gpl-1.0": ("general", r"(?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )1(?: 0)?"),
    "gpl-2.0": ("general", r"(?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2(?: 0)?"),
    "gpl-3.0": ("general", r"(?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3(?: 0)?"),
    "lgpl-2.0": ("library", r"(?:gnu )?library general public licen[sc]e(?: (?:version |v )2(?: 0)?)?"),
    "lgpl-2.1": ("lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v )2 1"),
    "lgpl-3.0": ("lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v )3(?: 0)?"),
    "agpl-3.0": ("affero", r"(?:gnu )?affero general public licen[sc]e(?: (?:version |v )3(?: 0)?)?"),
    "gfdl-1.1": ("documentation", r"(?:gnu )?free documentation licen[sc]e (?:version |v )1 1"),
    "gfdl-1.2": ("documentation", r"(?:gnu )?free documentation licen[sc]e (?:version |v )1 2"),
    "gfdl-1.3": ("documentation", r"(?:gnu )?free documentation licen[sc]e (?:version |v )1 3"),
    "mpl-1.1": ("mozilla", r"mozilla public licen[sc]e (?:version |v )?1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public licen[sc]e (?:version |v )?2(?: 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public licen[sc]e (?:version |v )?1(?: 0)?"),
    "epl-2.0": ("eclipse", r"eclipse public licen[sc]e (?:version |v )?2(?: 0)?"),
    "cddl-1.0": ("distribution", r"common development and distribution licen[sc]e(?: (?:version |v )?1(?: 0)?)?"),
    "cpl-1.0": ("common", r"common public licen[sc]e(?: (?:version |v )?1(?: 0)?)?"),
    "eupl-1.2": ("european", r"european union public licen[sc]e(?: (?:version |v )?1 2)?"),
    "artistic-1.0": ("artistic", r"artistic licen[sc]e (?:version |v )?1(?: 0)?"),
    "artistic-2.0": ("artistic", r"artistic licen[sc]e (?:version |v )?2(?: 0)?"),
    "bsl-1.0": ("boost", r"boost software licen[sc]e(?: (?:version |v )?1(?: 0)?)?"),
    "busl-1.1": ("business", r"business source licen[sc]e(?: (?:version |v )?1 1)?"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[sc]e"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "python-2.0": ("python", r"python software foundation licen[sc]e(?: (?:version |v )?2(?: 0)?)?"),
    "php-3.01": ("php", r"php licen[sc]e (?:version |v )?3 01"),
    "postgresql": ("postgresql", r"postgresql licen[sc]e"),
    "openssl": ("openssl", r"openssl licen[sc]e"),
    "vim": ("vim", r"vim licen[sc]e"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa (?:open source )?licen[sc]e"),
    "ms-pl": ("microsoft", r"microsoft public licen[sc]e"),
    "ms-rl": ("microsoft", r"microsoft reciprocal licen[sc]e"),
    "ofl-1.1": ("font", r"(?:sil )?open font licen[sc]e(?: (?:version |v )?1 1)?"),
    "odbl-1.0": ("database", r"open (?:data commons open )?database licen[sc]e(?: (?:version |v )?1(?: 0)?)?"),
    "odc-by-1.0": ("commons", r"open data commons attribution licen[sc]e(?: (?:version |v )?1(?: 0)?)?"),
    "pddl-1.0": ("domain", r"public domain dedication and licen[sc]e"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "public-domain": ("domain", r"(?:released into|placed in|dedicated to) the public domain"),
}
# The six Creative Commons licenses: label part, words in the short name, words in the full name.
_COMMONS = [
    ("by", "by", "attribution"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern


def _rule(label: str, priority: int, keyword: str, pattern: str) -> Rule:
    return Rule(label, priority, keyword, re.compile(rf"(?<= ){pattern}(?= )"))


def signature_rules() -> list[Rule]:
    """All rules, highest priority first: stated identifiers, license grants, then bare mentions."""
    rules = []
    for label, (keyword, name) in LICENSES.items():
        rules.append(_rule(label, 3, "spdx", "spdx licen[sc]e identifier " + re.sub(r"[-.]", " ", label) + "(?: only| or later)?"))
        rules.append(_rule(label, 2, keyword, rf"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?{name}"))
        rules.append(_rule(label, 2, keyword, rf"(?:subject|according) to (?:the )?(?:terms of (?:the )?)?{name}"))
        rules.append(_rule(label, 1, keyword, name))
    for part, short, full in _COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            label, number = f"cc-{part}-{version}", version.replace(".", " ")
            rules.append(_rule(label, 3, "spdx", f"spdx licen[sc]e identifier cc {short} {number}"))
            rules.append(_rule(label, 3, "creativecommons", f"creativecommons org licenses {short} {number}"))
            rules.append(_rule(label, 2, "cc", f"licen[sc]ed under (?:a )?cc {short} {number}"))
            rules.append(_rule(label, 1, "cc", f"cc {short} {number}"))
            rules.append(_rule(label, 1, "commons", f"creative commons {full} {number}(?: international| unported| generic)?"))
    return sorted(rules, key=lambda r: -r.priority)


_RULES = signature_rules()
_BY_KEYWORD = {k: [r for r in _RULES if r.keyword == k] for k in {r.keyword for r in _RULES}}
# Words that every notice has at least one of; "mit" or "general" alone also occur in plain text.
_NOTICE = frozenset(("license", "licence", "licensed", "licenced", "unlicense", "wtfpl", "cc", "cc0", "bsd", "0bsd", "spdx", "creativecommons", "domain", "commons", "attribution", "reserved"))
_SPACED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: str) -> list[str]:
    """Letters and digits of the text with A-Z lower-cased; every character outside ASCII is a letter."""
    return text.encode("utf-8", "replace").lower().translate(_SPACED).decode("utf-8").split(" ")


def find_phrases(line: str) -> list[tuple[int, str]]:
    """``(place, label)`` of each of the fixed phrases, in order; overlapping ones too."""
    found = []
    for phrase, label in PHRASES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            found.append((line.count(" ", 0, at), label))
            at = line.find(f" {phrase} ", at + 1)
    return sorted(found)


def find_licenses(line: str, words: frozenset[str]) -> list[tuple[int, int, str, int]]:
    """``(first word, end, label, priority)`` of detections that no other one contains, in order."""
    found = []
    for keyword in _BY_KEYWORD.keys() & words:
        for rule in _BY_KEYWORD[keyword]:
            found += [(m.start(), m.end(), rule.label, rule.priority) for m in rule.pattern.finditer(line)]
    # Longest first: what lies inside an earlier one of at least its priority goes.
    found.sort(key=lambda d: (d[0] - d[1], -d[3], d[2]))
    kept: list[tuple[int, int, str, int]] = []
    for start, end, label, priority in found:
        if not any(a <= start and end <= b and priority <= p for a, b, _, p in kept):
            kept.append((start, end, label, priority))
    return sorted((line.count(" ", 0, a) - 1, line.count(" ", 0, b), label, p) for a, b, label, p in kept)


_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.string())),
        ("phrase_words", pa.list_(pa.int64())),
        ("licenses", pa.list_(pa.string())),
        ("first_words", pa.list_(pa.int64())),
        ("end_words", pa.list_(pa.int64())),
        ("score", pa.float64()),
    ]
)


def _scan(batches):
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
            words = [w for w in words_of(text) if w]
            present = frozenset(words)
            phrases, licenses = [], []
            if not _NOTICE.isdisjoint(present):
                line = f" {' '.join(words)} "
                phrases, licenses = find_phrases(line), find_licenses(line, present)
            doubt = 0.4 if phrases else 1.0
            for *_, priority in licenses:
                doubt *= 0.5**priority
            yield (
                doc_id,
                len(words),
                [label for _, label in phrases],
                [at for at, _ in phrases],
                [label for _, _, label, _ in licenses],
                [a for a, *_ in licenses],
                [b for _, b, *_ in licenses],
                1 - doubt,
            )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with what its text says about licenses.

    ``phrases`` are the labels of the fixed phrases and ``phrase_words`` the words where they
    start; ``licenses`` are the labels found by the signature rules, from ``first_words`` up to
    ``end_words``. ``score`` says how sure it is that there is a notice: 0 without any sign, near 1
    for stated identifiers. Null and empty texts have no words and score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: to_batches(_scan(batches), _FOUND), ddl(_FOUND))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and labels of license notices in every row of the ``documents`` table."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"),
        F.array_max("phrase_words").alias("last_word"),
        joined(F.col("phrases")).alias("base_labels"),
        joined(F.concat("phrases", "licenses")).alias("labels"),
        "score",
    )
