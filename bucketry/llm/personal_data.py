"""Personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns find addresses, numbers that pass their checks and so on; what they find always
stays. Looser generators propose further spans, overlapping ones too: phone numbers without a
country code, card numbers with odd separators, addresses that spell out "at" and "dot". Gradient
boosted trees judge those from their format and the text around them. The trees learn from the
corpus itself: strict spans, also rewritten into the looser forms, are the examples, and
look-alikes that no check accepts are the counter-examples. A span is added only above a
threshold calibrated on candidates that the trees have not seen.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, texts, to_batches
from bucketry.session import freeze
from bucketry.sources.estate import read_table

KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 20_000
PRECISION = 0.98

# The parts of an address around its "@"; the first is matched in the reversed text.
_MAILBOX, _DOMAIN = re.compile("[A-Za-z0-9._%+-]*"), re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Numbers are only tried from their first digit on, so that a long one is read once.
_STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|\(at\)|\[at\]| at ) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]+)+"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,4}(?:[.,] ?[0-9]{1,4}){3}(?![\w.]*\w)"),
    "card": re.compile(r"(?<!\w)[0-9]{4}(?:[ ./_-]{0,3}[0-9]{2,6}){2,4}(?!\w)"),
    "phone": re.compile(r"(?<!\w)(?:\+|00)?\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,4}\)?){1,4}(?!\w)"),
}
# Words before a span that speak for one of the kinds.
_CONTEXT = re.compile(r"(?i)\b(?:e-?mail|mail|contact|ip|host|address|card|visa|credit|account|phone|tel|call|mobile|fax)\b")
_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = "".join(_DIGIT.findall(found))
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _addresses(text: str):
    """Start and end of every mail address, leftmost first, found from its "@" outwards."""
    turned, end, at = text[::-1], 0, text.find("@")
    while at >= 0:
        back = len(text) - at
        start = at + back - _MAILBOX.match(turned, back, len(text) - end).end()
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of what the strict patterns find, in order."""
    found = [(start, KINDS.index("email"), end) for start, end in _addresses(text)] if "@" in text else []
    digits = _DIGIT.search(text) is not None
    for number, kind in enumerate(KINDS):
        if kind in _STRICT and digits and (kind != "phone" or "+" in text):
            found += [(m.start(), number, m.end()) for m in _STRICT[kind].finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def features(kind: str, found: str, before: str, after: str) -> list[float]:
    """Format and context of a candidate as numbers."""
    digits = "".join(_DIGIT.findall(found))
    groups = re.findall("[0-9]+", found)
    return [
        float(KINDS.index(kind)),
        float(len(found)),
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(len(set(digits))),
        float(found[0] in "+("),
        float(sum(c in ".,/_" for c in found)),
        float(sum(c in " -()" for c in found)),
        float(len(digits) > 1 and passes_luhn(digits)),
        float(len(groups) == 4 and all(len(g) < 4 and int(g) <= 255 for g in groups)),
        float("@" in found or " at " in found or "at)" in found or "at]" in found),
        float(len(re.split(r"\W+", found)[-1])),
        float(_CONTEXT.search(before) is not None),
        float(before[-1:].isalnum() or after[:1].isalnum()),
        float(before[-1:] in "=\"'#$%&*" and before != ""),
    ]


def _rewritten(kind: str, found: str) -> str:
    """A strict span in the looser form that its kind also takes."""
    if kind == "email":
        return found.replace("@", " at ").replace(".", " dot ")
    if kind == "phone":
        return re.sub(r"^\+[0-9]{1,3}[ .-]*", "", found) or found
    if kind == "card" and found.isdigit():
        return ".".join(found[k : k + 4] for k in range(0, len(found), 4))
    return found.replace(".", ", ")


def _refuted(kind: str, found: str) -> bool:
    """Whether a check speaks clearly against a candidate."""
    digits = "".join(_DIGIT.findall(found))
    if kind == "ip":
        return any(int(g) > 255 for g in re.findall("[0-9]+", found))
    if kind == "card":
        return not 13 <= len(digits) <= 19 or not passes_luhn(digits)
    return kind == "phone" and not 9 <= len(digits) <= 15


_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("strict", pa.list_(pa.int64())),
        ("candidates", pa.list_(pa.int64())),
        ("features", pa.list_(pa.list_(pa.float64()))),
        ("label", pa.list_(pa.float64())),
    ]
)


def _propose(batches):
    """Per document: strict spans and candidates, flattened as start, kind number, end; labels 1, 0 or -1 for unknown."""
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
            strict = strict_spans(text)
            around = lambda a, b: (text[max(0, a - 30) : a], text[b : b + 5])
            spans, rows, labels = [], [], []
            starts, reach = [s for s, _, _ in strict], list(accumulate((e for _, _, e in strict), max))
            for start, kind, end in strict:
                for form in (text[start:end], _rewritten(KINDS[kind], text[start:end])):
                    spans.append((start, kind, end))
                    rows.append(features(KINDS[kind], form, *around(start, end)))
                    labels.append(1.0)
            for number, kind in enumerate(KINDS):
                if kind != "email" and not _DIGIT.search(text) or kind == "email" and not re.search(r"@|[(\[ ]at[)\] ]", text):
                    continue
                for m in _LOOSE[kind].finditer(text):
                    earlier = bisect_left(starts, m.end())
                    if not earlier or reach[earlier - 1] <= m.start():
                        spans.append((m.start(), number, m.end()))
                        rows.append(features(kind, m[0], *around(m.start(), m.end())))
                        labels.append(0.0 if _refuted(kind, m[0]) else -1.0)
            yield doc_id, [v for s in strict for v in s], [v for s in spans for v in s], rows, labels


def _judge(candidates: DataFrame) -> DataFrame | None:
    """The open candidates that the boosted trees accept; None if there is nothing to learn from.

    At most about ``MAX_EXAMPLES`` labelled candidates are learned from, taken by a hash; all others
    calibrate the thresholds.
    """
    known = candidates.where("label >= 0").withColumn("order", F.pmod(F.xxhash64("doc_id", "start", "end", "label"), F.lit(1 << 20)))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < 20:
        return None
    # A quarter at least is left for calibration.
    learned = F.col("order") < int(min(0.75, MAX_EXAMPLES / sum(counts.values())) * (1 << 20))
    examples = freeze(known.where(learned).select("label", "vector"), "examples")
    trees = GBTClassifier(labelCol="label", featuresCol="vector", maxIter=12, maxDepth=3, seed=5)
    model = trees.fit(examples.repartition(4))
    probability = F.element_at(vector_to_array("probability"), 2).alias("probability")
    unseen = model.transform(known.where(~learned)).select("kind", "label", probability)
    # Calibration: per kind, the lowest twentieth from which on the unseen candidates are right often enough.
    step = F.floor(F.col("probability") * 20)
    table = unseen.groupBy("kind", step.alias("step")).agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    limits = {}
    for kind in range(len(KINDS)):
        for at in range(19, 9, -1):
            above = [r for r in table if r["kind"] == kind and r["step"] >= at]
            total = sum(r["all"] for r in above)
            if total and sum(r["right"] for r in above) < PRECISION * total:
                break
            if total >= 10:
                limits[kind] = at / 20
    if not limits:
        return None
    limit = F.element_at(F.create_map(*[F.lit(v) for pair in limits.items() for v in pair]), F.col("kind").cast("int"))
    return model.transform(candidates.where("label < 0")).select("doc_id", "start", "kind", "end", probability).where(F.col("probability") >= limit)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, strict, added`` for every document: arrays of ``start, kind, end`` in order.

    Positions count characters from 0, ``end`` excluded; ``kind`` is a place in ``KINDS``.
    ``strict`` holds what the strict patterns find, leftmost and not overlapping within a kind;
    ``added`` what the trees accept besides, never overlapping a strict span. Null and empty texts
    have neither. Where the corpus holds fewer than 20 examples or counter-examples, nothing is added. Rows without a ``doc_id`` get strict spans only; repeated rows share theirs.
    """
    found = freeze(docs.select("doc_id", "text").mapInArrow(lambda b: to_batches(_propose(b), _FOUND), ddl(_FOUND)), "spans")
    triple = lambda name: F.expr(
        f"transform(sequence(1, size({name}), 3), k -> struct({name}[k - 1] as start, {name}[k] as kind, {name}[k + 1] as end))"
    )
    spans = lambda name: F.when(F.size(name) > 0, triple(name)).otherwise(F.expr("cast(array() as array<struct<start:bigint,kind:bigint,end:bigint>>)"))
    candidates = (
        found.where(F.size("label") > 0)
        .select("doc_id", F.explode(F.arrays_zip(triple("candidates").alias("span"), "features", "label")).alias("c"))
        .select("doc_id", "c.span.*", array_to_vector("c.features").alias("vector"), "c.label")
    )
    accepted = _judge(candidates)
    strict = found.select("doc_id", spans("strict").alias("strict"))
    if accepted is None:
        return strict.withColumn("added", F.expr("slice(strict, 1, 0)"))
    added = accepted.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
    return strict.join(added, "doc_id", "left").withColumn("added", F.coalesce("added", F.expr("slice(strict, 1, 0)")))


def redact(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with every found span replaced by its kind in brackets."""

    def rows(batches):
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for doc_id, text, of in zip(batch.column("doc_id").to_pylist(), texts(batch), spans, strict=True):
                parts, at = [], 0
                for span in of or ():
                    if span["end"] > at:
                        parts += [text[at : max(at, span["start"])], f"[{KINDS[span['kind']]}]"]
                        at = span["end"]
                yield doc_id, "".join(parts) + text[at:]

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    found = find_personal_data(docs).select("doc_id", F.array_sort(F.concat("strict", "added")).alias("spans")).dropDuplicates(["doc_id"])
    joined = docs.select("doc_id", "text").join(found, "doc_id", "left")
    return joined.mapInArrow(lambda batches: to_batches(rows(batches), schema), ddl(schema))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every row of the ``documents`` table."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    stated = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"].cast("int") + 1), s["start"], s["end"])), ","
    )
    count = lambda n: F.size(F.filter("strict", lambda s: s["kind"] == n)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)],
        F.sha2(stated("strict").cast("binary"), 256).alias("base_sha256"),
        stated(F.array_sort(F.concat("strict", "added"))).alias("spans"),
    )
