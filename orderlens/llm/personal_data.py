"""Personal data in texts: strict patterns, and a model for what they miss.

Four patterns with checks find emails, IP addresses, payment cards and phone
numbers.  Beside them, generators propose every stretch that might be personal
data, overlaps included: runs of grouped digits, and addresses spelled with
``(at)``.  Gradient-boosted trees judge a proposal by its format and the words
before it.  They learn from the corpus itself.  Examples are phone numbers that
the strict pattern confirms, with and without their country code, and confirmed
emails spelled with ``(at)``.  Counter-examples are digits inside words and
codes, plain numbers and dates, and ``(at)`` without a domain.  All other
proposals have no label: they neither train nor calibrate, and the trees decide
on them.  The trees never see the plus sign, so they also accept the same kind
of string without it.  The threshold is the lowest one that reaches the wanted
precision on labelled rows kept out of training.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.spans import Span, in_order
from orderlens.llm.tables import free_name, staged

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "likely")

PRECISION = 0.98

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digit runs are taken whole: no match can begin inside one.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_GROUPED = re.compile(r"\(?[0-9][0-9\x20().-]{5,38}[0-9]")
_SPELLED = re.compile(r"[A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9.-]{1,64}")
_CODE_BEFORE = re.compile(r"\w\Z|[^\W\d_]-\Z")
_CODE_AFTER = re.compile(r"\w|-[^\W\d_]")
_DATE = re.compile(
    r"(?:[12][0-9]{3}([-. ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-. ])[0-9]{1,2}\2[12][0-9]{3})(?: [0-9]{1,2})?"
)
_NUMBER = re.compile(r"[0-9]{1,9}|[0-9]+\.[0-9]+")
_DOMAIN_PART = re.compile(r"[A-Za-z0-9]\.[A-Za-z]{2}")
_DOT_AFTER = re.compile(r" ?[(\[]?dot\b", re.IGNORECASE)
_COUNTRY_CODE = re.compile(r"[0-9]{1,3}[\x20.-]+(?=[(0-9])")
_HINTS = ("mail", "phone", "tel", "call", "card", "contact", "fax", "visa")


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Each @ with the longest run of address characters before it."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def strict_spans(text: str) -> list[Span]:
    """What the four patterns find, by start and kind."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return in_order(found, STRICT_KINDS)


def _format(body: str, before: str) -> list[float]:
    """Format and context of a proposal."""
    before = before[-24:].lower()
    groups = re.findall(r"[0-9]+", body)
    sizes = [len(g) for g in groups] or [0]
    return [float(x) for x in (
        len(body), sum(sizes), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        body.count("("), body.count("-"), body.count("."), body.count(" "),
        any(hint in before for hint in _HINTS), "at" in body,
    )]


def _is_other(text: str, start: int, end: int) -> bool:
    """Whether an unconfirmed proposal is surely no personal data."""
    body = text[start:end]
    if "at" in body:
        return not _DOMAIN_PART.search(re.split(r"[(\[]at[)\]]", body)[-1]) and not _DOT_AFTER.match(text, end)
    if _CODE_BEFORE.search(text[max(0, start - 2):start]) or _CODE_AFTER.match(text, end):
        return True
    digits = sum(map(str.isdigit, body))
    # A single run as long as a card number has failed its check digit.
    return digits < 7 or bool(_NUMBER.fullmatch(body) or _DATE.fullmatch(body)) or body.isdigit() and digits >= 14


def _spelled(email: str, way: int) -> str:
    return email.replace("@", ("(at)", " (at) ", "[at]", " [at] ")[way % 4])


def proposals(text: str, strict: list[Span]) -> list[tuple[int, int, float | None, list[float]]]:
    """Start, end, label and format: 1 for examples, 0 for counter-examples,
    none for what the trees have to judge."""
    found = []
    for pattern in (_GROUPED, _SPELLED) if "at)" in text or "at]" in text else (_GROUPED,):
        for m in pattern.finditer(text):
            a, b = m.span()
            if not any(a < end and start < b for _, start, end in strict):
                label = 0.0 if _is_other(text, a, b) else None
                found.append((a, b, label, _format(m[0], text[max(0, a - 24):a])))
    for kind, a, b in strict:
        before = text[max(0, a - 24):a]
        if kind == "phone":
            found.append((a + 1, b, 1.0, _format(text[a + 1:b], before)))
            if code := _COUNTRY_CODE.match(text, a + 1, b):
                found.append((code.end(), b, 1.0, _format(text[code.end():b], before)))
        elif kind == "email":
            found.append((a, b, 1.0, _format(_spelled(text[a:b], a), before)))
    return found


def _scan(text: Column) -> Column:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    proposal = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.float64()),
                          ("format", pa.list_(pa.float64()))])
    found = pa.struct([("strict", pa.list_(span)), ("proposals", pa.list_(proposal))])

    @F.arrow_udf(
        "struct<strict: array<struct<kind: string, start: int, end: int>>, "
        "proposals: array<struct<start: int, end: int, label: double, format: array<double>>>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            strict = strict_spans(text or "")
            rows.append({
                "strict": [{"kind": k, "start": a, "end": b} for k, a, b in strict],
                "proposals": [
                    {"start": a, "end": b, "label": y, "format": x} for a, b, y, x in proposals(text or "", strict)
                ],
            })
        return pa.array(rows, found)

    return scan(text)


def _usual_examples() -> list[tuple[float, float, bool, list[float]]]:
    """Label, weight, whether held out of training, and format of invented
    strings in usual spellings.  They let the trees judge small corpora, and
    weigh little in large ones."""
    made = []
    for k in range(80):
        area, last, wide = 201 + 7 * k, 1000 + 97 * k, 10**15 + 7_919_000_000_017 * k
        likely = (
            f"({area}) 555-{last}", f"{area}-555-{last}", f"{area} 555 {last}", f"{area}.555.{last}",
            f"1 ({area}) 555-{last}", f"44 20 7946 {last}", _spelled(f"name.{k}@mail{k % 9}.example.com", k),
            _spelled(f"name{'s' * (k % 7)}@example.org", k),
        )
        other = (
            str(wide), str(wide)[:7 + k % 9], f"{last}{area}.{area}", f"20{10 + k % 20}-{1 + k % 12:02}-{1 + k % 28:02}",
            f"{k} {k + 1} {k + 2}", f"{1 + k % 28}.{1 + k % 12}.20{10 + k % 20}", _spelled("meet@noon", k), f"{area}-{area + 9}",
        )
        before = "call " if k % 5 == 0 else ""
        for label, bodies in ((1.0, likely), (0.0, other)):
            made += [(label, 1.0, k % 4 == 0, _format(body, before)) for body in bodies]
    return made


def _threshold(judged: DataFrame, precision: float) -> float:
    """The lowest probability from which the wanted precision holds on rows
    that did not train; above one if none does."""
    right = total = 0
    best = 2.0
    for row in judged.groupBy(F.round("p", 2).alias("p")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")
    ).orderBy(F.desc("p")).collect():
        right, total = right + row.right, total + row.n
        if right >= precision * total:
            best = row.p - 0.005
    return best


def _examples(proposed: DataFrame) -> DataFrame:
    """All labelled proposals and the usual examples.  Proposals that look the
    same to the trees are one row, weighted by their number, so the table grows
    with the variety of formats and not with the corpus."""
    columns = "label double, weight double, held boolean, format array<double>"
    usual = proposed.sparkSession.createDataFrame(_usual_examples(), columns)
    traits = [F.get("format", F.lit(k)).alias(f"x{k}") for k in range(len(_format("", "")))]
    counted = proposed.filter("label IS NOT NULL").groupBy(
        "label", (F.pmod(F.xxhash64("row"), F.lit(4)) == 0).alias("held"), *traits
    ).agg(F.count(F.lit(1)).cast("double").alias("weight")).select(
        "label", "weight", "held", F.array(*[f"x{k}" for k in range(len(traits))]).alias("format"))
    return staged(usual.unionByName(counted), "proposal-examples")


def _accepted(proposed: DataFrame, precision: float) -> DataFrame:
    """The proposals without a label that the trees accept."""
    examples = _examples(proposed)
    trees = GBTClassifier(labelCol="label", featuresCol="x", weightCol="weight", maxIter=12, maxDepth=4, seed=5)
    model = trees.fit(examples.filter("NOT held").select("label", "weight", array_to_vector("format").alias("x")))

    def judged(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows.withColumn("x", array_to_vector("format")))
        return scored.withColumn("p", vector_to_array("probability")[1])

    threshold = _threshold(judged(examples.filter("held")), precision)
    return judged(proposed.filter("label IS NULL")).filter(F.col("p") >= threshold).select("row", "start", "end")


def find_personal_data(
    docs: DataFrame, text_column: str = "text", precision: float = PRECISION,
) -> DataFrame:
    """Every row without its text but with a struct column ``personal``:
    ``strict`` and ``spans``, lists of ``kind``, ``start`` and ``end`` by start
    and kind.  ``spans`` adds what the trees accept, as kind ``likely``.

    A null text counts as empty.  An existing column ``personal`` keeps its
    name, and the new one has an underscore in front.
    """
    into, row = free_name(docs, "personal"), free_name(docs, "row")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    found = staged(
        docs.select(*others, F.monotonically_increasing_id().alias(row), _scan(F.col(f"`{text_column}`")).alias(into)),
        "personal-data",
    )
    proposed = found.select(F.col(row).alias("row"), F.explode(f"{into}.proposals").alias("q")).select("row", "q.*")
    accepted = _accepted(proposed, precision)
    strict = F.col(f"{into}.strict")
    more_row, more_spans = free_name(found, "more_row"), free_name(found, "more")
    more = accepted.groupBy(F.col("row").alias(more_row)).agg(
        F.collect_list(F.struct(F.lit("likely").alias("kind"), "start", "end")).alias(more_spans)
    )
    order = " ".join(f"WHEN '{kind}' THEN {k}" for k, kind in enumerate(KINDS))
    spans = f"""transform(
        array_sort(transform(concat({into}.strict, coalesce({more_spans}, array())),
            s -> named_struct('start', s.start, 'k', CASE s.kind {order} END, 'end', s.end, 'kind', s.kind))),
        s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end))"""
    return found.join(more, F.col(row) == F.col(more_row), "left").select(
        *others, F.struct(strict.alias("strict"), F.expr(spans).alias("spans")).alias(into)
    )
