"""Personal data and secrets in documents.

Exact rules find e-mail and IP addresses, card numbers and international phone
numbers.  Beyond these, generous generators propose spans that may overlap:
numbers written like local phone numbers, disguised e-mail addresses, and long
keys or assigned passwords.  Boosted trees judge each proposal by its format and
the words before it, and a threshold for each kind, calibrated on held-out
examples, selects what to redact.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE = KINDS[:4]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
NUMBER = re.compile(r"[0-9][\x20().0-9-]*")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DISGUISED_AT = re.compile(r"[\[(]at[\])]")
ASSIGNED = re.compile(r"[=:]\x20?[\"']?([^\s\"']{6,})")
TOKEN_END = re.compile(r"[\s\"']|$")
#: Longest proposal of an address or number; secrets may have any length.
LONGEST = 200
LAST = float("inf")
#: Beginnings of addresses and encoded files, which are long but harmless.
CARRIED = re.compile(r"://|data:|image/|base64,")
#: Words before a span that speak for a secret, a phone number, or some other number.
HINTS = [re.compile(p, re.IGNORECASE) for p in (
    r"passw|secret|token|key|auth|credential", r"phone|tel|call|fax|mobile|contact",
    r"order|invoice|ref|isbn|version|page|item|date|id\b|no\b")]

#: Made-up examples the trees learn from, and the least precision of a threshold on the held-out half.
EXAMPLES, PRECISION = 8000, 0.99


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the exact rules find."""
    spans, at, end = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and EMAIL_NAME.match(text[start - 1]):
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            spans.append((start, end := found.end(), 0))
        at = text.find("@", max(at + 1, end))
    for number in NUMBER.finditer(text):
        a, b = number.span()
        if b - a < 7:
            continue
        for m in IP.finditer(text, a, b):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((*m.span(), 1))
        for m in CARD.finditer(text, a, b):
            digits = re.sub(r"[\x20-]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), 2))
        if a and text[a - 1] == "+" and (m := PHONE.match(text, a - 1)) and 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def proposals(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything that might be personal; spans may overlap."""
    found, done = set(), 0
    for m in DISGUISED_AT.finditer(text):
        left = re.search(r"[A-Za-z0-9._%+-]+\x20?$", text[max(0, m.start() - 64):m.start()])
        right = re.match(r"\x20?[A-Za-z0-9-]+(\x20?([\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]+)+", text[m.end():m.end() + 128])
        if left and right:
            found.add((m.start() - len(left[0]), m.end() + right.end(), 0))
    for m in ASSIGNED.finditer(text):
        found.add((*m.span(1), 4))
    for m in NUMBER.finditer(text):
        a, b = m.start(), m.start() + len(m[0].rstrip(" (.-"))
        if 9 <= b - a <= 24:
            a -= text[a - 1:a] == "("
            found.add((a, b, 3))
        if m.start() < done:
            continue
        start, done = m.start(), TOKEN_END.search(text, m.start()).start()  # the whole token around a digit
        while start and not TOKEN_END.match(text[start - 1]):
            start -= 1
        if done - start >= 12:
            found.add((start, start + len(text[start:done].rstrip(".,;:!?)")), 4))
            if (cut := max(text.rfind("=", start, done), text.rfind(":", start, done))) >= 0:
                found.add((cut + 1, done, 4))
    return sorted(s for s in found if 6 <= s[1] - s[0] and (s[2] == 4 or s[1] - s[0] <= LONGEST))


def features(text: str, start: int, end: int, kind: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before = text[start:end], text[max(0, start - 24):start]
    n, digits = len(span), sum(c in "0123456789" for c in span)
    letters, upper = sum(c.isalpha() for c in span), sum(c.isupper() for c in span)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    groups = re.findall(r"[0-9]+", span)
    return [kind, n, digits, digits / n, letters / n, upper / max(1, letters), len(set(span)) / n, switches / n,
            n - digits - letters, span.count("-"), span.count("."), span.count(" "), "(" in span, len(groups),
            len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, span.count("/"),
            bool(re.fullmatch(r"[0-9a-f]+", span)), before[-1:] in ("=", ":", '"', "'"), before[-1:].isalnum(),
            text[end:end + 1].isalnum(), bool(CARRIED.search(re.split(r"\s", before)[-1] + span[:40])), *(bool(hint.search(before)) for hint in HINTS)]


def _example(rng: np.random.Generator) -> tuple[str, str, int, bool]:
    """A made-up text before a span, the span, its kind, and whether it is personal."""
    pick = lambda letters, n: "".join(rng.choice(list(letters), n))
    digit, lower = lambda n: pick("0123456789", n), lambda a, b: pick("abcdefghijklmnopqrstuvwxyz", rng.integers(a, b))
    mixed, capital = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    filler = f"{lower(2, 9)} {lower(2, 9)} "
    long = lambda: int(2 ** rng.uniform(6, 11))
    token = lambda: f"eyJ{pick(mixed, rng.integers(17, 60))}.eyJ{pick(mixed + '-_', long())}.{pick(mixed + '-_', rng.integers(43, 343))}"
    choices = [
        lambda: (rng.choice(["password=", "passwd: ", "secret=", "pwd="]), pick(mixed, rng.integers(8, 24)), 4, True),
        lambda: (rng.choice(['token = "', "token=", 'api_key: "', 'auth="']), pick("0123456789abcdef", rng.integers(24, 48)), 4, True),
        lambda: ("", "AKIA" + pick(capital, 16), 4, True),
        lambda: (rng.choice(["", "key "]), pick(mixed, rng.integers(28, 48)), 4, True),
        lambda: (rng.choice(["", "call ", "tel ", "phone "]), f"({digit(3)}) {digit(3)}-{digit(4)}", 3, True),
        lambda: (rng.choice(["", "mobile ", "fax "]), f"{digit(3)}-{digit(3)}-{digit(4)}", 3, True),
        lambda: (rng.choice(["tel ", "phone ", "call "]), f"0{digit(2)} {digit(4)} {digit(4)}", 3, True),
        lambda: (rng.choice(["token=", "Authorization: Bearer ", 'access_token: "', "", "jwt "]), token(), 4, True),
        lambda: (rng.choice(["secret=", "private_key: ", 'key = "', "token=", "auth: "]), pick(mixed + "+/", long()), 4, True),
        lambda: (f"https://{lower(2, 9)}.com/?{rng.choice(['token', 'key', 'auth'])}=", token(), 4, True),
        lambda: ("", f"{lower(3, 9)} [at] {lower(3, 9)}.com", 0, True),
        lambda: ("", f"{lower(3, 9)}(at){lower(3, 9)} [dot] org", 0, True),
        lambda: (rng.choice(["", "date "]), f"20{digit(2)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}", 3, False),
        lambda: (rng.choice(["", "order ", "invoice no "]), digit(rng.integers(9, 17)), 3, False),
        lambda: (rng.choice(["", "order ", "ref "]), digit(rng.integers(12, 20)), 4, False),
        lambda: ("isbn ", f"978-{digit(1)}-{digit(4)}-{digit(4)}-{digit(1)}", 3, False),
        lambda: ("", f"{digit(1)}.{digit(2)} {digit(1)}.{digit(2)} {digit(2)}", 3, False),
        lambda: ("", f"{digit(3)}.{digit(3)}.{digit(3)}.{digit(3)}", int(rng.choice([3, 4])), False),
        lambda: ("", f"{lower(4, 12)}-{lower(4, 12)}-{digit(rng.integers(1, 5))}", 4, False),
        lambda: ("", f"{lower(5, 12)}/{lower(4, 9)}/{digit(rng.integers(1, 5))}.html", 4, False),
        lambda: ("", f"{lower(8, 20)}{digit(rng.integers(1, 3))}", 4, False),
        lambda: (rng.choice([": ", "= ", "said: "]), lower(6, 14), 4, False),
        lambda: (": ", f"//www.{lower(4, 9)}.com/{lower(3, 9)}", 4, False),
        lambda: (rng.choice(["", "src=", 'src="', "url("]), f"data:image/png;base64,{pick(mixed + '+/', long())}", 4, False),
        lambda: (rng.choice(["src=data:", 'src="data:', "url(data:"]), f"image/png;base64,{pick(mixed + '+/', long())}", 4, False),
        lambda: (rng.choice(["", "see ", "href=", 'href="']), f"https://www.{lower(4, 9)}.com/" + "/".join(
            lower(3, 12) + digit(rng.integers(0, 4)) for _ in range(long() // 9)), 4, False),
        lambda: (rng.choice(["href=https:", "see https:", 'url="http:']), f"//{lower(4, 9)}.com/{lower(3, 9)}?" + "&".join(
            f"{lower(2, 8)}={lower(2, 8)}{digit(rng.integers(0, 4))}" for _ in range(long() // 12)), 4, False),
        lambda: (rng.choice(["", ": "]), "".join(map(chr, rng.integers(0x4E00, 0x9000, long() // 2))) + digit(rng.integers(1, 5))
                 + "".join(map(chr, rng.integers(0x3041, 0x3097, long() // 2))), 4, False),  # scripts without spaces
        lambda: (rng.choice(["", ": "]), ",".join(lower(2, 9) + digit(rng.integers(0, 4)) for _ in range(long() // 7)), 4, False),
        lambda: ("", f"{digit(2)}:{digit(2)}:{digit(2)}.{digit(6)}", 4, False),
        lambda: ("", f"{lower(3, 8)}.{digit(2)}@{lower(3, 8)}.example.com", 4, False),
    ]
    before, span, kind, personal = choices[rng.integers(len(choices))]()
    return filler + str(before), span, kind, personal


class Redactor:
    """Trees and thresholds fitted to a fixed number of made-up examples."""

    def __init__(self, examples: int = EXAMPLES, precision: float = PRECISION, seed: int = 7):
        rng = np.random.default_rng(seed)
        rows = [_example(rng) for _ in range(examples)]
        x = np.array([features(f"{a}{b} ", len(a), len(a) + len(b), kind) for a, b, kind, _ in rows], float)
        y, half = np.array([personal for *_, personal in rows]), examples // 2
        self.trees = BoostedTrees().fit(x[:half], y[:half])
        found, true, kinds = self.trees.probability(x[half:]), y[half:], x[half:, 0]
        self.thresholds = np.full(len(KINDS), 2.0)
        for kind in np.unique(kinds).astype(int):
            p, t = found[kinds == kind], true[kinds == kind]
            order = np.argsort(-p)
            right = np.cumsum(t[order]) / np.arange(1, len(p) + 1) >= precision
            if right.any():
                self.thresholds[kind] = max(0.5, p[order][np.flatnonzero(right)[-1]])

    def spans(self, text: str) -> tuple[list, list]:
        """The exact spans, and all spans: with them the likeliest proposals that overlap no other."""
        base = base_spans(text)
        proposed = proposals(text)
        taken, ends = list(base), sorted((b, a) for a, b, _ in base)
        if proposed:
            p = self.trees.probability(np.array([features(text, *s) for s in proposed], float))
            for i in np.argsort(-p, kind="stable"):
                a, b, kind = proposed[i]
                at = bisect.bisect_right(ends, (a, LAST))  # the first span that ends after this one begins
                if p[i] >= self.thresholds[kind] and (at == len(ends) or b <= min(e[1] for e in ends[at:at + 4])):
                    taken.append(proposed[i])
                    bisect.insort(ends, (b, a))
        return base, sorted(taken, key=lambda s: (s[0], s[2]))


def personal_spans(docs: DataFrame, redactor: Redactor | None = None) -> DataFrame:
    """``(doc_id, base, spans)``: what each text holds, as arrays of (kind, start, end) in code points.

    ``base`` has what the exact rules find and ``spans`` the selected proposals too.
    Each input row gives one row; a null text holds nothing.
    """
    redactor = redactor or Redactor()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [{"kind": KINDS[kind], "start": a, "end": b} for a, b, kind in spans]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [redactor.spans(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "base": pa.array([named(base) for base, _ in found], span),
                                   "spans": pa.array([named(spans) for _, spans in found], span)})

    fields = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, base {fields}, spans {fields}")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts by kind, and the spans as text."""
    found = personal_spans(read_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


ship_by_value(__name__)
