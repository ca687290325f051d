"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A semi-Markov conditional random field
then reads every stretch of digits or around an ``@`` as a row of pieces, scores each run of up
to :data:`LONGEST` pieces as a whole for each type of data, and chooses boundaries and types
together by dynamic programming. What it finds beside the patterns' places is added. The field
learns from the patterns' finds in a bounded sample of the documents at hand, and from the same
finds written in ways that the patterns do not know: without a country's number, or with other signs
between the digits.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables

KINDS = ("email", "ip", "card", "phone")
LONGEST = 15
LEARN_DOCS = 20_000
LEARN_SHAPES = 300
LEARN_ROUNDS = 40
LEARN_LENGTH = 80  # of stretches to learn from, in characters
MIN_SCORE = 2.0

# Made-up examples from reserved ranges, and numbers that say nothing about a person. They make
# sure that the field has seen each kind, whatever the documents hold.
EXAMPLES = """+1 (555) 555-0199|+44 20 7946 0958|+49 30 23125 000|+1-555-555-0123|ann.lee@mail.example.org|192.0.2.17
4111 1111 1111 1111|4111-1111-1111-1111|4111111111111111
2024-03-05|05.03.2024|2024-03-05 12|05-03-2024 17.30|1 234 567 890|1.234.567.890|12 345 678|1234567890|10023456|100-2345678
20240305-0017|12-34567-890|2.10.3-17 2024|000123456789|1234 5678 9012 3456|978-3-16-148410-0|3.14159265|1999-2004|100 200 300 400"""

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"[+(]?[0-9][0-9 ().+-]*[0-9]")
# What ends a stretch around an @, and how far it reaches: longer addresses do not exist.
EDGE = frozenset(' \t\n\r\v\f\xa0@,;:<>"')
BEFORE_AT, AFTER_AT = 64, 255
DATE = re.compile(r"(?:(?:19|20)\d\d([-./])[01]?\d\1[0-3]?\d|[0-3]?\d([-./])[0-3]?\d\2(?:19|20)\d\d)(?!\d)")
PIECE = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
DIGITS = re.compile(r"[0-9]")
DIGITS_RUN = re.compile(r"[0-9]+")

Weights = list[dict[str, float]]


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def below_256(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the patterns' finds, by kind and start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(last, at + 1))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(below_256, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m[0])) <= 15]
    return found


def features(span: str, before: str, after: str) -> list[str]:
    """What a candidate looks like as a whole; ``before`` and ``after`` are its neighbours."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    n = len(digits)
    if "@" in span:
        return ["any", "mail" if DOMAIN.fullmatch(span, span.index("@")) and span[0] != "@" else "at"]
    found = ["any", "digits:" + ("0-7" if n < 8 else "8-15" if n < 16 else "16-19" if n < 20 else "20-")]
    if re.search(r"[^\W\d_]", span):
        found.append("letters")
    if len(groups) == 4 and span.count(".") == 3:
        found.append("quad" if all(map(below_256, groups)) else "not quad")
    if 16 <= n <= 19:
        found.append("luhn" if luhn(digits) else "not luhn")
    found.append("starts:" + ("00" if digits.startswith("00") and span[0] == "0" else span[0] if span[0] in "+(0" else "1-9"))
    found.append("layout:" + ",".join(str(len(g)) for g in groups) if len(groups) < 6 else "many groups")
    if len(groups) == 1 and span[0] != "+":
        found.append("one group")
    if DATE.search(span):
        found.append("date")
    if before.isalnum() or before in "+-." and before:
        found.append("cut before")
    if after.isalnum():
        found.append("cut after")
    return found


class Lattice:
    """The candidates of a stretch: runs of pieces that begin and end with a digit or letter, and hold
    one ``@``, or four numbers with signs between them, or 7 to 19 digits in groups of about two or more."""

    def __init__(self, stretch: str):
        cuts = [m.start() for m in PIECE.finditer(stretch)] + [len(stretch)]
        self.cuts, self.size = cuts, len(cuts) - 1
        self.ending: list[list[tuple[int, list[str]]]] = [[] for _ in cuts]
        digits, groups, ats = [0], [0], [0]  # up to each cut
        for start, end in zip(cuts, cuts[1:]):
            number = stretch[start] in "0123456789"
            digits.append(digits[-1] + (end - start if number else 0))
            groups.append(groups[-1] + number)
            ats.append(ats[-1] + (stretch[start] == "@"))
        for i in range(self.size):
            if stretch[cuts[i]].isalnum() or stretch[cuts[i]] in "+(":
                for j in range(i + 1, min(i + LONGEST, self.size) + 1):
                    n = digits[j] - digits[i]
                    if n > 19 or ats[j] - ats[i] > 1:
                        break
                    if stretch[cuts[j] - 1].isalnum() and cuts[j] - cuts[i] > 5 and (
                        ats[j] > ats[i] or j - i == 7 or n > 6 and n + 1 >= 2 * (groups[j] - groups[i])
                    ):
                        span = stretch[cuts[i] : cuts[j]]
                        before, after = stretch[cuts[i] - 1 : cuts[i]] if i else "", stretch[cuts[j] : cuts[j] + 1]
                        self.ending[j].append((i, features(span, before, after)))

    def best(self, weights: Weights, free: Callable[[int, int], bool] = lambda start, end: True) -> list[tuple[int, int, int, float]]:
        """(kind number, start, end, score) of the best choice of candidates that are ``free``."""
        score, choice = [0.0] * (self.size + 1), [None] * (self.size + 1)
        for j in range(1, self.size + 1):
            score[j] = score[j - 1]
            for i, found in self.ending[j]:
                for kind, own in enumerate(weights) if free(self.cuts[i], self.cuts[j]) else ():
                    value = sum(own.get(f, 0.0) for f in found)
                    if score[i] + value > score[j]:
                        score[j], choice[j] = score[i] + value, (kind, i, value)
        out, j = [], self.size
        while j > 0:
            if choice[j] is None:
                j -= 1
            else:
                kind, i, value = choice[j]
                out.append((kind, self.cuts[i], self.cuts[j], value))
                j = i
        return out[::-1]

    def expected(self, weights: Weights) -> Iterator[tuple[int, list[str], int, int, float]]:
        """(kind number, features, start, end, probability) of every candidate."""
        add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
        values = [[(i, f, [sum(own.get(x, 0.0) for x in f) for own in weights]) for i, f in ending] for ending in self.ending]
        ahead, behind = [0.0] * (self.size + 1), [0.0] * (self.size + 1)
        for j in range(1, self.size + 1):
            ahead[j] = ahead[j - 1]
            for i, _, scores in values[j]:
                for value in scores:
                    ahead[j] = add(ahead[j], ahead[i] + value)
        behind[:-1] = [float("-inf")] * self.size
        for j in range(self.size, 0, -1):
            behind[j - 1] = add(behind[j - 1], behind[j])
            for i, _, scores in values[j]:
                for value in scores:
                    behind[i] = add(behind[i], behind[j] + value)
        for j, ending in enumerate(values):
            for i, found, scores in ending:
                for kind, value in enumerate(scores):
                    yield kind, found, self.cuts[i], self.cuts[j], exp(ahead[i] + value + behind[j] - ahead[-1])


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of what may hold personal data: the surroundings of an ``@``, or some digits."""
    at, last = text.find("@"), 0
    while at >= 0:
        start, end = at, at + 1
        while start > max(last, at - BEFORE_AT) and text[start - 1] not in EDGE:
            start -= 1
        while end < min(len(text), at + AFTER_AT) and text[end] not in EDGE:
            end += 1
        if start < at and end > at + 1:
            yield start, text[start:end]
        at, last = text.find("@", end), end
    for m in NUMBERS.finditer(text):
        if len(DIGITS.findall(m[0])) >= 7 or m[0].count(".") == 3:
            yield m.start(), m[0]


def other_ways(kind: int, found: str) -> list[str]:
    """The same card or phone number as others write it."""
    if KINDS[kind] == "card":
        groups = [g for g in re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", found))]
        return [".".join(groups), "/".join(groups)]
    if KINDS[kind] != "phone" or found[0] != "+":
        return []
    country = DIGITS_RUN.match(found, 1)
    home = found[country.end() :].lstrip(" .-")
    ways = ["00" + found[1:]]
    if len(DIGITS.findall(home)) >= 7 and not home.isdigit():
        ways += [home, re.sub("[ -]+", ".", home)] if home[0] == "(" else ["0" + home, "(0" + re.sub("[ .-]+", ") ", home, count=1)]
        if len(re.findall("[0-9]+", home)) == 3:
            ways.append("-".join(re.findall("[0-9]+", home)))
    return ways


def lessons(text: str) -> Iterator[tuple[str, set[tuple[int, int, int]]]]:
    """``text`` with the places of its personal data, and again with each of them written in other ways."""
    truth = pattern_spans(text)
    yield text, set(truth)
    for kind, start, end in truth:
        for way in other_ways(kind, text[start:end]):
            longer = len(way) - (end - start)
            moved = {(k, a + longer * (a >= end), b + longer * (b >= end)) for k, a, b in truth if b <= start or a >= end}
            yield text[:start] + way + text[end:], moved | {(kind, start, start + len(way))}


def shape_of(text: str) -> str:
    return re.sub("[a-z]+", "a", re.sub("[0-9]", "9", text.lower()))


def fit(examples: list[tuple[str, int]], rounds: int = LEARN_ROUNDS) -> Weights:
    """Weights of the features for each kind, by ascent on the likelihood of the :func:`lessons`.

    ``examples`` are stretches with the number of times that their like occurs. One in which the
    patterns find nothing teaches nothing if a number written in another way looks the same.
    """
    weights: Weights = [{} for _ in KINDS]
    squares: Weights = [{} for _ in KINDS]
    taught = [(lesson, truth, n) for text, n in examples for lesson, truth in lessons(text)]
    known = {shape_of(lesson) for lesson, truth, _ in taught if truth}
    data = [(Lattice(lesson), truth, log(1 + n)) for lesson, truth, n in taught if truth or shape_of(lesson) not in known]
    for _ in range(rounds):
        slopes: Weights = [{name: -0.01 * w for name, w in own.items()} for own in weights]
        for lattice, truth, n in data:
            for kind, found, start, end, probability in lattice.expected(weights):
                slope = n * (((kind, start, end) in truth) - probability)
                if abs(slope) > 1e-6:
                    for name in found:
                        slopes[kind][name] = slopes[kind].get(name, 0.0) + slope
        for own, square, slope in zip(weights, squares, slopes):
            for name, value in slope.items():
                square[name] = square.get(name, 1e-9) + value * value
                own[name] = own.get(name, 0.0) + value / square[name] ** 0.5
    return weights


def learn_weights(docs: DataFrame, n_docs: int = LEARN_DOCS, n_shapes: int = LEARN_SHAPES) -> Weights:
    """The field's weights, from about ``n_docs`` of ``docs`` (doc_id, text).

    Stretches that differ in their digits alone, and in which the patterns find the same, count
    as one shape; the ``n_shapes`` most frequent come to the driver, an example of each. Stretches
    of more than :data:`LEARN_LENGTH` characters are searched later, but not learnt from.
    """
    share = min(1.0, n_docs / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for text in batch["text"] for _, s in stretches(text.as_py() or "") if len(s) <= LEARN_LENGTH]
            shapes = [shape_of(s) + str(pattern_spans(s)) for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(shapes, pa.string()), pa.array(found, pa.string())], ["shape", "example"])

    shapes = sample.mapInArrow(collect, "shape string, example string").groupBy("shape").agg(F.min("example").alias("example"), F.count("*").alias("n"))
    most = shapes.orderBy(F.desc("n"), "shape").limit(n_shapes).collect()
    return fit([(row["example"], row["n"]) for row in most] + [(text, 20) for line in EXAMPLES.splitlines() for text in line.split("|")])


def find_personal(text: str | None, weights: Weights) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, by pattern) in code points, end exclusive, by kind and start."""
    if not text:
        return []
    base = pattern_spans(text)
    found = [(kind, start, end, True) for kind, start, end in base]
    # Borders of the places that are taken, apart from each other: a place is free if it lies between two.
    borders: list[int] = []
    for start, end in sorted((start, end) for _, start, end in base):
        if borders and start < borders[-1]:
            borders[-1] = max(borders[-1], end)
        else:
            borders += [start, end]
    taken_ends = borders[1::2]

    def free(start: int, end: int) -> bool:
        k = bisect_left(taken_ends, start + 1)
        return k == len(taken_ends) or borders[2 * k] >= end

    for offset, stretch in stretches(text):
        k = bisect_left(taken_ends, offset + len(stretch))
        if k < len(taken_ends) and borders[2 * k] <= offset:
            continue  # the patterns have it all
        for kind, start, end, score in Lattice(stretch).best(weights, lambda start, end: free(start + offset, end + offset)):
            if score >= MIN_SCORE:
                found.append((kind, start + offset, end + offset, False))
    return [(KINDS[kind], *rest) for kind, *rest in sorted(found)]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))


def personal_spans(text: Column, weights: Weights) -> Column:
    """Array of ``struct(kind, start, end, by_pattern)`` for each text; empty for null or empty.

    Works on one text at a time, so repeated rows get equal results and other columns of the
    table, whatever their names, play no part. Without weights only the patterns' finds remain.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    def scan(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "by_pattern")
        return pa.array([[dict(zip(names, x)) for x in find_personal(text.as_py(), weights)] for text in texts], SPANS)

    return scan(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and digest of the patterns' finds, and all spans."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), learn_weights(docs)).alias("found"))
    base = F.filter("found", lambda s: s["by_pattern"])
    of = lambda kind: F.size(F.filter("found", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"),
    )
