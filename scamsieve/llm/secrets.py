"""Secrets in texts: passwords, tokens and keys, with the places where they stand.

Two kinds of search share one pass over a text. Fixed patterns find keyword assignments
(``assign``), access-key ids (``access``) and long hexadecimal strings (``hex``). A small
lexer then reads source and configuration syntax as (name, expression) pairs, carries
constants from earlier assignments into later ones, and scores what reaches a name such as
``db_password`` or ``clientSecret``. The literals behind a score of at least
:data:`MIN_SCORE` are reported as kind ``literal``, wherever in the text they were written.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
MIN_SCORE = 0.5

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# How strongly a part of a target name says that its value is a secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0,
    "token": 0.9, "apikey": 1.0, "accesskey": 1.0, "privatekey": 1.0, "signingkey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.7,
}
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
PLACEHOLDER = re.compile(r"(?i)\$\{|\{\{|<|%\(|x{4,}|\*{3,}|change.?me|example|placeholder|your.?")
# No less than the longest text that PLACEHOLDER needs, and a count beyond which a value is strong anyway.
EDGE, MOST = 12, 1 << 40

# A name and what stands between it and its value: the end of an index, a type, a sign. Or a
# constant's definition, or a markup element.
TARGET = re.compile(
    r"""
    (?<![\w$.-]) (?P<name>[A-Za-z_$][\w$.-]*+) (?:["'`]?\]?|\[\d*\])
        (?: [ \t]*+ (?: : [ \t]*+ [A-Za-z_&][\w.<>\[\]|&?, ]{0,40}? | (?:\[\])? (?:string|byte) ) [ \t]*+ =
          | [ \t]*+ (?: := | => | [:=] ) ) (?!=)
      | \#[ \t]*+define [ \t]++ (?P<constant>[A-Za-z_]\w*+) (?=[ \t])
      | < (?P<element>[A-Za-z_][\w.-]*+) (?:[ \t][^<>\n]*+)? > (?=[^<>]++</)
    """, re.ASCII | re.VERBOSE,
)
# Quoted in one of five ways, or a bare word.
TERM = re.compile(
    r'''(?:[bruf@L]{0,2}(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|"((?:[^"\\\n]|\\.)*+)"|'''
    r"""'''((?:[^'\\]|\\.|'(?!''))*+)'''|'((?:[^'\\\n]|\\.)*+)')|`([^`]*+)`)|([^\s"'`,;(){}\[\]+<>]++)""",
    re.DOTALL | re.IGNORECASE,
)
BARE = 6
SPACE = r"(?:[ \t]|\\?\r?\n[ \t]*(?=[\"'`+]))*+"  # a value may go on in the next line, if it is quoted
OPEN = re.compile(rf"{SPACE}(?:[(\[]\s*+)?")
JOIN = re.compile(rf"{SPACE}(?:\+\s*+|(?=[\"'`]))")
NEXT = re.compile(r"\s*+,\s*+")
KEY = re.compile(r"[ \t]*+(?:=>|[:=])")
NAME = re.compile(r"[A-Za-z_$][\w$.-]*", re.ASCII)
# A call, an index, or names strung together: code that yields a value, not the value itself.
CODE_NAME = re.compile(r"[A-Za-z$]*(?:[._][A-Za-z$]*)+")

SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def name_weight(name: str) -> float:
    """Weight of a target name, from its parts: ``dbPassword``, ``API_KEY``, ``auth.token``."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    pairs = [a + b for a, b in zip(parts, parts[1:])]
    return max((NAME_WEIGHTS.get(part, 0.0) for part in parts + pairs), default=0.0)


def may_name_secret(lowered: str) -> bool:
    """Whether a name with a weight can stand in a text, given in lower case.

    Signs between the parts of a name are left out, as :func:`name_weight` joins the parts.
    """
    for sign in "_-.$":
        lowered = lowered.replace(sign, "")
    return any(word in lowered for word in NAME_WEIGHTS)


class Joined:
    """A value joined from literals and earlier values, each kept as one part.

    A value can double with every line (``a = a + a``), so its text is never built: its
    strength follows from the counts of its characters, and from its ends where parts meet.
    """

    __slots__ = ("parts", "counts", "start", "end", "placeholder", "score")

    def __init__(self):
        self.parts: list[tuple[int, int] | Joined] = []
        self.counts: dict[str, int] = {}
        self.start = self.end = ""
        self.placeholder, self.score = False, 0.0

    def add_literal(self, word: str, place: tuple[int, int]) -> None:
        self._add(place, Counter(word), word[:EDGE], word[-EDGE:], bool(PLACEHOLDER.search(word)))

    def add_value(self, other: Joined) -> None:
        self._add(other, other.counts, other.start, other.end, other.placeholder)

    def _add(self, part: tuple[int, int] | Joined, counts: dict[str, int], start: str, end: str, placeholder: bool) -> None:
        self.placeholder = self.placeholder or placeholder or bool(self.parts and PLACEHOLDER.search(self.end + start))
        self.parts.append(part)
        for letter, n in counts.items():
            self.counts[letter] = min(self.counts.get(letter, 0) + n, MOST)
        self.start, self.end = (self.start + start)[:EDGE], (self.end + end)[-EDGE:]

    def strength(self) -> float:
        """0 to 1: how much information the value holds, 32 bits or more counting as 1."""
        n = sum(self.counts.values())
        if n < 6 or self.placeholder:
            return 0.0
        return min(1.0, -sum(c * math.log2(c / n) for c in self.counts.values()) / 32)

    def report(self, score: float, found: dict[tuple[int, int], float]) -> None:
        """Give each literal of the value at least ``score``; parts that have it are passed over."""
        left: list[tuple[int, int] | Joined] = [self]
        while left:
            part = left.pop()
            if isinstance(part, tuple):
                found[part] = max(score, found.get(part, 0.0))
            elif part.score < score:
                part.score = score
                left += part.parts


def read_value(text: str, at: int, constants: dict[str, Joined]) -> tuple[Joined, int]:
    """The value that begins at ``at``, joined from literals and known constants, and its end.

    It has no parts where other code computes it.
    """
    value = Joined()
    while term := TERM.match(text, at):
        group, end = term.lastindex or BARE, term.end()
        word = term[group]
        if value.parts and group < BARE and KEY.match(text, end):
            break  # the next line's own name
        join = JOIN.match(text, end)
        plus = bool(join) and "+" in join[0]
        if group < BARE:
            value.add_literal(word, term.span(group))
        elif word in constants:
            value.add_value(constants[word])
        elif text[end : end + 1] in ("(", "["):
            return Joined(), end
        elif not (CODE_NAME.fullmatch(word) or NAME.fullmatch(word) and plus):
            value.add_literal(word, term.span(group))
        at = end
        if not plus and (group == BARE or not join):
            break
        at = join.end()
    return value, at


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of each literal that reaches a sensitive name in ``text``."""
    constants: dict[str, Joined] = {}
    found: dict[tuple[int, int], float] = {}
    for target in TARGET.finditer(text):
        name = target[target.lastgroup]
        if target.lastgroup == "element":
            value, end = Joined(), text.index("<", target.end())
            value.add_literal(text[target.end() : end], (target.end(), end))
            values = [value]
        else:
            opened = OPEN.match(text, target.end())
            value, end = read_value(text, opened.end(), constants)
            values = [value]
            while opened[0].rstrip().endswith(("(", "[")) and (comma := NEXT.match(text, end)):
                value, end = read_value(text, comma.end(), constants)
                values.append(value)
                if end == comma.end():
                    break
        weight = name_weight(name)
        for value in values:
            if value.parts:
                constants[name] = value
                score = weight and weight * value.strength()
                if score >= MIN_SCORE:
                    value.report(score, found)
    return [(start, end, score) for (start, end), score in found.items()]


def find_secrets(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, end exclusive, by start and then kind."""
    if not text:
        return []
    found = [("access", *m.span(), 1.0) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if may_name_secret(lowered):
        found += [("literal", *place) for place in assigned_literals(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column) -> Column:
    """Array of ``struct(kind, start, end, score)`` for each text; empty for null or empty.

    Works on one text at a time, so repeated rows get equal results and other columns of
    the table, whatever their names, play no part.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = (find_secrets(text.as_py()) for text in texts)
        return pa.array([[dict(zip(("kind", "start", "end", "score"), x)) for x in row] for row in rows], SPANS)

    return scan(text)


def redact(text: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every stretch that holds a secret replaced by ``mark``; null stays null."""

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end, _ in find_secrets(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array((clean(text.as_py()) for text in texts), pa.string())

    return cleaned(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern kind, their digest, and all spans."""
    found = tables.read(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
