"""Secret scan: known credential patterns plus an assignment-aware reading of code and configuration.

Patterns find credentials by their own shape or by a telling name right before
them.  They miss a literal that reaches its telling name in steps, as in
``part = "x9..."`` and later ``db_pass = part + "..."``.  The scan therefore
reads assignments in source and configuration syntax as pairs of a target name
and literals, carries constants from name to name, and scores each literal by
how sensitive the names are that it ends up in and by how hard it is to guess.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martlake.llm.text import text_slices, texts

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # runs are maximal, so this keeps just the runs that are long enough
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "named")  # ties at one start keep this order

TOKEN = re.compile(r"""(?P<text>[rbfuRBFU]{0,2}(?:(?P<quotes>\"{3}|'{3})(?P<long>(?s:\\.|(?!(?P=quotes)).)*)(?P=quotes)"""
                   r"""|"(?P<double>(?:\\.|[^"\\\n])*)"|'(?P<single>(?:\\.|[^'\\\n])*)'|`(?P<raw>[^`\n]*)`))|(?P<name>[A-Za-z_][A-Za-z0-9_.-]*)"""
                   r"""|(?P<set>:=|=>|(?<![=!<>])=(?!=)|:(?!:))|(?P<plus>\+)|(?P<bare>[^\s"',;:=+(){}\[\]]+)|(?P<other>\S)""", re.A)
MORE = re.compile(r"""\s*(?P<plus>\+\s*)?[rbfuRBFU]{0,2}["'`]""")  # a line that can go on with the value of the one before
# Names and values that markup and configuration put side by side: elements, name and value entries, and indented blocks.
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*)(?:\s[^<>]*)?>\s*([^<>\s]+)\s*</\1\s*>", re.A)
ENTRY = re.compile(r"""\b(?:key|name)["']?\s*[:=]\s*["']?([\w.-]+)["']?,?\s+["']?value["']?\s*[:=]\s*["']?([^\s"'<>]+)""", re.A)
BLOCK = re.compile(r"""^([ \t]*)(?:-[ \t]+)?["']?([\w.-]+)["']?[ \t]*:[ \t]*[|>][-+\d]*[ \t]*\n""", re.A | re.M)
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How strongly a word in a target's name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.8, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.5, "key": 0.6, "access": 0.3}
CLEAR = 0.75  # below this score a name such as ``sort_key`` may as well name something else than a secret
WORDED = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|\d{1,4})(?:[\W_]+(?:[A-Z]?[a-z]+|[A-Z]+|\d{1,4}))*")  # plain words and short numbers
# Words that say the value only describes a secret or is meant to be seen.
HARMLESS = {"public", "name", "path", "file", "url", "length", "count", "hint", "label", "type", "field", "id"}
# Forms that something else is put in for, and words that only texts in place of a secret are made of.
PLACEHOLDER = re.compile(r"""<[\w .-]*>|\$?\{\{?[\w .'"\[\]()]*\}\}?|%s|\*{3,}""", re.A)
STAND_IN = re.compile(r"(?i)example|changeme|placeholder|dummy|your|x{3,}")
AROUND = {"a", "the", "my", "here", "insert", "enter", "put", "replace", "with", "this", "value", "api", "db", "user"}


class Span(NamedTuple):
    """A finding in code points; ``value`` is where the secret itself starts."""
    kind: str
    start: int
    end: int
    value: int


def name_score(name: str) -> float:
    """0 to 1: how likely a value of this name is secret."""
    words = [w.lower() for w in NAME_WORD.findall(name)]
    if HARMLESS.intersection(words):
        return 0.0
    return 1.0 - math.prod(1.0 - SENSITIVE.get(w, 0.0) for w in words)


def stands_in(literal: str) -> bool:
    """Whether the literal as a whole only says that a secret belongs there, as in ``your-token-here-1``."""
    words = re.split(r"[\W\d_]+", literal.lower())
    return (any(map(STAND_IN.fullmatch, words)) and sum(map(str.isdigit, literal)) <= 4
            and all(not w or w in AROUND or w in SENSITIVE or w in HARMLESS or STAND_IN.fullmatch(w) for w in words))


class Value:
    """What a name is set to: literals, and the values of earlier names, which are referred to and not copied.

    ``score`` is 0 to 1 for how hard all of it together is to guess, full from 40 bits
    of character entropy on.  Placeholders in a literal do not count.  ``worded`` says
    that there are only plain words in it, such as the name of a column.
    """
    __slots__ = ("literals", "values", "counts", "score", "worded")

    def __init__(self, text: str, literals: list[tuple[int, int]], values: list[Value]):
        self.literals, self.values, self.counts, self.score = literals, values, Counter(), 1.0
        self.worded = all(v.worded for v in values) and all(a == b or WORDED.fullmatch(text, a, b) for a, b in literals)
        if any(v.score == 1.0 for v in values):
            return  # more characters never lower the entropy of the whole
        for start, end in literals:
            if not stands_in(text[start:end]):
                self.counts.update(PLACEHOLDER.sub("", text[start:end]))
        for value in values:
            self.counts.update(value.counts)
        for c, n in self.counts.items():
            self.counts[c] = min(n, 1 << 50)  # beside so many of one character, any other one gives full bits
        size = self.counts.total()
        bits = sum(n * math.log2(size / n) for n in self.counts.values())
        self.score = min(1.0, bits / 40.0) if size >= 6 else 0.0


def statements(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line that may assign something, with the lines on which its value goes on."""
    lines, at, start = text.splitlines(keepends=True), 0, 0
    while at < len(lines):
        line, end = lines[at], start + len(lines[at])
        at += 1
        if "=" in line or ":" in line:
            opened = line.rstrip().endswith(("(", "["))
            while at < len(lines) and (more := MORE.match(lines[at])) and (
                    opened or more["plus"] or line.rstrip().endswith(("=", "+", "\\"))):
                line, end, at = lines[at], end + len(lines[at]), at + 1
            for quotes in ('"""', "'''"):
                close = text.find(quotes, end) if line.count(quotes) % 2 else -1
                while end <= close:
                    end, at = end + len(lines[at]), at + 1
            yield start, end
        start = end


def body(token: re.Match) -> tuple[int, int]:
    """Where the content of a quoted text starts and ends."""
    return next(token.span(kind) for kind in ("long", "double", "single", "raw") if token[kind] is not None)


def assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Target names with the values that reach them, constants carried along.

    Covers ``name = "a" + other``, ``name: str = "a"``, ``"name": "a"``, ``name => "a"``,
    ``name := "a"``, ``table["name"] = "a"`` and ``name=bare`` or ``name: bare``.  An assignment
    ends with its line, unless that ends in an opening bracket or an operator, the next
    line starts with ``+``, or three quotes are still open.
    """
    constants: dict[str, Value] = {}
    for start, stop in statements(text):
        tokens = list(TOKEN.finditer(text, start, stop))
        for i, token in enumerate(tokens[1:-1], 1):
            if token.lastgroup != "set":
                continue
            target = tokens[i - 1]
            if i >= 4 and target[0] == "]" and tokens[i - 3][0] == "[":
                target = tokens[i - 2]  # the key of a table's entry
            if target.lastgroup not in ("name", "text"):
                continue
            if i >= 3 and token[0] == "=" and tokens[i - 2][0] == ":" and tokens[i - 3].lastgroup == "name":
                target = tokens[i - 3]  # the name before a type annotation
            parts, values, at = [], [], i + 1
            opened = tokens[at][0] if tokens[at][0] in ("(", "[") else ""
            at += len(opened)
            while at < len(tokens):
                term = tokens[at]
                if term.lastgroup == "text":
                    parts.append(body(term))
                elif term[0] in constants:
                    values.append(constants[term[0]])
                elif term.lastgroup in ("name", "bare") and at == i + 1:
                    end = at  # an unquoted value runs to the next blank, quote or separator
                    while end + 1 < len(tokens) and tokens[end + 1].start() == tokens[end].end() and (
                            tokens[end + 1].lastgroup in ("name", "bare", "plus") or tokens[end + 1][0] == "="):
                        end += 1
                    if any(map(str.isdigit, text[term.start():tokens[end].end()])):  # else it is a word or a call
                        parts.append((term.start(), tokens[end].end()))
                    break
                else:
                    break
                at += 1
                if at < len(tokens) and (tokens[at].lastgroup == "plus" or opened == "[" and tokens[at][0] == ","):
                    at += 1
                elif not opened or at == len(tokens) or tokens[at].lastgroup != "text":
                    break
            if parts or values:
                name = text[slice(*body(target))] if target.lastgroup == "text" else target[0]
                constants[name] = Value(text, parts, values)
                yield name, constants[name]


def entries(text: str) -> Iterator[tuple[str, Value]]:
    """Names with their values in markup and configuration.

    Covers ``<name>a</name>``, ``key="name" value="a"``, ``name: name`` with ``value: a`` after it,
    and ``name: |`` with the value in the indented lines below.  Values have no blanks.
    """
    for form in (ELEMENT, ENTRY):
        for m in form.finditer(text):
            if name_score(m[1]):
                yield m[1], Value(text, [m.span(2)], [])
    for m in BLOCK.finditer(text):
        if name_score(m[2]):
            lines = re.compile(rf"{m[1]}[ \t]+(\S+)[ \t]*(?:\n|\Z)")
            parts, at = [], m.end()
            while line := lines.match(text, at):
                parts.append(line.span(1))
                at = line.end()
            yield m[2], Value(text, parts, [])


def find_spans(text: str, threshold: float = 0.5) -> list[Span]:
    """All findings of a text by start, then in the order of ``KINDS``."""
    found = []
    operators = "=" in text or ":" in text
    if operators:
        found += [Span("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if operators or "</" in text:
        known = {(s.value, s.end) for s in found}
        secret: set[Value] = set()
        for name, value in chain(assignments(text), entries(text)):
            sensitive = name_score(name)
            if sensitive >= threshold and sensitive * value.score >= threshold and (sensitive >= CLEAR or not value.worded):
                reached = [value]
                while reached:
                    if (value := reached.pop()) not in secret:
                        secret.add(value)
                        reached += value.values
        spans = {(a, b) for value in secret for a, b in value.literals if a < b}
        found += [Span("named", a, b, a) for a, b in spans - known]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mask: str) -> str:
    """The text with every secret value replaced by ``mask``; overlapping values become one."""
    out, done = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 threshold: float = 0.5) -> DataFrame:
    """Per document ``id_column`` and ``spans``: kind, start and end (exclusive) in code points of the whole text.

    Kinds: ``assign`` (a telling name and its value), ``access`` (an access key id),
    ``hex`` (a long hexadecimal run) and ``named`` (a literal whose assigned names and
    strength score at least ``threshold``; left out where a pattern has the same value).
    A NULL or clean text gives an empty list; repeated rows each keep their row.
    """
    span = T.StructType([T.StructField("kind", T.StringType(), False), T.StructField("start", T.LongType(), False),
                         T.StructField("end", T.LongType(), False)])
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType),
                           T.StructField("spans", T.ArrayType(span, False), False)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            rows = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in find_spans(t, threshold)]
                    for t in texts(part, "_text")]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], schema.names)

    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, text_column: str = "text", length_column: str | None = None,
                   mask: str = "[secret]", threshold: float = 0.5) -> DataFrame:
    """The same rows and columns with secret values masked in the text.

    ``length_column``, if given, is set to the new length in code points where the text changed.
    """
    names = docs.columns
    at = names.index(text_column)
    length_at = names.index(length_column) if length_column else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            before = part.column(at).to_pylist()
            after = [t and redact(t, find_spans(t, threshold), mask) for t in before]
            columns = part.columns
            columns[at] = pa.array(after, part.schema.field(at).type)
            if length_at is not None:
                lengths = [n if a == b else len(b) for a, b, n in
                           zip(before, after, part.column(length_at).to_pylist())]
                columns[length_at] = pa.array(lengths, part.schema.field(length_at).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)
