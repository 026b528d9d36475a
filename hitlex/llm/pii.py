"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  The field
then labels every token of a text that has a digit or an ``@``.  Besides neighbouring tokens,
repeated or similar tokens anywhere in the text are linked, so that a number found in one
place raises the same number elsewhere, written in a form that no pattern allows.  Loopy
sum-product messages carry this evidence.  The field learns from the patterns' own finds
in a bounded sample of documents: one softmax for single tokens and one table for each kind of link.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.llm.common import table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 20_000
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_ODD = re.compile("[^0-9]")
_EDGES = ".,;:!?\"'()[]{}<>"


def pattern_spans(text: str) -> list[Span]:
    """The finds of all patterns, leftmost first for each kind, by start and kind."""
    found = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, end := domain.end()))
        else:
            end = max(end, at + 1)
        at = text.find("@", max(at + 1, end))
    digit = re.search("[0-9]", text)
    if digit:
        first = max(0, digit.start() - 1)
        found += [("ip", *m.span()) for m in _runs(_IP, text, first) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 and
                  int(p.lstrip("0") or "0") < 256 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text, first) if _valid_card(m[0])]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text, first) if 10 <= len(_ODD.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _runs(pattern: re.Pattern, text: str, at: int) -> Iterator[re.Match]:
    """Matches that begin with a whole run of digits; a run without a match is tried once."""
    for run in re.compile("[0-9]++").finditer(text, at):
        if run.start() >= at and (found := pattern.match(text, run.start())):
            at = found.end()
            yield found


def _valid_card(text: str) -> bool:
    digits = _ODD.sub("", text)
    if not 14 <= len(digits) <= 19:
        return False
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


@dataclass
class Tokens:
    """The tokens of one text that may be personal data, and the links between them."""

    spans: list[tuple[int, int]]
    features: list[tuple[int, ...]]
    links: np.ndarray  # rows of (token, token, kind of link)
    labels: np.ndarray  # 0 or the number of a kind found by its pattern, from 1


WIDTHS = (7, 2, 5, 2, 2, 3, 3)  # number of values of each feature
LINKS = ("neighbours", "same text", "same digits", "same address name", "same shape")


def read_tokens(text: str, known: list[Span]) -> Tokens:
    spans, features, links, last = [], [], [], {}
    for m in _TOKEN.finditer(text):
        core = m[0].strip(_EDGES)
        if not core:
            continue
        start = m.start() + m[0].index(core)
        digits = _ODD.sub("", core)
        letters = sum(map(str.isalpha, core))
        k = len(spans)
        features.append((int(np.searchsorted([1, 3, 5, 9, 14, 20], len(digits), "right")), int("@" in core),
                         min(core.count("."), 4), int(m[0][0] == "+"), int("(" in m[0]), min(core.count("-"), 2),
                         0 if not letters else 1 if letters < len(core) / 2 else 2))
        if spans and start - spans[-1][1] <= 3:
            links.append((k - 1, k, 0))
        shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "0", core.lower()))
        for kind, key in enumerate((core.lower(), digits if len(digits) > 4 else "", core.lower().partition("@")[0], shape), 1):
            if key:
                if (before := last.get((kind, key))) is not None:
                    links.append((before, k, kind))
                last[kind, key] = k
        spans.append((start, start + len(core)))
    labels, at = np.zeros(len(spans), np.int64), 0
    ordered = sorted(known, key=lambda s: s[1])
    for k, (start, end) in enumerate(spans):
        while at < len(ordered) and ordered[at][2] <= start:
            at += 1
        if at < len(ordered) and ordered[at][1] < end:
            labels[k] = KINDS.index(ordered[at][0]) + 1
    return Tokens(spans, features, np.array(links, np.int64).reshape(-1, 3), labels)


@dataclass(frozen=True)
class Field:
    """Log potentials: of each feature value by label, and of each kind of link by both labels."""

    single: np.ndarray
    pair: np.ndarray

    def marginals(self, tokens: Tokens, rounds: int = 10) -> np.ndarray:
        """Label probabilities by loopy sum-product; labels found by patterns are fixed."""
        own = self.single[_columns(tokens.features)].sum(1)
        fixed = tokens.labels > 0
        own[fixed] = -30.0
        own[fixed, tokens.labels[fixed]] = 0.0
        a, b, kind = tokens.links.T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        pair = np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(a))
        message = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(rounds if len(source) else 0):
            sent = (belief[source] - message[back])[:, :, None] + pair
            new = np.logaddexp.reduce(sent, axis=1)
            message = 0.5 * message + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, target, message)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _columns(features: list[tuple[int, ...]]) -> np.ndarray:
    return np.array(features, np.int64).reshape(-1, len(WIDTHS)) + np.cumsum([0, *WIDTHS[:-1]])


def learn_field(docs: DataFrame, rows: int = SAMPLE_ROWS, steps: int = 400) -> Field:
    """A field from the patterns' finds in at most ``rows`` documents, chosen by a hash of their ids."""
    chosen = docs.where("doc_id is not null").select(F.col("doc_id").alias("chosen")).orderBy(
        F.xxhash64("chosen"), "chosen").limit(rows)
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["chosen"]).where(docs["text"].rlike("[0-9@]")).select("text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                tokens = read_tokens(text, pattern_spans(text))
                seen.update(zip(tokens.features, tokens.labels.tolist(), strict=True))
                seen.update(((kind,), 5 * int(tokens.labels[a]) + int(tokens.labels[b])) for a, b, kind in tokens.links.tolist())
        yield pd.DataFrame([(list(key), label, n) for (key, label), n in seen.items()], columns=["key", "label", "n"])

    found = texts.mapInPandas(count, "key array<long>, label long, n long").groupBy("key", "label").agg(F.sum("n").alias("n")).collect()
    single, pair = np.zeros((sum(WIDTHS), 5)), np.full((len(LINKS), 5, 5), 0.5)
    for r in found:
        if len(r["key"]) == 1:
            pair[r["key"][0], r["label"] // 5, r["label"] % 5] += r["n"]
    pair = (pair + pair.transpose(0, 2, 1)) / pair.sum((1, 2), keepdims=True)
    pair = np.clip(np.log(pair) - np.log(pair.sum(2, keepdims=True)) - np.log(pair.sum(1, keepdims=True)), -4, 4)
    rows_in = [r for r in found if len(r["key"]) > 1]
    if rows_in:
        at, label = _columns([tuple(r["key"]) for r in rows_in]), np.array([r["label"] for r in rows_in])
        weight = np.array([r["n"] for r in rows_in], float)
        weight /= weight.sum()
        x = np.zeros((len(at), len(single)))
        np.put_along_axis(x, at, 1.0, 1)
        for _ in range(steps):
            score = x @ single
            chance = np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True))
            chance[np.arange(len(at)), label] -= 1
            single -= 1.0 * (x.T @ (chance * weight[:, None]) + 1e-4 * single)
    return Field(single, pair)


def all_spans(text: str, field: Field, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
    """The patterns' finds, and all finds: those plus tokens that the field labels with probability ``sure``."""
    base = pattern_spans(text)
    tokens = read_tokens(text, base) if "@" in text or re.search("[0-9]", text) else None
    if not tokens or not tokens.spans or tokens.labels.all():
        return base, base
    chance = field.marginals(tokens)
    best = chance.argmax(1)
    more = [(KINDS[best[k] - 1], *tokens.spans[k]) for k in np.flatnonzero(
        (tokens.labels == 0) & (best > 0) & (chance.max(1) >= sure))]
    return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base, spans)`` for each row of ``docs(doc_id, text)``.

    ``base`` holds the patterns' finds and ``spans`` all finds, as ``kind:start:end`` in
    characters, the end excluded, joined by commas; the counts are those of ``base``.  Null
    texts count as empty, null ids are kept, and other columns are ignored.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                base, spans = all_spans(text or "", field)
                count = Counter(kind for kind, _, _ in base)
                rows.append((*(count[k] for k in KINDS), _joined(base), _joined(spans)))
            found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])
            yield found.assign(doc_id=frame["doc_id"].to_numpy())

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInPandas(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, with a digest of the patterns' finds."""
    docs = table(spark, folder, "documents")
    return find_personal_data(docs, learn_field(docs)).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
