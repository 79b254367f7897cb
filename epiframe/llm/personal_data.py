"""Find personal data: fixed rules for the regular forms, a trained tagger for the rest.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers
with their checks. A linear-chain conditional random field adds spans the rules
miss, such as phone numbers without a country code. It sees only the shape of a
word and of its neighbours, is trained from a small table of labelled lines, and
labels whole batches of lines at once by Viterbi decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.text import read_documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Invented lines; personal data stands in brackets after its kind.
LABELLED_LINES = (
    "write to [email ann.lee@mail.example] before noon",
    "contact [email info@shop.example] or visit us",
    "Mail: [email j.doe+news@post.example.org]",
    "his address is [email kim_77@web.example], he said",
    "call [phone 030 555 0142] after six",
    "Tel. [phone (030) 555-0188] office",
    "phone [phone 555-0199] for details",
    "ring [phone +44 20 5550 0123] today",
    "Fax [phone 0171 555 01 77] or letter",
    "you reach me at [phone (212) 555-0107] all day",
    "mobile [phone 0049 171 5550123] evenings only",
    "the number is [phone 1-800-555-0166] free of charge",
    "server [ip 10.0.0.12] is down",
    "ping [ip 192.168.1.254] failed twice",
    "from [ip 172.16.4.9] to [ip 172.16.4.10] only",
    "login from [ip 203.0.113.77:8080] refused",
    "card [card 4000 1234 5678 9010] expires soon",
    "paid with [card 5100-2345-6789-0123] yesterday",
    "number [card 4000123456789010] was blocked",
    "charge [card 3700 123456 78901] for the order",
    "the house and the garden were sold in 1998",
    "In 2021 there were 412 new cases in 12 towns",
    "version 2.0 of the license was published on 2004-01-15",
    "see page 12, section 3.4.1 and table 7",
    "about 3.5 percent of 1,200 people agreed",
    "The meeting starts at 10:30 and ends at 12:00",
    "chapter 4 tells how the war began",
    "prices rose from 120 to 135 between May and June",
    "This work is licensed under CC BY-NC 4.0.",
    "order 20210304 was shipped on 04.03.2021",
    "it weighs 12 kg and costs 1999 euro",
    "A of the and to in is was for on with as by",
    "und der die das mit von ist ein zu den auf",
    "le la les des et un une pour dans que",
    "el los las de en por con para una que",
    "x = a + b - c ( d ) . e",
    "%%% $$$ ### &&& *** | | |",
    "THE END!! OF!! ALL!! THINGS!!",
    "totals: 10 20 30 40 50 60 70",
    "rows 1 2 3 4 5 6 7 8 9 10 11 12",
    "From @home to #work we go",
    "commit 7c1e55f0aa93b2d4417f6e0912ab34cd56ef7890 fixed the bug",
    "unbelievablylongwords. They end a sentence",
    "ids 4711 4712 4713 4714 4715 are free",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A failed run of digits fails from each of its later digits too, so matches start at runs only.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterable[Span]:
    """Every match holds one @, so only the text around each @ is read."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield "email", start, done
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules by kind and start; a match that fails its check is dropped."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if _is_ip(m[0]):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NO_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


# Long lines are decoded in chains of so many words, each with words of context at both ends:
# as many as the longest card or phone number can have.
_CHAIN_WORDS = 192
_CONTEXT_WORDS = 20
_CLASS_CHARS = ("0123456789", "@", ".", "-", "+", "()", ":", ",")
_SHAPES = 24


def _char_classes() -> np.ndarray:
    """Classes of ASCII characters: 1-8 as listed, 9 upper case, 10 lower case, 11 the rest."""
    kinds = np.full(129, 11, dtype=np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    for i, chars in enumerate(_CLASS_CHARS):
        kinds[[ord(c) for c in chars]] = i + 1
    kinds[65:91], kinds[97:123], kinds[128] = 9, 10, 10
    return kinds


_KIND_OF_CHAR = _char_classes()


class Words:
    """The words of a text with their places, lines and shapes, all as arrays."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = _KIND_OF_CHAR[np.minimum(codes, 128)]
        inside = np.concatenate(([False], kinds != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        count = len(self.starts)
        self.shapes = np.zeros((count, _SHAPES), dtype=np.float32)
        if not count:
            self.line_starts = np.zeros(0, dtype=np.int64)
            return
        lines = np.searchsorted(np.flatnonzero(codes == 10), self.starts)
        fresh = np.concatenate(([True], lines[1:] != lines[:-1]))
        self.line_starts = np.flatnonzero(fresh)

        def tally(kind: int) -> np.ndarray:
            return np.add.reduceat(kinds == kind, self.starts, dtype=np.int32)

        digits, ats, dots, dashes, plus, brackets, colons, commas, upper, lower = (tally(k) for k in range(1, 11))
        length = self.ends - self.starts
        letters = upper + lower
        columns = (
            digits == 0, digits == 1, digits == 2, digits == 3, digits == 4,
            (digits > 4) & (digits < 9), (digits >= 9) & (digits < 13), digits >= 13,
            ats == 1, dots == 0, dots == 1, dots == 2, dots >= 3,
            (dashes > 0) & (digits > 0), plus > 0, (brackets > 0) & (digits > 0), colons > 0, commas > 0,
            (letters > 0) & (digits == 0), (letters > 0) & (digits > 0), upper > 0,
            letters + digits == 0, length > 12, np.ones(count, dtype=bool),
        )
        for i, column in enumerate(columns):
            self.shapes[:, i] = column

    def chains(self) -> tuple[np.ndarray, ...]:
        """First word, number of words, and first and last of the words that are the chain's own; longest first."""
        count = len(self.starts)
        line_ends = np.append(self.line_starts[1:], count)
        per_line = -(-(line_ends - self.line_starts) // _CHAIN_WORDS)
        line_start, line_end = np.repeat(self.line_starts, per_line), np.repeat(line_ends, per_line)
        number = np.arange(len(line_start)) - np.repeat(np.cumsum(per_line) - per_line, per_line)
        own = line_start + number * _CHAIN_WORDS
        own_end = np.minimum(own + _CHAIN_WORDS, line_end)
        first = np.maximum(own - _CONTEXT_WORDS, line_start)
        size = np.minimum(own_end + _CONTEXT_WORDS, line_end) - first
        order = np.argsort(-size, kind="stable")
        return first[order], size[order], own[order], own_end[order]


class ShapeTagger:
    """A linear-chain conditional random field; label 0 is ordinary text."""

    def __init__(self):
        labels = len(KINDS) + 1
        # Weights of a word's own shape and of those before and after it.
        self.emit = np.zeros((3, _SHAPES, labels))
        self.move = np.zeros((labels, labels))

    def scores(self, words: Words) -> np.ndarray:
        own, before, after = (words.shapes @ w.astype(np.float32) for w in self.emit)
        starts = np.zeros(len(own), dtype=bool)
        starts[words.line_starts] = True
        before, after = np.roll(before, 1, axis=0), np.roll(after, -1, axis=0)
        before[starts], after[np.roll(starts, -1)] = 0, 0
        return own + before + after

    def fit(self, lines: Sequence[str], rounds: int = 150, rate: float = 0.1, decay: float = 2e-3) -> ShapeTagger:
        """Maximise the likelihood of lines marked like ``LABELLED_LINES`` by Adam."""
        examples = [_read_line(line) for line in lines]
        moments = [np.zeros((2, *p.shape)) for p in (self.emit, self.move)]
        for step in range(1, rounds + 1):
            grads = [-decay * self.emit, -decay * self.move]
            for words, truth in examples:
                alone, pairs = _marginals(self.scores(words).astype(float), self.move)
                off = np.eye(len(self.move))[truth] - alone
                shapes = words.shapes
                grads[0] = grads[0] + np.stack([shapes.T @ off, shapes[:-1].T @ off[1:], shapes[1:].T @ off[:-1]]) / len(examples)
                np.subtract(grads[1], pairs / len(examples), out=grads[1])
                np.add.at(grads[1], (truth[:-1], truth[1:]), 1 / len(examples))
            for weights, grad, moment in zip((self.emit, self.move), grads, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * grad
                moment[1] = 0.99 * moment[1] + 0.01 * grad**2
                weights += rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, words: Words) -> np.ndarray:
        """The most likely label of every word, all chains in step."""
        labels = np.zeros(len(words.starts), dtype=np.int8)
        if not len(labels):
            return labels
        scores, move = self.scores(words), self.move.astype(np.float32)
        first, sizes, own, own_end = words.chains()
        live = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]))]
        best = scores[first]
        origins = []
        for t in range(1, len(live)):
            now = best[: live[t]]
            origin = np.zeros(now.shape, dtype=np.int8)
            top = now[:, :1] + move[0]
            for label in range(1, len(move)):
                other = now[:, label : label + 1] + move[label]
                better = other > top
                top = np.where(better, other, top)
                origin[better] = label
            best[: live[t]] = top + scores[first[: live[t]] + t]
            origins.append(origin)
        current = best.argmax(axis=1)
        for t in range(len(live) - 1, -1, -1):
            words_now = first[: live[t]] + t
            mine = (words_now >= own[: live[t]]) & (words_now < own_end[: live[t]])
            labels[words_now[mine]] = current[: live[t]][mine]
            if t:
                current[: live[t]] = origins[t - 1][np.arange(live[t]), current[: live[t]]]
        return labels


def _read_line(line: str) -> tuple[Words, np.ndarray]:
    """A marked line as words and their labels."""
    plain, marks = "", []
    for part in re.split(r"(\[[a-z]+ [^\]]+\])", line):
        mark = re.fullmatch(r"\[([a-z]+) ([^\]]+)\]", part)
        if mark:
            marks.append((len(plain), len(plain) + len(mark[2]), KINDS.index(mark[1]) + 1))
        plain += mark[2] if mark else part
    words = Words(plain)
    truth = np.zeros(len(words.starts), dtype=np.int64)
    for start, end, label in marks:
        truth[(words.starts < end) & (words.ends > start)] = label
    return words, truth


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def _marginals(scores: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label per word, and the expected number of each label change."""
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(scores)):
        ahead[t] += _log_sum(ahead[t - 1][:, None] + move, 0)
        back[-t - 1] = _log_sum(move + scores[-t] + back[-t], 1)
    total = _log_sum(ahead[-1], 0)
    pairs = np.exp(ahead[:-1, :, None] + move + (scores + back)[1:, None, :] - total)
    return np.exp(ahead + back - total), pairs.sum(axis=0)


_EDGE = " .,;:!?\"'<>[]{}|%$#&*"


def _plausible(kind: str, found: str) -> bool:
    """Whether a tagged span passes the checks that every span of its kind must."""
    digits = _NO_DIGIT.sub("", found)
    if kind == "email":
        return "@" in found[1:-1]
    if any(c.isalpha() for c in found):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    address = _IP.match(found)
    return address is not None and _is_ip(address[0])


def _tagged_spans(tagger: ShapeTagger, text: str) -> Iterable[Span]:
    words = Words(text)
    labels = tagger.decode(words)
    if not len(labels):
        return
    starts_line = np.zeros(len(labels), dtype=bool)
    starts_line[words.line_starts] = True
    runs = np.flatnonzero(np.concatenate(([True], labels[1:] != labels[:-1])) | starts_line)
    for run, after in zip(runs, np.append(runs[1:], len(labels)), strict=True):
        if labels[run]:
            kind, start, end = KINDS[labels[run] - 1], int(words.starts[run]), int(words.ends[after - 1])
            found = text[start:end]
            start += len(found) - len(found.lstrip(_EDGE))
            end -= len(found) - len(found.rstrip(_EDGE))
            if end > start and _plausible(kind, text[start:end]):
                yield kind, start, end


_CHARS_AT_ONCE = 1 << 20


def _batches(texts: Sequence[str]) -> Iterable[tuple[int, int]]:
    """Ranges of texts of about ``_CHARS_AT_ONCE`` characters together."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= _CHARS_AT_ONCE:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def find_spans(tagger: ShapeTagger, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
    """Per text all spans by kind and start; the last item tells those of the fixed rules.

    A span of the tagger that touches one of the rules is left out.
    """
    found = [[(*span, True) for span in rule_spans(text)] for text in texts]
    for begin, end in _batches(texts):
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts[begin : end - 1]])
        for kind, start, stop in _tagged_spans(tagger, "\n".join(texts[begin:end])):
            i = int(np.searchsorted(offsets, start, side="right")) - 1
            start, stop, known = start - int(offsets[i]), stop - int(offsets[i]), found[begin + i]
            if not any(rule and start < e and s < stop for _, s, e, rule in known):
                known.append((kind, start, stop, False))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])) for spans in found]


def personal_data(
    docs: DataFrame,
    labelled_lines: Sequence[str] = LABELLED_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``by_rule``) for every row of ``docs``.

    Positions count code points; the end is exclusive. NULL and empty texts have no spans.
    """
    tagger = ShapeTagger().fit(labelled_lines)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,by_rule:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "by_rule")
        found = find_spans(tagger, [t or "" for t in texts])
        return pd.Series([[dict(zip(names, s, strict=True)) for s in row] for row in found], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), spans(F.col(text_col)).alias("spans"))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the rules' spans, and all spans."""
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    kinds = F.transform("rules", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    return (
        personal_data(read_documents(spark, root))
        .withColumn("rules", by_rule)
        .select(
            "doc_id",
            *[n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS, strict=True)],
            F.sha2(F.encode(_listed("rules"), "UTF-8"), 256).alias("base_sha256"),
            _listed("spans").alias("spans"),
        )
    )
