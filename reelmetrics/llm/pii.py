"""Personal data: strict patterns, and a skip-chain conditional random field that finds what they miss.

The patterns find well-formed addresses and numbers. The field labels all tokens that have a digit or an at sign, and
words that follow a cue such as "password", wherever they occur. Besides its neighbours, a token is tied to all tokens of
the same letters and digits in the document, near or far. What the patterns found counts as certain. Messages are passed
over these ties until they settle, so a number that is plain to see in one place is also found where it is not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.rows import bounded_sample, map_columns

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
LABELS = ("other", *KINDS)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Credentials as they stand in settings and code; they only serve as examples to learn from.
_SECRET = re.compile(r"(?i:password|passwd|token|secret|api_?key)\s?[=:]\s?[\"']?([A-Za-z0-9]{12,})|\b(AKIA[0-9A-Z]{12,})")
_TOKEN = re.compile(r"[^\s=\"':,;<>|]+")
_MARKED = re.compile(r"[0-9@]")
_AS_LETTERS = str.maketrans("0123456789", "ghijkmnpqr")
_CUE = re.compile(r"(?i)passw(or)?d|token|secret|key|login")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    """From each at sign outwards, which takes time linear in the text."""
    found, past, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            past = domain.end()
            found.append(("email", start, past))
        at = text.find("@", max(past, at + 1))
    return found


def find_patterns(text: str) -> list[Span]:
    """Spans (kind, start, end) of the strict patterns, kind by kind; spans of different kinds may overlap."""
    found = _emails(text)
    if not _MARKED.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


@dataclass
class TokenGraph:
    """The tokens of a text that may be personal data: their spans, features, and ties."""
    spans: np.ndarray
    features: np.ndarray
    before: np.ndarray  # the token before it, if near, else -1
    group: np.ndarray  # a number that tokens with the same letters and digits share; -1 for short ones


FEATURE_SIZES = (8, 8, 8, 3, 3)
_LEAST_CORE = 4  # letters and digits by which tokens are known as equal
_LEAST_PART = 7  # the same for parts of a longer number, such as a year at the end of a phone number


def _features(token: str, cued: int) -> tuple[int, ...]:
    digits = _digits(token)
    letters = sum(c.isalpha() for c in token)
    made_of = (7 if "@" in token else 1 if not letters else 2 if re.fullmatch("[0-9a-f]+", token) else
               3 if re.fullmatch("[0-9A-Z]+", token) else 4 if token.isalnum() else 5)
    card_like = 13 <= len(digits) <= 19 and not letters
    return (min(7, len(digits).bit_length()), min(7, len(token).bit_length()), made_of + (5 if made_of == 1 and token.count(".") == 3 else 0),
            cued, (1 + luhn(digits)) if card_like else 0)


def _core(token: str) -> str:
    """Letters and digits alone; the dots of an IP address stay, or it could equal a plain number."""
    return token if token.isalnum() or _IP.fullmatch(token) else re.sub(r"\W", "", token)


def _may_have_cue(text: str) -> bool:
    """A quick look that spares most texts the slower search for cues."""
    lower = text.lower()
    return any(part in lower for part in ("passw", "token", "secret", "key", "login"))


def _cued_tokens(text: str) -> Iterator[tuple[re.Match, int]]:
    """Tokens other than cues, with 1 for those close after a cue, 2 if an equals sign or colon stands between, else 0."""
    cue_end = -9
    for m in _TOKEN.finditer(text):
        if not _MARKED.search(m[0]) and _CUE.search(m[0]):
            cue_end = m.end()
        else:
            yield m, 0 if m.start() - cue_end > 5 else 1 + bool(re.search("[=:]", text[cue_end:m.start()]))


def token_graph(text: str) -> TokenGraph | None:
    has_cue = _may_have_cue(text)
    if not has_cue and not _MARKED.search(text):
        return None
    words = {_core(m[0].strip(".!?")) for m, cued in _cued_tokens(text) if cued and not _MARKED.search(m[0])} if has_cue else set()
    spans, features, before, group, numbers, previous = [], [], [], [], {}, -99
    for m, cued in _cued_tokens(text):
        token = m[0].strip(".!?")
        if not _MARKED.search(m[0]) and not (words and token and (core := _core(token)) in words and (cued or len(core) >= _LEAST_CORE)):
            continue
        start = m.start() + m[0].find(token)
        core = _core(token)
        before.append(len(spans) - 1 if start - previous <= 2 else -1)
        group.append(numbers.setdefault(core, len(numbers)) if len(core) >= _LEAST_CORE else -1)
        features.append(_features(token, cued))
        spans.append((start, start + len(token)))
        previous = m.end()
    if not spans:
        return None
    return TokenGraph(*(np.array(x, np.int64) for x in (spans, features, before, group)))


def _known_labels(graph: TokenGraph, known: list[Span]) -> np.ndarray:
    """Labels of the tokens in known spans, 0 elsewhere. Short parts of a longer span lose their tie to equal tokens."""
    labels = np.zeros(len(graph.spans), np.int64)
    size = graph.spans[:, 1] - graph.spans[:, 0]
    for kind, start, end in known:
        low, high = np.searchsorted(graph.spans[:, 1], start, "right"), np.searchsorted(graph.spans[:, 0], end)
        labels[low:high] = LABELS.index(kind)
        if high - low > 1:
            graph.group[low:high][size[low:high] < _LEAST_PART] = -1
    return labels


def _example_labels(text: str, graph: TokenGraph) -> np.ndarray:
    """Labels by the patterns; tokens that repeat a labelled one share its label."""
    labels = _known_labels(graph, find_patterns(text) + [("secret", *m.span(m.lastindex)) for m in _SECRET.finditer(text)])
    shared = np.zeros(len(labels) + 1, np.int64)
    tied = graph.group >= 0
    np.maximum.at(shared, _numbered(graph.group[tied]), labels[tied])
    labels[tied] = np.where(labels[tied] == 0, shared[_numbered(graph.group[tied])], labels[tied])
    return labels


def _numbered(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal for equal values, or equal rows."""
    return np.unique(values, axis=0, return_inverse=True)[1].reshape(-1)


def _in_letters(text: str) -> str:
    """The text with the digits of credentials turned into letters, as an example of credentials without digits."""
    return _SECRET.sub(lambda m: m[0].translate(_AS_LETTERS), text) if "AKIA" in text or _may_have_cue(text) else text


_CERTAIN = 50.0  # how far, as a logarithm, other labels of a token are behind a certain one


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials: of each feature's values, of neighbouring labels, and of labels of equal tokens."""
    features: tuple[np.ndarray, ...]
    neighbours: np.ndarray
    twins: np.ndarray

    def label_probabilities(self, graph: TokenGraph, labels: np.ndarray, least_change: float = 1e-3) -> np.ndarray:
        """Each token's marginal probabilities by loopy sum-product message passing; ``labels`` other than 0 are certain.

        Steps get smaller, so messages that would swing for ever come to rest too.
        """
        own = sum(weights[graph.features[:, k]] for k, weights in enumerate(self.features))
        own[labels > 0] = _CERTAIN * (np.eye(len(LABELS)) - 1)[labels[labels > 0]]
        second = np.flatnonzero(graph.before >= 0)
        first = graph.before[second]
        source, target = np.concatenate([first, second]), np.concatenate([second, first])
        potential = np.concatenate([np.broadcast_to(p, (len(first), *p.shape)) for p in (self.neighbours, self.neighbours.T)])
        reverse = np.roll(np.arange(len(source)), len(first))
        tied = np.flatnonzero(graph.group >= 0)
        tied = tied[np.bincount(graph.group[tied], minlength=1)[graph.group[tied]] > 1]
        group = _numbered(graph.group[tied])
        # Repeats that look alike are one piece of evidence, however many there are.
        alike = _numbered(np.column_stack([group, graph.features[tied], labels[tied]]))
        count = np.bincount(alike, minlength=1)[alike][:, None]
        messages, shared, step = np.zeros((len(source), len(LABELS))), np.zeros((len(tied), len(LABELS))), 0.5
        while True:
            evidence = own.copy()
            np.add.at(evidence, target, messages)
            belief = evidence.copy()
            belief[tied] += shared
            sent = np.logaddexp.reduce((belief[source] - messages[reverse])[:, :, None] + potential, axis=1)
            moves = [(messages, sent - sent.max(axis=1, keepdims=True, initial=-np.inf))]
            if len(tied):
                says = evidence[tied] - evidence[tied].max(axis=1, keepdims=True)
                sums, whole = np.zeros((2, len(tied), len(LABELS)))
                np.add.at(sums, alike, says)
                np.add.at(whole, group, says / count)
                others = whole[group] - sums[alike] / count + np.where(count > 1, (sums[alike] - says) / np.maximum(1, count - 1), 0)
                heard = np.logaddexp.reduce(others[:, :, None] + self.twins, axis=1)
                moves.append((shared, heard - heard.max(axis=1, keepdims=True)))
            change = 0.0
            for old, new in moves:
                change = max(change, step * np.abs(new - old).max(initial=0))
                old += step * (new - old)
            if change < least_change:
                break
            step *= 0.99
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief[tied] += shared
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])

    def find(self, text: str, known: list[Span], least: float = 0.9) -> list[Span]:
        """Spans beyond the known ones; neighbouring tokens of one kind are one span."""
        graph = token_graph(text)
        if graph is None:
            return []
        chances = self.label_probabilities(graph, _known_labels(graph, known))
        best = chances.argmax(axis=1)
        best[chances.max(axis=1) < least] = 0
        for _, start, end in known:
            best[(graph.spans[:, 0] < end) & (graph.spans[:, 1] > start)] = 0
        found: list[Span] = []
        for token in np.flatnonzero(best):
            start, end = graph.spans[token].tolist()
            kind = LABELS[best[token]]
            if found and graph.before[token] >= 0 and best[token - 1] == best[token]:
                found[-1] = (kind, found[-1][1], end)
            else:
                found.append((kind, start, end))
        return found


def train_field(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_rows: int = 20_000,
                steps: int = 400) -> SkipChainField:
    """Learns how labels go with features and with the labels they are tied to.

    The examples are tokens in at most about ``most_rows`` documents, labelled by the patterns and by how credentials are
    written. Each token is predicted from its features and the labels tied to it (pseudo-likelihood), for which equal cases
    can be counted first; the driver gets one row for each distinct case.
    """
    names = ["label", *(f"f{k}" for k in range(len(FEATURE_SIZES))), "before", "after", "twin"]

    def cases(rows):
        counts = Counter()
        for (text,) in rows:
            text = text or ""
            for example in {text, _in_letters(text)}:
                graph = token_graph(example)
                if graph is None:
                    continue
                labels = _example_labels(example, graph)
                tied = np.full((3, len(labels)), -1)
                at = np.flatnonzero(graph.before >= 0)
                tied[0, at] = labels[graph.before[at]]
                tied[1, graph.before[at]] = labels[at]
                at = np.flatnonzero(graph.group >= 0)
                at = at[np.bincount(graph.group[at], minlength=1)[graph.group[at]] > 1]
                tied[2, at] = labels[at]
                counts.update(map(tuple, np.column_stack([labels, graph.features, tied.T]).tolist()))
        for case, n in counts.items():
            yield *case, n

    schema = T._parse_datatype_string(", ".join(f"{n} int" for n in names) + ", n long")
    found = map_columns(bounded_sample(docs, id_column, most_rows), [text_column], schema, cases)
    table = np.array([tuple(r) for r in found.groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).collect()], np.int64)
    return _fit_field(table.reshape(-1, len(names) + 1), steps)


def _fit_field(table: np.ndarray, steps: int) -> SkipChainField:
    """Gradient steps from potentials that favour equal labels of equal tokens, which few examples may not show."""
    size = len(LABELS)
    label, features, tied, n = table[:, 0], table[:, 1:-4], table[:, -4:-1], table[:, -1].astype(float)
    weights = [np.zeros((k, size)) for k in FEATURE_SIZES]
    weights[0][:, 0] += 1.0
    pairs = [np.eye(size), 10 * np.eye(size)]
    prior = [p.copy() for p in (*weights, *pairs)]
    speed = [np.zeros_like(p) for p in (*weights, *pairs)]
    share = n / max(1.0, n.sum())
    for _ in range(steps if len(table) else 0):
        score = sum(w[features[:, k]] for k, w in enumerate(weights))
        for k in range(3):
            potential = pairs[k // 2] if k % 2 == 0 else pairs[k // 2].T
            score = score + np.where(tied[:, k, None] >= 0, potential[tied[:, k]], 0)
        error = -np.exp(score - np.logaddexp.reduce(score, axis=1)[:, None])
        error[np.arange(len(label)), label] += 1
        error *= share[:, None]
        slopes = [np.zeros_like(p) for p in prior]
        for k in range(len(weights)):
            np.add.at(slopes[k], features[:, k], error)
        for k in range(3):
            has = tied[:, k] >= 0
            slope = np.zeros((size, size))
            np.add.at(slope, tied[has, k], error[has])
            slopes[len(weights) + k // 2] += slope if k % 2 == 0 else slope.T
        for p, slope, v, start in zip((*weights, *pairs), slopes, speed, prior, strict=True):
            v[:] = 0.9 * v + slope - 1e-5 * (p - start)
            p += 2.0 * v
    return SkipChainField(tuple(weights), *pairs)


def find_personal_data(docs: DataFrame, field: SkipChainField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id with ``pattern_spans`` and ``spans``: arrays of (kind, start, end) in characters.

    ``spans`` has the spans of the patterns and those that the field adds. Both are ordered by kind, then start. Null and
    empty texts have none. Repeated rows come back repeated; other columns are not read.
    """
    place = lambda span: (KINDS.index(span[0]), span[1], span[2])

    def find(rows):
        for key, text in rows:
            known = find_patterns(text or "")
            yield key, known, sorted(known + field.find(text or "", known), key=place)

    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("pattern_spans", spans), T.StructField("spans", spans)])
    return map_columns(docs, [id_column, text_column], schema, find)


def redact_text(text: str, field: SkipChainField) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one, named for the first."""
    known = find_patterns(text)
    out, past = [], 0
    for kind, start, end in sorted(known + field.find(text, known), key=lambda s: (s[1], -s[2])):
        if start >= past:
            out += [text[past:start], f"[{kind.upper()}]"]
        past = max(past, end)
    return "".join([*out, text[past:]])


def redact_documents(docs: DataFrame, field: SkipChainField, text_column: str = "text", length_column: str | None = None) -> DataFrame:
    """The same rows and columns with personal data replaced; ``length_column``, if given, gets the new lengths. Null stays null."""
    names = docs.columns

    def redact(rows):
        for row in rows:
            values = dict(zip(names, row, strict=True))
            if values[text_column] is not None:
                values[text_column] = redact_text(values[text_column], field)
                if length_column:
                    values[length_column] = len(values[text_column])
            yield tuple(values.values())

    return map_columns(docs, names, docs.schema, redact)
