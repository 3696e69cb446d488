"""Personal data in text: fixed patterns, and a semi-Markov random field that adds to them.

The field scores whole candidate segments by features of the segment and its
surroundings. Dynamic programming then picks the best set of segments that do
not overlap, so boundaries and types are chosen together. Segments are bounded
in length and hold a digit or an ``@``; text further from these than the bound
scores the same in every reading, so only the stretches around them are decoded.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from itinera.llm.spans import Cover, Span, add_spans, span_digests

KINDS = ("email", "ip", "card", "phone")
#: A segment's largest length in tokens and in characters.
MAX_TOKENS = 16
MAX_CHARS = 64

_MAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]+")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Matches can only begin at a run's first digit, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
#: The word before a segment, up to three other characters away.
_CUE = re.compile(r"([^\W\d_]*)\W{0,3}$")


def passes_checksum(digits: str) -> bool:
    """The Luhn checksum of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    if "@" not in text:
        return
    for run in _MAIL_RUN.finditer(text):
        at, end = text.find("@", run.start(), run.end()), run.start()
        while at >= 0:
            host = _MAIL_HOST.match(text, at + 1) if at > end else None
            if host:
                yield end, host.end()
            end = host.end() if host else at + 1
            at = text.find("@", end, run.end())


def match_patterns(text: str) -> list[Span]:
    """Addresses, card and phone numbers written in their standard forms."""
    found = [("email", s, e, True) for s, e in _emails(text)]
    if _TRIGGER.search(text):
        for m in _IP.finditer(text):
            # Leading zeros may be many, so they go before a part is read as a number.
            parts = [part.lstrip("0") for part in m.group().split(".")]
            if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
                found.append(("ip", *m.span(), True))
        for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m.group())
                if least <= len(digits) <= most and (kind == "phone" or passes_checksum(digits)):
                    found.append((kind, *m.span(), True))
    return found


def _class_of(char: str) -> str:
    return "none" if not char else "word" if char.isalnum() else "space" if char.isspace() else char


def candidates(text: str, start: int, end: int, taken: Cover = Cover()) -> tuple[int, list[tuple[int, int, int, int, tuple[str, ...]]]]:
    """Token count of a stretch, and its segments outside ``taken``: first token, end token, start, end, features."""
    tokens = list(_TOKEN.finditer(text, start, end))
    segments = []
    for i, first in enumerate(tokens):
        s = first.start()
        if not (first.group().isalnum() or first.group() in "+(") or (s and text[s - 1].isalnum()):
            continue
        before, cue = _class_of(text[s - 1 : s]), None
        shape, n_digits, groups = "", 0, 0
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            token = tokens[j].group()
            e = tokens[j].end()
            if e - s > MAX_CHARS or token == "\n" or taken.meets(s, e):
                break
            if token.isdecimal():
                shape, n_digits, groups = shape + "9", n_digits + len(token), groups + 1
            else:
                shape += "a" if token.isalpha() else token
            if not token.isalnum() or not (n_digits or "@" in shape) or text[e : e + 1].isalnum():
                continue
            if cue is None:
                word = _CUE.search(text[max(0, s - 20) : s])
                cue = f"cue={word.group(1).lower()}" if word else "cue="
            after = _class_of(text[e : e + 1])
            features = (
                "bias",
                f"shape={shape}",
                f"digits={n_digits}",
                f"groups={groups}",
                f"sides={before}{after}",
                f"begins={shape[0]}",
                f"letters={'a' in shape}{'@' in shape}",
                f"only={''.join(sorted(set(shape)))}",
                cue,
            )
            segments.append((i, j + 1, s, e, features))
    return len(tokens), segments


Weights = dict[tuple[str, str], float]


def _score(weights: Weights, kind: str, features: tuple[str, ...]) -> float:
    return sum(weights.get((kind, f), 0.0) for f in features)


def decode(weights: Weights, text: str, start: int, end: int, taken: Cover) -> list[Span]:
    """The best-scoring segments of a stretch that overlap neither each other nor ``taken``."""
    n, segments = candidates(text, start, end, taken)
    ending = defaultdict(list)
    for i, j, s, e, features in segments:
        value, kind = max((_score(weights, kind, features), kind) for kind in KINDS)
        if value > 0:
            ending[j].append((value, i, (kind, s, e, False)))
    best, chosen = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for value, i, span in ending[j]:
            if best[i] + value > best[j]:
                best[j], chosen[j] = best[i] + value, (i, span)
    found, j = [], n
    while j > 0:
        if chosen[j]:
            j, span = chosen[j]
            found.append(span)
        else:
            j -= 1
    return found


def _gradient(weights: Weights, text: str, gold: list[Span]) -> dict[tuple[str, str], float]:
    """Observed minus expected features, summed over all segmentations of a line."""
    n, segments = candidates(text, 0, len(text))
    scored = [(i, j, k, math.exp(min(30, _score(weights, k, f))), f, (k, s, e)) for i, j, s, e, f in segments for k in KINDS]
    ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    by_end, by_start = defaultdict(list), defaultdict(list)
    for segment in scored:
        by_end[segment[1]].append(segment)
        by_start[segment[0]].append(segment)
    for j in range(1, n + 1):
        ahead[j] = ahead[j - 1] + sum(ahead[i] * x for i, _, _, x, _, _ in by_end[j])
    for i in range(n - 1, -1, -1):
        behind[i] = behind[i + 1] + sum(behind[j] * x for _, j, _, x, _, _ in by_start[i])
    true = {span[:3] for span in gold}
    change: dict[tuple[str, str], float] = defaultdict(float)
    for i, j, kind, x, features, span in scored:
        difference = (span in true) - ahead[i] * x * behind[j] / ahead[n]
        if abs(difference) > 1e-4:
            for f in features:
                change[kind, f] += difference
    return change


def labelled_lines(n: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Lines made up for training: invented words with numbers and addresses at known places."""
    rng = random.Random(seed)
    pick, digits = rng.choice, lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices(["an", "ter", "ol", "mi", "sche", "ra", "on", "the", "eau", "dad"], k=rng.randint(1, 4)))
    make = {
        "email": lambda: f"{word()}{pick(['', '.', '_', '-'])}{pick(['', digits(2), word()])}@{word()}{pick(['', digits(1)])}.{pick(['example.com', 'org', 'net', 'co.uk'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: pick([digits(16), digits(15), " ".join(digits(4) for _ in range(4)), "-".join(digits(4) for _ in range(4))]),
        "phone": lambda: pick([f"+{digits(1)} ", f"+{digits(2)} ", ""]) + pick([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)} {digits(3)} {digits(4)}"]),
    }
    plain = [
        lambda: f"version {digits(1)}.{digits(1)}", lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: digits(rng.randint(1, 9)),
        lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}", lambda: f"1{digits(1)}:{digits(2)}", lambda: f"{digits(2)}.{digits(2)}",
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40))), lambda: f"{digits(3)}-{digits(3)}",
        lambda: f"{word()}{digits(3)}", lambda: f"{digits(1)},{digits(3)},{digits(3)}", lambda: f"@{word()}", lambda: f"{digits(rng.randint(22, 40))}",
    ]
    lines = []
    for _ in range(n):
        text, spans = word(), []
        for _ in range(rng.randint(1, 3)):
            text += pick([" ", " ", " ", ", ", ": ", "\n", " | "])
            kind = pick([*KINDS, "", "", "", ""])
            piece = make[kind]() if kind else pick(plain)()
            if kind:
                spans.append((kind, len(text), len(text) + len(piece), True))
            text += piece + pick(["", "", ".", ",", "###", "!!"]) + " " + word()
        lines.append((text, spans))
    return lines


@lru_cache(maxsize=1)
def train(lines: int = 400, rounds: int = 6) -> Weights:
    """Fit the field's weights by adaptive gradient steps on made-up labelled lines."""
    weights: Weights = {}
    seen: dict[tuple[str, str], float] = defaultdict(float)
    for _ in range(rounds):
        for text, spans in labelled_lines(lines):
            for key, g in _gradient(weights, text, spans).items():
                seen[key] += g * g
                weights[key] = weights.get(key, 0.0) + 0.5 * g / math.sqrt(seen[key] + 1e-6)
    return weights


def find_spans(weights: Weights, text: str) -> list[Span]:
    """Pattern matches, and what the field adds around digits and ``@``."""
    found = match_patterns(text)
    start = end = None
    stretches = []
    for m in _TRIGGER.finditer(text):
        if end is not None and m.start() - end > MAX_CHARS:
            stretches.append((start, end))
            start = None
        start, end = m.start() if start is None else start, m.end()
    if start is not None:
        stretches.append((start, end))
    added, taken = [], Cover(found)
    for start, end in stretches:
        added += decode(weights, text, max(0, start - MAX_CHARS), min(len(text), end + MAX_CHARS), taken)
    return found + added


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` with e-mail and network addresses, card and phone numbers.

    The weights are fitted once by the caller's process and sent to the tasks.
    A null or empty text has no spans; repeated rows each get their own.
    """
    weights = train()
    return add_spans(docs, lambda text: find_spans(weights, text), KINDS)


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts, digest and listing of the personal data in each document."""
    return span_digests(find_personal_data(docs.select("doc_id", "text")), KINDS)
