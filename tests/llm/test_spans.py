"""Span scans: patterns against plain regular expressions, and what the models add.

All addresses, numbers and credentials here are made up for the tests.
"""

import random
import re
import time

import pytest

from itinera.llm import personal_data, secrets, spans
from pyspark.sql import functions as F


def plain_personal_data(text):
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, rule in rules.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, m.group().split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and personal_data.passes_checksum(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield (kind, *m.span())


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    yield from (("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6)
    yield from (("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20)
    yield from (("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24)


@pytest.mark.parametrize(
    ("match", "plain", "pieces"),
    [
        (personal_data.match_patterns, plain_personal_data, [*"0123456789..@@+ -()ab", "4111111111111111", "é"]),
        (secrets.match_patterns, plain_secrets, ["token", "API_KEY", "secret", *' =:"xK', "123456", "AKIA", "QWERTY12345", "0123456789abcdef"]),
    ],
)
def test_patterns_equal_plain_expressions(match, plain, pieces):
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 50)))
        assert sorted(s[:3] for s in match(text)) == sorted(plain(text)), text


def test_field_finds_held_out_entities():
    weights = personal_data.train()
    hits = total = 0
    for text, gold in personal_data.labelled_lines(200, seed=99):
        true, found = ({s[:3] for s in part} for part in (gold, personal_data.decode(weights, text, 0, len(text), spans.Cover())))
        hits, total = hits + len(true & found), total + len(true | found)
    assert hits / total > 0.95


def test_best_segments_equal_trying_all_sets():
    """The chosen segments score as high as the best of all sets of segments that do not overlap."""
    weights = personal_data.train()
    for text, _ in personal_data.labelled_lines(60, seed=5):
        text = text[:45]
        score = {}
        for _, _, s, e, features in personal_data.candidates(text, 0, len(text))[1]:
            score[s, e] = max(sum(weights.get((k, f), 0.0) for f in features) for k in personal_data.KINDS)

        def best(start):
            return max([0.0, *(v + best(e) for (s, e), v in score.items() if s >= start and v > 0)])

        chosen = personal_data.decode(weights, text, 0, len(text), spans.Cover())
        assert sum(score[s, e] for _, s, e, _ in chosen) == pytest.approx(best(0))


def test_cover_equals_comparing_all_spans():
    rng = random.Random(1)
    for _ in range(300):
        found = [("x", s, s + rng.randint(1, 9), True) for s in (rng.randint(0, 60) for _ in range(rng.randint(0, 8)))]
        cover = spans.Cover(found)
        for start in range(70):
            end = start + rng.randint(1, 9)
            assert cover.meets(start, end) == any(start < e and s < end for _, s, e, _ in found)


def test_long_logs_take_seconds():
    """A megabyte with an address, a number and a hash in every line, all made up."""
    rng = random.Random(6)
    line = lambda: f"2024-01-0{rng.randint(1, 9)} 10.0.{rng.randint(0, 255)}.{rng.randint(0, 255)} id {rng.randbytes(16).hex()} {rng.randint(0, 10**9)}\n"
    log = "".join(line() for _ in range(13_000))
    weights, model = personal_data.train(), secrets.RandomStringModel(secrets.labelled_samples())
    started = time.process_time()
    found = personal_data.find_spans(weights, log)
    assert sum(s[0] == "ip" for s in found) >= 13_000
    assert sum(s[0] == "hex" for s in secrets.find_spans(model, log)) >= 13_000
    assert time.process_time() - started < 60


def test_addresses_with_thousands_of_zeros():
    text = f"{'0' * 5000}.1.1.1 and {'9' * 5000}.1.1.1"
    assert personal_data.match_patterns(text) == [("ip", 0, 5006, True)]


def test_model_tells_random_strings_from_identifiers():
    model = secrets.RandomStringModel(secrets.labelled_samples())
    held_out = secrets.labelled_samples(500, seed=4)
    ordinary = held_out.pop("ordinary")
    assert sum(model.score(t) > secrets.THRESHOLD for t in ordinary) == 0
    drawn = [t for sample in held_out.values() for t in sample]
    assert sum(model.score(t) > secrets.THRESHOLD for t in drawn) / len(drawn) > 0.98


def test_scans_over_odd_rows(spark):
    texts = [None, "", "ü mail an.na@mail.example.com now", "ü mail an.na@mail.example.com now", "card 9807915762804490.", "0" * 50_000]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = personal_data.find_personal_data(docs)
    got = [[(s.kind, s.start, s.end, s.base) for s in r.spans] for r in found.collect()]
    assert got == [[], [], [("email", 7, 29, True)], [("email", 7, 29, True)], [("card", 5, 21, False)], []]
    digests = spans.span_digests(found, personal_data.KINDS).collect()
    assert [r.n_email for r in digests] == [0, 0, 1, 1, 0, 0] and digests[4].spans == "card:5:21"
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_mask_spans(spark):
    text = 'ß token="abcdefg" x 9233A8ECF7C5B09FE5949719B6B82BC439E9329B'
    model = secrets.train(spark.createDataFrame([], "text string"))
    found = secrets.find_secrets(spark.createDataFrame([(text,), ("plain",), (None,)], "text string"), model)
    masked = found.select(secrets.mask_spans(F.col("text"), F.col("spans"), "<secret>").alias("text"))
    assert [r.text for r in masked.collect()] == ['ß <secret>" x <secret>', "plain", None]
