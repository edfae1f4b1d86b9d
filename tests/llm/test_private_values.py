"""Added kinds of private data: recall and precision on planted values, all of them made up."""

from __future__ import annotations

import random
import string

import pytest

from erp_marts.llm import private_data

WORDS = "the report of this week shows that most of our plants grew well in spite of rain and wind".split()


def planted(seed: int, number: int = 600):
    """Texts of plain words with one value each; the kind is None for values that are not private."""
    rng = random.Random(seed)
    take = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    hexes, letters = "0123456789abcdef", string.ascii_letters + string.digits
    name = lambda: f"{rng.choice(private_data.FIRST_NAMES)} {rng.choice(private_data.FAMILY_NAMES)}"
    makers = [
        ("secret", lambda: ('api key = "', take(hexes, 40), '"')), ("secret", lambda: ("token: ", "ghp_" + take(letters, 36) + "7", "")),
        ("secret", lambda: ('secret="', take(letters, 30) + "4a5", '"')),
        ("account", lambda: ("account ", "1" + take(string.digits, 9), "")), ("account", lambda: ("tax id: ", "2" + take(string.digits, 10), "")),
        ("password", lambda: ('login, password = "', take(letters, 9) + "!7", '"')),
        ("person", lambda: ("Dear Dr. ", name(), ",")), ("person", lambda: ("contact: ", name(), ",")),
        (None, lambda: ("see ", "docs/guide/part-" + take("12", 1) + "/how-to-start", " for more")),
        (None, lambda: ("file ", "annual-report-summary-" + take("12", 1), " again")),
        (None, lambda: ("about ", "1 000 000 000 000 000 000 000", " stars")),
        (None, lambda: ("at the ", "Victoria Falls National Park", " today")),
    ]
    for i in range(number):
        kind, make = rng.choice(makers)
        before, value, after = make()
        start = " ".join(rng.choices(WORDS, k=rng.randint(3, 30))) + " " + before
        yield i, f"{start}{value}{after} " + " ".join(rng.choices(WORDS, k=10)), kind, f"{kind}:{len(start)}:{len(start + value)}"


@pytest.mark.parametrize("seed", [1, 2])
def test_planted_values_are_found_and_others_left(spark, seed):
    cases = list(planted(seed))
    docs = spark.createDataFrame([(i, text) for i, text, _, _ in cases], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in private_data.find_private_data(docs).collect()}
    for kind in ("secret", "account", "password", "person"):
        own = [(i, span) for i, _, k, span in cases if k == kind]
        assert sum(span in got[i].split(",") for i, span in own) >= 0.9 * len(own), kind
    plain = [got[i] for i, _, kind, _ in cases if kind is None]
    assert sum(not spans for spans in plain) >= 0.9 * len(plain), [s for s in plain if s][:9]
