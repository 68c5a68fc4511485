"""Credentials in texts, scored by the cost of guessing them.

Fixed patterns find assigned credentials, access keys and long hexadecimal
strings. In addition, every value that stands in a credential context, such as
``pwd: ...`` or ``private-key=...``, is cut into the cheapest sequence of
known words, dates, repeats, keyboard walks and random characters. The cost of
that sequence estimates how many guesses an attacker needs, and a value that
needs many is reported even where no pattern names its form.

Known words are common passwords, followed by the words of a tokenizer's
vocabulary, which lists frequent ones first. A word is also known when digits
or signs stand for some of its letters, as in ``p@ssw0rd``.

Odd input: null and empty texts have no findings; repeated rows are scanned
separately; texts are scanned whole, whatever their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from math import inf, log10
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table
from lmstrail.llm.findings import Finding, count_kind, find_in_texts, joined_spans, matches
from lmstrail.llm.tokens import token_bytes, tokenizer_path

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>]{6,})""",
    re.IGNORECASE | re.ASCII,
)
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
KINDS = ["assign", "access", "hex", "guess"]
#: A value is reported from ten thousand million guesses on.
HARD_TO_GUESS = 10.0

#: Common parts of passwords, the most common first.
COMMON_WORDS = """
password admin welcome letmein login master user test guest root secret hello love monkey dragon sunshine princess
football baseball shadow michael jordan superman batman summer winter spring autumn monday friday january december
the and you for this that with from your have change changeme default temp demo example sample server system access
account pass word key token private public internet computer service office company manager support database oracle
""".split()
SHORTEST_WORD = 3
#: Shorter pieces of a vocabulary turn up in random values too.
SHORTEST_VOCABULARY_WORD = 5
#: Digits and signs that stand for letters; 1 is read as i and as l.
STAND_INS = [str.maketrans("@4301$57", "aaeo" + one + "sst") for one in "il"]
#: Runs that fingers or minds follow, forwards or backwards.
WALKS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz"]
NEXT_KEYS = {pair for walk in WALKS for line in (walk, walk[::-1]) for pair in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0?[1-9]|1[0-2])\1(?:[0-2]?\d|3[01])|(?:[0-2]?\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d")
YEAR = re.compile(r"(?:19|20)\d\d")
LONGEST_PERIOD = 8
SEGMENT_COST = log10(2)

#: What an attacker tries for each character: the kinds of characters and their number.
ALPHABETS = [("d", 10), ("l", 26), ("u", 26), ("lu", 52), ("dlu", 62), ("s", 33), ("dlus", 95)]
ALPHABET_COSTS = [(frozenset(kinds), log10(size)) for kinds, size in ALPHABETS]
#: Marks that may end a sentence rather than a value; they are charged by themselves.
END_MARKS = ".,;:!?)"


class KnownWords(NamedTuple):
    """The rank of every known word, and the length of the longest one."""

    ranks: dict[str, int]
    longest: int


@lru_cache
def known_words(vocabulary: str) -> KnownWords:
    """Common passwords and the words of the tokenizer file ``vocabulary``."""
    tokens = (token.decode(errors="replace").strip().lower() for token in token_bytes(vocabulary))
    words = [token for token in tokens if len(token) >= SHORTEST_VOCABULARY_WORD and token.isalpha() and token.isascii()]
    words = dict.fromkeys([*COMMON_WORDS, *words])
    return KnownWords({word: rank for rank, word in enumerate(words, 1)}, max(map(len, words)))


def character_kind(character: str) -> str:
    if character.isdigit():
        return "d"
    if character.isalpha():
        return "u" if character.isupper() else "l"
    return "s"


def brute_force_cost(part: str) -> float:
    """Every character costs the smallest alphabet that holds all of ``part``."""
    kinds = set(map(character_kind, part))
    return len(part) * min(cost for alphabet, cost in ALPHABET_COSTS if kinds <= alphabet)


def _runs(value: str, follows) -> Iterator[tuple[int, int]]:
    """Longest spans (start, end) in which each position follows the one before."""
    start = 0
    for at in range(1, len(value) + 1):
        if at == len(value) or not follows(at):
            if at - start >= 3:
                yield start, at
            start = at


def word_spans(value: str, known: KnownWords) -> Iterator[tuple[int, int, float]]:
    """(start, end, cost) of the known words in ``value``.

    Capitals double the guesses once, and so does every letter that something else stands for.
    """
    low = value.lower()
    for plain in {low, *(low.translate(letters) for letters in STAND_INS)}:
        for start in range(len(plain)):
            for end in range(start + SHORTEST_WORD, min(start + known.longest, len(plain)) + 1):
                if rank := known.ranks.get(plain[start:end]):
                    replaced = sum(a != b for a, b in zip(plain[start:end], low[start:end]))
                    changes = replaced + (low[start:end] != value[start:end])
                    yield start, end, log10(rank + 1) + changes * log10(2)


def cheap_spans(value: str, known: KnownWords) -> Iterator[tuple[int, int, float]]:
    """(start, end, cost) of the words, dates, repeats and walks in ``value``."""
    yield from word_spans(value, known)
    low = value.lower()
    for start in range(len(value)):
        for pattern, choices in ((DATE, 365 * 130 * 4), (YEAR, 130)):
            if found := pattern.match(value, start):
                yield start, found.end(), log10(choices)
    for start, end in _runs(low, lambda at: (low[at - 1], low[at]) in NEXT_KEYS):
        yield start, end, log10(len(NEXT_KEYS) * (end - start))
    for period in range(1, LONGEST_PERIOD + 1):
        same = 0
        for at in range(period, len(value) + 1):
            if at < len(value) and value[at] == value[at - period]:
                same += 1
                continue
            if same >= max(period, 2):
                start = at - same - period
                yield start, at, brute_force_cost(value[start : start + period]) + log10(same + period)
            same = 0


def guess_cost(value: str, known: KnownWords) -> float:
    """Decimal logarithm of the guesses needed, by the cheapest segmentation.

    ``closed`` holds the least cost up to each place where a known span ends,
    and ``best`` that of any way to get there. Between known spans characters
    are guessed by brute force, from one alphabet for the whole stretch;
    ``open_costs`` has the least cost so far for each alphabet.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in cheap_spans(value, known):
        ending.setdefault(end, []).append((start, cost + SEGMENT_COST))
    if marks := len(value) - len(value.rstrip(END_MARKS)):
        ending.setdefault(len(value), []).append((len(value) - marks, marks * log10(33)))
    closed, best, open_costs = 0.0, [0.0], [inf] * len(ALPHABET_COSTS)
    for at, character in enumerate(value, 1):
        kind = character_kind(character)
        open_costs = [
            min(so_far, closed) + cost if kind in alphabet else inf
            for so_far, (alphabet, cost) in zip(open_costs, ALPHABET_COSTS)
        ]
        closed = min((best[start] + cost for start, cost in ending.get(at, ())), default=inf)
        best.append(min(closed, *open_costs))
    return best[-1]


def secrets_in(text: str, known: KnownWords) -> list[Finding]:
    """All findings of one text by start, then by kind; ``score`` is the guess cost."""
    found = matches(ACCESS_KEY, text, "access") if "AKIA" in text else []
    found += matches(HEX, text, "hex")
    low = text.lower()
    if any(hint in low for hint in CONTEXT_HINTS):
        assigned = [m for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        found += [("assign", *m.span(), guess_cost(m[2], known)) for m in assigned]
        for m in CONTEXT.finditer(text):
            cost = guess_cost(m[1], known)
            if cost >= HARD_TO_GUESS:
                found.append(("guess", *m.span(1), cost))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, findings) with every credential of every document.

    ``vocabulary`` is a tokenizer file whose words count as known.
    """

    def detector():
        find = partial(secrets_in, known=known_words(vocabulary))
        return lambda texts: list(map(find, texts))

    return find_in_texts(docs, detector, id_column, text_column)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document of the corpus, with the cost of the hardest one."""
    return find_secrets(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id",
        *[count_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined_spans(KINDS[:3]), 256).alias("base_sha256"),
        joined_spans().alias("spans"),
        count_kind("guess").alias("n_guess"),
        F.array_max(F.transform("findings", lambda f: f["score"])).alias("hardest"),
    )
