"""Personal data in texts, by fixed patterns and a sequence model.

E-mail addresses, IP addresses, payment cards and international phone numbers
have fixed forms. Names, addresses and other personal numbers are told by the
words around them, such as ``my name is Ada Moss`` or ``born on 4 May 1987``. A
linear-chain conditional random field over word shapes and neighbouring words,
trained on the small labelled table below, marks those. It labels every word of
every text; overlapping blocks of words are decoded together in numpy.

Odd input: null and empty texts have no findings; repeated rows are scanned
separately; texts are scanned whole, whatever their length. Spans of the model
that overlap one of the fixed patterns are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table
from lmstrail.llm.findings import Finding, count_kind, find_in_texts, joined_spans, matches

KINDS = ["email", "ip", "card", "phone"]
MODEL_KINDS = ["local_phone", "identity", "birth", "address", "name"]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Made-up sentences; what stands in brackets is personal data of the named kind.
LABELLED = """
call me at [local_phone 555-0142] today
phone: [local_phone 555 0199]
phone [local_phone (212) 555-0123] or write to us
tel. [local_phone 030 5550 1234] in the evening
telephone [local_phone 020 7946 0018]
mobile [local_phone 07700 900123]
my cell is [local_phone 415-555-0134] thanks
fax: [local_phone 212.555.0177]
please call [local_phone 555.0101] before 5 pm
we can call [local_phone 555-0136] tonight
or call [local_phone 555-0171] if lost
social security number [identity 078-05-1120]
ssn: [identity 219-09-9999]
ssn [identity 457-55-5462] on file
passport number [identity X1234567]
passport no. [identity C01X00T47]
passport [identity 533380006] expires 2029
driver license [identity D1234562] issued in 2015
national id [identity 85010112345]
tax id [identity 12-3456789] of the owner
born on [birth 4 May 1987] in town
born [birth 1987-05-04] as the second child
date of birth: [birth 04/05/1987]
dob [birth 12.11.1990]
birthday [birth 3 March 1975]
he was born on [birth 27 October 1959] at home
who was born on [birth 11 January 2001] abroad
lives at [address 12 Oak Street] with two cats
address: [address 742 Evergreen Terrace]
resides at [address 221 Baker Street] since 1999
lives at [address 9 Elm Avenue] near the park
lives at [address 1600 North Lincoln Park Avenue] in the city
address: [address 48 Old Mill Road] and a garden
my address is [address 305 Saint Mary Church Street] near the river
resides at [address 77 Queen Anne Hill Drive] with a friend
send it to [address 2150 East Green River Boulevard] by post
he lives at [address 18 Upper Station Road, Flat 4] now
my name is [name Clara Whitfield] and i like tea
my name is [name Tomas] and this is my page
hello, my name is [name Priya Raman].
his name is [name Oliver Grant Hughes] and he sings
her name is [name Ingrid Solberg] they said
name: [name Martin Keller]
full name: [name Rosa Maria Delgado]
i am called [name Hannah Price] by all
signed by [name Peter Lindqvist] on the last page
contact [name Julia Novak] for the keys
mr. [name Edward Stone] was here
Mr. [name Walter Quinn] left early
Mrs. [name Irene Falk] is the owner
mrs. [name Helen Carter] came too
ms. [name Naomi Fields] wrote it
dr. [name Samuel Okoro] will see you
then dr. [name Ruth Adler] came in
we met Dr. [name Philip Crane] at noon
dear [name Lucia], thank you for the letter
best regards, [name Daniel Frost]
my name is [name Leo Brandt] and i live at [address 9 South Harbour View Road] since may
the name is not known to us
the name of the Green River is old
my name is on the list
file name: report and user name: guest
The Old House stands near the Green Hill
Yesterday, it rained.
Walking helps.
Gardens
Nothing moved. Everything waited. Tomorrow came.
Bread and butter, then tea.
THE SHOP!! IS!! OPEN!! AND!! WARM!!
ALL ROOMS ARE CLEAN, 24 HOURS OF SUN!!
it was late. Morning. they slept
they sat by the fire. Winter ended. Spring began
so we left. Evening came, and rain.
In London the Museum of Art is open
We saw the River and then Mount Kelvin
Der Hund und die Katze sind im Haus
La Casa Grande es una obra de Madrid
Les Jardins de Paris sont ouverts
she lives in a small town and he lives at home
contact us for more and send it to them
dear all, we are signed up by now
best regards to all of you
the meeting is on 4 May 2021 at 10
it was founded in 1987 and grew
the price rose from 12.50 to 14.75 in 2019
version 2.10.3 was released on 2020-01-15
about 1,200 people came on 3 March
see page 212 of volume 3
order 70012 was sent
the 555 pages were read in 2 days
chapter 12 begins on page 555
12 oak trees and 9 elm trees stood there
a score of 21 to 14 after 90 minutes
in the 19th century some 20 towns
room 12 is open from 9 to 17
the code 078-05 means paint
flight 1234 leaves at 07:45
from 1999 to 2004 the 3 of them worked
and the 42 the 17 of 99 in
phone [local_phone 555-0160] now or later
she was born on [birth 7 June 1992] and lives at [address 14 Pine Street]
ssn: [identity 321-54-9876] was on the form
the parcel 3300128845120977 is on its way
the 91827364554637 of it
stock number 60025518 and 60025519 are sold out
row 4400017 holds 5510023 and 6620031
in. 1029384756102938 the
das war. 5647382910564738
de los. 9081726354908172 que no
| 1212000034345656 | 7878000090901212 |
| 17 | 23.5 | 1,204 |
key = "00aa11bb22cc33dd44ee55ff66778899aabbccdd" and so on
a. hash = "1a1a2b2b3c3c4d4d5e5e6f6f7a7a8b8b9c9c0d0d"
commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001122334 the
it was. +1 (303) 555-0149 of the
und. +1 (404) 555-0162 3141592653589793 die
los +44 20 7946 0958 los
from the. 192.0.2.44 in 27182818284590 the
Garten 1618033988749894 Only here.
11111111
24681357 97531864
1998
"""
MARKED = re.compile(r"\[(\w+) ([^]]+)\]|(\S+)")
TOKEN = re.compile(r"\S+")
LABELS = ["other", *MODEL_KINDS]
NEIGHBOURS = (-3, -2, -1, 0, 1, 2)
EDGE = max(map(abs, NEIGHBOURS))
PENALTY, STEPS, RATE = 0.02, 300, 0.5
#: Words of a block, and the words on both of its sides that are decoded with it.
BLOCK, OVERLAP = 128, 24
BATCH_WORDS = 400_000
REMEMBERED_WORDS, LONGEST_REMEMBERED = 300_000, 40


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(match: re.Match) -> str:
    return re.sub(r"[^0-9]", "", match[0])


def emails(text: str) -> Iterator[Finding]:
    """Each address is found from its at sign, so long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free, 0.0
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def fixed_forms(text: str) -> list[Finding]:
    """All spans of the fixed patterns, by kind and then by start."""
    found = list(emails(text))
    found += matches(IP, text, "ip", lambda m: all(len(d := p.lstrip("0")) < 4 and int(d or 0) <= 255 for p in m[0].split(".")))
    found += matches(CARD, text, "card", lambda m: len(d := _digits(m)) <= 19 and luhn(d))
    if "+" in text:
        found += matches(PHONE, text, "phone", lambda m: 9 <= len(_digits(m)) <= 15)
    return found


def shape(token: str) -> str:
    """Letters become x or X, digits 0; runs beyond four are cut."""
    kinds = re.sub(r"[^\W\d_]", lambda c: "X" if c[0].isupper() else "x", re.sub(r"\d", "0", token))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", kinds)


def traits(token: str) -> list[str]:
    """The shape of a token and, unless it starts with a digit, its word."""
    word = token.lower().strip(".,:;()")
    return [f"shape:{shape(token)}"] + ([] if word[:1].isdigit() else [f"word:{word}"])


def features(tokens: list[str]) -> list[list[str]]:
    """Per token the traits of itself and its neighbours."""
    found = [traits(t) for t in tokens]
    return [
        [f"{k}:{trait}" for k in NEIGHBOURS if 0 <= at + k < len(tokens) for trait in found[at + k]]
        for at in range(len(tokens))
    ]


class SequenceModel:
    """A linear-chain conditional random field with sparse token features."""

    def __init__(self, sentences: list[tuple[list[str], list[int]]]):
        names = sorted({f for tokens, _ in sentences for one in features(tokens) for f in one})
        self._index = {name: i for i, name in enumerate(names)}
        self._weights = np.zeros((len(names) + 1, len(LABELS)))
        self._moves = np.zeros((len(LABELS), len(LABELS)))
        examples = [(self._known(tokens), np.array(labels)) for tokens, labels in sentences]
        for step in range(STEPS):
            weights, moves = -PENALTY * self._weights, -PENALTY * self._moves
            for known, labels in examples:
                self._add_gradient(known, labels, weights, moves)
            rate = RATE / (1 + step / 50) / np.sqrt(len(examples))
            self._weights += rate * weights
            self._moves += rate * moves
        known = {name.split(":", 1)[1] for name in names}
        self._traits = {trait: i for i, trait in enumerate(sorted(known), 1)}
        #: What each trait adds to the labels of its neighbours; row 0 stands for none.
        self._added = np.zeros((len(NEIGHBOURS), len(known) + 1, len(LABELS)), np.float32)
        for name, i in self._index.items():
            k, trait = name.split(":", 1)
            self._added[NEIGHBOURS.index(int(k)), self._traits[trait]] = self._weights[i]
        self._remembered: dict[str, int] = {}

    def _known(self, tokens: list[str]) -> list[list[int]]:
        return [[self._index[f] for f in one if f in self._index] for one in features(tokens)]

    def _scores(self, known: list[list[int]]) -> np.ndarray:
        return np.array([self._weights[one].sum(axis=0) for one in known])

    def _add_gradient(self, known, labels, weights, moves) -> None:
        """Add observed minus expected counts, by the forward-backward recursions."""
        scores, n = self._scores(known), len(labels)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + self._moves, axis=0)
        for t in range(n - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(self._moves + scores[t + 1] + backward[t + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        gap = np.eye(len(LABELS))[labels] - np.exp(forward + backward - total)
        for one, change in zip(known, gap):
            weights[one] += change
        for t in range(1, n):
            moves[labels[t - 1], labels[t]] += 1
            moves -= np.exp(forward[t - 1][:, None] + self._moves + scores[t] + backward[t] - total)

    def _code(self, token: str) -> int:
        """The rows of the token's shape and word in one number."""
        code = self._remembered.get(token)
        if code is None:
            rows = [self._traits.get(trait, 0) for trait in traits(token)]
            code = rows[0] * len(self._added[0]) + (rows[1] if len(rows) > 1 else 0)
            if len(token) <= LONGEST_REMEMBERED and len(self._remembered) < REMEMBERED_WORDS:
                self._remembered[token] = code
        return code

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of every token of every sequence."""
        result, at = [], 0
        while at < len(sequences):
            stop, words = at + 1, len(sequences[at])
            while stop < len(sequences) and words + len(sequences[stop]) <= BATCH_WORDS:
                words += len(sequences[stop])
                stop += 1
            result += self._decode_together(sequences[at:stop])
            at = stop
        return result

    def _decode_together(self, sequences: list[list[str]]) -> list[np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        owners = np.repeat(np.arange(len(sequences)), lengths)
        places = np.arange(len(owners)) + EDGE * (owners + 1)
        codes = np.zeros(len(owners) + EDGE * (len(sequences) + 1), np.int64)
        codes[places] = np.fromiter((self._code(t) for s in sequences for t in s), np.int64, len(owners))
        shapes, words = np.divmod(codes, len(self._added[0]))
        scores = np.zeros((len(owners), len(LABELS)), np.float32)
        for added, k in zip(self._added, NEIGHBOURS):
            scores += added.take(shapes[places + k], axis=0)
            scores += added.take(words[places + k], axis=0)
        linked = np.concatenate(([0], owners[1:] == owners[:-1]))[: len(owners)]
        return np.split(self._viterbi(scores, linked.astype(np.float32)), np.cumsum(lengths)[:-1])

    def _viterbi(self, scores: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """The best path through all rows; ``linked`` is 0 where a new text starts.

        Each block is decoded with the words around it, so that its labels
        continue those of the blocks beside it.
        """
        n, blocks = len(scores), -(-len(scores) // BLOCK)
        rows = np.arange(BLOCK + 2 * OVERLAP)[:, None] + np.arange(blocks) * BLOCK
        padding = (OVERLAP, blocks * BLOCK - n + OVERLAP)
        scores, linked = np.pad(scores, (padding, (0, 0))), np.pad(linked, padding)
        moves = self._moves.astype(np.float32)[:, :, None]
        best, back = scores[rows[0]].T, np.zeros((len(rows), len(LABELS), blocks), np.int8)
        for t in range(1, len(rows)):
            paths = best[:, None] + moves * linked[rows[t]]
            back[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[rows[t]].T
        labels = np.zeros((len(rows), blocks), np.int8)
        labels[-1] = best.argmax(axis=0)
        for t in range(len(rows) - 1, 0, -1):
            labels[t - 1] = back[t, labels[t], np.arange(blocks)]
        return labels[OVERLAP : OVERLAP + BLOCK].T.ravel()[:n]


def labelled_sentences(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    sentences = []
    for line in table.strip().splitlines():
        tokens, labels = [], []
        for kind, inside, plain in MARKED.findall(line):
            words = inside.split() if kind else [plain]
            tokens += words
            labels += [LABELS.index(kind) if kind else 0] * len(words)
        sentences.append((tokens, labels))
    return sentences


def model_spans(texts: list[str], model: SequenceModel) -> list[list[Finding]]:
    """Spans of equally labelled tokens per text; all but names hold a digit."""
    found: list[list[Finding]] = [[] for _ in texts]
    for i, labels in enumerate(model.decode([TOKEN.findall(text) for text in texts])):
        if not labels.any():
            continue
        tokens = list(TOKEN.finditer(texts[i]))
        edges = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        for at, stop in zip(edges[:-1], edges[1:]):
            start, end, kind = tokens[at].start(), tokens[stop - 1].end(), LABELS[labels[at]]
            if labels[at] and (kind == "name" or any(c.isdigit() for c in texts[i][start:end])):
                found[i].append((kind, start, end, 0.0))
    return found


def personal_data_in(texts: list[str], model: SequenceModel) -> list[list[Finding]]:
    """Findings by kind and then by start; the model only adds to the fixed forms."""
    result = []
    for text, added in zip(texts, model_spans(texts, model)):
        fixed = fixed_forms(text)
        free = {f for f in added if not any(f[1] < end and start < f[2] for _, start, end, _ in fixed)}
        result.append(fixed + sorted(free, key=lambda f: (MODEL_KINDS.index(f[0]), f[1])))
    return result


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, findings) with the personal data of every document."""
    model = SequenceModel(labelled_sentences())
    return find_in_texts(docs, lambda: lambda texts: personal_data_in(texts, model), id_column, text_column)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count_kind(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined_spans(KINDS), 256).alias("base_sha256"),
        joined_spans().alias("spans"),
    )
