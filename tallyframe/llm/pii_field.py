"""Find personal data: fixed patterns, and a conditional random field for other spellings.

The field is a linear chain over the tokens around any digit or @; an at or dot in brackets
is read as the sign it stands for. It sees shapes only, never other words, so that a small
table of labelled lines is enough to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyframe.llm.text_arrays import rows_with_run, text_chunks
from tallyframe.llm.text_spans import Span, free_spans, scan_texts

KINDS = ["email", "ip", "card", "phone"]
TAGS = ["other", *KINDS]
#: Tokens on either side of a digit or @ that the field reads.
REACH = 6
#: Labelled lines, made up for training: [kind text] marks what to find, the rest is not personal.
LABELLED_LINES = """\
write to [email anna.lind @ mail.example.org] before noon
contact [email j_roe @ example.com] or come by
mail [email support [at] example.net] for help
send it to [email bob42 (at) example.org], thanks
ask [email m.k @ post.example.com] about the 3 boxes
ask [email karl-heinz [at] my-post.example.com] for a copy
reach [email eva.maria.roth (at) office.example.net] by mail
[email desk (at) my-firm.example.org] is open to all
call [phone 030 5550 1234] after 5 pm
my number is [phone (212) 555-0147] and his is longer
phone: [phone 555-0199-22], ask for room 12
tel. [phone 06 55 50 12 34] on weekdays
ring [phone 020 7946 0018] or write
reach me under [phone 0151-555-01234] today
dial [phone (030) 5550-198] and wait
his mobile is [phone 0664 555 0123], he said
pay with [card 4000.1234.5678.9010] please
card no. [card 4111/1111/1111/1111] expires 04/27
the card [card 5500.0000.0000.0004] was declined
charge [card 3400/0000/0000/0009] for the room
host [ip 10 . 0 . 0 . 12] did not answer
server at [ip 192.168.[.]1.20] is down
from [ip 172 . 16 . 4 . 9] to the gateway
in 2019 we sold 1,250 units for $3.50 each
the meeting is on 12.05.2021 at 14:30
version 2.10.3 fixes 17 bugs
see pages 12-15 and table 4.2
ISBN 978-3-16-148410-0 is out of print
order 2023-000451 was sent on 2023-04-18
it rose by 3.5 % to 1 204 567 in 1998
chapter 7, verse 12, line 3
the score was 3:2 after 90 minutes
from 1914 to 1918 and from 1939 to 1945
room 204 is 25 m2 and costs 1 100 a month
add 250 g of sugar, 3 eggs and 100 ml of milk
12 34 56 are the next 3 numbers
@anna and @bob liked this 5 times
the ratio 16/9 is 1.7778, not 1.3333
article 12 (3) of law 45/2001
id 4041894974 was seen 12 times
it took 404 189 497 steps in 12.5 hours
phone: [phone 312.555.0188] or by post
call [phone 415.555.0123] before 6 pm
fax [phone 030.5550.1987], room 4
her number, [phone 646-555-0175], is new
[phone 0171 555 0142] is my number
tel: [phone (0221) 5550 177]
ask under [phone 555 0142 20] for him
the shop at [phone 415-555-0136] is closed
she has [phone 718-555-0104] as her number
fax. [phone 040-555-0177] or [phone 0341-555-0120]
call [phone 555-0144-20] and wait
he lived there in 1939-1945 and 1950-1955
between 1871-1914 and 1918-1933 it grew
the years 2001-2004, 2009-2011 and 2015 were dry
models 1000-2000-3000 and 100-200-300 are sold out
sizes 10-20-30 or 40-50-60 fit most
ISBN 3-16-148410-X and ISBN 0-306-40615-2
ISBN 978-0-306-40615-7, 240 pages
see ISBN 978 3 16 148410 0 for more
IBAN DE89 3704 0044 0532 0130 00 at the bank
IBAN: GB29 NWBK 6016 1331 9268 19
account FR14 2004 1010 0505 0001 3 is closed
invoice 2023-10-000451 is due on 2023-11-30
invoice no. 100-2023-0451 of 12.03.2023
order no. 4500-118823-07 has 3 parts
part number 12-3456-789 fits both
case 2021/12345-67 was closed in 2022
ticket 2024.118.0042 is open since 09:15
from 2019-01-31 to 2020-12-31 and after
on 01.02.2019, 03.04.2020 and 05.06.2021
figures of 1.250.000 and 2.750.500 euros
it has 123 456 789 rows and 12 345 678 keys
release 10.4.2.1188 replaces 10.4.1.1102
chapter 1.2.3.4 and section 10.11.12
""".splitlines()

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\n|[(\[{<]\s*(?i:at|dot)\s*[)\]}>]|[^\w\s]|[^\W]")
#: For Arrow, whose \s lacks some spaces: any text with an at in brackets matches.
_SPELLED_AT = r"[(\[{<]\W*(?i:at)\W*[)\]}>]"
_MARK = re.compile(r"\[(email|ip|card|phone) ((?:[^\[\]]|\[[^\]]*\])*)\]")


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_addresses(text: str) -> list[Span]:
    """Matches of _EMAIL, found from each @ backwards: searching forwards takes quadratic
    time in long runs of letters."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start)
        if match:
            found.append(("email", start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def base_personal_data(text: str) -> list[Span]:
    """Addresses, cards and phone numbers in their usual forms, leftmost first per kind."""
    found = email_addresses(text)
    # Leading zeros go first, as numbers of thousands of digits can't be converted.
    small = lambda part: len(part) <= 3 and int(part or 0) <= 255
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(small(p.lstrip("0")) for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        number = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(number) <= 19 and passes_luhn(number):
            found.append(("card", match.start(), match.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _is_spelled(token: str) -> bool:
    """Whether a token is an at or dot in brackets."""
    return token[0] in "([{<" and len(token) > 1


def _shape(token: str) -> str:
    if _is_spelled(token):
        return {"at": "@", "dot": "."}[token[1:-1].strip().lower()]
    if token[0].isdigit():
        return f"d{min(len(token), 9)}"
    if token[0].isalpha():
        return ("X" if token[0].isupper() else "x") + ("1" if len(token) == 1 else "")
    return token if token in ".,-/()[]@:%$\n" else "?"


def shape_features(tokens: list[str]) -> list[list[str]]:
    """What the field sees of each token: its shape and those of its neighbours."""
    shapes = ["<", "<", *map(_shape, tokens), ">", ">"]
    return [[f"0{b}", f"-{a}", f"+{c}", f"-0{a}_{b}", f"0+{b}_{c}", f"-0+{a}_{b}_{c}", f"--{z}_{a}", f"++{c}_{d}"]
            for z, a, b, c, d in zip(shapes, shapes[1:], shapes[2:], shapes[3:], shapes[4:], strict=False)]


class Field:
    """Weights of a linear-chain conditional random field over TAGS."""

    def __init__(self, names: dict[str, int]) -> None:
        self.names = names
        self.emit = np.zeros((len(names) + 1, len(TAGS)))
        self.move = np.zeros((len(TAGS), len(TAGS)))

    def rows(self, tokens: list[str]) -> np.ndarray:
        """Feature numbers of each token; unseen features share a row of zeros."""
        unseen = len(self.names)
        return np.array([[self.names.get(f, unseen) for f in fs] for fs in shape_features(tokens)])

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each token sequence."""
        tags: list[np.ndarray] = [np.zeros(0, np.int8)] * len(sequences)
        # Sequences decoded together differ in length by less than half, so that a very long
        # one doesn't pad all others to its length.
        groups: dict[int, list[int]] = {}
        for k, tokens in enumerate(sequences):
            if tokens:
                groups.setdefault(len(tokens).bit_length(), []).append(k)
        for group in groups.values():
            for k, found in zip(group, self._viterbi([sequences[k] for k in group]), strict=True):
                tags[k] = found
        return tags

    def _viterbi(self, sequences: list[list[str]]) -> list[np.ndarray]:
        size = np.array([len(s) for s in sequences])
        scores = np.zeros((len(sequences), size.max(), len(TAGS)))
        for k, tokens in enumerate(sequences):
            scores[k, :len(tokens)] = self.emit[self.rows(tokens)].sum(axis=1)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for at in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.move
            live = (at < size)[:, None]
            back[:, at] = np.where(live, paths.argmax(axis=1), np.arange(len(TAGS)))
            best = np.where(live, paths.max(axis=1) + scores[:, at], best)
        tags = np.zeros(scores.shape[:2], np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for at in range(scores.shape[1] - 1, 0, -1):
            tags[:, at - 1] = back[np.arange(len(sequences)), at, tags[:, at]]
        return [row[:n] for row, n in zip(tags, size, strict=True)]


def read_labelled(line: str) -> tuple[list[str], np.ndarray]:
    """Tokens and tag numbers of a line in the notation of LABELLED_LINES."""
    tokens, tags, at = [], [], 0
    for mark in [*_MARK.finditer(line), None]:
        parts = [(line[at:mark.start() if mark else None], 0)] + ([(mark[2], TAGS.index(mark[1]))] if mark else [])
        for text, tag in parts:
            words = _TOKEN.findall(text)
            tokens += words
            tags += [tag] * len(words)
        at = mark.end() if mark else at
    return tokens, np.array(tags)


def train_field(lines: list[str], rounds: int = 60, penalty: float = 0.02) -> Field:
    """Fit a field to labelled lines by gradient steps on their likelihood."""
    data = [read_labelled(line) for line in lines]
    field = Field({f: k for k, f in enumerate(sorted({f for t, _ in data for fs in shape_features(t) for f in fs}))})
    seen = [np.full(w.shape, 1e-6) for w in (field.emit, field.move)]
    rows = [field.rows(tokens) for tokens, _ in data]
    for _ in range(rounds):
        for (_, tags), features in zip(data, rows, strict=True):
            scores, move = field.emit[features].sum(axis=1), np.exp(field.move)
            local = np.exp(scores - scores.max(axis=1, keepdims=True))
            ahead, behind = local.copy(), np.ones_like(local)
            for at in range(1, len(tags)):
                ahead[at] *= ahead[at - 1] @ move
                ahead[at] /= ahead[at].sum()
            for at in range(len(tags) - 2, -1, -1):
                behind[at] = move @ (local[at + 1] * behind[at + 1])
                behind[at] /= behind[at].sum()
            chance = ahead * behind
            chance /= chance.sum(axis=1, keepdims=True)
            pairs = ahead[:-1, :, None] * move * (local[1:] * behind[1:])[:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            emit, moved = np.zeros_like(field.emit), -pairs.sum(axis=0)
            np.add.at(emit, features, (np.eye(len(TAGS))[tags] - chance)[:, None, :])
            np.add.at(moved, (tags[:-1], tags[1:]), 1)
            for weights, slope, total in zip((field.emit, field.move), (emit, moved), seen, strict=True):
                slope -= penalty / len(data) * weights
                total += slope ** 2
                weights += 0.2 * slope / np.sqrt(total)
    field.emit[-1] = 0
    return field


def windows(text: str) -> Iterator[list[re.Match]]:
    """Stretches of tokens within REACH of a token with a digit or @, and within four times
    that of a spelled-out sign, as no pattern finds the long addresses around these."""
    tokens = list(_TOKEN.finditer(text))
    last, part = -1, []
    marks = [k for k, t in enumerate(tokens) if "0" <= t[0][0] <= "9" or t[0] == "@"]
    if spelled := [k for k, t in enumerate(tokens) if _is_spelled(t[0])]:
        steps = range(-3 * REACH, 3 * REACH + 1, REACH)
        marks = sorted({*marks, *(min(max(0, k + n), len(tokens) - 1) for k in spelled for n in steps)})
    for k in marks:
        if part and k - REACH > last:
            yield part
            part = []
        part += tokens[max(last + 1, k - REACH):k + REACH + 1]
        last = max(last, min(k + REACH, len(tokens) - 1))
    if part:
        yield part


def tagged_spans(parts: list[list[re.Match]], field: Field) -> list[list[Span]]:
    """Runs of tokens with one kind of tag in each window; those with too few digits, and
    addresses without an @ or at inside, don't count."""
    least = {"email": 0, "ip": 4, "card": 14, "phone": 7}
    found = []
    for part, tags in zip(parts, field.decode([[t[0] for t in p] for p in parts]) if parts else [], strict=True):
        cuts = [0, *(np.flatnonzero(np.diff(tags)) + 1), len(tags)]
        spans = [(TAGS[tags[a]], part[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if tags[a]]
        found.append([(kind, run[0].start(), run[-1].end()) for kind, run in spans
                      if sum(len(t[0]) for t in run if t[0][0].isdigit()) >= least[kind]
                      and (kind != "email" or any(t[0] == "at" or _shape(t[0]) == "@" for t in run[1:-1]))])
    return found


def find_personal_data(docs: DataFrame, lines: list[str] | None = None) -> DataFrame:
    """(doc_id, spans) for every text; kinds email, ip, card and phone.

    What the fixed patterns find is base; what the field, trained on ``lines``, finds
    elsewhere is added. ``docs`` has doc_id and text; nothing else is read. Null and empty texts
    have no spans.
    """
    field = train_field(LABELLED_LINES if lines is None else lines)

    def find(column: pa.Array) -> Iterator[tuple[int, list[Span], list[Span]]]:
        for chunk in text_chunks(column):
            spelled = np.flatnonzero(pc.match_substring_regex(column.slice(chunk.first, len(chunk.bounds) - 1), _SPELLED_AT))
            rows = (np.union1d(rows_with_run(chunk, "0123456789@", 1), spelled) + chunk.first).tolist()
            texts = [column[row].as_py() for row in rows]
            parts = [list(windows(text)) for text in texts]
            spans = iter(tagged_spans([p for own in parts for p in own], field))
            for row, text, own in zip(rows, texts, parts, strict=True):
                base = base_personal_data(text)
                yield row, base, free_spans([s for _ in own for s in next(spans)], base)

    return scan_texts(docs, KINDS, lambda: find)
