"""Find secrets: fixed patterns, and strings that a tokenizer can't shorten.

A byte-pair vocabulary learned from text packs several characters of any word or name into
a token. Random strings come out at few characters a token, which exposes keys of unknown
form. Digests and identifiers are random too but public, and are left out.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tallyframe.llm.text_arrays import rows_with_run, text_chunks
from tallyframe.llm.text_spans import Span, free_spans, scan_texts

KINDS = ["assign", "access", "hex", "random"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings of 20 characters or more with fewer characters a token than this are random.
CHARS_PER_TOKEN = 2.0

_ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hexadecimal digests, UUIDs and plain numbers. Words have no form that a random key can't have.
_KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+")


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks are in the .tiktoken file at ``path``."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def base_secrets(text: str, hexadecimal: bool = True) -> list[Span]:
    """Assigned secrets, access keys and, unless known to be absent, long hexadecimal strings."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if hexadecimal:
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= 16]
    return found


def random_strings(text: str, vocabulary: tiktoken.Encoding) -> list[Span]:
    """Long strings with few characters a token that aren't digests, identifiers or numbers."""
    return [("random", m.start(), m.end()) for m in _LONG.finditer(text) if not _KNOWN.fullmatch(m[0])
            and len(m[0]) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(m[0]))]


def find_secrets(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, spans) for every text; kinds assign, access and hex are base, random is added.

    ``vocabulary_path`` is a .tiktoken file that every executor can open. ``docs`` has doc_id
    and text; nothing else is read. Null and empty texts have no spans. Random strings that
    overlap a base span are not listed again.
    """
    def make_finder():
        vocabulary = load_vocabulary(vocabulary_path)

        def find(column: pa.Array) -> Iterator[tuple[int, list[Span], list[Span]]]:
            for chunk in text_chunks(column):
                hexadecimal = set(rows_with_run(chunk, "0123456789abcdef", 16))
                long = set(rows_with_run(chunk, ascii_letters + digits + "+/_=-", 20))
                for row in range(len(chunk.bounds) - 1):
                    text = column[chunk.first + row].as_py()
                    base = base_secrets(text, row in hexadecimal)
                    added = free_spans(random_strings(text, vocabulary), base) if row in long else []
                    if base or added:
                        yield chunk.first + row, base, added
        return find

    return scan_texts(docs, KINDS, make_finder)
