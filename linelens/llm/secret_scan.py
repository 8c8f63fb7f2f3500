"""Secrets in texts, confirmed by the structure of what they encode.

Three pattern kinds report what looks like a secret: ``assign`` (a value given
to a name such as password or api_key), ``access`` (access key ids) and
``hex`` (long lower-case hex runs). Further kinds are reported only after the
candidate has been decoded and parsed:

- ``token``: three dot-separated base64url parts whose first part is a JSON
  header naming a signature algorithm and whose second part is JSON too;
- ``key``: base64 or hex, with or without PEM lines around it, that decodes to
  a private key: ASN.1 whose nested lengths fill the value exactly and whose
  first element is a version number, or an OpenSSH key container. It may be
  wrapped over lines, whose ends may be escaped as in JSON strings.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "key")

SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Tried once per run of letters: a run is read up to its first "eyJ", which begins the token.
TOKEN = re.compile(
    r"(?<![A-Za-z0-9_-])[A-Za-df-z0-9_-]*+(?:e(?!yJ)[A-Za-df-z0-9_-]*+)*+"
    r"(eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)"
)
PEM_MARK = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]*PRIVATE KEY)-----")
PEM_BODY = re.compile(r"[A-Za-z0-9+/=\s:,.\\-]*+")
# Line ends inside an encoded value, as such or escaped, and escaped slashes.
BREAK = re.compile(r"(?:\\+(?:[nrt]|(?=/))|[ \t]*\\?[\r\n][ \t]*)+")
BASE64 = re.compile(r"[A-Za-z0-9+/]+")
ESCAPED = re.compile(r"\\+[nrt]?|\s")
PADDING = re.compile(r"={0,2}")
HEX_DIGITS = re.compile(r"[0-9A-Fa-f]+")
# How the tag and length of an ASN.1 sequence, or an OpenSSH container, begin in
# base64 and hex. The letter of an escaped line end before them isn't theirs.
BASE64_KEY = re.compile(
    r"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\[nrt]M))[A-I]|b(?:(?<![A-Za-z0-9+/]b)|(?<=\\[nrt]b))3BlbnNzaC1rZXktdjE"
)
HEX_KEY = re.compile(r"30(?<![0-9]30)[0-9A-Fa-f]{2}")

OPENSSH = b"openssh-key-v1\0"
# No form of private key has more elements, and OpenSSH writes one key per container.
MOST_PARTS = 10

# Bytes of a decoded value from an offset on, at most as many as asked for.
Read = Callable[[int, int], bytes]


def _element(read: Read, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 element at ``at``."""
    head = read(at, 6)
    if len(head) < 2 or head[1] == 0x80:
        return None
    size = max(0, head[1] - 0x80)
    if size > 4 or len(head) < 2 + size:
        return None
    start = at + 2 + size
    return head[0], start, start + (int.from_bytes(head[2 : 2 + size], "big") if size else head[1])


def _container_size(read: Read) -> int:
    """Bytes of an OpenSSH container by its own lengths; 0 if they can't be followed."""

    def number(at: int) -> int:
        return int.from_bytes(field, "big") if len(field := read(at, 4)) == 4 else 1 << 32

    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number(at)
    keys = number(at)
    if keys > MOST_PARTS:
        return 0
    at += 4
    for _ in range(keys + 1):  # public keys and the private part
        at += 4 + number(at)
    return at


def _key_size(read: Read) -> int:
    """Bytes of the private key that a value starts with, by its own lengths; 0 if it is none.

    Only tags and lengths are read, so a key costs the same however long it says it is.
    """
    if read(0, len(OPENSSH)) == OPENSSH:
        return _container_size(read)
    outer = _element(read, 0)
    if not outer or outer[0] != 0x30:
        return 0
    at, parts = outer[1], 0
    while at < outer[2]:
        inner = _element(read, at)
        if not inner or inner[2] > outer[2] or parts == MOST_PARTS:
            return 0
        # Every private key form starts with a small version number.
        if parts == 0 and (inner[0] != 0x02 or inner[2] - inner[1] != 1 or read(inner[1], 1) not in (b"\0", b"\1")):
            return 0
        at, parts = inner[2], parts + 1
    return outer[2] if parts >= 3 else 0


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an OpenSSH key container or an ASN.1 private key."""
    return data.startswith(OPENSSH) or 0 < _key_size(lambda at, n: data[at : at + n]) == len(data)


class _Stretch:
    """Letters of encoded text from a position on, without the line ends between them."""

    def __init__(self, text: str, at: int, kind: re.Pattern):
        self.places, self.counts, pieces = [], [0], []
        while piece := kind.match(text, at):
            pieces.append(piece[0])
            self.places.append(at)
            self.counts.append(self.counts[-1] + len(piece[0]))
            self.end = at = piece.end()
            if gap := BREAK.match(text, at):
                at = gap.end()
        self.letters = "".join(pieces)

    def index(self, place: int) -> int:
        """Number of the letter at a text position."""
        piece = bisect_right(self.places, place) - 1
        return self.counts[piece] + place - self.places[piece]

    def piece_end(self, index: int) -> int:
        """Number of the letter after the unbroken piece that holds a letter."""
        return self.counts[bisect_right(self.counts, index)]

    def place_after(self, index: int) -> int:
        """Text position right after a letter."""
        piece = bisect_right(self.counts, index) - 1
        return self.places[piece] + index - self.counts[piece] + 1


def _key_spans(text: str) -> set[tuple[int, int]]:
    """Spans of base64 and hex values that are private keys."""
    spans = set()
    # Letters and bytes of a group, and the fewest letters of a key.
    for starts, kind, decode, group, size, least in (
        (BASE64_KEY, BASE64, _unbase64, 4, 3, 40),
        (HEX_KEY, HEX_DIGITS, _unhex, 2, 1, 16),
    ):
        stretch = None
        for start in starts.finditer(text):
            at = start.start()
            if stretch is None or at >= stretch.end:
                stretch = _Stretch(text, at, kind)
            first = stretch.index(at)

            def read(offset: int, n: int, letters=stretch.letters, first=first) -> bytes:
                skip = offset % size
                begin = first + offset // size * group
                part = letters[begin : begin + -(-(skip + n) // size) * group]
                return decode(part[:-1] if len(part) % group == 1 else part)[skip : skip + n]

            count = -(-_key_size(read) * group // size)
            last = first + count - 1
            if count >= least and last < len(stretch.letters) and stretch.piece_end(last) == last + 1:
                end = stretch.place_after(last)
            elif start[0][0] == "b" and stretch.piece_end(first) - first >= 40:
                # A container that is cut off is still a key.
                end = stretch.place_after(stretch.piece_end(first) - 1)
            else:
                continue
            spans.add((at, PADDING.match(text, end).end() if group == 4 else end))
    return spans


def _armoured_spans(text: str) -> list[tuple[int, int]]:
    """Spans of private keys between PEM lines, each from the last opening line before its end."""
    spans, opened = [], None
    for mark in PEM_MARK.finditer(text):
        if mark[1] == "BEGIN":
            opened = mark
        elif opened and opened[2] == mark[2]:
            if PEM_BODY.fullmatch(text, opened.end(), mark.start()):
                if is_private_key(_unbase64(ESCAPED.sub("", text[opened.end() : mark.start()]))):
                    spans.append((opened.start(), mark.end()))
            opened = None
    return spans


def _unhex(text: str) -> bytes:
    return bytes.fromhex(text[: len(text) // 2 * 2])


def _unbase64(text: str) -> bytes:
    text = text.replace("-", "+").replace("_", "/").rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether the first two dot-separated parts decode to a token's header and claims."""
    try:
        header, claims = (json.loads(_unbase64(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text in code points, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    runs = [m.span() for m in HEX.finditer(text)]
    found += [("hex", *span) for span in runs]
    if "eyJ" in text:
        found += [("token", *m.span(1)) for m in TOKEN.finditer(text) if is_signed_token(m[1])]
    armoured = _armoured_spans(text) if "PRIVATE KEY-----" in text else []
    found += [("key", a, b) for a, b in armoured]
    begins = [a for a, _ in armoured]
    for a, b in _key_spans(text):
        around = bisect_right(begins, a) - 1
        if around < 0 or b > armoured[around][1]:
            found.append(("key", a, b))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and ``secrets``, all spans of the whole
    text (code points, end exclusive) by start, then kind.

    A null or empty text has no spans. Null and repeated keys are carried
    through; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(x.as_py() or "")] for x in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[key, "secrets"])

    plain = docs.select(F.col(key), F.col(text))
    return plain.mapInArrow(scan, f"`{key}` {plain.schema[0].dataType.simpleString()}, secrets {SPANS}")
