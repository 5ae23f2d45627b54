"""Finding passwords, keys and tokens in texts, also where they are encoded, and blanking them."""

from __future__ import annotations

import base64
import bisect
import codecs
import re
import zlib
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_HEX = 6, 20, 24
ACCESS = re.compile(r"AKIA[A-Z0-9]{%d,}" % (SHORTEST_ACCESS - 4))
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % SHORTEST_HEX)

#: A byte in URL encoding, however often its percent sign was encoded again.
URL_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
URL_BYTES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
#: The shortest secret has 12 characters, which are 16 in base64.
SHORTEST_BASE64 = 16
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}(?![A-Za-z0-9+/_-])" % SHORTEST_BASE64)
#: A word in base64 with the lines that go on with it; line breaks may be escaped, as in JSON.
BASE64_LINES = re.compile(r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}
    (?:(?:\r?\n|(?:\\r)?\\n)[ \t]*[A-Za-z0-9+/_-]+(?=={0,2}[ \t]*(?:[\r\n\\"'<]|\Z)))+={0,2}""" % SHORTEST_BASE64, re.VERBOSE)
LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
SEPARATOR = re.compile("[/_-]")
#: What text does not hold: control characters, and what stands for bytes that are no characters.
UNREADABLE = re.compile("[\0-\x08\x0e-\x1f\x7f-\x9f\ufffd]")
#: As many characters in a row as the shortest secret has; binary data without them can't hold one, encoded or not.
ROOM_FOR_SECRET = re.compile("[\x20-\x7e]{12}")

Span = tuple[str, int, int]
#: Decoded part of a layer: where it lies in the layer, and in the layer that it was decoded from.
Edit = tuple[int, int, int, int]


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand in the text as they are: (kind, start, end), by start and then kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def rewritten(text: str, parts: list[tuple[int, int, str]]) -> tuple[str, list[Edit]]:
    """The text with parts (start, end, replacement) replaced, and where they lie before and after."""
    out, edits, at, length = [], [], 0, 0
    for start, end, new in parts:
        out += [text[at:start], new]
        length += start - at
        edits.append((length, length + len(new), start, end))
        length += len(new)
        at = end
    return "".join(out) + text[at:], edits


def unwrap_url(text: str) -> list[tuple[int, int, str]]:
    """Percent-encoded bytes; each character keeps the span of its own bytes."""
    parts = []
    for m in URL_BYTES.finditer(text) if "%" in text else ():
        encoded = list(URL_BYTE.finditer(text, *m.span()))
        raw = bytes(int(x[1], 16) for x in encoded)
        try:
            chars = raw.decode("utf-8")
        except UnicodeDecodeError:
            chars = raw.decode("latin-1")
            raw = b""
        at, used = m.start(), 0
        for c in chars:
            used += len(c.encode("utf-8")) if raw else 1
            parts.append((at, encoded[used - 1].end(), c))
            at = encoded[used - 1].end()
    return parts


def unwrap_unicode(text: str) -> list[tuple[int, int, str]]:
    """Escapes such as \\u0041, \\u{41} and \\x41. Halves of a pair of surrogates are left as they are."""
    parts = []
    for m in UNICODE_ESCAPE.finditer(text) if "\\" in text else ():
        code = int(m[1] or m[2] or m[3], 16)
        if code < 0x110000 and not 0xD800 <= code < 0xE000:
            parts.append((*m.span(), chr(code)))
    return parts


def unwrap_base64(text: str) -> list[tuple[int, int, str]]:
    """Words in base64, plain or URL-safe and also over several lines, whose bytes are text, compressed or not."""
    parts, at = [], 0
    for m in BASE64_LINES.finditer(text):
        end, decoded = joined_lines(m[0])
        if decoded:
            parts += [*single_words(text, at, m.start()), (m.start(), m.start() + end, decoded)]
            at = m.start() + end
    return parts + single_words(text, at, len(text))


def joined_lines(block: str) -> tuple[int, str | None]:
    """What the lines of a block decode to together, and where they end; a last line that is no base64 is left out."""
    breaks = list(LINE_BREAK.finditer(block))
    widths = [b.start() - a.end() for a, b in zip(breaks, breaks[1:])]
    if widths and (min(widths) < max(widths) or len(block.rstrip("=")) - breaks[-1].end() > widths[0]):
        return 0, None
    whole = readable(base64_bytes(LINE_BREAK.sub("", block)))
    if not whole or UNREADABLE.search(whole):
        end = breaks[-1].start()
        shorter = readable(base64_bytes(LINE_BREAK.sub("", block[:end])))
        if shorter and not UNREADABLE.search(shorter):
            return end, shorter
    return len(block), whole


def single_words(text: str, at: int, until: int) -> list[tuple[int, int, str]]:
    parts = []
    for m in BASE64.finditer(text, at, until):
        decoded = readable(base64_bytes(m[0]))
        words = [] if decoded and readable_until(m[0], 0) else separated_words(m[0])
        if decoded and not words:
            parts.append((*m.span(), decoded))
        parts += [(m.start() + start, m.start() + end, new) for start, end, new in words]
    return parts


def base64_bytes(word: str) -> bytes:
    """Bytes of a word in base64 with or without padding; a last character that is too few for a byte is left out."""
    word = word.rstrip("=").replace("-", "+").replace("_", "/")
    word = word[:len(word) - (len(word) % 4 == 1)]
    return base64.b64decode(word + "=" * (-len(word) % 4))


def separated_words(run: str) -> list[tuple[int, int, str]]:
    """Words in base64 between separators, as in the path of a URL. The words may hold the same characters themselves."""
    cuts = [m.start() for m in SEPARATOR.finditer(run)]
    ends = [*cuts, len(run)]
    words, at = [], 0
    for i, start in enumerate([0, *(c + 1 for c in cuts)]):
        if start < at or len(run) - start < SHORTEST_BASE64:
            continue
        last = bisect.bisect_right(ends, readable_until(run, start)) - 1
        end = ends[max(i, last)]
        decoded = readable(base64_bytes(run[start:end])) if end - start >= SHORTEST_BASE64 else None
        if decoded:
            words.append((start, end, decoded))
            at = end
    return words


def readable_until(run: str, start: int) -> int:
    """Where the base64 from `start` on stops to give text or a compressed stream."""
    width = SHORTEST_BASE64
    while True:
        raw = base64_bytes(run[start:start + width])
        if is_compressed(raw):
            raw = base64_bytes(run[start:])
            stream = zlib.decompressobj(47)
            try:
                stream.decompress(raw)
            except zlib.error:
                return start
            size = len(raw) - len(stream.unused_data)
            return start - size * 4 // -3 if stream.unused_data else len(run)
        encoding = encoding_of(raw)
        text = codecs.getincrementaldecoder(encoding)("replace").decode(raw)
        wrong = UNREADABLE.search(text)
        if wrong:
            return start - len(text[:wrong.start()].encode(encoding)) * 4 // -3
        if start + width >= len(run):
            return len(run)
        width *= 2


def is_compressed(raw: bytes) -> bool:
    return raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78" and len(raw) > 2 and (raw[0] * 256 + raw[1]) % 31 == 0


def inflated(raw: bytes) -> bytes:
    """The bytes without any layer of compression. Streams that contain themselves end when they come up again."""
    seen = set()
    while is_compressed(raw) and raw not in seen:
        seen.add(raw)
        out, rest = [], raw
        while is_compressed(rest):
            stream = zlib.decompressobj(47)
            try:
                out.append(stream.decompress(rest))
            except zlib.error:
                break
            rest = stream.unused_data
        if not out:
            break
        raw = b"".join(out)
    return raw


def encoding_of(raw: bytes) -> str:
    """UTF-16 if the bytes start with its mark or every fifth is zero at least, else UTF-8."""
    if raw[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return "utf-16-le" if raw[:2] == codecs.BOM_UTF16_LE else "utf-16-be"
    if 5 * raw.count(0) < len(raw) or not raw:
        return "utf-8"
    return "utf-16-le" if raw[1::2].count(0) > raw[::2].count(0) else "utf-16-be"


def readable(raw: bytes) -> str | None:
    """The bytes as text, inflated first if they are compressed; None if they are mostly no text and too broken for a secret."""
    raw = inflated(raw)
    text = raw.decode(encoding_of(raw), "replace")
    return text if 4 * len(UNREADABLE.findall(text)) <= len(text) or ROOM_FOR_SECRET.search(text) else None


UNWRAPPERS = (unwrap_url, unwrap_unicode, unwrap_base64)


def origin(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Where characters start..end of a layer come from in the layer before; a decoded part counts as a whole."""
    def place(at: int, side: int) -> int:
        i = bisect.bisect_right(edits, at, key=lambda e: e[0]) - 1
        if i < 0:
            return at + side
        _, new_end, old_start, old_end = edits[i]
        if at < new_end:
            return old_end if side else old_start
        return old_end + at - new_end + side

    return place(start, 0), place(end - 1, 1)


def all_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The plain secrets of a text, and these together with the ones found in its decoded layers.

    Every layer is decoded in each known way, and what comes out is scanned and decoded again, until nothing new comes
    out. Layers seen before are not taken again, so streams that contain themselves end. Spans are places in the text.
    """
    base = plain_secrets(text)
    found = set(base)
    seen = {text}
    layers: deque[tuple[str, list[list[Edit]]]] = deque([(text, [])])
    while layers:
        layer, history = layers.popleft()
        for unwrap in UNWRAPPERS:
            parts = unwrap(layer)
            if not parts:
                continue
            decoded, edits = rewritten(layer, parts)
            if decoded in seen:
                continue
            seen.add(decoded)
            steps = [*history, edits]
            for kind, start, end in plain_secrets(decoded):
                for step in reversed(steps):
                    start, end = origin(step, start, end)
                found.add((kind, start, end))
            layers.append((decoded, steps))
    return base, in_order(found)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds `base_spans` and `spans` to the rows: secrets as kind:start:end, joined by commas, in code points.

    `base_spans` holds the secrets that stand in the text as they are, `spans` also those in encoded parts. A null or
    empty text has none. Columns with these names are replaced; all others stay.
    """
    @F.pandas_udf("base_spans string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        pairs = [all_secrets(t) for t in texts]
        return pd.DataFrame({"base_spans": [joined(a) for a, _ in pairs], "spans": [joined(b) for _, b in pairs]},
                            dtype=object)

    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("base_spans", "spans")]
    found = scanned(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return rows.select(*kept, found.alias("found")).select(*kept, "found.base_spans", "found.spans")


def blanked(text: str) -> str:
    """The text with every secret, plain or encoded, replaced by its kind in brackets; overlapping ones become one."""
    merged: list[list] = []
    for kind, start, end in all_secrets(text)[1]:
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(end, merged[-1][2])
        else:
            merged.append([kind, start, end])
    return rewritten(text, [(start, end, f"[{kind} removed]") for kind, start, end in merged])[0]


def blank_secrets(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces secrets in the texts; null texts stay null, and no row or column is lost."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(blanked, na_action="ignore")

    return rows.withColumn(text_col, clean(F.col(f"`{text_col}`")))
