"""Format-preserving pseudonyms for personal data in texts.

Each value that passes its format's own test (Luhn and mod-97 check digits,
real calendar days, octets up to 255 ...) is numbered within the set of all
values of its format, and a keyed Feistel network permutes these numbers.  So a
card number stays a valid card number, and equal values get equal pseudonyms in
all documents, while different ones never share one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
BLOCK = 64  # characters permuted together
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal() - dt.date(1900, 1, 1).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of range(size): a balanced Feistel network, applied again while the result lies outside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            text = f"{kind}:{size}:{step}:".encode() + right.to_bytes(width, "big")
            stream = hashlib.shake_128(key + b"\0" + text).digest(width)
            left, right = right, left ^ int.from_bytes(stream, "big") & mask
        value = left << half | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, kind: str, alphabets: Sequence[str] | None = None) -> str:
    """Permute a text among all that have the same kind of character at each place.

    Without ``alphabets``, digits stay digits and letters keep their case;
    every other character stays as it is.  A long text is permuted in blocks,
    each in a way that depends on all before it.
    """
    alphabets = alphabets or [next((a for a in (DIGITS, UPPER, LOWER) if c in a), c) for c in text]
    if len(text) > BLOCK:
        out, before = [], hashlib.sha256(kind.encode())
        for at in range(0, len(text), BLOCK):
            part = text[at:at + BLOCK]
            out.append(permute_characters(part, key, f"{kind}:{before.hexdigest() if at else ''}", alphabets[at:at + BLOCK]))
            before.update(part.encode())
        return "".join(out)
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets, strict=True):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permute(value, size, key, kind)
    out = []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """Put new digits in the places of the old ones."""
    left = iter(digits)
    return "".join(next(left) if c in DIGITS else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if len(set(digits)) == 1 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    inner = permute_characters(digits[1:-1], key, "card")
    return _refill(text, digits[0] + inner + luhn_digit(digits[0] + inner))


def _phone(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    local = digits[-10:]
    alphabets = [DIGITS[2:] if i in (0, 3) and c in DIGITS[2:] else DIGITS for i, c in enumerate(local)]
    return _refill(text, digits[:-10] + permute_characters(local, key, "phone", alphabets))


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    value = ((int(area) - 1 - (int(area) > 666)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key, "social"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area + 1 >= 666):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    value = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _number(text: str) -> int:
    """Letters as 10 to 35, as the mod-97 test reads them."""
    return int("".join(str(int(c, 36)) for c in text))


def _bank(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if _number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    inner = permute_characters(plain[4:], key, "bank")
    new = iter(f"{plain[:2]}{98 - _number(inner + plain[:2] + '00') % 97:02d}{inner}")
    return "".join(" " if c == " " else next(new) for c in text)


def _date(text: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split(r"([-/.])", text)
    if len(a) == 4:
        order = (0, 1, 2)
    else:  # month first with slashes, unless only day first makes a date
        order = (2, 0, 1) if mark == "/" and int(a) <= 12 else (2, 1, 0)
    parts = [a, b, c]
    try:
        day = dt.date(*(int(parts[i]) for i in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    new = dt.date.fromordinal(permute(day, DAYS, key, "date") + FIRST_DAY)
    for i, value in zip(order, (new.year, new.month, new.day), strict=True):
        parts[i] = f"{value:0{4 if len(parts[i]) == 4 else 2}d}"
    return mark.join(parts)


def _email(text: str, key: bytes) -> str | None:
    rest, _, top = text.rpartition(".")
    return f"{permute_characters(rest.lower(), key, 'email')}.{top.lower()}"


def _access_key(text: str, key: bytes) -> str | None:
    return text[:4] + permute_characters(text[4:], key, "access key")


def _secret(text: str, key: bytes) -> str | None:
    name, mark, value = re.match(r"(\w+)(\s*[=:]\s*[\"']?)(.*)", text, re.DOTALL).groups()
    return name + mark + permute_characters(value, key, "secret")


# What may be a value of each kind, tried in this order, and what replaces it.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),  # and the name before it, see _places
    "access_key": (r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", _access_key),
    "secret": (r"\b(?i:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*[\"']?[\w+/-]{8,}", _secret),
    "bank": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _bank),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    "date": (r"(?<![\w./-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\w/-]|\.\d)", _date),
    "social": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    "card": (r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])", _card),
    "phone": (r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])", _phone),
}
_PATTERNS = {kind: (re.compile(pattern, re.ASCII), new) for kind, (pattern, new) in KINDS.items()}
# What every value of a kind holds, a digit if not listed; texts without it need no search for that kind.
_NEEDED = {"email": re.compile("@"), "access_key": re.compile("A[KS]IA"), "secret": re.compile("[=:]")}
_DIGIT = re.compile("[0-9]")


_NAME_MARKS = "_.%+-"  # with letters and digits, what may stand before an email's @


def _places(kind: str, pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Where values of a kind may stand."""
    before = 0
    for match in pattern.finditer(text):
        start, end = match.span()
        if kind == "email":  # read the name backwards from the @, so that long runs of letters are read once
            head = text[before:start]
            name = head[len(head.rstrip(DIGITS + UPPER + LOWER + _NAME_MARKS)):].lstrip(_NAME_MARKS)
            before = end if name else start + 1
            if not name:
                continue
            start -= len(name)
        yield start, end


def pseudonymize(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of the replaced values in order of place.

    Where two values overlap, the kind that stands first in ``KINDS`` counts.
    """
    found: list[tuple[int, int, str, str]] = []
    for kind, (pattern, new) in _PATTERNS.items():
        if not _NEEDED.get(kind, _DIGIT).search(text):
            continue
        more, at = [], 0
        for start, end in _places(kind, pattern, text):
            while at < len(found) and found[at][1] <= start:
                at += 1
            if at == len(found) or end <= found[at][0]:
                value = new(text[start:end], key)
                if value is not None:
                    more.append((start, end, value, kind))
        found = sorted(found + more)
    out, at = [], 0
    for start, end, value, _ in found:
        out += [text[at:start], value]
        at = end
    return "".join([*out, text[at:]]), [kind for *_, kind in found]


def replace_personal_data(df: DataFrame, key: str, text: str = "text", kinds: str = "replaced") -> DataFrame:
    """Replace personal data in the text column and list the kinds of the replaced values.

    A null text stays null, with an empty list.  Values that fail their
    format's test stay.  Other columns stay; a column that already has the
    name of the new one is replaced.
    """
    own = df.drop(kinds)
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = [(None, []) if t is None else pseudonymize(t, secret) for t in batch.column(text).to_pylist()]
                new = pa.array([r[0] for r in rows], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(new if n == text else batch.column(n) for n in batch.schema.names), pa.array([r[1] for r in rows], pa.list_(pa.string()))],
                    names=[*batch.schema.names, kinds])

    return own.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), f"`{kinds}` array<string>"]))
