"""Anchors and parsers for each kind of PII.

A parser receives the text, the anchor's start offset ``at`` and exclusive end offset ``after``, and
a ``floor`` offset that it must not scan back past. It returns the candidate span and whether it is
valid, or ``None`` if there is no candidate. Regexes are only matched at known offsets; they never
search the text.
"""

from __future__ import annotations

import ipaddress
import re
from base64 import urlsafe_b64decode
from collections.abc import Callable, Container, Sequence
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple


class PiiMatch(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


class Detector(NamedTuple):
    """A parser and the ``anchors`` that trigger it (lowercase, matched case-insensitively)."""

    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], PiiMatch | None]


_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
# Letters and marks of the Latin, Greek and Cyrillic scripts, which separate words with spaces.
_NON_ASCII_LETTERS = "".join(
    chr(code) for code in range(0xC0, 0x530) if chr(code) not in "×÷"
)
_INTERNATIONAL_LOCAL_PART_CHARS = _LOCAL_PART_CHARS | frozenset(_NON_ASCII_LETTERS)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_INTERNATIONAL_DOMAIN = re.compile(
    _DOMAIN.pattern.replace("A-Z", f"{_NON_ASCII_LETTERS}A-Z")
)
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.I | re.A
)
_HANDLE = re.compile(r"[A-Za-z_]\w{1,29}(?![\w@(/]|\.\w)")
_URL_CREDENTIALS = re.compile(r"[^\s/?#@]+(?=@[\w\[])")
_IPV4_OCTETS = re.compile(r"(?:\.[0-9]+){3}")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*(?:\.[0-9]+)*")
_MAC_ADDRESS = re.compile(r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_NEXT_DIGIT_GROUP = re.compile(r"[ -][0-9]")
# Standard card number groupings, restricted to the prefixes of the major issuers.
_FORMATTED_CARD = re.compile(
    r"(?:4[0-9]{3}|5[1-5][0-9]{2}|6011|65[0-9]{2})([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)"
    r"|3[47][0-9]{2}([ .-]?)[0-9]{6}\2[0-9]{5}(?!\w)"
)
_PHONE_DIGITS = re.compile(r"[ ().0-9-]*[0-9]")
_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+[a-z]{2})){1,4}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 80

# Optional text between a keyword and its value, as in "Account no.: 12345678".
_LABEL_SUFFIX = r"""\.?(?:[ _-]?(?i:number|num|no|nr|id)\b\.?)?["']?(?: is)? {0,3}[:=#]? {0,3}["']?"""
_LABELLED_PHONE = re.compile(_LABEL_SUFFIX + r"(\(?[0-9][ ().0-9-]*[0-9])")
_LABELLED_SSN = re.compile(_LABEL_SUFFIX + r"([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?!\w)")
_LABELLED_ACCOUNT = re.compile(
    _LABEL_SUFFIX + r"\b([A-Z]{0,4}[0-9][A-Z0-9]*(?:[ -][0-9]{2,})*)(?!\w)"
)
_ASSIGNED_VALUE = re.compile(
    r"""["']? {0,3}(?::=|=>|[:=]) {0,3}(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"',;&()<>]+))"""
)
_BEARER_TOKEN = re.compile(r" ([\w.~+/-]{15,}[\w/]=*)", re.A)

# Documented access token prefixes, mapped to the pattern of the token body.
_TOKEN_FORMATS = {
    "AKIA ASIA": r"[A-Z0-9]{16}",
    "AIza": r"[\w-]{35}",
    "ghp_ gho_ ghu_ ghs_ ghr_ npm_": r"[A-Za-z0-9]{36,}",
    "github_pat_ glpat- sk- xoxb- xoxp-": r"[\w-]{20,}",
    "hf_ rk_live_ sk_live_": r"[A-Za-z0-9]{24,}",
}
_TOKEN_PATTERNS = {
    prefix: re.compile(body_pattern, re.A)
    for prefixes, body_pattern in _TOKEN_FORMATS.items()
    for prefix in prefixes.split()
}
_DOTTED_BASE64 = re.compile(r"[\w-]+(?:\.[\w-]+)*", re.A)
_PEM_HEADER = re.compile(r"-----BEGIN ((?:[A-Z0-9]{2,9} )?PRIVATE KEY(?: BLOCK)?)-----")
# Keys embedded in JSON or source code may contain escaped newlines.
_PEM_BODY = re.compile(r"(?:[\w\s+/=:,.()\\]++|-(?!-))*+", re.A)
_PEM_BASE64_LINES = re.compile(r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++", re.A)

# IBAN length by country code.
_IBAN_LENGTHS = dict(
    AT=20,
    BE=16,
    BG=22,
    BR=29,
    CH=21,
    CY=28,
    CZ=24,
    DE=22,
    DK=18,
    EE=20,
    ES=24,
    FI=18,
    FR=27,
    GB=22,
    GR=27,
    HR=21,
    HU=28,
    IE=22,
    IS=26,
    IT=27,
    LI=21,
    LT=20,
    LU=20,
    LV=21,
    MT=31,
    NL=18,
    NO=15,
    PL=28,
    PT=25,
    RO=24,
    SA=24,
    SE=24,
    SI=19,
    SK=24,
    TR=26,
    UA=29,
)
_IBAN_PATTERNS = {
    country: re.compile(rf"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?!\w)")
    for country, length in _IBAN_LENGTHS.items()
}


def _parse_email(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    start = _find_run_start(text, at, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, after)
    return PiiMatch(start, domain.end()) if domain and start < at else None


def _parse_international_email(
    text: str, at: int, after: int, floor: int
) -> PiiMatch | None:
    """Parse an email with non-ASCII letters, which ``_parse_email`` matches partially at best."""
    start = _find_run_start(text, at, floor, _INTERNATIONAL_LOCAL_PART_CHARS)
    domain = _INTERNATIONAL_DOMAIN.match(text, after)
    if domain and start < at:
        return PiiMatch(start, domain.end(), not text[start : domain.end()].isascii())
    return None


def _parse_obfuscated_email(
    text: str, at: int, after: int, floor: int
) -> PiiMatch | None:
    """Parse an obfuscated email address such as ``ann [at] example [dot] org``."""
    end = at - (at > floor and text[at - 1] == " ")
    start = _find_run_start(text, end, floor, _INTERNATIONAL_LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, after)
    return PiiMatch(start, domain.end()) if domain and start < end else None


def _parse_handle(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    match = _HANDLE.match(text, after)
    is_delimited = at == 0 or text[at - 1].isspace() or text[at - 1] in "(\"'"
    return PiiMatch(at, match.end()) if match and is_delimited else None


def _parse_url_credentials(
    text: str, at: int, after: int, floor: int
) -> PiiMatch | None:
    """Parse the username and password between a URL's scheme and host."""
    match = _URL_CREDENTIALS.match(text, after)
    return PiiMatch(*match.span()) if match and not _is_word_start(text, at) else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    start = _find_run_start(text, at, floor, digits)
    match = _IPV4_OCTETS.match(text, at)
    if not match or start == at:
        return None
    octets = [octet.lstrip("0") for octet in text[start : match.end()].split(".")]
    return PiiMatch(
        start,
        match.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _make_hex_address_detector(is_address: Callable[[str], object]) -> Detector:
    """Build a detector for colon-separated hexadecimal addresses, validated by ``is_address``."""

    def parse(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
        start = _find_run_start(text, at, floor, hexdigits)
        if (
            not _is_word_start(text, start)
            or start == at
            and not text.startswith("::", at)
        ):
            return None
        end = _HEX_GROUPS.match(text, at).end()
        is_delimited = not text[end : end + 1].isalnum()
        end -= text[end - 1] == ":" and text[end - 2] != ":"
        return PiiMatch(start, end, is_delimited and bool(is_address(text[start:end])))

    return Detector([":"], parse)


def _is_ipv6(written: str) -> bool:
    """Validate an IPv6 address, rejecting short forms (``a::b``, ``1::2``) that are usually code."""
    groups = [group for group in written.split(":") if group]
    if len(groups) < 2 or max(map(len, groups)) < 4 or not _extract_digits(written):
        return False
    try:
        ipaddress.IPv6Address(written)
    except ValueError:
        return False
    return True


def _parse_card(text: str, at: int, after: int, floor: int) -> PiiMatch:
    match = _DIGIT_GROUPS.match(text, at)
    number = match[0].replace(" ", "").replace("-", "")
    return PiiMatch(at, match.end(), 12 <= len(number) <= 19 and _passes_luhn(number))


def _parse_embedded_card(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    """Parse a card number that ``_parse_card`` misses: dotted, or next to digits like an expiry."""
    if not _is_word_start(text, at) or not (match := _FORMATTED_CARD.match(text, at)):
        return None
    separator = text[at - 1] if at > 1 and text[at - 2] in digits else None
    if separator in (".", ","):
        return None
    trailing_digits = _NEXT_DIGIT_GROUP.match(text, match.end())
    is_embedded = separator in (" ", "-") or trailing_digits or "." in match[0]
    return (
        PiiMatch(*match.span())
        if is_embedded and _passes_luhn(_extract_digits(match[0]))
        else None
    )


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, at: int, after: int, floor: int) -> PiiMatch:
    match = _PHONE_DIGITS.match(text, at + 1)
    return PiiMatch(at, match.end(), 9 <= len(_extract_digits(match[0])) <= 15)


def _parse_iban(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    pattern = _IBAN_PATTERNS.get(text[at : at + 2])
    if not (
        pattern and _is_word_start(text, at) and (match := pattern.match(text, at))
    ):
        return None
    iban = match[0].replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
    return PiiMatch(at, match.end(), number % 97 == 1)


def _parse_street_address(
    text: str, at: int, after: int, floor: int
) -> PiiMatch | None:
    """Parse a house number and capitalised street name followed by a suffix such as ``Street``."""
    if not text[at + 1].isupper() or text[after : after + 1].isalnum():
        return None
    offsets = range(at - 1, max(floor, at - _MAX_ADDRESS_PREFIX_LENGTH) - 1, -1)
    start = next(
        (
            i
            for i in offsets
            if text[i] in digits and _ADDRESS_PREFIX.match(text, i, at)
        ),
        None,
    )
    return None if start is None else PiiMatch(start, after)


def _parse_access_token(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    """Parse a token with a known issuer prefix. An uppercase letter is required to exclude slugs."""
    pattern = _TOKEN_PATTERNS.get(text[at:after])
    if not (
        pattern and _is_word_start(text, at) and (match := pattern.match(text, after))
    ):
        return None
    is_delimited = not text[match.end() : match.end() + 1].isalnum()
    return PiiMatch(at, match.end(), is_delimited and match[0] != match[0].lower())


def _parse_jwt(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    """Parse a signed or encrypted JSON Web Token whose header contains ``alg``."""
    if not (text.startswith("eyJ", at) and _is_word_start(text, at)):
        return None
    match = _DOTTED_BASE64.match(text, at)
    header, *segments = match[0].split(".")
    is_well_formed = len(segments) in (2, 4) and len(header) % 4 != 1
    return PiiMatch(
        at, match.end(), is_well_formed and b'"alg"' in urlsafe_b64decode(f"{header}==")
    )


def _parse_private_key(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
    """Parse a PEM private key through its footer or, if truncated, its last base64 line."""
    if not (header := _PEM_HEADER.match(text, at)):
        return None
    end = _PEM_BODY.match(text, header.end()).end()
    footer = f"-----END {header[1]}-----"
    if text.startswith(footer, end):
        return PiiMatch(at, end + len(footer), end - header.end() >= 32)
    lines = _PEM_BASE64_LINES.match(text, header.end())
    return PiiMatch(at, lines.end()) if lines else None


def _make_keyword_detector(
    keywords: str, value: re.Pattern, is_valid: Callable[[str], bool]
) -> Detector:
    """Build a detector that matches ``value`` after any of the comma-separated ``keywords``."""

    def parse(text: str, at: int, after: int, floor: int) -> PiiMatch | None:
        is_camel_boundary = text[at].isupper() and text[at - 1 : at].islower()
        if not (_is_word_start(text, at) or is_camel_boundary) or not (
            match := value.match(text, after)
        ):
            return None
        group_idx = next(i for i, group in enumerate(match.groups(), 1) if group)
        return PiiMatch(*match.span(group_idx), is_valid(match[group_idx]))

    return Detector(keywords.split(", "), parse)


def _is_ssn(written: str) -> bool:
    number = _extract_digits(written)
    area = int(number[:3])
    group = int(number[3:5])
    serial = int(number[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    """Check whether a value looks like a secret, not a plain word, variable name or placeholder."""
    return len(value) >= 6 and value[0] not in "$%{[<" and bool(_extract_digits(value))


def _find_run_start(text: str, at: int, floor: int, allowed: Container[str]) -> int:
    """Return the start offset of the run of ``allowed`` characters ending just before ``at``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _is_word_start(text: str, at: int) -> bool:
    return at == 0 or not text[at - 1].isalnum()


def _extract_digits(written: str) -> str:
    return "".join(filter(digits.__contains__, written))


_STREET_SUFFIXES = (
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
)

DETECTORS = {
    "email": Detector(["@"], _parse_email),
    "ip": Detector([f".{digit}" for digit in digits], _parse_ipv4),
    "card": Detector(digits, _parse_card),
    "phone": Detector([f"+{digit}" for digit in digits], _parse_phone),
    "international_email": Detector(["@"], _parse_international_email),
    "spelled_email": Detector(["[at]", "(at)"], _parse_obfuscated_email),
    "handle": Detector(["@"], _parse_handle),
    "url_login": Detector(["://"], _parse_url_credentials),
    "ipv6": _make_hex_address_detector(_is_ipv6),
    "mac": _make_hex_address_detector(_MAC_ADDRESS.fullmatch),
    "street_address": Detector(
        [f" {suffix}" for suffix in _STREET_SUFFIXES.split()], _parse_street_address
    ),
    "local_phone": _make_keyword_detector(
        "tel, telephone, phone, mobile, fax, sms",
        _LABELLED_PHONE,
        lambda value: 7 <= len(_extract_digits(value)) <= 15,
    ),
    "iban": Detector(
        [f"{country.lower()}{digit}" for country in _IBAN_PATTERNS for digit in digits],
        _parse_iban,
    ),
    "ssn": _make_keyword_detector("ssn, social security", _LABELLED_SSN, _is_ssn),
    "account": _make_keyword_detector(
        "account, acct, customer, passport, routing",
        _LABELLED_ACCOUNT,
        lambda value: 6 <= len(_extract_digits(value)) <= 20,
    ),
    "secret": _make_keyword_detector(
        "password, passwd, pwd, secret, token, apikey, api_key, api-key, access_key, secret_key",
        _ASSIGNED_VALUE,
        _is_secret,
    ),
    "bearer_token": _make_keyword_detector("bearer", _BEARER_TOKEN, _is_secret),
    "access_token": Detector(
        [prefix.lower() for prefix in _TOKEN_PATTERNS], _parse_access_token
    ),
    "web_token": Detector(["eyj"], _parse_jwt),
    "private_key": Detector(["-----begin "], _parse_private_key),
    "embedded_card": Detector("3456", _parse_embedded_card),
}
