"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. At each anchor, a small
parser for one PII kind expands to the match boundaries and validates the candidate. Text without anchors costs only
that pass, and a parser never restarts inside text it has already consumed.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import pack_row, unpack_row
from crosswave.llm.texts import with_text_features

DIGITS = string.digits
EMAIL_LOCAL_PART_CHARS = string.ascii_lowercase + DIGITS + "._%+-"
SECRET_KEYWORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "apikey",
    "api key",
    "api-key",
    "_key",
)
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "ssn",
    "social security",
    "passport",
    "customer id",
    "tax id",
)
STREET_KEYWORDS = (" street", " avenue", " road", " boulevard", " lane", " drive")

# Patterns for the text following an anchor. They are matched against ASCII-lowercased text.
DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
THREE_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
CARD_FORMAT = re.compile(
    r"(?<![0-9])[2-6](?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
PHONE_CANDIDATE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PHONE_FORMAT = re.compile(
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?![0-9])"
)
PHONE_AFTER_KEYWORD = re.compile(r"[.:]{1,2} {0,3}(\(?[0-9][ ().0-9-]{5,22}[0-9])")
IPV6_CANDIDATE = re.compile(r"(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])")
USER_AND_PASSWORD = re.compile(r"([^\s/:@]{1,64}:[^\s/@]{1,128})@")
ASSIGNED_VALUE = re.compile(
    r"""["']? {0,3}[:=] {0,3}["']?([a-z0-9_+/.~-]{8,}+={0,2})"""
)
ACCOUNT_NUMBER = re.compile(
    r"(?: (?:number|no|nr|id))?[ .:#=]{1,4}([a-z]{0,3}[0-9][0-9-]{4,32}[0-9])(?!\w)"
)
IBAN = re.compile(r"[ .:#=]{1,4}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
# Pattern for the text preceding a street keyword. It is matched against the original-case text.
HOUSE_NUMBER_AND_STREET_NAME = re.compile(
    r"(?<!\w)[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,15}){1,3}\Z"
)


class Anchor(NamedTuple):
    """An anchor match in a text. `floor` is the offset where the parser's previous match ended."""

    text: str
    original: str
    start: int
    end: int
    floor: int

    def expand_left(self, characters: str, position: int) -> int:
        """Return the start of the run of `characters` that ends at `position`, stopping at `floor`."""
        while position > self.floor and self.text[position - 1] in characters:
            position -= 1
        return position


# A parser returns the end offset of the text it consumed and the valid spans in it, or None if there is no match.
Span = tuple[str, int, int]
ParseResult = tuple[int, list[Span]] | None


def find_pii(df: DataFrame, *, text: str = "text") -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each PII match, without a shuffle.

    Spans are sorted in `PII_KINDS` order, then by start. Offsets are 0-based code points, with exclusive ends. Spans
    of the same kind are leftmost and non-overlapping; spans of different kinds may overlap. A null or empty text has
    no spans. An existing `spans` column is overwritten. Duplicate rows are preserved, and empty input gives empty
    output.
    """
    automaton = _build_automaton()

    def scan_batch(texts: pa.Array) -> list:
        return [
            [
                _find_spans(automaton, *pair)
                for pair in _pair_lowercase_with_original(texts)
            ]
        ]

    return with_text_features(
        df, text, scan_batch, "spans array<struct<kind: string, start: int, end: int>>"
    )


def mask_pii(
    df: DataFrame, *, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each span detected by `find_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder named after the first. If `length` names a column, it is
    updated for rows whose text was masked. All other rows are unchanged, including nulls.
    """
    automaton = _build_automaton()

    def mask_batch(texts: pa.Array) -> list:
        pairs = _pair_lowercase_with_original(texts)
        return [
            [
                _mask_spans(original, _find_spans(automaton, lower, original))
                for lower, original in pairs
            ]
        ]

    masked_df = with_text_features(
        df.select(pack_row()), f"row.{text}", mask_batch, "masked string"
    )
    row = F.col("row").withField(text, F.coalesce("masked", f"row.{text}"))
    if length:
        row = row.withField(length, F.coalesce(F.length("masked"), f"row.{length}"))
    return unpack_row(masked_df.select(row.alias("row")))


def _parse_email(at: Anchor) -> ParseResult:
    start = at.expand_left(EMAIL_LOCAL_PART_CHARS, at.start)
    domain = DOMAIN.match(at.text, at.end)
    return (
        _make_parse_result("email", start, domain.end())
        if domain and start < at.start
        else None
    )


def _parse_obfuscated_email(at: Anchor) -> ParseResult:
    local_part_end = at.expand_left(" ", at.start)
    start = at.expand_left(EMAIL_LOCAL_PART_CHARS, local_part_end)
    domain = OBFUSCATED_DOMAIN.match(at.text, at.end)
    return (
        _make_parse_result("spelled_email", start, domain.end())
        if domain and start < local_part_end
        else None
    )


def _parse_ipv4(at: Anchor) -> ParseResult:
    start = at.expand_left(DIGITS, at.start)
    match = THREE_OCTETS.match(at.text, at.start)
    if not match or start == at.start:
        return None
    octets = (
        octet.lstrip("0").zfill(3) for octet in at.text[start : match.end()].split(".")
    )
    return _make_parse_result(
        "ip",
        start,
        match.end(),
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_ipv6(at: Anchor) -> ParseResult:
    if not (
        match := IPV6_CANDIDATE.match(
            at.text, at.expand_left(string.hexdigits, at.start)
        )
    ):
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return match.end(), []
    return _make_parse_result(
        "ipv6", *match.span(), len(_extract_digits(match[0])) >= 3
    )


def _parse_card(at: Anchor) -> ParseResult:
    """Parse a full digit run as a card number. If it is invalid, look for cards adjacent to other numbers in it."""
    if not (match := DIGIT_RUN.match(at.text, at.start)):
        return None
    if _is_valid_card_number(match[0]):
        return _make_parse_result("card", *match.span())
    submatches = CARD_FORMAT.finditer(at.text, *match.span())
    return match.end(), [
        ("embedded_card", *submatch.span())
        for submatch in submatches
        if _is_valid_card_number(submatch[0])
    ]


def _parse_phone(at: Anchor) -> ParseResult:
    """Parse the digit run after a plus sign. If it is too long, look for a phone number followed by another number."""
    if not (match := PHONE_CANDIDATE.match(at.text, at.start)):
        return None
    num_digits = len(_extract_digits(match[0]))
    if num_digits > 15 and (submatch := PHONE_FORMAT.match(at.text, at.start)):
        return match.end(), [("embedded_phone", *submatch.span())]
    return _make_parse_result("phone", *match.span(), 9 <= num_digits <= 15)


def _parse_iban(at: Anchor) -> ParseResult:
    """Parse the longest prefix of complete space-separated groups that passes the IBAN checksum."""
    if not (match := IBAN.match(at.text, at.end)):
        return None
    candidate = match[1]
    while len(code := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in code[4:] + code[:4]))
            % 97
            == 1
        ):
            return _make_parse_result(
                "iban", match.start(1), match.start(1) + len(candidate)
            )
        candidate = candidate.rpartition(" ")[0]
    return None


def _parse_street(at: Anchor) -> ParseResult:
    if (
        at.text[at.end : at.end + 1].isalnum()
        or not at.original[at.start + 1].isupper()
    ):
        return None
    match = HOUSE_NUMBER_AND_STREET_NAME.search(
        at.original, max(at.floor, at.start - 60), at.start
    )
    return _make_parse_result("street", match.start(), at.end) if match else None


def _make_keyword_value_parser(
    kind: str, pattern: re.Pattern, least_digits: int
) -> Callable[[Anchor], ParseResult]:
    def parse(at: Anchor) -> ParseResult:
        match = pattern.match(at.text, at.end)
        return (
            _make_parse_result(
                kind, *match.span(1), len(_extract_digits(match[1])) >= least_digits
            )
            if match
            else None
        )

    return parse


def _make_parse_result(
    kind: str, start: int, end: int, is_valid: bool = True
) -> ParseResult:
    return end, [(kind, start, end)] if is_valid else []


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


PARSERS = (
    (["@"], _parse_email),
    ([f".{digit}" for digit in DIGITS], _parse_ipv4),
    (list(DIGITS), _parse_card),
    ([f"+{digit}" for digit in DIGITS], _parse_phone),
    (["[at]", "(at)"], _parse_obfuscated_email),
    ([":"], _parse_ipv6),
    (
        ["tel", "phone", "fax"],
        _make_keyword_value_parser("local_phone", PHONE_AFTER_KEYWORD, least_digits=7),
    ),
    (["://"], _make_keyword_value_parser("login", USER_AND_PASSWORD, least_digits=0)),
    (
        SECRET_KEYWORDS,
        _make_keyword_value_parser("secret", ASSIGNED_VALUE, least_digits=1),
    ),
    (
        ACCOUNT_KEYWORDS,
        _make_keyword_value_parser("account", ACCOUNT_NUMBER, least_digits=6),
    ),
    (["iban"], _parse_iban),
    (STREET_KEYWORDS, _parse_street),
)
PII_KINDS = (
    "email ip card phone spelled_email ipv6 embedded_card embedded_phone local_phone login secret account iban street"
).split()


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser_idx, (anchors, _) in enumerate(PARSERS):
        for anchor in anchors:
            automaton.add_word(anchor, (parser_idx, len(anchor)))
    automaton.make_automaton()
    return automaton


def _pair_lowercase_with_original(texts: pa.Array) -> Iterable[tuple[str, str]]:
    return zip(pc.ascii_lower(texts).to_pylist(), texts.to_pylist())


def _find_spans(
    automaton: ahocorasick.Automaton, text: str, original: str
) -> list[Span]:
    resume_offsets, spans = [0] * len(PARSERS), []
    for last_idx, (parser_idx, length) in automaton.iter(text):
        start = last_idx + 1 - length
        if start >= resume_offsets[parser_idx]:
            _, parse = PARSERS[parser_idx]
            if result := parse(
                Anchor(text, original, start, last_idx + 1, resume_offsets[parser_idx])
            ):
                resume_offsets[parser_idx], new_spans = result
                spans += new_spans
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Return the masked text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:] if spans else None
