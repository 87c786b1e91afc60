"""Detection and redaction of personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and the context words before a span raise or lower its score. Every search runs in linear
time in the length of the text, for any input.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.documents import text_bytes, with_text
from tillworks.llm.runtime import make_arrow_udf

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35
# Words that typically precede non-PII numbers.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "build",
        "invoice",
        "isbn",
        "order",
        "release",
        "serial",
        "sku",
        "tracking",
        "version",
    }
)

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@(?:([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|)")
WORD_PATTERN = re.compile(r"[a-z]+")
NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Recogniser:
    """A detector for one kind of PII. If ``certain`` is set, validated spans are reported regardless of score."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    cues: set[str]
    certain: bool = False

    def find(self, text: str, min_score: float) -> Iterator[Finding]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = set(
                    WORD_PATTERN.findall(
                        text[max(0, start - CONTEXT_CHARACTERS) : start].lower()
                    )
                )
                context_signal = bool(context & self.cues) - bool(
                    context & NEGATIVE_CONTEXT_WORDS
                )
                score = round(
                    min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_signal)), 2
                )
                if self.certain or score >= min_score:
                    yield Finding(self.kind, start, end, score)


def regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder that yields the span of each match, or of its capture group if the pattern has one."""
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate email spans, expanding from each @. Matching the local part first is quadratic on long words."""
    lower_bound = 0
    for match in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : match.start()].rstrip(MAILBOX_CHARACTERS)
        )
        lower_bound = match.start() + 1
        if match[1] and start < match.start():
            lower_bound = match.end()
            yield start, lower_bound


def is_card(span: str) -> bool:
    """Return whether the span has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(NON_DIGIT_PATTERN.sub("", span))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(span: str) -> bool:
    """Return whether the span has 15 to 34 non-space characters and passes the ISO 13616 mod-97 check."""
    iban = span.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def is_phone(span: str) -> bool:
    return 9 <= len(NON_DIGIT_PATTERN.sub("", span)) <= 15


def is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(span: str) -> bool:
    return len(set(span)) >= 10 and 0 < len(NON_DIGIT_PATTERN.sub("", span)) < len(span)


# Lookbehinds come after a pattern's first character so that the regex engine can skip ahead to that character.
RECOGNISERS = (
    Recogniser(
        "email",
        addresses,
        bool,
        0.9,
        {"contact", "email", "mail", "mailto"},
        certain=True,
    ),
    Recogniser(
        "ip",
        regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        is_ipv4,
        0.6,
        {"address", "client", "host", "ip", "server"},
        certain=True,
    ),
    Recogniser(
        "card",
        regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        is_card,
        0.7,
        {"amex", "card", "credit", "debit", "mastercard", "visa"},
        certain=True,
    ),
    Recogniser(
        "phone",
        regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone,
        0.6,
        {"call", "fax", "mobile", "phone", "tel"},
        certain=True,
    ),
    Recogniser(
        "iban",
        regex_finder(
            r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b"
        ),
        is_iban,
        0.9,
        {"account", "bank", "iban", "transfer"},
    ),
    Recogniser(
        "ipv6",
        regex_finder(
            r"[23fF](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        is_ipv6,
        0.6,
        {"address", "client", "host", "ip", "server"},
    ),
    Recogniser(
        "ssn",
        regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.3,
        {"security", "social", "ssn", "taxpayer"},
    ),
    Recogniser(
        "local_phone",
        regex_finder(
            r"[(0-9](?<![\w+().-].)(?<![0-9)] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])"
        ),
        is_phone,
        0.3,
        {"call", "fax", "mobile", "phone", "tel"},
    ),
    Recogniser(
        "secret",
        regex_finder(r"""[=:] ?["']?([\w+/-]{20,}+)"""),
        looks_random,
        0.3,
        {"apikey", "bearer", "key", "password", "secret", "token"},
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(
    recogniser.kind for recogniser in RECOGNISERS if recogniser.certain
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of each finding.

    Offsets are in code points and end-exclusive. Findings are sorted by kind, in ``RECOGNISERS``
    order, and then by start. Findings of the same kind never overlap, but different kinds may.

    Rows are scanned independently, without truncation or deduplication, regardless of id. Null or
    empty text has no findings, and empty input yields an empty result. Other columns pass through;
    an existing ``pii_spans`` column is overwritten.
    """

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                detect_pii(text.decode(errors="replace"), min_score)
                for text in texts.to_pylist()
            ],
            FINDINGS_TYPE,
        )

    detect_udf = make_arrow_udf(
        docs.sparkSession,
        detect,
        "array<struct<kind: string, start: int, end: int, score: double>>",
    )
    return docs.withColumn("pii_spans", detect_udf(text_bytes()))


def redact_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each ``find_personal_data`` finding with a placeholder such as ``<EMAIL>``. Null texts stay null."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                redact_text(text.decode(errors="replace"), min_score)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return with_text(
        docs, make_arrow_udf(docs.sparkSession, redact, "string")(text_bytes())
    )


def detect_pii(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    return [
        finding
        for recogniser in RECOGNISERS
        for finding in recogniser.find(text, min_score)
    ]


def redact_text(text: str, min_score: float = MIN_SCORE) -> str:
    """Replace PII with placeholders. Overlapping findings are merged and use the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        detect_pii(text, min_score), key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
