"""Detect and mask PII (email and IP addresses, card and phone numbers), including obfuscated forms.

The detectors run on the raw text, and again after ``deobfuscation`` has normalised escapes, homoglyphs, invisible
characters, fillers, spaced letters, spelled digits and forms such as ``kim [at] post dot example``. New matches
from the second pass are mapped back to source offsets, so a mask covers exactly the obfuscated span.

Scanning needs no shuffle. No finding spans a line break, so vectorised regex passes over each batch prefilter
it to a few candidate lines. Every detector runs in time linear in the line length.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quadrangle.llm.deobfuscation import OBFUSCATION_PATTERN, NormalisedText

Span = tuple[int, int]

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind stops the search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile("[^0-9]")
# Every unobfuscated finding, of any kind, contains a match for this pattern.
_PII_PREFILTER = (
    r"@[A-Za-z0-9-]+\.|[0-9](?:\.[0-9]+){3}|[0-9](?:[ -]?[0-9]){15}|\+[0-9]"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "disguised": pa.bool_(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Scan each row's full ``text`` and add ``findings``, an array of ``kind, start, end, value, disguised``.

    Offsets are zero-based code points with an exclusive end. The array is sorted by kind in ``DETECTORS``
    order, then by start and end. ``value`` is the deobfuscated identifier. A ``disguised`` finding appears only
    in the normalised text, and is dropped if a raw-text finding of the same kind covers it. Raw-text
    findings are always kept, so findings may overlap or share an offset.

    Null and empty texts yield an empty array. Rows are scanned independently, so nulls in other columns, duplicate
    rows and empty tables need no special handling. An existing ``findings`` column is replaced; all others are kept.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        findings_by_row = [[]] * len(texts)
        for row, _, findings in _scan_batch(texts):
            findings_by_row[row] = findings
        return pa.array(findings_by_row, _FINDINGS_TYPE)

    return docs.withColumn("findings", detect_pii(F.col("text").cast("string")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each finding in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping findings share the first mask.

    Null texts stay null. All rows, including duplicates, and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def mask_pii(texts: pa.Array) -> pa.Array:
        masked_texts = {
            row: _mask_findings(text, findings)
            for row, text, findings in _scan_batch(texts)
            if findings
        }
        is_masked = np.isin(np.arange(len(texts)), list(masked_texts))
        return pc.replace_with_mask(
            texts, pa.array(is_masked), pa.array(masked_texts.values(), texts.type)
        )

    return docs.withColumn("text", mask_pii(F.col("text").cast("string")))


def scan_text(text: str, deobfuscate: bool = True) -> list[Finding]:
    """Return the findings for a single text; see ``find_personal_data``."""
    normalised = NormalisedText(text) if deobfuscate else None
    findings = []
    for kind, detect in DETECTORS.items():
        raw_findings = [
            Finding(kind, start, end, text[start:end], False)
            for start, end in detect(text)
        ]
        starts = [finding.start for finding in raw_findings]
        obfuscated_findings = []
        for span in (
            detect(normalised.text) if normalised and normalised.text != text else ()
        ):
            start, end = normalised.source_span(*span)
            n_before = bisect_right(starts, start)
            if not n_before or raw_findings[n_before - 1].end < end:
                obfuscated_findings.append(
                    Finding(kind, start, end, normalised.text[slice(*span)], True)
                )
        findings += sorted(raw_findings + obfuscated_findings)
    return findings


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and extend it leftwards, since matching the local part first is quadratic on long words."""
    prev_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _NOT_A_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= len(_NOT_A_DIGIT.sub("", match[0])) <= 15
    )


DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
"""Each detector yields the leftmost non-overlapping matches, excluding those that fail its validation."""


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _scan_batch(texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
    """Return the row index, text and findings of each text that passes the prefilter."""
    rows = np.flatnonzero(
        _matches_pattern(texts, f"{OBFUSCATION_PATTERN}|{_PII_PREFILTER}")
    )
    candidates = [
        texts[row].as_buffer().to_pybytes().decode(errors="replace") for row in rows
    ]
    split = pc.split_pattern(pa.array(candidates, pa.large_string()), "\n")
    lines = split.flatten()
    text_ids = split.value_parent_indices().to_numpy()
    first_lines = split.offsets.to_numpy()
    line_starts = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))

    results = [[] for _ in candidates]
    maybe_obfuscated = _matches_pattern(lines, OBFUSCATION_PATTERN)
    for line in np.flatnonzero(
        maybe_obfuscated | _matches_pattern(lines, _PII_PREFILTER)
    ):
        offset = int(line_starts[line] - line_starts[first_lines[text_ids[line]]])
        for finding in scan_text(lines[line].as_py(), maybe_obfuscated[line]):
            results[text_ids[line]].append(
                finding._replace(start=finding.start + offset, end=finding.end + offset)
            )

    kinds = list(DETECTORS)
    return zip(
        rows,
        candidates,
        (sorted(findings, key=lambda x: kinds.index(x.kind)) for findings in results),
    )


def _matches_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _mask_findings(text: str, findings: list[Finding]) -> str:
    segments, masked_end = [], 0
    for finding in sorted(findings, key=lambda x: x.start):
        if finding.start >= masked_end:
            segments += [text[masked_end : finding.start], f"[{finding.kind.upper()}]"]
        masked_end = max(masked_end, finding.end)
    return "".join([*segments, text[masked_end:]])
