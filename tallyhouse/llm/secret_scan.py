"""Detect credentials in text using regex patterns and tokenizer compression ratio."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.llm.batches import apply_text_kernel, temp_column_name
from tallyhouse.llm.vocabulary import Vocabulary

# Pattern-based secret kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"

Span = tuple[str, int, int]

_KEYWORDS = "password|passwd|secret|token|api_?key"
_PATTERNS = {
    "assign": rf"""(?i)({_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    RANDOM: "[A-Za-z0-9+/_-]{20,}={0,2}",
}
_MIN_ASSIGNED_CHARS = 12

# High-entropy but not secret: UUIDs, standard-length hex digests and Subresource Integrity hashes.
_DIGEST = re.compile(r"""(?ix) [0-9a-f]{8} (-[0-9a-f]{4}){3} -[0-9a-f]{12}
    | (0x)? (?=[0-9a-f]+\Z) (.{32} | .{40} | .{56} | .{64} | .{96} | .{128})
    | (md5 | sha1 | sha256 | sha384 | sha512) -.+""")

# An identifier or path segment: a number, or a single-case or camelCase word with an optional
# numeric suffix.
_NAME_PART = re.compile(r"([A-Z]*+|[a-z]*+([A-Z]{1,5}[a-z]{2,}+)*+[A-Z]{0,5})[0-9]*+")
_NAME_SEPARATOR = re.compile("[/_+=-]")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Below this length, abbreviations take as many tokens as random letters do.
_MIN_INFORMATIVE_CHARS = 12

# Tokenize long candidates in chunks of this size to keep the runtime linear.
_CHARS_PER_CALL = 256


@dataclass(frozen=True)
class SecretScanner:
    """Detect four kinds of secrets.

    - ``assign``: a keyword such as "password" assigned a value of 12 or more characters.
    - ``access``: an AWS access key ID.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: 20 or more base64 characters that aren't covered by another kind, aren't a known
      digest format, and average at most ``max_chars_per_token`` characters per token. Random
      strings average about 1.4, and words 3 or more. Identifier-like strings are scored on their
      lowercased words, since capitals, digits and separators inflate the token count.

    Null text is treated as empty. Rows are processed independently, so there is no shuffle and
    duplicate rows are preserved.
    """

    vocabulary: Vocabulary
    max_chars_per_token: float = 2.0

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``secrets`` column, an array of ``(kind, start, end)`` spans.

        Offsets are in code points, end exclusive. Spans are sorted by start, then by kind in the
        order listed above. Spans of the first three kinds may overlap.
        """

        def scan_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
            return ([spans_by_row] for _, spans_by_row in self._spans(batches))

        schema = "secrets array<struct<kind string, start long, end long>>"
        return apply_text_kernel(docs, text, scan_batches, schema)

    def redact(
        self, docs: DataFrame, mask: str = "[SECRET]", text: str = "text"
    ) -> DataFrame:
        """Replace secrets with ``mask``, merging overlaps. Other text and nulls are unchanged."""

        def redact_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
            for texts, spans_by_row in self._spans(batches):
                rows = zip(texts, spans_by_row)
                yield [
                    [
                        _mask_spans(value.as_py(), spans, mask) if spans else None
                        for value, spans in rows
                    ]
                ]

        masked_col = temp_column_name()
        redacted = apply_text_kernel(docs, text, redact_batches, f"{masked_col} string")
        return redacted.withColumn(text, coalesce(masked_col, text)).drop(masked_col)

    def _spans(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, list[list[Span]]]]:
        """Yield each batch with its spans. Arrow prefilters so Python scans only matching rows."""
        encoding = self.vocabulary.as_tiktoken()

        def is_secret(kind: str, match: re.Match) -> bool:
            if kind == RANDOM:
                return any(
                    self._is_random(text, encoding)
                    for text in _candidate_substrings(match[0])
                )
            return kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_CHARS

        for texts in batches:
            spans_by_row: list[list[Span]] = [[] for _ in texts]
            for kind, pattern in _PATTERNS.items():
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, pattern)
                ).to_pylist():
                    matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
                    spans_by_row[row] += [
                        (kind, *m.span()) for m in matches if is_secret(kind, m)
                    ]
            yield texts, [_sort_and_deduplicate_spans(spans) for spans in spans_by_row]

    def _is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        starts = range(0, len(candidate), _CHARS_PER_CALL)
        chunks = (candidate[start : start + _CHARS_PER_CALL] for start in starts)
        token_count = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) <= self.max_chars_per_token * token_count


def _candidate_substrings(candidate: str) -> list[str]:
    """Return the strings to test for randomness. The candidate is a secret if any is random.

    An identifier's words are tested together to catch segmented keys, and individually to catch
    prefixed keys.
    """
    if _DIGEST.fullmatch(candidate):
        return []
    if not all(map(_NAME_PART.fullmatch, _NAME_SEPARATOR.split(candidate))):
        return [candidate]
    words = [word.lower() for word in _WORD.findall(candidate)]
    return [
        text
        for text in {" ".join(words), *words}
        if len(text) >= _MIN_INFORMATIVE_CHARS
    ]


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and drop ``random`` spans already covered by a pattern-based match."""
    deduplicated, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM or end > max_end:
            deduplicated.append((kind, start, end))
            max_end = max(max_end, end)
    return deduplicated


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts += [text[max_end:start], mask]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
