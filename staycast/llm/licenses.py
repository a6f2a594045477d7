"""Detect license notices using dictionary compression.

Text blocks around license keywords are compressed with each template as a raw Zstandard dictionary. The templates that
save the most bytes are then verified with a word-level diff, which catches differences that compression cannot, such
as a version number, "not" or "lesser".
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from staycast.llm.blocks import TaskLocalCacheMixin, map_blocks, sanitize_text
from staycast.llm.license_templates import LicenseTemplate, build_standard_templates

# A block is a candidate if any of its words matches this pattern. Every template must contain a match.
LICENSE_KEYWORD_PATTERN = "licen[cs]|copyright|reserved|permission|redistribut|unencumbered|commons|gpl|\\bcc0?\\b"
# Words to ignore, spelling variants, and words whose insertion or removal changes the meaning of a notice.
STOP_WORDS = frozenset({"a", "an", "of", "terms", "the", "v", "version"})
CANONICAL_SPELLINGS = {
    "agplv": "agpl",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
}
NEGATIONS = frozenset({"never", "no", "not"})
DISTINGUISHING_WORDS = NEGATIONS | {
    "affero",
    "lesser",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "sharealike",
}

# Skip list markers such as "1." at the start of a line. The group captures a word or a version number.
_WORD = re.compile(r"(?m)^[^\w\n]{0,8}\d[.)] |(\d+(?:\.\d+)*|[^\W\d_]+)")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "matched_words": pa.int32(),
            "missing_words": pa.list_(pa.string()),
            "added_words": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    matched_words: int
    missing_words: list[str]
    added_words: list[str]


class _CompressionDictionary:
    """A template prepared as a Zstandard dictionary. `full_saving` is the bytes saved on the template's own text."""

    def __init__(
        self, template: LicenseTemplate, baseline: zstandard.ZstdCompressor
    ) -> None:
        self.license = template.license
        self.words = [word for word, _, _ in _tokenize_words(template.wording)]
        encoded = _encode_words(self.words)
        self.compressor = _build_compressor(
            zstandard.ZstdCompressionDict(encoded, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self.full_saving = len(baseline.compress(_pad_block(encoded))) - len(
            self.compressor.compress(_pad_block(encoded))
        )


class LicenseScanner(TaskLocalCacheMixin):
    """Matches text against license templates.

    A template is a candidate if it saves at least `min_saving` of the bytes it saves on its own text. It matches if at
    least `min_agreement` of the words across the template and the notice are shared, in order, and none of the
    differing words is a number or in `DISTINGUISHING_WORDS`.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] | None = None,
        cues: str = LICENSE_KEYWORD_PATTERN,
        min_saving: float = 0.15,
        min_agreement: float = 0.85,
    ) -> None:
        self.templates = (
            build_standard_templates() if templates is None else list(templates)
        )
        self.cues = re.compile(cues, re.IGNORECASE)
        self.min_saving = min_saving
        self.min_agreement = min_agreement
        for template in self.templates:
            if not any(
                self.cues.search(word)
                for word, _, _ in _tokenize_words(template.wording)
            ):
                raise ValueError(
                    f"a template of {template.license} has no cue word, so it would never be found"
                )

    def scan(self, texts: pa.Array) -> pa.Array:
        keyword_mask = pc.match_substring_regex(
            texts, self.cues.pattern, ignore_case=True
        ).to_pylist()
        findings = [
            self.findings(texts[i].as_py()) if has_keyword else []
            for i, has_keyword in enumerate(keyword_mask)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    def findings(self, text: str) -> list[Finding]:
        """Return license notices sorted by position, resolving overlaps in favour of the best word-level match."""
        tokens = _tokenize_words(text)
        words = [word for word, _, _ in tokens]
        keywords = set(filter(self.cues.search, set(words)))
        keyword_indices = [i for i, word in enumerate(words) if word in keywords]
        confirmed = []
        for stride, dictionaries in self._dictionaries.items():
            # Blocks overlap by half, so a notice of up to `stride` words fits entirely in a block with its keyword.
            for block_idx in sorted(
                {
                    max(i // stride - lookback, 0)
                    for i in keyword_indices
                    for lookback in (0, 1)
                }
            ):
                confirmed.extend(
                    self._scan_block(
                        words,
                        block_idx * stride,
                        (block_idx + 2) * stride,
                        dictionaries,
                    )
                )

        covered_indices, selected = set(), []
        for finding in sorted(confirmed, key=_finding_sort_key):
            if covered_indices.isdisjoint(range(finding.start, finding.end)):
                covered_indices.update(range(finding.start, finding.end))
                if NEGATIONS.isdisjoint(
                    _get_preceding_words(text, tokens, finding.start)
                ):
                    selected.append(
                        finding._replace(
                            start=tokens[finding.start][1],
                            end=tokens[finding.end - 1][2],
                        )
                    )
        return sorted(selected, key=lambda found: found.start)

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _build_compressor(None)

    @cached_property
    def _dictionaries(self) -> dict[int, list[_CompressionDictionary]]:
        """Template dictionaries grouped by stride, the power of two that bounds a matching notice's word count."""
        by_stride = defaultdict(list)
        for dictionary in (
            _CompressionDictionary(template, self._plain) for template in self.templates
        ):
            by_stride[
                2 ** int(len(dictionary.words) / self.min_agreement).bit_length()
            ].append(dictionary)
        return by_stride

    def _scan_block(
        self,
        words: list[str],
        start: int,
        end: int,
        dictionaries: list[_CompressionDictionary],
    ) -> Iterator[Finding]:
        block = _pad_block(_encode_words(words[start:end]))
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - len(dictionary.compressor.compress(block)), dictionary)
            for dictionary in dictionaries
        ]
        for saved_bytes, dictionary in sorted(
            savings, key=lambda entry: -entry[0] / entry[1].full_saving
        ):
            if saved_bytes < self.min_saving * dictionary.full_saving:
                break
            yield from self._confirm(words, start, end, dictionary, saved_bytes)

    def _confirm(
        self,
        words: list[str],
        start: int,
        end: int,
        template: _CompressionDictionary,
        saved_bytes: int,
    ) -> Iterator[Finding]:
        """Verify the best-matching span against the template, then recurse on the words before and after it."""
        matches = _find_densest_matches(
            SequenceMatcher(
                None, template.words, words[start:end], autojunk=False
            ).get_matching_blocks()
        )
        n_matched = sum(match.size for match in matches)
        if n_matched < self.min_agreement * len(template.words):
            return
        span_start = start + matches[0].b
        span_end = start + matches[-1].b + matches[-1].size
        matched_in_template = {
            i for match in matches for i in range(match.a, match.a + match.size)
        }
        matched_in_text = {
            start + i for match in matches for i in range(match.b, match.b + match.size)
        }
        missing = [
            word
            for i, word in enumerate(template.words)
            if i not in matched_in_template
        ]
        added = [
            words[i] for i in range(span_start, span_end) if i not in matched_in_text
        ]
        changes_meaning = any(
            word in DISTINGUISHING_WORDS or word[0].isdigit()
            for word in missing + added
        )
        if (
            n_matched >= self.min_agreement * (len(template.words) + len(added))
            and not changes_meaning
        ):
            yield Finding(
                template.license,
                span_start,
                span_end,
                saved_bytes,
                n_matched,
                missing,
                added,
            )
        yield from self._confirm(words, start, span_start, template, saved_bytes)
        yield from self._confirm(words, span_end, end, template, saved_bytes)


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Return `doc_id`, the sorted `licenses` and the supporting `findings` for each document, without a shuffle.

    Each finding has zero-based character offsets (end exclusive), the bytes saved, and the words that differ from the
    template. Null and empty texts have no findings, and long texts are not truncated. Produces one row per input row,
    including duplicates and rows with a null id. Columns other than `doc_id` and `text` are ignored.
    """
    findings = map_blocks(
        (scanner or LicenseScanner()).scan,
        sanitize_text(),
        from_arrow_type(_FINDINGS_TYPE).simpleString(),
    )
    scanned_df = docs_df.select("doc_id", findings.alias("findings"))
    return scanned_df.select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


def _tokenize_words(text: str) -> list[tuple[str, int, int]]:
    """Return normalised words with character offsets, ignoring case, punctuation and a version's trailing ".0"."""
    tokens = (
        (match[1].lower().removesuffix(".0"), *match.span())
        for match in _WORD.finditer(text)
        if match[1]
    )
    return [
        (CANONICAL_SPELLINGS.get(word, word), start, end)
        for word, start, end in tokens
        if word not in STOP_WORDS
    ]


def _get_preceding_words(
    text: str, tokens: list[tuple[str, int, int]], start: int
) -> list[str]:
    """Return the words before token `start` in the same clause, looking back at most three tokens."""
    preceding_text = text[tokens[max(start - 3, 0)][1] : tokens[start][1]]
    return re.split(r"[.,;:!?\n]", preceding_text)[-1].lower().split()


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _pad_block(block: bytes) -> bytes:
    """Append fixed padding of literals and zeros so that Zstandard treats all blocks consistently.

    For tiny inputs, size thresholds determine whether the tail is stored raw, entropy-coded or left unmatched. Without
    padding, that noise would outweigh the bytes saved on a short notice.
    """
    return block + bytes(range(128, 192)) + bytes(64)


def _build_compressor(
    dictionary: zstandard.ZstdCompressionDict | None,
) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=6, dict_data=dictionary)


def _find_densest_matches(matches: list[Match]) -> list[Match]:
    """Return the consecutive matches that maximise matched words minus gaps in the text, dropping isolated matches."""
    best, best_score, current, score = [], 0, [], 0
    for match in matches[:-1]:
        score -= match.b - current[-1].b - current[-1].size if current else 0
        current, score = (
            ([*current, match], score + match.size)
            if score >= 0
            else ([match], match.size)
        )
        if score >= best_score:
            best, best_score = current, score
    return best


def _finding_sort_key(found: Finding) -> tuple[int, int, int, str]:
    match_score = (
        found.matched_words - len(found.missing_words) - len(found.added_words)
    )
    return -match_score, -found.saved_bytes, found.start, found.license
