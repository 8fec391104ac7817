"""Detect license notices using conditional compression.

A text block that contains a template's wording compresses much better with that template as a zstandard dictionary.
This ranks templates cheaply, regardless of line wrapping or comment markers. Compression is insensitive to a changed
version or an added "not", so the templates are then diffed against the block word by word, in rank order. Savings of
a few bytes are noisy, so templates are ruled out only by insufficient word overlap, never by a low saving.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.license_templates import LICENSE_KEYWORD_PATTERN, TEMPLATES, Template
from skytally.plans.partitions import repartition_if_small

# Maximum fraction of a template's words that may differ for a notice to be reported or confirmed, respectively.
MAX_REPORTED_CHANGE = 0.3
MAX_CONFIRMED_CHANGE = 0.1

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Words that alter the license terms when added or removed: versions, negations and variant names.
_SIGNIFICANT_WORD = re.compile(
    r".*\d.*|no|not|non|never|only|except|without|later|lesser|affero|commercial|nc|nd|sa"
)
_NEGATIONS = ("not", "never", "longer")
# Words in a full license text that may be replaced by the copyright holder's name.
_HOLDER_WORDS = ("the", "copyright", "holder", "holders", "author", "authors")

_DIFFERENCE_TYPE = pa.struct([("expected", pa.string()), ("found", pa.string())])
_NOTICE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "confirmed": pa.bool_(),
        "reduction": pa.float64(),
        "differences": pa.list_(_DIFFERENCE_TYPE),
    }
)

Difference = tuple[str | None, str | None]


class _Notice(NamedTuple):
    start: int
    end: int
    license: str
    confirmed: bool
    reduction: float
    differences: list[Difference]
    n_matched: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return one row per notice: `doc_id`, `start`, `end`, `license`, `confirmed`, `reduction` and `differences`.

    Character offsets are zero-based and end-exclusive. Case, punctuation and line breaks are ignored. Each
    difference is a pair of `expected` and `found` words, either of which may be null. A notice is `confirmed` if
    few words differ and none of them alters the terms; in a full license text, only the copyright holder's name may
    differ. Null and empty texts produce no notices. Rows are scanned independently, regardless of ID, and other
    columns are ignored. No text is shuffled.
    """
    if invalid_licenses := [
        template.license
        for template in templates
        if not re.search(keyword_pattern, template.wording, re.IGNORECASE)
    ]:
        raise ValueError(
            f"no cue occurs in the templates of {', '.join(invalid_licenses)}"
        )
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"]
    )
    return texts.mapInArrow(
        partial(_scan, templates, keyword_pattern), from_arrow_schema(_NOTICE_SCHEMA)
    )


def diff_words(
    expected: Sequence[str], block: Sequence[str], anchored: bool = False
) -> tuple[int, int, list[Difference]]:
    """Return the start, end and edits of the span of `block` with the smallest word edit distance from `expected`.

    If `anchored` is true, the span must start at the beginning of the block.
    """
    block_words = np.array(block, object)
    insertion_costs = np.arange(len(block) + 1)
    costs = np.zeros((len(expected) + 1, len(block) + 1), np.int32)
    if anchored:
        costs[0] = insertion_costs
    for row, expected_word in enumerate(expected, 1):
        costs[row] = costs[row - 1] + 1
        costs[row, 1:] = np.minimum(
            costs[row, 1:], costs[row - 1, :-1] + (block_words != expected_word)
        )
        costs[row] = (
            np.minimum.accumulate(costs[row] - insertion_costs) + insertion_costs
        )

    end = int(costs[-1].argmin())
    if end < len(block) and costs[-1, end + 1] == costs[-1, end]:
        end += 1  # On a tie, a substitution of the last word is more informative than a deletion.
    row, column, edits = len(expected), end, []
    while row:
        expected_word = expected[row - 1]
        found_word = block[column - 1] if column else None
        if column and costs[row, column] == costs[row - 1, column - 1] + (
            expected_word != found_word
        ):
            row, column = row - 1, column - 1
        elif costs[row, column] == costs[row - 1, column] + 1:
            row, found_word = row - 1, None
        else:
            column, expected_word = column - 1, None
        if expected_word != found_word:
            edits.append((expected_word, found_word))
    start = 0 if anchored else column
    return start, end, [*((None, word) for word in block[start:column]), *edits[::-1]]


def _scan(
    templates: Sequence[Template],
    keyword_pattern: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scanner = _Scanner(templates, keyword_pattern)
    for batch in batches:
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], keyword_pattern, ignore_case=True)
        )
        notices = [
            {"doc_id": doc_id.as_py(), **notice._asdict()}
            for doc_id, text in zip(candidates["doc_id"], candidates["text"])
            for notice in scanner.notices(text.as_py())
        ]
        yield pa.RecordBatch.from_pylist(notices, _NOTICE_SCHEMA)


class _Scanner:
    """Per-task license scanner with one dictionary compressor per template."""

    def __init__(self, templates: Sequence[Template], keyword_pattern: str) -> None:
        self._cues = re.compile(keyword_pattern, re.IGNORECASE)
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _WORD.findall(template.wording.lower()) for template in templates
        ]
        self._openings = [
            _WORD.findall(template.opening.lower()) for template in templates
        ]
        self._word_counts = [
            [*map(Counter, filter(None, pair))]
            for pair in zip(self._wordings, self._openings)
        ]
        # Allow for comment markers and indentation, which make a notice longer than its template.
        self._reach = 3 * max(len(template.wording) for template in templates) // 2
        encoded = [_encode(words) for words in self._wordings]
        self._plain = _build_compressor(None)
        self._primed = [_build_compressor(wording) for wording in encoded]
        self._own_savings = np.array(
            [max(1, self._saving(*pair)) for pair in zip(self._primed, encoded)]
        )

    def notices(self, text: str) -> list[_Notice]:
        """Return a text's notices in order, resolving overlaps by the highest score (matches minus differences)."""
        candidates = [
            notice
            for start, end in self._blocks(text)
            for notice in self._notices_in(text, start, end)
        ]
        deduplicated: list[_Notice] = []
        for notice in sorted(candidates, key=lambda candidate: candidate.start):
            if deduplicated and notice.start < deduplicated[-1].end:
                deduplicated[-1] = min(deduplicated[-1], notice, key=_notice_rank_key)
            else:
                deduplicated.append(notice)
        return deduplicated

    def _blocks(self, text: str) -> list[list[int]]:
        """Return the spans around keyword matches, merging overlapping spans up to a maximum length."""
        blocks: list[list[int]] = []
        for match in self._cues.finditer(text):
            start = max(0, match.start() - self._reach)
            end = match.end() + self._reach
            if (
                blocks
                and start <= blocks[-1][1]
                and end - blocks[-1][0] <= 4 * self._reach
            ):
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        return blocks

    def _notices_in(self, text: str, start: int, end: int) -> Iterator[_Notice]:
        """Yield the best notice in a block, then recursively search the text before and after it."""
        if not self._cues.search(text, start, end):
            return
        tokens = list(_WORD.finditer(text, start, end))
        words = [token[0].lower() for token in tokens]
        block_counts = Counter(words)
        candidates = (
            candidate
            for candidate in self._ranking(words)
            if self._could_match(candidate[0], block_counts)
        )
        notices = (
            self._compare(index, reduction, tokens, words)
            for index, reduction in candidates
        )
        if best := min(filter(None, notices), key=_notice_rank_key, default=None):
            yield best
            yield from self._notices_in(text, start, best.start)
            yield from self._notices_in(text, best.end, end)

    def _ranking(self, words: list[str]) -> list[tuple[int, float]]:
        """Return each template's index and the fraction of its possible compression saving achieved, best first."""
        block = _encode(words)
        sizes = np.array(
            [len(compressor.compress(block)) for compressor in self._primed]
        )
        reductions = np.minimum(
            (len(self._plain.compress(block)) - sizes) / self._own_savings, 1
        )
        return [
            (index, reductions[index])
            for index in np.argsort(-reductions, kind="stable")
        ]

    def _could_match(self, index: int, block_counts: Counter) -> bool:
        """Check for enough word overlap with a template or its opening. Each missing word costs at least one edit."""
        return any(
            template_counts.total() - (template_counts & block_counts).total()
            <= MAX_REPORTED_CHANGE * template_counts.total()
            for template_counts in self._word_counts[index]
        )

    def _compare(
        self, index: int, reduction: float, tokens: list[re.Match], words: list[str]
    ) -> _Notice | None:
        expected = self._wordings[index]
        opening = self._openings[index]
        if not (alignment := _align(expected, opening, words)):
            return None
        start, end, differences = alignment
        n_matched = len(expected) - sum(word is not None for word, _ in differences)
        is_negated = start > 0 and words[start - 1] in _NEGATIONS
        alters_terms = any(
            word and _SIGNIFICANT_WORD.fullmatch(word)
            for pair in differences
            for word in pair
        )
        if opening:
            # In a full license text, an extra clause could fit within the edit threshold.
            alters_terms |= any(word not in _HOLDER_WORDS for word, _ in differences)
        confirmed = len(differences) <= MAX_CONFIRMED_CHANGE * len(expected) and not (
            alters_terms or is_negated
        )
        if is_negated:
            start, differences = start - 1, [(None, words[start - 1]), *differences]
        span = tokens[start].start(), tokens[end - 1].end()
        return _Notice(
            *span, self._licenses[index], confirmed, reduction, differences, n_matched
        )

    def _saving(self, dict_compressor: zstandard.ZstdCompressor, block: bytes) -> int:
        return len(self._plain.compress(block)) - len(dict_compressor.compress(block))


def _align(
    expected: list[str], opening: list[str], words: list[str]
) -> tuple[int, int, list[Difference]] | None:
    """Return the span and differences of a reportable match, or None. Anchor the match at the opening if found."""
    if opening:
        start, _, differences = diff_words(opening, words)
        if len(differences) <= MAX_REPORTED_CHANGE * len(opening):
            _, length, differences = diff_words(expected, words[start:], anchored=True)
            return start, start + length, differences
    start, end, differences = diff_words(expected, words)
    return (
        (start, end, differences)
        if len(differences) <= MAX_REPORTED_CHANGE * len(expected)
        else None
    )


def _notice_rank_key(notice: _Notice) -> tuple:
    """Rank by matches minus differences first, so an exact opening sentence cannot hide later edits to a license."""
    n_changed = len(notice.differences)
    return (
        n_changed - notice.n_matched,
        not notice.confirmed,
        n_changed,
        notice.start - notice.end,
    )


def _encode(words: list[str]) -> bytes:
    """Encode words as space-separated bytes, padded because zstandard does not search for matches near the end."""
    return f" {' '.join(words)} ".encode() + bytes(range(16))


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=raw_dict)
