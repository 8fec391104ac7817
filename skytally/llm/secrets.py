"""Detect and redact credentials. A broad regex finds candidates, and a random forest filters out false positives.

The scan is a single Spark SQL expression evaluated per row, so it needs no Python UDFs or shuffles.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.forest import Forest, train_forest
from skytally.llm.secret_words import (
    CHECKSUM_WORDS,
    CONFIG_PATHS,
    CREDENTIAL_WORDS,
    DICTIONARY,
    GENERATED_PATHS,
    KEY_PREFIXES,
    SAMPLE_WORDS,
)

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.5
PLACEHOLDER = "[REDACTED]"
CONTEXT_CHARS = 40

_KEY_CHAR = r"[A-Za-z0-9_+/-]"
_VALUE_CHAR = r"""[^\s"'`,;:=&?@()<>\[\]]"""
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_QUOTED_VALUE = r"""(?<=[=:][ \t]{0,3}["'])(?![a-z]{2,12}://)[^\s"']{8,}+(?=["'])"""
_CREDENTIAL = f"(?i:{'|'.join(CREDENTIAL_WORDS)})"
_NAMED_IN_PROSE = f"(?<= is )(?<={_CREDENTIAL} is )"
_NAMED_BY_SIGN = rf"""(?<=[=:][ \t]{{0,3}})(?<={_CREDENTIAL}[sS]?["']?[ \t]{{0,3}}[=:]=?[ \t]{{0,3}})"""
_OUTSIDE_URL = r"(?<![?&][\w.-]{1,80}=)(?<!://[\w.-]{1,80}:)(?![a-z]{2,12}://)"
_CLOSING_QUOTE = r"""["'`](?:[,;.)\]}]*+(?!\S)|,["'])"""
# Passwords can contain any delimiter, so a value after a credential keyword ends only at whitespace or a closing quote.
_NAMED_VALUE = rf"""(?:{_NAMED_BY_SIGN}|{_NAMED_IN_PROSE}){_OUTSIDE_URL}(?!["'`=])(?:(?!{_CLOSING_QUOTE})\S){{8,}}+"""
_BARE_VALUE = (
    rf"(?:(?<=[=:][ \t]{{0,3}})|{_NAMED_IN_PROSE}){_VALUE_CHAR}{{8,}}+={{0,2}}"
)
_LONG_TOKEN = rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{16}})(?=[A-Z]?[a-z_+/-]*+[A-Z0-9])(?:\.?{_KEY_CHAR}++)++={{0,2}}"
_CANDIDATE_ALTERNATIVES = "|".join(
    [_PRIVATE_KEY, _QUOTED_VALUE, _NAMED_VALUE, _BARE_VALUE, _LONG_TOKEN]
)
# The two leading lookarounds are cheap and reject nearly every position in ordinary prose.
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?=[^ ]{{8}})(?:{_CANDIDATE_ALTERNATIVES})"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to extract its features."""

    forest: Forest
    dictionary: Sequence[str]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SecretModel:
    """Train a secret classifier on up to `max_training_rows` labeled findings, sampled by hash.

    `findings` must have the columns `candidate`, `before`, `after`, `path` and `is_secret`, as in manually reviewed
    `scan_secrets` output. Rows without a candidate or label are ignored, and other nulls are treated as empty strings.
    With no training data, the model classifies every candidate as a secret.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labeled = findings.select(columns).filter(
        "candidate != '' AND is_secret IS NOT NULL"
    )
    sample = labeled.orderBy(F.xxhash64(*columns)).limit(max_training_rows)
    features = _extract_features(
        *(F.coalesce(name, F.lit("")) for name in columns[:4]), dictionary
    )
    examples = sample.select(features, F.col("is_secret").cast("int")).collect()
    forest = train_forest(
        np.array([row[0] for row in examples]), np.array([row[1] for row in examples])
    )
    return SecretModel(forest, dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Find and score candidate secrets in each document.

    Returns one row per candidate: `doc_id`, `ordinal`, `candidate`, `before`, `after`, `path`, `score` and `is_secret`.
    The result contains plaintext secrets, so it is as sensitive as the input.

    `path` is the name of the source path column, and `ordinal` is a candidate's 0-based index within its text. Null
    and empty texts have no candidates, and a null path is treated as empty. Rows are scanned independently,
    regardless of ID. Other columns are ignored.
    """
    scored = _with_scores(
        docs.select(F.struct("doc_id").alias("row"), "text", F.col(path).alias("path")),
        model,
    )
    findings = scored.select(
        "row.doc_id",
        "path",
        F.posexplode(F.arrays_zip("found", "scores")).alias("ordinal", "each"),
    )
    score = F.col("each.scores")
    prediction_columns = [score.alias("score"), (score >= min_score).alias("is_secret")]
    return findings.select(
        "doc_id", "ordinal", "each.found.*", "path", *prediction_columns
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each detected secret in `text` with `PLACEHOLDER`, preserving nulls and all other data."""

    def redact_candidate(finding: Column, score: Column) -> Column:
        return F.when(score >= min_score, PLACEHOLDER).otherwise(finding["candidate"])

    scored = _with_scores(
        docs.select(F.struct("*").alias("row"), "text", F.col(path).alias("path")),
        model,
    )
    parts = F.zip_with(
        "gaps",
        F.zip_with("found", "scores", redact_candidate),
        lambda gap, value: F.concat_ws("", gap, value),
    )
    redacted_text = F.when(F.col("row.text").isNotNull(), F.array_join(parts, ""))
    return scored.select(
        *(
            (redacted_text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_scores(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add the array columns `found` (candidates with context), `scores` and `gaps` (the text around candidates)."""

    def attach_context(match: Column) -> Column:
        # Include the previous candidate: a long variable name also matches, but is still context for the next value.
        before = F.right(
            F.concat(match["previous"], match["gap"]), F.lit(CONTEXT_CHARS)
        )
        after = F.left(match["next_gap"], F.lit(CONTEXT_CHARS))
        return F.struct(
            match["candidates"].alias("candidate"),
            before.alias("before"),
            after.alias("after"),
        )

    def expand_candidate(finding: Column) -> Column:
        # An unquoted value may span other settings. Score its tokens too, so ordinary words cannot mask a secret.
        full_value = F.array(finding["candidate"])
        tokens = F.regexp_extract_all(
            finding["candidate"], F.lit(rf"{_VALUE_CHAR}{{8,}}+={{0,2}}"), 0
        )
        return F.when(finding["before"].rlike(r"""["']\z"""), full_value).otherwise(
            F.array_union(full_value, tokens)
        )

    def build_feature_vectors(finding: Column) -> Column:
        context = finding["before"], finding["after"], F.coalesce("path", F.lit(""))
        return F.transform(
            expand_candidate(finding),
            lambda value: _extract_features(value, *context, model.dictionary),
        )

    def compute_max_score(feature_vectors: Column) -> Column:
        return F.array_max(F.transform(feature_vectors, model.forest.score))

    text = F.coalesce("text", F.lit(""))
    n_candidates = F.size("candidates")
    previous = F.slice(F.array_prepend("candidates", ""), 1, n_candidates).alias(
        "previous"
    )
    context_columns = (
        previous,
        F.slice("gaps", 1, n_candidates).alias("gap"),
        F.slice("gaps", 2, n_candidates).alias("next_gap"),
    )
    return (
        docs.withColumn(
            "candidates", F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn(
            "gaps",
            F.when(n_candidates > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
                F.array(text)
            ),
        )
        .withColumn(
            "found",
            F.transform(F.arrays_zip("candidates", *context_columns), attach_context),
        )
        .withColumn("described", F.transform("found", build_feature_vectors))
        .withColumn("scores", F.transform("described", compute_max_score))
    )


def _extract_features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a feature array from length, character transitions and classes, dictionary coverage, path and context."""
    length = F.length(candidate)

    def compute_match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    def build_keyword_pattern(words: Sequence[str]) -> str:
        return f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"

    def is_preceded_by(words: Sequence[str]) -> Column:
        return before.rlike(
            rf"(?i){build_keyword_pattern(words)}s?(?: is)?[^A-Za-z0-9]{{0,6}}\z"
        )

    features = [
        length,
        compute_match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        compute_match_ratio(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        compute_match_ratio(r"[a-z](?=[A-Z])"),
        compute_match_ratio(r"(.)(?=\1)"),
        compute_match_ratio(r"[0-9]"),
        compute_match_ratio(r"[0-9a-fA-F]"),
        compute_match_ratio(r"[^A-Za-z0-9]"),
        compute_match_ratio(f"(?i){build_keyword_pattern(dictionary)}"),
        candidate.rlike(f"^{build_keyword_pattern([*KEY_PREFIXES, '-----BEGIN'])}"),
        path.rlike(f"(?i){build_keyword_pattern(SAMPLE_WORDS)}"),
        path.rlike(f"(?i){build_keyword_pattern(CONFIG_PATHS)}"),
        path.rlike(f"(?i){build_keyword_pattern(GENERATED_PATHS)}"),
        is_preceded_by(CREDENTIAL_WORDS) | before.rlike(r"://[^\s:/]+:\z"),
        is_preceded_by(CHECKSUM_WORDS),
        before.rlike(r"""[=:]\s*["']?\z"""),
        F.concat_ws(" ", before, after).rlike(
            rf"(?i)\b{build_keyword_pattern(SAMPLE_WORDS)}\b"
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))
