"""Secret detection in text using regex rules and formats learned from known credentials."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.ranking import top_k_per_group
from taxotrend.llm.automata import Automaton, infer_automaton
from taxotrend.llm.keys import unpack_row, pack_row


class Rule(NamedTuple):
    """A regex rule whose capture ``group`` is a credential of at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Any long base64-like string is a candidate, and is reported if it matches a known format.
CANDIDATE_RULE = Rule("format", r"[A-Za-z0-9+/_-]{16,}=*", 0, 16)
EXAMPLES_PER_KIND = 500
MAX_EXAMPLE_LENGTH = 256
BACKGROUND_DOCUMENTS = 500
BACKGROUND_EXAMPLES = 5_000
MIN_LOG_ODDS = 10.0
_BACKGROUND_WORD_PATTERN = r"[A-Za-z0-9+/_-]{6,}"


@dataclass(frozen=True)
class FormatModels:
    """One automaton per credential kind, plus background automata for non-secret strings."""

    kinds: dict[str, Automaton]
    backgrounds: tuple[Automaton, ...]

    def best(self, string: str) -> tuple[float | None, str | None]:
        """Return the most likely format's log odds against the background models, and its kind."""
        background_score = max(
            model.log_likelihood(string) for model in self.backgrounds
        )
        scored_kinds = (
            (model.log_likelihood(string) - background_score, kind)
            for kind, model in self.kinds.items()
        )
        return max(scored_kinds, default=(None, None))


def extract_credentials(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Extract credentials matched by the rules as labelled ``kind`` and ``value`` examples."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rule in RULES:
                if values := [
                    match[rule.group]
                    for _, match in _find_rule_matches(batch["text"], rule)
                ]:
                    yield pa.record_batch(
                        {"kind": [rule.kind] * len(values), "value": values}
                    )

    texts = documents.select(F.make_valid_utf8(text_column).alias("text"))
    return texts.mapInArrow(extract, "kind string, value string")


def sample_background_words(
    documents: DataFrame,
    sample_size: int = BACKGROUND_DOCUMENTS,
    text_column: str = "text",
) -> DataFrame:
    """Return the longer words of ``sample_size`` texts as ``value``, excluding rule matches."""
    texts = documents.select(F.col(text_column).alias("text")).filter(
        F.col("text") != ""
    )
    digests = texts.select(F.xxhash64("text").alias("digest")).distinct()
    (max_digest,) = (
        digests.orderBy("digest").limit(sample_size).agg(F.max("digest")).first()
    )
    redacted_text = F.col("text")
    for rule in RULES:
        redacted_text = F.regexp_replace(redacted_text, rule.pattern, " ")
    words = F.regexp_extract_all(redacted_text, F.lit(_BACKGROUND_WORD_PATTERN), 0)
    return texts.filter(F.xxhash64("text") <= max_digest).select(
        F.explode(words).alias("value")
    )


def fit_formats(
    credentials: DataFrame,
    background_words: DataFrame,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    background_examples: int = BACKGROUND_EXAMPLES,
) -> FormatModels:
    """Fit format models to credentials (``kind``, ``value``) and background words (``value``).

    The automata are trained on at most ``examples_per_kind`` and ``background_examples`` distinct
    values, sampled by hash. Nulls and values longer than ``MAX_EXAMPLE_LENGTH`` characters are
    excluded. A second background model treats plain numbers as non-secret.
    """
    is_valid = F.length("value") <= MAX_EXAMPLE_LENGTH
    sample_key = F.xxhash64("value")
    labelled = credentials.select("kind", "value").dropna().filter(is_valid).distinct()
    sampled = top_k_per_group(labelled, ["kind"], examples_per_kind, sample_key)
    values_by_kind = sorted(
        sampled.groupBy("kind").agg(F.collect_list("value")).collect()
    )
    words = (
        background_words.select("value")
        .filter(is_valid)
        .distinct()
        .orderBy(sample_key)
        .limit(background_examples)
    )
    numbers = (str(7**power) for power in range(10, 40))
    backgrounds = (
        infer_automaton(row.value for row in words.collect()),
        infer_automaton(numbers),
    )
    return FormatModels(
        {kind: infer_automaton(values) for kind, values in values_by_kind}, backgrounds
    )


def find_secrets(
    documents: DataFrame,
    formats: FormatModels,
    min_log_odds: float = MIN_LOG_ODDS,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array, ordered by start and then by rule.

    A secret has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the ``log_odds``
    of its most likely ``format``. The leftmost, non-overlapping matches of each rule are always
    reported. Other candidates are reported as kind ``format`` if their log odds are at least
    ``min_log_odds``.

    Null and empty texts have no secrets. Rows are scanned independently without a shuffle. Other
    columns pass through, but an existing ``secrets`` column is overwritten.
    """
    fields = {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "log_odds": "double",
        "format": "string",
    }
    arrow_type = pa.list_(
        pa.struct(
            {name: pa.type_for_alias(type_name) for name, type_name in fields.items()}
        )
    )

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, log_odds: double, format: string>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, formats, min_log_odds), arrow_type)

    scanned = documents.select(
        pack_row(documents), scan(F.make_valid_utf8(text_column)).alias("secrets")
    )
    return unpack_row(scanned, secrets=F.col("secrets"))


def _scan_texts(
    texts: pa.Array, formats: FormatModels, min_log_odds: float
) -> list[list[tuple]]:
    secrets_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    match_masks: dict[int, np.ndarray] = {}
    for rule in RULES:
        for row, match in _find_rule_matches(texts, rule):
            secrets_by_row[row].append(
                (rule.kind, *match.span(), *formats.best(match[rule.group]))
            )
            if row not in match_masks:
                match_masks[row] = np.zeros(len(match.string), bool)
            match_masks[row][slice(*match.span())] = True
    for row, match in _find_rule_matches(texts, CANDIDATE_RULE):
        log_odds, kind = formats.best(match[0])
        if kind is not None and log_odds >= min_log_odds:
            if not (
                row in match_masks and match_masks[row][slice(*match.span())].all()
            ):
                secrets_by_row[row].append(
                    (CANDIDATE_RULE.kind, *match.span(), log_odds, kind)
                )
    return [sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_row]


def _find_rule_matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    """Yield a rule's (row index, match) pairs, prefiltering rows with Arrow's faster search."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(match[rule.group]) >= rule.shortest:
                yield row, match
