"""Detect credentials with regex patterns, and other keys with a statistical randomness test.

The first pass over the corpus counts candidate tokens by p-value to calibrate the thresholds. The
second pass finds the secret spans in each row independently. Only the counts are shuffled.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import InputError, require_columns
from logscope.functions.constants import struct_array_literal
from logscope.llm.secret_scan import discoveries
from logscope.llm.secret_scan.battery import detect_encoding, randomness_p_value
from logscope.llm.secret_scan.spans import let, match_spans, merge_spans, replace_spans


class SecretPattern(NamedTuple):
    """A regex rule with the capture group that holds the secret and the secret's minimum length."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM = "random"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# No encoding uses both "+/" and "_-", so a key in a run with both uses at most one of these sets.
PART_CHARACTERS = ("[A-Za-z0-9+/]", "[A-Za-z0-9_-]", "[A-Za-z0-9]")
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """Scan text for secrets using thresholds calibrated on a corpus.

    Tokens with an (encoding, length) pair not in the corpus have no threshold and are not reported.
    """

    min_token_length: int
    accepted_levels: dict[str, int]

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        false_discovery_rate: float = 0.05,
        min_token_length: int = 16,
    ) -> Self:
        """Calibrate the thresholds on all candidate tokens in the corpus."""
        require_columns(docs, "text")
        if min_token_length < 2:
            raise InputError("a token needs at least two characters to be tested")
        tokens = docs.select(
            F.inline(_score_candidate_tokens(F.col("text"), min_token_length))
        )
        return cls(
            min_token_length, discoveries.accepted_levels(tokens, false_discovery_rate)
        )

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return secret spans as (kind, start, end), sorted by start, then SECRET_PATTERNS order.

        All pattern matches are reported, even if they overlap. Overlapping random tokens are merged
        into one span, which is dropped if the previous span covers it. Null text has no spans.
        An assignment's span covers its value, or its name through its value with whole_matches.
        """
        kinds = [*(rule.kind for rule in SECRET_PATTERNS), RANDOM]
        pattern_spans = (
            _match_secret_pattern(text, rule, whole_matches) for rule in SECRET_PATTERNS
        )
        span_arrays = [*pattern_spans, self._random_spans(text)]
        ranked = F.sort_array(
            F.concat(
                *(_tag_with_rank(spans, rank) for rank, spans in enumerate(span_arrays))
            )
        )

        def with_kind(span: Column) -> Column:
            kind = F.get(F.lit(kinds), span["rank"]).alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        return F.transform(let(ranked, _drop_covered_tokens), with_kind)

    def _random_spans(self, text: Column) -> Column:
        thresholds = struct_array_literal(
            self.accepted_levels.items(), "stratum string, level long"
        )
        threshold_map = F.map_from_entries(thresholds)
        tokens = _score_candidate_tokens(text, self.min_token_length)
        accepted = F.filter(
            tokens, lambda token: token["level"] <= threshold_map[token["stratum"]]
        )
        return merge_spans(accepted)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, whole_matches: bool = False
) -> DataFrame:
    """Map each (doc_id, text) row to (doc_id, spans). Duplicate rows are preserved."""
    require_columns(docs, "doc_id", "text")
    scanner = scanner or SecretScanner.calibrate(docs)
    return docs.select(
        "doc_id", scanner.spans(F.col("text"), whole_matches).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets with the placeholder, keeping all rows and columns. Null text stays null."""
    scanner = scanner or SecretScanner.calibrate(docs)
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, replace_spans(text, spans, placeholder)
        ).otherwise(text)

    return docs.withColumn("text", let(scanner.spans(text), redact))


def _match_secret_pattern(
    text: Column, rule: SecretPattern, whole_matches: bool
) -> Column:
    group = 0 if whole_matches else rule.group

    def meets_min_length(span: Column) -> Column:
        value = span["value"]
        secret = (
            value
            if group == rule.group
            else F.regexp_extract(value, rule.pattern, rule.group)
        )
        return F.length(secret) >= rule.min_length

    return F.filter(match_spans(text, rule.pattern, group), meets_min_length)


def _score_candidate_tokens(text: Column, min_length: int) -> Column:
    """Return (start, end, stratum, level) for each run of at least min_length token characters.

    A run that matches no encoding, such as a path or a prefixed key, is split and scored in parts.
    """

    def extract_tokens(run: Column) -> Column:
        is_unknown_encoding = detect_encoding(run["value"]).isNull()
        return F.when(is_unknown_encoding, _split_run(run, min_length)).otherwise(
            F.array(run)
        )

    def score_token(span: Column) -> Column:
        token = span["value"]
        return let(
            detect_encoding(token),
            lambda encoding: F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                discoveries.stratum_key(encoding["name"], F.length(token)).alias(
                    "stratum"
                ),
                discoveries.p_value_level(
                    randomness_p_value(token, encoding["classes"])
                ).alias("level"),
            ),
        )

    runs = _find_long_runs(text, TOKEN_CHARACTER, min_length)
    return F.transform(F.flatten(F.transform(runs, extract_tokens)), score_token)


def _find_long_runs(text: Column, char_class: str, min_length: int) -> Column:
    return match_spans(text, f"(?<!{char_class}){char_class}{{{min_length},}}")


def _split_run(run: Column, min_length: int) -> Column:
    """Split a run on each separator set and on both, keeping parts of at least min_length."""

    def to_absolute_offsets(part: Column) -> Column:
        bounds = ((run["start"] + part[name]).alias(name) for name in ("start", "end"))
        return F.struct(*bounds, part["value"].alias("value"))

    splits = (
        _find_long_runs(run["value"], char_class, min_length)
        for char_class in PART_CHARACTERS
    )

    def deduplicate(parts: Column) -> Column:
        return F.filter(
            parts, lambda part, index: ~part.eqNullSafe(F.get(parts, index - 1))
        )

    return F.transform(
        let(F.sort_array(F.concat(*splits)), deduplicate), to_absolute_offsets
    )


def _tag_with_rank(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(rank).alias("rank"),
            span["end"].alias("end"),
        ),
    )


def _drop_covered_tokens(spans: Column) -> Column:
    def should_keep(span: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return (span["rank"] < len(SECRET_PATTERNS)) | (span["end"] > previous_end)

    return F.filter(spans, should_keep)
