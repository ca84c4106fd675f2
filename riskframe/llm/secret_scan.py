"""Secret detection and redaction using built-in Spark functions, with no shuffle.

Three regex patterns detect secrets with a known format. Others are detected by entropy: a key-like string is flagged
if the Shannon entropy of any sliding window reaches the threshold for its character class. An allow-list suppresses
false positives from the entropy check. It never applies to pattern matches.

Each text is scanned in full and independently, so ids, duplicate rows and other columns have no effect. Null and
empty texts produce no matches.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.batches import text_or_empty
from riskframe.llm.expressions import split_characters, let, cumulative_sums

REDACTED = "[REDACTED]"
ENTROPY = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for secrets. `value_group` must end the match and have at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and its entropy threshold: `min_bits` per character over `window` consecutive characters."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 127:
            raise ValueError("A window has 2 to 127 characters")


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32),
)

# Ordered by alphabet size. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.1),
    CharacterClass("upper36", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("lower36", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75),
)

# Java regexes for high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}$",  # a single word or number
    r"^[+/_-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z]|[0-9]++)[0-9]{0,4}+(?:[+/_-]++|$))++$",  # names and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|changeme|x{8}|abcdefgh|01234567",  # placeholders and alphabets
)

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,value_start:int,kind:string,character_class:string>>"


def find_secret_spans(
    text: Column | str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as an array of span structs, sorted by `start`, then by the `rank` of their `kind`.

    Kinds rank in `SECRET_PATTERNS` order, followed by "entropy", which also sets `character_class`. Offsets are
    zero-based code points and `end` is exclusive. An assignment span starts at its keyword, and `value_start` is the
    offset of the secret itself. Matches of one kind are leftmost and non-overlapping, but different kinds may overlap.
    """

    def find_spans(valid_text: Column) -> Column:
        pattern_spans = (
            _find_pattern_spans(valid_text, rule, rank)
            for rank, rule in enumerate(SECRET_PATTERNS)
        )
        return F.sort_array(
            F.concat(
                *pattern_spans,
                _find_high_entropy_spans(valid_text, classes, allow_list),
            )
        )

    return let(F.make_valid_utf8(text_or_empty(text)), find_spans)


def redact(text: Column | str, spans: Column, marker: str = REDACTED) -> Column:
    """Replace the secret values in `spans` with `marker`, merging overlapping or adjacent ones. Nulls are preserved."""
    text = F.col(text) if isinstance(text, str) else text

    def replace_spans(secret_spans: Column) -> Column:
        # With starts and ends sorted independently, unredacted text runs exactly from each end to the next start.
        starts = F.sort_array(secret_spans["value_start"])
        ends = F.sort_array(secret_spans["end"])
        next_starts = F.array_append(
            F.slice(starts, 2, F.size(secret_spans)), F.length(text) + 1
        )
        gaps = F.zip_with(
            ends,
            next_starts,
            lambda end, start: F.when(
                start > end,
                F.concat(F.lit(marker), F.substring(text, end + 1, start - end)),
            ),
        )
        return F.when(
            F.size(secret_spans) > 0,
            F.concat(F.left(text, starts[0]), F.array_join(gaps, "")),
        ).otherwise(text)

    return let(spans, replace_spans)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of `char_class` characters.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Each step removes one character,
    adds one, and updates only those two terms of the sum. The counts are stored one per byte in a string, which is
    far cheaper to update than an array.
    """
    window = char_class.window
    terms = F.lit([count * math.log2(max(count, 1)) for count in range(window + 1)])

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("load"), min_sum.alias("lowest")
        )

    def update_count(
        state: Column, symbol: Column, delta: int, window_full: Column
    ) -> Column:
        count = F.ascii(F.substring(state["counts"], symbol, 1))
        term_sum = state["load"] + F.get(terms, count + delta) - F.get(terms, count)
        min_sum = F.least(state["lowest"], F.when(window_full, term_sum))
        return build_state(
            F.overlay(state["counts"], F.char(count + delta), symbol), term_sum, min_sum
        )

    def find_min_term_sum(symbols: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            trimmed = F.when(
                i >= window,
                update_count(acc, F.get(symbols, i - window), -1, F.lit(False)),
            ).otherwise(acc)
            return let(
                trimmed,
                lambda state: update_count(
                    state, F.get(symbols, i), 1, i >= window - 1
                ),
            )

        initial = build_state(
            F.repeat(F.char(F.lit(0)), len(char_class.alphabet)),
            F.lit(0.0),
            F.get(terms, window),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, advance_window
        )["lowest"]

    encoded = F.transform(
        split_characters(run),
        lambda character: F.instr(F.lit(char_class.alphabet), character),
    )
    return math.log2(window) - let(encoded, find_min_term_sum) / window


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        length = F.length(F.regexp_extract(match, rule.pattern, rule.value_group))
        return F.when(
            length >= rule.min_length,
            _build_span(match, end, end - length, rank, rule.kind, F.lit(None)),
        )

    return _locate_matches(text, rule.pattern, to_span)


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            candidate,
            F.lit(_build_run_pattern(char_class.alphabet, char_class.window)),
            0,
        )
        return F.exists(
            runs, lambda run: max_window_entropy(run, char_class) >= char_class.min_bits
        )

    def to_span(candidate: Column, end: Column) -> Column:
        not_allow_listed = ~candidate.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        narrowest_class = F.coalesce(
            *(
                F.when(has_high_entropy(candidate, char_class), char_class.name)
                for char_class in classes
            )
        )
        start = end - F.length(candidate)
        return let(
            F.when(not_allow_listed, narrowest_class),
            lambda name: F.when(
                name.isNotNull(),
                _build_span(candidate, end, start, len(SECRET_PATTERNS), ENTROPY, name),
            ),
        )

    combined_alphabet = "".join(char_class.alphabet for char_class in classes)
    return _locate_matches(
        text,
        _build_run_pattern(
            combined_alphabet, min(char_class.window for char_class in classes)
        ),
        to_span,
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _build_span(
    match: Column,
    end: Column,
    value_start: Column,
    rank: int,
    kind: str,
    character_class: Column,
) -> Column:
    return F.struct(
        end - F.length(match),
        F.lit(rank),
        end,
        value_start,
        F.lit(kind),
        character_class,
    )


def _locate_matches(
    text: Column, pattern: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Return the non-null results of `to_span(match, end)`. End offsets are cumulative gap and match lengths."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.filter(
            F.zip_with(matches, ends, to_span), lambda span: span.isNotNull()
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)
