"""Candidate PII span generation and the features used to classify the candidates.

The patterns use possessive quantifiers to avoid backtracking, and never restart inside a run that already failed to
match. This keeps matching linear and avoids stack overflows on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.functions.columns import any_of, alias_columns
from flowloom.llm.expressions import let, drop_first, array_sum
from flowloom.operators.ordered import frame_through_current

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Keywords that typically precede a value of each PII type, and keywords that precede a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "contact", "write to"),
    "ip": ("ip", "address", "host", "client"),
    "card": ("card", "visa", "paid with", "carte", "karte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "cell", "fax", "telefon"),
    "ssn": ("ssn", "social security", "tax id"),
    "iban": ("iban", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "api_key", "secret", "password", "bearer"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "ref",
    "serial",
    "ticket",
    "version",
    "commit",
    "checksum",
    "total",
)

_CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the digits in a string, modulo 10. The result is 0 for a valid card number."""

    def weight_digit(char: Column, index: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.pmod(
        array_sum(
            F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
        ),
        F.lit(10),
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), luhn_remainder(value) == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a regex.

    A generator with a ``check`` is a base rule: matches that pass the check are PII regardless of the model's score,
    and the rest are dropped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_OPENS = "(?<![0-9A-Za-z])"
_CLOSES = "(?![0-9A-Za-z])"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_OBFUSCATED_AT_PATTERN}[a-z0-9-]++(?:{_OBFUSCATED_DOT_PATTERN}[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", _OPENS + "[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}" + _CLOSES
    ),
    CandidateGenerator(
        "card",
        _OPENS
        + "[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{4,5})"
        + _CLOSES,
    ),
    CandidateGenerator(
        "phone",
        _OPENS
        + r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        + _CLOSES,
    ),
    CandidateGenerator(
        "phone", _OPENS + "[(+]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}" + _CLOSES
    ),
    CandidateGenerator("ssn", _OPENS + "[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}" + _CLOSES),
    CandidateGenerator(
        "iban",
        _OPENS + "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?" + _CLOSES,
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per generator match in ``text``, with its ``value`` and the context ``before`` and ``after`` it.

    ``base`` is the check result for a base rule match, and null for candidates the model classifies. Spark does not
    return match offsets, so this records the gap lengths between matches for ``with_positions`` to accumulate.
    """
    text, value = F.col("text"), F.col("value")

    def extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
        def zip_with_gaps(values: Column) -> Column:
            match_count = F.array_size(values)
            gaps = F.when(match_count > 0, F.split(text, generator.pattern))
            zipped = F.slice(
                let(
                    gaps,
                    lambda parts: F.arrays_zip(values, parts, drop_first(parts, 1)),
                ),
                1,
                match_count,
            )
            return zipped.cast("array<struct<value string, gap string, next string>>")

        matches = let(
            F.regexp_extract_all(text, F.lit(generator.pattern), 0), zip_with_gaps
        )
        return F.struct(
            *alias_columns(
                generator=F.lit(generator_id),
                kind=F.lit(generator.kind),
                matches=matches,
            )
        )

    # Prefilter: every pattern requires a digit, a colon or an at sign, which may be spelled out (case-insensitively).
    may_contain_pii = text.rlike(r"(?i)[0-9:@\[({]| at ")
    checks = [
        F.when(F.col("generator") == generator_id, generator.check(value))
        for generator_id, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.check
    ]
    return (
        texts.filter(may_contain_pii)
        .select(
            "doc_id",
            F.inline(
                F.array(
                    *[
                        extract_matches(*entry)
                        for entry in enumerate(CANDIDATE_GENERATORS)
                    ]
                )
            ),
        )
        .select(
            "doc_id",
            "generator",
            "kind",
            F.posexplode("matches").alias("ordinal", "match"),
        )
        .select("doc_id", "generator", "kind", "ordinal", "match.*")
        .select(
            *("doc_id", "generator", "kind", "ordinal", "value"),
            *alias_columns(
                before=F.right("gap", F.lit(_CONTEXT_CHARS)),
                after=F.left("next", F.lit(_CONTEXT_CHARS)),
            ),
            *alias_columns(
                chars=F.length(value),
                bytes=F.octet_length(value),
                base=F.coalesce(*checks),
            ),
            *alias_columns(gap_chars=F.length("gap"), gap_bytes=F.octet_length("gap")),
        )
    )


def with_positions(candidates: DataFrame) -> DataFrame:
    """Add the code point offsets ``start`` and ``end``, and the byte offsets ``byte_start`` and ``byte_end``.

    Offsets are running totals, so this must be called before any matches are filtered out.
    """
    running_window = frame_through_current(
        Window.partitionBy("doc_id", "generator").orderBy("ordinal")
    )
    ends = {
        "end": F.sum(F.col("gap_chars") + F.col("chars")).over(running_window),
        "byte_end": F.sum(F.col("gap_bytes") + F.col("bytes")).over(running_window),
    }
    starts = {
        "start": F.col("end") - F.col("chars"),
        "byte_start": F.col("byte_end") - F.col("bytes"),
    }
    return candidates.repartition("doc_id").withColumns(ends).withColumns(starts)


def features() -> dict[str, Column]:
    """Return the integer feature columns for a candidate span, keyed by name."""
    value, before, after, kind = (
        F.col(name) for name in ("value", "before", "after", "kind")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(f"(?i)(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])")

    format_features = {
        "length": F.length(value),
        "digits": F.length(_extract_digits(value)),
        "digit_groups": count_matches("[0-9]+"),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "first_digit": F.ascii(_extract_digits(value)) - ord("0"),
        "spaces": count_matches(" "),
        "dashes": count_matches("-"),
        "dots": count_matches(r"\."),
        "colons": count_matches(":"),
        "slashes": count_matches("/"),
        "brackets": count_matches(r"[\[({]"),
        "has_plus": value.startswith("+"),
        "elided_groups": value.contains("::"),
        "spelt_signs": count_matches(r"(?i)[\[({]at[\])}]|\bdot\b|@"),
        "case_changes": count_matches("[a-z][A-Z]"),
        "hexadecimal": value.rlike("^[0-9A-Fa-f]++$"),
        "passes_luhn": _is_card(value),
    }
    context_features = {
        "own_cue": any_of(
            (kind == name) & preceded_by(keywords)
            for name, keywords in CONTEXT_KEYWORDS.items()
        ),
        "harmless_cue": preceded_by(NON_PII_KEYWORDS),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "continues_before": before.rlike(r"(?:\w[./:-]|[0-9] )\z"),
        "continues_after": after.rlike(r"^(?:[./:@-]\w| [0-9])"),
    }
    type_features = {f"is_{name}": kind == name for name in PII_TYPES}
    return {
        name: feature.cast("int")
        for name, feature in (
            format_features | context_features | type_features
        ).items()
    }
