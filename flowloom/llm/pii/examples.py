"""Synthetic labelled sentences for training when no annotated text is available. All values are fake."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    luhn_remainder,
)

# In a template, each placeholder is replaced by a random character from its alphabet, and "!" by the Luhn check digit.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "~": string.ascii_lowercase,
    "$": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}

# Templates that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~~~ [at] ~~~~~~ [dot] com",
        "~~~~~(at)~~~~~(dot)org",
        "~~~~~## at ~~~~~ dot com",
        "~~~ at ~~~~~~~ dot co dot uk",
        "~~~~~ [at] ~~~~~.net",
        "~~~~~ @ ~~~~~.com",
    ),
    "ip": (
        "2$$$:$$$$:$$$$:$$$$:$$$$:$$$$:$$$$:$$$$",
        "fe80::$$$$:$$$$:$$$$:$$$$",
        "2001:$$$::$$$$:$$",
    ),
    "card": (
        "4##############!",
        "^##############!",
        "5### #### #### ###!",
        "^###.####.####.###!",
        "37## ###### ####!",
    ),
    "phone": (
        *(
            "(^##) ###-####",
            "^##-###-####",
            "^##.###.####",
            "1-^##-###-####",
            "+1 (^##) ###-####",
        ),
        *(
            "0^ ## ## ## ##",
            "0^## ### ####",
            "0^# #### ####",
            "00^# ### #######",
            "+^# ## #######",
        ),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##ABCD##############",
        "FR#########################",
    ),
    "secret": ("~~_" + "?" * 32, "~~~_" + "?" * 36),
}

# Templates that are PII only when preceded by a context keyword for their type.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("^#########", "^##-####"),
    "ssn": ("^########",),
    "secret": ("$" * 32, "$" * 40, "$" * 64),
}

_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "1#/0#/19##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:3#",
        "19##-20##",
        "1#########",
    ),
    *(
        "978-#-###-#####-#",
        "#.#.##.####",
        "^ ### ###",
        "^#.###.###",
        "##.######",
        "## ## ## ##",
        "^##############",
    ),
    *(
        "1##.1#.##.1##",
        "1##.1##.1##.1##",
        "$$$$$$$$-$$$$-$$$$-$$$$-$$$$$$$$$$$$",
        "$$:$$:$$",
        "AB##CDEFGHIJ",
    ),
    *(
        "~~~~~-~~~~~~-~~~-~~~~~-20##",
        "~~~~/~~~~~~/v#/~~~~~~~~",
        "~~~~~~_~~~~~~~~_~~~~~_#",
    ),
    *(
        "~~~~ at ~~~~~~.com",
        "~~~~~~ at #.##",
        "~~~ at 1##.##.1##.##",
        "~~~~~ at www.~~~~~.org",
    ),
)

# Card-like templates; "*" is replaced by a digit that fails the Luhn check.
_INVALID_LUHN_TEMPLATES = (
    "^##############*",
    "^### #### #### ###*",
    "^###-####-####-###*",
)

_KEYWORD_SEPARATORS = (" ", ": ", " is ", " number ", " me on ", "=", ' = "', ': "')
_PREFIX_TEMPLATES = ("", "~~~~ ~~~~~~ ", "~~~~~. ", "~~~\n", "~~~~~, ~~ ", "~~ | ")
_SUFFIX_TEMPLATES = (
    "",
    ".",
    " ~~~ ~~~~~",
    ", ~~~~",
    ". ~~~~~",
    '" ~~~',
    "\n~~~~",
    "%%% ~~",
)


def _build_cases() -> list[dict]:
    no_keywords = ("",)
    cases = [
        (None, template, keywords)
        for template in _NON_PII_TEMPLATES + _INVALID_LUHN_TEMPLATES
        for keywords in (no_keywords, NON_PII_KEYWORDS)
    ]
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, template, keywords)
            for template in templates
            for keywords in (no_keywords, CONTEXT_KEYWORDS[kind])
        ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        variants = [
            (kind, CONTEXT_KEYWORDS[kind]),
            (kind, CONTEXT_KEYWORDS[kind]),
            (None, no_keywords),
            (None, NON_PII_KEYWORDS),
        ]
        cases += [
            (label, template, keywords)
            for template in templates
            for label, keywords in variants
        ]
    return [
        {"kind": kind, "shape": template, "cues": keywords}
        for kind, template, keywords in cases
    ]


def _random_index(size: Column, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("id", *salt), size).cast("int")


def _random_choice(options: Column, salt: str) -> Column:
    return options[_random_index(F.array_size(options), F.lit(salt))]


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *[F.lit(item) for pair in _PLACEHOLDER_ALPHABETS.items() for item in pair]
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = alphabets[char]
        return F.coalesce(
            F.substring(
                alphabet, 1 + _random_index(F.length(alphabet), template, index), 1
            ),
            char,
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def labelled_sentences(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences with ``doc_id``, ``text`` and their PII ``spans`` (kind, start, end).

    About half contain one PII value. The rest contain a hard negative such as a date, an order number or a checksum.
    """
    cases = F.from_json(
        F.lit(json.dumps(_build_cases())),
        "array<struct<kind string, shape string, cues array<string>>>",
    )
    keyword = _random_choice(F.col("case.cues"), "cue")
    keyword_prefix = F.when(keyword == "", "").otherwise(
        F.concat(keyword, _random_choice(F.lit(list(_KEYWORD_SEPARATORS)), "link"))
    )
    parts = alias_columns(
        lead=F.concat(
            _fill_template(_random_choice(F.lit(list(_PREFIX_TEMPLATES)), "lead")),
            keyword_prefix,
        ),
        value=_fill_template(F.col("case.shape")),
        ending=_fill_template(_random_choice(F.lit(list(_SUFFIX_TEMPLATES)), "ending")),
    )
    target_remainder = F.when(
        F.col("value").endswith("*"), 1 + _random_index(F.lit(9))
    ).otherwise(0)
    check_digit = F.pmod(
        target_remainder - luhn_remainder(F.translate("value", "!*", "00")), F.lit(10)
    ).cast("string")
    text = F.concat(
        "lead", F.regexp_replace("value", F.lit("[!*]"), check_digit), "ending"
    )
    span = F.struct(
        "kind",
        *alias_columns(
            start=F.length("lead"), end=F.length("lead") + F.length("value")
        ),
    )
    return (
        spark.range(seed * count, (seed + 1) * count)
        .withColumn("case", _random_choice(cases, "case"))
        .select("id", "case.kind", *parts)
        .select(
            *alias_columns(
                doc_id=F.col("id"),
                text=text,
                spans=F.array_compact(F.array(F.when(~F.isnull("kind"), span))),
            )
        )
    )
