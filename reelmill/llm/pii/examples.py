"""A small labelled seed dataset for teams that have no annotated texts of their own.

The tagger uses only word shapes and cue words, so the examples are templates filled with random
letters and digits. They contain no real personal data.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.tables import create_literal_df

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Template syntax: # is a digit, ^ an uppercase letter, ~ a run of lowercase letters, and
# <kind|...> a labelled span.
PII_TEMPLATES = (
    "Mr. <name|^~>",
    "Mrs <name|^~ ^~>",
    "Dr. <name|^~ ^~>",
    "Dr. <name|^. ^~>",
    "Ms. <name|^~ ^~-^~>",
    "Dear <name|^~ ^~>",
    "Name: <name|^~ ^~>",
    "my name is <name|^~ ^~>",
    "contact <name|^~ ^. ^~>",
    "<local_phone|(###) ###-####>",
    "<local_phone|###-###-####>",
    "call <local_phone|###.###.####>",
    "call <local_phone|###-####>",
    "Tel: <local_phone|### #### ####>",
    "phone <local_phone|#### ######>",
    "<national_id|###-##-####>",
    "SSN: <national_id|###-##-####>",
    "<address|## ^~ Street>",
    "<address|# ^~ Road>",
    "<address|### ^~ Avenue>",
    "<address|#### ^~ ^~ Lane>",
    "born <birth_date|##/##/####>",
    "born on <birth_date|####-##-##>",
    "DOB: <birth_date|##.##.####>",
    "born on <birth_date|## ^~ ####>",
    "IBAN <iban|^^## #### #### #### #### ##>",
    "<iban|^^## ^^^^ #### #### #### ##>",
    "<iban|^^####################>",
    "<spelled_email|~ [at] ~ [dot] ~>",
    "<spelled_email|~.~ (at) ~.~>",
)
# Hard negatives: text that resembles PII but should not be tagged. Bare long numbers are handled
# by the card check, and numbers with a country code by the phone pattern.
NON_PII_TEMPLATES = (
    *(
        "^~ ^~",
        "^~ ^~ ^~",
        "^~. ^~. ^~",
        "^~, ^~",
        "^. ^~",
        "^~-^~",
        "^^^ ^^^^!!",
        "~ | ~ | ^~",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "################",
        "### ### ###",
        "#### ####",
        "####-####",
    ),
    *(
        "#.#",
        "##.##",
        "#.##.#",
        "###.##.#.###",
        "##:##",
        "$##",
        "##%",
        "(####)",
        "^^-####",
    ),
    *("##/##/####", "####-##-##", "##.##.####", "## ^~ ####", "## ^~ ^~", "### ^~"),
    *("+# (###) ###-####", "~@~.~", "~.##@~#.~.~", "~.~", "~$$$ ~&&&", '~ = "~##~#~"'),
    *(
        "the street",
        "^~ Road",
        "name ~",
        "contact ~",
        "call ~",
        "born ~",
        "miss ~",
        "dr ~",
    ),
    *("Dear ~", "phone. ^~", "name. ^~", "Tel ~", "^^ ^^-^^ #.#", "^~ ^~, ^~ #.#"),
    # Headlines, all-caps text, lists and numeric tables.
    *(
        " ".join([word] * 40)
        for word in ("^~", "^~.", "^~,", "^~-^~", "^^^^", "^^^^.", "^^^^.!!")
    ),
    *(" ".join([word] * 40) for word in ("~", "~.~", "##", "###", "####")),
)

_LINES_PER_TEMPLATE = 16
_FILLER_WEIGHTS = {"~": 12, "~,": 2, "~. ^~": 2, "^~": 1, "~.": 1}
_SPAN_MARKUP = re.compile(r"<(\w+)\|([^>]*)>")


def seed_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate several rows of ``text`` and ``spans`` per template, with random filler words."""
    rng = random.Random(seed)
    templates = (PII_TEMPLATES + NON_PII_TEMPLATES) * _LINES_PER_TEMPLATE
    return create_literal_df(
        spark,
        f"text string, spans {SPANS_SCHEMA}",
        [_generate_line(template, rng) for template in templates],
    )


def _generate_line(template: str, rng: random.Random) -> tuple[str, list[dict]]:
    def sample_filler() -> list[str]:
        return rng.choices(
            list(_FILLER_WEIGHTS), _FILLER_WEIGHTS.values(), k=rng.randrange(4)
        )

    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(string.digits if match[0] == "#" else string.ascii_uppercase)

    suffix = rng.choice(("", ".", " ~", " ~", ", ~", ". ^~"))
    words = [
        *sample_filler(),
        template + suffix,
        *(sample_filler() if "~" in suffix else ()),
    ]
    annotated_text = re.sub(r"[#^~]", fill_placeholder, " ".join(words))
    spans = [
        {"kind": span[1], "start": span.start(), "end": span.start() + len(span[2])}
        for span in _SPAN_MARKUP.finditer(annotated_text)
    ]
    return _SPAN_MARKUP.sub(r"\2", annotated_text), spans
