"""Synthetic training data for the PII tagger, for users without labelled data of their own.

The tagger sees only word shapes, so a few templates filled with random characters train it as well
as real data would.
"""

import random
import re
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Placeholders: # is a digit, & a number below 256, ~ a word, ^ a capitalized word, ! an uppercase
# word and * a hex digest. Braces mark the PII span when it is only part of the template.
PII_TEMPLATES = {
    "email": [
        *("~@~.com", "~.~@~.~", "~.##@~#.~.~", "^_^@~-~.org"),
        *("~ at ~ dot com", "~ [at] ~ [dot] org"),
    ],
    "ip": ["&.&.&.&"],
    "card": [
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        *("+# (###) ###-####", "+## ## #### ####", "+###########", "+#-###-###-####"),
        *("(###) ###-####", "###-###-####", "###.###.####"),
        *("tel: {###-####}", "call {### ### ####}"),
    ],
    "id": ["###-##-####", "SSN {#########}", "passport: {#########}"],
    "name": ["Mr. {^ ^}", "Mrs {^}", "Dr. {^}", "Prof. {^ ^}"],
}
# Hard negatives that resemble PII, and the filler text that surrounds both kinds of example.
NON_PII_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#" * 8,
        "#" * 9,
        "#" * 10,
        "#" * 13,
        "#" * 22,
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-####",
        "###-###",
        "#### ####",
    ),
    *(
        "$##.##",
        "#,###,###",
        "+#.#%",
        "+##",
        "(###)",
        "#.#",
        "#.##.#",
        "version #.#.#.#",
        "& & &",
    ),
    *(
        "*",
        'token = "*"',
        "~##",
        "~.~",
        "https://~.com/~",
        "@~",
        "version #.#.#",
        "version #",
    ),
    *("~ at ~ ~", "~ at ~ at ~", "at at", "at at at at"),
    *("dot ~", "~ dot", "com", "call ~", "miss ~"),
]
FILLER_TEMPLATES = ["~"] * 12 + [
    "~,",
    "~.",
    "~. ^",
    "^",
    "^ ^",
    "!",
    "! !",
    "~:",
    "(~)",
    "at",
    "~ |",
]
_ENDINGS = ["", "", "", "", ".", ",", "!", ";", ")"]


def generate_examples(
    spark: SparkSession, num_rows: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``LABELLED_SCHEMA`` rows by randomly combining the templates above."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_line(rng) for _ in range(num_rows)]),
        LABELLED_SCHEMA,
    )


def _generate_line(rng: random.Random) -> dict:
    text, spans = _generate_filler(rng, least=0), []
    for remaining in range(rng.randint(0, 2), -1, -1):
        kind = rng.choice([*PII_TEMPLATES, "phone", "card", *[None] * 12])
        filled = _fill_template(
            rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES), rng
        )
        prefix, _, value = filled.removesuffix("}").rpartition("{")
        text += prefix + value
        spans += (
            [{"kind": kind, "start": len(text) - len(value), "end": len(text)}]
            if kind
            else []
        )
        # Always delimit a name, since a capitalized word right after it would look like part of it.
        ending = rng.choice(_ENDINGS) or (" and" if kind == "name" else "")
        text += f"{ending} {_generate_filler(rng, least=min(remaining, 1))}"
    return {"text": text.rstrip(), "spans": spans}


def _generate_filler(rng: random.Random, least: int) -> str:
    templates = rng.choices(FILLER_TEMPLATES, k=rng.randint(least, 4))
    return "".join(f"{_fill_template(template, rng)} " for template in templates)


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 9)))

    generators = {
        "#": lambda: rng.choice(digits),
        "&": lambda: str(rng.randrange(256) >> rng.randrange(6)),
        "~": generate_word,
        "^": lambda: (generate_word() + "e").capitalize(),
        "!": lambda: generate_word().upper(),
        "*": lambda: rng.randbytes(rng.randint(8, 32)).hex(),
    }
    return re.sub(r"[#&~^!*]", lambda match: generators[match[0]](), template)
