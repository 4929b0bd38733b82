"""Default labelled training data for the PII tagger.

The tagger uses only shape features, so the examples are generated from templates. In a template,
``9`` is a digit, ``#`` one to three digits, ``~`` a word, ``^`` a capitalised word, ``%`` an
uppercase letter and ``§`` a hexadecimal digest.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairlink.llm.corpus import arrow_schema

SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

# Each entry is (PII kind, prefixes, value templates), with alternatives separated by "|".
_PII_TEMPLATES = (
    (
        "email",
        "|||mail: |at ",
        "~@~.~|~.~@~.com|~.#@~9.~.com|~_~#@~-~.org|^.^@~.~.~|~#@~.~.net",
    ),
    ("email", "||write to ", "~ [at] ~ [dot] com|~(at)~(dot)org|~[at]~.net"),
    ("ip", "|||from ", "#.#.#.#"),
    ("card", "|||card: ", "9999999999999999|999999999999999|9999 9999 9999 9999"),
    ("card", "|||card ", "9999999999999999|9999-9999-9999-9999|9999 999999 99999"),
    (
        "phone",
        "|||phone: |call ",
        "+9 (999) 999-9999|(999) 999-9999|999-999-9999|999.999.9999",
    ),
    (
        "phone",
        "|||Tel. ",
        "+9 (999) 999-9999|+99 99 9999 9999|+9-999-999-9999|+99999999999",
    ),
    (
        "phone",
        "phone: |Tel. |fax |call |Mobile: ",
        "999-9999|9999999999|999 9999999|99999 999999",
    ),
    (
        "name",
        "Mr. |Mrs. |Dr. |Ms |Prof. |Herr |my name is |Name: ",
        "^ ^|^ ^|^ %. ^|^ ^-^|^",
    ),
    ("name", "Dear ", "^ ^"),
    ("address", "|at |to ", "# ^ Street|9999 ^ Avenue|# ^ ^ Road"),
    ("id_number", "||SSN: |ssn ", "999-99-9999"),
    ("id_number", "SSN: |passport |Passport: ", "999999999|%99999999"),
    ("id_number", "||IBAN: ", "%%99 9999 9999 9999 9999 99|%%99999999999999999999"),
)

# Templates for ordinary text and for hard negatives that resemble PII.
_PROSE_TEMPLATES = (
    "~|~|~ ~|~ ~ ~|~ at ~|~ is ~|~,|~, ~|~.|~. ^|~.\n^|^|^.|^,|%%%%|%%|%|%.|%. ^."
)
_NON_PII_TEMPLATES = (
    "^ ^|^ ^ ^ ^|^ %. ^|at|At|at.|at,|is|Is|is ^ ^|dot|name|dear|Dear ~|dear. ^|call|road|net|com"
    "|#|#.|9999|9999,|99999|999999|9999999|9999999999|#.#|#.#.|#.#.#|9999-99-99|99/99/9999|99:99"
    "|$#.99|#,999,999|9999-9999|#-#|(9999)|(#)|[#]|+#|# # #|9999 9999|version 9.|version 9.9.9.9"
    "|ISBN 999-9-99-999999-9|ISBN 9999999999999|order 9999999999|timestamp 9999999999999"
    '|%% %%-%% 9.9.|~ = "§"|§|~9999999999999999~|https://~.com/~'
    '|www.~.org|~.~|@~|~-~|~\'~|(~)|"~"|~:|~;|~?|~!|%%%%!!|%%.!!|~***|~.&&&|~$$$|-|*|&|/|=|<~>|~_~'
)
_PII_SUFFIXES = ["", "", "", "", "", ".", ",", "!!", "***", " |", ")"]


def generate_seed_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate short synthetic texts labelled with their PII ``spans``."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(n_examples)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema(SCHEMA)))


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 9)):
        draw = rng.random()
        if draw < 0.2:
            kind, prefixes, templates = rng.choice(_PII_TEMPLATES)
            text += _fill_random_template(rng, prefixes)
            value = _fill_random_template(rng, templates)
            value = value.upper() if kind == "email" and rng.random() < 0.1 else value
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + rng.choice(_PII_SUFFIXES)
        else:
            text += _fill_random_template(
                rng, _NON_PII_TEMPLATES if draw < 0.5 else _PROSE_TEMPLATES
            )
        text += rng.choices([" ", "\n", " | "], [30, 2, 1])[0]
    return {"text": text, "spans": spans}


def _fill_random_template(rng: random.Random, templates: str) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "#": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "~": random_word,
        "^": lambda: random_word().capitalize(),
        "%": lambda: rng.choice(string.ascii_uppercase),
        "§": lambda: format(rng.getrandbits(rng.choice([64, 128])), rng.choice("xxxX")),
    }
    template = rng.choice(templates.split("|"))
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
