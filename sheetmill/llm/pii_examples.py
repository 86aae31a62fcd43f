"""Synthetic PII training examples, built by injecting values into passages of an unlabelled corpus.

All injected values are randomly generated. Half are PII in a variety of real-world formats. The
rest are hard negatives, such as order numbers, dates, amounts and package names.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill.llm.corpus import sanitize_text
from sheetmill.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    iban_remainder,
    luhn_remainder,
)

EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)
VALUES_PER_EXAMPLE = 4
# Average number of documents hashed to each example id, so that few examples lack a passage.
_DOCS_PER_PASSAGE = 4

# Format templates for each kind. # is a digit, ^ a digit from 2 to 9, % a number below 256, & a
# group of hexadecimal digits, * a word, ! an uppercase letter, and ~ a top-level domain.
FORMATS = {
    "email": (
        "*@*.~",
        "*.*@*.~",
        "*.##@*#.*.~",
        "*é*@*.~",
        "*.*@*ü*.~",
        "* [at] * [dot] ~",
        "*(at)*.~",
        "*.* [at] *.~",
        "* (at) * (dot) ~",
        "* @ *.~",
        "*@*[.]~",
        "*@* dot ~",
        "*{at}*{dot}~",
    ),
    "ip": (
        "%.%.%.%",
        "%.%.%.%",
        "2001:&:&:&:&:&:&:&",
        "2a0#:&::&",
        "2###:&:&::&:&",
        "fe80::&:&:&",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "34#############",
        "4###.####.####.####",
        "6011 #### #### ####",
    ),
    "phone": (
        "+1 (^##) ^##-####",
        "+1 ^## ^## ####",
        "+1-^##-^##-####",
        "(^##) ^##-####",
        "^##-^##-####",
        "^##.^##.####",
        "1-^##-^##-####",
        "+44 ^# #### ####",
        "0^# #### ####",
        "+49 (0)^# ^######",
        "0^##/^######",
        "+33 ^ ## ## ## ##",
        "0^ ## ## ## ##",
        "0^.##.##.##.##",
        "+34 ^## ### ###",
        "(+34) ^## ## ## ##",
        "+^#^########",
        "+^# ^## ^######",
    ),
    "iban": (
        "DE00 #### #### #### #### ##",
        "DE00##################",
        "GB00 !!!! #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "ES00 #### #### #### #### ####",
        "NL00!!!!##########",
    ),
    "ssn": ("1##-^#-^###", "3##-^#-#^##", "5##-#^-##^#", "7##-^#-###^", "0^#-^#-^###"),
}
# Ambiguous formats that count as PII only when preceded by a context keyword.
CUED_FORMATS = {
    "phone": ("^##^######", "^##-####", "^## ### ###", "0^#########"),
    "ssn": ("2##^#^###", "4## ^# ^###", "6## #^# ^##"),
}
HARD_NEGATIVE_FORMATS = (
    "20##-0^-1#",
    "1#/0^/19##",
    "1#.0^.20##",
    "20##-0^-2# 1#:3#:0#",
    "19##-20##",
    "1#:4#:5#",
    "978-#-###-#####-#",
    "#-###-#####-#",
    "978##########",
    "1#########",
    "^#######",
    "#########",
    "############",
    "################",
    "#### #### #### ####",
    "###-#######-#######",
    "#####-####",
    "^ ### ###",
    "^#.###.###",
    "^## ### ### ###",
    "^.########",
    "-^#.######",
    "$^######.##",
    "^## ^# ^### ^ ^## ^#",
    "% % % % % % %",
    "^.#.####.###",
    "10.0.^####.^##",
    "3##.%.%.4##",
    "!!-########",
    "!!## #### #### #### ####",
    "!!##############",
    "*_##########",
    "&&&&",
    "&&-&-&-&-&&&",
    "*/##########/*",
    "*@^.#.##",
    "*@^x.png",
    "@*.*",
    "*::*",
    "*(at)",
    "^##-^###",
    *(template for formats in CUED_FORMATS.values() for template in formats),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "co.uk", "info")
_CUE_SEPARATORS = (" ", ": ", ":", " no. ", " is ", " # ", "=", " me on ", ":\n")
_VALUE_WRAPPERS = (
    "{} ",
    "{} ",
    "{} ",
    "{}. ",
    "{}, ",
    "{}\n",
    "({}) ",
    '"{}" ',
    "<{}> ",
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 4000, passage_chars: int = 400, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows with a ``text`` and the ``spans`` of the PII injected into it.

    Each example uses a passage of ``passage_chars`` characters from a random offset in a random
    document. Only alphabetic words are kept, so the passage contributes no unlabelled PII. If
    documents are too few, null or empty, the values are generated without a surrounding passage.
    """
    doc_hash = xxhash64(lit(seed), "doc_id")
    text = sanitize_text()
    start = pmod(xxhash64(doc_hash), greatest(length(text) - passage_chars, lit(1)))
    passages_df = (
        docs.select(
            pmod(doc_hash, max(docs.count() // _DOCS_PER_PASSAGE, n_examples)).alias(
                "id"
            ),
            substr(text, start.cast("int") + 1, lit(passage_chars)).alias("passage"),
        )
        .where(col("id") < n_examples)
        .groupBy("id")
        .agg(F.max("passage").alias("passage"))
    )

    def generate_example_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                inject_pii(row["passage"] or "", random.Random(f"{seed} {row['id']}"))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, EXAMPLE_SCHEMA)

    example_passages_df = docs.sparkSession.range(n_examples).join(
        broadcast(passages_df), "id", "left"
    )
    return example_passages_df.mapInArrow(
        generate_example_batches, from_arrow_schema(EXAMPLE_SCHEMA)
    )


def inject_pii(passage: str, rng: random.Random) -> dict:
    """Build one labelled example by inserting fake values between the passage's words.

    Some values follow a context keyword, and some are adjacent to each other.
    """
    words = [word for word in passage.split() if word.rstrip(".,").isalpha()]
    text, spans = "", []
    for _ in range(VALUES_PER_EXAMPLE):
        n_words = rng.choice((0, 1, 3, 8))
        text, words = (
            text + "".join(f"{word} " for word in words[:n_words]),
            words[n_words:],
        )
        kind = (
            rng.choice((*PII_KINDS, "phone", "phone", "card"))
            if rng.random() < 0.5
            else "other"
        )
        formats = FORMATS.get(kind, HARD_NEGATIVE_FORMATS)
        if rng.random() < 0.4:
            cue = rng.choice(CONTEXT_KEYWORDS[kind])
            text += rng.choice((cue, cue.title(), cue.upper())) + rng.choice(
                _CUE_SEPARATORS
            )
            formats += CUED_FORMATS.get(kind, ())
        value = generate_fake_value(kind, rng.choice(formats), rng)
        wrapper = rng.choice(_VALUE_WRAPPERS)
        if kind != "other":
            start = len(text) + wrapper.index("{")
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
        text += wrapper.format(value)
    return {
        "text": (text + " ".join(words[: rng.choice((0, 8))])).rstrip(),
        "spans": spans,
    }


def generate_fake_value(kind: str, template: str, rng: random.Random) -> str:
    """Generate a random value from a format template, with valid check digits for its kind."""
    value = "".join(_sample_symbol(symbol, rng) for symbol in template)
    alnum_value = "".join(filter(str.isalnum, value))
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(alnum_value[:-1] + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(alnum_value):02d}{value[4:]}"
    return value


def _sample_symbol(symbol: str, rng: random.Random) -> str:
    match symbol:
        case "#":
            return rng.choice(string.digits)
        case "^":
            return rng.choice(string.digits[2:])
        case "%":
            return str(rng.randrange(256))
        case "&":
            return f"{rng.randrange(1 << 16):x}"
        case "*":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        case "!":
            return rng.choice(string.ascii_uppercase)
        case "~":
            return rng.choice(_TOP_LEVEL_DOMAINS)
    return symbol
