"""Generate synthetic training data for the span classifier when a corpus has no labels.

Synthetic PII and hard negatives (non-PII values in similar formats) are inserted between words from the corpus.
Every value is randomly generated from the templates below; none is real personal data or a working credential.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reliefledger.frames import frame_from_strings
from reliefledger.llm.batches import arrow_schema
from reliefledger.llm.pii_candidates import KINDS, iban_remainder, luhn_remainder
from reliefledger.llm.rows import sample_training_texts

EXAMPLE_COLUMNS = "text string, spans array<struct<kind string, start long, end long>>"
DEFAULT_EXAMPLE_COUNT = 4_000
# Approximate size of the corpus sample that supplies context words around the synthetic values.
MAX_CONTEXT_BYTES = 2**18

# In a template, {d4} expands to four characters from alphabet d. {card} and {iban} have valid check digits.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "w": string.ascii_lowercase,
    "e": "aeiounsrtéóñüç",
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}

# Per kind: (context cues, unambiguous templates, ambiguous templates that require a cue).
_PII_TEMPLATES = {
    "email": (
        ("email: ", "mail ", "contact ", "write to ", "correo: "),
        (
            "{w5}.{d2}@{w6}.com",
            "{e6}@{w5}.{w4}.org",
            "{w4} [at] {w7} [dot] net",
            "{w6}(at){w5}.de",
            "{w3} @ {w6}.fr",
        )
        + ("{w5}.{w4}[at]{w5}[dot]com", "{w7} at {w6} dot com", "{w5} AT {w5} DOT org"),
        ("{w6} at {w6}.com",),
    ),
    "ip": (
        ("IP ", "host ", "server: ", "client address ", "login from "),
        (
            "{n2}.1{d2}.{d1}.{n2}",
            "1{d2}[.]{n2}[.]{n1}[.]1{d2}",
            "2001:{x3}::{x4}:{x2}",
            "fe80::{x4}:{x4}:{x3}:{x4}",
        )
        + ("2{x3}:{x4}:{x4}:{x2}:{x4}:{x4}:{x3}:{x4}",),
        (),
    ),
    "card": (
        ("card ", "Visa: ", "credit card number ", "Karte ", "tarjeta "),
        ("{card}",),
        ("4{d3} {d4} {d4} {d4}",),
    ),
    "phone": (
        (
            "phone: ",
            "Tel. ",
            "call ",
            "call me at ",
            "mobile ",
            "fax: ",
            "téléphone ",
            "Telefon: ",
        ),
        (
            "+1 ({d3}) {n3}-{d4}",
            "+1 {n3} {d3} {d4}",
            "+1-{n3}-{d3}-{d4}",
            "+4{d1} {n2} {d4} {d4}",
            "+{n2} {n3} {d7}",
        )
        + (
            "+33 {n1} {d2} {d2} {d2} {d2}",
            "+{n2}{d9}",
            "({n3}) {n3}-{d4}",
            "{n3}-{n3}-{d4}",
            "{n3}.{n3}.{d4}",
        )
        + (
            "1-{n3}-{d3}-{d4}",
            "0{n1} {d2} {d2} {d2} {d2}",
            "0{n2} {d4} {d4}",
            "+1 ({n3}) {d3}-{d4}",
        ),
        (
            "{n3}-{d4}",
            "{n1}{d9}",
            "0{n3} {d6}",
            "0{n2}/{d7}",
            "{n3} {d3} {d3}",
            "{n3} {d3} {d4}",
        ),
    ),
    "ssn": (
        ("SSN ", "SSN: ", "social security number ", "tax id "),
        ("{d3}-{d2}-{d4}",),
        ("{d9}", "{d3} {d2} {d4}"),
    ),
    "iban": (("IBAN ", "IBAN: ", "account ", "Konto ", "compte "), ("{iban}",), ()),
    "secret": (
        (
            "password=",
            "Password: ",
            'token = "',
            'TOKEN = "',
            "api_key=",
            "secret: '",
            "pwd=",
            '"access_token": "',
        ),
        (
            "AKIA{K16}",
            "AKIA{U16}",
            "ghp_{m36}",
            "sk-{m32}",
            "sk_live_{m24}",
            "AIza{m35}",
            "xoxb-{d11}-{m24}",
        ),
        (
            "{x40}",
            "{x32}",
            "{x18}",
            "{X40}",
            "{X16}",
            "{m12}",
            "{m24}",
            "{w6}{d2}",
            "{w9}",
            "{U1}{w5}!{d3}",
        ),
    ),
}

# Same structure for hard negatives: values that resemble PII but are not.
_NON_PII_TEMPLATES = (
    (
        (
            "order ",
            "invoice no. ",
            "ref ",
            "serial: ",
            "total ",
            "tracking ",
            "id=",
            "#",
            "$",
            "ISBN ",
        ),
        (
            "{d7}",
            "{d8}",
            "{n1}{d8}",
            "{d10}",
            "{d12}",
            "{number}",
            "{n2} {d3} {d3} {d3}",
            "{n1}.{d3}.{d3}",
            "{d6}.{d2}",
        )
        + (
            "978-{d1}-{d3}-{d5}-{d1}",
            "{d5}-{d4}",
            "{n2}.{d6}",
            "{d2} {d3} {d1} {d4} {d2}",
            "{d4} {d4} {d3}",
        ),
        ("{d3}-{d7}-{d7}", "{d4}-{d4}", "{d3}-{d4}", "978{d10}"),
    ),
    (
        ("on ", "date: ", "from ", "at "),
        (
            "20{d2}-0{n1}-1{d1}",
            "1{d1}.0{n1}.19{d2}",
            "0{n1}/2{d1}/20{d2}",
            "19{d2}-20{d2}",
            "1{d1}:3{d1}:0{d1}",
        )
        + ("20{d2}-11-0{n1} 1{d1}:2{d1}:4{d1}", "19{d2} 19{d2} 20{d2} 20{d2}"),
        (),
    ),
    (
        ("version ", "commit ", "sha1: ", "checksum=", 'id = "', "md5 "),
        (
            "{n1}.{d1}.{n4}.{d2}",
            "{n1}{n2}.9{d2}.{d2}.{d1}",
            "1.{d1}.{d1}.{d1}.{d2}.{d1}",
            "{x8}-{x4}-{x4}-{x4}-{x12}",
        ),
        ("{x40}", "{x32}", "{x64}", "{x12}"),
    ),
    (
        ("Note: ", "name=", 'title = "', "type: '", "see: ", "color: "),
        (
            "{w8}",
            "{U17}",
            "{U20}",
            "{U23}",
            "{w6}_{w5}_{w7}",
            "{w7}-{w6}-20{d2}",
            "https://{w6}.com/{w8}/{d5}",
        )
        + (
            "{w4} at {w6}.{U1}{w4}",
            "{w5} at {w5}.com",
            "{w4} @ {n1}.{d2}",
            "{w5} at {n1}.{d2}",
            "{w3}::{x3}",
        )
        + ("{U5}_{U6}_{U4}", "{w5}/{w7}/{w4}{d1}", "{U1}{w9}", "{U1}{w5}-{n1}.{d1}"),
        (),
    ),
)


def generate_synthetic_examples(
    docs: DataFrame,
    count: int = DEFAULT_EXAMPLE_COUNT,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Generate about ``count`` deterministic (text, spans) rows. With no corpus words, values appear on their own."""
    contexts = sample_training_texts(
        docs, text, lit(0), MAX_CONTEXT_BYTES, count
    ).select("text")
    contexts = contexts.union(frame_from_strings(docs.sparkSession, "text", [""]))
    examples_per_context = math.ceil(count / contexts.count())
    schema = arrow_schema(EXAMPLE_COLUMNS)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context in (
            context for batch in batches for context in batch["text"].to_pylist()
        ):
            rng = random.Random(f"{seed} {context}")
            # Short alphabetic words cannot be any supported kind of PII, so the labels are complete.
            words = [
                word
                for word in context.split()
                if len(word) < 16 and word.rstrip(".,!?").isalpha()
            ]
            yield pa.RecordBatch.from_pylist(
                [_generate_example(rng, words) for _ in range(examples_per_context)],
                schema,
            )

    return contexts.mapInArrow(generate_batches, EXAMPLE_COLUMNS)


def _generate_example(rng: random.Random, words: list[str]) -> dict:
    def sample_words() -> str:
        start = rng.randrange(len(words) + 1)
        return "".join(
            f"{word} " for word in words[start : start + rng.choice((0, 0, 1, 3, 8))]
        )

    text, spans = sample_words(), []
    for _ in range(rng.randint(1, 3)):
        kind = (
            rng.choice((*KINDS, "phone", "card", "secret"))
            if rng.random() < 0.55
            else None
        )
        cues, unambiguous_templates, ambiguous_templates = (
            _PII_TEMPLATES[kind] if kind else rng.choice(_NON_PII_TEMPLATES)
        )
        template = rng.choice(unambiguous_templates + ambiguous_templates)
        cue = (
            rng.choice(cues)
            if template in ambiguous_templates or rng.random() < 0.3
            else ""
        )
        value = re.sub(
            r"\{([A-Za-z]+)([0-9]*)\}",
            lambda match: _fill_placeholder(rng, *match.groups()),
            template,
        )
        text += cue + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
        closing_quote = cue[-1] if cue.endswith(('"', "'")) else ""
        text += (
            closing_quote
            + rng.choice((" ", " ", " ", " ", ". ", ", ", "\n"))
            + sample_words()
        )
    return {"text": text.rstrip(), "spans": spans}


def _fill_placeholder(rng: random.Random, name: str, length: str) -> str:
    if length:
        return "".join(rng.choices(_ALPHABETS[name], k=int(length)))
    if name == "iban":
        country, digit_count = rng.choice(
            (("DE", "18"), ("FR", "23"), ("ES", "20"), ("GB", "14"), ("NL", "10"))
        )
        account = (
            _fill_placeholder(rng, "U", "4") if country in ("GB", "NL") else ""
        ) + _fill_placeholder(rng, "d", digit_count)
        check_digits = 98 - iban_remainder(f"{country}00{account}")
        value, separator = f"{country}{check_digits:02d}{account}", rng.choice(
            ("", " ")
        )
    else:
        payload = rng.choice("3445566" if name == "card" else string.digits)
        payload += _fill_placeholder(rng, "d", rng.choice(("13", "14", "14", "14")))
        checksum_offset = 0 if name == "card" else rng.randint(1, 9)
        value, separator = payload + str(
            (checksum_offset - luhn_remainder(payload + "0")) % 10
        ), rng.choice(("", "", " ", "-", "."))
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))
