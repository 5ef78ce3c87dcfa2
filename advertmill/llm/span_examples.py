"""Template-based synthetic training data for the default span model.

All names, numbers and credentials are random. Entities and hard negatives, such as versions,
prices and dates, are surrounded by made-up words, so that the model learns token shapes and context
cues rather than the vocabulary of one language.
"""

import re
import string
from random import Random

from advertmill.llm.span_features import (
    CAPITALISED_WORDS,
    ENTITY_PART_WORDS,
    STREET_SUFFIXES,
    Span,
)
from advertmill.llm.stop_words import STOP_WORDS

# Template syntax: <kind:...> marks an entity, {name} samples from `_PLACEHOLDER_VALUES`, and {x3}
# samples three characters from the "x" entry of `_ALPHABETS`.
_ENTITY_TEMPLATES = [
    "{title}{stop} <name:{Word}>",
    "{title}{stop} <name:{person}>",
    "{introduction} <name:{person}>",
    "<name:{given} {Word}>",
    "<name:{given} {A1}. {Word}>",
    "<address:{house} {Word} {street}>",
    "<address:{house} {Word} {Word} {street}>",
    "<address:{house} {Word} {street}, {Word}, {A2} {d5}>",
    "<address:{Word}{street_ending} {house}>",
    "<address:{Word}{street_ending} {house}, {d5} {Word}>",
    "<address:{house} {road} {Word}>",
    "<name:{given} {Word}>, <address:{house} {Word} {street}>",
    "<name:{given} {Word}> <tel:{dialled}>",
    "<tel:{dialled}>",
    "{calling} <tel:{dialled}>",
    "{calling} <tel:{digit_groups}>",
    "<mailbox:{word} {spelt_at} {word} {spelt_dot} {domain}>",
    "<mailbox:{word}.{word} {spelt_at} {word} {spelt_dot} {domain}>",
    "<ssn:{d3}-{d2}-{d4}>",
    "<iban:{account}>",
    "{birth} <birthdate:{date}>",
    "<device:{x2}:{x2}:{x2}:{x2}:{x2}:{x2}>",
    "<device:{ipv6}>",
    "{secret}{assigned}<secret:{credential}>",
    "{secret}{assigned}<secret:{credential}>",
    '{secret}{assigned}"<secret:{credential}>"',
    "{secret}{assigned}'<secret:{credential}>'",
    "Bearer <secret:{key}>",
    "<secret:{key}>",
]
_HARD_NEGATIVE_TEMPLATES = [
    "{Word} {Word}, Version {d1}.{d1}.",
    "{Word} {Word} {Word}, version {d1}.",
    "{A2} {A2}-{A2} {d1}.{d1}.",
    "{number}",
    "{number} {word}",
    "{number} {Word} {word}",
    "{Word} {number}",
    "{number} {word} {Word}: {Word} {Word} {word}",
    "{number}, {Word} {Word}. {Word} {Word}",
    "{date}",
    "on {date}",
    "{code}",
    "{word} {code}",
    '{number} "{identifier}"',
    "'{identifier}' {number}",
    '"{code}"',
    "{word}{assigned}{identifier} {number}",
    '{word}{assigned}"{code}"',
    "{word}({identifier}, {word}='{identifier}')",
    "{calling} {word} {house}",
    "{secret} {word}",
    "{secret} is {word} {word}",
    "{secret} {word} {number}",
    "name {word} {Word}",
    "{given} {word}",
    "{word} at {word} dot {word}",
    "{matched}",
    "{matched} {Word}",
    "{matched} {matched}",
]
_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + "23456789",
    "x": "0123456789abcdef",
    "w": string.ascii_letters + string.digits,
    "c": "bcdfghlmnprstvz",
    "v": "aeiouaeiouéü",
}
_PLACEHOLDER_VALUES = {
    **CAPITALISED_WORDS,
    **ENTITY_PART_WORDS,
    "street_ending": STREET_SUFFIXES,
    "word": ["{c1}{v1}", "{v1}{c2}{v1}", "{c1}{v1}{c1}{v1}{c1}", "{c2}{v1}{c1}{word}"],
    "Word": ["{A1}{word}"],
    "function_word": sorted(STOP_WORDS),
    "filler": [
        "{word}",
        "{word}",
        "{function_word}",
        "{word},",
        "{word}. {Word}",
        "{decorated}",
    ],
    "decorated": [
        "{word}",
        "{Word}",
        "{word}.\n{Word}",
        "{A5}!!",
        "{word}***",
        "|",
        "{street}",
    ],
    "stop": [".", ""],
    "person": ["{given} {Word}", "{Word} {Word}"],
    "introduction": [
        "My name is",
        "Name:",
        "Dear",
        "Signed,",
        "Attn:",
        "Ich heiße",
        "Me llamo",
    ],
    "house": ["{n1}", "{n1}{d1}", "{n1}{d2}", "{n1}{d3}"],
    "calling": [
        "Phone:",
        "phone",
        "Tel.",
        "call",
        "Call me at",
        "Fax:",
        "mobile",
        "Telefon",
    ],
    "dialled": [
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "{d3}.{d3}.{d4}",
        "0{d1} {digit_pairs}",
    ],
    "digit_pairs": ["{d2} {d2} {d2} {d2}"],
    "digit_groups": [
        "{d3}-{d4}",
        "{d10}",
        "0{d2} {d4} {d4}",
        "0{d3} {d6}",
        "{d3} {d3} {d4}",
    ],
    "spelt_at": ["at", "[at]", "(at)", "AT"],
    "spelt_dot": ["dot", "[dot]", "(dot)", "DOT"],
    "account": [
        "{A2}{d20}",
        "{A2}{d2} {d4} {d4} {d4} {d4} {d2}",
        "{A2}{d2} {A4} {d4} {d4} {d4} {d2}",
    ],
    "birth": [
        "born",
        "born on",
        "Date of birth:",
        "DOB:",
        "DOB",
        "geboren am",
        "née le",
    ],
    "year": ["19{d2}", "20{d2}"],
    "day": ["{n1}", "1{d1}"],
    "date": [
        "{year}-0{n1}-1{d1}",
        "{day}/{day}/{year}",
        "{day}.{day}.{year}",
        "{day} {month} {year}",
        "{month} {day}, {year}",
    ],
    "ipv6": [
        "2001:db8:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}",
        "2001:db8::{x4}:{x3}",
        "fe80::{x4}:{x4}",
    ],
    "secret": [
        "password",
        "Password",
        "pwd",
        "token",
        "secret",
        "api_key",
        "TOKEN",
        "Passwort",
    ],
    "assigned": ["=", "=", " = ", ": ", " is "],
    "credential": [
        "{x16}",
        "{x18}",
        "{x32}",
        "{x40}",
        "{w9}{d1}",
        "{w24}",
        "{word}{d2}",
        "{key}",
    ],
    "key": [
        "AKIA{K16}",
        "AKIA{K16}",
        "AKIA{A16}",
        "ghp_{w36}",
        "sk-{w32}",
        "xoxb-{d12}-{w24}",
    ],
    "number": [
        "{house}",
        "{year}",
        "${house}.{d2}",
        "{day}%",
        "{n1},{d3},{d3}",
        "{day}:{d2}",
        "{day}:{d2}:{d2}",
        "{year}-{year}",
        "({year})",
        "{house} {house} {house}",
        "{d10}",
        "{d16}",
        "{d1}.{d2}.{d1}",
    ],
    "code": [
        "{A3}-{d4}",
        "v{d1}.{d1}",
        "{x7}",
        "{x40}",
        "{A20}",
        "{word}{d1}",
        "{isbn}",
    ],
    "identifier": [
        "{A1}{d1}",
        "{A4}{d1}.{A4}{d1}",
        "{A4}_{A6}_{Word}",
        "{Word}{Word}{Word}",
        "{word}.{Word}{Word}{Word}",
        "{word}-{d1}",
        "{word}_{word}{d1}",
        "{d2}e{d2}",
        "0x{x2}",
    ],
    "isbn": ["978-{d1}-{d4}-{d4}-{d1}"],
    "matched": [
        "{word}.{d2}@{word}.example",
        "10.{day}.{day}.1{d2}",
        "+1 ({d3}) 555-{d4}",
    ],
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(?:(\w)(\d+)|(\w+))\}")
_ENTITY_PATTERN = re.compile(r"<(\w+):([^>]*)>")


def generate_examples(count: int, seed: int = 0) -> tuple[list[str], list[list[Span]]]:
    """Generate `count` sentences and the entity spans of each."""
    rng = Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        alphabet, length, name = match.groups()
        if name:
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder, rng.choice(_PLACEHOLDER_VALUES[name])
            )
        return "".join(rng.choices(_ALPHABETS[alphabet], k=int(length)))

    texts, entities = [], []
    for _ in range(count):
        body_templates = rng.choices(
            _ENTITY_TEMPLATES + _HARD_NEGATIVE_TEMPLATES, k=rng.choice([1, 1, 1, 2])
        )
        suffix = rng.choice(["", "", "", ".", ",", ". {Word}"])
        fragments = ["{filler}"] * rng.randrange(4) + [
            " {function_word} ".join(body_templates) + suffix
        ]
        template = " ".join(fragments + ["{filler}"] * rng.randrange(4))
        text, *parts = _ENTITY_PATTERN.split(
            _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
        )
        spans = []
        for kind, entity, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append(Span(kind, len(text), len(text) + len(entity)))
            text += entity + trailing_text
        texts.append(text)
        entities.append(spans)
    return texts, entities
