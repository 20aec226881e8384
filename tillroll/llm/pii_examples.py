"""Synthetic labelled sentences for the default span model. All values are randomly generated.

In a template, ``{...}`` marks the PII span. ``#`` is a digit, ``^`` an uppercase letter, and
``<name>`` a sample from the named generator. Hard negatives resemble PII but are not labelled.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from tillroll.llm.pii_patterns import Span, luhn_remainder

_ENTITY_TEMPLATES = {
    "email": (
        "{<word>@<word>.<tld>} | {<word>.##@<word>#.<word>.<tld>} | {<word>_<word>@<word>.<tld>}"
        " | mail: {<Word>.<Word>@<word>-<word>.<tld>} | {<word> [at] <word> [dot] <tld>}"
        " | {<word>(at)<word>.<tld>} | {<word>.<word> (at) <word> (dot) <tld>}"
    ),
    "ip": (
        "{<octet>.<octet>.<octet>.<octet>} | host {<octet>.<octet>.<octet>.<octet>}:####"
        " | {<octet>.<octet>.<octet>.<octet>} | {2001:<hex4>::<hex4>:<hex4>}"
        " | {2001:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>}"
    ),
    "card": "{<card>} | {<card>} | card {<card>} | {<card>} ##/##",
    "phone": (
        "{+# (###) ###-####} | {(###) ###-####} | {###-###-####} | {###.###.####}"
        " | {+## ## #### ####} | {+## ### #######} | call {### ### ####} | Tel: {0### #######}"
        " | phone {0# ## ## ## ##} | {+###########}"
    ),
    "ssn": "{###-##-####} | SSN: {###-##-####} | SSN {### ## ####}",
    "iban": (
        "{DE## #### #### #### #### ##} | IBAN {^^####################}"
        " | {GB## ^^^^ #### #### #### ##} | IBAN: {FR## #### #### #### #### #### ###}"
    ),
    "secret": (
        '<credential> = "{<key>}" | <credential>={<key>} | <credential>: {<key>} | {AKIA<base32>}'
        " | Bearer {<key>} | password is {<Word>###} | password={<word>##} | {ghp_<key>}"
    ),
    "name": (
        "<title> {<Word>} | <title> {<Word> <Word>} | my name is {<Word> <Word>}"
        " | Name: {<Word> <Word>} | Dear {<Word> <Word>},"
    ),
    "address": "{<number> <Word> <street>} | at {<number> <Word> <Word> <street>}",
}
_HARD_NEGATIVE_TEMPLATES = (
    "<number> | in 19## | (c) 20##-20## <Word> <Word> | Version #.# | #.##.# | version #. | ##%"
    " | 20##-0#-1# | ##/##/20## | ##:##:## | $#,###.## | order ######## | ISBN 978-#-###-#####-#"
    " | <bad_card> | <bad_card> | <octet>.<octet>.9##.<octet> | 3##.<octet>.<octet>.<octet>"
    " | commit <key> | <number> <number> <number> <number> | pages ###-### | #.###### | ^^^^ ^^^^^^"
    " | the <credential> of <word> | <credential> <word> | the name of <Word> | <number> <Word>"
    " | <Word> <Word> | @<word> | <word># | ^^-#### | <WORD><WORD><WORD> # | ### ### | ##########"
)
_PLACEHOLDER_VALUES = {
    "tld": "com org net de fr es io edu".split(),
    "title": "Mr. Mrs. Ms. Mr Miss Dr. Dr Prof. Herr Frau Mme Sr. Sra.".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard".split(),
    "credential": "password PASSWORD passwd pwd secret token TOKEN api_key SECRET_KEY".split(),
}
_COMMON_WORDS = (
    "the of and to a in is at for on with de la el en und der die le".split()
)
_TRAILING_PUNCTUATION = [
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    ",",
    ".",
    ".",
    ".\n",
    ";",
    "!!",
    ")",
    " |",
    "***",
    "%",
]


def _word(rng: Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(
        rng.choice("bcdfghklmnprstw") + rng.choice("aeiou") for _ in syllables
    )


def _generate_card_number(rng: Random, valid: bool) -> str:
    payload = "".join(
        rng.choices(string.digits, k=rng.choice([12, 14, 15, 15, 15, 15, 18]))
    )
    number = payload + str(
        (rng.randint(1, 9) * (not valid) - luhn_remainder(payload + "0")) % 10
    )
    return rng.choice(["", "", " ", "-"]).join(re.findall(".{1,4}", number))


def _sample_placeholder(name: str, rng: Random) -> str:
    def sample_chars(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    hex_digits = string.hexdigits[:16]
    alphanumeric = string.ascii_letters + string.digits
    generators = {
        "#": lambda: sample_chars(string.digits, 1),
        "^": lambda: sample_chars(string.ascii_uppercase, 1),
        "word": lambda: _word(rng),
        "Word": lambda: _word(rng).title(),
        "WORD": lambda: _word(rng).upper(),
        "number": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
        "octet": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "hex4": lambda: sample_chars(hex_digits, 4),
        "base32": lambda: sample_chars(string.ascii_uppercase + "234567", 16),
        "key": lambda: sample_chars(
            rng.choice([hex_digits, alphanumeric]), rng.randint(12, 44)
        ),
        "card": lambda: _generate_card_number(rng, valid=True),
        "bad_card": lambda: _generate_card_number(rng, valid=False),
    }
    return (
        rng.choice(_PLACEHOLDER_VALUES[name])
        if name in _PLACEHOLDER_VALUES
        else generators[name]()
    )


def _render_random_template(templates: str, rng: Random) -> str:
    template = rng.choice(templates.split(" | "))
    return re.sub(
        r"<(\w+)>|[#^]",
        lambda match: _sample_placeholder(match[1] or match[0], rng),
        template,
    )


def _generate_filler_text(rng: Random) -> str:
    words = []
    for _ in range(rng.randint(0, 4)):
        word = rng.choice([_word(rng), rng.choice(_COMMON_WORDS)])
        words.append(rng.choice([*[word] * 8, word.title(), word.upper()]))
    return "".join(f"{word}{rng.choice(_TRAILING_PUNCTUATION)} " for word in words)


def generate_synthetic_examples(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts and their entity spans. Each text has two entities or hard negatives."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _generate_filler_text(rng), []
        for _ in range(2):
            if rng.random() < 0.4:
                text += _render_random_template(_HARD_NEGATIVE_TEMPLATES, rng)
            else:
                kind = rng.choice(list(_ENTITY_TEMPLATES))
                prefix, entity, suffix = re.split(
                    "[{}]", _render_random_template(_ENTITY_TEMPLATES[kind], rng)
                )
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
                text += prefix + entity + suffix
            text += f"{rng.choice(_TRAILING_PUNCTUATION)} {_generate_filler_text(rng)}"
        yield text, spans


def generate_negative_examples(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield PII-free sentences and headings, to teach that capitalisation need not mean a name."""
    rng = Random(seed)
    for _ in range(count):
        text = ""
        for _ in range(4):
            words = " ".join(
                _word(rng) if rng.random() < 0.7 else rng.choice(_COMMON_WORDS)
                for _ in range(rng.randint(1, 7))
            )
            text += rng.choice(
                [*[words.capitalize(), words.title()] * 3, words, words.upper()]
            )
            text += rng.choice([". ", ". ", ".\n", ", ", ": ", "\n"])
        yield text, []
