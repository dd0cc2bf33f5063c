"""Synthetic annotated sentences for training a PII tagger when no labelled data is available. All values are fake.

Each sentence mixes filler words with a few rendered templates. In a template, ``<kind|...>`` annotates a PII span.
Hard negatives, such as prices and version numbers, have no annotation.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator

from tallymart.llm.pii_patterns import Span, passes_luhn

Example = tuple[str, list[Span]]

# Template syntax: # is a random digit, {name} a value from _VALUE_GENERATORS, and [a;b] a choice of alternatives.
_PII_TEMPLATES = (
    "[;;;mail ;E-mail: ;write to ]<email|{mailbox}@{mail_host}>",
    "[;;;mailto:;from ]<email|{mailbox}@{mail_host}>",
    "[;;;host ;IP: ;from ]<ip|{byte}.{byte}.{byte}.{byte}>[;;;;:####]",
    "[;;address ;IPv6: ]<ip|[{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4};2001:db8::{h4}:{h4};fe80::{h4}:{h4}:{h4}:{h4}]>",
    "[;;;card ;Visa: ]<card|{card}>",
    "[;;call ;Tel. ;phone: ]<phone|+[#;##] [(###) ###-####;### ### ####;## #### ####;### #######;# ## ## ## ##]>",
    "[;;call ;fax ;phone: ]<phone|[(###) ###-####;[;;1-;+#-]###-###-####;###.###.####;+###########]>",
    "[call;Tel.;Tel:;phone:;phone number;mobile;Telefon] <phone|[0## #### ####;0# ## ## ## ##;0### #######;###-####]>",
    "[;;IBAN ;IBAN: ]<iban|[DE## #### #### #### #### ##;[FR;ES]## #### #### #### #### ####;DE####################]>",
    "[;account ;IBAN: ]<iban|[GB## {CAPS4} #### #### #### ##;NL##{CAPS4}##########]>",
    "[;SSN ;SSN: ;social security number ]<national_id|###-##-####>",
    '[token;secret;api_key;apikey;access_token;TOKEN;password][ = ;=;: ]"<secret|{key}>"',
    "[token;secret;api_key;API_KEY;access_token;password][=;=;: ; = ]<secret|{key}>",
    "[password;Password;passwd;Passwort][: ;=; = ]<secret|[{Word}##;{word}####;{word}#{Word}]>",
    "[;key ;Bearer ]<secret|[AKIA{key16};ghp_{key36};sk-{key36};xoxb-{key36}]>",
    "[Mr.;Mrs.;Ms.;Dr.;Prof.;Mr;Dr;Mrs;Sr.;Sra.] <name|[{Word};{Word} {Word};{Word} {Word}]>[,;.; {word}; {word}]",
    "[Herr ;Frau ;Mme ;Madame ;Monsieur ;Señor ;Señora ;my name is ;Name: ]<name|[{Word};{Word} {Word}]>[,;.; {word}]",
    "[;at ;lives at ]<address|[#;##;###;####] [{Word};{Word} {Word}] [Street;Avenue;Road;Lane;Drive;St;Ave;Boulevard]>",
    "[born ;born on ;DOB: ;date of birth: ;geboren am ]<birth_date|[{date};{date};{day} {month} 19##]>",
)
_HARD_NEGATIVE_TEMPLATES = (
    "[;on ;until ;updated ;Date: ]{date}",
    "[;on ;since ][{day} {month} 20##;{month} {day}, 20##;{month} 19##]",
    "[;in ;Copyright ;Copyright (c) ;(][19##;20##;20##-20##][; {Word}; {Word} {Word};)]",
    "[;at ][##:##;##:##:##;#:## pm]",
    "[$;€;;EUR ][#.##;##.##;#,###.##;###,###;#,###,###]",
    "[version ;Version ;v;release ;CC BY-NC ;GPL-][#;#.#;#.#.#;#.##.#]",
    "[page ;chapter ;No. ;Figure ;room ;;;][#;##;###;####;##-##;###-###]",
    "[#;##;###] [{word};{Word};{Word} {word};%;km;kg]",
    "[order ;invoice ;id=;;;][#####;######;########;##########;############]",
    "ISBN [978-#-###-#####-#;978##########]",
    "[commit ;sha1 ;md5: ;checksum ;revision ]{hash}",
    "[;serial ;ref ]{not_a_card}",
    "[## ## ## ##;# # # # #;### ### ###;#.## #.## #.##;#### #### ##;#, ##, ###;9##.9##.###.###;#.#.#.#.#.#]",
    "[{word}#;{Word}##;{CAPS4}-###;mp3;x86_64;UTF-8;#rd;##th]",
    "[@{word};{word} @ {word};## @ $#.##]",
    "https://{word}.example.com/[{word}/####;?page=#;20##/##/{word}]",
    "[the secret: ;token: ;password: ;name is ;Name: ;Dr ;Frau ]{word} {word}",
    "[token;secret;password] = [None;{word}();{word}.{word};{word}_{word}]",
)
_MONTHS = "January February March April May June July August September October November December".split()
_COMMON_WORDS = (
    "the of and to in is at on from for with a or de la el en und der die".split()
)
_NOISE_SEPARATORS = [" | ", "!! ", "; ", " - ", "** ", "%% ", "$ ", "& ", "# "]
_WORD_SEPARATORS = [" "] * 16 + [
    ", ",
    ", ",
    ". ",
    ". ",
    "\n",
    ".\n",
    *_NOISE_SEPARATORS,
]


def _generate_random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    prefix = _generate_random_string(rng, string.digits, 15)
    digits = next(
        prefix + check_digit
        for check_digit in string.digits
        if passes_luhn(prefix + check_digit) == valid
    )
    return rng.choice(["", "", " ", "-"]).join(
        digits[start : start + 4] for start in range(0, 16, 4)
    )


_HEX = "0123456789abcdef"
_VALUE_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "word": lambda rng: _generate_random_string(
        rng, string.ascii_lowercase, rng.randint(2, 9)
    ),
    "Word": lambda rng: _generate_random_string(
        rng, string.ascii_lowercase, rng.randint(3, 9)
    ).title(),
    "CAPS4": lambda rng: _generate_random_string(rng, string.ascii_uppercase, 4),
    "byte": lambda rng: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
    "h4": lambda rng: _generate_random_string(rng, _HEX, 4),
    "day": lambda rng: str(rng.randint(1, 28)),
    "month": lambda rng: rng.choice(_MONTHS),
    "date": lambda rng: _fill_template(
        rng, "[19##-0#-1#;20##-0#-2#;{day}/#/19##;1#/0#/20##;{day}.0#.19##]"
    ),
    "mailbox": lambda rng: _fill_template(
        rng,
        "[{word};{word}.{word};{Word}.{Word};{word}##;{word}.##;{word}[_;+;-]{word}]",
    ),
    "mail_host": lambda rng: _fill_template(
        rng, "[;;mail.;{word}#.;{word}-][{word};example].[com;org;net;de;fr;co.uk]"
    ),
    "card": lambda rng: _generate_card_number(rng, True),
    "not_a_card": lambda rng: _generate_card_number(rng, False),
    "hash": lambda rng: _generate_random_string(rng, _HEX, rng.choice([7, 32, 40, 64])),
    "key": lambda rng: _generate_random_string(
        rng,
        rng.choice([_HEX, string.ascii_letters + string.digits]),
        rng.randint(16, 64),
    ),
    "key16": lambda rng: _generate_random_string(
        rng, string.ascii_uppercase + "234567", 15
    )
    + "7",
    "key36": lambda rng: _generate_random_string(
        rng, string.ascii_letters + string.digits, 35
    )
    + "0",
}


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield sentences with their PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.randint(1, 2)):
            prefix, *annotation = re.split(
                "[<|>]",
                _fill_template(
                    rng,
                    rng.choice(
                        _PII_TEMPLATES
                        if rng.random() < 0.6
                        else _HARD_NEGATIVE_TEMPLATES
                    ),
                ),
            )
            text += prefix
            if annotation:
                kind, value, suffix = annotation
                spans.append(Span(len(text), len(text) + len(value), kind))
                text += value + suffix
            text += rng.choice(_WORD_SEPARATORS) + _generate_filler(rng)
        is_case_sensitive = any(span.kind in ("name", "address") for span in spans)
        yield (
            text.upper() if rng.random() < 0.06 and not is_case_sensitive else text
        ), spans


def _generate_filler(rng: random.Random) -> str:
    templates = rng.choices(
        ["{word}", "{Word}", rng.choice(_COMMON_WORDS)], [4, 1, 2], k=rng.randint(0, 5)
    )
    return "".join(
        _fill_template(rng, template) + rng.choice(_WORD_SEPARATORS)
        for template in templates
    )


def _fill_template(rng: random.Random, template: str) -> str:
    while "[" in template:
        template = re.sub(
            r"\[([^][]*)]", lambda match: rng.choice(match[1].split(";")), template
        )
    template = re.sub("#", lambda _: rng.choice(string.digits), template)
    return re.sub(r"{(\w+)}", lambda match: _VALUE_GENERATORS[match[1]](rng), template)
