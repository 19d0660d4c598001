"""A small labelled dataset for bootstrapping the PII tagger. All names, numbers and secrets are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from shelfspark.frames import create_literal_df

# Template placeholders: each key expands to one random character, '~' to a word and '^' to a capitalised word.
_ALPHABETS = {
    "#": string.digits,
    "&": "0123456789abcdef",
    "$": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# For each PII kind, the prefixes that may precede a value, and the value templates.
_PII_TEMPLATES = {
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|my name is|Signed,|Regards,|Herr|Frau|Monsieur|Madame|Señor|Señora",
        "^ ^|^ ^|^|^ $. ^|^ ^-^",
    ),
    "mailbox": (
        "||write to|mail:|contact|email",
        "~ [at] ~ [dot] com|~(at)~.org|~.~ (at) ~ (dot) net|~[at]~[dot]de|~@~.com|~.##@~#.~.org",
    ),
    "telephone": (
        "|||call|phone:|Tel.|fax|mobile",
        "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ## #### ####|0###/#######|0# ## ## ## ##",
    ),
    "account": (
        "||||card|account|IBAN|SSN:|number",
        "################|###############|#### #### #### ####|####-####-####-####|###-##-####|$$####################",
    ),
    "secret": (
        "token =|api_key =|secret:|password:|key =|Bearer|access_token:",
        "|".join(["&" * 32, "&" * 40, "&" * 64, "*" * 24, "*" * 40, "sk-" + "*" * 32]),
    ),
}
# Hard negatives: values that resemble PII but are not.
_NON_PII_TEMPLATES = (
    "#|##|###|####|#####|######|#.#|#.##|#.#.#|v#.##.#|##.##.####|####-##-##|##/##/####|##:##|#,###|#,###,###|##%"
    "|19## 20##|####-####|(####)|(###)|##-##|pp. ###-###|Version #.#|$$ $$-$$ #.#|ISBN ###-#-##-######-#|~#|$#"
    "|^ ^|^ ^ ^|^ ^ ^ ^ ^|the ^ ^|is ^|is ^ ^|^. ^|name|my ~|~ = ~|~ = ##|~.com|https://~.org/~|at ~|dot|key|token"
    "|^. ^. ^|^. ^. ^. ^|Is. ^|^. Is. ^ ~|$. ^|~, ^|~, ^ ^|is. ^|is, ^|is ^ ~|~ is ^|^, ^|^: ^|^-^"
    "|^ $.|^!! ^|to ~~|to to ~|#.##.###.#|###.###.###.###|~~~~|~-~|~_~|~/~|(~)|[#]|-|=|commit "
    + "&" * 40
).split("|")
_COMMON_WORDS = "the of and to a in is at it for on by with der die und von de la le et que el en y".split()
_ENDINGS = [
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
    ":",
    "!!",
    "?",
    " |",
    "###",
    "***",
]


def generate_synthetic_examples(
    spark: SparkSession, lines: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate (text, spans) rows of filler text. Half contain a PII value, and the rest are negative examples."""
    rng = random.Random(seed)
    rows = [
        _generate_pii_line(rng) if i % 2 else _generate_non_pii_line(rng)
        for i in range(lines)
    ]
    return create_literal_df(
        spark,
        rows,
        "text string, spans array<struct<kind string, start long, end long>>",
    )


def _generate_pii_line(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice(list(_PII_TEMPLATES))
    prefix, template = (
        rng.choice(choices.split("|")) for choices in _PII_TEMPLATES[kind]
    )
    value = _fill_template(template, rng)
    quote = '"' if kind == "secret" and rng.random() < 0.5 else ""
    before = " ".join([*_generate_filler_words(rng), *prefix.split(), quote])
    after = " ".join([quote + rng.choice(_ENDINGS), *_generate_filler_words(rng)])
    return before + value + after, [
        {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    ]


def _generate_non_pii_line(rng: random.Random) -> tuple[str, list[dict]]:
    words = _generate_filler_words(rng)
    for template in rng.choices(_NON_PII_TEMPLATES, k=rng.randint(1, 4)):
        words += [
            _fill_template(template, rng) + rng.choice(_ENDINGS),
            *_generate_filler_words(rng)[:2],
        ]
    return " ".join(words), []


def _generate_filler_words(rng: random.Random) -> list[str]:
    """Generate a few words. Some lines get very short sentences, whose capitals and periods mimic titles and names."""
    words = []
    period_prob = rng.choice([0.0, 0.1, 0.7])
    for _ in range(rng.randrange(8)):
        apply_case = rng.choices((str.lower, str.capitalize, str.upper), (16, 3, 1))[0]
        if words[-1].endswith(".") if words else rng.random() < 0.5:
            apply_case = str.capitalize
        word = apply_case(rng.choice([_word(rng), rng.choice(_COMMON_WORDS)]))
        words.append(
            word + ("." if rng.random() < period_prob else rng.choice(_ENDINGS))
        )
    return words


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return _word(rng) if match[0] == "~" else _word(rng).capitalize()

    return re.sub(r"[#&$*~^]", expand_placeholder, template)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase + "éüñ", k=rng.randint(2, 12)))
