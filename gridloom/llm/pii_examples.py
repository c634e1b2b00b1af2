"""Synthetic training sentences for the baseline PII model, covering both PII and hard negatives.

All names, numbers and credentials are fake and come from a seeded random number generator.
"""

import string
from collections.abc import Iterator
from random import Random

# Template placeholders: 9 = any digit, 2 = digit from 2 to 8, h = hex digit, a/A = letter, x = letter or digit.
_ALPHABETS = {
    "9": string.digits,
    "2": "2345678",
    "h": "0123456789abcdef",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.ascii_letters + string.digits,
}
_PHONE_PREFIXES = (
    "Phone: |call |Tel. |my mobile is |fax |Téléphone : |reach me on |Telefon: |Handy "
)
_SECRET_PREFIXES = 'password=|Password: |token = "|api_key=|secret: |"token": "|pwd=|Authorization: Bearer '
_NON_PII_PREFIXES = "order |Invoice no. |tracking number |serial |ticket #|part |ref |item id |model |SKU |/item/"

# Text in backticks is literal. A leading flag sets the checksum: L = valid Luhn, N = invalid Luhn, I = valid IBAN.
_SHORT_CARDS = (
    "L`37`99 999999 99999|L`34`9999999999999|L`4`999999999999|L`36`99-999999-9999"
)
_IBANS = "I`DE`99 9999 9999 9999 9999 99|I`GB`99AAAA99999999999999|I`ES`9999999999999999999999"
_IPV6 = "`2001`:hhh:hhhh::hhhh:hhh|`2`hhh:hhhh:hh:hhhh:hhh:hhhh:h:hhhh|`fe80`::hhhh:hhh:hhhh"
_OBFUSCATED_EMAILS = "aaaaa `[at]` aaaaaa `[dot] com`|aaa.aaaaa`(at)`aaaaaaa`.org`|aaaa99 `(at)` aaaa `(dot) net`"
_DIGESTS = "h" * 32 + "|" + "h" * 40
_JWTS = "|".join(
    f"`eyJ`{'x' * 33}.`eyJ`{'x' * size}.{'x' * 43}" for size in (30, 110, 300)
)
_NUMBERS = (
    "2999999|29999999|299999999|2999999999|299999999999|2999999999999|N9999999999999999"
)
_DATES = "`20`99-`0`2-`1`9|`1`9.`0`2.`20`99|`19`99-`20`99|`20`99 `20`99 `20`99|`1`9:`3`9:`4`9"
_AMOUNTS = "29 999 999|2.999.999|299 999 999|29.999999|299.9999|29 99 299|299.29.299.99|29.99.99.29"
_PLACEHOLDERS = (
    "`required`|`string`|`********`|`<your-token>`|`${TOKEN}`|`getpass()`|`forgotten?`"
)

# Each entry is (PII kind or None for a hard negative, value templates, context prefixes).
_EXAMPLE_TEMPLATES = (
    (
        "phone",
        "(299) 299-9999|299-299-9999|299.299.9999|`+1` (999) 299-9999|`0`2 99 99 99 99",
        f"|||{_PHONE_PREFIXES}",
    ),
    (
        "phone",
        "2999999999|299-9999|`0`29 9999 9999|`0`299 9999999|299 99 99 99|299 299 9999",
        _PHONE_PREFIXES,
    ),
    ("ssn", "299-29-9999", "||SSN: |social security number "),
    (
        "ssn",
        "299299999|299 29 9999",
        "SSN: |ssn |social security number |taxpayer number ",
    ),
    ("card", _SHORT_CARDS, "card |Amex |payment with "),
    (
        "card",
        "L`4`999 9999 9999 9999|L`5`999999999999999|L`4`999-9999-9999-9999",
        "12 |card 1 |471 |seat 36 ",
    ),
    ("iban", _IBANS, "||IBAN |account "),
    ("ip", _IPV6, "||from |IP address "),
    ("email", _OBFUSCATED_EMAILS, "||write to "),
    (
        "secret",
        "`AKIA`AAAAAAAAAAAAAAAA|`AKIA`AA9AAAA99AAAA9AA|`ghp_`"
        + "x" * 36
        + "|`sk-`"
        + "x" * 32,
        "|||key ",
    ),
    (
        "secret",
        f"{_DIGESTS}|{'h' * 18}|Aaaaaa99!|aaaaaaa9|xxx9xxxxxx|9{'x' * 27}",
        _SECRET_PREFIXES,
    ),
    ("secret", _JWTS, "||Bearer |jwt="),
    ("secret", f"9{'x' * 70}|9{'x' * 260}", _SECRET_PREFIXES),
    (None, _NUMBERS, f"||||||{_NON_PII_PREFIXES}"),
    (
        None,
        "299-299-9999|299-29-9999|299-9999|29-99999-99|2999 9999|L`4`99999999999999",
        _NON_PII_PREFIXES,
    ),
    (None, _DATES, "|on |from |call on "),
    (None, _AMOUNTS, "|||total |$|about "),
    (
        None,
        "`978`-9-99-999999-9|`978`9999999999|hh:hh:hh:hh:hh:hh|AA99AAAA9999999999|AA99 9999 9999",
        "||ISBN |model ",
    ),
    (None, "N9999 9999 9999 9999|N9999999999999999", "12 |471 |seat 36 "),
    (
        None,
        f"{_DIGESTS}|hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
        "||commit |sha256: |checksum |id=|/files/",
    ),
    (
        None,
        "aaaa-aaaaaa-aaaaaaa-2999|aaaaaa_aaaaa_aaaaaaaa_9|AaaaaAaaaaaa9AaaaaaAaaa",
        "||see |/blog/",
    ),
    (None, _PLACEHOLDERS, "Password: |token = |secret="),
)
_FILLER = "the and with please for our new from after thanks was today here und mit pour avec para con see also".split()


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        character if index % 2 else rng.choice(_ALPHABETS.get(character, character))
        for index, part in enumerate(template.split("`"))
        for character in part
    )


def _value(template: str, rng: Random) -> str:
    value = _fill_template(template.lstrip("LNI"), rng)
    if template.startswith(("L", "N")):
        digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(digits)
        )
        return value[:-1] + str((template.startswith("N") - luhn_sum) % 10)
    if template.startswith("I"):
        iban_digits = "".join(
            str(int(character, 36))
            for character in f"{value[4:]}{value[:2]}00".replace(" ", "")
        )
        return f"{value[:2]}{98 - int(iban_digits) % 97:02}{value[4:]}"
    return value


def generate_synthetic_sentences(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield `count` records with a `text` and its PII `spans`. Each span has a `kind`, `start` and `end`."""
    rng = Random(seed)
    for _ in range(count):
        kind, templates, prefixes = rng.choice(_EXAMPLE_TEMPLATES)
        value = _value(rng.choice(templates.split("|")), rng)
        prefix = rng.choice(prefixes.split("|"))
        before = " ".join([*rng.choices(_FILLER, k=rng.randrange(6)), prefix])
        suffix = (
            '"'
            if prefix.endswith('"')
            else rng.choice(["", "", "", ",", "\n"] + ["."] * (kind != "secret"))
        )
        after = " ".join([suffix, *rng.choices(_FILLER, k=rng.randrange(4))])
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
            if kind
            else []
        )
        yield {"text": before + value + after, "spans": spans}
