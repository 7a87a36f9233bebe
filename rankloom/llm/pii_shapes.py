"""Column expressions that detect PII mentions and generate and format surrogate values for them."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankloom.llm import pii_lexicon as lexicon
from rankloom.llm.columns import eval_once

GIVEN_NAMES = [name.lower() for name in chain(*lexicon.GIVEN_NAMES.values())]

# Attempts in which an unlisted given name tries to take an unused name from the lexicon. Later ones synthesize a name.
_NAME_LIST_ATTEMPTS = range(1, 4)
_NUMERIC_PII_TYPES = ("card", "ssn", "phone")


def any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
_IDENTIFIER_PATTERN = any_of(
    pii_type.pattern for pii_type in lexicon.PII_TYPES.values()
)


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches any identifier or any of ``names`` in any context, including a standalone surname."""
    alternatives = F.concat_ws(
        "|", F.lit(_IDENTIFIER_PATTERN), F.nullif(names, F.lit(""))
    )
    return F.concat(F.lit(f"{START}(?:"), alternatives, F.lit(f"){END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a ``(kind, lead, spelling, value)`` struct.

    ``value`` is normalized, so all mentions of an entity share it regardless of their ``spelling``.
    """
    classification = F.struct(F.lit("name").alias("kind"), F.lit("").alias("lead"))
    for type_name, pii_type in reversed(lexicon.PII_TYPES.items()):
        candidate = F.struct(
            F.lit(type_name).alias("kind"),
            F.regexp_extract(mention, f"^{pii_type.lead}", 0).alias("lead"),
        )
        classification = F.when(
            mention.rlike(f"^(?:{pii_type.pattern})$"), candidate
        ).otherwise(classification)

    def add_spelling_and_value(parsed: Column) -> Column:
        spelling = F.substr(mention, F.length(parsed.lead) + 1)
        value = (
            F.when(parsed.kind == "secret", spelling)
            .when(
                parsed.kind.isin(*_NUMERIC_PII_TYPES, "iban"),
                F.regexp_replace(spelling, "[^0-9A-Z]", ""),
            )
            .otherwise(F.lower(spelling))
        )
        return parsed.withField("spelling", spelling).withField("value", value)

    return eval_once(classification, add_spelling_and_value)


def generate_surrogate(
    kind: Column, value: Column, gender: Column, key: bytes, attempt: int
) -> Column:
    """Generate a surrogate of the same kind and shape, determined only by the key, the entity and the attempt.

    ``gender`` is the gender, if known, of a given name that is not in the lexicon. Such a name maps to itself on the
    first attempt, so that the listed names are assigned their surrogates first.
    """

    def generate_from_seed(seed: Column) -> Column:
        def randomize(text: Column, alphabets: dict[str, str]) -> Column:
            return _randomize_chars(text, alphabets, seed)

        def randomize_stem(suffix_pattern: str) -> Column:
            suffix = F.regexp_extract(value, suffix_pattern, 0)
            stem = F.left(value, F.length(value) - F.length(suffix))
            return F.concat(randomize(stem, lexicon.WORD_ALPHABETS), suffix)

        def choose_name(synthetic_name: Column) -> Column:
            choices = [F.try_element_at(_given_name_permutation(key), value)]
            for (script, list_gender), names in lexicon.GIVEN_NAMES.items():
                choice = (
                    F.regexp_replace(
                        synthetic_name,
                        ".$",
                        lexicon.GIVEN_NAME_SUFFIXES[script, list_gender],
                    )
                    if attempt
                    else value
                )
                if attempt in _NAME_LIST_ATTEMPTS:
                    choice = F.split(F.lit(" ".join(names).lower()), " ")[
                        _seeded_randint(F.lit(len(names)), seed, F.lit(0))
                    ]
                choices.append(
                    F.when(
                        (gender == list_gender) & value.rlike(rf"^\p{{Is{script}}}"),
                        choice,
                    )
                )
            return F.coalesce(*choices, synthetic_name)

        def randomize_digits(n_kept: int, n_dropped: int = 0) -> Column:
            middle = F.substr(
                value, F.lit(n_kept + 1), F.length(value) - n_kept - n_dropped
            )
            return F.concat(
                F.substring(value, 1, n_kept), randomize(middle, lexicon.DIGITS)
            )

        synthetic_name = randomize_stem(
            f"(?<=...){any_of(lexicon.GENDERED_SURNAME_SUFFIXES)}$"
        )
        return (
            F.when(kind == "name", eval_once(synthetic_name, choose_name))
            .when(kind == "email", randomize_stem(r"\.[^.]+$"))
            .when(kind == "ipv4", _randomize_ipv4(value, seed))
            .when(kind == "card", eval_once(randomize_digits(1, 1), _with_luhn_digit))
            .when(
                kind == "iban", eval_once(randomize_digits(4), _with_iban_check_digits)
            )
            .when(kind.isin(*_NUMERIC_PII_TYPES), randomize_digits(0))
            .otherwise(randomize(value, lexicon.CODE_ALPHABETS))
        )

    return eval_once(
        hmac_sha256(key, F.concat_ws(":", kind, F.lit(str(attempt)), value)),
        generate_from_seed,
    )


def shape(value: Column) -> Column:
    """Mask digits as ``0`` and letters as ``a``. Values of one kind with equal masks can be formatted the same way."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{N}", "0"), r"\p{L}", "a")


def format_surrogate(mention: Column, surrogate: Column) -> Column:
    """Format the surrogate with the prefix (``lead``), separators and capitalization of a parsed mention."""
    characters = F.split(surrogate, "")
    with_separators = F.zip_with(
        F.split(mention.spelling, "[0-9A-Z]"),
        characters,
        lambda sep, new: F.concat_ws("", sep, new),
    )
    cased = F.zip_with(F.split(mention.spelling, ""), characters, _match_case)
    cased = F.when(
        mention.spelling == F.upper(mention.spelling), F.array(F.upper(surrogate))
    ).otherwise(cased)
    formatted = F.when(mention.kind == "secret", characters).when(
        mention.kind.isin(*_NUMERIC_PII_TYPES, "iban"), with_separators
    )
    return F.concat(mention.lead, F.array_join(formatted.otherwise(cased), ""))


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA-256 (RFC 2104) of ``message`` as a hex string."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _match_case(old: Column, new: Column) -> Column:
    return F.when(old != F.lower(old), F.upper(new)).otherwise(new)


def _given_name_permutation(key: bytes) -> Column:
    """Map each given name to the next one in its list, in HMAC order. The map is one-to-one with no fixed points."""
    pairs = []
    for names in lexicon.GIVEN_NAMES.values():
        cycle = sorted(
            (name.lower() for name in names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += (
            f"{old}:{new}"
            for old, new in zip(cycle, cycle[1:] + cycle[:1], strict=True)
        )
    return F.str_to_map(F.lit(",".join(pairs)))


def _seeded_randint(upper_bound: Column, seed: Column, position: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), upper_bound).cast("int")


def _randomize_chars(text: Column, alphabets: dict[str, str], seed: Column) -> Column:
    def randomize_char(old: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(old.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ),
            old,
        )
        return eval_once(
            F.split(alphabet, ""),
            lambda letters: letters[_seeded_randint(F.size(letters), seed, position)],
        )

    return F.array_join(F.transform(F.split(text, ""), randomize_char), "")


def _randomize_ipv4(address: Column, seed: Column) -> Column:
    def randomize_octet(old: Column, position: Column) -> Column:
        n_digits = F.length(old)
        low, high = (
            F.element_at(F.lit(bounds), n_digits)
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return (low + _seeded_randint(high - low, seed, position)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Return the IBAN with its two check digits recomputed using ISO 7064 MOD 97-10."""
    country = F.substring(iban, 1, 2)
    account = F.substr(iban, F.lit(5))
    numbers = F.transform(
        F.split(F.concat(account, country, F.lit("00")), ""),
        lambda char: F.conv(char, 36, 10),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: F.concat(acc.cast("string"), x).cast("int") % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
