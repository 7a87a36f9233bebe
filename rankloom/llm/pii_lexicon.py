"""Patterns, name lists and alphabets for detecting PII and generating surrogates. Patterns use Java regex syntax."""

from __future__ import annotations

from typing import NamedTuple


class PiiType(NamedTuple):
    """``pattern`` matches a whole mention; ``lead`` matches its non-identifying prefix, which is preserved."""

    pattern: str
    lead: str = ""


_SECRET_KEYWORD = "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_SECRET_LABEL = _SECRET_KEYWORD + r"""["']?(?: {0,3}= {0,3}["']?|: ?["'])"""
_UNQUOTED_SECRET_LABEL = f"(?:{_SECRET_KEYWORD}: ?|Bearer )"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abps]-|[sp]k_(?:live|test)_|sk-)"
_SECRET_VALUE = r"[A-Za-z0-9_+/-](?:[A-Za-z0-9_+/.=@!#$%^&*~-]{4,}[A-Za-z0-9_+/=-])"
# A long number is not treated as a card if it is labelled as something else or starts with a date (no issuer's do).
# The Luhn check digit is deliberately not validated, since a mistyped card number still leaks most of the real one.
_NOT_AFTER_REFERENCE_LABEL = r"(?<!(?i:order|invoice|ticket|tracking)(?: | #| no\. ))"
_UNGROUPED_CARD = (
    rf"(?=[2-6]\d{{12}}){_NOT_AFTER_REFERENCE_LABEL}(?!20\d\d[01]\d[0-3]\d)\d{{13,19}}+"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"

# In order of precedence.
PII_TYPES = {
    "secret": PiiType(
        rf"(?:{_SECRET_LABEL}|{_UNQUOTED_SECRET_LABEL}(?=\S{{0,64}}\d)){_SECRET_VALUE}|{_KEY_PREFIX}[A-Za-z0-9_-]{{16,}}+",
        rf"(?:{_SECRET_LABEL}|{_UNQUOTED_SECRET_LABEL})?(?:{_KEY_PREFIX}(?=.))?",
    ),
    "email": PiiType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "ipv4": PiiType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "ipv6": PiiType(
        rf"{_HEXTETS}{{7}}|(?=\p{{XDigit}}{{0,3}}\d){_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}}"
    ),
    "iban": PiiType(r"[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){2,7}(?: ?\d{1,3})?"),
    "card": PiiType(
        r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})|" + _UNGROUPED_CARD
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}"),
    "phone": PiiType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        r"(?:\+\d{1,3}(?=[ .(-])|\+1)?",
    ),
}

# Titles mapped to the gender they imply, if any.
TITLES = (
    dict.fromkeys("Mr Herr Monsieur Señor Sr".split(), "male")
    | dict.fromkeys("Mrs Ms Miss Frau Madame Mme Señora Sra".split(), "female")
    | dict.fromkeys("Dr Prof".split())
)

# Common given names by script and gender. Each is replaced by another name from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia
        Margaret Maria Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Petra Priya Rebecca Sabine Sandra
        Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel
        David Diego Edward Francisco François George Hans Henry Jacques James Javier John José Joseph Juan Kevin
        Klaus Luis Manuel Mark Matthew Michael Miguel Mohammed Nicolas Pablo Paul Pedro Peter Pierre Richard Robert
        Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Common surnames that are not also ordinary words. The preceding word is treated as a given name.
SURNAMES = """Anderson Bernard Chen Davis Dubois Fernández Fischer García González Hernández Johnson Jones Kim Kumar
    López Martínez Meyer Moreau Müller Nguyen Patel Pérez Robinson Rodríguez Rossi Sánchez Sato Schmidt Schneider Silva
    Singh Suzuki Tanaka Taylor Thompson Wang Weber Williams Wilson Zhang Иванов Иванова Смирнов Смирнова""".split()

# Words that often appear capitalized after a name but are not part of it: sentence starters, places and institutions.
NAME_STOPWORDS = """a an and as at but for he her his i if in is it of on or she that the their they this to was we when you
    das der die el la le les los und academy airport avenue bridge center centre church college company foundation
    hospital inc institute library ltd memorial museum prize road school square station street university""".split()

# The last letter of a synthetic given name, by script and gender.
GIVEN_NAME_SUFFIXES = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Cyrillic", "female"): "а",
    ("Cyrillic", "male"): "н",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ς",
}

# Surname suffixes that indicate gender; these are preserved in surrogates.
GENDERED_SURNAME_SUFFIXES = (
    "ova ová eva ov ev ski ska ов ова ев ева ин ина ский ская ος ου ης η ας".split()
)

# Each character is replaced from the alphabet of the first class it matches; unmatched characters are left unchanged.
DIGITS = {r"\p{N}": "0123456789"}
CODE_ALPHABETS = DIGITS | {
    "[a-f]": "abcdef",
    "[A-F]": "ABCDEF",
    "[g-z]": "ghijklmnopqrstuvwxyz",
    "[G-Z]": "GHIJKLMNOPQRSTUVWXYZ",
}
WORD_ALPHABETS = DIGITS | {
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvw",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αειο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחלמנסקרש",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलस",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华",
    r"\p{IsHiragana}": "あかさたなはまやらわ",
    r"\p{IsKatakana}": "アカサタナハマヤラワ",
    r"\p{IsHangul}": "가나다라마바사아자하",
    r"\p{L}": "bcdfghklmnprstvw",
}
