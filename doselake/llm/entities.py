"""PII types, with their detection patterns and format-preserving surrogate generators.

All logic is built from Spark expressions. An entity's *value* is its normalized form, such as the
digits of a phone number. A surrogate is generated from the value, then formatted like the mention.
"""

import hmac
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claudia Elena
        Elizabeth Emily Emma Fatima Gabriela Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lucía Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David
        Diego François George Giovanni Hans Jacques James Javier John Joseph José Juan Jürgen Klaus
        Luis Marco Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Rahul Richard
        Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Case-insensitive phrases. A capitalized word that follows one is treated as a name.
NAME_INTRO_PHRASES = (
    *("my name is", "her name is", "his name is", "mein Name ist", "ich heiße"),
    *("je m'appelle", "me llamo", "меня зовут", "госпожа", "господин"),
)

# Particles within a name, which are left unchanged.
SURNAME_PARTICLES = (
    *("bin", "da", "de", "de la", "de los", "del", "di", "dos", "du", "ibn"),
    *("van", "van den", "van der", "von", "von der"),
)

# Suffixes of given names, patronymics and surnames that indicate gender. Surrogates preserve them.
GENDERED_SUFFIXES = """a elle ette ine o us ova eva ov ev ska ski dóttir son
    а я й овна евна ович евич ова ева ина ская ов ев ин ский α η ος ου ης ας""".split()

# The last word of a street address. Surrogates preserve it.
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()

# Code point ranges for Thai, kana, CJK ideographs and Hangul. A mention may adjoin these directly.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u9fff\uac00-\ud7af"

# (character class, replacement pool) pairs. The first matching class supplies the replacement.
LETTER_POOLS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկհմնպսվտր"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעפקרשת"),
    (r"\p{IsHan}", "安白春东方高华江金林明平山文小永玉中"),
    (r"\p{IsHiragana}", "あかきこさしたとなのはまみやゆり"),
    (r"\p{IsKatakana}", "アカキコサシタトナノハマミヤユリ"),
    (r"\p{IsHangul}", "가도라민서수아영우윤준지하현"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
CODE_POOLS = (
    ("[0-9]", "0123456789"),
    ("[a-f]", "abcdef"),
    ("[g-z]", "ghijklmnopqrstuvwxyz"),
    ("[A-F]", "ABCDEF"),
    ("[G-Z]", "GHIJKLMNOPQRSTUVWXYZ"),
)

SURROGATE_EMAIL_DOMAIN = "example.org"


def split_chars(text: Column) -> Column:
    """Split ``text`` into an array of characters."""
    return split(text, "")


def interleave(left: Column, right: Column) -> Column:
    """Join two string arrays by alternating elements, appending the rest of the longer one."""
    return array_join(zip_with(left, right, lambda a, b: concat_ws("", a, b)), "")


def _scramble(
    text: Column,
    seed: Column,
    extra: Column,
    pools: Sequence[tuple[str, str]] = LETTER_POOLS,
) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class.

    Appends ``extra`` more characters of the same class as the first one.
    """

    def replace_char(char: Column, position: Column) -> Column:
        def sample_from(pool: str) -> Column:
            index = pmod(xxhash64(seed, position), lit(len(pool))).cast("int")
            return substring(lit(pool), index + 1, 1)

        choices = (
            when(char.rlike(char_class), sample_from(pool))
            for char_class, pool in pools
        )
        return coalesce(*choices, char)

    padded = concat(text, repeat(substring(text, 1, 1), extra))
    return array_join(transform(split_chars(padded), replace_char), "")


def _generate_code(value: Column, seed: Column, extra: Column) -> Column:
    return _scramble(value, seed, extra, CODE_POOLS)


def _generate_email(value: Column, seed: Column, extra: Column) -> Column:
    """Generate an email address under a reserved example domain, so it is undeliverable."""
    up_to_first_label = regexp_extract(value, "^[^@]+@[^.]+", 0)
    return concat(
        _scramble(up_to_first_label, seed, extra), lit(f".{SURROGATE_EMAIL_DOMAIN}")
    )


def _generate_card_number(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a card number with the same network digit and a valid Luhn check digit."""
    middle = substring(value, 2, length(value) - 2)
    payload = concat(substring(value, 1, 1), _generate_code(middle, seed, extra))

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    digits = transform(split_chars(reverse(payload)), apply_luhn_weight)
    total = aggregate(digits, lit(0), lambda acc, digit: acc + digit)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column, extra: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = substring(value, 1, 2)
    account = _generate_code(substr(value, lit(5)), seed, extra)

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split_chars(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ip_address(value: Column, seed: Column, extra: Column) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet.

    Falls back to an IPv6 documentation address once those are exhausted (``extra > 0``).
    """

    def generate_octet(digits: Column, position: Column) -> Column:
        low, n_values = (element_at(lit(row), length(digits)) for row in octet_ranges)
        return (low + pmod(xxhash64(seed, position), n_values)).cast("string")

    octet_ranges = [0, 10, 100], [10, 90, 156]
    hextets = (substring(seed, start, 4) for start in (1, 5, 9, 13))
    ipv6 = concat_ws(":", lit("2001:db8:"), *hextets)
    ipv4 = array_join(transform(split(value, r"\."), generate_octet), ".")
    return when(extra > 0, ipv6).otherwise(ipv4)


def _generate_street_address(value: Column, seed: Column, extra: Column) -> Column:
    """Generate a house number with no leading zero and a street name, keeping the street type."""
    rest, street_type = (
        regexp_extract(value, "^.(.*)( [^ ]+)$", group) for group in (1, 2)
    )
    first_digit = (pmod(xxhash64(seed), lit(9)) + 1).cast("string")
    return concat(first_digit, _scramble(rest, seed, extra), street_type)


def _generate_name(value: Column, seed: Column, extra: Column) -> Column:
    pattern = f"^(.{{2,}}?)({'|'.join(GENDERED_SUFFIXES)}|)$"
    stem, suffix = (regexp_extract(value, pattern, group) for group in (1, 2))
    return concat(_scramble(stem, seed, extra), suffix)


def build_given_name_mapping(
    names: Mapping[tuple[str, str], Sequence[str]], key: str
) -> dict[str, str]:
    """Map each given name to another of its script and gender with a keyed cyclic permutation."""
    mapping = {}
    for name_group in names.values():
        cycle = sorted(
            name_group,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping |= {
            old.lower(): new.lower() for old, new in zip(cycle, [*cycle[1:], cycle[0]])
        }
    return mapping


@dataclass(frozen=True)
class MentionFormat:
    """The formatting differences allowed between mentions of the same entity.

    Attributes:
        value_of: Normalizes a mention to its value.
        like: Formats a surrogate to match the mention.
    """

    value_of: Callable[[Column], Column]
    like: Callable[[Column, Column], Column]


def _match_case(mention: Column, surrogate: Column) -> Column:
    def match_char_case(old: Column, new: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    mixed_case = array_join(
        zip_with(split_chars(mention), split_chars(surrogate), match_char_case), ""
    )
    return when(mention.rlike(r"^(?=.*\p{Lu})\P{Ll}*$"), upper(surrogate)).otherwise(
        mixed_case
    )


EXACT_MATCH = MentionFormat(lambda mention: mention, lambda _, surrogate: surrogate)
IGNORE_CASE = MentionFormat(lower, _match_case)
IGNORE_SEPARATORS = MentionFormat(
    lambda mention: regexp_replace(mention, "[^0-9A-Z]", ""),
    lambda mention, surrogate: interleave(
        split(mention, "[0-9A-Z]"), split_chars(surrogate)
    ),
)


@dataclass(frozen=True)
class PiiType:
    """Detection and replacement rules for one type of PII.

    Attributes:
        pattern: Java regex that matches a mention, without capturing groups.
        spelling: Formatting differences allowed between mentions of the same entity.
        invent: Generates a surrogate from a value, a seed and the allowed extra length.
        lead: Regex for a non-sensitive prefix of the mention, which is left unchanged.
    """

    pattern: str
    spelling: MentionFormat
    invent: Callable[[Column, Column, Column], Column]
    lead: str = ""


OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
HEXTET = "[0-9A-Fa-f]{1,4}+"
SECRET_LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
PHONE_LABEL = r"(?i:fax|mobile?|phone|t[eé]l(?:efon|éfono|[eé]phone)?)\.?:? {0,3}\(?0"
WORD_CHAR = rf"[[^{UNSPACED_SCRIPT_RANGES}]&&[\p{{L}}\p{{N}}]]"
NAME_WORD = r"\p{Lu}\p{M}*+(?:\p{Ll}{0,2}['’]?\p{Lu})?\p{Ll}[\p{Ll}\p{M}]*+"
UPPERCASE_WORD = r"\p{Lu}{2,}+"

# Every mention other than a name contains one of these characters.
PII_HINT_CHARS = "[0-9:=@]"

# If two types match at the same position, the first listed wins. Names are detected per document.
NAME_PII_TYPE = "name"
PII_TYPES = {
    "email": PiiType(
        # Compound character classes are slow, so a simple lookahead first checks the word for an @.
        rf"(?:[\p{{L}}\p{{N}}](?<![{UNSPACED_SCRIPT_RANGES}])(?=[^ @]{{0,255}}+@)[{WORD_CHAR}._%+-]{{0,255}}+"
        rf"|[{UNSPACED_SCRIPT_RANGES}](?<!\p{{L}}.)[{UNSPACED_SCRIPT_RANGES}]{{0,63}}+)"
        rf"@(?:[\p{{L}}\p{{N}}-]++\.){{1,16}}(?:[{WORD_CHAR}&&\p{{L}}]{{2,}}+|[{UNSPACED_SCRIPT_RANGES}]{{2,}}+)",
        IGNORE_CASE,
        _generate_email,
    ),
    "iban": PiiType(
        r"[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?(?![A-Z]{4})[0-9A-Z]{4}){2,6}(?: ?[0-9]{1,3})?",
        IGNORE_SEPARATORS,
        _generate_iban,
    ),
    "card": PiiType(
        r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        IGNORE_SEPARATORS,
        _generate_card_number,
    ),
    "ssn": PiiType(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", IGNORE_SEPARATORS, _generate_code),
    "ip_address": PiiType(
        rf"(?:{OCTET}\.){{3}}{OCTET}(?!\.[0-9])", EXACT_MATCH, _generate_ip_address
    ),
    "ipv6_address": PiiType(
        rf"(?:{HEXTET}:){{7}}{HEXTET}|(?:{HEXTET}:){{2,6}}(?::{HEXTET}){{1,5}}",
        IGNORE_CASE,
        _generate_code,
    ),
    "phone": PiiType(
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}"
        rf"|{PHONE_LABEL}[0-9](?:[ ./()-]{{0,2}}[0-9]){{6,12}}",
        IGNORE_SEPARATORS,
        _generate_code,
        lead=rf"(?:\+(?:[17]|[0-9]{{1,3}}(?=[ .(-])|[0-9]{{2}})|{PHONE_LABEL})",
    ),
    "street_address": PiiType(
        rf"[1-9][0-9]{{0,4}}[A-Za-z]?(?: {NAME_WORD}){{1,3}} (?:{'|'.join(STREET_TYPES)})",
        IGNORE_CASE,
        _generate_street_address,
    ),
    "credential": PiiType(
        rf"{SECRET_LABEL}[0-9A-Za-z][0-9A-Za-z+/_.=-]{{10,}}[0-9A-Za-z=]",
        EXACT_MATCH,
        _generate_code,
        lead=SECRET_LABEL,
    ),
    NAME_PII_TYPE: PiiType(r"[\p{L}\p{M}'’]+", IGNORE_CASE, _generate_name),
}
