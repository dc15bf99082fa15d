"""Column expressions to detect and normalise PII entities and generate format-preserving surrogates."""

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"[0-9a-fA-F]{32,128}"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"

# Regex for each structured entity type. If several match, the first takes precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": rf"{_KEY_PREFIX}[A-Za-z0-9_-]{{16,200}}|{_HEX}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
}
# Matches a value assigned to a name ending in token, secret, password or key.
_ASSIGNED_SECRET = r"""(?<=["'=]|[=:] )(?<=(?i:token|secret|password|key) ?[=:] ?["']?)(?=\p{L}*\d)[\w/+-]{8,200}"""

# Common given names by script and gender, and the titles that precede a surname.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Carmen Claire Elizabeth Emma Jennifer Julia Laura Linda Maria Mary Sarah",
    (
        "latin",
        "male",
    ): "Carlos Daniel David Hans James John Joseph Michael Paul Peter Pierre Richard Robert Thomas",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.|Herr|Frau|Mme|Monsieur|Madame) "

# Parts of a full name that are preserved: surname particles, and prefixes as in O'Brien.
_PARTICLE = r"(?:van|von|de|der|den|del|della|di|da|du|la|le) "
_ELISION = r"[OD]['’]"
_INITIAL = r"\p{Lu}\. "
_NAME_WORD = rf"(?:Ma?c|{_ELISION})?\p{{Lu}}\p{{Ll}}{{1,40}}"

# Surname suffixes that indicate gender or origin. Surrogates preserve them.
_SURNAME_ENDING = (
    r"(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|ova|ov|ska|ski|dóttir|son)$"
)

# Replacement alphabet for each character class: digits, and the vowels and consonants of each script.
_ALPHABETS = {
    r"\d": "0123456789",
    r"[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    r"[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنهوي",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Entity types whose separators are only formatting, so "4000-1234..." and "4000 1234..." are the same entity.
_GROUPED_KINDS = ("iban", "card", "ssn", "phone")
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|\d)"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]


def extract_person_names(text: Column) -> Column:
    """Extract the distinct words of person names that start with a title or a known given name.

    A surname may be double-barrelled, and may follow a middle name, initials or particles. Any word that is not a
    known given name is treated as a surname.
    """
    given_name = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})[ -]"
    name = f"{_NAME_WORD}(?:-{_NAME_WORD})?"
    name_tail = f"(?:{name} )?(?:{_INITIAL}){{0,2}}(?:{_PARTICLE}){{0,2}}{name}"
    pattern = rf"(?=\p{{Lu}}){_START}(?:(?:{TITLE}){{1,3}}(?:{given_name})?|({given_name})(?!\1)){name_tail}{_END}"
    ignored_parts = f"{_START}(?:{TITLE}|{_INITIAL}|{_PARTICLE}|{_ELISION})"
    full_names = F.regexp_extract_all(text, F.lit(pattern), 0)
    words = F.transform(
        full_names,
        lambda full_name: F.split(
            F.regexp_replace(full_name, ignored_parts, ""), "[ -]"
        ),
    )
    return F.array_distinct(F.flatten(words))


def mention_pattern(names: Column) -> Column:
    """Build a regex for all mentions in a text, including its extracted names so standalone surnames also match."""
    name_regex = F.when(
        F.size(names) > 0,
        F.concat(F.lit(r"|(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(")")),
    )
    structured_regex = "|".join([*PATTERNS.values(), _ASSIGNED_SECRET])
    return F.concat_ws(
        "", F.lit(f"{_START}(?:{structured_regex}"), name_regex, F.lit(f"){_END}")
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention."""
    patterns = PATTERNS | {
        "given_name": "|".join(_ALL_GIVEN_NAMES),
        "surname": r"\p{L}+",
    }
    return _first_matching_value(
        {f"^(?:{pattern})$": kind for kind, pattern in patterns.items()},
        mention,
        F.lit("secret"),
    )


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form shared by all spellings of an entity."""
    return (
        F.when(
            kind.isin(*_GROUPED_KINDS),
            F.regexp_replace(mention, f"{_COUNTRY_CODE}|[^0-9A-Z]", ""),
        )
        .when((kind == "email") | mention.rlike(f"^{_HEX}$"), F.lower(mention))
        .otherwise(mention)
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the country code, separators and case of the original mention."""
    template = F.regexp_replace(mention, _COUNTRY_CODE, "")

    def count_alphanumeric(text: Column) -> Column:
        return F.regexp_count(text, F.lit("[0-9A-Z]"))

    def substitute_char(character: Column, index: Column) -> Column:
        replacement = surrogate.substr(
            count_alphanumeric(F.left(template, index + 1)), F.lit(1)
        )
        return F.when(count_alphanumeric(character) > 0, replacement).otherwise(
            character
        )

    formatted = F.concat(
        F.regexp_extract(mention, _COUNTRY_CODE, 0),
        F.array_join(F.transform(F.split(template, ""), substitute_char), ""),
        F.substr(surrogate, count_alphanumeric(template) + 1),
    )
    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (
        F.when(kind.isin(*_GROUPED_KINDS), formatted)
        .when(is_uppercase, F.upper(surrogate))
        .otherwise(surrogate)
    )


def surrogate_given_name(name: Column, key: str) -> Column:
    """Map a given name one-to-one to a different name of the same script and gender, using a keyed permutation."""
    map_entries = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(), key=lambda x: hmac.digest(key.encode(), x.encode(), "sha256")
        )
        map_entries += [
            F.lit(x)
            for pair in zip(shuffled, [*shuffled[1:], shuffled[0]], strict=True)
            for x in pair
        ]
    return F.create_map(*map_entries)[name]


def generate_surrogate(kind: Column, value: Column, seed: Column) -> Column:
    """Generate a value of the same type, script and format from ``seed``. Cards and IBANs get valid check digits."""

    def extract(pattern: str) -> Column:
        return F.regexp_extract(value, pattern, 0)

    def strip_and_randomize(pattern: str) -> Column:
        return _randomize_chars(F.regexp_replace(value, pattern, ""), seed)

    top_level_domain = r"\.\p{L}+$"
    key_prefix = f"^{_KEY_PREFIX}"
    octets = [
        F.pmod(F.xxhash64(seed, F.lit(index)), F.lit(223 if index == 0 else 254)) + 1
        for index in range(4)
    ]
    return (
        F.when(
            kind == "email",
            F.concat(strip_and_randomize(top_level_domain), extract(top_level_domain)),
        )
        .when(
            kind == "surname",
            F.concat(strip_and_randomize(_SURNAME_ENDING), extract(_SURNAME_ENDING)),
        )
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(
            kind == "card",
            _with_luhn_digit(F.concat(extract("^."), strip_and_randomize("^.|.$"))),
        )
        .when(
            kind == "iban",
            _with_iban_digits(extract("^.."), strip_and_randomize("^....")),
        )
        .when(value.rlike(f"^{_HEX}$"), F.left(F.sha2(seed, 512), F.length(value)))
        .otherwise(F.concat(extract(key_prefix), strip_and_randomize(key_prefix)))
    )


def _first_matching_value(
    values_by_pattern: dict[str, str], text: Column, default: Column
) -> Column:
    """Return the value of the first pattern found in the text, or ``default`` if none matches."""
    return F.coalesce(
        *[
            F.when(text.rlike(pattern), value)
            for pattern, value in values_by_pattern.items()
        ],
        default,
    )


def _randomize_chars(text: Column, seed: Column) -> Column:
    """Replace each digit and letter with a seeded pick of the same alphabet and case, keeping other characters."""

    def randomize_char(character: Column, index: Column) -> Column:
        alphabet = _first_matching_value(_ALPHABETS, F.lower(character), character)
        replacement = alphabet.substr(
            F.pmod(F.xxhash64(seed, index), F.length(alphabet)).cast("int") + 1,
            F.lit(1),
        )
        return F.when(character == F.lower(character), replacement).otherwise(
            F.upper(replacement)
        )

    return F.array_join(
        F.transform(F.array_remove(F.split(text, ""), ""), randomize_char), ""
    )


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
