"""Detect PII with regular expressions and normalize mentions so that equivalent ones match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.names import NAME_WORD, NAME_SEQUENCE

# English street name suffixes.
STREET_KINDS = "Avenue Boulevard Drive Lane Road Street Terrace Ave Blvd Rd St".split()
# The digits 0-9 in ASCII, Arabic, Persian, Devanagari and full-width forms.
DIGITS = "".join(
    chr(zero + n) for zero in (0x30, 0x660, 0x6F0, 0x966, 0xFF10) for n in range(10)
)
# Prefixes of well-known access key formats.
KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsu]_|sk-|[sp]k_(?:live|test)_|xox[abp]-)"

_DIGIT_CLASS = (
    "["
    + "".join(f"{DIGITS[i]}-{DIGITS[i + 9]}" for i in range(0, len(DIGITS), 10))
    + "]"
)
_WORD_CHARS = r"\p{LC}\p{Nd}"
_START_BOUNDARY = rf"(?<![{_WORD_CHARS}])"
# A mention must end at a word boundary, unless it is a phone number followed by an extension.
_END_BOUNDARY = rf"(?:(?![{_WORD_CHARS}])|(?=x\d{{1,5}}\b)(?<=[ .-]\d{{4}}))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
_KEY_CHARACTER = r"[\w+/-]"
_ASSIGNMENT = r"""[=:] {0,2}["']?"""
_SECRET_KEYWORD = "(?i:token|secret|password|passwd|key)"

# Structured PII kinds, identified by their format. If several patterns match, the first wins.
PATTERNS = {
    "email": (
        rf"(?<![{_WORD_CHARS}][._%+-])[{_WORD_CHARS}]++(?:[._%+-][{_WORD_CHARS}]++){{0,64}}+[_+-]?"
        rf"@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}"
    ),
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"(?<!:)(?=[a-fA-F:]{{0,38}}\d)(?:{_HEX}(?::{_HEX}){{7}}"
        rf"|[0-9a-fA-F]{{4}}(?::{_HEX}){{0,5}}::{_HEX}(?::{_HEX}){{0,5}})"
    ),
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4})(?: ?[A-Z0-9]{3}\d){1,5}(?: ?\d{1,3})?",
    "card": (
        r"(?<!#[.,])(?:#{15,16}|#{4}(?: #{4}){3}|#{4}(?:-#{4}){3}|#{4}[ -]#{6}[ -]#{5})"
    ).replace("#", _DIGIT_CLASS),
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+?#{1,3}[ .-]?)?(?:\(#{3}\) ?#{3}[ .-]|#{3}-#{3}-|#{3}\.#{3}\.)#{4}"
        r"|\+(?=(?:[ ().-]{0,2}#){8})#{1,3}(?:[ .-]?\(#{1,4}\))?(?:[ .-]?#){4,12}"
        # A space-separated phone number must not be part of a longer sequence of numbers.
        r"|(?<!\d[ .,])(?:[2-9]\d\d [2-9]\d\d|0[1-9]\d{1,2} \d{3,4}) \d{4}(?![ .,]\d)"
    ).replace("#", _DIGIT_CLASS),
    "street": rf"[1-9]\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}}? (?:{'|'.join(STREET_KINDS)})",
    "secret": (
        rf"(?:(?={KEY_PREFIX}[\w-]{{16}})"
        rf"""|(?<={_ASSIGNMENT})(?<={_SECRET_KEYWORD}["']? {{0,2}}{_ASSIGNMENT})|(?<=Bearer ))"""
        rf"(?=[A-Za-z_+/-]{{0,128}}+\d|[A-Za-z]{{20}}){_KEY_CHARACTER}{{8,}}+"
        rf"(?:\.{_KEY_CHARACTER}{{8,}}+){{0,2}}"
        r"|(?<=:)(?=\w[^\s/@]{2,128}+@)(?<=://[\w.%+-]{0,64}:)[^@]++"
    ),
}
NUMERIC_KINDS = ("card", "ssn", "phone")
NAME_KINDS = ("given_name", "surname")

# Fast path: most words are short, alphabetic and followed by whitespace or the end of a clause.
# They can only match as names, so skip the structured PII patterns for them.
_NOT_PLAIN_WORD = r"(?!\p{LC}{1,19}+[.,]?\s)"
_PII_ALTERNATION = (
    rf"(?=[{_WORD_CHARS}(+_/-]){_NOT_PLAIN_WORD}(?:{'|'.join(PATTERNS.values())})"
)
_PII_PATTERN = f"{_START_BOUNDARY}{_PII_ALTERNATION}{_END_BOUNDARY}"
_CANDIDATE_PATTERN = (
    f"{_START_BOUNDARY}(?:({_PII_ALTERNATION}){_END_BOUNDARY}|{NAME_WORD})"
)


def may_have_mention(text: Column) -> Column:
    """Return whether the text contains structured PII or a possible name. False for null."""
    return F.coalesce(
        text.rlike(
            f"{_START_BOUNDARY}(?:{_PII_ALTERNATION}{_END_BOUNDARY}|{NAME_SEQUENCE})"
        ),
        F.lit(False),
    )


def extract_candidates(text: Column, forms_only: bool = False) -> Column:
    """Extract structured PII, plus all capitalised words if the text contains a possible name.

    With `forms_only`, the capitalised words are returned as empty strings.
    """
    candidates = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), int(forms_only))
    return F.when(_has_name_sequence(text), candidates).otherwise(
        F.regexp_extract_all(text, F.lit(_PII_PATTERN), 0)
    )


def split_on_candidates(text: Column) -> Column:
    """Return the text segments before, between and after the `extract_candidates` matches."""
    return F.when(
        _has_name_sequence(text), F.split(text, _CANDIDATE_PATTERN)
    ).otherwise(F.split(text, _PII_PATTERN))


def classify_mention(mention: Column) -> Column:
    """Return the `PATTERNS` key for a structured PII mention."""
    kinds = (
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in PATTERNS.items()
    )
    # Default to secret, the only kind that needs preceding context to match.
    return F.coalesce(*kinds, F.lit("secret"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form, normalizing case, separators or digit script by kind."""
    digits = F.regexp_replace(F.translate(mention, DIGITS, DIGITS[:10] * 5), r"\D", "")
    return (
        # The last ten digits are the same with and without a country code.
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin(*NUMERIC_KINDS), digits)
        .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
        .when(kind == "secret", mention)
        .otherwise(F.lower(mention))
    )


def _has_name_sequence(text: Column) -> Column:
    return text.rlike(_START_BOUNDARY + NAME_SEQUENCE)
