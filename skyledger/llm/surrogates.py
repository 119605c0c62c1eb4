"""Generates keyed surrogate values for entities and formats them to match each mention."""

import hashlib
import json
import string
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.columns import interleave, let
from skyledger.llm.entities import DIGITS, KEY_PREFIX, NAME_KINDS, NUMERIC_KINDS
from skyledger.llm.name_tables import NameTables

# After this many collisions, a format has too few unused values to keep sampling from it.
FORMAT_PRESERVING_ATTEMPTS = 12
# After this many collisions, treat the name table as exhausted and fall back to synthetic names.
_LOOKUP_ATTEMPTS = 3

# Each character is replaced from the first set that contains it. Vowels and consonants are in
# separate sets so that surrogate words stay pronounceable.
_LETTER_SETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "王李张刘陈杨黄赵吴周徐孙马朱胡林郭何高罗伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平",
)
_KEY_SETS = (string.ascii_lowercase, string.ascii_uppercase)
_HEX_SETS = ("abcdef", "ABCDEF")
# Per-script consonants and vowels, used for letters outside the sets above and for padding.
_SCRIPT_LETTERS = {"Latin": "ta", "Cyrillic": "та", "Greek": "τα", "Han": "王"}
# Slavic and Greek surname suffixes that indicate gender.
_GENDERED_ENDING = (
    "(?<=..)([оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|[ηή]ς?|[αά]ς?|sk[ia]|ov[aá]?)$"
)


class SurrogateGenerator:
    """Builds keyed expressions over columns `kind`, `identity`, `gender`, `renamed` and `attempt`."""

    def __init__(self, key: str, tables: NameTables):
        self._secret = hashlib.sha256(key.encode()).hexdigest()
        self._tables = tables
        self._kind = F.col("kind")
        self._identity = F.col("identity")

    def draw(self) -> Column:
        """Generate a surrogate in the format of the entity's identity, reseeded for each attempt.

        Names are sampled from the name tables: given names by script and gender, surnames by
        length. All other values preserve their length, script and punctuation. Cards keep their
        network and pass the Luhn check, IBANs keep their country and have a valid checksum, IP
        addresses stay valid, emails keep their top-level domain, phone numbers their first digit,
        and streets their street type. A surrogate is padded only if its format has no other value.
        """
        kind = self._kind
        identity = self._identity
        attempt = F.col("attempt")
        pad_count = F.greatest(attempt - FORMAT_PRESERVING_ATTEMPTS, F.lit(0))

        def generate_by_kind(seed: Column) -> Column:
            sampled_name = let(
                self._pool(),
                lambda pool: F.get(pool, _seeded_random_int(seed, -1, F.size(pool))),
            )
            # Model a synthetic given name on a sampled one so its ending still indicates gender.
            template = F.coalesce(F.when(kind == "given_name", sampled_name), identity)
            randomized = let(
                template,
                lambda text: _randomize_characters(kind, text, pad_count, seed),
            )
            return (
                F.when(
                    (attempt < _LOOKUP_ATTEMPTS) & sampled_name.isNotNull(),
                    sampled_name,
                )
                .when(kind == "ipv4", _generate_ipv4_address(identity, seed))
                .otherwise(let(randomized, lambda value: _make_valid(kind, value)))
            )

        seed = F.sha2(
            F.concat_ws("\n", kind, identity, attempt, F.lit(self._secret)), 256
        )
        return let(let(seed, generate_by_kind), self._with_new_names)

    def exchanged_name(self) -> Column:
        """Map a known given name to the next one of the same script and gender in a keyed cycle."""
        successors = {}
        for pool in self._tables.given.values():
            cycle = sorted(
                {name.lower() for name in pool} - successors.keys(), key=self._digest
            )
            successors |= zip(cycle, cycle[1:] + cycle[:1]) if len(cycle) > 1 else ()
        successor = F.try_element_at(_map_literal(successors, "string"), self._identity)
        return F.when(self._kind == "given_name", successor)

    def form(self) -> Column:
        """Return a format key shared by identities of one kind that can replace each other."""
        kind = self._kind
        identity = self._identity
        seed = F.lit("")
        return (
            F.when(kind == "given_name", self._group())
            .when(kind == "ipv4", _generate_ipv4_address(identity, seed))
            .otherwise(_randomize_characters(kind, identity, F.lit(0), seed))
        )

    def lot(self) -> Column:
        """Return a keyed hash of the identity for use as a sort key."""
        return F.sha2(F.concat_ws("\n", self._identity, F.lit(self._secret)), 256)

    def _digest(self, name: str) -> bytes:
        return hashlib.sha256(f"{name}\n{self._secret}".encode()).digest()

    def _group(self) -> Column:
        """Return the key of the name pool to sample from, or null if none applies."""
        kind, identity = self._kind, self._identity
        scripts = sorted(
            {*_SCRIPT_LETTERS, *(script for script, _ in self._tables.given)}
        )
        script = F.coalesce(
            *(F.when(identity.rlike(rf"\p{{Is{name}}}"), name) for name in scripts)
        )
        is_ascii_surname = (kind == "surname") & identity.rlike("^[a-z]+$")
        return F.when(kind == "given_name", F.concat(script, "gender")).when(
            is_ascii_surname & ~identity.rlike(_GENDERED_ENDING),
            F.length(identity).cast("string"),
        )

    def _pool(self) -> Column:
        pools = defaultdict(list)
        for group, names in self._tables.given.items():
            pools["".join(group)] += map(str.lower, names)
        for name in self._tables.surnames:
            pools[str(len(name))].append(name.lower())
        non_empty_pools = {group: names for group, names in pools.items() if names}
        return F.try_element_at(
            _map_literal(non_empty_pools, "array<string>"), self._group()
        )

    def _with_new_names(self, surrogate: Column) -> Column:
        """Rewrite an email's local part to use the surrogates of the names in the original."""

        def replace_name(old: Column, new: Column) -> Column:
            name = F.try_element_at("renamed", old)
            return F.coalesce(F.translate(name, "áàâäçéèêíóöúü", "aaaaceeeioouu"), new)

        old, new = (
            pieces(F.substring_index(email, "@", 1))
            for email in (self._identity, surrogate)
        )
        local_part = F.array_join(F.zip_with(old, new, replace_name), "")
        renamed = F.concat_ws("@", local_part, F.substring_index(surrogate, "@", -1))
        return F.when(F.col("renamed").isNull(), surrogate).otherwise(renamed)


def pieces(text: Column) -> Column:
    """Split the text into alternating runs of letters and non-letters."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's grouping, country code, digit script and case to the surrogate."""
    mention_digits = F.regexp_replace(mention, r"\P{Nd}", "")
    country = F.left(
        mention_digits,
        F.when(kind == "phone", F.length(mention_digits) - 10).otherwise(0),
    )
    zero_offset = (
        F.floor((F.instr(F.lit(DIGITS), F.right(mention_digits, F.lit(1))) - 1) / 10)
        * 10
    )
    script = F.substring(F.lit(DIGITS), zero_offset + 1, F.lit(10))
    digits = F.concat(
        country, F.call_function("translate", surrogate, F.lit(DIGITS[:10]), script)
    )

    def match_char_case(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    def match_case(new: Column, old: Column) -> Column:
        return F.array_join(
            F.zip_with(_split_characters(new), _split_characters(old), match_char_case),
            "",
        )

    return (
        F.when(
            kind.isin(*NUMERIC_KINDS),
            interleave(F.split(mention, r"\p{Nd}"), _split_characters(digits)),
        )
        .when(
            kind == "iban",
            interleave(F.split(mention, r"\w"), _split_characters(surrogate)),
        )
        .when(kind == "secret", surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(kind.isin(*NAME_KINDS), F.initcap(surrogate))
        .otherwise(
            F.array_join(F.zip_with(pieces(surrogate), pieces(mention), match_case), "")
        )
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_random_int(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), num_choices).cast("int")


def _map_literal(entries: dict, value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")


def _randomize_characters(
    kind: Column, identity: Column, pad_count: Column, seed: Column
) -> Column:
    """Randomize the identity's characters, preserving any prefix or suffix that marks its type."""
    prefix = F.regexp_substr(
        identity,
        F.when(kind == "secret", f"^{KEY_PREFIX}")
        .when(kind == "iban", "^....")
        .when(kind.isin("card", "ipv6", "phone"), "^."),
    )
    suffix = F.regexp_substr(
        identity,
        F.when(kind == "email", r"\.[^.]+$")
        .when(kind == "street", " [^ ]+$")
        .when(kind == "surname", _GENDERED_ENDING),
    )
    prefix = F.coalesce(prefix, F.lit(""))
    suffix = F.coalesce(suffix, F.lit(""))
    body_length = F.length(identity) - F.length(prefix) - F.length(suffix)
    padding = F.when(
        kind.isin("email", "street", *NAME_KINDS), _script_letters(identity)
    ).otherwise("0")
    body = F.concat(
        F.substring(identity, F.length(prefix) + 1, body_length),
        F.repeat(padding, pad_count),
    )

    is_hex = (kind == "ipv6") | (kind == "secret") & identity.rlike(r"^[0-9a-fA-F-]+$")
    charsets = (
        F.when(is_hex, F.lit([string.digits, *_HEX_SETS]))
        .when(kind.isin("secret", "iban"), F.lit([string.digits, *_KEY_SETS]))
        .otherwise(F.lit([string.digits, *_LETTER_SETS]))
    )

    def replace_character(character: Column, position: Column) -> Column:
        def find_charset(char: Column) -> Column:
            return F.get(F.filter(charsets, lambda charset: charset.contains(char)), 0)

        fallback = F.when(character.rlike(r"\p{Nd}"), "0").when(
            character.rlike(r"\p{L}"), F.left(_script_letters(character), F.lit(1))
        )
        replacement = let(
            F.coalesce(find_charset(character), find_charset(fallback)),
            lambda charset: F.substring(
                charset, _seeded_random_int(seed, position, F.length(charset)) + 1, 1
            ),
        )
        return F.coalesce(replacement, character)

    return F.concat(
        prefix,
        F.array_join(F.transform(_split_characters(body), replace_character), ""),
        suffix,
    )


def _script_letters(text: Column) -> Column:
    candidates = (
        F.when(text.rlike(rf"\p{{Is{script}}}"), letters)
        for script, letters in _SCRIPT_LETTERS.items()
    )
    return F.coalesce(*candidates, F.lit(_SCRIPT_LETTERS["Latin"]))


def _generate_ipv4_address(identity: Column, seed: Column) -> Column:
    """Generate an IPv4 address, preserving the number of digits in each octet."""

    def generate_octet(old: Column, position: Column) -> Column:
        return (
            F.when(F.length(old) == 1, 1 + _seeded_random_int(seed, position, 9))
            .when(F.length(old) == 2, 10 + _seeded_random_int(seed, position, 90))
            .otherwise(100 + _seeded_random_int(seed, position, 155))
        )

    return F.array_join(
        F.transform(F.split(identity, r"\."), generate_octet).cast("array<string>"), "."
    )


def _make_valid(kind: Column, value: Column) -> Column:
    """Recompute card and IBAN check digits, and replace a leading 0 in house numbers."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = F.left(value, F.length(value) - 1)
    terms = F.transform(_split_characters(F.reverse(payload)), luhn_term)
    card = F.concat(
        payload, F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), 10)
    )

    def modulo_97(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))), F.lit(0), modulo_97
    )
    iban = F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
    return (
        F.when(kind == "card", card)
        .when(kind == "iban", iban)
        .when(kind == "street", F.regexp_replace(value, "^0", "1"))
        .otherwise(value)
    )
