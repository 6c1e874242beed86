"""Pseudonymize PII with keyed surrogate values, using only built-in Spark functions.

A *mention* is detected by regex and normalized to an *entity*: its kind and its unformatted value.
Each entity maps to one surrogate across the corpus, derived from an HMAC of its value, so mentions
of the same entity stay consistent and guesses cannot be verified without the key. A candidate that
collides with a real value or another entity's surrogate is rejected and regenerated, so distinct
entities stay distinct. The surrogate is then formatted to match each mention.

Given names and surnames are separate entities, so "Anna Weber", "Ms Weber" and a standalone "Weber"
in the same document still refer to one person. The gender of an uncommon given name is inferred by
majority vote over the titles it appears with in the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    element_at,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    lower,
    lpad,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from airshed.llm.lookups import salted_lookup_join
from airshed.llm.names import (
    MALE_TITLES,
    SCRIPTS,
    SENTENCE_OPENERS,
    TITLES,
    FEMALE_NAME_SUFFIX,
    FEMALE_TITLES,
    Script,
)
from airshed.llm.words import let, null_to_empty
from airshed.sources.scratch import materialize

_CANDIDATES_PER_ROUND = 4
# After this many failed rounds, treat the format's value space as exhausted and append digits.
_FORMAT_PRESERVING_ROUNDS = 8


@dataclass(frozen=True)
class _KeyedRandom:
    """Keyed pseudorandom generator for one surrogate candidate, after ``turn`` failed rounds."""

    seed: Column
    turn: int

    def below(self, bound: Column | int, salt: Column | int) -> Column:
        return pmod(xxhash64(self.seed, lit(salt)), bound).cast("int")

    def one_of(self, choices: str, salt: int) -> Column:
        return split(lit(" ".join(choices.split())), " ")[
            self.below(len(choices.split()), salt)
        ]


def _split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("(?s)."), 0)


def _map_characters(value: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(_split_characters(value), func), "")


def _dispatch_by_script(value: Column, func: Callable[[Script], Column]) -> Column:
    cases = [
        when(value.rlike(rf"^\p{{Is{s.unicode_name}}}"), func(s)) for s in SCRIPTS[:-1]
    ]
    return coalesce(*cases, func(SCRIPTS[-1]))


def _match_case(reference: Column, letter: Column) -> Column:
    return when(reference.rlike(r"\p{Lu}"), upper(letter)).otherwise(letter)


def _randomize_characters(value: Column, rng: _KeyedRandom) -> Column:
    """Randomize digits and letters, preserving script and case. Hex values remain valid hex."""

    def replace_char(char: Column, pos: Column, is_hex: Column) -> Column:
        choices = (
            when(char.rlike(r"\pN"), digits)
            .when(~char.rlike(r"\pL"), char)
            .when(is_hex, "abcdef")
            .otherwise(_dispatch_by_script(char, lambda script: lit(script.letters)))
        )
        sampled = let(
            choices, lambda pool: substring(pool, rng.below(length(pool), pos) + 1, 1)
        )
        return let(sampled, lambda letter: _match_case(char, letter))

    return let(
        value.rlike(r"^[\p{XDigit}:-]+$"),
        lambda is_hex: _map_characters(
            value, lambda char, pos: replace_char(char, pos, is_hex)
        ),
    )


def _fake_email(value: Column, rng: _KeyedRandom) -> Column:
    prefix = regexp_extract(value, r"^(.*\.)", 1)
    tld = substring_index(value, ".", -1)
    return concat(_randomize_characters(prefix, rng), tld)


def _fake_number(value: Column, rng: _KeyedRandom) -> Column:
    """Randomize all digits but the first, which identifies the card network or trunk prefix."""
    return _map_characters(
        value,
        lambda digit, i: when(i == 0, digit).otherwise(rng.below(10, i).cast("string")),
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with its Luhn check digit."""

    def luhn_term(digit: Column, pos_from_end: Column) -> Column:
        weighted = digit.cast("int") * (2 - pos_from_end % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def set_check_digit(full_number: Column) -> Column:
        payload = left(full_number, length(full_number) - 1)
        terms = transform(reverse(_split_characters(payload)), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return concat(payload, pmod(-total, 10).cast("string"))

    return let(number, set_check_digit)


def _fake_card(value: Column, rng: _KeyedRandom) -> Column:
    return _with_luhn_digit(_fake_number(value, rng))


def _fake_iban(value: Column, rng: _KeyedRandom) -> Column:
    country = left(value, lit(2))

    def mod97_step(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        rotated = _split_characters(concat(account, country, lit("00")))
        remainder = aggregate(rotated, lit(0), mod97_step)
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(
        _randomize_characters(substring(value, 5, length(value)), rng), build_iban
    )


def _fake_ipv4(value: Column, rng: _KeyedRandom) -> Column:
    def fake_octet(octet: Column, pos: Column) -> Column:
        magnitude = length(octet) - 1
        return (
            lit([1, 10, 100])[magnitude] + rng.below(lit([9, 90, 155])[magnitude], pos)
        ).cast("string")

    return array_join(transform(split(value, r"\."), fake_octet), ".")


def _generate_name(script: Script, ending: Column, rng: _KeyedRandom) -> Column:
    """Generate a synthetic name, adding a syllable per round so that candidates never run out."""
    syllables = (rng.one_of(script.links, 2 + i) for i in range(rng.turn))
    return concat(rng.one_of(script.stems, 1), *syllables, ending)


def _fake_given_name(value: Column, rng: _KeyedRandom) -> Column:
    """Generate a given name of the same gender and script.

    A common name maps to another common name, or to a hyphenated one once those are taken. Other
    names map to a synthetic name, based on the entity's ``gender`` or, failing that, its suffix.
    """
    gender = col("gender")
    is_female = when(gender == 0, value.rlike(FEMALE_NAME_SUFFIX)).otherwise(gender > 0)

    def sample(pool: str) -> Column:
        return concat_ws(
            "-", *(rng.one_of(pool, part) for part in range(1 + rng.turn // 2))
        )

    def synthesize(script: Script) -> Column:
        female = rng.one_of(script.womens_endings, 0)
        male = rng.one_of(script.mens_endings, 0)
        return _generate_name(script, when(is_female, female).otherwise(male), rng)

    pools = [pool for script in SCRIPTS for pool in (script.women, script.men)]
    common = (
        when(value.rlike(f"^{_regex_alternation(pool)}$"), sample(pool))
        for pool in pools
    )
    return coalesce(*common, _dispatch_by_script(value, synthesize))


def _fake_surname(value: Column, rng: _KeyedRandom) -> Column:
    """Generate a synthetic surname of the same script and gender."""

    def synthesize(script: Script) -> Column:
        ending = rng.one_of(script.endings, 0)
        if script.feminine:
            feminine_ending = rng.one_of(script.feminine_endings, 0)
            ending = when(value.rlike(script.feminine), feminine_ending).otherwise(
                ending
            )
        return _generate_name(script, ending, rng)

    return _dispatch_by_script(value, synthesize)


_SURROGATE_GENERATORS = {
    "email": _fake_email,
    "phone": _fake_number,
    "national_id": _fake_number,
    "card": _fake_card,
    "iban": _fake_iban,
    "ipv4": _fake_ipv4,
    "ipv6": _randomize_characters,
    "mac_address": _randomize_characters,
    "secret": _randomize_characters,
    "given_name": _fake_given_name,
    "surname": _fake_surname,
}
# Kinds normalized by stripping separators and by lowercasing, respectively.
_KINDS_WITH_SEPARATORS = ["phone", "national_id", "card", "iban"]
_CASE_INSENSITIVE_KINDS = ["email", "ipv6", "mac_address"]


def _regex_alternation(choices: str) -> str:
    return f"(?:{'|'.join(choices.split())})"


_COMMON_GIVEN_NAME = _regex_alternation(
    " ".join(f"{script.women} {script.men}" for script in SCRIPTS)
)
_NAME_PART = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}{2,30}"
_NAME_STOPWORD = _regex_alternation(f"{SENTENCE_OPENERS} {TITLES}")
_NAME = rf"(?!{_NAME_STOPWORD}(?!\pL)){_NAME_PART}(?:-{_NAME_PART})?"
_TITLE = rf"{_regex_alternation(TITLES)}\.? "
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_COUNTRY_CODE = r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
_SECRET_NAME = (
    r"(?i:password|passwd|secret|token|(?:api|access|private|secret)[_-]?key)"
)
_SECRET_LABEL = rf"""(?:{_SECRET_NAME}["']? ?[=:] ?["']?|Bearer )"""
# API key prefixes of well-known services, split by whether the key body is purely alphanumeric.
_PLAIN_KEY_PREFIX = "(?:AKIA|ASIA|gh[oprsu]_|hf_|sk-|[rs]k_live_)"
_DASHED_KEY_PREFIX = "(?:AIza|github_pat_|glpat-|sk-proj-|xox[abp]-)"
_JWT_PREFIX = "eyJ"
_BASE64 = r"[\p{Alnum}+/]"
_SECRET_VALUE = r"""(?=[^\s"',;]{0,255}\d)[^\s"',;]{7,255}\w(?![^\s"',;]{0,255}\w)"""

# A mention consists of one or more pieces, each a (preserved prefix regex, kind, value regex).
type _Form = Sequence[tuple[str, str, str]]

_NUMBER_FORMS: list[_Form] = [
    [
        (
            "",
            "card",
            r"(?<!\d\.)[2-6]\d{3}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        )
    ],
    [("", "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)")],
    [("", "national_id", r"\d{3}-\d\d-\d{4}")],
    [
        (
            f"(?:{_COUNTRY_CODE})?",
            "phone",
            r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
        )
    ],
    [(_COUNTRY_CODE, "phone", r"\(?\d(?:[ .()-]{0,2}\d){6,11}(?!\.\d)")],
]
_FIRST_NAMES = [("", "given_name", _COMMON_GIVEN_NAME), (_TITLE, "given_name", _NAME)]
_MIDDLE_NAME = (" ", "given_name", _COMMON_GIVEN_NAME)
_LAST_NAME = (r" (?:\p{Lu}\. )?", "surname", _NAME)
_PERSON_FORMS: list[_Form] = [
    *([first, _MIDDLE_NAME, _LAST_NAME] for first in _FIRST_NAMES),
    *([first, _LAST_NAME] for first in _FIRST_NAMES),
    [(_TITLE, "surname", _NAME)],
]
_IDENTIFIER_FORMS: list[_Form] = [
    [("", "email", r"[\pL\d][\w.%+\pL-]{0,63}+@(?:[\pL\d-]{1,63}\.){1,8}\pL{2,24}")],
    [("", "iban", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?")],
    [
        (
            "",
            "ipv6",
            rf"\p{{XDigit}}{{4}}(?::{_HEXTET}){{0,5}}:(?:{_HEXTET})?(?::{_HEXTET}){{1,6}}",
        )
    ],
    [
        (
            "",
            "mac_address",
            r"(?=[\d:-]{0,16}[a-fA-F])\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}",
        )
    ],
    [
        (
            f"{_SECRET_LABEL}(?:{_DASHED_KEY_PREFIX}|{_PLAIN_KEY_PREFIX}|{_JWT_PREFIX})?",
            "secret",
            _SECRET_VALUE,
        )
    ],
    [(_DASHED_KEY_PREFIX, "secret", r"[\w-]{16,255}")],
    [(_PLAIN_KEY_PREFIX, "secret", r"(?=\p{Alnum}*[A-Z\d])\p{Alnum}{16,255}")],
    [(_JWT_PREFIX, "secret", r"[\w-]{8,2048}+\.[\w-]{8,8192}+\.[\w-]{8,2048}")],
    [
        (
            r"PRIVATE KEY-----\r?\n",
            "secret",
            rf"(?:{_BASE64}{{40,80}}\r?\n){{1,200}}{_BASE64}+",
        )
    ],
]


def _forms_to_regex(forms: Sequence[_Form]) -> str:
    return "|".join(
        "".join(f"{prefix}(?:{value})" for prefix, _, value in form) for form in forms
    )


# Lookaheads reject most words without trying every form. No form starts with an ordinary word.
_ORDINARY_WORD = r"[a-z\p{Ll}]{1,24}+[,.]?\s[^=:]"
_MENTION_START = rf"(?<![A-Za-z0-9])(?=\S)(?!{_ORDINARY_WORD})(?:"
_MENTION_END = r")(?![\p{Ll}\p{Lu}\d])"
_PERSON = rf"(?=\p{{Lu}})(?:{_forms_to_regex(_PERSON_FORMS)})"
_MENTIONS = rf"{_forms_to_regex(_IDENTIFIER_FORMS)}|(?=[\d(+])(?:{_forms_to_regex(_NUMBER_FORMS)})|{_PERSON}"


def _piece(prefix: Column, kind: Column, value: Column, gender: Column) -> Column:
    fields = {"kept": prefix, "kind": kind, "value": value, "gender": gender}
    return struct(*(field.alias(name) for name, field in fields.items()))


def _infer_gender(mention: Column) -> Column:
    """Return 1 if the mention starts with a female title, -1 for a male title, and 0 otherwise."""
    female, male = (
        rf"^{_regex_alternation(titles)}[. ]" for titles in (FEMALE_TITLES, MALE_TITLES)
    )
    return when(mention.rlike(female), 1).when(mention.rlike(male), -1).otherwise(0)


def _parse_mention(
    preceding_text: Column, mention: Column, given_names: Column
) -> Column:
    """Parse a mention into an array of (``kept``, ``kind``, ``value``, ``gender``) structs.

    ``preceding_text`` is prepended to the first piece's ``kept`` text. A card-like number that
    fails the Luhn check gets a null kind. A standalone name is treated as a surname unless it is
    in the document's ``given_names``.
    """

    def validate_kind(kind: str) -> Column:
        if kind != "card":
            return lit(kind)
        number = _strip_separators(mention)
        return when(_with_luhn_digit(number) == number, kind)

    def parse_form(form: _Form) -> Column:
        pattern = (
            "^" + "".join(f"({prefix})({value})" for prefix, _, value in form) + "$"
        )
        pieces = []
        for i, (_, kind, _) in enumerate(form):
            prefix, value = (
                regexp_extract(mention, pattern, 2 * i + group) for group in (1, 2)
            )
            gender = _infer_gender(mention) if kind == "given_name" else lit(0)
            prefix = prefix if i else concat(preceding_text, prefix)
            pieces.append(_piece(prefix, validate_kind(kind), value, gender))
        return when(mention.rlike(pattern), array(*pieces))

    name_kind = when(array_contains(given_names, mention), "given_name").otherwise(
        "surname"
    )
    fallback = array(_piece(preceding_text, name_kind, mention, lit(0)))
    return coalesce(
        *map(parse_form, [*_IDENTIFIER_FORMS, *_NUMBER_FORMS, *_PERSON_FORMS]), fallback
    )


def _parse_text(text: Column) -> Column:
    """Parse a text into a struct of its ``pieces`` and the ``tail`` after the last piece.

    Once a person is mentioned in full, standalone occurrences of their names are matched too.
    """

    def split_on_mentions(pattern: Column, given_names: Column) -> Column:
        def build_struct(gaps: Column) -> Column:
            mentions = regexp_extract_all(text, pattern, 0)
            pieces = transform(
                mentions, lambda m, i: _parse_mention(gaps[i], m, given_names)
            )
            return struct(
                flatten(pieces).alias("pieces"), element_at(gaps, -1).alias("tail")
            )

        return let(split(text, pattern), build_struct)

    def parse_with_names(full_names: Column) -> Column:
        names = array_distinct(regexp_extract_all(full_names, lit(_NAME), 0))
        given_names = array_distinct(
            regexp_extract_all(full_names, lit(f"{_NAME}(?= )"), 0)
        )
        # Sort descending to try a hyphenated name before its first part. "(?!)" never matches.
        names_regex = concat_ws("|", sort_array(names, asc=False), lit("(?!)"))
        prefix = rf"{_MENTION_START}{_MENTIONS}|(?=\p{{Lu}})(?:"
        suffix = f"){_MENTION_END}"
        pattern = concat(lit(prefix), names_regex, lit(suffix))
        return let(
            pattern,
            lambda regex: let(
                given_names, lambda given: split_on_mentions(regex, given)
            ),
        )

    full_names = regexp_extract_all(
        text, lit(f"{_MENTION_START}{_PERSON}{_MENTION_END}"), 0
    )
    return let(array_join(full_names, "\n"), parse_with_names)


def _strip_separators(value: Column) -> Column:
    return regexp_replace(value, r"\P{Alnum}", "")


def _normalize_entity(kind: Column, value: Column) -> Column:
    return (
        when(kind.isin(_KINDS_WITH_SEPARATORS), _strip_separators(value))
        .when(kind.isin(_CASE_INSENSITIVE_KINDS), lower(value))
        .otherwise(value)
    )


def _match_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the separators or casing of the original mention ``value``."""

    def substitute_char(char: Column, pos: Column) -> Column:
        offset = length(_strip_separators(left(value, pos)))
        return when(
            char.rlike(r"\p{Alnum}"), substring(surrogate, offset + 1, 1)
        ).otherwise(char)

    def restore_case(char: Column, pos: Column) -> Column:
        return _match_case(substring(value, pos + 1, 1), char)

    extra_digits = substr(surrogate, length(_strip_separators(value)) + 1)
    return (
        when(
            kind.isin(_KINDS_WITH_SEPARATORS),
            concat(_map_characters(value, substitute_char), extra_digits),
        )
        .when(
            kind.isin(_CASE_INSENSITIVE_KINDS), _map_characters(surrogate, restore_case)
        )
        .otherwise(surrogate)
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of the string column ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, digest), 256)


def _generate_candidates(entities: DataFrame, key: bytes, round_idx: int) -> DataFrame:
    kind = col("kind")
    entity = col("entity")
    rng = _KeyedRandom(col("seed"), round_idx)
    seeds = transform(
        sequence(lit(1), lit(_CANDIDATES_PER_ROUND)),
        lambda i: hmac_sha256(key, concat_ws("|", kind, lit(round_idx), i, entity)),
    )
    cases = [
        when(kind == name, generate(entity, rng))
        for name, generate in _SURROGATE_GENERATORS.items()
    ]
    extra_digits = [
        rng.below(10, -i).cast("string")
        for i in range(_FORMAT_PRESERVING_ROUNDS, round_idx + 1)
    ]
    return entities.withColumn("seed", explode(seeds)).withColumn(
        "surrogate", concat(coalesce(*cases), *extra_digits)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate`` that is not a real value.

    In each round, every unassigned entity picks one of its unused candidates, and collisions are
    resolved in favor of the smallest entity. The resulting mapping can reverse the
    pseudonymization, so protect it like the key. An optional ``gender`` column holds votes on the
    gender of a given name: 1 for female, -1 for male.
    """
    votes = zeroifnull(F.sum("gender")) if "gender" in entities.columns else lit(0)
    entities = materialize(
        entities.groupBy("kind", "entity").agg(votes.alias("gender"))
    )
    real_values = entities.select("kind", "entity")
    assigned = real_values.limit(0).withColumn("surrogate", col("entity"))
    n_unassigned, round_idx = entities.count(), 0
    while n_unassigned:
        used_values = assigned.select("kind", "surrogate").union(real_values)
        newly_assigned = materialize(
            _generate_candidates(
                entities.join(assigned, ["kind", "entity"], "anti"), key, round_idx
            )
            .join(used_values, ["kind", "surrogate"], "anti")
            .groupBy("kind", "entity")
            .agg(min_by("surrogate", "seed").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned = assigned.unionByName(newly_assigned)
        n_unassigned = n_unassigned - newly_assigned.count()
        round_idx = round_idx + 1
    return assigned


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and set ``n_replaced`` to the replacement count.

    Detects email addresses; phone, card, bank account and social security numbers; IP and MAC
    addresses; passwords, tokens and keys; and names that start with a common given name or a
    title.

    Surrogates are deterministic for a given key and corpus. The key is embedded in the query plan,
    so anyone with access to the plans or event logs can recover it.

    All rows and other columns are preserved, regardless of id. Texts without PII are unchanged, and
    rows that match no pattern are not shuffled. Null texts stay null.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    rows = docs.select(struct("*").alias("row"))
    text = col("row.text")
    kind = col("kind")
    value = col("value")
    has_mention = null_to_empty(text).rlike(
        f"{_MENTION_START}{_MENTIONS}{_MENTION_END}"
    )
    # Materialize so that the generated row ids stay stable.
    parsed = materialize(
        rows.filter(has_mention)
        .select("row", inline(array(_parse_text(text))))
        .withColumn("row", col("row").withField("text", lit("")))
        .withColumn("number", monotonically_increasing_id())
    )
    values = arrays_zip("pieces.kind", "pieces.value", "pieces.gender")
    mentions = (
        parsed.select("number", posexplode(values))
        .select("number", "pos", "col.*")
        .withColumn("entity", _normalize_entity(kind, value))
    )
    surrogates = assign_surrogates(mentions.filter(kind.isNotNull()), key)
    formatted = coalesce(_match_format(kind, value, col("surrogate")), value).alias(
        "shown"
    )
    replacements = (
        salted_lookup_join(mentions, surrogates, ["kind", "entity"], spread_by="number")
        .groupBy("number")
        .agg(
            sort_array(collect_list(struct("pos", formatted)))["shown"].alias("shown"),
            count(kind).alias("n_replaced"),
        )
    )

    def build_output(df: DataFrame, new_text: Column, n_replaced: Column) -> DataFrame:
        row = col("row").withField("text", new_text).withField("n_replaced", n_replaced)
        return df.select(row.alias("row")).select("row.*")

    parts = zip_with(
        "pieces.kept", "shown", lambda prefix, new_value: concat(prefix, new_value)
    )
    rewritten = concat_ws("", parts, "tail")
    changed = build_output(
        parsed.join(replacements, "number"), rewritten, col("n_replaced")
    )
    return build_output(rows.filter(~has_mention), text, lit(0)).union(changed)
