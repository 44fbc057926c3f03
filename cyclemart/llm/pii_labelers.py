"""PII entity types, each with a candidate pattern and three labeling functions.

A labeler votes for a candidate, votes against it, or abstains. The regex labeler checks its format,
the gazetteer looks it up in word lists, and the context labeler checks the preceding text.

Quantifiers are possessive and matches are anchored to the start of a character run. This gives the
same matches as the naive patterns, in linear time and without recursion, regardless of run length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian Claire Claudia Daniel
    David Elena Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria María Marie Mark Martin
    Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Pablo Patricia Paul Pedro Peter Petra Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
# Capitalized words that name places and organizations, or start sentences.
NAME_STOPWORDS = """
    A Avenue Bank City College Company Corporation County Das Der Die El For Foundation General In Inc Institute La
    Lake Le Les License Los Ltd New North Park Public River Road Saint San South States Street The This United
    University
"""
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
MONTHS = "January February March April May June July August September October November December"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook protonmail yahoo"
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster"
)
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
# Access key prefixes of well-known services.
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"

_NEVER_MATCH_PATTERN = "(?!)"


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _build_context_pattern(keywords: str) -> str:
    """Build a regex that matches any of ``keywords`` shortly before the candidate."""
    return rf"(?iu)(?<!\p{{L}}){_build_alternation(keywords)}(?!\p{{L}})[^\n]{{0,20}}\z"


@dataclass(frozen=True)
class Labeler:
    """Labeling function that votes -1 if ``against`` matches, else 1 if ``in_favour`` matches, else 0 (abstain)."""

    in_favour: str
    against: str = _NEVER_MATCH_PATTERN

    def vote(self, text: Column) -> Column:
        """Return the vote for a candidate's text or its preceding context."""
        return (
            when(text.rlike(self.against), -1)
            .when(text.rlike(self.in_favour), 1)
            .otherwise(0)
        )


@dataclass(frozen=True)
class EntityType:
    """A PII type whose candidates are the leftmost ``pattern`` matches in texts containing any of ``needs``.

    Base types are validated solely by their ``is_valid`` rule. All other types use the classifier.
    """

    name: str
    pattern: str
    needs: tuple[str, ...]
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    is_valid: Callable[[Column], Column] | None = None


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _is_valid_card(text: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(reverse(regexp_extract_all(text, lit("[0-9]"), 0)), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(text)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _is_valid_ip(text: Column) -> Column:
    return forall(
        split(text, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


_DIGITS = tuple("0123456789")
_LOCAL_PART_CHARS = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_MAIL_GAZETTEER = Labeler(
    rf"(?i)\b{_build_alternation(MAIL_PROVIDERS)}\b",
    rf"(?i)^{_build_alternation(ROLE_MAILBOXES)}\b",
)
_MAIL_CONTEXT = Labeler(
    _build_context_pattern("contact correo courriel e-mail email mail reach write")
)
_NON_PII_NUMBER_CONTEXT = _build_context_pattern(
    "invoice isbn item order part serial sku tracking version"
)
_PHONE_CONTEXT = Labeler(
    _build_context_pattern("call cell fax mobile phone tel telefon teléfono téléphone"),
    _NON_PII_NUMBER_CONTEXT,
)

ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:(?<!{_LOCAL_PART_CHARS})|\G){_LOCAL_PART_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        Labeler(r"\.[A-Za-z]{2,24}$", r"\.\.|\.[0-9]++$"),
        _MAIL_GAZETTEER,
        _MAIL_CONTEXT,
        lambda _: lit(True),
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGITS,
        Labeler(r"^[0-9]{2,3}\.", r"[0-9]{4}|\b0[0-9]"),
        Labeler(_NEVER_MATCH_PATTERN, r"^(?:0|10|127|192\.168|255)\."),
        Labeler(
            _build_context_pattern("address client from host ip"),
            _NON_PII_NUMBER_CONTEXT,
        ),
        _is_valid_ip,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        _DIGITS,
        Labeler(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}$", "^.{0,11}$|^.{38}"),
        Labeler("^(?:3[47]|4|5[1-5]|6011|65)", "^[0189]"),
        Labeler(
            _build_context_pattern("amex card carte karte mastercard tarjeta visa"),
            _NON_PII_NUMBER_CONTEXT,
        ),
        _is_valid_card,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ("+",),
        Labeler(r"^\+[1-9].{8,20}$", r"^\+0|^.{0,8}$"),
        Labeler(
            r"^\+(?:1|33|34|44|49|52)",
            rf"^\+1[ (.-]*+{_build_alternation(TOLL_FREE_CODES)}",
        ),
        _PHONE_CONTEXT,
        lambda text: length(_extract_digits(text)).between(9, 15),
    ),
    EntityType(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _DIGITS,
        Labeler(r"^\(?[2-9][0-9]{2}(?:\) ?|[.-])[2-9]", r"^\(?[01]"),
        Labeler(_NEVER_MATCH_PATTERN, rf"^\(?{_build_alternation(TOLL_FREE_CODES)}"),
        _PHONE_CONTEXT,
    ),
    EntityType(
        "spelled_email",
        rf"(?<!{_LOCAL_PART_CHARS}){_LOCAL_PART_CHARS}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
        ("(at)", "[at]"),
        Labeler(r"[. )\]][A-Za-z]{2,6}$"),
        _MAIL_GAZETTEER,
        _MAIL_CONTEXT,
    ),
    EntityType(
        "social_security_number",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _DIGITS,
        Labeler(".", "-00-|-0000$"),
        Labeler(_NEVER_MATCH_PATTERN, "^(?:000|666|9)"),
        Labeler(
            _build_context_pattern("security ssn taxpayer"), _NON_PII_NUMBER_CONTEXT
        ),
    ),
    EntityType(
        "birth_date",
        r"(?=[0-9])(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|"
        rf"[0-9]{{1,2}}(?:[./][0-9]{{1,2}}[./]| {_build_alternation(MONTHS)} )"
        r"[0-9]{4})(?![0-9])",
        _DIGITS,
        Labeler(_NEVER_MATCH_PATTERN, r"\b(?!19|20)[0-9]{4}\b"),
        Labeler(_NEVER_MATCH_PATTERN, "^(?:1900-01-01|1970-01-01)$"),
        Labeler(
            _build_context_pattern(
                "birth birthday born dob geboren nacida nacido né née"
            ),
            _build_context_pattern("due expires published updated"),
        ),
    ),
    EntityType(
        "street_address",
        rf"[0-9](?<![0-9A-Za-z.-].)[0-9]{{0,4}}+(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        _DIGITS,
        Labeler(_NEVER_MATCH_PATTERN, "^0"),
        Labeler(
            rf" {_build_alternation(STREET_SUFFIXES)}\b",
            rf"^[0-9]+ {_build_alternation(MONTHS)}\b",
        ),
        Labeler(
            _build_context_pattern(
                "address adresse deliver dirección live lives resides ship"
            ),
            _build_context_pattern("chapter figure page section"),
        ),
    ),
    EntityType(
        "secret",
        r"(?<![\w@.-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+(?![.\w-]{0,64}+@)",
        _DIGITS,
        Labeler(
            r"^[0-9a-f]{16,}+$|^[0-9A-Z]{16,}+$|[0-9A-Za-z]{24}",
            r"^\p{XDigit}{8}-\p{XDigit}{4}-",
        ),
        Labeler(f"^{_build_alternation(KEY_PREFIXES)}", "(?i)example|placeholder|xxxx"),
        Labeler(
            _build_context_pattern(
                "apikey bearer key passwd password pwd secret token"
            ),
            _build_context_pattern("checksum commit digest hash md5 sha"),
        ),
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Hello|Herr|Mr|Mrs|Ms) (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?!\p{L})",
        (" ",),
        Labeler(rf"^{_build_alternation(GIVEN_NAMES)} \p{{Lu}}\. ", r"^(\p{L}++) \1$"),
        Labeler(
            f"^{_build_alternation(GIVEN_NAMES)} ",
            rf"(?:^| ){_build_alternation(NAME_STOPWORDS)}(?: |$)",
        ),
        Labeler(
            r"(?:\b(?:Dear|Dr|Frau|Hello|Herr|Mme|Mr|Mrs|Ms|Prof)\.?|\b[Nn]ame(?: is|:)|\b[Ss]igned by) \z"
        ),
    ),
)
