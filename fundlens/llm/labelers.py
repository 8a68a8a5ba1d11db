"""PII entity types and the labeling functions that vote on each candidate match.

A labeler takes a match from ``spans.find_matches`` and votes 1 for PII, -1 for non-PII, or 0 to
abstain. Patterns use possessive quantifiers and match only at the start of a character run, so
they take linear time and constant stack space on any input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Gazetteers: common English, Spanish, French and German names, and other indicator words.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Claire Daniel David Elena Elizabeth
    Emily Emma Hans Isabel James Jane Javier Jean Jennifer Jessica John José Juan Julia Jürgen Karen
    Klaus Laura Linda Luis Manuel Maria María Marie Mary Michael Michel Monika Nathalie Nicolas
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García Gómez González
    Hoffmann Jackson Johnson Jones Laurent Lee Leroy Lopez López Martin Martínez Meyer Miller Moore
    Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson
    Wagner Weber Williams Wilson
""".split()
NON_NAME_WORDS = """
    Airport Avenue Bank City College Company Corporation County Foundation General Hotel Inc
    Institute Lake License Ltd Museum National New North Park Public River Road Saint San School
    South States Street United University
""".split()
SENTENCE_OPENERS = """
    Ask Call Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms The
""".split()
STREET_SUFFIXES = """
    Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way
""".split()
MONTHS = """
    January February March April May June July August September October November December
""".split()
TOLL_FREE_CODES = "800 833 844 855 866 877 888".split()
CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 65".split()

# Context words that mark the following number as a non-personal identifier.
_IDENTIFIER_CUES = (
    "build|invoice|isbn|item|order|part|ref|release|serial|sku|ticket|tracking|version"
)
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone"
_NAME_CUES = "by|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|name is|prof|señora?|signed|sra?"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class EntityType:
    """A PII type whose candidates match ``pattern``, in texts prefiltered by ``hint``.

    A match that satisfies ``certain`` is classified as PII regardless of the labelers' votes.
    """

    name: str
    pattern: str
    labelers: Mapping[str, Labeler]
    hint: str | None = None
    certain: Callable[[Column], Column] | None = None


def _predicate_labeler(
    predicate: Callable[[Column], Column], match_vote: int, default_vote: int
) -> Labeler:
    return lambda match: F.when(predicate(match["value"]), match_vote).otherwise(
        default_vote
    )


def _regex_labeler(pattern: str, match_vote: int = 1, default_vote: int = 0) -> Labeler:
    return _predicate_labeler(
        lambda value: value.rlike(pattern), match_vote, default_vote
    )


def _word_list_labeler(
    template: str, words: list[str], match_vote: int = 1, default_vote: int = 0
) -> Labeler:
    return _regex_labeler(
        template.format(f"(?:{'|'.join(words)})"), match_vote, default_vote
    )


def _left_context_labeler(cues: str, vote: int, gap: str = r"[^\n\d]{0,16}") -> Labeler:
    pattern = rf"(?iU)\b(?:{cues})\b{gap}\z"
    return lambda match: F.when(match["before"].rlike(pattern), vote).otherwise(0)


def _right_context_labeler(pattern: str, vote: int) -> Labeler:
    return lambda match: F.when(match["after"].rlike(pattern), vote).otherwise(0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike(r"^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$")
    )


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_IDENTIFIER_LABELER = _left_context_labeler(_IDENTIFIER_CUES, -1)

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        {},
        hint="@",
        certain=lambda _: F.lit(True),
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", {}, hint="[0-9]", certain=_is_ip
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        {
            "checksum": _predicate_labeler(_is_card, 1, -1),
            "card_length": _predicate_labeler(
                lambda value: F.length(_extract_digits(value)).between(13, 19), 0, -1
            ),
            "groups_of_four": _regex_labeler(r"^\d{4}(?:[ -]\d{4}){3}$"),
            "issuer": _word_list_labeler("^{}", CARD_ISSUER_PREFIXES, 1, -1),
            "cue": _left_context_labeler(
                "amex|card|carte|karte|mastercard|tarjeta|visa", 1
            ),
            "names_a_thing": _IDENTIFIER_LABELER,
        },
        hint="[0-9]",
        certain=_is_card,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        {
            "phone_length": _predicate_labeler(_is_phone, 1, -1),
            "grouped": _regex_labeler(r"^\+\d{1,3}(?:[ .-]\(?\d{2,4}\)?){2,5}$"),
            "cue": _left_context_labeler(_PHONE_CUES, 1),
            "names_a_thing": _IDENTIFIER_LABELER,
        },
        hint="[0-9]",
        certain=_is_phone,
    ),
    EntityType(
        "localphone",
        r"(?=[(\d])(?<![\w+.-])(?<!\d )(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        {
            "usual_layout": _regex_labeler(r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$"),
            "area_code": _regex_labeler(r"^\(?[2-9]", 0, -1),
            "toll_free": _word_list_labeler(r"^\(?{}", TOLL_FREE_CODES, -1),
            "cue": _left_context_labeler(_PHONE_CUES, 1),
            "names_a_thing": _IDENTIFIER_LABELER,
        },
        hint="[0-9]",
    ),
    EntityType(
        "ssn",
        r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])",
        {
            "issued_range": _regex_labeler(
                r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)", 1, -1
            ),
            "cue": _left_context_labeler("social security|ssn|taxpayer", 1),
            "names_a_thing": _IDENTIFIER_LABELER,
        },
        hint="[0-9]",
    ),
    EntityType(
        "address",
        rf"\d(?<![\w.,-]\d)\d{{0,4}}+(?: {_CAPITALISED}){{2,4}}+",
        {
            "street_word": _word_list_labeler(r" {}\b", STREET_SUFFIXES, 1, -1),
            "date": _word_list_labeler(r"^\d+ {}\b", MONTHS, -1),
            "cue": _left_context_labeler(
                "address|deliver to|lives? at|moved to|ship to", 1
            ),
            "town_follows": _right_context_labeler(rf"^, {_CAPITALISED}", 1),
        },
        hint="[0-9]",
    ),
    EntityType(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\d].)\p{{Ll}}++(?= \p{{Lu}})(?<!{'|'.join(SENTENCE_OPENERS)})"
        rf"(?: {_CAPITALISED}){{1,2}}+",
        {
            "given_name": _word_list_labeler("(?:^| ){} ", GIVEN_NAMES),
            "family_name": _word_list_labeler(" {}(?: |$)", FAMILY_NAMES),
            "place_or_body": _word_list_labeler("(?:^| ){}(?: |$)", NON_NAME_WORDS, -1),
            "cue": _left_context_labeler(_NAME_CUES, 1, gap=r"[.:]? "),
            "after_article": _left_context_labeler("the", -1, gap=" "),
            "speaks": _right_context_labeler(r"^,? (?:aged|born|said|says|wrote)\b", 1),
        },
    ),
)
