"""PII entity types, their candidate patterns, and the labeling functions that vote on each candidate.

Rules are Spark SQL expressions over the candidate's ``value``, its ``digits``, and the text ``before`` and ``after``
it. Patterns are possessive and anchored at the start of a run, so they match any text in linear time without
growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple


class EntityType(NamedTuple):
    """A PII entity type whose candidates are the matches of ``pattern``.

    Texts containing none of the characters in ``needs`` are skipped, unless ``needs`` is empty. ``valid`` is a format
    or checksum check and ``listed`` is a gazetteer lookup; both return null to abstain. ``cues`` are context keywords
    that precede the entity. If ``certain`` is set, valid matches are reported as PII regardless of the votes.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    valid: str = "NULL"
    listed: str = "NULL"
    certain: bool = False


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches(column: str, pattern: str) -> str:
    return f"{column} RLIKE r'{pattern}'"


# Gazetteers.
_FIRST_NAMES = _any_of(
    """
    Adam Ahmed Alexander Ali Alice Amanda Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Bob Brian Camille
    Carlos Carmen Carol Catherine Charles Christopher Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma Eric
    Fatima Francisco George Hans Helen Isabel Ivan Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan
    Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie Martin Mary Matthew Michael
    Michel Mohammed Monika Nancy Nathalie Nicolas Olga Oliver Olivia Patricia Paul Pedro Peter Pierre Priya Richard
    Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang"""
)
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
_STREETS = _any_of(
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Ct Place Square Terrace Way"
)
_MAIL_PROVIDERS = _any_of("gmail yahoo hotmail outlook icloud aol gmx proton mail")
_CARD_ISSUER_PREFIXES = _any_of("4 5[1-5] 2[2-7] 3[47] 6011 65")
_CALLING_CODES = _any_of("1 7 31 33 34 39 41 43 44 49 52 55 61 81 86 91")
_IBAN_COUNTRIES = _any_of("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
_NON_PERSON_WORDS = _any_of(
    """
    Agency Association Avenue Bank City College Company Corporation Council County Department Foundation Group Hospital
    Inc Institute License Ltd Museum Park Public River Road School Software States Street University Version"""
)

# Context keywords that indicate a non-PII number or name, and capitalised words that often precede names.
_NEGATIVE_CUES = _any_of(
    "order invoice serial version build isbn sku item part model ticket tracking ref total chapter"
)
_NAME_PREFIXES = _any_of(
    f"{_TITLES} The A An Dear Hi Hello Ask Call Contact Email Meet Thanks By From To With And Patient"
)

_DIGITS = "0123456789"
_LUHN_CHECK = """aggregate(sequence(1, length(digits)), 0, (sum, place) -> sum + int(substr(
    if(place % 2 = 0, translate(digits, '0123456789', '0246813579'), digits), -place, 1))) % 10 = 0"""
_IBAN_CHECK = """aggregate(regexp_extract_all(substr(value, 5) || left(value, 4), '[0-9A-Z]', 0), 0,
    (rest, symbol) -> int(string(rest) || conv(symbol, 36, 10)) % 97) = 1"""
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?)" for word in ("at", "dot"))
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_TITLE_PREFIX_PATTERN = rf"\b{_any_of(_TITLES)}\.? "

# The order here breaks ties between spans with the same start offset.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="e-?mail mail contact write correo courriel",
        valid="true",
        listed=_matches("value", f"(?i)@{_MAIL_PROVIDERS}"),
        certain=True,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGITS,
        cues="ip address host client login",
        valid=_matches("value", rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        certain=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        needs=_DIGITS,
        cues="card visa mastercard amex credit debit account carte tarjeta kreditkarte",
        valid=f"if(length(digits) BETWEEN 14 AND 19, {_LUHN_CHECK}, false)",
        listed=_matches("digits", f"^{_CARD_ISSUER_PREFIXES}"),
        certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        cues="call phone tel telephone mobile cell fax reach contact telefon teléfono téléphone",
        valid="length(digits) BETWEEN 10 AND 15",
        listed=_matches("digits", f"^{_CALLING_CODES}"),
        certain=True,
    ),
    EntityType(
        "telephone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        needs=_DIGITS,
        cues="call phone tel telephone mobile cell fax reach contact telefon teléfono téléphone",
        valid=_matches("value", r"^(?:\(|0|[2-9][0-9]{2}[.-][0-9]{3}[.-][0-9]{4}$)"),
    ),
    EntityType(
        "mailbox",
        rf"(?i)(?<![\w.-])[\w.-]++{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
        needs="[(",
        cues="e-?mail mail contact write correo courriel",
        valid="true",
        listed=_matches("value", f"(?i){_AT}{_MAIL_PROVIDERS}"),
    ),
    EntityType(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs=_DIGITS,
        cues="ssn social security taxpayer",
        valid=_matches("value", "^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    EntityType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        needs=_DIGITS,
        cues="iban account bank transfer konto cuenta compte",
        valid=_IBAN_CHECK,
        listed=_matches("value", f"^{_IBAN_COUNTRIES}"),
    ),
    EntityType(
        "birthday",
        r"(?<![\w./-])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}|[12][0-9]{3}-[0-9]{2}-[0-9]{2})(?!\w)",
        needs=_DIGITS,
        cues="born birth birthday dob geboren née? nacid[oa]",
    ),
    EntityType(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}",
        needs=_DIGITS,
        cues="lives? living resides? address home",
        listed=_matches("value", f" {_STREETS}$"),
    ),
    EntityType(
        "secret",
        r"(?<=[=:][\x20\x22\x27]{0,2})[\w+/!@#$%^&*-]{8,}+",
        needs="=:",
        cues=r"\w*(?:password|passwd|pwd|passwort|secret|token|key)",
        valid=f"if({_matches('value', '[A-Za-z]')} AND digits != '', NULL, false)",
    ),
    EntityType(
        "person",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?={_NAME_PATTERN} \p{{Lu}}\p{{Ll}}|(?<={_TITLE_PREFIX_PATTERN}))(?!{_NAME_PREFIXES}\b)"
        rf"{_NAME_PATTERN}(?: (?!{_NAME_PREFIXES}\b){_NAME_PATTERN}){{0,2}}+",
        needs="",
        cues=f"{_TITLES.lower()} name named dear contact patient signed regards sincerely",
        valid=f"if({_matches('before', f'{_TITLE_PREFIX_PATTERN}$')}, true, if(contains(value, ' '), NULL, false))",
        listed=_matches("value", f"(?:^| ){_FIRST_NAMES} "),
    ),
)


class LabelingFunction(NamedTuple):
    """A SQL rule whose ``vote`` is true for PII, false for non-PII or null to abstain.

    ``trust`` is its prior reliability.
    """

    name: str
    trust: float
    vote: str


def entity_type_dispatch_sql(rule: Callable[[EntityType], str]) -> str:
    """Build a CASE expression that applies ``rule`` by candidate ``kind``, an index into ``ENTITY_TYPES``."""
    return f"CASE kind {' '.join(f'WHEN {i} THEN ({rule(entity)})' for i, entity in enumerate(ENTITY_TYPES))} END"


def _preceded_by(cue_pattern: str) -> str:
    """Build a SQL predicate that checks for a cue before the candidate, with at most two words in between."""
    return _matches("before", rf"(?iU)\b{cue_pattern}\b(?:\W+\p{{L}}+){{0,2}}\W*$")


# Derived candidate columns used by the labeling functions.
EVIDENCE = {
    "valid": entity_type_dispatch_sql(lambda entity: entity.valid),
    "listed": entity_type_dispatch_sql(lambda entity: entity.listed),
    "announced": entity_type_dispatch_sql(
        lambda entity: _preceded_by(_any_of(entity.cues))
    ),
}

LABELING_FUNCTIONS = (
    LabelingFunction("regex_form", 0.9, "valid"),
    LabelingFunction(
        "regex_placeholder",
        0.95,
        f"if({_matches('digits', r'^(?:(.)\1{7,}+|0?1234567890?)$')}, false, NULL)",
    ),
    LabelingFunction("gazetteer_entry", 0.85, "if(listed, true, NULL)"),
    LabelingFunction(
        "gazetteer_institution",
        0.9,
        f"if({_matches('value', rf'^\D*\b{_NON_PERSON_WORDS}\b')}, false, NULL)",
    ),
    LabelingFunction("context_cue", 0.85, "if(announced, true, NULL)"),
    LabelingFunction(
        "context_counter_cue",
        0.95,
        f"if({_preceded_by(_NEGATIVE_CUES)} AND NOT announced, false, NULL)",
    ),
    LabelingFunction(
        "context_silence", 0.7, "if(valid OR listed OR announced, NULL, false)"
    ),
)
