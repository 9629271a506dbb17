"""Definitions of the PII kinds, and the labelers that vote on whether a candidate span is PII.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a run of their
characters, which keeps matching linear and non-recursive on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32
NEVER_MATCH_PATTERN = r"\A(?!)"

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "alice|ana|andreas|anna|anne|antonio|barbara|camille|carlos|carmen|charles|claire|daniel|david|elizabeth|emily|"
    "emma|hans|isabel|james|jane|javier|jean|jennifer|john|jose|josé|juan|julia|klaus|laura|linda|louis|lucia|lukas|"
    "manuel|maria|maría|marie|mary|michael|michel|monika|nicolas|olivia|patricia|paul|pedro|peter|pierre|richard|"
    "robert|sabine|sarah|sophie|stefan|susan|thomas|ursula|william"
)
# Honorifics and salutations.
TITLES = "mr|mrs|ms|mx|dr|prof|dear|herr|frau|monsieur|madame|mme|señor|señora|sr|sra"
NAME_WORD_PATTERN = rf"(?!(?iu:{TITLES})\b)\p{{Lu}}\p{{Ll}}++"
# Keywords indicating that a capitalised phrase is a location, organisation or document.
NON_PERSON_WORDS = "avenue|bank|city|college|company|county|hospital|inc|institute|license|ltd|road|street|university"
# Context keywords that precede a non-personal number or code.
NEGATIVE_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|release|serial|sha|sha1|sha256|sku|version"
# Matches dummy, redacted and template values.
PLACEHOLDER_PATTERN = r"(?i)x{4}|\*{4}|changeme|\A[0\W]++\z|\A[<{$]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection settings for one kind of PII. All fields except the name and the callables are regex patterns."""

    name: str
    candidates: str
    # Cheap prefilter that matches every text containing a candidate.
    trace: str
    # The typical format of a real value, followed by the positive and negative gazetteer patterns.
    usual_form: str
    known: str = NEVER_MATCH_PATTERN
    impersonal: str = NEVER_MATCH_PATTERN
    # Context keywords that precede a value of this kind.
    cues: str = NEVER_MATCH_PATTERN
    checksum: Callable[[Column], Column] | None = None
    # If set, this overrides the classifier. Votes on such candidates are used only to weight the labelers.
    rule: Callable[[Column], Column] | None = None


CARD_PATTERN = (
    r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
)
CARD_ISSUER_PATTERN = r"\A(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
CARD_CUES = "account|amex|card|carte|credit|debit|karte|konto|mastercard|tarjeta|visa"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"

PII_KINDS = (
    PiiKind(
        "email",
        candidates=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trace="@",
        usual_form=r"[^@]{1,64}@[^@]+\.[A-Za-z]{2,24}",
        known=rf"\A(?:{GIVEN_NAMES})\b|@(?:gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|yahoo)\.",
        impersonal=r"\A(?:admin|info|no-?reply|sales|support)@",
        cues="contact|correo|courriel|email|kontakt|mail|write",
        rule=lambda value: F.lit(True),
    ),
    PiiKind(
        "ip",
        candidates=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        trace="[0-9]",
        usual_form=r"[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}",
        impersonal=r"\A(?:0|10|127|192\.168|255)\.",
        cues="address|client|host|ip|login|server",
        checksum=_has_valid_octets,
        rule=_has_valid_octets,
    ),
    PiiKind(
        "card",
        candidates=r"[0-9](?:[ -]?+[0-9]){13,}+",
        trace="[0-9]",
        usual_form=CARD_PATTERN,
        known=CARD_ISSUER_PATTERN,
        cues=CARD_CUES,
        checksum=_passes_luhn,
        rule=lambda value: (F.length(_extract_digits(value)) <= 19)
        & _passes_luhn(value),
    ),
    PiiKind(
        "phone",
        candidates=r"\+[0-9][ ().0-9-]+[0-9]",
        trace="[0-9]",
        usual_form=r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}",
        known=r"\A\+(?:1|7|3[1-49]|4[13-9]|5[245]|61|8[126]|91)",
        cues=PHONE_CUES,
        rule=lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    PiiKind(
        "account",
        candidates=r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        trace="[0-9]",
        usual_form=CARD_PATTERN,
        known=CARD_ISSUER_PATTERN,
        cues=CARD_CUES,
    ),
    PiiKind(
        "iban",
        candidates=r"[A-Z](?<![A-Z]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        trace="[0-9]",
        usual_form=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}[0-9 ]{8,32}",
        known=r"\A(?:at|be|ch|de|es|fr|gb|ie|it|nl|pl|pt)",
        cues="account|bank|compte|cuenta|iban|konto|transfer",
        checksum=_passes_mod_97,
    ),
    PiiKind(
        "ssn",
        candidates=r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        trace="[0-9]",
        usual_form=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cues="security|ssn|taxpayer",
    ),
    PiiKind(
        "localphone",
        candidates=r"[(0-9](?<![0-9+.-].)[0-9]{2,4}+\)?[ ./-][0-9]{3,4}+[ .-][0-9]{3,5}+(?![ .-]?[0-9])",
        trace="[0-9]",
        usual_form=r"(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9].*",
        impersonal=r"\A\(?8(?:00|66|77|88)",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "secret",
        candidates=r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9]|A[KS]IA)(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++",
        trace="[0-9]|A[KS]IA",
        usual_form=r"(?:[A-Za-z]{2,8}[_-]){0,2}(?:[A-Z0-9]{20,}|(?=(?:[^0-9]*+[0-9]){3})[A-Za-z0-9+]{16,}+.*)",
        known=r"\A(?:akia|asia|aiza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
        cues="apikey|auth|bearer|credential|key|secret|token",
    ),
    PiiKind(
        "password",
        candidates=r"""(?<=[=:] ?["']?)(?<=(?i:pass|passwd|passwor[dt]|pwd)["']? ?[=:] ?["']?)[^\s"',;]{4,}+""",
        trace="[=:]",
        usual_form=r"(?=.*[^\p{L}.]).{6,128}",
        impersonal=r"\A(?:false|none|null|required|true)\b",
        cues="passwd|password|passwort|pwd",
    ),
    PiiKind(
        "name",
        candidates=rf"(?=\p{{Lu}})(?<!\p{{L}}){NAME_WORD_PATTERN}(?: {NAME_WORD_PATTERN})++",
        trace=r" \p{Lu}(?<=\p{Ll}..)",
        usual_form=rf"(?:\p{{L}}+ )?(?iu:{GIVEN_NAMES})(?: \p{{L}}+){{1,2}}",
        known=rf"\b(?:{GIVEN_NAMES}) ",
        impersonal=rf"\b(?:{NON_PERSON_WORDS})\b",
        cues=f"{TITLES}|author|name|named|nom|nombre|patient|signed",
    ),
)


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(against), -1).when(F.lit(in_favour), 1).otherwise(0)


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"


def apply_labelers(
    kind: PiiKind, value: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for not PII, 0 to abstain."""
    context = F.right(before, F.lit(CONTEXT_CHARS))
    has_adjacent_alnum = F.concat(
        F.right(before, F.lit(1)), F.left(after, F.lit(1))
    ).rlike(r"[\p{L}\p{N}]")
    return {
        "form": _vote(True, ~value.rlike(rf"\A(?:{kind.usual_form})\z")),
        "checksum": _vote(True, ~kind.checksum(value)) if kind.checksum else _vote(),
        "placeholder": _vote(against=value.rlike(PLACEHOLDER_PATTERN)),
        "gazetteer": _vote(value.rlike(f"(?iu){kind.known}")),
        "impersonal_gazetteer": _vote(against=value.rlike(f"(?iu){kind.impersonal}")),
        "cue": _vote(context.rlike(_build_keyword_pattern(kind.cues))),
        "counter_cue": _vote(
            against=context.rlike(
                _build_keyword_pattern(NEGATIVE_CUES) + r"\W*(?:no|number|id)?\W*\z"
            )
        ),
        "boundary": _vote(against=has_adjacent_alnum),
    }


# Assumed accuracy of each labeler before fitting on any data.
PRIOR_ACCURACY = {
    "form": 0.75,
    "checksum": 0.9,
    "placeholder": 0.97,
    "gazetteer": 0.8,
    "impersonal_gazetteer": 0.95,
    "cue": 0.95,
    "counter_cue": 0.97,
    "boundary": 0.97,
}


def extract_features(value: Column, before: Column) -> dict[str, Column]:
    """Return additional candidate features that are used by the classifier but not by any labeler."""
    return {
        "is_long": F.length(value) >= 24,
        "mixes_letters_and_digits": value.rlike("[0-9]") & value.rlike(r"\p{L}"),
        "is_assigned": F.right(before, F.lit(3)).rlike("[=:]"),
    }
