"""Spark SQL expressions that generate candidate PII spans and extract their classifier features.

Every pattern runs in linear time and without recursion on any text: quantifiers are bounded or possessive,
and a match cannot start in the middle of a character run that has already failed to match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.arrays import let, literal_map, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate", "secret")

_CONTEXT_CHARS = 32
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Access key prefixes of widely used services.
_KEY_PREFIX = "^(?:AKIA|AIza|gh[pousr]_|[sr]k[_-]|xox[abp]-)"

# Context keywords that indicate each PII kind, followed by keywords that indicate a non-PII value.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|courriel|correo",
    "ip": r"\bip|addr|host|client|login",
    "card": "card|visa|amex|credit|debit|carte|karte|tarjeta",
    "phone": r"phone|\btel|\btél|call|mobil|móvil|\bcell|\bfax",
    "ssn": r"\bssn|social|\btax|passport|insurance",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birthdate": r"\bborn|birth|\bdob\b|geboren|naissance|nacimiento",
    "secret": r"token|secret|passw|key\b|bearer|auth|credential",
}
_NON_PII_CONTEXT_PATTERN = r"order|invoice|serial|isbn|version|build|commit|\bsha[0-9]|\bmd5|checksum|tracking|\bref\b|\bsku|item|total|publi"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the last digit is a valid check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & (luhn_remainder(digits) == 0),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates spans from the leftmost, non-overlapping matches of ``pattern``, optionally filtered by ``accepts``.

    ``hint`` is a cheaper regex used as a prefilter. It must match every text that ``pattern`` matches.
    """

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return an array of structs with ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

        Offsets are in code points, and ``end`` is exclusive.
        """

        def build_spans(values: Column, gaps: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                return F.struct(
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(values[index])).alias("start"),
                    end.alias("end"),
                    values[index].alias("value"),
                    F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                )

            segment_lengths = F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
            return F.transform(
                prefix_scan(segment_lengths, lambda a, b: a + b), build_span
            )

        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        candidates = let(
            F.array(matches, F.split(text, self.pattern)),
            lambda parts: build_spans(parts[0], parts[1]),
        )
        if self.accepts:
            candidates = F.filter(candidates, lambda span: self.accepts(span["value"]))
        return F.when(text.rlike(self.hint), candidates).otherwise(F.array())


# Strict formats, which are treated as PII regardless of context.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

# Loose formats, which overlap each other and the strict formats and produce many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)@|[\[(](?:at|dot)[\])]| dot ",
        rf"(?i)(?<![\pL0-9._%+-])[\pL0-9._%+-]{{1,64}}+{_AT}[\pL0-9-]{{1,63}}+(?:{_DOT}[\pL0-9-]{{1,63}}+){{1,6}}+",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator("card", "[0-9]", r"(?<![\w+])[0-9](?:[ .-]?[0-9]){12,18}(?!\w)"),
    CandidateGenerator(
        "phone",
        "[0-9]{2}",
        r"(?<![\w.])(?:\+[0-9]{1,3} ?)?\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w|\.[0-9])",
    ),
    CandidateGenerator(
        "ssn", "[0-9]{4}", r"(?<![\w.-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]{2}",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9][./-][0-9]",
        r"(?<![\w.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w|\.[0-9])",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+",
    ),
)


def may_have_spans(text: Column) -> Column:
    """Check whether any generator's ``hint`` could match. This prefilter is false for most prose."""
    return text.rlike(r"[0-9@:\[(]") | F.lower(text).contains(" dot ")


def generate_candidates(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    return F.concat(*(generator.spans(text) for generator in generators))


def extract_span_features(span: Column) -> Column:
    """Return a numeric feature array describing a span's kind, format and surrounding context."""
    value = span["value"]
    before = F.lower(span["before"])
    after = span["after"]
    features = [
        *(span["kind"] == kind for kind in PII_KINDS),
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[A-Z]", "[g-z]", " ", r"\.", "-", ":", "[/_]")
        ),
        F.regexp_count(value, F.lit("[0-9][A-Za-z]")),
        F.left(_extract_digits(value), F.lit(1)).try_cast("int"),
        F.when(F.length(value) < 40, luhn_remainder(_extract_digits(value)) == 0),
        *(
            value.rlike(pattern)
            for pattern in (
                r"^[(+]",
                "@",
                r"(?i)[\[(]at|[\[( ]dot[\]) ]",
                "::",
                _KEY_PREFIX,
            )
        ),
        F.regexp_like(before, literal_map(_CONTEXT_PATTERNS)[span["kind"]]),
        before.rlike(_NON_PII_CONTEXT_PATTERN),
        before.rlike("""[=:] ?["']?$"""),
        before.rlike(r"[/#$€£] ?$"),
        after.rlike(r"^ ?(?:€|(?:EUR|USD|km|kg|bytes|ms)\b)"),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(-1.0)) for feature in features)
    )
