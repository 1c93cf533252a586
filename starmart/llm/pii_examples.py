"""Generate labelled training examples for the PII classifier when no annotated data is available.

Synthetic PII values and similar-looking negatives are inserted into corpus snippets, with and without typical
context keywords. No real personal data is used, and the labels are known by construction.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import literal_map
from starmart.llm.corpus import select_id_and_text
from starmart.llm.pii_candidates import luhn_remainder

# Each template placeholder expands to a random character. A trailing "=" expands to the Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Per kind: unambiguous templates, templates that are PII only with a context prefix, and the context prefixes.
_PII_TEMPLATES = {
    "email": (
        [
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~~~## at ~~~~ dot net",
            "é~~~ü~.##@~~~~#.~~~~~.de",
        ],
        ["~~~~~~ at ~~~~~.com"],
        ["mail ", "E-mail: ", "contact ", "write to "],
    ),
    "ip": (
        [
            "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
            "2a0#:%%%%:%%::%%%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
        ],
        ["%%:%%:%%:%%:%%:%%"],
        ["IP ", "address: ", "client ", "host="],
    ),
    "card": (
        [
            "4##############=",
            "5##############=",
            "37############=",
            "34## ###### ####=",
            "4###.####.####.###=",
        ],
        ["################", "#### #### #### ####", "####-####-####-####"],
        ["card ", "Visa: ", "credit card no. ", "Kreditkarte "],
    ),
    "phone": (
        [
            "(###) ###-####",
            "###-###-####",
            "0# ## ## ## ##",
            "0### ### ####",
            "+1 (###) ###-####",
            "+## ### ### ###",
        ],
        ["##########", "###-####", "### ### ###", "###.###.####", "0###/#######"],
        ["phone ", "Tel.: ", "call me on ", "mobile "],
    ),
    "ssn": (
        ["###-##-####"],
        ["#########", "### ## ####"],
        ["SSN ", "social security no. ", "tax id: "],
    ),
    "iban": (
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR## #### #### #### #### #### ###",
        ],
        ["^^##############"],
        ["IBAN ", "account: ", "Konto "],
    ),
    "birthdate": (
        [],
        ["19##-0#-1#", "1#/0#/19##", "2#.0#.200#", "#/1#/##"],
        ["born ", "date of birth: ", "DOB "],
    ),
    "secret": (
        [
            "sk_~~~~_#" + "*" * 23,
            "ghp_#" + "*" * 35,
            "AKIA" + "^^^#" * 4,
            "AKIA#" + "^" * 15,
            "AIza#" + "*" * 34,
        ],
        [
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "#" + "*" * 13,
            "#" + "*" * 31,
            "^^^^#^^^##^^^^^#^^^^",
            "#^##^^#^" * 5,
        ],
        ['token = "', "password: ", "API key ", "Bearer ", "secret="],
    ),
}
_NON_PII_TEMPLATES = [
    *(
        "##:##:##",
        "#:##:##",
        "1#########",
        "# ### ### ###",
        "#.##.##",
        "##.#.####",
        "19##-20##",
        "## ## ## ##",
    ),
    *(
        "978-#-###-#####-#",
        "~~~~~~-~~~~~-20##",
        "~~~~~_~~~~~~~_v#",
        "^^##^^^^^^^^",
        "~~~~~~~~~~~~#",
    ),
]
_NON_PII_PREFIXES = [
    "order no. ",
    "invoice ",
    "serial: ",
    "commit ",
    "sha256=",
    "ref ",
    "tracking #",
    "published ",
    "item/",
]

_CONTEXT_CHARS = 60


def generate_synthetic_examples(
    docs: DataFrame,
    sample_size: int = 500,
    count: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and PII ``spans``, using snippets from up to ``sample_size`` documents."""
    texts = select_id_and_text(docs, id_column, text_column)
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(texts.count(), 1)))
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - 2 * _CONTEXT_CHARS, F.lit(1)),
        )
        + 1
    )
    # Keep only the words of each snippet, or any real PII in it would be labelled as negative.
    snippet = F.regexp_replace(
        F.substring("text", start, 2 * _CONTEXT_CHARS), r"[^\pL,\n]+", " "
    )
    sample = (
        texts.filter(hash_bucket < sample_size)
        .select(snippet.alias("stretch"))
        .orderBy("stretch")
    )
    snippets = F.array_append(F.sort_array(F.collect_list("stretch")), "").alias(
        "stretches"
    )
    snippet_pool = sample.limit(sample_size).agg(snippets)
    examples = snippet_pool.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )

    cases = [
        ("", template, prefix)
        for template in _NON_PII_TEMPLATES
        for prefix in ("", "", "", *_NON_PII_PREFIXES[:2])
    ]
    for kind, (unambiguous, ambiguous, prefixes) in _PII_TEMPLATES.items():
        cases += [
            (kind, template, prefix)
            for template in unambiguous
            for prefix in ("", "", "", *prefixes)
        ]
        cases += [
            (kind, template, prefix)
            for template in ambiguous
            for prefix in 2 * prefixes
        ]
        cases += [
            ("", template, prefix)
            for template in ambiguous
            for prefix in (*[""] * 6, *_NON_PII_PREFIXES)
        ]
    case_array = F.split(F.lit("\n".join("\t".join(case) for case in cases)), "\n")
    examples = examples.withColumns(
        {
            "prose": _pick(F.col("stretches"), "prose"),
            "case": F.split(_pick(case_array, "case"), "\t"),
        }
    )
    kind, template, prefix = (F.col("case")[index] for index in range(3))
    examples = examples.select(
        kind.alias("kind"),
        F.concat(F.substring("prose", 1, _CONTEXT_CHARS), F.lit(" "), prefix).alias(
            "left"
        ),
        _fill_template(template).alias("value"),
        F.substring("prose", _CONTEXT_CHARS + 1, _CONTEXT_CHARS).alias("right"),
    )
    span = F.struct(
        "kind",
        F.length("left").alias("start"),
        (F.length("left") + F.length("value")).alias("end"),
    )
    spans = F.when(F.col("kind") != "", F.array(span)).otherwise(F.array())
    return examples.select(
        F.concat("left", "value", F.lit(" "), "right").alias("text"),
        spans.alias("spans"),
    )


def _pick(choices: Column, salt: Column | str) -> Column:
    """Select an element of ``choices`` deterministically by hashing the example number and ``salt``."""
    return choices[
        F.pmod(F.xxhash64("number", F.lit(salt)), F.size(choices)).cast("int")
    ]


def _fill_template(template: Column) -> Column:
    alphabets = literal_map(
        {
            placeholder: F.split(F.lit(chars), "")
            for placeholder, chars in _ALPHABETS.items()
        }
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        return F.coalesce(_pick(F.try_element_at(alphabets, char), index), char)

    value = F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
    remainder = luhn_remainder(
        F.concat(F.regexp_replace(value, "[^0-9]", ""), F.lit("0"))
    )
    return F.replace(value, F.lit("="), ((10 - remainder) % 10).cast("string"))
