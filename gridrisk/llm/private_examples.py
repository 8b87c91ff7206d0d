"""Synthetic labeled examples for training the PII detector without manual annotations.

Each example contains one generated value, either PII or a non-PII lookalike, after a prefix phrase
that may or may not indicate its kind. The phrase and value replace a word in a real text, or are
surrounded by random letters if no text is available. No value belongs to a real person.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridrisk.functions.sql import text_literal
from gridrisk.llm.spans import extract_digits_sql, luhn_checksum_sql

# Maximum number of characters of real text on either side of an injected value.
CONTEXT_CHARS = 60

# Alphabet for each format placeholder. A trailing "!" is the Luhn check digit; "$" is a plain word.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

# (phrases, formats) pairs, each delimited by "|". An empty phrase yields a value with no prefix.
PII_TEMPLATES = [
    (
        "|call |phone: |tel. |##.##.# ",
        "(###) ###-####|###-###-####|+# (###) ###-####|###.###.####",
    ),
    (
        "|call me on |mobile |fax: ",
        "0## ### ####|0# ## ## ## ##|0###/######|+## ### #######",
    ),
    ("phone |tel: |call |whatsapp ", "##########|### ### ###|#### ######|###-####"),
    (
        "|card |visa: |###-#### |#.### ",
        "4##############!|5### #### #### ###!|4###-####-####-###!",
    ),
    ("|amex ", "37## ###### ####!"),
    ("|ssn |social security number: ", "###-##-####"),
    ("ssn: |social security no. |ssn is ", "#########|### ## ####"),
    (
        "|iban |account: ",
        f"DE## #### #### #### #### ##|GB##&&&&{'#' * 14}|ES{'#' * 22}",
    ),
    (
        "|host |from address ",
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|fe80::%%%%:%%%%:%%%%",
    ),
    (
        "|write to |mail: ",
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~.org|~~~~ at ~~~~~ dot net",
    ),
    (
        "contact |write to |mail: ",
        "~~~~ at ~~~~~~~~.com|~~ at ~~~~~.org|~~~~~~ at ~~~~.de",
    ),
    ("|mail: ", "~~~.~~~~ at ~~~~~~.de|~~~~## at ~~~~~.com"),
    ("passwd |the pwd was |secret is ", "~~~~~###|~~#~~#~~~~|*******#"),
    (
        'password=|passwd: |token = "|secret: |api_key=',
        f"********|~~~~~~##|{'%' * 18}|{'%' * 40}",
    ),
    ("|key |using ", f"AKIA{'&' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}"),
    ("|key |using ", f"ghp_{'~' * 36}|sk-{'~' * 20}|xoxb-{'*' * 24}"),
]
NON_PII_TEMPLATES = [
    (
        "|on |since |date: ",
        "20##-0#-1#|1#.0#.20##|0#/1#/19##|19##-20##|20##-0#-2# 1#:3#",
    ),
    ("|at |time: ", "1#:3#:0#|0#:1#:4#"),
    (
        "|total |about |price: ",
        "# ### ###|###.###.###|######.##|#.######|## ## ## ## ##|########",
    ),
    ("|it is |order |total: ", "#########|~~~~~###|~~#~~#~~~~|&&&####"),
    ("secret: |token: |a key = ", "~~~~~~|~~~~~~~~~|~~~~~~~~~~~~|$"),
    (
        "order |invoice no. |isbn |serial: ",
        "##########|###-###-####|978-#-###-#####-#|###-##-####",
    ),
    ("order |tracking |ref. ", "################|####-####-####-####|AB##&&&&########"),
    (
        "|commit |sha256: |checksum=",
        f"{'%' * 32}|{'%' * 40}|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}",
    ),
    (
        'note: |name=|title = "|size=|see: ',
        "~~~~~~|~~~~~~~~~~~~|~~~~_~~~~|######|~~~~~~##",
    ),
    ("|version |file ", "#.##.#-####.#|~~~~~~_~~~~~_20##_v#|~~~~~-~~~~~~-~~~~-##"),
    (
        "|we met |look ",
        "~~~~ at ~~~~~.~~~~~~|~~~ at ~~~.~~~~|~~~~~ at ~~~.^~~|~~ at ~~~~~.^~~~~",
    ),
    ("|now |see ", "~~~~ at ~~~~~~~~.com|~~ at ~~~~~.org|~~~~~~~~ at ~~~~.de"),
    ("|contact ", "us at ~~~~~.org|~~~~ at www.~~~~~~.de"),
]


def _fill_template_sql(template_sql: str, seed: int) -> str:
    when_clauses = (
        f"WHEN '{placeholder}' THEN substr('{alphabet}', pmod(xxhash64(id, {seed}, n), {len(alphabet)}) + 1, 1)"
        for placeholder, alphabet in ALPHABETS.items()
    )
    char_sql = f"CASE sign {' '.join(when_clauses)} ELSE sign END"
    return (
        f"array_join(transform(split({template_sql}, ''), (sign, n) -> {char_sql}), '')"
    )


def sample_texts(docs: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct non-empty texts by hash, independent of row order."""
    hashed_df = docs.selectExpr("text", "xxhash64(text) AS ticket").filter("text != ''")
    modulus = docs.count() // max_texts + 1
    sampled_df = hashed_df.filter(f"pmod(ticket, {modulus}) = 0").distinct()
    return sampled_df.orderBy("ticket", "text").limit(max_texts).select("text")


def sample_contexts(texts: DataFrame, per_text: int = 4) -> DataFrame:
    """Sample words with their left and right context from a bounded set of texts.

    Returns ``lead``, ``word``, ``trail`` and a zero-based ``context`` index. ``trail`` starts with
    the word's trailing punctuation.
    """
    context_regex = text_literal(
        rf"(?s)^((?:.{{0,{CONTEXT_CHARS}}}\s)?)(\p{{L}}*)\S*?([.,;:!?)]*(?:\s.*)?)\z"
    )
    start_sql = "pmod(xxhash64(text, nth), length(text)) + 1"
    return (
        texts.selectExpr("text", f"explode(sequence(1, {per_text})) AS nth")
        .selectExpr(f"substr(text, {start_sql}, {2 * CONTEXT_CHARS}) AS passage")
        .selectExpr(
            "row_number() OVER (ORDER BY passage) - 1L AS context",
            *(
                f"regexp_extract(passage, {context_regex}, {group}) AS {name}"
                for group, name in enumerate(("lead", "word", "trail"), 1)
            ),
        )
    )


def _with_context(df: DataFrame, contexts: DataFrame | None) -> DataFrame:
    if contexts is not None and (n_contexts := contexts.count()):
        return df.selectExpr("*", f"pmod(xxhash64(id), {n_contexts}) AS context").join(
            contexts, "context"
        )
    return df.selectExpr(
        "*",
        f"{_fill_template_sql("'~~~~~ ~~~ '", 3)} AS lead",
        f"initcap({_fill_template_sql("'~~~~~~~'", 4)}) AS word",
        f"{_fill_template_sql("' ~~~~ ~~~~~~'", 5)} AS trail",
    )


def generate_synthetic_examples(
    spark: SparkSession,
    per_template: int = 40,
    pii_templates: Sequence[tuple[str, str]] = PII_TEMPLATES,
    non_pii_templates: Sequence[tuple[str, str]] = NON_PII_TEMPLATES,
    contexts: DataFrame | None = None,
) -> DataFrame:
    """Generate ``per_template`` rows of ``text`` and ``private`` spans per phrase and ``format``.

    The ``annotated`` span covers only the phrase and value, since ``contexts`` may contain
    unlabeled PII.
    """
    templates = [
        f"struct({is_pii} AS private, {text_literal(phrase)} AS phrase, '{fmt}' AS form)"
        for is_pii, template_group in (
            (True, pii_templates),
            (False, non_pii_templates),
        )
        for phrases, formats in template_group
        for phrase in phrases.split("|")
        for fmt in formats.split("|")
    ]
    check_digit = f"string(pmod(-{luhn_checksum_sql(extract_digits_sql('drawn') + " || '0'")}, 10))"
    return (
        _with_context(
            spark.range(0, per_template * len(templates), numPartitions=2), contexts
        )
        .selectExpr(
            "*",
            f"array({', '.join(templates)})[int(id % {len(templates)})] AS template",
        )
        .selectExpr(
            *("template.private", "template.form", "lead", "word", "trail"),
            f"lead || {_fill_template_sql('template.phrase', 1)} AS head",
            f"{_fill_template_sql('template.form', 2)} AS drawn",
        )
        .selectExpr(
            "*", f"replace(replace(drawn, '!', {check_digit}), '$', word) AS value"
        )
        .selectExpr(
            "head || value || trail AS text",
            """IF(private, array(struct(length(head) start, length(head || value) end)), array())
               AS private""",
            "struct(length(lead) AS start, length(head || value) AS end) AS annotated",
            "form AS format",
        )
    )
