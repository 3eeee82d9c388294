"""Sentence-level licence detection using column expressions, without a shuffle.

Each text is split into sentences. Those containing a legal term are normalised and mapped to the
ids of known licence sentences, and ordered rules are matched against the resulting id sequence.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.license_rules import (
    LEGAL_STEMS,
    LICENSE_CLASSES,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from starledger.runtime import get_unused_column_name, literal_array

UNKNOWN = "unknown"

# Split at terminal punctuation (except the abbreviation "v.") or a blank line. A single line break
# is not a boundary, because notices are line-wrapped, often with leading comment markers.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s+|\n[ \t\r#*/;-]*\n"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect licences in the full ``text`` of each row, adding or replacing these columns.

    - ``sentence_ids``: ids of the matched sentences in order, with 'unknown' for unmatched
      sentences that mention a licence.
    - ``licenses``: all detected licences, sorted by name.
    - ``license`` and ``license_class``: the most restrictive match, with ties broken by name. Both
      are null if no rule matches.

    Null or empty texts produce empty arrays. No rows are dropped.
    """
    findings_col = get_unused_column_name(docs, "_found")
    most_restrictive = F.get(F.sort_array(findings_col), 0)
    return (
        docs.withColumn("sentence_ids", _sentence_ids(F.col("text"), patterns, stems))
        .withColumn(findings_col, _apply_rules(F.col("sentence_ids"), rules))
        .withColumn("licenses", F.sort_array(F.col(findings_col)["license"]))
        .withColumns(
            {name: most_restrictive[name] for name in ("license", "license_class")}
        )
        .drop(findings_col)
    )


def _sentence_ids(
    text: Column, patterns: Mapping[str, str], stems: Sequence[str]
) -> Column:
    def has_legal_stem(lowercased: Column) -> Column:
        return reduce(or_, [lowercased.contains(stem) for stem in stems])

    def match_patterns(sentence: Column) -> Column:
        """Return matching ids by position. Unpunctuated lines merge, so several may match."""
        positions = F.array(
            [F.regexp_instr(sentence, F.lit(pattern)) for pattern in patterns.values()]
        )
        matches = F.arrays_zip(
            positions.alias("at"), literal_array(patterns, "string").alias("id")
        )
        return F.sort_array(F.filter(matches, lambda match: match["at"] > 0))["id"]

    def match_with_fallback(sentence: Column) -> Column:
        fallback = F.when(
            sentence.contains("licens"), F.array(F.lit(UNKNOWN))
        ).otherwise(F.array())
        candidates = F.array(match_patterns(sentence), fallback)
        return F.flatten(
            F.slice(F.filter(candidates, lambda ids: F.size(ids) > 0), 1, 1)
        )

    # Most texts contain no legal term, so filter first to avoid splitting them.
    legal_texts = F.filter(F.array(F.lower(text)), has_legal_stem)
    sentences = F.flatten(
        F.transform(legal_texts, lambda legal_text: F.split(legal_text, _SENTENCE_END))
    )
    return F.flatten(
        F.transform(
            F.transform(F.filter(sentences, has_legal_stem), _normalise_sentence),
            match_with_fallback,
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    without_periods = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    cleaned = F.regexp_replace(without_periods, r"[^\p{L}\p{N}.+©]+", " ")
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return distinct findings, each with a leading rank that sorts the most restrictive first."""
    finding_type = "struct<rank int, license string, license_class string>"
    rule_records = [
        {
            "sequence": "".join(f"<{name}>" for name in rule.sentences),
            "finding": rule._asdict()
            | {"rank": -LICENSE_CLASSES.index(rule.license_class)},
        }
        for rule in rules
    ]

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.replace(acc["rest"], rule["sequence"], F.lit("|")).alias("rest")
        findings = F.array_union(acc["found"], F.array(rule["finding"])).alias("found")
        is_match = acc["rest"].contains(rule["sequence"])
        return F.when(is_match, F.struct(remaining, findings)).otherwise(acc)

    empty_findings = F.array().cast(f"array<{finding_type}>")
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    initial_state = F.struct(sequence.alias("rest"), empty_findings.alias("found"))
    rules_array = literal_array(
        rule_records, f"struct<sequence string, finding {finding_type}>"
    )
    findings = F.aggregate(rules_array, initial_state, apply_rule)["found"]
    return F.when(F.size(sentence_ids) > 0, findings).otherwise(empty_findings)
