"""Ordered keyword rules folded into one native ``CASE WHEN`` expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.rules import (
    DOMAIN_DEFAULT,
    DOMAIN_RULES,
    SENIORITY_DEFAULT,
    SENIORITY_RULES,
    domain_labels_in_order,
)


def _any_substring(text: Column, keywords: list[str]) -> Column:
    return reduce(lambda acc, kw: acc | text.contains(kw),
                  keywords[1:], text.contains(keywords[0]))


def classify(text: Column, rules, default: str) -> Column:
    """Label of the first rule with a keyword occurring anywhere in ``text``.

    Matching is literal and case-sensitive; NULL text gets the default.
    """
    expr = None
    for label, keywords in rules:
        cond = F.coalesce(_any_substring(text, keywords), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify_seniority(title_clean: Column, rules=SENIORITY_RULES,
                       default: str = SENIORITY_DEFAULT) -> Column:
    return classify(title_clean, rules, default)


def classify_domain(title_clean: Column, rules=DOMAIN_RULES,
                    default: str = DOMAIN_DEFAULT) -> Column:
    return classify(title_clean, rules, default)


def matching_domains(title_clean: Column, rules=DOMAIN_RULES) -> Column:
    """Distinct labels of every rule with a keyword in the title, in rule order."""
    items = []
    for label in domain_labels_in_order(rules):
        keywords = [kw for lab, kws in rules if lab == label for kw in kws]
        items.append(F.when(_any_substring(title_clean, keywords), F.lit(label)))
    return F.array_compact(F.array(*items))


def _whole_word_pattern(keyword: str) -> str:
    # A keyword matches only between non-alphanumeric characters (or the ends
    # of the text). A leading space already marks the start, so a keyword that
    # begins with white space checks only the character after it.
    quoted = r"\Q" + keyword + r"\E"
    before = "" if keyword[:1].isspace() else r"(?<![\p{L}\p{N}])"
    return before + quoted + r"(?![\p{L}\p{N}])"


def classify_whole_words(text: Column, rules=DOMAIN_RULES,
                         default: str = DOMAIN_DEFAULT) -> Column:
    """Like :func:`classify`, but a keyword must stand as a whole word."""
    expr = None
    for label, keywords in rules:
        pattern = "|".join(_whole_word_pattern(kw) for kw in keywords)
        cond = F.coalesce(text.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
