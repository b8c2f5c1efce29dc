"""Code-to-label mappings used by the detail layer, the marts and the reports.

The label texts are the values the dashboards filter and group on, so they
are kept exactly as the warehouse has always stored them (Russian).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discipline status codes and their labels: approved, archived, in review,
# in rework.  Any other code, and a missing one, is "in progress".
STATUS_LABELS = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
}
STATUS_IN_PROGRESS = "в работе"
APPROVED = "одобрено"

# Plan review status: only 'verified' counts as approved.
PLAN_VERIFIED_CODE = "verified"

# Qualification labels: bachelor, master, specialist.
QUALIFICATION_LABELS = {
    "bachelor": "бакалавриат",
    "master": "магистратура",
    "specialist": "специалитет",
}

# Credit-total verdicts: correct, incorrect.
CREDITS_CORRECT = "Корректно"
CREDITS_INCORRECT = "Некорректно"

# Expected credit totals per labelled qualification (bachelor 240, master 120).
EXPECTED_CREDITS = {"бакалавриат": 240, "магистратура": 120}

# Editor text for a discipline without editors ("unknown").
UNKNOWN_EDITOR = "неизвестно"

# Report filter value that switches the qualification filter off ("all").
ALL_VALUES = "все"

# Education level by training period in years.
LEVEL_BY_PERIOD = {"4": "bachelor", "2": "master", "5.5": "specialist", "6": "specialist"}


def decode(col: Column | str, mapping: Mapping, default=None, *, pass_through: bool = False) -> Column:
    """Map codes to labels.

    Unknown codes (and NULL) get ``default``; with ``pass_through`` they keep
    their own value instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    fallback = c if pass_through else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def person_label(first: Column | str, last: Column | str, number: Column | str) -> Column:
    """``First Last (number)``, with a missing part taken as empty text."""
    def part(c):
        return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    return F.concat(part(first), F.lit(" "), part(last), F.lit(" ("), part(number), F.lit(")"))
