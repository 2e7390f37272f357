"""Employment categories, defined as ordered rules where the first match wins.

The five daily categories use a row's ``sunset`` flag and the indicators that
``operators.indicators`` computes across all of a person's jobs on that day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffspan import codes
from staffspan.functions.status import (
    is_indeterminate,
    is_in_program,
    is_substantive,
    is_term,
)

Rule = tuple[Column, str | Column]


def first_match(rules: Sequence[Rule], default: str | Column) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    label = F.when(*rules[0])
    for rule in rules[1:]:
        label = label.when(*rule)
    return label.otherwise(default)


def tenure() -> Column:
    """Return 'Term', 'Indeterminate' or 'Other' based only on the row's employment class."""
    rules = [(is_term(), codes.TERM), (is_indeterminate(), codes.INDETERMINATE)]
    return first_match(rules, codes.OTHER)


def _term_label() -> Column:
    return F.when(F.col("sunset") == "T", codes.SUNSET_TERM).otherwise(codes.TERM)


def _is_substantive_in_program() -> Column:
    return F.col("substantive_indicator") == 2


def _is_substantive_out_of_program() -> Column:
    return F.col("substantive_indicator") == 1


def _is_external_placement() -> Column:
    """Match in-program staff based elsewhere and secondees with no substantive program job."""
    seconded = F.col("secondment_indicator") == 1
    return (_is_substantive_out_of_program() & is_in_program()) | (
        seconded & ~_is_substantive_in_program()
    )


def row_category() -> Column:
    """Apply the legacy rule, which considers only the person's jobs with this program status."""
    has_substantive_job = F.col("substantive_old_indicator") == 1
    rules = [
        (is_term(), _term_label()),
        (~is_indeterminate(), codes.OTHER),
        (has_substantive_job, codes.INDETERMINATE),
    ]
    return first_match(rules, codes.ACTING_OR_ASSIGNED)


def substantive_old_category() -> Column:
    """Categorize rows, labelling permanent program staff 'Indeterminate' even in acting jobs."""
    rules = [
        (_is_external_placement(), codes.TEMPORARILY_PLACED),
        (is_term(), _term_label()),
        (~is_indeterminate(), codes.OTHER),
        (_is_substantive_in_program(), codes.INDETERMINATE),
    ]
    return first_match(rules, codes.TEMPORARILY_PLACED)


def current_status_category() -> Column:
    """Label permanent program staff 'Indeterminate' only in their substantive job."""
    rules = [
        (_is_external_placement(), codes.TEMPORARILY_PLACED),
        (is_term(), _term_label()),
        (
            ~is_indeterminate()
            | (_is_substantive_in_program() & F.isnull("appt_type")),
            codes.OTHER,
        ),
        (_is_substantive_in_program() & is_substantive(), codes.INDETERMINATE),
    ]
    return first_match(rules, codes.TEMPORARILY_PLACED)


def program_substantive_category() -> Column:
    """Categorize substantive program staff by tenure, including all in-program sunset terms."""
    is_program_term = (
        is_term()
        & is_in_program()
        & (_is_substantive_in_program() | (F.col("sunset") == "T"))
    )
    is_program_permanent = (
        is_indeterminate() & _is_substantive_in_program() & F.isnotnull("appt_type")
    )
    rules = [
        (is_program_term, _term_label()),
        (is_program_permanent, codes.INDETERMINATE),
    ]
    return first_match(rules, codes.NOT_PROGRAM_SUBSTANTIVE)


def non_substantive_category() -> Column:
    """Categorize term staff, and permanent staff whose substantive job is outside the program."""
    rules = [
        (is_term(), _term_label()),
        (is_indeterminate() & _is_substantive_out_of_program(), codes.INDETERMINATE),
    ]
    return first_match(rules, codes.OTHER)


DAILY_CATEGORIES: dict[str, Callable[[], Column]] = {
    "category_row": row_category,
    "category_substantive_old": substantive_old_category,
    "category_current_status": current_status_category,
    "category_program_substantive": program_substantive_category,
    "category_non_substantive": non_substantive_category,
}


def latest_category(
    row_tenure: Column, based_inside: Column, had_notice: Column
) -> Column:
    """Categorize a record's latest program row using its tenure and two person-level flags."""
    rules = [
        (~based_inside | (row_tenure == codes.OTHER), codes.NOT_PROGRAM_SUBSTANTIVE),
        (had_notice & (row_tenure == codes.TERM), codes.SUNSET_TERM),
    ]
    return first_match(rules, row_tenure)
